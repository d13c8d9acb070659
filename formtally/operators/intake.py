"""Intake: convert operator requests and client files into orders, parts and numbered batches.

An *item* is anything that is assigned a batch id: a scan file, or a row in a manifest of paper batches.
"""

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    explode,
    expr,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    split,
    struct,
    try_add,
    try_subtract,
    upper,
    when,
    xxhash64,
)

from formtally.functions.batches import (
    padded_id,
    join_path,
    relative_path,
    vendor_scan_filename,
)
from formtally.functions.cells import cell_at, header_index
from formtally.functions.values import (
    first_true_condition,
    is_present,
    is_yes,
    null_to_empty,
    null_to_false,
    null_to_zero,
)
from formtally.ledger import Ledger
from formtally.ledger_schema import get_ledger_field
from formtally.operators.joins import lookup_join
from formtally.operators.ordered import (
    with_window_aggregates,
    get_max_id,
    min_aggregate,
    assign_sequential_ids,
    total,
)
from formtally.operators.projects import get_current_projects, with_id_taken_flag
from formtally.sources.outbox import sanitize_path
from formtally.sources.filesystem import ByteReader
from formtally.sources.pdf import with_page_counts
from formtally.sources.sheets import explode_rows, get_first_blocks

DIGITAL, PHYSICAL = "D", "P"
SERVICE_FLAGS = ("rush", "van", "vf_match", "quad")
NEW_ORDER_ID = 0
NAME_HEADER, ID_HEADER = "Batch Name", "Batch ID"

# Row number for an item that represents a whole file. Manifest row numbers start at 1.
WHOLE_FILE_ROW_NO = 0
ITEM_KEY = ["file_path", "row_no"]


def check_requests(requests: DataFrame, ledger: Ledger) -> DataFrame:
    """Validate distinct requests, adding the client's ``project_id`` and the first failed check as ``reason``."""
    orders = ledger.orders.selectExpr(
        "idorders", "projects_idprojects AS order_project"
    )
    form_types = ledger.types.selectExpr(
        "idtypes AS type_id", "projects_idprojects AS type_project"
    )
    checks = {
        "client": col("project_id").isNotNull(),
        "order": (col("order_id") == NEW_ORDER_ID)
        | (col("order_project") == col("project_id")),
        "type": col("type_project") == col("project_id"),
        "state": length("state") <= get_ledger_field("part", "state").width,
        "flag": reduce(
            and_, (col(flag).isin("Y", "y", "N", "n") for flag in SERVICE_FLAGS)
        ),
        "method": upper("send_method").isin(DIGITAL, PHYSICAL),
    }
    reason = first_true_condition(
        {check: ~null_to_false(passed) for check, passed in checks.items()}
    )
    with_project = lookup_join(
        requests.distinct(),
        get_current_projects(ledger).drop("org_name"),
        ["client_id"],
    )
    # Most requests ask for a new order. Join those on request_id to avoid skew, and ignore any accidental match.
    has_order_id = null_to_false(col("order_id") != NEW_ORDER_ID)
    return (
        with_project.withColumn(
            "idorders", when(has_order_id, col("order_id")).otherwise(col("request_id"))
        )
        .join(orders, "idorders", "left")
        .withColumn("order_project", when(has_order_id, col("order_project")))
        .join(form_types, "type_id", "left")
        .select(*requests.columns, "project_id", reason.alias("reason"))
    )


def open_orders(requests: DataFrame, orders: DataFrame, run_date: date) -> DataFrame:
    """Create an order for each accepted request that asks for one, with ids after the maximum in ``orders``.

    Every order is marked digital, even one for paper batches.
    """
    new_orders = requests.where(col("order_id") == NEW_ORDER_ID).select(
        "request_id", "project_id"
    )
    return assign_sequential_ids(
        new_orders, ["request_id"], after=get_max_id(orders, "idorders")
    ).select(
        "request_id",
        "id",
        "project_id",
        lit(run_date).alias("order_date"),
        lit(True).alias("digital"),
    )


def open_parts(
    requests: DataFrame, opened_orders: DataFrame, parts: DataFrame
) -> DataFrame:
    """Create a part for each accepted request, with ids after the maximum in ``parts``.

    Each part belongs to the order its request references, or to the request's new order in ``opened_orders``.
    """
    new_parts = requests.join(
        opened_orders.selectExpr("request_id", "id AS opened"), "request_id", "left"
    ).select(
        "request_id",
        coalesce("opened", "order_id").alias("order_id"),
        col("type_id").alias("form_type_id"),
        upper("state").alias("state"),
        *(is_yes(flag).alias(flag) for flag in SERVICE_FLAGS),
    )
    return assign_sequential_ids(
        new_parts, ["request_id"], after=get_max_id(parts, "idpieces")
    ).selectExpr(
        "request_id",
        "id",
        *new_parts.columns[1:],
        "0L AS item_count",
        "0L AS batch_count",
        "false AS destroy_files",
        "false AS return_files",
    )


def to_ledger_orders(opened_orders: DataFrame) -> DataFrame:
    """Convert opened orders to the working ledger schema, with null bill and paid dates."""
    return opened_orders.selectExpr(
        "id AS idorders",
        "project_id AS projects_idprojects",
        "order_date",
        "int(digital) AS digital",
        "date(NULL) AS bill_date",
        "date(NULL) AS paid_date",
    )


def to_ledger_parts(opened_parts: DataFrame) -> DataFrame:
    """Convert opened parts to the working ledger schema, which stores flags as integers."""
    return opened_parts.selectExpr(
        "id AS idpieces",
        "order_id AS orders_idorders",
        "form_type_id AS types_idtypes",
        "state",
        "item_count",
        "batch_count",
        *(
            f"int({flag}) AS {flag}"
            for flag in (*SERVICE_FLAGS, "destroy_files", "return_files")
        ),
        "string(NULL) AS extras",
    )


def to_ledger_batches(
    items: DataFrame, opened_parts: DataFrame, run_date: date
) -> DataFrame:
    """Convert items that are not held to ledger batches under their request's part, pending return from the vendor."""
    accepted = lookup_join(
        items.where("held_reason IS NULL"),
        opened_parts.select("request_id", "id"),
        ["request_id"],
    )
    return accepted.withColumn("today", lit(run_date)).selectExpr(
        "batch_id AS idbatches",
        "id AS parts_idparts",
        "batch_name AS client_filename",
        "vendor_filename",
        "batch_name AS original_filename",
        "pages AS initial_item_count",
        "bigint(NULL) AS final_item_count",
        "today AS submission_date",
        "today AS processed_date",
        "date(NULL) AS return_date",
    )


def build_scan_inventory(scans: DataFrame, requests: DataFrame) -> DataFrame:
    """List every scan with its path relative to the request's input folder, extension, size and page count."""
    page_counts = with_page_counts(
        scans.select("file_path", "request_id", "file_bytes")
    )
    return page_counts.join(
        requests.select("request_id", "input_path").distinct(), "request_id", "left"
    ).select(
        "file_path",
        relative_path("file_path", "input_path").alias("relative_path"),
        "extension",
        "size_bytes",
        "pages",
        "status",
    )


def build_scan_items(scans: DataFrame, reader: ByteReader | None = None) -> DataFrame:
    """Build one item per scan, including hidden and empty files. ``reader`` loads the bytes if the rows lack them."""
    return with_page_counts(
        scans if reader else scans.select("request_id", "file_path", "file_bytes"),
        reader,
    ).selectExpr(
        "request_id",
        "file_path",
        f"{WHOLE_FILE_ROW_NO}L AS row_no",
        "string(NULL) AS batch_name",
        "pages",
        "size_bytes",
    )


def build_manifest_items(manifests: DataFrame) -> DataFrame:
    """Build one item per data row from the blocks of manifests that have a batch name column."""
    with_name_index = manifests.withColumn(
        "name_index", header_index("headers", lit(NAME_HEADER))
    )
    return explode_rows(with_name_index.where("name_index IS NOT NULL")).select(
        "request_id",
        "file_path",
        "row_no",
        cell_at("cells", "name_index").alias("batch_name"),
        *(lit(None).cast("bigint").alias(column) for column in ("pages", "size_bytes")),
    )


def find_invalid_manifests(manifests: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the manifests of paper ``requests`` that are unreadable or lack a batch name column, with the reason."""
    reason = first_true_condition(
        {
            "unreadable": isnull("headers"),
            "no_name_column": ~array_contains("headers", NAME_HEADER),
        }
    )
    files = get_first_blocks(manifests).select(
        "request_id", "file_path", reason.alias("reason")
    )
    return files.where("reason IS NOT NULL").join(
        filter_by_send_method(requests, PHYSICAL), "request_id", "left_semi"
    )


def filter_by_send_method(requests: DataFrame, *methods: str) -> DataFrame:
    """Return the requests that use one of the given send methods."""
    return requests.where(upper("send_method").isin(*methods))


def assign_batch_ids(items: DataFrame, requests: DataFrame) -> DataFrame:
    """Assign consecutive batch ids per project, ordered by request, file and row, starting at ``next_id``.

    Only scans of digital requests and manifest rows of paper requests are included. Each request also yields a marker
    row with a null ``file_path``, which consumes no id but records the request's starting id, even if it has no items.
    When clients share a project, ids start at the ``next_id`` of the project's first request that has items.
    """
    is_scan = col("row_no") == WHOLE_FILE_ROW_NO
    requests = requests.select(
        "request_id",
        (upper("send_method") == DIGITAL).alias("digital"),
        "project_id",
        "next_id",
        "input_path",
    )
    matched_items = lookup_join(
        items.withColumn("digital", is_scan),
        requests,
        ["request_id", "digital"],
        "inner",
    )
    batch_name = when(is_scan, relative_path("file_path", "input_path")).otherwise(
        col("batch_name")
    )
    with_markers = matched_items.withColumn("batch_name", batch_name).unionByName(
        requests, allowMissingColumns=True
    )
    with_offsets = with_window_aggregates(
        with_markers.drop("digital", "input_path"),
        group=["project_id"],
        order=["request_id", *ITEM_KEY],
        before={"earlier_items": total(isnotnull("file_path").cast("bigint"))},
        overall={
            "opener": min_aggregate(
                when(isnotnull("file_path"), struct("request_id", "next_id"))
            )
        },
    )
    first_id = when(isnull("opener"), col("next_id")).otherwise(col("opener.next_id"))
    vendor_filename = when(
        is_scan, vendor_scan_filename("batch_id", "file_path")
    ).otherwise(col("batch_id").cast("string"))
    return (
        with_offsets.withColumn("batch_id", try_add(first_id, "earlier_items"))
        .withColumn("vendor_filename", vendor_filename)
        .drop("next_id", "earlier_items", "opener")
    )


def with_held_reason(numbered_items: DataFrame, batches: DataFrame) -> DataFrame:
    """Add a ``held_reason`` to items that cannot be written to the ledger. Other items are not renumbered."""
    item_id = when(isnotnull("file_path"), col("batch_id"))
    # Give rows that consume no id a hashed key to avoid null-key skew.
    keyed = numbered_items.withColumn(
        "slot", coalesce(item_id, xxhash64("request_id", *ITEM_KEY))
    )
    reason = first_true_condition(
        {
            "id_overflow": isnull("batch_id"),
            "id_taken": col("taken"),
            "id_given_twice": count(item_id).over(Window.partitionBy("slot")) > 1,
            "name_too_long": length("batch_name")
            > get_ledger_field("batch", "client_filename").width,
        }
    )
    return with_id_taken_flag(keyed, "slot", batches).select(
        *numbered_items.columns,
        when(isnotnull("file_path"), reason).alias("held_reason"),
    )


def split_starting_ids(numbered_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each request's ``starting_id`` and the numbered items as separate DataFrames."""
    starting_ids = numbered_items.where("file_path IS NULL").selectExpr(
        "request_id", "batch_id AS starting_id"
    )
    return starting_ids, numbered_items.where("file_path IS NOT NULL")


def summarize_requests(
    requests: DataFrame, starting_ids: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the batch count, id range and page total per request. An empty range ends at ``first_id - 1``."""
    totals = items.groupBy("request_id").agg(
        count("*").alias("batches"),
        F.min("batch_id").alias("lowest_id"),
        when(count("batch_id") == count("*"), F.max("batch_id")).alias("highest_id"),
        F.sum("pages").alias("pages"),
    )
    is_empty = isnull("batches")
    return (
        requests.join(starting_ids, "request_id")
        .join(totals, "request_id", "left")
        .select(
            "request_id",
            null_to_zero("batches").alias("batches"),
            when(is_empty, col("starting_id"))
            .otherwise(col("lowest_id"))
            .alias("first_id"),
            when(is_empty, try_subtract("starting_id", lit(1)))
            .otherwise(col("highest_id"))
            .alias("last_id"),
            when(upper("send_method") == DIGITAL, null_to_zero("pages")).alias(
                "total_pages"
            ),
        )
    )


def resolve_scan_targets(items: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the target path of each accepted scan: its vendor filename directly under the request's output folder."""
    accepted_scans = items.where(
        (col("row_no") == WHOLE_FILE_ROW_NO) & isnull("held_reason")
    )
    return lookup_join(
        accepted_scans,
        requests.select("request_id", "output_path"),
        ["request_id"],
        "inner",
    ).select(
        "file_path",
        join_path("output_path", "vendor_filename").alias("target_path"),
        "size_bytes",
    )


def resolve_manifest_targets(requests: DataFrame) -> DataFrame:
    """Return the target path of the numbered manifest for each paper request in ``requests``.

    The target defaults to the request's output path. If that path is a folder or is also used by another request, the
    target is ``request_<id>.csv`` under it, so that requests do not overwrite each other's output.
    """
    locations = requests.select("request_id", "send_method", "output_path").withColumn(
        "location", sanitize_path(null_to_empty("output_path"))
    )
    depths = locations.withColumn(
        "depth", explode(sequence(lit(1), size(split("location", "/"))))
    )
    shared_paths = (
        depths.groupBy(expr("substring_index(location, '/', depth)").alias("location"))
        .agg(count("*").alias("claims"))
        .where("claims > 1")
    )
    is_folder = (
        isnotnull("claims") | ~is_present("location") | col("output_path").endswith("/")
    )
    per_request_path = join_path(
        "output_path", format_string("request_%d.csv", "request_id")
    )
    return lookup_join(
        locations.where(upper("send_method") == PHYSICAL), shared_paths, ["location"]
    ).select(
        "request_id",
        when(is_folder, per_request_path)
        .otherwise(col("output_path"))
        .alias("target_path"),
    )


def build_numbered_manifest_rows(items: DataFrame, targets: DataFrame) -> DataFrame:
    """Build each target manifest's header and rows, with input order in ``position``. Held rows get an empty id."""
    id_cell = null_to_empty(when(isnull("held_reason"), padded_id("batch_id")))
    rows = lookup_join(
        items.where(col("row_no") != WHOLE_FILE_ROW_NO),
        targets,
        ["request_id"],
        "inner",
    ).select(
        "target_path",
        struct(*ITEM_KEY).alias("position"),
        array(id_cell, "batch_name").alias("cells"),
    )
    headers = targets.select(
        "target_path", lit([ID_HEADER, NAME_HEADER]).alias("cells")
    )
    return rows.unionByName(headers, allowMissingColumns=True)


def hash_scans(scans: DataFrame) -> DataFrame:
    """Return the non-empty scans with a SHA-256 digest in place of their bytes."""
    return scans.where(octet_length("file_bytes") > 0).select(
        "file_path",
        "request_id",
        "modified_at",
        sha2("file_bytes", 256).alias("digest"),
    )


def find_duplicate_scans(digests: DataFrame) -> DataFrame:
    """Return each duplicate scan, paired only with the earliest upload that has the same digest."""
    originals = digests.groupBy("digest").agg(
        F.min(struct("modified_at", "file_path", "request_id")).alias("original"),
        count("*").alias("copies"),
    )
    duplicates = lookup_join(
        digests, originals.where("copies > 1"), ["digest"], "inner"
    )
    return duplicates.where("file_path != original.file_path").select(
        "file_path",
        col("original.file_path").alias("original_path"),
        "copies",
        null_to_false(col("request_id") == col("original.request_id")).alias(
            "same_request"
        ),
    )
