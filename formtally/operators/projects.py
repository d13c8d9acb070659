"""Views of the working ledger: project ownership, batch id allocation and progress reporting."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    expr,
    inline,
    isnull,
    lit,
    percentile_approx,
    trunc,
    try_add,
    when,
)

from formtally.functions.batches import CLIENT_ID_BLOCK_SIZE, first_batch_id_for_client
from formtally.functions.values import int_flag_to_bool, null_to_false, null_to_zero
from formtally.ledger import Ledger
from formtally.operators.graphs import group_by_shared_keys
from formtally.operators.joins import lookup_join
from formtally.operators.ordered import with_window_aggregates, max_aggregate
from formtally.runtime import materialize

TURNAROUND_PERCENTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# A batch is overdue once its wait exceeds this percentile of the turnaround of returned batches.
OVERDUE_PERCENTILE = 0.9


def _get_max_project_ids(ledger: Ledger) -> DataFrame:
    by_client = ledger.projects.groupBy(col("clients_idclients").alias("client_id"))
    return by_client.agg(F.max("idprojects").alias("project_id"))


def get_current_projects(ledger: Ledger) -> DataFrame:
    """Return every client with its current (highest) ``project_id``, or null if it has no project."""
    clients = ledger.clients.selectExpr("idclients AS client_id", "org_name")
    return clients.join(_get_max_project_ids(ledger), "client_id", "left")


def map_parts_to_projects(ledger: Ledger) -> DataFrame:
    """Return the ``order_id`` and ``project_id`` of every ``part_id`` whose order exists."""
    orders = ledger.orders.selectExpr(
        "idorders AS order_id", "projects_idprojects AS project_id"
    )
    return ledger.parts.selectExpr(
        "idpieces AS part_id", "orders_idorders AS order_id"
    ).join(orders, "order_id")


def rename_batch_keys(batches: DataFrame) -> DataFrame:
    """Rename the batch table's key columns to ``batch_id`` and ``part_id``."""
    return batches.withColumnsRenamed(
        {"idbatches": "batch_id", "parts_idparts": "part_id"}
    )


def get_intake_choices(ledger: Ledger) -> DataFrame:
    """Return the intake choices for each client's current project: its orders, form types and a new-order option."""
    orders = ledger.orders.selectExpr(
        "projects_idprojects AS project_id",
        "'order' AS choice_kind",
        "idorders AS choice_id",
        "order_date",
    )
    types = ledger.types.selectExpr(
        "projects_idprojects AS project_id",
        "'type' AS choice_kind",
        "idtypes AS choice_id",
        "type_name",
    )
    new_order = ledger.projects.selectExpr(
        "idprojects AS project_id", "'new_order' AS choice_kind", "0L AS choice_id"
    )
    choices = orders.unionByName(types, allowMissingColumns=True).unionByName(
        new_order, allowMissingColumns=True
    )
    return choices.join(get_current_projects(ledger), "project_id").select(
        "client_id", "org_name", *choices.columns
    )


def get_current_batches(ledger: Ledger) -> DataFrame:
    """Return the batches of each client's current project, with their part, order, project and client ids."""
    parts = map_parts_to_projects(ledger).join(
        get_current_projects(ledger), "project_id"
    )
    return (
        rename_batch_keys(ledger.batches)
        .join(parts, "part_id")
        .select(
            "batch_id",
            "part_id",
            "order_id",
            "project_id",
            "client_id",
            "original_filename",
            "final_item_count",
        )
    )


def get_next_batch_ids(ledger: Ledger) -> DataFrame:
    """Return each client's ``next_id``: its current project's max batch id + 1, or its block start if ``fresh``."""
    by_part = (
        rename_batch_keys(ledger.batches)
        .groupBy("part_id")
        .agg(F.max("batch_id").alias("highest"))
    )
    by_project = (
        by_part.join(map_parts_to_projects(ledger), "part_id")
        .groupBy("project_id")
        .agg(F.max("highest").alias("highest"))
    )
    has_no_batches = col("highest").isNull()
    # Join clients last, so that those without a project do not cause skew on a null project id.
    by_client = _get_max_project_ids(ledger).join(by_project, "project_id", "left")
    return (
        ledger.clients.selectExpr("idclients AS client_id")
        .join(by_client, "client_id", "left")
        .select(
            "client_id",
            "project_id",
            when(has_no_batches, first_batch_id_for_client("client_id"))
            .otherwise(try_add("highest", lit(1)))
            .alias("next_id"),
            has_no_batches.alias("fresh"),
        )
    )


def with_id_taken_flag(df: DataFrame, id_column: str, batches: DataFrame) -> DataFrame:
    """Add ``taken``: whether the ledger already has a batch with the id in ``id_column``."""
    existing_ids = batches.select(
        col("idbatches").alias(id_column), lit(True).alias("taken")
    )
    return df.join(existing_ids, id_column, "left").select(
        *df.columns, null_to_false("taken").alias("taken")
    )


def get_latest_parts(ledger: Ledger) -> DataFrame:
    """Return each order's highest part id and its part count."""
    parts = ledger.parts.groupBy(col("orders_idorders").alias("order_id")).agg(
        F.max("idpieces").alias("part_id"), count("*").alias("parts")
    )
    return (
        ledger.orders.selectExpr("idorders AS order_id")
        .join(parts, "order_id", "left")
        .fillna(0, ["parts"])
    )


def with_batch_counts(parts: DataFrame, batches: DataFrame) -> DataFrame:
    """Set each part's ``batch_count``, and set ``item_count`` to its batches' total pages unless that is null."""
    batch_totals = batches.groupBy(col("parts_idparts").alias("idpieces")).agg(
        count("*").alias("_batches"), F.sum("initial_item_count").alias("_pages")
    )
    return (
        parts.join(batch_totals, "idpieces", "left")
        .withColumns(
            {
                "item_count": coalesce("_pages", "item_count"),
                "batch_count": null_to_zero("_batches"),
            }
        )
        .drop("_batches", "_pages")
    )


def find_id_gaps(batches: DataFrame) -> DataFrame:
    """Find ranges of unused batch ids between the start of each client's id block and its highest used id."""
    ids = batches.where("idbatches > 0").selectExpr(
        "idbatches", f"(idbatches - 1) div {CLIENT_ID_BLOCK_SIZE} AS id_block"
    )
    with_previous_id = with_window_aggregates(
        ids,
        ["id_block"],
        ["idbatches"],
        before={"previous": max_aggregate("idbatches")},
    )
    first_missing = coalesce("previous", col("id_block") * CLIENT_ID_BLOCK_SIZE) + 1
    return with_previous_id.where(first_missing < col("idbatches")).select(
        first_missing.alias("first_missing"),
        (col("idbatches") - 1).alias("last_missing"),
        "id_block",
        (col("idbatches") - first_missing).alias("missing"),
    )


def compute_daily_progress(ledger: Ledger) -> DataFrame:
    """Count batches sent and returned per project and day, with the running backlog and cumulative record count."""
    sent_event = expr(
        "struct(submission_date AS activity_date, 1L AS sent, 0L AS returned, 0L AS records)"
    )
    returned_event = expr("""struct(
        greatest(submission_date, return_date) AS activity_date, 0L AS sent, 1L AS returned,
        coalesce(final_item_count, 0L) AS records)""")
    events = (
        rename_batch_keys(ledger.batches)
        .where("submission_date IS NOT NULL")
        .select(
            "part_id",
            inline(
                when(isnull("return_date"), array(sent_event)).otherwise(
                    array(sent_event, returned_event)
                )
            ),
        )
    )
    sums = [F.sum(column).alias(column) for column in ("sent", "returned", "records")]
    daily_totals = (
        events.join(map_parts_to_projects(ledger), "part_id")
        .groupBy("project_id", "activity_date")
        .agg(*sums)
    )
    estimates = ledger.projects.selectExpr(
        "idprojects AS project_id", "estimated_item_count AS estimate"
    )
    # After aggregation each project has at most one row per day, so the window partitions stay small.
    cumulative_window = Window.partitionBy("project_id").orderBy("activity_date")
    records_to_date = F.sum("records").over(cumulative_window)
    return daily_totals.join(estimates, "project_id").select(
        "project_id",
        "activity_date",
        "sent",
        "returned",
        F.sum(col("sent") - col("returned")).over(cumulative_window).alias("backlog"),
        records_to_date.alias("records_to_date"),
        when(col("estimate") > 0, records_to_date / col("estimate")).alias(
            "share_of_estimate"
        ),
    )


def find_page_mismatches(ledger: Ledger) -> DataFrame:
    """Find returned batches with under half, or over twice, the records expected for their page count and form type."""
    forms = ledger.types.where("type_name IS NOT NULL").selectExpr(
        "idtypes AS type_id", "lower(type_name) AS form"
    )
    parts = ledger.parts.selectExpr(
        "idpieces AS part_id", "types_idtypes AS type_id"
    ).join(forms, "type_id")
    batches = (
        rename_batch_keys(ledger.batches)
        .selectExpr(
            "batch_id",
            "part_id",
            "initial_item_count AS pages",
            "final_item_count AS records",
        )
        .where("pages > 0 AND records IS NOT NULL")
        .join(parts, "part_id")
    )
    form_totals = batches.groupBy("form").agg(
        *(
            F.sum(col(column).cast("decimal(20,0)")).alias(f"form_{column}")
            for column in ("pages", "records")
        )
    )
    # Multiply both sides by the form's total pages, so that the bounds are checked with exact integer arithmetic.
    actual = col("records") * col("form_pages")
    expected = col("pages") * col("form_records")
    mismatch_type = when(actual * 2 < expected, "short").when(
        actual > expected * 2, "excess"
    )
    return (
        lookup_join(batches, materialize(form_totals), ["form"], "inner")
        .where(mismatch_type.isNotNull())
        .select(
            "batch_id",
            "form",
            "pages",
            "records",
            (expected.cast("double") / col("form_pages").cast("double")).alias(
                "expected"
            ),
            mismatch_type.alias("verdict"),
        )
    )


def estimate_turnaround_percentiles(ledger: Ledger) -> DataFrame:
    """Compute approximate percentiles of the days from submission to return, by month and rush flag."""
    parts = ledger.parts.select(
        col("idpieces").alias("parts_idparts"), int_flag_to_bool("rush").alias("rush")
    )
    turnaround_days = datediff("return_date", "submission_date").cast("bigint")
    percentiles = percentile_approx(
        turnaround_days, list(TURNAROUND_PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        ledger.batches.where("return_date >= submission_date")
        .join(parts, "parts_idparts")
        .groupBy(trunc("submission_date", "month").alias("submission_month"), "rush")
        .agg(
            count("*").alias("batches"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(TURNAROUND_PERCENTILES)
            ),
        )
    )


def find_overdue_batches(ledger: Ledger, as_of: date) -> DataFrame:
    """Find batches still at the vendor on ``as_of`` that exceed the turnaround threshold for their rush flag.

    A batch with a final item count but no return date is treated as returned.
    """
    parts = ledger.parts.select(
        col("idpieces").alias("part_id"), int_flag_to_bool("rush").alias("rush")
    )
    batches = rename_batch_keys(ledger.batches)
    as_of_date = lit(as_of)
    # The exact percentile needs only one counter per distinct day count, and the result has at most two rows.
    threshold_sql = f"percentile_disc({OVERDUE_PERCENTILE}) WITHIN GROUP (ORDER BY datediff(return_date, submission_date))"
    thresholds = (
        batches.where(col("return_date").between(col("submission_date"), as_of_date))
        .join(parts, "part_id")
        .groupBy("rush")
        .agg(expr(threshold_sql).cast("bigint").alias("usual_days"))
    )
    is_outstanding = coalesce(
        col("return_date") > as_of_date, isnull("final_item_count")
    )
    outstanding = batches.where(is_outstanding).withColumn(
        "days_waiting", datediff(as_of_date, "submission_date").cast("bigint")
    )
    return (
        outstanding.join(parts, "part_id")
        .join(broadcast(thresholds), "rush")
        .where("days_waiting > usual_days")
        .select(
            "batch_id",
            "part_id",
            "rush",
            "submission_date",
            "days_waiting",
            "usual_days",
        )
    )


def find_client_networks(ledger: Ledger) -> DataFrame:
    """Group clients into connected components linked by shared contacts or payers."""
    clients = ledger.clients.selectExpr("idclients AS id")
    contacts = ledger.clients.selectExpr(
        "idclients AS id", "explode(contact_links.contacts_idcontacts) AS contact"
    )
    payers = ledger.projects.selectExpr(
        "clients_idclients AS id", "billable_idtable1 AS payer"
    ).distinct()
    keys = contacts.selectExpr("id", "'contact ' || contact AS key").union(
        payers.join(clients, "id", "left_semi").selectExpr(
            "id", "'payer ' || payer AS key"
        )
    )
    return group_by_shared_keys(clients, keys).toDF(
        "client_id", "network_id", "network_size"
    )
