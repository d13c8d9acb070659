"""Intake jobs: validate requests, create orders and parts, and register scans and manifest rows as batches.

Each job writes its journal entries and the resulting ledger rows in the same transaction. A request is validated once
and a file is assigned batch ids once, so reruns are idempotent and later runs on the same output root are incremental.
Rows added to a manifest after its batch ids were assigned are not ingested.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, isnotnull, lit, raise_error, when

from formtally.functions.batches import padded_id
from formtally.ledger import PRIMARY_KEYS
from formtally.operators import intake
from formtally.operators.intake import DIGITAL, ITEM_KEY, PHYSICAL, WHOLE_FILE_ROW_NO
from formtally.operators.joins import lookup_join
from formtally.operators.projects import get_next_batch_ids
from formtally.runtime import ActionPool, materialize
from formtally.sources.inbox import Inbox, open_inbox
from formtally.sources.outbox import sanitize_path, find_redirected_files
from formtally.sources.sheets import read_csv_files
from formtally.sources.store import Transaction
from formtally.sources.tables import read_table
from formtally.workspace import DEFAULT_RUN_DATE, Workspace

ACCEPTED_REQUESTS = "intake/requests"
OPENED_ORDERS = "intake/orders"
OPENED_PARTS = "intake/parts"
STARTING_IDS = "intake/starting_ids"
ITEMS = "intake/items"
PUBLISHED_SCANS = "intake/published_scans"
REJECTED_REQUESTS = "quarantine/requests"
INVALID_MANIFESTS = "quarantine/manifests"
QUARANTINED_ITEMS = "quarantine/batches"
DETACHED_ROWS = "quarantine/dangling_references"
REDIRECTED_SCANS = "intake/redirected_scans"
MANIFEST_LOCATIONS = "intake/manifest_locations"
INTAKE_REPORT = "reports/intake"

# Child table -> (parent table, foreign key column), for parent tables whose ids are assigned during intake.
_PARENT_REFERENCES = {
    "parts": ("orders", "orders_idorders"),
    "batches": ("parts", "parts_idparts"),
}

# Rows to append to the ledger, keyed by table name.
NewRows = dict[str, DataFrame]


def validate_requests(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Validate requests against the ledger, store accepted and rejected ones separately, and report the results."""
    workspace = Workspace(spark, data_dir, output_root)
    _validate_new_requests(workspace)
    return _get_request_results(workspace)


def create_orders(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Append an order to the ledger for each valid request that asks for a new one."""
    workspace = Workspace(spark, data_dir, output_root)
    requests = _validate_new_requests(workspace)
    with workspace.tables.transaction() as change:
        _append_to_ledger(
            workspace, change, _create_orders(workspace, change, requests, run_date)
        )
    return workspace.tables.read(OPENED_ORDERS)


def create_parts(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Append a part to the ledger for each valid request, creating its order if needed."""
    workspace = Workspace(spark, data_dir, output_root)
    requests = _validate_new_requests(workspace)
    with workspace.tables.transaction() as change:
        _append_to_ledger(
            workspace, change, _create_parts(workspace, change, requests, run_date)
        )
    return workspace.tables.read(OPENED_PARTS)


def scan_page_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """List all uploaded scans with their relative path, extension, size and page count, and flag unreadable PDFs."""
    scans = open_inbox(spark, data_dir, folder).files("scan")
    return intake.build_scan_inventory(
        scans, read_table(spark, data_dir, "intake_requests")
    )


def scans_sent_twice(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Find duplicate scans by content hash, to avoid duplicate data entry and billing."""
    scans = open_inbox(spark, data_dir, folder).files("scan")
    return intake.find_duplicate_scans(materialize(intake.hash_scans(scans)))


def intake_digital_scans(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Register the scans of all valid digital requests as batches and publish them under their vendor filenames."""
    workspace = Workspace(spark, data_dir, output_root)
    run_intake(workspace, [DIGITAL], run_date, folder)
    return (
        workspace.tables.read(ITEMS)
        .where(F.col("row_no") == WHOLE_FILE_ROW_NO)
        .selectExpr(
            "file_path",
            "request_id",
            "batch_id",
            "batch_name AS client_filename",
            "vendor_filename",
            "pages AS item_count",
            "held_reason IS NOT NULL AS held",
        )
    )


def intake_physical_manifests(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Register the manifest rows of valid physical requests as batches and publish each manifest with its batch ids."""
    workspace = Workspace(spark, data_dir, output_root)
    run_intake(workspace, [PHYSICAL], run_date, folder)
    return (
        workspace.tables.read(ITEMS)
        .where(F.col("row_no") != WHOLE_FILE_ROW_NO)
        .select(
            "file_path",
            "row_no",
            "request_id",
            "batch_id",
            "batch_name",
            "vendor_filename",
            padded_id("batch_id").alias("manifest_id"),
            isnotnull("held_reason").alias("held"),
        )
    )


def intake_all_requests(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Ingest scans and manifests using one id sequence per project, and report each request's ids and page count."""
    workspace = Workspace(spark, data_dir, output_root)
    run_intake(workspace, [DIGITAL, PHYSICAL], run_date, folder)
    validation_results = _get_request_results(workspace).select(
        "request_id", "accepted"
    )
    return validation_results.join(
        workspace.tables.read(INTAKE_REPORT), "request_id", "left"
    )


def publish_scan_files(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Register and publish the scans, then verify each copy and return its size and SHA-256 checksum.

    A copy with a checksum mismatch is rewritten once, and the job fails if the mismatch persists. Copies that cannot be
    written to their ``target_path`` are listed with their actual location in ``intake/redirected_scans``.
    """
    workspace = Workspace(spark, data_dir, output_root)
    run_intake(workspace, [DIGITAL], run_date, folder)
    inbox = workspace.inbox(folder)
    outbox = workspace.outbox
    checksums = inbox.files("scan").selectExpr(
        "file_path", "sha2(file_bytes, 256) AS expected"
    )
    copies = materialize(
        outbox.read_back(
            _get_scan_targets(workspace).drop("size_bytes").join(checksums, "file_path")
        )
    )
    corrupt_copies = copies.where("sha256 != expected").drop("size_bytes", "sha256")
    if not corrupt_copies.isEmpty():
        outbox.write_files(*inbox.locate("scan", only=corrupt_copies))
        copies = copies.where("sha256 = expected").unionByName(
            outbox.read_back(corrupt_copies)
        )
    mismatch_error = raise_error(concat("target_path", lit(" differs from its source")))
    verified_checksum = when(
        F.col("sha256") == F.col("expected"), F.col("sha256")
    ).otherwise(mismatch_error)
    return workspace.tables.replace(
        PUBLISHED_SCANS,
        copies.select(
            "file_path", "target_path", "size_bytes", verified_checksum.alias("sha256")
        ),
    )


def run_intake(
    workspace: Workspace, methods: list[str], run_date: date, folder: str | None = None
) -> None:
    """Ingest the requests that use the given send methods.

    Orders, parts and batches are committed atomically. Files are published only after that commit, so the vendor never
    receives a file that is not recorded in the ledger.
    """
    store = workspace.tables
    inbox = workspace.inbox(folder)
    _register_items(workspace, inbox, methods, run_date)
    summary = intake.summarize_requests(
        *map(store.read, (ACCEPTED_REQUESTS, STARTING_IDS, ITEMS))
    )
    with store.transaction() as change:
        change.replace(INTAKE_REPORT, summary)
        if DIGITAL in methods:
            _publish_scans(workspace, change, inbox)
        if PHYSICAL in methods:
            _publish_manifests(workspace, change)


def _register_items(
    workspace: Workspace, inbox: Inbox, methods: list[str], run_date: date
) -> None:
    """Assign batch ids to new items and commit them with their parts and orders. Independent steps run concurrently."""
    store = workspace.tables
    processed_files = (
        store.read(ITEMS).select("file_path").distinct() if ITEMS in store else None
    )
    with ActionPool(workspace.spark) as pool:
        next_ids = pool.submit(
            materialize,
            get_next_batch_ids(workspace.ledger()).select("client_id", "next_id"),
        )
        read_futures = {
            method: pool.submit(_read_intake_files, inbox, method, processed_files)
            for method in methods
        }
        requests = intake.filter_by_send_method(
            _validate_new_requests(workspace), *methods
        )

        with store.transaction() as change:
            new_rows_future = pool.submit(
                _create_parts, workspace, change, requests, run_date
            )
            inputs = {
                method: future.result() for method, future in read_futures.items()
            }
            if PHYSICAL in inputs:
                invalid_manifests = intake.find_invalid_manifests(
                    inputs[PHYSICAL], requests
                )
                change.append_new(INVALID_MANIFESTS, invalid_manifests, ["file_path"])
                inputs[PHYSICAL] = intake.build_manifest_items(inputs[PHYSICAL])
            new_items = store.not_yet_in(
                ITEMS, reduce(DataFrame.unionByName, inputs.values()), ITEM_KEY
            )
            items_with_ids = intake.assign_batch_ids(
                new_items, lookup_join(requests, next_ids.result(), ["client_id"])
            )
            validated_items = intake.with_held_reason(
                items_with_ids, workspace.ledger().batches
            )
            starting_ids, items = intake.split_starting_ids(
                materialize(validated_items)
            )
            change.append_new(STARTING_IDS, starting_ids, ["request_id"])
            change.append(ITEMS, items)
            change.append(QUARANTINED_ITEMS, items.where("held_reason IS NOT NULL"))
            new_rows = new_rows_future.result()
            new_rows["batches"] = intake.to_ledger_batches(
                items, change.read(OPENED_PARTS), run_date
            )
            _append_to_ledger(workspace, change, new_rows)


def _validate_new_requests(workspace: Workspace) -> DataFrame:
    """Validate unprocessed requests and return all accepted requests, including those from earlier runs."""
    store = workspace.tables
    new_requests = workspace.input("intake_requests")
    for journal in (ACCEPTED_REQUESTS, REJECTED_REQUESTS):
        new_requests = store.not_yet_in(journal, new_requests, ["request_id"])
    validated = materialize(intake.check_requests(new_requests, workspace.ledger()))
    with store.transaction() as change:
        change.append(
            ACCEPTED_REQUESTS, validated.where("reason IS NULL").drop("reason")
        )
        change.append(REJECTED_REQUESTS, validated.where("reason IS NOT NULL"))
    return store.read(ACCEPTED_REQUESTS)


def _get_request_results(workspace: Workspace) -> DataFrame:
    accepted, rejected = (
        workspace.tables.read(journal)
        for journal in (ACCEPTED_REQUESTS, REJECTED_REQUESTS)
    )
    return rejected.unionByName(accepted, allowMissingColumns=True).selectExpr(
        "request_id", "project_id", "reason IS NULL AS accepted", "reason"
    )


def _create_orders(
    workspace: Workspace, change: Transaction, requests: DataFrame, run_date: date
) -> NewRows:
    """Create any missing orders, record them in the journal, and return them as new ledger rows."""
    pending_requests = workspace.tables.not_yet_in(
        OPENED_ORDERS, requests, ["request_id"]
    )
    orders = intake.open_orders(pending_requests, workspace.ledger().orders, run_date)
    change.append(OPENED_ORDERS, orders)
    return {"orders": intake.to_ledger_orders(orders)}


def _create_parts(
    workspace: Workspace, change: Transaction, requests: DataFrame, run_date: date
) -> NewRows:
    """Create any missing parts and orders, record them in the journals, and return them as new ledger rows."""
    new_rows = _create_orders(workspace, change, requests, run_date)
    pending_requests = workspace.tables.not_yet_in(
        OPENED_PARTS, requests, ["request_id"]
    )
    parts = intake.open_parts(
        pending_requests, change.read(OPENED_ORDERS), workspace.ledger().parts
    )
    change.append(OPENED_PARTS, parts)
    return new_rows | {"parts": intake.to_ledger_parts(parts)}


def _append_to_ledger(
    workspace: Workspace, change: Transaction, new_rows: NewRows
) -> None:
    """Append new rows to the ledger, and detach existing orphan rows whose foreign key matches a newly assigned id.

    Otherwise the orphans would be linked and billed to whichever client's request received that id. They stay in the
    ledger with a null foreign key, and the original value is recorded in the quarantine table.
    """
    ledger = workspace.ledger()
    pending = dict(new_rows)
    quarantine_entries = []
    for name, (parent, foreign_key) in _PARENT_REFERENCES.items():
        if parent not in new_rows:
            continue
        new_ids = new_rows[parent].select(
            F.col(PRIMARY_KEYS[parent]).alias(foreign_key)
        )
        orphans = materialize(
            getattr(ledger, name).join(new_ids, foreign_key, "left_semi")
        )
        if orphans.isEmpty():
            continue
        df = orphans.withColumn(foreign_key, lit(None).cast("bigint"))
        if name in pending:
            dtypes = dict(df.dtypes)
            inserts = pending.pop(name).select(
                *(F.col(col).cast(dtypes[col]) for col in new_rows[name].columns)
            )
            df = df.unionByName(inserts, allowMissingColumns=True)
        workspace.update_ledger(change, name, df)
        entry_exprs = (
            f"'{name}' AS table_name",
            f"{PRIMARY_KEYS[name]} AS row_id",
            f"{foreign_key} AS missing_id",
        )
        quarantine_entries.append(orphans.selectExpr(*entry_exprs))
    for name, df in pending.items():
        workspace.add_to_ledger(change, name, df)
    if quarantine_entries:
        change.append(DETACHED_ROWS, reduce(DataFrame.union, quarantine_entries))


def _read_intake_files(inbox: Inbox, method: str, done: DataFrame | None) -> DataFrame:
    """Parse files in the tasks that read them: scans into items with page counts, manifests into blocks of rows."""
    if method == DIGITAL:
        return materialize(intake.build_scan_items(*inbox.locate("scan", done=done)))
    manifests = inbox.files("manifest", done=done)
    return materialize(
        read_csv_files(manifests.select("request_id", "file_path", "file_bytes"))
    )


def _get_scan_targets(workspace: Workspace) -> DataFrame:
    return intake.resolve_scan_targets(
        workspace.tables.read(ITEMS), workspace.tables.read(ACCEPTED_REQUESTS)
    )


def _publish_scans(workspace: Workspace, change: Transaction, inbox: Inbox) -> None:
    targets = _get_scan_targets(workspace)
    change.replace(REDIRECTED_SCANS, find_redirected_files(targets.drop("size_bytes")))
    workspace.outbox.write_files(
        *inbox.locate("scan", only=workspace.outbox.unwritten(targets))
    )


def _publish_manifests(workspace: Workspace, change: Transaction) -> None:
    targets = intake.resolve_manifest_targets(workspace.tables.read(ACCEPTED_REQUESTS))
    change.replace(
        MANIFEST_LOCATIONS, targets.withColumn("location", sanitize_path("target_path"))
    )
    manifest_rows = intake.build_numbered_manifest_rows(
        workspace.tables.read(ITEMS), change.read(MANIFEST_LOCATIONS)
    )
    workspace.outbox.write_csv_files(manifest_rows)
