"""Returns jobs: add batch names to the vendor's keyed records and workbooks, then count, book and deliver them.

Booking overwrites a batch's count in the ledger, so every job here is safe to rerun. Inputs may still include data
booked on earlier days; those batches keep their return dates. When several workbooks reference a batch, the last in
path order takes precedence, regardless of which job booked them or when.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, when

from formtally.functions.values import first_true_condition, is_yes
from formtally.layouts import FULL_FIELDS, QUALITY_FLAGS, RETURNS_LAYOUT, column_of
from formtally.operators import deliveries, quality, returns
from formtally.operators.geography import Geography
from formtally.operators.joins import lookup_join
from formtally.runtime import materialize
from formtally.sources.inbox import Inbox, open_inbox
from formtally.sources.sheets import (
    explode_non_empty_cells,
    get_first_blocks,
    read_workbooks,
)
from formtally.sources.store import TableStore, Transaction
from formtally.sources.tables import read_table
from formtally.workspace import DEFAULT_RUN_DATE, Workspace, load_current_ledger

BOOKINGS = "returns/bookings"
BOOKINGS_SCHEMA = """
    batch_id bigint, source_file string, final_item_count bigint, return_date date, previous_count bigint"""
BOOKED_WORKBOOKS = "returns/workbooks"
WORKBOOK_COUNTS = "returns/workbook_counts"
WORKBOOK_OUTCOMES = "returns/outcomes"
WORKBOOK_KEY = ["file_path", "modified_at"]
REGISTRATIONS_EXPORT = "exports/registrations"
UNMATCHED_RECORDS = "quarantine/records"
UNREADABLE_WORKBOOKS = "quarantine/unreadable_workbooks"
REJECTED_WORKBOOKS = "quarantine/workbooks"
REJECTED_GENERAL_WORKBOOKS = "quarantine/general_workbooks"
REJECTED_REGISTRATION_WORKBOOKS = "quarantine/registration_workbooks"
UNCHECKED_WORKBOOKS = "quarantine/unchecked_workbooks"
WORKBOOK_QUALITY_REPORT = "reports/workbook_quality"


def attach_batch_name(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Add the original batch name to each keyed record, and quarantine records with no matching batch."""
    workspace = Workspace(spark, data_dir, output_root)
    records = workspace.input("keyed_records")
    batches = workspace.ledger().batches
    workspace.tables.replace(
        UNMATCHED_RECORDS, returns.find_unmatched_records(records, batches)
    )
    return returns.with_batch_name(
        records.select("record_id", "batch_id"), batches
    ).drop("batch_id")


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keyed records by batch and delivery, and show how later deliveries changed each count."""
    return returns.build_delivery_history(read_table(spark, data_dir, "keyed_records"))


def record_returns(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Merge the counts of all keyed records into the batch table, and return the table as stored."""
    workspace = Workspace(spark, data_dir, output_root)
    updated_batches = book_keyed_records(workspace, run_date).selectExpr(
        "batch_id AS idbatches", "true AS updated"
    )
    return (
        workspace.ledger()
        .batches.join(updated_batches, "idbatches", "left")
        .fillna(False, ["updated"])
    )


def export_keyed_records(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Export keyed records with batch names and quality flags as one CSV dataset in the 69-column returns layout.

    Records are deduplicated, and those with no matching batch are quarantined. Returns the export as read from storage.
    """
    workspace = Workspace(spark, data_dir, output_root)
    records = workspace.input("keyed_records")
    batches = workspace.ledger().batches
    export = deliveries.build_keyed_registrations(
        records, batches, Geography(workspace.input("geo_lines"))
    )
    with workspace.tables.transaction() as txn:
        txn.replace(REGISTRATIONS_EXPORT, export, "csv")
        txn.replace(UNMATCHED_RECORDS, returns.find_unmatched_records(records, batches))
    return workspace.tables.read(REGISTRATIONS_EXPORT).toDF(
        *map(column_of, RETURNS_LAYOUT)
    )


def workbook_cells(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Read all returned workbooks, regardless of headers, into one table of text cells; quarantine unreadable files."""
    workspace = Workspace(spark, data_dir, output_root)
    workbooks = _decode_workbooks(workspace.inbox(folder).files("workbook"))
    workspace.tables.replace(
        UNREADABLE_WORKBOOKS,
        get_first_blocks(workbooks).where("headers IS NULL").drop("headers"),
    )
    return explode_non_empty_cells(workbooks)


def workbook_checks(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Detect each returned workbook's batch column and validate the workbook for booking."""
    batch_lists = read_batch_lists(open_inbox(spark, data_dir, folder))
    return returns.validate_workbooks(
        batch_lists, load_current_ledger(spark, data_dir, output_root).batches
    )


def returns_book_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Validate the returned workbooks, count their records by batch and merge the counts into the ledger.

    Workbooks booked on another day are skipped unless they have been modified. Rejected workbooks are retried.
    """
    workspace = Workspace(spark, data_dir, output_root)
    batch_lists = read_batch_lists(
        workspace.inbox(folder),
        get_workbooks_booked_on_other_days(workspace.tables, run_date),
    )
    return book_workbooks(workspace, batch_lists, run_date).selectExpr(
        "batch_id",
        "source_file AS file_path",
        "final_item_count",
        "previous_count",
        "return_date",
    )


def returns_general_export(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Book the non-registration workbooks, and deliver each as CSV with the batch name as the first column."""
    workspace = Workspace(spark, data_dir, output_root)
    general_files = (
        workspace.inbox(folder).files("workbook").where(~is_yes("vr_answer"))
    )
    accepted_blocks = _book_for_delivery(
        workspace, general_files, run_date, REJECTED_GENERAL_WORKBOOKS
    )
    return _deliver_general(workspace, accepted_blocks)


def returns_registration_export(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Book the registration workbooks, run quality checks and deliver each as a CSV file in the returns layout.

    Extra columns are appended after the layout's 69 columns. A workbook missing a column required for the checks is
    still booked, but is quarantined instead of delivered.
    """
    workspace = Workspace(spark, data_dir, output_root)
    registration_files = (
        workspace.inbox(folder).files("workbook").where(is_yes("vr_answer"))
    )
    accepted_blocks = _book_for_delivery(
        workspace, registration_files, run_date, REJECTED_REGISTRATION_WORKBOOKS
    )
    with workspace.tables.transaction() as txn:
        checked_rows = _deliver_registrations(workspace, txn, accepted_blocks)
    return checked_rows.select(
        "file_path",
        "row_no",
        "batch_number",
        "batch_name",
        *FULL_FIELDS.values(),
        *QUALITY_FLAGS,
    )


def returns_all_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Book registration and general workbooks in one ledger, deliver them by type, and return each one's outcome.

    The status is 'delivered', 'unchecked' for booked registrations missing a column required for quality checks, or
    the rejection reason. Delivered row and column counts are read back from the written files. Workbooks successfully
    processed on another day ('delivered' or 'unchecked') are skipped unless they have been modified.
    """
    workspace = Workspace(spark, data_dir, output_root)
    store, done = workspace.tables, None
    if WORKBOOK_OUTCOMES in store:
        done = (
            store.read(WORKBOOK_OUTCOMES)
            .where(col("settled_on") != run_date)
            .select(*WORKBOOK_KEY)
        )
    files = (
        workspace.inbox(folder)
        .files("workbook", done=done)
        .withColumn("is_registration", is_yes("vr_answer"))
    )
    workbooks = materialize(
        read_workbooks(files.select(*WORKBOOK_KEY, "is_registration", "file_bytes"))
    )
    with store.transaction() as txn:
        batch_lists = materialize(returns.extract_batch_lists(workbooks))
        checks, _ = _validate_and_book(
            workspace, txn, batch_lists, run_date, REJECTED_WORKBOOKS
        )

    accepted_blocks = returns.filter_accepted_rows(workbooks, checks)
    with store.transaction() as txn:
        _deliver_general(workspace, accepted_blocks.where("NOT is_registration"))
        _deliver_registrations(workspace, txn, accepted_blocks.where("is_registration"))
        outcomes = _get_workbook_outcomes(
            workspace,
            txn,
            get_first_blocks(batch_lists).join(checks, "file_path"),
            run_date,
        )
        txn.upsert(WORKBOOK_OUTCOMES, outcomes, "file_path")

    booked_totals = (
        store.read(BOOKINGS)
        .groupBy(col("source_file").alias("file_path"))
        .agg(
            count("*").alias("booked_batches"),
            F.sum("final_item_count").alias("booked_records"),
        )
    )
    return (
        store.read(WORKBOOK_OUTCOMES)
        .join(booked_totals, "file_path", "left")
        .fillna(0, booked_totals.columns)
        .select(
            "file_path",
            "kind",
            "status",
            "booked_batches",
            "booked_records",
            "delivered_rows",
            "delivered_columns",
            "included",
            "valid",
        )
    )


def read_batch_lists(inbox: Inbox, done: DataFrame | None = None) -> DataFrame:
    """Decode all workbooks not listed in ``done`` and extract their batch ids."""
    files = inbox.files("workbook", done=done).select(*WORKBOOK_KEY, "file_bytes")
    return materialize(returns.extract_batch_lists(read_workbooks(files)))


def get_workbooks_booked_on_other_days(
    store: TableStore, run_date: date
) -> DataFrame | None:
    """Return the keys of workbooks that a run on ``run_date`` can skip, or None if none has ever been booked."""
    if BOOKED_WORKBOOKS not in store:
        return None
    return (
        store.read(BOOKED_WORKBOOKS)
        .where(col("booked_on") != run_date)
        .select(*WORKBOOK_KEY)
    )


def book_keyed_records(workspace: Workspace, run_date: date) -> DataFrame:
    """Book the keyed records, quarantine those with no matching batch, and return the bookings."""
    store = workspace.tables
    records = workspace.input("keyed_records")
    bookings = returns.build_record_bookings(records).withColumn(
        "return_date", lit(run_date)
    )
    with store.transaction() as txn:
        txn.replace(
            UNMATCHED_RECORDS,
            returns.find_unmatched_records(records, store.read("batches")),
        )
        return write_bookings(workspace, txn, bookings)


def book_workbooks(
    workspace: Workspace, batch_lists: DataFrame, run_date: date
) -> DataFrame:
    """Book the valid workbooks from their ``batch_lists``, quarantine the rest, and return the bookings."""
    with workspace.tables.transaction() as txn:
        checks, bookings = _validate_and_book(
            workspace, txn, batch_lists, run_date, REJECTED_WORKBOOKS
        )
        booked_files = returns.filter_accepted_rows(
            get_first_blocks(batch_lists).select(*WORKBOOK_KEY), checks
        )
        txn.append_new(
            BOOKED_WORKBOOKS,
            booked_files.withColumn("booked_on", lit(run_date)),
            WORKBOOK_KEY,
        )
    return bookings


def write_bookings(
    workspace: Workspace, txn: Transaction, bookings: DataFrame
) -> DataFrame:
    """Write the dated ``bookings`` of known batches to ledger and journal; return them with their previous counts."""
    batches = workspace.ledger().batches
    journal = workspace.tables.read(BOOKINGS, BOOKINGS_SCHEMA)
    journal_entries = materialize(
        returns.with_previous_count(bookings, batches, journal)
    )
    txn.exchange(BOOKINGS, journal_entries.select("batch_id"), journal_entries)
    workspace.update_ledger(
        txn, "batches", returns.get_updated_batches(batches, journal_entries)
    )
    return journal_entries


def _decode_workbooks(files: DataFrame) -> DataFrame:
    return materialize(read_workbooks(files.select("file_path", "file_bytes")))


def _book_for_delivery(
    workspace: Workspace, files: DataFrame, run_date: date, quarantine_table: str
) -> DataFrame:
    """Book the valid workbooks in ``files`` and return their blocks."""
    workbooks = _decode_workbooks(files)
    batch_lists = materialize(returns.extract_batch_lists(workbooks))
    with workspace.tables.transaction() as txn:
        checks, _ = _validate_and_book(
            workspace, txn, batch_lists, run_date, quarantine_table
        )
    return returns.filter_accepted_rows(workbooks, checks)


def _validate_and_book(
    workspace: Workspace,
    txn: Transaction,
    batch_lists: DataFrame,
    run_date: date,
    quarantine_table: str,
) -> tuple[DataFrame, DataFrame]:
    """Book the valid workbooks and quarantine the rest; return all validation results and the bookings.

    For each batch that these workbooks reference, or previously referenced, counts from workbooks accepted in earlier
    runs are also considered when selecting the latest delivery.
    """
    store = workspace.tables
    checks = materialize(
        returns.validate_workbooks(batch_lists, workspace.ledger().batches)
    )
    paths = checks.selectExpr("file_path AS source_file")
    counts = returns.get_accepted_counts(batch_lists, checks)
    txn.replace(quarantine_table, returns.get_rejected_workbooks(checks))
    txn.exchange(WORKBOOK_COUNTS, paths, counts)
    if WORKBOOK_COUNTS in store:
        affected_batch_ids = (
            counts.unionByName(store.matching(WORKBOOK_COUNTS, paths))
            .select("batch_id")
            .distinct()
        )
        counts = lookup_join(
            txn.read(WORKBOOK_COUNTS),
            materialize(affected_batch_ids),
            ["batch_id"],
            "left_semi",
        )
    bookings = returns.get_latest_deliveries(counts).withColumn(
        "return_date", lit(run_date)
    )
    return checks, write_bookings(workspace, txn, bookings)


def _deliver_general(workspace: Workspace, blocks: DataFrame) -> DataFrame:
    """Write the delivery files for accepted general workbooks and return their rows."""
    rows = deliveries.to_general_delivery_rows(
        returns.get_rows_with_batch_name(blocks, workspace.ledger().batches)
    )
    files = get_first_blocks(blocks).select("file_path", deliveries.general_headers())
    workspace.outbox.write_csv_files(deliveries.build_delivery_lines(files, rows))
    return rows


def _deliver_registrations(
    workspace: Workspace, txn: Transaction, blocks: DataFrame
) -> DataFrame:
    """Write delivery files and quality reports for accepted workbooks that can be checked; return the checked rows."""
    checkable_blocks = deliveries.filter_checkable_blocks(blocks)
    paths = get_first_blocks(blocks).select("file_path")
    rows = returns.get_rows_with_batch_name(
        checkable_blocks, workspace.ledger().batches
    ).withColumnRenamed("batch_id", "batch_number")
    checked_rows = materialize(
        deliveries.run_quality_checks(rows, Geography(workspace.input("geo_lines")))
    )
    unchecked_files = deliveries.find_uncheckable_files(blocks).select(
        "file_path", "reason", "missing_headers"
    )
    txn.exchange(UNCHECKED_WORKBOOKS, paths, unchecked_files)
    txn.exchange(
        WORKBOOK_QUALITY_REPORT,
        paths,
        quality.build_file_report_lines(
            get_first_blocks(checkable_blocks), checked_rows
        ),
    )

    headers = concat(deliveries.header_array(RETURNS_LAYOUT), "extra_headers")
    cells = concat(
        deliveries.layout_cells(RETURNS_LAYOUT, checked_rows.columns), "extra_cells"
    )
    workspace.outbox.write_csv_files(
        deliveries.build_delivery_lines(
            get_first_blocks(checkable_blocks).withColumn("headers", headers),
            checked_rows.withColumn("cells", cells),
        )
    )
    return checked_rows


def _get_workbook_outcomes(
    workspace: Workspace, txn: Transaction, files: DataFrame, run_date: date
) -> DataFrame:
    """Return the outcome of each validated workbook in ``files``. Call this after the delivery files are written."""
    unchecked_files = txn.read(UNCHECKED_WORKBOOKS).selectExpr(
        "file_path", "true AS is_unchecked"
    )
    is_booked = col("status") == returns.ACCEPTED
    is_registration = col("is_registration")
    delivery_status = first_true_condition(
        {"unchecked": is_registration & col("is_unchecked"), "delivered": lit(True)}
    )
    outcomes = materialize(
        files.join(unchecked_files, "file_path", "left").select(
            *WORKBOOK_KEY,
            when(is_registration, "registration").otherwise("general").alias("kind"),
            when(is_booked, delivery_status).otherwise(col("status")).alias("status"),
            when(is_booked, lit(run_date)).alias("settled_on"),
        )
    )
    delivered_files = outcomes.where("status = 'delivered'").select(
        "file_path", "kind", deliveries.delivery_path()
    )
    sizes = workspace.outbox.measure_csv_files(delivered_files).withColumnsRenamed(
        {"data_rows": "delivered_rows", "columns": "delivered_columns"}
    )
    reports = quality.collect_report_lines(
        txn.read(WORKBOOK_QUALITY_REPORT), "file_path"
    )
    details = sizes.join(
        reports.withColumn("kind", lit("registration")), ["file_path", "kind"], "left"
    )
    return outcomes.join(details.drop("kind"), "file_path", "left")
