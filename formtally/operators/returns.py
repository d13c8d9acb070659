"""Returns processing: match vendor-returned records to batches, count them, and book the counts in the ledger.

A *booking* is a batch's new ``final_item_count`` together with the ``source_file`` it was counted from. Files are
ordered by name, and a later file's count overwrites an earlier one instead of adding to it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from formtally.functions.batches import batch_number
from formtally.functions.cells import find_batch_header, cell_at, header_index
from formtally.functions.forms import person_key
from formtally.functions.values import first_true_condition, null_to_empty, null_to_zero
from formtally.operators.counting import count_distinct_ids
from formtally.operators.joins import lookup_join, fetch_full_rows
from formtally.operators.ordered import with_window_aggregates, max_aggregate
from formtally.runtime import materialize
from formtally.sources.sheets import explode_rows, get_first_blocks

ACCEPTED = "accepted"
RETURN_COLUMNS = ("final_item_count", "return_date")


def _batch_error_reason(number_col: str) -> Column:
    return when(isnull(number_col), "malformed").otherwise("unknown")


def with_batch_name(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Add ``batch_number``, ``batch_name`` (the batch's original filename) and ``status`` columns.

    The status is 'named' on a match, 'unknown' if the batch is not in the ledger, or 'malformed' if ``batch_id``
    cannot be parsed as a number.
    """
    batch_names = batches.selectExpr(
        "idbatches AS batch_number",
        "original_filename AS batch_name",
        "'named' AS status",
    )
    joined = lookup_join(
        records.withColumn("batch_number", batch_number("batch_id")),
        batch_names,
        ["batch_number"],
    )
    status = coalesce("status", _batch_error_reason("batch_number"))
    return joined.select(
        *records.columns, "batch_number", "batch_name", status.alias("status")
    )


def with_batch_error(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Add a ``reason`` column: 'malformed' or 'unknown' if the record matches no batch, otherwise null.

    Invalid batch IDs are identified first, using only that column. There are usually few of them, in which case the
    wide records are flagged without a shuffle.
    """
    raw_id = null_to_empty("batch_id").alias("cell")
    distinct_ids = (
        records.select(raw_id).distinct().withColumn("idbatches", batch_number("cell"))
    )
    invalid_ids = distinct_ids.join(batches, "idbatches", "left_anti")
    reasons = materialize(
        invalid_ids.select("cell", _batch_error_reason("idbatches").alias("reason"))
    )
    return lookup_join(records.select("*", raw_id), reasons, ["cell"]).drop("cell")


def find_unmatched_records(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the full records that match no ledger batch, with the ``reason``."""
    return with_batch_error(records, batches).where("reason IS NOT NULL")


def get_distinct_matched_records(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the deduplicated full records that match a batch, with ``batch_number`` and ``batch_name``."""
    matched = with_batch_name(
        records.select("record_id", "batch_id").distinct(), batches
    ).where("status = 'named'")
    return fetch_full_rows(records, matched.drop("batch_id", "status"), "record_id")


def count_delivery_records(records: DataFrame) -> DataFrame:
    """Count distinct ``records`` per ``batch_number`` and ``source_file``."""
    parsed = records.withColumn("batch_number", batch_number("batch_id")).where(
        "batch_number IS NOT NULL"
    )
    return count_distinct_ids(
        parsed, "record_id", ["batch_number", "source_file"], {"records": lit(True)}
    )


def build_delivery_history(records: DataFrame) -> DataFrame:
    """Return each delivery's count, with the batch's previous delivery count and an ``is_latest`` flag."""
    history = with_window_aggregates(
        count_delivery_records(records),
        group=["batch_number"],
        order=["source_file"],
        before={"previous": max_aggregate(struct("source_file", "records"))},
        overall={"last_file": max_aggregate("source_file")},
    )
    return history.selectExpr(
        "batch_number",
        "source_file",
        "records",
        "previous.records AS previous_records",
        "source_file = last_file AS is_latest",
    )


def get_latest_deliveries(counts: DataFrame) -> DataFrame:
    """Return the latest row for each ``batch_id``, as ordered by ``source_file``."""
    latest = F.max(
        struct("source_file", *counts.drop("batch_id", "source_file").columns)
    )
    return (
        counts.groupBy("batch_id")
        .agg(latest.alias("last"))
        .select("batch_id", "last.*")
    )


def build_record_bookings(records: DataFrame) -> DataFrame:
    """Build a booking for every batch referenced by the keyed records, including batches missing from the ledger."""
    return get_latest_deliveries(
        count_delivery_records(records).toDF(
            "batch_id", "source_file", "final_item_count"
        )
    )


def count_booked_duplicates(records: DataFrame) -> DataFrame:
    """Return batches whose latest delivery has multiple forms for a person, counting the extra forms as ``records``."""
    forms = records.select(
        "record_id",
        batch_number("batch_id").alias("batch_id"),
        "source_file",
        person_key().alias("person"),
    )
    by_person = count_distinct_ids(
        forms, "record_id", ["batch_id", "source_file", "person"], {"forms": lit(True)}
    )
    duplicate_count = F.sum(when(isnotnull("person"), col("forms") - 1)).alias(
        "records"
    )
    return get_latest_deliveries(
        by_person.groupBy("batch_id", "source_file").agg(duplicate_count)
    ).where("records > 0")


def with_previous_count(
    bookings: DataFrame, batches: DataFrame, previous_bookings: DataFrame
) -> DataFrame:
    """Return the dated bookings of known batches, with each batch's count before that ``return_date``.

    The previous count comes from the ledger, unless an earlier run already booked the batch on the same day. Bookings
    unchanged since another day are excluded, so that their batches keep the actual return date.
    """
    stored_counts = batches.selectExpr(
        "idbatches AS batch_id", "final_item_count AS stored_count"
    )
    previous = previous_bookings.select("batch_id", struct("*").alias("earlier"))
    is_same_day = F.expr("earlier.return_date <=> return_date")
    is_unchanged = F.expr(
        """earlier.source_file <=> source_file
        AND earlier.final_item_count <=> final_item_count AND stored_count <=> final_item_count"""
    )
    previous_count = when(is_same_day, col("earlier.previous_count")).otherwise(
        col("stored_count")
    )
    matched = bookings.join(stored_counts, "batch_id").join(
        previous, "batch_id", "left"
    )
    return matched.where(is_same_day | ~is_unchanged).select(
        *bookings.columns, previous_count.alias("previous_count")
    )


def get_updated_batches(batches: DataFrame, bookings: DataFrame) -> DataFrame:
    """Apply dated ``bookings`` to the batch table and return only the updated rows."""
    updates = bookings.selectExpr("batch_id AS idbatches", *RETURN_COLUMNS)
    return (
        batches.drop(*RETURN_COLUMNS)
        .join(updates, "idbatches")
        .select(*batches.columns)
    )


def find_changed_returns(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the batches whose count or return date differs between two snapshots of the batch table."""
    old, new = (
        batches.select("idbatches", *RETURN_COLUMNS).toDF(
            "batch_id", f"{prefix}_count", f"{prefix}_return_date"
        )
        for prefix, batches in (("old", before), ("new", after))
    )
    return (
        old.join(new, "batch_id")
        .where("NOT (old_count <=> new_count AND old_return_date <=> new_return_date)")
        .select(
            "batch_id", "old_count", "new_count", "old_return_date", "new_return_date"
        )
    )


def _with_batch_column(workbooks: DataFrame) -> DataFrame:
    with_header = workbooks.withColumn("batch_column", find_batch_header("headers"))
    return with_header.withColumn(
        "batch_index", header_index("headers", col("batch_column"))
    )


def extract_batch_lists(workbooks: DataFrame) -> DataFrame:
    """Reduce workbook blocks to the fields needed for booking: ``readable``, ``batch_column`` and ``batch_ids``.

    ``batch_ids`` has one element per data row, which is null if the row has no batch number.
    """
    return (
        _with_batch_column(workbooks)
        .withColumns(
            {
                "readable": isnotnull("headers"),
                "batch_ids": transform(
                    "rows",
                    lambda row: batch_number(cell_at(row["cells"], "batch_index")),
                ),
            }
        )
        .drop("headers", "rows", "batch_index")
    )


def count_workbook_rows(batch_lists: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Count ``data_rows`` per workbook and ``batch_id`` from the batch lists."""
    rows = batch_lists.withColumn("batch_id", explode("batch_ids"))
    return rows.groupBy("file_path", *extra_group_cols, "batch_id").agg(
        count("*").alias("data_rows")
    )


def validate_workbooks(batch_lists: DataFrame, batches: DataFrame) -> DataFrame:
    """Validate each workbook's batch lists for booking. Any row without a known batch rejects the whole workbook."""
    known_batches = batches.selectExpr("idbatches AS batch_id", "true AS known")
    count_exprs = {
        "data_rows": col("data_rows"),
        "malformed_rows": when(isnull("batch_id"), col("data_rows")),
        "unknown_rows": when(isnotnull("batch_id") & isnull("known"), col("data_rows")),
    }
    totals = (
        lookup_join(count_workbook_rows(batch_lists), known_batches, ["batch_id"])
        .groupBy("file_path")
        .agg(*(F.sum(expr).alias(name) for name, expr in count_exprs.items()))
    )
    has_batch_column = isnotnull("batch_column")
    status = first_true_condition(
        {
            "unreadable": ~col("readable"),
            "no_batch_column": ~has_batch_column,
            "malformed_batch": col("malformed_rows") > 0,
            "unknown_batch": col("unknown_rows") > 0,
            ACCEPTED: lit(True),
        }
    )
    return (
        get_first_blocks(batch_lists)
        .join(totals, "file_path", "left")
        .select(
            "file_path",
            status.alias("status"),
            "batch_column",
            when(col("readable"), null_to_zero("data_rows")).alias("data_rows"),
            *(
                when(has_batch_column, null_to_zero(name)).alias(name)
                for name in ("malformed_rows", "unknown_rows")
            ),
        )
    )


def filter_accepted_rows(rows: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Keep only the rows from accepted workbooks."""
    return rows.join(
        validation_results.where(col("status") == ACCEPTED), "file_path", "left_semi"
    )


def get_rejected_workbooks(validation_results: DataFrame) -> DataFrame:
    """Return the validation results of rejected workbooks, with ``status`` renamed to ``reason``."""
    return validation_results.where(col("status") != ACCEPTED).withColumnRenamed(
        "status", "reason"
    )


def get_accepted_counts(
    batch_lists: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return the row count of each batch in each accepted workbook."""
    return filter_accepted_rows(
        count_workbook_rows(batch_lists), validation_results
    ).selectExpr(
        "batch_id", "file_path AS source_file", "data_rows AS final_item_count"
    )


def get_rows_with_batch_name(workbooks: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the data rows of accepted workbooks with ``batch_name``: the batch's original filename, or '' if null."""
    names = batches.select(
        col("idbatches").alias("batch_id"),
        null_to_empty("original_filename").alias("batch_name"),
    )
    batch_id = batch_number(cell_at("cells", "batch_index"))
    rows = (
        explode_rows(_with_batch_column(workbooks))
        .withColumn("batch_id", batch_id)
        .drop("batch_column", "batch_index")
    )
    return lookup_join(rows, names, ["batch_id"])
