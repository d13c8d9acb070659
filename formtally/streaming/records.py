"""Streaming jobs for keyed records. Each record is counted exactly once, even if it is duplicated or arrives late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from formtally.functions.batches import batch_number
from formtally.functions.values import (
    is_yes,
    to_money,
    null_to_empty,
    null_to_zero,
    to_utc_date,
)
from formtally.ledger import Ledger
from formtally.operators import billing, counting, quality, returns
from formtally.operators.joins import lookup_join, deduplicate_by_id, fetch_full_rows
from formtally.plans.geography import read_geography
from formtally.runtime import materialize
from formtally.sources.store import TableStore, Transaction
from formtally.streaming.runner import AVAILABLE_NOW, ApplyBatch, Pace, run_stream
from formtally.workspace import Workspace

LANDED_RECORDS = "live/records"
QUARANTINED_RECORDS = "quarantine/live_records"
LANDING_SCHEMA = "record_id bigint, source_file string, sent_date date, batch_number bigint, batch_name string"

QUALITY_BY_DAY = "live/quality_by_day"
QUALITY_SCHEMA = """
    sent_date date, checker string, records bigint, bad_images bigint, with_state bigint, state_exists bigint,
    zip_in_state bigint"""

BATCH_COUNTS = "live/batch_counts"
CHARGED_COUNTS = "live/charged_counts"
COUNTS_SCHEMA = (
    "batch_id bigint, source_file string, final_item_count bigint, return_date date"
)

CLIENT_CHARGES = "live/client_charges"
CHARGES_SCHEMA = "client_id bigint, batches bigint, records bigint, total decimal(38,2)"


def stream_record_landing(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest deduplicated keyed records with their batch name, and quarantine those without a known batch.

    Routing uses only two columns, so full records are shuffled and written only once.
    """
    workspace = Workspace(spark, data_dir, output_root)
    store = workspace.tables

    def ingest_records(records_df: DataFrame, txn: Transaction) -> None:
        dated_df = records_df.withColumn("sent_date", to_utc_date("sent_at"))
        keys_df = _deduplicate_across_micro_batches(
            workspace, "record_landing", records_df.select("record_id", "batch_id"), txn
        )
        batches_df = store.matching(
            "batches", keys_df.select(batch_number("batch_id").alias("idbatches"))
        )
        status_df = materialize(
            returns.with_batch_name(keys_df, batches_df).drop("batch_id").distinct()
        )
        txn.append(
            LANDED_RECORDS,
            fetch_full_rows(
                dated_df,
                status_df.where("status = 'named'").drop("status"),
                "record_id",
            ),
        )
        rejected_df = materialize(
            status_df.where("status != 'named'").withColumnRenamed("status", "reason")
        )
        txn.append(
            QUARANTINED_RECORDS,
            deduplicate_by_id(
                lookup_join(dated_df, rejected_df, ["record_id"], "inner"), "record_id"
            ),
        )

    run_stream(
        workspace,
        "record_landing",
        pace.read(workspace, "keyed_records"),
        ingest_records,
        pace,
    )
    landed_df, quarantined_df = (
        store.read(table, LANDING_SCHEMA).select(
            "record_id",
            "source_file",
            "sent_date",
            "batch_number",
            "batch_name",
            lit(label).alias("destination"),
        )
        for table, label in (
            (LANDED_RECORDS, "landed"),
            (QUARANTINED_RECORDS, "quarantine"),
        )
    )
    return landed_df.union(quarantined_df)


def stream_qc_by_day(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally aggregate the vendor's quality metrics by sent date and checker."""
    workspace = Workspace(spark, data_dir, output_root)
    store = workspace.tables
    group_columns = ["sent_date", "checker"]
    metrics = {
        "records": lit(True),
        "bad_images": col("is_bad"),
        "with_state": col("has_state"),
        "state_exists": col("state_exists"),
        "zip_in_state": col("zip_in_state"),
    }

    def upsert_quality_metrics(records_df: DataFrame, txn: Transaction) -> None:
        checked_df = quality.with_state_checks(
            records_df, read_geography(spark, data_dir)
        )
        existing_df = store.matching(
            QUALITY_BY_DAY, records_df.select("sent_date"), QUALITY_SCHEMA
        )
        counts_df = existing_df.unionByName(
            counting.count_distinct_ids(checked_df, "record_id", group_columns, metrics)
        )
        totals_df = counts_df.groupBy(*group_columns).agg(
            *(F.sum(name).alias(name) for name in metrics)
        )
        txn.upsert(QUALITY_BY_DAY, totals_df, "sent_date")

    stream_df = (
        pace.read(workspace, "keyed_records")
        .where("sent_at IS NOT NULL")
        .select(
            "record_id",
            to_utc_date("sent_at").alias("sent_date"),
            null_to_empty("qc_i").alias("checker"),
            is_yes("badimage").alias("is_bad"),
            "currentstate",
            "currentzip",
        )
    )
    _run_deduplicated_stream(
        workspace, "quality_by_day", stream_df, upsert_quality_metrics, pace
    )
    return store.read(QUALITY_BY_DAY, QUALITY_SCHEMA)


def stream_returns_upsert(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each batch's final count into the ledger. Later deliveries supersede earlier ones."""
    workspace = Workspace(spark, data_dir, output_root)
    store = workspace.tables

    def upsert_batch_counts(records_df: DataFrame, txn: Transaction) -> None:
        counts_df = _update_batch_counts(
            store.matching(BATCH_COUNTS, records_df.select("batch_id"), COUNTS_SCHEMA),
            records_df,
        )
        txn.exchange(BATCH_COUNTS, counts_df.select("batch_id"), counts_df)
        keys_df = counts_df.selectExpr("batch_id AS idbatches")
        txn.exchange(
            "batches",
            keys_df,
            returns.get_updated_batches(store.matching("batches", keys_df), counts_df),
        )

    _run_deduplicated_stream(
        workspace,
        "returns_upsert",
        _stream_batch_records(workspace, pace),
        upsert_batch_counts,
        pace,
    )
    batch_ids_df = store.read("batches").selectExpr("idbatches AS batch_id")
    return store.read(BATCH_COUNTS, COUNTS_SCHEMA).join(
        batch_ids_df, "batch_id", "left_semi"
    )


def stream_client_charges(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update each client's charges for newly keyed records, reversing charges superseded by a corrected delivery.

    A micro-batch updates only the batches it references: their previous charges are reversed and new ones added.
    """
    workspace = Workspace(spark, data_dir, output_root)
    store = workspace.tables

    def upsert_charges(records_df: DataFrame, txn: Transaction) -> None:
        schema = f"{COUNTS_SCHEMA}, client_id bigint, rate decimal(4,2)"
        existing_df = store.matching(
            CHARGED_COUNTS, records_df.select("batch_id"), schema
        )
        counts_df = _update_batch_counts(existing_df, records_df)
        ledger = _filter_ledger_by_batches(store, counts_df)
        prices_df = billing.build_invoice_lines(
            ledger.batches, billing.get_billable_parts(ledger)
        )
        updated_df = materialize(
            counts_df.join(
                prices_df.select("batch_id", "client_id", "rate"), "batch_id"
            )
        )
        txn.exchange(CHARGED_COUNTS, counts_df.select("batch_id"), updated_df)

        entries_df = updated_df.withColumn("sign", lit(1)).unionByName(
            existing_df.withColumn("sign", lit(-1))
        )
        signed_count = col("sign") * col("final_item_count")
        deltas_df = entries_df.select(
            "client_id", "sign", signed_count, signed_count * col("rate")
        )
        balances_df = store.matching(
            CLIENT_CHARGES, entries_df.select("client_id"), CHARGES_SCHEMA
        )
        totals_df = (
            balances_df.union(deltas_df)
            .groupBy("client_id")
            .agg(
                F.sum("batches").alias("batches"),
                F.sum("records").alias("records"),
                to_money(null_to_zero(F.sum("total"))).alias("total"),
            )
        )
        txn.upsert(CLIENT_CHARGES, totals_df, "client_id")

    _run_deduplicated_stream(
        workspace,
        "client_charges",
        _stream_batch_records(workspace, pace),
        upsert_charges,
        pace,
    )
    return store.read(CLIENT_CHARGES, CHARGES_SCHEMA)


def _filter_ledger_by_batches(store: TableStore, counts: DataFrame) -> Ledger:
    """Return a ledger limited to the batches in ``counts`` and the rows they reference through foreign keys."""
    tables = {"counts": counts}
    for table, child_table, key_expr in (
        ("batches", "counts", "batch_id AS idbatches"),
        ("parts", "batches", "parts_idparts AS idpieces"),
        ("types", "parts", "types_idtypes AS idtypes"),
        ("orders", "parts", "orders_idorders AS idorders"),
        ("projects", "orders", "projects_idprojects AS idprojects"),
        ("clients", "projects", "clients_idclients AS idclients"),
    ):
        tables[table] = materialize(
            store.matching(table, tables[child_table].selectExpr(key_expr))
        )
    return Ledger(tables.get)


def _run_deduplicated_stream(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    apply_batch: ApplyBatch,
    pace: Pace,
) -> None:
    """Run a stream, deduplicating across micro-batches. ``apply_batch`` must handle duplicates within a micro-batch."""

    def process_new_records(records_df: DataFrame, txn: Transaction) -> None:
        apply_batch(
            _deduplicate_across_micro_batches(workspace, name, records_df, txn), txn
        )

    run_stream(workspace, name, stream, process_new_records, pace)


def _deduplicate_across_micro_batches(
    workspace: Workspace, name: str, micro_batch_df: DataFrame, txn: Transaction
) -> DataFrame:
    """Return the records not seen in earlier micro-batches of stream ``name``, and persist their ids in ``txn``."""
    seen_ids_table = f"live/seen_ids/{name}"
    records_df = materialize(micro_batch_df)
    incoming_bitmap_df = counting.build_id_bitmap(records_df, "record_id")
    if seen_ids_table not in workspace.tables:
        txn.upsert(seen_ids_table, incoming_bitmap_df, "word")
        return records_df
    seen_bitmap_df = materialize(
        workspace.tables.matching(seen_ids_table, incoming_bitmap_df.select("word"))
    )
    txn.upsert(
        seen_ids_table,
        counting.union_bitmaps(seen_bitmap_df, incoming_bitmap_df),
        "word",
    )
    return counting.exclude_ids(records_df, "record_id", seen_bitmap_df)


def _stream_batch_records(workspace: Workspace, pace: Pace) -> DataFrame:
    """Return the stream of keyed records that have a parseable batch id."""
    records_df = pace.read(workspace, "keyed_records").select(
        "record_id",
        batch_number("batch_id").alias("batch_id"),
        "source_file",
        to_utc_date("sent_at").alias("return_date"),
    )
    return records_df.where("batch_id IS NOT NULL")


def _update_batch_counts(before: DataFrame, new_records_df: DataFrame) -> DataFrame:
    """Return updated counts for the batches in ``new_records_df``, given their stored counts in ``before``.

    Records from the stored source file increment its count, records from a later file replace it, and records from
    an earlier file are ignored. Only the latest file per batch therefore needs to be kept in state.
    """
    group_columns = ["batch_id", "source_file", "return_date"]
    incoming_df = counting.count_distinct_ids(
        new_records_df, "record_id", group_columns, {"final_item_count": lit(True)}
    )
    file_counts_df = (
        incoming_df.unionByName(before.select(*incoming_df.columns))
        .groupBy("batch_id", "source_file")
        .agg(
            F.sum("final_item_count").alias("final_item_count"),
            F.max("return_date").alias("return_date"),
        )
    )
    return materialize(returns.get_latest_deliveries(file_counts_df))
