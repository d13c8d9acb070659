"""Streaming jobs for inbox files: ingest returned workbooks, assign batch ids to scans, match uploads to requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, isnull, lit, struct, when

from formtally.functions.values import first_true_condition, null_to_zero, to_utc_date
from formtally.ledger import Ledger
from formtally.operators import intake, returns
from formtally.operators.joins import lookup_join
from formtally.operators.ordered import with_window_aggregates, total
from formtally.operators.projects import get_next_batch_ids, with_id_taken_flag
from formtally.runtime import materialize, get_parallelism
from formtally.sources.sheets import read_workbooks
from formtally.sources.store import TableStore, Transaction
from formtally.streaming.runner import AVAILABLE_NOW, Pace, run_stream
from formtally.workspace import Workspace

WORKBOOK_COUNTS = "live/workbook_counts"
WORKBOOK_SCHEMA = "batch_id bigint, workbooks bigint, file_path string, final_item_count bigint, return_date date"
QUARANTINED_WORKBOOKS = "quarantine/live_workbooks"

NUMBERED_SCANS = "live/scans"
SCANS_SCHEMA = "file_path string, request_id bigint, project_id bigint, batch_id bigint"
SCAN_COUNTERS = "live/scan_counters"
COUNTERS_SCHEMA = "project_id bigint, first_id bigint, scans bigint"
COLLIDING_SCANS = "quarantine/live_scans"
SCAN_REQUESTS = "live/scan_requests"
REQUESTS_SCHEMA = "request_id bigint, client_id bigint, project_id bigint"
UNREQUESTED_SCANS = "quarantine/live_unrequested_scans"
UNREQUESTED_SCHEMA = "file_path string, request_id bigint, modified_at timestamp"

UPLOAD_STATUS = "live/upload_status"
STATUS_SCHEMA = """
    request_id bigint, status string, files bigint, size_bytes bigint, late_files bigint, is_requested boolean,
    requested_at timestamp"""
EARLY_UPLOADS = "live/early_uploads"
EARLY_SCHEMA = "request_id bigint, modified_at timestamp"


def stream_workbook_returns(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update batch counts as returned workbooks arrive. The workbook whose path sorts last takes precedence."""
    workspace = Workspace(spark, data_dir, output_root)
    store = workspace.tables

    def upsert_workbook_counts(micro_batch_df: DataFrame, txn: Transaction) -> None:
        batch_lists_df = materialize(micro_batch_df)
        batches_df = materialize(
            store.matching(
                "batches",
                batch_lists_df.select(explode("batch_ids").alias("idbatches")),
            )
        )
        checks_df = materialize(returns.validate_workbooks(batch_lists_df, batches_df))
        txn.append(QUARANTINED_WORKBOOKS, returns.get_rejected_workbooks(checks_df))

        incoming_df = returns.filter_accepted_rows(
            returns.count_workbook_rows(batch_lists_df, "return_date"), checks_df
        ).selectExpr(
            "batch_id",
            "1L AS workbooks",
            "file_path",
            "data_rows AS final_item_count",
            "return_date",
        )
        existing_df = store.matching(
            WORKBOOK_COUNTS, incoming_df.select("batch_id"), WORKBOOK_SCHEMA
        )
        latest = F.max(struct("file_path", "final_item_count", "return_date")).alias(
            "last"
        )
        merged_df = (
            existing_df.unionByName(incoming_df)
            .groupBy("batch_id")
            .agg(F.sum("workbooks").alias("workbooks"), latest)
        )
        counts_df = materialize(merged_df.select("batch_id", "workbooks", "last.*"))
        txn.exchange(WORKBOOK_COUNTS, counts_df.select("batch_id"), counts_df)
        txn.exchange(
            "batches",
            counts_df.selectExpr("batch_id AS idbatches"),
            returns.get_updated_batches(batches_df, counts_df),
        )

    files_df = pace.read(workspace, "inbox_files").where("file_kind = 'workbook'")
    dated_df = files_df.select(
        "file_path", to_utc_date("modified_at").alias("return_date"), "file_bytes"
    )
    # Repartition first: a micro-batch has few input files, and decoding a workbook costs far more than shuffling it.
    decoded_df = read_workbooks(
        dated_df.repartition(get_parallelism(spark), "file_path")
    )
    run_stream(
        workspace,
        "workbook_returns",
        returns.extract_batch_lists(decoded_df),
        upsert_workbook_counts,
        pace,
    )
    return store.read(WORKBOOK_COUNTS, WORKBOOK_SCHEMA)


def stream_scan_numbering(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Assign sequential batch ids to scans as they are uploaded, without gaps or reuse across restarts.

    Each project has a persisted counter that is committed atomically with its numbered scans. The ids are stored
    in a separate table, so do not run both this job and the batch intake against the same ledger.
    Scans without a valid digital request are quarantined, then assigned ids once such a request arrives.
    """
    workspace = Workspace(spark, data_dir, output_root)
    store = workspace.tables
    file_columns = ["file_path", "request_id", "modified_at"]

    def assign_batch_ids(micro_batch_df: DataFrame, txn: Transaction) -> None:
        events_df = materialize(micro_batch_df)
        new_requests_df = _get_valid_digital_requests(
            store, events_df.where("file_path IS NULL")
        )
        txn.exchange(
            SCAN_REQUESTS, new_requests_df.select("request_id"), new_requests_df
        )
        uploads_df = events_df.where("file_path IS NOT NULL").select(*file_columns)
        existing_df = store.matching(
            SCAN_REQUESTS, uploads_df.select("request_id"), REQUESTS_SCHEMA
        )
        requests_df = materialize(
            existing_df.join(new_requests_df, "request_id", "left_anti").unionByName(
                new_requests_df
            )
        )
        retry_df = store.matching(
            UNREQUESTED_SCANS, new_requests_df.select("request_id"), UNREQUESTED_SCHEMA
        )
        unmatched_df = lookup_join(uploads_df, requests_df, ["request_id"], "left_anti")
        txn.exchange(
            UNREQUESTED_SCANS, new_requests_df.select("request_id"), unmatched_df
        )

        matched_df = materialize(
            lookup_join(
                uploads_df.unionByName(retry_df), requests_df, ["request_id"], "inner"
            )
        )
        with_counters_df = lookup_join(
            matched_df, _load_scan_counters(store, matched_df), ["project_id"]
        )
        ranked_df = with_window_aggregates(
            with_counters_df,
            ["project_id"],
            ["modified_at", "file_path"],
            {"earlier": total(lit(1))},
        )
        numbered_df = materialize(
            ranked_df.selectExpr("*", "try_add(first_id, scans + earlier) AS batch_id")
        )
        output_df = numbered_df.select(
            "file_path", "request_id", "project_id", "batch_id"
        )
        counters_df = numbered_df.groupBy("project_id", "first_id").agg(
            expr("max(scans + earlier + 1)").alias("scans")
        )
        txn.append(NUMBERED_SCANS, output_df)
        reason = first_true_condition(
            {"id_overflow": isnull("batch_id"), "id_taken": col("taken")}
        )
        collisions_df = store.matching(
            "batches", output_df.selectExpr("batch_id AS idbatches")
        )
        checked_df = with_id_taken_flag(output_df, "batch_id", collisions_df).select(
            *output_df.columns, reason.alias("reason")
        )
        txn.append(COLLIDING_SCANS, checked_df.where("reason IS NOT NULL"))
        txn.upsert(SCAN_COUNTERS, counters_df, "project_id")

    files_df = (
        pace.read(workspace, "inbox_files")
        .where("file_kind = 'scan'")
        .select(*file_columns)
    )
    stream_df = files_df.unionByName(
        pace.read(workspace, "intake_requests"), allowMissingColumns=True
    )
    run_stream(workspace, "scan_numbering", stream_df, assign_batch_ids, pace)
    scans_df = store.read(NUMBERED_SCANS, SCANS_SCHEMA)
    return lookup_join(
        scans_df, store.read(SCAN_COUNTERS, COUNTERS_SCHEMA), ["project_id"], "inner"
    ).selectExpr(
        *scans_df.columns, "first_id", "try_add(first_id, scans - 1) AS last_id"
    )


def stream_upload_matching(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Match uploads to requests as both arrive, reporting requests without files, orphaned files and late uploads.

    Either side may arrive first, with unbounded delay. Per-file state is retained only until the request arrives.
    """
    workspace = Workspace(spark, data_dir, output_root)
    store = workspace.tables
    requests_df = pace.read(workspace, "intake_requests").selectExpr(
        "request_id", "true AS is_requested", "requested_at"
    )
    uploads_df = (
        pace.read(workspace, "inbox_files")
        .where("file_kind IN ('scan', 'manifest') AND request_id IS NOT NULL")
        .selectExpr(
            "request_id",
            "false AS is_requested",
            "modified_at",
            "1L AS files",
            "bigint(octet_length(file_bytes)) AS size_bytes",
        )
    )

    def match_uploads(micro_batch_df: DataFrame, txn: Transaction) -> None:
        events_df = materialize(micro_batch_df)
        existing_df = store.matching(
            UPLOAD_STATUS, events_df.select("request_id"), STATUS_SCHEMA
        )
        merged_df = materialize(
            existing_df.unionByName(events_df, allowMissingColumns=True)
            .groupBy("request_id")
            .agg(
                *(
                    null_to_zero(F.sum(name)).alias(name)
                    for name in ("files", "size_bytes", "late_files")
                ),
                *(F.max(name).alias(name) for name in ("is_requested", "requested_at")),
            )
        )
        requested_df = merged_df.where("is_requested").select(
            "request_id", "requested_at"
        )
        new_uploads_df = events_df.where("NOT is_requested").select(
            "request_id", "modified_at"
        )
        pending_df = store.matching(
            EARLY_UPLOADS, requested_df.select("request_id"), EARLY_SCHEMA
        ).unionByName(new_uploads_df)
        txn.exchange(
            EARLY_UPLOADS,
            requested_df.select("request_id"),
            lookup_join(new_uploads_df, requested_df, ["request_id"], "left_anti"),
        )

        late_df = lookup_join(pending_df, requested_df, ["request_id"], "inner").where(
            "modified_at > requested_at"
        )
        late_counts_df = late_df.groupBy("request_id").agg(
            count("*").alias("newly_late")
        )
        status = (
            when(~col("is_requested"), "no_request")
            .when(col("files") == 0, "no_files")
            .otherwise("matched")
        )
        updated_df = merged_df.join(late_counts_df, "request_id", "left").withColumns(
            {
                "status": status,
                "late_files": col("late_files") + null_to_zero("newly_late"),
            }
        )
        txn.exchange(
            UPLOAD_STATUS, merged_df.select("request_id"), updated_df.drop("newly_late")
        )

    run_stream(
        workspace,
        "upload_matching",
        requests_df.unionByName(uploads_df, allowMissingColumns=True),
        match_uploads,
        pace,
    )
    return store.read(UPLOAD_STATUS, STATUS_SCHEMA).select(
        "request_id", "status", "files", "size_bytes", "late_files"
    )


def _get_valid_digital_requests(store: TableStore, requests_df: DataFrame) -> DataFrame:
    """Return the valid digital requests, validating against only the ledger rows that they reference."""
    key_exprs = {
        "clients": "client_id AS idclients",
        "projects": "client_id AS clients_idclients",
        "orders": f"nullif(order_id, {intake.NEW_ORDER_ID}) AS idorders",
        "types": "type_id AS idtypes",
    }
    ledger = Ledger(
        lambda table: store.matching(table, requests_df.selectExpr(key_exprs[table]))
    )
    valid_df = intake.filter_by_send_method(
        intake.check_requests(requests_df, ledger).where("reason IS NULL"),
        intake.DIGITAL,
    )
    return materialize(valid_df.select("request_id", "client_id", "project_id"))


def _load_scan_counters(store: TableStore, scans_df: DataFrame) -> DataFrame:
    """Return the counter for each project in ``scans_df``. The ledger is read only to initialize new counters."""
    counters_df = store.matching(
        SCAN_COUNTERS, scans_df.select("project_id"), COUNTERS_SCHEMA
    )
    new_projects_df = materialize(
        scans_df.select("project_id", "client_id")
        .distinct()
        .join(counters_df, "project_id", "left_anti")
    )
    if new_projects_df.isEmpty():
        return counters_df
    first_ids_df = new_projects_df.join(
        get_next_batch_ids(Ledger(store.read)).select("client_id", "next_id"),
        "client_id",
    )
    return materialize(
        counters_df.unionByName(
            first_ids_df.selectExpr("project_id", "next_id AS first_id", "0L AS scans")
        )
    )
