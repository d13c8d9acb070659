"""Streams must reach the same final state regardless of micro-batch boundaries or crash points."""

import os
import random
import time
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from formtally.plans import billing, intake
from formtally.runtime import materialize
from formtally.sources.store import TableStore
from formtally.streaming import files, files_sql, records, records_sql
from formtally.streaming.runner import Pace, run_stream
from formtally.workspace import Workspace
from tests.support import model
from tests.support.hostile import generate_adversarial_tables
from tests.support.scenes import SMALL_LEDGER, stopped_at, stored
from tests.support.tables import (
    append_rows,
    assert_same_rows,
    to_multiset,
    make_inbox_file,
    make_record,
    request,
    run_sql,
    write_tables,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def run_incrementally_with_crashes(spark, tmp_path, job, *streamed_tables: str):
    """Stream shuffled tables in four chunks, crashing once before a commit and once after one.

    Returns the input directory, the result after the first chunk and the final result.
    """
    tables = generate_adversarial_tables(seed=2)
    root = str(tmp_path / "out")
    for name in streamed_tables:
        random.Random(0).shuffle(tables[name])
    data_dir = write_tables(
        tmp_path / "data",
        **tables | {name: tables[name][::4] for name in streamed_tables},
    )
    initial_rows = to_multiset(job(spark, data_dir, root))
    for name in streamed_tables:
        for chunk_index in (1, 2, 3):
            append_rows(data_dir, name, tables[name][chunk_index::4])
    for after_commit in (False, True):
        with stopped_at(TableStore, "_commit", afterwards=after_commit):
            job(spark, data_dir, root, ONE_FILE_PER_BATCH)
    return data_dir, initial_rows, job(spark, data_dir, root, ONE_FILE_PER_BATCH)


@pytest.mark.parametrize(
    "job, sql",
    [
        (records.stream_record_landing, records_sql.LANDED_RECORDS),
        (records.stream_qc_by_day, records_sql.QUALITY_BY_DAY),
        (records.stream_returns_upsert, records_sql.BATCH_COUNTS),
        (records.stream_client_charges, records_sql.CLIENT_CHARGES),
    ],
    ids=["landing", "quality", "returns", "charges"],
)
def test_record_streams_process_each_record_exactly_once(spark, tmp_path, job, sql):
    data_dir, _, result = run_incrementally_with_crashes(
        spark, tmp_path, job, "keyed_records"
    )
    assert_same_rows(result, run_sql(data_dir, sql))


def test_uploads_match_requests_regardless_of_arrival_order(spark, tmp_path):
    streamed_tables = ("intake_requests", "inbox_files")
    data_dir, _, result = run_incrementally_with_crashes(
        spark, tmp_path, files.stream_upload_matching, *streamed_tables
    )
    assert_same_rows(result, run_sql(data_dir, files_sql.UPLOAD_STATUS))


def test_workbooks_are_applied_in_path_order_not_arrival_order(spark, tmp_path):
    data_dir, _, result = run_incrementally_with_crashes(
        spark, tmp_path, files.stream_workbook_returns, "inbox_files"
    )
    batches = model.read_batches_by_id(data_dir)
    workbooks = model.check_workbooks(data_dir, batches)
    workbook_counts = Counter(
        batch_id
        for workbook in workbooks
        if workbook.status == "accepted"
        for batch_id in set(workbook.batch_ids.values())
    )
    expected = []
    for batch_id, (workbook, item_count) in model.simulate_bookings(workbooks).items():
        expected.append(
            (
                batch_id,
                workbook_counts[batch_id],
                workbook.path,
                item_count,
                workbook.file["modified_at"].date(),
            )
        )
        batches[batch_id] |= {
            "final_item_count": item_count,
            "return_date": expected[-1][-1],
        }
    assert_same_rows(result, expected)
    assert_same_rows(
        stored(spark, data_dir, tmp_path / "out", "batches"), list(batches.values())
    )
    assert_same_rows(
        stored(spark, data_dir, tmp_path / "out", files.QUARANTINED_WORKBOOKS).select(
            "file_path", "reason"
        ),
        [
            (workbook.path, workbook.status)
            for workbook in workbooks
            if workbook.status != "accepted"
        ],
    )


def assert_numbered_without_gaps(data_dir: str, result) -> None:
    items = model.simulate_intake(data_dir, "D")[0]
    ids_by_project = defaultdict(list)
    for item in items:
        ids_by_project[item.request["project_id"]].append(item.batch_id)
    assert_same_rows(
        result.drop("batch_id"),
        [
            (
                item.file["file_path"],
                item.file["request_id"],
                project_id,
                ids_by_project[project_id][0],
                ids_by_project[project_id][-1],
            )
            for item in items
            for project_id in [item.request["project_id"]]
        ],
    )
    expected_ids = [(item.request["project_id"], item.batch_id) for item in items]
    assert_same_rows(result.select("project_id", "batch_id"), expected_ids)


def test_scans_are_numbered_without_gaps(spark, data_dir):
    assert_numbered_without_gaps(data_dir, files.stream_scan_numbering(spark, data_dir))


def test_scan_ids_survive_restarts_and_collisions_are_quarantined(spark, tmp_path):
    data_dir, initial_rows, result = run_incrementally_with_crashes(
        spark, tmp_path, files.stream_scan_numbering, "inbox_files"
    )
    assert_numbered_without_gaps(data_dir, result)
    batch_id_by_path = {row[0]: row[3] for row in to_multiset(result)}
    assert initial_rows and all(
        batch_id_by_path[row[0]] == row[3] for row in initial_rows
    )
    unrequested_df = stored(spark, data_dir, tmp_path / "out", files.UNREQUESTED_SCANS)
    assert len(batch_id_by_path) + unrequested_df.count() == len(
        model.read_inbox_files(data_dir, "scan")
    )
    unusable_ids = {None, *model.read_batches_by_id(data_dir)}
    assert_same_rows(
        stored(spark, data_dir, tmp_path / "out", files.COLLIDING_SCANS).select(
            "file_path"
        ),
        [
            (path,)
            for path, batch_id in batch_id_by_path.items()
            if batch_id in unusable_ids
        ],
    )


def test_scan_is_numbered_once_its_request_arrives(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        inbox_files=[make_inbox_file("in/r1/a", "scan", b"a", 1)],
        **SMALL_LEDGER,
    )
    root = str(tmp_path / "out")
    assert files.stream_scan_numbering(spark, data_dir, root).isEmpty()
    append_rows(data_dir, "intake_requests", [request(1)])
    assert_same_rows(
        files.stream_scan_numbering(spark, data_dir, root),
        [("in/r1/a", 1, 2, *[70_000_005] * 3)],
    )
    assert stored(spark, data_dir, root, files.UNREQUESTED_SCANS).isEmpty()


def test_micro_batch_is_retried_on_write_conflict(spark, tmp_path):
    workspace = Workspace(spark, write_tables(tmp_path, keyed_records=[make_record(1)]))

    def increment_count(batch_df, transaction) -> None:
        if "count" not in workspace.tables:
            Workspace(spark, workspace.data_dir, workspace.root).tables.replace(
                "count", spark.range(10, 11)
            )
        transaction.replace(
            "count",
            workspace.tables.read("count", "id bigint").selectExpr("id + 1 AS id"),
        )

    run_stream(
        workspace,
        "probe",
        ONE_FILE_PER_BATCH.read(workspace, "keyed_records"),
        increment_count,
        ONE_FILE_PER_BATCH,
    )
    assert_same_rows(workspace.tables.read("count"), [(11,)])


def test_corrected_delivery_reverses_previous_charges(spark, tmp_path):
    initial_records = [make_record(n, batch_id="70000004") for n in range(4)]
    data_dir = write_tables(
        tmp_path / "data", keyed_records=initial_records, **SMALL_LEDGER
    )
    root = str(tmp_path / "out")
    assert_same_rows(
        records.stream_client_charges(spark, data_dir, root), [(7, 1, 4, 1)]
    )
    append_rows(
        data_dir,
        "keyed_records",
        [make_record(9, batch_id="70000004", source_file="b.csv")],
    )
    assert_same_rows(
        records.stream_client_charges(spark, data_dir, root), [(7, 1, 1, 0.25)]
    )


def test_micro_batches_use_adaptive_execution_and_clean_up_scratch_files(
    spark, tmp_path
):
    workspace = Workspace(spark, write_tables(tmp_path, keyed_records=[make_record(1)]))
    captured = []

    def inspect_batch(batch_df, transaction) -> None:
        captured.append(
            (
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled"),
                materialize(batch_df).inputFiles(),
            )
        )

    run_stream(
        workspace,
        "probe",
        ONE_FILE_PER_BATCH.read(workspace, "keyed_records"),
        inspect_batch,
        ONE_FILE_PER_BATCH,
    )
    [(aqe_enabled, scratch_files)] = captured
    assert aqe_enabled == "true"
    assert scratch_files and not any(
        os.path.exists(file.removeprefix("file:")) for file in scratch_files
    )


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        keyed_records=[make_record(1, batch_id="70000004")],
        **SMALL_LEDGER,
    )
    records.stream_returns_upsert(spark, data_dir, str(tmp_path / "out"))
    append_rows(data_dir, "keyed_records", [make_record(2, batch_id="70000004")])
    os.utime(
        tmp_path / "data/keyed_records.parquet/part-0001.parquet",
        (0, time.time() - 400 * 86_400),
    )
    assert (
        records.stream_returns_upsert(spark, data_dir, str(tmp_path / "out"))
        .first()
        .final_item_count
        == 2
    )


def test_interval_stream_survives_concurrent_jobs_and_reads_their_batches(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        keyed_records=[make_record(1, batch_id="70000004")],
        **SMALL_LEDGER,
    )
    root = str(tmp_path / "out")

    def wait_for_count(count: int) -> None:
        deadline = time.monotonic() + 120
        while (
            stored(spark, data_dir, root, "batches")
            .where(f"final_item_count = {count}")
            .isEmpty()
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            records.stream_returns_upsert,
            spark,
            data_dir,
            root,
            Pace(interval="1 second"),
        )
        try:
            wait_for_count(1)
            append_rows(
                data_dir,
                "keyed_records",
                [make_record(n, batch_id="70000004") for n in (1, 2)],
            )
            wait_for_count(2)
            billing.billing_report(spark, data_dir, root)
            append_rows(data_dir, "intake_requests", [request(1)])
            append_rows(
                data_dir, "inbox_files", [make_inbox_file("in/r1/a", "scan", b"a", 1)]
            )
            intake.intake_digital_scans(spark, data_dir, root)
            append_rows(
                data_dir,
                "keyed_records",
                [make_record(n, batch_id="70000005") for n in (3, 4, 5)],
            )
            wait_for_count(3)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().count() == 2
