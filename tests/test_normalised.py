"""Tests for daily intake and returns on a normalised ledger small enough to verify by hand."""

from formtally.ledger_schema import LEDGER_TABLES
from formtally.plans import normalised
from formtally.plans.intake import DETACHED_ROWS
from formtally.plans.normalised import NormalisedWorkspace, normalised_day
from formtally.sources import inbox
from formtally.workspace import DEFAULT_RUN_DATE
from tests.support.files import make_csv, make_pdf, make_workbook
from tests.support.scenes import (
    batches_within,
    python_processes_per_task,
    read_sent_files,
    stopped_at,
)
from tests.support.tables import (
    assert_same_rows,
    make_inbox_file,
    request,
    write_tables,
)

# Clients 7 and 8 share project 2, which has no batches. Batch 500 references the part ID that intake will assign next.
LEDGER = {
    "client": [{"id": 7, "project_id": 2}, {"id": 8, "project_id": 2}],
    "type": [{"id": 1, "project_id": 2}],
    "order": [{"id": 4, "project_id": 2, "digital": False}],
    "part": [{"id": 9, "order_id": 5, "form_type_id": 1, "rush": True}],
    "batch": [{"id": 500, "part_id": 10, "committee_id": 3, "client_filename": "old"}],
}


def test_clients_in_same_project_share_batch_id_sequence(spark, tmp_path):
    requests = [
        request(1),
        request(2, client_id=8),
        request(3, send_method="P", order_id=4),
        request(4, client_id=9),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        intake_requests=requests,
        inbox_files=[
            make_inbox_file("in/r2/a.pdf", "scan", make_pdf(3), 2),
            make_inbox_file(
                "in/r3", "manifest", make_csv([["Batch Name"], ["Box"]]), 3
            ),
            make_inbox_file(
                "back.xlsx",
                "workbook",
                make_workbook([["Batch_ID"], [80_000_002], [80_000_002], [500]]),
            ),
        ],
    )
    root = str(tmp_path / "out")
    with NormalisedWorkspace(spark, data_dir, root).tables.transaction() as txn:
        for name, rows in LEDGER.items():
            txn.replace(name, spark.createDataFrame(rows, LEDGER_TABLES[name].ddl))

    with stopped_at(normalised, "book_workbooks", afterwards=True):
        normalised_day(spark, data_dir, root)
    assert_same_rows(
        normalised_day(spark, data_dir, root),
        [
            (80_000_001, 2, 2, 6, 11, "a.pdf", "0080000001.pdf", 3, None, None),
            (80_000_002, 3, 2, 4, 12, "Box", "80000002", None, 2, DEFAULT_RUN_DATE),
            (500, None, None, None, None, "old", None, None, 1, DEFAULT_RUN_DATE),
        ],
    )
    tables = NormalisedWorkspace(spark, data_dir, root).tables
    assert_same_rows(
        tables.read("batch").select(
            "id", "part_id", "committee_id", "original_filename"
        ),
        [
            (500, None, 3, None),
            (80_000_001, 11, None, "a.pdf"),
            (80_000_002, 12, None, "Box"),
        ],
    )
    assert_same_rows(
        tables.read("part").select("id", "order_id", "rush"),
        [
            (9, None, True),
            (10, 5, True),
            (11, 6, True),
            (12, 4, True),
        ],
    )
    assert_same_rows(
        tables.read(DETACHED_ROWS), [("parts", 9, 5), ("batches", 500, 10)]
    )
    assert set(read_sent_files(root)) == {"out/r2/0080000001.pdf", "out/r3"}


def test_large_daily_run_uses_one_python_process_per_task(spark, tmp_path, as_if_large):
    data_dir = write_tables(
        tmp_path / "data",
        intake_requests=[request(1)],
        inbox_files=[
            make_inbox_file("in/r1/a.pdf", "scan", make_pdf(3), 1),
            make_inbox_file(
                "back.xlsx", "workbook", make_workbook([["Batch_ID"], [70_000_001]])
            ),
        ],
    )
    root = str(tmp_path / "out")
    with NormalisedWorkspace(spark, data_dir, root).tables.transaction() as txn:
        for name, rows in LEDGER.items():
            txn.replace(name, spark.createDataFrame(rows, LEDGER_TABLES[name].ddl))
    with python_processes_per_task(spark) as process_counts:
        result_df = normalised_day(spark, data_dir, root)
    assert_same_rows(
        result_df.select("id", "item_count", "final_item_count"), [(70_000_001, 3, 1)]
    )
    assert read_sent_files(root) == {"out/r1/0070000001.pdf": make_pdf(3)}
    assert max(process_counts) == 1


def test_task_processes_many_files_in_bounded_batches(spark, tmp_path, monkeypatch):
    # Synthetic files, padded to size with leading bytes, which both formats allow.
    scan = bytes(100_000) + make_pdf(3)
    workbook = bytes(100_000) + make_workbook([["Batch_ID"], [70_000_001]])
    data_dir = write_tables(
        tmp_path / "data",
        intake_requests=[request(1)],
        inbox_files=[
            *(make_inbox_file(f"in/r1/{n}.pdf", "scan", scan, 1) for n in range(60)),
            *(make_inbox_file(f"{n}.xlsx", "workbook", workbook) for n in range(60)),
        ],
    )
    root = str(tmp_path / "out")
    with NormalisedWorkspace(spark, data_dir, root).tables.transaction() as txn:
        for name, rows in LEDGER.items():
            txn.replace(name, spark.createDataFrame(rows, LEDGER_TABLES[name].ddl))
    monkeypatch.setattr(inbox, "SMALLEST_SPLIT_BYTES", 0)
    with batches_within(spark, 3 << 20):
        result_df = normalised_day(spark, data_dir, root)
    expected = [(70_000_001, 3, 1), *((70_000_001 + n, 3, None) for n in range(1, 60))]
    assert_same_rows(result_df.select("id", "item_count", "final_item_count"), expected)
    assert read_sent_files(root) == {
        f"out/r1/{row[0]:010d}.pdf": scan for row in expected
    }
