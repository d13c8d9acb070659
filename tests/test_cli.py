from datetime import date

import pytest

from formtally import cli
from tests.support.scenes import SMALL_LEDGER, stored
from tests.support.tables import assert_same_rows, make_record, request, write_tables


def test_job_accepts_output_root_and_run_date(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", intake_requests=[request(1)], **SMALL_LEDGER
    )
    root = str(tmp_path / "out")
    result_path = str(tmp_path / "result")
    cli.main(
        [
            "create_orders",
            data_dir,
            "--output-root",
            root,
            "--run-date",
            "2025-01-02",
            "--result",
            result_path,
        ]
    )
    assert_same_rows(
        spark.read.parquet(result_path), [(1, 5, 2, date(2025, 1, 2), True)]
    )
    assert stored(spark, data_dir, root, "orders").count() == 2


def test_streaming_job_accepts_files_per_batch_and_prints_result(
    spark, tmp_path, capsys
):
    data_dir = write_tables(
        tmp_path, keyed_records=[make_record(1, batch_id="70000004")], **SMALL_LEDGER
    )
    cli.main(["stream_returns_upsert", data_dir, "--files-per-batch", "1"])
    assert "70000004" in capsys.readouterr().out


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert (
        all(name in help_text for name in cli.discover_jobs())
        and "billing_report" in cli.discover_jobs()
    )
