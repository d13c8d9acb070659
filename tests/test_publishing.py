"""Tests for executor resource usage when publishing scans to the vendor. All files are synthetic."""

import pytest

from formtally.plans.intake import intake_digital_scans
from tests.support.scenes import (
    SMALL_LEDGER,
    python_processes_per_task,
    read_sent_files,
)
from tests.support.tables import make_inbox_file, request, write_tables


@pytest.mark.parametrize("source", ["table", "folder"])
def test_publishing_scans_uses_one_python_process_per_task(
    spark, tmp_path, as_if_large, source
):
    scans = {"in/r1/a.tif": b"first", "in/r1/b.tif": b"", "in/r1/c.tif": b"third"}
    (tmp_path / "folder/in/r1").mkdir(parents=True)
    for path, content in scans.items():
        (tmp_path / "folder" / path).write_bytes(content)
    rows = [
        make_inbox_file(path, "scan", content, 1)
        for path, content in scans.items()
        if source == "table"
    ]
    data_dir = write_tables(
        tmp_path / "data",
        intake_requests=[request(1)],
        inbox_files=rows,
        **SMALL_LEDGER,
    )
    folder = str(tmp_path / "folder") if source == "folder" else None
    with python_processes_per_task(spark) as process_counts:
        intake_digital_scans(spark, data_dir, str(tmp_path / "out"), folder=folder)
    expected = {
        f"out/r1/007000000{n}.tif": content
        for n, content in enumerate(scans.values(), 5)
    }
    assert read_sent_files(tmp_path / "out") == expected
    assert max(process_counts) == 1
