"""Dated snapshots of ledger tables, written as Parquet with the schema and as data-only CSV for bulk loaders."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from formtally.operators import returns
from formtally.plans.returns import book_keyed_records
from formtally.sources.store import TableStore
from formtally.workspace import DEFAULT_RUN_DATE, Workspace

WORKING_SERIES = "working"


def ledger_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Snapshot the stored batch table before and after booking the keyed records, and return the changed batches.

    The initial state is saved under the previous day's date, unless a snapshot already exists for that day.
    """
    workspace = Workspace(spark, data_dir, output_root)
    previous_day = run_date - timedelta(days=1)
    before = open_snapshot(workspace, WORKING_SERIES, previous_day)
    if "with_schema/batches" not in before:
        before = write_snapshot(
            workspace,
            WORKING_SERIES,
            previous_day,
            {"batches": workspace.ledger().batches},
        )
    book_keyed_records(workspace, run_date)
    after = write_snapshot(
        workspace, WORKING_SERIES, run_date, {"batches": workspace.ledger().batches}
    )
    return returns.find_changed_returns(
        before.read("with_schema/batches"), after.read("with_schema/batches")
    )


def open_snapshot(workspace: Workspace, series: str, day: date) -> TableStore:
    """Open the snapshot for ``day``. Its tables are named ``with_schema/<name>`` and ``data_only/<name>``."""
    return workspace.area(f"snapshots/{series}/{day:%Y%m%d}")


def write_snapshot(
    workspace: Workspace, series: str, day: date, tables: Mapping[str, DataFrame]
) -> TableStore:
    """Write ``tables`` to the YYYYMMDD snapshot for ``day``, overwriting them for that date only."""
    snapshot = open_snapshot(workspace, series, day)
    with snapshot.transaction() as txn:
        for name, df in tables.items():
            txn.replace(f"with_schema/{name}", df)
        for name in tables:
            txn.replace(
                f"data_only/{name}", txn.read(f"with_schema/{name}"), "bare_csv"
            )
    return snapshot
