"""A minimal test ledger, plus helpers for inspecting jobs and their output and for injecting failures."""

import uuid
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest

from formtally.sources.outbox import WAREHOUSE
from formtally.workspace import Workspace
from tests.support.tables import to_multiset

# Client 7 has batches up to 70000004 in its current project 2, and an older project 1. Client 215 has no batches.
SMALL_LEDGER = {
    "legacy_clients": [
        {"idclients": 7, "org_name": "Seven"},
        {"idclients": 215, "org_name": "Late"},
    ],
    "legacy_projects": [
        {"idprojects": 1, "clients_idclients": 7},
        {"idprojects": 2, "clients_idclients": 7},
        {"idprojects": 3, "clients_idclients": 215},
    ],
    "legacy_types": [
        {
            "idtypes": 1,
            "projects_idprojects": 2,
            "cost_rate": Decimal("0.25"),
            "unit_cost": Decimal("0.125"),
        },
        {
            "idtypes": 2,
            "projects_idprojects": 3,
            "cost_rate": Decimal("1.00"),
            "unit_cost": Decimal("0.500"),
        },
    ],
    "legacy_orders": [{"idorders": 4, "projects_idprojects": 2}],
    "legacy_parts": [{"idpieces": 9, "orders_idorders": 4, "types_idtypes": 1}],
    "legacy_batches": [
        {
            "idbatches": 70_000_001,
            "parts_idparts": 9,
            "original_filename": "one.pdf",
            "final_item_count": 10,
        },
        {"idbatches": 70_000_004, "parts_idparts": 9},
    ],
}


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def count_shuffled_rows(spark, job) -> int:
    """Run ``job`` and return the total number of shuffle records written by its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(owner, method: str, call: int = 1, afterwards: bool = False):
    """Inject a crash just before or after the nth call to ``method``, and assert that the block fails with it."""
    original, calls = getattr(owner, method), []

    def inject_crash(*args, **kwargs):
        calls.append(args)
        if len(calls) != call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped on purpose")

    with patch.object(owner, method, inject_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


@contextmanager
def python_processes_per_task(spark):
    """For each mapInArrow call, record the number of MapInArrow operators in its task. Each needs a Python worker."""
    df_class, counts = type(spark.range(0)), []
    original = df_class.mapInArrow

    def record_operator_count(*args, **kwargs):
        df = original(*args, **kwargs)
        counts.append(
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("Exchange")[0]
            .count("MapInArrow")
        )
        return df

    with patch.object(df_class, "mapInArrow", record_operator_count):
        yield counts


@contextmanager
def batches_within(spark, most_bytes: int):
    """Reset to Spark's default batch size, and fail if a mapInArrow input or output batch exceeds ``most_bytes``."""
    df_class = type(spark.range(0))
    original = df_class.mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > most_bytes:
            raise AssertionError(f"a batch of {batch.nbytes} bytes")
        return batch

    def map_with_size_checks(df, func, schema):
        return original(
            df,
            lambda batches: map(check_batch_size, func(map(check_batch_size, batches))),
            schema,
        )

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    with patch.object(df_class, "mapInArrow", map_with_size_checks):
        yield


def stored(spark, data_dir: str, output_root, table_name: str):
    return Workspace(spark, data_dir, str(output_root)).tables.read(table_name)


def read_sent_files(output_root) -> dict[str, bytes]:
    """Read all files under ``output_root``, excluding the warehouse, keyed by relative path."""
    paths = (
        path.relative_to(output_root)
        for path in Path(output_root).rglob("*")
        if path.is_file()
    )
    return {
        str(path): Path(output_root, path).read_bytes()
        for path in paths
        if path.parts[0] != WAREHOUSE
    }


def snapshot_outputs(spark, data_dir: str, output_root) -> dict:
    """Return the contents of every stored table and sent file."""
    tables = Workspace(spark, data_dir, str(output_root)).tables
    return {
        name: to_multiset(tables.read(name)) for name in tables.folders()
    } | read_sent_files(output_root)
