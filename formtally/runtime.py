"""Spark session utilities: shared scratch space, size estimates and concurrent actions."""

import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A job runs dozens of small plans that share much of their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size, and Spark generates them for 50-column records.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site of every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_ACTIONS = 8

# A Python worker needs about 30 times its batch size in memory, and Spark's default limit only suits small rows.
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_ARROW_BATCH_BYTES = "2m"

_scoped_scratch: ContextVar[list | None] = ContextVar("scoped_scratch", default=None)


def build_session(
    app_name: str = "formtally", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The jobs also run on any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_DEFAULTS | (settings or {}))
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach and that outlives them, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="formtally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/formtally-{purpose}/{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop file system and the fully qualified path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table in the shared folder and read it back.

    This truncates the lineage, survives executor loss and gives downstream plans accurate size statistics. Each call
    creates a new scratch table, which is deleted when the application or the enclosing ``scratch_scope`` exits.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, "scratch")
    rows.write.mode("errorifexists").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(scratch_path)
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_path)
    scope = _scoped_scratch.get()
    if scope is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scope.append((file_system, hadoop_path))
    return spark.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's ``materialize`` scratch tables on exit, so long-running jobs do not exhaust storage."""
    scratch_tables = []
    token = _scoped_scratch.set(scratch_tables)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for file_system, hadoop_path in scratch_tables:
            file_system.delete(hadoop_path, True)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from input file sizes. Does not trigger a Spark job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_expensive_plan(rows: DataFrame) -> bool:
    """Return whether the optimized plan of ``rows`` contains a join, aggregate, window or ``mapInArrow``."""
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    return bool(
        re.search(r"^[ :+-]*(Join|Aggregate|Window|MapInArrow)\b", plan, re.MULTILINE)
    )


def fits_broadcast(rows: DataFrame, multiplier: int = 1) -> bool:
    """Return whether the estimated size of ``rows`` times ``multiplier`` is within the auto-broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) * multiplier <= threshold


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use the whole cluster, or all cores in local mode."""
    cores = spark.sparkContext.defaultParallelism
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return cores
    return max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the user has already configured it."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, DEFAULT_ARROW_BATCH_BYTES)


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that call them, so executors do not need this package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


class ActionPool(ThreadPoolExecutor):
    """Thread pool that runs independent Spark actions concurrently in the caller's job group and scheduler pool."""

    def __init__(self, spark: SparkSession):
        super().__init__(MAX_CONCURRENT_ACTIONS)
        self._spark = spark

    def submit(self, action: Callable, /, *args, **kwargs) -> Future:
        return super().submit(
            copy_context().run,
            inheritable_thread_target(self._spark)(action),
            *args,
            **kwargs,
        )
