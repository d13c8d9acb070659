"""Shared Spark helpers for corpus operators: batched Arrow transforms, document keys and skew join support."""

import gc
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    lit,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formtally.runtime import (
    limit_arrow_batch_size,
    materialize,
    pickle_module_by_value,
    get_parallelism,
)

pickle_module_by_value(__name__)

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Matches the exact type read back from Parquet, so joins on a persisted key avoid a cast and the resulting shuffle.
DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(F.col(column), lit(""))


def doc_key() -> Column:
    """Return a composite key of ``doc_id`` and text hash that distinguishes documents with null or duplicate IDs."""
    return struct("doc_id", xxhash64("text")).cast(DOC_KEY_TYPE).alias("doc")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_arrow_columns(
    df: DataFrame, func: Callable[..., Sequence], schema: str, *input_cols: Column
) -> DataFrame:
    """Add columns computed by an Arrow UDF.

    ``func`` receives ``input_cols`` as Arrow arrays and must return the output columns in ``schema`` order.
    """
    limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_struct_array(*arrays):
        return _to_record_batch(func(*arrays), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not repeat it for each filter or Python step using its result.
    struct_udf = arrow_udf(compute_struct_array, spark_schema).asNondeterministic()
    temp_col = _unused_column_name(df)
    output_cols = {name: F.col(temp_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(temp_col, struct_udf(*input_cols))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def map_batches(df: DataFrame, func: Callable[..., Sequence], schema: str) -> DataFrame:
    """Transform each Arrow batch by applying ``func`` to its columns.

    ``func`` must return columns matching ``schema`` and may change the number of rows.
    """
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(func(*batch.columns), arrow_schema) for batch in batches
        )

    return df.mapInArrow(transform_batches, schema)


def cache_per_worker[Built](
    spark: SparkSession, build: Callable[..., Built], *arguments
) -> Callable[[], Built]:
    """Return a getter for use in tasks that lazily computes and caches ``build(*arguments)`` per Python worker.

    The arguments are broadcast, so they must be plain data of a bounded size.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_build() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            # Objects cached in this worker by an earlier query may be large and contain reference cycles.
            gc.collect()
            state["built"] = build(*state["arguments"])
        return state["built"]

    return get_or_build


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each write, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table in shared storage, so it survives executor loss and shuffle cleanup."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df)


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its grouping key so adaptive query execution can split skewed partitions.

    Skew join optimization applies only if both sides come directly from a shuffle. ``coalesce`` shuffles no rows,
    but makes the planner discard the aggregate's existing partitioning on the join key.
    """
    return aggregated_df.coalesce(get_parallelism(aggregated_df.sparkSession))


def attach(docs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join ``results_df`` onto ``docs_df`` by document key, with nulls for unmatched documents.

    ``results_df`` must have at most one row per ``doc`` key.
    """
    join_key = _unused_column_name(docs_df)
    # Compute the key before the join so the text column is shuffled only if a downstream step reads it.
    keyed_df = docs_df.withColumn(join_key, doc_key()).drop(
        *results_df.drop("doc").columns
    )
    return keyed_df.join(
        results_df.withColumnRenamed("doc", join_key), join_key, "left"
    ).drop(join_key)


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [
            pa.array(col, dtype)
            for col, dtype in zip(columns, schema.types, strict=True)
        ],
        schema,
    )


def _unused_column_name(df: DataFrame) -> str:
    return "_" * (1 + max(map(len, df.columns)))
