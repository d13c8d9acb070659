"""Skew-resistant joins for data in which a few hot keys account for most rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    split,
    transform,
    when,
    xxhash64,
)

from formtally.runtime import (
    fits_broadcast,
    is_expensive_plan,
    materialize,
    get_parallelism,
)

# Keys with at least this fraction of the rows are salted. Milder skew is left to adaptive query execution (AQE).
HOT_KEY_FRACTION = 0.005
SALTS_PER_TASK = 4
MAX_SALTS = 4096

# For inputs this many times smaller than the broadcast threshold, joining directly is faster than detecting hot keys.
FEW_ROWS_FACTOR = 32

# Sampling fraction, large enough to detect keys that would cause straggler tasks.
PROBE_FRACTION = 0.02

# Spark adds 8 to 15 bytes of overhead per string, so this many string columns or more are packed before a shuffle.
MIN_TEXT_COLUMNS_TO_PACK = 8
_NEXT_CELL, _NULL_CELL = "\x1f", "\x1e"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with one row per key. Supports 'left', 'inner', 'left_semi' and 'left_anti'.

    Spark broadcasts a lookup table under the session's broadcast threshold. Otherwise hot keys are salted. Unlike
    AQE skew handling, salting also works when ``lookup_df`` is an aggregate on the join key.
    """
    if fits_broadcast(lookup_df) or fits_broadcast(df, FEW_ROWS_FACTOR):
        return df.join(lookup_df, on, how)
    return _salted_join(df, lookup_df, on, how)


def repartition_with_salt(df: DataFrame, column: str) -> DataFrame:
    """Repartition ``df`` by ``column`` and a new ``salt``, so that grouping by both needs no further shuffle.

    Suited to high-cardinality columns, where map-side partial aggregation spills without reducing the data.
    The salt is null except for hot keys. Those span several groups, whose partial results the caller must merge.
    """
    key = xxhash64(column)
    hot_keys = _find_hot_keys(df.sample(PROBE_FRACTION, seed=0), key)
    salt = when(key.isin(hot_keys), _salt_column(df, lit(_salt_count(df))))
    return df.withColumn("salt", salt).repartition(
        get_parallelism(df.sparkSession), column, "salt"
    )


def find_frequent_values(df: DataFrame, column: str) -> list:
    """Return at most 1 / HOT_KEY_FRACTION values of ``column``: all hot keys, and possibly some false positives."""
    return _find_hot_keys(df, col(column))


def deduplicate_by_id(df: DataFrame, *id_columns: Column | str) -> DataFrame:
    """Return one row per id, assuming that rows with the same id are duplicates.

    Spark also applies the rank limit before the shuffle, so each task emits at most one row per id. Unlike
    ``distinct`` and ``dropDuplicates``, this processes only the id, which makes it much cheaper for wide rows. Input
    that is already partitioned by one of the ``id_columns`` is not shuffled again.
    """
    rank = row_number().over(Window.partitionBy(*id_columns).orderBy(*id_columns))
    return df.withColumn("_copy", rank).where("_copy = 1").drop("_copy")


def fetch_full_rows(
    wide_df: DataFrame, selected_df: DataFrame, id_column: str
) -> DataFrame:
    """Deduplicate ``wide_df`` by ``id_column`` and inner join it to ``selected_df``.

    This lets a job work on a narrow projection and fetch the other columns last. Deduplication and the join share one
    shuffle and one sort, so the wide rows are shuffled only once. String columns are packed into one if there are many.
    """
    string_columns = [
        column
        for column, dtype in wide_df.dtypes
        if dtype == "string" and column not in selected_df.columns
    ]
    if len(string_columns) < MIN_TEXT_COLUMNS_TO_PACK:
        return deduplicate_by_id(wide_df, id_column).join(
            selected_df.hint("merge"), id_column
        )
    with_cells = wide_df.withColumn("_cells", array(*string_columns)).drop(
        *string_columns
    )
    packed = with_cells.withColumn(
        "_packed", array_join("_cells", _NEXT_CELL, _NULL_CELL)
    )
    # Keep the array as a fallback for values that would not round-trip because of the delimiter or null marker.
    packed = packed.withColumn(
        "_cells", when(_unpacked("_packed") != col("_cells"), col("_cells"))
    )
    joined = deduplicate_by_id(packed, id_column).join(
        selected_df.hint("merge"), id_column
    )
    unpacked_columns = {
        column: get("_cells", index).alias(column)
        for index, column in enumerate(string_columns)
    }
    return joined.withColumn("_cells", coalesce("_cells", _unpacked("_packed"))).select(
        *(
            unpacked_columns.get(column, column)
            for column in dict.fromkeys(
                [id_column, *wide_df.columns, *selected_df.columns]
            )
        )
    )


def drop_uniform_groups(
    df: DataFrame, group_columns: list[str], column: str
) -> DataFrame:
    """Drop groups with a single distinct value of ``column``, and rows where it or any group column is null.

    Most people have a single form, so this removes most of the input to downstream sorts. A hash is shuffled in place
    of the group columns. A hash collision may retain a uniform group, but never drops a mixed one.

    For a string ``column``, a group's min and max are about as large as its rows, so the rows are instead shuffled once
    and filtered with a window. Hot groups would skew the window partitions, so they are still filtered by aggregation.
    """
    hashed = (
        materialize(df)
        .dropna(subset=[*group_columns, column])
        .withColumn("_group", xxhash64(*group_columns))
    )
    if dict(df.dtypes)[column] != "string":
        return _filter_mixed_groups(hashed, column).select(*df.columns)
    is_hot_key = col("_group").isin(find_frequent_values(hashed, "_group"))
    window = Window.partitionBy(*group_columns)
    flagged = hashed.where(~is_hot_key).withColumn(
        "_mixed", F.min(column).over(window) < F.max(column).over(window)
    )
    hot_key_rows = _filter_mixed_groups(hashed.where(is_hot_key), column)
    return (
        flagged.where("_mixed")
        .select(*df.columns)
        .union(hot_key_rows.select(*df.columns))
    )


def fan_out_join(left_df: DataFrame, right_df: DataFrame, on: list[str]) -> DataFrame:
    """Inner join two DataFrames where each left row may match a large number of right rows.

    The result can be far larger than either input, so ``left_df`` is distributed across all tasks even if it is small.
    """
    if fits_broadcast(right_df):
        return left_df.repartition(
            get_parallelism(left_df.sparkSession), *left_df.columns
        ).join(broadcast(right_df), on)
    return _salted_join(left_df, right_df.hint("merge"), on, "inner")


def _filter_mixed_groups(hashed: DataFrame, column: str) -> DataFrame:
    mixed_groups = (
        hashed.groupBy("_group")
        .agg((F.min(column) < F.max(column)).alias("mixed"))
        .where("mixed")
    )
    return lookup_join(
        hashed, materialize(mixed_groups.select("_group")), ["_group"], "left_semi"
    )


def _salted_join(
    left_df: DataFrame, right_df: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join by salting the hot keys of ``left_df`` and replicating only their ``right_df`` rows for each salt.

    One pass over the join keys finds the hot keys, including null; a sketch limits their number to
    1 / HOT_KEY_FRACTION. The salt is the row hash plus the partition id, so it spreads even identical rows and is
    deterministic across task retries. An expensive ``left_df`` is materialized first to avoid recomputation.
    """
    left_df = materialize(left_df) if is_expensive_plan(left_df) else left_df
    dtypes = dict(left_df.dtypes)
    key = xxhash64(*(col(column).cast(dtypes[column]) for column in on))
    num_salts = when(
        key.isin(_find_hot_keys(left_df, key)), _salt_count(left_df)
    ).otherwise(1)
    salted = left_df.withColumn("_salt", _salt_column(left_df, num_salts))
    replicated = right_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def _find_hot_keys(df: DataFrame, key: Column) -> list[int]:
    return df.select(key.alias("key")).freqItems(["key"], HOT_KEY_FRACTION).first()[0]


def _salt_count(df: DataFrame) -> int:
    return min(MAX_SALTS, SALTS_PER_TASK * get_parallelism(df.sparkSession))


def _salt_column(df: DataFrame, num_salts: Column) -> Column:
    return pmod(F.hash(*df.columns).cast("bigint") + spark_partition_id(), num_salts)


def _unpacked(column: str) -> Column:
    return transform(
        split(column, _NEXT_CELL), lambda cell: when(cell != _NULL_CELL, cell)
    )
