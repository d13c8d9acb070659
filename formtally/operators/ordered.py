"""Sequential ids and running aggregates that avoid shuffling a whole table or a large group into a single task.

Rows are range-partitioned by the sort order into partitions of roughly equal size. Each partition is processed
independently, and only a few partial aggregates are carried forward to later ones. The partitioned data is materialized
once, so that all downstream stages and retries see the same boundaries. Results do not depend on those boundaries.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from formtally.functions.values import as_column, null_to_zero
from formtally.runtime import materialize, get_parallelism


class MergeableAggregate(NamedTuple):
    """An aggregate that can be computed per partition; ``merge`` combines two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column | str) -> MergeableAggregate:
    """Build a sum aggregate that yields 0 for empty input."""
    return MergeableAggregate(
        as_column(value),
        F.sum,
        lambda left, right: null_to_zero(left) + null_to_zero(right),
    )


def max_aggregate(value: Column | str) -> MergeableAggregate:
    """Build a max aggregate that yields null for empty input."""
    return MergeableAggregate(as_column(value), F.max, greatest)


def min_aggregate(value: Column | str) -> MergeableAggregate:
    """Build a min aggregate that yields null for empty input."""
    return MergeableAggregate(as_column(value), F.min, least)


def get_max_id(df: DataFrame, column: str) -> int:
    """Return the maximum id, used as the offset for new ids, or 0 if the table is empty."""
    return df.agg(F.max(column)).first()[0] or 0


def assign_sequential_ids(df: DataFrame, order: list[str], after: int = 0) -> DataFrame:
    """Prepend a gap-free ``id`` column starting at ``after`` + 1, in the given order with nulls first."""
    partitioned = materialize(
        df.orderBy(*order).withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(F.min("_place"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    preceding_count = 0
    for partition_id, min_monotonic_id, row_count in partition_stats:
        offsets[partition_id] = preceding_count + 1 - min_monotonic_id
        preceding_count += row_count
    row_number = (
        col("_place") + from_json(lit(str(offsets)), "array<bigint>")[col("_slice")]
    )
    return partitioned.select((row_number + after).alias("id"), *df.columns)


def with_window_aggregates(
    df: DataFrame,
    group: list[str],
    order: list[str],
    before: Mapping[str, MergeableAggregate],
    overall: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows in each row's group (``before``) and over the whole group (``overall``).

    Equivalent to a window partitioned by ``group``, but handles skew by spreading a large group over as many
    partitions as its size requires. Group columns must not be null.
    """
    overall = overall or {}
    partial_keys = ["_slice", *group]
    # Fix the partition count, or AQE would coalesce the partitions of a large group because they compress well.
    num_partitions = get_parallelism(df.sparkSession)
    partitioned = materialize(
        df.repartitionByRange(num_partitions, *group, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )

    # A group that spans partitions is the last group of at least one of them. So `boundary_groups` has one row per
    # partition and `carryover` at most two, regardless of data size.
    boundary_groups = (
        partitioned.groupBy("_slice")
        .agg(F.max(struct(*group)).alias("last"))
        .select("last.*")
    )
    partial_aggs = (
        partitioned.join(broadcast(boundary_groups), group, "left_semi")
        .groupBy(*partial_keys)
        .agg(
            *(
                agg.aggregate(agg.value).alias(name)
                for name, agg in {**before, **overall}.items()
            )
        )
    )
    group_window = Window.partitionBy(*group)
    preceding_partitions_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = partial_aggs.select(
        *partial_keys,
        *(
            agg.aggregate(name)
            .over(preceding_partitions_window)
            .alias(f"_carried_{name}")
            for name, agg in before.items()
        ),
        *(
            agg.aggregate(name).over(group_window).alias(f"_carried_{name}")
            for name, agg in overall.items()
        ),
    )

    local_window = Window.partitionBy(*partial_keys)
    preceding_rows_window = local_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        partitioned.repartitionById(num_partitions, "_slice")
        .join(broadcast(carryover), partial_keys, "left")
        .select(
            *df.columns,
            *(
                agg.merge(
                    col(f"_carried_{name}"),
                    agg.aggregate(agg.value).over(preceding_rows_window),
                ).alias(name)
                for name, agg in before.items()
            ),
            *(
                coalesce(
                    f"_carried_{name}", agg.aggregate(agg.value).over(local_window)
                ).alias(name)
                for name, agg in overall.items()
            ),
        )
    )
