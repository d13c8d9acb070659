"""Test the generic operators against brute-force results on skewed inputs where one key holds a third of the rows."""

import random
from collections import defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from formtally.operators.counting import count_distinct_ids
from formtally.operators.graphs import connected_components, find_tree_roots
from formtally.operators.joins import (
    lookup_join,
    deduplicate_by_id,
    drop_uniform_groups,
)
from formtally.operators.ordered import (
    with_window_aggregates,
    max_aggregate,
    min_aggregate,
    assign_sequential_ids,
    total,
)
from formtally.operators.spelling import (
    MAX_BUCKET_SIZE,
    find_similar_names,
    build_candidate_buckets,
)
from tests.support.scenes import count_shuffled_rows, settings
from tests.support.tables import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    return spark.range(9_000).selectExpr(
        "id", "if(id % 3 = 0, 500, id % 997) AS key", "nullif(id * 7 % 11, 3) AS value"
    )


def max_partition_fraction(df) -> float:
    sizes = [
        row["count"]
        for row in df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(skewed, how):
    df = skewed.withColumn("key", nullif("key", lit(1)))
    lookup_df = (
        skewed.where("key < 600").groupBy(col("key").cast("int").alias("key")).count()
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, ["key"], how)
    )


def test_lookup_join_spreads_hot_key_across_partitions(skewed):
    lookup_df = skewed.groupBy("key").count()
    assert max_partition_fraction(skewed.join(lookup_df, "key")) > 1 / 3
    assert (
        max_partition_fraction(lookup_join(skewed, lookup_df, ["key"], "inner")) < 0.17
    )


def test_lookup_join_spreads_identical_rows_across_partitions(skewed):
    assert (
        max_partition_fraction(
            lookup_join(
                skewed.select("key"), skewed.groupBy("key").count(), ["key"], "inner"
            )
        )
        < 0.25
    )


def test_drop_uniform_groups_keeps_only_mixed_groups_for_hot_and_rare_keys(spark):
    rare_rows = [
        (f"g{n}", text)
        for n in range(900)
        for text in (("a", "a", None), ("", "b", "b"), ("c",))[n % 3]
    ]
    hot_rows = [
        ("uniform", "a"),
        ("uniform", None),
        ("mixed", "a"),
        (None, "a"),
        (None, "b"),
    ] * 500
    df = spark.createDataFrame([*rare_rows, *hot_rows, ("mixed", "b")], ["key", "text"])
    expected = [
        (f"g{n}", text) for n in range(1, 900, 3) for text in ("", "b", "b")
    ] + [("mixed", "a")] * 500
    assert_same_rows(
        drop_uniform_groups(df, ["key"], "text"), [*expected, ("mixed", "b")]
    )


def test_drop_uniform_groups_uses_one_shuffle_excluding_hot_keys(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id DIV 3) AS key", "md5(string(id)) AS text"
    )
    fractions = []

    def run_job():
        fractions.append(
            max_partition_fraction(drop_uniform_groups(df, ["key"], "text"))
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        assert count_shuffled_rows(spark, run_job) < 21_000
    assert fractions[0] < 0.2


def test_deduplicate_by_id_matches_distinct(skewed):
    duplicates_df = skewed.selectExpr("key", "nullif(string(key % 7), '3') AS text")
    assert_same_rows(deduplicate_by_id(duplicates_df, "key"), duplicates_df.distinct())


def test_count_distinct_ids_matches_native_count_distinct(spark, skewed):
    boundary_df = spark.createDataFrame(
        [(-(2**63), 1, 1), (2**63 - 1, 1, 9), (-1, None, None)],
        skewed.schema.toNullable(),
    )
    df = (
        skewed.union(skewed.withColumn("id", col("id") % 200 - 100))
        .union(boundary_df)
        .union(boundary_df)
    )
    is_high = col("value") > 5
    assert_same_rows(
        count_distinct_ids(df, "id", ["key"], {"all": lit(True), "high": is_high}),
        df.groupBy("key").agg(
            count_distinct("id"), count_distinct(when(is_high, col("id")))
        ),
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_sequential_ids_are_gapless_and_independent_of_partitioning(skewed, partitions):
    df = skewed.withColumnRenamed("id", "serial").repartition(partitions)
    expected = sorted(
        df.collect(), key=lambda row: (row.value is not None, row.value, row.serial)
    )
    numbered_df = assign_sequential_ids(df, ["value", "serial"], after=2**40)
    assert_same_rows(
        numbered_df,
        [(row_id, *row) for row_id, row in enumerate(expected, start=2**40 + 1)],
    )


def test_window_aggregates_match_native_window_functions(skewed):
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    assert_same_rows(
        with_window_aggregates(
            skewed,
            ["key"],
            ["id"],
            {"sum": total("value"), "max": max_aggregate("value")},
            {"min": min_aggregate("id")},
        ),
        skewed.select(
            "*",
            coalesce(F.sum("value").over(preceding_window), lit(0)),
            F.max("value").over(preceding_window),
            F.min("id").over(key_window),
        ),
    )


def test_window_aggregates_spread_hot_key_with_partition_coalescing_enabled(
    spark, skewed
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        numbered_df = with_window_aggregates(
            skewed, ["key"], ["id"], {"earlier": total(lit(1))}
        )
        assert max_partition_fraction(numbered_df.where("earlier >= 0")) < 0.17


@pytest.mark.parametrize("links_in_memory", [1_000_000, 5])
def test_connected_components_on_chain_star_and_random_graphs(spark, links_in_memory):
    rng = random.Random(3)
    chain = rng.sample(range(-500, 500), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((5_000, spoke) for spoke in range(4_300, 5_000)),
        *(rng.sample(range(1_000, 2_000), 2) for _ in range(500)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "id bigint, parent bigint"
    )
    assert_same_rows(
        connected_components(edges_df, links_in_memory),
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )


@pytest.mark.parametrize("batch_size", ["3", "10000"])
def test_find_tree_roots_on_long_chain_and_wide_tree(spark, batch_size):
    parents = (
        {n: n - 1 for n in range(1, 150)}
        | {n: 100 for n in range(200, 400)}
        | {1_001: 1_000}
    )
    expected = {0: (0, 0), 1_000: (1_000, 0)}
    for node, parent in parents.items():
        expected[node] = (expected[parent][0], expected[parent][1] + 1)
    edges_df = spark.createDataFrame(list(parents.items()), "id bigint, parent bigint")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}):
        roots_df = find_tree_roots(
            edges_df.selectExpr("*", "id div 1000 AS tree"), "tree"
        )
    assert_same_rows(
        roots_df, [(node, parent, *expected[node]) for node, parent in parents.items()]
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize(
    "crowded_names",
    [2, 100, 1_000],
    ids=["cut_again_and_again", "cut_once", "never_cut"],
)
def test_find_similar_names_matches_brute_force(spark, crowded_names):
    rng, names = random.Random(5), defaultdict(set)
    names["all short"] = {
        "".join(chars)
        for length in range(1, 7)
        for chars in product("a😀", repeat=length)
    }
    for length in (8, 9, 10, 46, 47, 48, 49):
        base = rng.choices("abcé ", k=length)
        for _ in range(30):
            chars = list(base)
            for pos in rng.sample(range(length), rng.randrange(3)):
                chars[pos : pos + rng.randrange(2)] = rng.choice(("", "x", "é"))
            names[f"about {length}"].add("".join(chars))
    names_df = spark.createDataFrame(
        [(group, name) for group in names for name in names[group]], ["group", "name"]
    )
    assert_same_rows(
        find_similar_names(names_df, crowded_names),
        [
            (group, left, right, distance)
            for group in names
            for left, right in combinations(
                sorted(names[group], key=lambda name: (len(name), name)), 2
            )
            if (distance := edit_distance(left, right)) <= 2
        ],
    )


def test_find_similar_names_avoids_per_segment_shuffle_for_small_groups(spark):
    names_df = spark.range(3_000).selectExpr(
        "string(id DIV 3) AS group", "'some name ' || id % 3 AS name"
    )
    pairs = []
    assert (
        count_shuffled_rows(
            spark, lambda: pairs.extend(find_similar_names(names_df).collect())
        )
        < 5 * 3_000
    )
    assert len(pairs) == 3_000


def test_bucket_size_is_bounded_for_names_with_long_common_prefix_and_suffix(spark):
    rng = random.Random(8)
    prefix = "é" * 700
    suffix = "xy" * 200
    samples = {"".join(rng.choices("abc😀", k=rng.randrange(6, 9))) for _ in range(400)}
    infixes = sorted(samples, key=lambda infix: (len(infix), infix))
    names_df = spark.createDataFrame(
        [("g", prefix + infix + suffix) for infix in infixes], ["group", "name"]
    )
    for buckets_df in build_candidate_buckets(names_df):
        assert (
            buckets_df.where("is_own")
            .groupBy("bucket")
            .count()
            .where(col("count") > MAX_BUCKET_SIZE)
            .isEmpty()
        )
    assert_same_rows(
        find_similar_names(names_df),
        [
            ("g", prefix + left + suffix, prefix + right + suffix, distance)
            for left, right in combinations(infixes, 2)
            if (distance := edit_distance(left, right)) <= 2
        ],
    )
