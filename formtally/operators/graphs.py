"""Graph algorithms that handle paths of any length in a logarithmic number of iterations."""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit

from formtally.functions.values import null_to_zero
from formtally.operators.joins import repartition_with_salt, lookup_join
from formtally.runtime import materialize, pickle_module_by_value

pickle_module_by_value(__name__)

# Approximate number of edges a task buffers in memory, regardless of partition size.
MAX_EDGES_IN_MEMORY = 2_000_000


def group_by_shared_keys(
    vertices: DataFrame,
    keys: DataFrame,
    ignored_keys: DataFrame | None = None,
    fallback: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Group ``vertices`` (distinct ``id``) that are transitively connected by shared ``keys`` (``id``, ``key``).

    Adds ``group_id`` (the group's minimum id) and ``group_size``. Each id is linked only to the minimum id for its key,
    so a key shared by n ids produces O(n) edges rather than O(n^2). Keys in ``ignored_keys`` produce no edges. The ids
    that share an ignored key are passed to ``fallback``, which returns additional keys.
    """
    edges = _link_to_min_id_per_key(keys)
    if ignored_keys is not None:
        if fallback is not None:
            fallback_ids = lookup_join(
                edges, ignored_keys, ["key"], "left_semi"
            ).selectExpr("explode(array(id, parent)) AS id")
            edges = edges.union(_link_to_min_id_per_key(fallback(fallback_ids)))
        edges = lookup_join(edges, ignored_keys, ["key"], "left_anti")
    components = connected_components(edges)
    sizes = components.groupBy("parent").agg((count("*") + 1).alias("size"))
    grouped = lookup_join(components, sizes, ["parent"], "inner").unionByName(
        sizes.withColumn("id", col("parent"))
    )
    return vertices.join(grouped, "id", "left").select(
        *vertices.columns,
        coalesce("parent", "id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def connected_components(
    edges: DataFrame, max_edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return each ``id`` with the minimum id of its component as ``parent``. The minimum ids themselves are omitted.

    Each edge must point from an ``id`` to a lower ``parent``. Two steps alternate, as in the large-star/small-star
    algorithm of Kiveris et al. (2014): each task contracts its edges into stars, then every edge is redirected to its
    parent's minimum parent. Neither step increases the edge count. A star that overlaps no other is a complete
    component and is excluded from later iterations.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _contract_partition_to_stars(batches, max_edges_in_memory)

    # The first iteration does not partition edges by id. It leaves each id with at most one edge per task.
    edges = edges.select("id", "parent").distinct()
    converged = []
    while True:
        stars = materialize(
            edges.mapInArrow(contract_partition, "id bigint, parent bigint")
        )
        overlapping = materialize(_find_overlapping_stars(stars))
        if overlapping.isEmpty():
            return reduce(DataFrame.unionByName, converged, stars)
        converged.append(lookup_join(stars, overlapping, ["parent"], "left_anti"))
        active = materialize(lookup_join(stars, overlapping, ["parent"], "left_semi"))
        grandparents = active.groupBy(col("id").alias("parent")).agg(
            F.min("parent").alias("ahead")
        )
        edges = lookup_join(active, grandparents, ["parent"]).select(
            "id", coalesce("ahead", "parent").alias("parent")
        )
        edges = edges.repartition("id").sortWithinPartitions("id")


def find_tree_roots(edges: DataFrame, tree_key: str) -> DataFrame:
    """Add each id's root (``origin``) and depth (``steps``) in a forest where each ``id`` has one lower ``parent``.

    All edges of a tree share the same ``tree_key``. Sorting by it puts most trees in a single Arrow batch, where they
    are resolved locally; large trees are split across batches. Each later iteration doubles the distance covered across
    batches (pointer jumping). Ids that have reached their root are not processed or materialized again.
    """
    sorted_edges = edges.orderBy(tree_key, "id").select("id", "parent")
    compressed = sorted_edges.mapInArrow(
        _compress_paths_per_batch,
        "id bigint, parent bigint, origin bigint, steps bigint",
    )
    paths = materialize(compressed.withColumn("arrived", lit(False)))
    resolved = paths.limit(0)
    while not paths.isEmpty():
        next_hops = (
            paths.union(resolved)
            .drop("parent")
            .toDF("origin", "next_origin", "next_steps", "next_arrived")
        )
        extended = materialize(
            lookup_join(paths, next_hops, ["origin"]).select(
                "id",
                "parent",
                coalesce("next_origin", "origin").alias("origin"),
                (col("steps") + null_to_zero("next_steps")).alias("steps"),
                coalesce("next_arrived", lit(True)).alias("arrived"),
            )
        )
        resolved = resolved.union(extended.where("arrived"))
        paths = extended.where("NOT arrived")
    return resolved.drop("arrived")


def _link_to_min_id_per_key(keys: DataFrame) -> DataFrame:
    """Link each id to the minimum id for its ``key``. Keys are shuffled once; unshared keys are never materialized."""
    salted = repartition_with_salt(
        keys.select("key", "id").where("key IS NOT NULL"), "key"
    )
    linked = salted.withColumn(
        "parent", F.min("id").over(Window.partitionBy("key", "salt"))
    )
    linked = materialize(linked.where("parent < id OR salt IS NOT NULL"))
    hot_key_rows = linked.where("salt IS NOT NULL").select("key", "id")
    min_ids = hot_key_rows.groupBy("key").agg(F.min("id").alias("parent"))
    edges = (
        linked.where("salt IS NULL")
        .drop("salt")
        .unionByName(hot_key_rows.join(broadcast(min_ids), "key"))
    )
    return edges.where("parent < id")


def _compress_paths_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Resolve each id to the furthest ancestor reachable within its Arrow batch."""
    for batch in batches:
        edges = batch.sort_by("id")
        ids = edges["id"].to_numpy()
        ancestors = edges["parent"].to_numpy().copy()
        distances = np.ones(len(ids), np.int64)
        while True:
            ancestor_indices = np.minimum(np.searchsorted(ids, ancestors), len(ids) - 1)
            has_next_hop = ids[ancestor_indices] == ancestors
            if not has_next_hop.any():
                break
            distances[has_next_hop] += distances[ancestor_indices[has_next_hop]]
            ancestors[has_next_hop] = ancestors[ancestor_indices[has_next_hop]]
        yield edges.append_column("origin", pa.array(ancestors)).append_column(
            "steps", pa.array(distances)
        )


def _find_overlapping_stars(stars: DataFrame) -> DataFrame:
    """Return the ``parent`` of each star that shares an id with another. Each id has at most one row per task."""
    members = stars.union(stars.selectExpr("parent AS id", "parent").distinct())
    star_counts = members.withColumn("stars", count("*").over(Window.partitionBy("id")))
    return star_counts.where("stars > 1").select("parent").distinct()


def _contract_partition_to_stars(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(
            np.column_stack([batch["id"].to_numpy(), batch["parent"].to_numpy()])
        )
        edge_count += batch.num_rows
        if edge_count >= max_edges:
            stars = _contract_to_stars(np.concatenate(buffer))
            # The highest id may have more edges in the next batch, so keep its edge in the buffer.
            buffer, edge_count = [stars[-1:]], 1
            yield pa.record_batch({"id": stars[:-1, 0], "parent": stars[:-1, 1]})
    if edge_count:
        stars = _contract_to_stars(np.concatenate(buffer))
        yield pa.record_batch({"id": stars[:, 0], "parent": stars[:, 1]})


def _contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Return one edge from each non-root id to the minimum id of its component, in ascending order of id."""
    ids, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(ids))
    while len(endpoints):
        np.minimum.at(parents, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return np.column_stack([ids, ids[parents]])[ids != ids[parents]]
