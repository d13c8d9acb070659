"""Cluster near-duplicate documents using MinHash LSH, verified by exact Jaccard similarity.

Documents with identical shingle sets are reduced to one representative. LSH buckets with the same minimum id form a
*cell*, so a text is shuffled once per cell instead of once per band. Candidate pairs are never materialized. Each task
processes a bounded-size *tile* of one cell and returns only the edges that merge its components:

1. A small cell is a single tile. A large cell is randomly partitioned into tiles, twice, which connects a large
   cluster of near duplicates at linear cost.
2. Members still outside a large cell's largest component (*minority members*, flagged by ``stray``) are compared with
   the rest of the cell, block by block, so no edge is missed. If there are many, those with too many unique shingles
   to reach the threshold are pruned first. This is typical of texts that share only boilerplate.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from formtally.llm import minhash
from formtally.llm.components import find_connected_components
from formtally.llm.frames import (
    doc_key,
    map_batches,
    prepare_for_skew_join,
    stored,
    text_or_empty,
    with_arrow_columns,
)
from formtally.llm.minhash import MinHashSimilarity
from formtally.operators.joins import fetch_full_rows

# Target block size. Blocks hold fewer documents when those exceed SHINGLES_PER_DOCUMENT shingles each.
DOCUMENTS_PER_BLOCK = 192
SHINGLES_PER_DOCUMENT = 1500

# Break-even point for pruning: comparing this many minority blocks costs about as much as counting a cell's shingles.
MAX_UNFILTERED_MINORITY_BLOCKS = 8


def near_duplicates(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` for each row.

    Texts that are null or have no words match nothing and are kept. The same applies to rows with a null id, whose
    ``component_id`` is null. Rows sharing an id are treated as one document with the edges of all its texts, and all
    get its result. Long texts are not truncated, and other columns are ignored.
    """
    return _cluster_documents(docs, similarity, block_documents).drop("doc")


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashSimilarity = MinHashSimilarity()
) -> DataFrame:
    """Return the documents that ``near_duplicates`` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated, keeping the first when ordered by the other columns.
    """
    duplicate_keys = stored(
        _cluster_documents(docs, similarity, DOCUMENTS_PER_BLOCK)
        .where("NOT kept")
        .select("doc")
        .distinct()
    )
    keyed_docs = docs.select(doc_key(), struct("*").alias("row"))
    rank = row_number().over(
        Window.partitionBy("doc").orderBy(to_json(col("row").dropFields("text")))
    )
    return (
        keyed_docs.withColumn("rank", rank)
        .where("rank = 1")
        .join(duplicate_keys, "doc", "left_anti")
        .select("row.*")
    )


def _cluster_documents(
    docs: DataFrame, similarity: MinHashSimilarity, block_documents: int
) -> DataFrame:
    schema = (
        "n_shingles bigint, digest binary, signature binary, band_keys array<bigint>"
    )
    texts = docs.select(
        col("doc_id").cast("bigint").alias("id"),
        doc_key(),
        text_or_empty().alias("text"),
    )
    sketches = stored(
        with_arrow_columns(
            texts, partial(minhash.sketch, similarity), schema, col("text")
        ).drop("text")
    )

    valid_sketches = sketches.where("id IS NOT NULL AND n_shingles > 0")
    rank = row_number().over(Window.partitionBy("digest").orderBy("id"))
    representatives = stored(valid_sketches.withColumn("rank", rank).where("rank = 1"))
    exact_matches = valid_sketches.join(
        representatives.select("digest", col("id").alias("component")), "digest"
    )

    members = stored(_get_cell_members(representatives, block_documents))
    member_sketches = representatives.join(
        members.select("id"), "id", "left_semi"
    ).select("doc", "signature", "n_shingles")
    candidates = stored(fetch_full_rows(texts, member_sketches, "doc"))
    edges = _tile_links(_assign_random_tiles(members), candidates, similarity)
    components = find_connected_components(
        edges.union(exact_matches.select("id", "component"))
    )

    large_cell_members = members.where("blocks > 1").drop("blocks")
    if not large_cell_members.isEmpty():
        unresolved = _prune_isolated_members(
            _flag_minority_members(large_cell_members, components),
            candidates,
            similarity,
            block_documents,
        )
        edges = _tile_links(
            _assign_minority_tiles(unresolved, block_documents), candidates, similarity
        )
        components = find_connected_components(components.union(edges))

    component = coalesce("component", "id")
    return sketches.join(components, "id", "left").select(
        "doc",
        col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def _block_count(weights: Column, block_documents: int) -> Column:
    return coalesce(
        ceil(F.sum(weights) / (block_documents * SHINGLES_PER_DOCUMENT)), lit(0)
    )


def _get_cell_members(representatives: DataFrame, block_documents: int) -> DataFrame:
    """Return one row per ``cell`` member, with its ``id``, its ``weight`` and the cell's size in ``blocks``."""
    weight = greatest("n_shingles", lit(SHINGLES_PER_DOCUMENT))
    banded = representatives.select(
        "id", weight.alias("weight"), explode("band_keys").alias("bucket")
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(F.min("id").alias("cell"), F.max("id").alias("last"))
        .where("cell < last")
    )
    members = stored(
        banded.join(prepare_for_skew_join(shared_buckets), "bucket")
        .select("cell", "id", "weight")
        .distinct()
    )
    cell_sizes = members.groupBy("cell").agg(
        _block_count(col("weight"), block_documents).alias("blocks")
    )
    return members.join(prepare_for_skew_join(cell_sizes), "cell")


def _assign_random_tiles(members: DataFrame) -> DataFrame:
    replicated = members.withColumn(
        "deal", explode(sequence(lit(1), least("blocks", lit(2))))
    )
    tile = struct(
        "cell",
        "deal",
        pmod(xxhash64("cell", "deal", "id"), col("blocks")).alias("block"),
    )
    return replicated.select(tile.alias("tile"), "id", col("id").alias("component"))


def _flag_minority_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of multi-component cells with their ``component``; ``stray`` flags those outside the largest."""
    labeled = stored(
        members.join(components, "id", "left").withColumn(
            "component", coalesce("component", "id")
        )
    )
    largest = F.max(struct("count", "component"))["component"].alias("largest")
    cell_stats = (
        labeled.groupBy("cell", "component")
        .count()
        .groupBy("cell")
        .agg(largest, count("*").alias("components"))
    )
    unresolved = labeled.join(
        prepare_for_skew_join(cell_stats.where("components > 1")), "cell"
    )
    return stored(
        unresolved.select(
            *labeled.columns, (col("component") != col("largest")).alias("stray")
        )
    )


def _prune_isolated_members(
    members: DataFrame,
    candidates: DataFrame,
    similarity: MinHashSimilarity,
    block_documents: int,
) -> DataFrame:
    """In cells with many minority members, drop texts that share too few shingles with all other texts combined."""
    minority_sizes = (
        members.where("stray")
        .groupBy("cell")
        .agg(_block_count(col("weight"), block_documents).alias("blocks"))
    )
    cells_to_prune = minority_sizes.where(
        col("blocks") > MAX_UNFILTERED_MINORITY_BLOCKS
    )
    if cells_to_prune.isEmpty():
        return members
    members_to_check = members.join(
        prepare_for_skew_join(cells_to_prune), "cell", "left_semi"
    ).select("cell", "id")
    texts = stored(candidates.join(members_to_check, "id", "left_semi"))
    get_id_ranges = partial(minhash.shingle_holders, similarity)
    id_ranges = map_batches(
        texts.select("id", "text"),
        get_id_ranges,
        "shingle bigint, id bigint, last bigint",
    )
    unique_shingles = (
        id_ranges.groupBy("shingle")
        .agg(F.min("id").alias("id"), F.max("last").alias("last"))
        .where("id = last")
    )
    doc_sizes = (
        texts.groupBy("id")
        .agg(F.max("n_shingles").alias("size"), count("*").alias("texts"))
        .where("texts = 1")
    )
    unique_counts = unique_shingles.groupBy("id").count().join(doc_sizes, "id")
    isolated_docs = unique_counts.where(
        100 * (col("size") - col("count")) < similarity.percent * col("size")
    )
    return stored(
        members.join(
            members_to_check.join(isolated_docs, "id", "left_semi"),
            ["cell", "id"],
            "left_anti",
        )
    )


def _assign_minority_tiles(members: DataFrame, block_documents: int) -> DataFrame:
    """Assign tiles that pair each minority block with every block in its cell. Minority blocks are numbered first."""
    is_minority, weight, minority_blocks, main_blocks = map(
        col, ("stray", "weight", "stray_blocks", "main_blocks")
    )
    cell_sizes = members.groupBy("cell").agg(
        _block_count(when(is_minority, weight), block_documents).alias("stray_blocks"),
        _block_count(when(~is_minority, weight), block_documents).alias("main_blocks"),
    )
    id_hash = xxhash64("id")
    block = when(is_minority, pmod(id_hash, minority_blocks)).otherwise(
        minority_blocks + pmod(id_hash, main_blocks)
    )
    partner_blocks = sequence(
        lit(0), minority_blocks + when(is_minority, main_blocks).otherwise(0) - 1
    )
    members_with_sizes = members.join(
        prepare_for_skew_join(cell_sizes.where(minority_blocks > 0)), "cell"
    )
    replicated = members_with_sizes.select(
        "*", block.alias("block"), explode(partner_blocks).alias("partner")
    )
    tile = struct(
        "cell",
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
    )
    return replicated.select(tile.alias("tile"), "id", "component")


def _tile_links(
    tiles: DataFrame, candidates: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    merge = partial(minhash.merge_components, similarity, similarity.least_agreement())

    def find_edges(tile: pa.Table) -> pa.Table:
        return merge(tile)

    tile_docs = tiles.join(candidates, "id").select(
        "tile", "component", "signature", "text"
    )
    return stored(
        tile_docs.groupBy("tile").applyInArrow(
            find_edges, "id bigint, component bigint"
        )
    )
