"""Byte-level exact substring deduplication: removes every long substring that occurs more than once in a corpus.

The suffix index returns the suffixes that share a head (prefix). A span with an exact duplicate is repeated in full.
Only the other spans, at match boundaries, need their text, which is fetched once and compared within each head.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    inline,
    lit,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from formtally.llm.frames import (
    DOC_KEY_TYPE,
    attach,
    doc_key,
    prepare_for_skew_join,
    stored,
    text_or_empty,
    with_arrow_columns,
)
from formtally.llm.suffix_index import SuffixIndex
from formtally.llm.suffixes import cut_out, repeated_parts
from formtally.operators.joins import fetch_full_rows
from formtally.runtime import get_parallelism

# Approximate number of spans sorted together. A head with more distinct spans is compared window by window.
SPAN_CHUNK_SIZE = 8192


def remove_repeated_spans(
    docs: DataFrame, window: int = 400, batches: int = 4
) -> DataFrame:
    """Add ``removed``, the maximal UTF-8 byte spans covered by repeated substrings, and ``remaining``, the rest.

    A substring of ``window`` bytes is repeated if it also occurs at any other position, in the same text or another.
    All occurrences are removed, and substrings never cross document boundaries. The result does not depend on the
    number of ``batches`` used to build the index. ``remaining`` is binary, since a span may end inside a character.

    Null or empty text yields no spans and an empty ``remaining``. Duplicate rows count as repeats, and ids may be
    null or duplicated. Long texts are not truncated. Existing columns with the output names are overwritten.
    """
    index = SuffixIndex(docs.sparkSession, window)
    for batch in range(batches):
        index.add(docs.where(pmod(xxhash64("doc_id"), lit(batches)) == batch))
    return remove_indexed_repeats(docs, index)


def remove_indexed_repeats(
    docs: DataFrame, index: SuffixIndex, chunk_size: int = SPAN_CHUNK_SIZE
) -> DataFrame:
    """Like ``remove_repeated_spans``, for documents already added to ``index`` exactly once each, in any batches."""
    matches, window = index.matches(), index.window
    location = first(struct("doc", "start", "length", "lead"))
    variants = stored(
        matches.groupBy("head", "digest").agg(
            count("*").alias("copies"), location.alias("place")
        )
    )
    # Join on location rather than span content to avoid skew when a passage has many duplicates.
    unique_spans = variants.where("copies = 1").select("place.doc", "place.start")
    duplicate_spans = matches.join(unique_spans, ["doc", "start"], "left_anti")
    full_matches = duplicate_spans.select(
        "doc", "start", (col("start") + col("length")).alias("end")
    )

    candidates = stored(_select_candidate_spans(docs, variants))
    sort_matches = _compare_by_sorting(
        candidates.where(col("rivals") <= chunk_size), window, chunk_size
    )
    window_matches = _compare_by_window(
        candidates.where(col("rivals") > chunk_size), window
    )
    sorted_spans = sort_array(collect_set(struct("start", "end"))).alias("removed")
    docs_with_spans = attach(
        docs,
        stored(
            full_matches.union(sort_matches)
            .union(window_matches)
            .groupBy("doc")
            .agg(sorted_spans)
        ),
    )

    text_bytes = text_or_empty().cast("binary")
    schema = "removed array<struct<start: bigint, end: bigint>>, remaining binary"
    deduplicated = with_arrow_columns(
        docs_with_spans,
        cut_out,
        schema,
        when(col("removed").isNotNull(), text_bytes),
        col("removed"),
    )
    return deduplicated.withColumn("remaining", coalesce("remaining", text_bytes))


def _select_candidate_spans(docs: DataFrame, variants: DataFrame) -> DataFrame:
    """Return each distinct span with its ``bytes``, for heads with several spans of which at least one is unique."""
    head_stats = variants.groupBy("head").agg(
        count("*").alias("rivals"), F.min("copies").alias("fewest")
    )
    candidates = variants.join(
        prepare_for_skew_join(head_stats.where("rivals > 1 AND fewest = 1")), "head"
    )
    request = struct(
        xxhash64("head").alias("head_hash"),
        "rivals",
        "place.start",
        "place.length",
        "place.lead",
    )
    requests = candidates.groupBy("place.doc").agg(
        collect_list(request).alias("requests")
    )
    texts = fetch_full_rows(
        docs.select(doc_key(), text_or_empty().cast("binary").alias("data")),
        requests,
        "doc",
    )
    spans = transform(
        "requests",
        lambda r: r.withField("bytes", substring("data", r["start"] + 1, r["length"])),
    )
    return texts.select("doc", inline(spans))


def _compare_by_sorting(spans: DataFrame, window: int, chunk_size: int) -> DataFrame:
    compare = partial(repeated_parts, window)

    def compare_shard(shard: pa.Table) -> pa.Table:
        return compare(shard)

    n_shards = max(get_parallelism(spans.sparkSession), spans.count() // chunk_size)
    sharded = spans.withColumn("shard", pmod("head_hash", lit(n_shards)))
    return sharded.groupBy("shard").applyInArrow(
        compare_shard, f"doc {DOC_KEY_TYPE}, start bigint, end bigint"
    )


def _compare_by_window(spans: DataFrame, window: int) -> DataFrame:
    """Find repeats by counting window digests. Uses more rows than sorting, but spreads a skewed head across tasks."""
    offset = explode(sequence(lit(0), col("length") - window)).alias("offset")
    digest = unhex(sha2(substring("bytes", col("offset") + 1, window), 224))
    windows = spans.select("*", offset).select(
        "doc", expr("start + offset AS start"), digest.alias("digest")
    )
    repeated = prepare_for_skew_join(
        windows.groupBy("digest").count().where("count > 1")
    )
    return windows.join(repeated, "digest", "left_semi").select(
        "doc", "start", (col("start") + window).alias("end")
    )
