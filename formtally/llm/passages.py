"""Finds documents that share a long passage with another document, measured in words rather than bytes.

Suffixes are sampled as in ``suffixes``, using words instead of bytes. A span with an exact duplicate in another
document confirms both documents. Only the heads that occur in the remaining documents are compared window by window.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, first, struct

from formtally.llm.frames import (
    DOC_KEY_TYPE,
    doc_key,
    map_batches,
    stored,
    text_or_empty,
)
from formtally.llm.suffixes import select_minimizers, head_length
from formtally.llm.words import WordBatch, hash_strings, split_words
from formtally.operators.joins import lookup_join
from formtally.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

_WINDOW_SCHEMA = f"doc {DOC_KEY_TYPE}, head bigint, digest bigint"
_SPAN_SCHEMA = f"{_WINDOW_SCHEMA}, start bigint, length int"


def find_documents_sharing_passages(docs: DataFrame, window: int = 51) -> DataFrame:
    """Return the distinct ``doc`` keys of documents that share ``window`` consecutive words with another document.

    Words are split on ASCII whitespace and compared without normalization. A passage repeated only within one text
    does not count, but a duplicate row counts as another document. Ids may be null or duplicated, null text is treated
    as empty, and long texts are not truncated.
    """
    texts = docs.select(doc_key(), text_or_empty().alias("text"))
    matches = stored(
        _filter_repeated_keys(
            map_batches(texts, partial(_sample_spans, window), _SPAN_SCHEMA), ["head"]
        )
    )
    location = first(struct("doc", "start", "length")).alias("place")
    span_counts = matches.groupBy("head", "digest").agg(
        count("*").alias("copies"), location
    )
    variants = stored(span_counts.select("head", "copies", "place.*"))
    unique_spans = variants.where("copies = 1")
    # Join on location rather than span content to avoid skew when a passage has many duplicates.
    confirmed_docs = stored(
        matches.join(unique_spans, ["doc", "start"], "left_anti")
        .select("doc")
        .distinct()
    )

    unresolved_heads = stored(
        unique_spans.join(confirmed_docs, "doc", "left_anti").select("head").distinct()
    )
    candidates = lookup_join(variants, unresolved_heads, ["head"], "left_semi")
    requests = stored(
        candidates.groupBy("doc").agg(
            collect_list(struct("head", "start", "length")).alias("requests")
        )
    )
    windows = map_batches(
        texts.join(requests, "doc"), partial(_extract_windows, window), _WINDOW_SCHEMA
    )
    return stored(
        confirmed_docs.union(
            _filter_repeated_keys(windows, ["head", "digest"]).select("doc")
        ).distinct()
    )


def _filter_repeated_keys(df: DataFrame, key_cols: list[str]) -> DataFrame:
    df = stored(df)
    return lookup_join(
        df,
        stored(df.groupBy(key_cols).count().where("count > 1").select(key_cols)),
        key_cols,
        "left_semi",
    )


def _sample_spans(window: int, docs: pa.Array, texts: pa.Array) -> list:
    """Return the distinct spans of each text, with their start and length in words."""
    words, hashes, offsets = _hash_words(texts)
    window_starts = np.flatnonzero(words.remaining() >= window)
    minimizers = (
        select_minimizers(hashes, window)[window_starts]
        if len(window_starts)
        else window_starts
    )
    suffixes, first_indices, counts = np.unique(
        minimizers, return_index=True, return_counts=True
    )
    starts = window_starts[first_indices]
    lengths = counts + window - 1
    rows = words.rows[starts]
    digests = _hash_spans(hashes, starts, lengths)
    distinct = _distinct_indices_per_text(rows, digests)
    heads = _hash_spans(hashes, suffixes[distinct], head_length(window))
    return [
        docs.take(rows[distinct]),
        heads,
        digests[distinct],
        (starts - offsets[rows])[distinct],
        lengths[distinct],
    ]


def _extract_windows(
    window: int, docs: pa.Array, texts: pa.Array, requests: pa.Array
) -> list:
    """Return the distinct windows within the requested spans of each text."""
    _, hashes, offsets = _hash_words(texts)
    heads, starts, lengths = (
        field.to_numpy() for field in requests.flatten().flatten()
    )
    span_indices, window_offsets = np.nonzero(
        np.arange(window) <= lengths[:, None] - window
    )
    rows = pc.list_parent_indices(requests).to_numpy()[span_indices]
    digests = _hash_spans(
        hashes, offsets[rows] + starts[span_indices] + window_offsets, window
    )
    distinct = _distinct_indices_per_text(rows, digests)
    return [docs.take(rows[distinct]), heads[span_indices[distinct]], digests[distinct]]


def _hash_words(texts: pa.Array) -> tuple[WordBatch, np.ndarray, np.ndarray]:
    """Return the words of a batch, their hashes, and the offset of each text's first word."""
    words = split_words(texts)
    return (
        words,
        hash_strings(words.distinct)[words.ids],
        np.cumsum(words.counts) - words.counts,
    )


def _hash_spans(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    spans = (
        hashes[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, spans), np.uint64, len(starts)
    ).view(np.int64)


def _distinct_indices_per_text(rows: np.ndarray, digests: np.ndarray) -> np.ndarray:
    return np.unique(np.column_stack([rows, digests]), axis=0, return_index=True)[1]
