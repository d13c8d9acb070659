"""Executor-side routines for suffix-array deduplication: sampling suffixes to index and extending their matches.

Suffixes are sampled with minimizers. In each *window* (a substring of the minimum duplicate length), the suffix whose
*head* (its leading bytes) has the lowest hash is indexed. Identical windows select the same head at the same offset,
so no duplicate is missed. Adjacent windows usually select the same suffix; the byte range they cover is its *stretch*.
"""

import numpy as np
import pyarrow as pa
import xxhash

from formtally.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

MAX_HEAD_LENGTH = 32

# Number of windows processed per chunk, regardless of text length.
WINDOW_CHUNK_SIZE = 1 << 16

# Odd multipliers, one for each doubling of the hashed length.
_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1)


def head_length(window: int) -> int:
    """Return the head length, a power of two. Longer heads reduce chance matches; shorter ones index fewer suffixes."""
    return min(MAX_HEAD_LENGTH, 1 << max(window.bit_length() - 2, 0))


def sample_suffixes(window: int, docs: pa.Array, texts: pa.Array) -> list:
    """Return each sampled suffix's head and document, and its stretch's start, length, suffix offset and digest."""
    blobs = texts.to_pylist()
    head_size = head_length(window)
    data = b"".join(blobs)
    offsets = np.cumsum([0, *map(len, blobs)])
    runs = [np.zeros((3, 0), np.int64)]
    for chunk_start in range(0, len(data) - window + 1, WINDOW_CHUNK_SIZE):
        minimizers = select_minimizers(
            np.frombuffer(
                data[chunk_start : chunk_start + WINDOW_CHUNK_SIZE + window - 1],
                np.uint8,
            ),
            window,
        )
        run_starts = np.flatnonzero(np.append(True, minimizers[1:] != minimizers[:-1]))
        runs.append(
            chunk_start
            + np.stack(
                [
                    minimizers[run_starts],
                    run_starts,
                    np.append(run_starts[1:], len(minimizers)) + window - 1,
                ]
            )
        )
    suffix_starts, starts, ends = np.concatenate(runs, axis=1)

    rows = np.searchsorted(offsets, suffix_starts, "right") - 1
    starts, ends = np.maximum(starts, offsets[rows]), np.minimum(
        ends, offsets[rows + 1]
    )
    rows, suffix_starts, starts, ends = (
        column[ends - starts >= window]
        for column in (rows, suffix_starts, starts, ends)
    )
    digests = (
        xxhash.xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts, ends, strict=True)
    )
    return [
        [
            data[suffix_start : suffix_start + head_size]
            for suffix_start in suffix_starts
        ],
        docs.take(rows),
        starts - offsets[rows],
        ends - starts,
        suffix_starts - starts,
        np.fromiter(digests, np.uint64).view(np.int64),
    ]


def repeated_parts(window: int, stretches: pa.Table) -> pa.Table:
    """Return the span of each stretch covered by windows that also occur in another of the ``stretches``.

    Suffixes and their reversed left contexts are sorted separately. A window covers some bytes of left context and
    takes the rest from its suffix. Two windows are equal when, for those two lengths, they fall in the same
    common-prefix run in both sort orders.
    """
    blobs = stretches["bytes"].to_pylist()
    suffix_offsets = stretches["lead"].to_numpy()
    min_lookback = window - (np.array([len(blob) for blob in blobs]) - suffix_offsets)
    right_rank, right_lcp = _compute_ranks_and_lcp(
        [blob[offset:] for blob, offset in zip(blobs, suffix_offsets, strict=True)],
        window,
    )
    left_rank, left_lcp = _compute_ranks_and_lcp(
        [
            blob[:offset][::-1]
            for blob, offset in zip(blobs, suffix_offsets, strict=True)
        ],
        window,
    )
    min_lookback = np.maximum(
        min_lookback,
        window - np.maximum(right_lcp[right_rank], right_lcp[right_rank + 1]),
    )
    max_lookback = np.minimum(
        suffix_offsets, np.maximum(left_lcp[left_rank], left_lcp[left_rank + 1])
    )

    min_match_lookback = np.full(len(blobs), window)
    max_match_lookback = np.full(len(blobs), -1)
    for lookback in range(window):
        rows = np.flatnonzero((min_lookback <= lookback) & (lookback <= max_lookback))
        if len(rows) > 1:
            right_run_ids = np.cumsum(right_lcp < window - lookback)[right_rank[rows]]
            left_run_ids = np.cumsum(left_lcp < lookback)[left_rank[rows]]
            _, group_ids, group_sizes = np.unique(
                right_run_ids << 32 | left_run_ids,
                return_inverse=True,
                return_counts=True,
            )
            duplicates = rows[group_sizes[group_ids] > 1]
            min_match_lookback[duplicates], max_match_lookback[duplicates] = (
                np.minimum(min_match_lookback[duplicates], lookback),
                lookback,
            )
    suffix_starts = stretches["start"].to_numpy() + suffix_offsets
    spans = {
        "doc": stretches["doc"],
        "start": suffix_starts - max_match_lookback,
        "end": suffix_starts - min_match_lookback + window,
    }
    return pa.table(spans).filter(max_match_lookback >= 0)


def cut_out(texts: pa.Array, part_lists: pa.Array) -> list[list]:
    """Merge each text's sorted parts into maximal spans. Return the spans and remaining bytes (None if no spans)."""
    span_lists, remainders = [], []
    for text, parts in zip(texts.to_pylist(), part_lists.to_pylist(), strict=True):
        spans = []
        for part in parts or ():
            if spans and part["start"] <= spans[-1]["end"]:
                spans[-1]["end"] = max(spans[-1]["end"], part["end"])
            else:
                spans.append(part)
        gaps = zip(
            [0, *(span["end"] for span in spans)],
            [*(span["start"] for span in spans), None],
            strict=True,
        )
        span_lists.append(spans)
        remainders.append(
            b"".join(text[start:end] for start, end in gaps) if spans else None
        )
    return [span_lists, remainders]


def select_minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Return the start offset of the lowest-hash head in each window, taking the leftmost on ties."""
    head_size = head_length(window)
    hashes = data.astype(np.uint32)
    for exponent, multiplier in enumerate(
        _HASH_MULTIPLIERS[: head_size.bit_length() - 1]
    ):
        hashes = hashes[: -(1 << exponent)] * multiplier + hashes[1 << exponent :]
    minima = (hashes * _HASH_MULTIPLIERS[0]).astype(np.uint64) << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    while step := min(width, window - head_size + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima.astype(np.uint32)


def _compute_ranks_and_lcp(
    strings: list[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort ranks and longest common prefix (LCP) array of the strings, padded to ``width``."""
    padded = np.array(strings, f"S{width}")
    order = np.argsort(padded)
    matrix = padded[order].view(np.uint8).reshape(len(strings), width)
    mismatches = matrix[1:] != matrix[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)
    return np.argsort(order), np.concatenate([[0], lcp, [0]])
