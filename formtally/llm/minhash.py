"""Executor-side near-duplicate detection: compute MinHash sketches and verify candidate pairs within small groups."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from formtally.llm.words import WordBatch, combine_hashes, hash_strings, split_words
from formtally.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# Maximum probability that the signature comparison rejects a pair whose similarity is exactly at the threshold.
SIGNATURE_FALSE_NEGATIVE_RATE = 1e-9

# Shingles per chunk, sized to stay in the CPU cache while all hash functions are applied.
SHINGLE_CHUNK_SIZE = 1 << 15


@dataclass(frozen=True)
class MinHashSimilarity:
    """MinHash LSH settings. Near duplicates have shingle sets with a Jaccard similarity of at least ``percent``.

    A shingle is ``shingle_words`` words, split on ASCII whitespace with A-Z lowercased; a shorter text is one shingle.
    A pair with similarity s shares no band with probability (1 - s ** band_rows) ** bands: by default, one in eight
    million at 0.8.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 5

    @property
    def hashes(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_rows

    def least_agreement(self) -> int:
        """Return how many signature positions must match, given ``SIGNATURE_FALSE_NEGATIVE_RATE``."""
        n, threshold = self.hashes, self.percent / 100
        pmf = (
            math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
            for k in range(n + 1)
        )
        return sum(cdf <= SIGNATURE_FALSE_NEGATIVE_RATE for cdf in accumulate(pmf))


def sketch(similarity: MinHashSimilarity, texts: pa.Array) -> tuple:
    """Return each text's distinct shingle count, shingle set digest, signature (one byte per hash) and band keys."""
    rows, shingles = _hash_shingles(texts, similarity.shingle_words)
    shingle_sets = [
        _sorted_unique(part)
        for part in np.split(shingles, np.searchsorted(rows, np.arange(1, len(texts))))
    ]
    signatures = _compute_signatures(rows, shingles, len(texts), similarity.hashes)
    bands = signatures.reshape(len(texts), similarity.bands, similarity.band_rows)
    band_keys = combine_hashes(
        [np.arange(similarity.bands, dtype=np.uint64), *np.moveaxis(bands, 2, 0)]
    )
    return (
        [len(shingle_set) for shingle_set in shingle_sets],
        [xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets],
        [signature.tobytes() for signature in signatures.astype(np.uint8)],
        list(band_keys.view(np.int64)),
    )


def shingle_holders(
    similarity: MinHashSimilarity, ids: pa.Array, texts: pa.Array
) -> list[pa.Array]:
    """Return each distinct shingle hash in the batch, with the minimum and maximum id of the texts containing it."""
    rows, shingles = _hash_shingles(texts, similarity.shingle_words)
    occurrences = pa.table({"shingle": shingles.view(np.int64), "id": ids.take(rows)})
    id_ranges = occurrences.group_by("shingle", use_threads=False).aggregate(
        [("id", "min"), ("id", "max")]
    )
    return [
        id_ranges[name].combine_chunks() for name in ("shingle", "id_min", "id_max")
    ]


def merge_components(
    similarity: MinHashSimilarity, least_agreement: int, group: pa.Table
) -> pa.Table:
    """Return an edge from each merged ``component`` in the group to the lowest one reachable through near duplicates.

    Only texts still in different components are compared: first by signature, then by exact Jaccard similarity.
    """
    old_labels = group["component"].to_numpy()
    labels, shingle_sets = old_labels.copy(), None
    signatures = np.frombuffer(
        b"".join(group["signature"].to_pylist()), np.uint8
    ).reshape(len(group), -1)
    for row in range(1, len(group)):
        candidates = np.flatnonzero(labels[:row] != labels[row])
        candidates = candidates[
            np.count_nonzero(signatures[candidates] == signatures[row], axis=1)
            >= least_agreement
        ]
        if not len(candidates):
            continue
        shingle_sets = shingle_sets or _exact_shingle_sets(
            group["text"].combine_chunks(), similarity.shingle_words
        )
        sizes = np.array([len(shingle_sets[i]) for i in candidates])
        is_shared = np.isin(
            np.concatenate([shingle_sets[i] for i in candidates]),
            shingle_sets[row],
            kind="table",
        )
        n_shared = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        matches = candidates[
            100 * n_shared
            >= similarity.percent * (sizes + len(shingle_sets[row]) - n_shared)
        ]
        labels_to_merge = labels[np.append(matches, row)]
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    edges = np.unique(
        np.column_stack([old_labels, labels])[old_labels != labels], axis=0
    )
    return pa.table({"id": edges[:, 0], "component": edges[:, 1]})


def _build_shingles(
    words: WordBatch, width: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each shingle's row index, and its word ids as columns. Short texts are padded with an unused word id."""
    remaining = words.remaining()
    starts = np.flatnonzero(
        (remaining >= width) | (remaining == words.counts[words.rows])
    )
    lengths = remaining[starts]
    pad_id = len(words.distinct)
    columns = [
        np.where(lengths > k, words.ids.take(starts + k, mode="clip"), pad_id)
        for k in range(width)
    ]
    return words.rows[starts], columns


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    rows, columns = _build_shingles(words, width)
    hashes = np.append(hash_strings(words.distinct), np.uint64(0))
    return rows, combine_hashes(hashes[column] for column in columns)


def _exact_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's shingle set as dictionary-encoded ids, which unlike hashes cannot collide."""
    words = split_words(pc.ascii_lower(texts))
    rows, columns = _build_shingles(words, width)
    shingle_ids = columns[0]
    for column in columns[1:]:
        pairs = shingle_ids.astype(np.int64) * (len(words.distinct) + 1) + column
        shingle_ids = pa.array(pairs).dictionary_encode().indices.to_numpy()
    return [
        _sorted_unique(part)
        for part in np.split(
            shingle_ids, np.searchsorted(rows, np.arange(1, len(texts)))
        )
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])


def _compute_signatures(
    rows: np.ndarray, shingles: np.ndarray, n_texts: int, n_hashes: int
) -> np.ndarray:
    """Compute each text's MinHash signature using the universal hash family (a * x + b mod 2^64) div 2^32."""
    multipliers, offsets = (
        hash_strings(pa.array([f"{name}{i}" for i in range(n_hashes)])) for name in "ab"
    )
    minima = np.full((n_texts, n_hashes), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(rows), SHINGLE_CHUNK_SIZE):
        chunk = slice(start, start + SHINGLE_CHUNK_SIZE)
        keys = shingles[chunk] >> np.uint64(32)
        row_starts = np.flatnonzero(np.diff(rows[chunk], prepend=-1))
        hashed = np.empty_like(keys)
        chunk_minima = np.empty((n_hashes, len(row_starts)), np.uint64)
        for multiplier, offset, out in zip(
            multipliers, offsets, chunk_minima, strict=True
        ):
            np.add(np.multiply(keys, multiplier, out=hashed), offset, out=hashed)
            np.minimum.reduceat(hashed, row_starts, out=out)
        chunk_rows = rows[chunk][row_starts]
        minima[chunk_rows] = np.minimum(minima[chunk_rows], chunk_minima.T)
    return minima >> np.uint64(32)
