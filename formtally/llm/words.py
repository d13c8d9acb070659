"""Dictionary-encoded tokenization of text batches, so that tasks process each distinct word only once."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from formtally.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# 2^64 divided by the golden ratio, the usual odd multiplier for mixing bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordBatch(NamedTuple):
    """Ordered tokens: word ``i`` is ``distinct[ids[i]]`` in text ``rows[i]``; ``counts`` holds words per text."""

    distinct: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.cumsum(self.counts)[self.rows] - np.arange(len(self.ids))


def split_words(texts: pa.Array) -> WordBatch:
    """Tokenize texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(pc.binary_length(words), 0)
    encoded = words.filter(is_non_empty).dictionary_encode()
    rows = pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy()
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        rows,
        np.bincount(rows, minlength=len(texts)),
    )


def replace_punctuation(texts: pa.Array) -> pa.Array:
    """Replace everything except letters, combining marks and digits with whitespace."""
    return pc.replace_substring_regex(texts, r"[^\pL\pM\pN \n]+", " ")


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across tasks."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equal-length hash arrays element-wise. The result depends on the order of the arrays."""
    combined = np.uint64(0)
    for column in columns:
        combined = (combined + column) * _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(29)
    return combined
