"""Compute exact token counts for every prefix of a text, so budget checks and truncation need no re-encoding.

A prefix encodes as a shorter prefix plus one token: the only token ending at that position that is compatible with the
preceding token. All counts can therefore be computed in one pass. Counts are not monotonic, since a whole word often
takes fewer tokens than one of its prefixes.
"""

from itertools import compress

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, left, transform, when

from formtally.llm.frames import cache_per_worker, text_or_empty, with_arrow_columns
from formtally.llm.vocabulary import (
    SPLIT_PATTERN,
    START,
    BoundedCache,
    Vocabulary,
    as_latin1,
    compile_split_pattern,
    read_tokenizer_json,
)
from formtally.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

_PRETOKENIZER_PATTERN = compile_split_pattern(SPLIT_PATTERN)
_WHITESPACE_RUN_PATTERN = regex.compile(r"\s\s+")

# Contractions that the pre-tokenizer splits into two pieces when their last letter is truncated.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")

_UTF8_START_BYTE_TABLE = bytes(byte >> 6 != 0b10 for byte in range(256))

# Many pieces share the same delta-encoded counts, so a cache entry takes little more memory than its key.
MAX_CACHED_PIECES = 1_000_000


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int) -> DataFrame:
    """Add ``n_tokens``, ``over_limit``, and the size of the longest prefix that encodes to at most ``limit`` tokens.

    The prefix size is reported as ``fitting_chars`` and ``fitting_tokens``. Each special token in the text counts as
    one token, and none are added. Null or empty text has 0 tokens; long text is counted in full. Rows are counted
    independently, regardless of other columns. Existing columns with the output names are replaced.
    """
    if limit < 0:
        raise ValueError("The token limit must not be negative.")
    get_counter = cache_per_worker(
        docs.sparkSession, PrefixTokenCounter, *read_tokenizer_json(tokenizer_json)
    )

    def count_batch(texts: pa.Array) -> np.ndarray:
        results = np.zeros((3, len(texts)), np.int64)
        for row, counts in enumerate(
            map(get_counter().prefix_counts, texts.to_pylist())
        ):
            prefix_length = np.flatnonzero(counts <= limit)[-1]
            results[:, row] = counts[-1], prefix_length, counts[prefix_length]
        return results

    output_schema = "n_tokens bigint, fitting_chars bigint, fitting_tokens bigint"
    return with_arrow_columns(
        docs, count_batch, output_schema, text_or_empty()
    ).withColumn("over_limit", col("n_tokens") > limit)


def with_prefix_counts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``prefix_counts``, an array where element i is the token count of the first i code points."""
    get_counter = cache_per_worker(
        docs.sparkSession, PrefixTokenCounter, *read_tokenizer_json(tokenizer_json)
    )

    def compute_prefix_counts(texts: pa.Array) -> list[list[np.ndarray]]:
        return [list(map(get_counter().prefix_counts, texts.to_pylist()))]

    return with_arrow_columns(
        docs, compute_prefix_counts, "prefix_counts array<int>", text_or_empty()
    )


def truncate_to_token_budget(budget: Column | int) -> Column:
    """Return the longest prefix of ``text`` within a fixed or per-row token budget, using ``prefix_counts``."""
    lengths = transform(
        "prefix_counts", lambda count, length: when(count <= budget, length)
    )
    return left(text_or_empty(), array_max(lengths))


class PrefixTokenCounter:
    """Computes a text's prefix token counts from the cached, delta-encoded counts of its pre-tokenized pieces."""

    def __init__(
        self,
        ids: dict[str, int],
        merges: dict[tuple[str, str], int],
        special_tokens: list[str],
    ):
        self._vocabulary = Vocabulary(ids, merges)
        self._specials = regex.compile(
            "|".join(map(regex.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._steps = BoundedCache(self._piece_steps, MAX_CACHED_PIECES)
        self._packed = BoundedCache(_delta_encode)

    def prefix_counts(self, text: str) -> np.ndarray:
        """Return the token count of ``text[:i]`` for every i from 0 through ``len(text)``."""
        counts = np.zeros(len(text) + 1, np.int32)
        segment_start = 0
        for match in self._specials.finditer(text):
            match_start, match_end = match.span()
            counts[segment_start : match_start + 1] = counts[
                segment_start
            ] + self._ordinary_counts(text[segment_start:match_start])
            # A truncated special token is ordinary text, and it changes how the preceding text is split.
            truncated_counts = counts[segment_start] + self._ordinary_counts(
                text[segment_start : match_end - 1]
            )
            counts[match_start + 1 : match_end] = truncated_counts[
                match_start + 1 - segment_start :
            ]
            counts[match_end], segment_start = counts[match_start] + 1, match_end
        counts[segment_start:] = counts[segment_start] + self._ordinary_counts(
            text[segment_start:]
        )
        return counts

    def _ordinary_counts(self, text: str) -> np.ndarray:
        counts = self._running_counts(_PRETOKENIZER_PATTERN.findall(text))
        # A whitespace run is split before its last character when text follows, but is one piece at the end of a prefix.
        for run in _WHITESPACE_RUN_PATTERN.finditer(text):
            counts[run.end()] = counts[run.start()] + self._running_counts([run[0]])[-1]
        return counts

    def _running_counts(self, pieces: list[str]) -> np.ndarray:
        deltas = np.frombuffer(b"".join(map(self._steps.__getitem__, pieces)), np.int16)
        return np.append(0, deltas).cumsum()

    def _piece_steps(self, piece: str) -> bytes:
        data = as_latin1(piece)
        compatible = self._vocabulary.compatible
        last_tokens, counts, next_index = [START], [0], 0
        for end_index, token in self._vocabulary.automaton.iter(data):
            if end_index == next_index and compatible[last_tokens[-len(token)], token]:
                last_tokens.append(token)
                counts.append(counts[-len(token)] + 1)
                next_index += 1
        if len(data) > len(piece):
            counts = [
                *compress(counts, piece.encode().translate(_UTF8_START_BYTE_TABLE)),
                counts[-1],
            ]
        if piece in _LONG_CONTRACTIONS:
            counts[2] = 2
        return self._packed[tuple(counts)]


def _delta_encode(counts: tuple[int, ...]) -> bytes:
    return np.diff(counts).astype(np.int16).tobytes()
