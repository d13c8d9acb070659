"""Byte-level BPE encoding (longest match with backtracking) and decoding. Neither requires a shuffle."""

from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from formtally.llm.frames import cache_per_worker, text_or_empty, with_arrow_columns
from formtally.llm.vocabulary import (
    SPLIT_PATTERN,
    START,
    BoundedCache,
    Vocabulary,
    as_latin1,
    compile_split_pattern,
    read_ranks,
)
from formtally.runtime import pickle_module_by_value

pickle_module_by_value(__name__)


def encode(docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``token_ids`` by pre-tokenising with ``pattern`` and encoding each match using a .tiktoken ranks file.

    Special token strings are encoded as ordinary text. Null or empty text produces an empty list. Runtime is linear
    in the text length, even for a single long word. Each row is encoded independently, regardless of its other
    columns, and an existing ``token_ids`` column is overwritten.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, Encoder, read_ranks(ranks_file), pattern
    )
    return with_arrow_columns(
        docs,
        lambda texts: [get_encoder().encode(texts)],
        "token_ids array<int>",
        text_or_empty(),
    )


def decode(encoded_df: DataFrame, ranks_file: str) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column; null if the list is null or any id is null or unknown."""
    get_token_table = cache_per_worker(
        encoded_df.sparkSession, _build_token_table, read_ranks(ranks_file)
    )

    def decode_batch(id_lists: pa.Array) -> list[pa.Array]:
        tokens = get_token_table()
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
        )
        offsets = np.cumsum(pc.list_value_length(id_lists).fill_null(0))
        token_lists = pa.ListArray.from_arrays(
            np.append(0, offsets), tokens.take(valid_ids), mask=id_lists.is_null()
        )
        return [pc.binary_join(token_lists, b"")]

    return with_arrow_columns(
        encoded_df, decode_batch, "decoded binary", col("token_ids")
    )


class Encoder:
    """Batch BPE encoder that caches the token ids of each pre-tokenised piece."""

    def __init__(self, ranks: dict[str, int], pattern: str = SPLIT_PATTERN):
        self._vocabulary = Vocabulary(ranks)
        self._split = compile_split_pattern(pattern).findall
        self._packed_ids = BoundedCache(self._encode_piece)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        packed_ids = [
            b"".join(map(self._packed_ids.__getitem__, self._split(text)))
            for text in texts.to_pylist()
        ]
        ids = np.frombuffer(b"".join(packed_ids), np.int32)
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, packed_ids)]) // ids.itemsize, ids
        )

    def _encode_piece(self, piece: str) -> bytes:
        data, ids = as_latin1(piece), self._vocabulary.ids
        return array(
            "i",
            [
                ids[token]
                for token in ([data] if data in ids else self._backtrack(data))
            ],
        ).tobytes()

    def _backtrack(self, data: str) -> list[str]:
        """Greedily select the longest token compatible with the previous one, backtracking when there is none.

        At most one compatible sequence ends at each position, so a rejected candidate never needs to be retried.
        """
        candidates = [[] for _ in data]
        for end_index, token in self._vocabulary.automaton.iter(data):
            candidates[end_index + 1 - len(token)].append(token)
        tokens, position = [START], 0
        while position < len(data):
            if not candidates[position]:
                position -= len(tokens.pop())
            elif self._vocabulary.compatible[
                tokens[-1], (token := candidates[position].pop())
            ]:
                tokens.append(token)
                position += len(token)
        return tokens[1:]


def _build_token_table(ranks: dict[str, int]) -> pa.Array:
    tokens_by_rank = {rank: token.encode("latin-1") for token, rank in ranks.items()}
    return pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        pa.binary(),
    )
