"""Byte-level BPE vocabulary: file loaders, an Aho-Corasick token automaton, and token pair compatibility checks.

Bytes are represented as Latin-1 strings, one character per byte, because the automaton operates on strings. The encoder
and the token counter rely on the same invariant: a token sequence is the BPE encoding of its bytes if and only if every
adjacent pair is the encoding of its own bytes.
"""

import base64
import json
import math
import os
from collections.abc import Callable, Hashable
from itertools import pairwise
from pathlib import Path

import ahocorasick
import regex

from formtally.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# Pre-tokenization pattern that byte-level BPE tokenizers use to split text into independently encoded pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points of letters and digits added after Unicode 16.0, the version the tokenizer libraries use for splitting.
POST_UNICODE_16_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""

# Start-of-sequence sentinel that precedes the first token.
START = ""

MAX_CACHE_ENTRIES = 400_000
MAX_CACHE_KEY_LENGTH = 64


class BoundedCache(dict):
    """A size-bounded memoization cache. Unlike ``lru_cache``, a cache hit needs no Python function call."""

    def __init__(self, function: Callable, max_entries: int = MAX_CACHE_ENTRIES):
        super().__init__()
        self._function = function
        self._entries = max_entries

    def __missing__(self, key: Hashable):
        result = self._function(key)
        if len(self) >= self._entries:
            self.clear()
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            self[key] = result
        return result


class Vocabulary:
    """BPE tokens and their ``ids``. Pairs are ranked by ``merges`` if given, otherwise by the merged token's ID."""

    def __init__(
        self, ids: dict[str, int], merges: dict[tuple[str, str], int] | None = None
    ):
        if any(chr(byte) not in ids for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.ids = ids
        self._merges = merges
        self.automaton = ahocorasick.Automaton()
        for token in ids:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.compatible = BoundedCache(self._survives_merging)

    def _rank(self, pair: tuple[str, str]) -> float:
        return (
            self.ids.get(pair[0] + pair[1], math.inf)
            if self._merges is None
            else self._merges.get(pair, math.inf)
        )

    def _survives_merging(self, pair: tuple[str, str]) -> bool:
        parts = list("".join(pair))
        ranks = list(map(self._rank, pairwise(parts)))
        while (min_rank := min(ranks, default=math.inf)) < math.inf:
            merge_index = ranks.index(min_rank)
            parts[merge_index] += parts.pop(merge_index + 1)
            del ranks[merge_index]
            for i in range(max(merge_index - 1, 0), min(merge_index + 1, len(ranks))):
                ranks[i] = self._rank((parts[i], parts[i + 1]))
        return parts == [token for token in pair if token != START]


def compile_split_pattern(pattern: str) -> "regex.Pattern":
    """Compile a split pattern with letters and digits pinned to Unicode 16.0, so ``regex`` upgrades keep IDs stable."""
    char_ranges = regex.sub(
        r"\s*(\w+)", lambda match: chr(int(match[1], 16)), POST_UNICODE_16_RANGES
    )
    # The outer range lets common characters skip the scan of individual ranges.
    excluded_class = f"[[{char_ranges[0]}-{char_ranges[-1]}]&&[{char_ranges}]]"
    return regex.compile(
        regex.sub(
            r"\\p\{[LN]\w?\}", lambda match: f"[{match[0]}--{excluded_class}]", pattern
        ),
        regex.VERSION1,
    )


def as_latin1(text: str) -> str:
    """Return the UTF-8 bytes of ``text`` as a Latin-1 string, one character per byte."""
    return text.encode().decode("latin-1")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[str, int]:
    """Read token IDs from a .tiktoken file, where each line holds a base64-encoded token and its rank."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {
        base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in lines
    }


def read_tokenizer_json(
    path: str,
) -> tuple[dict[str, int], dict[tuple[str, str], int], list[str]]:
    """Read token IDs, merge ranks and special tokens from a Hugging Face ``tokenizers`` byte-level BPE file."""
    tokenizer = json.loads(Path(path).read_bytes())
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    added_tokens = tokenizer["added_tokens"]
    if (
        tokenizer["normalizer"]
        or (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        != ("ByteLevel", False)
        or not pre_tokenizer.get("use_regex", True)
        or any(
            model.get(option)
            for option in ("dropout", "ignore_merges", "end_of_word_suffix")
        )
        or any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

    # The file stores printable bytes as is and maps the rest to characters starting at U+0100.
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    byte_decoder = dict(enumerate(unprintable, 256))
    special_tokens = [token["content"] for token in added_tokens]
    ids = {
        token.translate(byte_decoder): token_id
        for token, token_id in model["vocab"].items()
        if token not in special_tokens
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = {
        (left.translate(byte_decoder), right.translate(byte_decoder)): rank
        for rank, (left, right) in enumerate(pairs)
    }
    return ids, merges, special_tokens
