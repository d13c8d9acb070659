"""Detect short licence notices, using fuzzy matching to tolerate misspellings.

A notice that allows k edits is split into k + 1 seeds, so every match contains at least one exact seed. An Aho-Corasick
automaton finds all seeds in a single pass, and fuzzy matching runs only on the few characters around each hit.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from formtally.llm.frames import cache_per_worker, text_or_empty, with_arrow_columns
from formtally.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# Licence names by label, matched exactly as consecutive words.
LICENSE_PHRASES = {
    "mit": ("mit license",),
    "apache": ("apache license",),
    "gpl": ("general public license",),
}

# Common short notices by label, matched fuzzily.
LICENSE_NOTICES = {
    "agpl": ("GNU Affero General Public License",),
    "all-rights-reserved": ("All rights reserved",),
    "apache": (
        "Licensed under the Apache License",
        "Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms",
        "BSD 3-Clause License",
        "BSD 2-Clause License",
    ),
    "cc-by": ("Licensed under CC BY 4.0", "Creative Commons Attribution"),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike",
    ),
    "gpl": ("GNU General Public License",),
    "lgpl": ("GNU Lesser General Public License",),
    "mit": ("under the MIT License", "Permission is hereby granted, free of charge"),
    "mpl": ("Mozilla Public License",),
    "public-domain": ("released into the public domain", "CC0 1.0 Universal"),
}

# A notice allows one edit per CHARACTERS_PER_EDIT characters, up to MAX_EDITS.
CHARACTERS_PER_EDIT = 12
MAX_EDITS = 3

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_SCAN_RESULT_SCHEMA = """n_words bigint, licenses array<struct<
    start: bigint, end: bigint, word: bigint, label: string, is_phrase: boolean, edits: int, score: double>>"""


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, Sequence[str]] = LICENSE_PHRASES,
    notices: Mapping[str, Sequence[str]] = LICENSE_NOTICES,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the phrase and notice matches ordered by position.

    Matching ignores ASCII case and treats non-alphanumeric ASCII characters as separators. Each match has ``start`` and
    ``end`` in code points, the zero-based index of its first ``word``, ``label``, ``edits`` and ``score`` (the fraction
    of unedited characters). All phrase matches are returned; among overlapping notices, only the best match is.

    A null or empty text has no words and no matches; long texts are not truncated. Each row is scanned independently,
    regardless of its other columns. Existing columns with the output names are overwritten.
    """
    get_matcher = cache_per_worker(
        docs.sparkSession, LicenseMatcher, dict(phrases), dict(notices)
    )

    def scan_batch(texts: pa.Array) -> list[tuple]:
        return list(zip(*map(get_matcher().scan, texts.to_pylist()), strict=True))

    return with_arrow_columns(docs, scan_batch, _SCAN_RESULT_SCHEMA, text_or_empty())


class _LicensePattern(NamedTuple):
    label: str
    text: str
    is_phrase: bool
    most_edits: int


class _Match(NamedTuple):
    start: int
    end: int
    edits: int
    wording: _LicensePattern


class LicenseMatcher:
    """Matches licence patterns against normalized text: lowercase words separated and surrounded by single spaces."""

    def __init__(
        self, phrases: Mapping[str, Sequence[str]], notices: Mapping[str, Sequence[str]]
    ):
        patterns = [
            _LicensePattern(label, _normalize_text(text), True, 0)
            for label, texts in phrases.items()
            for text in texts
        ]
        for label, texts in notices.items():
            for text in (_normalize_text(text).strip(" ") for text in texts):
                patterns.append(
                    _LicensePattern(
                        label,
                        text,
                        False,
                        min(len(text) // CHARACTERS_PER_EDIT, MAX_EDITS),
                    )
                )
        seeds = defaultdict(list)
        for pattern in patterns:
            n_seeds = pattern.most_edits + 1
            for start, end in pairwise(
                len(pattern.text) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seeds[pattern.text[start:end]].append((pattern, end))
        self._seeds = ahocorasick.Automaton()
        for seed, entries in seeds.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the word count and licence matches of a text."""
        normalized = _normalize_text(text)
        candidates = {
            (last + 1 - end, pattern)
            for last, entries in self._seeds.iter(normalized)
            for pattern, end in entries
        }
        matches = sorted(
            {
                match
                for start, pattern in candidates
                if (match := _verify_candidate(normalized, start, pattern))
            }
        )
        return normalized.count(" ") - 1, (
            _places(text, sorted(_resolve_overlaps(matches))) if matches else []
        )


def _normalize_text(text: str) -> str:
    return b" ".join(
        [b"", *text.encode().translate(_NORMALIZATION_TABLE).split(), b""]
    ).decode()


def _verify_candidate(
    normalized: str, start: int, pattern: _LicensePattern
) -> _Match | None:
    """Return the match with the fewest edits near the ``start`` offset implied by a seed hit, or None."""
    end = start + len(pattern.text)
    if start >= 0 and normalized.startswith(pattern.text, start):
        return _Match(start, end, 0, pattern)
    for edits in range(1, pattern.most_edits + 1):
        fuzzy_regex = regex.compile(f"(?:{regex.escape(pattern.text)}){{e<={edits}}}")
        for offset in sorted(
            range(max(start - edits, 0), start + edits + 1),
            key=lambda pos: abs(pos - start),
        ):
            if match := fuzzy_regex.match(normalized, offset, end + edits):
                return _Match(*match.span(), edits, pattern)
    return None


def _resolve_overlaps(matches: list[_Match]) -> Iterator[_Match]:
    """Yield all phrase matches and the best of any overlapping notices, scored by pattern length minus two per edit."""

    def score_match(match: _Match) -> tuple[int, int]:
        return len(match.wording.text) - 2 * match.edits, -match.edits

    best = None
    for match in matches:
        if match.wording.is_phrase:
            yield match
        elif best and match.start < best.end:
            best = max(best, match, key=score_match)
        else:
            yield from filter(None, [best])
            best = match
    yield from filter(None, [best])


def _places(text: str, matches: list[_Match]) -> list[tuple]:
    """Map matches in the normalized text to whole-word spans in the original text."""
    word_spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    space_offsets = list(
        accumulate((end - start + 1 for start, end in word_spans), initial=0)
    )
    results = []
    for start, end, edits, pattern in matches:
        first = bisect_right(space_offsets, start) - 1
        last = bisect_right(space_offsets, end - 2) - 1
        score = 1 - edits / len(pattern.text)
        results.append(
            (
                word_spans[first][0],
                word_spans[last][1],
                first,
                pattern.label,
                pattern.is_phrase,
                edits,
                score,
            )
        )
    return results
