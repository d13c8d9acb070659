"""Detect benchmark contamination in documents, including items whose numbers, names or units were substituted.

Each text has two views: its lowercased words, and its *template*, in which each number, unit and name (single- or
multi-word) is replaced by a typed slot. Sliding windows over both views are hashed and joined with the benchmark's.
A bounded-size Bloom filter drops nearly all non-matching corpus windows before the shuffle.

Windows of one view that match at the same offset between document and item form an *alignment*. It counts only if its
slots are consistent: names and units must map one-to-one throughout, otherwise the text means something different.
Numbers are exempt, since two numbers in a question may be equal by chance. Slots at either end of a text are also
exempt, because they can merge with the words next to a quotation. Verbatim matches always count.

A window may be mostly or entirely slots, so chance matches are filtered by a minimum literal word count per alignment.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from formtally.llm.frames import attach, doc_key, map_batches, stored, text_or_empty
from formtally.llm.words import (
    WordBatch,
    combine_hashes,
    hash_strings,
    split_words,
    replace_punctuation,
)
from formtally.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# English number words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()

# Units of length, mass, volume, time, speed, currency and a few others. Each also matches with a plural "s".
UNITS = """mm cm km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet ft
    yard mile mg kg milligram gram kilogram kilo ton tonne ounce oz pound lb ml milliliter millilitre liter litre gallon
    pint quart cup second minute hour day week month year mph kph dollar cent euro yen rupee percent degree watt volt
    joule newton acre hectare""".split()

# English words that often start a sentence. Any other capitalised word is treated as a name.
SENTENCE_STARTERS = """a after all an and as at before but by each every for from he her his how i if in is it its of on or she so
    that the their then there these they this to we what when where which while who why with you""".split()

LITERAL, NUMBER, UNIT, NAME = range(4)

# Minimum words per item, and minimum literal words per template alignment. Anything shorter would match by chance.
MIN_WORDS = 4

BLOOM_BITS_PER_WINDOW = 256
LARGEST_FILTER_BITS = 1 << 28
_PROBE_SHIFTS = (0, 18, 36)

_WINDOW_SCHEMA = """n_words int, width int, key bigint, place int, start int, end int, slots array<bigint>,
    literals array<int>, verbatim boolean"""


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_covered_words: int = 13,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add ``contaminated`` and ``leaks``, the items of ``benchmark`` (``item_id``, ``text``) found in each document.

    An item is leaked when matching windows cover at least ``min_covered_words`` or a ``min_coverage`` fraction of its
    words. Items shorter than ``window`` must match in full, and items under four words never match. Each leak has
    ``item_id``, ``n_covered``, ``coverage`` and ``reparameterised`` (true if part of it matched only by template).
    A template match needs four words, at any distance from each other, that are not numbers, names or units.

    Verbatim matching ignores case and punctuation. Null or empty texts are never flagged, and an empty benchmark flags
    nothing. Duplicate documents get the same result and duplicate items count once; both may have null ids. Long texts
    are not truncated. Existing columns with the output names are overwritten.
    """
    item = struct("item_id", xxhash64("text").alias("text_hash")).alias("item")
    item_windows = stored(
        _extract_windows(
            benchmark.select(item, text_or_empty()),
            partial(_extract_benchmark_windows, window),
        ).distinct()
    )
    widths, n_windows = item_windows.agg(collect_set("width"), count("*")).first()
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, n_windows)
    )
    candidates = _extract_windows(
        docs.select(doc_key(), text_or_empty()),
        lambda keys, texts: _extract_document_windows(
            widths or [window], bloom_filter.value, keys, texts
        ),
    )
    doc_windows = candidates.select(
        "doc", "key", col("place").alias("doc_place"), col("slots").alias("doc_slots")
    )

    slot_pairs = F.filter(
        arrays_zip("slots", "doc_slots"),
        lambda s: s["slots"].isNotNull() & s["doc_slots"].isNotNull(),
    )
    offset = col("doc_place") - col("place")
    alignments = (
        doc_windows.join(item_windows, "key")
        .groupBy("doc", "item", "n_words", "verbatim", offset)
        .agg(
            _collect_array_union(slot_pairs).alias("swaps"),
            _collect_array_union(sequence("start", col("end") - 1)).alias("covered"),
            size(_collect_array_union(col("literals"))).alias("n_literals"),
        )
    )
    significant = alignments.where(col("verbatim") | (col("n_literals") >= MIN_WORDS))
    n_item_values, n_doc_values = (
        size(array_distinct(col("swaps")[side])) for side in ("slots", "doc_slots")
    )
    consistent = significant.where(
        (n_item_values == size("swaps")) & (n_doc_values == size("swaps"))
    )
    matched = consistent.groupBy("doc", "item", "n_words").agg(
        size(_collect_array_union(col("covered"))).alias("n_covered"),
        size(_collect_array_union(when(col("verbatim"), col("covered")))).alias(
            "n_verbatim"
        ),
    )

    coverage = col("n_covered") / col("n_words")
    reparameterised = col("n_verbatim") < col("n_covered")
    leak = struct(
        "item.item_id",
        "n_covered",
        coverage.alias("coverage"),
        reparameterised.alias("reparameterised"),
    )
    leaked = matched.where(
        (col("n_covered") >= min_covered_words) | (coverage >= min_coverage)
    )
    annotated = attach(
        docs,
        stored(
            leaked.groupBy("doc").agg(sort_array(collect_list(leak)).alias("leaks"))
        ),
    )
    return annotated.withColumns(
        {"contaminated": col("leaks").isNotNull(), "leaks": coalesce("leaks", array())}
    )


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _extract_windows(keyed_texts: DataFrame, extract_fn) -> DataFrame:
    return map_batches(
        keyed_texts, extract_fn, f"{' '.join(keyed_texts.dtypes[0])}, {_WINDOW_SCHEMA}"
    )


def _build_bloom_filter(item_windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a Bloom filter of the window keys. Hitting the size cap adds false positives, which the join removes."""
    n_bits = min(LARGEST_FILTER_BITS, BLOOM_BITS_PER_WINDOW << n_windows.bit_length())
    probes = array(
        *(
            shiftrightunsigned("key", shift).bitwiseAND(n_bits - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    bits = item_windows.select(explode(probes).alias("bit"))
    bitmasks = (
        bits.groupBy(expr("bit DIV 64"))
        .agg(expr("bit_or(shiftleft(1L, INT(bit % 64)))"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return bitset.view(np.uint64)


def _extract_benchmark_windows(
    window: int, keys: pa.Array, texts: pa.Array
) -> list[pa.Array]:
    def filter_by_item_width(
        view: _SymbolView, width: int, starts: np.ndarray, _: np.ndarray
    ) -> np.ndarray:
        return starts[np.minimum(view.lengths[starts], window) == width]

    return _select_windows(
        keys, texts, range(min(MIN_WORDS, window), window + 1), filter_by_item_width
    )


def _extract_document_windows(
    widths: Sequence[int], bloom_filter: np.ndarray, keys: pa.Array, texts: pa.Array
) -> list[pa.Array]:
    def apply_bloom_filter(
        _view: _SymbolView, _width: int, starts: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        for shift in _PROBE_SHIFTS:
            bits = (hashes[starts] >> shift) & (len(bloom_filter) * 64 - 1)
            starts = starts[(bloom_filter[bits >> 6] >> (bits & 63)) & 1 == 1]
        return starts

    return _select_windows(keys, texts, widths, apply_bloom_filter)


def _select_windows(
    keys: pa.Array, texts: pa.Array, widths: Sequence[int], filter_fn: Callable
) -> list[pa.Array]:
    """Return the windows of both views selected by ``filter_fn(view, width, starts, hashes)``."""
    # Strip separators inside numbers, and split a unit attached to a number into a separate word.
    texts = pc.replace_substring_regex(texts, r"(\d)[.,](\d)", r"\1\2")
    words = split_words(
        replace_punctuation(pc.replace_substring_regex(texts, r"(\d)(\pL)", r"\1 \2"))
    )
    hashes = hash_strings(pc.utf8_lower(words.distinct))[words.ids]
    views = _SymbolView(words, hashes), _SymbolView(
        words, hashes, _classify_slot_types(words.distinct)[words.ids]
    )
    parts = [view.windows(keys, width, filter_fn) for view in views for width in widths]
    return [pa.concat_arrays(column) for column in zip(*parts, strict=True)]


def _classify_slot_types(words: pa.Array) -> np.ndarray:
    lower = pc.utf8_lower(words)

    def is_in(vocabulary: list[str]) -> pa.Array:
        return pc.is_in(lower, pa.array(vocabulary))

    masks = {
        NUMBER: pc.or_(pc.utf8_is_numeric(lower), is_in(NUMBER_WORDS)),
        UNIT: is_in([unit + suffix for unit in UNITS for suffix in ("", "s")]),
        NAME: pc.and_not(pc.utf8_is_title(words), is_in(SENTENCE_STARTERS)),
    }
    return np.select(
        [np.array(mask) for mask in masks.values()], list(masks), LITERAL
    ).astype(np.int8)


class _SymbolView:
    """A batch of texts encoded as symbols: one per literal word, and one per run of words with the same slot type.

    A window's ``width`` and ``place`` are measured in symbols; its ``start`` and ``end`` are measured in words.
    """

    def __init__(
        self, words: WordBatch, hashes: np.ndarray, types: np.ndarray | None = None
    ):
        self._words, self._verbatim = words, types is None
        types = np.full(len(hashes), LITERAL, np.int8) if self._verbatim else types
        is_start = np.ones(len(types), bool)
        is_start[1:] = (
            (types[1:] == LITERAL)
            | (types[1:] != types[:-1])
            | (words.rows[1:] != words.rows[:-1])
        )
        starts = np.flatnonzero(is_start)
        self._bounds = np.append(starts, len(types))
        self._types = types[starts]
        self._rows = words.rows[starts]
        self._values = np.add.reduceat(hashes, starts)
        self._symbols = np.where(
            self._types == LITERAL, self._values, self._types.astype(np.uint64)
        )
        counts = np.bincount(self._rows, minlength=len(words.counts))
        self._places = np.arange(len(starts)) - np.repeat(
            np.cumsum(counts) - counts, counts
        )
        self.lengths = np.repeat(counts, counts)

    def windows(
        self, keys: pa.Array, width: int, filter_fn: Callable
    ) -> list[pa.Array]:
        n_windows = max(len(self._symbols) - width + 1, 0)
        hashes = combine_hashes(
            self._symbols[offset : offset + n_windows] for offset in range(width)
        )
        starts = filter_fn(
            self, width, np.flatnonzero(self._places + width <= self.lengths), hashes
        )
        if not self._verbatim:
            # Windows without slots are already covered by the verbatim view.
            starts = starts[
                (self._types[starts[:, None] + np.arange(width)] != LITERAL).any(axis=1)
            ]
        rows = self._rows[starts]
        windows = starts[:, None] + np.arange(width)
        word_offsets = (np.cumsum(self._words.counts) - self._words.counts)[rows]
        return [
            keys.take(rows),
            pa.array(self._words.counts[rows]),
            pa.array(np.full(len(rows), width)),
            pa.array(hashes[starts].view(np.int64)),
            pa.array(self._places[starts]),
            pa.array(self._bounds[starts] - word_offsets),
            pa.array(self._bounds[starts + width] - word_offsets),
            self._slots(windows),
            self._literals(windows),
            pa.array(np.full(len(rows), self._verbatim)),
        ]

    def _slots(self, windows: np.ndarray) -> pa.Array:
        """Return the value hashes of each window's name and unit slots, with null for slots at either end of a text."""
        is_name_or_unit = np.isin(self._types[windows], (UNIT, NAME))
        slots = windows[is_name_or_unit]
        is_boundary = (self._places[slots] == 0) | (
            self._places[slots] == self.lengths[slots] - 1
        )
        values = pa.array(self._values[slots].view(np.int64), mask=is_boundary)
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(is_name_or_unit.sum(axis=1))), values
        )

    def _literals(self, windows: np.ndarray) -> pa.Array:
        """Return the positions of the literal words in each template window."""
        is_literal = (self._types[windows] == LITERAL) & (not self._verbatim)
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(is_literal.sum(axis=1))),
            self._places[windows[is_literal]],
        )
