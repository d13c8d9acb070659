"""Rule-based quality filtering for documents and their hosts, implemented entirely in native Spark SQL.

Failure rates from small samples are unreliable: two failures out of two do not prove that a host is bad. Each host's
rate is therefore shrunk towards the mean across hosts, using a beta prior fitted to the between-host variance.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    avg,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_samp,
    when,
    xxhash64,
)

from formtally.llm.frames import let, stored, text_or_empty
from formtally.llm.urls import extract_host
from formtally.operators.joins import lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

MIN_WORDS = 10
MAX_REPEATED_WORDS_PERCENT = 20
MAX_SYMBOLS_PERCENT = 10
MAX_REPEATED_LINES_PERCENT = 30

# Bounds on the prior strength, as a pseudo-count of documents per host.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0


def evaluate_document_quality(
    docs: DataFrame, source_col: Column | str = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the ``with_quality_signals`` columns, ``host`` and its verdict, and ``kept`` for each row.

    ``source_col`` holds a URL or a host name. A document is kept unless it fails a base rule or its host is rejected.
    A host is rejected when its smoothed ``host_failure_rate`` exceeds ``max_failure_rate``. A row without a host has a
    null rate and is evaluated on the base rules alone. Null or empty text fails the minimum word count. Duplicate rows
    and null ids are all counted and preserved. Other columns are ignored.
    """
    signals = stored(
        with_quality_signals(
            docs.select("doc_id", extract_host(source_col).alias("host"), "text")
        ).drop("text")
    )
    host_verdicts = stored(
        evaluate_host_quality(signals, max_failure_rate).select(
            "host", "host_failure_rate", "host_rejected"
        )
    )
    joined = lookup_join(signals, host_verdicts, ["host"]).fillna(
        {"host_rejected": False}
    )
    return joined.withColumn("kept", ~col("base_failed") & ~col("host_rejected"))


def with_quality_signals(docs: DataFrame) -> DataFrame:
    """Add the counts used by the quality rules, and ``base_failed`` for too few words or too many repeated words.

    ``word_chars`` counts the code points in words, ``n_lines`` the non-blank lines, and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_repeat_words`` counts the words covered by a 5-gram that is repeated in the text.
    """
    text = text_or_empty()

    def word_counts(words: Column) -> Column:
        return array(
            size(words), length(array_join(words, "")), _count_repeated_words(words)
        )

    def line_counts(lines: Column) -> Column:
        return array(size(lines), size(lines) - size(array_distinct(lines)))

    counts = concat(
        let(regexp_extract_all(text, lit(WORD_PATTERN), 0), word_counts),
        let(
            F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
            line_counts,
        ),
        array(regexp_count(text, lit(SYMBOL_PATTERN))),
    )
    signal_cols = (
        "n_words",
        "word_chars",
        "n_repeat_words",
        "n_lines",
        "n_dup_lines",
        "n_symbols",
    )
    packed = docs.withColumn(signal_cols[0], counts.cast("array<bigint>"))
    rules = _failure_conditions()
    signals = packed.withColumns(
        {name: col(signal_cols[0])[i] for i, name in enumerate(signal_cols)}
    )
    return signals.withColumn(
        "base_failed", rules["too_short"] | rules["repeated_words"]
    )


def evaluate_host_quality(
    signals: DataFrame, max_failure_rate: float = 0.5
) -> DataFrame:
    """Return the document count, failure counts (per rule and overall), smoothed rate and verdict for each ``host``."""
    rules = _failure_conditions()
    host_stats = stored(
        signals.where("host IS NOT NULL")
        .groupBy("host")
        .agg(
            count("*").alias("n_documents"),
            *(
                count_if(condition).alias(f"n_{rule}")
                for rule, condition in rules.items()
            ),
            count_if(reduce(operator.or_, rules.values())).alias("n_failed"),
        )
    )
    mean, strength = _estimate_beta_prior(host_stats)
    smoothed_rate = (col("n_failed") + mean * strength) / (
        col("n_documents") + strength
    )
    return host_stats.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_rejected": smoothed_rate > max_failure_rate,
        }
    )


def _failure_conditions() -> dict[str, Column]:
    return {
        "too_short": col("n_words") < MIN_WORDS,
        "repeated_words": 100 * col("n_repeat_words")
        > MAX_REPEATED_WORDS_PERCENT * col("n_words"),
        "symbol_heavy": 100 * col("n_symbols")
        > MAX_SYMBOLS_PERCENT * col("word_chars"),
        "repeated_lines": 100 * col("n_dup_lines")
        > MAX_REPEATED_LINES_PERCENT * col("n_lines"),
    }


def _estimate_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength (alpha plus beta) by the method of moments.

    Hosts are weighted equally so that one large host cannot dominate the prior. The sampling variance caused by
    small hosts is subtracted first.
    """
    rate = col("n_failed") / col("n_documents")
    mean, variance, mean_inverse_size = host_stats.agg(
        avg(rate), var_samp(rate), avg(1 / col("n_documents"))
    ).first()
    if not variance or mean_inverse_size == 1:
        return mean or 0.0, STRONGEST_PRIOR
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    return mean, max(WEAKEST_PRIOR, 1 / max(correlation, 1 / (STRONGEST_PRIOR + 1)) - 1)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows. Most texts have no duplicate window hashes and skip the sort."""
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)

    def window_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            return entry["words"].isin(
                get(sorted_windows, i - 1)["words"], get(sorted_windows, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        increments = transform(
            repeated_starts,
            lambda start, i: least(
                get(repeated_starts, i + 1) - start, lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    n_distinct = size(
        array_distinct(transform(starts, lambda start: xxhash64(*window_at(start))))
    )
    windows = transform(
        starts,
        lambda i: struct(
            concat_ws(" ", *window_at(i)).alias("words"), i.alias("start")
        ),
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(n_distinct > size(words) - REPEAT_WINDOW, 0)
        .otherwise(
            let(let(sort_array(windows), find_repeated_starts), count_covered_words)
        )
    )
