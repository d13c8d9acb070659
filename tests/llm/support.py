"""Helpers for building and inspecting small synthetic test corpora."""

import random
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from formtally.llm.vocabulary import resolve_tokenizer_path

BPE_RANKS_PATH = resolve_tokenizer_path("byte_bpe_50k.tiktoken")
TOKENIZER_JSON_PATH = resolve_tokenizer_path("byte_bpe_50k.json")

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """id doc row rank count key hash host head start end item kind text_hash component kept n_words n_tokens
    toxic toxicity secrets leaks contaminated licenses removed remaining token_ids template _""".split()


def prose(seed: int, n_words: int) -> str:
    """Generate a deterministic sequence of random words that is distinct for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghijklnopqrstuvwz", k=rng.randint(4, 8)))
        for _ in range(n_words)
    )


def make_documents(spark, rows: list) -> DataFrame:
    """Build a documents DataFrame from texts, (doc_id, text) tuples or (doc_id, text, source) tuples."""
    normalized = [
        (*row, "web")[:3] if isinstance(row, tuple) else (n, row, "web")
        for n, row in enumerate(rows)
    ]
    records = [
        (n, text, text and "en", source, None if text is None else len(text))
        for n, text, source in normalized
    ]
    return table(spark, records, DOCUMENTS_SCHEMA)


def table(spark, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with two partitions, so results must be merged across tasks."""
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' columns, plus one with a dot in its name."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and IDs."""
    return [
        (1, None, None),
        (2, "", "web"),
        (3, " \n\t", "web"),
        (None, None, None),
        (None, prose(1, 90), "web"),
        (4, prose(2, 90), "web"),
        (4, prose(2, 90), "web"),
        (5, prose(3, 20), "web"),
        (5, prose(4, 20), None),
        (-6, prose(5, 40_000), "web"),
        (7, "naïve 😀 \x00 é 中文 x y", "web"),
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest output partition."""
    partition_sizes = Counter(
        row[-1] for row in df.select("*", spark_partition_id()).collect()
    )
    return max(partition_sizes.values())


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples for null-safe, order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
