"""Preprocess a text corpus: filter toxic documents, deduplicate, decontaminate, redact secrets and tokenise.

Each stage takes the Spark session, the previous stage's output, and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns, including extra columns
with any name. Null and empty texts pass every stage and encode to an empty token list; nulls in other columns are
preserved. Long texts are not truncated, and an empty input produces an empty output.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from formtally.llm import bpe
from formtally.llm.decontamination import detect_contamination
from formtally.llm.frames import stored
from formtally.llm.near_duplicates import drop_near_duplicates
from formtally.llm.queries import (
    TOKEN_RANKS,
    TOXICITY_THRESHOLD,
    read_corpus_table,
    train_corpus_toxicity_model,
)
from formtally.llm.secret_scan import redact_secrets, scan_secrets
from formtally.llm.toxicity import score_toxicity
from formtally.llm.vocabulary import resolve_tokenizer_path
from formtally.runtime import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``labels``. Duplicate rows get the same result."""
    scored_df = score_toxicity(
        _packed(docs), train_corpus_toxicity_model(spark, sf_dir)
    )
    return scored_df.where(col("toxicity") < TOXICITY_THRESHOLD).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates (0.8 similarity on 5-word shingles), keeping each cluster's lowest id."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with an item from ``benchmark``. Duplicate rows get the same result."""
    flagged_df = detect_contamination(
        _packed(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.where("NOT contaminated").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, except example values shared by many sources.

    No rows are dropped. ``n_chars`` is recomputed where the text changes.
    """
    masked_df = scan_secrets(_packed(docs), owner=col("row.source")).select(
        "row", redact_secrets().alias("text")
    )
    n_chars = when(col("text") != col("row.text"), length("text")).otherwise(
        col("row.n_chars")
    )
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return masked_df.select(updated_row.alias("row")).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document and return its ``doc_id``, ``lang``, ``source``, ``n_tokens`` and ``token_ids``."""
    encoded = bpe.encode(docs, resolve_tokenizer_path(TOKEN_RANKS))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline and save the result as Parquet, since the output of ``run`` only lasts until the job ends."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder that holds the documents, labels and benchmark tables"
    )
    parser.add_argument("result", help="new folder for the token ids as Parquet")
    options = parser.parse_args(arguments)
    run(build_session("formtally corpus pipeline"), options.data_dir).write.parquet(
        options.result
    )


def _packed(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and nest all columns in a ``row`` struct so operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


if __name__ == "__main__":
    main()
