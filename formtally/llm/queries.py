"""Report queries that run each corpus operator on a directory of tables, using the production parameters.

The directory contains ``documents``, ``pages``, ``benchmark`` and ``labels``, each as ``<name>.parquet``. Large outputs
such as texts and token ids are reported as digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from formtally.llm import bpe
from formtally.llm.decontamination import detect_contamination
from formtally.llm.frames import doc_key, text_or_empty
from formtally.llm.licenses import scan_licenses
from formtally.llm.minhash import MinHashSimilarity
from formtally.llm.near_duplicates import near_duplicates
from formtally.llm.page_templates import extract_articles
from formtally.llm.passages import find_documents_sharing_passages
from formtally.llm.quality_rules import evaluate_document_quality
from formtally.llm.repeats import remove_repeated_spans
from formtally.llm.secret_scan import BASE_SECRET_RULES, scan_secrets
from formtally.llm.token_counts import count_tokens
from formtally.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from formtally.llm.vocabulary import resolve_tokenizer_path

TOKENIZER_JSON = "byte_bpe_50k.json"
TOKEN_RANKS = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 512
TOXICITY_THRESHOLD = 0.5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from a Parquet file or directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% held out of training. A null id has no label and is never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents in ``data_dir``, excluding the held-out set."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out())
    return train_toxicity(_read_documents(spark, data_dir), labels)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, based on four-word shingles, and whether the document is kept."""
    return near_duplicates(
        _read_documents(spark, data_dir), MinHashSimilarity(shingle_words=4)
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's size in bytes and tokens, and how much of it fits in the context window."""
    counts = count_tokens(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER_JSON, tokenizer_dir),
        CONTEXT_TOKENS,
    )
    return counts.select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        "over_limit",
        "fitting_chars",
        "fitting_tokens",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and of the decoded bytes."""
    ranks_path = resolve_tokenizer_path(TOKEN_RANKS, tokenizer_dir)
    encoded = bpe.encode(_read_documents(spark, data_dir), ranks_path).select(
        "doc_id", "token_ids"
    )
    return bpe.decode(encoded, ranks_path).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by kind and verdict, and their spans. Each source is treated as an owner."""

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    base_kinds = [rule.name for rule in BASE_SECRET_RULES]
    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            _array_size(filter_secrets("kind", name)).alias(f"n_{name}")
            for name in base_kinds
        ),
        sha2(format_spans(filter_secrets("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        *(
            _array_size(filter_secrets("verdict", name)).alias(f"n_{name}")
            for name in ("live", "example", "placeholder")
        ),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license phrases and notices, with the score of the best match."""

    def format_labels(matches: Column) -> Column:
        return concat_ws(",", sort_array(array_distinct(matches["label"])))

    phrases = F.filter("licenses", lambda match: match["is_phrase"])
    spans = transform(
        "licenses",
        lambda match: concat_ws(":", match["label"], match["start"], match["end"]),
    )
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size(phrases).alias("n_base"),
        array_min(phrases["word"]).alias("first_word"),
        array_max(phrases["word"]).alias("last_word"),
        format_labels(phrases).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
        concat_ws(",", spans).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated with benchmark items, with their ids and maximum coverage."""
    return detect_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "contaminated",
        _array_size("leaks").alias("n_items"),
        concat_ws(",", col("leaks.item_id").cast("array<string>")).alias("items"),
        coalesce(array_max("leaks.coverage"), lit(0.0)).alias("coverage"),
        array_contains("leaks.reparameterised", True).alias("reparameterised"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality signals, and whether it and its source pass the quality rules."""
    return evaluate_document_quality(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the main text of each web page."""
    articles = extract_articles(read_corpus_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte substrings, with a digest of the remainder.

    ``shares_passage`` is true if more than 50 consecutive words also occur in another document. Such a passage may
    be too short in bytes to be removed.
    """
    docs = _read_documents(spark, data_dir)
    passage_flags = find_documents_sharing_passages(docs).withColumn(
        "shares_passage", lit(True)
    )
    report = remove_repeated_spans(docs).select(
        doc_key(),
        "doc_id",
        _n_bytes(),
        (_n_bytes() - length("remaining")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        sha2("remaining", 256).alias("kept_sha256"),
    )
    return (
        report.join(passage_flags, "doc", "left")
        .drop("doc")
        .fillna({"shares_passage": False})
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score, and whether its label was held out of training."""
    return score_toxicity(
        _read_documents(spark, data_dir), train_corpus_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _array_size(array: Column | str) -> Column:
    return size(array).cast("bigint")


def _n_bytes() -> Column:
    return octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
