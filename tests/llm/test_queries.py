"""Tests for corpus reports on the sample tables against SQL, tokenizer libraries, brute force and held-out labels."""

import hashlib
import html
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from formtally.llm import queries, queries_sql
from tests.llm.oracles import (
    reference_base_spans,
    reference_token_count,
    library_ids,
    shares_passage,
    reference_remove_repeats,
)
from tests.llm.support import make_documents, sort_rows


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{name}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def assert_leading_columns(report, expected: list[tuple]) -> None:
    assert sort_rows(row[: len(expected[0])] for row in report.collect()) == sort_rows(
        expected
    )


@pytest.fixture(scope="module")
def docs(sample_dir) -> list[tuple]:
    return read_rows(sample_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    "report, sql",
    [
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.quality_verdicts, queries_sql.QUALITY_SIGNALS),
        (queries.license_scan, queries_sql.LICENSE_PHRASES),
    ],
    ids=["near_duplicates", "quality", "licenses"],
)
def test_report_matches_reference_sql(spark, sample_dir, report, sql):
    expected = (
        duckdb.connect()
        .register("documents", pq.read_table(f"{sample_dir}/documents.parquet"))
        .sql(sql)
    )
    assert_leading_columns(
        report(spark, sample_dir).select(expected.columns), expected.fetchall()
    )


def test_token_counts(spark, sample_dir, docs):
    expected = [
        (n, len(text.encode()), count := reference_token_count(text), count > 512)
        for n, text in docs
    ]
    assert_leading_columns(queries.token_counts(spark, sample_dir), expected)


def test_bpe_round_trip(spark, sample_dir, docs):
    expected = [
        (
            n,
            len(ids := library_ids(text)),
            sha256(" ".join(map(str, ids))),
            sha256(text),
        )
        for n, text in docs
    ]
    assert_leading_columns(queries.bpe_round_trip(spark, sample_dir), expected)


def test_secret_scan(spark, sample_dir, docs):
    expected = []
    for n, text in docs:
        spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_base_spans(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append((n, *counts, sha256(",".join(spans))))
    assert_leading_columns(queries.secret_scan(spark, sample_dir), expected)


def test_benchmark_leaks(spark, sample_dir, docs):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(text) for text, in read_rows(sample_dir, "benchmark", "text")]
    expected = [(n, any(map(normalize(text).__contains__, items))) for n, text in docs]
    assert any(leaked for _, leaked in expected)
    assert_leading_columns(queries.benchmark_leaks(spark, sample_dir), expected)


def test_page_articles(spark, sample_dir):
    expected = []
    for n, url, markup in read_rows(sample_dir, "pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = re.split("</?(?:h1|p|br)>", article.replace("<b>", ""))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((n, url, text, len(text)))
    assert_leading_columns(queries.page_articles(spark, sample_dir), expected)


def test_repeated_spans(spark, sample_dir, docs):
    sizes = {n: len(text.encode()) for n, text in docs}
    cleaned = reference_remove_repeats(docs, 400)
    expected = [
        (n, sizes[n], sizes[n] - len(remaining), len(spans), sha256(remaining))
        for n, spans, remaining in cleaned
    ]
    assert_leading_columns(queries.repeated_spans(spark, sample_dir), expected)


def test_repeated_spans_flags_documents_with_shared_passages(spark, sample_dir, docs):
    ids, texts = zip(*docs, strict=True)
    report = queries.repeated_spans(spark, sample_dir).select(
        "doc_id", "shares_passage"
    )
    assert_leading_columns(
        report, list(zip(ids, shares_passage(texts, 51), strict=True))
    )


def test_reports_shared_passage_below_removal_threshold(spark, tmp_path):
    passage = " ".join(f"w{n}" for n in range(51))
    rows = [
        (1, f"a {passage}", True),
        (1, "other", False),
        (None, passage, True),
        (2, None, False),
    ]
    rows += [(3, passage.upper(), True)] * 2
    make_documents(spark, [row[:2] for row in rows]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (n, len(text or ""), 0, 0, sha256(text or ""), has_match)
        for n, text, has_match in rows
    ]
    assert_leading_columns(queries.repeated_spans(spark, str(tmp_path)), expected)


def test_toxicity_on_held_out_labels(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    predicted = dict(
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .select("doc_id", "predicted")
        .collect()
    )
    labels = [
        row
        for row in read_rows(data_dir, "labels", "doc_id", "toxic", "quality")
        if row[0] in predicted
    ]
    # Low-quality texts can be labelled toxic with no toxic content left, so count false negatives only on well-formed texts.
    true_positives, false_positives = (
        sum(predicted[n] and toxic == label for n, toxic, _ in labels)
        for label in (1, 0)
    )
    false_negatives = sum(
        toxic and well_formed and not predicted[n] for n, toxic, well_formed in labels
    )
    assert (
        false_negatives <= 0.05 * true_positives
        and false_positives <= 0.05 * true_positives
    )
    assert true_positives >= 0.9 * sum(toxic for _, toxic, _ in labels)
