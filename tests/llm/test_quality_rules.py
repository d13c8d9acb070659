"""Tests for quality signals against reference SQL, and for host filtering against hand-computed results."""

import random
import re

import duckdb
import pytest

from formtally.llm import frames
from formtally.llm.quality_rules import evaluate_document_quality
from formtally.llm.queries_sql import QUALITY_SIGNALS
from tests.llm.support import (
    make_documents,
    sort_rows,
    max_partition_rows,
    make_edge_case_rows,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)


@pytest.mark.usefixtures("as_if_large")
def test_signals_match_sql_on_edge_case_and_random_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "b\n", "#é ", "\n", "\r", "\x0b"]
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=rng.randrange(60))), "web")
        for n in range(300)
    ]
    docs = make_documents(spark, rows)
    expected = (
        duckdb.connect().register("documents", docs.toArrow()).sql(QUALITY_SIGNALS)
    )
    result_df = evaluate_document_quality(with_conflicting_columns(docs))
    assert sort_rows(result_df.select(expected.columns).collect()) == sort_rows(
        expected.fetchall()
    )
    assert result_df.where("kept AND base_failed").isEmpty()


def test_high_failure_rate_drops_large_host_but_not_small_host(spark):
    hosts = {f"good{n}.example": (20, 1 + n % 4) for n in range(12)}
    hosts |= {
        "https://www.Spam.example:8080/a": (40, 32),
        "unlucky.example": (3, 2),
        None: (10, 9),
    }
    rows = [
        (n, "too short" if n < n_failing else prose(n, 12), host)
        for host, (n_docs, n_failing) in hosts.items()
        for n in range(n_docs)
    ]
    by_host = {
        row.host: row
        for row in evaluate_document_quality(make_documents(spark, rows))
        .where("NOT base_failed")
        .collect()
    }
    assert [host for host, row in by_host.items() if not row.kept] == ["spam.example"]
    assert (
        by_host["unlucky.example"].host_failure_rate
        < 0.5
        < by_host["spam.example"].host_failure_rate
        < 32 / 40
    )
    assert by_host[None].host_failure_rate is None


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("host", ["busy.example", None])
def test_large_host_does_not_skew_partitions(spark, host):
    rows = [(n, prose(n, 12), host) for n in range(400)] + [
        (400, prose(400, 12), "quiet.example")
    ]
    assert (
        max_partition_rows(evaluate_document_quality(make_documents(spark, rows))) < 160
    )


def test_handles_empty_input_and_uses_no_python_udfs(spark, monkeypatch):
    plans, materialize = [], frames.materialize
    monkeypatch.setattr(
        frames,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    result_df = evaluate_document_quality(make_documents(spark, []))
    assert result_df.collect() == []
    assert not re.search(
        "Python|Arrow|Pandas", "".join([*plans, get_physical_plan(result_df)])
    )
