"""Tests for shared passage detection against brute-force word n-gram counts."""

import random
import string

import pytest

from formtally.llm.passages import find_documents_sharing_passages
from tests.llm.oracles import shares_passage
from tests.llm.support import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


def collect_matching_doc_ids(docs, *args) -> list[tuple]:
    return sort_rows(
        find_documents_sharing_passages(docs, *args).select("doc.doc_id").collect()
    )


def test_edge_case_rows_and_passage_length_boundary(spark):
    shared = prose(11, 51)
    too_short = prose(12, 50)
    self_repeated = prose(13, 200)
    split_words = prose(14, 60).split()
    rows = (
        make_edge_case_rows()
        + [(None, shared)]
        + list(
            enumerate(
                [
                    f"a {shared} b",
                    "c\t" + shared.replace(" ", " \n"),
                    f"a {too_short} b",
                    f"c {too_short} d",
                    f"{self_repeated} {self_repeated}",
                    "x " * 300,
                    " ".join(split_words[:30]),
                    " ".join(split_words[30:]),
                    " ".join(split_words),
                    prose(5, 40_000)[100_000:100_500],
                ],
                100,
            )
        )
    )
    expected = sort_rows((n,) for n in (None, 4, -6, 100, 101, 109))
    assert (
        collect_matching_doc_ids(with_conflicting_columns(make_documents(spark, rows)))
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "window, words, longest", [(3, string.ascii_letters, 70), (18, "ab", 120)]
)
def test_no_false_positives_or_negatives_on_random_texts(spark, window, words, longest):
    rng = random.Random(window)
    texts = [" ".join(rng.choices(words, k=rng.randrange(longest))) for _ in range(200)]
    expected = sort_rows(
        (n,) for n, has_match in enumerate(shares_passage(texts, window)) if has_match
    )
    assert 20 < len(expected) < 180
    assert collect_matching_doc_ids(make_documents(spark, texts), window) == expected


def test_detects_passages_quoted_from_duplicate_documents(spark):
    words = prose(1, 300).split()
    quotes = [
        f"{prose(n, 30)} {' '.join(words[n : n + 51])} {prose(n + 1, 30)}"
        for n in (20, 100, 200)
    ]
    texts = [*quotes, *[" ".join(words)] * 40, prose(2, 300)]
    assert collect_matching_doc_ids(make_documents(spark, texts)) == sort_rows(
        (n,) for n in range(43)
    )


@pytest.mark.parametrize(
    "texts",
    [[], [None, ""], ["too short", "too short"]],
    ids=["empty", "blank", "short"],
)
def test_empty_or_short_inputs_have_no_matches(spark, texts):
    assert collect_matching_doc_ids(make_documents(spark, texts)) == []
