"""Tests for repeated-substring removal against a reference that counts every window."""

import random

import pytest
from pyspark.sql.functions import input_file_name

from formtally.llm.repeats import remove_indexed_repeats, remove_repeated_spans
from formtally.llm.suffix_index import SuffixIndex
from tests.llm.oracles import reference_remove_repeats
from tests.llm.support import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)


def collect_results(cleaned_df) -> list[tuple]:
    return sort_rows(
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.remaining))
        for row in cleaned_df.collect()
    )


def test_matches_reference_on_edge_cases_and_length_threshold(spark):
    shared = prose(11, 100)[:400]
    too_short = prose(12, 100)[:399]
    rows = make_edge_case_rows() + list(
        enumerate(
            [
                f"A{shared}B",
                f"CC{shared}D",
                f"A{too_short}B",
                f"C{too_short}D",
                "x" * 400,
                "y" * 401,
                "ab" * 900,
                "é" * 201,
                shared[:200],
                shared[200:],
                f"{prose(13, 80)}#{prose(13, 80)}",
                prose(5, 40_000)[100_000:170_000],
            ],
            100,
        )
    )
    assert collect_results(
        remove_repeated_spans(with_conflicting_columns(make_documents(spark, rows)))
    ) == reference_remove_repeats(rows, 400)


@pytest.mark.usefixtures("as_if_large")
def test_levels_merge_geometrically_and_preserve_matches(spark):
    rng = random.Random(5)
    rows = list(
        enumerate("".join(rng.choices("a\0", k=rng.randrange(300))) for _ in range(60))
    )
    index, level_sizes = SuffixIndex(spark, 16), []
    for n in range(5):
        index.add(make_documents(spark, rows[n::5]))
        level_sizes.append([level.size for level in index.levels])
    assert all(
        older > 1.5 * newer
        for sizes in level_sizes
        for older, newer in zip(sizes, sizes[1:])
    )
    expected = reference_remove_repeats(rows, 16)
    assert any(len(spans) > 1 for _, spans, _ in expected)
    for batch_size in (10_000, 12):
        assert (
            collect_results(
                remove_indexed_repeats(make_documents(spark, rows), index, batch_size)
            )
            == expected
        )


def test_persisted_index_resumes_without_shuffling_levels(spark, tmp_path):
    index_dir = str(tmp_path / "Bo's index")
    index, level_counts = SuffixIndex(spark, 400, index_dir), []
    for n in range(3):
        assert index.add(make_documents(spark, [(n, prose(n, 3000))])).isEmpty()
        level_counts.append(len(list(tmp_path.glob("*/level_*"))))
    assert level_counts == [1, 1, 2]

    index = SuffixIndex(spark, 400, index_dir)
    older_df, newer_df = map(index.read_level, index.levels)
    assert "Exchange" not in get_physical_plan(
        older_df.join(newer_df.hint("merge"), "head", "left_semi")
    )
    assert {
        row.doc.doc_id
        for row in index.add(make_documents(spark, [(9, prose(1, 100))])).collect()
    } == {1, 9}
    with pytest.raises(ValueError, match="400 bytes"):
        SuffixIndex(spark, 100, index_dir)


@pytest.mark.usefixtures("as_if_large")
def test_heavily_duplicated_passage_does_not_skew_tasks(spark):
    matches_df = SuffixIndex(spark, 400).add(
        make_documents(spark, [prose(1, 100)[:400]] * 400)
    )
    rows_per_file = [
        row["count"] for row in matches_df.groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 400 and max(rows_per_file) < 100


def test_handles_empty_input(spark):
    assert remove_repeated_spans(make_documents(spark, []), batches=2).collect() == []
