"""Tests for license phrase and notice matching. Misspellings in the test data are intentional."""

from hypothesis import given, settings
from hypothesis import strategies as st

from formtally.llm.licenses import (
    LICENSE_NOTICES,
    LICENSE_PHRASES,
    LicenseMatcher,
    scan_licenses,
)
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

FINDER = LicenseMatcher(LICENSE_PHRASES, LICENSE_NOTICES)
NOTICE = "permission is hereby granted free of charge"


def places(text: str) -> list[tuple]:
    return [
        (label, text[start:end], edits)
        for start, end, _, label, _, edits, _ in FINDER.scan(text)[1]
    ]


def min_edit_distance(pattern: str, text: str) -> int:
    costs = [0] * (len(text) + 1)
    for row, pattern_char in enumerate(pattern, 1):
        prev_costs, costs = costs, [row]
        for n, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[n] + (text_char != pattern_char),
                    prev_costs[n + 1] + 1,
                    costs[n] + 1,
                )
            )
    return min(costs)


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, len(NOTICE)),
            st.integers(0, 1),
            st.sampled_from(["", "x", "e"]),
        ),
        max_size=5,
    )
)
def test_seed_matching_finds_all_notices_within_max_edit_distance(edits):
    text = NOTICE
    for position, n_removed, inserted in edits:
        text = text[:position] + inserted + text[position + n_removed :]
    distance = min_edit_distance(NOTICE, f" {' '.join(text.split())} ")
    assert [n_edits for _, _, n_edits in places(text)] == (
        [distance] if distance <= 3 else []
    )


def test_span_offsets_refer_to_original_text():
    assert places("é😀 (ALL  rigts\nreserved.) Mozila Public License!") == [
        ("all-rights-reserved", "ALL  rigts\nreserved", 1),
        ("mpl", "Mozila Public License", 1),
    ]


def test_reports_all_whole_word_phrase_matches():
    assert places("mit license MIT-License") == [
        ("mit", "mit license", 0),
        ("mit", "MIT-License", 0),
    ]
    assert places("submit license, mit licenses, émit license") == []


def test_overlapping_notices_resolve_to_best_match():
    assert [label for label, _, _ in places("Licensed under CC BY-NC 4.0.")] == [
        "cc-by-nc"
    ]
    assert [label for label, _, _ in places("Licensed under CC BY 4.0.")] == ["cc-by"]
    assert [
        label for label, _, _ in places("Creative Commons Attribution-ShareAlike")
    ] == ["cc-by-sa"]
    assert [label for label, _, _ in places("GNU Lesser General Public License")] == [
        "lgpl",
        "gpl",
    ]


def test_edge_case_rows(spark):
    rows = make_edge_case_rows() + [(9, f"{prose(9, 30_000)} Apache license", "web")]
    results = scan_licenses(
        with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    assert [row.n_words for row in results] == [
        0,
        0,
        0,
        0,
        90,
        90,
        90,
        20,
        20,
        40_000,
        4,
        30_002,
    ]
    matches = [[(match.label, match.word) for match in row.licenses] for row in results]
    assert matches == [[]] * 11 + [[("apache", 30_000)]]


def test_empty_input(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []
