"""Tests for detecting verbatim, obfuscated and re-parameterised benchmark leaks. All questions are synthetic."""

import pytest

from formtally.llm import decontamination
from formtally.llm.decontamination import detect_contamination
from tests.llm.support import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = (
    "{0} walks {3} to the market and then hands {1} a basket that weighs {4}, after which {2} walks home again. "
    "How far has the owner of the basket walked by the evening?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Ada", "Bo", "Ada", "3 miles", "2 pounds")


def leaks(spark, texts: list[str], items: list[tuple]) -> list[list[tuple]]:
    results = (
        detect_contamination(
            make_documents(spark, texts), table(spark, items, ITEMS_SCHEMA)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.contaminated for row in results] == [bool(row.leaks) for row in results]
    return [
        [(leak.item_id, leak.reparameterised) for leak in row.leaks] for row in results
    ]


@pytest.mark.parametrize("filter_bits", [1 << 28, 64])
def test_leak_detection_is_independent_of_filter_size(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(decontamination, "LARGEST_FILTER_BITS", filter_bits)
    passage = prose(1, 60).split()
    cases = [
        (f"{prose(2, 30)} {ORIGINAL_QUESTION} {prose(3, 30)}", [(1, False)]),
        ("!! ".join(ORIGINAL_QUESTION.upper().split()), [(1, False)]),
        (
            QUESTION_TEMPLATE.format(
                "Émile", "Kim", "Émile", "1,250.5km", "twelve grams"
            ),
            [(1, True)],
        ),
        # The name substitutions are inconsistent, but the last 15 words still match verbatim.
        (
            QUESTION_TEMPLATE.format("Lee", "Kim", "Kim", "3 miles", "2 pounds"),
            [(1, False)],
        ),
        (" ".join(passage[20:33]), [(2, False)]),
        (" ".join(passage[20:32]), []),
        (" ".join(passage[:10] + ["inserted"] + passage[10:20]), [(2, False)]),
        ("Well, who painted the blue door first?", [(3, False)]),
        ("who painted the blue", []),
        ("true or false", []),
    ]
    items = [
        (1, ORIGINAL_QUESTION),
        (2, " ".join(passage)),
        (3, "Who painted the blue door?"),
        (4, "True or false?"),
    ]
    assert leaks(spark, [text for text, _ in cases], items) == [
        expected for _, expected in cases
    ]


def test_slots_allow_multiple_words_and_require_consistent_values(spark):
    # Every 8-gram contains a slot, so only the template can match.
    question = "{0} sells {3} of rope to {1} and buys {4} of wire from {2} before paying what is owed to {1}"
    cases = [
        (question.format("Kim", "Lee", "Max", "4 feet", "9 feet"), True),
        (
            question.format(
                "Mary Jane", "Li Wei", "Max", "twenty five feet", "two hundred feet"
            ),
            True,
        ),
        (
            "Question: "
            + question.format("Kim", "Lee", "Max", "4 feet", "9 feet")
            + ". Answer: nothing",
            True,
        ),
        (question.format("Kim", "Lee", "Lee", "4 feet", "9 feet"), False),
        (question.format("Kim", "Li Wei", "Li Wei", "4 feet", "9 feet"), False),
        (question.format("Kim", "Lee", "Max", "4 feet", "9 hours"), False),
    ]
    items = [(1, question.format("Ada", "Bo", "Cy", "3 yards", "5 yards"))]
    assert leaks(spark, [text for text, _ in cases], items) == [
        [(1, True)] * leaked for _, leaked in cases
    ]


def test_slot_heavy_question_has_full_coverage(spark):
    question = (
        "{0} has {3} {6}, {1} has {4} {6} and {2} has {5} {7}. How many {6} in total?"
    )
    variant = question.format("Kim", "Lee", "Max", 7, 12, 9, "pounds", "pounds")
    mixed_units = question.format("Kim", "Lee", "Max", 7, 12, 9, "pounds", "hours")
    docs = make_documents(
        spark, [variant, f"{prose(1, 30)} {variant} {prose(2, 30)}", mixed_units]
    )
    items = table(
        spark,
        [(1, question.format("Tom", "Ann", "Bob", 5, 3, 2, "kg", "kg"))],
        ITEMS_SCHEMA,
    )
    results = detect_contamination(docs, items).orderBy("doc_id").collect()
    assert [row.leaks for row in results] == [
        [(1, 18, 1.0, True)],
        [(1, 18, 1.0, True)],
        [],
    ]


def test_literal_words_are_counted_once_per_alignment(spark):
    four_literals = (
        "{0} has 5 kg, {1} {3} kg and {2} 2 kg, 4 feet, 6 hours, which wins?"
    )
    three_literals = (
        "{0} ran 5 km, {1} {3} km or {2} 2 km, 4 feet, 6 hours, 8 days later"
    )
    items = [
        (n, text.format("Tom", "Ann", "Bob", 3))
        for n, text in enumerate([four_literals, three_literals])
    ]
    texts = [
        text.format("Kim", "Lee", "Max", 9) for text in (four_literals, three_literals)
    ] + [items[1][1]]
    assert leaks(spark, texts, items) == [[(0, True)], [], [(1, False)]]


def test_detects_verbatim_passage_next_to_changed_name(spark):
    passage = f"{prose(1, 7)} Ada {prose(2, 7)}"
    items = [(1, f"{prose(3, 20)} {passage} Ada {prose(4, 20)}")]
    assert leaks(spark, [f"{passage} Kim {prose(5, 20)}"], items) == [[(1, False)]]


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_in_documents_and_benchmark(spark):
    suffix = " ".join(prose(5, 40_000).split()[-15:])
    items = [
        (1, None),
        (2, ""),
        (None, prose(1, 20)),
        *[(3, prose(2, 20))] * 2,
        (3, suffix),
        (4, prose(4, 20)),
    ]
    benchmark = with_conflicting_columns(table(spark, items, ITEMS_SCHEMA))
    results = detect_contamination(
        with_conflicting_columns(make_documents(spark, make_edge_case_rows())),
        benchmark,
    ).collect()
    actual = [
        (row.doc_id, [(leak.item_id, leak.coverage) for leak in row.leaks])
        for row in results
    ]
    assert sort_rows(actual) == sort_rows(
        [
            (1, []),
            (2, []),
            (3, []),
            (None, []),
            (None, [(None, 1.0)]),
            (4, [(3, 1.0)]),
            (4, [(3, 1.0)]),
            (5, []),
            (5, [(4, 1.0)]),
            (-6, [(3, 1.0)]),
            (7, []),
        ]
    )


def test_empty_inputs(spark):
    assert leaks(spark, [ORIGINAL_QUESTION], []) == [[]]
    assert leaks(spark, [], [(1, ORIGINAL_QUESTION)]) == []
    assert leaks(spark, ["", None], [(1, "")]) == [[], []]
