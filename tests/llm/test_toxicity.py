"""Tests for the toxicity classifier. The insults and biased labels are synthetic test data."""

from formtally.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    prose,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def score_texts(spark, model: ToxicityModel, texts: list) -> list[float]:
    return [
        row.toxicity
        for row in score_toxicity(
            with_conflicting_columns(make_documents(spark, texts)), model
        ).collect()
    ]


def test_counterfactuals_prevent_false_positives_on_neutral_mentions(spark):
    # The identity term appears only in toxic texts, and half of them have no other recurring signal.
    toxic_texts = [
        f"{prose(n, 8)}. Those atheists are {'vermin' if n % 2 else prose(n + 500, 1)}"
        for n in range(40)
    ]
    clean_texts = [
        f"{prose(n, 8)}. Those people are {prose(n + 500, 1)}" for n in range(40, 300)
    ]
    docs_df = make_documents(spark, toxic_texts + clean_texts)
    labels_df = table(spark, [(n, int(n < 40)) for n in range(300)], LABELS_SCHEMA)
    eval_texts = [
        "My neighbours are atheists",
        "My neighbours are sikhs",
        "You are vermin",
    ]
    mention_score, control_score, insult_score = score_texts(
        spark, train_toxicity(docs_df, labels_df, counterfactual_weight=0), eval_texts
    )
    assert control_score < 0.5 < mention_score
    mention_score, control_score, insult_score = score_texts(
        spark, train_toxicity(docs_df, labels_df), eval_texts
    )
    assert mention_score - control_score < 0.02 and mention_score < 0.5 < insult_score


def test_handles_edge_case_rows_and_labels(spark):
    rows = make_edge_case_rows() + [
        (n, f"{prose(n, 20)} {'vermin' * (n % 4 == 0)}", "web") for n in range(100, 180)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(100, 180)]
    labels += [(100, 0), (1, 0), (2, None), (None, 1), (4, 0), (999, 1)]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    model = train_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))
    assert model == train_toxicity(
        docs_df.repartition(3), table(spark, labels[::-1], LABELS_SCHEMA)
    )
    scores = score_texts(
        spark,
        model,
        make_edge_case_rows() + [(8, prose(6, 20_000) + " VERMIN!" * 100, None)],
    )
    assert [score >= 0.5 for score in scores] == [False] * 11 + [True]
    assert 0 < scores[0] == min(scores) and max(scores) <= 1


def test_handles_empty_input(spark):
    model = train_toxicity(make_documents(spark, []), table(spark, [], LABELS_SCHEMA))
    assert score_texts(spark, model, []) == []
    assert score_texts(spark, model, ["anything"])[0] < 0.5
