"""End-to-end tests for the corpus pipeline. All toxic text and credentials are synthetic."""

import pytest

import corpus_pipeline
from formtally.llm import bpe
from formtally.llm.frames import stored
from tests.llm.support import (
    BPE_RANKS_PATH,
    make_documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    table,
    with_conflicting_columns,
)

LABELLED_DOCS = [
    (n, f"{prose(n, 20)} {'vermin' * (n % 4 == 0)}", "web") for n in range(100, 180)
]
INJECTED_DOCS = [
    (20, prose(2, 90) + " more", "web"),
    (21, f"{prose(21, 30)} {prose(22, 25)}", "web"),
    (22, f"{prose(23, 30)} token=Zq81LmNo42PxRt", "web"),
    (23, f"{prose(24, 30)} vermin vermin", "web"),
    (24, prose(24, 30), "web"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": with_conflicting_columns(
            make_documents(spark, make_edge_case_rows() + INJECTED_DOCS + LABELLED_DOCS)
        ),
        "labels": table(
            spark,
            [(n, int("vermin" in text)) for n, text, _ in LABELLED_DOCS],
            "doc_id bigint, toxic int",
        ),
        "benchmark": table(spark, [(1, prose(22, 25))], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_is_applied_and_preserves_schema(spark, folder, monkeypatch):
    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    monkeypatch.setattr(
        corpus_pipeline, "stored", lambda df: results.append(stored(df)) or results[-1]
    )
    encoded = corpus_pipeline.run(spark, folder)
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])

    affected_ids = [
        sorted(row.doc_id for row in old.exceptAll(new).collect())
        for old, new in zip(results, results[1:-1])
    ]
    # Document 24 is retained because its near-duplicate with the lower ID was already dropped as toxic.
    assert affected_ids == [[23, *range(100, 180, 4)], [4, 20], [21], [22]]
    redacted = results[-2].where("doc_id = 22").first()
    assert redacted.text.endswith(" token=[REDACTED]") and redacted.n_chars == len(
        redacted.text
    )
    decoded = [
        (row.doc_id, bytes(row.decoded).decode())
        for row in bpe.decode(encoded, BPE_RANKS_PATH).collect()
    ]
    assert sort_rows(decoded) == sort_rows(
        (row.doc_id, row.text or "") for row in results[-2].collect()
    )


def test_cli_writes_tokenized_output(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda name: spark)
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    corpus_pipeline.main([folder, str(tmp_path / "tokens")])
    output_df = spark.read.parquet(str(tmp_path / "tokens"))
    assert output_df.where("n_tokens = size(token_ids)").count() == len(
        make_edge_case_rows() + INJECTED_DOCS + LABELLED_DOCS
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input(spark, folder, name, stage):
    assert stage(spark, make_documents(spark, []), folder).collect() == []
