"""Test record linkage against a brute-force reference, and the data it materializes and shuffles. All data is synthetic."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from formtally.operators import graphs, matching
from formtally.operators.joins import fetch_full_rows
from formtally.runtime import materialize
from formtally.sources.tables import read_table
from tests.support.tables import assert_same_rows, make_record, write_tables

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_evidence_and_clusters_match_brute_force_reference(spark, tmp_path):
    rng = random.Random(1)

    def random_value(cardinality: int, fill_rate: float = 1) -> str | None:
        letters = "".join(
            "abcdefghij"[int(digit)] for digit in str(rng.randrange(cardinality))
        )
        return letters if rng.random() < fill_rate else None

    forms = [
        make_record(
            n,
            firstname=random_value(30),
            lastname=random_value(40),
            previousname=random_value(40, 0.2),
            currentzip=random_value(3),
            currentstreetaddress1=random_value(400),
            emailaddress=f"{random_value(3000) if n % 3 else 'none'}@mail.example",
            license=f"L{rng.randrange(900)}" if n % 2 else None,
        )
        for n in range(1500)
    ]
    records = read_table(
        spark, write_tables(tmp_path, keyed_records=forms + forms[:50]), "keyed_records"
    )
    fields = materialize(matching.build_match_fields(records))
    members_by_key = defaultdict(dict)
    for row in matching.build_match_keys(fields, range(len(matching.RULES))).collect():
        members_by_key[row.rule, row.key][row.id] = row.licence
    licences_by_key = {
        key: [licence for licence in members.values() if licence]
        for key, members in members_by_key.items()
    }
    agreement_by_key = {
        key: len(set(licences)) == 1
        for key, licences in licences_by_key.items()
        if len(licences) > 1
    }
    evidence = materialize(matching.compute_key_evidence(fields))
    assert_same_rows(
        evidence,
        [(*key, licences_agree) for key, licences_agree in agreement_by_key.items()],
    )

    rules = [("email",), ("last", "email"), ("first", "last"), ("first", "last", "zip")]
    accepted_rule_ids = [matching.RULES.index(rule) for rule in rules]
    linked_ids = [
        members
        for key, members in members_by_key.items()
        if key[0] in accepted_rule_ids and agreement_by_key.get(key, True)
    ]
    linked_ids += [
        row[1]
        for row in fields.groupBy("licence").agg(collect_set("id")).collect()
        if row.licence
    ]
    clusters = {n: {n} for n in range(len(forms))}
    for ids in linked_ids:
        merged = set().union(*(clusters[n] for n in ids))
        clusters |= dict.fromkeys(merged, merged)
    expected = [(n, min(cluster), len(cluster)) for n, cluster in clusters.items()]
    assert_same_rows(
        matching.link_forms(fields, accepted_rule_ids, evidence).drop("merit"), expected
    )


def test_singleton_keys_are_not_materialized(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    keys = spark.range(60_000).selectExpr(
        "id DIV 20 AS id", "if(id % 60 = 0, -1, id) AS key"
    )
    clusters = graphs.group_by_shared_keys(spark.range(3_000), keys)
    assert_same_rows(
        clusters, [(n, n, 1) if n % 3 else (n, 0, 1_000) for n in range(3_000)]
    )
    assert max(df.count() for df in materialized_dfs) < 3_000


def test_string_columns_are_packed_for_shuffle_and_restored_unchanged(spark):
    # Synthetic values, including control characters and deliberately invalid UTF-8.
    rng = random.Random(1)
    values = [None, b"", b"a", "é😀".encode()] * 9 + [
        b"\x1e",
        b"\x1f",
        b"a\x1fb",
        b"\xff",
    ]
    string_cols = [f"text_{n}" for n in range(12)]
    raw_df = spark.createDataFrame(
        [(*rng.choices(values, k=len(string_cols)), n) for n in range(300)] * 2,
        ", ".join([*(f"{name} binary" for name in string_cols), "id bigint"]),
    )
    wide_df = materialize(
        raw_df.withColumns({name: col(name).cast("string") for name in string_cols})
    )
    keys_df = spark.range(0, 400, 2).selectExpr("id", "string(id) AS label")
    actual = fetch_full_rows(wide_df, keys_df, "id")
    expected = wide_df.distinct().join(keys_df, "id")
    hex_cols = {name: F.hex(name) for name in string_cols}
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual.withColumns(hex_cols), expected.withColumns(hex_cols))
    plan = actual._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        r"text_\d", plan.split("SortMergeJoin")[1].split("Exchange")[0]
    )
