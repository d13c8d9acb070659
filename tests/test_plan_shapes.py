"""Tests for the physical plan properties that determine performance at scale."""

import io
import re
from contextlib import redirect_stdout

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from formtally.ledger import read_ledger
from formtally.ledger_schema import LEDGER_TABLES
from formtally.operators import billing as billing_operators
from formtally.operators.audit import with_violations
from formtally.operators.joins import deduplicate_by_id
from formtally.operators.spelling import find_miskeyed_pairs, find_similar_names
from formtally.plans import billing, intake, migration, projects, quality
from formtally.runtime import materialize
from formtally.sources.inbox import open_inbox
from tests.support.scenes import settings

NATIVE_JOBS = [
    billing.billing_report,
    billing.billing_lines,
    billing.margin_by_month,
    billing.unpaid_orders_by_payer,
    quality.qc_report,
    quality.qc_zip_as_of,
    quality.county_suggestions,
    quality.frequent_unknown_zips,
    projects.next_batch_id,
    projects.project_progress,
    migration.audit_foreign_keys,
    migration.audit_columns,
]


def explain_plan(df, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_operators_above(plan: str, marker: str) -> str:
    """Return the text of a simple-mode plan from the root operator up to the first occurrence of ``marker``."""
    return plan[: plan.index(marker)]


def assert_skew_join(df) -> None:
    with settings(
        df.sparkSession,
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        },
    ):
        df.toArrow()
    assert "SortMergeJoin(skew=true)" in explain_plan(df)


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=lambda job: job.__name__)
def test_reports_avoid_python_udfs_and_cross_joins(spark, sample_dir, as_if_large, job):
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop", explain_plan(job(spark, sample_dir))
    )


def test_quality_flags_shuffle_no_records_and_read_eight_columns(
    spark, sample_dir, as_if_large
):
    flags_df = quality.qc_flags(spark, sample_dir)
    assert "Exchange" not in get_operators_above(
        explain_plan(flags_df, "simple"), "FileScan parquet [record_id"
    )
    assert (
        re.search(r"ReadSchema: struct<(record_id.*)>", explain_plan(flags_df))[
            1
        ].count(":")
        == 8
    )


def test_billing_does_not_force_broadcast_and_prunes_batch_columns(
    spark, sample_dir, as_if_large
):
    plan = explain_plan(billing.billing_report(spark, sample_dir))
    assert "Broadcast" not in plan
    assert "ReadSchema: struct<parts_idparts:bigint,final_item_count:bigint>" in plan


def test_partial_deduplication_runs_before_shuffle(spark):
    plan = explain_plan(
        deduplicate_by_id(
            spark.range(100).selectExpr("id % 3 AS record_id"), "record_id"
        ),
        "simple",
    )
    assert re.search("WindowGroupLimit .* Partial", plan.split("Exchange")[1])


def test_name_signatures_are_never_broadcast(spark):
    names_df = spark.range(10).selectExpr("'g' AS group", "string(id) AS name")
    assert "Broadcast" not in explain_plan(find_similar_names(names_df))


def test_large_file_table_is_filtered_and_pages_counted_before_shuffle(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr("formtally.sources.inbox.SMALLEST_SPLIT_BYTES", 0)
    counts_df = intake.scan_page_counts(spark, sample_dir)
    above_scan = get_operators_above(
        explain_plan(counts_df, "simple"), "FileScan parquet [file_path"
    )
    assert "Exchange" not in above_scan.split("MapInArrow")[1]
    assert "EqualTo(file_kind,scan)" in explain_plan(counts_df)


def test_aqe_splits_skewed_invoice_line_join(spark, sample_dir, as_if_large):
    ledger = read_ledger(spark, sample_dir)
    batches_df = spark.range(90_000).selectExpr(
        "id AS idbatches",
        "if(id % 3 = 0, 5, id % 599) AS parts_idparts",
        "id AS final_item_count",
    )
    lines_df = billing_operators.build_invoice_lines(
        batches_df, billing_operators.get_billable_parts(ledger)
    )
    assert_skew_join(lines_df)


def test_aqe_splits_skewed_foreign_key_check(spark, as_if_large):
    orders_df = spark.range(90_000).selectExpr(
        "id",
        "if(id % 3 = 0, 5, id % 599) AS project_id",
        "current_date AS order_date",
        "true AS digital",
    )
    assert_skew_join(
        with_violations(
            orders_df,
            LEDGER_TABLES["order"],
            {"project": materialize(spark.range(500))},
        )
    )


def test_miskeyed_pairs_of_common_names_are_spread_across_partitions(
    spark, as_if_large
):
    # Synthetic personal data.
    records_df = spark.range(4_000).selectExpr(
        "id AS record_id",
        "if(id % 2 = 0, 'john', 'jon') AS firstname",
        "'doe' AS lastname",
        "'60601' AS currentzip",
        "'1' AS dobmm",
        "'2' AS dobdd",
        "'1990' AS dobyy",
    )
    for threshold in ("-1", "10m"):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            sizes = [
                row[1]
                for row in find_miskeyed_pairs(records_df)
                .groupBy(spark_partition_id())
                .count()
                .collect()
            ]
        assert sum(sizes) == 4_000_000 and max(sizes) < 1_500_000


def test_selected_files_are_read_without_shuffling_contents(
    spark, tmp_path, as_if_large
):
    contents = {f"f{n}": b"%d" % n for n in range(500)}
    table = pa.table(
        {
            "file_path": list(contents),
            "file_kind": ["scan"] * 500,
            "file_bytes": list(contents.values()),
        }
    )
    pq.write_table(table, tmp_path / "inbox_files.parquet", row_group_size=70)
    paths_df = spark.createDataFrame(
        [(f"f{n}",) for n in (0, 69, 70, 499, *range(270, 360))], "file_path string"
    )
    files_df = (
        open_inbox(spark, str(tmp_path))
        .files("scan", only=paths_df)
        .select("file_path", "file_bytes")
    )
    assert dict(files_df.collect()) == {
        path: contents[path] for path, in paths_df.collect()
    }
    assert (
        "file_bytes"
        not in explain_plan(files_df, "simple")
        .split("Initial Plan")[0]
        .split("Exchange", 1)[1]
    )
