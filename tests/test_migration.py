from collections import Counter
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from formtally import cli
from formtally.ledger_schema import LEDGER_TABLES
from formtally.operators.audit import with_violations
from formtally.plans import billing, migration, projects
from formtally.plans.snapshots import open_snapshot
from formtally.sources.store import TableStore
from formtally.sources.tables import SchemaMismatchError
from formtally.workspace import DEFAULT_RUN_DATE, Workspace
from tests.support.scenes import stopped_at, stored
from tests.support.tables import assert_same_rows, to_multiset, write_tables


@pytest.fixture(scope="module", params=["sample_dir", "hostile_dir"])
def migrated(request, spark, tmp_path_factory) -> Workspace:
    """Return the workspace of a migration that was interrupted just before publishing and then rerun."""
    workspace = Workspace(
        spark,
        request.getfixturevalue(request.param),
        str(tmp_path_factory.mktemp("migrated")),
    )
    with stopped_at(TableStore, "_commit", call=2):
        migration.ledger_migration(spark, workspace.data_dir, workspace.root)
    assert workspace.area(migration.LEDGER_AREA).folders() == {}
    migration.ledger_migration(spark, workspace.data_dir, workspace.root)
    return workspace


def test_schema_declares_all_constraints():
    assert len(LEDGER_TABLES) == 15
    assert sum(len(table.foreign_keys) for table in LEDGER_TABLES.values()) == 19
    assert sum(len(table.unique) for table in LEDGER_TABLES.values()) == 2


def test_published_ledger_satisfies_all_constraints(migrated):
    published = migrated.area(migration.LEDGER_AREA)
    tables = {
        name: published.read(name).toArrow().to_pylist() for name in LEDGER_TABLES
    }
    for name, table in LEDGER_TABLES.items():
        assert published.read(name).dtypes == [
            (field.name, field.type) for field in table.fields
        ]
        for key in (("id",), *table.unique):
            assert len({tuple(map(row.get, key)) for row in tables[name]}) == len(
                tables[name]
            )
        for field in table.fields:
            values = {row[field.name] for row in tables[name]}
            assert not (field.required and None in values)
            values.discard(None)
            assert not field.width or all(len(value) <= field.width for value in values)
            assert not field.non_negative or all(value >= 0 for value in values)
            assert not field.references or values <= {
                row["id"] for row in tables[field.references]
            }


def test_every_loaded_row_is_either_published_or_quarantined(migrated):
    published = migrated.area(migration.LEDGER_AREA)
    total_counts = Counter(
        {name: published.read(name).count() for name in LEDGER_TABLES}
    )
    for entry in published.read(migration.VIOLATING_ROWS).collect():
        assert entry.violations and entry.content
        total_counts[entry.table_name] += entry.copies
    assert_same_rows(
        published.read(migration.LOAD_REPORT).select("table_name", "rows_loaded"),
        list(total_counts.items()),
    )
    published_counts = [(name, published.read(name).count()) for name in LEDGER_TABLES]
    assert_same_rows(
        published.read(migration.LOAD_REPORT).select("table_name", "rows_published"),
        published_counts,
    )
    dropped_df = migration.migration_dropped_rows(migrated.spark, migrated.data_dir)
    assert_same_rows(published.read(migration.DROPPED_ROWS), dropped_df)


def test_both_snapshot_formats_match_published_ledger(migrated):
    published = migrated.area(migration.LEDGER_AREA)
    snapshot = open_snapshot(migrated, migration.LEDGER_AREA, DEFAULT_RUN_DATE)
    for name in LEDGER_TABLES:
        for snapshot_format in ("with_schema", "data_only"):
            assert_same_rows(
                snapshot.read(f"{snapshot_format}/{name}"), published.read(name)
            )


def test_restores_corrupted_ledger_from_snapshot(migrated):
    published = migrated.area(migration.LEDGER_AREA)
    users = to_multiset(published.read("user"))
    published.replace("user", published.read("user").where("false"))
    with pytest.raises(KeyError):
        migration.restore_ledger(
            migrated.spark, migrated.root, DEFAULT_RUN_DATE - timedelta(days=1)
        )
    cli.main(["restore_ledger", migrated.root, DEFAULT_RUN_DATE.isoformat()])
    assert (
        users
        and to_multiset(migrated.area(migration.LEDGER_AREA).read("user")) == users
    )


def test_billing_report_reconciles_with_published_ledger(migrated):
    published = migrated.area(migration.LEDGER_AREA)
    order_by_part = dict(published.read("part").select("id", "order_id").collect())
    project_by_order = dict(
        published.read("order").select("id", "project_id").collect()
    )
    billed_projects = {
        client.project_id for client in published.read("client").collect()
    }
    report = billing.migrated_billing_report(
        migrated.spark, migrated.data_dir, migrated.root
    ).collect()
    assert sum(line.records or 0 for line in report) == sum(
        batch.final_item_count or 0
        for batch in published.read("batch").collect()
        if project_by_order[order_by_part[batch.part_id]] in billed_projects
    )


def test_audit_reports_all_injected_violations(spark):
    df = spark.createDataFrame(
        [(1, 1, 1), (2, 1, 1), (3, 1, 2), (3, 2, 2), (4, 9, None)],
        "id bigint, committee_id bigint, project_id bigint",
    )
    parents = dict.fromkeys(("committee", "project"), spark.range(3))
    assert_same_rows(
        with_violations(df, LEDGER_TABLES["committee_projects"], parents).select(
            "id", "violations"
        ),
        [
            (1, None),
            (2, "committee_id+project_id:unique"),
            (3, "id:unique"),
            (3, "id:unique"),
            (4, "committee_id:reference project_id:required"),
        ],
    )


def test_staging_is_idempotent(spark, hostile_dir, tmp_path):
    first_run = to_multiset(
        migration.stage_legacy_tables(spark, hostile_dir, str(tmp_path))
    )
    assert (
        to_multiset(migration.stage_legacy_tables(spark, hostile_dir, str(tmp_path)))
        == first_run
    )
    workspace = Workspace(spark, hostile_dir, str(tmp_path))
    assert_same_rows(
        workspace.area(migration.STAGING_AREA).read("clients"),
        workspace.input("legacy_clients"),
    )


def test_staging_rejects_source_schema_mismatch(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    pq.write_table(
        pa.table({"idorders": ["1"]}),
        tmp_path / "legacy_orders.parquet/part-0000.parquet",
    )
    with pytest.raises(
        SchemaMismatchError,
        match="idorders should be bigint and is string.*order_date should be date",
    ):
        migration.stage_legacy_tables(spark, data_dir)


def test_refresh_part_counts_is_idempotent_and_preserves_other_columns(
    spark, hostile_dir, tmp_path
):
    before_df = stored(spark, hostile_dir, tmp_path, "parts").drop(
        "item_count", "batch_count"
    )
    first_run = to_multiset(
        projects.refresh_part_counts(spark, hostile_dir, str(tmp_path)).drop(
            "declared_count"
        )
    )
    second_run = to_multiset(
        projects.refresh_part_counts(spark, hostile_dir, str(tmp_path)).drop(
            "declared_count"
        )
    )
    assert first_run == second_run
    assert_same_rows(
        stored(spark, hostile_dir, tmp_path, "parts").select(*before_df.columns),
        before_df,
    )
