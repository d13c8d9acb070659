"""Migration of the legacy tables into the normalised ledger.

``ledger_migration`` runs the full migration and publishes only rows that pass the audit. Each ``migrate_*`` job
converts one table and writes it, unaudited, to the ``converted`` area for inspection. The ``audit_*`` jobs report
constraint violations ahead of the migration.
"""

from concurrent.futures import Future
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formtally.ledger import WORKING_TABLES, Ledger, read_ledger
from formtally.ledger_schema import LEDGER_TABLES
from formtally.operators import audit, migration
from formtally.operators.migration import ADDRESS_COLUMNS, USER_KEY_COLUMNS
from formtally.operators.ordered import assign_sequential_ids
from formtally.plans.snapshots import open_snapshot, write_snapshot
from formtally.runtime import ActionPool, materialize
from formtally.sources.store import TableStore, Transaction
from formtally.sources.tables import check_table, empty_table
from formtally.workspace import DEFAULT_RUN_DATE, Workspace

STAGING_AREA = "staging"
CONVERTED_AREA = "converted"
LEDGER_AREA = "ledger"
CONTACT_LINKS = "clients_has_contacts"
DROPPED_ROWS = "quarantine/dropped"
VIOLATING_ROWS = "quarantine/violations"
LOAD_REPORT = "reports/load"

_AUDIT_DATE_COLUMNS = ("added_date", "modified_date")


def stage_legacy_tables(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Overwrite the typed staging area with the nine legacy tables, and return their row counts and id statistics."""
    staging = _load_staging_tables(Workspace(spark, data_dir, output_root))
    staged = {name: staging.read(name) for name in (*WORKING_TABLES, CONTACT_LINKS)}
    return audit.profile_tables(
        {name: df.withColumnRenamed(df.columns[0], "id") for name, df in staged.items()}
    )


def ledger_migration(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Stage, convert, audit, publish and snapshot the 15 ledger tables, and return their pre-audit row counts.

    A row that violates a constraint is quarantined with its violations, as is any row that references it, so the
    published ledger satisfies all its constraints. All tables are published in a single commit. The stored load report
    also includes published and quarantined row counts per table.
    """
    workspace = Workspace(spark, data_dir, output_root)
    legacy = Ledger(_load_staging_tables(workspace).read)
    ledger_store = workspace.area(LEDGER_AREA)
    with ledger_store.transaction() as change:
        change.replace(DROPPED_ROWS, migration.find_dropped_rows(legacy))
        loaded = _load(spark, legacy)
        empty = {
            name: empty_table(spark, table.ddl)
            for name, table in LEDGER_TABLES.items()
            if name not in loaded
        }
        for name, df in empty.items():
            change.replace(name, df)
        table_stats = materialize(audit.profile_tables(loaded | empty))
        change.replace(
            VIOLATING_ROWS, _audit_and_publish(change, loaded, empty, table_stats)
        )
        change.replace(
            LOAD_REPORT, _build_load_report(table_stats, change.read(VIOLATING_ROWS))
        )
    write_snapshot(
        workspace,
        LEDGER_AREA,
        run_date,
        {name: ledger_store.read(name) for name in LEDGER_TABLES},
    )
    return ledger_store.read(LOAD_REPORT).select(
        "table_name", "rows_loaded", "distinct_ids"
    )


def restore_ledger(spark: SparkSession, output_root: str, day: date) -> None:
    """Restore all 15 published ledger tables from the given day's snapshot in a single commit."""
    workspace = Workspace(spark, data_dir=None, output_root=output_root)
    snapshot = open_snapshot(workspace, LEDGER_AREA, day)
    with workspace.area(LEDGER_AREA).transaction() as change:
        for name in LEDGER_TABLES:
            change.replace(name, snapshot.read(f"with_schema/{name}"))


def _load_staging_tables(workspace: Workspace) -> TableStore:
    sources = {name: f"legacy_{name}" for name in WORKING_TABLES}
    with ActionPool(workspace.spark) as pool:
        list(
            pool.map(
                partial(check_table, workspace.spark, workspace.data_dir),
                sources.values(),
            )
        )
    staging = workspace.area(STAGING_AREA)
    with staging.transaction() as change:
        for name, source in sources.items():
            change.replace(name, workspace.input(source))
        change.replace(
            CONTACT_LINKS, migration.contact_links(workspace.input("legacy_clients"))
        )
    return staging


def _load(spark: SparkSession, legacy: Ledger) -> dict[str, DataFrame]:
    """Build the tables populated from legacy data. Those that need joins are materialized; the rest read staging."""
    with ActionPool(spark) as pool:
        users = pool.submit(migration.users, legacy)
        addresses = pool.submit(migration.addresses, legacy)
        tables = migration.convert_legacy_tables(legacy)
        futures = {
            "user": users,
            "address": addresses,
            "clientcontact": pool.submit(_assign_link_ids, tables["clientcontact"]),
            "project": pool.submit(materialize, tables["project"]),
            "contact": pool.submit(
                materialize, migration.with_user_id(tables["contact"], users.result())
            ),
            "billable": pool.submit(
                materialize,
                migration.with_address_id(tables["billable"], addresses.result()),
            ),
            "client": pool.submit(
                materialize,
                migration.with_address_id(tables["client"], addresses.result()),
            ),
        }
    return tables | {name: future.result() for name, future in futures.items()}


def _assign_link_ids(links: DataFrame) -> DataFrame:
    return assign_sequential_ids(links, links.columns)


def _audit_and_publish(
    change: Transaction,
    loaded: dict[str, DataFrame],
    empty: dict[str, DataFrame],
    table_stats: DataFrame,
) -> DataFrame:
    """Write each loaded table's valid rows, parent tables first, and return quarantine entries for the invalid rows.

    Foreign keys are checked against each parent's materialized audit result. This keeps the check a plain two-table
    join, so adaptive query execution can split skewed partitions when one parent row has many children.
    """
    tables_with_duplicates = {
        row.table_name
        for row in table_stats.where("distinct_ids < row_count").collect()
    }
    futures: dict[str, Future] = {}

    def get_valid_rows(name: str) -> DataFrame:
        return (
            empty[name]
            if name in empty
            else futures[name].result().where("violations IS NULL")
        )

    def audit_table(name: str) -> DataFrame:
        parents = {
            parent: get_valid_rows(parent)
            for parent in LEDGER_TABLES[name].foreign_keys.values()
        }
        return materialize(
            audit.with_violations(
                loaded[name],
                LEDGER_TABLES[name],
                parents,
                name in tables_with_duplicates,
            )
        )

    with ActionPool(table_stats.sparkSession) as pool:
        # Submit parent tables before their children so that no audit blocks on one that has not started.
        for name in LEDGER_TABLES:
            if name in loaded:
                futures[name] = pool.submit(audit_table, name)
        for name in futures:
            change.replace(name, LEDGER_TABLES[name].conform(get_valid_rows(name)))
    return reduce(
        DataFrame.union,
        (
            audit.build_quarantine_entries(name, future.result())
            for name, future in futures.items()
        ),
    )


def _build_load_report(table_stats: DataFrame, quarantined: DataFrame) -> DataFrame:
    quarantine_counts = quarantined.groupBy("table_name").agg(
        F.sum("copies").alias("rows_quarantined")
    )
    return (
        table_stats.join(quarantine_counts, "table_name", "left")
        .fillna(0, ["rows_quarantined"])
        .selectExpr(
            "table_name",
            "row_count AS rows_loaded",
            "distinct_ids",
            "row_count - rows_quarantined AS rows_published",
            "rows_quarantined",
        )
    )


def _write_converted(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None,
    name: str,
    rows: DataFrame,
) -> DataFrame:
    return (
        Workspace(spark, data_dir, output_root)
        .area(CONVERTED_AREA)
        .replace(name, LEDGER_TABLES[name].conform(rows))
    )


def migrate_users(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Create one user with a surrogate key for each distinct name and email in the legacy contacts."""
    return _write_converted(
        spark,
        data_dir,
        output_root,
        "user",
        migration.users(read_ledger(spark, data_dir)),
    )


def migrate_addresses(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Build the address table from payer billing addresses plus any client shipping addresses not already included."""
    addresses = migration.addresses(read_ledger(spark, data_dir))
    _write_converted(spark, data_dir, output_root, "address", addresses)
    return addresses


def migrate_contacts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Migrate legacy contacts, linking each to its user."""
    legacy = read_ledger(spark, data_dir)
    contacts = migration.with_user_id(
        migration.convert_contacts(legacy), migration.users(legacy)
    )
    _write_converted(spark, data_dir, output_root, "contact", contacts)
    return contacts.select(
        "id",
        "user_id",
        *USER_KEY_COLUMNS,
        "work_phone",
        "cell_phone",
        "fax",
        *_AUDIT_DATE_COLUMNS,
    )


def migrate_billables(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Migrate billables (payers), resolving the contact through its user and the address by its four columns."""
    legacy = read_ledger(spark, data_dir)
    billables = migration.billables(
        legacy, migration.addresses(legacy, with_shipping=False)
    )
    _write_converted(spark, data_dir, output_root, "billable", billables)
    return billables.select(
        "id",
        "contact_id",
        "address_id",
        *ADDRESS_COLUMNS,
        "org_name",
        "tax_status",
        *_AUDIT_DATE_COLUMNS,
    )


def migrate_projects(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Migrate projects, joining each to its payer on organisation name."""
    return _write_converted(
        spark,
        data_dir,
        output_root,
        "project",
        migration.projects(read_ledger(spark, data_dir)),
    )


def migrate_clients(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Migrate clients, linking each to its shipping address and latest project."""
    legacy = read_ledger(spark, data_dir)
    clients = migration.with_address_id(
        migration.clients(legacy), migration.addresses(legacy)
    )
    _write_converted(spark, data_dir, output_root, "client", clients)
    return clients.select(
        "id",
        "project_id",
        "address_id",
        *ADDRESS_COLUMNS,
        "org_name",
        *_AUDIT_DATE_COLUMNS,
    )


def migrate_client_contacts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Migrate the ranked client-contact links, assigning surrogate keys."""
    links = _assign_link_ids(
        migration.build_client_contacts(read_ledger(spark, data_dir))
    )
    return _write_converted(spark, data_dir, output_root, "clientcontact", links)


def migrate_types(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Migrate form types and their prices."""
    return _write_converted(
        spark,
        data_dir,
        output_root,
        "type",
        migration.types(read_ledger(spark, data_dir)),
    )


def migrate_orders(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Migrate orders, converting the integer digital flag to a boolean."""
    return _write_converted(
        spark,
        data_dir,
        output_root,
        "order",
        migration.orders(read_ledger(spark, data_dir)),
    )


def migrate_parts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Migrate order parts, converting the six integer service flags to booleans."""
    return _write_converted(
        spark,
        data_dir,
        output_root,
        "part",
        migration.parts(read_ledger(spark, data_dir)),
    )


def migrate_batches(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Migrate batches, preserving their existing ids."""
    return _write_converted(
        spark,
        data_dir,
        output_root,
        "batch",
        migration.batches(read_ledger(spark, data_dir)),
    )


def migration_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the legacy rows dropped during conversion, with the reason for each."""
    return migration.find_dropped_rows(read_ledger(spark, data_dir))


def audit_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys that would be duplicated in the converted tables.

    Legacy ids and surrogate keys are unique, so only the three keys produced by natural-key joins can have duplicates.
    """
    legacy = read_ledger(spark, data_dir)
    return audit.find_duplicate_values(
        {
            ("contact", "user_id"): (
                migration.convert_contacts(legacy),
                USER_KEY_COLUMNS,
            ),
            ("billable", "id"): (migration.deduplicate_billables(legacy), ["id"]),
            ("project", "id"): (migration.deduplicate_projects(legacy), ["id"]),
        }
    )


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign keys in the converted tables that have no matching parent row."""
    return audit.find_missing_references(
        migration.convert_legacy_tables(read_ledger(spark, data_dir)),
        migration.UNMATCHED_REFERENCES,
    )


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List legacy values that violate the normalised ledger's not-null, length or id range constraints."""
    return audit.find_legacy_column_violations(read_ledger(spark, data_dir))
