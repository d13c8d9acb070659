"""Constraint checks for the normalised ledger, implemented as queries that return the violations.

Parquet does not enforce unique keys, foreign keys or length limits, so they are validated here before publishing. All
rules come from ``formtally.ledger_schema``.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    split,
    struct,
)

from formtally.ledger import Ledger
from formtally.ledger_schema import LEDGER_TABLES, Field, Table
from formtally.operators.joins import lookup_join
from formtally.operators.migration import RENAMES


def _field_violation_conditions(field: Field, column: str) -> dict[str, str]:
    """Map each rule of ``field`` to the SQL condition under which ``column`` violates it."""
    rules = {
        "required": field.required and f"{column} IS NULL",
        "length": field.width and f"length({column}) > {field.width}",
        "negative": field.non_negative and f"{column} < 0",
    }
    return {rule: condition for rule, condition in rules.items() if condition}


def _concat_violations(conditions: Mapping[str, str]) -> Column:
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{label}' END"
        for label, condition in conditions.items()
    )
    return expr(f"nullif(concat_ws(' ', {cases}), '')")


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _table_violation_conditions(table: Table) -> dict[str, str]:
    return {
        f"{field.name}:{rule}": condition
        for field in table.fields
        for rule, condition in _field_violation_conditions(field, field.name).items()
    }


def column_violations(table: Table) -> Column:
    """Return a row's column-level violations as space-separated 'column:rule' labels, or null if it has none."""
    return _concat_violations(_table_violation_conditions(table))


def with_violations(
    df: DataFrame,
    table: Table,
    parents: Mapping[str, DataFrame],
    check_duplicate_ids: bool = True,
) -> DataFrame:
    """Add a ``violations`` column of space-separated 'column:rule' labels, null for rows that are valid to publish.

    Among rows that share a unique key, the one with the lowest id passes; rows with a duplicate id all fail.
    Foreign keys are checked against the ids of ``parents``, which must be distinct. Null foreign keys pass.
    """
    flagged_df = df
    conditions = _table_violation_conditions(table)
    if check_duplicate_ids:
        flagged_df = lookup_join(
            flagged_df,
            df.groupBy("id").agg(count("*").alias("_rows")).where("_rows > 1"),
            ["id"],
        )
        conditions["id:unique"] = "_rows > 1"
    for index, key in enumerate(table.unique):
        flagged_df = lookup_join(
            flagged_df,
            df.groupBy(*key).agg(F.min("id").alias(f"_first_{index}")),
            list(key),
        )
        conditions[f"{'+'.join(key)}:unique"] = f"id > _first_{index}"
    for column, parent in table.foreign_keys.items():
        flagged_df = flagged_df.join(
            parents[parent].selectExpr(f"id AS {column}", f"true AS _has_{column}"),
            column,
            "left",
        )
        conditions[f"{column}:reference"] = (
            f"{column} IS NOT NULL AND _has_{column} IS NULL"
        )
    return flagged_df.select(
        *df.columns,
        _concat_violations(dict(sorted(conditions.items()))).alias("violations"),
    )


def build_quarantine_entries(table_name: str, audited_df: DataFrame) -> DataFrame:
    """Build quarantine entries for the rows with violations, serializing each row as JSON.

    A valid row with multiple ``copies`` gets one entry covering all but the published copy.
    """
    is_valid = isnull("violations")
    rejected_df = audited_df.withColumns(
        {
            "copies": copy_count(audited_df) - is_valid.cast("int"),
            "violations": coalesce("violations", lit("id:unique")),
        }
    ).where("copies > 0")
    content_sql = (
        f"to_json(struct({', '.join(LEDGER_TABLES[table_name].columns)})) AS content"
    )
    return rejected_df.selectExpr(
        f"'{table_name}' AS table_name",
        "id AS row_id",
        "violations",
        "copies",
        content_sql,
    )


def find_duplicate_values(
    checks: Mapping[tuple[str, str], tuple[DataFrame, list[str]]],
) -> DataFrame:
    """Return the lowest row id and the row count for each duplicated value.

    ``checks`` maps a (table, column) pair to a DataFrame and the key columns that determine the value. Rows are
    weighted by the ``copies`` column, if present.
    """
    return _union_all(
        df.groupBy(struct(*key))
        .agg(F.min("id").alias("row_id"), F.sum(copy_count(df)).alias("copies"))
        .where("copies > 1")
        .select(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            "row_id",
            "copies",
        )
        for (table, column), (df, key) in checks.items()
    )


def copy_count(df: DataFrame) -> Column:
    """Return the number of rows each row represents: ``copies`` if the column exists, otherwise 1."""
    return col("copies") if "copies" in df.columns else lit(1).cast("bigint")


def find_missing_references(
    tables: Mapping[str, DataFrame], checks: Iterable[tuple[str, str]]
) -> DataFrame:
    """Return the orphaned foreign key values and their row counts for each (table, column) pair in ``checks``.

    References are aggregated before the join, so a hot parent key cannot skew it.
    """
    foreign_keys = [
        (name, column, LEDGER_TABLES[name].foreign_keys[column])
        for name, column in checks
    ]
    references_df = _union_all(
        tables[name]
        .where(isnotnull(column))
        .selectExpr(
            f"'{name}' AS table_name",
            f"'{column}' AS column_name",
            f"'{parent}' AS parent",
            f"{column} AS missing_id",
        )
        for name, column, parent in foreign_keys
    )
    parent_ids_df = _union_all(
        tables[parent].selectExpr(
            f"'{parent}' AS parent", "id AS missing_id", "true AS present"
        )
        for parent in sorted({parent for _, _, parent in foreign_keys})
    )
    counts_df = references_df.groupBy(*references_df.columns).agg(
        count("*").alias("orphan_rows")
    )
    return (
        counts_df.join(parent_ids_df, ["parent", "missing_id"], "left")
        .where("present IS NULL")
        .select("table_name", "column_name", "missing_id", "orphan_rows")
    )


def find_legacy_column_violations(legacy: Ledger) -> DataFrame:
    """Find the legacy values that violate a rule of their target ledger column, scanning each table once."""
    return _union_all(
        _find_legacy_table_violations(name, getattr(legacy, name)) for name in RENAMES
    )


def _find_legacy_table_violations(table_name: str, df: DataFrame) -> DataFrame:
    target, renames = RENAMES[table_name]
    fields = {
        field.name: field
        for table in ("user", "address", target)
        for field in LEDGER_TABLES[table].fields
    }
    # Skip boolean fields: a null integer flag converts to true, so it violates no rule.
    conditions = {
        f"{column}:{rule}": condition
        for column in df.columns
        if (field := fields.get(renames.get(column, column)))
        and field.type != "boolean"
        for rule, condition in _field_violation_conditions(field, column).items()
    }
    if "contact_links" in df.columns:
        conditions["contact_links:required"] = (
            "exists(contact_links, link -> link.contacts_idcontacts IS NULL OR link.contact_order IS NULL)"
        )
    violations_df = df.select(
        col(df.columns[0]).alias("row_id"),
        explode(split(_concat_violations(conditions), " ")),
    )
    return violations_df.selectExpr(
        f"'legacy_{table_name}' AS table_name",
        "row_id",
        "split_part(col, ':', 1) AS column_name",
        "split_part(col, ':', 2) AS rule",
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` and the distinct count, min and max of ``id`` per table, including empty tables."""
    ids_df = _union_all(
        df.select(lit(name).alias("table_name"), "id", copy_count(df).alias("rows"))
        for name, df in tables.items()
    )
    placeholders_df = ids_df.sparkSession.range(1).select(
        explode(lit(list(tables))), lit(None), lit(0)
    )
    return (
        ids_df.union(placeholders_df)
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("id").alias("distinct_ids"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )
