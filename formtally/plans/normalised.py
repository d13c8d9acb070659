"""Intake and returns on the normalised ledger, where several clients may share a project and its batch id sequence."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from formtally.ledger import Ledger
from formtally.operators.intake import DIGITAL, PHYSICAL
from formtally.operators.joins import lookup_join
from formtally.operators.migration import RENAMES, as_working_ledger
from formtally.plans.intake import ACCEPTED_REQUESTS, OPENED_PARTS, run_intake
from formtally.plans.migration import LEDGER_AREA
from formtally.plans.returns import (
    book_workbooks,
    get_workbooks_booked_on_other_days,
    read_batch_lists,
)
from formtally.sources.store import TableStore, Transaction
from formtally.workspace import DEFAULT_RUN_DATE, Workspace


class NormalisedWorkspace(Workspace):
    """Workspace that adapts the normalised ledger published under an output root to the working ledger schema."""

    @cached_property
    def tables(self) -> TableStore:
        """The store for the normalised tables and the journal and quarantine tables committed with them."""
        return self.area(LEDGER_AREA)

    def ledger(self) -> Ledger:
        return as_working_ledger(self.tables.read)

    def add_to_ledger(self, change: Transaction, name: str, df: DataFrame) -> None:
        change.append(*self._normalised(name, df))

    def update_ledger(self, change: Transaction, name: str, df: DataFrame) -> None:
        change.upsert(*self._normalised(name, df), "id")

    def _normalised(self, name: str, df: DataFrame) -> tuple[str, DataFrame]:
        target_table, column_mapping = RENAMES[name]
        renamed = df.withColumnsRenamed(column_mapping)
        return target_table, renamed.selectExpr(
            *(
                f"CAST({column if column in renamed.columns else 'NULL'} AS {data_type}) AS {column}"
                for column, data_type in self.tables.read(target_table).dtypes
            )
        )


def normalised_day(
    spark: SparkSession,
    data_dir: str,
    output_root: str,
    run_date: date = DEFAULT_RUN_DATE,
    folder: str | None = None,
    workbook_folder: str | None = None,
) -> DataFrame:
    """Run a day's intake and workbook returns on the normalised ledger published under the output root.

    Returns the stored batches that were added or booked that day. Batches created by intake include their request,
    project, order and part ids. Both stages are idempotent, so an interrupted job can safely be rerun.
    """
    workspace = NormalisedWorkspace(spark, data_dir, output_root)
    store = workspace.tables
    if "original_filename" not in store.read("batch").columns:
        # The migration omits original_filename, but intake records it and deliveries include it.
        store.replace(
            "batch",
            store.read("batch").selectExpr("*", "string(NULL) AS original_filename"),
        )
    run_intake(workspace, [DIGITAL, PHYSICAL], run_date, folder)
    batch_lists = read_batch_lists(
        workspace.inbox(workbook_folder),
        get_workbooks_booked_on_other_days(store, run_date),
    )
    booked = book_workbooks(workspace, batch_lists, run_date).selectExpr(
        "batch_id AS id", "true AS is_booked"
    )

    part_lookup = (
        store.read(OPENED_PARTS)
        .selectExpr("id AS part_id", "request_id", "order_id")
        .join(
            store.read(ACCEPTED_REQUESTS).select("request_id", "project_id"),
            "request_id",
        )
    )
    is_new = isnotnull("request_id") & (col("submission_date") == run_date)
    daily_batches = store.read("batch").where(
        lit(run_date).isin(col("submission_date"), col("return_date"))
    )
    return (
        lookup_join(daily_batches, part_lookup, ["part_id"])
        .join(booked, "id", "left")
        .where(is_new | col("is_booked"))
        .selectExpr(
            "id",
            "request_id",
            "project_id",
            "order_id",
            "if(request_id IS NULL, NULL, part_id) AS part_id",
            "client_filename",
            "vendor_filename",
            "item_count",
            "final_item_count",
            "return_date",
        )
    )
