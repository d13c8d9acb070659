"""End-to-end daily pipeline over a single ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from formtally.operators import billing
from formtally.operators.intake import DIGITAL
from formtally.plans.billing import BILLING_REPORT
from formtally.plans.intake import ITEMS, run_intake
from formtally.plans.returns import (
    book_workbooks,
    get_workbooks_booked_on_other_days,
    read_batch_lists,
)
from formtally.runtime import ActionPool, materialize
from formtally.workspace import DEFAULT_RUN_DATE, Workspace


def daily_close(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    folder: str | None = None,
    workbook_folder: str | None = None,
) -> DataFrame:
    """Run the day's scan intake, workbook returns and billing in order, and return each client's closing summary.

    The ledger is committed after intake and after returns. Both stages are idempotent, so an interrupted job can
    simply be rerun.
    """
    workspace = Workspace(spark, data_dir, output_root)
    store = workspace.tables
    with ActionPool(spark) as pool:
        already_booked = get_workbooks_booked_on_other_days(store, run_date)
        batch_lists_future = pool.submit(
            read_batch_lists, workspace.inbox(workbook_folder), already_booked
        )
        run_intake(workspace, [DIGITAL], run_date, folder)
        parts_future = pool.submit(
            materialize, billing.get_billable_parts(workspace.ledger())
        )
        bookings = book_workbooks(workspace, batch_lists_future.result(), run_date)

    ingested = (
        store.read(ITEMS)
        .where("held_reason IS NULL")
        .selectExpr("batch_id AS idbatches", "true AS from_intake")
    )
    batches = (
        store.read("batches")
        .join(ingested, "idbatches", "left")
        .join(
            bookings.selectExpr("batch_id AS idbatches", "true AS is_booked"),
            "idbatches",
            "left",
        )
        .withColumn("is_new", col("from_intake") & (col("submission_date") == run_date))
    )
    activity = materialize(billing.summarize_part_activity(batches))
    store.replace(
        BILLING_REPORT,
        billing.compute_invoice_totals(activity, parts_future.result()),
        "csv",
    )
    return billing.summarize_client_activity(activity, parts_future.result())
