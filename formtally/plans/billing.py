"""Billing jobs: revenue, cost and outstanding balances for returned records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from formtally.ledger import read_ledger
from formtally.operators import billing, migration, returns
from formtally.operators.joins import lookup_join
from formtally.plans.migration import LEDGER_AREA
from formtally.plans.returns import book_keyed_records
from formtally.runtime import materialize
from formtally.sources.tables import read_table
from formtally.workspace import DEFAULT_RUN_DATE, Workspace, load_current_ledger

BILLING_REPORT = "reports/billing"
INVOICES = "billing/invoices"
INVOICED_ORDERS = "billing/invoice_lines"
UNBILLABLE_ORDERS = "quarantine/orders"


def billing_report(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Report returned record counts, revenue and cost by client, form type, order date and rate, sorted by date.

    If ``output_root`` is set, use the ledger stored there and also write the report there as CSV.
    """
    if output_root is None:
        return billing.build_invoice_report(read_ledger(spark, data_dir))
    workspace = Workspace(spark, data_dir, output_root)
    report = billing.build_invoice_report(workspace.ledger())
    workspace.tables.replace(BILLING_REPORT, report, "csv")
    return report


def migrated_billing_report(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Build the billing report from the normalised ledger, in which each client has only its latest project.

    If ``output_root`` is set, use the ledger published there; otherwise use the converted but unaudited tables.
    """
    if output_root is None:
        load_table = migration.convert_legacy_tables(read_ledger(spark, data_dir)).get
    else:
        load_table = Workspace(spark, data_dir, output_root).area(LEDGER_AREA).read
    return billing.build_invoice_report(migration.as_working_ledger(load_table))


def billing_lines(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Return the invoice line items for the billing report: one priced line per batch."""
    ledger = load_current_ledger(spark, data_dir, output_root)
    return billing.build_invoice_lines(
        ledger.batches, billing.get_billable_parts(ledger)
    )


def billing_after_returns(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Book the keyed records and compute each order's billing adjustment relative to its previous counts."""
    workspace = Workspace(spark, data_dir, output_root)
    bookings = book_keyed_records(workspace, run_date)
    return billing.compute_order_adjustments(workspace.ledger(), bookings)


def invoice_orders(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Create one invoice per payer for orders whose batches have all been returned, and mark the orders as billed.

    Invoices and bill dates are committed in one transaction, so an order is never billed twice. Returns the orders
    billed on ``run_date``, plus due orders quarantined because of a missing payer or rate.
    """
    workspace = Workspace(spark, data_dir, output_root)
    store = workspace.tables
    ledger = workspace.ledger()
    is_run_date = col("bill_date") == run_date
    due_orders = materialize(billing.find_orders_to_bill(ledger))
    billed_orders = due_orders.where("status = 'billed'").withColumn(
        "bill_date", lit(run_date)
    )
    with store.transaction() as txn:
        txn.append(INVOICED_ORDERS, billed_orders)
        txn.replace(UNBILLABLE_ORDERS, due_orders.where("status != 'billed'"))
        bill_dates = billed_orders.selectExpr("order_id AS idorders", "bill_date")
        workspace.update_ledger(
            txn, "orders", ledger.orders.drop("bill_date").join(bill_dates, "idorders")
        )
        txn.upsert(
            INVOICES,
            billing.build_invoices(txn.read(INVOICED_ORDERS).where(is_run_date)),
            "bill_date",
        )
    totals = (
        store.read(INVOICES).where(is_run_date).select("billable_id", "invoice_total")
    )
    lines = lookup_join(
        store.read(INVOICED_ORDERS).where(is_run_date), totals, ["billable_id"]
    )
    return store.read(UNBILLABLE_ORDERS).unionByName(lines, allowMissingColumns=True)


def repeat_credits(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Report each client's potential credit for billed forms that duplicate a person within a batch."""
    duplicate_counts = returns.count_booked_duplicates(
        read_table(spark, data_dir, "keyed_records")
    )
    return billing.compute_client_credits(
        load_current_ledger(spark, data_dir, output_root), duplicate_counts
    )


def billing_migration_gap(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Report revenue that would go unbilled in the new ledger, where a client references only its latest project."""
    return billing.compute_revenue_outside_current_project(
        load_current_ledger(spark, data_dir, output_root)
    )


def margin_by_month(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Report records, revenue, cost and margin by order month and form type, with subtotals."""
    return billing.compute_monthly_margins(
        load_current_ledger(spark, data_dir, output_root)
    )


def unpaid_orders_by_payer(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Report each payer's outstanding balance on billed orders and the age of that balance."""
    return billing.compute_open_balances(
        load_current_ledger(spark, data_dir, output_root), run_date
    )
