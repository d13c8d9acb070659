"""Billing transformations that price returned records by the form type of their part.

Prices are set per part, so batches are pre-aggregated by part before joining wherever possible.
All amounts are exact decimals.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    every,
    expr,
    grouping,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from formtally.functions.values import to_money, null_to_zero
from formtally.ledger import Ledger
from formtally.operators.projects import rename_batch_keys, get_current_projects


def _parts_with_prices(ledger: Ledger, orders_df: DataFrame) -> DataFrame:
    types_df = ledger.types.selectExpr(
        "idtypes AS type_id", "type_name", "cost_rate AS rate", "unit_cost AS cost"
    )
    parts_df = ledger.parts.selectExpr(
        "idpieces AS part_id", "orders_idorders AS order_id", "types_idtypes AS type_id"
    )
    return parts_df.join(orders_df, "order_id").join(types_df, "type_id")


def get_billable_parts(ledger: Ledger) -> DataFrame:
    """Return the parts that match a form type, order, project and client, with their prices and parent keys.

    Each join is between unaggregated tables and uses a different join key, so adaptive query execution can split
    partitions skewed by a large client, project, order or type.
    """
    clients_df = ledger.clients.selectExpr(
        "idclients AS client_id", "org_name AS client"
    )
    projects_df = ledger.projects.selectExpr(
        "idprojects AS project_id", "clients_idclients AS client_id"
    )
    orders_df = ledger.orders.selectExpr(
        "idorders AS order_id", "projects_idprojects AS project_id", "order_date"
    )
    return _parts_with_prices(
        ledger, orders_df.join(projects_df.join(clients_df, "client_id"), "project_id")
    )


def sum_records_by_part(batches_df: DataFrame) -> DataFrame:
    """Sum the returned ``records`` for each part with batches; null if none of its batches has been returned."""
    return (
        rename_batch_keys(batches_df)
        .groupBy("part_id")
        .agg(F.sum("final_item_count").alias("records"))
    )


def total_amount(record_count: Column | str = "records") -> Column:
    """Sum the record count times ``rate``, treating null counts and rates as zero."""
    return to_money(null_to_zero(F.sum(null_to_zero(record_count) * col("rate"))))


def _priced_columns() -> list[Column | str]:
    total = to_money(col("records") * col("rate")).alias("total")
    total_cost = to_money(col("records") * col("cost"), scale=3).alias("total_cost")
    return ["records", "rate", total, "cost", total_cost]


def build_invoice_lines(batches_df: DataFrame, parts_df: DataFrame) -> DataFrame:
    """Build one priced line per batch of the billable parts, including batches not yet returned."""
    lines_df = rename_batch_keys(batches_df).selectExpr(
        "batch_id", "part_id", "final_item_count AS records"
    )
    return lines_df.join(parts_df, "part_id").select(
        "batch_id",
        "part_id",
        "order_id",
        "project_id",
        "client_id",
        "client",
        "type_name",
        "order_date",
        *_priced_columns(),
    )


def compute_invoice_totals(
    part_records_df: DataFrame, parts_df: DataFrame
) -> DataFrame:
    """Aggregate records, revenue and cost by client name, form type, order date and rate, sorted by date.

    If a group has multiple order ids or unit costs, the minimum of each is used.
    """
    lines_df = (
        part_records_df.join(parts_df, "part_id")
        .groupBy("client", "type_name", "order_date", "rate")
        .agg(
            F.min("order_id").alias("order_id"),
            F.sum("records").alias("records"),
            F.min("cost").alias("cost"),
        )
    )
    priced_df = lines_df.select(
        "client", "type_name", "order_id", "order_date", *_priced_columns()
    )
    return priced_df.orderBy("order_date", "client", "type_name", "rate")


def build_invoice_report(ledger: Ledger) -> DataFrame:
    """Compute the invoice totals for the whole ledger."""
    return compute_invoice_totals(
        sum_records_by_part(ledger.batches), get_billable_parts(ledger)
    )


def compute_order_adjustments(ledger: Ledger, bookings_df: DataFrame) -> DataFrame:
    """Compute each affected order's totals before and after the bookings, which must include ``previous_count``."""
    changes_df = bookings_df.select(
        "batch_id", struct("previous_count", "final_item_count").alias("booked")
    )
    part_totals_df = (
        rename_batch_keys(ledger.batches)
        .join(changes_df, "batch_id", "left")
        .groupBy("part_id")
        .agg(
            count("booked").alias("booked_batches"),
            expr(
                "sum(if(booked IS NULL, final_item_count, booked.previous_count))"
            ).alias("records_before"),
            expr(
                "sum(if(booked IS NULL, final_item_count, booked.final_item_count))"
            ).alias("records_after"),
        )
    )
    return (
        part_totals_df.join(get_billable_parts(ledger), "part_id")
        .groupBy("order_id", "client_id")
        .agg(
            *(
                null_to_zero(F.sum(name)).alias(name)
                for name in ("booked_batches", "records_before", "records_after")
            ),
            total_amount("records_before").alias("total_before"),
            total_amount("records_after").alias("total_after"),
        )
        .where("booked_batches > 0")
        .withColumn("adjustment", to_money(col("total_after") - col("total_before")))
    )


def compute_client_credits(ledger: Ledger, refunds_df: DataFrame) -> DataFrame:
    """Compute each client's credit from ``refunds_df``, which holds the refunded ``records`` per ``batch_id``."""
    part_totals_df = (
        refunds_df.join(rename_batch_keys(ledger.batches), "batch_id")
        .groupBy("part_id")
        .agg(count("*").alias("batches"), F.sum("records").alias("records"))
    )
    return (
        part_totals_df.join(get_billable_parts(ledger), "part_id")
        .groupBy("client_id")
        .agg(
            F.sum("batches").alias("batches"),
            F.sum("records").alias("records"),
            total_amount().alias("credit"),
        )
    )


def compute_revenue_outside_current_project(ledger: Ledger) -> DataFrame:
    """Compute each client's total revenue and the portion that falls outside its current project."""
    project_totals_df = (
        sum_records_by_part(ledger.batches)
        .join(get_billable_parts(ledger), "part_id")
        .groupBy("client_id", "project_id")
        .agg(total_amount().alias("total"))
    )
    # If the current project has any batches, it has the highest id among the projects with batches.
    client_totals_df = project_totals_df.groupBy("client_id").agg(
        F.sum("total").alias("legacy_total"),
        count("*").alias("projects"),
        F.max("project_id").alias("highest_billed"),
        max_by("total", "project_id").alias("highest_total"),
    )
    is_current = col("highest_billed") == col("project_id")
    current_total = to_money(when(is_current, col("highest_total")).otherwise(0))
    return client_totals_df.join(get_current_projects(ledger), "client_id").select(
        "client_id",
        "project_id",
        "legacy_total",
        current_total.alias("kept_total"),
        to_money(col("legacy_total") - current_total).alias("lost_total"),
        (col("projects") - is_current.cast("bigint")).alias("lost_projects"),
    )


def compute_monthly_margins(ledger: Ledger) -> DataFrame:
    """Roll up records, revenue, cost and margin by order month and form type, with monthly and grand totals."""
    orders_df = ledger.orders.selectExpr(
        "idorders AS order_id", "trunc(order_date, 'month') AS order_month"
    )
    priced_df = sum_records_by_part(ledger.batches).join(
        _parts_with_prices(ledger, orders_df), "part_id"
    )
    grain = when(grouping("order_month") == 1, "all").when(
        grouping("type_name") == 1, "month"
    )
    revenue, total_cost = (
        F.sum(col("records") * col(price)) for price in ("rate", "cost")
    )
    return (
        priced_df.dropna(subset=["records", "order_month", "rate", "cost"])
        .rollup("order_month", "type_name")
        .agg(
            grain.otherwise("month_type").alias("grain"),
            F.sum("records").alias("records"),
            to_money(revenue).alias("revenue"),
            to_money(total_cost, scale=3).alias("total_cost"),
            to_money(revenue - total_cost, scale=3).alias("margin"),
        )
        .select(
            "grain",
            "order_month",
            "type_name",
            "records",
            "revenue",
            "total_cost",
            "margin",
        )
    )


def compute_open_balances(ledger: Ledger, as_of: date) -> DataFrame:
    """Compute each payer's outstanding balance for orders that are billed but unpaid as of the given date."""
    as_of_col = lit(as_of)
    unpaid_df = ledger.orders.where(
        (col("bill_date") <= as_of_col)
        & (isnull("paid_date") | (col("paid_date") > as_of_col))
    )
    payers_df = ledger.projects.selectExpr(
        "idprojects AS projects_idprojects", "billable_idtable1 AS billable_id"
    )
    orders_df = unpaid_df.join(payers_df, "projects_idprojects").selectExpr(
        "idorders AS order_id", "billable_id", "bill_date"
    )
    balances_df = (
        sum_records_by_part(ledger.batches)
        .join(_parts_with_prices(ledger, orders_df), "part_id")
        .groupBy("billable_id")
        .agg(total_amount().alias("amount"))
    )
    aging_df = orders_df.groupBy("billable_id").agg(
        count("*").alias("open_orders"),
        datediff(as_of_col, F.min("bill_date")).cast("bigint").alias("oldest_days"),
    )
    payer_names_df = ledger.billables.selectExpr(
        "idtable1 AS billable_id", "billable_org AS org_name"
    )
    return (
        aging_df.join(payer_names_df, "billable_id")
        .join(balances_df, "billable_id", "left")
        .select(
            "billable_id",
            "org_name",
            "open_orders",
            to_money(null_to_zero("amount")).alias("amount"),
            "oldest_days",
        )
    )


def summarize_part_activity(batches_df: DataFrame) -> DataFrame:
    """Aggregate returned ``records`` and batch counts by part. Requires the ``is_new`` and ``is_booked`` columns."""
    return (
        rename_batch_keys(batches_df)
        .groupBy("part_id")
        .agg(
            count("*").alias("batches"),
            count_if("is_new").alias("new_batches"),
            count_if("is_booked").alias("booked_batches"),
            count_if(isnull("final_item_count")).alias("open_batches"),
            F.sum("final_item_count").alias("records"),
        )
    )


def summarize_client_activity(activity_df: DataFrame, parts_df: DataFrame) -> DataFrame:
    """Aggregate the activity of the billable parts by client, with the charges as ``total``."""
    sum_exprs = (
        null_to_zero(F.sum(name)).alias(name)
        for name in activity_df.drop("part_id").columns
    )
    return (
        activity_df.join(parts_df, "part_id")
        .groupBy("client_id")
        .agg(*sum_exprs, total_amount().alias("total"))
    )


def find_orders_to_bill(ledger: Ledger) -> DataFrame:
    """Find the unbilled, unpaid orders whose batches have all been returned, with their payer and ``amount``.

    ``status`` is 'no_payer' or 'no_rate' if the order cannot be invoiced, otherwise 'billed'.
    """
    part_totals_df = (
        rename_batch_keys(ledger.batches)
        .groupBy("part_id")
        .agg(
            count("*").alias("batches"),
            count("final_item_count").alias("back"),
            F.sum("final_item_count").alias("records"),
        )
    )
    rates_df = ledger.types.selectExpr("idtypes AS type_id", "cost_rate AS rate")
    parts_df = ledger.parts.selectExpr(
        "idpieces AS part_id", "orders_idorders AS order_id", "types_idtypes AS type_id"
    )
    order_totals_df = (
        parts_df.join(part_totals_df, "part_id")
        .join(rates_df, "type_id", "left")
        .groupBy("order_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("batches", "back", "records")),
            when(every(isnotnull("rate")), total_amount()).alias("amount"),
        )
    )
    payers_df = ledger.projects.selectExpr(
        "idprojects AS project_id", "billable_idtable1 AS billable_id"
    ).join(ledger.billables.selectExpr("idtable1 AS billable_id"), "billable_id")
    unbilled_df = ledger.orders.where(
        "bill_date IS NULL AND paid_date IS NULL"
    ).selectExpr("idorders AS order_id", "projects_idprojects AS project_id")
    status = (
        when(isnull("billable_id"), "no_payer")
        .when(isnull("amount"), "no_rate")
        .otherwise("billed")
    )
    return (
        unbilled_df.join(order_totals_df.where("back = batches"), "order_id")
        .join(payers_df, "project_id", "left")
        .select(
            "order_id",
            "billable_id",
            "batches",
            "records",
            "amount",
            status.alias("status"),
        )
    )


def build_invoices(lines_df: DataFrame) -> DataFrame:
    """Aggregate billed orders into one invoice per payer and ``bill_date``."""
    return lines_df.groupBy("billable_id", "bill_date").agg(
        count("*").alias("orders"), to_money(F.sum("amount")).alias("invoice_total")
    )
