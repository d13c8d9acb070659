"""DuckDB reference queries for the billing jobs."""

from formtally.plans.common_sql import (
    CURRENT_PROJECTS,
    LATEST_COUNTS,
    PRICED_BATCHES,
    RUN_DATE,
)
from formtally.plans.registrants_sql import PEOPLE

_AMOUNTS = """records, rate, (records * rate)::DECIMAL(38, 2) AS total, cost,
    (records * cost)::DECIMAL(38, 3) AS total_cost"""

INVOICE_LINES = f"""WITH {PRICED_BATCHES}
SELECT batch_id, part_id, order_id, project_id, client_id, client, type_name, order_date, {_AMOUNTS}
FROM priced_batches"""


def _invoice_totals_sql(condition: str) -> str:
    return f"""WITH {PRICED_BATCHES}
SELECT client, type_name, order_id, order_date, {_AMOUNTS}
FROM (
    SELECT client, type_name, order_date, rate, min(order_id) AS order_id, sum(records)::BIGINT AS records,
        min(cost) AS cost
    FROM priced_batches WHERE {condition} GROUP BY ALL)
ORDER BY order_date NULLS FIRST"""


INVOICE_TOTALS = _invoice_totals_sql("true")

MIGRATED_INVOICE_TOTALS = _invoice_totals_sql("""project_id IN (
    SELECT max(idprojects) FROM legacy_projects JOIN legacy_clients ON idclients = clients_idclients
    WHERE (shipping_address || city || state || zip) IS NOT NULL GROUP BY idclients)""")

ORDER_ADJUSTMENTS = f"""WITH {PRICED_BATCHES}, {LATEST_COUNTS}
SELECT order_id, client_id, count(new_count) AS booked_batches,
    sum(coalesce(records, 0))::BIGINT AS records_before,
    sum(coalesce(new_count, records, 0))::BIGINT AS records_after,
    sum(coalesce(records * rate, 0))::DECIMAL(38, 2) AS total_before,
    sum(coalesce(coalesce(new_count, records) * rate, 0))::DECIMAL(38, 2) AS total_after,
    total_after - total_before AS adjustment
FROM priced_batches LEFT JOIN last_counts ON batch_number = batch_id
GROUP BY order_id, client_id
HAVING booked_batches > 0"""

REVENUE_OUTSIDE_CURRENT_PROJECT = f"""WITH {PRICED_BATCHES}, {CURRENT_PROJECTS}
SELECT client_id, c.project_id, coalesce(sum(records * rate), 0)::DECIMAL(38, 2) AS legacy_total,
    coalesce(sum(records * rate) FILTER (b.project_id = c.project_id), 0)::DECIMAL(38, 2) AS kept_total,
    legacy_total - kept_total AS lost_total,
    count(DISTINCT b.project_id) FILTER (b.project_id <> c.project_id) AS lost_projects
FROM priced_batches b JOIN current_projects c USING (client_id)
GROUP BY client_id, c.project_id"""

MONTHLY_MARGINS = """
SELECT ['month_type', 'month', NULL, 'all'][grouping(order_month, type_name) + 1] AS grain, order_month, type_name,
    sum(final_item_count)::BIGINT AS records,
    sum(final_item_count * cost_rate)::DECIMAL(38, 2) AS revenue,
    sum(final_item_count * unit_cost)::DECIMAL(38, 3) AS total_cost,
    sum(final_item_count * (cost_rate - unit_cost))::DECIMAL(38, 3) AS margin
FROM legacy_batches
JOIN legacy_parts ON idpieces = parts_idparts
JOIN legacy_types ON idtypes = types_idtypes
JOIN (SELECT idorders, date_trunc('month', order_date)::DATE AS order_month FROM legacy_orders)
    ON idorders = orders_idorders
WHERE final_item_count IS NOT NULL AND order_month IS NOT NULL AND cost_rate IS NOT NULL AND unit_cost IS NOT NULL
GROUP BY ROLLUP (order_month, type_name)
HAVING count(*) > 0"""

OPEN_BALANCES = f"""
SELECT idtable1 AS billable_id, billable_org AS org_name, count(DISTINCT idorders) AS open_orders,
    coalesce(sum(final_item_count * cost_rate), 0)::DECIMAL(38, 2) AS amount,
    {RUN_DATE} - min(bill_date) AS oldest_days
FROM legacy_orders o
JOIN legacy_projects ON idprojects = o.projects_idprojects
JOIN legacy_billables ON idtable1 = billable_idtable1
LEFT JOIN legacy_parts ON orders_idorders = idorders
LEFT JOIN legacy_types ON idtypes = types_idtypes
LEFT JOIN legacy_batches ON parts_idparts = idpieces
WHERE bill_date <= {RUN_DATE} AND (paid_date IS NULL OR paid_date > {RUN_DATE})
GROUP BY idtable1, billable_org"""

DUPLICATE_CREDITS = f"""WITH {PEOPLE}, {PRICED_BATCHES},
last_files AS (SELECT batch_number, max(source_file) AS source_file FROM forms GROUP BY batch_number),
repeats AS (
    SELECT batch_number AS batch_id, count(*) - count(DISTINCT person) AS surplus
    FROM people JOIN last_files USING (batch_number, source_file)
    GROUP BY batch_number HAVING surplus > 0)
SELECT client_id, count(*) AS batches, sum(surplus)::BIGINT AS records,
    coalesce(sum(surplus * rate), 0)::DECIMAL(38, 2) AS credit
FROM repeats JOIN priced_batches USING (batch_id)
GROUP BY client_id"""

INVOICED_ORDERS = f"""WITH due AS (
    SELECT idorders AS order_id, idtable1 AS billable_id, count(*) AS batches, sum(final_item_count)::BIGINT AS records,
        CASE WHEN count(cost_rate) = count(*) THEN sum(final_item_count * cost_rate) END::DECIMAL(38, 2) AS amount
    FROM legacy_orders o
    JOIN legacy_parts ON orders_idorders = idorders
    JOIN legacy_batches ON parts_idparts = idpieces
    LEFT JOIN legacy_types ON idtypes = types_idtypes
    LEFT JOIN legacy_projects ON idprojects = o.projects_idprojects
    LEFT JOIN legacy_billables ON idtable1 = billable_idtable1
    WHERE bill_date IS NULL AND paid_date IS NULL
    GROUP BY idorders, idtable1 HAVING count(final_item_count) = count(*)),
judged AS (
    SELECT *,
        CASE WHEN billable_id IS NULL THEN 'no_payer' WHEN amount IS NULL THEN 'no_rate' ELSE 'billed' END AS status
    FROM due)
SELECT *, CASE WHEN status = 'billed' THEN {RUN_DATE} END AS bill_date,
    CASE WHEN status = 'billed' THEN sum(amount) OVER (PARTITION BY billable_id) END AS invoice_total
FROM judged"""
