"""DuckDB SQL queries for the reports on the current ledger."""

from formtally.plans.common_sql import (
    CURRENT_PROJECTS,
    NEXT_IDS,
    RUN_DATE,
    connected_components_sql,
)

INTAKE_CHOICES = f"""WITH {CURRENT_PROJECTS}
SELECT c.*, 'order' AS choice_kind, idorders AS choice_id, order_date, NULL::VARCHAR AS type_name
FROM current_projects c JOIN legacy_orders ON projects_idprojects = project_id
UNION ALL
SELECT c.*, 'type', idtypes, NULL, type_name
FROM current_projects c JOIN legacy_types ON projects_idprojects = project_id
UNION ALL
SELECT *, 'new_order', 0, NULL, NULL FROM current_projects WHERE project_id IS NOT NULL"""

CURRENT_BATCHES = f"""WITH {CURRENT_PROJECTS}
SELECT idbatches AS batch_id, idpieces AS part_id, idorders AS order_id, project_id, client_id, original_filename,
    final_item_count
FROM legacy_batches
JOIN legacy_parts ON idpieces = parts_idparts
JOIN legacy_orders ON idorders = orders_idorders
JOIN current_projects ON project_id = projects_idprojects"""

NEXT_BATCH_IDS = f"""WITH {NEXT_IDS}
SELECT client_id, project_id, try_cast(wide_id AS BIGINT) AS next_id, fresh,
    EXISTS (SELECT 1 FROM legacy_batches WHERE idbatches = wide_id) AS taken
FROM next_ids"""

LATEST_PARTS = """
SELECT idorders AS order_id, max(idpieces) AS part_id, count(idpieces) AS parts
FROM legacy_orders LEFT JOIN legacy_parts ON orders_idorders = idorders
GROUP BY idorders"""

PART_COUNTS = """
SELECT idpieces AS part_id, count(idbatches) AS batch_count, p.item_count AS declared_count,
    coalesce(sum(initial_item_count), p.item_count)::BIGINT AS item_count
FROM legacy_parts p LEFT JOIN legacy_batches ON parts_idparts = idpieces
GROUP BY idpieces, p.item_count"""

ID_GAPS = """
WITH ids AS (SELECT idbatches AS id, (idbatches - 1) // 10000000 AS id_block FROM legacy_batches WHERE idbatches > 0),
steps AS (SELECT *, lag(id, 1, id_block * 10000000) OVER (PARTITION BY id_block ORDER BY id) AS previous FROM ids)
SELECT previous + 1 AS first_missing, id - 1 AS last_missing, id_block, id - previous - 1 AS missing
FROM steps WHERE id - previous > 1"""

DAILY_PROGRESS = """
WITH covered AS (
    SELECT idprojects AS project_id, estimated_item_count, submission_date, return_date, final_item_count
    FROM legacy_batches
    JOIN legacy_parts ON idpieces = parts_idparts
    JOIN legacy_orders ON idorders = orders_idorders
    JOIN legacy_projects ON idprojects = projects_idprojects
    WHERE submission_date IS NOT NULL),
events AS (
    SELECT project_id, estimated_item_count, submission_date AS activity_date, 1 AS out, 0 AS back, 0 AS records
    FROM covered
    UNION ALL
    SELECT project_id, estimated_item_count, greatest(submission_date, return_date), 0, 1, coalesce(final_item_count, 0)
    FROM covered WHERE return_date IS NOT NULL)
SELECT project_id, activity_date, sum(out)::BIGINT AS sent, sum(back)::BIGINT AS returned,
    (sum(sum(out - back)) OVER so_far)::BIGINT AS backlog,
    (sum(sum(records)) OVER so_far)::BIGINT AS records_to_date,
    CASE WHEN estimated_item_count > 0 THEN records_to_date / estimated_item_count END AS share_of_estimate
FROM events
GROUP BY project_id, estimated_item_count, activity_date
WINDOW so_far AS (PARTITION BY project_id ORDER BY activity_date)"""

PAGE_MISMATCHES = """
WITH covered AS (
    SELECT idbatches AS batch_id, lower(type_name) AS form, initial_item_count AS pages, final_item_count AS records,
        sum(initial_item_count) OVER pool AS form_pages, sum(final_item_count) OVER pool AS form_records
    FROM legacy_batches JOIN legacy_parts ON idpieces = parts_idparts JOIN legacy_types ON idtypes = types_idtypes
    WHERE initial_item_count > 0 AND final_item_count IS NOT NULL AND type_name IS NOT NULL
    WINDOW pool AS (PARTITION BY lower(type_name)))
SELECT batch_id, form, pages, records, (pages * form_records)::DOUBLE / form_pages::DOUBLE AS expected, CASE
    WHEN 2 * form_pages * records < pages * form_records THEN 'short'
    WHEN form_pages * records > 2 * form_records * pages THEN 'excess' END AS verdict
FROM covered WHERE verdict IS NOT NULL"""

ALL_TURNAROUNDS = """
SELECT date_trunc('month', submission_date)::DATE AS submission_month, rush IS DISTINCT FROM 0 AS rush,
    list(return_date - submission_date) AS days
FROM legacy_batches JOIN legacy_parts ON idpieces = parts_idparts
WHERE return_date >= submission_date
GROUP BY ALL"""

_CLIENT_LINKS = """
    SELECT idclients AS id, 'client ' || idclients AS key FROM legacy_clients
    UNION ALL
    SELECT idclients, 'contact ' || unnest(contact_links).contacts_idcontacts FROM legacy_clients
    UNION ALL
    SELECT idclients, 'payer ' || billable_idtable1
    FROM legacy_clients JOIN legacy_projects ON clients_idclients = idclients"""

CLIENT_NETWORKS = f"""WITH RECURSIVE {connected_components_sql(_CLIENT_LINKS)}
SELECT id AS client_id, lowest AS network_id, count(*) OVER (PARTITION BY lowest) AS network_size FROM components"""

OVERDUE_BATCHES = f"""WITH batches AS (
    SELECT b.*, rush IS DISTINCT FROM 0 AS rush FROM legacy_batches b JOIN legacy_parts ON idpieces = parts_idparts),
turnarounds AS (
    SELECT rush, return_date - submission_date AS usual_days FROM batches
    WHERE return_date BETWEEN submission_date AND {RUN_DATE}
    QUALIFY row_number() OVER (PARTITION BY rush ORDER BY usual_days)
        = (9 * count(*) OVER (PARTITION BY rush) + 9) // 10)
SELECT idbatches AS batch_id, parts_idparts AS part_id, rush, submission_date,
    {RUN_DATE} - submission_date AS days_waiting, usual_days
FROM batches JOIN turnarounds USING (rush)
WHERE (return_date > {RUN_DATE} OR return_date IS NULL AND final_item_count IS NULL) AND days_waiting > usual_days"""
