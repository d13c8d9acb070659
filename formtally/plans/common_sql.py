"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

RUN_DATE = "DATE '2024-11-01'"

BATCH_NUMBER = r"""CASE WHEN regexp_full_match(trim(batch_id, ' '), '[0-9]{1,18}(\.[0-9]+)?')
    THEN split_part(trim(batch_id, ' '), '.', 1)::BIGINT END"""

SENT_DATE = "(sent_at AT TIME ZONE 'UTC')::DATE"

# Deduplicated records with their parsed batch number.
FORMS = (
    f"forms AS (SELECT DISTINCT *, {BATCH_NUMBER} AS batch_number FROM keyed_records)"
)

# The record count of each referenced batch in its latest delivery.
LATEST_COUNTS = f"""{FORMS},
last_counts AS (
    SELECT batch_number, source_file, count(*) AS new_count, max({SENT_DATE}) AS last_sent
    FROM forms WHERE batch_number IS NOT NULL
    GROUP BY batch_number, source_file
    QUALIFY row_number() OVER (PARTITION BY batch_number ORDER BY source_file DESC) = 1)"""

CURRENT_PROJECTS = """current_projects AS (
    SELECT idclients AS client_id, org_name,
        (SELECT max(idprojects) FROM legacy_projects WHERE clients_idclients = idclients) AS project_id
    FROM legacy_clients)"""

# Each client's next batch ID as a 128-bit integer, so that overflow can be detected downstream.
NEXT_IDS = f"""{CURRENT_PROJECTS},
next_ids AS (
    SELECT client_id, project_id, highest IS NULL AS fresh,
        coalesce(highest::HUGEINT, client_id::HUGEINT * 10000000) + 1 AS wide_id
    FROM current_projects LEFT JOIN (
        SELECT projects_idprojects AS project_id, max(idbatches) AS highest
        FROM legacy_batches
        JOIN legacy_parts ON idpieces = parts_idparts
        JOIN legacy_orders ON idorders = orders_idorders
        GROUP BY 1) USING (project_id))"""

# Batches that join to both a form type and a client.
PRICED_BATCHES = """priced_batches AS (
    SELECT idbatches AS batch_id, idpieces AS part_id, idorders AS order_id, idprojects AS project_id,
        idclients AS client_id, org_name AS client, type_name, order_date, final_item_count AS records,
        cost_rate AS rate, unit_cost AS cost
    FROM legacy_batches
    JOIN legacy_parts ON idpieces = parts_idparts
    JOIN legacy_types ON idtypes = types_idtypes
    JOIN legacy_orders o ON idorders = orders_idorders
    JOIN legacy_projects ON idprojects = o.projects_idprojects
    JOIN legacy_clients ON idclients = clients_idclients)"""


def connected_components_sql(links_query: str) -> str:
    """Build recursive CTEs ending in ``components(id, lowest)`` from a query that returns ``(id, key)`` links."""
    return f"""links AS ({links_query}),
neighbours AS (SELECT DISTINCT a.id, b.id AS other FROM links a JOIN links b ON a.key = b.key),
reached(id, other) AS (
    SELECT id, id FROM links
    UNION
    SELECT n.id, r.other FROM reached r JOIN neighbours n ON n.other = r.id WHERE r.other < n.id),
components AS (SELECT id, min(other) AS lowest FROM reached GROUP BY id)"""
