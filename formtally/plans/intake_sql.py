"""DuckDB SQL equivalents of the intake jobs, limited to results that do not require parsing file contents."""

from formtally.plans.common_sql import NEXT_IDS, RUN_DATE

CHECKED_REQUESTS = f"""{NEXT_IDS},
checked AS (
    SELECT r.*, project_id, wide_id, CASE
        WHEN project_id IS NULL THEN 'client'
        WHEN order_id IS DISTINCT FROM 0 AND NOT EXISTS (
            SELECT 1 FROM legacy_orders WHERE idorders = order_id AND projects_idprojects = project_id) THEN 'order'
        WHEN NOT EXISTS (
            SELECT 1 FROM legacy_types WHERE idtypes = type_id AND projects_idprojects = project_id) THEN 'type'
        WHEN state IS NULL OR length(state) > 2 THEN 'state'
        WHEN regexp_full_match(rush || ',' || van || ',' || vf_match || ',' || quad, '[YyNn](,[YyNn]){{3}}')
            IS NOT TRUE THEN 'flag'
        WHEN (send_method IN ('D', 'd', 'P', 'p')) IS NOT TRUE THEN 'method' END AS reason
    FROM (SELECT DISTINCT * FROM intake_requests) r LEFT JOIN next_ids USING (client_id))"""

_OPENED_ORDERS = f"""{CHECKED_REQUESTS},
opened_orders AS (
    SELECT request_id,
        (SELECT coalesce(max(idorders), 0) FROM legacy_orders) + row_number() OVER (ORDER BY request_id) AS id,
        project_id, {RUN_DATE} AS order_date, true AS digital
    FROM checked WHERE reason IS NULL AND order_id = 0)"""

REQUEST_RESULTS = f"""WITH {CHECKED_REQUESTS}
SELECT request_id, project_id, reason IS NULL AS accepted, reason FROM checked"""

NEW_ORDERS = f"WITH {_OPENED_ORDERS} SELECT * FROM opened_orders"

NEW_PARTS = f"""WITH {_OPENED_ORDERS}
SELECT request_id,
    (SELECT coalesce(max(idpieces), 0) FROM legacy_parts) + row_number() OVER (ORDER BY request_id) AS id,
    coalesce(o.id, order_id) AS order_id, type_id AS form_type_id, upper(state) AS state,
    upper(rush) = 'Y' AS rush, upper(van) = 'Y' AS van, upper(vf_match) = 'Y' AS vf_match, upper(quad) = 'Y' AS quad,
    0::BIGINT AS item_count, 0::BIGINT AS batch_count, false AS destroy_files, false AS return_files
FROM checked LEFT JOIN opened_orders o USING (request_id)
WHERE reason IS NULL"""

DUPLICATE_SCANS = """
SELECT file_path, first_value(file_path) OVER uploads AS original_path,
    count(*) OVER (PARTITION BY file_bytes) AS copies,
    coalesce(request_id = first_value(request_id) OVER uploads, false) AS same_request
FROM inbox_files
WHERE file_kind = 'scan' AND octet_length(file_bytes) > 0
WINDOW uploads AS (PARTITION BY file_bytes ORDER BY modified_at, file_path)
QUALIFY row_number() OVER uploads > 1"""
