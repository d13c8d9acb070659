"""DuckDB SQL equivalents of the returns jobs on keyed records."""

from formtally.layouts import QUALITY_FLAGS, RETURNS_LAYOUT, column_of
from formtally.plans.common_sql import BATCH_NUMBER, FORMS, LATEST_COUNTS, RUN_DATE
from formtally.plans.quality_sql import FLAGS, FULL_FIELDS

NAMED_RECORDS = f"""
SELECT record_id, batch_number, original_filename AS batch_name,
    CASE WHEN batch_number IS NULL THEN 'malformed' WHEN idbatches IS NULL THEN 'unknown' ELSE 'named' END AS status
FROM (SELECT record_id, {BATCH_NUMBER} AS batch_number FROM keyed_records)
LEFT JOIN legacy_batches ON idbatches = batch_number"""

DELIVERY_COUNTS = f"""WITH {FORMS}
SELECT batch_number, source_file, count(*) AS records, lag(count(*)) OVER deliveries AS previous_records,
    lead(source_file) OVER deliveries IS NULL AS is_latest
FROM forms WHERE batch_number IS NOT NULL
GROUP BY batch_number, source_file
WINDOW deliveries AS (PARTITION BY batch_number ORDER BY source_file)"""

BOOKED_LEDGER = f"""WITH {LATEST_COUNTS}
SELECT b.* REPLACE (
        coalesce(new_count, final_item_count) AS final_item_count,
        CASE WHEN new_count IS NULL THEN return_date ELSE {RUN_DATE} END AS return_date),
    new_count IS NOT NULL AS updated
FROM legacy_batches b LEFT JOIN last_counts ON batch_number = idbatches"""

_EXPORTED_CELLS = ", ".join(
    (
        f"['False', 'True'][{column}::INT + 1] AS {column}"
        if column in QUALITY_FLAGS
        else f"nullif({column}, '') AS {column}"
    )
    for column in map(column_of, RETURNS_LAYOUT)
)

EXPORTED_REGISTRATIONS = f"""
SELECT {_EXPORTED_CELLS}
FROM (SELECT DISTINCT *, '' AS cis FROM keyed_records)
JOIN (SELECT DISTINCT * FROM ({NAMED_RECORDS})) USING (record_id)
JOIN (SELECT DISTINCT * FROM ({FLAGS})) USING (record_id)
JOIN (SELECT DISTINCT * FROM ({FULL_FIELDS})) USING (record_id)
WHERE status = 'named'"""
