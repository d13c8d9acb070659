"""DuckDB SQL for the expected output of the record streams after all available input is processed."""

from formtally.plans.common_sql import FORMS, LATEST_COUNTS, PRICED_BATCHES, SENT_DATE
from formtally.plans.geography_sql import GEOGRAPHY
from formtally.plans.quality_sql import state_exists, zip_in_state

LANDED_RECORDS = f"""WITH {FORMS}
SELECT record_id, source_file, {SENT_DATE} AS sent_date, batch_number, original_filename AS batch_name,
    CASE WHEN idbatches IS NULL THEN 'quarantine' ELSE 'landed' END AS destination
FROM forms LEFT JOIN legacy_batches ON idbatches = batch_number"""

QUALITY_BY_DAY = f"""WITH {GEOGRAPHY}, {FORMS},
checked AS (
    SELECT *, {state_exists("currentstate")} AS state_is_known,
        currentstate <> '' AND {zip_in_state("currentzip", "currentstate")} AS zip_fits
    FROM forms r WHERE sent_at IS NOT NULL)
SELECT {SENT_DATE} AS sent_date, coalesce(qc_i, '') AS checker, count(*) AS records,
    count(*) FILTER (badimage IN ('Y', 'y')) AS bad_images, count(*) FILTER (currentstate <> '') AS with_state,
    count(*) FILTER (state_is_known) AS state_exists, count(*) FILTER (zip_fits) AS zip_in_state
FROM checked GROUP BY ALL"""

BATCH_COUNTS = f"""WITH {LATEST_COUNTS}
SELECT batch_number AS batch_id, source_file, new_count AS final_item_count, last_sent AS return_date
FROM last_counts SEMI JOIN legacy_batches ON idbatches = batch_number"""

CLIENT_CHARGES = f"""WITH {LATEST_COUNTS}, {PRICED_BATCHES}
SELECT client_id, count(*) AS batches, sum(new_count)::BIGINT AS records,
    sum(new_count * coalesce(rate, 0))::DECIMAL(38, 2) AS total
FROM last_counts JOIN priced_batches ON batch_id = batch_number
GROUP BY client_id"""
