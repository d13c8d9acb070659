"""DuckDB reference queries for the rows each forecast scores and their ground-truth labels."""

from formtally.plans.common_sql import SENT_DATE
from formtally.plans.forecasts import BATCH_CUTOFF, RECORD_CUTOFF

ACTUAL_COUNTS = f"""
SELECT idbatches, final_item_count FROM legacy_batches
WHERE initial_item_count > 0 AND submission_date >= '{BATCH_CUTOFF}'"""

ACTUAL_TURNAROUNDS = f"""
SELECT idbatches, CASE WHEN return_date >= submission_date THEN return_date - submission_date END
FROM legacy_batches WHERE submission_date >= '{BATCH_CUTOFF}'"""

EARLIER_MEAN_TURNAROUND = f"""
SELECT avg(return_date - submission_date) FROM legacy_batches
WHERE submission_date < '{BATCH_CUTOFF}' AND return_date >= submission_date"""

ACTUAL_BAD_IMAGES = f"""
SELECT DISTINCT record_id, coalesce(badimage IN ('Y', 'y'), false) FROM keyed_records
WHERE {SENT_DATE} >= '{RECORD_CUTOFF}'"""
