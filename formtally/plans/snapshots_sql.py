"""DuckDB SQL for the diff between the two batch snapshots."""

from formtally.plans.common_sql import LATEST_COUNTS, RUN_DATE

CHANGED_RETURNS = f"""WITH {LATEST_COUNTS}
SELECT idbatches AS batch_id, final_item_count AS old_count, new_count, return_date AS old_return_date,
    {RUN_DATE} AS new_return_date
FROM legacy_batches JOIN last_counts ON batch_number = idbatches
WHERE final_item_count IS DISTINCT FROM new_count OR return_date IS DISTINCT FROM {RUN_DATE}"""
