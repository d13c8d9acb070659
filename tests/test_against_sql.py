"""Compare the columns, types and rows of each SQL-expressible job with its reference query."""

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from formtally.plans import (
    billing,
    billing_sql,
    geography,
    geography_sql,
    intake,
    intake_sql,
    migration,
    migration_sql,
    projects,
    projects_sql,
    quality,
    quality_sql,
    registrants,
    registrants_sql,
    returns,
    returns_sql,
    snapshots,
    snapshots_sql,
)
from formtally.streaming import files, files_sql, records, records_sql
from tests.support.tables import assert_same_rows, run_sql

SQL_BY_JOB = {
    intake.validate_requests: intake_sql.REQUEST_RESULTS,
    intake.create_orders: intake_sql.NEW_ORDERS,
    intake.create_parts: intake_sql.NEW_PARTS,
    intake.scans_sent_twice: intake_sql.DUPLICATE_SCANS,
    returns.attach_batch_name: returns_sql.NAMED_RECORDS,
    returns.batch_counts: returns_sql.DELIVERY_COUNTS,
    returns.record_returns: returns_sql.BOOKED_LEDGER,
    returns.export_keyed_records: returns_sql.EXPORTED_REGISTRATIONS,
    geography.county_codes: geography_sql.COUNTY_CODES,
    geography.state_counties: geography_sql.STATE_COUNTIES,
    geography.zip_counties: geography_sql.ZIP_COUNTIES,
    geography.zip_lookup: geography_sql.ZIP_LOOKUP,
    geography.crosswalk_changes: geography_sql.RELEASE_CHANGES,
    quality.qc_flags: quality_sql.FLAGS,
    quality.full_fields: quality_sql.FULL_FIELDS,
    quality.qc_counters: quality_sql.DELIVERY_COUNTERS,
    quality.qc_report: quality_sql.REPORT,
    quality.qc_by_client: quality_sql.CLIENT_SCORES,
    quality.qc_zip_as_of: quality_sql.ZIP_VALIDITY_AS_OF,
    quality.qc_dates: quality_sql.DATE_ERRORS,
    quality.county_suggestions: quality_sql.COUNTY_SUGGESTIONS,
    quality.frequent_unknown_zips: quality_sql.FREQUENT_ZIP_MISSES,
    billing.billing_report: billing_sql.INVOICE_TOTALS,
    billing.migrated_billing_report: billing_sql.MIGRATED_INVOICE_TOTALS,
    billing.billing_lines: billing_sql.INVOICE_LINES,
    billing.billing_after_returns: billing_sql.ORDER_ADJUSTMENTS,
    billing.repeat_credits: billing_sql.DUPLICATE_CREDITS,
    billing.billing_migration_gap: billing_sql.REVENUE_OUTSIDE_CURRENT_PROJECT,
    billing.margin_by_month: billing_sql.MONTHLY_MARGINS,
    billing.unpaid_orders_by_payer: billing_sql.OPEN_BALANCES,
    billing.invoice_orders: billing_sql.INVOICED_ORDERS,
    projects.client_intake_choices: projects_sql.INTAKE_CHOICES,
    projects.client_batches: projects_sql.CURRENT_BATCHES,
    projects.next_batch_id: projects_sql.NEXT_BATCH_IDS,
    projects.latest_part: projects_sql.LATEST_PARTS,
    projects.refresh_part_counts: projects_sql.PART_COUNTS,
    projects.batch_id_gaps: projects_sql.ID_GAPS,
    projects.project_progress: projects_sql.DAILY_PROGRESS,
    projects.page_record_mismatches: projects_sql.PAGE_MISMATCHES,
    projects.overdue_batches: projects_sql.OVERDUE_BATCHES,
    projects.client_networks: projects_sql.CLIENT_NETWORKS,
    migration.stage_legacy_tables: migration_sql.STAGING_COUNTS,
    migration.ledger_migration: migration_sql.LOAD_COUNTS,
    migration.migrate_users: migration_sql.USERS,
    migration.migrate_addresses: migration_sql.ADDRESSES,
    migration.migrate_contacts: migration_sql.CONTACTS,
    migration.migrate_billables: migration_sql.BILLABLES,
    migration.migrate_projects: migration_sql.PROJECTS,
    migration.migrate_clients: migration_sql.CLIENTS,
    migration.migrate_client_contacts: migration_sql.CLIENT_CONTACTS,
    migration.migrate_types: migration_sql.TYPES,
    migration.migrate_orders: migration_sql.ORDERS,
    migration.migrate_parts: migration_sql.PARTS,
    migration.migrate_batches: migration_sql.BATCHES,
    migration.migration_dropped_rows: migration_sql.DROPPED_ROWS,
    migration.audit_unique: migration_sql.DUPLICATE_KEYS,
    migration.audit_foreign_keys: migration_sql.MISSING_REFERENCES,
    migration.audit_columns: migration_sql.COLUMN_VIOLATIONS,
    snapshots.ledger_snapshots: snapshots_sql.CHANGED_RETURNS,
    registrants.load_registrants: registrants_sql.LOADED_REGISTRANTS,
    registrants.load_registrant_addresses: registrants_sql.ADDRESS_LINKS,
    registrants.repeat_registrations: registrants_sql.DUPLICATE_REGISTRATIONS,
    registrants.miskeyed_name_pairs: registrants_sql.MISKEYED_PAIRS,
    registrants.registrant_clusters: registrants_sql.CLUSTERS,
    registrants.address_move_chains: registrants_sql.MOVE_CHAINS,
    records.stream_record_landing: records_sql.LANDED_RECORDS,
    records.stream_qc_by_day: records_sql.QUALITY_BY_DAY,
    records.stream_returns_upsert: records_sql.BATCH_COUNTS,
    records.stream_client_charges: records_sql.CLIENT_CHARGES,
    files.stream_upload_matching: files_sql.UPLOAD_STATUS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    expected = run_sql(data_dir, SQL_BY_JOB[job])
    result = job(spark, data_dir)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(result, expected)
