"""Data quality jobs that check keyed states, ZIPs and counties for validity and consistency."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from formtally.layouts import CHECKED_LAYOUT, FULL_FIELDS, QUALITY_FLAGS
from formtally.operators import deliveries, quality
from formtally.plans.geography import read_geography
from formtally.runtime import materialize
from formtally.sources.sheets import (
    explode_rows,
    explode_non_empty_cells,
    get_first_blocks,
    read_csv_files,
)
from formtally.sources.tables import read_table
from formtally.workspace import DEFAULT_RUN_DATE, Workspace, load_current_ledger

UNCHECKED_FILES = "quarantine/records_files"
UNREADABLE_FILES = "quarantine/unreadable_records_files"
FILE_QUALITY_REPORT = "reports/records_file_quality"


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "keyed_records")


def _read_flagged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.with_quality_flags(
        _read_records(spark, data_dir), read_geography(spark, data_dir)
    )


def _decode_record_files(workspace: Workspace, folder: str | None) -> DataFrame:
    return materialize(
        read_csv_files(
            workspace.inbox(folder).files("records").select("file_path", "file_bytes")
        )
    )


def qc_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each registration's states, ZIPs and county are populated, valid and consistent."""
    return _read_flagged_records(spark, data_dir).select("record_id", *QUALITY_FLAGS)


def full_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build full street addresses, phone numbers and dates from their separately keyed components."""
    return quality.with_full_fields(_read_records(spark, data_dir)).select(
        "record_id", *FULL_FIELDS.values()
    )


def qc_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record count and the 15 quality counters for each delivery."""
    return quality.count_flags(_read_flagged_records(spark, data_dir), "source_file")


def qc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all registrations into a seven-line report of populated and valid state, ZIP and county counts."""
    return quality.build_report_lines(_read_flagged_records(spark, data_dir))


def record_file_cells(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Read all registration CSV files, regardless of headers, into one table of cells; quarantine unreadable files."""
    workspace = Workspace(spark, data_dir, output_root)
    blocks = _decode_record_files(workspace, folder)
    workspace.tables.replace(
        UNREADABLE_FILES,
        get_first_blocks(blocks).where("headers IS NULL").drop("headers"),
    )
    return explode_non_empty_cells(blocks)


def qc_record_files(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Validate registration CSV files and export each in the 67-column layout, with quality flags and full fields.

    Also writes a seven-line report per file. Files that are unreadable or lack a required column are quarantined.
    """
    workspace = Workspace(spark, data_dir, output_root)
    blocks = _decode_record_files(workspace, folder)
    checkable_blocks = deliveries.filter_checkable_blocks(blocks)
    rows = deliveries.with_batch_name_from_file(explode_rows(checkable_blocks))
    checked_rows = deliveries.run_quality_checks(rows, read_geography(spark, data_dir))
    results = materialize(
        checked_rows.select(
            "file_path", "row_no", *FULL_FIELDS.values(), *QUALITY_FLAGS
        )
    )
    with workspace.tables.transaction() as txn:
        txn.replace(UNCHECKED_FILES, deliveries.find_uncheckable_files(blocks))
        txn.replace(
            FILE_QUALITY_REPORT,
            quality.build_file_report_lines(
                get_first_blocks(checkable_blocks), results
            ),
        )
        workspace.outbox.write_csv_files(
            deliveries.build_delivery_lines(
                get_first_blocks(checkable_blocks).withColumn(
                    "headers", deliveries.header_array(CHECKED_LAYOUT)
                ),
                checked_rows.withColumn(
                    "cells",
                    deliveries.layout_cells(CHECKED_LAYOUT, checked_rows.columns),
                ),
            )
        )
    return results


def qc_by_client(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Score each client's returned registrations by volume, bad image count and ZIP-in-state pass rate."""
    return quality.compute_client_scores(
        _read_records(spark, data_dir),
        read_geography(spark, data_dir),
        load_current_ledger(spark, data_dir, output_root),
    )


def qc_zip_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each ZIP against the crosswalk as of its sent date, and flag where the latest release disagrees."""
    return quality.validate_zips_as_of(
        _read_records(spark, data_dir), read_geography(spark, data_dir)
    )


def qc_dates(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find invalid birth and signing dates, since deliveries pass them through exactly as keyed."""
    return quality.find_date_errors(_read_records(spark, data_dir), run_date.year)


def county_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a county for registrations that fail the county check, when ZIP and state match exactly one."""
    return quality.suggest_counties(
        _read_records(spark, data_dir), read_geography(spark, data_dir)
    )


def frequent_unknown_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ZIP values that most often fail the lookup, which indicate placeholders or gaps in the crosswalk."""
    return quality.find_frequent_zip_misses(
        _read_records(spark, data_dir), read_geography(spark, data_dir)
    )


def spot_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 5% random sample of each batch's records for manual review against the scanned forms."""
    return quality.sample_records_by_batch(_read_records(spark, data_dir))
