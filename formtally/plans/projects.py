"""Reports on the working ledger: clients and their projects, batch id sequences, and project progress."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from formtally.operators import projects
from formtally.workspace import DEFAULT_RUN_DATE, Workspace, load_current_ledger


def client_intake_choices(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """List each client's current project and the orders and form types that a request may reference."""
    return projects.get_intake_choices(
        load_current_ledger(spark, data_dir, output_root)
    )


def client_batches(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """List the batches of each client's current project with their part, order, name and returned record count."""
    return projects.get_current_batches(
        load_current_ledger(spark, data_dir, output_root)
    )


def next_batch_id(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Return the next batch id for each client, flagging ids that are already in use."""
    ledger = load_current_ledger(spark, data_dir, output_root)
    return projects.with_id_taken_flag(
        projects.get_next_batch_ids(ledger), "next_id", ledger.batches
    )


def latest_part(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Find each order's most recently added part."""
    return projects.get_latest_parts(load_current_ledger(spark, data_dir, output_root))


def refresh_part_counts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Recompute each stored part's batch and item counts from its batches. Intake leaves both at zero."""
    workspace = Workspace(spark, data_dir, output_root)
    ledger = workspace.ledger()
    declared_counts = ledger.parts.selectExpr(
        "idpieces", "item_count AS declared_count"
    )
    refreshed_parts = workspace.tables.replace(
        "parts", projects.with_batch_counts(ledger.parts, ledger.batches)
    )
    return refreshed_parts.join(declared_counts, "idpieces").selectExpr(
        "idpieces AS part_id", "batch_count", "declared_count", "item_count"
    )


def batch_id_gaps(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Find gaps in each client's batch id sequence, which should be contiguous."""
    return projects.find_id_gaps(
        load_current_ledger(spark, data_dir, output_root).batches
    )


def project_progress(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Report daily project progress: batches sent and returned, vendor backlog, and actual versus estimated records."""
    return projects.compute_daily_progress(
        load_current_ledger(spark, data_dir, output_root)
    )


def page_record_mismatches(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Find returned batches whose record count is an outlier for their page count and form type."""
    return projects.find_page_mismatches(
        load_current_ledger(spark, data_dir, output_root)
    )


def approx_turnaround_percentiles(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Estimate the median and tail percentiles of vendor turnaround time by month, for rush and standard work."""
    return projects.estimate_turnaround_percentiles(
        load_current_ledger(spark, data_dir, output_root)
    )


def overdue_batches(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """List outstanding batches whose time at the vendor exceeds the 90th percentile turnaround of returned batches."""
    return projects.find_overdue_batches(
        load_current_ledger(spark, data_dir, output_root), run_date
    )


def client_networks(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Group clients into accounts: the connected components formed by shared contacts or payers."""
    return projects.find_client_networks(
        load_current_ledger(spark, data_dir, output_root)
    )
