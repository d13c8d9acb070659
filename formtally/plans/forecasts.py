"""Forecasts for planning and billing. Each trains on data before a cutoff date and scores data from that date on."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from formtally.operators import forecasts
from formtally.sources.tables import read_table
from formtally.workspace import load_current_ledger

BATCH_CUTOFF = date(2024, 6, 1)
RECORD_CUTOFF = date(2024, 10, 1)


def predict_final_count(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    cutoff: date = BATCH_CUTOFF,
) -> DataFrame:
    """Predict how many records a scanned batch will yield, to forecast bills before the vendor returns it."""
    return forecasts.forecast_final_counts(
        load_current_ledger(spark, data_dir, output_root), cutoff
    )


def predict_turnaround(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    cutoff: date = BATCH_CUTOFF,
) -> DataFrame:
    """Predict the vendor's turnaround in days for each batch, to give clients an expected return date."""
    return forecasts.forecast_turnaround(
        load_current_ledger(spark, data_dir, output_root), cutoff
    )


def predict_bad_image(
    spark: SparkSession, data_dir: str, cutoff: date = RECORD_CUTOFF
) -> DataFrame:
    """Predict from a keyed form's missing fields whether its scan was unreadable, to rank forms for rescanning."""
    return forecasts.score_bad_images(
        read_table(spark, data_dir, "keyed_records"), cutoff
    )
