"""Geography lookup tables for the quality checks, parsed from the county file and the ZIP crosswalk."""

from pyspark.sql import DataFrame, SparkSession

from formtally.operators.geography import Geography
from formtally.sources.tables import read_table
from formtally.workspace import Workspace

UNKNOWN_CODES = "quarantine/crosswalk_lines"


def read_geography(spark: SparkSession, data_dir: str) -> Geography:
    """Load the geography data from an input directory."""
    return Geography(read_table(spark, data_dir, "geo_lines"))


def county_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the county file into county codes with their state and label."""
    return read_geography(spark, data_dir).counties()


def state_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the county labels for each state. The result also defines the set of valid states."""
    return read_geography(spark, data_dir).counties_by_state()


def zip_counties(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Resolve each line of the latest crosswalk to a state and county, and quarantine lines with an unknown code."""
    geography = read_geography(spark, data_dir)
    lines = geography.resolve(geography.newest_crosswalk())
    Workspace(spark, data_dir, output_root).tables.replace(
        UNKNOWN_CODES, lines.where("NOT known")
    )
    return lines


def zip_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state and county lookup table used by the quality checks, with one row per ZIP."""
    return read_geography(spark, data_dir).zip_lookup()


def crosswalk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ZIP and county pairs added or removed in each crosswalk release."""
    return read_geography(spark, data_dir).release_changes()
