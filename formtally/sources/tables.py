"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from formtally.layouts import VENDOR_COLUMNS

SCHEMAS = {
    "keyed_records": "record_id bigint, source_file string, row_no bigint, sent_at timestamp, "
    + ", ".join(f"{column} string" for column in VENDOR_COLUMNS),
    "inbox_files": """
        file_path string, file_kind string, request_id bigint, vr_answer string, modified_at timestamp,
        file_bytes binary""",
    "intake_requests": """
        request_id bigint, requested_at timestamp, client_id bigint, order_id bigint, type_id bigint, state string,
        rush string, van string, vf_match string, quad string, send_method string, input_path string,
        output_path string""",
    "geo_lines": "geo_file string, release_date date, line_no bigint, line_text string",
    "legacy_contacts": """
        idcontacts bigint, contact_name string, email string, work_phone string, cell_phone string, fax string,
        added_date date, modified_date date""",
    "legacy_billables": """
        idtable1 bigint, contacts_idcontacts bigint, billable_org string, billing_address string, city string,
        state string, zip string, tax_status string, added_date date, modified_date date""",
    "legacy_clients": """
        idclients bigint, org_name string, shipping_address string, city string, state string, zip string,
        added_date timestamp, modified_date timestamp,
        contact_links array<struct<contacts_idcontacts: bigint, contact_order: bigint>>""",
    "legacy_projects": """
        idprojects bigint, clients_idclients bigint, billable_idtable1 bigint, start_date date, end_date date,
        order_frequency bigint, estimated_item_count bigint, notes string, added_date date, modified_date date,
        invoice_date date""",
    "legacy_types": """
        idtypes bigint, projects_idprojects bigint, type_name string, field_notes string, cost_rate decimal(4,2),
        unit_cost decimal(5,3)""",
    "legacy_orders": """
        idorders bigint, projects_idprojects bigint, order_date date, digital int, bill_date date, paid_date date""",
    "legacy_parts": """
        idpieces bigint, orders_idorders bigint, types_idtypes bigint, rush int, state string, item_count bigint,
        van int, quad int, vf_match int, destroy_files int, return_files int, extras string""",
    "legacy_batches": """
        idbatches bigint, parts_idparts bigint, client_filename string, vendor_filename string,
        original_filename string, initial_item_count bigint, final_item_count bigint, submission_date date,
        processed_date date, return_date date""",
}

# Stored types that can be losslessly widened to each declared type.
_NARROWER_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "timestamp": ("timestamp_ntz",),
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input table or has an incompatible type."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table (a single file or a directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a streaming file source."""
    # By default, Spark skips files whose modification time is more than a week older than the latest file's.
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # Use a glob pattern so that the path can match either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def check_table(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise SchemaMismatchError unless the table's files have all declared columns with compatible types."""
    actual_types = dict(spark.read.parquet(f"{data_dir}/{name}.parquet").dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    mismatches = [
        f"{column} should be {data_type} and is {actual_types.get(column, 'missing')}"
        for column, data_type in expected_types.items()
        if actual_types.get(column)
        not in (data_type, *_NARROWER_TYPES.get(data_type, ()))
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any query plan."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")
