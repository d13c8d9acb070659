"""Builds input tables from their original sources: the published geography files and the legacy database."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    decode,
    last_day,
    lit,
    posexplode,
    regexp_extract,
    split,
    struct,
    try_to_timestamp,
    try_validate_utf8,
)
from pyspark.sql.types import StructType

from formtally.functions.batches import file_extension
from formtally.runtime import resolve_hadoop_path, materialize
from formtally.sources.database import Database
from formtally.sources.inbox import list_files_recursive, with_file_bytes
from formtally.sources.sheets import explode_rows, get_first_blocks, read_workbooks
from formtally.sources.tables import SCHEMAS

# Names in the legacy database that differ from those of the input tables.
DATABASE_TABLES = {"billables": "billable"}
DATABASE_COLUMNS = {"contact_name": "name", "vf_match": "match"}
LINK_TABLE = "clients_has_contacts"


def import_geography(
    spark: SparkSession, county_file: str, crosswalk_folder: str, data_dir: str
) -> None:
    """Write the ``geo_lines`` table from the county file and a folder of crosswalk workbooks.

    Each workbook is one release, dated to the last day of the month in its filename (``..._MMYYYY.xlsx``).
    """
    lines = read_county_lines(spark, county_file).unionByName(
        read_crosswalk_lines(spark, crosswalk_folder)
    )
    lines.write.parquet(f"{data_dir}/geo_lines.parquet")


def read_county_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the county file as numbered lines, falling back to Latin-1 if it is not valid UTF-8."""
    text = coalesce(
        try_validate_utf8(col("content").cast("string")),
        decode("content", "ISO-8859-1"),
    )
    lines = (
        spark.read.format("binaryFile")
        .load(path)
        .select(posexplode(split(text, "\r?\n")))
    )
    return lines.selectExpr(
        "'county' AS geo_file",
        "date(NULL) AS release_date",
        "pos + 1L AS line_no",
        "col AS line_text",
    )


def read_crosswalk_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows of each crosswalk workbook as numbered lines. Raises if a workbook is unreadable or undated."""
    root = resolve_hadoop_path(spark, folder)[1].toString()
    files = list_files_recursive(spark, root).where(
        file_extension("file_path") == "xlsx"
    )
    dated_files = files.select(
        "file_path", _parse_release_date("file_path").alias("release_date")
    )
    blocks = materialize(read_workbooks(with_file_bytes(dated_files, root)))
    if (
        invalid_file := blocks.where("headers IS NULL OR release_date IS NULL")
        .select("file_path")
        .first()
    ):
        raise ValueError(
            f"{invalid_file.file_path} is not a readable workbook with a month and year in its name."
        )
    headers = get_first_blocks(blocks).selectExpr(
        "release_date", "1L AS row_no", "headers AS cells"
    )
    return headers.union(explode_rows(blocks).select(*headers.columns)).selectExpr(
        "'crosswalk' AS geo_file",
        "release_date",
        "row_no AS line_no",
        "array_join(cells, ',') AS line_text",
    )


def _parse_release_date(path_col: str) -> Column:
    month = regexp_extract(path_col, r"(?<![0-9])([0-9]{6})\.[^./]*\z", 1)
    return last_day(try_to_timestamp(month, lit("MMyyyy")))


def import_ledger(
    database: Database, data_dir: str, column_mapping: dict[str, str] | None = None
) -> None:
    """Write the eight ``legacy_*`` tables from the nine tables of the legacy database, each read in parallel.

    ``column_mapping`` adds mappings from input table column names to their names in the database.
    """
    source_names = DATABASE_COLUMNS | (column_mapping or {})
    for name in (name for name in SCHEMAS if name.startswith("legacy_")):
        schema, table = StructType.fromDDL(SCHEMAS[name]), name.removeprefix("legacy_")
        df = database.read(DATABASE_TABLES.get(table, table), key=schema[0].name)
        if table == "clients":
            df = df.join(_read_contact_lists(database), "idclients", "left")
        cast_columns = (
            col(source_names.get(field.name, field.name)).cast(field.dataType)
            for field in schema
        )
        df.select(*cast_columns).toDF(*schema.names).write.parquet(
            f"{data_dir}/{name}.parquet"
        )


def _read_contact_lists(database: Database) -> DataFrame:
    links = database.read(LINK_TABLE, key="clients_idclients")
    link = struct("contacts_idcontacts", "order")
    return links.groupBy(col("clients_idclients").alias("idclients")).agg(
        collect_list(link).alias("contact_links")
    )
