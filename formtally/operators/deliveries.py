"""CSV deliveries for clients, built from keyed records and from the blocks of workbooks and records files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_prepend,
    array_size,
    col,
    concat,
    expr,
    isnull,
    lit,
    sha2,
    size,
    split,
    transform,
    when,
)

from formtally.functions.cells import cell_at, header_index, pad_cells
from formtally.functions.values import first_true_condition
from formtally.layouts import (
    ADDRESS_COLUMNS,
    DATE_COLUMNS,
    PHONE_COLUMNS,
    QUALITY_FLAGS,
    RETURNS_LAYOUT,
    VENDOR_COLUMNS,
    VENDOR_HEADERS,
    column_of,
)
from formtally.operators.geography import Geography
from formtally.operators.quality import with_full_fields, with_quality_flags
from formtally.operators.returns import get_distinct_matched_records
from formtally.sources.outbox import sanitize_path
from formtally.sources.sheets import get_first_blocks

DELIVERY_FOLDER = "deliveries"
BATCH_NAME_HEADER = "Batch_Name"

_REQUIRED_COLUMNS = {
    *(
        column
        for columns in ADDRESS_COLUMNS.values()
        for column in columns
        if not column.endswith("city")
    ),
    *(column for date_parts in DATE_COLUMNS.values() for column in date_parts),
}

# Headers required by the quality checks. The county and phone columns are optional.
REQUIRED_HEADERS = tuple(
    header for header in VENDOR_HEADERS if column_of(header) in _REQUIRED_COLUMNS
)


def header_array(headers: Sequence[str]) -> Column:
    """Return the headers as a constant array column."""
    return split(lit(",".join(headers)), ",")


def general_headers() -> Column:
    """Return the headers of a general delivery: the batch name followed by the workbook's headers."""
    return array_prepend("headers", BATCH_NAME_HEADER).alias("headers")


def to_general_delivery_rows(rows_df: DataFrame) -> DataFrame:
    """Convert workbook rows with a ``batch_name`` to the ``headers`` and ``cells`` of a general delivery."""
    cells = array_prepend(pad_cells("cells", "headers"), col("batch_name"))
    return rows_df.select(
        "file_path", "row_no", "batch_id", general_headers(), cells.alias("cells")
    )


def _missing_headers() -> Column:
    return array_except(header_array(REQUIRED_HEADERS), "headers")


def find_uncheckable_files(blocks_df: DataFrame) -> DataFrame:
    """Find the files that cannot be quality-checked, with the ``reason`` and any ``missing_headers``."""
    reason = first_true_condition(
        {
            "unreadable": isnull("headers"),
            "missing_columns": size(_missing_headers()) > 0,
        }
    )
    files_df = get_first_blocks(blocks_df).withColumns(
        {"reason": reason, "missing_headers": _missing_headers()}
    )
    return files_df.where("reason IS NOT NULL").drop("headers")


def filter_checkable_blocks(blocks_df: DataFrame) -> DataFrame:
    """Keep the blocks with all required headers, adding ``extra_headers`` and the vendor and extra column positions."""
    extra_headers = array_except("headers", header_array(RETURNS_LAYOUT))
    return blocks_df.where(array_size(_missing_headers()) == 0).withColumns(
        {
            "form_positions": transform(
                header_array(VENDOR_HEADERS),
                lambda header: header_index("headers", header),
            ),
            "extra_headers": extra_headers,
            "extra_positions": transform(
                extra_headers, lambda header: header_index("headers", header)
            ),
        }
    )


def with_batch_name_from_file(rows_df: DataFrame) -> DataFrame:
    """Read ``batch_name`` from the source file, for data rows that are not looked up in the ledger."""
    return rows_df.withColumn(
        "batch_name", cell_at("cells", header_index("headers", lit(BATCH_NAME_HEADER)))
    )


def run_quality_checks(rows_df: DataFrame, geography: Geography) -> DataFrame:
    """Convert the data rows of checkable blocks to registrations with quality flags, full fields and ``extra_cells``.

    Columns missing from the file are null, as are any columns derived from them. Computed columns already in the
    file are ignored as stale.
    """
    array_columns = (
        "cells",
        "headers",
        "form_positions",
        "extra_headers",
        "extra_positions",
    )
    records_df = rows_df.selectExpr(
        *rows_df.drop(*array_columns).columns,
        *(
            f"if(form_positions[{index}] IS NULL, NULL, coalesce(get(cells, form_positions[{index}]), '')) AS {column}"
            for index, column in enumerate(VENDOR_COLUMNS)
        ),
        "transform(extra_positions, at -> coalesce(get(cells, at), '')) AS extra_cells",
    )
    source_columns = {"ic": ("county",), "czic": ("county",), **PHONE_COLUMNS}
    return with_full_fields(with_quality_flags(records_df, geography)).withColumns(
        {
            name: when(concat(*sources).isNotNull(), col(name))
            for name, sources in source_columns.items()
        }
    )


def layout_columns(
    layout: Sequence[str], available_columns: Sequence[str]
) -> list[str]:
    """Return SQL for each cell of a checked registration, aliased by header. Blanks are null; flags are True or False."""

    def build_cell_sql(column: str) -> str:
        if column not in available_columns:
            return "string(NULL)"
        if column in QUALITY_FLAGS:
            return f"CASE {column} WHEN true THEN 'True' WHEN false THEN 'False' END"
        return f"nullif({column}, '')"

    return [f"{build_cell_sql(column_of(header))} AS `{header}`" for header in layout]


def layout_cells(layout: Sequence[str], available_columns: Sequence[str]) -> Column:
    """Return the ``layout_columns`` expressions as a single array column."""
    return array(*map(expr, layout_columns(layout, available_columns)))


def build_keyed_registrations(
    records_df: DataFrame, batches_df: DataFrame, geography: Geography
) -> DataFrame:
    """Deduplicate and quality-check the keyed records of known batches, and project them to the returns layout."""
    checked_df = with_full_fields(
        with_quality_flags(
            get_distinct_matched_records(records_df, batches_df), geography
        )
    )
    return checked_df.selectExpr(*layout_columns(RETURNS_LAYOUT, checked_df.columns))


def delivery_path() -> Column:
    """Return the delivery path for ``file_path``, keeping the full source file name to avoid collisions.

    A path is replaced by its SHA-256 digest if a file system would alter or reject it, or if one of its directories
    could collide with another delivery file.
    """
    default_path = concat(lit(f"{DELIVERY_FOLDER}/"), "file_path", lit(".csv"))
    is_safe = (sanitize_path(default_path) == default_path) & ~col(
        "file_path"
    ).contains(".csv/")
    hashed_path = concat(
        lit(f"{DELIVERY_FOLDER}-renamed/"), sha2("file_path", 256), lit(".csv")
    )
    return when(is_safe, default_path).otherwise(hashed_path).alias("target_path")


def build_delivery_lines(files_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Union each file's ``headers`` and each row's ``cells`` into output lines with a target path and position."""
    target_path = delivery_path()
    header_lines_df = files_df.select(
        target_path, lit(0).alias("position"), col("headers").alias("cells")
    )
    return header_lines_df.union(rows_df.select(target_path, "row_no", "cells"))
