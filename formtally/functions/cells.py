"""Column expressions for workbook and CSV headers and cells, both represented as string arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    array_repeat,
    concat,
    get,
    lit,
    lower,
    nullif,
    replace,
    reverse,
    size,
    transform,
    when,
)

from formtally.functions.values import as_column, null_to_empty

BATCH_HEADER = "Batch_ID"

_NEEDS_QUOTES_PATTERN = '[",\r\n]'


def header_index(headers: Column | str, header: Column) -> Column:
    """Return the zero-based index of the header's last occurrence, or null if it is not found."""
    return size(headers) - nullif(
        array_position(reverse(headers), header), lit(0)
    ).cast("int")


def cell_at(cells: Column | str, index: Column | str) -> Column:
    """Return the cell at ``index``, '' if the row is too short, or null if the index is null (missing column)."""
    return when(
        as_column(index).isNotNull(), null_to_empty(get(cells, as_column(index)))
    )


def pad_cells(cells: Column | str, headers: Column | str) -> Column:
    """Right-pad the cells with empty strings to match the number of headers."""
    return concat(cells, array_repeat(lit(""), size(headers) - size(cells)))


def find_batch_header(headers: Column | str) -> Column:
    """Return Batch_ID if present, otherwise the first header containing 'batch' (case-insensitive), or null."""
    matching_headers = F.filter(headers, lambda header: lower(header).contains("batch"))
    return when(array_contains(headers, BATCH_HEADER), BATCH_HEADER).otherwise(
        get(matching_headers, 0)
    )


def to_csv_line(cells: Column | str) -> Column:
    """Serialise the cells as a CRLF-terminated CSV line with minimal quoting."""

    def quote_if_needed(cell: Column) -> Column:
        escaped = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        return when(cell.rlike(_NEEDS_QUOTES_PATTERN), escaped).otherwise(cell)

    escaped_cells = (
        when(
            array_join(cells, "").rlike(_NEEDS_QUOTES_PATTERN),
            transform(cells, quote_if_needed),
        )
        # Quote a row's only cell when it is empty, or CSV readers would skip the row as a blank line.
        .when(as_column(cells) == lit([""]), lit(['""'])).otherwise(as_column(cells))
    )
    return concat(array_join(escaped_cells, ",", ""), lit("\r\n"))
