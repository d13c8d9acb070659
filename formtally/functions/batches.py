"""Column expressions for batch ids, file names and paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    startswith,
    substr,
    substring_index,
    try_add,
    try_multiply,
    when,
)

from formtally.functions.values import as_column, is_present

# Each client has its own batch id range, offset by the client id multiplied by this size.
CLIENT_ID_BLOCK_SIZE = 10_000_000


def batch_number(raw_value: Column | str) -> Column:
    """Parse a batch id of 1 to 18 digits, ignoring surrounding spaces and decimals such as '.0'; null if invalid."""
    # Validate before casting, because Spark throws an exception internally for every failed cast.
    is_numeric = as_column(raw_value).rlike(r"\A *[0-9]{1,18}(?:\.[0-9]+)? *\z")
    return when(is_numeric, substring_index(raw_value, ".", 1)).cast("bigint")


def first_batch_id_for_client(client_id: Column | str) -> Column:
    """Return the starting batch id for a project with no batches, or null on 64-bit overflow."""
    return try_add(try_multiply(client_id, lit(CLIENT_ID_BLOCK_SIZE)), lit(1))


def padded_id(batch_id: Column | str) -> Column:
    """Zero-pad the id to at least ten characters without truncating longer ids."""
    return when(as_column(batch_id).isNotNull(), format_string("%010d", batch_id))


def _suffix(path: Column | str) -> Column:
    return lower(regexp_extract(path, r"\.[^./]*\z", 0))


def file_extension(path: Column | str) -> Column:
    """Return the lowercase text after the file name's last dot, or null if it has no dot."""
    return when(_suffix(path) != "", substr(_suffix(path), lit(2)))


def vendor_scan_filename(batch_id: Column | str, path: Column | str) -> Column:
    """Build a scan's vendor file name from the zero-padded batch id and the original extension, if any."""
    return concat(padded_id(batch_id), _suffix(path))


def relative_path(path: Column | str, root: Column | str) -> Column:
    """Strip the ``root`` prefix from the path, if present, then strip one leading slash."""
    stripped_path = when(
        startswith(path, root), substr(path, length(root) + 1)
    ).otherwise(as_column(path))
    return regexp_replace(stripped_path, r"\A/", "")


def join_path(directory: Column | str, name: Column | str) -> Column:
    """Join ``directory`` and ``name`` with a single slash; return ``name`` if the directory is null or empty."""
    joined_path = concat(regexp_replace(directory, r"/+\z", ""), lit("/"), name)
    return when(is_present(directory), joined_path).otherwise(as_column(name))
