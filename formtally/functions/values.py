"""Column expressions for null handling, text normalisation and type conversion."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    date_from_unix_date,
    floor,
    lit,
    lower,
    trim,
    unix_seconds,
    when,
)

ASCII_WHITE_SPACE = " \t\n\r\x0b\x0c"
SECONDS_PER_DAY = 86_400


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def null_to_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def null_to_false(condition: Column | str) -> Column:
    """Replace null with false."""
    return coalesce(condition, lit(False))


def first_true_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def is_present(text: Column | str) -> Column:
    """Check whether the text is non-null and non-empty. Whitespace counts as present. Never returns null."""
    return as_column(text).isNotNull() & (as_column(text) != "")


def is_yes(answer: Column | str) -> Column:
    """Check whether the answer is 'Y' or 'y'. Never returns null."""
    return null_to_false(as_column(answer).isin("Y", "y"))


def int_flag_to_bool(flag: Column | str) -> Column:
    """Convert an integer flag to a boolean: 0 is false and any other value, including null, is true."""
    return ~as_column(flag).eqNullSafe(0)


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace; return '' for null."""
    return btrim(null_to_empty(text), lit(ASCII_WHITE_SPACE))


def normalize_text(text: Column | str) -> Column:
    """Trim spaces and lowercase the text for comparison; return null if the result is empty."""
    return when(trim(text) != "", lower(trim(text)))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def to_money(amount: Column, scale: int = 2) -> Column:
    """Cast an amount to a maximum-precision decimal. Use scale 2 for prices and 3 for costs."""
    return amount.cast(f"decimal(38,{scale})")
