"""Column expressions that derive values and match keys from raw registration form fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_add,
    dayofmonth,
    last_day,
    lit,
    make_date,
    pmod,
    replace,
    upper,
    when,
)

from formtally.functions.values import (
    normalize_text,
    is_present,
    null_to_empty,
    strip_whitespace,
)
from formtally.layouts import DATE_COLUMNS

# States whose county equivalents use a suffix other than COUNTY.
COUNTY_SUFFIX_BY_STATE = {"AK": "BOROUGH", "LA": "PARISH"}


def county_label(county: Column | str, state: Column | str) -> Column:
    """Format a county and state to match the labels in the county file, e.g. 'COOK COUNTY, IL'."""
    suffix = coalesce(
        *(
            when(upper(state) == code, term)
            for code, term in COUNTY_SUFFIX_BY_STATE.items()
        ),
        lit("COUNTY")
    )
    return upper(
        concat(null_to_empty(county), lit(" "), suffix, lit(", "), null_to_empty(state))
    )


def full_street(line1: Column | str, line2: Column | str) -> Column:
    """Trim two street address lines and join them with a space; return '' if both are blank."""
    return strip_whitespace(
        concat_ws(" ", strip_whitespace(line1), strip_whitespace(line2))
    )


def full_phone(area_code: Column | str, number: Column | str) -> Column:
    """Concatenate the trimmed area code and number without a separator; return '' if both are blank."""
    return concat(strip_whitespace(area_code), strip_whitespace(number))


def full_date(month: Column | str, day: Column | str, year: Column | str) -> Column:
    """Format the raw date parts as 'm/d/y' without validation; return null if any part is missing."""
    return when(
        is_present(month) & is_present(day) & is_present(year),
        concat_ws("/", month, day, year),
    )


def _parse_date_part(part: str) -> Column:
    """Parse a month, day or year column as an integer; return null unless the value is 1 to 4 digits."""
    return when(col(part).rlike(r"\A[0-9]{1,4}\z"), col(part)).cast("int")


def parse_calendar_date(
    month_col: str, day_col: str, year_col: str, pivot_year: int
) -> Column:
    """Parse month, day and year columns into a date, or null if the date is invalid.

    A year below 100 resolves to the latest matching year up to and including ``pivot_year``.
    """
    month, day, year = map(_parse_date_part, (month_col, day_col, year_col))
    full_year = when(
        year < 100, pivot_year - pmod(pivot_year - year, lit(100))
    ).otherwise(year)
    month_start = make_date(full_year, when(month.between(1, 12), month), lit(1))
    return when(
        day.between(1, dayofmonth(last_day(month_start))),
        date_add(month_start, day - 1),
    )


def composite_key(*parts: Column) -> Column:
    """Build a collision-free string key from the parts; return null if any part is null."""
    segments = [
        item
        for part in parts[:-1]
        for item in (replace(part, lit("|"), lit("|+")), lit("|-"))
    ]
    return concat(*segments, parts[-1])


def birth_date_key() -> Column:
    """Build a birth date match key without leading zeros; return null unless each part is 1 to 4 digits."""
    month, day, year = (
        _parse_date_part(part).cast("string") for part in DATE_COLUMNS["birth_date"]
    )
    return concat(month, lit("/"), day, lit("/"), year)


def person_key() -> Column:
    """Build a match key from last name, first name and birth date; return null if any is missing."""
    return composite_key(
        normalize_text("lastname"), normalize_text("firstname"), birth_date_key()
    )


def email_key() -> Column:
    """Normalise the email address for matching; return null for 'none@' placeholders and values without '@'."""
    email = normalize_text("emailaddress")
    return when(email.contains("@") & ~email.startswith("none@"), email)


def address_key(street_col: str, zip_col: str) -> Column:
    """Build a match key from the normalised first street line and the ZIP code; return null if either is empty."""
    return composite_key(
        normalize_text(street_col), when(is_present(zip_col), col(zip_col))
    )
