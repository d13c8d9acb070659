"""Column expressions for parsing URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_extract

_HOST_PATTERN = (
    r"\A\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL or bare hostname, without user info, port or 'www.'; null if there is none."""
    return nullif(regexp_extract(lower(url), _HOST_PATTERN, 1), lit(""))
