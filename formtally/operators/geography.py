"""Lookup tables built from the county file and the releases of the ZIP-to-county crosswalk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    get,
    isnotnull,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
)

from formtally.operators.joins import lookup_join
from formtally.runtime import estimate_size_bytes

# The national files are a few megabytes in size. Lookups built from much larger inputs are not broadcast.
BROADCAST_LIMIT_BYTES = 16 << 20


class Geography:
    """Geography lookups, parsed lazily from raw file lines. Fields are split on every comma and are not trimmed."""

    def __init__(
        self, geo_lines: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES
    ):
        self._lines = geo_lines
        self._is_small = estimate_size_bytes(geo_lines) <= broadcast_limit

    def attach(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        join_keys: list[str],
        how: str = "left",
    ) -> DataFrame:
        """Join ``df`` to a geography lookup, using a broadcast join if the files are small, otherwise a salted join."""
        return (
            df.join(broadcast(lookup_df), join_keys, how)
            if self._is_small
            else lookup_join(df, lookup_df, join_keys, how)
        )

    def _fields(self, geo_file: str, at_least: int) -> DataFrame:
        lines_df = self._lines.where(
            (col("geo_file") == geo_file) & (col("line_no") != 1)
        )
        return lines_df.withColumn("fields", split("line_text", ",")).where(
            size("fields") >= at_least
        )

    def county_lines(self) -> DataFrame:
        """Parse the ``state``, ``code`` and ``county`` label from each valid line of the county file."""
        return self._fields("county", at_least=4).selectExpr(
            "line_no",
            "line_text",
            "get(fields, 1) || get(fields, 2) AS code",
            "upper(get(fields, 0)) AS state",
            "upper(get(fields, 3) || ', ' || get(fields, 0)) AS county",
        )

    def counties(self) -> DataFrame:
        """Deduplicate by county code, keeping the last line's values and counting occurrences as ``lines``."""
        last_line = F.max(struct("line_no", "line_text", "state", "county"))
        return (
            self.county_lines()
            .groupBy("code")
            .agg(
                last_line["state"].alias("state"),
                last_line["county"].alias("county"),
                count("*").alias("lines"),
            )
        )

    def states(self) -> DataFrame:
        """Return the distinct states in the county file."""
        return self.county_lines().select("state").distinct()

    def counties_by_state(self) -> DataFrame:
        """Collect each state's county labels in file order, including duplicates."""
        sorted_lines = sort_array(
            collect_list(struct("line_no", "line_text", "county"))
        )
        return (
            self.county_lines()
            .groupBy("state")
            .agg(
                sorted_lines["county"].alias("counties"),
                count("*").alias("county_count"),
            )
        )

    def releases(self) -> DataFrame:
        """Return a single row whose ``releases`` array holds the crosswalk release dates in ascending order."""
        crosswalk_df = self._lines.where("geo_file = 'crosswalk'")
        return crosswalk_df.agg(
            sort_array(collect_set("release_date")).alias("releases")
        )

    def crosswalk(self) -> DataFrame:
        """Parse the ``zip`` and county ``code`` from each valid line of every release."""
        pairs_df = self._fields("crosswalk", at_least=2).selectExpr(
            "line_no", "release_date", "get(fields, 0) AS zip", "get(fields, 1) AS code"
        )
        return pairs_df.where("zip != '' AND release_date IS NOT NULL")

    def newest_crosswalk(self) -> DataFrame:
        """Return the valid crosswalk rows of the latest release."""
        latest_release_df = self._lines.where("geo_file = 'crosswalk'").agg(
            F.max("release_date")
        )
        return self.crosswalk().where(col("release_date") == latest_release_df.scalar())

    def resolve(self, crosswalk_df: DataFrame) -> DataFrame:
        """Add ``state``, ``county`` and a ``known`` flag indicating whether the code is in the county file."""
        return self.attach(
            crosswalk_df, self.counties().drop("lines"), ["code"]
        ).select(
            *crosswalk_df.columns, "state", "county", isnotnull("county").alias("known")
        )

    def zip_lookup(self) -> DataFrame:
        """Return one row per ZIP in the latest release, with the ``states`` and ``counties`` of its known codes."""
        sorted_lines = sort_array(collect_list(struct("line_no", "state", "county")))
        return (
            self.resolve(self.newest_crosswalk())
            .where("known")
            .groupBy("zip")
            .agg(
                sorted_lines["state"].alias("states"),
                sorted_lines["county"].alias("counties"),
            )
        )

    def release_changes(self) -> DataFrame:
        """Return the ZIP and county pairs added or removed in each release, relative to the previous release."""
        pairs_df = (
            self.crosswalk()
            .groupBy("zip", "code")
            .agg(collect_set("release_date").alias("listed_in"))
        )
        transitions_df = (
            pairs_df.withColumn("releases", self.releases().scalar())
            .select("*", posexplode("releases").alias("at", "release_date"))
            .withColumn("previous_release", get("releases", col("at") - 1))
        )
        in_current, in_previous = (
            array_contains("listed_in", col(column))
            for column in ("release_date", "previous_release")
        )
        return transitions_df.where(in_current != in_previous).select(
            "release_date",
            "zip",
            "code",
            "previous_release",
            when(in_current, "added").otherwise("removed").alias("change"),
        )
