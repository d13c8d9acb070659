"""Data quality checks of keyed registrations against the geography reference data.

Matching is exact apart from case: nothing is trimmed, so a space counts as a value and a ZIP+4 is an unknown ZIP.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from formtally.functions.batches import batch_number
from formtally.functions.forms import (
    parse_calendar_date,
    county_label,
    full_date,
    full_phone,
    full_street,
)
from formtally.functions.values import (
    is_present,
    is_yes,
    null_to_empty,
    null_to_false,
    to_utc_date,
)
from formtally.layouts import (
    ADDRESS_COLUMNS,
    DATE_COLUMNS,
    PHONE_COLUMNS,
    QUALITY_FLAGS,
    UNSET_FLAG,
)
from formtally.ledger import Ledger
from formtally.operators.counting import count_distinct_ids
from formtally.operators.geography import Geography
from formtally.operators.ordered import with_window_aggregates, total
from formtally.operators.projects import map_parts_to_projects
from formtally.runtime import materialize

# Maps each field in the quality report to its (included, valid) flag columns.
REPORT_LINES = {
    "current_state": ("ics", "ecs"),
    "current_zip": ("icz", "czis"),
    "mailing_state": ("ims", "ems"),
    "mailing_zip": ("imz", "mzis"),
    "previous_state": ("ips", "eps"),
    "previous_zip": ("ipz", "pzis"),
    "county": ("ic", "czic"),
}

VOTING_AGE = 18


def with_quality_flags(records: DataFrame, geography: Geography) -> DataFrame:
    """Add the 14 quality flags. If the current state is missing, ``ics`` is false and the others are null.

    Every lookup table is unique on its join key, so no record is duplicated or dropped.
    """
    zips = geography.zip_lookup()
    states = geography.states().withColumn("exists", lit(True))
    enriched, flags = records, {"ic": is_present("county")}
    for address_type, (*_, state, zip_code) in ADDRESS_COLUMNS.items():
        enriched = enriched.withColumn(
            f"_{address_type}_state", upper(null_to_empty(state))
        )
        enriched = geography.attach(
            enriched,
            states.toDF(f"_{address_type}_state", f"_{address_type}_exists"),
            [f"_{address_type}_state"],
        )
        enriched = geography.attach(
            enriched,
            zips.toDF(zip_code, f"_{address_type}_states", f"_{address_type}_counties"),
            [zip_code],
        )
        flags |= {
            f"i{address_type[0]}s": is_present(state),
            f"i{address_type[0]}z": is_present(zip_code),
            f"e{address_type[0]}s": is_present(state)
            & null_to_false(f"_{address_type}_exists"),
            f"{address_type[0]}zis": _is_in_array(
                col(f"_{address_type}_state"), f"_{address_type}_states"
            ),
        }
    flags["czic"] = _is_in_array(
        county_label("county", "currentstate"), "_current_counties"
    )
    masked_flags = {
        name: flags[name] if name == "ics" else when(flags["ics"], flags[name])
        for name in QUALITY_FLAGS
    }
    return enriched.select(
        *records.columns, *(flag.alias(name) for name, flag in masked_flags.items())
    )


def _is_in_array(value: Column, array_column: str) -> Column:
    return null_to_false(array_contains(array_column, value))


def with_full_fields(records: DataFrame) -> DataFrame:
    """Add the three street addresses, two phone numbers and two dates assembled from their component columns."""
    return records.withColumns(
        {
            f"{address_type}_street": full_street(*columns[:2])
            for address_type, columns in ADDRESS_COLUMNS.items()
        }
        | {name: full_phone(*columns) for name, columns in PHONE_COLUMNS.items()}
        | {name: full_date(*columns) for name, columns in DATE_COLUMNS.items()}
    )


def count_flags(flagged: DataFrame, *group_columns: str) -> DataFrame:
    """Compute ``records`` and the 15 flag counts per group. A value counts as valid only if it is included."""
    conditions = {included: col(included) for included, _ in REPORT_LINES.values()}
    conditions |= {
        valid: col(included) & col(valid) for included, valid in REPORT_LINES.values()
    }
    return flagged.groupBy(*group_columns).agg(
        count("*").alias("records"),
        *(count_if(conditions[flag]).alias(flag) for flag in QUALITY_FLAGS),
        lit(0).cast("bigint").alias(UNSET_FLAG),
    )


def build_report_lines(flagged: DataFrame, *group_columns: str) -> DataFrame:
    """Build seven report lines per group, with the ``included`` and ``valid`` counts for each ``field``."""
    lines = (
        struct(
            lit(field).alias("field"),
            col(included).alias("included"),
            col(valid).alias("valid"),
        )
        for field, (included, valid) in REPORT_LINES.items()
    )
    return count_flags(flagged, *group_columns).select(
        *group_columns, inline(array(*lines))
    )


def build_file_report_lines(files: DataFrame, flagged: DataFrame) -> DataFrame:
    """Build the seven report lines for each file, with zero counts for files that have no rows."""
    flags = flagged.select("file_path", *QUALITY_FLAGS)
    return build_report_lines(
        flags.unionByName(files.select("file_path"), allowMissingColumns=True),
        "file_path",
    )


def collect_report_lines(lines: DataFrame, *group_columns: str) -> DataFrame:
    """Collapse each group's seven lines into one row, with ``included`` and ``valid`` as arrays in report order."""
    return lines.groupBy(*group_columns).agg(
        *(
            array(
                *(
                    F.max(when(col("field") == field, col(metric)))
                    for field in REPORT_LINES
                )
            ).alias(metric)
            for metric in ("included", "valid")
        )
    )


def with_state_checks(records: DataFrame, geography: Geography) -> DataFrame:
    """Add non-null ``has_state``, ``state_exists`` and ``zip_in_state`` flags for the current address only."""
    zips = geography.zip_lookup().selectExpr("zip AS currentzip", "states AS _states")
    states = geography.states().selectExpr("state AS _state", "true AS _exists")
    enriched = geography.attach(
        records.withColumn("_state", upper("currentstate")), states, ["_state"]
    )
    has_state = is_present("currentstate")
    return geography.attach(enriched, zips, ["currentzip"]).select(
        *records.columns,
        has_state.alias("has_state"),
        (has_state & null_to_false("_exists")).alias("state_exists"),
        (has_state & _is_in_array(col("_state"), "_states")).alias("zip_in_state"),
    )


def compute_client_scores(
    records: DataFrame, geography: Geography, ledger: Ledger
) -> DataFrame:
    """Compute each client's volume, bad images and ZIP pass rate, aggregating by batch before joining the ledger."""
    conditions = {
        "bad_images": is_yes("badimage"),
        "no_state": ~col("has_state"),
        "zip_in_state": col("zip_in_state"),
    }
    checked = with_state_checks(records, geography).withColumn(
        "idbatches", batch_number("batch_id")
    )
    by_batch = count_distinct_ids(
        checked, "record_id", ["idbatches"], {"records": lit(True)} | conditions
    )
    project_clients = ledger.projects.selectExpr(
        "idprojects AS project_id", "clients_idclients AS client_id"
    )
    parts = map_parts_to_projects(ledger).join(
        project_clients.where("client_id IS NOT NULL"), "project_id"
    )
    return (
        by_batch.join(
            ledger.batches.selectExpr("idbatches", "parts_idparts AS part_id"),
            "idbatches",
        )
        .join(parts, "part_id")
        .groupBy("client_id")
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("batches"),
            *(F.sum(name).alias(name) for name in conditions),
        )
        .withColumn("pass_rate", col("zip_in_state") / col("records"))
    )


def validate_zips_as_of(records: DataFrame, geography: Geography) -> DataFrame:
    """Check each record's ZIP against its state in both the release effective on its sent date and the latest one."""
    zip_releases = (
        geography.resolve(geography.crosswalk())
        .where("known")
        .groupBy("zip", "state")
        .agg(collect_set("release_date").alias("listed_in"))
    )
    record_zips = records.where(is_present("currentstate")).select(
        "record_id",
        col("currentzip").alias("zip"),
        upper("currentstate").alias("state"),
        to_utc_date("sent_at").alias("sent_on"),
        geography.releases().scalar().alias("releases"),
    )
    last_index = lit(-1)
    effective_release = try_element_at(
        F.filter("releases", lambda release: release <= col("sent_on")), last_index
    )
    results = (
        geography.attach(record_zips, zip_releases, ["zip", "state"])
        .withColumn("release_date", effective_release)
        .select(
            "record_id",
            "release_date",
            when(
                isnotnull("release_date"),
                _is_in_array(col("release_date"), "listed_in"),
            ).alias("in_state_then"),
            _is_in_array(try_element_at("releases", last_index), "listed_in").alias(
                "in_state_now"
            ),
        )
    )
    return results.distinct().withColumn(
        "changed", null_to_false(col("in_state_then") != col("in_state_now"))
    )


def suggest_counties(records: DataFrame, geography: Geography) -> DataFrame:
    """Suggest a county for each record that fails the county check, if its ZIP and state match exactly one."""
    counties_by_zip = (
        geography.resolve(geography.newest_crosswalk())
        .where("known")
        .groupBy("zip")
        .agg(collect_set(struct("state", "county")).alias("choices"))
    )
    entered_counties = records.where(is_present("currentstate")).select(
        "record_id",
        col("currentzip").alias("zip"),
        upper("currentstate").alias("state"),
        county_label("county", "currentstate").alias("typed_label"),
    )
    mismatches = geography.attach(entered_counties, counties_by_zip, ["zip"]).where(
        ~_is_in_array(col("typed_label"), "choices.county")
    )
    candidates = F.filter("choices", lambda choice: choice["state"] == col("state"))[
        "county"
    ]
    candidate_count = coalesce(array_size(candidates), lit(0)).cast("bigint")
    return mismatches.select(
        "record_id",
        "typed_label",
        candidate_count.alias("candidates"),
        when(candidate_count == 1, get(candidates, 0)).alias("suggested_label"),
    ).distinct()


def find_frequent_zip_misses(
    records: DataFrame, geography: Geography, one_in: int = 200
) -> DataFrame:
    """Find the ZIP values that account for at least 1 / ``one_in`` of all failed ZIP lookups, using exact counts."""
    zips = records.select(
        explode(array(*(columns[-1] for columns in ADDRESS_COLUMNS.values()))).alias(
            "zip"
        )
    )
    counts = (
        zips.where(is_present("zip")).groupBy("zip").agg(count("*").alias("misses"))
    )
    misses = materialize(
        geography.attach(
            counts, geography.zip_lookup().select("zip"), ["zip"], "left_anti"
        )
    )
    with_total = misses.withColumn("total_misses", misses.agg(F.sum("misses")).scalar())
    return with_total.where(col("misses") * one_in >= col("total_misses"))


def find_date_errors(records: DataFrame, current_year: int) -> DataFrame:
    """Return one row per distinct record and date error (``fault``), with both dates as entered.

    A date with a blank component is treated as incomplete rather than invalid. A two-digit birth year resolves to the
    latest match up to ``current_year``, and a two-digit signing year to the nearest match.
    """
    parsed_dates = records.select(
        "record_id",
        to_utc_date("sent_at").alias("sent_on"),
        is_yes("age").alias("claims_age"),
        *(full_date(*columns).alias(name) for name, columns in DATE_COLUMNS.items()),
        parse_calendar_date(*DATE_COLUMNS["birth_date"], current_year).alias("born_on"),
        parse_calendar_date(*DATE_COLUMNS["signed_date"], current_year + 50).alias(
            "signed_on"
        ),
    )
    error_conditions = {
        "no_such_birth_date": isnotnull("birth_date") & isnull("born_on"),
        "no_such_signed_date": isnotnull("signed_date") & isnull("signed_on"),
        "born_after_sent": col("born_on") > col("sent_on"),
        "signed_after_sent": col("signed_on") > col("sent_on"),
        "not_of_age": col("claims_age")
        & (col("signed_on") < add_months("born_on", 12 * VOTING_AGE)),
    }
    error = explode(
        array(*(when(condition, name) for name, condition in error_conditions.items()))
    )
    return (
        parsed_dates.select("record_id", error.alias("fault"), *DATE_COLUMNS)
        .where("fault IS NOT NULL")
        .distinct()
    )


def sample_records_by_batch(
    records: DataFrame, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Sample 1 / ``one_in`` of each batch's distinct records, rounded up, taking the lowest hashes of id and seed."""
    hashed = (
        records.select(batch_number("batch_id").alias("batch_number"), "record_id")
        .where("batch_number IS NOT NULL")
        .distinct()
        .withColumn("lot", xxhash64("record_id", lit(seed)))
    )
    row_count = total(lit(1))
    ranked = with_window_aggregates(
        hashed,
        ["batch_number"],
        ["lot", "record_id"],
        {"earlier": row_count},
        {"batch_records": row_count},
    )
    return ranked.where(col("earlier") * one_in < col("batch_records")).selectExpr(
        "batch_number", "earlier + 1 AS sample_no", "record_id", "batch_records"
    )
