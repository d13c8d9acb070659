"""DuckDB SQL equivalents of the data quality jobs."""

from formtally.layouts import QUALITY_FLAGS
from formtally.operators.quality import REPORT_LINES
from formtally.plans.common_sql import FORMS, RUN_DATE, SENT_DATE
from formtally.plans.geography_sql import GEOGRAPHY


def state_exists(state_col: str) -> str:
    """Build a SQL predicate that checks whether ``state_col`` of record ``r`` is a state in the county file."""
    return f"EXISTS (SELECT 1 FROM county_lines c WHERE c.state = upper(r.{state_col}) AND r.{state_col} <> '')"


def zip_in_state(zip_col: str, state_col: str) -> str:
    """Build a SQL predicate that checks whether ``zip_col`` of record ``r`` maps to a county in ``state_col``."""
    return f"EXISTS (SELECT 1 FROM newest n WHERE n.zip = r.{zip_col} AND n.state = upper(coalesce(r.{state_col}, '')))"


_TYPED_LABEL = """upper(concat(r.county, CASE upper(r.currentstate)
    WHEN 'AK' THEN ' BOROUGH, ' WHEN 'LA' THEN ' PARISH, ' ELSE ' COUNTY, ' END, r.currentstate))"""

_FLAGGED = f"""{GEOGRAPHY},
flagged AS (
    SELECT source_file, record_id, coalesce(currentstate, '') <> '' AS ics,
        CASE WHEN ics THEN coalesce(currentzip, '') <> '' END AS icz,
        CASE WHEN ics THEN coalesce(mailingstate, '') <> '' END AS ims,
        CASE WHEN ics THEN coalesce(mailingzip, '') <> '' END AS imz,
        CASE WHEN ics THEN coalesce(previousstate, '') <> '' END AS ips,
        CASE WHEN ics THEN coalesce(previouszip, '') <> '' END AS ipz,
        CASE WHEN ics THEN coalesce(county, '') <> '' END AS ic,
        CASE WHEN ics THEN {state_exists("currentstate")} END AS ecs,
        CASE WHEN ics THEN {state_exists("mailingstate")} END AS ems,
        CASE WHEN ics THEN {state_exists("previousstate")} END AS eps,
        CASE WHEN ics THEN {zip_in_state("currentzip", "currentstate")} END AS czis,
        CASE WHEN ics THEN {zip_in_state("mailingzip", "mailingstate")} END AS mzis,
        CASE WHEN ics THEN {zip_in_state("previouszip", "previousstate")} END AS pzis,
        CASE WHEN ics THEN EXISTS (
            SELECT 1 FROM newest n WHERE n.zip = r.currentzip AND n.county = {_TYPED_LABEL}) END AS czic
    FROM keyed_records r)"""

FLAGS = f"WITH {_FLAGGED} SELECT * EXCLUDE (source_file) FROM flagged"

_INCLUDED = {
    flag: included
    for included, valid in REPORT_LINES.values()
    for flag in (included, valid)
}

DELIVERY_COUNTERS = f"""WITH {_FLAGGED}
SELECT source_file, count(*) AS records,
    {", ".join(f"count(*) FILTER (f.{flag} AND f.{_INCLUDED[flag]}) AS {flag}" for flag in QUALITY_FLAGS)},
    0::BIGINT AS cis
FROM flagged f GROUP BY source_file"""

REPORT = f"WITH {_FLAGGED}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{field}' AS field, count(*) FILTER ({included}) AS included,
    count(*) FILTER ({included} AND {valid}) AS valid FROM flagged"""
    for field, (included, valid) in REPORT_LINES.items()
)


def _strip_sql(expr: str) -> str:
    return rf"regexp_replace(coalesce({expr}, ''), '^[\x09-\x0D ]+|[\x09-\x0D ]+$', '', 'g')"


def _street_sql(prefix: str) -> str:
    return _strip_sql(
        f"{_strip_sql(prefix + '1')} || ' ' || {_strip_sql(prefix + '2')}"
    )


FULL_FIELDS = f"""
SELECT record_id,
    {_street_sql("currentstreetaddress")} AS current_street,
    {_street_sql("mailingaddress")} AS mailing_street,
    {_street_sql("previousstreetaddress")} AS previous_street,
    {_strip_sql("homeareacode")} || {_strip_sql("homephone")} AS home_phone,
    {_strip_sql("mobilephoneareacode")} || {_strip_sql("mobilephone")} AS mobile_phone,
    nullif(dobmm, '') || '/' || nullif(dobdd, '') || '/' || nullif(dobyy, '') AS birth_date,
    nullif(datesignedmm, '') || '/' || nullif(datesigneddd, '') || '/' || nullif(datesignedyy, '') AS signed_date
FROM keyed_records"""

CLIENT_SCORES = f"""WITH {GEOGRAPHY}, {FORMS},
checked AS (SELECT *, currentstate <> '' AND {zip_in_state("currentzip", "currentstate")} AS passes FROM forms r)
SELECT clients_idclients AS client_id, count(*) AS records, count(DISTINCT idbatches) AS batches,
    count(*) FILTER (badimage IN ('Y', 'y')) AS bad_images,
    count(*) FILTER (coalesce(currentstate, '') = '') AS no_state,
    count(*) FILTER (passes) AS zip_in_state, zip_in_state / records AS pass_rate
FROM checked
JOIN legacy_batches ON idbatches = batch_number
JOIN legacy_parts ON idpieces = parts_idparts
JOIN legacy_orders ON idorders = orders_idorders
JOIN legacy_projects ON idprojects = projects_idprojects
WHERE clients_idclients IS NOT NULL
GROUP BY clients_idclients"""

ZIP_VALIDITY_AS_OF = f"""WITH {GEOGRAPHY}, {FORMS},
dated AS (
    SELECT *, (SELECT max(release_date) FROM releases WHERE release_date <= {SENT_DATE}) AS in_force
    FROM forms WHERE currentstate <> ''),
verdicts AS (
    SELECT record_id, in_force AS release_date,
        CASE WHEN in_force IS NOT NULL THEN EXISTS (
            SELECT 1 FROM crosswalk c
            WHERE c.release_date = r.in_force AND c.zip = r.currentzip AND c.state = upper(r.currentstate))
        END AS in_state_then,
        {zip_in_state("currentzip", "currentstate")} AS in_state_now
    FROM dated r)
SELECT *, coalesce(in_state_then <> in_state_now, false) AS changed FROM verdicts"""

COUNTY_SUGGESTIONS = f"""WITH {GEOGRAPHY}, {FORMS}
SELECT record_id, {_TYPED_LABEL} AS typed_label,
    count(DISTINCT n.county) FILTER (n.state = upper(currentstate)) AS candidates,
    CASE WHEN candidates = 1 THEN min(n.county) FILTER (n.state = upper(currentstate)) END AS suggested_label
FROM forms r LEFT JOIN newest n ON n.zip = r.currentzip
WHERE currentstate <> ''
GROUP BY record_id, typed_label
HAVING count(*) FILTER (n.county = {_TYPED_LABEL}) = 0"""

FREQUENT_ZIP_MISSES = f"""WITH {GEOGRAPHY}
SELECT zip, count(*) AS misses, (sum(count(*)) OVER ())::BIGINT AS total_misses
FROM (SELECT unnest([currentzip, mailingzip, previouszip]) AS zip FROM keyed_records)
WHERE zip <> '' AND zip NOT IN (SELECT zip FROM newest WHERE known)
GROUP BY zip
QUALIFY misses * 200 >= total_misses"""

RECORD_IDS_BY_BATCH = f"""WITH {FORMS}
SELECT batch_number, list(record_id) AS record_ids FROM forms WHERE batch_number IS NOT NULL GROUP BY batch_number"""

DATE_ERRORS = f"""WITH {FORMS},
keyed(record_id, kind, m, d, y) AS (
    SELECT record_id, 'birth', dobmm, dobdd, dobyy FROM forms
    UNION ALL
    SELECT record_id, 'signed', datesignedmm, datesigneddd, datesignedyy FROM forms),
dates AS (
    SELECT record_id, kind, nullif(m, '') || '/' || nullif(d, '') || '/' || nullif(y, '') AS text,
        try_cast(y AS INT) AS yy,
        CASE WHEN yy >= 100 THEN yy WHEN 2000 + yy <= year({RUN_DATE}) + if(kind = 'signed', 50, 0) THEN 2000 + yy
            ELSE 1900 + yy END AS full_year,
        CASE WHEN regexp_full_match(text, '[0-9]{{1,4}}/[0-9]{{1,4}}/[0-9]{{1,4}}')
            THEN try(make_date(full_year, try_cast(m AS INT), try_cast(d AS INT))) END AS day
    FROM keyed),
faults AS (
    SELECT f.record_id, unnest([
        CASE WHEN b.text IS NOT NULL AND b.day IS NULL THEN 'no_such_birth_date' END,
        CASE WHEN s.text IS NOT NULL AND s.day IS NULL THEN 'no_such_signed_date' END,
        CASE WHEN b.day > {SENT_DATE} THEN 'born_after_sent' END,
        CASE WHEN s.day > {SENT_DATE} THEN 'signed_after_sent' END,
        CASE WHEN f.age IN ('Y', 'y') AND s.day < b.day + INTERVAL 18 YEAR THEN 'not_of_age' END]) AS fault,
        b.text AS birth_date, s.text AS signed_date
    FROM forms f
    JOIN dates b ON b.record_id = f.record_id AND b.kind = 'birth'
    JOIN dates s ON s.record_id = f.record_id AND s.kind = 'signed')
SELECT * FROM faults WHERE fault IS NOT NULL"""
