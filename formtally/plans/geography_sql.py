"""DuckDB reference queries for the geography tables."""

GEOGRAPHY = """geo_fields AS (SELECT *, string_split(line_text, ',') AS f FROM geo_lines WHERE line_no <> 1),
county_lines AS (
    SELECT line_no, line_text, f[2] || f[3] AS code, upper(f[1]) AS state, upper(f[4] || ', ' || f[1]) AS county
    FROM geo_fields WHERE geo_file = 'county' AND len(f) >= 4),
counties AS (
    SELECT code, state, county, count(*) OVER (PARTITION BY code) AS lines FROM county_lines
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no DESC, line_text DESC) = 1),
releases AS (SELECT DISTINCT release_date FROM geo_lines WHERE geo_file = 'crosswalk' AND release_date IS NOT NULL),
crosswalk AS (
    SELECT line_no, release_date, f[1] AS zip, f[2] AS code, state, county, county IS NOT NULL AS known
    FROM geo_fields LEFT JOIN counties ON counties.code = f[2]
    WHERE geo_file = 'crosswalk' AND len(f) >= 2 AND f[1] <> ''),
newest AS (SELECT * FROM crosswalk WHERE release_date = (SELECT max(release_date) FROM releases))"""

COUNTY_CODES = f"WITH {GEOGRAPHY} SELECT * FROM counties"

STATE_COUNTIES = f"""WITH {GEOGRAPHY}
SELECT state, list(county ORDER BY line_no, line_text) AS counties, count(*) AS county_count
FROM county_lines GROUP BY state"""

ZIP_COUNTIES = f"WITH {GEOGRAPHY} SELECT * FROM newest"

ZIP_LOOKUP = f"""WITH {GEOGRAPHY}
SELECT zip, list(state ORDER BY line_no) AS states, list(county ORDER BY line_no) AS counties
FROM newest WHERE known GROUP BY zip"""

RELEASE_CHANGES = f"""WITH {GEOGRAPHY},
steps AS (
    SELECT release_date AS later, lag(release_date) OVER (ORDER BY release_date) AS earlier FROM releases
    QUALIFY earlier IS NOT NULL),
now_listed AS (SELECT later, zip, code, earlier FROM steps JOIN crosswalk ON release_date = later),
once_listed AS (SELECT later, zip, code, earlier FROM steps JOIN crosswalk ON release_date = earlier)
SELECT later AS release_date, zip, code, earlier AS previous_release, 'added' AS change
FROM (FROM now_listed EXCEPT FROM once_listed)
UNION ALL
SELECT *, 'removed' FROM (FROM once_listed EXCEPT FROM now_listed)"""
