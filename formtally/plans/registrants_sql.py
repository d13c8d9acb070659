"""DuckDB SQL equivalents of the registrant jobs. These queries use all-pairs comparisons that the jobs avoid."""

from formtally.plans.common_sql import FORMS, connected_components_sql

PEOPLE = f"""{FORMS},
people AS (
    SELECT *, lower(trim(firstname, ' ')) AS given, lower(trim(lastname, ' ')) AS family,
        [try_cast(dobmm AS INT), try_cast(dobdd AS INT), try_cast(dobyy AS INT)] AS birth,
        dense_rank() OVER (ORDER BY given, family, birth) AS person
    FROM forms
    WHERE trim(firstname, ' ') <> '' AND trim(lastname, ' ') <> ''
        AND regexp_full_match(dobmm || '/' || dobdd || '/' || dobyy, '[0-9]{{1,4}}/[0-9]{{1,4}}/[0-9]{{1,4}}'))"""

LOADED_REGISTRANTS = f"""WITH {FORMS},
renamed AS (
    SELECT record_id AS id, batch_number AS batch_id, citizenship, age, dobmm AS dob_mm, dobdd AS dob_dd,
        dobyy AS dob_yy, firstname AS first_name, middlename AS middle_name, lastname AS last_name, suffix,
        homeareacode AS home_area_code, homephone AS home_phone, race, party, gender, datesignedmm AS date_signed_mm,
        datesigneddd AS date_signed_dd, datesignedyy AS date_signed_yy, mobilephoneareacode AS mobile_area_code,
        mobilephone AS mobile_phone, emailaddress AS email_address, voulnteer AS volunteer,
        previousname AS previous_name, badimage AS bad_image, NULL::BIGINT AS error_code
    FROM forms SEMI JOIN legacy_batches ON idbatches = batch_number)
SELECT * FROM renamed
WHERE coalesce(length(COLUMNS('_mm$|_dd$')), 0) <= 2
INTERSECT SELECT * FROM renamed WHERE coalesce(length(COLUMNS('_yy$')), 0) <= 4
INTERSECT SELECT * FROM renamed WHERE coalesce(length(age), 0) <= 10
INTERSECT SELECT * FROM renamed WHERE coalesce(length(COLUMNS('area_code')), 0) <= 16
INTERSECT SELECT * FROM renamed WHERE coalesce(length(COLUMNS('_phone$|bad_image')), 0) <= 32
INTERSECT SELECT * FROM renamed WHERE coalesce(length(COLUMNS('suffix|gender')), 0) <= 64
INTERSECT SELECT * FROM renamed WHERE coalesce(length(COLUMNS(* EXCLUDE (id, batch_id, error_code))), 0) <= 255"""

ADDRESS_LINKS = f"""WITH {FORMS},
addresses(registrant_id, address_type, street1, street2, city, state, zipcode) AS (
    SELECT record_id, 'current', coalesce(COLUMNS('^current'), '') FROM forms
    UNION ALL
    SELECT record_id, 'mailing', coalesce(COLUMNS('^mailing'), '') FROM forms
    UNION ALL
    SELECT record_id, 'previous', coalesce(COLUMNS('^previous(street|city|state|zip)'), '') FROM forms)
SELECT registrant_id, address_type, dense_rank() OVER (ORDER BY street1, street2, city, state, zipcode) AS address_id,
    street1, street2, city, state, zipcode
FROM addresses WHERE (street1, street2, city, state, zipcode) <> ('', '', '', '', '')"""

DUPLICATE_REGISTRATIONS = f"""WITH {PEOPLE}
SELECT record_id, min(record_id) OVER (PARTITION BY person) AS first_record_id,
    count(*) OVER (PARTITION BY person) AS forms,
    row_number() OVER (PARTITION BY person ORDER BY record_id) AS form_no,
    batch_number IS NOT NULL AND record_id > min(record_id) OVER (PARTITION BY person, batch_number) AS same_batch
FROM people
QUALIFY count(*) OVER (PARTITION BY person) > 1"""

# DuckDB computes edit distance on bytes, so each code point in a name is first mapped to a single ASCII character.
MISKEYED_PAIRS = f"""WITH {PEOPLE},
named AS (SELECT record_id, currentzip, birth, string_split(given || ' ' || family, '') AS letters FROM people),
pairs AS (
    SELECT a.record_id AS record_a, b.record_id AS record_b, a.letters AS one, b.letters AS other,
        list_distinct(a.letters || b.letters) AS alphabet
    FROM named a JOIN named b ON a.currentzip = b.currentzip AND a.birth = b.birth AND a.record_id < b.record_id
    WHERE a.currentzip <> '')
SELECT * FROM (
    SELECT record_a, record_b, levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN one], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other], '')) AS edits
    FROM pairs)
WHERE edits IN (1, 2)"""

_RECORD_LINKS = """
    SELECT record_id AS id, 'record ' || record_id AS key FROM forms
    UNION ALL
    SELECT record_id, 'person ' || person FROM people
    UNION ALL
    SELECT record_id, 'licence ' || lower(trim(license, ' ')) FROM forms WHERE trim(license, ' ') <> ''
    UNION ALL
    SELECT record_id, 'email ' || lower(trim(emailaddress, ' ')) FROM forms
    WHERE emailaddress LIKE '%@%' AND lower(trim(emailaddress, ' ')) NOT LIKE 'none@%'"""

CLUSTERS = f"""WITH RECURSIVE {PEOPLE}, {connected_components_sql(_RECORD_LINKS)}
SELECT id AS record_id, lowest AS cluster_id, count(*) OVER (PARTITION BY lowest) AS cluster_size FROM components"""

MOVE_CHAINS = f"""WITH RECURSIVE {PEOPLE},
steps AS (
    SELECT later.record_id, max(earlier.record_id) AS predecessor_id
    FROM people later JOIN people earlier
        ON earlier.person = later.person AND earlier.record_id < later.record_id
        AND lower(trim(earlier.currentstreetaddress1, ' ')) = lower(trim(later.previousstreetaddress1, ' '))
        AND earlier.currentzip = later.previouszip
    WHERE trim(later.previousstreetaddress1, ' ') <> '' AND later.previouszip <> ''
    GROUP BY later.record_id),
walks AS (
    SELECT record_id, predecessor_id, predecessor_id AS origin_id, 1::BIGINT AS moves FROM steps
    UNION ALL
    SELECT w.record_id, w.predecessor_id, s.predecessor_id, moves + 1
    FROM walks w JOIN steps s ON s.record_id = w.origin_id)
SELECT w.*, currentzip AS origin_zip
FROM walks w JOIN forms ON forms.record_id = origin_id
WHERE origin_id NOT IN (SELECT record_id FROM steps)"""

EXACT_PEOPLE_BY_STATE = f"""WITH {PEOPLE}
SELECT upper(currentstate) AS state, count(*) AS forms, count(DISTINCT person) AS people
FROM people JOIN (SELECT record_id FROM keyed_records) USING (record_id)
WHERE currentstate <> ''
GROUP BY ROLLUP (upper(currentstate))
HAVING count(*) > 0"""
