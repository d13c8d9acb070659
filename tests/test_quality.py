"""Tests for the data quality rules, using hand-computed cases, and for the geography file import."""

from datetime import date

import pytest

from formtally import cli
from formtally.layouts import DATE_COLUMNS
from formtally.operators.geography import Geography
from formtally.operators.quality import with_quality_flags
from formtally.plans import geography, quality
from formtally.plans.imports import read_crosswalk_lines
from formtally.sources.tables import read_table
from tests.support.files import make_workbook
from tests.support.hostile import geo_lines
from tests.support.tables import assert_same_rows, make_record, write_tables

# State, ZIP, county and the expected ics, icz, ecs, czis, ic and czic flags (T = true, F = false, - = null).
CASES = [
    ("IL", "00001", "Cook", "TTTTTT"),
    ("il", "00001", "cook", "TTTTTT"),
    ("IN", "00002", "Lake", "TTTTTT"),
    ("LA", "00003", "Orleans", "TTTTTT"),
    ("AK", "00004", "Denali", "TTTTTT"),
    ("NM", "00006", "doña ana", "TTTTTT"),
    ("VA", "00005", "Richmond", "TTTTTF"),
    ("IL", "00001", "Cook County", "TTTTTF"),
    ("IL", "00003", "Cook", "TTTFTF"),
    ("IL", "00001-1234", "Cook", "TTTFTF"),
    ("IL", "00009", "Cook", "TTTFTF"),
    ("ZZ", "00001", "Cook", "TTFFTF"),
    (" ", "00001", "", "TTFFFF"),
    ("IL", None, None, "TFTFFF"),
    ("", "00001", "Cook", "F-----"),
]


def test_qc_flags_match_expected_values(spark, tmp_path):
    records = [
        make_record(n, currentstate=case[0], currentzip=case[1], county=case[2])
        for n, case in enumerate(CASES)
    ]
    flags_df = quality.qc_flags(
        spark, write_tables(tmp_path, keyed_records=records, geo_lines=geo_lines())
    )
    assert_same_rows(
        flags_df.select("record_id", "ics", "icz", "ecs", "czis", "ic", "czic"),
        [
            (n, *map({"T": True, "F": False}.get, case[3]))
            for n, case in enumerate(CASES)
        ],
    )


def test_full_fields_concatenates_address_phone_and_date_parts(spark, tmp_path):
    record = make_record(
        1,
        currentstreetaddress1=" 1 Main ",
        mailingaddress1="\tPO  Box\n",
        mailingaddress2=" 2\xa0",
        homeareacode=" 312",
        homephone="555-0100 ",
        dobmm="2",
        dobdd="30",
        dobyy="90",
        datesignedmm="2",
    )
    assert_same_rows(
        quality.full_fields(spark, write_tables(tmp_path, keyed_records=[record])),
        [(1, "1 Main", "PO  Box 2\xa0", "", "312555-0100", "", "2/30/90", None)],
    )


def test_qc_dates_reports_expected_faults(spark, tmp_path):
    cases = [
        ("2/29/2000", "10/15/24", []),
        ("2/29/1900", "13/1/2024", ["no_such_birth_date", "no_such_signed_date"]),
        ("1//1990", "10/16/2024", ["signed_after_sent"]),
        ("10/02/06", "10/1/24", ["not_of_age"]),
        ("10/01/06", "10/1/24", []),
        ("1/1/25", "x/1/24", ["no_such_signed_date"]),
        ("1/1/2090", "//", ["born_after_sent"]),
        ("1/1/1970", "1/2/25", ["signed_after_sent"]),
    ]
    columns = [*DATE_COLUMNS["birth_date"], *DATE_COLUMNS["signed_date"]]
    records = [
        make_record(
            n, age="y", **dict(zip(columns, f"{birth_date}/{signed_date}".split("/")))
        )
        for n, (birth_date, signed_date, _) in enumerate(cases)
    ]
    assert_same_rows(
        quality.qc_dates(
            spark, write_tables(tmp_path, keyed_records=records * 2)
        ).select("record_id", "fault"),
        [(n, fault) for n, case in enumerate(cases) for fault in case[2]],
    )


def test_quality_flags_match_with_and_without_geography_broadcast(
    spark, hostile_dir, as_if_large
):
    records_df, geo_df = (
        read_table(spark, hostile_dir, name) for name in ("keyed_records", "geo_lines")
    )
    assert_same_rows(
        with_quality_flags(records_df, Geography(geo_df, broadcast_limit=0)),
        with_quality_flags(records_df, Geography(geo_df)),
    )


@pytest.mark.parametrize("encoding", ["utf-8", "latin-1"])
def test_imports_county_and_crosswalk_files(spark, tmp_path, encoding):
    (tmp_path / "counties.txt").write_bytes(
        "STATE,FP,FP,NAME\r\nNM,35,013,Doña Ana County\r\n".encode(encoding)
    )
    (tmp_path / "releases").mkdir()
    for month, zip_code in (("122023", "00001"), ("022024", "00002")):
        rows = [["ZIP", "COUNTY", "RATIO"], [zip_code, "35013", 0.5]]
        (tmp_path / f"releases/crosswalk_{month}.xlsx").write_bytes(make_workbook(rows))
    cli.main(
        [
            "import_geography",
            *(str(tmp_path / name) for name in ("counties.txt", "releases", "data")),
        ]
    )
    assert_same_rows(
        geography.zip_counties(spark, str(tmp_path / "data")),
        [(2, date(2024, 2, 29), "00002", "35013", "NM", "DOÑA ANA COUNTY, NM", True)],
    )


def test_rejects_undated_crosswalk_release(spark, tmp_path):
    (tmp_path / "latest.xlsx").write_bytes(make_workbook([["ZIP", "COUNTY"]]))
    with pytest.raises(ValueError, match="latest.xlsx"):
        read_crosswalk_lines(spark, str(tmp_path))
