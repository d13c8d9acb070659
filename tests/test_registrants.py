"""Tests for loading registrants from keyed records. All names and addresses are synthetic."""

from formtally.plans import registrants
from tests.support.scenes import count_shuffled_rows, stored
from tests.support.tables import (
    append_rows,
    assert_same_rows,
    make_record,
    write_tables,
)

BATCHES = [{"idbatches": 7}]


def test_load_shuffles_each_record_once_despite_duplicates(spark, tmp_path):
    records = [make_record(n, batch_id="7") for n in range(5_000)] + [
        make_record(3, batch_id="7")
    ] * 2_500
    data_dir = write_tables(
        tmp_path / "data", 3, keyed_records=records, legacy_batches=BATCHES
    )
    root = str(tmp_path)
    assert (
        count_shuffled_rows(
            spark, lambda: registrants.load_registrants(spark, data_dir, root)
        )
        < 5_500
    )
    assert_same_rows(
        stored(spark, data_dir, root, registrants.REGISTRANTS).select("id"),
        spark.range(5_000),
    )


def test_load_is_idempotent_and_deduplicates_valid_and_rejected_records(
    spark, tmp_path, as_if_large
):
    valid_records = [
        make_record(n, batch_id="7", firstname="Ann") for n in range(100, 30_000, 30)
    ]
    edge_cases = [
        make_record(-1, batch_id=" 07.0", firstname=""),
        make_record(2, batch_id="7"),
        make_record(3),
        make_record(4, batch_id="8"),
        make_record(5, batch_id="7", firstname="Bo"),
        make_record(5, batch_id="7", dobmm="123"),
        *[make_record(None, batch_id="x")] * 50,
    ]
    records = valid_records * 2 + edge_cases * 20
    data_dir = write_tables(
        tmp_path / "data", 3, keyed_records=records, legacy_batches=BATCHES
    )
    root = str(tmp_path)
    expected = [
        (-1, 7, ""),
        (2, 7, None),
        (5, 7, "Bo"),
        *((record["record_id"], 7, "Ann") for record in valid_records),
    ]
    for _ in range(2):
        loaded_df = registrants.load_registrants(spark, data_dir, root)
        assert_same_rows(loaded_df.select("id", "batch_id", "first_name"), expected)
        assert_same_rows(
            stored(spark, data_dir, root, registrants.REJECTED_REGISTRANTS).select(
                "id", "reason"
            ),
            [
                (3, "batch_id:malformed"),
                (4, "batch_id:unknown"),
                (5, "dob_mm:length"),
                (None, "batch_id:malformed"),
            ],
        )


def test_address_ids_are_stable_across_incremental_loads(spark, tmp_path, as_if_large):
    initial_records = [
        make_record(
            5, currentstreetaddress1="9 Oak St", previousstreetaddress1="7 Elm St"
        )
    ] * 2
    data_dir = write_tables(tmp_path / "data", keyed_records=initial_records)
    root = str(tmp_path / "out")
    registrants.load_registrant_addresses(spark, data_dir, root)
    append_rows(
        data_dir,
        "keyed_records",
        [make_record(1, currentstreetaddress1="1 Ash St", mailingaddress1="9 Oak St")],
    )
    for _ in range(2):
        loaded_df = registrants.load_registrant_addresses(spark, data_dir, root)
        assert_same_rows(
            loaded_df.select("registrant_id", "address_type", "address_id", "street1"),
            [
                (5, "previous", 1, "7 Elm St"),
                (5, "current", 2, "9 Oak St"),
                (1, "mailing", 2, "9 Oak St"),
                (1, "current", 3, "1 Ash St"),
            ],
        )
    assert stored(spark, data_dir, root, registrants.ADDRESSES).count() == 3
    links_df = stored(spark, data_dir, root, registrants.ADDRESS_LINKS)
    assert_same_rows(
        links_df.select("id", "registrant_id"), [(1, 5), (2, 5), (3, 1), (4, 1)]
    )


def test_miskeyed_pairs_exclude_duplicates_and_incomplete_records(
    spark, tmp_path, as_if_large
):
    def make_form(record_id, firstname, **overrides):
        defaults = {
            "lastname": "Doe",
            "currentzip": "60601",
            "dobmm": "1",
            "dobdd": "2",
            "dobyy": "1990",
        }
        return make_record(record_id, firstname=firstname, **defaults | overrides)

    records = [
        make_form(1, "John"),
        make_form(2, " JON ", dobmm="01"),
        make_form(3, "john"),
        make_form(4, "Jöan"),
        make_form(5, "Margaret"),
        make_form(6, None),
        make_form(7, " "),
        make_form(8, "Jon", lastname=None),
        make_form(9, "Jon", currentzip="60602"),
        make_form(10, "Jon", currentzip=None),
        make_form(11, "John", currentzip=None),
        make_form(12, "Jon", currentzip=""),
        make_form(13, "John", currentzip=""),
        make_form(14, "Jon", dobyy=None),
        make_form(15, "John", dobyy=None),
    ]
    pairs_df = registrants.miskeyed_name_pairs(
        spark, write_tables(tmp_path, 2, keyed_records=records * 3)
    )
    assert_same_rows(pairs_df, [(1, 2, 1), (2, 3, 1), (1, 4, 2), (2, 4, 2), (3, 4, 2)])
