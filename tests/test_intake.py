import hashlib
from datetime import date

import pytest

from formtally.plans import billing, daily, intake, projects
from formtally.sources.outbox import WAREHOUSE, Outbox
from formtally.sources.store import TableStore
from tests.support import model
from tests.support.files import make_csv, make_pdf, read_csv
from tests.support.scenes import (
    SMALL_LEDGER,
    read_sent_files,
    settings,
    stopped_at,
    stored,
    snapshot_outputs,
)
from tests.support.tables import (
    append_rows,
    assert_same_rows,
    to_multiset,
    make_inbox_file,
    request,
    write_tables,
)

RUN_DATE = date(2025, 3, 4)

REQUESTS = [
    request(1),
    request(
        2,
        send_method="p",
        order_id=4,
        input_path="in/r2/list.csv",
        output_path="out/r2/ids.csv",
    ),
    request(3, client_id=215, type_id=2, input_path="in/r3/"),
    request(4),
    request(5, rush="maybe"),
    request(6, send_method="P", output_path="out/r6.csv"),
]
FILES = [
    make_inbox_file("in/r1/a.PDF", "scan", make_pdf(3), 1),
    make_inbox_file("in/r1/b.pdf", "scan", b"made-up text, no PDF", 1),
    make_inbox_file("in/r1/_sub/c.tif", "scan", b"", 1),
    make_inbox_file(
        "in/r2/list.csv",
        "manifest",
        make_csv([["Batch Name"], ["Zed"], ["x" * 101], ["O'Hara, Jo"]]),
        2,
    ),
    make_inbox_file("in/r3/.index", "scan", b"hidden", 3),
    make_inbox_file("in/r5/a.pdf", "scan", make_pdf(1), 5),
    make_inbox_file("in/r6/list.csv", "manifest", make_csv([["Bundle"], ["lost"]]), 6),
    make_inbox_file("in/r10/stray 100%.pdf", "scan", make_pdf(2)),
]


@pytest.fixture
def day(spark, tmp_path) -> str:
    return write_tables(
        tmp_path / "data",
        intake_requests=REQUESTS * 2,
        inbox_files=FILES,
        **SMALL_LEDGER,
    )


def test_page_counts_match_reference_model(spark, data_dir):
    input_paths = {
        row["request_id"]: row["input_path"] or ""
        for row in model.read_checked_requests(data_dir)
    }
    expected = []
    for file in model.read_inbox_files(data_dir, "scan"):
        path = file["file_path"]
        suffix = model.suffix(file["file_path"])
        pages = model.parse_declared_page_count(path, file["file_bytes"])
        expected.append(
            (
                path,
                path.removeprefix(input_paths.get(file["request_id"], "")).removeprefix(
                    "/"
                ),
                suffix[1:] if suffix else None,
                len(file["file_bytes"]),
                pages or 1,
                "other" if suffix != ".pdf" else "counted" if pages else "unreadable",
            )
        )
    assert_same_rows(intake.scan_page_counts(spark, data_dir), expected)


def test_scan_intake_matches_reference_model(spark, data_dir):
    assert_same_rows(
        intake.intake_digital_scans(spark, data_dir),
        [
            (
                item.file["file_path"],
                item.file["request_id"],
                item.batch_id,
                item.name,
                item.scan_name,
                item.pages,
                item.held,
            )
            for item in model.simulate_intake(data_dir, "D")[0]
        ],
    )


def test_manifest_intake_matches_reference_model(spark, data_dir):
    assert_same_rows(
        intake.intake_physical_manifests(spark, data_dir),
        [
            (
                item.file["file_path"],
                item.row_no,
                item.file["request_id"],
                item.batch_id,
                item.name,
                item.padded_id and str(item.batch_id),
                item.padded_id,
                item.held,
            )
            for item in model.simulate_intake(data_dir, "P")[0]
        ],
    )


def test_full_intake_matches_reference_model_and_writes_unique_paths(
    spark, data_dir, tmp_path
):
    items, summaries = model.simulate_intake(data_dir, "DP")
    assert_same_rows(
        intake.intake_all_requests(spark, data_dir, str(tmp_path / "root")), summaries
    )
    physical_request_count = sum(
        accepted and pages is None for _, accepted, *_, pages in summaries
    )
    scan_count = sum(item.row_no == 0 and not item.held for item in items)
    assert (
        len(read_sent_files(tmp_path / "root")) == physical_request_count + scan_count
    )
    assert [path.name for path in tmp_path.iterdir()] == ["root"]


def test_published_scans_match_source_files(spark, data_dir, tmp_path):
    published = [
        item for item in model.simulate_intake(data_dir, "D")[0] if not item.held
    ]
    assert_same_rows(
        intake.publish_scan_files(spark, data_dir, str(tmp_path)),
        [
            (
                item.file["file_path"],
                (
                    f"{folder.rstrip('/')}/{item.scan_name}"
                    if (folder := item.request["output_path"])
                    else item.scan_name
                ),
                len(item.file["file_bytes"]),
                hashlib.sha256(item.file["file_bytes"]).hexdigest(),
            )
            for item in published
        ],
    )
    written_files = {
        path.rpartition("/")[2]: content
        for path, content in read_sent_files(tmp_path).items()
    }
    assert written_files == {
        item.scan_name: item.file["file_bytes"] for item in published
    }


def test_intake_appends_to_ledger_and_publishes_files(spark, day, tmp_path):
    root = tmp_path / "out"
    assert_same_rows(
        intake.intake_all_requests(spark, day, str(root), RUN_DATE),
        [
            (1, True, 3, 70_000_005, 70_000_007, 5),
            (2, True, 3, 70_000_008, 70_000_010, None),
            (3, True, 1, 2_150_000_001, 2_150_000_001, 1),
            (4, True, 0, 70_000_011, 70_000_010, 0),
            (5, False, None, None, None, None),
            (6, True, 0, 70_000_011, 70_000_010, None),
        ],
    )
    assert_same_rows(
        stored(spark, day, root, "batches").where("parts_idparts > 9"),
        [
            (
                batch_id,
                part_id,
                name,
                vendor_name,
                name,
                pages,
                None,
                RUN_DATE,
                RUN_DATE,
                None,
            )
            for batch_id, part_id, name, vendor_name, pages in [
                (70_000_005, 10, "_sub/c.tif", "0070000005.tif", 1),
                (70_000_006, 10, "a.PDF", "0070000006.pdf", 3),
                (70_000_007, 10, "b.pdf", "0070000007.pdf", 1),
                (70_000_008, 11, "Zed", "70000008", None),
                (70_000_010, 11, "O'Hara, Jo", "70000010", None),
                (2_150_000_001, 12, ".index", "2150000001.index", 1),
            ]
        ],
    )
    parts = stored(spark, day, root, "parts").select(
        "idpieces", "orders_idorders", "state", "rush", "van"
    )
    assert_same_rows(
        parts,
        [(9, 4, None, None, None)]
        + [
            (part_id, order_id, "IL", 1, 0)
            for part_id, order_id in [(10, 5), (11, 4), (12, 6), (13, 7), (14, 8)]
        ],
    )
    assert_same_rows(
        stored(spark, day, root, "orders").where("idorders = 8"),
        [(8, 2, RUN_DATE, 1, None, None)],
    )
    for table, columns, expected in [
        (intake.REJECTED_REQUESTS, ["request_id", "reason"], (5, "flag")),
        (
            intake.INVALID_MANIFESTS,
            ["file_path", "reason"],
            ("in/r6/list.csv", "no_name_column"),
        ),
        (
            intake.QUARANTINED_ITEMS,
            ["batch_id", "held_reason"],
            (70_000_009, "name_too_long"),
        ),
    ]:
        assert_same_rows(stored(spark, day, root, table).select(*columns), [expected])

    assert set(read_sent_files(root)) == {
        "out/r1/0070000005.tif",
        "out/r1/0070000006.pdf",
        "out/r1/0070000007.pdf",
        "out/r3/2150000001.index",
        "out/r2/ids.csv",
        "out/r6.csv",
    }
    assert read_csv(root / "out/r2/ids.csv") == [
        ["Batch ID", "Batch Name"],
        ["0070000008", "Zed"],
        ["", "x" * 101],
        ["0070000010", "O'Hara, Jo"],
    ]
    assert read_csv(root / "out/r6.csv") == [["Batch ID", "Batch Name"]]


def test_restart_after_failure_matches_uninterrupted_run(spark, day, tmp_path):
    expected = to_multiset(
        intake.intake_all_requests(spark, day, str(tmp_path / "unbroken"))
    )
    root = tmp_path / "broken"
    with stopped_at(TableStore, "_commit"):
        intake.intake_all_requests(spark, day, str(root))
    with stopped_at(TableStore, "_commit", call=2):
        intake.intake_all_requests(spark, day, str(root))
    assert [
        stored(spark, day, root, table).count()
        for table in ("orders", "parts", "batches")
    ] == [1, 1, 2]
    assert not read_sent_files(root)
    with stopped_at(Outbox, "write_files"):
        intake.intake_all_requests(spark, day, str(root))

    for _ in range(2):
        assert (
            to_multiset(intake.intake_all_requests(spark, day, str(root))) == expected
        )
        assert snapshot_outputs(spark, day, root) == snapshot_outputs(
            spark, day, tmp_path / "unbroken"
        )


def test_incremental_run_assigns_ids_only_to_new_requests_and_late_uploads(
    spark, day, tmp_path
):
    root = str(tmp_path / "out")
    first_run = to_multiset(
        intake.intake_digital_scans(spark, day, root).select("file_path", "batch_id")
    )
    append_rows(day, "intake_requests", [request(0)])
    append_rows(
        day,
        "inbox_files",
        [
            make_inbox_file("in/r1/0.pdf", "scan", make_pdf(1), 1),
            make_inbox_file("in/r0/z", "scan", b"z", 0),
        ],
    )
    second_run = to_multiset(
        intake.intake_digital_scans(spark, day, root).select("file_path", "batch_id")
    )
    assert second_run == first_run + to_multiset(
        [("in/r0/z", 70_000_008), ("in/r1/0.pdf", 70_000_009)]
    )
    assert stored(spark, day, root, "parts").count() == 5
    next_ids = projects.next_batch_id(spark, day, root).select("client_id", "next_id")
    assert_same_rows(next_ids, [(7, 70_000_010), (215, 2_150_000_002)])


def test_individual_steps_and_full_intake_do_not_duplicate_rows(spark, day, tmp_path):
    root = str(tmp_path / "out")
    orders = to_multiset(intake.create_orders(spark, day, root))
    parts = to_multiset(intake.create_parts(spark, day, root))
    intake.intake_all_requests(spark, day, root)
    assert (
        to_multiset(intake.create_orders(spark, day, root)),
        to_multiset(intake.create_parts(spark, day, root)),
    ) == (orders, parts)
    assert [
        stored(spark, day, root, table).count() for table in ("orders", "parts")
    ] == [5, 6]


def test_directory_source_matches_table_source(spark, day, tmp_path):
    inbox_dir = tmp_path / "in box"
    for file in FILES:
        (inbox_dir / file["file_path"]).parent.mkdir(parents=True, exist_ok=True)
        (inbox_dir / file["file_path"]).write_bytes(file["file_bytes"])
    assert_same_rows(
        intake.scan_page_counts(spark, day, folder=str(inbox_dir)),
        intake.scan_page_counts(spark, day),
    )
    intake.intake_all_requests(spark, day, str(tmp_path / "from table"))
    intake.intake_all_requests(
        spark, day, str(tmp_path / "from tree"), folder=str(inbox_dir)
    )
    assert snapshot_outputs(spark, day, tmp_path / "from tree") == snapshot_outputs(
        spark, day, tmp_path / "from table"
    )
    assert read_sent_files(inbox_dir) == {
        file["file_path"]: file["file_bytes"] for file in FILES
    }


def test_verification_restores_modified_published_file(spark, day, tmp_path):
    intake.intake_digital_scans(spark, day, str(tmp_path / "out"))
    published_path = tmp_path / "out/out/r3/2150000001.index"
    published_path.write_bytes(b"HIDDEN")
    assert intake.publish_scan_files(spark, day, str(tmp_path / "out")).count() == 4
    assert published_path.read_bytes() == b"hidden"


def test_records_location_of_every_published_file(spark, tmp_path):
    folders = ["warehouse/x", "../up", "x" * 300, f"{WAREHOUSE}/tables"]
    requests = [request(n, output_path=folder) for n, folder in enumerate(folders)]
    scans = [make_inbox_file(f"in/r{n}/a", "scan", b"%d" % n, n) for n in range(4)]
    data_dir = write_tables(
        tmp_path / "data", intake_requests=requests, inbox_files=scans, **SMALL_LEDGER
    )
    root = tmp_path / "out"
    targets = dict(
        intake.publish_scan_files(spark, data_dir, str(root))
        .select("file_path", "target_path")
        .collect()
    )
    redirects = dict(
        stored(spark, data_dir, root, intake.REDIRECTED_SCANS)
        .select("file_path", "location")
        .collect()
    )
    assert "in/r0/a" not in redirects
    assert read_sent_files(root) == {
        (targets | redirects)[scan["file_path"]]: scan["file_bytes"] for scan in scans
    }


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_manifest_is_not_reprocessed_with_or_without_broadcast_join(
    spark, tmp_path, broadcast_limit
):
    requests = [request(1, send_method="P"), request(2, send_method="P")]
    root = str(tmp_path / "out")
    daily_manifests = [{1: ["A"]}, {1: ["A", "added later"], 2: ["B"]}]
    for n, manifests in enumerate(daily_manifests):
        files = [
            make_inbox_file(
                f"in/r{request_id}",
                "manifest",
                make_csv([["Batch Name"], *zip(names)]),
                request_id,
            )
            for request_id, names in manifests.items()
        ]
        data_dir = write_tables(
            tmp_path / f"day {n}",
            intake_requests=requests,
            inbox_files=files,
            **SMALL_LEDGER,
        )
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
            result = intake.intake_physical_manifests(spark, data_dir, root)
    assert_same_rows(
        result.select("batch_name", "batch_id"), [("A", 70_000_005), ("B", 70_000_006)]
    )


def test_orphaned_rows_do_not_join_to_new_orders_and_parts(spark, tmp_path):
    # Intake will create order 5 and part 21, the IDs that the dangling foreign keys below reference.
    ledger = SMALL_LEDGER | {
        "legacy_parts": [
            *SMALL_LEDGER["legacy_parts"],
            {"idpieces": 20, "orders_idorders": 5, "types_idtypes": 1},
        ],
        "legacy_batches": [
            *SMALL_LEDGER["legacy_batches"],
            {"idbatches": 990_000_001, "parts_idparts": 21, "final_item_count": 1_000},
            {"idbatches": 980_000_001, "parts_idparts": 20, "final_item_count": 500},
        ],
    }
    scans = [make_inbox_file("in/r1/a.pdf", "scan", make_pdf(1), 1)]
    root = str(tmp_path / "out")
    data_dir = write_tables(
        tmp_path / "data", intake_requests=[request(1)], inbox_files=scans, **ledger
    )
    assert_same_rows(
        daily.daily_close(spark, data_dir, root).select("client_id", "total"),
        [(7, 2.5)],
    )
    assert (
        sum(
            line.total or 0
            for line in billing.billing_report(spark, data_dir, root).collect()
        )
        == 2.5
    )
    batches = projects.client_batches(spark, data_dir, root).select("batch_id")
    assert_same_rows(batches, [(70_000_001,), (70_000_004,), (70_000_005,)])
    assert (
        projects.next_batch_id(spark, data_dir, root)
        .where("client_id = 7")
        .first()
        .next_id
        == 70_000_006
    )
    assert [
        stored(spark, data_dir, root, table).count() for table in ("parts", "batches")
    ] == [3, 5]
    detached = stored(spark, data_dir, root, intake.DETACHED_ROWS)
    assert_same_rows(detached, [("parts", 20, 5), ("batches", 990_000_001, 21)])
