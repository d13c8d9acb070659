"""Small adversarial versions of all input tables: synthetic data dense in nulls, duplicates, collisions and extremes."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from formtally.layouts import VENDOR_COLUMNS, VENDOR_HEADERS, column_of
from tests.support.files import (
    make_csv,
    make_compressed_pdf,
    make_page_objects,
    make_pdf,
    make_workbook,
)
from tests.support.tables import make_inbox_file

MAX_ID = 2**63 - 1
LARGE_CLIENT_ID = 10**13
LONG_STRING = "é" * 256

GEO_FILES = {
    ("county", None): [
        "XX,00,000,Header County",
        "IL,17,031,Cook County,H1",
        "in,18,089,Lake County",
        "LA,22,071,Orleans Parish",
        "",
        "AK,02,068,Denali Borough",
        "VA,51,760,Richmond city",
        "TX,48,001",
        "NM,35,013,Old Name County",
        "NM,35,013,Doña Ana County",
        "WY,1,7032,Renamed County",
        "IL,17,032,Kane County",
        ",99,001,Nowhere County",
    ],
    ("crosswalk", date(2024, 9, 20)): [
        "ZIP,CODE",
        "00001,18089",
        "00002,17031",
        "00003,22071",
        "00009,17031",
    ],
    ("crosswalk", date(2024, 10, 1)): ["ZIP,CODE"],
    ("crosswalk", date(2024, 10, 5)): [
        "00008,17031",
        "00001,17031,0.5",
        "00002,17031",
        "00002,18089",
        "00002,17032",
        "00001,17031",
        "00003,22071",
        "00004,02068",
        "00005,51760",
        "00006,35013",
        "00007,00000",
        ",17031",
        "00010",
        "00003,99001",
    ],
    ("crosswalk", None): ["ZIP,CODE", "00011,17031"],
}


def geo_lines() -> list[dict]:
    return [
        {
            "geo_file": geo_file,
            "release_date": release_date,
            "line_no": line_no,
            "line_text": text,
        }
        for (geo_file, release_date), lines in GEO_FILES.items()
        for line_no, text in enumerate(lines, start=1)
    ]


class _RandomDataGenerator(random.Random):
    def pick(self, *values):
        """Return None (6%), the first value (29%) or a uniform choice from ``values``."""
        draw = self.random()
        return (
            None if draw < 0.06 else values[0] if draw < 0.35 else self.choice(values)
        )

    def day(self) -> date | None:
        return self.pick(
            *(
                date(2024, 11, 1) + timedelta(days)
                for days in (0, 1, -1, -9, -40, -160, -170, -200)
            )
        )

    def moment(self) -> datetime:
        offset = timedelta(
            days=self.choice((-12, -10, 0, 1, 5)), seconds=self.choice((-1, 0, 7200))
        )
        return datetime(2024, 9, 30, tzinfo=UTC) + offset

    def changed(self) -> dict:
        return {"added_date": self.day(), "modified_date": self.day()}

    def place(self, street_column: str) -> dict:
        return {
            street_column: self.pick("1 Elm St", "2 Oak St", "", LONG_STRING),
            "city": self.pick("Ayr", "ayr"),
            "state": self.pick("IL"),
            "zip": self.pick("00001", "00001", "00001", "9" * 33),
        }

    def flag(self) -> int | None:
        return self.pick(0, 1, 1, 2, -1)


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    ledger = _generate_ledger(rng)
    batch_ids = [
        row["idbatches"]
        for row in ledger["legacy_batches"]
        if 0 < row["idbatches"] < 10**18
    ]
    requests = _generate_requests(rng, ledger)
    records = _generate_records(rng, batch_ids)
    return ledger | {
        "geo_lines": geo_lines(),
        "intake_requests": requests + rng.sample(requests, 8),
        "keyed_records": records + rng.choices(records, k=30) + records[:1] * 20,
        "inbox_files": _generate_files(rng, requests, records, batch_ids),
    }


def _generate_ledger(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    client_ids = [*range(1, 15), -3, LARGE_CLIENT_ID]

    def make_contact_link() -> dict | None:
        return rng.pick(
            {
                "contacts_idcontacts": rng.pick(rng.randrange(1, 90)),
                "contact_order": rng.pick(1, 2),
            }
        )

    batch_ids = {
        block * 10**7 + rng.randrange(12)
        for block in (0, 1, 1, 2, 3, 5, 8)
        for _ in range(14)
    } | {-5}
    tables = {
        "legacy_contacts": [
            {
                "idcontacts": n,
                "contact_name": rng.pick("Ana", "Bo", "Cy", "Di", "", LONG_STRING),
                "fax": rng.pick("1", "2"),
                "email": rng.pick("a@x.example", "A@x.example", "b@x.example", ""),
            }
            | rng.changed()
            for n in range(1, 31)
        ],
        "legacy_billables": [
            {
                "idtable1": n,
                "contacts_idcontacts": rng.pick(*range(1, 34)),
                "tax_status": rng.pick("charity"),
                "billable_org": rng.pick("Fund", "fund", "League", "", f"Org {n}"),
            }
            | rng.place("billing_address")
            | rng.changed()
            for n in range(1, 41)
        ],
        "legacy_clients": [
            {
                "idclients": n,
                "org_name": rng.pick("Union", "union", f"Client {n}"),
                "added_date": rng.moment(),
                "modified_date": rng.pick(rng.moment()),
                "contact_links": rng.pick(
                    [make_contact_link()] * 2,
                    [],
                    [make_contact_link(), make_contact_link()],
                ),
            }
            | rng.place("shipping_address")
            for n in client_ids
        ],
        "legacy_projects": [
            {
                "idprojects": n,
                "clients_idclients": rng.pick(*range(1, 11), 99),
                "start_date": rng.day(),
                "billable_idtable1": rng.pick(rng.randrange(1, 44)),
                "notes": rng.pick("", "two\nlines", LONG_STRING),
                "estimated_item_count": rng.pick(100, 0, -4, 7),
            }
            | rng.changed()
            for n in range(1, 19)
        ],
        "legacy_types": [
            {
                "idtypes": n,
                "projects_idprojects": rng.pick(n % 20),
                "type_name": rng.pick("Card", "card", "Petition"),
                "cost_rate": rng.pick(*map(Decimal, ("0.25", "0.00", "99.99"))),
                "unit_cost": rng.pick(*map(Decimal, ("0.125", "0.130", "99.999"))),
            }
            for n in range(1, 41)
        ],
        "legacy_orders": [
            {
                "idorders": n,
                "projects_idprojects": rng.pick(18, *range(1, 20)),
                "order_date": rng.day(),
                "digital": rng.flag(),
                "bill_date": rng.day(),
                "paid_date": rng.pick(None, rng.day()),
            }
            for n in range(1, 41)
        ],
        "legacy_parts": [
            {
                "idpieces": n,
                "orders_idorders": rng.pick(*range(1, 46)),
                "types_idtypes": rng.pick(*range(1, 43)),
                "state": rng.pick("IL", "il", "Ill", "😀😀"),
                "item_count": rng.pick(0, 5),
                "extras": rng.pick("", LONG_STRING),
            }
            | {
                flag: rng.flag()
                for flag in (
                    "rush",
                    "van",
                    "quad",
                    "vf_match",
                    "destroy_files",
                    "return_files",
                )
            }
            for n in range(1, 51)
        ],
        "legacy_batches": [
            {
                "idbatches": n,
                "parts_idparts": rng.pick(*range(1, 58)),
                "client_filename": rng.pick("a", "b", "x" * 101),
                "vendor_filename": rng.pick(f"{n}.pdf", f"{n}.TIF", str(n)),
                "submission_date": rng.day(),
                "original_filename": rng.pick(f'Box "{n}", top', ""),
                "initial_item_count": rng.pick(10, 20, 1, 0),
                "final_item_count": rng.pick(10, 0, 5, 40, None),
                "processed_date": rng.day(),
                "return_date": rng.day(),
            }
            for n in sorted(batch_ids)
        ],
    }
    # Projects whose batch IDs overflow immediately, are negative, overflow midway, or collide with another project's.
    edge_cases = (
        (-1, LARGE_CLIENT_ID, None),
        (-2, -3, None),
        (-3, 11, MAX_ID - 2),
        (-4, 12, 129_999_999),
        (-5, 13, None),
    )
    for n, client_id, max_batch_id in edge_cases:
        tables["legacy_projects"].append(
            {"idprojects": n, "clients_idclients": client_id}
        )
        tables["legacy_types"].append(
            {"idtypes": n, "projects_idprojects": n, "cost_rate": Decimal("0.10")}
        )
        if max_batch_id:
            tables["legacy_orders"].append({"idorders": n, "projects_idprojects": n})
            tables["legacy_parts"].append(
                {"idpieces": n, "orders_idorders": n, "types_idtypes": n}
            )
            tables["legacy_batches"].append(
                {"idbatches": max_batch_id, "parts_idparts": n}
            )
    return tables


def _generate_requests(
    rng: _RandomDataGenerator, ledger: dict[str, list[dict]]
) -> list[dict]:
    project_by_client = {
        row["clients_idclients"]: row["idprojects"] for row in ledger["legacy_projects"]
    }
    requests = []
    for n, client_id in enumerate([*project_by_client] * 6, start=1):
        order_ids, type_ids = (
            [
                row[key]
                for row in ledger[table]
                if row["projects_idprojects"] == project_by_client[client_id]
            ]
            for table, key in (
                ("legacy_orders", "idorders"),
                ("legacy_types", "idtypes"),
            )
        )
        request = {
            "request_id": n,
            "requested_at": rng.pick(rng.moment()),
            "client_id": client_id,
            "order_id": rng.choice([0, *order_ids]),
            "type_id": rng.choice(type_ids or [1]),
            "state": rng.choice(("il", "", "AK")),
            "send_method": rng.choice("DDdPp"),
            "input_path": rng.pick(f"in/r{n}", f"in/r{n}/", "", "elsewhere"),
            "output_path": rng.pick(
                f"out/r{n}",
                f"out/r{n}//",
                "",
                "/",
                "out",
                "shared.csv",
                "../up",
                "formtally-warehouse/tables",
            ),
        } | {flag: rng.choice("YyNn") for flag in ("rush", "van", "vf_match", "quad")}
        if rng.random() < 0.2:
            invalid_values = {
                "order_id": 41,
                "type_id": 42,
                "state": "Ill",
                "van": " Y",
                "quad": "yes",
                "send_method": "X",
            }
            field = rng.choice(list(invalid_values))
            request[field] = rng.choice((invalid_values[field], None))
        requests.append(request)
    return requests


def _generate_records(rng: _RandomDataGenerator, batch_ids: list[int]) -> list[dict]:
    zips = (
        "00001",
        "00002",
        "00003",
        "00004",
        "00005",
        "00006",
        "00007",
        "00009",
        "00001-1234",
        "",
        " ",
    )
    states = ("IL", "il", "IN", "LA", "ak", "VA", "NM", "WY", "ZZ", "", " ")
    streets = ("1 Elm St", " 1 ELM ST ", "2 Oak St", "\t3 Ash St\r\n", "\xa0x", "")
    records = []
    for n in rng.sample(range(-20, 5000), 400):
        batch_id = rng.pick(*batch_ids[:25], 77)
        defaults = {column: rng.pick("", "7") for column in VENDOR_COLUMNS}
        records.append(
            defaults
            | {
                "record_id": n,
                "row_no": 1,
                "source_file": rng.choice(
                    ("b.csv", "B.csv", "é.csv", "😀.csv", "Ａ.csv")
                ),
                "sent_at": rng.pick(rng.moment()),
                "qc_i": rng.pick("K1", "k1", ""),
                "batch_id": rng.pick(
                    str(batch_id).zfill(10),
                    f" {batch_id}.90 ",
                    str(batch_id),
                    f"{batch_id}.",
                    f"{batch_id}\n",
                    "1" * 19,
                    "٣",
                ),
                "firstname": rng.pick(
                    "Ana",
                    " ANA ",
                    "Anna",
                    "Añna",
                    "Nana",
                    "A",
                    "Ana Li",
                    "",
                    f"Solo{n}",
                ),
                "lastname": rng.pick(
                    "Li", "li ", "Lii", "Il", "😀i", "Li Li", " ", LONG_STRING
                ),
                "dobmm": rng.pick("1", "01", "2", "1 "),
                "dobdd": rng.pick("2", "02", "0002"),
                "dobyy": rng.pick("1990", "90", "1990", "01990", ""),
                "license": rng.pick("", "", " ", f"X{n // 60}", f" x{n // 60}"),
                "emailaddress": rng.pick(
                    "",
                    "n/a",
                    "None@x.example",
                    f"{n // 45}@x.example",
                    f"{n // 45}@X.example ",
                ),
                "county": rng.pick(
                    "Cook",
                    "cook",
                    "Lake",
                    "Orleans",
                    "Denali",
                    "Richmond",
                    "Doña Ana",
                    "Cook County",
                    "",
                ),
                "badimage": rng.pick("", "Y", "y", "N", "yes"),
                "homephone": rng.pick(" 555-0100\x0b", "\f"),
                "currentstreetaddress1": rng.pick(*streets),
                "previousstreetaddress1": rng.pick(*streets),
                "currentstreetaddress2": rng.pick("", " #4\n"),
            }
            | {
                f"{address_type}zip": rng.pick(*zips)
                for address_type in ("current", "mailing", "previous")
            }
            | {
                f"{address_type}state": rng.pick(*states)
                for address_type in ("current", "mailing", "previous")
            }
        )
    return records


def _generate_files(
    rng: _RandomDataGenerator,
    requests: list[dict],
    records: list[dict],
    batch_ids: list[int],
) -> list[dict]:
    files = {}

    def add_file(path: str, kind: str, content: bytes, **columns) -> None:
        files[path] = make_inbox_file(
            path, kind, content, modified_at=rng.moment(), **columns
        )

    # The truncated contents and mismatched file extensions are intentional.
    scans = (
        make_pdf(3),
        make_pdf(1),
        make_compressed_pdf(make_page_objects(5)),
        make_pdf(4)[:60],
        b"",
        b"II*\0",
    )
    scan_names = (
        "a.pdf",
        "B.PDF",
        ".hidden",
        "v1.2/plain",
        "sub/é.tif",
        "end.",
        "😀.pdf",
        "Ａ.gz",
        "x" * 101 + ".pdf",
    )
    manifests = (
        b"\xef\xbb\xbf"
        + make_csv(
            [["Batch Name"], ["Zed"], ["O'Hara"], [], ['Tray "B",\ntop'], [""], ["Zed"]]
        ),
        make_csv(
            [
                ["Batch Name", "Shelf", "Batch Name"],
                ["left", "1", "right", "surplus"],
                ["short"],
                ["", "", "x" * 101],
            ]
        ),
        make_csv([["Batch Name"]]),
        make_csv([["batch name"], ["lost"]]),
        b"Batch Name\n\xff\n",
        b"",
    )
    for request_id in [*(row["request_id"] for row in requests), 999, None]:
        for name in rng.sample(scan_names, rng.choice((0, 1, 2, 4))):
            add_file(
                f"in/r{request_id}/{name}",
                "scan",
                rng.choice(scans),
                request_id=request_id,
            )
        for manifest_no in range(rng.choice((0, 1, 1, 2))):
            add_file(
                f"in/r{request_id}/list{manifest_no}.csv",
                "manifest",
                rng.choice(manifests),
                request_id=request_id,
            )

    def make_form_rows(batch_values: list) -> list[list]:
        headers = rng.choice(
            (
                [*VENDOR_HEADERS],
                [
                    *reversed(VENDOR_HEADERS),
                    "Language",
                    "ECS",
                    "FullDOB",
                    "Batch_Name",
                    "County",
                    "Language",
                ],
                [
                    header
                    for header in VENDOR_HEADERS
                    if header not in ("County", "HomePhone")
                ],
                [header for header in VENDOR_HEADERS if header != "CurrentState"],
                ["First", "BATCH #", "my batch", "BATCH #"],
                ["First", "Last"],
            )
        )
        return [headers] + [
            [
                (
                    rng.choice(batch_values)
                    if header in ("Batch_ID", "BATCH #")
                    else row.get(column_of(header), f"v{i}")
                )
                for i, header in enumerate(headers)
            ]
            + rng.choice(([], [], [None, 2.5]))
            for row in rng.sample(records, rng.choice((0, 3, 6)))
        ]

    for n in range(40):
        known_ids = rng.sample(batch_ids[:6], 2)
        rows = make_form_rows(
            [
                known_ids[0],
                f"{known_ids[1]}.0",
                *rng.choice(([], [], [], [77], ["junk", None], [130_000_001])),
            ]
        )
        content = make_workbook(rows[:2] + [[]] + rows[2:])
        add_file(
            f"returns/{n}.xlsx",
            "workbook",
            content if n else content[:200],
            vr_answer=rng.pick("y", "Y", "n", "yes"),
        )
    for n in range(16):
        rows = make_form_rows(batch_ids)
        add_file(
            f"checks/{n}.csv",
            "records",
            make_csv(rows + [rows[-1][:16]]) if n else b"\xff",
        )
    return list(files.values())
