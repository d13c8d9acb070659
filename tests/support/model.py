"""Pure-Python reference implementations of the file-based jobs, processing one request and one file at a time."""

import csv
import html
import io
import re
import zipfile
import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass

from formtally.plans.geography_sql import STATE_COUNTIES, ZIP_LOOKUP
from formtally.plans.intake_sql import CHECKED_REQUESTS
from tests.support.tables import read_input_rows, run_sql


def read_inbox_files(data_dir: str, kind: str) -> list[dict]:
    files = (
        file
        for file in read_input_rows(data_dir, "inbox_files")
        if file["file_kind"] == kind
    )
    return sorted(files, key=lambda file: file["file_path"])


def read_batches_by_id(data_dir: str) -> dict[int, dict]:
    return {
        batch["idbatches"]: batch
        for batch in read_input_rows(data_dir, "legacy_batches")
    }


def read_checked_requests(data_dir: str) -> list[dict]:
    return run_sql(
        data_dir, f"WITH {CHECKED_REQUESTS} FROM checked ORDER BY request_id"
    ).to_pylist()


def int64_or_none(value: int) -> int | None:
    return value if -(2**63) <= value < 2**63 else None


def suffix(path: str) -> str:
    name = path.rpartition("/")[2]
    return name[name.rindex(".") :].lower() if "." in name else ""


def parse_declared_page_count(path: str, content: bytes) -> int | None:
    """Return the /Count of the last page tree root. The job counts leaf nodes instead and never reads this value."""
    if suffix(path) != ".pdf" or b"startxref" not in content:
        return None
    for compressed in re.findall(
        rb"/ObjStm.*?stream\r?\n(.*?)endstream", content, re.DOTALL
    ):
        content += zlib.decompressobj().decompress(compressed)
    roots = [
        node
        for node in re.findall(rb"/Type /Pages .*?>>", content)
        if b"/Parent" not in node
    ]
    return int(re.search(rb"/Count (\d+)", roots[-1])[1])


def parse_csv(content: bytes) -> tuple[list[str], list[dict]]:
    try:
        reader = csv.DictReader(
            io.StringIO(content.decode("utf-8-sig"), newline=""), restval=""
        )
        return reader.fieldnames or [], list(reader)
    except UnicodeDecodeError:
        return [], []


def parse_sheet(content: bytes) -> tuple[list[str], dict[int, list[str]]] | None:
    """Parse the first sheet with regexes into headers and data rows keyed by row number. Return None if unreadable."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name.rpartition("/")[2]: archive.read(name).decode()
        for name in archive.namelist()
    }

    def extract_text(xml: str) -> str:
        return (
            html.unescape(re.sub("<[^>]*>", "", xml))
            .replace("_x000B_", "\v")
            .replace("_x000C_", "\f")
        )

    first_sheet_id = re.search(r'r:id="(\w+)"', parts["workbook.xml"])[1]
    sheet_file = re.search(
        rf'Id="{first_sheet_id}"[^>]*/(sheet\d+\.xml)', parts["workbook.xml.rels"]
    )[1]
    shared_strings = list(
        map(
            extract_text,
            re.findall("<si>(.*?)</si>", parts.get("sharedStrings.xml", ""), re.DOTALL),
        )
    )
    cells = defaultdict(dict)
    cell_pattern = r'<c r="([A-Z]+)(\d+)"(?: t="(\w+)")?>(.*?)</c>'
    for letters, row_no, cell_type, xml in re.findall(
        cell_pattern, parts[sheet_file], re.DOTALL
    ):
        value = (
            shared_strings[int(extract_text(xml))]
            if cell_type == "s"
            else extract_text(xml) if cell_type else f"{float(extract_text(xml)):.15g}"
        )
        if value:
            cells[int(row_no)][
                sum(
                    (ord(letter) - 64) * 26**i for i, letter in enumerate(letters[::-1])
                )
            ] = value
    columns = range(1, max(map(max, cells.values()), default=0) + 1)
    rows = {
        row_no: [cells[row_no].get(column, "") for column in columns]
        for row_no in sorted({1, *cells})
    }
    return rows.pop(1), rows


@dataclass
class IntakeItem:
    request: dict
    file: dict
    row_no: int
    batch_id: int | None
    name: str
    pages: int | None
    held: bool = False

    @property
    def padded_id(self) -> str | None:
        return None if self.batch_id is None else f"{self.batch_id:010d}"

    @property
    def scan_name(self) -> str | None:
        return self.padded_id and self.padded_id + suffix(self.file["file_path"])


def simulate_intake(
    data_dir: str, send_methods: str
) -> tuple[list[IntakeItem], list[tuple]]:
    """Return the items for ``send_methods`` with batch IDs assigned, and a summary row for every request."""
    scans = read_inbox_files(data_dir, "scan")
    manifests = read_inbox_files(data_dir, "manifest")
    items, summaries, next_ids = [], [], {}
    for request in read_checked_requests(data_dir):
        if request["reason"] or request["send_method"].upper() not in send_methods:
            summaries.append((request["request_id"], False, None, None, None, None))
            continue
        if is_digital := request["send_method"].upper() == "D":
            entries = [
                (
                    file,
                    0,
                    file["file_path"]
                    .removeprefix(request["input_path"] or "")
                    .removeprefix("/"),
                    parse_declared_page_count(file["file_path"], file["file_bytes"])
                    or 1,
                )
                for file in scans
                if file["request_id"] == request["request_id"]
            ]
        else:
            entries = [
                (file, row_no, row["Batch Name"], None)
                for file in manifests
                if file["request_id"] == request["request_id"]
                for row_no, row in enumerate(parse_csv(file["file_bytes"])[1], start=1)
                if "Batch Name" in row
            ]
        first_id = next_ids.get(request["project_id"], int(request["wide_id"]))
        next_ids[request["project_id"]] = first_id + len(entries)
        items += [
            IntakeItem(
                request, file, row_no, int64_or_none(first_id + offset), name, pages
            )
            for offset, (file, row_no, name, pages) in enumerate(entries)
        ]
        summaries.append(
            (
                request["request_id"],
                True,
                len(entries),
                int64_or_none(first_id),
                int64_or_none(first_id) and int64_or_none(first_id + len(entries) - 1),
                sum(pages for *_, pages in entries) if is_digital else None,
            )
        )
    id_counts = Counter(
        [*read_batches_by_id(data_dir), *(item.batch_id for item in items)]
    )
    for item in items:
        item.held = (
            item.batch_id is None
            or id_counts[item.batch_id] > 1
            or len(item.name) > 100
        )
    return items, summaries


@dataclass
class Workbook:
    file: dict
    status: str
    headers: list[str] | None = None
    rows: dict[int, list[str]] | None = None
    batch_column: str | None = None
    batch_ids: dict[int, int | None] | None = None

    @property
    def path(self) -> str:
        return self.file["file_path"]


def check_workbooks(data_dir: str, known_batch_ids) -> list[Workbook]:
    """Return every workbook with its validation status, sorted by path."""
    return [
        _check_workbook(file, known_batch_ids)
        for file in read_inbox_files(data_dir, "workbook")
    ]


def _check_workbook(file: dict, known_batch_ids) -> Workbook:
    sheet = parse_sheet(file["file_bytes"])
    if sheet is None:
        return Workbook(file, "unreadable")
    headers, rows = sheet
    batch_column = (
        "Batch_ID"
        if "Batch_ID" in headers
        else next((name for name in headers if "batch" in name.lower()), None)
    )
    if batch_column is None:
        return Workbook(file, "no_batch_column", headers, rows)
    id_matches = {
        row_no: re.fullmatch(
            r"([0-9]{1,18})(\.[0-9]+)?",
            dict(zip(headers, cells))[batch_column].strip(" "),
        )
        for row_no, cells in rows.items()
    }
    batch_ids = {
        row_no: match and int(match[1]) for row_no, match in id_matches.items()
    }
    all_known = all(batch_id in known_batch_ids for batch_id in batch_ids.values())
    status = (
        "malformed_batch"
        if None in batch_ids.values()
        else "accepted" if all_known else "unknown_batch"
    )
    return Workbook(file, status, headers, rows, batch_column, batch_ids)


def simulate_bookings(workbooks: list[Workbook]) -> dict[int, tuple[Workbook, int]]:
    """Map each batch ID to the last accepted workbook that contains it and its row count in that workbook."""
    return {
        batch_id: (workbook, count)
        for workbook in workbooks
        if workbook.status == "accepted"
        for batch_id, count in Counter(workbook.batch_ids.values()).items()
    }


class FormChecker:
    """Compute the derived fields and validation flags for one registration record, keyed by header."""

    ROLES = {
        "Current": "CurrentStreetAddress",
        "Mailing": "MailingAddress",
        "Previous": "PreviousStreetAddress",
    }
    DATES = {
        "FullDOB": ("DOBmm", "DOBdd", "DOByy"),
        "FullDateSigned": ("DateSignedmm", "Datesigneddd", "Datesignedyy"),
    }
    PHONES = {
        "FullHomePhone": ("HomeAreaCode", "HomePhone"),
        "FullMobilePhone": ("MobilePhoneAreaCode", "MobilePhone"),
    }
    NEEDED = {
        *(
            name
            for address_type, prefix in ROLES.items()
            for name in (
                f"{address_type}State",
                f"{address_type}Zip",
                f"{prefix}1",
                f"{prefix}2",
            )
        ),
        *(name for fields in DATES.values() for name in fields),
    }

    def __init__(self, data_dir: str):
        self.states = set(run_sql(data_dir, STATE_COUNTIES)["state"].to_pylist()) - {""}
        self.places = {
            (row["zip"], region)
            for row in run_sql(data_dir, ZIP_LOOKUP).to_pylist()
            for region in row["states"] + row["counties"]
        }

    def __call__(self, form: dict[str, str]) -> dict[str, str]:
        def concat_fields(separator: str, *headers: str) -> str:
            return separator.join(
                filter(None, (form[header].strip(" \t\r\n\v\f") for header in headers))
            )

        derived = {
            f"Full{address_type}StreetAddress": concat_fields(
                " ", f"{prefix}1", f"{prefix}2"
            )
            for address_type, prefix in self.ROLES.items()
        }
        for name, fields in self.PHONES.items():
            derived[name] = (
                concat_fields("", *fields) if set(fields) <= set(form) else ""
            )
        for name, fields in self.DATES.items():
            derived[name] = (
                "/".join(map(form.get, fields)) if all(map(form.get, fields)) else ""
            )

        flags = dict.fromkeys(("IC", "CZIC", "CIS"), "")
        for address_type in self.ROLES:
            state = form[f"{address_type}State"].upper()
            zip_code = form[f"{address_type}Zip"]
            flag_names = (
                pattern.format(address_type[0])
                for pattern in ("I{}S", "I{}Z", "E{}S", "{}ZIS")
            )
            flags |= zip(
                flag_names,
                (
                    state != "",
                    zip_code != "",
                    state in self.states,
                    (zip_code, state) in self.places,
                ),
            )
        if "County" in form:
            state = form["CurrentState"].upper()
            county_label = f"{form['County'].upper()} {dict(AK='BOROUGH', LA='PARISH').get(state, 'COUNTY')}, {state}"
            flags |= {
                "IC": form["County"] != "",
                "CZIC": (form["CurrentZip"], county_label) in self.places,
            }
        return derived | {
            name: str(flag) if flags["ICS"] or name == "ICS" else ""
            for name, flag in flags.items()
        }
