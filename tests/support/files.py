"""Builders for small PDF, workbook and CSV files. All content is synthetic test data."""

import csv
import io
import zipfile
import zlib
from xml.sax.saxutils import escape

SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINK_NAMESPACE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_NAMESPACE = "http://schemas.openxmlformats.org/package/2006/relationships"
CONTROL_CHARACTERS = {"\r": "&#13;", "\v": "_x000B_", "\f": "_x000C_"}


def make_page_objects(page_count: int) -> dict[int, bytes]:
    """Build a PDF catalog (object 1) and a flat page tree (object 2)."""
    page_ids = range(10, 10 + page_count)
    tree = b"<< /Type /Pages /Count %d /Kids [%b] >>" % (
        page_count,
        b" ".join(b"%d 0 R" % page_id for page_id in page_ids),
    )
    leaves = dict.fromkeys(page_ids, b"<< /Type /Page /Parent 2 0 R >>")
    return {1: b"<< /Type /Catalog /Pages 2 0 R >>", 2: tree} | leaves


def make_pdf_revision(objects: dict[int, bytes], earlier: bytes = b"") -> bytes:
    """Build a PDF with a classic cross-reference table, or append an incremental update to ``earlier``."""
    content = earlier or b"%PDF-1.4\n"
    xref_table = b"xref\n0 1\n0000000000 65535 f \n"
    for object_id, body in objects.items():
        xref_table += b"%d 1\n%010d 00000 n \n" % (object_id, len(content))
        content += b"%d 0 obj\n%b\nendobj\n" % (object_id, body)
    prev_entry = b"/Prev " + earlier.split()[-2] if earlier else b""
    return (
        content
        + xref_table
        + b"trailer\n<< /Root 1 0 R %b >>\nstartxref\n%d\n%%%%EOF\n"
        % (prev_entry, len(content))
    )


def make_pdf(page_count: int) -> bytes:
    return make_pdf_revision(make_page_objects(page_count))


def apply_png_filter(filter_type: int, row: bytes, previous_row: bytes) -> bytes:
    """Encode a row with one of the five PNG filters."""
    encoded = [filter_type]
    for value, a, b, c in zip(row, b"\0" + row, previous_row, b"\0" + previous_row):
        pa = abs(b - c)
        pb = abs(a - c)
        pc = abs(a + b - 2 * c)
        paeth = a if pa <= pb and pa <= pc else b if pb <= pc else c
        encoded.append((value - (0, a, b, (a + b) // 2, paeth)[filter_type]) % 256)
    return bytes(encoded)


def make_compressed_pdf(objects: dict[int, bytes], filter_type: int = 2) -> bytes:
    """Build a PDF with a compressed object stream and a compressed cross-reference stream using a PNG predictor."""

    def make_stream(object_id: int, entries: bytes, data: bytes) -> bytes:
        compressed = zlib.compress(data)
        header = b"%d 0 obj\n<<%b/Filter/FlateDecode/Length %d>>" % (
            object_id,
            entries,
            len(compressed),
        )
        return header + b"stream\r\n" + compressed + b"\r\nendstream\rendobj\r"

    index, bodies = b"", b""
    for object_id, body in objects.items():
        index += b"%d %d " % (object_id, len(bodies))
        bodies += body + b" "
    file_header = b"%PDF-1.6\r"
    content = file_header + make_stream(
        900, b"/Type/ObjStm/N %d/First %d" % (len(objects), len(index)), index + bodies
    )
    xref_entries = {
        object_id: b"\2" + (900).to_bytes(2) + bytes([i])
        for i, object_id in enumerate(objects)
    }
    xref_entries[900] = b"\1" + len(file_header).to_bytes(2) + b"\0"
    rows, previous_row = b"", bytes(4)
    for entry in xref_entries.values():
        rows += apply_png_filter(filter_type, entry, previous_row)
        previous_row = entry
    subsections = b" ".join(b"%d 1" % object_id for object_id in xref_entries)
    xref_header = (
        b"/Type/XRef/Root 1 0 R/Size 902/W[1 2 1]/Index[%b]/DecodeParms<</Columns 4/Predictor 12>>"
        % subsections
    )
    return (
        content
        + make_stream(901, xref_header, rows)
        + b"startxref\r%d\r%%%%EOF" % len(content)
    )


def make_workbook_from_xml(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build a two-sheet workbook whose first sheet is stored as ``sheet2.xml``."""

    def make_relationships(*targets: tuple[str, str]) -> str:
        elements = "".join(
            f'<Relationship Id="r{n}" Type="{LINK_NAMESPACE}/{kind}" Target="{target}"/>'
            for n, (kind, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{PACKAGE_NAMESPACE}">{elements}</Relationships>'

    def make_sheet(rows: str) -> str:
        return f'<worksheet xmlns="{SHEET_NAMESPACE}"><sheetData>{rows}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": make_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{SHEET_NAMESPACE}" xmlns:r="{LINK_NAMESPACE}"><sheets>'
        '<sheet name="Data" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": make_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": make_sheet(
            '<row r="2"><c r="A2"><v>404</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": make_sheet(rows_xml),
        "xl/sharedStrings.xml": f'<sst xmlns="{SHEET_NAMESPACE}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_workbook(rows: list[list]) -> bytes:
    """Build a workbook with ``rows`` in its first sheet, using inline strings and numeric cells and omitting None."""

    def make_cell(row_no: int, index: int, value) -> str:
        cell_ref = f"{chr(64 + index // 26) if index >= 26 else ''}{chr(65 + index % 26)}{row_no}"
        if isinstance(value, str):
            return f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value, CONTROL_CHARACTERS)}</t></is></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    return make_workbook_from_xml(
        "".join(
            f'<row r="{row_no}">{"".join(make_cell(row_no, *item) for item in enumerate(row))}</row>'
            for row_no, row in enumerate(rows, start=1)
        )
    )


def make_csv(rows: list[list]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue().encode()


def read_csv(path) -> list[list[str]]:
    with open(path, encoding="utf-8", newline="") as file:
        return list(csv.reader(file))
