"""Read the cells of an XLSX workbook's first sheet as text."""

import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator
from decimal import Decimal
from functools import cache
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from formtally.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

MAX_COLUMNS = 16_384
READ_BYTES = 1 << 14

# XLSX escape sequence for characters that XML cannot represent, such as _x000D_ for a carriage return.
_ESCAPED_CHARACTER = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")


def read_first_sheet_rows(content: bytes) -> Iterator[tuple[int, list[str]]]:
    """Yield the row number and cells of each non-empty row in the first sheet by tab order.

    Cells run from column A to the row's last value. Raises if the bytes are not a workbook.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_path = next(
            path
            for kind, path in _read_relationships(archive, "").values()
            if kind == "officeDocument"
        )
        relationships = _read_relationships(archive, workbook_path)
        sheets = (
            relationships[
                next(value for name, value in sheet.items() if name.endswith("}id"))
            ]
            for sheet in _iter_children(archive, workbook_path, "{*}sheets")
        )
        sheet_path = next(path for kind, path in sheets if kind == "worksheet")
        shared_strings = [
            _extract_text(item)
            for kind, path in relationships.values()
            if kind == "sharedStrings"
            for item in _iter_children(archive, path)
        ]
        row_no, get_column_number = 0, cache(_column_number)
        for row in _iter_children(archive, sheet_path, "{*}sheetData"):
            row_no = int(row.get("r", row_no + 1))
            if cells := _parse_cells(row, shared_strings, get_column_number):
                yield row_no, cells


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return the type and target archive path of each relationship of ``part``, keyed by relationship id."""
    folder, name = posixpath.split(part)
    return {
        relationship.get("Id"): (
            posixpath.basename(relationship.get("Type")),
            posixpath.normpath(
                posixpath.join(folder, relationship.get("Target"))
            ).lstrip("/"),
        )
        for relationship in _iter_children(
            archive, posixpath.join(folder, "_rels", f"{name}.rels")
        )
    }


def _iter_children(
    archive: zipfile.ZipFile, path: str, container: str = "."
) -> Iterator[Element]:
    """Stream the children of an XML part's root, or of a ``container`` below it, without loading the whole part."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(path) as stream:
        while chunk := stream.read(READ_BYTES):
            parser.feed(chunk)
            for parent in document.findall(f"*/{container}"):
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.findall(f"*/{container}/*")


def _parse_cells(
    row: Element, shared_strings: list[str], get_column_number: Callable[[str], int]
) -> list[str]:
    namespace = row.tag.removesuffix("row")
    values, column, value_tag = {}, 0, namespace + "v"
    for cell in row.findall(namespace + "c"):
        reference = cell.get("r")
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(value_tag)
        column = (
            get_column_number(reference.rstrip("0123456789"))
            if reference
            else column + 1
        )
        if cell_type == "inlineStr":
            text = "".join(map(_extract_text, cell.findall(namespace + "is")))
        elif not raw_value:
            continue
        elif cell_type == "s":
            text = shared_strings[int(raw_value)]
        elif cell_type == "b":
            text = "1" if raw_value in ("1", "true") else "0"
        else:
            text = format_number(raw_value) if cell_type == "n" else raw_value
        if text:
            values[column] = text
    return [values.get(number, "") for number in range(1, max(values, default=0) + 1)]


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + int(letter, 36) - 9
    if not 0 < number <= MAX_COLUMNS:
        raise ValueError(f"no such column: {letters}")
    return number


def _extract_text(item: Element) -> str:
    """Return the plain text or concatenated rich text runs, excluding phonetic hints."""
    namespace = item.tag[: item.tag.find("}") + 1]
    text = item.findtext(namespace + "t", "")
    for run in item.findall(namespace + "r"):
        text += run.findtext(namespace + "t", "")
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def format_number(raw_value: str) -> str:
    """Format integers as plain digits and other numbers as their shortest decimal, without scientific notation."""
    if raw_value.lstrip("-").isdigit():
        return str(int(raw_value))
    return format(Decimal(repr(float(raw_value) + 0.0)).normalize(), "f")
