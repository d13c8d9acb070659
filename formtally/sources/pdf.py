"""Count pages in PDF scans. Only the cross-references and the page tree are parsed, never the page contents."""

import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, when

from formtally.functions.batches import file_extension
from formtally.runtime import pickle_module_by_value
from formtally.sources.filesystem import ByteReader, map_files

pickle_module_by_value(__name__)

_OBJECT_START = re.compile(rb"\s*(\d+)\s+\d+\s+obj")
_DELIMITER = re.compile(rb"\(|%[^\r\n]*|(?<![/\w])(?:stream\r?\n|startxref)|endobj|\Z")
_INSIDE_STRING = re.compile(rb"\\.|[()]", re.DOTALL)
_REFERENCE = re.compile(rb"(\d+)\s+\d+\s+R")
_XREF_TABLE = re.compile(rb"\s*xref([\s\dnf]*)trailer")
_XREF_LINE = re.compile(rb"(\d+)\s+\d+[ \t]*([nf]?)")


def with_page_counts(files: DataFrame, read: ByteReader | None = None) -> DataFrame:
    """Replace ``file_bytes`` with ``extension``, ``size_bytes``, ``pages`` and ``status``.

    The status is 'counted', 'unreadable', or 'other' for a file without a .pdf extension; the last two count as one
    page. Bytes are processed in the task that reads them, and only PDF bytes are sent to Python. If ``read`` is given,
    the rows hold only file references, and the Python worker loads the bytes itself.
    """
    with_extension = files.withColumn("extension", file_extension("file_path"))
    is_pdf = col("extension").eqNullSafe("pdf")
    if read is None:
        with_size = with_extension.withColumn(
            "size_bytes", octet_length("file_bytes").cast("bigint")
        )
        with_pdf_bytes = with_size.withColumn(
            "file_bytes", when(is_pdf, col("file_bytes"))
        )
        with_pages = map_files(
            with_pdf_bytes,
            _count_pages_in_batches,
            f"{with_size.drop('file_bytes').schema.toDDL()}, pages bigint",
        )
    else:
        schema = f"{with_extension.drop('place').schema.toDDL()}, size_bytes bigint, pages bigint"
        with_pages = map_files(
            with_extension, partial(_read_and_count_pages, read), schema
        )
    status = (
        when(~is_pdf, "other")
        .when(col("pages").isNull(), "unreadable")
        .otherwise("counted")
    )
    return with_pages.withColumns(
        {"status": status, "pages": coalesce("pages", lit(1))}
    )


def _count_pages_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        page_counts = [
            count_pages(content.as_py()) if content.is_valid else None
            for content in batch["file_bytes"]
        ]
        yield batch.drop_columns("file_bytes").append_column(
            "pages", pa.array(page_counts, pa.int64())
        )


def _read_and_count_pages(
    read: ByteReader, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in read(batches):
        contents, extensions = (
            batch["file_bytes"].to_pylist(),
            batch["extension"].to_pylist(),
        )
        page_counts = [
            count_pages(content) if ext == "pdf" else None
            for content, ext in zip(contents, extensions)
        ]
        with_size = batch.drop_columns("file_bytes").append_column(
            "size_bytes", pa.array(map(len, contents), pa.int64())
        )
        yield with_size.append_column("pages", pa.array(page_counts, pa.int64()))


def count_pages(content: bytes) -> int | None:
    """Count the leaves in the latest revision's page tree, or return None if the tree cannot be read."""
    try:
        document = _PdfDocument(content[content.index(b"%PDF-") :])
        stack, visited, page_count = (
            [_parse_int(document.body(document.catalog), b"Pages")],
            set(),
            0,
        )
        while stack:
            obj_num = stack.pop()
            kids = re.search(rb"/Kids\s*(?:(\[[^\]]*\])|(\d+))", document.body(obj_num))
            if kids is None:
                page_count += 1
            elif obj_num in visited:
                return None
            else:
                visited.add(obj_num)
                stack.extend(
                    map(int, _REFERENCE.findall(kids[1] or document.body(int(kids[2]))))
                )
        return page_count
    except (ValueError, LookupError, TypeError, OverflowError, zlib.error):
        return None


class _PdfDocument:
    """Resolves the latest version of each object by following the cross-reference sections back from the end."""

    def __init__(self, content: bytes):
        self.content = content
        self.catalog = None
        self._places: dict[int, tuple[int, int]] = {}
        self._unpacked: dict[int, dict[int, bytes]] = {}
        stack = [int(content[content.rindex(b"startxref") :].split()[1])]
        visited = set()
        while stack:
            offset = stack.pop()
            if offset is not None and offset not in visited:
                visited.add(offset)
                trailer = self._read_table(offset) or self._read_packed_table(offset)
                self.catalog = self.catalog or _parse_int(trailer, b"Root")
                stack += [_parse_int(trailer, b"Prev"), _parse_int(trailer, b"XRefStm")]

    def body(self, obj_num: int) -> bytes:
        """Return an object's text, read from a file offset (xref entry type 1) or an object stream (type 2)."""
        entry_type, location = self._places[obj_num]
        if entry_type == 1:
            match = _OBJECT_START.match(self.content, location)
            if match is None or int(match[1]) != obj_num:
                raise ValueError(f"object {obj_num} is not at its offset")
            return _scan_object_text(self.content, match.end())[0]
        if location not in self._unpacked:
            header, data = self._stream(self._places[location][1])
            first_offset = _parse_int(header, b"First")
            index = list(map(int, data[:first_offset].split()))
            bounds = [first_offset + offset for offset in index[1::2]] + [len(data)]
            self._unpacked[location] = {
                member: data[bounds[n] : bounds[n + 1]]
                for n, member in enumerate(index[::2])
            }
        return _scan_object_text(self._unpacked[location][obj_num], 0)[0]

    def _read_table(self, offset: int) -> bytes | None:
        table = _XREF_TABLE.match(self.content, offset)
        if table is None:
            return None
        obj_num = 0
        for value, usage_flag in _XREF_LINE.findall(table[1]):
            if usage_flag == b"n":
                self._places.setdefault(obj_num, (1, int(value)))
            obj_num = obj_num + 1 if usage_flag else int(value)
        return _scan_object_text(self.content, table.end())[0]

    def _read_packed_table(self, offset: int) -> bytes:
        header, data = self._stream(offset)
        type_width, location_width, last_width = _parse_int_array(header, b"W")
        subsections = _parse_int_array(header, b"Index") or [
            0,
            _parse_int(header, b"Size"),
        ]
        obj_nums = (
            n
            for first, count in zip(subsections[::2], subsections[1::2])
            for n in range(first, first + count)
        )
        for obj_num, pos in zip(
            obj_nums, range(0, len(data), type_width + location_width + last_width)
        ):
            entry_type = (
                int.from_bytes(data[pos : pos + type_width]) if type_width else 1
            )
            if entry_type:
                location = int.from_bytes(
                    data[pos + type_width : pos + type_width + location_width]
                )
                self._places.setdefault(obj_num, (entry_type, location))
        return header

    def _stream(self, offset: int) -> tuple[bytes, bytes]:
        header, start = _scan_object_text(self.content, offset)
        data = self.content[start : self.content.index(b"endstream", start)]
        if b"/FlateDecode" in header:
            data = zlib.decompressobj().decompress(data)
        if (_parse_int(header, b"Predictor") or 1) >= 10:
            data = _decode_png_predictor(data, _parse_int(header, b"Columns") or 1)
        return header, data


def _scan_object_text(content: bytes, start: int) -> tuple[bytes, int]:
    """Return the text up to the object's end or stream, with strings and comments removed, and the end offset."""
    parts = []
    while True:
        delimiter = _DELIMITER.search(content, start)
        parts.append(content[start : delimiter.start()])
        start = delimiter.end()
        if delimiter[0] == b"(":
            depth = 1
            for token in _INSIDE_STRING.finditer(content, start):
                depth += (token[0] == b"(") - (token[0] == b")")
                start = token.end()
                if depth == 0:
                    break
        elif not delimiter[0].startswith(b"%"):
            return b" ".join(parts), start


def _decode_png_predictor(data: bytes, columns: int) -> bytes:
    """Decode PNG-filtered rows, each a filter type byte followed by deltas from the predicted values."""
    rows = [bytes(min(columns, len(data)))]
    for filter_type, *deltas in batched(data, columns + 1):
        row, left, upper_left = bytearray(), 0, 0
        for delta, above in zip(deltas, rows[-1], strict=True):
            mean = (left + above) // 2
            predicted = (
                _paeth_predictor(left, above, upper_left)
                if filter_type == 4
                else (0, left, above, mean)[filter_type]
            )
            left = (predicted + delta) % 256
            upper_left = above
            row.append(left)
        rows.append(row)
    return b"".join(rows[1:])


def _paeth_predictor(left: int, above: int, upper_left: int) -> int:
    return min(
        left,
        above,
        upper_left,
        key=lambda neighbour: abs(left + above - upper_left - neighbour),
    )


def _parse_int(text: bytes, key: bytes) -> int | None:
    match = re.search(rb"/%b\s+(\d+)" % key, text)
    return int(match[1]) if match else None


def _parse_int_array(text: bytes, key: bytes) -> list[int]:
    match = re.search(rb"/%b\s*\[([\d\s]*)\]" % key, text)
    return list(map(int, match[1].split())) if match else []
