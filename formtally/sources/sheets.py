"""Read workbooks and CSV files into a single table of text cells, regardless of each file's headers.

Each file is split into one or more *blocks*. A block holds the file's metadata columns, ``headers`` (null if the file
is unreadable), ``first_block`` and a bounded list of data ``rows``, each with its ``row_no`` and ``cells``. This lets
Spark evaluate header-dependent expressions once per block without a join, and keeps files that have no data rows.
"""

import csv
import io
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, posexplode

from formtally.runtime import pickle_module_by_value
from formtally.sources.filesystem import map_files
from formtally.sources.xlsx import read_first_sheet_rows

pickle_module_by_value(__name__)

ROWS_PER_BLOCK = 256
BLOCKS_PER_BATCH = 64
CELLS_PER_BATCH = 20_000
MAX_ROW_NO = 2**31

# A sheet with more rows than this is read in two passes (validate, then stream), so it is never fully in memory.
ROWS_IN_MEMORY = 10_000

Sheet = tuple[list[str], Iterable[tuple[int, list[str]]]]

_BLOCK_COLUMNS = "first_block boolean, headers array<string>, rows array<struct<row_no: bigint, cells: array<string>>>"


def read_workbooks(files: DataFrame) -> DataFrame:
    """Read the first sheet of each workbook into blocks.

    ``row_no`` is the row number in the sheet. Headers come from row 1 and are padded to the width of the widest row.
    """
    return _read_blocks(files, _decode_workbook)


def read_csv_files(files: DataFrame) -> DataFrame:
    """Read each UTF-8 CSV file into blocks. ``row_no`` numbers the data rows from 1."""
    return _read_blocks(files, _decode_csv)


def get_first_blocks(blocks: DataFrame) -> DataFrame:
    """Return one row per file, including unreadable files."""
    return blocks.where("first_block").drop("first_block", "rows")


def explode_rows(blocks: DataFrame) -> DataFrame:
    """Explode blocks into data rows, each with ``row_no``, ``cells`` and the columns of its block."""
    return blocks.select("*", inline("rows")).drop("first_block", "rows")


def explode_non_empty_cells(blocks: DataFrame) -> DataFrame:
    """Return one row per non-empty data cell, with its position and header. Cells past the last header are dropped."""
    cells = explode_rows(blocks).select(
        "file_path", "row_no", "headers", posexplode("cells").alias("at", "text")
    )
    return cells.where("text != '' AND at < size(headers)").selectExpr(
        "file_path",
        "row_no",
        "at + 1L AS col_no",
        "headers[at] AS header",
        "text AS cell_text",
    )


def _read_blocks(files: DataFrame, decode: Callable[[bytes], Sheet]) -> DataFrame:
    schema = f"{files.drop('file_bytes').schema.toDDL()}, {_BLOCK_COLUMNS}"
    return map_files(files, partial(_decode_batches, decode), schema)


def _decode_workbook(content: bytes) -> Sheet:
    """Decode the first sheet, deduplicating by row number and keeping the last occurrence."""
    headers = []
    width = 0
    last_index_by_row = {}
    buffered_rows = []
    for index, (row_no, cells) in enumerate(read_first_sheet_rows(content)):
        if not 0 < row_no < MAX_ROW_NO:
            raise ValueError("row number out of range")
        headers, width, last_index_by_row[row_no] = (
            cells if row_no == 1 else headers,
            max(width, len(cells)),
            index,
        )
        if index <= ROWS_IN_MEMORY:
            buffered_rows.append((row_no, cells))
    rows = enumerate(
        read_first_sheet_rows(content)
        if len(buffered_rows) > ROWS_IN_MEMORY
        else buffered_rows
    )
    data_rows = (
        (row_no, cells)
        for index, (row_no, cells) in rows
        if row_no > 1 and last_index_by_row[row_no] == index
    )
    return headers + [""] * (width - len(headers)), data_rows


def _decode_csv(content: bytes) -> Sheet:
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    reader = csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    return next(reader, []), enumerate(filter(None, reader), start=1)


def _decode_batches(
    decode: Callable[[bytes], Sheet], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode files into blocks, flushing at the block or cell limit because decoded cells take far more memory."""
    for batch in batches:
        files = batch.drop_columns("file_bytes")
        blocks = []
        buffered_cells = 0
        for file_index, content in enumerate(batch["file_bytes"]):
            try:
                headers, rows = decode(content.as_py())
            except MemoryError:
                raise
            except Exception:
                # Corrupt archives and XML raise many exception types, and one bad file must not block the others.
                headers, rows = None, []
            chunks = batched(rows, ROWS_PER_BLOCK)
            for block_index, chunk in enumerate(chain([next(chunks, ())], chunks)):
                blocks.append((file_index, block_index == 0, headers, chunk))
                buffered_cells += len(headers or ()) + sum(
                    len(cells) for _, cells in chunk
                )
                if len(blocks) == BLOCKS_PER_BATCH or buffered_cells >= CELLS_PER_BATCH:
                    yield _to_arrow(files, blocks)
                    blocks, buffered_cells = [], 0
        if blocks:
            yield _to_arrow(files, blocks)


def _to_arrow(files: pa.RecordBatch, blocks: list[tuple]) -> pa.RecordBatch:
    file_indexes, first_block, headers, rows = zip(*blocks)
    string_list_type = pa.list_(pa.string())
    return (
        files.take(list(file_indexes))
        .append_column("first_block", pa.array(first_block))
        .append_column("headers", pa.array(headers, string_list_type))
        .append_column(
            "rows",
            pa.array(
                rows,
                pa.list_(pa.struct({"row_no": pa.int64(), "cells": string_list_type})),
            ),
        )
    )
