"""Helpers for writing small input tables and normalising results for comparison."""

from collections import Counter
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formtally.sources.tables import SCHEMAS

NOON = datetime(2024, 10, 15, 12, tzinfo=UTC)


@cache
def _arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))


def append_rows(data_dir, name: str, rows: list[dict]) -> None:
    """Append ``rows`` to an input table as a new Parquet file. Missing columns default to null."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    # Write to a dotfile, which streaming queries ignore, then rename it so they never read a partial file.
    pq.write_table(
        pa.Table.from_pylist(rows, _arrow_schema(name)), table_dir / ".arriving"
    )
    (table_dir / ".arriving").rename(part_file)


def write_tables(data_dir, files: int = 1, **tables: list[dict]) -> str:
    """Write all input tables, splitting each round-robin across ``files`` files. Omitted tables are written empty."""
    for name in SCHEMAS:
        for file_index in range(files):
            append_rows(data_dir, name, tables.get(name, [])[file_index::files])
    return str(data_dir)


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def _normalise_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalise_value, value))
    if isinstance(value, dict):
        return _normalise_value(list(value.values()))
    return float(f"{value:.12g}") if isinstance(value, float) else value


def to_multiset(rows: DataFrame | pa.Table | list) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return Counter(
        map(_normalise_value, rows.to_pylist() if isinstance(rows, pa.Table) else rows)
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = actual - expected
    missing = expected - actual
    assert (
        not unexpected and not missing
    ), f"surplus: {list(unexpected)[:3]}\nmissing: {list(missing)[:3]}"


def make_inbox_file(
    path: str, kind: str, content: bytes, request_id: int | None = None, **columns
) -> dict:
    return {
        "file_path": path,
        "file_kind": kind,
        "file_bytes": content,
        "request_id": request_id,
        "modified_at": NOON,
    } | columns


def request(request_id: int, **overrides) -> dict:
    """Build a valid digital intake request for a new order from client 7 in ``SMALL_LEDGER``."""
    return {
        "request_id": request_id,
        "requested_at": NOON,
        "client_id": 7,
        "order_id": 0,
        "type_id": 1,
        "state": "il",
        "rush": "y",
        "van": "N",
        "vf_match": "n",
        "quad": "Y",
        "send_method": "D",
        "input_path": f"in/r{request_id}",
        "output_path": f"out/r{request_id}",
    } | overrides


def make_record(record_id: int, **cells) -> dict:
    return {
        "record_id": record_id,
        "source_file": "a.csv",
        "row_no": record_id,
        "sent_at": NOON,
    } | cells
