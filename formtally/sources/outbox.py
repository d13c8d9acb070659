"""Write files with exact names from the executors: scans for the vendor and CSV deliveries for clients."""

import csv
import hashlib
import io
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    md5,
    octet_length,
    regexp_replace,
    split,
    transform,
    when,
)

from formtally.functions.cells import to_csv_line
from formtally.runtime import pickle_module_by_value, get_parallelism
from formtally.sources.filesystem import ByteReader, map_files, resolve_arrow_path

pickle_module_by_value(__name__)

# Folder under the output root that is reserved for stored tables and temporary files.
WAREHOUSE = "formtally-warehouse"
MAX_NAME_BYTES = 255
READ_CHUNK_BYTES = 1 << 20
FOLDER_CACHE_SIZE = 4096


def sanitize_path(target_path: Column | str) -> Column:
    """Convert a target path to a safe path relative to the output root.

    Paths are untrusted input from operators and clients. Empty and '.' segments are dropped. Segments that allow path
    traversal or are invalid file names are replaced by their MD5 hash, and the reserved warehouse name gets a suffix.
    """

    def sanitize_segment(segment: Column) -> Column:
        is_invalid = (
            (segment == "..")
            | segment.contains("\0")
            | (octet_length(segment) > MAX_NAME_BYTES)
        )
        return when(is_invalid, md5(segment)).otherwise(segment)

    segments = F.filter(split(target_path, "/"), lambda segment: ~segment.isin("", "."))
    return regexp_replace(
        array_join(transform(segments, sanitize_segment), "/"),
        rf"\A{WAREHOUSE}(?=/|\z)",
        "$0-files",
    )


def find_redirected_files(files: DataFrame) -> DataFrame:
    """Return the rows whose ``target_path`` is changed by sanitization, with the actual path in ``location``."""
    return files.withColumn("location", sanitize_path("target_path")).where(
        "location != target_path"
    )


class Outbox:
    """Writes and inspects files under an output root, identified by a ``target_path`` column relative to that root.

    Each file is written under a temporary name and then renamed, so writes are atomic and tasks can safely be
    retried.
    """

    def __init__(self, root: str):
        self.root = root

    def write_files(self, files: DataFrame, read: ByteReader | None = None) -> None:
        """Write the ``file_bytes`` of each row as one file, without a shuffle.

        If ``read`` is given, the rows hold only file references, and the worker loads a few files at a time.
        """
        self._write(
            files.select(
                sanitize_path("target_path").alias("location"),
                "*" if read else "file_bytes",
            ),
            read,
        )

    def write_csv_files(self, df: DataFrame) -> None:
        """Write one CSV file for each target, from its rows' ``cells`` in ``position`` order.

        Lines are formatted and sorted by Spark and streamed out, so a file never has to fit in memory.
        """
        lines = df.select(
            sanitize_path("target_path").alias("location"),
            "position",
            to_csv_line("cells").cast("binary").alias("line"),
        )
        repartitioned = lines.repartition(get_parallelism(df.sparkSession), "location")
        self._write(
            repartitioned.sortWithinPartitions("location", "position").drop("position")
        )

    def unwritten(self, files: DataFrame) -> DataFrame:
        """Return the rows whose target file is missing or does not match ``size_bytes``."""
        inspected = self._inspect(files, _with_sizes, "_found bigint")
        return inspected.where(~col("_found").eqNullSafe(col("size_bytes"))).drop(
            "_found"
        )

    def read_back(self, files: DataFrame) -> DataFrame:
        """Read each target file from storage and add its ``size_bytes`` and ``sha256``."""
        return self._inspect(files, _with_digests, "size_bytes bigint, sha256 string")

    def measure_csv_files(self, files: DataFrame) -> DataFrame:
        """Read each target CSV from storage and add its row and column counts as ``data_rows`` and ``columns``."""
        return self._inspect(files, _with_csv_sizes, "data_rows bigint, columns bigint")

    def _write(self, chunks: DataFrame, read: ByteReader | None = None) -> None:
        map_files(
            chunks, partial(_write_file_chunks, self.root, read or iter), "files bigint"
        ).count()

    def _inspect(self, files: DataFrame, func, added_columns: str) -> DataFrame:
        # Each row costs a round trip to storage, so set the partition count explicitly instead of by input size.
        repartitioned = files.repartition(
            get_parallelism(files.sparkSession), "target_path"
        )
        with_location = repartitioned.withColumn(
            "location", sanitize_path("target_path")
        )
        schema = f"{with_location.schema.toDDL()}, {added_columns}"
        return map_files(with_location, partial(func, self.root), schema).drop(
            "location"
        )


def _write_file_chunks(
    root: str, read: ByteReader, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write consecutive rows with the same location to one file. Expects the location column first, the bytes last."""
    file_system, root_path = resolve_arrow_path(root)
    chunks = (
        (location, content.as_py())
        for batch in read(batches)
        for location, content in zip(batch[0].to_pylist(), batch.columns[-1])
    )
    create_dir_cached = lru_cache(FOLDER_CACHE_SIZE)(file_system.create_dir)
    files_written = 0
    for location, file_chunks in groupby(chunks, key=itemgetter(0)):
        temp_path = f"{root_path}/{WAREHOUSE}/unfinished/{uuid.uuid4().hex}"
        target_path = f"{root_path}/{location}"
        for path in (temp_path, target_path):
            create_dir_cached(posixpath.dirname(path))
        _write_atomically(
            file_system, temp_path, target_path, map(itemgetter(1), file_chunks)
        )
        files_written += 1
    yield pa.record_batch({"files": [files_written]})


def _write_atomically(
    file_system: fs.FileSystem,
    temp_path: str,
    target_path: str,
    chunks: Iterable[bytes],
) -> None:
    try:
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)
        file_system.move(temp_path, target_path)
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise


def _with_sizes(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root_path = resolve_arrow_path(root)
    for batch in batches:
        file_infos = file_system.get_file_info(
            [f"{root_path}/{location}" for location in batch["location"].to_pylist()]
        )
        yield batch.append_column(
            "_found", pa.array([entry.size for entry in file_infos], pa.int64())
        )


def _with_digests(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root_path = resolve_arrow_path(root)
    for batch in batches:
        sizes, digests = [], []
        for location in batch["location"].to_pylist():
            digest = hashlib.sha256()
            with file_system.open_input_file(f"{root_path}/{location}") as stream:
                while chunk := stream.read(min(READ_CHUNK_BYTES, stream.size())):
                    digest.update(chunk)
                sizes.append(stream.tell())
            digests.append(digest.hexdigest())
        with_size = batch.append_column("size_bytes", pa.array(sizes, pa.int64()))
        yield with_size.append_column("sha256", pa.array(digests, pa.string()))


def _with_csv_sizes(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root_path = resolve_arrow_path(root)
    for batch in batches:
        column_counts, row_counts = [], []
        for location in batch["location"].to_pylist():
            with file_system.open_input_file(f"{root_path}/{location}") as stream:
                csv.field_size_limit(max(csv.field_size_limit(), stream.size()))
                reader = csv.reader(io.TextIOWrapper(stream, "utf-8", newline=""))
                column_counts.append(len(next(reader)))
                row_counts.append(sum(1 for _ in reader))
        with_row_count = batch.append_column(
            "data_rows", pa.array(row_counts, pa.int64())
        )
        yield with_row_count.append_column(
            "columns", pa.array(column_counts, pa.int64())
        )
