"""Read incoming files from either the ``inbox_files`` table or a folder tree."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple, Protocol
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    explode,
    expr,
    lit,
    max_by,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    when,
)

from formtally.functions.batches import file_extension
from formtally.functions.values import null_to_false
from formtally.operators.joins import lookup_join
from formtally.runtime import (
    estimate_size_bytes,
    fits_broadcast,
    resolve_hadoop_path,
    materialize,
    pickle_module_by_value,
    get_parallelism,
)
from formtally.sources.filesystem import ByteReader, map_files, resolve_arrow_path
from formtally.sources.tables import read_table

pickle_module_by_value(__name__)

EXTENSION_BY_KIND = {"workbook": "xlsx", "records": "csv"}

# Spark's minimum input split size. A file table too small to give every core a split is repartitioned instead.
SMALLEST_SPLIT_BYTES = 4 << 20

# In a folder tree, operators mark a workbook as holding registrations by placing it under a folder with this name.
REGISTRATIONS_FOLDER = "registrations"

FILES_PER_READ_BATCH = 32
ENTRIES_PER_BATCH = 10_000

# The ``_metadata`` fields that locate a row: its Parquet file, its split and its row index within the file.
_ROW_POSITION_FIELDS = ("file_path", "file_block_start", "row_index")


def open_inbox(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> "Inbox":
    """Open an inbox backed by ``folder`` if given, otherwise by the file table in ``data_dir``."""
    if folder is None:
        return TableInbox(read_table(spark, data_dir, "inbox_files"))
    return FolderInbox(
        spark, folder, partial(read_table, spark, data_dir, "intake_requests")
    )


class FileSelection(NamedTuple):
    """Selected files. If ``rows`` has no ``file_bytes`` column yet, ``read`` loads it inside a task."""

    rows: DataFrame
    read: ByteReader | None = None

    def with_bytes(self) -> DataFrame:
        """Return the rows with their ``file_bytes``."""
        if self.read is None:
            return self.rows
        return map_files(
            self.rows,
            self.read,
            f"{self.rows.drop('place').schema.toDDL()}, file_bytes binary",
        )


class Inbox(Protocol):
    """A source of incoming files."""

    def files(
        self, kind: str, only: DataFrame | None = None, done: DataFrame | None = None
    ) -> DataFrame:
        """Return files of one kind ('scan', 'manifest', 'workbook' or 'records') with the ``inbox_files`` schema.

        ``only`` is inner-joined on ``file_path``, which filters the files and adds its other columns. ``done`` is
        anti-joined on all of its columns to exclude matching files.
        """
        return self.locate(kind, only, done).with_bytes()

    def locate(
        self, kind: str, only: DataFrame | None = None, done: DataFrame | None = None
    ) -> FileSelection:
        """Select files as ``files`` does, but let the caller's UDF read them to avoid a second worker per task."""


class TableInbox(Inbox):
    """Inbox backed by a Parquet table with one row per file. The bytes of a large table are never shuffled.

    Files are filtered on their metadata columns. A small selection is broadcast-joined to the scan; a large one is
    partitioned by input split, and each task reads only its selected rows.
    """

    def __init__(self, table: DataFrame):
        self._table = table

    def locate(
        self, kind: str, only: DataFrame | None = None, done: DataFrame | None = None
    ) -> FileSelection:
        files = self._table.where(col("file_kind") == kind)
        if only is not None or done is not None:
            position = struct(
                *(
                    col("_metadata")[field].alias(field)
                    for field in _ROW_POSITION_FIELDS
                )
            ).alias("place")
            selected = materialize(
                _filter_listing(
                    files.select("*", position).drop("file_bytes"), only, done
                )
            )
            if not fits_broadcast(selected):
                return _locate_in_table(selected)
            files = files.select("file_path", "file_bytes").join(
                broadcast(selected.drop("place")), "file_path"
            )
        cores = files.sparkSession.sparkContext.defaultParallelism
        is_small = estimate_size_bytes(self._table) < cores * SMALLEST_SPLIT_BYTES
        return FileSelection(
            files.repartition(cores, "file_path") if is_small else files
        )


class FolderInbox(Inbox):
    """Inbox backed by a folder tree, with paths relative to its root. Bytes are read last to avoid shuffling them.

    Workbooks and records are identified by extension. For intake, a file belongs to the request whose ``input_path``
    is its longest path prefix: it is a manifest if that request is for paper batches, and otherwise a scan. A
    workbook's ``vr_answer`` is 'y' if it is anywhere under a folder named ``registrations``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, read_requests: Callable[[], DataFrame]
    ):
        self._root = resolve_hadoop_path(spark, folder)[1].toString()
        self._listing = list_files_recursive(spark, self._root)
        self._read_requests = read_requests

    def locate(
        self, kind: str, only: DataFrame | None = None, done: DataFrame | None = None
    ) -> FileSelection:
        if kind in EXTENSION_BY_KIND:
            selected = self._listing.where(
                file_extension("file_path") == EXTENSION_BY_KIND[kind]
            )
            selected = selected.withColumn("request_id", lit(None).cast("bigint"))
        else:
            files_with_request = _with_request(self._listing, self._read_requests())
            selected = files_with_request.where(col("on_paper") == (kind == "manifest"))
        is_registration = col("file_path").rlike(f"(^|/){REGISTRATIONS_FOLDER}/")
        files = selected.select(
            "file_path",
            lit(kind).alias("file_kind"),
            "request_id",
            when(is_registration, "y").alias("vr_answer"),
            "modified_at",
        )
        return _locate_in_folder(_filter_listing(files, only, done), self._root)


def _filter_listing(
    listing: DataFrame, only: DataFrame | None, done: DataFrame | None
) -> DataFrame:
    listing = listing if done is None else listing.join(done, done.columns, "left_anti")
    return listing if only is None else listing.join(only, "file_path")


def _locate_in_table(listing: DataFrame) -> FileSelection:
    """Partition file table rows by input split. The reader replaces each row position (``place``) with its bytes."""
    splits = listing.repartition(
        get_parallelism(listing.sparkSession),
        "place.file_path",
        "place.file_block_start",
    )
    return FileSelection(splits.sortWithinPartitions("place"), _read_bytes_by_position)


def with_file_bytes(listing: DataFrame, root: str) -> DataFrame:
    """Add ``file_bytes`` for each file in ``listing``, resolving paths against ``root``."""
    return _locate_in_folder(listing, root).with_bytes()


def _locate_in_folder(listing: DataFrame, root: str) -> FileSelection:
    # Set the partition count explicitly because a listing is tiny compared with the files it references.
    repartitioned = listing.repartition(
        get_parallelism(listing.sparkSession), "file_path"
    )
    return FileSelection(repartitioned, partial(_read_file_bytes, root))


def list_files_recursive(spark: SparkSession, root: str) -> DataFrame:
    """List the ``file_path`` and ``modified_at`` of every file under ``root``, breadth-first on the executors.

    Spark's built-in binaryFile source is not used because it skips empty files and names that start with '.' or '_',
    and every file that a client sends must get a batch id.
    """
    schema = "file_path string, is_folder boolean, modified_at timestamp"
    folders = spark.sql("SELECT '' AS file_path")
    files_by_level = []
    while not folders.isEmpty():
        repartitioned = folders.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
        entries = materialize(
            repartitioned.mapInArrow(partial(_list_folders, root), schema)
        )
        files_by_level.append(entries.where(~col("is_folder")).drop("is_folder"))
        folders = entries.where("is_folder").select(
            concat("file_path", lit("/")).alias("file_path")
        )
    return reduce(DataFrame.union, files_by_level)


def _with_request(listing: DataFrame, requests: DataFrame) -> DataFrame:
    """Match files to requests by longest ``input_path`` prefix, using the latest request for each path."""
    latest_requests = requests.groupBy(
        regexp_replace("input_path", r"/+\z", "").alias("prefix")
    ).agg(
        F.max(
            struct("request_id", col("send_method").isin("P", "p").alias("on_paper"))
        ).alias("request")
    )
    depths = listing.withColumn(
        "depth", explode(sequence(lit(1), size(split("file_path", "/"))))
    )
    prefixes = depths.withColumn(
        "prefix", expr("substring_index(file_path, '/', depth)")
    )
    longest_match = max_by("request", when(col("request").isNotNull(), col("depth")))
    return (
        lookup_join(prefixes, latest_requests, ["prefix"])
        .groupBy(*listing.columns)
        .agg(
            longest_match["request_id"].alias("request_id"),
            null_to_false(longest_match["on_paper"]).alias("on_paper"),
        )
    )


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root_path = resolve_arrow_path(root)
    for batch in batches:
        for folder in batch["file_path"].to_pylist():
            file_infos = file_system.get_file_info(
                fs.FileSelector(f"{root_path}/{folder}")
            )
            valid_entries = (
                entry
                for entry in file_infos
                if entry.type in (fs.FileType.File, fs.FileType.Directory)
            )
            for entries in batched(valid_entries, ENTRIES_PER_BATCH):
                yield pa.record_batch(
                    {
                        "file_path": pa.array(
                            [folder + entry.base_name for entry in entries], pa.string()
                        ),
                        "is_folder": pa.array(
                            [not entry.is_file for entry in entries], pa.bool_()
                        ),
                        "modified_at": pa.array(
                            [entry.mtime for entry in entries],
                            pa.timestamp("us", "UTC"),
                        ),
                    }
                )


def _read_file_bytes(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root_path = resolve_arrow_path(root)
    for batch in batches:
        for index, path in enumerate(batch["file_path"].to_pylist()):
            with file_system.open_input_file(f"{root_path}/{path}") as stream:
                yield batch.slice(index, 1).append_column(
                    "file_bytes", pa.array([stream.read()], pa.binary())
                )


def _read_bytes_by_position(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    selected_rows = (
        (
            position["file_path"],
            position["row_index"],
            batch.slice(index, 1).drop_columns("place"),
        )
        for batch in batches
        for index, position in enumerate(batch["place"].to_pylist())
    )
    for source_uri, rows in groupby(selected_rows, itemgetter(0)):
        file_system, path = resolve_arrow_path(unquote(source_uri))
        with pq.ParquetFile(
            path, filesystem=file_system, buffer_size=1 << 20, pre_buffer=False
        ) as parquet_file:
            yield from map(
                pa.concat_batches,
                batched(_read_selected_rows(parquet_file, rows), FILES_PER_READ_BATCH),
            )


def _read_selected_rows(
    parquet_file: pq.ParquetFile, selected_rows: Iterable[tuple]
) -> Iterator[pa.RecordBatch]:
    """Stream only the row groups that contain ``selected_rows``, which must be sorted by ascending row index."""
    group, group_end, contents = -1, 0, iter(())
    for _, row_index, row in selected_rows:
        while row_index >= group_end:
            group += 1
            contents = enumerate(_iter_row_group_bytes(parquet_file, group), group_end)
            group_end += parquet_file.metadata.row_group(group).num_rows
        content = next(content for index, content in contents if index == row_index)
        yield row.append_column("file_bytes", pa.array([content.as_py()], pa.binary()))


def _iter_row_group_bytes(
    parquet_file: pq.ParquetFile, group: int
) -> Iterator[pa.Scalar]:
    for batch in parquet_file.iter_batches(
        FILES_PER_READ_BATCH, [group], ["file_bytes"], use_threads=False
    ):
        yield from batch[0]
        # Arrow's allocator would otherwise retain previously read pages, several times the memory actually in use.
        pa.default_memory_pool().release_unused()
