"""Versioned table store with atomic multi-table commits.

Every write goes to a new directory. A numbered JSON manifest in ``versions/`` lists the directories that make up each
table and is published with an atomic rename. Readers use the latest version, so they never see partial writes from a
failed job. Files are never overwritten or deleted. Jobs that write different tables can run concurrently.

Tables that receive updates are stored as plain Parquet partitioned by key range, and an update rewrites only the
affected partitions.
"""

import json
import math
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from formtally.operators.joins import deduplicate_by_id
from formtally.runtime import (
    ActionPool,
    resolve_hadoop_path,
    materialize,
    get_parallelism,
)
from formtally.sources.tables import empty_table

# Number of consecutive integer keys colocated in one partition, since a delivery mostly references adjacent ids.
KEYS_PER_RANGE = 1024
_PARTITION_COLUMN = "key_ranges"

# Key ranges cause more task skew than individual keys, so the usual task count is multiplied by this factor.
RANGE_TASKS_FACTOR = 2

FOLDERS_PER_VERSION = 64

_CSV_OPTIONS = {
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
FILE_FORMATS = {
    "parquet": {"format": "parquet"},
    "csv": {"format": "csv", "header": True, **_CSV_OPTIONS},
    "bare_csv": {
        "format": "csv",
        "nullValue": r"\N",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        **_CSV_OPTIONS,
    },
}


class ConcurrentWriteError(RuntimeError):
    """Raised when a commit conflicts with changes that another job made after this job's snapshot."""


class TableStore:
    """A snapshot of the tables under a root directory, as of the last open, refresh or commit by this instance.

    ``seeds`` provides the initial contents of tables that have not been written yet.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seeds: Mapping[str, Callable[[], DataFrame]] | None = None,
    ):
        self.spark = spark
        self.root = root
        self._seeds = seeds or {}
        self._state = {"version": 0, "tables": {}, "marks": {}}
        self.refresh()

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"] or name in self._seeds

    @property
    def marks(self) -> dict[str, int]:
        """Progress markers that were committed along with the tables."""
        return dict(self._state["marks"])

    def refresh(self) -> None:
        """Load the latest version. Version numbers are contiguous, so a binary search avoids listing them all."""
        current_version, step = self._state["version"], 1

        def is_missing(version: int) -> bool:
            file_system, manifest_path = self._version_file(version)
            return not file_system.exists(manifest_path)

        while not is_missing(current_version + step):
            step *= 2
        if offset := bisect_left(
            range(current_version + 1, current_version + step), True, key=is_missing
        ):
            self._state = self._read_version(current_version + offset)

    def folders(self) -> dict[str, list[str]]:
        """Return the active directories by table. Any others belong to earlier versions or to failed jobs."""
        return {
            name: [f"{self.root}/{folder}" for folder in self._folders_of(name, entry)]
            for name, entry in self._state["tables"].items()
        }

    def read(self, name: str, default_schema: str | None = None) -> DataFrame:
        """Read a table. If it does not exist yet and ``default_schema`` is given, return an empty DataFrame."""
        entry = self._state["tables"].get(name)
        if entry is None:
            if name in self._seeds:
                return self._seeds[name]()
            if default_schema is None:
                raise KeyError(f"No table {name} in {self.root}")
            return empty_table(self.spark, default_schema)
        return self._load(entry, self._folders_of(name, entry))

    def matching(
        self, name: str, keys_df: DataFrame, default_schema: str | None = None
    ) -> DataFrame:
        """Return the rows matching the single-column ``keys_df``, pruning partitions by key where possible."""
        [key], entry = keys_df.columns, self._state["tables"].get(name, {})
        if name not in self:
            return self.read(name, default_schema)
        partition_ids, min_key, max_key = _get_partitions_and_key_bounds(
            keys_df, entry.get("partitions", 1)
        )
        if entry.get("key") == key:
            df = self._load(
                entry,
                _filter_partition_folders(self._folders_of(name, entry), partition_ids),
            )
        else:
            df = self.read(name)
        in_range_df = df.where(col(key).between(min_key, max_key))
        return in_range_df.join(keys_df.distinct(), key, "left_semi").select(
            *df.columns
        )

    def not_yet_in(self, name: str, df: DataFrame, key_columns: list[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table. This anti join makes reruns idempotent."""
        return (
            df.join(self.read(name).select(*key_columns), key_columns, "left_anti")
            if name in self
            else df
        )

    def replace(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored result."""
        with self.transaction() as txn:
            txn.replace(name, df, file_format)
        return self.read(name)

    @contextmanager
    def transaction(
        self, marks: Mapping[str, int] | None = None
    ) -> Iterator["Transaction"]:
        """Open a transaction whose writes run concurrently and commit atomically once all have succeeded."""
        with ActionPool(self.spark) as pool:
            txn = Transaction(self, pool)
            yield txn
            entries = {name: future.result() for name, future in txn.writes.items()}
        self._commit(entries, txn.appended, dict(marks or {}))

    def _folders_of(self, name: str, entry: dict) -> list[str]:
        folders = entry["folders"]
        while "earlier" in entry:
            entry = self._read_version(entry["earlier"])["tables"][name]
            folders = entry["folders"] + folders
        return folders

    def _load(self, entry: dict, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        if not folders:
            return empty_table(self.spark, schema.toNullable().toDDL())
        paths = [f"{self.root}/{folder}" for folder in folders]
        return self.spark.read.load(
            paths, schema=schema, **FILE_FORMATS[entry["format"]]
        )

    def _version_file(self, version: int):
        return resolve_hadoop_path(
            self.spark, f"{self.root}/versions/{version:010d}.json"
        )

    def _read_version(self, version: int) -> dict:
        file_system, manifest_path = self._version_file(version)
        stream = file_system.open(manifest_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _commit(
        self, entries: dict[str, dict], appended: set[str], marks: dict[str, int]
    ) -> None:
        """Commit the writes on top of the latest version. Entries for ``appended`` tables list only new directories.

        Appends to a partitioned table do not conflict with updates to its other rows. Other tables are single-writer.
        """
        snapshot = self._state
        while True:
            self.refresh()
            tables = self._state["tables"]
            conflicts = [
                mark
                for mark in marks
                if self.marks.get(mark) != snapshot["marks"].get(mark)
            ]
            for name, entry in entries.items():
                same_layout = "key" in entry and entry["partitions"] == tables.get(
                    name, {}
                ).get("partitions")
                if tables.get(name) != snapshot["tables"].get(name) and not (
                    name in appended and same_layout
                ):
                    conflicts.append(name)
            if conflicts:
                raise ConcurrentWriteError(
                    f"Another job has changed {', '.join(conflicts)} in {self.root}."
                )
            updates = entries | {
                name: self._extended(name, entries[name]["folders"])
                for name in appended
            }
            state = {
                "version": self._state["version"] + 1,
                "tables": tables | updates,
                "marks": self.marks | marks,
            }
            if self._publish(state):
                self._state = state
                return

    def _extended(self, name: str, folders: list[str]) -> dict:
        """Return the entry with ``folders`` appended. Long lists are referenced by version to keep manifests small."""
        entry = self._state["tables"][name]
        if len(entry["folders"]) < FOLDERS_PER_VERSION * entry.get("partitions", 1):
            return entry | {"folders": entry["folders"] + folders}
        return entry | {"folders": folders, "earlier": self._state["version"]}

    def _publish(self, state: dict) -> bool:
        file_system, manifest_path = self._version_file(state["version"])
        temp_path = manifest_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(state).encode())
        finally:
            stream.close()
        return not file_system.exists(manifest_path) and file_system.rename(
            temp_path, manifest_path
        )


class Transaction:
    """The writes in one commit, at most one per table. Each starts immediately and runs in the background."""

    def __init__(self, store: TableStore, pool: ActionPool):
        self._store = store
        self._tables = store._state["tables"]
        self._pool = pool
        self.writes: dict[str, Future] = {}
        self.appended: set[str] = set()

    def replace(self, name: str, df: DataFrame, file_format: str = "parquet") -> None:
        """Overwrite the table with ``df``."""
        self._start(
            name,
            self._save,
            df,
            {"schema": df.schema.jsonValue(), "format": file_format},
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows without checking for duplicates. The caller must ensure that they are new."""
        if name in self._tables:
            self._start(name, self._save, df, self._tables[name])
            self.appended.add(name)
        else:
            self.replace(
                name,
                self._store.read(name).unionByName(df) if name in self._store else df,
            )

    def append_new(self, name: str, df: DataFrame, key_columns: list[str]) -> None:
        """Append only the rows whose key is not already in the table."""
        self.append(name, self._store.not_yet_in(name, df, key_columns))

    def upsert(
        self, name: str, df: DataFrame, key: str, drop_copies: bool = False
    ) -> None:
        """Upsert ``df`` by ``key``, replacing matching rows and inserting the rest.

        With ``drop_copies``, ``df`` is deduplicated by key. This needs no extra shuffle,
        but all duplicates of a key are processed by a single task.
        """
        df = materialize(df) if name in self._store else df
        self.exchange(name, df.select(key), df, drop_copies)

    def exchange(
        self, name: str, keys_df: DataFrame, df: DataFrame, drop_copies: bool = False
    ) -> None:
        """Delete the rows matching the single-column ``keys_df`` and insert ``df``."""
        self._start(name, self._exchange, keys_df, df, drop_copies)

    def read(self, name: str) -> DataFrame:
        """Read a table written by this transaction, including uncommitted changes. Blocks until the write finishes."""
        entry = self.writes[name].result()
        existing_folders = (
            self._store._folders_of(name, self._tables[name])
            if name in self.appended
            else []
        )
        return self._store._load(entry, existing_folders + entry["folders"])

    def _start(self, name: str, write_fn: Callable[..., dict], *args) -> None:
        if name in self.writes:
            raise ValueError(f"Table {name} is written twice in one transaction.")
        self.writes[name] = self._pool.submit(write_fn, name, *args)

    def _exchange(
        self, name: str, keys_df: DataFrame, df: DataFrame, drop_copies: bool
    ) -> dict:
        store, [key], entry, unaffected = (
            self._store,
            keys_df.columns,
            self._tables.get(name, {}),
            [],
        )
        if entry.get("key") == key:
            folders = store._folders_of(name, entry)
            affected = _filter_partition_folders(
                folders, _get_partitions_and_key_bounds(keys_df, entry["partitions"])[0]
            )
            existing_df = store._load(entry, affected)
            unaffected = sorted(set(folders) - set(affected))
        else:
            existing_df = store.read(name) if name in store else df.limit(0)
            layout = {"key": key, "partitions": get_parallelism(store.spark)}
            entry = {
                "schema": existing_df.schema.jsonValue(),
                "format": "parquet",
                **layout,
            }
        retained_df = existing_df.join(keys_df, key, "left_anti")
        if not drop_copies:
            new_entry = self._save(name, retained_df.unionByName(df), entry)
            return new_entry | {"folders": unaffected + new_entry["folders"]}
        # Write existing rows separately so that Spark can still split oversized partitions.
        rewritten = (
            self._save(name, retained_df, entry)["folders"] if name in store else []
        )
        new_entry = self._save(name, df, entry, drop_copies)
        return new_entry | {"folders": unaffected + rewritten + new_entry["folders"]}

    def _save(
        self, name: str, df: DataFrame, entry: dict, drop_copies: bool = False
    ) -> dict:
        """Write ``df`` with the format and layout in ``entry``, and return an entry listing only new directories."""
        columns = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(entry["schema"])
        }
        if dict(df.dtypes) != columns:
            raise ValueError(
                f"Table {name} has the columns {columns}, not {dict(df.dtypes)}."
            )
        folder = (
            f"{name}/{self._store._state['version'] + 1:010d}-{uuid.uuid4().hex[:12]}"
        )
        path = f"{self._store.root}/{folder}"
        new_entry = {prop: entry[prop] for prop in entry.keys() - {"earlier"}}
        if "key" not in entry:
            df.select(*columns).write.save(path, **FILE_FORMATS[entry["format"]])
            return new_entry | {"folders": [folder]}
        with_partition_df = df.select(
            *columns, _partition_expr(df, entry["key"], entry["partitions"])
        )
        if drop_copies:
            shuffled_df = _repartition_and_deduplicate(
                with_partition_df, entry["key"], entry["partitions"]
            )
        else:
            shuffled_df = with_partition_df.hint("rebalance", _PARTITION_COLUMN)
        shuffled_df.sortWithinPartitions(
            _PARTITION_COLUMN, entry["key"]
        ).write.partitionBy(_PARTITION_COLUMN).parquet(path)
        file_system, hadoop_path = resolve_hadoop_path(self._store.spark, path)
        children = (
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        )
        return new_entry | {
            "folders": [
                f"{folder}/{child}"
                for child in children
                if child.startswith(_PARTITION_COLUMN)
            ]
        }


def _partition_expr(df: DataFrame, key: str, num_partitions: int) -> Column:
    key_range = (
        expr(f"{key} DIV {KEYS_PER_RANGE}")
        if dict(df.dtypes)[key] == "bigint"
        else col(key)
    )
    return pmod(xxhash64(key_range), lit(num_partitions)).alias(_PARTITION_COLUMN)


def _repartition_and_deduplicate(
    df: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Deduplicate by key. The task count is a multiple of ``num_partitions``, so no task spans table partitions."""
    num_tasks = num_partitions * math.ceil(
        RANGE_TASKS_FACTOR * get_parallelism(df.sparkSession) / num_partitions
    )
    shuffled_df = df.withColumn(
        "_task", _partition_expr(df, key, num_tasks).cast("int")
    ).repartitionById(num_tasks, "_task")
    # This column order lets the deduplication and the write share a single sort.
    return deduplicate_by_id(shuffled_df, _PARTITION_COLUMN, key, "_task").drop("_task")


def _get_partitions_and_key_bounds(keys_df: DataFrame, num_partitions: int) -> tuple:
    """Return the partition ids of the keys, the minimum key and the maximum key."""
    [key] = keys_df.columns
    return keys_df.agg(
        collect_set(_partition_expr(keys_df, key, num_partitions)),
        F.min(key),
        F.max(key),
    ).first()


def _filter_partition_folders(
    folders: list[str], partition_ids: list[int]
) -> list[str]:
    partition_values = set(map(str, partition_ids))
    return [
        folder for folder in folders if folder.rpartition("=")[2] in partition_values
    ]
