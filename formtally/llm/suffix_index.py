"""An incremental corpus index that finds long matches for each new batch using LSM-style levels of suffix arrays.

A *level* is the sparse suffix array of one or more batches: the suffixes sampled by ``suffixes``, sorted by head and
aggregated into one row per head with a count. Levels are bucketed Parquet tables, so Spark can merge-scan and compact
them bucket by bucket without a shuffle. Levels of similar size are merged, so both the number of levels and the number
of times each suffix is rewritten are logarithmic.
"""

import json
import uuid
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, first, lit, struct, when, zeroifnull

from formtally.llm.frames import (
    DOC_KEY_TYPE,
    doc_key,
    freeing_shuffles,
    map_batches,
    stored,
    text_or_empty,
)
from formtally.llm.suffixes import sample_suffixes
from formtally.runtime import (
    resolve_hadoop_path,
    new_scratch_path,
    scratch_scope,
    get_parallelism,
)

# The two newest levels are merged unless the older one is larger by more than this factor.
LEVEL_GROWTH_FACTOR = 1.5

_LOCATION_SCHEMA = (
    f"doc {DOC_KEY_TYPE}, start bigint, length int, lead int, digest bigint"
)
_SUFFIX_SCHEMA = f"head binary, {_LOCATION_SCHEMA}"
_LEVEL_SCHEMA = f"head binary, count bigint, place struct<{_LOCATION_SCHEMA}>"
_STATE_SCHEMA = "window int, buckets int, levels array<struct<table: string, size: bigint>>, matches array<string>"


class IndexLevel(NamedTuple):
    """A table with one row per ``head``: its suffix ``count`` and, if that is 1, the suffix's location (``place``)."""

    table: str
    size: int


class SuffixIndex:
    """An incremental index of substrings of ``window`` bytes.

    If ``folder`` is given, the index is persistent and a later job resumes after the last committed batch. Otherwise
    it is kept in the shared scratch directory until the application exits. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, window: int, folder: str | None = None):
        self._spark = spark
        self._folder = folder or new_scratch_path(spark, "suffix-index")
        self._file_system, index_path = resolve_hadoop_path(spark, self._folder)
        self._own_tables: set[str] = set()
        self.window = window
        self._buckets = get_parallelism(spark)
        self.levels = []
        self._matches = []
        if folder is None:
            self._file_system.mkdirs(index_path)
            self._file_system.deleteOnExit(index_path)
        elif self._file_system.exists(index_path.suffix("/states")):
            self._resume()

    def add(self, batch_df: DataFrame) -> DataFrame:
        """Index a batch of documents and return the suffixes that share their head with another for the first time.

        This covers suffixes from this batch and previously unmatched ones from earlier batches. Each row has ``head``
        and ``doc``, plus its stretch's ``start``, ``length``, ``digest`` and ``lead`` (bytes before the suffix).
        """
        texts_df = batch_df.select(doc_key(), text_or_empty().cast("binary"))
        matches_table = f"matches_{uuid.uuid4().hex}"
        with scratch_scope(), freeing_shuffles(self._spark):
            suffixes_df = stored(
                map_batches(
                    texts_df, partial(sample_suffixes, self.window), _SUFFIX_SCHEMA
                )
            )
            locations_df = suffixes_df.select(
                "head",
                lit(1).alias("count"),
                struct(suffixes_df.columns[1:]).alias("place"),
            )
            levels = [*self.levels, self._write_level(_aggregate_by_head(locations_df))]
            self._merge_scan(self.read_level(levels[-1]), suffixes_df).write.parquet(
                f"{self._folder}/{matches_table}"
            )
        while (
            len(levels) > 1 and levels[-2].size <= LEVEL_GROWTH_FACTOR * levels[-1].size
        ):
            levels[-2:] = [self._merge(*map(self.read_level, levels[-2:]))]
        self._commit(levels, [*self._matches, matches_table])
        return self._read_matches([matches_table])

    def matches(self) -> DataFrame:
        """Return all matches produced by ``add`` so far, including those from earlier jobs."""
        return self._read_matches(self._matches)

    def read_level(self, level: IndexLevel) -> DataFrame:
        """Read a level. Bucketing requires a catalog table, so the level is registered temporarily to open it."""
        self._spark.sql(
            f"""CREATE TABLE {level.table} ({_LEVEL_SCHEMA}) USING parquet
                CLUSTERED BY (head) SORTED BY (head) INTO {self._buckets} BUCKETS LOCATION :folder""",
            {"folder": f"{self._folder}/{level.table}"},
        )
        level_df = self._spark.table(level.table)
        self._spark.sql(f"DROP TABLE {level.table}")
        return level_df

    def _merge_scan(self, new_level_df: DataFrame, suffixes_df: DataFrame) -> DataFrame:
        """Find newly matched suffixes. The final anti-join is on location, which unlike ``head`` is never skewed."""
        scans = (
            self.read_level(level).join(new_level_df.hint("merge"), "head", "left_semi")
            for level in self.levels
        )
        existing_df = (
            stored(_aggregate_by_head(reduce(DataFrame.union, scans)))
            if self.levels
            else new_level_df.limit(0)
        )
        unmatched_df = (
            new_level_df.where("count = 1")
            .join(existing_df, "head", "left_anti")
            .select("place.doc", "place.start")
        )
        newly_matched_df = existing_df.where("count = 1").select("head", "place.*")
        return suffixes_df.join(
            unmatched_df, ["doc", "start"], "left_anti"
        ).unionByName(newly_matched_df)

    def _merge(self, older_df: DataFrame, newer_df: DataFrame) -> IndexLevel:
        joined_df = older_df.join(
            newer_df.toDF("head", "new_count", "new_place").hint("merge"),
            "head",
            "full",
        )
        count = zeroifnull("count") + zeroifnull("new_count")
        location = when(count == 1, coalesce("place", "new_place"))
        return self._write_level(
            joined_df.select("head", count.alias("count"), location.alias("place"))
        )

    def _write_level(self, level_df: DataFrame) -> IndexLevel:
        table = f"level_{uuid.uuid4().hex}"
        path = f"{self._folder}/{table}"
        self._own_tables.add(table)
        level_df.write.bucketBy(self._buckets, "head").sortBy("head").saveAsTable(
            table, "parquet", path=path
        )
        self._spark.sql(f"DROP TABLE {table}")
        return IndexLevel(
            table, self._spark.read.schema(_LEVEL_SCHEMA).parquet(path).count()
        )

    def _read_matches(self, tables: list[str]) -> DataFrame:
        return self._spark.read.schema(_SUFFIX_SCHEMA).parquet(
            *(f"{self._folder}/{table}" for table in tables)
        )

    def _commit(self, levels: list[IndexLevel], match_tables: list[str]) -> None:
        """Persist the new state, then delete levels superseded by compaction, but only those this instance wrote."""
        state = json.dumps(
            {
                "window": self.window,
                "buckets": self._buckets,
                "matches": match_tables,
                "levels": [level._asdict() for level in levels],
            }
        )
        self._spark.range(1, numPartitions=1).select(lit(state)).write.mode(
            "append"
        ).text(f"{self._folder}/states")
        self.levels, self._matches = levels, match_tables
        for table in self._own_tables - {level.table for level in levels}:
            self._file_system.delete(
                resolve_hadoop_path(self._spark, f"{self._folder}/{table}")[1], True
            )
            self._own_tables.remove(table)

    def _resume(self) -> None:
        states_df = self._spark.read.schema(_STATE_SCHEMA).json(
            f"{self._folder}/states"
        )
        for state in states_df.orderBy(F.size("matches").desc()).take(1):
            if state.window != self.window:
                raise ValueError(
                    f"The index in {self._folder} is for strings of {state.window} bytes."
                )
            self._buckets, self._matches = state.buckets, state.matches
            self.levels = [IndexLevel(*level) for level in state.levels]


def _aggregate_by_head(df: DataFrame) -> DataFrame:
    """Aggregate to one row per head. With map-side aggregation, a hot key shuffles only one row per task."""
    count = F.sum("count")
    return df.groupBy("head").agg(
        count.alias("count"), when(count == 1, first("place")).alias("place")
    )
