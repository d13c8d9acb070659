from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from formtally.runtime import ActionPool, materialize, scratch_scope, get_shared_folder
from formtally.sources.store import KEYS_PER_RANGE, ConcurrentWriteError, TableStore
from tests.support.scenes import settings
from tests.support.tables import assert_same_rows


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(
        spark,
        str(tmp_path),
        seeds={"seeded": lambda: spark.range(3).withColumn("turn", lit(-1))},
    )


def test_failed_write_aborts_entire_transaction(spark, store):
    store.replace("a", spark.range(1))
    with pytest.raises(Exception, match="broken row"), store.transaction(
        marks={"stream": 4}
    ) as txn:
        txn.append("a", spark.range(1, 5))
        txn.replace(
            "b", spark.range(1).selectExpr("bigint(raise_error('broken row')) AS id")
        )
    reopened = TableStore(spark, store.root)
    assert (list(reopened.folders()), reopened.read("a").count(), reopened.marks) == (
        ["a"],
        1,
        {},
    )


def test_upserts_and_appends_apply_cumulatively(spark, store):
    expected = dict.fromkeys(range(3), -1)
    for iteration in range(6):
        ids = range(100, 102) if iteration == 3 else range(iteration + 1, iteration + 4)
        df = spark.range(ids.start, ids.stop).select(lit(iteration).alias("turn"), "id")
        with store.transaction() as txn:
            (
                txn.append("seeded", df)
                if iteration == 3
                else txn.upsert("seeded", df, "id")
            )
        expected |= dict.fromkeys(ids, iteration)
        assert_same_rows(
            TableStore(spark, store.root).read("seeded"), list(expected.items())
        )


def test_single_key_lookup_and_delete_touch_one_partition(spark, store):
    with store.transaction() as txn:
        txn.upsert("a", spark.range(64 * KEYS_PER_RANGE), "id")
    folders_before = set(store.folders()["a"])
    matched_df = store.matching("a", spark.range(7, 8))
    assert (
        len(folders_before),
        len(matched_df.inputFiles()),
        matched_df.collect(),
    ) == (8, 1, [(7,)])
    with store.transaction() as txn:
        txn.exchange("a", spark.range(7, 8), spark.range(0))
    assert len(folders_before - set(store.folders()["a"])) == 1
    assert store.read("a").count() == 64 * KEYS_PER_RANGE - 1


def test_deduplicating_upsert_partitions_rows_by_key(spark, store):
    expected = dict.fromkeys(range(3), -1)
    for iteration, num_partitions in enumerate((8, 11)):
        ids = range(1 + 20_000 * iteration, 30_000 * (iteration + 1), 100)
        df = spark.range(ids.start, ids.stop, ids.step).withColumn(
            "turn", lit(iteration)
        )
        with settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ), store.transaction() as txn:
            txn.upsert("seeded", df.union(df), "id", drop_copies=True)
        expected |= dict.fromkeys(ids, iteration)
        assert_same_rows(store.read("seeded"), list(expected.items()))
    for key in (0, 101, 25_001, 40_001, 59_901):
        assert store.matching("seeded", spark.range(key, key + 1)).collect() == [
            (key, expected[key])
        ]


def test_version_file_size_is_bounded_across_appends(spark, store, monkeypatch):
    monkeypatch.setattr("formtally.sources.store.FOLDERS_PER_VERSION", 2)
    for n in range(7):
        with store.transaction() as txn:
            txn.append("a", spark.range(n, n + 1, numPartitions=1))
    assert_same_rows(TableStore(spark, store.root).read("a"), [(n,) for n in range(7)])
    assert max(Path(store.root).glob("versions/*.json")).read_text().count('"a/') == 1


def test_concurrent_writes_to_different_tables_do_not_conflict(spark, store):
    TableStore(spark, store.root).replace("a", spark.range(1))
    store.replace("b", spark.range(2))
    assert list(TableStore(spark, store.root).folders()) == ["a", "b"]


def test_append_does_not_conflict_with_concurrent_upsert_of_other_rows(spark, store):
    df = spark.range(3).withColumn("turn", lit(0))
    with store.transaction() as txn:
        txn.upsert("a", df.where("id < 2"), "id")
    with TableStore(spark, store.root).transaction() as txn:
        txn.upsert("a", df.where("id = 1").withColumn("turn", lit(1)), "id")
    with store.transaction() as txn:
        txn.append("a", df.where("id = 2"))
    assert_same_rows(store.read("a"), [(0, 0), (1, 1), (2, 0)])


def test_reads_have_snapshot_isolation(spark, store):
    before_df = store.replace("a", spark.range(2))
    store.replace("a", before_df.selectExpr("id + 10 AS id"))
    assert_same_rows(before_df, [(0,), (1,)])


def test_rejects_concurrent_overwrite_of_same_table(spark, store):
    TableStore(spark, store.root).replace("a", spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        store.replace("a", spark.range(2))


def test_append_rejects_schema_mismatch(spark, store):
    store.replace("a", spark.range(1))
    with pytest.raises(ValueError, match="has the columns"), store.transaction() as txn:
        txn.append("a", spark.range(1).selectExpr("string(id) AS id"))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_files = materialize(spark.range(1).coalesce(1)).inputFiles()
    with scratch_scope(), ActionPool(spark) as pool:
        scoped_files = (
            pool.submit(materialize, spark.range(1).coalesce(1)).result().inputFiles()
        )
    assert [
        Path(file.removeprefix("file:")).exists()
        for file in unscoped_files + scoped_files
    ] == [True, False]


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
