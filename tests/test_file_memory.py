"""Test Python worker memory usage when decoding spreadsheets. All files are synthetic."""

from pyspark.sql.functions import lit

from formtally.runtime import ARROW_BATCH_BYTES_KEY
from formtally.sources.sheets import explode_rows, read_csv_files, read_workbooks
from tests.support.files import make_workbook
from tests.support.scenes import batches_within, settings


def test_wide_workbooks_are_decoded_into_small_batches(spark):
    cells = [f"answer {n}" for n in range(50)]
    files = spark.range(30, numPartitions=1).withColumn(
        "file_bytes", lit(make_workbook([cells] * 251))
    )
    with batches_within(spark, 3 << 20):
        rows = explode_rows(read_workbooks(files)).collect()
    actual = sorted((row.id, row.row_no, row.cells) for row in rows)
    assert actual == [(n, row_no, cells) for n in range(30) for row_no in range(2, 252)]


def test_preserves_user_configured_arrow_batch_size(spark):
    with settings(spark, {ARROW_BATCH_BYTES_KEY: "5m"}):
        read_csv_files(spark.range(1).withColumn("file_bytes", lit(b"Batch Name")))
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "5m"
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
