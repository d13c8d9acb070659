"""Exact sets of integer ids, stored as bitmaps of 64-bit words.

Words are merged map-side, so ids are deduplicated before the shuffle and consecutive ids in a word are shuffled as a
single row. A large set has many words, which are distributed across all tasks.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, expr, shiftright, when

from formtally.functions.values import null_to_zero
from formtally.operators.joins import lookup_join


def _bitmap_word_index(id_column: str) -> Column:
    return shiftright(id_column, 6).alias("word")


def _bitmap_bit_mask(id_column: str) -> Column:
    return expr(f"shiftleft(1L, int({id_column} & 63))")


def count_distinct_ids(
    df: DataFrame,
    id_column: str,
    group_columns: list[str],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Count the distinct ids that match each named condition, per group."""
    masks = (
        bit_or(when(condition, _bitmap_bit_mask(id_column)).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    bitmap_df = df.groupBy(*group_columns, _bitmap_word_index(id_column)).agg(*masks)
    return bitmap_df.groupBy(*group_columns).agg(
        *(F.sum(bit_count(name)).alias(name) for name in conditions)
    )


def build_id_bitmap(df: DataFrame, id_column: str) -> DataFrame:
    """Build a bitmap of the ids in ``id_column``."""
    return df.groupBy(_bitmap_word_index(id_column)).agg(
        bit_or(_bitmap_bit_mask(id_column)).alias("bits")
    )


def union_bitmaps(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the union of two id bitmaps."""
    return left_df.union(right_df).groupBy("word").agg(bit_or("bits").alias("bits"))


def exclude_ids(df: DataFrame, id_column: str, bitmap_df: DataFrame) -> DataFrame:
    """Return the rows whose id is not in the bitmap."""
    joined_df = lookup_join(
        df.select("*", _bitmap_word_index(id_column)), bitmap_df, ["word"]
    )
    return joined_df.where(
        null_to_zero("bits").bitwiseAND(_bitmap_bit_mask(id_column)) == 0
    ).select(*df.columns)
