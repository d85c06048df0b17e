"""Tests for flagging rows by bitmap membership."""

from pyspark.sql.functions import col, explode, lit

from loadmark.operators.bitmaps import BITS_PER_BITMAP, flag_numbers
from tests.support import to_multiset, collect_row_multiset


def test_flags_only_listed_numbers_at_every_bit_position(spark, frame):
    numbers = {
        *range(0, 65 * 64, 65),
        *range(BITS_PER_BITMAP - 64, BITS_PER_BITMAP + 1),
        2 * BITS_PER_BITMAP - 1,
    }
    listed_df = frame("file int, id bigint", [(0, number) for number in numbers])
    df = spark.range(3 * BITS_PER_BITMAP).withColumn("file", explode(lit([0, 1])))
    flagged_df = flag_numbers(df, listed_df, col("file"), col("id"), "is_listed", 2)
    assert collect_row_multiset(
        flagged_df.filter("is_listed"), "file", "id"
    ) == to_multiset(*((0, n) for n in numbers))
