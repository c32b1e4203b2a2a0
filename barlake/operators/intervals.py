"""Merging of date ranges (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_day_ranges(
    ranges: DataFrame, keys: Sequence[str], start_col: str, end_col: str, id_col: str
) -> DataFrame:
    """Merge each key's overlapping, nested and adjacent ranges; both ends are inclusive.

    Each output row has the keys, ``start_col``, ``end_col``, the number of merged ``ranges`` and
    their ``lowest_id``. Ranges are pre-aggregated by start date, so a window partition has at most
    one row per calendar day, regardless of how many ranges the key has.
    """

    def merge_by(df: DataFrame, group_col: str) -> DataFrame:
        groups = df.groupBy(*keys, F.col(group_col).alias("_same"))
        return groups.agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            F.sum("ranges").alias("ranges"),
            F.min("lowest_id").alias("lowest_id"),
        ).drop("_same")

    daily_ranges = merge_by(
        ranges.withColumns({"ranges": F.lit(1), "lowest_id": F.col(id_col)}), start_col
    )
    window = Window.partitionBy(*keys).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = daily_ranges.withColumn(
        "_after_hole", F.datediff(start_col, max_previous_end) > 1
    )
    with_island_ids = with_gap_flags.withColumn(
        "_stretch", F.count_if("_after_hole").over(window)
    )
    return merge_by(with_island_ids, "_stretch")
