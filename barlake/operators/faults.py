"""Integrity checks for the archive's month files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.paths import local_path
from barlake.functions.times import year_month_columns
from barlake.operators import skew
from barlake.operators.bars import stored_bars
from barlake.schemas import ASSET_MONTH_KEY, BAR_KEY

FAULT_TYPES = ["null_times", "superseded", "misfiled", "out_of_order"]


def count_file_faults(
    file_rows: DataFrame, hot_rows: int = skew.HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Count each of the ``FAULT_TYPES`` for every path that holds rows before or after a repair.

    ``rewritten`` flags the paths that a repair must write. The asset-month columns describe the
    bars that belong at the path, and are null if there are none.
    """

    def with_previous_ts(df: DataFrame, file_groups: skew.OrderedGroups) -> DataFrame:
        return file_groups.before(df, previous_ts=skew.nearest_non_null(F.col("ts")))

    timestamps = file_rows.select("file_path", "row_id", "ts")
    counts_before = (
        skew.scan_groups(
            timestamps, ["file_path"], ["row_id"], with_previous_ts, hot_rows
        )
        .groupBy("file_path")
        .agg(
            F.count("*").alias("rows_before"),
            F.count_if(F.col("ts").isNull()).alias("null_times"),
            F.count_if(F.col("ts") < F.col("previous_ts")).alias("out_of_order"),
        )
    )
    rows_with_source = file_rows.select(
        *BAR_KEY, "row_id", F.col("file_path").alias("found_in")
    )
    latest_bars = stored_bars(rows_with_source)
    bar_counts = (
        latest_bars.withColumns(year_month_columns("ts"))
        .groupBy("found_in", *ASSET_MONTH_KEY)
        .count()
    )
    source_counts = bar_counts.groupBy(F.col("found_in").alias("file_path")).agg(
        F.sum("count").alias("kept"),
        F.sum(F.when(F.col("found_in") != local_path(), F.col("count"))).alias(
            "misfiled"
        ),
    )
    counts_after = bar_counts.groupBy(*ASSET_MONTH_KEY).agg(
        F.sum("count").alias("rows_after")
    )
    counts = (
        counts_before.join(source_counts, "file_path", "left")
        .join(counts_after.withColumn("file_path", local_path()), "file_path", "full")
        .fillna(
            0,
            [
                "rows_before",
                "null_times",
                "out_of_order",
                "kept",
                "misfiled",
                "rows_after",
            ],
        )
        .withColumn(
            "superseded", F.col("rows_before") - F.col("null_times") - F.col("kept")
        )
    )
    needs_rewrite = (F.greatest(*FAULT_TYPES) > 0) | (
        F.col("rows_after") != F.col("rows_before")
    )
    columns = ["file_path", *ASSET_MONTH_KEY, "rows_before", *FAULT_TYPES, "rows_after"]
    return counts.select(*columns, needs_rewrite.alias("rewritten"))
