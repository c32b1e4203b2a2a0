"""Aggregate tables derived from the archive and stored alongside it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.analytics.resample import daily_bars, rollup
from barlake.functions.times import (
    MINUTES_PER_DAY,
    day_of,
    year_month_columns,
    period_index,
)
from barlake.operators.bars import upsert_bars
from barlake.schemas import (
    ASSET_KEY,
    ASSET_FIELDS,
    ASSET_MONTH_KEY,
    BAR_KEY,
    MEASURE_COLUMNS,
)
from barlake.session import materialize
from barlake.sources.archive import Archive
from barlake.sources.tables import PartitionedTable, write_table

ROLLUP_WIDTHS = (5, 60, MINUTES_PER_DAY)

ASSET_DATE_KEY = [*ASSET_KEY, "bar_date"]

DAILY_BARS_SCHEMA = f"""
    {ASSET_FIELDS}, bar_date date,
    open double, high double, low double, close double, volume double, bars bigint"""


def write_rollups(
    bars_df: DataFrame, output_dir: str, widths: Sequence[int] = ROLLUP_WIDTHS
) -> DataFrame:
    """Write resampled bars to a new table partitioned by ``width_minutes`` and return it.

    Each rollup is built from the coarsest one already written whose width divides its own.
    """
    rollups_by_width: dict[int, DataFrame] = {}
    for width in sorted(set(widths)):
        source_width = max(
            (w for w in rollups_by_width if width % w == 0), default=None
        )
        rollup_df = rollup(rollups_by_width.get(source_width, bars_df), width)
        rollups_by_width[width] = write_table(
            rollup_df, f"{output_dir}/width_minutes={width}"
        )
    result_df = bars_df.sparkSession.read.parquet(output_dir)
    return result_df.select(
        *ASSET_KEY,
        "width_minutes",
        *result_df.drop(*ASSET_KEY, "width_minutes").columns,
    )


def get_daily_table(
    spark: SparkSession, root: str, days_per_partition: int = 32
) -> PartitionedTable:
    """Return the daily bars table located at ``root``."""
    return PartitionedTable(
        spark, root, DAILY_BARS_SCHEMA, period_index("bar_date", days_per_partition)
    )


def build_daily_bars(table: PartitionedTable, bars_df: DataFrame) -> None:
    """Rebuild the daily table from all stored bars."""
    table.replace(daily_bars(bars_df))


def refresh_daily_bars(
    table: PartitionedTable, archive: Archive, records_df: DataFrame
) -> DataFrame:
    """Recompute only the asset-days affected by timestamped records, flagging them ``recomputed``.

    Each affected day is re-aggregated from its minute bars, so a corrected high or volume fully
    replaces the old value. Only the affected months' files are read, and the result is the same
    whether or not the records have already been merged into them.
    """
    affected_days_df = materialize(
        records_df.select(*ASSET_KEY, day_of("ts").alias("bar_date")).distinct()
    )
    months_df = (
        affected_days_df.withColumns(year_month_columns("bar_date"))
        .select(*ASSET_MONTH_KEY)
        .distinct()
    )
    stored_df = archive.read_months(months_df).select(
        *BAR_KEY, *MEASURE_COLUMNS, day_of("ts").alias("bar_date")
    )
    affected_bars_df = stored_df.join(
        affected_days_df, ASSET_DATE_KEY, "left_semi"
    ).drop("bar_date")
    upserted_df = table.upsert(
        daily_bars(upsert_bars(affected_bars_df, records_df)), ASSET_DATE_KEY
    )
    flags_df = upserted_df.select(*ASSET_DATE_KEY, F.lit(True).alias("recomputed"))
    return (
        table.read()
        .join(flags_df, ASSET_DATE_KEY, "left")
        .fillna({"recomputed": False})
    )
