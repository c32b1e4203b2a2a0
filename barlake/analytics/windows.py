"""Window functions over an asset's history, partitioned by day to avoid skew.

Partitioning by asset alone would put years of a busy market into one task. These helpers get the
same results from asset-day partitions, by supplying the rows a day needs from neighbouring days.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlake.functions.columns import drop_null_rows
from barlake.functions.times import (
    MICROS_PER_MINUTE,
    day_of,
    epoch_micros,
    minutes_interval,
)
from barlake.operators.skew import OrderedGroups
from barlake.schemas import ASSET_KEY

ASSET_DAY = [*ASSET_KEY, "day"]

# For running aggregates over all of an asset's preceding or following rows. Requires a ``day`` column.
HISTORY = OrderedGroups(ASSET_KEY, ["ts"], piece="day")

Columns = dict[str, Column]


def filter_positive_close(bars: DataFrame) -> DataFrame:
    """Keep bars with a positive close, the only ones used in price series."""
    return bars.filter(F.col("close") > 0)


def with_day(df: DataFrame) -> DataFrame:
    """Add the UTC ``day`` of ``ts`` and drop rows with a null asset key or timestamp."""
    return drop_null_rows(df.withColumn("day", day_of("ts")), *ASSET_DAY, "ts")


def with_trailing_window(
    bars: DataFrame,
    lookback_minutes: int,
    compute_columns: Callable[[WindowSpec], Columns],
) -> DataFrame:
    """Add columns computed from the asset's bars up to ``lookback_minutes`` earlier.

    ``compute_columns`` receives a window ordered by epoch microseconds. Bars near midnight are
    replicated into the later days whose lookback includes them. The result has a ``day`` column
    and is partitioned by asset and day.
    """
    target_days = F.sequence(
        day_of("ts"), day_of(F.col("ts") + minutes_interval(lookback_minutes))
    )
    replicated = bars.withColumn("day", F.explode(target_days)).withColumn(
        "_micros", epoch_micros("ts")
    )
    windowed = replicated.withColumns(
        compute_columns(Window.partitionBy(*ASSET_DAY).orderBy("_micros"))
    )
    return windowed.filter(F.col("day") == day_of("ts")).drop("_micros")


def lag_one_minute(column: Column | str, window: WindowSpec) -> Column:
    """Return the value from exactly one minute earlier. For use within :func:`with_trailing_window`."""
    return F.first(column).over(
        window.rangeBetween(-MICROS_PER_MINUTE, -MICROS_PER_MINUTE)
    )


def with_centered_window(
    df: DataFrame, radius: int, compute_columns: Callable[[WindowSpec], Columns]
) -> DataFrame:
    """Add columns computed from up to ``radius`` rows on each side, regardless of time gaps.

    Interior rows use a window within their own day. Rows near a day boundary use a per-asset
    window over only the first and last ``2 * radius`` rows of each day, so its partition size is
    bounded by the number of days.
    """
    day_window = Window.partitionBy(*ASSET_DAY).orderBy("ts")
    row_number = F.row_number().over(day_window)
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count = F.count("*").over(full_day_window)
    with_distance = with_day(df).withColumn(
        "_depth", F.least(row_number, row_count - row_number + 1)
    )
    edge_distance = F.col("_depth")
    interior_rows = with_distance.withColumns(compute_columns(day_window)).filter(
        edge_distance > radius
    )
    asset_window = Window.partitionBy(*ASSET_KEY).orderBy("ts")
    boundary_rows = (
        with_distance.filter(edge_distance <= 2 * radius)
        .withColumns(compute_columns(asset_window))
        .filter(edge_distance <= radius)
    )
    return interior_rows.unionByName(boundary_rows).drop("day", "_depth")
