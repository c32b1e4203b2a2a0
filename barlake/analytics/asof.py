"""As-of join of trades to the latest completed bar."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.analytics.windows import (
    ASSET_DAY,
    HISTORY,
    filter_positive_close,
    with_day,
)
from barlake.functions.times import minutes_interval, tumbling_window_start
from barlake.operators.skew import nearest_non_null, compute_salt
from barlake.schemas import ASSET_KEY, BAR_KEY

# Trades are salted by ID range. A typical minute falls in one range, a skewed minute spans many.
ID_RANGE_BITS = 14


def trades_asof_bars(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Join each trade to its asset's latest bar completed by the trade time, however old.

    The matching bar is resolved once per traded minute rather than per trade, so the trades
    themselves only go through a salted equi-join on the minute.
    """
    cutoff = F.col("cutoff")
    valid_until = F.col("until")
    trade_cutoffs = trades.select(
        "trade_id",
        *ASSET_KEY,
        "price",
        (F.col("ts") - minutes_interval(1)).alias("cutoff"),
    )
    join_keys = {
        "minute": tumbling_window_start(cutoff, 1),
        "salt": compute_salt(trades, F.shiftright("trade_id", ID_RANGE_BITS)),
    }
    traded_minutes = (
        trade_cutoffs.withColumns(join_keys)
        .groupBy(*ASSET_KEY, F.col("minute").alias("ts"))
        .agg(F.collect_set("salt").alias("salts"))
    )
    matched_trades = (
        trade_cutoffs.distinct()
        .withColumns(join_keys)
        .join(_bar_validity_intervals(traded_minutes, bars), [*ASSET_KEY, *join_keys])
        .filter(
            (cutoff >= F.col("ts")) & (valid_until.isNull() | (cutoff < valid_until))
        )
    )
    price_ratio = (F.col("price") / F.col("bar_close")).alias("price_ratio")
    return matched_trades.select("trade_id", "bar_ts", "bar_close", price_ratio)


def _bar_validity_intervals(traded_minutes: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the latest bar and its validity interval ``[ts, until)`` per traded minute and salt.

    A minute has multiple intervals only if it contains a bar that is not minute-aligned.
    """
    events = (
        filter_positive_close(bars)
        .select(*BAR_KEY, "close")
        .join(traded_minutes, BAR_KEY, "full")
    )
    bar_event = F.when(F.isnotnull("close"), F.struct("ts", "close"))
    trade_event = F.when(F.isnotnull("salts"), F.struct("ts", "salts"))
    timeline = HISTORY.before(
        with_day(events),
        bar=nearest_non_null(bar_event),
        traded=nearest_non_null(trade_event),
    )
    intervals = timeline.withColumns(
        {
            "bar": F.coalesce(bar_event, "bar"),
            "traded": F.coalesce(trade_event, "traded"),
            "until": F.lead("ts").over(Window.partitionBy(*ASSET_DAY).orderBy("ts")),
        }
    )
    return intervals.filter(
        F.col("ts") < F.col("traded.ts") + minutes_interval(1)
    ).select(
        *BAR_KEY,
        "until",
        F.col("bar.ts").alias("bar_ts"),
        F.col("bar.close").alias("bar_close"),
        F.col("traded.ts").alias("minute"),
        F.explode("traded.salts").alias("salt"),
    )
