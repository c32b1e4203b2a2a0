"""Data quality checks and revision history for the archive."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from barlake.analytics.resample import resample_trades
from barlake.analytics.windows import (
    Columns,
    with_centered_window,
    filter_positive_close,
)
from barlake.operators import skew
from barlake.operators.ledger import aggregate_asset_totals
from barlake.operators.payloads import request_failed
from barlake.schemas import (
    AMOUNT_COLUMNS,
    ASSET_KEY,
    BAR_KEY,
    DELIVERY_ORDER,
    MEASURE_COLUMNS,
    PRICE_COLUMNS,
)


def audit_bar_values(bars: DataFrame) -> DataFrame:
    """Return one row per bar and violated validation ``rule``. Valid bars are omitted."""
    ts = F.col("ts")
    violations = {
        "null_time": ts.isNull(),
        "off_minute": F.extract(F.lit("SECOND"), ts) != 0,
        "null_measure": F.greatest(*map(F.isnull, MEASURE_COLUMNS)),
        "nonpositive_price": F.least(*PRICE_COLUMNS) <= 0,
        "bad_range": (F.col("high") < F.greatest(*PRICE_COLUMNS))
        | (F.col("low") > F.least(*PRICE_COLUMNS)),
        "negative_amount": F.least(*AMOUNT_COLUMNS) < 0,
    }
    violated_rules = F.array(
        *(F.when(condition, name) for name, condition in violations.items())
    )
    invalid_bars = bars.filter(F.greatest(*violations.values()))
    return invalid_bars.withColumn("rule", F.explode(violated_rules)).dropna(
        subset="rule"
    )


def price_spikes(bars: DataFrame, radius: int = 10, factor: float = 2.0) -> DataFrame:
    """Find closes that differ from the rolling median by more than a factor of ``factor``.

    The window covers the bar itself and up to ``radius`` bars on each side.
    """

    def collect_closes(window: WindowSpec) -> Columns:
        return {
            "closes": F.collect_list("close").over(window.rowsBetween(-radius, radius))
        }

    close = F.col("close")
    median = F.col("median_close")
    window_size = F.size("closes")
    windowed = with_centered_window(
        filter_positive_close(bars).select(*BAR_KEY, "close"), radius, collect_closes
    )
    # The median lies between the min and max, so prefilter on those and sort only the candidates.
    candidates = windowed.filter(
        (close > F.array_min("closes") * factor)
        | (close < F.array_max("closes") / factor)
    ).withColumn("closes", F.sort_array("closes"))
    median_low, median_high = (
        F.get("closes", F.shiftright(n, 1)) for n in (window_size - 1, window_size)
    )
    direction = F.when(close > median * factor, "up").when(
        close < median / factor, "down"
    )
    return (
        candidates.withColumn("median_close", (median_low + median_high) / 2)
        .select(
            *BAR_KEY,
            close,
            median,
            window_size.alias("neighbours"),
            direction.alias("direction"),
        )
        .dropna(subset="direction")
    )


def check_bars_against_trades(bars: DataFrame, trades: DataFrame) -> DataFrame:
    """Check that each traded minute has a stored bar whose range covers the traded prices."""
    trade_ranges = resample_trades(trades).select(
        *BAR_KEY,
        F.col("trades_done").alias("trades"),
        F.col("low").alias("trade_low"),
        F.col("high").alias("trade_high"),
    )
    bar_ranges = bars.select(
        *BAR_KEY, F.col("low").alias("bar_low"), F.col("high").alias("bar_high")
    )
    low, high = F.col("bar_low"), F.col("bar_high")
    verdict = (
        F.when(F.col("stored").isNull(), "no_bar")
        .when(low.isNull() | high.isNull(), "no_range")
        .when((F.col("trade_low") < low) | (F.col("trade_high") > high), "outside")
        .otherwise("inside")
    )
    joined = trade_ranges.join(
        bar_ranges.withColumn("stored", F.lit(True)), BAR_KEY, "left"
    )
    return joined.withColumn("verdict", verdict).drop("stored")


def revision_history(
    records: DataFrame, hot_rows: int = skew.HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Build each bar's version history (SCD Type 2) from timestamped records."""
    version_columns = ["received_at", "close", "volume"]
    versions = skew.scan_groups(
        records.select(*BAR_KEY, *DELIVERY_ORDER, "received_at", *MEASURE_COLUMNS),
        BAR_KEY,
        DELIVERY_ORDER,
        lambda df, groups: skew.collapse_consecutive_duplicates(
            df, groups, MEASURE_COLUMNS, version_columns
        ),
        hot_rows,
    )
    return versions.select(
        *BAR_KEY,
        F.col("number").cast("int").alias("version"),
        "first.close",
        "first.volume",
        F.col("length").alias("deliveries"),
        F.col("first.received_at").alias("valid_from"),
        F.col("next.received_at").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
    )


def asset_health(
    registry: DataFrame,
    bars: DataFrame,
    ledger: DataFrame,
    runs: DataFrame,
    responses: DataFrame,
) -> DataFrame:
    """Return one summary row per registered asset, aggregating each table by asset before joining."""
    distinct_responses = responses.select(
        "request_id", *ASSET_KEY, "status_code"
    ).distinct()
    summaries = [
        bars.groupBy(*ASSET_KEY).agg(
            F.count_distinct("ts").alias("bars"), F.max("ts").alias("last_bar_at")
        ),
        aggregate_asset_totals(ledger)
        .withColumnRenamed("months", "ledger_months")
        .drop("total_bytes"),
        runs.groupBy(*ASSET_KEY).agg(
            F.count_if(F.col("status") == "failed").alias("failed_runs"),
            F.max_by("status", "run_id").alias("last_status"),
        ),
        distinct_responses.groupBy(*ASSET_KEY).agg(
            F.count("*").alias("responses"),
            F.count_if(request_failed()).alias("failed_responses"),
        ),
    ]
    health = registry.select(*ASSET_KEY, "is_active")
    for summary in summaries:
        health = health.join(summary, ASSET_KEY, "left")
    return health.fillna(0)
