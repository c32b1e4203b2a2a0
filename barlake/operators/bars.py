"""Conversion of raw records to bars: timestamp parsing and last-write-wins deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.bits import bit_mask, word_index
from barlake.functions.columns import non_empty, with_computed_once, drop_null_rows
from barlake.functions.dates import month_label
from barlake.functions.times import year_month_columns, parse_time
from barlake.operators.skew import HOT_KEY_ROW_THRESHOLD, get_latest_per_key
from barlake.schemas import (
    ASSET_KEY,
    ASSET_MONTH_KEY,
    BAR_KEY,
    DELIVERY_ORDER,
    MEASURE_COLUMNS,
)

# Delivery and validation metadata. A record's other columns are stored in the archive.
DELIVERY_COLUMNS = [
    "received_at",
    "date_text",
    "timestamp_text",
    "time_field",
    "error",
    "detail",
    "is_empty",
]


def with_request_asset(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the request's asset key to each fetched entry, replacing any existing asset columns."""
    return entries.drop(*ASSET_KEY).join(
        requests.select("request_id", *ASSET_KEY), "request_id"
    )


def normalize_timestamp(records: DataFrame) -> DataFrame:
    """Add each record's UTC timestamp ``ts``, its source ``time_field``, and any parse ``error``.

    A non-empty ``date_text`` takes precedence, even if only ``timestamp_text`` can be parsed.
    """
    date_text = non_empty("date_text")
    timestamp_text = non_empty("timestamp_text")
    raw_time = F.coalesce(date_text, timestamp_text)
    parsed = with_computed_once(records, ts=parse_time(raw_time))
    return parsed.withColumns(
        {
            "time_field": F.when(date_text.isNotNull(), "date").when(
                raw_time.isNotNull(), "timestamp"
            ),
            "error": F.when(raw_time.isNull(), "missing").when(
                F.col("ts").isNull(), "unreadable"
            ),
        }
    )


def filter_timestamped_records(records: DataFrame) -> DataFrame:
    """Return the records with a valid timestamp, parsed into ``ts``."""
    return (
        normalize_timestamp(records)
        .filter(F.col("ts").isNotNull())
        .drop("time_field", "error")
    )


def dedup_keep_last(
    records: DataFrame, order_by: Sequence[str] = DELIVERY_ORDER
) -> DataFrame:
    """Deduplicate records by asset and timestamp, keeping all values from the last to arrive."""
    return get_latest_per_key(records.drop(*DELIVERY_COLUMNS), BAR_KEY, order_by)


def dedup_skewed_months(
    records: DataFrame,
    month_counts: DataFrame,
    order_by: Sequence[str],
    hot_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Deduplicate timestamped records ahead of a shuffle by month if any month is skewed.

    ``month_counts`` is the output of :func:`group_by_month`. Only repeated deliveries can make a
    month too large for one task. If any month exceeds ``hot_rows``, :func:`dedup_keep_last` is
    applied first; otherwise that extra shuffle is skipped.
    """
    if month_counts.filter(F.col("raw_rows") > hot_rows).isEmpty():
        return records.drop(*DELIVERY_COLUMNS)
    return dedup_keep_last(records, order_by)


def get_latest_bars(records: DataFrame) -> DataFrame:
    """Parse raw records and return the latest bar for each asset and timestamp."""
    return dedup_keep_last(filter_timestamped_records(records)).drop(*DELIVERY_ORDER)


def stored_bars(file_rows: DataFrame) -> DataFrame:
    """Deduplicate month file rows, keeping the last row written for each asset and timestamp."""
    timestamped = drop_null_rows(file_rows, "ts").drop("file_path")
    return get_latest_per_key(timestamped, BAR_KEY, ["row_id"]).drop("row_id")


def stored_measures(file_rows: DataFrame) -> DataFrame:
    """Like :func:`stored_bars`, but measures only, so Spark can hash-aggregate instead of sorting.

    ``row_id`` is unique, so all measures of a bar come from the same row.
    """
    by_bar = drop_null_rows(file_rows, "ts").groupBy(*BAR_KEY)
    return by_bar.agg(
        *(F.max_by(name, "row_id").alias(name) for name in MEASURE_COLUMNS)
    )


def union_batches(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Union stored and new rows with an ``is_new`` flag, filling missing columns with nulls."""
    return new.withColumn("is_new", F.lit(True)).unionByName(
        stored.withColumn("is_new", F.lit(False)), allowMissingColumns=True
    )


def upsert_bars(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Return the result of upserting timestamped records into the stored bars."""
    order_by = ["is_new", *DELIVERY_ORDER]
    return dedup_keep_last(union_batches(stored, records), order_by).drop(*order_by)


def dedup_exact(records: DataFrame) -> DataFrame:
    """Deduplicate records that have no timestamp by content, counting the ``copies`` of each."""
    missing_ts = records.filter(
        F.coalesce(*map(non_empty, ["date_text", "timestamp_text"])).isNull()
    )
    content_cols = records.drop(*DELIVERY_ORDER, *DELIVERY_COLUMNS).columns
    return missing_ts.groupBy(*content_cols).agg(
        F.count_distinct(*DELIVERY_ORDER).alias("copies")
    )


def _record_counts(records: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Count ``rows`` and distinct ``records`` per asset-month, delivery and 64-position bucket.

    Positions are aggregated into a bitmap, which removes duplicates and shrinks the shuffle by up
    to a factor of 64.
    """
    delivery, position = map(F.col, order_by)
    buckets = records.withColumns(year_month_columns("ts")).groupBy(
        *ASSET_MONTH_KEY, delivery, word_index(position)
    )
    return buckets.agg(
        F.count("*").alias("rows"),
        F.bit_count(F.bit_or(bit_mask(position))).alias("records"),
    )


def group_by_month(
    records: DataFrame, order_by: Sequence[str] = DELIVERY_ORDER
) -> DataFrame:
    """Count distinct (``records_count``) and total (``raw_rows``) records per asset-month."""
    by_month = _record_counts(records, order_by).groupBy(*ASSET_MONTH_KEY)
    return by_month.agg(
        F.sum("records").alias("records_count"), F.sum("rows").alias("raw_rows")
    )


def _delivery_sizes(records: DataFrame) -> DataFrame:
    by_delivery = _record_counts(records, DELIVERY_ORDER).groupBy(
        *ASSET_MONTH_KEY, "batch_seq"
    )
    return by_delivery.agg(F.sum("records").alias("size"))


def last_delivery_by_month(records: DataFrame) -> DataFrame:
    """Return each asset-month's ``records_count`` from the latest delivery that includes it."""
    by_month = _delivery_sizes(records).groupBy(*ASSET_MONTH_KEY)
    return by_month.agg(F.max_by("size", "batch_seq").alias("records_count"))


def ingest_summary(records: DataFrame) -> DataFrame:
    """Count saved and rejected records per delivery and asset, with saved counts by month."""
    month = F.make_date("year", "month", F.lit(1))
    size = F.col("size")
    month_counts = _delivery_sizes(normalize_timestamp(records))
    labels = F.sort_array(
        F.collect_list(F.concat(month_label(month), F.lit(":"), size))
    )
    return month_counts.groupBy("batch_seq", *ASSET_KEY).agg(
        F.sum(F.when(month.isNotNull(), size).otherwise(0)).alias("total_records"),
        F.sum(F.when(month.isNull(), size).otherwise(0)).alias("rejected_records"),
        F.count(month).cast("int").alias("months_saved"),
        non_empty(F.array_join(labels, ",")).alias("month_records"),
    )


def change_feed(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts and updates a merge would apply, listing each update's changed columns."""
    old = stored.select(*BAR_KEY, F.struct(*MEASURE_COLUMNS).alias("old"))
    changed_cols = [
        F.when(~F.col(name).eqNullSafe(F.col("old")[name]), name)
        for name in MEASURE_COLUMNS
    ]
    is_stored = F.col("old").isNotNull()
    changes = new.join(old, BAR_KEY, "left").select(
        *BAR_KEY,
        F.when(is_stored, "update").otherwise("insert").alias("change_type"),
        F.when(is_stored, F.concat_ws(",", *changed_cols)).alias("changed_columns"),
        F.col("old.close").alias("old_close"),
        F.col("close").alias("new_close"),
    )
    return changes.filter(~F.col("changed_columns").eqNullSafe(""))
