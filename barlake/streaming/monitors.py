"""Streaming jobs that monitor data collection: upload states, request outcomes and feed outages."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.analytics.windows import HISTORY, with_day
from barlake.functions.times import (
    utc_literal,
    minutes_interval,
    period_index,
    utc_now,
    whole_units_between,
)
from barlake.operators.ledger import compute_upload_states
from barlake.operators.payloads import request_failed
from barlake.operators.registry import frequency_hours
from barlake.operators.skew import (
    deduplicate,
    running_max,
    lookup_join,
    nearest_non_null,
    salted_join,
)
from barlake.schemas import ASSET_KEY, ASSET_FIELDS, ASSET_MONTH_KEY, ASSET_MONTH_FIELDS
from barlake.session import cached
from barlake.sources.tables import KeyedTable, PartitionedTable
from barlake.streaming.batches import (
    start_foreach_batch,
    start_foreach_batch_with_history,
)

DEFAULT_RESPONSE_TIMEOUT = timedelta(minutes=5)

UPLOAD_STATES_SCHEMA = f"""
    {ASSET_MONTH_FIELDS}, attempts bigint, uploaded boolean, upload_error string,
    last_upload_attempt timestamp_ntz, open_failures bigint, alert boolean"""

REQUEST_OUTCOMES_SCHEMA = (
    "request_id bigint, outcome string, status_code int, wait_seconds bigint"
)

FEED_OUTAGES_SCHEMA = f"""
    {ASSET_FIELDS}, silent_from timestamp_ntz, silent_until timestamp_ntz,
    silent_minutes bigint, ongoing boolean"""

FEED_GAPS_SCHEMA = f"""
    {ASSET_FIELDS}, silent_from timestamp_ntz, silent_until timestamp_ntz, limit_hours int"""

# Sentinel partition for ongoing gaps and outages. Sorts after all time-based partitions.
_ONGOING_PARTITION = 1 << 40
_MIN_TIMESTAMP = datetime.min


def create_outcome_table(
    spark: SparkSession,
    root: str,
    ids_per_partition: int = 1 << 20,
    partitions: int = 64,
) -> PartitionedTable:
    """Create a ``REQUEST_OUTCOMES_SCHEMA`` table with ID ranges assigned round-robin to partitions.

    Nearby IDs are co-located, and sparse IDs create at most ``partitions`` directories.
    """
    partition_expr = F.pmod(
        F.floor(F.col("request_id") / ids_per_partition), F.lit(partitions)
    )
    table = PartitionedTable(spark, root, REQUEST_OUTCOMES_SCHEMA, partition_expr)
    if not table.partitions() <= set(range(partitions)):
        raise ValueError(
            f"{root} was partitioned otherwise; start a new table and checkpoint"
        )
    return table


def create_outage_tables(
    spark: SparkSession, root: str, days_per_partition: int = 1
) -> tuple[PartitionedTable, PartitionedTable]:
    """Create the ``FEED_GAPS_SCHEMA`` and ``FEED_OUTAGES_SCHEMA`` tables, partitioned by end time."""
    gap_partition = F.coalesce(
        period_index("silent_until", days_per_partition), F.lit(_ONGOING_PARTITION)
    )
    outage_partition = F.when(F.col("ongoing"), _ONGOING_PARTITION).otherwise(
        gap_partition
    )
    return (
        PartitionedTable(spark, f"{root}/breaks", FEED_GAPS_SCHEMA, gap_partition),
        PartitionedTable(
            spark, f"{root}/silences", FEED_OUTAGES_SCHEMA, outage_partition
        ),
    )


def start_upload_states_stream(
    attempts: DataFrame,
    ledger: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert upload states (``UPLOAD_STATES_SCHEMA``) for the asset-months in the ledger.

    A late-arriving success can split a failure streak at any point, so the raw attempts are stored,
    partitioned by calendar month, and each micro-batch recomputes the affected asset-months.
    """

    def recompute_states(
        batch_df: DataFrame, history_df: DataFrame, _: set[int]
    ) -> None:
        affected_keys_df = (
            batch_df.select(*ASSET_MONTH_KEY)
            .distinct()
            .join(ledger, ASSET_MONTH_KEY, "left_semi")
        )
        affected_attempts_df = lookup_join(
            history_df, affected_keys_df, ASSET_MONTH_KEY, ["attempt_seq"], "left_semi"
        )
        with cached(deduplicate(affected_attempts_df, ["attempt_seq"])) as deduped_df:
            table.upsert(compute_upload_states(deduped_df))

    month_partition = F.col("year").cast("long") * 100 + F.col("month")
    return start_foreach_batch_with_history(
        attempts, month_partition, recompute_states, checkpoint, every
    )


def compute_request_outcomes(
    events: DataFrame, patience: timedelta = DEFAULT_RESPONSE_TIMEOUT
) -> DataFrame:
    """Classify each request as ok, failed or unanswered from a union of requests and responses.

    ``patience`` is the response timeout. A stream-stream outer join would require a watermark,
    delay the latest requests and drop late rows. Aggregating both sides by request ID produces an
    outcome immediately and corrects it as more rows arrive.
    """
    matched_df = events.groupBy("request_id").agg(
        *(
            F.max(name).alias(name)
            for name in ("requested_at", "fetched_at", "status_code")
        )
    )
    requested_at = F.col("requested_at")
    fetched_at = F.col("fetched_at")
    is_answered = fetched_at.between(requested_at, requested_at + F.lit(patience))
    outcome = F.when(is_answered & request_failed(), "failed").when(is_answered, "ok")
    return matched_df.filter(requested_at.isNotNull()).select(
        "request_id",
        outcome.otherwise("unanswered").alias("outcome"),
        F.when(is_answered, F.col("status_code")).alias("status_code"),
        F.when(
            is_answered,
            whole_units_between(requested_at, fetched_at, timedelta(seconds=1)),
        ).alias("wait_seconds"),
    )


def start_request_outcomes_stream(
    requests: DataFrame,
    responses: DataFrame,
    table: PartitionedTable,
    checkpoint: str,
    every: str | None = None,
    patience: timedelta = DEFAULT_RESPONSE_TIMEOUT,
) -> StreamingQuery:
    """Update a :func:`create_outcome_table` table as requests and responses arrive in any order."""

    def recompute_outcomes(
        _: DataFrame, history_df: DataFrame, partition_ids: set[int]
    ) -> None:
        table.replace(compute_request_outcomes(history_df, patience), partition_ids)

    events_df = requests.select("request_id", "requested_at").unionByName(
        responses.select("request_id", "fetched_at", "status_code"),
        allowMissingColumns=True,
    )
    return start_foreach_batch_with_history(
        events_df, table.partition, recompute_outcomes, checkpoint, every
    )


def _exceeds_limit(start: Column, end: Column) -> Column:
    return end - start > minutes_interval(F.col("limit_hours").cast("long") * 60)


def update_feed_gaps(gaps: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Merge new deliveries (``ts`` and the asset's ``limit_hours``) into ``FEED_GAPS_SCHEMA`` rows.

    An asset's gaps are the intervals between deliveries that exceed its limit, plus the unbounded
    intervals before its first and after its last delivery. Intervals within the limit can only
    shrink, so they are not stored. Gaps that ended before the earliest new delivery cannot change
    and may be omitted from the input.
    """
    # If earlier gaps were omitted, substitute one sentinel gap that ends at the minimum timestamp.
    pruned_flags_df = gaps.groupBy(*ASSET_KEY).agg(
        F.every(F.isnotnull("silent_from")).alias("cut_off")
    )
    sentinels_df = pruned_flags_df.filter("cut_off").select(
        *ASSET_KEY, utc_literal(_MIN_TIMESTAMP).alias("silent_until")
    )
    gaps = gaps.unionByName(sentinels_df, allowMissingColumns=True)
    gap_ends_df = gaps.dropna(subset="silent_until").withColumn(
        "ts", F.col("silent_until")
    )
    gap_starts_df = gaps.dropna(subset="silent_from").withColumn(
        "ts", F.col("silent_from")
    )
    events_df = (
        deliveries.unionByName(
            gap_ends_df.withColumn("resumes", F.lit(True)), allowMissingColumns=True
        )
        .unionByName(
            gap_starts_df.withColumn("resumes", F.lit(False)), allowMissingColumns=True
        )
        .groupBy(*ASSET_KEY, "ts")
        .agg(
            F.min("resumes").alias("resumes"), F.max("limit_hours").alias("limit_hours")
        )
    )
    # From the end of one gap to the start of the next, deliveries are known to be within the limit.
    lagged_df = HISTORY.before(
        with_day(events_df),
        silent_from=running_max(F.col("ts")),
        steady=nearest_non_null(F.col("resumes")),
    )
    prev_ts, ts = F.col("silent_from"), F.col("ts")
    is_between_gaps = F.col("steady").eqNullSafe(True)
    is_first = prev_ts.isNull() & (ts > utc_literal(_MIN_TIMESTAMP))
    is_gap = is_first | (~is_between_gaps & _exceeds_limit(prev_ts, ts))
    closed_gaps_df = lagged_df.filter(is_gap).select(
        *ASSET_KEY, prev_ts, ts.alias("silent_until"), "limit_hours"
    )
    open_gaps_df = events_df.groupBy(*ASSET_KEY).agg(
        F.max(ts).alias("silent_from"), F.max_by("limit_hours", ts).alias("limit_hours")
    )
    return closed_gaps_df.unionByName(open_gaps_df, allowMissingColumns=True)


def detect_outages(gaps: DataFrame, now: datetime) -> DataFrame:
    """Return the gaps that follow a delivery and exceed the asset's limit as of ``now``."""
    start = F.col("silent_from")
    end = F.coalesce("silent_until", utc_literal(now))
    return gaps.filter(_exceeds_limit(start, end)).select(
        *ASSET_KEY,
        start,
        end.alias("silent_until"),
        whole_units_between(start, end, timedelta(minutes=1)).alias("silent_minutes"),
        F.col("silent_until").isNull().alias("ongoing"),
    )


def start_feed_outages_stream(
    records: DataFrame,
    registry: DataFrame,
    gaps_table: PartitionedTable,
    outages_table: PartitionedTable,
    checkpoint: str,
    every: str | None = None,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Track outages (``FEED_OUTAGES_SCHEMA``): delivery gaps that exceed an active asset's limit.

    A late delivery splits or removes an outage. Every micro-batch refreshes all ongoing outages,
    regardless of which assets it contains. ``gaps_table`` holds the stream's internal state. In both
    tables from :func:`create_outage_tables`, a batch overwrites only the partitions from its
    earliest delivery onward.
    """
    limits_df = registry.filter("is_active").select(
        *ASSET_KEY, frequency_hours().alias("limit_hours")
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        now = clock()
        past_arrivals_df = batch_df.filter(F.col("ts") < utc_literal(now)).distinct()
        with cached(
            salted_join(past_arrivals_df, limits_df, ASSET_KEY, ["ts"])
        ) as deliveries_df:
            gap_ends_df = deliveries_df.withColumnRenamed("ts", "silent_until")
            min_partition_id = gap_ends_df.agg(
                F.coalesce(F.min(gaps_table.partition), F.lit(_ONGOING_PARTITION))
            ).first()[0]

            def get_affected_partitions(table: PartitionedTable) -> list[int]:
                return [
                    partition_id
                    for partition_id in table.partitions()
                    if partition_id >= min_partition_id
                ]

            updated_gaps_df = update_feed_gaps(
                gaps_table.read(get_affected_partitions(gaps_table)), deliveries_df
            )
            gaps_table.replace(updated_gaps_df, get_affected_partitions(gaps_table))
            outages_table.replace(
                detect_outages(
                    gaps_table.read(get_affected_partitions(gaps_table)), now
                ),
                get_affected_partitions(outages_table),
            )

    arrivals_df = records.select(*ASSET_KEY, F.col("received_at").alias("ts"))
    return start_foreach_batch(arrivals_df, process_batch, checkpoint, every)
