"""Skew-resistant deduplication, joins and window operations for data with hot keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlake.session import materialize, get_shuffle_partitions

# Groups with more rows than this are split into range buckets before windowing.
HOT_KEY_ROW_THRESHOLD = 500_000

# Maximum size of a broadcast table, measured as serialized JSON.
BROADCAST_THRESHOLD_BYTES = 64 << 20

NUM_ID_BUCKETS = 1024


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key; nulls sort lowest.

    Spark plans this as a window group limit on both sides of the shuffle, so each task emits at
    most one row per key regardless of skew.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    ranked_df = df.withColumn("_rank", F.row_number().over(window))
    return ranked_df.filter(F.col("_rank") == 1).drop("_rank")


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming rows with equal ``keys`` are exact duplicates."""
    return get_latest_per_key(df, keys, keys)


def compute_salt(df: DataFrame, *cols: Column | str) -> Column:
    """Return a deterministic salt with enough distinct values to spread a hot key over all tasks."""
    return F.pmod(F.xxhash64(*cols), F.lit(4 * get_shuffle_partitions(df.sparkSession)))


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table of any size that has one row per join key.

    Each key's rows are spread over all tasks by hashing the ``salt_by`` columns. Lookup rows are
    replicated only for the salts that occur, so rare keys add no overhead.
    """
    salted_df = skewed_df.withColumn("_salt", compute_salt(skewed_df, *salt_by))
    salted_lookup_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], how).drop("_salt")


def lookup_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Broadcast ``lookup_df`` to avoid a shuffle if it is small; otherwise use :func:`salted_join`.

    The size of ``lookup_df`` is measured eagerly, so it should be cheap to compute.
    """
    size_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= broadcast_bytes:
        return skewed_df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(skewed_df, lookup_df, join_keys, salt_by, how)


class RunningAggregate(NamedTuple):
    """A running aggregate that can be computed per bucket and merged. See :class:`OrderedGroups`."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    positional: bool = False


def running_sum(value: Column) -> RunningAggregate:
    """Return a running sum that is 0 when there are no values."""
    return RunningAggregate(
        value, F.sum, lambda partial, carry: F.zeroifnull(partial) + F.zeroifnull(carry)
    )


def running_max(value: Column) -> RunningAggregate:
    """Return a running maximum."""
    return RunningAggregate(value, F.max, F.greatest)


def nearest_non_null(value: Column) -> RunningAggregate:
    """Return a running aggregate that selects the nearest non-null value."""
    return RunningAggregate(
        value, lambda column: F.last(column, True), F.coalesce, positional=True
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Running aggregates over rows partitioned by ``keys`` and sorted, without ties, by ``order``.

    ``piece`` optionally names a bucket column that is non-decreasing in that order, such as the
    date of a timestamp. If set, windows run within each bucket, and one partial aggregate per
    bucket carries the result across bucket boundaries. No task then holds more than one bucket
    or one group's partial aggregates.
    """

    keys: Sequence[str]
    order: Sequence[str]
    piece: str | None = None

    def before(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add columns that aggregate the preceding rows in each row's group."""
        return self._scan(df, aggregates, forward=True)

    def after(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add columns that aggregate the following rows in each row's group."""
        return self._scan(df, aggregates, forward=False)

    def _scan(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate], forward: bool
    ) -> DataFrame:
        partition_keys = [*self.keys, self.piece] if self.piece else list(self.keys)
        window = _exclusive_running_window(partition_keys, self.order, forward)
        scanned_df = df.withColumns(
            {
                name: agg.aggregate(agg.value).over(window)
                for name, agg in aggregates.items()
            }
        )
        carry_cols = dict.fromkeys(aggregates, F.lit(None))
        if self.piece:
            scanned_df = scanned_df.join(
                self._carries(df, aggregates, forward), partition_keys, "left"
            )
            carry_cols = {name: F.col("_carry")[name] for name in aggregates}
        return scanned_df.withColumns(
            {
                name: agg.combine(F.col(name), carry_cols[name])
                for name, agg in aggregates.items()
            }
        ).drop("_carry")

    def _carries(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate], forward: bool
    ) -> DataFrame:
        """Return one row per bucket, with ``_carry`` aggregating the prior buckets in scan order."""
        sort_key = (
            F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
        )
        last_by = F.max_by if forward else F.min_by

        def aggregate_bucket(agg: RunningAggregate) -> Column:
            if agg.positional:
                return last_by(agg.value, F.when(agg.value.isNotNull(), sort_key))
            return agg.aggregate(agg.value)

        partials_df = df.groupBy(*self.keys, self.piece).agg(
            *(aggregate_bucket(agg).alias(name) for name, agg in aggregates.items())
        )
        window = _exclusive_running_window(self.keys, [self.piece], forward)
        carry_cols = [
            agg.aggregate(F.col(name)).over(window).alias(name)
            for name, agg in aggregates.items()
        ]
        return partials_df.select(
            *self.keys, self.piece, F.struct(*carry_cols).alias("_carry")
        )


def _exclusive_running_window(
    keys: Sequence[str], order_by: Sequence[str], forward: bool
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(
        *map(F.asc if forward else F.desc, order_by)
    )
    return window.rowsBetween(Window.unboundedPreceding, -1)


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scan_fn: Callable[[DataFrame, OrderedGroups], DataFrame],
    hot_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Apply ``scan_fn`` to ordered groups of unbounded size.

    Groups of up to ``hot_rows`` rows use one shuffle and plain windows. Larger groups are first
    split into evenly sized range buckets. Rows are deduplicated on ``keys`` and ``order_by``.
    """
    keys, dedup_keys = list(keys), [*keys, *order_by]
    hot_keys_df = materialize(
        df.groupBy(*keys).count().filter(F.col("count") > hot_rows).drop("count")
    )

    def scan_unbucketed(groups_df: DataFrame) -> DataFrame:
        return scan_fn(
            _deduplicate_sorted(groups_df, keys, order_by),
            OrderedGroups(keys, order_by),
        )

    if hot_keys_df.isEmpty():
        return scan_unbucketed(df)
    hot_df, cold_df = (
        lookup_join(df, hot_keys_df, keys, order_by, how) for how in ("semi", "anti")
    )
    bucketed_df = _assign_range_buckets(deduplicate(hot_df, dedup_keys), dedup_keys)
    scanned_df = scan_fn(bucketed_df, OrderedGroups(keys, order_by, "_piece")).drop(
        "_piece"
    )
    return scan_unbucketed(cold_df).unionByName(scanned_df)


def _deduplicate_sorted(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Drop duplicates, reusing the shuffle and sort that the downstream windows require."""
    sort_key = F.struct(*order_by)
    prev_sort_key = F.lag(sort_key).over(Window.partitionBy(*keys).orderBy(*order_by))
    flagged_df = df.withColumn("_copy", sort_key.eqNullSafe(prev_sort_key))
    return flagged_df.filter(~F.col("_copy")).drop("_copy")


def _assign_range_buckets(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add the range partition id as ``_piece``, materialized because range bounds are sampled."""
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by
    )
    return materialize(partitioned_df.withColumn("_piece", F.spark_partition_id()))


def collapse_consecutive_duplicates(
    df: DataFrame,
    groups: OrderedGroups,
    compare_cols: Sequence[str],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return one row per run of consecutive rows with equal ``compare_cols`` (gaps and islands).

    Each output row has the group keys, ``number`` (1-based within the group), ``length``, and
    three structs of the ordering columns and ``keep_cols``: the run's ``first`` and ``last``
    rows, and the ``next`` row after the run.
    """
    values = F.struct(*compare_cols)
    row = F.struct(*groups.order, *keep_cols)
    df = groups.before(df, _previous=nearest_non_null(values))
    df = df.withColumn("_starts", (~values.eqNullSafe(F.col("_previous"))).cast("int"))
    df = groups.before(df, _started=running_sum(F.col("_starts")))
    runs_df = df.groupBy(
        *groups.keys, (F.col("_started") + F.col("_starts")).alias("number")
    ).agg(
        F.count("*").alias("length"),
        F.min(row).alias("first"),
        F.max(row).alias("last"),
        *([F.min(groups.piece).alias(groups.piece)] if groups.piece else []),
    )
    run_groups = OrderedGroups(groups.keys, ["number"], groups.piece)
    return run_groups.after(runs_df, next=nearest_non_null(F.col("first")))


def with_global_index(
    df: DataFrame, order_by: Sequence[str], index_col: str
) -> DataFrame:
    """Add a 1-based global row number in the given order, without a single-partition sort."""
    bucketed_df = _assign_range_buckets(df, order_by)
    bucket_sizes = dict(bucketed_df.groupBy("_piece").count().collect())
    offsets = accumulate(
        (bucket_sizes.get(n, 0) for n in range(max(bucket_sizes, default=0))), initial=0
    )
    offset = F.get(F.lit(list(offsets)), F.col("_piece")).cast("long")
    local_index = F.row_number().over(Window.partitionBy("_piece").orderBy(*order_by))
    return bucketed_df.withColumn(index_col, offset + local_index).drop("_piece")


def with_surrogate_ids(
    df: DataFrame, keys: Sequence[str], id_col: str, max_id: int
) -> DataFrame:
    """Assign unique ids greater than ``max_id``, allowing gaps to avoid a global sort."""
    bucket = F.pmod(F.xxhash64(*keys), F.lit(NUM_ID_BUCKETS))
    local_index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("long") - 1
    )
    return df.withColumn(id_col, max_id + 1 + local_index * NUM_ID_BUCKETS + bucket)
