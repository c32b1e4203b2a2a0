"""Test that skew handling matches the default code paths and distributes the rows of hot keys."""

import pytest
from pyspark.sql import functions as F

from barlake.analytics import correlations, quality
from barlake.operators import bars, faults, registry, runs, skew
from barlake.queries.exports import LakeExport
from barlake.queries.statements import load_statement
from barlake.schemas import ASSET_MONTH_KEY, DELIVERY_ORDER
from tests.support import assert_matches_sql, collect_rows, collect_values

CHUNKED_QUERIES = {
    "apply_asset_commands": lambda export: registry.replay_commands(
        export["monitored_assets"], export["asset_commands"], hot_rows=4
    ).select("command_seq", "outcome", "is_active"),
    "run_failure_streaks": lambda export: runs.find_failure_streaks(
        export["collection_runs"], hot_rows=8
    ),
    "bar_revision_history": lambda export: quality.revision_history(
        export.timed_records(), hot_rows=2
    ),
    "repair_archive": lambda export: faults.count_file_faults(
        export["archive_bars"], hot_rows=50
    ).drop(*ASSET_MONTH_KEY),
    "exchange_correlations": lambda export: correlations.exchange_correlations(
        export.stored_bars(), tile_size=2
    ),
}


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 900 rows, a third of which share one hot key."""
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 100)
    return spark.range(900, numPartitions=5).withColumn("key", key)


@pytest.mark.parametrize("name", CHUNKED_QUERIES)
def test_chunking_hot_groups_preserves_results(spark, awkward_dir, name):
    result_df = CHUNKED_QUERIES[name](LakeExport(spark, awkward_dir))
    assert assert_matches_sql(result_df, awkward_dir, load_statement(name)) > 0


def test_running_aggregates_carry_across_hot_group_chunks(lopsided):
    chunk_sizes = []
    sparse_id = F.when(F.col("id").isin(30, 870), F.col("id"))

    def scan(df, groups):
        if groups.piece:
            chunk_sizes.extend(
                collect_values(df.groupBy(groups.piece).count(), "count")
            )
        df = groups.before(
            df, n=skew.running_sum(F.lit(1)), behind=skew.nearest_non_null(sparse_id)
        )
        return groups.after(
            df,
            ahead=skew.nearest_non_null(sparse_id),
            top=skew.running_max(F.col("id")),
        )

    result_df = skew.scan_groups(
        lopsided.union(lopsided), ["key"], ["id"], scan, hot_rows=100
    )
    hot_key_rows = collect_rows(
        result_df.filter("key = -1"), "id", "n", "behind", "ahead", "top"
    )
    assert hot_key_rows == [
        (
            row_id,
            row_id // 3,
            max(
                (non_null_id for non_null_id in (30, 870) if non_null_id < row_id),
                default=None,
            ),
            min(
                (non_null_id for non_null_id in (30, 870) if non_null_id > row_id),
                default=None,
            ),
            897 if row_id < 897 else None,
        )
        for row_id in range(0, 900, 3)
    ]
    assert sum(chunk_sizes) == 300 and max(chunk_sizes) < 75


def test_consecutive_duplicates_collapse_across_chunks(spark):
    value = F.when(F.col("id").between(10, 89), None).otherwise(1)
    input_df = spark.range(100).withColumns({"key": F.lit(0), "value": value})

    def scan(df, groups):
        return skew.collapse_consecutive_duplicates(df, groups, ["value"], [])

    collapsed_df = skew.scan_groups(input_df, ["key"], ["id"], scan, hot_rows=1)
    assert collect_rows(
        collapsed_df, "number", "length", "first.id", "last.id", "next.id"
    ) == [
        (1, 10, 0, 9, 10),
        (2, 80, 10, 89, 90),
        (3, 10, 90, 99, None),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_lookup_join_matches_plain_join_at_any_broadcast_threshold(
    spark, lopsided, how, broadcast_bytes
):
    lookup_df = spark.range(-1, 50).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    joined_df = skew.lookup_join(
        lopsided, lookup_df, ["key"], ["id"], how, broadcast_bytes
    )
    assert collect_rows(joined_df, "id", "name") == collect_rows(
        lopsided.join(lookup_df, "key", how), "id", "name"
    )


def test_global_index_is_contiguous(lopsided):
    indexed_df = skew.with_global_index(lopsided, ["key", "id"], "n")
    assert [row[2] for row in collect_rows(indexed_df, "key", "id", "n")] == list(
        range(1, 901)
    )


def test_surrogate_ids_are_unique_and_above_existing_ids(spark, lopsided):
    ids = collect_values(skew.with_surrogate_ids(lopsided, ["key"], "n", 4999), "n")
    assert len(set(ids)) == 900 and min(ids) >= 5000


def test_records_are_deduplicated_only_if_a_month_is_skewed(spark, awkward_dir):
    records_df = LakeExport(spark, awkward_dir).timed_records()
    months = bars.group_by_month(records_df)
    assert (
        bars.dedup_skewed_months(records_df, months, DELIVERY_ORDER).count()
        == records_df.count()
    )
    deduped_df = bars.dedup_skewed_months(
        records_df, months, DELIVERY_ORDER, hot_rows=10
    )
    assert collect_rows(deduped_df) == collect_rows(bars.dedup_keep_last(records_df))
