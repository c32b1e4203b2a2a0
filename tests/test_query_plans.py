"""Regression tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from barlake.queries.catalog import get_all_queries

SERIES_QUERIES = [
    "bar_gaps",
    "daily_returns",
    "fill_short_gaps",
    "max_drawdown",
    "price_spikes",
    "rolling_indicators",
    "smoothed_prices",
    "top_movers",
    "trades_asof_bars",
]
REPORT_QUERIES = [
    "asset_health",
    "coalesce_requests",
    "configured_assets",
    "explode_bars",
    "list_assets",
    "merge_change_feed",
    "payload_schema_drift",
    "request_coverage",
    "run_statistics",
    "similar_asset_names",
]


@pytest.fixture
def plan(spark, data_dir, capsys):
    def explain_query(name):
        get_all_queries()[name](spark, str(data_dir / "sf0.01")).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize("name", SERIES_QUERIES + REPORT_QUERIES)
def test_plan_has_no_python_udf_single_partition_or_keyless_join(plan, name):
    assert not re.findall(
        "Python|Pandas|Arrow|SinglePartition|Cartesian|NestedLoop", plan(name)
    )


@pytest.mark.parametrize("name", SERIES_QUERIES)
def test_series_queries_prune_unused_columns(plan, name):
    for schema in re.findall(r"ReadSchema: (.*)", plan(name)):
        assert not re.findall("note|file_path|open|volume_notional", schema)


def test_dedup_reduces_map_side_before_single_shuffle(plan):
    plan_text = plan("dedup_keep_last")
    assert (
        re.search(r"row_number\(\), 1, Partial", plan_text)
        and plan_text.count("hashpartitioning") == 1
    )


@pytest.mark.parametrize(
    ("name", "costly_call"),
    [
        ("dedup_keep_last", "RLIKE"),
        ("explode_bars", "from_json(ArrayType(ArrayType"),
        ("explode_bars", "from_json(StructField(priceData"),
        ("explode_bars", "from_json(StructField(date"),
        ("classify_responses", "from_json(ArrayType(ArrayType"),
        ("classify_responses", "from_json(StructField(priceData"),
    ],
)
def test_text_is_parsed_once(plan, name, costly_call):
    assert plan(name).count(costly_call) == 1


def test_filters_are_pushed_down_to_scan(plan):
    assert re.search(
        r"PushedFilters: .*EqualTo\(status,completed\)", plan("stale_assets")
    )
    assert re.search(
        r"PushedFilters: .*GreaterThan\(price,0.0\)", plan("resample_ohlcv")
    )


def test_read_month_scans_single_file(spark, data_dir):
    [file] = get_all_queries()["read_month"](
        spark, str(data_dir / "sf0.01")
    ).inputFiles()
    assert file.endswith(
        "data/zorvaquvo/Kelvorat/2024/01/zorvaquvo_Kelvorat_202401.parquet"
    )
