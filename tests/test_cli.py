"""Tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barlake.cli import TOKEN_VARIABLE, main
from barlake.functions.paths import month_path
from barlake.plans.assets import register_assets
from tests.support import NOW, at, get_local_path, collect_rows, make_bar_series


def test_schedule_ingests_from_csv_and_json_inputs(lake, tmp_path, capsys):
    (tmp_path / "assets.csv").write_text("exchange,ticker\nNorth,007\nNorth,quiet\n")
    record = {
        "batch_seq": 1,
        "pos": 0,
        "ticker": "007",
        "exchange": "North",
        "halted": False,
    }
    record |= {"date_text": "2024-01-01T00:00:00Z", "close": 5}
    (tmp_path / "records.json").write_text(json.dumps(record))
    options = [
        "--lake",
        str(get_local_path(lake.archive.tree)),
        "--replica",
        str(tmp_path / "copy"),
    ]

    inputs = [f"{tmp_path}/assets.csv", "--records", f"{tmp_path}/records.json"]
    exit_code = main(["schedule", *inputs, *options])

    assert exit_code == 1 and "No price data found" in capsys.readouterr().out
    assert collect_rows(lake.archive.read(), "ticker", "close", "halted") == [
        ("007", 5.0, False)
    ]
    assert (tmp_path / "copy/007/North/2024/01/007_North_202401.parquet").exists()
    assert (
        main(["replicate", *options]) == 0
        and "Copied 0 files" in capsys.readouterr().out
    )


def test_export_repair_and_reconcile_end_to_end(spark, lake, tmp_path, capsys):
    def run_export(name):
        assert main(["export", str(tmp_path / name), *options]) == 0
        return str(tmp_path / name)

    options = ["--lake", str(get_local_path(lake.archive.tree)), "--now", "2024-03-10"]
    months_df = lake.archive.merge(
        make_bar_series(spark, [1, 2]).withColumn("halted", F.lit(True))
    )
    register_assets(lake.registry, months_df, NOW)
    january_path = get_local_path(lake.archive.tree) / month_path(
        "abcusd", "North", 2024, 1
    )
    faulty_table = pq.read_table(january_path).set_column(
        2, "ts", [[at("2024-02-01"), at("2024-01-01")]]
    )
    pq.write_table(faulty_table, january_path)

    assert main(["repair", run_export("faulty"), *options]) == 0
    assert main(["replicate", *options]) == 0
    repaired_dir = run_export("repaired")
    assert main(["rebuild-ledger", repaired_dir, *options]) == 0
    assert main(["query", "reconcile_replica", repaired_dir]) == 0

    assert capsys.readouterr().out.count("in_sync") == 2
    assert collect_rows(lake.archive.read(), "month", "close", "halted") == [
        (1, 2, True),
        (2, 1, True),
    ]
    assert collect_rows(lake.ledger.read(), "stored_records", "uploaded") == [
        (1, True),
        (1, True),
    ]


def test_refresh_requires_access_token(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(TOKEN_VARIABLE, raising=False)
    with pytest.raises(ValueError, match="access token"):
        main(
            ["refresh", "--lake", str(tmp_path), "--url", "https://prices.invalid/bars"]
        )


def test_query_runs_by_name(spark, awkward_dir, tmp_path):
    assert (
        main(["query", "list_assets", str(awkward_dir), "--output", f"{tmp_path}/out"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 22
