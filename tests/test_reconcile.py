"""Tests for replica restore, verification and export, and for merging asset name variants."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barlake import schemas
from barlake.cli import main
from barlake.functions.paths import month_path
from barlake.operators.registry import resolve_canonical_names
from barlake.plans import ingest, maintain, reconcile, replicate
from barlake.session import materialize
from tests.doubles import InjectedFailure, stop
from tests.support import (
    ASSET,
    NOW,
    at,
    get_file_fingerprints,
    get_local_path,
    make_df,
    records,
    collect_rows,
    collect_values,
)

PATHS = {month: month_path(*ASSET.values(), 2024, month) for month in (1, 2, 3)}
KEYS = {month: path.removeprefix("data/") for month, path in PATHS.items()}


def make_three_month_records(spark):
    bars = [
        {
            "date_text": f"2024-0{month}-01 00:00:00",
            "close": float(month),
            "trades_done": month,
        }
        for month in PATHS
    ]
    return records(spark, *bars)


def block(directory):
    directory.parent.mkdir(parents=True, exist_ok=True)
    directory.write_text("a file where the month's folder should be")


def test_restore_recovers_missing_months_despite_crash_and_failed_download(
    spark, lake, monkeypatch
):
    ingest.ingest_bars(lake, make_three_month_records(spark), NOW)
    root = get_local_path(lake.archive.tree)
    restore_time = at("2024-04-01")
    for month in (1, 2):
        (root / PATHS[month]).unlink()
    (root / PATHS[2]).parent.rmdir()
    block((root / PATHS[2]).parent)
    fingerprints_before = get_file_fingerprints(root / "data") | get_file_fingerprints(
        root / "replica"
    )

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(lake.ledger, "upsert", stop)
        reconcile.restore_from_replica(lake, restore_time)
    result = reconcile.restore_from_replica(lake, restore_time)

    assert collect_rows(result.months, "month", "action", "records_count") == [
        (1, "replaced", 1)
    ]
    assert collect_values(result.failures, "failure")[0].startswith(
        f"{PATHS[2]}: Failed to download"
    )
    assert (root / PATHS[1]).read_bytes() == (root / "replica" / KEYS[1]).read_bytes()
    assert (
        get_file_fingerprints(root / "data") | get_file_fingerprints(root / "replica")
        == fingerprints_before
    )
    ledger_rows = collect_rows(
        lake.ledger.read(), "month", "uploaded", "upload_attempts", "updated_at"
    )
    assert ledger_rows == [
        (1, True, 0, restore_time),
        (2, True, 1, NOW),
        (3, True, 1, NOW),
    ]
    assert reconcile.restore_from_replica(lake, restore_time).months.isEmpty()


def test_restore_reports_and_skips_corrupt_and_legacy_files(spark, lake):
    replica_root = get_local_path(lake.replica.tree)
    for month in (1, 2):
        (replica_root / KEYS[month]).parent.mkdir(parents=True)
    (replica_root / KEYS[1]).write_text("deliberately not Parquet")
    pq.write_table(pa.table({"timestamp": [at("2024-02-01")]}), replica_root / KEYS[2])
    result = reconcile.restore_from_replica(lake, NOW)
    assert collect_values(result.failures, "month") == [1, 2]
    assert lake.archive.is_empty() and lake.ledger.read().isEmpty()


def test_replica_mismatch_is_detected_requeued_and_repaired_via_cli(spark, lake):
    ingest.ingest_bars(lake, make_three_month_records(spark), NOW)
    lake.registry.replace(make_df(spark, schemas.REGISTRY, [{"is_active": True}]))
    replica_root = get_local_path(lake.replica.tree)
    cli_args = ["--lake", lake.archive.tree.root]
    timestamps = [at("2024-01-01"), at("2024-01-01"), at("2024-01-05"), None]
    pq.write_table(
        pa.table({"timestamp": timestamps, "close": [1, 9, 5, 0]}),
        replica_root / KEYS[1],
    )
    (replica_root / KEYS[2]).write_text("deliberately not Parquet")

    assert collect_rows(reconcile.verify_replica(lake.archive, lake.replica)) == [
        (KEYS[1], 1, 4, 0, 1, 1, at("2024-01-01"), False),
        (KEYS[2], 1, 0, 1, 0, 0, at("2024-02-01"), False),
        (KEYS[3], 1, 1, 0, 0, 0, None, True),
    ]
    commands = ["requeue", "replicate", "mark-complete", "verify"]
    assert [main([command, *cli_args]) for command in commands] == [0] * 4


def test_verify_replica_scans_each_side_once(spark, lake, capsys):
    ingest.ingest_bars(lake, make_three_month_records(spark), NOW)
    comparison_df = reconcile.verify_replica(lake.archive, lake.replica)
    comparison_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 2
    assert collect_values(comparison_df, "same_bars") == [True] * 3


def test_export_uses_legacy_column_names_and_attempts_all_uploads_before_raising(
    spark, lake
):
    ingest.save_records(lake, make_three_month_records(spark).drop("open_interest"))
    replica_root = get_local_path(lake.replica.tree)
    block((replica_root / KEYS[1]).parent)
    with pytest.raises(
        replicate.CopyError, match=f"1 files: {PATHS[1]}: Failed to upload"
    ):
        replicate.export_archive(lake.archive, lake.replica, strict=True)

    march_table = pq.read_table(replica_root / KEYS[3])
    legacy_columns = (
        "timestamp open high low close volume volumeNotional tradesDone ticker exchange"
    )
    assert march_table.column_names == legacy_columns.split() and march_table[
        "tradesDone"
    ].to_pylist() == [3]
    expected_utc = pa.array([at("2024-03-01")], pa.timestamp("us", "UTC"))
    assert march_table["timestamp"].combine_chunks() == expected_utc


def test_strict_replication_records_all_outcomes_before_raising(spark, lake):
    saved_df = ingest.save_records(lake, make_three_month_records(spark))
    ingest.upsert_ledger_months(lake, saved_df, NOW, "run")
    lake.registry.replace(make_df(spark, schemas.REGISTRY, [{"is_active": True}]))
    (get_local_path(lake.archive.tree) / PATHS[1]).unlink()
    with pytest.raises(
        replicate.CopyError, match=f"{PATHS[1]}: missing file"
    ) as exc_info:
        replicate.replicate_backlog(lake, NOW, strict=True)
    assert collect_values(exc_info.value.failures, "month") == [1]
    ledger_rows = collect_rows(
        lake.ledger.read(), "month", "uploaded", "upload_attempts"
    )
    assert ledger_rows == [(1, False, 1), (2, True, 1), (3, False, 0)]
    with pytest.raises(replicate.CopyError, match="Monthly file not found"):
        replicate.replicate_months(lake, saved_df, strict=True)


def test_name_variants_merge_into_active_asset_idempotently(spark, lake):
    assets = [("ab", False), ("A/B", True), ("other", True)]
    registry_df = make_df(
        spark,
        schemas.REGISTRY,
        [{"ticker": t, "is_active": active} for t, active in assets],
    )
    lake.registry.replace(registry_df)
    for ticker, days in [("A/B", "12"), ("ab", "23"), ("a b", "4")]:
        bars = [
            {"ticker": ticker, "date_text": f"2024-01-0{day} 00:00:00"} for day in days
        ]
        ingest.save_records(lake, records(spark, *bars))

    for _ in range(2):
        exported_df = materialize(lake.archive.file_rows())
        maintain.merge_asset_spellings(
            lake, resolve_canonical_names(registry_df), exported_df, NOW
        )
        archive_rows = collect_rows(lake.archive.read(), "ticker", "ts", "from_ticker")
        assert [
            (ticker, ts.day, from_ticker) for ticker, ts, from_ticker in archive_rows
        ] == [
            *[("A/B", 1, "A/B"), ("A/B", 2, "ab"), ("A/B", 3, "ab")],
            *[("a b", 4, None), ("ab", 2, None), ("ab", 3, None)],
        ]
    ledger_rows = collect_rows(
        lake.ledger.read(), "ticker", "stored_records", "uploaded"
    )
    assert ledger_rows == [("A/B", 3, False)]
