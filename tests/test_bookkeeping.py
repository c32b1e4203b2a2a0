"""Tests for the persisted state and idempotency of the registry, ledger and replication jobs."""

from dataclasses import replace
from datetime import timedelta

import pytest

from barlake import schemas
from barlake.operators.ledger import build_ledger_rows
from barlake.plans import assets, ingest, maintain, replicate
from barlake.queries.exports import LakeExport
from barlake.sources.object_store import ReplayObjectStore
from tests.support import (
    NOW,
    get_file_fingerprints,
    get_local_path,
    make_df,
    records,
    collect_rows,
    collect_values,
)


@pytest.fixture
def export(spark, awkward_dir):
    return LakeExport(spark, awkward_dir)


@pytest.fixture
def three_months(spark, lake):
    """Return a lake with January, February and March pending upload."""
    batch = [{"date_text": f"2024-0{month}-01T00:00:00Z"} for month in (1, 2, 3)]
    saved_df = ingest.save_records(lake, records(spark, *batch))
    lake.ledger.replace(build_ledger_rows(saved_df, NOW))
    assets.register_assets(lake.registry, saved_df, NOW)
    return lake


def with_january_upload_failures(spark, lake, num_failures):
    failure = {"year": 2024, "month": 1, "success": False, "error_message": "denied"}
    failed_attempts = [{"attempt_seq": n, **failure} for n in range(num_failures)]
    attempts_df = make_df(spark, schemas.UPLOAD_ATTEMPTS, failed_attempts)
    return replace(lake, replica=ReplayObjectStore(lake.replica, attempts_df))


def test_sync_and_register_are_idempotent(export):
    registry = export.trial_lake("registry").registry
    config_df = export["asset_config"]
    first_df = assets.sync_assets(registry, config_df, NOW).assets.drop("action")
    next_day = NOW + timedelta(days=1)
    second_df = assets.sync_assets(registry, config_df, next_day).assets
    assert set(collect_values(second_df, "action")) == {"unchanged"}
    assert not any(
        collect_values(
            assets.register_assets(registry, config_df, next_day), "inserted"
        )
    )
    assert collect_rows(registry.read()) == collect_rows(first_df)


def test_sync_reports_invalid_entries_and_rejects_hard_deletes(spark, lake):
    assets.register_assets(
        lake.registry, make_df(spark, schemas.ASSET_FIELDS, [{}]), NOW
    )
    config_df = make_df(spark, schemas.ASSET_CONFIG, [{"pos": 7, "exchange": None}])
    result = assets.sync_assets(lake.registry, config_df, NOW, remove_orphans=True)
    assert collect_rows(result.errors, "pos", "error") == [
        (None, "Hard delete not implemented for abcusd (North)"),
        (7, "Entry lacks a ticker or an exchange"),
    ]
    assert collect_values(lake.registry.read(), "is_active") == [True]


def test_apply_commands_sets_timestamps_on_affected_assets(spark, lake):
    existing_assets = [
        {"ticker": "kept", "is_active": False},
        {"ticker": "matched", "is_active": True},
    ]
    lake.registry.replace(make_df(spark, schemas.REGISTRY, existing_assets))
    ticker_commands = [
        ("new", "deactivate"),
        ("new", "register"),
        ("new", "deactivate"),
        ("new", "register"),
        ("kept", "register"),
        ("matched", "reactivate"),
        ("unknown", "reactivate"),
    ]
    timestamps = [NOW - timedelta(hours=n) for n in range(len(ticker_commands))]
    commands = [
        {
            "command_seq": n,
            "ticker": ticker,
            "command": command,
            "issued_at": timestamps[n],
        }
        for n, (ticker, command) in enumerate(ticker_commands)
    ]
    assets.apply_commands(
        lake.registry, make_df(spark, schemas.ASSET_COMMANDS, commands)
    )
    assert collect_rows(lake.registry.read().drop("exchange")) == [
        ("kept", False, None, None, None),
        ("matched", True, None, None, timestamps[5]),
        ("new", False, 24, timestamps[1], timestamps[2]),
    ]


def test_apply_upload_log_is_idempotent(export):
    ledger = export.trial_lake("ledger").ledger
    first_df = maintain.apply_upload_log(ledger, export["upload_log"])
    assert any(collect_values(first_df, "applied"))
    assert not any(
        collect_values(
            maintain.apply_upload_log(ledger, export["upload_log"]), "applied"
        )
    )
    assert collect_rows(ledger.read()) == collect_rows(first_df.drop("applied"))


def test_rebuild_ledger_excludes_dropped_months(export):
    ledger = export.trial_lake("ledger").ledger
    result_df = maintain.rebuild_ledger(
        ledger, export["archive_bars"], export["file_listing"], NOW
    )
    retained_df = result_df.filter("action != 'dropped'")
    assert retained_df.count() < result_df.count()
    assert collect_rows(ledger.read()) == collect_rows(
        retained_df.drop("action", "was_uploaded")
    )


def test_replicate_backlog_continues_after_failure_and_skips_uploaded_months(
    spark, three_months
):
    first_run = replicate.replicate_backlog(
        with_january_upload_failures(spark, three_months, 1), NOW
    )
    assert first_run.copied() == 1
    assert collect_values(first_run.failures(), "failure") == [
        "data/abcusd/North/2024/01/abcusd_North_202401.parquet: denied"
    ]
    assert list(get_file_fingerprints(get_local_path(three_months.replica.tree))) == [
        "abcusd/North/2024/02/abcusd_North_202402.parquet"
    ]
    assert collect_values(
        replicate.replicate_backlog(three_months, NOW).months, "month"
    ) == [1]
    assert collect_rows(
        three_months.ledger.read(), "month", "uploaded", "upload_attempts"
    ) == [
        (1, True, 2),
        (2, True, 1),
        (3, False, 0),
    ]


def test_retries_follow_backoff_policy_and_are_logged_once(
    spark, three_months, monkeypatch
):
    delays = []
    monkeypatch.setattr(replicate, "sleep", delays.append)
    lake = with_january_upload_failures(spark, three_months, 9)
    policy = replicate.RetryPolicy(4, (30, 300))
    for _ in range(2):
        replicate.replicate_with_retry(lake, NOW, policy, run_key="same")
    assert delays == [30, 300, 300]
    assert collect_values(lake.uploads.read(), "month") == [1, 1, 1, 1, 2, 3]
    assert collect_rows(lake.ledger.read(), "month", "upload_attempts") == [
        (1, 4),
        (2, 1),
        (3, 1),
    ]


def test_replicate_months_does_not_update_ledger(three_months):
    before = collect_rows(three_months.ledger.read())
    outcomes_df = replicate.replicate_months(three_months, three_months.ledger.read())
    assert collect_values(outcomes_df, "success") == [True] * 3
    assert collect_rows(three_months.ledger.read()) == before
    assert collect_rows(three_months.uploads.read()) == []
