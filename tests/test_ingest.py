"""End-to-end ingestion tests, including restarts after a failure at each step."""

import json

import pytest
from pyspark.sql import functions as F

from barlake.operators import fields, payloads
from barlake.plans import ingest
from barlake.plans.replicate import RetryPolicy
from barlake.schemas import RESPONSES
from barlake.session import materialize
from barlake.sources.tables import AppendLog, KeyedTable
from tests.doubles import FlakyTree, InjectedFailure, stop
from tests.support import (
    ASSET,
    NOW,
    make_response_body,
    get_file_fingerprints,
    get_local_path,
    make_df,
    records,
    responses,
    collect_rows,
    collect_values,
)

TWO_MONTH_BARS = [
    {"date_text": "2024-01-15T00:00:00Z", "close": 1.0},
    {"timestamp_text": "2024-01-15 00:00:00", "close": 2.0},
    {"date_text": "2024-01-31T23:30:00-05:00", "close": 3.0},
    {"date_text": "soon", "timestamp_text": "2024-01-16T00:00:00Z", "close": 4.0},
    {"close": 5.0},
    {"date_text": "2024-01-15T00:00:00Z", "close": 6.0, "ticker": None},
]


def assert_two_months_ingested_once(lake):
    assert collect_rows(lake.archive.read(), "month", "close") == [(1, 2.0), (2, 3.0)]
    ledger_columns = [
        "month",
        "records_count",
        "stored_records",
        "uploaded",
        "upload_attempts",
    ]
    assert collect_rows(lake.ledger.read(), *ledger_columns) == [
        (1, 2, 1, True, 1),
        (2, 1, 1, True, 1),
    ]
    assert collect_rows(lake.uploads.read(), "month", "success") == [
        (1, True),
        (2, True),
    ]
    rejected = collect_rows(lake.quarantine.read(), "reason", "record")
    assert [(reason, json.loads(record)["close"]) for reason, record in rejected] == [
        ("missing", 5.0),
        ("no asset", 6.0),
        ("unreadable", 4.0),
    ]
    files = collect_rows(
        lake.ledger.read(), "local_path", "object_key", "file_size_bytes"
    )
    for path, key, size in files:
        content = (get_local_path(lake.archive.tree) / path).read_bytes()
        assert (
            content == (get_local_path(lake.replica.tree) / key).read_bytes()
            and len(content) == size
        )


def test_ingest_writes_archive_ledger_and_replica(spark, lake):
    result = ingest.ingest_bars(lake, records(spark, *TWO_MONTH_BARS), NOW)
    assert collect_rows(result.summary()) == [("abcusd", "North", 3, 2, 0)]
    assert_two_months_ingested_once(lake)


def test_empty_input_raises(spark, lake):
    with pytest.raises(ValueError, match="No data to save"):
        ingest.ingest_bars(lake, records(spark), NOW)


@pytest.mark.parametrize(
    ("table", "method", "label"),
    [
        (AppendLog, "append", "run.saved"),
        (KeyedTable, "upsert", "run.saved"),
        (AppendLog, "append", "run.try1"),
        (KeyedTable, "upsert", "run.copied"),
    ],
)
def test_restart_matches_uninterrupted_run(
    spark, lake, monkeypatch, table, method, label
):
    original_write = getattr(table, method)

    def fail_at_label(self, *args):
        labels = [arg for arg in args if isinstance(arg, str)]
        return stop() if label in labels else original_write(self, *args)

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(table, method, fail_at_label)
        ingest.ingest_bars(lake, records(spark, *TWO_MONTH_BARS), NOW, run_key="run")
    data_path = get_local_path(lake.archive.tree) / "data"
    fingerprints_before = get_file_fingerprints(data_path)

    ingest.ingest_bars(lake, records(spark, *TWO_MONTH_BARS), NOW, run_key="run")

    assert_two_months_ingested_once(lake)
    assert fingerprints_before.items() <= get_file_fingerprints(data_path).items()


def test_task_retry_after_write_is_idempotent(spark, lake):
    ingest.save_records(lake, records(spark, TWO_MONTH_BARS[0]))
    for store in lake.archive, lake.replica:
        store.tree = FlakyTree(store.tree.root)
    ingest.ingest_bars(lake, records(spark, *TWO_MONTH_BARS), NOW)
    assert lake.archive.tree.exists("lost-a-task") and lake.replica.tree.exists(
        "lost-a-task"
    )
    assert_two_months_ingested_once(lake)


def test_retried_merge_reports_original_pre_merge_counts(spark, lake, monkeypatch):
    ingest.save_records(lake, records(spark, TWO_MONTH_BARS[0]))
    plan_merge = lake.archive.plan_merge
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(
            lake.archive, "plan_merge", lambda *args: stop(plan_merge(*args).collect())
        )
        ingest.save_records(lake, records(spark, *TWO_MONTH_BARS), "run")
    saved_df = ingest.save_records(lake, records(spark, *TWO_MONTH_BARS), "run")
    assert collect_rows(saved_df, "month", "stored_before", "stored_records") == [
        (1, 1, 1),
        (2, 0, 1),
    ]


def test_failed_upload_is_retried_without_failing_job_or_other_uploads(spark, lake):
    blocked_path = get_local_path(lake.replica.tree) / "abcusd/North/2024/01"
    blocked_path.parent.mkdir(parents=True)
    blocked_path.write_text("a file where the month's folder should be")

    result = ingest.ingest_bars(
        lake, records(spark, *TWO_MONTH_BARS), NOW, RetryPolicy(max_tries=4)
    )

    assert collect_values(result.summary(), "failed_uploads") == [1]
    ledger_rows = collect_rows(
        lake.ledger.read(), "month", "uploaded", "upload_attempts", "upload_error"
    )
    assert ledger_rows[0][:3] == (1, False, 4) and ledger_rows[0][3].startswith(
        "Failed to upload: "
    )
    assert ledger_rows[1] == (2, True, 1, None)
    assert len(set(collect_values(lake.uploads.read(), "attempt_seq"))) == 5


def test_late_arriving_response_does_not_overwrite_newer_data(spark, lake):
    def make_response_df(request_id, *days):
        entries = [
            {"date": f"2024-01-0{day}T00:00:00Z", "close": request_id} for day in days
        ]
        return responses(
            spark,
            {
                "request_id": request_id,
                "body": make_response_body(*entries, ticker="other"),
            },
        )

    ingest.ingest_responses(lake, make_response_df(9, 1), NOW)
    ingest.ingest_responses(lake, make_response_df(5, 1, 2), NOW)
    assert collect_rows(lake.archive.read(), "file_pos", "ticker", "close") == [
        (0, "abcusd", 9.0),
        (1, "abcusd", 5.0),
    ]


def test_invalid_responses_write_no_bars_and_are_quarantined_with_root_cause(
    spark, lake
):
    quota_error = {"status_code": 429, "body": '{"error": "quota"}'}
    responses_df = responses(
        spark,
        quota_error,
        '{"error": "plan"}',
        "[]",
        make_response_body(),
        make_response_body({"date": "soon"}),
    )
    ingest.ingest_responses(lake, responses_df, NOW)
    assert lake.archive.is_empty() and collect_rows(lake.ledger.read()) == []
    rejected = collect_rows(lake.quarantine.read(), "reason", "record")
    assert [
        (reason, json.loads(record).get("detail")) for reason, record in rejected
    ] == [
        ("API request failed", "quota"),
        ("API result contains error", "plan"),
        ("Invalid API response format", None),
        ("No price data found in API response", None),
        ("unreadable", "soon"),
    ]


def test_parses_three_years_of_minute_bars_in_one_response(spark):
    entry = '{"date":"2024-01-01T00:00:00Z","open":1.25,"high":1.25,"low":1.25,"close":1.25,'
    entry += '"volume":1234.5678,"volumeNotional":1234.5678,"tradesDone":12}'
    count = 3 * 365 * 1440
    body_parts = (
        F.lit('[{"priceData":['),
        F.repeat(F.lit(entry + ","), "times"),
        F.lit(entry + "]}]"),
    )
    response_df = make_df(
        spark, f"{RESPONSES}, times int", [{"status_code": 200, "times": count - 1}]
    )
    response_df = materialize(response_df)
    entries_df = payloads.flatten_responses(
        response_df.withColumn("body", F.concat(*body_parts))
    )
    assert collect_rows(entries_df.agg(F.count("ts"), F.max("pos"))) == [
        (count, count - 1)
    ]


def test_duplicate_json_keys_keep_last_value(spark):
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    entry = '{"date":"","date":"2024-01-01 00:00:00","close":1,"close":2,"x":"a","x":{"y":1,"y":2}}'
    valid_body = f'[{{"priceData":[{entry}]}},{{"x":1,"x":2}}]'
    responses_df = responses(spark, valid_body, '{"error":1,"error":"b"}')
    classifications = collect_rows(
        payloads.classify_responses(responses_df), "usable", "detail"
    )
    assert classifications == [(False, "b"), (True, None)]
    entries_df = payloads.flatten_responses(responses_df).dropna(subset="ts")
    assert collect_rows(entries_df, "close", "extra_fields") == [
        (2.0, [("x", '{"y":1,"y":2}')])
    ]
    field_profile = collect_rows(
        payloads.profile_entry_fields(responses_df), "field", "json_type", "entries"
    )
    assert field_profile == [
        ("close", "number", 1),
        ("date", "string", 1),
        ("x", "object", 1),
    ]


def test_schema_evolution_adds_columns_and_preserves_them_across_merges(spark, lake):
    def ingest_day(day, **extra_fields):
        entry = {
            "date": f"2024-01-0{day} 00:00:00",
            "close": day,
            "ticker": "ignored",
            **extra_fields,
        }
        responses_df = responses(
            spark, {"request_id": day, "body": make_response_body(entry)}
        )
        ingest.ingest_responses(lake, responses_df, NOW)

    edge_case_fields = dict.fromkeys(
        ["Close", "a.b", "ts", "error", "_x", "", "o p", "OPENINTEREST"], "v"
    )
    ingest_day(1, openInterest=7.5, flags=["a", 1], empty="", nothing=None)
    ingest_day(2, **edge_case_fields)
    ingest_day(3, Close="w")
    record_df = records(spark, {"date_text": "2024-01-04 00:00:00", "close": 4.0})
    ingest.save_records(lake, record_df.withColumn("openInterest", F.lit(8)))
    archive_df = lake.archive.read()
    assert collect_rows(archive_df, "close", "openInterest") == [
        (1, "7.5"),
        (2, None),
        (3, None),
        (4, "8"),
    ]
    assert [
        (ts.day, *rest)
        for ts, *rest in collect_rows(
            fields.unpivot_extra_fields(archive_df).drop(*ASSET)
        )
    ] == [
        (1, "empty", ""),
        (1, "flags", '["a",1]'),
        (1, "openInterest", "7.5"),
        *((2, name, "v") for name in sorted(edge_case_fields)),
        (3, "Close", "w"),
        (4, "openInterest", "8"),
    ]


def test_fields_beyond_column_limit_go_to_overflow_column(spark, lake):
    entry = {"date": "2024-01-01 00:00:00", "a": 1, "b": 2, "c": "3"}
    entries_df = payloads.flatten_responses(responses(spark, make_response_body(entry)))
    archive_schema = lake.archive.schema()
    expanded_df = fields.expand_extra_fields(
        entries_df, archive_schema, max_columns=len(archive_schema) + 1
    )
    assert expanded_df.columns[-2:] == ["a", "more_fields"]
    assert collect_rows(
        fields.unpivot_extra_fields(expanded_df), "field", "value"
    ) == list(zip("abc", "123"))
