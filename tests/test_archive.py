"""Tests for merging, reading, importing and repairing monthly archive files."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.paths import month_path
from barlake.functions.times import year_month_columns
from barlake.lake import Lake
from barlake.operators.faults import count_file_faults
from barlake.operators.ledger import get_replication_backlog
from barlake.plans import ingest, maintain
from barlake.queries.archive import list_files
from barlake.session import materialize, get_shuffle_partitions
from tests.support import (
    ASSET,
    NOW,
    at,
    get_file_fingerprints,
    get_local_path,
    make_df,
    records,
    collect_rows,
    run_sql,
    make_bar_series,
    collect_values,
)

JANUARY, FEBRUARY, MARCH, APRIL = (
    month_path(*ASSET.values(), 2024, month) for month in (1, 2, 3, 4)
)


def make_bar(day, close, **extra_fields):
    return {"date_text": f"2024-{day}T00:00:00Z", "close": float(close), **extra_fields}


def test_upsert_replaces_whole_bar_and_leaves_other_months_unchanged(spark, lake):
    ingest.save_records(
        lake, records(spark, make_bar("01-20", 1, volume=9.0), make_bar("02-01", 2))
    )
    root = get_local_path(lake.archive.tree)
    before = get_file_fingerprints(root)
    ingest.save_records(
        lake, records(spark, make_bar("01-20", 3), make_bar("01-05", 4), batch_seq=0)
    )

    january_df = lake.archive.read_month(*ASSET.values(), 2024, 1)
    assert [(row.close, row.volume) for row in january_df.collect()] == [
        (4.0, None),
        (3.0, None),
    ]
    after = get_file_fingerprints(root)
    assert after[FEBRUARY] == before[FEBRUARY] and after[JANUARY] != before[JANUARY]
    assert [path.name for path in (root / JANUARY).parent.iterdir()] == [
        (root / JANUARY).name
    ]
    assert (
        pq.read_metadata(root / JANUARY).row_group(0).column(0).compression == "SNAPPY"
    )


def test_merge_spreads_sparse_months_across_all_partitions_in_one_shuffle(
    spark, lake, capsys
):
    timestamps = [
        at(f"{year}-{month:02}-01")
        for year in range(2019, 2024)
        for month in range(1, 13)
    ]
    bars_df = make_df(spark, schemas.BARS, [{"ts": ts} for ts in timestamps])
    for _ in ("into an empty archive", "into stored months"):
        merge_df = lake.archive.plan_merge(
            bars_df, bars_df.withColumns(year_month_columns("ts"))
        )
        merge_df.explain("formatted")
        assert capsys.readouterr().out.count("hashpartitioning") == 1
        partition_ids = [
            pid for (pid,) in merge_df.select(F.spark_partition_id()).collect()
        ]
        assert len(partition_ids) == len(timestamps) and len(
            set(partition_ids)
        ) == get_shuffle_partitions(spark)


def test_restart_does_not_reparse_saved_records(spark, lake, monkeypatch):
    batch_df = records(spark, make_bar("01-01", 1), {"date_text": "soon"})
    ingest.save_records(lake, batch_df, "run")
    monkeypatch.setattr(
        ingest.bars, "normalize_timestamp", lambda _: pytest.fail("parsed again")
    )
    result = ingest.ingest_bars(lake, batch_df, NOW, run_key="run")
    assert collect_rows(result.months, "stored_records", "uploaded") == [(1, True)]
    assert collect_values(lake.quarantine.read(), "reason") == ["unreadable"]


def test_merge_preserves_extra_column_and_rejects_type_change(spark, lake):
    ingest.save_records(
        lake, records(spark, make_bar("01-01", 1)).withColumn("halted", F.lit(True))
    )
    ingest.save_records(lake, records(spark, make_bar("01-02", 2)))
    assert collect_rows(lake.archive.read(), "close", "halted") == [
        (1.0, True),
        (2.0, None),
    ]
    with pytest.raises(ValueError, match="halted is stored as boolean"):
        ingest.save_records(
            lake, records(spark, make_bar("01-03", 3)).withColumn("halted", F.lit("no"))
        )


DELIVERY_STRATEGY = st.lists(
    st.sampled_from(["01-01", "01-31", "02-01"]), min_size=1, max_size=5
)


@settings(max_examples=3, deadline=None, database=None, phases=[Phase.generate])
@given(DELIVERY_STRATEGY, DELIVERY_STRATEGY)
def test_last_write_wins_across_merges_and_replays(
    spark, tmp_path_factory, first_days, second_days
):
    lake = Lake.at(spark, tmp_path_factory.mktemp("lake"))
    expected = {}
    for base_close, days in [(0, first_days), (10, second_days), (10, second_days)]:
        batch = [
            make_bar(day, close) for close, day in enumerate(days, start=base_close)
        ]
        ingest.save_records(lake, records(spark, *batch))
        expected |= {
            at(f"2024-{day}"): close for close, day in enumerate(days, start=base_close)
        }
    assert collect_rows(lake.archive.read(), "ts", "close") == sorted(expected.items())


def test_edge_case_tickers_round_trip_without_collisions(spark, lake):
    tickers = ["007", "7", "a/b", "AB", "ab", "ab ", "ž", "X:*", "_a", "../..", ""]
    batch = [
        make_bar("01-01", close, ticker=ticker) for close, ticker in enumerate(tickers)
    ]
    ingest.save_records(lake, records(spark, *batch))
    for close, ticker in enumerate(tickers):
        month_df = lake.archive.read_month(ticker, "North", 2024, 1)
        assert collect_rows(month_df, "ticker", "close") == [(ticker, close)]
    assert collect_values(lake.archive.read(), "ticker") == sorted(tickers)
    filtered_df = lake.archive.read([(ticker, "North") for ticker in tickers])
    assert collect_values(filtered_df, "ticker") == sorted(tickers)


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"ts": [at("2024-01-01"), at("2024-02-01")]}, "needs a repair first"),
        ({"ts": [at("2024-01-01"), None]}, "needs a repair first"),
        ({"ts": [at("2024-01-01")], "remark": ["by hand"]}, "undeclared columns"),
    ],
)
def test_merge_fails_instead_of_dropping_stored_data(spark, lake, columns, complaint):
    ingest.save_records(
        lake, records(spark, make_bar("01-01", 1), make_bar("02-02", 2))
    )
    data_path = get_local_path(lake.archive.tree) / "data"
    pq.write_table(pa.table(columns), data_path.parent / JANUARY)
    before = get_file_fingerprints(data_path)
    with pytest.raises(Exception, match=complaint):
        ingest.save_records(lake, records(spark, make_bar("01-03", 3)))
    assert get_file_fingerprints(data_path) == before


def test_merge_fails_instead_of_overwriting_unread_month(spark, lake):
    lake.archive.merge(make_bar_series(spark, [1], "2024-02-01"))
    january_df = make_df(
        spark, schemas.ASSET_MONTH_FIELDS, [{"year": 2024, "month": 1}]
    )
    with pytest.raises(Exception, match="not among the months to merge"):
        lake.archive.plan_merge(
            make_bar_series(spark, [2], "2024-02-02"), january_df
        ).collect()
    lake.archive.merge(make_bar_series(spark, [3], "2024-02-03"))
    assert collect_values(lake.archive.read(), "close") == [1.0, 3.0]


def test_filtered_read_pushes_down_predicates_and_prunes_files(spark, lake, capsys):
    batch = [
        make_bar("01-01", 1),
        make_bar("03-01", 3),
        make_bar("03-01", 4, ticker="other"),
    ]
    ingest.save_records(
        lake, records(spark, *batch, make_bar("03-01", 5, ticker="abcusd/North"))
    )
    root = get_local_path(lake.archive.tree)
    (root / JANUARY).write_text("deliberately not Parquet, so that opening it fails")
    march_df = lake.archive.read().filter(
        "ticker = 'abcusd' AND year = 2024 AND month = 3"
    )
    march_df.select("close").explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(ticker,abcusd)" in plan
        and "Schema: struct<ticker:string,close:double" in plan
    )
    assert (
        "Arrow" not in plan
        and "Exchange" not in plan
        and collect_values(march_df, "close") == [3]
    )

    (root / month_path("other", "North", 2024, 3)).write_text("nor is this")
    assert collect_values(
        lake.archive.read([("abcusd", "North")], (2024, 2), (2024, 3)), "close"
    ) == [3]
    nested_assets = [
        ("abcusd", "North"),
        ("abcusd/North", "North"),
        ("absent", "North"),
    ]
    assert collect_values(
        lake.archive.read(nested_assets, first_month=(2024, 3)), "close"
    ) == [3, 5]


def test_ingest_quarantines_only_tickers_invalid_in_file_names(spark, lake):
    valid_tickers = ["a", "x" * 230]
    invalid_tickers = ["x" * 245, "*" * 90, "a\0b"]
    batch = [
        make_bar("01-01", 1, ticker=ticker)
        for ticker in valid_tickers + invalid_tickers
    ]
    ingest.ingest_bars(lake, records(spark, *batch), NOW)
    assert collect_rows(lake.ledger.read(), "ticker", "uploaded") == [
        (name, True) for name in valid_tickers
    ]
    rejected = collect_rows(lake.quarantine.read(), "ticker", "reason")
    assert rejected == [
        (name, "name cannot be stored") for name in sorted(invalid_tickers)
    ]


def test_repair_rejects_stale_export_and_is_idempotent(spark, lake):
    ingest.save_records(
        lake, records(spark, make_bar("01-01", 1), make_bar("01-02", 2))
    )
    january_path = get_local_path(lake.archive.tree) / JANUARY

    def export_unsorted():
        pq.write_table(
            pq.read_table(january_path).sort_by([("ts", "descending")]), january_path
        )
        return materialize(lake.archive.file_rows())

    stale_df = export_unsorted()
    ingest.save_records(lake, records(spark, make_bar("01-03", 9)))
    with pytest.raises(ValueError, match="has changed since the export"):
        maintain.repair_archive(lake, stale_df, NOW)
    current_df = export_unsorted()
    for _ in range(2):
        maintain.repair_archive(lake, current_df, NOW)
        assert pq.read_table(january_path)["close"].to_pylist() == [1, 2, 9]


def test_merge_shuffles_and_sorts_once(spark, lake, capsys):
    months_df = lake.archive.merge(make_bar_series(spark, [1]))
    lake.archive.plan_merge(make_bar_series(spark, [2]), months_df).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(ticker") == plan.count("Sort [") == 1


def test_read_months_reads_each_month_once_without_collect_or_broadcast(
    spark, lake, capsys
):
    months_df = lake.archive.merge(make_bar_series(spark, [1, 2], "2024-01-31 23:59"))
    missing_df = months_df.withColumn("year", F.lit(1999))
    stored_df = lake.archive.read_months(months_df.union(months_df).union(missing_df))
    assert collect_rows(stored_df, "month", "file_pos", "close") == [
        (1, 0, 1.0),
        (2, 0, 2.0),
    ]
    assert not [
        path for path in stored_df.inputFiles() if path.endswith((JANUARY, FEBRUARY))
    ]
    stored_df.join(stored_df, "ts").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_read_files_normalizes_timestamp_types(spark, lake):
    noon = pa.array([at("2024-01-01 12:00")], pa.timestamp("us", "UTC"))
    ts_types = [
        pa.timestamp("s"),
        pa.timestamp("ms", "Asia/Tokyo"),
        pa.timestamp("ns"),
        noon.type,
    ]
    root = get_local_path(lake.archive.tree)
    root.mkdir(exist_ok=True)
    for n, ts_type in enumerate(ts_types):
        table = pa.table(
            {"ts": noon.cast(ts_type), "ticker": pa.array(["a"]).dictionary_encode()}
        )
        pq.write_table(
            table, root / f"{n}.parquet", use_deprecated_int96_timestamps=n == 3
        )
    pq.write_table(pa.table({"other": [1, 2]}), root / "4.parquet")
    files_df = make_df(
        spark, "path string", [{"path": f"{n}.parquet"} for n in range(5)]
    )
    expected = [
        (None, None, 0),
        (None, None, 1),
        *[("a", at("2024-01-01 12:00"), 0)] * 4,
    ]
    assert (
        collect_rows(lake.archive.read_files(files_df), "ticker", "ts", "file_pos")
        == expected
    )


def test_read_month_raises_for_missing_file(lake):
    with pytest.raises(FileNotFoundError, match=f"Monthly file not found: {JANUARY}"):
        lake.archive.read_month(*ASSET.values(), 2024, 1)


def test_list_files_returns_every_exported_file(spark, awkward_dir):
    listed_files = collect_rows(list_files(spark, awkward_dir))
    _, expected = run_sql(awkward_dir, "SELECT DISTINCT file_path FROM archive_bars")
    assert [(path,) for path, _ in listed_files] == sorted(expected)
    assert all(size > 0 for _, size in listed_files)


def test_import_normalizes_legacy_names_units_and_types(spark, lake, tmp_path):
    def write_legacy_file(path, **columns):
        target = tmp_path / "old" / path
        target.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), target)
        return target

    ns_timestamps = pa.array(
        [at("2024-01-01"), at("2024-01-01")], pa.timestamp("ns", "UTC")
    )
    legacy_columns = {
        "timestamp": ns_timestamps,
        "close": [1, 2],
        "tradesDone": [7.0, 8.0],
    }
    write_legacy_file("data/x/E/2024/01/a.parquet", **legacy_columns)
    write_legacy_file(
        "x/E/2024/2/b.parquet", ts=[at("2024-03-01"), None], close=[3.5, 4.5]
    )
    write_legacy_file(
        "x/E/2024/04/c.parquet", timestamp=["2024-04-01T02:00:00+02:00"], close=[5.5]
    )
    write_legacy_file("x/E/2024/latest/d.parquet", close=[0])
    write_legacy_file("x/E/2024/05/empty.parquet", close=[0]).write_bytes(b"")

    result = maintain.import_archive(lake, tmp_path / "old", NOW)

    assert collect_rows(result.rows, "month", "file_pos") == [
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
        (4, 0),
    ]
    assert collect_rows(result.skipped) == [
        ("x/E/2024/05/empty.parquet", "not readable as Parquet"),
        ("x/E/2024/latest/d.parquet", "not a month file"),
    ]
    assert collect_rows(
        lake.archive.read(), "ticker", "ts", "close", "trades_done"
    ) == [
        ("x", at("2024-01-01"), 2.0, 8),
        ("x", at("2024-03-01"), 3.5, None),
        ("x", at("2024-04-01"), 5.5, None),
    ]
    backlog_df = get_replication_backlog(lake.ledger.read(), lake.registry.read(), NOW)
    assert collect_values(backlog_df, "month") == [1, 3, 4]
    assert collect_values(lake.quarantine.read(), "reason") == ["missing"]


def test_import_restores_lake_from_replica(spark, lake, tmp_path):
    batch = [
        make_bar("01-01", 1, ticker=name, open_interest=2.0)
        for name in ("ab", "a/b", "data")
    ]
    ingest.ingest_bars(lake, records(spark, *batch), NOW)
    restored_lake = Lake.at(spark, tmp_path / "restored")
    replica_root = lake.replica.tree.root
    with pytest.raises(Exception, match="undeclared columns: .'open_interest'."):
        maintain.import_archive(restored_lake, replica_root, NOW)
    options = {"extra_columns": "open_interest double", "slashed_tickers": True}
    maintain.import_archive(restored_lake, replica_root, NOW, **options)
    assert collect_rows(restored_lake.archive.read()) == collect_rows(
        lake.archive.read()
    )


def test_repair_fixes_all_faults_and_rewrites_only_affected_files(spark, lake):
    def make_file_rows_df(path_ts_pairs):
        rows = [
            {"row_id": n, "file_path": path, "ts": ts}
            for n, (path, ts) in enumerate(path_ts_pairs)
        ]
        return make_df(spark, schemas.FILE_ROWS, rows)

    faulty_df = make_file_rows_df(
        [
            (JANUARY, ts)
            for ts in (at("2024-01-09"), None, at("2024-01-02"), at("2024-01-09"))
        ]
        + [(FEBRUARY, at("2024-02-01")), (MARCH, at("2024-04-01"))]
    )
    maintain.restore_files(faulty_df, lake.archive.tree)
    ledger_rows = [
        {"year": 2024, "month": month, "uploaded": True} for month in (1, 2, 3)
    ]
    lake.ledger.replace(make_df(spark, schemas.LEDGER, ledger_rows))
    root = get_local_path(lake.archive.tree)
    before = get_file_fingerprints(root)

    report_df = maintain.repair_archive(lake, faulty_df, NOW)

    assert collect_values(report_df.filter("rewritten"), "file_path") == [
        JANUARY,
        MARCH,
        APRIL,
    ]
    assert get_file_fingerprints(root)[FEBRUARY] == before[FEBRUARY]
    repaired_rows = [
        (path, ts)
        for path in (JANUARY, FEBRUARY, MARCH, APRIL)
        for ts in pq.read_table(root / path)["ts"].to_pylist()
    ]
    assert [ts.day for _, ts in repaired_rows] == [2, 9, 1, 1]
    assert (
        collect_values(count_file_faults(make_file_rows_df(repaired_rows)), "rewritten")
        == [False] * 3
    )
    assert collect_values(lake.quarantine.read(), "reason") == ["missing"]
    pending_df = lake.ledger.read().filter("NOT uploaded")
    assert collect_rows(pending_df, "month", "stored_records") == [
        (1, 2),
        (3, 0),
        (4, 1),
    ]
