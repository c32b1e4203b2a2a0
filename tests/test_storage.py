"""Tests for file I/O, directory listing and the metadata tables."""

from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake.session import (
    LISTING_PARALLELISM_KEY,
    materialize,
    qualify_path,
    new_scratch_path,
    repartition_if_few_files,
    get_shuffle_partitions,
)
from barlake.sources import parquet_files, scans
from barlake.sources.file_tree import FileTree, SparkSafeFileTree
from barlake.sources.object_store import FolderStore
from barlake.sources.tables import (
    COMPACTION_THRESHOLD,
    AppendLog,
    KeyedTable,
    PartitionedTable,
)
from tests.support import make_df, collect_rows

KEY_VALUE_SCHEMA = "key int, value string"


def make_key_value_df(spark, **keys_by_value):
    return make_df(
        spark,
        KEY_VALUE_SCHEMA,
        [{"key": key, "value": value} for value, key in keys_by_value.items()],
    )


def inject_failure(df):
    return df.withColumn("value", F.raise_error("the job stops here").cast("string"))


def put(tree, path, content=b"content"):
    with tree.replace(path) as sink:
        sink.write(content)


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(["", ".", "..", "%", "%..", "a b", "ž"]), min_size=1, max_size=4
    )
)
def test_any_path_stays_under_root_and_is_listed_unchanged(tmp_path_factory, parts):
    parent_dir = tmp_path_factory.mktemp("tree")
    tree = FileTree(parent_dir / "root")
    path = "/".join(parts)
    put(tree, path)
    [stored_path] = [entry for entry in parent_dir.rglob("*") if entry.is_file()]
    assert stored_path.is_relative_to(parent_dir / "root")
    [(listed_path, _)] = tree.entries("/".join(parts[:-1]) if len(parts) > 1 else None)
    assert listed_path == path


def test_failed_write_keeps_original_and_leaves_no_temp_file(tmp_path):
    tree = FileTree(f"file://{tmp_path}")
    put(tree, "month", b"old")
    with pytest.raises(RuntimeError), tree.replace("month") as sink:
        sink.write(b"half of the new")
        raise RuntimeError
    assert [(file.name, file.read_bytes()) for file in tmp_path.iterdir()] == [
        ("month", b"old")
    ]


def test_files_are_listed_recursively_and_filtered_by_name(spark, tmp_path):
    tree = FileTree(tmp_path)
    expected_paths = ["a/b/c/d/e/f/deep.parquet", "a/two.parquet", "top.parquet"]
    for path in [*expected_paths, "a/b/notes.txt", "a/b/upper.PARQUET"]:
        put(tree, path)
    listing_df = FolderStore(tree.root).files(spark)
    assert collect_rows(listing_df, "path", "size_bytes") == [
        (path, 7) for path in expected_paths
    ]


def test_spark_safe_tree_lists_names_with_special_characters(spark, tmp_path):
    tree = SparkSafeFileTree(tmp_path / "a b+%41")
    names = [
        "_a",
        ".a",
        "a:*?[1]{2}\\",
        "%5F",
        "%",
        "",
        "..",
        "a+b c",
        "ž\n",
        "a._COPYING_",
    ]
    for name in names:
        put(tree, f"top/{name}/{name}")
    listing_df = scans.list_folder(spark, tree, "top", "*")
    assert collect_rows(listing_df, "path") == sorted(
        (f"top/{name}/{name}",) for name in names
    )
    assert sorted(path for path, _ in tree.entries("top")) == sorted(
        f"top/{n}" for n in names
    )


@pytest.mark.parametrize(
    "root", ["hdfs:/lake", "dbfs:/lake", "DBFS:/lake", "my-store+v2://x/lake"]
)
def test_remote_uri_is_never_treated_as_local_path(spark, root):
    assert qualify_path(spark, root) == root
    with pytest.raises((OSError, ValueError)):
        FileTree(root)


def test_files_with_multiple_row_groups_round_trip(spark, tmp_path):
    tree = FileTree(tmp_path)
    num_rows = parquet_files.ROW_GROUP_ROWS + 15_000
    file_name = F.when(F.col("id") < num_rows, "long.parquet").otherwise(
        "short.parquet"
    )
    ends_file = F.col("id").isin(num_rows - 1, num_rows + 2)
    df = (
        spark.range(num_rows + 3)
        .coalesce(1)
        .withColumns({"path": file_name, "ends_file": ends_file})
    )
    written_df = materialize(parquet_files.write_files(df, tree, ["path"], str, ["id"]))
    assert collect_rows(written_df, "path", "file_rows", "id", "file_size_bytes") == [
        ("long.parquet", num_rows, num_rows - 1, tree.size("long.parquet")),
        ("short.parquet", 3, num_rows + 2, tree.size("short.parquet")),
    ]
    scanned_df = scans.scan_files(
        written_df.select("path"), tree, StructType.fromDDL("id long")
    )
    assert collect_rows(
        scanned_df.groupBy(F.col("id") - F.col("file_pos")).count()
    ) == [(0, num_rows), (num_rows, 3)]


def test_small_file_write_results_are_returned_in_one_batch(spark, tmp_path):
    file_columns = {"path": F.col("id").cast("string"), "ends_file": F.lit(True)}
    df = spark.range(50).coalesce(1).withColumns(file_columns)
    written_df = parquet_files.write_files(
        df, FileTree(tmp_path), ["path"], str, ["id"]
    )
    assert [(row.id, row.file_rows) for row in written_df.collect()] == [
        (n, 1) for n in range(50)
    ]
    metrics = written_df._jdf.queryExecution().executedPlan().metrics()
    assert metrics.apply("pythonDataReceived").value() < 50 * 100


def test_listing_parallelism_is_capped_in_unconfigured_session(spark, tmp_path):
    tree = SparkSafeFileTree(tmp_path)
    session = spark.newSession()
    sc = spark.sparkContext
    for number in range(40):
        put(tree, f"top/{number}/file")
    sc.addJobTag("listing")
    try:
        listing_df = scans.list_folder(session, tree, "top", "*")
    finally:
        sc.removeJobTag("listing")
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    [job_id] = sc._jsc.sc().statusTracker().getJobIdsForTag("listing")
    [stage_id] = tracker.getJobInfo(job_id).stageIds
    assert (
        tracker.getStageInfo(stage_id).numTasks
        == get_shuffle_partitions(session)
        < listing_df.count()
        == 40
    )
    assert session.conf.get(LISTING_PARALLELISM_KEY, None) is None


def test_truncated_input_does_not_overwrite_existing_file(spark, tmp_path):
    tree = FileTree(tmp_path)
    put(tree, "month", b"whole")
    df = make_df(
        spark, "path string, ends_file boolean", [{"path": "month", "ends_file": False}]
    )
    with pytest.raises(Exception, match="broke off"):
        parquet_files.write_files(df, tree, ["path"], str, ["path"]).collect()
    assert [file.read_bytes() for file in tmp_path.iterdir()] == [b"whole"]


def test_keyed_table_merges_snapshot_with_later_upserts(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], compact_after=3)
    assert collect_rows(table.read()) == []
    table.replace(make_key_value_df(spark, a=1, b=2))
    initial_df = table.read()
    table.upsert(make_key_value_df(spark, c=2, d=3))
    table.upsert(make_key_value_df(spark, e=3))
    assert collect_rows(table.read()) == [(1, "a"), (2, "c"), (3, "e")]
    table.upsert(make_key_value_df(spark, f=1))
    assert all("snapshot" in path for path in table.read().inputFiles())
    assert collect_rows(table.read()) == [(1, "f"), (2, "c"), (3, "e")]
    assert collect_rows(initial_df) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("write", [KeyedTable.replace, KeyedTable.upsert])
def test_failed_write_leaves_keyed_table_unchanged(spark, tmp_path, write):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])
    table.replace(make_key_value_df(spark, old=1))
    with pytest.raises(Exception, match="the job stops here"):
        write(table, inject_failure(table.read()))
    assert collect_rows(table.read()) == [(1, "old")]
    write(table, make_key_value_df(spark, new=1))
    assert collect_rows(table.read()) == [(1, "new")]


def test_log_append_is_idempotent_per_label(spark, tmp_path):
    log = AppendLog(spark, tmp_path, KEY_VALUE_SCHEMA)
    with pytest.raises(Exception, match="the job stops here"):
        log.append("first", inject_failure(make_key_value_df(spark, lost=1)))
    log.append("first", make_key_value_df(spark, a=1))
    assert collect_rows(log.append("first", lambda: pytest.fail("planned again"))) == [
        (1, "a")
    ]
    log.append("second", make_key_value_df(spark, a=1))
    assert collect_rows(log.read()) == [(1, "a"), (1, "a")]
    with pytest.raises(ValueError):
        log.append("../elsewhere", make_key_value_df(spark, a=1))


def test_log_is_compacted_and_tracks_labels_and_ids_without_scanning(spark, tmp_path):
    log = AppendLog(spark, tmp_path, KEY_VALUE_SCHEMA, id_column="key")
    log.append("nothing", make_key_value_df(spark))
    for number in range(1, COMPACTION_THRESHOLD + 2):
        log.append(f"run{number}", make_key_value_df(spark, a=number))
    assert (
        len(log.read().inputFiles()) == 3
        and log.highest_id() == COMPACTION_THRESHOLD + 1
    )
    assert collect_rows(log.read()) == [
        (number, "a") for number in range(1, COMPACTION_THRESHOLD + 2)
    ]
    assert collect_rows(log.append("run1", lambda: pytest.fail("planned again"))) == [
        (1, "a")
    ]
    latest_df = log.read_ids(COMPACTION_THRESHOLD + 1, 99)
    assert len(latest_df.inputFiles()) == 1 and latest_df.count() == 1


def test_partitioned_table_rewrites_only_affected_partitions(spark, tmp_path):
    table = PartitionedTable(
        spark, tmp_path, KEY_VALUE_SCHEMA, F.floor(F.col("key") / 10)
    )
    assert table.append(make_key_value_df(spark, a=-1, b=11, c=12, d=25)) == {-1, 1, 2}
    unaffected_files = set(table.read([-1, 2]).inputFiles())
    table.upsert(make_key_value_df(spark, e=12, f=30), ["key"])
    assert unaffected_files < set(table.read().inputFiles())
    with pytest.raises(Exception, match="the job stops here"):
        table.replace(inject_failure(table.read()))
    table.replace(make_key_value_df(spark), [2])
    assert collect_rows(table.read()) == [(-1, "a"), (11, "b"), (12, "e"), (30, "f")]


def test_append_does_not_reread_manifest_per_partition(spark, tmp_path, monkeypatch):
    table = PartitionedTable(spark, tmp_path, KEY_VALUE_SCHEMA, F.col("key"))
    read_paths = []
    read_text = table.tree.text
    monkeypatch.setattr(
        table.tree, "text", lambda path: read_paths.append(path) or read_text(path)
    )
    assert table.append(
        make_df(spark, KEY_VALUE_SCHEMA, [{"key": n} for n in range(20)])
    ) == set(range(20))
    assert len(read_paths) == 2


def test_repartition_is_skipped_with_one_file_per_core(spark, tmp_path):
    session = spark.newSession()
    num_cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", 2 * num_cores)
    session.range(num_cores, numPartitions=num_cores).write.parquet(
        str(tmp_path / "rows")
    )
    df = session.read.parquet(str(tmp_path / "rows"))
    assert repartition_if_few_files(df) is df


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "test").startswith(f"file:{checkpoint_dir}/test-")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=fake_sc), "test")


def test_path_without_scheme_resolves_to_default_filesystem(spark):
    cluster_session = spark.newSession()
    cluster_session.conf.set("fs.defaultFS", "hdfs://names:8020")
    assert qualify_path(cluster_session, "/lake/") == "hdfs://names:8020/lake"
    assert qualify_path(cluster_session, "s3a://bucket/lake") == "s3a://bucket/lake"
    assert qualify_path(spark, "/lake") == "file:/lake"
