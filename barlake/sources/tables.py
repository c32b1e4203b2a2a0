"""Metadata tables stored as immutable Parquet segments, with a manifest of the live ones.

Every write creates a new segment directory and is committed by atomically replacing the manifest,
a small file that lists the segments. A job that fails mid-write therefore leaves the table
unchanged, and neither reads nor writes scan history that the manifest no longer references.
Unreferenced segments are left to the store's retention policy. Each table supports only one
writer at a time.
"""

import json
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barlake.operators.skew import get_latest_per_key
from barlake.schemas import conform_to_schema, empty_dataframe
from barlake.session import materialize, qualify_path, shared_listing_tasks
from barlake.sources.file_tree import FileTree

DataFrameOrFactory = DataFrame | Callable[[], DataFrame]

# Small segments are compacted once their count reaches the threshold. Large ones are skipped.
COMPACTION_THRESHOLD = 16
LARGE_SEGMENT_BYTES = 256 << 20

_MANIFEST_FILE = "current.json"
_SNAPSHOT = 1


class _Segment(NamedTuple):
    """A manifest entry: directory, write label, compaction level, and id or partition range."""

    folder: str
    label: str | None = None
    merges: int = 0
    low: int | None = None
    high: int | None = None
    large: bool = False


class _SegmentedTable:
    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.schema = schema
        self.tree = FileTree(qualify_path(spark, root))

    def _parts(self) -> list[_Segment]:
        return [
            _Segment(**entry)
            for entry in json.loads(self.tree.text(_MANIFEST_FILE) or "[]")
        ]

    def _commit(
        self, added: Iterable[_Segment], removed: Sequence[_Segment] = ()
    ) -> None:
        """Atomically update the manifest, first saving each removed label to its own file."""
        for segment in removed:
            if segment.label:
                self.tree.set_text(f"labels/{segment.label}", segment.folder)
        removed_set = set(removed)
        segments = [
            *(segment for segment in self._parts() if segment not in removed_set),
            *added,
        ]
        self.tree.set_text(
            _MANIFEST_FILE, json.dumps([segment._asdict() for segment in segments])
        )

    def _written_as(self, label: str) -> DataFrame | None:
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
            raise ValueError(f"Use only letters, digits, '_', '.' and '-' in {label!r}")
        matches = (
            segment.folder for segment in self._parts() if segment.label == label
        )
        directory = next(matches, None) or self.tree.text(f"labels/{label}")
        return self._read([_Segment(directory)]) if directory else None

    def _write(self, df: DataFrame, prefix: str = "rows") -> _Segment:
        segment = _Segment(f"parts/{prefix}-{uuid.uuid4().hex}")
        conform_to_schema(df, self.schema).write.parquet(self.tree.uri(segment.folder))
        return segment

    def _read(self, segments: Sequence[_Segment]) -> DataFrame:
        if not segments:
            return empty_dataframe(self.spark, self.schema)
        uris = (self.tree.uri(segment.folder) for segment in segments)
        with shared_listing_tasks(self.spark):
            return self.spark.read.schema(self.schema).parquet(
                *uris, recursiveFileLookup=True
            )

    def _is_large(self, segment: _Segment) -> bool:
        return (
            sum(info.size or 0 for _, info in self.tree.entries(segment.folder))
            >= LARGE_SEGMENT_BYTES
        )

    def _merge_small(
        self, predicate: Callable[[_Segment], bool] = lambda _: True
    ) -> None:
        """Compact small segments of the same level together, to limit write amplification."""
        level = 0
        while True:
            candidates = [
                s
                for s in self._parts()
                if s.merges == level and not s.large and predicate(s)
            ]
            if len(candidates) < COMPACTION_THRESHOLD:
                return
            level += 1
            merged = self._write(self._read(candidates).hint("rebalance"), "merged")
            bounds = [
                bound
                for s in candidates
                for bound in (s.low, s.high)
                if bound is not None
            ]
            merged_range = min(bounds, default=None), max(bounds, default=None)
            is_large = self._is_large(merged)
            self._commit(
                [_Segment(merged.folder, None, level, *merged_range, is_large)],
                candidates,
            )


class AppendLog(_SegmentedTable):
    """An append-only table that uses labels as idempotency keys.

    Each append records the min and max of ``id_column`` in the manifest, to avoid scanning for them.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, id_column: str | None = None
    ):
        super().__init__(spark, root, schema)
        self.id_column = id_column

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        return self._read(self._parts())

    def read_ids(self, min_id: int, max_id: int) -> DataFrame:
        """Return the rows with ids in ``[min_id, max_id]``, pruning segments outside the range."""
        overlapping = [
            s
            for s in self._parts()
            if s.low is not None and s.low <= max_id and min_id <= s.high
        ]
        return self._read(overlapping).filter(
            F.col(self.id_column).between(min_id, max_id)
        )

    def highest_id(self) -> int:
        """Return the maximum id, or 0 if there is none."""
        return max(
            (segment.high for segment in self._parts() if segment.high is not None),
            default=0,
        )

    def appended_as(self, label: str) -> DataFrame | None:
        """Return the rows stored under a label, or ``None`` if the label is unused."""
        return self._written_as(label)

    def append(self, label: str, data: DataFrameOrFactory) -> DataFrame:
        """Append rows at most once per label, and return the rows stored under that label.

        If ``data`` is a callable, it is not invoked when the label already exists.
        """
        if (existing_df := self._written_as(label)) is not None:
            return existing_df
        data = data if isinstance(data, DataFrame) else data()
        observation = Observation()
        if self.id_column:
            id_bounds = F.min(self.id_column).alias("low"), F.max(self.id_column).alias(
                "high"
            )
            segment = self._write(data.observe(observation, *id_bounds))._replace(
                **observation.get
            )
        else:
            segment = self._write(data)
        self._commit([segment._replace(label=label, large=self._is_large(segment))])
        self._merge_small()
        return self._read([segment])


class KeyedTable(_SegmentedTable):
    """A merge-on-read table with one row per key: the latest snapshot plus subsequent deltas.

    An upsert writes only the changed rows. After ``compact_after`` upserts, the deltas are compacted
    into a new snapshot. This suits tables with one row per asset or month, but not one per bar.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        compact_after: int = 32,
    ):
        super().__init__(spark, root, schema)
        self.key = list(key)
        self.compact_after = compact_after

    def read(self) -> DataFrame:
        """Return the current state of the table. Later writes do not affect the result."""
        snapshot, deltas = self._current()
        if not deltas:
            return self._read(snapshot)
        changed_df = self._latest(deltas)
        if not snapshot:
            return changed_df
        unchanged_df = self._read(snapshot).join(
            self._read(deltas), self.key, "left_anti"
        )
        return changed_df.unionByName(unchanged_df)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and return the stored rows."""
        snapshot = self._write(df, "snapshot")._replace(merges=_SNAPSHOT)
        self._commit([snapshot], self._parts())
        return self._read([snapshot])

    def upsert(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert full rows, one per key, and return the stored rows.

        If a label is given, the upsert is applied at most once for that label.
        """
        if label and (existing_df := self._written_as(label)) is not None:
            return existing_df
        delta = self._write(df)._replace(label=label)
        self._commit([delta])
        if len(self._current()[1]) >= self.compact_after:
            self.compact()
        return self._read([delta])

    def compact(self) -> None:
        """Merge all deltas into a new snapshot."""
        self.replace(self.read())

    def _current(self) -> tuple[list[_Segment], list[_Segment]]:
        """Return the snapshot segment, if any, and the delta segments written after it."""
        segments = self._parts()
        first_delta_index = sum(segment.merges == _SNAPSHOT for segment in segments)
        return segments[:first_delta_index], segments[first_delta_index:]

    def _latest(self, deltas: Sequence[_Segment]) -> DataFrame:
        if len(deltas) == 1:
            return self._read(deltas)
        delta_dfs = [
            self._read([delta]).withColumn("_age", F.lit(i))
            for i, delta in enumerate(deltas)
        ]
        combined_df = reduce(lambda left, right: left.unionByName(right), delta_dfs)
        return get_latest_per_key(combined_df, self.key, ["_age"]).drop("_age")


class PartitionedTable(_SegmentedTable):
    """A large table whose updates read and write only the affected partitions.

    ``partition_expr`` maps each row to an integer, such as a day number, and must not change once
    the table has data. There should be no more than a few thousand partitions.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, partition_expr: Column
    ):
        super().__init__(spark, root, schema)
        self.partition = partition_expr

    def partitions(self) -> set[int]:
        """Return the ids of the non-empty partitions."""
        return {segment.low for segment in self._parts()}

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the given partitions (default: all). Later writes do not affect the result."""
        return self._read(
            self._parts() if partitions is None else self._parts_of(partitions)
        )

    def append(self, df: DataFrame) -> set[int]:
        """Append rows and return the ids of the affected partitions."""
        segments = self._write_partitions(df)
        self._commit(
            segment._replace(large=self._is_large(segment)) for segment in segments
        )
        affected_ids = {s.low for s in segments}
        segment_counts = Counter(s.low for s in self._parts())
        for partition_id in (
            pid for pid in affected_ids if segment_counts[pid] >= COMPACTION_THRESHOLD
        ):
            self._merge_small(lambda segment, pid=partition_id: segment.low == pid)
        return affected_ids

    def replace(self, df: DataFrame, partitions: Iterable[int] | None = None) -> None:
        """Atomically overwrite the given partitions (default: all)."""
        replaced = self._parts() if partitions is None else self._parts_of(partitions)
        self._commit(self._write_partitions(df), replaced)

    def upsert(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert full rows and return them. The key must determine each row's partition."""
        df = materialize(conform_to_schema(df, self.schema))
        affected_ids = [
            pid for (pid,) in df.select(self.partition).distinct().collect()
        ]
        unchanged_df = self.read(affected_ids).join(df, list(key), "left_anti")
        self.replace(df.unionByName(unchanged_df), affected_ids)
        return df

    def _parts_of(self, partitions: Iterable[int]) -> list[_Segment]:
        partition_ids = set(partitions)
        return [segment for segment in self._parts() if segment.low in partition_ids]

    def _write_partitions(self, df: DataFrame) -> list[_Segment]:
        output_dir = f"parts/{uuid.uuid4().hex}"
        partitioned_df = conform_to_schema(df, self.schema).withColumn(
            "partition", self.partition
        )
        writer = partitioned_df.hint("rebalance", "partition").write.partitionBy(
            "partition"
        )
        writer.parquet(self.tree.uri(output_dir))
        subdirs = (
            path for path, info in self.tree.entries(output_dir) if not info.is_file
        )
        partition_by_path = {
            path: int(path.rpartition("=")[2]) for path in subdirs if "=" in path
        }
        return [
            _Segment(path, low=pid, high=pid) for path, pid in partition_by_path.items()
        ]


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and return the stored rows. The path must not already exist."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
