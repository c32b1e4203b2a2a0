"""Spark session setup and the shared scratch space that jobs use to truncate lineage."""

import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Matches a URI scheme followed by an absolute path or a host.
URI_SCHEME_PATTERN = r"([A-Za-z][A-Za-z0-9+.-]*):(?=/)"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single ingest overflows the default codegen cache, and streams run ingests repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams accept arbitrarily late data, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "barlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying the recommended settings to any unset keys."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    # Spark would otherwise launch one listing task per month file, up to 10,000.
    listing_settings = {LISTING_PARALLELISM_KEY: get_shuffle_partitions(spark)}
    for key, value in (RECOMMENDED_SETTINGS | listing_settings).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with Spark's default file system so that all tasks resolve it the same way."""
    path = str(path).rstrip("/")
    if re.match(URI_SCHEME_PATTERN, path):
        return path
    default_fs = spark.sql("SET fs.defaultFS").first()["value"]
    if "://" not in default_fs or default_fs.startswith("file:"):
        return f"file:{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"Give {path} as an absolute path or a URI")
    return default_fs.rstrip("/") + path


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="barlake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{qualify_path(spark, checkpoint_dir)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared scratch space and read it back.

    The result survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    staging_path = new_scratch_path(spark, "stage")
    rows.write.parquet(staging_path)
    return spark.read.schema(rows.schema).parquet(staging_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for reuse within a block. Lost partitions are recomputed."""
    rows = rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, used as the target task parallelism."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


@contextmanager
def shared_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Limit file listing to :func:`get_shuffle_partitions` tasks, unless already configured.

    By default Spark launches one task per path, up to 10,000, and the scheduling overhead far
    exceeds the listing itself. The session configuration is restored on exit.
    """
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is not None:
        yield
        return
    spark.conf.set(LISTING_PARALLELISM_KEY, get_shuffle_partitions(spark))
    try:
        yield
    finally:
        spark.conf.unset(LISTING_PARALLELISM_KEY)


def repartition_work(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small rows that represent expensive work, such as files or API calls.

    The explicit partition count stops AQE from coalescing them into one task based on their size.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def repartition_if_few_files(rows: DataFrame) -> DataFrame:
    """Repartition before expensive parsing if there are fewer input files than parallel tasks."""
    spark = rows.sparkSession
    parallelism = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    has_few_files = 0 < len(rows.inputFiles()) < parallelism
    return repartition_work(rows) if has_few_files else rows


def release_planning_memory(spark: SparkSession) -> bool:
    """Trim the driver JVM's native heap, releasing freed memory to the operating system.

    Planning and compiling many queries leaves hundreds of megabytes in the C allocator. That memory
    is off-heap but counts toward the process limit. Returns whether the JVM supports trimming.
    """
    gateway = spark.sparkContext._gateway
    java, javax = gateway.jvm.java, gateway.jvm.javax
    # Py4J cannot access the MBean server's implementation class, so use its public interface.
    methods = java.lang.Class.forName(
        "javax.management.MBeanServer"
    ).getDeclaredMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    arguments = gateway.new_array(java.lang.Object, 4)
    arguments[0] = javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    try:
        invoke_method.invoke(
            java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
        )
    except Py4JError:
        return False
    return True


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs, and return their results in order."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
