"""DataFrame helpers shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from barlake.session import SHUFFLE_PARTITIONS_KEY, materialize

# Maximum size of a broadcast table, measured by serializing its rows as JSON.
BROADCAST_BYTES = 32 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to a few megabytes, unless a size is already configured.

    Spark's default suits short rows. With full documents, it makes every task use well over
    100 MB of off-heap memory.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, so other columns cannot cause conflicts."""
    texts_df = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    return with_small_arrow_batches(texts_df)


def num_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, float]:
    """Materialize to shared scratch storage and compute ``metric`` in the same pass (0 if null)."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"] or 0


def broadcast_join_if_small(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join wide rows to a narrow lookup table, broadcasting it if small to avoid a shuffle.

    Falls back to a regular shuffle join above :data:`BROADCAST_BYTES`.
    """
    row_json = F.to_json(F.struct(*lookup_df.columns))
    lookup_df, size_bytes = materialize_with_metric(
        lookup_df, F.sum(F.octet_length(row_json))
    )
    return df.join(
        F.broadcast(lookup_df) if size_bytes <= BROADCAST_BYTES else lookup_df,
        list(keys),
        how,
    )
