"""Training examples for the classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.frames import select_id_and_text, broadcast_join_if_small


def labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for the documents labelled 0 or 1 in ``labels``.

    Other labels, including null, are ignored. If a document has several labels, the highest is
    used. If ``max_examples`` is set, at most that many ids are sampled deterministically.
    """
    typed_df = labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
    valid_df = typed_df.filter(F.col("label").isin(0, 1))
    doc_labels_df = valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    if max_examples is not None:
        hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(typed_df.count(), 1)))
        doc_labels_df = (
            doc_labels_df.filter(hash_bucket < max_examples)
            .orderBy(hash_bucket, "doc_id")
            .limit(max_examples)
        )
    return broadcast_join_if_small(
        select_id_and_text(docs), doc_labels_df, ["doc_id"], "inner"
    )
