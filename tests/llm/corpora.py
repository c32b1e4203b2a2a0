"""Small synthetic corpora, including edge cases that every operator must handle."""

import random

import pyarrow as pa

SYLLABLES = "th er an in on re é ch ñ ou ei st".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Ünï cödé 数据 😀 a b  c\x00d",
    "It's  <|endoftext|>, isn't it?\n\n  3.14 ",
    "x" * 5000,
]


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, rows, partitions=3, **constant_columns):
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples, plus any constant columns."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array(
            [row[2] if len(row) > 2 else "web" for row in rows], pa.string()
        ),
        **{
            name: pa.repeat(value, len(rows))
            for name, value in constant_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def make_labels_df(spark, rows):
    names = ["doc_id", "label"]
    columns = [pa.array([row[i] for row in rows], pa.int64()) for i in (0, 1)]
    return spark.createDataFrame(pa.table(columns, names=names))


def reference_connected_components(nodes, edges):
    """Compute connected components by propagating the minimum node ID until convergence."""
    component_ids = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if component_ids[src] != component_ids[dst]:
                component_ids[src] = component_ids[dst] = min(
                    component_ids[src], component_ids[dst]
                )
                changed = True
    return component_ids


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
