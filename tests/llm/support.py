"""Synthetic documents and helpers for testing the corpus operators."""

import random
from collections import Counter
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.compare import read_table_rows

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = """bucket component_id count digest host ids kept label length load lot n_words node offset parent
    score seeds sequence_id slice spans start table text_hash tokens vector _salt""".split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string")
    )


def generate_random_words(
    rng: random.Random, count: int, vocabulary: int = 5000
) -> list[str]:
    return [
        str(rng.randrange(vocabulary)).translate(_DIGITS_TO_SYLLABLES)
        for _ in range(count)
    ]


_DIGITS_TO_SYLLABLES = str.maketrans(
    dict(zip("0123456789", "ba de fi go hu ka le mi no ru".split(), strict=True))
)
PROSE = " ".join(generate_random_words(random.Random(0), 60))
LONG_TEXT = " ".join(generate_random_words(random.Random(1), 200_000))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples, converting list values to tuples."""
    rows = df.select(*columns).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def get_component_min_nodes[Node: Hashable](
    nodes: Iterable[Node], edges: Iterable[tuple[Node, Node]]
) -> dict[Node, Node]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def compute_holdout_confusion_matrix(
    predictions: DataFrame, data_dir: str, label_column: str
) -> Counter:
    """Count each (true label, predicted label) pair among the held-out documents."""
    true_labels = {
        row["doc_id"]: row[label_column] for row in read_table_rows(data_dir, "labels")
    }
    rows = predictions.filter("held_out").collect()
    return Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.doc_id in true_labels
    )
