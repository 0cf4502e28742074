"""Size-limited sampling and labelled training data for classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlog.sources.scratch import materialize_with_metrics

FOLDS = 5


def is_held_out() -> Column:
    """Check whether ``doc_id`` belongs to the 20% test split. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def sample_by_hash(
    df: DataFrame, num_rows: int, limit: int, *columns: str
) -> DataFrame:
    """Return up to ``limit`` rows with the smallest hash of ``columns``, given the total row count ``num_rows``.

    A pre-filter keeps about twice the limit. Without it, every partition would send ``limit`` rows to a single task.
    """
    row_hash = F.xxhash64(*columns)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 < (2 * limit + 100) / max(num_rows, 1))
        .orderBy(row_hash)
        .limit(limit)
    )


def sample_labels(labels: DataFrame, label_col: str, max_examples: int) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``doc_id`` and ``label`` by hashing the ID.

    Rows with a null ID or without a label of 0 or 1 are dropped, as are IDs with conflicting labels.
    """
    label = F.col(label_col).cast("int")
    valid_labels = (
        labels.filter(F.isnotnull("doc_id") & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.when(F.min(label) == F.max(label), F.min(label)).alias("label"))
        .filter(F.isnotnull("label"))
    )
    valid_labels, (num_rows,) = materialize_with_metrics(valid_labels, F.count("*"))
    return sample_by_hash(valid_labels, num_rows, max_examples, "doc_id")


def get_labelled_texts(documents: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Join documents to the output of ``sample_labels``, returning ``doc_id``, ``text`` and ``label``."""
    return documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
