"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output documents, and the data directory. Every stage except
the last preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlog.llm.decontamination import find_benchmark_overlap
from pitchlog.llm.joins import exclude_documents
from pitchlog.llm.near_duplicates import deduplicate_by_group, cluster_near_duplicates
from pitchlog.llm.packing import pack
from pitchlog.llm.personal_data import mask_personal_data
from pitchlog.llm.pieces import tokenize_and_split
from pitchlog.llm.queries import PACKING_TOKENIZER
from pitchlog.llm.tables import (
    read_corpus_table,
    read_texts,
    get_tokenizer_path,
    read_training_labels,
)
from pitchlog.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity
from pitchlog.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold."""
    scores = score_toxicity(docs, read_training_labels(spark, sf_dir))
    return exclude_documents(docs, scores.filter(F.col("score") >= TOXICITY_THRESHOLD))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (5-word shingles, 0.8 similarity threshold)."""
    return deduplicate_by_group(docs, cluster_near_duplicates(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with the benchmark or contain a shorter benchmark item in full."""
    overlap = find_benchmark_overlap(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return exclude_documents(docs, overlap.filter(F.size("hit_words") > 0))


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute ``n_chars``. No documents are dropped."""
    length_update = (
        {"n_chars": F.coalesce(F.length("text"), "n_chars")}
        if "n_chars" in docs.columns
        else {}
    )
    return mask_personal_data(docs).withColumns(length_update)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ``ids``, their checksum and its position in a packed sequence."""
    return pack(
        tokenize_and_split(docs, get_tokenizer_path(PACKING_TOKENIZER)).withColumn(
            "ids_crc32", F.crc32("ids")
        )
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_private),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
