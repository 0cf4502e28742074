"""Input readers and paths for the corpus queries and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession

from pitchlog.llm.examples import is_held_out
from pitchlog.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning only if it has fewer partitions than there are cores."""
    documents = read_corpus_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    return (
        documents
        if documents.rdd.getNumPartitions() >= cores
        else documents.repartition(cores, "doc_id")
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, excluding the held-out set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
