"""Queries that run the corpus operators with production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html). The ``TOKENIZER_DIR`` environment variable
points to the directory containing the tokenizer files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlog.llm.decontamination import find_benchmark_overlap
from pitchlog.llm.embedding_duplicates import cluster_embeddings
from pitchlog.llm.examples import is_held_out
from pitchlog.llm.licenses import scan_licenses
from pitchlog.llm.main_text import extract_main_text
from pitchlog.llm.near_duplicates import cluster_near_duplicates
from pitchlog.llm.packing import pack
from pitchlog.llm.personal_data import HIGH_CONFIDENCE_RECOGNIZERS, find_personal_data
from pitchlog.llm.pieces import tokenize_and_split
from pitchlog.llm.quality import fit_quality_model, score_quality
from pitchlog.llm.tables import (
    read_corpus_table,
    read_texts,
    get_tokenizer_path,
    read_training_labels,
)
from pitchlog.llm.token_counts import count_tokens
from pitchlog.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity

COUNTING_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.3
STRICT_SIMILARITY = 0.85


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _format_spans(spans: Column, name: str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span[name], span["start"], span["end"])
        ),
        ",",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and summarize the matching items."""
    documents = read_texts(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    items = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_benchmark_overlap(documents, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation."""
    return count_tokens(read_texts(spark, data_dir), get_tokenizer_path(COUNTING_MODEL))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its cluster, and whether it is the cluster representative."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with a checksum of its token ids and its position in a 2,048-token sequence."""
    pieces = tokenize_and_split(
        read_texts(spark, data_dir), get_tokenizer_path(PACKING_TOKENIZER)
    )
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with boilerplate removed."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction. Training excludes the held-out 20% of labels."""
    documents = read_texts(spark, data_dir)
    model = fit_quality_model(documents, read_training_labels(spark, data_dir))
    return _to_predictions(score_quality(documents, model), QUALITY_THRESHOLD)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, with match spans and coverage."""
    return scan_licenses(read_texts(spark, data_dir)).select(
        "doc_id",
        F.size("matches").cast("bigint").alias("n_matches"),
        F.array_join(F.sort_array(F.array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
        F.zeroifnull(F.array_max("matches.coverage")).alias("best_coverage"),
        _format_spans(F.col("matches"), "license").alias("spans"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction. Training excludes the held-out 20% of labels."""
    return _to_predictions(
        score_toxicity(
            read_texts(spark, data_dir), read_training_labels(spark, data_dir)
        ),
        TOXICITY_THRESHOLD,
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus counts and a digest for the high-confidence kinds."""
    kinds = [recognizer.kind for recognizer in HIGH_CONFIDENCE_RECOGNIZERS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(_format_spans(filter_spans(*kinds), "kind"), 256).alias("base_sha256"),
        _format_spans(F.col("spans"), "kind").alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at 0.85 similarity, and whether it is the representative."""
    return cluster_near_duplicates(
        read_texts(spark, data_dir), threshold=STRICT_SIMILARITY
    )
