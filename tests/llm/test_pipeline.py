"""Test the corpus pipeline on synthetic documents that exercise every stage."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pitchlog.llm.queries import PACKING_TOKENIZER
from pitchlog.llm.tables import get_tokenizer_path
from pitchlog.sources.scratch import materialize
from tests.llm.support import to_multiset, documents, generate_random_words

RNG = random.Random(13)
CLEAN_DOCS = [
    (doc_id, " ".join(generate_random_words(RNG, 80))) for doc_id in range(100)
]
BENCHMARK_PASSAGE = " ".join(generate_random_words(RNG, 12))
TOXIC_DOCS = [
    (doc_id, f"{' '.join(generate_random_words(RNG, 30))} idiot scum loser")
    for doc_id in range(100, 112)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1]),
    (201, f"{CLEAN_DOCS[1][1]} and more"),
    CLEAN_DOCS[2],
]
CONTAMINATED_DOCS = [
    (300, f"As they say, {BENCHMARK_PASSAGE.upper()}."),
    (None, BENCHMARK_PASSAGE),
]
EDGE_CASE_DOCS = [
    (400, "Write to nobody@mail.example today"),
    (401, None),
    (402, ""),
    (None, "no id"),
]


def write_tables(spark, folder, rows) -> str:
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_PASSAGE)], "item_id bigint, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    labels = [(doc_id, 1, int(doc_id >= 100)) for doc_id in range(0, 112, 2)]
    spark.createDataFrame(
        labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.mark.parametrize("salted", [False, True])
def test_each_stage_affects_only_its_target_documents(spark, tmp_path, request, salted):
    if salted:
        request.getfixturevalue("without_broadcasts")
    folder = write_tables(
        spark,
        tmp_path,
        CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + EDGE_CASE_DOCS,
    )
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    changes = []
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        changes.append(
            set(
                to_multiset(input_df, "doc_id", "text")
                - to_multiset(docs_df, "doc_id", "text")
            )
        )
    assert changes == [
        set(TOXIC_DOCS),
        set(DUPLICATE_DOCS),
        set(CONTAMINATED_DOCS),
        {EDGE_CASE_DOCS[0]},
    ]
    assert to_multiset(docs_df.filter("doc_id = 400"), "text", "n_chars") == {
        ("Write to <EMAIL> today", 22): 1
    }

    packed_df = packing_stage(spark, docs_df, folder)
    assert to_multiset(packed_df, "doc_id") == to_multiset(docs_df, "doc_id")
    ids = (
        Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
        .encode("Write to <EMAIL> today")
        .ids
    )
    assert np.frombuffer(
        packed_df.filter("doc_id = 400").first().ids, "<u4"
    ).tolist() == [*ids, 0]


@pytest.mark.parametrize(
    ("rows", "kept"),
    [
        ([], []),
        (CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS, range(100)),
    ],
)
def test_pipeline_end_to_end(spark, tmp_path, rows, kept):
    packed_df = corpus_pipeline.run_pipeline(spark, write_tables(spark, tmp_path, rows))
    assert sorted(row.doc_id for row in packed_df.collect()) == list(kept)
