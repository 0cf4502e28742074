"""Test word tokenization, hashing and winnowing against pure-Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlog.llm.batches import map_texts
from pitchlog.llm.words import (
    LOWER_ALPHANUMERIC,
    NOT_WHITE_SPACE,
    TokenizedTexts,
    winnow,
)
from tests.llm.support import to_multiset

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "é", "𝄞", "\0", " ", "\n", ".", "a" * 8, "a" * 31]
)


@pytest.mark.parametrize("word_class", [LOWER_ALPHANUMERIC, NOT_WHITE_SPACE])
@settings(deadline=None)
@given(texts=st.lists(st.lists(TEXT_FRAGMENTS).map("".join), min_size=1))
def test_ngram_hashes_are_equal_iff_words_are_equal(word_class, texts):
    expected_words = [re.findall(f"{word_class}+", text) for text in texts]
    tokenized = TokenizedTexts(pa.array(["cut off", *texts]).slice(1), word_class)
    assert tokenized.counts.tolist() == list(map(len, expected_words))
    ngrams = [
        tuple(words[start : start + 3])
        for words in expected_words
        for start in range(len(words))
    ]
    hashes = tokenized.grams(3).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@settings(deadline=None)
@given(values=st.lists(st.integers(0, 5), min_size=4), width=st.integers(1, 4))
def test_winnowing_keeps_the_rightmost_minimum_of_every_window(values, width):
    starts = range(len(values) - width + 1)
    expected = {
        min(range(start, start + width), key=lambda i: (values[i], -i))
        for start in starts
    }
    assert winnow(np.array(values), np.array(starts), width).tolist() == sorted(
        expected
    )


def test_map_texts_passes_complete_texts_as_valid_utf8(spark, odd_documents, odd_rows):
    # The last text is intentionally invalid UTF-8.
    docs_df = odd_documents.select("doc_id", "text").union(
        spark.sql("SELECT 8L, string(X'61FF')")
    )
    result_df = map_texts(
        docs_df,
        lambda texts: {"seen": texts},
        "seen string",
        keep=["doc_id"],
        chunk_bytes=600,
    )
    expected = [(doc_id, text or "") for doc_id, text in [*odd_rows, (8, "a\ufffd")]]
    assert sorted(
        to_multiset(result_df, "doc_id", "seen").elements(), key=repr
    ) == sorted(expected, key=repr)
