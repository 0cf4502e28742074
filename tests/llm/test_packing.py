"""Test chunking and sequence packing: exact token round trips and bounds on the number of bins."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitchlog.llm import pieces
from pitchlog.llm.cutting_stock import (
    pack_best_fit_decreasing,
    plan_bins,
    solve_relaxation,
)
from pitchlog.llm.packing import assemble_sequences, pack
from pitchlog.llm.pieces import Encoder, tokenize_and_split
from pitchlog.llm.queries import PACKING_TOKENIZER, packed_sequences
from pitchlog.llm.tables import get_tokenizer_path
from tests.llm.support import to_multiset
from tests.support.compare import read_table_rows


def compute_expected_chunks(rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def count_gapless_sequences(packed_df, capacity: int) -> int:
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        packed_df.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_BYTES", 1500)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = random.Random(7)
    encoder = Encoder(tokenizer.to_str())
    fragments = [
        *" \t\n\r\v\f\x1c\x85\xa0\u2003\u0301\0İe`𝄞",
        "'s",
        "It",
        "ΟΔΟΣ",
        "42",
        "?!",
        "<|endoftext|>",
    ]
    for _ in range(30):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20)
        ]
        ids, end_offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, end_offsets[:-1])
        ] == expected


@settings(deadline=None, max_examples=40)
@given(
    counts=st.lists(
        st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=24
    )
)
def test_plan_preserves_item_counts(counts):
    packed_counts = [0] * (len(counts) + 1)
    for configuration, num_bins in plan_bins(np.array([0, *counts])).items():
        assert 0 < sum(length * count for length, count in configuration) <= len(counts)
        for length, count in configuration:
            packed_counts[length] += count * num_bins
    assert packed_counts == [0, *counts]


def test_plan_is_near_optimal_on_best_fit_worst_case():
    counts = np.zeros(101, int)
    counts[[51, 27, 26, 23]] = 600, 600, 600, 1200
    assert pack_best_fit_decreasing(counts, 100).total() == 1100
    assert sum(solve_relaxation(counts).values()) == pytest.approx(900, rel=0.002)
    assert plan_bins(counts).total() <= 902


def test_plan_is_near_lower_bound_without_small_items():
    counts = np.bincount(
        np.random.default_rng(1).integers(450, 900, 100_000), minlength=2049
    )
    lower_bound = counts @ np.arange(2049) / 2048
    assert (
        plan_bins(counts).total()
        < 1.005 * lower_bound
        < 0.95 * pack_best_fit_decreasing(counts, 2048).total()
    )


def test_sample_documents_pack_within_one_sequence_of_lower_bound(spark, data_dir):
    expected = compute_expected_chunks(
        (
            (row["doc_id"], row["text"])
            for row in read_table_rows(data_dir, "documents")
        ),
        2048,
    )
    packed_df = packed_sequences(spark, data_dir)
    checksums = Counter((*metadata, zlib.crc32(ids)) for *metadata, ids in expected)
    assert (
        to_multiset(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == checksums
    )
    assert (
        count_gapless_sequences(packed_df, 2048)
        <= math.ceil(sum(chunk[3] for chunk in expected) / 2048) + 1
    )


def test_edge_case_documents_round_trip_through_packing(odd_documents, odd_rows):
    packed_df = pack(
        tokenize_and_split(
            odd_documents, get_tokenizer_path(PACKING_TOKENIZER), capacity=128
        ),
        capacity=128,
    )
    count_gapless_sequences(packed_df, 128)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    restored = (
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    )
    assert Counter(restored) == Counter(compute_expected_chunks(odd_rows, 128))


def test_preserves_extra_columns_with_conflicting_names(spark):
    columns = ["length", "seat", "row", "draw", "a.b", "offset"]
    packed_df = pack(
        spark.createDataFrame([(2, 7, 7, 7, 7, 7)] * 4, columns), capacity=4
    )
    assert packed_df.columns == [*columns[:-1], "sequence_id", "offset"]
    assert sorted(packed_df.collect()) == [
        (2, 7, 7, 7, 7, sequence_id, offset)
        for sequence_id in (0, 1)
        for offset in (0, 2)
    ]


@pytest.mark.parametrize("length", [None, 0, 5])
def test_rejects_invalid_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 4"):
        pack(spark.createDataFrame([(length,), (1,)], "length int"), capacity=4)


def test_empty_table(no_documents):
    assert (
        pack(
            tokenize_and_split(no_documents, get_tokenizer_path(PACKING_TOKENIZER))
        ).collect()
        == []
    )
