"""Test token counts against two independent unigram tokenizers."""

import random
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers.models import Unigram

from pitchlog.llm.queries import COUNTING_MODEL, document_token_counts
from pitchlog.llm.tables import get_tokenizer_path
from pitchlog.llm.token_counts import PieceCounter, count_tokens
from tests.llm.support import to_multiset, documents
from tests.support.compare import read_table_rows


@pytest.fixture(scope="module")
def definition():
    model = sentencepiece_model_pb2.ModelProto.FromString(
        Path(get_tokenizer_path(COUNTING_MODEL)).read_bytes()
    )
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    return model


@pytest.fixture(scope="module")
def true_count(definition):
    """Return a reference token counter that segments the entire text in double precision."""
    normalize = SentencePieceProcessor(
        model_proto=definition.SerializeToString()
    ).normalize
    pieces = [
        (piece.piece, piece.score)
        for piece in definition.pieces
        if piece.type in (piece.NORMAL, piece.BYTE)
    ]
    model = Unigram([("<unk>", 0.0), *pieces], unk_id=0, byte_fallback=True)
    return lambda text: len(model.tokenize(normalize(text or "")))


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_counts_match_unigram_tokenizer_on_ties_and_unknown_characters(byte_fallback):
    rng = random.Random(4)
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    for _ in range(300):
        # A small alphabet and integer scores make ties between segmentations of different lengths common.
        scores = {
            "".join(rng.choices("aab▁", k=rng.randint(1, 4))): -float(rng.randint(1, 3))
            for _ in range(9)
        }
        model = Unigram(
            [("<unk>", 0.0), *scores.items(), *byte_pieces],
            unk_id=0,
            byte_fallback=byte_fallback,
        )
        counter = PieceCounter(scores, byte_fallback)
        for text in (
            "".join(rng.choices("aaaabb▁▁é𝄞", k=rng.randrange(25))) for _ in range(20)
        ):
            assert counter.count(text) == len(model.tokenize(text)), (scores, text)


def test_counts_match_sentencepiece_in_unigram_mode(spark, definition):
    texts = [
        "Hello world, tokenization!",
        "naïve 𝄞 ᚠᚢ",
        "The quick brown fox\njumps",
        "<s> and <unk> are text",
    ]
    encode = SentencePieceProcessor(model_proto=definition.SerializeToString()).encode
    counts_df = count_tokens(
        documents(spark, enumerate(texts)), get_tokenizer_path(COUNTING_MODEL)
    )
    assert dict(counts_df.collect()) == {
        doc_id: len(encode(text)) for doc_id, text in enumerate(texts)
    }


def test_sample_documents(spark, data_dir, true_count):
    expected = {
        row["doc_id"]: true_count(row["text"])
        for row in read_table_rows(data_dir, "documents")
    }
    assert dict(document_token_counts(spark, data_dir).collect()) == expected


def test_edge_case_documents_and_empty_table(
    odd_documents, odd_rows, no_documents, true_count
):
    model_path = get_tokenizer_path(COUNTING_MODEL)
    expected = Counter((doc_id, true_count(text)) for doc_id, text in odd_rows)
    assert (
        to_multiset(count_tokens(odd_documents, model_path), "doc_id", "n_tokens")
        == expected
    )
    assert count_tokens(no_documents, model_path).collect() == []
