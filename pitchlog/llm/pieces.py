"""Document tokenization and splitting into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchlog.llm.batches import WorkerSingleton, to_list_array, map_texts
from pitchlog.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

SEQUENCE_TOKENS = 2048
ID_TYPE = np.dtype("<u4")
_ID_LIST_TYPE = pa.list_(pa.uint32())

# Each worker caches the token ids of the first words it sees, up to this many bytes of words.
REMEMBERED_BYTES = 16 << 20
_CHUNK_BYTES = 4 << 20
# Words are tokenized in batches, each word followed by a rare separator that marks the end of its token ids.
_WORDS_PER_LINE = 32
_WORD_SEPARATOR = " ` "
_SPACING_PROBE = " It's  two\twords,\n\n42 \r\n été\v!\f"


def _to_binary_array(ids: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    offsets = (bounds * ID_TYPE.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )


class Encoder:
    """Tokenizer wrapper for Arrow arrays. If the tokenizer discards whitespace, token ids are cached per word."""

    def __init__(self, tokenizer_json: str):
        # Spark allocates one core per task, and each extra thread would use additional memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider = self._ask(_WORD_SEPARATOR)
        per_word_ids = [
            token for word in _SPACING_PROBE.split() for token in self._ask(word)
        ]
        self._by_words = (
            self._ask(_SPACING_PROBE) == per_word_ids and len(self._divider) == 1
        )
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], _ID_LIST_TYPE)

    def _ask(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _divided_ids(self, words: pa.StringArray) -> Iterator[list[int]]:
        """Yield token ids with the separator id after each word. A separator id inside a word is escaped as -1."""
        (separator_id,) = self._divider
        for start in range(0, len(words), _WORDS_PER_LINE):
            batch = words.slice(start, _WORDS_PER_LINE).to_numpy(zero_copy_only=False)
            if (ids := self._ask(_WORD_SEPARATOR.join(batch) + _WORD_SEPARATOR)).count(
                separator_id
            ) == len(batch):
                yield ids
                continue
            for word in batch:
                yield [
                    -1 if token == separator_id else token for token in self._ask(word)
                ] + self._divider

    def _ask_for_words(self, words: pa.StringArray) -> pa.ListArray:
        ids = np.fromiter(chain.from_iterable(self._divided_ids(words)), np.int32)
        ends = np.flatnonzero(ids == self._divider)
        ids = np.where(ids < 0, self._divider, ids)[ids != self._divider]
        return pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), ids.astype(ID_TYPE)
        )

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        if not self._by_words:
            ids = pa.array(map(self._ask, texts.to_pylist()), _ID_LIST_TYPE)
            return ids.values.to_numpy(), ids.offsets.to_numpy()[1:]
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[words.offsets.to_numpy()[1:]],
        )

    def _ids_of(self, words: pa.StringArray) -> pa.ListArray:
        matches = pc.index_in(self._known_words, words)
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        cached_ids = self._known_ids.filter(matches.is_valid())
        new_ids = self._ask_for_words(new_words)
        if self._known_words.nbytes < REMEMBERED_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )


def _split_texts(
    encoder: WorkerSingleton, capacity: int, end_id: int, texts: pa.StringArray
) -> dict:
    ids, ends = encoder.get().encode(texts)
    ids = np.insert(ids, ends, end_id).astype(ID_TYPE, copy=False)
    bounds = np.append(0, ends) + np.arange(len(texts) + 1)
    piece_counts = -(-np.diff(bounds) // capacity)
    text_indices = np.repeat(np.arange(len(texts)), piece_counts)
    starts = bounds[text_indices] + capacity * (
        np.arange(len(text_indices)) - np.searchsorted(text_indices, text_indices)
    )
    return {
        "pieces": to_list_array(
            _to_binary_array(ids, np.append(starts, len(ids))), text_indices, len(texts)
        )
    }


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text`` without special tokens, append ``end_id``, and split after every ``capacity`` tokens.

    ``tokenizer_path`` is a local JSON file in the ``tokenizers`` format. Returns ``doc_id``, the zero-based ``piece``
    index, its token offset in the document as ``start``, its ``length`` and its ``ids`` as little-endian unsigned
    32-bit integers. Requires no shuffle.

    A null or empty text yields one piece containing only ``end_id``. Rows with a null or duplicate id are processed
    independently. Empty input returns no rows, and other columns are ignored.
    """
    encoder = WorkerSingleton(
        documents.sparkSession,
        Encoder,
        Path(tokenizer_path).read_text(encoding="utf-8"),
    )
    split_fn = partial(_split_texts, encoder, capacity, end_id)
    pieces = map_texts(
        documents,
        split_fn,
        "pieces array<binary>",
        keep=["doc_id"],
        chunk_bytes=_CHUNK_BYTES,
    )
    return pieces.select("doc_id", F.posexplode("pieces").alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        (F.length("ids") / ID_TYPE.itemsize).cast("bigint").alias("length"),
        "ids",
    )
