"""Detect benchmark contamination in training documents using winnowing.

Documents and benchmark items both select the word n-gram with the minimum hash in each window, so texts that share
a full window also share a fingerprint. After joining on fingerprints, each match is extended over the surrounding
words, which are compared as strings. There are therefore no false negatives or false positives.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlog.llm.batches import map_texts
from pitchlog.llm.joins import document_key
from pitchlog.llm.words import LOWER_ALPHANUMERIC, TokenizedTexts, winnow
from pitchlog.operators.skew import salted_join
from pitchlog.sources.scratch import materialize
from pitchlog.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW_SIZE = 10
NGRAM_SIZE = 7

# A Bloom filter of at most 32 MB drops most unmatched fingerprints before the join.
MAX_SIEVE_CELLS = 1 << 22
_BIT_SHIFTS = (0, 6, 12)
_CELL_SHIFT = 18

_SEEDS_SCHEMA = "seeds array<struct<fingerprint bigint, window int, place int, before string, gram string, after string>>"


def _build_bloom_filter(fingerprints: DataFrame, count: int) -> np.ndarray:
    bloom_filter = np.zeros(min(4 * count + 1, MAX_SIEVE_CELLS), np.int64)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    cell_index = (
        F.shiftrightunsigned("fingerprint", _CELL_SHIFT) % len(bloom_filter)
    ).alias("cell")
    cells = (
        fingerprints.groupBy(cell_index)
        .agg(F.bit_or(F.expr(mask_expr)).alias("bits"))
        .toArrow()
    )
    bloom_filter[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _might_contain(sieve: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    masks = np.bitwise_or.reduce(
        [np.uint64(1) << (fingerprints >> shift & 63) for shift in _BIT_SHIFTS]
    )
    return sieve[(fingerprints >> _CELL_SHIFT) % len(sieve)] & masks == masks


def _add_seeds(
    seeds: list[list],
    tokens: TokenizedTexts,
    window: int,
    gram: int,
    start_mask: np.ndarray,
    sieve: np.ndarray | None = None,
) -> None:
    """Append to ``seeds`` the fingerprints of windows starting at ``start_mask``, each with its context words."""
    gram = min(gram, window)
    ngram_hashes = tokens.grams(gram)
    context_size = window - gram
    selected = winnow(ngram_hashes, np.flatnonzero(start_mask), context_size + 1)
    if sieve is not None:
        selected = selected[_might_contain(sieve, ngram_hashes[selected])]
    starts = selected - np.minimum(context_size, tokens.places[selected])
    ends = selected + np.minimum(window, tokens.remaining[selected])
    records = np.column_stack(
        [
            tokens.owners[selected],
            ngram_hashes[selected].view(np.int64),
            tokens.places[selected],
        ]
    )
    for (row_index, fingerprint, position), start, offset, end in zip(
        records.tolist(), starts, selected, ends, strict=True
    ):
        segments = (
            tokens.text(start, offset),
            tokens.text(offset, offset + gram),
            tokens.text(offset + gram, end),
        )
        seeds[row_index].append((fingerprint, window, position, *segments))


def _extract_benchmark_seeds(window: int, gram: int, texts: pa.StringArray) -> dict:
    tokens = TokenizedTexts(pc.ascii_lower(texts), LOWER_ALPHANUMERIC)
    seeds = [[] for _ in range(len(texts))]
    window_sizes = np.minimum(tokens.counts, window)[tokens.owners]
    for length in np.unique(window_sizes).tolist():
        _add_seeds(
            seeds,
            tokens,
            length,
            gram,
            (window_sizes == length) & (tokens.remaining >= length),
        )
    return {"seeds": seeds}


def _extract_document_seeds(
    windows: Sequence[int], gram: int, sieve: Broadcast, texts: pa.StringArray
) -> dict:
    tokens = TokenizedTexts(pc.ascii_lower(texts), LOWER_ALPHANUMERIC)
    seeds = [[] for _ in range(len(texts))]
    for length in windows:
        _add_seeds(seeds, tokens, length, gram, tokens.remaining >= length, sieve.value)
    return {"n_words": tokens.counts, "seeds": seeds}


def _explode_seeds(df: DataFrame, *keep: str) -> DataFrame:
    """Explode to one row per seed, with text fields as word arrays. ``before`` is reversed to start next to the n-gram."""

    def tokenize(part: str) -> Column:
        return F.regexp_extract_all(part, F.lit(f"{LOWER_ALPHANUMERIC}+"), 0)

    token_columns = {
        "before": F.reverse(tokenize("before")),
        "gram": tokenize("gram"),
        "after": tokenize("after"),
    }
    return df.select(*keep, F.inline("seeds")).withColumns(token_columns)


def _common_prefix_length(part: str) -> Column:
    """Count the consecutive words that match between document and benchmark item, moving away from the n-gram."""
    matches = F.zip_with(
        part, f"item_{part}", lambda doc_word, item_word: doc_word.eqNullSafe(item_word)
    )
    return F.array_position(F.array_append(matches, False), False) - 1


def _extend_hits(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Extend fingerprint matches to shared word spans [``start``, ``end``), keeping those at least one window long."""
    rename_map = {part: f"item_{part}" for part in ("before", "gram", "after")}
    items = item_seeds.withColumnsRenamed(rename_map)
    seeds = _explode_seeds(doc_seeds, "doc_id", "text_hash")
    start = F.col("place") - _common_prefix_length("before")
    end = F.col("place") + F.size("gram") + _common_prefix_length("after")
    return (
        salted_join(
            seeds, items, ["fingerprint", "window"], spread_by=["doc_id", "place"]
        )
        .filter(F.col("gram") == F.col("item_gram"))
        .withColumns({"start": start, "end": end})
        .filter(F.col("end") - F.col("start") >= F.col("window"))
    )


def find_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_SIZE,
    gram: int = NGRAM_SIZE,
) -> DataFrame:
    """Flag document words that are part of a sequence of ``window`` consecutive words shared with a benchmark item.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item shorter than ``window`` is
    a single window. ``gram`` only trades off fingerprint count against spurious candidates; it never affects the result.

    Returns one row per row of ``documents`` (``doc_id``, ``text``) with ``doc_id``, ``text_hash``, ``n_words``,
    ``hit_words`` (sorted zero-based word positions) and ``item_ids``, the sorted distinct IDs of the matching items in
    ``benchmark`` (``item_id``, ``text``). Null and empty texts in either input have no words. Rows with a null or
    duplicate ``doc_id`` are each evaluated on their own text. Items with a null ID flag words but are omitted from
    ``item_ids``. An empty benchmark produces no matches, and other columns are ignored.
    """
    items = map_texts(
        benchmark,
        partial(_extract_benchmark_seeds, window, gram),
        _SEEDS_SCHEMA,
        keep=["item_id"],
    )
    item_seeds = materialize(_explode_seeds(items, "item_id").drop("place").distinct())
    seed_count, windows = item_seeds.agg(F.count("*"), F.collect_set("window")).first()
    bloom_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds, seed_count)
    )

    extract_seeds = partial(_extract_document_seeds, windows, gram, bloom_filter)
    doc_seeds = materialize(
        map_texts(
            documents,
            extract_seeds,
            f"n_words bigint, {_SEEDS_SCHEMA}",
            keep=document_key(),
        )
    )
    hit_words = F.array_distinct(
        F.flatten(F.collect_set(F.sequence("start", F.col("end") - 1)))
    )
    hits = (
        _extend_hits(doc_seeds, item_seeds)
        .groupBy(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"))
        .agg(hit_words.alias("hit_words"), F.collect_set("item_id").alias("item_ids"))
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (
        F.col("text_hash") == F.col("hit_hash")
    )
    array_columns = (
        F.sort_array(F.coalesce(name, F.array())).alias(name)
        for name in ("hit_words", "item_ids")
    )
    return doc_seeds.join(hits, join_condition, "left").select(
        "doc_id", "text_hash", "n_words", *array_columns
    )
