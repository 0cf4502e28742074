"""Test benchmark overlap detection against a brute-force sliding-window search."""

import random
import re
from collections import Counter

import pytest

from pitchlog.llm import decontamination
from pitchlog.llm.decontamination import find_benchmark_overlap
from tests.llm.support import (
    LONG_TEXT,
    PROSE,
    to_multiset,
    documents,
    generate_random_words,
    with_clashing_columns,
)

COLUMNS = ("doc_id", "n_words", "hit_words", "item_ids")


def split(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def compute_expected_contamination(rows: list[tuple], items: list[tuple]) -> Counter:
    item_ids_by_window = {}
    for item_id, text in items:
        words = split(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_window.setdefault(words[start : start + 10], set()).add(item_id)
    expected = Counter()
    for doc_id, text in rows:
        words = split(text)
        hit_positions = set()
        item_ids = set()
        for width in set(map(len, item_ids_by_window)):
            for start in range(len(words) - width + 1):
                if matched_ids := item_ids_by_window.get(words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    item_ids |= matched_ids
        expected[
            doc_id,
            len(words),
            tuple(sorted(hit_positions)),
            tuple(sorted(item_ids - {None})),
        ] += 1
    return expected


def benchmark(spark, items: list[tuple]):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


@pytest.mark.parametrize("gram", [2, 7, 10])
def test_finds_all_shared_windows_for_any_ngram_size(
    spark, gram, without_broadcasts, monkeypatch
):
    # A saturated prefilter and a three-word vocabulary produce many false positives and tied minima.
    monkeypatch.setattr(decontamination, "MAX_SIEVE_CELLS", 2)
    rng = random.Random(gram)
    items = [
        (
            item_id,
            " ".join(generate_random_words(rng, rng.choice([6, 8, 9, 10, 11, 25]), 3)),
        )
        for item_id in range(12)
    ]
    items.append((12, "ba " * 14))
    rows = []
    for doc_id in range(80):
        passage = rng.choice(items)[1].split()[rng.choice([0, 0, 1]) :][
            : rng.choice([9, 10, 30])
        ]
        words = [
            *generate_random_words(rng, rng.randrange(12), 3),
            *passage,
            *generate_random_words(rng, rng.randrange(12), 3),
        ]
        rows.append((doc_id, rng.choice([" ", ", ", "_\n"]).join(words).title()))
    actual = find_benchmark_overlap(
        documents(spark, rows), benchmark(spark, items), gram=gram
    )
    assert to_multiset(actual, *COLUMNS) == compute_expected_contamination(rows, items)


def test_edge_case_documents_and_items(spark, odd_documents, odd_rows):
    items = [
        (1, None),
        (2, "?!"),
        (3, "OK"),
        (3, PROSE),
        (3, PROSE),
        (4, "öl"),
        (None, "text"),
        (5, LONG_TEXT[-200:]),
    ]
    assert to_multiset(
        find_benchmark_overlap(odd_documents, benchmark(spark, items)), *COLUMNS
    ) == compute_expected_contamination(odd_rows, items)


def test_empty_tables(spark, no_documents):
    assert (
        find_benchmark_overlap(no_documents, benchmark(spark, [(1, PROSE)])).collect()
        == []
    )
    uncontaminated = find_benchmark_overlap(
        documents(spark, [(1, PROSE)]), benchmark(spark, [])
    )
    assert to_multiset(uncontaminated, *COLUMNS) == {(1, 60, (), ()): 1}
