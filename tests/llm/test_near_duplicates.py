"""Test near-duplicate clustering against brute-force pairwise Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pitchlog.llm import near_duplicates
from pitchlog.llm.grouping import deal_into_tiles
from pitchlog.llm.near_duplicates import deduplicate_by_group, cluster_near_duplicates
from pitchlog.llm.superminhash import SIGNATURE_SLOTS, ShingleSets
from pitchlog.llm.words import GOLDEN_RATIO, mix64
from tests.llm.support import (
    LONG_TEXT,
    PROSE,
    to_multiset,
    documents,
    get_component_min_nodes,
    generate_random_words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def compute_expected_duplicates(rows: list[tuple], percent: int) -> Counter:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    pairs = combinations(
        (
            (doc_id, ngrams)
            for doc_id, ngrams in shingle_sets
            if ngrams and doc_id is not None
        ),
        2,
    )
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in pairs
        if 100 * len(a & b) >= percent * len(a | b)
    ]
    component_ids = get_component_min_nodes(dict(rows), edges)
    return Counter(
        (doc_id, len(ngrams), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, ngrams in shingle_sets
    )


def generate_similar_texts(rng: random.Random, size: int) -> list[str]:
    """Generate texts with a wide range of similarities, each replacing up to two words of an earlier text."""
    variants = [generate_random_words(rng, 90)]
    while len(variants) < size:
        variants.append(list(rng.choice(variants)))
        for word in generate_random_words(rng, rng.choice([0, 1, 1, 2])):
            variants[-1][rng.randrange(90)] = word
    return [" ".join(words) for words in variants]


@pytest.mark.parametrize(("percent", "slice_texts"), [(85, 512), (85, 6), (80, 1)])
def test_large_cluster_matches_brute_force(
    spark, monkeypatch, request, percent, slice_texts
):
    monkeypatch.setattr(near_duplicates, "SLICE_TEXTS", slice_texts)
    if slice_texts == 6:
        request.getfixturevalue("without_broadcasts")
    rng = random.Random(percent)
    texts = [
        text
        for size in (12 if slice_texts == 1 else 70, 5, 3, 2, 2, 1, 1)
        for text in generate_similar_texts(rng, size)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), threshold=percent / 100
    )
    assert to_multiset(clusters_df, *COLUMNS) == compute_expected_duplicates(
        rows, percent
    )


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SLICE_TEXTS", 4)
    rng, tiled_ids = random.Random(5), []

    def tiling_spy(members, *args):
        tiled_ids.extend(members.select("doc_id").distinct().collect())
        return deal_into_tiles(members, *args)

    monkeypatch.setattr(near_duplicates, "deal_into_tiles", tiling_spy)
    rows = [
        (doc_id, " ".join([PROSE, *generate_random_words(rng, 15, 10**9)]))
        for doc_id in range(100)
    ]
    rows.append((100, f"{rows[0][1]} more"))
    assert to_multiset(
        cluster_near_duplicates(documents(spark, rows)), *COLUMNS
    ) == compute_expected_duplicates(rows, 80)
    assert sorted(tiled_ids) == [(0,), (100,)]


def test_threshold_is_inclusive_and_short_texts_are_one_shingle(spark):
    words = PROSE.split()
    other_words = LONG_TEXT[:999].split()
    texts = [
        words[:24],
        words[:21],
        other_words[:24],
        other_words[:20],
        ["a", "B"],
        ["A\x0bb"],
        ["a", "b", "c"],
        ["É"],
        ["é"],
    ]
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), threshold=0.85
    ).orderBy("doc_id")
    assert [row.component_id for row in clusters_df.collect()] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
    ]


def test_edge_case_documents(spark, odd_rows):
    rows = [*odd_rows, (8, f"{LONG_TEXT} more"), (9, LONG_TEXT[: len(LONG_TEXT) // 2])]
    docs_df = documents(spark, rows)
    clusters_df = cluster_near_duplicates(docs_df)
    assert to_multiset(clusters_df, *COLUMNS) == compute_expected_duplicates(rows, 80)
    deduplicated_df = deduplicate_by_group(docs_df, clusters_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        row.doc_id for row in deduplicated_df.select("doc_id").collect()
    ) == Counter([1, 2, 3, 4, 5, 6, 9, None, None])


@pytest.mark.parametrize("salted", [False, True])
def test_compares_duplicate_rows_once_and_uses_all_texts_per_id(
    spark, monkeypatch, request, salted
):
    if salted:
        request.getfixturevalue("without_broadcasts")
    compared_rows = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(tiles, texts, *args):
        compared_rows.extend(texts.collect())
        return original_confirm(tiles, texts, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    other_text = " ".join(generate_random_words(random.Random(7), 90))
    rows = [
        (1, PROSE),
        (2, f"{PROSE} more"),
        (2, other_text),
        (2, None),
        (3, f"{other_text} more"),
        (4, f" {PROSE}"),
    ]
    rows = [*rows, (5, "alone"), (5, "Alone "), (6, ""), (None, other_text)] * 3
    assert to_multiset(
        cluster_near_duplicates(documents(spark, rows)), *COLUMNS
    ) == compute_expected_duplicates(rows, 80)
    assert set(Counter(compared_rows).values()) == {1}


@pytest.mark.parametrize(("salted", "shuffles_of_ids"), [(False, 1), (True, 4)])
def test_texts_are_shuffled_once_by_id_and_once_by_tile(
    spark, step_plans, request, salted, shuffles_of_ids
):
    if salted:
        request.getfixturevalue("without_broadcasts")
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    cluster_near_duplicates(documents(session, [(1, PROSE), (2, f"{PROSE} more")]))
    (plan,) = (plan for plan in step_plans if "FlatMapGroupsInArrow" in plan)
    assert plan.count("Exchange hashpartitioning") == 2 + shuffles_of_ids


def test_digest_lookup_contains_only_duplicated_shingle_sets(spark, monkeypatch):
    parent_ids = []
    original_lookup = near_duplicates.lookup

    def lookup_spy(rows, table, keys, *args, **kwargs):
        if keys == ["digest"]:
            parent_ids.extend(row.parent for row in table.collect())
        return original_lookup(rows, table, keys, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "lookup", lookup_spy)
    rows = [(1, "alone"), (2, PROSE), (3, PROSE), (4, "also alone")]
    assert to_multiset(
        cluster_near_duplicates(documents(spark, rows)), *COLUMNS
    ) == compute_expected_duplicates(rows, 80)
    assert parent_ids == [2]


def test_empty_table(no_documents):
    assert cluster_near_duplicates(no_documents).collect() == []


def test_early_stopping_signature_matches_full_permutations():
    shingle_sets = ShingleSets(pa.array(["one", "", PROSE]), 5)
    expected = np.full((3, SIGNATURE_SLOTS), 2**64 - 1, np.uint64)
    for text_index, shingle in zip(
        shingle_sets.owners, shingle_sets.shingles, strict=True
    ):
        slots = list(range(SIGNATURE_SLOTS))
        hashes = mix64(
            shingle + GOLDEN_RATIO * np.arange(1, SIGNATURE_SLOTS + 1, dtype=np.uint64)
        ).tolist()
        for rank, value in enumerate(hashes):
            swap_index = rank + value % 2**24 * (SIGNATURE_SLOTS - rank) // 2**24
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            expected[text_index, slots[rank]] = min(
                int(expected[text_index, slots[rank]]), rank * 2**56 + value // 2**8
            )
    assert np.array_equal(shingle_sets.signatures(), expected)


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    words = generate_random_words(random.Random(6), 30_000, 10**9)
    texts = [
        " ".join(words[start + shift :][:45])
        for start in range(0, len(words), 60)
        for shift in (0, 15)
    ]
    signatures = ShingleSets(pa.array(texts), 1).signatures()
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.25 / SIGNATURE_SLOTS
