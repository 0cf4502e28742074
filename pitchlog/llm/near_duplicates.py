"""Near-duplicate document clustering by Jaccard similarity of word shingles.

1. A single scan computes each document's shingle set digest and the LSH band keys of its SuperMinHash signature.
2. Documents with identical shingle sets are linked directly, and only one representative is processed further.
3. Each LSH bucket is assigned to its minimum id, the *leader*. A leader's buckets overlap heavily, so each text is
   shuffled once per leader rather than once per band.
4. Tasks verify candidate pairs on the full sets, within slices of bounded size, and emit only a spanning forest.
5. For leaders with multiple slices, members with too many unique shingles to reach the threshold are pruned, which
   removes texts that only share a passage. Members outside the largest component are then compared with all members.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlog.llm.batches import to_list_array, map_texts, matrix_to_list_array
from pitchlog.llm.grouping import (
    EDGE_SCHEMA,
    TILE_COLUMNS,
    deal_into_tiles,
    find_connected_components,
    plan_bucket_slices,
    build_spanning_edges,
    get_tile_row_indices,
    with_component_id,
)
from pitchlog.llm.joins import broadcast_if_small, document_key, lookup
from pitchlog.llm.superminhash import ShingleSets, compute_band_keys, choose_band_width
from pitchlog.sources.scratch import materialize
from pitchlog.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

SHINGLE_WORDS = 5
FALSE_NEGATIVE_RATE = 1e-6

# Approximate limits per slice, in bytes of text and in number of texts.
SLICE_BYTES = 2 << 20
SLICE_TEXTS = 192


def _compute_sketches(
    shingle_words: int, band_width: int, texts: pa.StringArray
) -> dict:
    sets = ShingleSets(texts, shingle_words)
    buckets = matrix_to_list_array(compute_band_keys(sets.signatures(), band_width))
    return {"n_shingles": sets.sizes, "digest": sets.digests(), "buckets": buckets}


def _extract_shingles(shingle_words: int, texts: pa.StringArray) -> dict:
    sets = ShingleSets(texts, shingle_words)
    return {
        "shingles": to_list_array(sets.shingles.view(np.int64), sets.owners, len(texts))
    }


def _find_tile_edges(
    tile: pa.Table, shingle_words: int, threshold: Fraction
) -> pa.Table:
    sets = ShingleSets(tile["text"].combine_chunks().cast(pa.string()), shingle_words)
    left, right = get_tile_row_indices(tile)
    overlap = sets.intersections(left, right)
    union = sets.sizes[left, None] + sets.sizes[right] - overlap
    rows, columns = np.nonzero(
        (overlap > 0) & (threshold.denominator * overlap >= threshold.numerator * union)
    )
    return pa.table(
        build_spanning_edges(tile["doc_id"].to_numpy(), left[rows], right[columns])
    )


def _find_candidate_groups(distinct_sets: DataFrame) -> DataFrame:
    """Pair each ``leader`` with every ``doc_id`` in its non-singleton buckets, including its own."""
    entries = distinct_sets.select(
        "doc_id", "load", F.explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("members")
    )
    shared_buckets = materialize(buckets.filter(F.col("members") > 1).drop("members"))
    return materialize(
        lookup(entries, shared_buckets, ["bucket"], spread_by=["doc_id"])
        .drop("bucket")
        .distinct()
    )


def _slice_hash() -> Column:
    """Salt the slice hash with the leader, so that a large cluster is mostly connected by intra-slice edges."""
    return F.xxhash64("leader", "doc_id")


def _get_member_texts(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Return the members' deduplicated texts, partitioned by id. With ``distinct``, a join on id would reshuffle."""
    member_ids = broadcast_if_small(materialize(members.select("doc_id").distinct()))
    previous_text = F.lag("text").over(Window.partitionBy("doc_id").orderBy("text"))
    return (
        documents.select(F.col("doc_id").cast("bigint"), "text")
        .dropna()
        .join(member_ids, "doc_id", "left_semi")
        .withColumn("text", F.make_valid_utf8("text"))
        .withColumn("is_repeat", previous_text.eqNullSafe(F.col("text")))
        .filter(~F.col("is_repeat"))
        .drop("is_repeat")
    )


def _confirm(
    tiles: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Verify and materialize the edges. Merging them in the same task would need a second Python worker per core."""
    by_tile = tiles.join(texts, "doc_id").groupBy("leader", *TILE_COLUMNS)
    return materialize(
        by_tile.applyInArrow(
            lambda tile: _find_tile_edges(tile, shingle_words, threshold), EDGE_SCHEMA
        )
    )


def _build_intra_slice_tiles(
    candidates: DataFrame, oversized_groups: DataFrame
) -> DataFrame:
    sliced = lookup(
        candidates, oversized_groups, ["leader"], "left", spread_by=["doc_id"]
    )
    slice_id = F.pmod(_slice_hash(), F.coalesce("slices", F.lit(1)))
    return sliced.select(
        "leader", "doc_id", *(slice_id.alias(name) for name in ("slice", *TILE_COLUMNS))
    )


def _filter_by_shingle_overlap(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return the ids of texts that share enough shingles with all others combined to possibly reach the threshold."""
    sets = map_texts(
        texts,
        partial(_extract_shingles, shingle_words),
        "shingles array<bigint>",
        keep=document_key(),
    )
    doc_columns = ["doc_id", "text_hash", "size"]
    size = F.col("size")
    low_overlap = (
        sets.select(
            "doc_id",
            "text_hash",
            F.size("shingles").alias("size"),
            F.explode("shingles").alias("shingle"),
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            *(F.min(name).alias(name) for name in doc_columns),
        )
        .filter(F.col("holders") == 1)
        .groupBy(*doc_columns)
        .count()
        .filter(
            threshold.denominator * (size - F.col("count"))
            < threshold.numerator * size.cast("bigint")
        )
    )
    return (
        texts.select(*document_key())
        .join(low_overlap, ["doc_id", "text_hash"], "left_anti")
        .select("doc_id")
    )


def _build_cross_slice_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    members = materialize(
        with_component_id(members, "doc_id", components).withColumnRenamed(
            "component_id", "group"
        )
    )
    with_plan = lookup(
        members,
        plan_bucket_slices(members, ["leader"]),
        ["leader"],
        "left",
        spread_by=["doc_id"],
    )
    return deal_into_tiles(with_plan, _slice_hash())


def cluster_near_duplicates(
    documents: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = SHINGLE_WORDS,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A to Z lowercased. There are no false positive edges. A pair exactly at
    the threshold is missed with probability below ``false_negative_rate``, and more similar pairs far less often.

    Returns one row per row of ``documents`` (integer ``doc_id``, ``text``): ``doc_id``, ``n_shingles``,
    ``component_id`` (the cluster's minimum id) and ``kept`` (whether the row has that id). Null texts, texts without
    words and rows with a null id are never linked and are kept. Rows with the same id share their edges and cluster.
    Empty input returns no rows, and other columns are ignored.
    """
    # Fraction of a slice's capacity used by each text.
    load = F.greatest(
        F.octet_length("text") / SLICE_BYTES, F.lit(1 / SLICE_TEXTS)
    ).alias("load")
    sketch_fn = partial(
        _compute_sketches,
        shingle_words,
        choose_band_width(threshold, false_negative_rate),
    )
    schema = "n_shingles bigint, digest binary, buckets array<bigint>"
    sketches = materialize(
        map_texts(
            documents, sketch_fn, schema, keep=[F.col("doc_id").cast("bigint"), load]
        )
    )

    eligible = sketches.filter(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
    first = F.min(F.struct("doc_id", "load", "buckets")).alias("first")
    n_docs = F.count("*").alias("holders")
    distinct_sets = materialize(
        eligible.groupBy("digest")
        .agg(first, n_docs)
        .select("digest", "first.*", "holders")
    )
    canonical = distinct_sets.filter(F.col("holders") > 1).select(
        "digest", F.col("doc_id").alias("parent")
    )
    duplicates = lookup(
        eligible.select("digest", F.col("doc_id").alias("node")),
        canonical,
        ["digest"],
        spread_by=["node"],
    )
    duplicate_edges = duplicates.filter(F.col("node") != F.col("parent")).select(
        "node", "parent"
    )

    candidates = _find_candidate_groups(distinct_sets)
    slice_counts = candidates.groupBy("leader").agg(
        F.ceil(F.sum("load")).alias("slices")
    )
    oversized_groups = materialize(slice_counts.filter(F.col("slices") > 1))
    match_args = shingle_words, Fraction(threshold).limit_denominator(1_000_000)
    edges = _confirm(
        _build_intra_slice_tiles(candidates, oversized_groups),
        _get_member_texts(documents, candidates),
        *match_args,
    )
    components = find_connected_components(duplicate_edges.union(edges))
    if not oversized_groups.isEmpty():
        members = lookup(
            candidates, oversized_groups, ["leader"], "left_semi", spread_by=["doc_id"]
        )
        texts = materialize(_get_member_texts(documents, members))
        members = members.join(
            _filter_by_shingle_overlap(texts, *match_args), "doc_id", "left_semi"
        )
        components = find_connected_components(
            components.union(
                _confirm(
                    _build_cross_slice_tiles(members, components), texts, *match_args
                )
            )
        )

    clusters = with_component_id(
        sketches.select("doc_id", "n_shingles"), "doc_id", components
    )
    return clusters.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def deduplicate_by_group(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` by ``cluster_near_duplicates``, with all columns, deduplicated by id."""
    id_counts = groups.filter(F.isnotnull("doc_id")).groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(id_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    same_id = documents["doc_id"] == duplicate_ids["doc_id"]
    deduplicated = documents.join(
        broadcast_if_small(duplicate_ids.filter("kept")), same_id, "left_semi"
    ).dropDuplicates(["doc_id"])
    return documents.join(
        broadcast_if_small(duplicate_ids), same_id, "left_anti"
    ).union(deduplicated)
