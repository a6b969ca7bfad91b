"""Tests for near-duplicate clustering against brute-force pairwise comparison."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from plumeline.llm.hashing import ShingleSets, Words
from plumeline.llm.jaccard import linkable
from plumeline.llm.linking import find_spanning_edges
from plumeline.llm.near_duplicates import (
    drop_near_duplicates,
    compute_match_threshold,
    cluster_near_duplicates,
)
from plumeline.operators.components import find_connected_components
from plumeline.operators.lineage import materialize
from tests.llm.texts import (
    brute_force_clusters,
    make_documents_df,
    apply_random_edits,
    make_random_text,
    shingles,
    with_clashing_columns,
)
from tests.rows import values


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAbÉé \t\n\v\x1c\xa0\x00😀", max_size=30), min_size=1, max_size=6)
)
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts):
    words = Words.of(texts)
    hashed_shingles = ShingleSets.of(
        words.hashes, words.first_word[:-1], words.first_word[1:], 3
    )
    actual = [
        set(doc_hashes.tolist())
        for doc_hashes in np.split(
            hashed_shingles.hashes, hashed_shingles.offsets[1:-1]
        )
    ]
    expected = [shingles(text, 3) for text in texts]
    assert hashed_shingles.sizes.tolist() == [
        len(shingle_set) for shingle_set in expected
    ]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_match_threshold_follows_binomial_tail():
    assert compute_match_threshold(4, 0.5, 5 / 16) == 2
    assert compute_match_threshold(4, 0.5, 4 / 16) == 1
    assert compute_match_threshold(96, 1.0, 1e-6) == 96


def test_clusters_match_brute_force_when_groups_span_multiple_blocks(spark):
    original = make_random_text(0, 150)
    boilerplate = make_random_text(1, 100)
    texts = [apply_random_edits(original, seed, seed % 7) for seed in range(160)]
    texts += [
        f"{boilerplate} {make_random_text(seed, seed % 60)}" for seed in range(100, 200)
    ]
    source_words = make_random_text(2, 400).split()
    texts += [
        " ".join(source_words[start : start + 100]) for start in range(0, 300, 10)
    ]
    random.Random(0).shuffle(texts)
    shingle_sets = [shingles(text, 4) for text in texts]
    expected_components = brute_force_clusters(shingle_sets)
    assert 30 < len(set(expected_components)) < 200

    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts), 4, block_shingles=8192
    )
    assert values(clusters_df, "doc_id", "n_shingles", "component_id", "kept") == [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in enumerate(expected_components)
    ]


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = make_random_text(3, 104).split()
    long_text = make_random_text(4, 120_000)
    cases = {
        "null": (0, None, 0, 0),
        "null again": (1, None, 0, 1),
        "empty": (2, "", 0, 2),
        "blank": (3, " \n\t", 0, 3),
        "short": (4, "One two", 1, 4),
        "other case and spacing": (5, "one\n TWO ", 1, 4),
        "only A to Z are lowered": (6, "É", 1, 6),
        "its lower case": (7, "é", 1, 7),
        "100 shingles": (8, " ".join(words), 100, 8),
        "80 of them": (9, " ".join(words[:84]), 80, 8),
        "79 of them": (10, " ".join(words[-83:]), 79, 10),
        "long": (11, long_text, 119_996, -(2**63)),
        "long and lowest id": (-(2**63), f"{long_text} more", 119_997, -(2**63)),
        "same start only": (12, f"{long_text[:9999].rpartition(' ')[0]}", None, 12),
    }
    ids = [row[0] for row in cases.values()]
    texts = [row[1] for row in cases.values()]
    docs_df = make_documents_df(
        spark, [*texts, "One two", "A lesser text", "no id"], [*ids, 4, 4, None]
    )
    clusters_df = cluster_near_duplicates(with_clashing_columns(docs_df))
    assert values(clusters_df, "doc_id", "n_shingles", "component_id") == sorted(
        (
            doc_id,
            len(shingles(text, 5)) if n_shingles is None else n_shingles,
            component_id,
        )
        for doc_id, text, n_shingles, component_id in cases.values()
    )


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    text = make_random_text(5, 200)
    docs_df = make_documents_df(
        spark, [text, text, apply_random_edits(text, 0, 1), None], [7, 7, 9, 8]
    )
    docs_df = with_clashing_columns(docs_df).select("kept", "text", "doc_id", "id")
    assert values(drop_near_duplicates(docs_df)) == [
        ("extra", None, 8, "extra"),
        ("extra", text, 7, "extra"),
    ]


def test_comparison_count_is_linear_for_large_duplicate_group(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def make_matcher(_):
        def match_all(row, candidates):
            comparison_count.add(len(candidates))
            return np.ones(len(candidates), bool)

        return match_all

    members_df = spark.range(20_000).selectExpr(
        "1L AS group", "id", "1L AS weight", "0L AS typical"
    )
    items_df = members_df.selectExpr("id", "id AS content")
    components_df = find_connected_components(
        find_spanning_edges(members_df, items_df, make_matcher, 500, materialize)
    )
    assert components_df.groupBy("leader").count().collect() == [(0, 20_000)]
    assert comparison_count.value == 19_999


def test_prunes_template_only_matches_before_pairwise_comparison(spark):
    template = make_random_text(0, 104)
    suffix_lengths = [5, 20, 21, *[30] * 200]
    pages = (
        f"{template} {make_random_text(seed + 1, word_count)}"
        for seed, word_count in enumerate(suffix_lengths)
    )
    texts_df = make_documents_df(spark, pages).toDF("id", "text")
    members_df = texts_df.selectExpr("1 AS group", "id")
    assert values(linkable(members_df, texts_df, 5, 80, materialize), "id") == [0, 1]
