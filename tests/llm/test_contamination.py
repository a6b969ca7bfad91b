"""Tests for SimHash windows, the Hamming index, and benchmark contamination detection."""

import random
from math import ceil

import numpy as np
import pytest

from plumeline.llm.contamination import drop_contaminated, find_leaks, window_shape
from plumeline.llm.hashing import Words, letters_and_digits
from plumeline.llm.simhash import HammingIndex, WindowHasher
from tests.llm.texts import (
    make_documents_df,
    apply_random_edits,
    make_random_text,
    shingles,
    with_clashing_columns,
)
from tests.rows import collect_records, values


def make_benchmark_df(spark, texts, ids=None):
    return make_documents_df(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def collect_leaks(docs_df, benchmark_df, **options) -> list[list[tuple]]:
    rows = collect_records(find_leaks(docs_df, benchmark_df, **options))
    rows.sort(key=lambda row: row["doc_id"] or 0)
    return [[tuple(leak.values()) for leak in row["leaks"]] for row in rows]


def brute_force_similarity(text: str, item: str) -> float:
    """Return the item's maximum shingle containment at window pairs within Hamming distance 11."""
    words = text.split()
    item_length = len(item.split())
    item_shingles = shingles(item, 5)
    window_size = window_shape(item_length)[0]
    margin = item_length // 8 + 1

    def compute_fingerprint_bits(content: str) -> np.ndarray:
        bits = np.unpackbits(
            Words.of([content], letters_and_digits).hashes.view(np.uint8)
        )
        weights = np.clip([[len(word) - 1] for word in content.split()], 1, 7)
        votes = np.where(bits.reshape(-1, 64), weights, -weights)
        fingerprints = [
            votes[i : i + window_size].sum(0) > 0
            for i in range(len(votes) - window_size + 1)
        ]
        return np.reshape(fingerprints, (-1, 64))

    text_offsets, item_offsets = np.nonzero(
        (compute_fingerprint_bits(text)[:, None] != compute_fingerprint_bits(item)).sum(
            2
        )
        <= 11
    )
    candidates = (
        words[max(start - margin, 0) : start + item_length + margin]
        for start in set(text_offsets - item_offsets)
    )
    overlap_counts = (
        len(shingles(" ".join(candidate), 5) & item_shingles)
        for candidate in candidates
    )
    return round(max(overlap_counts, default=0) / len(item_shingles), 9)


def test_fingerprint_is_weighted_bitwise_majority_of_window():
    rng = np.random.default_rng(0)
    hashes = rng.integers(2**64, size=90_000, dtype=np.uint64)
    weights = rng.integers(1, 8, 90_000)
    starts = np.array([0, 17, 40_000, 89_970])
    for start, fingerprint in zip(
        starts, WindowHasher(hashes, weights).fingerprints(starts, 30)
    ):
        window = list(zip(hashes[start:][:30].tolist(), weights[start:][:30].tolist()))
        votes = [
            sum(w if word_hash >> bit & 1 else -w for word_hash, w in window)
            for bit in range(64)
        ]
        assert int(fingerprint) == sum(
            1 << bit for bit, vote in enumerate(votes) if vote > 0
        )


@pytest.mark.parametrize("radius", [0, 2, 3, 6, 11, 12])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(100)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 15)) for n in range(6000)
    ]
    queries = np.array(
        [rng.choice(fingerprints) ^ mask for mask in flip_masks], np.uint64
    )
    fingerprints = np.array(fingerprints, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).search(queries))) == set(
        zip(*expected)
    )


def test_item_contains_full_window_at_any_offset():
    for word_count in range(1, 20_000):
        size, stride = window_shape(word_count)
        assert size >= 1 and stride >= 1 and size + stride - 1 <= word_count


@pytest.mark.parametrize("index_shingles", [200_000, 1000])
def test_detects_items_across_lengths_and_offsets(spark, index_shingles):
    items = [
        make_random_text(1000 + word_count, word_count) for word_count in range(8, 70)
    ]
    texts, expected = [], []
    for seed in range(500):
        item_id = seed % len(items)
        prefix = f"😀 {make_random_text(seed, seed % 17)} ".lstrip()
        leaked_text = (
            items[item_id].upper().replace(" ", ",\n") if seed % 2 else items[item_id]
        )
        texts += [
            f"{prefix}{leaked_text} {make_random_text(-seed, seed % 3)}",
            make_random_text(5000 + seed, 100),
        ]
        expected += [[(item_id, len(prefix), len(prefix) + len(leaked_text), 1.0)], []]
    docs_df = make_documents_df(spark, texts)
    assert (
        collect_leaks(
            docs_df, make_benchmark_df(spark, items), index_shingles=index_shingles
        )
        == expected
    )


def test_detects_light_edits_but_not_heavy_edits_or_shared_templates(spark):
    template = make_random_text(0, 60)
    items = [make_random_text(seed, 60) for seed in range(1, 41)]
    templated_items = [
        f"{template} {make_random_text(seed, 8)}" for seed in range(100, 130)
    ]
    lightly_edited = [
        apply_random_edits(item, seed, 1) for seed, item in enumerate(items)
    ]
    with_insertion = [
        item[:150] + item[150:].replace(" ", " extra ", 1) for item in items
    ]
    heavily_edited = [
        apply_random_edits(item, seed, 12) for seed, item in enumerate(items)
    ]
    bodies = [
        *lightly_edited,
        *with_insertion,
        *heavily_edited,
        f"{template} {make_random_text(999, 8)}",
    ]
    docs_df = make_documents_df(
        spark,
        (f"{make_random_text(200 + n, n)} {body} end" for n, body in enumerate(bodies)),
    )
    actual = collect_leaks(docs_df, make_benchmark_df(spark, items + templated_items))
    expected_ids = [[i % 40] for i in range(80)] + [[]] * 41
    assert [[leak[0] for leak in leaks] for leaks in actual] == expected_ids
    assert all(0.9 < leaks[0][3] < 1 for leaks in actual[:80])


def test_edited_and_truncated_leaks_match_brute_force_at_every_offset(spark):
    items = [
        make_random_text(2000 + word_count, word_count)
        for word_count in (15, 20, 26, 34, 45, 59, 64)
    ]
    texts, expected = [], []
    for item_id, item in enumerate(items):
        words = item.split()
        min_words = ceil(0.8 * (len(words) - 4)) + 4
        for offset in range(14):
            truncated = [" ".join(words[:min_words]), " ".join(words[-min_words:])]
            for variant in [
                *truncated,
                apply_random_edits(item, offset, 1),
                apply_random_edits(item, offset, 2),
            ]:
                for suffix_length in (0, 9):
                    texts.append(
                        f"{make_random_text(offset, offset)} {variant} {make_random_text(99, suffix_length)}"
                    )
                    similarity = brute_force_similarity(texts[-1], item)
                    assert similarity >= 0.8 or variant not in truncated
                    expected.append(
                        [(item_id, similarity)] if similarity >= 0.8 else []
                    )
    actual = collect_leaks(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    assert [[(leak[0], leak[3]) for leak in leaks] for leaks in actual] == expected


def test_short_items_require_exact_match_and_min_item_chars(spark):
    # The questions are synthetic.
    question = "Which river crosses Ambleford"
    unspaced_question = "紫色的河流穿过哪一座城市，又流进了哪一片大海"
    benchmark_df = make_benchmark_df(
        spark, [question, unspaced_question, "yes or no", "?!"]
    )
    texts = [
        f"😀 WHICH river,crosses Ambleford? {question}",
        f"请问{unspaced_question}呢",
        f"{question}shire",
        "Which river crosses",
        "Ambleford",
        unspaced_question[:-1],
        "say yes or no",
    ]
    docs_df = make_documents_df(spark, texts)
    exact_matches = [
        [(0, 2, 2 + len(question), 1.0)],
        [(1, 2, 2 + len(unspaced_question), 1.0)],
    ]
    assert collect_leaks(docs_df, benchmark_df) == [*exact_matches, *[[]] * 5]
    assert collect_leaks(docs_df, benchmark_df, min_item_chars=7) == [
        *exact_matches,
        *[[]] * 4,
        [(2, 4, 13, 1.0)],
    ]


def test_handles_edge_case_rows(spark):
    item = make_random_text(0, 20)
    long_text = make_random_text(1, 120_000)
    items = [item, item, None, "", "too short", make_random_text(2, 20)]
    benchmark_df = make_benchmark_df(spark, items, [1, 1, 2, 3, 4, None])
    texts = [
        None,
        "",
        "too short",
        make_random_text(2, 20),
        f"{long_text} {item}",
        *[f"{item} and {item}"] * 2,
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, texts, [None, 1, 2, 3, 4, 5, 5])
    )
    assert collect_leaks(docs_df, with_clashing_columns(benchmark_df)) == [
        *[[]] * 4,
        [(1, len(long_text) + 1, len(texts[4]), 1.0)],
        *[[(1, 0, len(item), 1.0)]] * 2,
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and values(clean_df, "doc_id") == [
        None,
        1,
        2,
        3,
    ]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 7
