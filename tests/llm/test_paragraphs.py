"""Tests for paragraph and passage deduplication against brute-force results."""

import random
from collections import defaultdict

import pytest

from plumeline.llm.paragraphs import remove_repeated_text, tune_bands
from plumeline.llm.passages import find_duplicate_passages
from plumeline.operators.lineage import materialize
from tests.llm.texts import (
    brute_force_clusters,
    make_documents_df,
    apply_random_edits,
    make_random_text,
    shingles,
    with_clashing_columns,
)
from tests.rows import collect_records, values


def test_band_tuning_maximizes_selectivity_at_target_recall():
    assert tune_bands(0.8, 0.999, 96) == (18, 5)
    with pytest.raises(ValueError, match="recall"):
        tune_bands(0.1, 0.999, 8)


def test_keeps_paragraphs_only_in_first_document_of_each_cluster(spark):
    rng = random.Random(0)
    lines = [
        apply_random_edits(make_random_text(seed % 4, 90), seed, rng.randrange(4))
        for seed in range(240)
    ]
    lines += [make_random_text(seed, 60) for seed in range(10, 70)]
    rng.shuffle(lines)
    component_ids = brute_force_clusters([shingles(line, 5) for line in lines])
    docs_df = make_documents_df(
        spark, ("\n".join([*lines[i : i + 3], "end"]) for i in range(0, 300, 3))
    )

    deduplicated_df = remove_repeated_text(docs_df, pasted=False, block_shingles=2048)
    expected_lines = [
        [lines[i] for i in range(d * 3, d * 3 + 3) if component_ids[i] // 3 == d]
        for d in range(100)
    ]
    assert 100 < sum(map(len, expected_lines)) < 250
    assert values(deduplicated_df, "doc_id", "text") == [
        (doc_id, "\n".join([*doc_lines, "end"]))
        for doc_id, doc_lines in enumerate(expected_lines)
    ]


def test_removes_near_duplicate_passages_spanning_short_lines(spark):
    def wrap_lines(words: list[str]) -> str:
        return "\n".join(" ".join(words[i : i + 20]) for i in range(0, len(words), 20))

    # The edits leave no run of 50 consecutive words unchanged.
    words = make_random_text(0, 135).split()
    edited_passage = wrap_lines(
        [f"x{i}" if i in (44, 89) else word for i, word in enumerate(words)]
    )
    prefix = make_random_text(1, 60)
    suffix = make_random_text(2, 60)
    short_passage = wrap_lines(make_random_text(3, 49).split())
    texts = [
        wrap_lines(words),
        f"{prefix}\n{edited_passage}\n{suffix}",
        short_passage,
        short_passage,
        edited_passage,
        short_passage,
        short_passage,
    ]
    deduplicated_df = remove_repeated_text(make_documents_df(spark, texts))
    assert values(
        deduplicated_df, "doc_id", "text", "repeated_words", "removed_words"
    ) == [
        (0, texts[0], 135, 0),
        (1, f"{prefix}\n{suffix}", 135, 135),
        *((doc_id, short_passage, 0, 0) for doc_id in (2, 3)),
        (4, "", 135, 135),
        *((doc_id, short_passage, 0, 0) for doc_id in (5, 6)),
    ]


def test_removes_exact_duplicate_spans_of_at_least_fifty_words(spark):
    texts, expected = [], []
    for seed, word_count in enumerate([49, 50, 51, 64, 150] * 6):
        passage = make_random_text(1000 + seed, word_count).replace(
            " ", "\n", seed % 3 * 7
        )
        for copy_index in range(3):
            prefix = make_random_text(3 * seed + copy_index, copy_index * 45)
            suffix = make_random_text(500 + 3 * seed + copy_index, 70)
            prefix = f"{prefix} é{copy_index} "
            suffix = f" 😀{copy_index} {suffix}"
            texts.append(prefix + passage + suffix)
            repeated_words = word_count if word_count >= 50 else 0
            removed_words = repeated_words if copy_index else 0
            spans = (
                [(len(prefix), len(prefix) + len(passage), 3 * seed)]
                if removed_words
                else []
            )
            expected.append(
                (
                    prefix + suffix if removed_words else texts[-1],
                    repeated_words,
                    removed_words,
                    spans,
                )
            )

    actual = collect_records(
        remove_repeated_text(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .drop("doc_id")
    )
    for row in actual:
        row["removed"] = [tuple(span.values()) for span in row["removed"]]
    assert [tuple(row.values()) for row in actual] == expected


def test_detects_duplicate_passage_when_earlier_document_contains_its_fragments(spark):
    passage = make_random_text(0, 70)
    excerpts = " … ".join(
        " ".join(passage.split()[start : start + 40]) for start in (0, 15, 30)
    )
    docs_df = make_documents_df(
        spark,
        [
            excerpts,
            f"{make_random_text(1, 90)} {passage}",
            f"{passage} {make_random_text(2, 90)}",
        ],
    )
    actual = values(
        remove_repeated_text(docs_df), "doc_id", "repeated_words", "removed_words"
    )
    assert actual == [(0, 0, 0), (1, 70, 0), (2, 70, 70)]


@pytest.mark.parametrize("group_rows", [8, 2048], ids=["crowded", "quiet"])
@pytest.mark.parametrize("size, vocabulary", [(2, 90), (11, 2), (50, 1000)])
def test_duplicate_passages_match_brute_force(
    spark, configure, size, vocabulary, group_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(size)
    source_words = [f"w{rng.randrange(vocabulary)}" for _ in range(300)] + [
        "la"
    ] * 2 * size
    texts = [[] for _ in range(60)]
    for words in texts:
        for start in rng.sample(range(len(source_words)), rng.randrange(5)):
            words += source_words[start : start + rng.randrange(2 * size)]

    occurrences_by_window = defaultdict(list)
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - size + 1):
            occurrences_by_window[tuple(words[start : start + size])].append(
                (doc_id, start)
            )
    duplicate_groups = [
        group for group in occurrences_by_window.values() if group[0][0] != group[-1][0]
    ]
    expected = [
        (doc_id, start, start + size, group[0][0])
        for group in duplicate_groups
        for doc_id, start in group
    ]

    def explode_spans(spans) -> set[tuple]:
        return {
            (doc_id, pos, kept_in)
            for doc_id, start, end, kept_in in spans
            for pos in range(start, end)
        }

    passages_df = find_duplicate_passages(
        make_documents_df(spark, map(" ".join, texts)), size, materialize, group_rows
    )
    assert (
        explode_spans(values(passages_df, "doc_id", "first", "end", "kept_in"))
        == explode_spans(expected)
        != set()
    )


@pytest.mark.parametrize("group_rows", [8, 2048], ids=["crowded", "quiet"])
def test_materialized_row_counts_stay_bounded_for_periodic_text(spark, group_rows):
    materialized_dfs = []

    def materialize_and_track(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    docs_df = make_documents_df(spark, ["tick tock " * 2000] * 20)
    spans = values(
        materialize_and_track(
            find_duplicate_passages(docs_df, 50, materialize_and_track, group_rows)
        )
    )
    covered_positions = {
        (doc_id, pos, kept_in)
        for doc_id, start, end, kept_in in spans
        for pos in range(start, end)
    }
    assert covered_positions == {
        (doc_id, pos, 0) for doc_id in range(20) for pos in range(4000)
    }
    assert max(df.count() for df in materialized_dfs) <= 3 * 20


def test_ignores_common_prefix_one_word_below_minimum_length(spark):
    docs_df = make_documents_df(
        spark, (f"{make_random_text(0, 49)} word{i}" for i in range(3000))
    )
    assert values(find_duplicate_passages(docs_df, 50, materialize)) == []


def test_handles_edge_case_rows(spark):
    self_repeating_text = f"{make_random_text(0, 60)}\n{make_random_text(0, 60)}"
    shared_text = make_random_text(1, 60)
    long_text = make_random_text(2, 120_000)
    texts = [
        None,
        "",
        "short",
        "short",
        self_repeating_text,
        shared_text,
        f"{long_text}\n{shared_text.upper()}",
    ]
    docs_df = make_documents_df(
        spark, [*texts, shared_text, shared_text], [*range(7), 5, None]
    )
    deduplicated_df = remove_repeated_text(with_clashing_columns(docs_df))
    assert values(
        deduplicated_df, "doc_id", "text", "repeated_words", "removed_words"
    ) == [
        *((doc_id, text, 0, 0) for doc_id, text in enumerate(texts[:5])),
        (5, shared_text, 60, 0),
        (6, f"{long_text}\n", 60, 60),
    ]
