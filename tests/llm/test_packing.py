"""Tests for tokenization, the cutting-stock linear program, and sequence packing round trips."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plumeline.llm.cutting_stock import plan_patterns, solve_relaxation
from plumeline.llm.packing import pack_documents, build_padded_sequences
from plumeline.llm.queries import TOKENIZER_FILE
from plumeline.llm.tokens import ID_TYPE, Encoder, read_tokenizer, splits_at_words
from tests.llm.texts import make_documents_df, make_random_text, with_clashing_columns
from tests.rows import collect_records, values

TOKENIZER_DEFINITION = read_tokenizer(TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_str(TOKENIZER_DEFINITION)
ENCODER = Encoder(TOKENIZER_DEFINITION, by_word=True)
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0　.,!?'aZ7é語😀\x00",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def ids_of(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def check_packing_and_get_sizes(
    chunks: list[dict], texts: dict[int, str | None], capacity: int
) -> list[int]:
    """Assert that chunks reconstruct every document and leave no gaps; return sequence lengths."""
    tokens_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        assert chunk["start"] == len(tokens_by_doc[chunk["doc_id"]])
        tokens_by_doc[chunk["doc_id"]] += np.frombuffer(chunk["ids"], ID_TYPE).tolist()
    assert tokens_by_doc == {
        doc_id: [*ids_of(text), 0] for doc_id, text in texts.items()
    }
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["doc_tokens"] == len(tokens_by_doc[chunk["doc_id"]])
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        assert chunk["length"] * ID_TYPE.itemsize == len(chunk["ids"]) > 0
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_per_word_tokenization_matches_full_text_tokenization(texts):
    ids, offsets = ENCODER.encode(texts)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_encodes_full_text_when_per_word_tokenization_is_unsupported():
    other_definition = read_tokenizer("word_bpe_49k.json")
    assert splits_at_words(TOKENIZER_DEFINITION) and not splits_at_words(
        other_definition
    )
    ids, offsets = Encoder(other_definition, by_word=False).encode(
        ["Two  Words.", "  "]
    )
    expected = (
        Tokenizer.from_str(other_definition)
        .encode("Two  Words.", add_special_tokens=False)
        .ids
    )
    assert ids.tolist() == expected and offsets.tolist() == [
        0,
        len(expected),
        len(expected),
    ]


def test_lp_relaxation_reaches_known_optimum():
    lengths = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, amounts = solve_relaxation(lengths, demand, 100, gap=0)
    assert amounts.sum() == pytest.approx(452.25)
    assert (
        amounts @ patterns == pytest.approx(demand)
        and (patterns @ lengths).max() <= 100
    )


def test_lp_relaxation_iterates_until_optimality_gap_is_met():
    lengths = np.arange(250, 420)
    demand = 1000 + lengths**2 % 997
    patterns, amounts = solve_relaxation(lengths, demand, 1024, gap=2e-3)
    # The duals of a tighter solution, scaled so no pattern's value exceeds 1, give a lower bound.
    reference_patterns, _ = solve_relaxation(lengths, demand, 1024, gap=0)
    duals = np.linalg.solve(reference_patterns, np.ones(len(lengths)))
    knapsack_values = np.zeros(1025)
    for capacity in range(250, 1025):
        knapsack_values[capacity] = (knapsack_values[capacity - lengths] + duals)[
            lengths <= capacity
        ].max()
    assert amounts.sum() <= 1.002 * (duals @ demand) / knapsack_values.max()
    assert (
        amounts @ patterns == pytest.approx(demand)
        and (patterns @ lengths).max() <= 1024
    )


def test_column_generation_outperforms_first_fit_decreasing():
    # First-fit decreasing needs 11,000 sequences for these chunks.
    plan = plan_patterns({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100)
    assert sum(sequence_count for _, sequence_count in plan) == 9000


@pytest.mark.parametrize("seed", range(20))
def test_rounded_patterns_pack_each_chunk_exactly_once(seed):
    rng = random.Random(seed)
    histogram = {
        rng.randint(1, 64): rng.randint(1, 10 ** (seed % 11)) for _ in range(seed + 1)
    }
    packed_counts = Counter()
    for pattern, sequence_count in plan_patterns(histogram, 64):
        assert (
            sum(length * chunk_count for length, chunk_count in pattern.items()) <= 64
        )
        packed_counts.update(
            {
                length: chunk_count * sequence_count
                for length, chunk_count in pattern.items()
            }
        )
    assert packed_counts == histogram


def test_packing_edge_case_rows_is_lossless_dense_and_partition_independent(spark):
    texts = [None, "", "é語😀", make_random_text(0, 50_000), *["one text"] * 900]
    texts += [make_random_text(seed, seed % 70) for seed in range(300)]
    docs_df = make_documents_df(
        spark, [*texts, "one text", "no id"], [*range(len(texts)), 4, None]
    )
    packed_df = pack_documents(
        with_clashing_columns(docs_df), TOKENIZER_DEFINITION, capacity=128
    )
    sizes = check_packing_and_get_sizes(
        collect_records(packed_df), dict(enumerate(texts)), 128
    )
    assert sum(sizes) > 0.995 * 128 * len(sizes)
    placement_columns = "doc_id", "start", "sequence_id", "offset"
    repacked_df = pack_documents(
        docs_df.repartition(5), TOKENIZER_DEFINITION, capacity=128
    )
    assert values(repacked_df, *placement_columns) == values(
        packed_df, *placement_columns
    )


@pytest.mark.parametrize(("max_padding", "sequences"), [(1, 16), (0.05, 9)])
def test_splits_short_documents_only_when_max_padding_is_exceeded(
    spark, max_padding, sequences
):
    texts = ["a" + " a" * 7] * 16
    packed_df = pack_documents(
        make_documents_df(spark, texts),
        TOKENIZER_DEFINITION,
        16,
        max_padding=max_padding,
    )
    assert (
        len(
            check_packing_and_get_sizes(
                collect_records(packed_df), dict(enumerate(texts)), 16
            )
        )
        == sequences
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    def make_chunk(sequence_id: int, offset: int, *ids: int) -> tuple:
        return sequence_id, offset, len(ids), np.array(ids, ID_TYPE).tobytes()

    rows = [make_chunk(0, 2, 7), make_chunk(0, 0, 5, 6), make_chunk(1, 0, 1, 2, 3, 4)]
    chunks_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    actual = values(
        build_padded_sequences(chunks_df, 8, pad_id=9), "sequence_id", "ids", "offsets"
    )
    assert [
        (np.frombuffer(ids, ID_TYPE).tolist(), offsets) for _, ids, offsets in actual
    ] == [
        ([5, 6, 7, 9, 9, 9, 9, 9], [0, 2]),
        ([1, 2, 3, 4], [0]),
    ]
