"""Tests for language identification with hyperdimensional profiles."""

import re
from collections import Counter

import numpy as np
import pytest

from plumeline.llm.hashing import mix, generate_odd_multipliers
from plumeline.llm.language import (
    identify_languages,
    keep_known_languages,
    learn_profiles,
)
from tests.llm.texts import make_documents_df, make_random_text, with_clashing_columns
from tests.rows import values

ALPHABETS = {"north": "aeinrst", "south": "aeoulmñ", "east": "аеинрст"}


def sample(language: str, seed: int, word_count: int = 40) -> str:
    return make_random_text(seed, word_count, ALPHABETS[language])


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (sample(language, seed), language)
        for language in ALPHABETS
        for seed in range(20)
    ]
    texts, labels = zip(*rows, (None, "north"), ("123", "digits"), ("unlabelled", None))
    return make_documents_df(spark, texts, lang=labels)


@pytest.fixture(scope="module")
def profiles(labelled):
    return learn_profiles(with_clashing_columns(labelled))


def reference_vector(text: str) -> np.ndarray:
    """Encode the text as a weighted sum of bipolar (+1/-1) character trigram hypervectors."""

    def encode_character(character: str) -> np.ndarray:
        seed = np.uint64(1 if character == " " else ord(character) + 1)
        return 1 - 2 * np.unpackbits(
            mix(seed * generate_odd_multipliers(32)).view(np.uint8)
        ).astype(int)

    padded_text = "  " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + "  "
    trigram_counts = Counter(
        padded_text[i : i + 3] for i in range(len(padded_text) - 2)
    )
    return sum(
        count.bit_length()
        * np.prod(
            [np.roll(encode_character(c), 64 * i) for i, c in enumerate(trigram)], 0
        )
        for trigram, count in trigram_counts.items()
    )


def test_score_matches_cosine_similarity_of_reference_vectors(spark, profiles):
    text = f"42, {sample('south', 99).upper()}!  Ana ana ana."
    prototype = sum(reference_vector(sample("south", seed)) for seed in range(20))
    vector = reference_vector(text)
    cosine = vector @ prototype / np.linalg.norm(vector) / np.linalg.norm(prototype)
    predictions_df = identify_languages(
        make_documents_df(spark, ["before", text, "after"]), profiles
    )
    assert values(predictions_df.filter("doc_id = 1"), "lang_pred", "score") == [
        ("south", pytest.approx(cosine))
    ]


def test_profiles_do_not_depend_on_partitioning(labelled, profiles):
    assert profiles.languages == ["east", "north", "south"]
    assert np.array_equal(
        learn_profiles(labelled.repartition(7)).prototypes, profiles.prototypes
    )


def test_handles_edge_case_rows(spark, profiles):
    mostly_east = f"{sample('north', 50, 300)} {sample('east', 51, 150_000)}"
    texts = [
        None,
        "",
        "12 ?! 😀",
        mostly_east,
        sample("north", 52),
        sample("north", 52),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, texts, [None, 1, 2, 3, 4, 4])
    )
    predictions = values(
        identify_languages(docs_df, profiles), "doc_id", "lang_pred", "score"
    )
    assert predictions[:3] == [(None, "und", 0), (1, "und", 0), (2, "und", 0)]
    assert [row[:2] for row in predictions[3:]] == [
        (3, "east"),
        (4, "north"),
        (4, "north"),
    ]


def test_breaks_ties_alphabetically(spark):
    docs_df = make_documents_df(spark, ["same text"] * 2, lang=["b", "a"])
    predictions_df = identify_languages(docs_df, learn_profiles(docs_df))
    assert values(predictions_df, "lang_pred", "score") == [("a", 1.0)] * 2


def test_keeps_only_documents_in_known_languages(spark, profiles):
    texts = [
        sample("east", 70, 5),
        None,
        "1 2 3",
        make_random_text(0, 80, "αβγδεζηθικλμ"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, texts, lang=[None] * 4))
    filtered_df = keep_known_languages(docs_df, profiles)
    assert filtered_df.columns == docs_df.columns and values(filtered_df, "doc_id") == [
        0
    ]

    empty_profiles = learn_profiles(docs_df)
    assert (
        values(identify_languages(docs_df, empty_profiles), "lang_pred") == ["und"] * 4
    )
    assert values(keep_known_languages(docs_df, empty_profiles), "doc_id") == [0, 3]


def test_raises_when_max_languages_is_exceeded(labelled):
    with pytest.raises(Exception, match="more than 2 languages"):
        learn_profiles(labelled, max_languages=2)
