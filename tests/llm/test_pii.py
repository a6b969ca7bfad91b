"""Tests for the PII tagger and patterns. All names, addresses and numbers are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest

from plumeline.llm import pii
from plumeline.llm.crf import Crf
from plumeline.llm.pii_patterns import find_pattern_spans
from tests.llm.texts import make_documents_df, make_random_text, with_clashing_columns
from tests.rows import values


def plain_spans(text: str) -> list[tuple]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def is_valid_card_number(candidate: str) -> bool:
        luhn_terms = (
            d * (1 + pos % 2)
            for pos, d in enumerate(reversed(extract_digits(candidate)))
        )
        return (
            14 <= len(extract_digits(candidate)) <= 19
            and sum(w // 10 + w % 10 for w in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.train_tagger(pii.load_labelled_examples(spark))


def test_pattern_spans_match_reference_regexes():
    rng, seen_types = random.Random(0), set()
    fragments = [
        *"...@+- (_é٣",
        "a",
        "b.c",
        "1.",
        "25.",
        "0255",
        "256",
        "4111",
        "18",
        "+49 ",
        "x@y.z",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        assert list(find_pattern_spans(text)) == (expected := plain_spans(text)), text
        seen_types.update(span[0] for span in expected)
    assert len(seen_types) == 4


def test_crf_decoding_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    model = Crf(rng.normal(size=(12, 3)), rng.normal(size=(3, 3)))
    lengths = np.array([3, 1, 6, 3, 5])
    features = rng.integers(12, size=(2, lengths.sum()))
    expected_labels = []
    expected_marginals = []
    expected_transition_counts = np.zeros((3, 3))
    for emissions in np.split(model.emissions(features), np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(emissions))))
        path_scores = emissions[np.arange(len(emissions)), paths].sum(1)
        path_scores += model.transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        path_probs = np.exp(path_scores) / np.exp(path_scores).sum()
        expected_labels += paths[path_scores.argmax()].tolist()
        expected_marginals += [np.bincount(labels, path_probs) for labels in paths.T]
        np.add.at(
            expected_transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            path_probs[:, None],
        )
    assert model.decode(features, lengths).tolist() == expected_labels
    marginals, transition_counts = model.marginals(features, lengths)
    assert np.allclose(marginals, expected_marginals) and np.allclose(
        transition_counts, expected_transition_counts
    )


@pytest.fixture(scope="module")
def corpus_tagger(spark, medium_network):
    docs_df = spark.read.parquet(f"{medium_network}/documents.parquet")
    return pii.train_tagger(
        pii.load_labelled_examples(spark).union(pii.sample_corpus_examples(docs_df))
    )


@pytest.mark.parametrize("trained", ["tagger", "corpus_tagger"])
def test_tagger_generalizes_to_unseen_values_and_sentences(request, trained):
    tagger = request.getfixturevalue(trained)
    rng = random.Random(0)

    def fill_template(template: str) -> str:
        template = re.sub("#", lambda _: str(rng.randrange(10)), template)
        return re.sub(
            "~", lambda _: make_random_text(rng.randrange(10**6), 1).title(), template
        )

    templates = [
        ("phone", "", "(###) ###-####"),
        ("phone", "", "###-###-####"),
        ("id", "", "###-##-####"),
        ("card", "", "#### #### #### ####"),
        ("email", "", "kit.moor@example.org"),
        ("name", "Dr. ", "~ ~"),
        ("name", "my name is ", "~ ~"),
        ("address", "at ", "### ~ Street"),
    ]
    texts, expected = [], []
    for seed in range(400):
        pii_type, cue, template = templates[seed % len(templates)]
        prefix = f"{make_random_text(seed, 6).capitalize()} {cue}"
        value = fill_template(template)
        texts.append(f"{prefix}{value} {make_random_text(seed + 999, 5)}.")
        expected.append([(pii_type, len(prefix), len(prefix) + len(value))])
    exact_matches = [a == b for a, b in zip(pii.predict_spans(texts, tagger), expected)]
    assert np.mean(exact_matches) >= 0.9
    pii_free_texts = [
        fill_template(
            f"~ {make_random_text(seed, 9)} in 19##, ## {make_random_text(-seed, 4)}."
        )
        for seed in range(400)
    ]
    assert sum(map(bool, pii.predict_spans(pii_free_texts, tagger))) <= 4


def test_handles_edge_case_rows(spark, tagger):
    long_text = f"{make_random_text(0, 30_000)} {'z' * 300_000} {'é' * 50}"
    texts = [
        None,
        "",
        " \n",
        f"{long_text} to kit@example.org now",
        *["Call (303) 555-0117 now."] * 2,
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, texts, [None, 1, 2, 3, 4, 4])
    )
    actual = pii.find_personal_data(docs_df, tagger).orderBy("doc_id").collect()
    assert [list(map(tuple, row.spans)) for row in actual] == [
        *[[]] * 3,
        [("email", len(long_text) + 4, len(long_text) + 19)],
        *[[("tagged_phone", 5, 19)]] * 2,
    ]
    redacted_df = pii.redact_personal_data(docs_df, tagger, "_")
    assert redacted_df.columns == docs_df.columns
    subset_df = redacted_df.filter("doc_id = 4 OR doc_id IS NULL")
    assert values(subset_df, "text") == [None, *["Call _ now."] * 2]


def test_falls_back_to_patterns_without_training_examples(spark):
    untrained_tagger = pii.train_tagger(
        pii.sample_corpus_examples(make_documents_df(spark, [None, ""]))
    )
    pii_df = pii.find_personal_data(
        make_documents_df(spark, ["Dr. Kit Moor, 192.0.2.9"]), untrained_tagger
    )
    assert list(map(tuple, pii_df.first().spans)) == [("ip", 14, 23)]
