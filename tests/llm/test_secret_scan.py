"""Tests for secret scanning and redaction. All credentials are fake and grant no access."""

import random
import re

from plumeline.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.texts import make_documents_df, make_random_text, with_clashing_columns
from tests.rows import collect_records, values

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def plain_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secrets(docs_df, *fields: str, **options) -> dict[int, list[tuple]]:
    return {
        row["doc_id"]: [
            tuple(secret[name] for name in fields) for secret in row["secrets"]
        ]
        for row in collect_records(scan_secrets(docs_df, **options))
    }


def test_rule_based_spans_match_reference_regexes_including_edge_cases(spark):
    rng = random.Random(0)
    fragments = [*" =:'\"\n😀éſ", "token", "PassWd", "api_key", "ſecret"]
    fragments += ["AKIA", "Q7" * 4, "0f" * 6, "ab"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)]
    texts += [
        None,
        "",
        "token: token: abcdefg",
        f"{make_random_text(0, 100_000)} secret={'a1' * 40_000}",
    ]
    docs_df = make_documents_df(
        spark, [*texts, texts[5], "x"], [*range(len(texts)), 5, None]
    )
    findings = collect_secrets(
        with_clashing_columns(docs_df), "kind", "start", "end", owner="owner"
    )
    rule_spans = {
        doc_id: [span for span in spans if span[0] != "bare"]
        for doc_id, spans in findings.items()
    }
    assert rule_spans == dict(enumerate(map(plain_spans, texts)))
    assert {span[0] for spans in rule_spans.values() for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_owner_count_distinguishes_examples_from_live_secrets(spark):
    example_secret = "token=Zx81Qm27Lp4v"
    live_secret = "token=Hq5Tn93Bw6Ks"
    shared_secret = "token=Ru4Jd70Yc2Ge"
    rows = [
        *((example_secret, f"owner {i}", "docs") for i in range(4)),
        (example_secret, None, None),
        *((live_secret, "busy", f"repository {i % 40}") for i in range(200)),
        (shared_secret, "one", "app"),
        (shared_secret, "two", "app"),
        ("password: changeme", "one", "app"),
    ]
    texts, owners, repositories = zip(*rows)
    docs_df = make_documents_df(spark, texts, source=owners, project=repositories)
    findings = collect_secrets(
        docs_df, "verdict", "repositories", "owners", repository="project"
    )
    assert {texts[doc_id]: secrets for doc_id, secrets in findings.items()} == {
        example_secret: [("example", 5, 5)],
        live_secret: [("live", 40, 1)],
        shared_secret: [("shared", 2, 2)],
        "password: changeme": [("weak", 1, 1)],
    }


def test_bare_token_is_reported_only_if_live(spark):
    live_token = "k9Xv2Lq8Wm4Zt7Rb1Nc5Hd"
    shared_token = "p3Gy6Fs0Ue8Aj2Vo5Ki7Mw"
    texts = [
        f"use {live_token}",
        f"token={live_token}",
        "an_ordinary_long_identifier_2",
        shared_token,
        shared_token,
    ]
    docs_df = make_documents_df(spark, texts, source="aaaab")
    assert collect_secrets(docs_df, "kind", "start", "end") == {
        0: [("bare", 4, 26)],
        1: [("assign", 0, 28)],
        2: [],
        3: [],
        4: [],
    }


def test_redaction_merges_overlapping_spans_and_skips_examples(spark):
    secret_text = f"😀 token = {'9c1e7b40d2f6' * 3} and é AKIA{'Z7' * 8}."
    texts = [secret_text, None, "", *["passwd=tutorial"] * 5]
    docs_df = with_clashing_columns(make_documents_df(spark, texts, source="aaabcdef"))
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert values(redacted_df, "doc_id", "text") == list(
        enumerate(["😀 [SECRET] and é [SECRET].", *texts[1:]])
    )


def test_redacts_long_text_with_many_secrets(spark):
    text = "".join(f"\ufeffé token=a{i:08}\n" for i in range(20_000))
    redacted_df = redact_secrets(make_documents_df(spark, [text], source="a"), mark="_")
    assert values(redacted_df, "text") == ["\ufeffé _\n" * 20_000]
