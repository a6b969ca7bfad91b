"""Detect and redact PII using a conditional random field (CRF) over word-shape features.

The tagger detects PII that patterns miss: names, street addresses, identity numbers, local phone
numbers and mistyped card numbers. Validated matches from ``pii_patterns`` are always included.
"""

import re
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.llm.corpus import iter_document_chunks, sample_by_hash, make_text_udf
from plumeline.llm.crf import Crf, train_crf
from plumeline.llm.hashing import counts_to_offsets
from plumeline.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from plumeline.llm.spans import redact_spans
from plumeline.llm.word_shapes import Tokens, compute_feature_penalties
from plumeline.operators.keyed import top_n_per_key

# Label 0 is non-PII text.
LABELS = ("other", *PATTERN_KINDS, "id", "name", "address")

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_EXCERPT_WORDS = 8


def load_labelled_examples(spark: SparkSession) -> DataFrame:
    """Load the bundled hand-labelled examples as ``text`` and ``spans``.

    Each line appears once on its own and once followed by another line, to simulate running text.
    """
    lines = (
        files(__package__)
        .joinpath("pii_examples.txt")
        .read_text("utf-8")
        .splitlines()[1:]
    )
    paired_lines = [
        f"{line} {lines[i - len(lines) // 2]}" for i, line in enumerate(lines)
    ]
    texts, labels = [], []
    for line in lines + paired_lines:
        text, *parts = re.split(r"\{(\w+)\|(.*?)\}", line)
        spans = []
        for kind, value, suffix in zip(parts[::3], parts[1::3], parts[2::3]):
            spans.append((kind, len(text), len(text) + len(value)))
            text += value + suffix
        texts.append(text)
        labels.append(spans)
    return spark.createDataFrame(
        pa.table({"text": texts, "spans": pa.array(labels, _SPANS_ARROW_TYPE)})
    )


def sample_corpus_examples(
    docs: DataFrame, sample_size: int = 4000, rows_per_stratum: int = 200
) -> DataFrame:
    """Sample pattern-labelled corpus excerpts as in-domain training data for the tagger.

    From a sample of ``sample_size`` documents, take up to ``rows_per_stratum`` that contain a digit
    or @, and up to as many that do not. Each contributes the context around its first match of
    each kind, or the start of its text if nothing matches. Checksum validation is skipped so that
    the tagger learns the shape of a card number.
    """

    def label_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk in iter_document_chunks(batches):
            texts = [excerpt for text in chunk for excerpt in _iter_excerpts(text)]
            spans = [list(find_pattern_spans(text, checksums=False)) for text in texts]
            yield pa.record_batch(
                {"text": texts, "spans": pa.array(spans, _SPANS_ARROW_TYPE)}
            )

    texts = docs.select("doc_id", F.col("text").cast("string"))
    sample = sample_by_hash(texts, "doc_id", docs.count(), sample_size).dropna(
        subset="text"
    )
    may_contain_pii = F.col("text").rlike("[0-9@]")
    stratified = top_n_per_key(
        sample,
        [may_contain_pii],
        [F.xxhash64("doc_id", "text")],
        rows_per_stratum,
        "place",
    )
    return stratified.mapInArrow(label_excerpts, f"text string, spans {_SPANS_SCHEMA}")


def train_tagger(examples: DataFrame, max_rows: int = 2000) -> Crf:
    """Train a tagger on a small DataFrame of ``text`` and ``spans``, with kinds from ``LABELS``.

    At most ``max_rows`` rows are sampled by hash. Null texts are skipped and null spans are
    treated as empty. Input without tokens produces a tagger that predicts no spans.
    """
    valid_examples = examples.select("text", "spans").dropna(subset="text")
    rows = valid_examples.orderBy(F.xxhash64("text", "spans")).limit(max_rows).collect()
    tokens = Tokens.of([row.text for row in rows] or [""])
    labels = np.zeros(len(tokens.starts), np.intp)
    for row, offset in zip(rows, tokens.first_point):
        for span in row.spans or []:
            start = np.searchsorted(tokens.ends, offset + span.start, side="right")
            end = np.searchsorted(tokens.starts, offset + span.end)
            labels[start:end] = LABELS.index(span.kind)
    return train_crf(
        tokens.features,
        labels,
        tokens.line_lengths,
        compute_feature_penalties(),
        len(LABELS),
    )


def detect_pii_spans(text: Column | str, tagger: Crf) -> Column:
    """Return PII spans (``kind``, ``start``, ``end``), sorted by start and then by kind order.

    Validated pattern matches use the plain kind, such as ``card``. Spans found only by the tagger
    are prefixed, as in ``tagged_card``. Null and empty texts have no spans. Long texts are not
    truncated.
    """

    def detect_batch(texts: list[str]) -> pa.Array:
        spans = map(_combine_spans, texts, predict_spans(texts, tagger))
        return pa.array(list(spans), _SPANS_ARROW_TYPE)

    return make_text_udf(lambda: detect_batch, _SPANS_SCHEMA, chunk_bytes=1 << 20)(text)


def find_personal_data(docs: DataFrame, tagger: Crf) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` from ``detect_pii_spans`` for each input row.

    Null and duplicate IDs pass through, and other columns are ignored. Empty input returns no rows.
    """
    return docs.select("doc_id", detect_pii_spans("text", tagger).alias("spans"))


def redact_personal_data(
    docs: DataFrame, tagger: Crf, mark: str = "[PERSONAL]"
) -> DataFrame:
    """Replace each PII span in ``text`` with ``mark``, preserving all other columns."""
    annotated = docs.select(
        F.struct("*").alias("doc"), detect_pii_spans("text", tagger).alias("spans")
    )
    redacted_doc = F.col("doc").withField(
        "text", redact_spans(F.col("doc.text"), F.col("spans"), mark)
    )
    return annotated.select(redacted_doc.alias("doc")).select("doc.*")


def predict_spans(texts: list[str], tagger: Crf) -> list[list[Span]]:
    """Predict spans for each text, merging consecutive tokens with the same label within a line."""
    tokens = Tokens.of(texts)
    labels = tagger.decode(tokens.features, tokens.line_lengths)
    is_boundary = np.diff(labels, prepend=-1, append=-1) != 0
    is_boundary[counts_to_offsets(tokens.line_lengths)] = True
    first_tokens, last_tokens = (
        np.flatnonzero(mask & (labels > 0))
        for mask in (is_boundary[:-1], is_boundary[1:])
    )
    text_indices = (
        np.searchsorted(tokens.first_point, tokens.starts[first_tokens], side="right")
        - 1
    )
    offsets = tokens.first_point[text_indices]
    runs = (
        text_indices,
        labels[first_tokens],
        tokens.starts[first_tokens] - offsets,
        tokens.ends[last_tokens] - offsets,
    )
    spans: list[list[Span]] = [[] for _ in texts]
    for text_index, label, start, end in zip(*(column.tolist() for column in runs)):
        spans[text_index].append((LABELS[label], start, end))
    return spans


def _combine_spans(text: str, tagged: list[Span]) -> list[Span]:
    """Combine validated pattern matches with the tagged spans they do not fully cover."""
    spans = list(find_pattern_spans(text))
    if tagged:
        covered = np.zeros(len(text), bool)
        for _, start, end in spans:
            covered[start:end] = True
        spans += [
            (f"tagged_{kind}", a, b) for kind, a, b in tagged if not covered[a:b].all()
        ]
    return sorted(spans, key=lambda span: span[1])


def _iter_excerpts(text: str) -> Iterator[str]:
    first_spans = {
        kind: span
        for kind, *span in reversed(list(find_pattern_spans(text, checksums=False)))
    }
    for start, end in first_spans.values():
        before = text[:start].rsplit(" ", _EXCERPT_WORDS)[-_EXCERPT_WORDS:]
        after = text[end:].split(" ", _EXCERPT_WORDS)[:_EXCERPT_WORDS]
        yield " ".join(before)[-200:] + text[start:end] + " ".join(after)[:200]
    if not first_spans:
        yield text[:200]
