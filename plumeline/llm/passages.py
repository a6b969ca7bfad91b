"""Detect duplicate passages that sit inside a paragraph or span several short paragraphs.

The enclosing paragraphs are not similar overall, so passage boundaries must be found at the word
level. Winnowing (Schleimer, Wilkerson and Aiken, 2003) assigns each word window an anchor shingle
that is independent of the window's position. Each row stores an anchor with its context words
(``sides``), which encodes all of its windows: window ``n`` has ``n`` words after the anchor and
``reach - n`` before it. Occurrences in a document with the same anchor and context share a row.

Rows are partitioned by anchor key so that one task can match all windows of an anchor. Hot keys
are handled separately to avoid skew: their rows are deduplicated by context, and the windows of
each distinct variant are shuffled by window hash.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.llm.corpus import to_binary_array, iter_document_chunks
from plumeline.llm.hashing import Words, mix, hash_spans
from plumeline.operators.kernels import concat_ranges
from plumeline.operators.lineage import Store, broadcast_if_small

_SPAN_SCHEMA = "doc_id long, first long, end long, kept_in long"
_WINDOW_SCHEMA = "variant long, after long, window long, kept_in long, last long"


def find_duplicate_passages(
    texts: DataFrame, min_words: int, store: Store, hot_key_threshold: int = 2048
) -> DataFrame:
    """Return spans covering every window of ``min_words`` words that occurs in multiple documents.

    Each row has ``doc_id``, the word range ``first`` to ``end``, and ``kept_in``, the lowest ID of
    a document containing those words. Spans may overlap. Context words are compared by hash, with
    a collision probability of one in four billion. Anchors with more than ``hot_key_threshold``
    rows are treated as hot keys, which does not affect the result.
    """
    anchor_words = max(1, 2 * min_words // 5)
    reach = min_words - anchor_words
    anchors = store(_find_shared_anchors(texts, anchor_words, min_words, store))
    key_counts = anchors.groupBy("key").count()
    hot_keys = broadcast_if_small(
        store(key_counts.filter(F.col("count") > hot_key_threshold).select("key"))
    )

    regular_anchors = (
        anchors.join(hot_keys, "key", "anti")
        .repartition("key")
        .sortWithinPartitions("key")
    )
    match_windows = partial(
        _match_windows_locally, anchor_words=anchor_words, reach=reach
    )
    hot_key_spans = _match_windows_distributed(
        anchors.join(hot_keys, "key", "semi"), anchor_words, reach, store
    )
    return regular_anchors.mapInArrow(match_windows, _SPAN_SCHEMA).union(hot_key_spans)


def _find_shared_anchors(
    texts: DataFrame, anchor_words: int, min_words: int, store: Store
) -> DataFrame:
    """Return anchors found in multiple documents, with ``places`` per document and ``sides``."""

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_document_chunks(batches):
            words = Words.of(chunk)
            anchors = _Anchors(words, anchor_words, min_words)
            doc_ids = rows["doc_id"].take(words.text_of(anchors.places))
            chunk_postings = pa.table({"key": anchors.keys, "doc_id": doc_ids})
            distinct = chunk_postings.group_by(
                chunk_postings.column_names, use_threads=False
            ).aggregate([])
            yield from distinct.to_batches()

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_document_chunks(batches):
            words = Words.of(chunk)
            anchors = _Anchors(words, anchor_words, min_words)
            is_shared = np.isin(anchors.keys, rows["keys"].flatten().to_numpy())
            doc_indices = words.text_of(anchors.places[is_shared])
            group_columns = {
                "key": anchors.keys[is_shared],
                "doc_id": rows["doc_id"].take(doc_indices),
                "sides": to_binary_array(anchors.sides(is_shared)),
            }
            occurrences = pa.table(
                group_columns
                | {"place": anchors.places[is_shared] - words.first_word[doc_indices]}
            )
            grouped = occurrences.group_by(
                list(group_columns), use_threads=False
            ).aggregate([("place", "list")])
            yield from grouped.rename_columns({"place_list": "places"}).to_batches()

    postings = store(texts.mapInArrow(emit_postings, "key long, doc_id long"))
    shared_keys = store(
        postings.groupBy("key").count().filter("count > 1").select("key")
    )
    keys_by_doc = store(
        postings.join(shared_keys, "key")
        .groupBy("doc_id")
        .agg(F.collect_list("key").alias("keys"))
    )
    candidate_docs = texts.join(
        broadcast_if_small(keys_by_doc.select("doc_id")), "doc_id", "semi"
    )
    schema = "key long, doc_id long, sides binary, places array<long>"
    return candidate_docs.join(keys_by_doc, "doc_id").mapInArrow(
        extract_contexts, schema
    )


def _match_windows_locally(
    batches: Iterator[pa.RecordBatch], anchor_words: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans of windows found in multiple documents. Input must be sorted by anchor key."""
    for batch in _rebatch_by_key(batches):
        rows, after, hashes = _hash_anchor_windows(batch, reach)
        window_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
        doc_ids = batch["doc_id"].to_numpy()[rows]
        min_doc_ids, is_shared = np.full(len(doc_ids), doc_ids.max()), np.zeros(
            len(doc_ids), bool
        )
        np.minimum.at(min_doc_ids, window_ids, doc_ids)
        is_shared[window_ids[doc_ids != min_doc_ids[window_ids]]] = True

        rows, after, kept_in = (
            column[is_shared[window_ids]]
            for column in (rows, after, min_doc_ids[window_ids])
        )
        run_starts, run_ends = _mark_run_boundaries(
            len(rows), (np.diff(rows) != 0) | (kept_in[1:] != kept_in[:-1])
        )
        occurrences = batch.select(["doc_id", "places"]).take(rows[run_starts])
        yield _build_merged_spans(
            occurrences,
            after[run_starts] - reach,
            after[run_ends] + anchor_words,
            kept_in[run_starts],
        )


def _match_windows_distributed(
    anchors: DataFrame, anchor_words: int, reach: int, store: Store
) -> DataFrame:
    """Compute the spans of ``_match_windows_locally`` using aggregations that scale to hot keys."""

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, after, hashes = _hash_anchor_windows(batch, reach)
            columns = {
                "variant": batch["variant"].take(rows),
                "after": after,
                "window": hashes,
            }
            yield pa.record_batch(
                columns | {name: batch[name].take(rows) for name in ("kept_in", "last")}
            )

    def emit_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, high, kept_in = (
                batch[name].to_numpy() for name in ("low", "high", "kept_in")
            )
            yield _build_merged_spans(batch, low - reach, high + anchor_words, kept_in)

    anchors = anchors.withColumn("variant", F.xxhash64("key", "sides"))
    variants = anchors.groupBy("variant", "key", "sides").agg(
        F.min("doc_id").alias("kept_in"), F.max("doc_id").alias("last")
    )
    windows = store(variants.mapInArrow(emit_windows, _WINDOW_SCHEMA))
    doc_id_bounds = windows.groupBy("window").agg(
        F.min("kept_in").alias("kept_in"), F.max("last").alias("last")
    )
    # All windows of a variant overlap at its anchor, so the outermost two define the span.
    shared_ranges = (
        windows.drop("kept_in", "last")
        .join(store(doc_id_bounds.filter("kept_in != last")), "window")
        .groupBy("variant", "kept_in")
        .agg(F.min("after").alias("low"), F.max("after").alias("high"))
    )
    return (
        anchors.drop("key", "sides")
        .join(store(shared_ranges), "variant")
        .mapInArrow(emit_spans, _SPAN_SCHEMA)
    )


def _hash_anchor_windows(
    anchors: pa.RecordBatch, reach: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, number of words after the anchor, and hash of each window."""
    context_hashes = np.frombuffer(
        b"".join(anchors["sides"].to_numpy(False)), np.uint32
    )
    left_counts, right_counts = np.count_nonzero(
        context_hashes.reshape(-1, 2, reach), axis=2
    ).T
    counts = left_counts + right_counts - reach + 1
    rows = np.repeat(np.arange(len(counts)), counts)
    after = concat_ranges(reach - left_counts, counts)
    starts = rows * 2 * reach + after
    anchor_hashes = mix((anchors["key"].to_numpy()[rows] + after).view(np.uint64))
    return (
        rows,
        after,
        (hash_spans(context_hashes, starts, starts + reach) ^ anchor_hashes).view(
            np.int64
        ),
    )


def _build_merged_spans(
    occurrences: pa.RecordBatch,
    start_offsets: np.ndarray,
    end_offsets: np.ndarray,
    kept_in: np.ndarray,
) -> pa.RecordBatch:
    """Build a word span around each position in a row's ``places`` and merge overlaps per row."""
    rows = np.repeat(
        np.arange(len(occurrences)), occurrences["places"].value_lengths().to_numpy()
    )
    positions = occurrences["places"].flatten().to_numpy()
    starts = positions + start_offsets[rows]
    ends = positions + end_offsets[rows]
    run_starts, run_ends = _mark_run_boundaries(
        len(rows), (np.diff(rows) != 0) | (starts[1:] > ends[:-1])
    )
    return pa.record_batch(
        {
            "doc_id": occurrences["doc_id"].take(rows[run_starts]),
            "first": starts[run_starts],
            "end": ends[run_ends],
            "kept_in": kept_in[rows[run_starts]],
        }
    )


def _mark_run_boundaries(
    size: int, breaks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the first and last row of each run, given breaks between adjacent rows."""
    is_boundary = np.ones(size + 1, bool)
    is_boundary[1:-1] = breaks
    return is_boundary[:-1], is_boundary[1:]


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no key is split across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        keys = batch["key"].to_numpy()
        if split_index := int(np.searchsorted(keys, keys[-1])):
            yield batch[:split_index]
        pending = [batch[split_index:]]
    yield from pending


class _Anchors:
    """Shingles of ``size`` words that have the minimum hash in some window of ``window`` words.

    Ties go to the leftmost shingle, so occurrences in periodic text have the same context.
    """

    def __init__(self, words: Words, size: int, window: int):
        self._words = words
        self._size = size
        reach = window - size
        window_counts = np.maximum(np.diff(words.first_word) - window + 1, 0)
        window_starts = concat_ranges(words.first_word[:-1], window_counts)
        shingle_starts = np.arange(max(len(words.hashes) - size + 1, 0))
        shingles = hash_spans(words.hashes, shingle_starts, shingle_starts + size)
        min_hashes = np.zeros(len(shingles) + reach + 1, np.uint64)
        min_hashes[window_starts + reach] = _sliding_extreme(
            np.minimum, shingles, reach + 1
        )[window_starts]
        positions = np.flatnonzero(
            _sliding_extreme(np.maximum, min_hashes, reach + 1)[:-1] == shingles
        )
        keys = shingles[positions]

        anchored = (
            sliding_window_view(min_hashes, reach + 1)[positions] == keys[:, None]
        )
        ties = np.flatnonzero(keys[1:] == keys[:-1])
        anchored[ties + 1] &= (
            np.arange(reach + 1) > reach - np.diff(positions)[ties, None]
        )
        is_anchor = anchored.any(1)
        self.places = positions[is_anchor]
        self.keys = keys[is_anchor].view(np.int64)
        self._anchored = anchored[is_anchor]

    def sides(self, mask: np.ndarray) -> np.ndarray:
        """Return 32-bit hashes of the words around each selected anchor (0 outside its windows)."""
        positions = self.places[mask]
        anchored = self._anchored[mask]
        reach = anchored.shape[1] - 1
        left_mask = np.logical_or.accumulate(anchored[:, :-1], axis=1)
        right_mask = np.logical_or.accumulate(anchored[:, :0:-1], axis=1)[:, ::-1]
        word_hashes = np.pad(np.maximum(self._words.hashes.astype(np.uint32), 1), reach)
        contexts = sliding_window_view(word_hashes, reach)
        return np.hstack(
            [
                contexts[positions] * left_mask,
                contexts[positions + reach + self._size] * right_mask,
            ]
        )


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width += step
    return values
