"""Detect benchmark contamination in training documents using sliding-window SimHash.

Items of similar length share a window size slightly below that length. Every item window is
indexed and every document window is queried, because an edited or truncated copy may contain only
one close match. Matches within the Hamming radius give a candidate item and position, which is
verified by weighted shingle containment. The index is built in each task, so documents are never
shuffled. Very short items are matched exactly instead; see ``phrases``.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.llm.corpus import iter_document_chunks, make_text_udf
from plumeline.llm.hashing import ShingleSets, Words, letters_and_digits
from plumeline.llm.phrases import PhraseIndex
from plumeline.llm.simhash import (
    MAX_WINDOW_WORDS,
    MAX_WORD_WEIGHT,
    HammingIndex,
    WindowHasher,
)
from plumeline.operators.kernels import concat_ranges
from plumeline.operators.lineage import materialize, temporary_steps

_LEAK_ARROW_TYPE = pa.struct(
    [
        ("item_id", pa.int64()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("similarity", pa.float64()),
    ]
)
_LEAKS_SCHEMA = (
    "array<struct<item_id: long, start: long, end: long, similarity: double>>"
)


def find_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``doc_id`` and ``leaks`` per row: one leak per matched item, sorted by ``item_id``.

    Each leak has the ``start`` and ``end`` code point offsets of the best window, and a
    ``similarity``: the fraction of the item's shingle weight contained in that window. Shingles are
    weighted by inverse item frequency, so shared templates contribute little. Words are
    case-insensitive alphanumeric runs. Options:

    * ``shingle_words`` (5) and ``similarity`` (0.8) set the shingle size and match threshold.
    * ``radius`` (11) is the maximum Hamming distance between 64-bit fingerprints. An exact copy is
      always found; a modified copy is found if any of its windows is within the radius.
    * Items shorter than ``min_item_words`` (8) require an exact phrase match. Those that also have
      fewer than ``min_item_chars`` (20) alphanumeric characters are ignored, because they occur in
      clean text by chance.
    * ``index_shingles`` (200,000) limits how much of the benchmark is indexed at once.
      A larger benchmark requires multiple passes over the documents.

    Null and empty texts have no leaks, and long texts are not truncated. Ties go to the first
    window. Null and duplicate document ids pass through. Items with a null id are ignored, and if
    several texts share an item id, the best match is used. Other columns are ignored. Empty input
    returns no rows, and an empty benchmark produces no leaks.
    """
    leaks_df = _with_leaks(docs.select("doc_id", "text"), benchmark, **options)
    return leaks_df.select("doc.doc_id", "leaks")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows of ``docs`` in which ``find_leaks`` finds a leak, preserving all columns."""
    return (
        _with_leaks(docs, benchmark, **options)
        .filter(F.size("leaks") == 0)
        .select("doc.*")
    )


def window_shape(item_words: int) -> tuple[int, int]:
    """Return the window size and minimum window count for an item of ``item_words`` words."""
    bucket_min = 1
    while (next_bucket_min := ceil(bucket_min * 1.3)) <= item_words:
        bucket_min = next_bucket_min
    size = min(bucket_min - bucket_min // 5, MAX_WINDOW_WORDS)
    return size, bucket_min - size + 1


def _with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    radius: int = 11,
    min_item_words: int = 8,
    index_shingles: int = 200_000,
    min_item_chars: int = 20,
) -> DataFrame:
    df = docs.select(
        F.struct("*").alias("doc"), F.array().cast(_LEAKS_SCHEMA).alias("leaks")
    )
    min_lengths = min_item_words, min_item_chars
    with temporary_steps() as store:
        items = store(_weight_item_shingles(benchmark, shingle_words))
        num_shards = ceil(
            (items.agg(F.sum(F.size("shingles"))).first()[0] or 0) / index_shingles
        )
        for shard_id in range(num_shards):
            shard = items.filter(
                F.pmod(F.xxhash64("item_id"), F.lit(num_shards)) == shard_id
            ).toArrow()
            if not shard.num_rows:
                continue
            make_finder = partial(
                _LeakFinder, shard, shingle_words, similarity, radius, *min_lengths
            )
            shard_leaks = make_text_udf(make_finder, _LEAKS_SCHEMA)(
                F.col("doc.text").cast("string")
            )
            df = materialize(df) if shard_id else df
            df = df.withColumn("leaks", F.sort_array(F.concat("leaks", shard_leaks)))
    return df


def _weight_item_shingles(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item with its distinct shingles, weighted by inverse item frequency."""

    def add_shingle_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_document_chunks(batches):
            words = Words.of(texts, letters_and_digits)
            shingle_sets = words.shingle_sets(shingle_words)
            keys = pa.ListArray.from_arrays(
                shingle_sets.offsets, shingle_sets.hashes.view(np.int64)
            )
            yield batch.append_column("keys", keys).filter(shingle_sets.sizes > 0)

    items = (
        benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
        .dropna()
        .distinct()
        .mapInArrow(add_shingle_keys, "item_id long, text string, keys array<long>")
        .withColumn("entry", F.xxhash64("item_id", "text"))
    )
    items = materialize(items)
    postings = items.select("entry", F.explode("keys").alias("key"))
    weights = postings.groupBy("key").agg((1 / F.count("*")).alias("weight"))
    shingles = F.sort_array(F.collect_list(F.struct("key", "weight"))).alias("shingles")
    weighted_shingles = postings.join(weights, "key").groupBy("entry").agg(shingles)
    return items.join(weighted_shingles, "entry").select("item_id", "text", "shingles")


def _build_window_hasher(words: Words) -> WindowHasher:
    """Build a hasher that weights words by length, as short words are common and uninformative."""
    return WindowHasher(
        words.hashes, np.clip(words.ends - words.starts - 1, 1, MAX_WORD_WEIGHT)
    )


def _weighted_containment(
    keys: np.ndarray, weights: np.ndarray, window_keys: np.ndarray
) -> float:
    """Return the weighted fraction of ``keys`` present in the sorted array ``window_keys``."""
    present = window_keys.take(np.searchsorted(window_keys, keys), mode="clip") == keys
    return round(float(weights[present].sum() / weights.sum()), 9)


class _LeakFinder:
    """An index over one benchmark shard, built once per task and applied to chunks of texts."""

    def __init__(
        self,
        items: pa.Table,
        shingle_words: int,
        similarity: float,
        radius: int,
        min_words: int,
        min_chars: int,
    ):
        self._shingle_words = shingle_words
        self._similarity = similarity
        self._ids = items["item_id"].to_pylist()
        shingles = items["shingles"].combine_chunks()
        self._first_shingle = shingles.offsets.to_numpy()
        self._keys = shingles.values.field("key").to_numpy().view(np.uint64)
        self._weights = shingles.values.field("weight").to_numpy()

        texts = [
            text
            for _, chunk in iter_document_chunks(items.to_batches())
            for text in chunk
        ]
        words = Words.of(texts, letters_and_digits)
        self._lengths = np.diff(words.first_word)
        items_by_window_size = defaultdict(list)
        self._short = []
        for item_idx, length in enumerate(self._lengths.tolist()):
            if length < min_words:
                self._short.append(item_idx)
            else:
                items_by_window_size[window_shape(length)[0]].append(item_idx)
        self._phrases = PhraseIndex(
            [texts[item_idx] for item_idx in self._short], min_chars
        )
        hasher = _build_window_hasher(words)
        self._indexes = []
        for size, bucket in items_by_window_size.items():
            counts = self._lengths[bucket] - size + 1
            starts = concat_ranges(words.first_word[bucket], counts)
            item_indices = np.repeat(bucket, counts)
            index = HammingIndex(hasher.fingerprints(starts, size), radius)
            self._indexes.append(
                (size, index, item_indices, starts - words.first_word[item_indices])
            )

    def __call__(self, texts: list[str]) -> pa.Array:
        words = Words.of(texts, letters_and_digits)
        best: list[dict[int, tuple]] = [{} for _ in texts]
        for text_idx, item_idx, start in sorted(set(self._candidates(words))):
            score, leak = self._verified(words, text_idx, item_idx, start)
            if (
                score[0] >= self._similarity
                and score > best[text_idx].get(leak[0], [()])[0]
            ):
                best[text_idx][leak[0]] = score, leak
        exact_match_score = 1.0, 1.0
        for text_idx, start, end, phrase_idx in sorted(self._phrases.search(words)):
            leak = self._ids[self._short[phrase_idx]], start, end, 1.0
            score, best_leak = best[text_idx].get(leak[0], ((), leak))
            if score < exact_match_score or leak < best_leak:
                best[text_idx][leak[0]] = exact_match_score, leak
        return pa.array(
            [[leak for _, leak in leaks.values()] for leaks in best],
            pa.list_(_LEAK_ARROW_TYPE),
        )

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, implied start word) for each match within the radius."""
        hasher = _build_window_hasher(words)
        for size, index, item_indices, offsets in self._indexes:
            counts = np.maximum(np.diff(words.first_word) - size + 1, 0)
            starts = concat_ranges(words.first_word[:-1], counts)
            hits, entries = index.search(hasher.all_fingerprints(size).take(starts))
            candidates = (
                words.text_of(starts[hits]),
                item_indices[entries],
                starts[hits] - offsets[entries],
            )
            yield from zip(*(column.tolist() for column in candidates))

    def _verified(
        self, words: Words, text_idx: int, item_idx: int, start: int
    ) -> tuple[tuple, tuple]:
        """Return a candidate's scores (with, then without, an insertion margin) and its leak."""
        length = self._lengths[item_idx]
        margins = np.array([length // 8 + 1, 0])
        text_bounds = words.first_word[text_idx : text_idx + 2]
        starts, ends = np.clip(
            [start - margins, start + length + margins], *text_bounds
        )
        window_hashes = words.hashes[starts[0] : ends[0]]
        size = min(self._shingle_words, length)
        shingle_sets = ShingleSets.of(
            window_hashes, starts - starts[0], ends - starts[0], size
        )
        item_slice = slice(*self._first_shingle[item_idx : item_idx + 2])
        score = tuple(
            _weighted_containment(
                self._keys[item_slice], self._weights[item_slice], window_keys
            )
            for window_keys in np.split(shingle_sets.hashes, shingle_sets.offsets[1:2])
        )
        text_offset = words.first_point[text_idx]
        span = int(words.starts[starts[1]] - text_offset), int(
            words.ends[ends[1] - 1] - text_offset
        )
        return score, (self._ids[item_idx], *span, score[0])
