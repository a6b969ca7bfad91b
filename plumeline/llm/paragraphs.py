"""Deduplicate paragraphs across documents using MinHash LSH banding.

Exact duplicates are collapsed first. The remaining paragraphs are hashed into bands, pairs that
collide in a band are verified by exact Jaccard similarity, and matches are grouped into connected
components. Each component is kept in its first document and removed from all others.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.llm.corpus import (
    to_binary_array,
    iter_document_chunks,
    to_list_array,
    deduplicate_documents,
)
from plumeline.llm.hashing import ShingleSets, Words, generate_odd_multipliers
from plumeline.llm.jaccard import jaccard_judge, linkable
from plumeline.llm.linking import find_spanning_edges
from plumeline.llm.passages import find_duplicate_passages
from plumeline.operators.components import find_connected_components, relabel_nodes
from plumeline.operators.lineage import (
    Store,
    broadcast_if_small,
    materialize,
    temporary_steps,
)

_MIN_WEIGHT = 256
_REMOVED_SPAN_ARROW_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("kept_in", pa.int64())]
)
_RESULT_SCHEMA = (
    "doc_id long, text string, repeated_words long, removed_words long, "
    "removed array<struct<start: long, end: long, kept_in: long>>"
)


def remove_repeated_text(
    docs: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    percent: int = 80,
    recall: float = 0.999,
    max_hashes: int = 96,
    pasted: bool = True,
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Remove paragraphs that also appear in a document with a smaller id.

    A paragraph is a line of at least ``min_words`` words, or consecutive shorter lines merged to
    reach that length. Two paragraphs match at a Jaccard similarity of at least ``percent``; banding
    finds a pair exactly at the threshold with probability ``recall``. If ``pasted`` is set,
    duplicate passages of the same minimum length are also removed regardless of line breaks; see
    ``passages``.

    Returns one row per document: ``doc_id``; the remaining ``text``; ``repeated_words``, the count
    of words shared with other documents, whether kept or not; ``removed_words``; and ``removed``,
    the spans of the original text in code points, each with the first document it is ``kept_in``.

    Null, empty and short texts are returned unchanged, as is text that repeats only within one
    document. Long texts are not truncated. Rows with a null id are dropped, duplicate ids keep the
    greatest text, extra columns are ignored, and empty input returns an empty result.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    num_bands, rows_per_band = tune_bands(percent / 100, recall, max_hashes)
    texts = deduplicate_documents(docs)
    with temporary_steps() as store:
        with temporary_steps() as paragraph_store:
            paragraphs = paragraph_store(
                _split_paragraphs(
                    texts, min_words, shingle_words, num_bands, rows_per_band
                )
            )
            duplicates = store(
                _cluster_paragraphs(
                    paragraphs, shingle_words, percent, block_shingles, paragraph_store
                )
            )
        if pasted:
            duplicates = duplicates.unionByName(
                find_duplicate_passages(texts, min_words, store)
            )
        word_ranges = F.collect_set(F.array("first", "end", "kept_in"))
        ranges_by_doc = materialize(
            duplicates.groupBy("doc_id").agg(F.flatten(word_ranges).alias("repeats"))
        )

    affected_ids = broadcast_if_small(ranges_by_doc.select("doc_id"))
    cleaned = (
        texts.join(affected_ids, "doc_id", "semi")
        .join(ranges_by_doc, "doc_id")
        .mapInArrow(_remove_duplicate_spans, _RESULT_SCHEMA)
    )
    unchanged = texts.join(affected_ids, "doc_id", "anti").select(
        "*", F.lit(0), F.lit(0), F.array()
    )
    return cleaned.union(unchanged)


def tune_bands(similarity: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the bands and rows per band that reach ``recall`` with the fewest false positives."""
    for rows_per_band in range(max_hashes, 0, -1):
        for num_bands in range(1, max_hashes // rows_per_band + 1):
            if 1 - (1 - similarity**rows_per_band) ** num_bands >= recall:
                return num_bands, rows_per_band
    raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")


def _find_paragraph_bounds(words: Words, min_words: int) -> np.ndarray:
    """Return the start and exclusive end word indices of each paragraph.

    The remainder of a run of short lines is merged into that run's last paragraph.
    """
    line_ends = np.searchsorted(words.starts, np.flatnonzero(words.points == ord("\n")))
    text_starts = set(words.first_word.tolist())
    bounds, run_start, paragraph_start = [], 0, 0
    for start, end in pairwise([0, *line_ends.tolist()]):
        if start in text_starts:
            run_start = paragraph_start = start
        if end - start >= min_words:
            bounds.append([start, end])
            run_start = paragraph_start = end
            continue
        has_min_words = end - paragraph_start >= min_words
        if paragraph_start > run_start:
            bounds[-1][1] = paragraph_start if has_min_words else end
        if has_min_words:
            bounds.append([paragraph_start, end])
            paragraph_start = end
    return np.array(bounds, np.int64).reshape(-1, 2).T


def _split_paragraphs(
    texts: DataFrame,
    min_words: int,
    shingle_words: int,
    num_bands: int,
    rows_per_band: int,
) -> DataFrame:
    def split_and_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, chunk in iter_document_chunks(batches):
            words = Words.of(chunk)
            starts, ends = _find_paragraph_bounds(words, min_words)
            shingle_sets = ShingleSets.of(words.hashes, starts, ends, shingle_words)
            scaled_hashes = shingle_sets.minhashes(
                num_bands * rows_per_band
            ) * generate_odd_multipliers(num_bands * rows_per_band)
            doc_indices = words.text_of(starts)
            chunk_text = "\n".join(chunk)
            char_bounds = zip(
                words.starts[starts].tolist(), words.ends[ends - 1].tolist()
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "first": starts - words.first_word[doc_indices],
                    "end": ends - words.first_word[doc_indices],
                    "digest": to_binary_array(shingle_sets.digests()),
                    "bands": to_list_array(
                        scaled_hashes.reshape(-1, num_bands, rows_per_band).sum(2)
                    ),
                    "text": pa.array(
                        [chunk_text[start:end].encode() for start, end in char_bounds],
                        pa.binary(),
                    ),
                }
            )

    schema = "doc_id long, first long, end long, digest binary, bands array<long>, text binary"
    return texts.mapInArrow(split_and_hash, schema).withColumn(
        "id", F.monotonically_increasing_id()
    )


def _cluster_paragraphs(
    paragraphs: DataFrame,
    shingle_words: int,
    percent: int,
    block_shingles: int,
    store: Store,
) -> DataFrame:
    """Return paragraphs in multi-document components, with the smallest doc id as ``kept_in``."""
    digest_groups = paragraphs.groupBy("digest").agg(
        F.min("id").alias("twin"), F.count("*").alias("n")
    )
    exact_groups = store(
        paragraphs.join(store(digest_groups.filter("n > 1")), "digest", "left").select(
            "id",
            "doc_id",
            "first",
            "end",
            "n",
            F.coalesce("twin", "id").alias("component"),
        )
    )
    duplicate_ids = broadcast_if_small(
        exact_groups.filter("id != component").select("id")
    )
    postings = paragraphs.join(duplicate_ids, "id", "anti").select(
        "id", F.explode("bands").alias("group")
    )
    buckets = store(
        postings.groupBy("group").count().filter("count > 1").select("group")
    )
    member_stats = exact_groups.select(
        "id",
        F.greatest(F.col("end") - F.col("first"), F.lit(_MIN_WEIGHT)).alias("weight"),
        F.coalesce("n", F.lit(1)).alias("typical"),
    )
    members = store(postings.join(buckets, "group").join(member_stats, "id"))
    candidate_ids = broadcast_if_small(store(members.select("id").distinct()))
    candidate_texts = paragraphs.select("id", "text").join(candidate_ids, "id", "semi")
    jaccard_options = {"shingle_words": shingle_words, "percent": percent}
    matcher_factory = partial(jaccard_judge, **jaccard_options)
    prune_candidates = partial(
        linkable, texts=candidate_texts, store=store, **jaccard_options
    )
    edges = find_spanning_edges(
        members,
        candidate_texts,
        matcher_factory,
        block_shingles,
        store,
        prune_candidates,
    )

    labelled = store(
        relabel_nodes(
            exact_groups.drop("id", "n"), "component", find_connected_components(edges)
        )
    )
    doc_id_bounds = labelled.groupBy("component").agg(
        F.min("doc_id").alias("kept_in"), F.max("doc_id").alias("last")
    )
    shared_paragraphs = labelled.join(
        store(doc_id_bounds.filter("kept_in != last")), "component"
    )
    return shared_paragraphs.select("doc_id", "first", "end", "kept_in")


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    arrow_types = [
        pa.int64(),
        pa.string(),
        pa.int64(),
        pa.int64(),
        pa.list_(_REMOVED_SPAN_ARROW_TYPE),
    ]
    for batch, chunk in iter_document_chunks(batches):
        words = Words.of(chunk)
        results = []
        for row, (doc_id, text) in enumerate(zip(batch["doc_id"].to_pylist(), chunk)):
            duplicate_ranges = sorted(
                batch["repeats"][row].values.to_numpy().reshape(-1, 3).tolist()
            )
            removed_ranges = _merge_ranges(
                word_range for word_range in duplicate_ranges if word_range[2] != doc_id
            )
            doc_slice = slice(words.first_word[row], words.first_word[row + 1])
            starts, ends = (
                offsets[doc_slice] - words.first_point[row]
                for offsets in (words.starts, words.ends)
            )
            spans = [
                (int(starts[start]), int(ends[end - 1]), kept_in)
                for start, end, kept_in in removed_ranges
            ]
            word_counts = (
                sum(end - start for start, end, _ in ranges)
                for ranges in (_merge_ranges(duplicate_ranges), removed_ranges)
            )
            results.append((doc_id, _remove_spans(text, spans), *word_counts, spans))
        columns = [
            pa.array(column, arrow_type)
            for column, arrow_type in zip(zip(*results), arrow_types)
        ]
        yield pa.record_batch(
            columns, ["doc_id", "text", "repeated_words", "removed_words", "removed"]
        )


def _merge_ranges(ranges: Iterable[list[int]]) -> list[list[int]]:
    """Merge overlapping or adjacent word ranges. The input must be sorted."""
    merged = []
    for start, end, kept_in in ranges:
        if merged and start <= merged[-1][1]:
            merged[-1][1:] = max(end, merged[-1][1]), min(kept_in, merged[-1][2])
        else:
            merged.append([start, end, kept_in])
    return merged


def _remove_spans(text: str, spans: list[tuple[int, int, int]]) -> str:
    """Remove spans from the text, including the trailing newline when a span covers whole lines."""
    pieces, position = [], 0
    for start, end, _ in spans:
        pieces.append(text[position:start])
        covers_whole_lines = (start == 0 or text[start - 1] == "\n") and text[
            end : end + 1
        ] == "\n"
        position = end + covers_whole_lines
    return "".join([*pieces, text[position:]])
