"""Exact Jaccard similarity over word shingles, with upper bounds for pruning candidate pairs.

Both bounds count a text's private shingles: those that appear in no other candidate text. This
prunes pages that share a template but have unique content, without any pairwise comparison.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.llm.corpus import iter_document_chunks
from plumeline.llm.hashing import Words
from plumeline.llm.linking import PairMatcher
from plumeline.operators.lineage import Store


def jaccard_judge(
    texts: Sequence[bytes], shingle_words: int, percent: int
) -> PairMatcher:
    """Build a matcher for pairs of texts in a tile with Jaccard similarity of at least ``percent``.

    Each shingle set is stored as its symmetric difference from the first. This preserves pairwise
    differences and makes them cheap to count for near-duplicates.
    """
    sizes, diffs, base = [], [], None
    for text in texts:
        words = text.lower().split()
        shingles = set(
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
        )
        base = shingles if base is None else base
        sizes.append(len(shingles))
        diffs.append(shingles ^ base)
    frequencies = Counter(chain.from_iterable(diffs))
    shingle_ids = {
        shingle: i
        for i, (shingle, count) in enumerate(frequencies.items())
        if count > 1
    }
    shared = [
        {shingle_ids[shingle] for shingle in diff if shingle in shingle_ids}
        for diff in diffs
    ]
    sizes, diff_sizes, shared_sizes = np.array(
        [sizes, list(map(len, diffs)), list(map(len, shared))]
    )

    def meets_threshold(
        row: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        distance = diff_sizes[row] + diff_sizes[candidates] - 2 * overlaps
        total = sizes[row] + sizes[candidates]
        return 100 * (total - distance) >= percent * (total + distance)

    def match_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
        is_match = meets_threshold(
            row, candidates, np.minimum(shared_sizes[row], shared_sizes[candidates])
        )
        overlaps = [
            len(shared[row] & shared[other]) for other in candidates[is_match].tolist()
        ]
        is_match[is_match] = meets_threshold(
            row, candidates[is_match], np.array(overlaps, np.int64)
        )
        return is_match

    return match_candidates


def linkable(
    members: DataFrame, texts: DataFrame, shingle_words: int, percent: int, store: Store
) -> DataFrame:
    """Store and return the ``members`` (``group``, ``id``) that could match within their group.

    A pair's intersection is limited to one text's non-private shingles, while its union also
    includes the other text's private shingles. ``texts`` has ``id`` and ``text`` columns.
    """

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, chunk in iter_document_chunks(batches):
            shingles = Words.of(chunk).shingle_sets(shingle_words)
            ids, sizes = (
                np.repeat(column, shingles.sizes)
                for column in (batch["id"], shingles.sizes)
            )
            yield pa.record_batch(
                {"id": ids, "size": sizes, "key": shingles.hashes.view(np.int64)}
            )

    private_counts = (
        texts.join(members.select("id").distinct(), "id", "semi")
        .select("id", "text")
        .mapInArrow(emit_postings, "id long, size long, key long")
        .groupBy("key")
        .agg(
            F.count("*").alias("holders"),
            F.min("id").alias("id"),
            F.min("size").alias("size"),
        )
        .filter("holders = 1")
        .groupBy("id", "size")
        .agg(F.count("*").alias("private"))
    )
    member_stats = store(
        members.join(private_counts, "id", "left").fillna(0, "private")
    )
    group_mins = store(
        member_stats.groupBy("group").agg(F.min("private").alias("least"))
    )
    can_match = f"private = 0 OR 100 * (size - private) >= {percent} * (size + least)"
    return store(
        member_stats.join(group_mins, "group")
        .filter(can_match)
        .select(*members.columns)
    )
