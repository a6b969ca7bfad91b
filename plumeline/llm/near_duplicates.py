"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets.
2. Index each document under every (coordinate, value) pair of its signature. Similar documents
   must collide in at least ``needed`` of these posting lists.
3. Apply prefix filtering: skip each document's ``needed - 1`` longest lists and merge only the
   shorter ones (Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string
   searches", 2008). Boilerplate produces long lists, so it generates no candidates by itself.
   Documents with mostly unique values are also filtered out here.
4. For documents that share a prefix list, count their remaining collisions from the signatures.
   Pairs that reach the match threshold connect documents into candidate groups.
5. Join each text to its candidate group and verify those pairs on the full shingle sets. See
   ``linking`` for how the last two steps stay bounded in large groups.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.llm.corpus import (
    to_binary_array,
    iter_document_chunks,
    to_list_array,
    deduplicate_by_id,
    deduplicate_documents,
)
from plumeline.llm.hashing import Words, generate_odd_multipliers
from plumeline.llm.jaccard import jaccard_judge, linkable
from plumeline.llm.linking import PairMatcher, find_covering_edges, find_spanning_edges
from plumeline.operators.components import find_connected_components, relabel_nodes
from plumeline.operators.lineage import (
    Store,
    broadcast_if_small,
    materialize,
    temporary_steps,
)

# Weight of a signature or short text when sizing blocks, in shingles.
_MIN_WEIGHT = 512


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    coordinates: int = 96,
    miss_rate: float = 1e-6,
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Assign each document to a cluster of near-duplicates.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Text is split on ASCII whitespace, and A to Z are lowercased. Two documents match if their
    shingle sets have a Jaccard similarity of at least ``percent``. Each component is labelled with
    its smallest id, and that document is kept. There are no false positives, and a pair exactly at
    the threshold is missed with probability at most ``miss_rate``. Each task compares two blocks
    of about ``block_shingles`` shingles at a time.

    A text shorter than one shingle counts as a single shingle. Null and blank texts have no
    shingles and never match. Long texts are not truncated. Rows with a null id are dropped,
    duplicate ids keep the greatest text, extra columns are ignored, and empty input returns an
    empty result.
    """
    needed = compute_match_threshold(coordinates, percent / 100, miss_rate)
    texts = deduplicate_documents(docs).toDF("id", "text")
    jaccard_options = {"shingle_words": shingle_words, "percent": percent}

    def make_verifier(
        sketches: Sequence[bytes], encoded_texts: Sequence[bytes]
    ) -> PairMatcher:
        collision_matcher = _make_collision_matcher(sketches, needed)
        jaccard_matcher = jaccard_judge(encoded_texts, **jaccard_options)

        def verify_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
            is_match = collision_matcher(row, candidates)
            is_match[is_match] = jaccard_matcher(row, candidates[is_match])
            return is_match

        return verify_candidates

    with temporary_steps() as store:
        signatures = store(_compute_signatures(texts, shingle_words, coordinates))
        exact_groups = materialize(_group_exact_duplicates(signatures, store))
        duplicate_ids = broadcast_if_small(
            exact_groups.filter("id != component_id").select("id")
        )
        unique_signatures = signatures.filter("n_shingles > 0").join(
            duplicate_ids, "id", "anti"
        )
        prefixes = store(_build_prefix_postings(unique_signatures, needed, store))
        members = store(
            _build_candidate_groups(prefixes, signatures, needed, block_shingles, store)
        )

        candidate_texts = texts.join(
            broadcast_if_small(members.select("id")), "id", "semi"
        )
        text_bytes = F.col("text").cast("binary")
        payloads = store(
            members.join(candidate_texts, "id").select("id", "sketch", text_bytes)
        )
        prune_candidates = partial(
            linkable, texts=payloads, store=store, **jaccard_options
        )
        edges = find_spanning_edges(
            members.drop("sketch"),
            payloads,
            make_verifier,
            block_shingles,
            store,
            prune_candidates,
        )
        components = find_connected_components(edges)

    clusters = relabel_nodes(
        exact_groups, "component_id", components
    ).withColumnRenamed("id", "doc_id")
    return clusters.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` that ``cluster_near_duplicates`` keeps, with all columns."""
    clusters = cluster_near_duplicates(docs, **options)
    duplicate_ids = materialize(clusters.filter("NOT kept").select("doc_id"))
    unique_docs = deduplicate_by_id(docs)
    return unique_docs.join(
        broadcast_if_small(duplicate_ids),
        unique_docs["doc_id"] == duplicate_ids["doc_id"],
        "anti",
    )


def compute_match_threshold(
    coordinates: int, similarity: float, miss_rate: float
) -> int:
    """Return the highest collision threshold that satisfies ``miss_rate`` at this similarity."""
    probabilities = (
        comb(coordinates, hits)
        * similarity**hits
        * (1 - similarity) ** (coordinates - hits)
        for hits in range(coordinates)
    )
    return max(1, sum(tail <= miss_rate for tail in accumulate(probabilities)))


def _compute_signatures(
    texts: DataFrame, shingle_words: int, coordinates: int
) -> DataFrame:
    """Compute the MinHash signature of each document.

    ``keys`` identifies its posting lists. ``sketch`` holds one byte per key to count collisions.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, chunk in iter_document_chunks(batches):
            shingle_sets = Words.of(chunk).shingle_sets(shingle_words)
            keys = shingle_sets.minhashes(coordinates) ^ generate_odd_multipliers(
                coordinates
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": shingle_sets.sizes,
                    "digest": to_binary_array(shingle_sets.digests()),
                    "keys": to_list_array(keys),
                    "sketch": to_binary_array(keys.astype(np.uint8)),
                }
            )

    schema = "id long, n_shingles long, digest binary, keys array<long>, sketch binary"
    return texts.mapInArrow(hash_partition, schema)


def _group_exact_duplicates(signatures: DataFrame, store: Store) -> DataFrame:
    """Set each document's ``component_id`` to the smallest id with the same shingle set."""
    digest_groups = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n"))
    )
    return signatures.join(
        store(digest_groups.filter("n > 1")), "digest", "left"
    ).select("id", "n_shingles", F.coalesce("first", "id").alias("component_id"))


def _build_prefix_postings(
    signatures: DataFrame, needed: int, store: Store
) -> DataFrame:
    """Return each document's shared posting lists, excluding the ``needed - 1`` longest.

    All documents use the same ordering, shortest list first, so the first list that a matching
    pair shares is in both prefixes.
    """
    postings = signatures.select("id", F.explode("keys").alias("group"))
    list_lengths = store(postings.groupBy("group").count().filter("count > 1"))
    shared_lists = (
        postings.join(list_lengths, "group")
        .groupBy("id")
        .agg(
            F.collect_list(F.struct("count", "group")).alias("lists"),
            F.sum("count").alias("sum"),
        )
        .filter(F.size("lists") >= needed)
    )
    prefix = F.slice(F.sort_array("lists")["group"], 1, F.size("lists") - needed + 1)
    return shared_lists.select(
        "id",
        F.posexplode(prefix).alias("place", "group"),
        F.lit(_MIN_WEIGHT).cast("long").alias("weight"),
        F.col("sum").alias("typical"),
    )


def _build_candidate_groups(
    prefixes: DataFrame,
    signatures: DataFrame,
    needed: int,
    block_shingles: int,
    store: Store,
) -> DataFrame:
    """Group candidate documents so that every matching pair falls within a single group."""
    matcher_factory = partial(_make_collision_matcher, needed=needed)
    sketches = signatures.select("id", "sketch")
    return (
        find_connected_components(
            find_covering_edges(
                prefixes, sketches, matcher_factory, block_shingles, store
            )
        )
        .toDF("id", "group")
        .join(prefixes.filter("place = 0").select("id", "typical"), "id")
        .join(signatures.select("id", "n_shingles", "sketch"), "id")
        .withColumn("weight", F.greatest("n_shingles", F.lit(_MIN_WEIGHT)))
    )


def _make_collision_matcher(sketches: Sequence[bytes], needed: int) -> PairMatcher:
    """Build a matcher that requires at least ``needed`` equal sketch bytes.

    Accidental byte collisions only increase the count, so they cannot cause false negatives.
    """
    sketch_matrix = np.frombuffer(b"".join(sketches), np.uint8).reshape(
        len(sketches), -1
    )
    return (
        lambda row, candidates: (sketch_matrix[candidates] == sketch_matrix[row]).sum(
            1, np.uint16
        )
        >= needed
    )
