"""Approximate nearest neighbour search by Euclidean distance, using multi-probe LSH.

Vectors are hash-partitioned into shards by id, and each shard builds its own hash tables. This
spreads hot buckets across all tasks and shuffles vectors once rather than once per table. Query
blocks are replicated to every shard, where candidates are reranked by exact distance. The
per-shard results are then merged into a global top k.
"""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeline.llm.corpus import sample_by_hash, deduplicate_by_id
from plumeline.llm.multiprobe import (
    HashFamily,
    HashTables,
    euclidean_distances,
    fit_family,
)
from plumeline.operators.lineage import materialize

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.99,
    tables: int = 16,
    projections: int = 10,
    sample_rows: int = 4096,
    shard_values: int = 1 << 22,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs have ``vec_id`` and ``embedding``. The result has ``query_id``, ``rank``,
    ``vec_id`` and ``score``. A query never matches its own id. ``score`` is the exact distance in
    double precision, and ties go to the smaller id. Every row is indexed; only the slot width and
    probe count are fitted, on ``sample_rows`` rows, to reach ``recall``. Queries with fewer than
    ``k`` candidates fall back to brute-force search. Each task holds one shard and one query block
    of up to about ``shard_values`` values each; this setting does not affect the result.

    Vectors are excluded if they are null, empty or all zero, contain a null or non-finite value,
    or differ from the most common dimension. Rows with a null id are dropped, duplicate ids keep
    the greatest vector, extra columns are ignored, and empty input returns an empty result.
    """
    valid_vectors, valid_queries = _clean_vectors(vectors), _clean_vectors(queries)
    dimension_counts = valid_vectors.groupBy(
        F.size("embedding").alias("dimension")
    ).count()
    most_common = dimension_counts.orderBy(F.desc("count"), "dimension").first()
    if most_common is None:
        return vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    dimension, row_count = most_common
    valid_vectors, valid_queries = (
        df.filter(F.size("embedding") == dimension)
        for df in (valid_vectors, valid_queries)
    )
    sample = sample_by_hash(valid_vectors, "vec_id", row_count, sample_rows).toArrow()
    family = fit_family(
        _to_embedding_matrix(sample, dimension), k, recall, tables, projections
    )

    def search(
        query_df: DataFrame, query_count: int, family: HashFamily | None
    ) -> DataFrame:
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        num_shards = max(parallelism, ceil(row_count * dimension / shard_values))
        num_blocks = max(1, ceil(query_count * dimension / shard_values))
        shard_side = _shard_and_replicate(
            valid_vectors, "shard", num_shards, "block", num_blocks
        )
        query_side = _shard_and_replicate(
            query_df, "block", num_blocks, "shard", num_shards
        )
        candidates = shard_side.cogroup(query_side).applyInArrow(
            _make_shard_search(family, dimension, k),
            "query_id long, vec_id long, score double",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(F.col("rank") <= k)

    top_k = materialize(search(valid_queries, valid_queries.count(), family))
    complete_ids = top_k.filter(F.col("rank") == k).select("query_id")
    fallback_queries = valid_queries.join(complete_ids.toDF("vec_id"), "vec_id", "anti")
    if (fallback_count := fallback_queries.count()) == 0:
        return top_k
    return top_k.join(complete_ids, "query_id", "semi").union(
        search(fallback_queries, fallback_count, None)
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    valid_vectors = vectors.filter(is_finite & F.exists("embedding", lambda x: x != 0))
    typed_vectors = valid_vectors.select(F.col("vec_id").cast("long"), "embedding")
    return deduplicate_by_id(typed_vectors, "vec_id", "embedding")


def _shard_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
):
    """Hash-partition rows by id and replicate them to every partition of the other side."""
    return df.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))
        .cast("int")
        .alias(partition_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
        # Both sides may come from one DataFrame. Aliasing avoids ambiguous columns in the cogroup.
        F.col("vec_id").alias("vec_id"),
        F.col("embedding").alias("embedding"),
    ).groupBy("shard", "block")


def _make_shard_search(
    family: HashFamily | None, dimension: int, k: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        vectors = _to_embedding_matrix(shard, dimension)
        index = HashTables(family, vectors) if family else None
        results = [(ids[:0], ids[:0], np.zeros(0))]
        for query_id, query in zip(
            query_block["vec_id"].to_numpy(),
            _to_embedding_matrix(query_block, dimension),
        ):
            candidates = index.candidates(query) if index else np.arange(len(ids))
            candidates = candidates[ids[candidates] != query_id]
            scores = euclidean_distances(vectors[candidates], query)
            nearest = np.argsort(scores, kind="stable")[:k]
            results.append(
                (
                    np.full(len(nearest), query_id),
                    ids[candidates[nearest]],
                    scores[nearest],
                )
            )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    return search_shard


def _to_embedding_matrix(table: pa.Table, dimension: int) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten()
    return values.to_numpy().astype(np.float64).reshape(-1, dimension)
