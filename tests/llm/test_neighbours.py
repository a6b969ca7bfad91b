"""Tests for multiprobe LSH against exact nearest-neighbour search on synthetic vectors."""

from dataclasses import replace
from math import inf, nan, sqrt

import numpy as np
import pyarrow as pa

from plumeline.llm.multiprobe import HashTables, euclidean_distances, fit_family
from plumeline.llm.neighbours import find_nearest_neighbours
from tests.llm.texts import with_clashing_columns
from tests.rows import values


def make_embeddings_df(spark, ids, vectors):
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float32()))]
    return spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))


def make_clustered_vectors(row_count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 24)) * 4
    points = centres[rng.integers(60, size=row_count)] + rng.normal(
        size=(row_count, 24)
    )
    return points.astype(np.float32).astype(float)


def test_multiprobe_starts_at_query_buckets_and_reaches_recall_with_few_candidates():
    vectors = make_clustered_vectors(4000)
    family = fit_family(vectors, k=10, recall=0.95, tables=16, projections=10)
    assert set(family.probe_order(vectors[0])[:16]) == set(family.keys(vectors[0]))

    def compute_recall(index: HashTables, query: np.ndarray) -> float:
        return np.isin(
            np.argsort(euclidean_distances(vectors, query))[1:11],
            index.candidates(query),
        ).mean()

    multiprobe_index = HashTables(family, vectors)
    single_probe_index = HashTables(replace(family, probes=16), vectors)
    assert (
        np.mean([compute_recall(multiprobe_index, query) for query in vectors[:100]])
        >= 0.9
    )
    assert (
        np.mean([compute_recall(single_probe_index, query) for query in vectors[:100]])
        < 0.8
    )
    assert (
        np.mean([len(multiprobe_index.candidates(query)) for query in vectors[:100]])
        < 200
    )


def test_bucket_width_adapts_to_sparse_regions():
    rng = np.random.default_rng(2)
    vectors = np.vstack(
        [rng.normal(size=(300, 24)), 9 + rng.normal(size=(700, 24)) / 20]
    )
    index = HashTables(
        fit_family(vectors, k=10, recall=0.99, tables=16, projections=10), vectors
    )
    hits = [
        np.isin(
            np.argsort(euclidean_distances(vectors, query))[1:11],
            index.candidates(query),
        )
        for query in vectors[:100]
    ]
    assert np.mean(hits) >= 0.9


def test_recall_across_shards_with_many_duplicate_vectors(spark):
    vectors = make_clustered_vectors(6000)
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, range(6000), vectors.tolist())
    neighbours = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 50 = 0"),
        sample_rows=2000,
        shard_values=20_000,
    )
    neighbours = values(neighbours, "query_id", "rank", "vec_id", "score")
    hits = []
    for query_id in range(0, 6000, 50):
        distances = euclidean_distances(vectors, vectors[query_id])
        exact_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable").tolist()
            if vec_id != query_id
        ][:10]
        top_k = [
            (score, vec_id)
            for result_query_id, _, vec_id, score in neighbours
            if result_query_id == query_id
        ]
        assert len(top_k) == 10 and top_k == sorted(
            (distances[vec_id], vec_id) for _, vec_id in top_k
        )
        if query_id % 3:
            hits += [vec_id in exact_ids for _, vec_id in top_k]
        else:
            assert [vec_id for _, vec_id in top_k] == exact_ids
    assert np.mean(hits) >= 0.9


def test_handles_edge_case_rows_ties_and_fewer_than_k_neighbours(spark):
    valid_vectors = {0: [1, 1], 1: [1, 2], 2: [2, 1], 3: [1e6, 1e6]}
    invalid_vectors = [None, [], [0, 0], [1, None], [nan, 1], [-inf, 1], [1, 2, 3]]
    ids = [*valid_vectors, *range(10, 17), 1, None]
    embeddings_df = with_clashing_columns(
        make_embeddings_df(
            spark, ids, [*valid_vectors.values(), *invalid_vectors, [1, 2], [1, 1]]
        )
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert values(neighbours_df, "query_id", "rank", "vec_id", "score") == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, sqrt(2 * 999_999**2)),
    ]
    assert find_nearest_neighbours(embeddings_df, embeddings_df.limit(0)).count() == 0
    assert (
        find_nearest_neighbours(
            embeddings_df.filter("vec_id = 0"), embeddings_df.filter("vec_id = 0")
        ).count()
        == 0
    )
