"""Compare the general-purpose operators with brute-force implementations."""

import math
import random
from datetime import timedelta
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest

from plumeline.operators.asof import asof_join
from plumeline.operators.components import find_connected_components, with_component
from plumeline.operators.ranking import with_rank
from plumeline.operators.sequences import find_constant_runs, get_consecutive_intervals
from plumeline.operators.spatial import build_proximity_edges, join_within_radius
from tests.rows import time_at, values


@pytest.fixture(autouse=True)
def many_small_tasks(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 20)


def table(spark, column_names: str, rows):
    return spark.createDataFrame(pa.table(dict(zip(column_names.split(), zip(*rows)))))


def haversine_km(a: tuple, b: tuple) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    haversine = min(1, math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)
    return round(2 * 6371 * math.asin(math.sqrt(haversine)), 6)


def make_random_points(count: int, spread_degrees: float) -> list[tuple]:
    """Generate random points near the equator, the antimeridian and the North Pole."""
    rng = random.Random(count)

    def jitter(centre: float) -> float:
        return (centre + rng.uniform(-spread_degrees, spread_degrees) + 180) % 360 - 180

    return [
        point
        for _ in range(count)
        for point in (
            (jitter(0), jitter(0)),
            (jitter(-30), jitter(180)),
            (90 - rng.uniform(0, spread_degrees), rng.uniform(-180, 180)),
        )
    ]


def brute_force_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return set(components.values())


def collect_components(labelled_df) -> set[frozenset]:
    groups = groupby(values(labelled_df, "label", "id"), key=lambda row: row[0])
    return {frozenset(node for _, node in rows) for _, rows in groups}


@pytest.mark.parametrize("within", [[], ["league"]])
def test_rank_is_one_plus_count_of_higher_scores(spark, within):
    rng = random.Random(0)
    rows = [
        (n, rng.choice([None, 1, 2]) if within else 0, rng.randrange(40))
        for n in range(300)
    ]
    ranked_df = with_rank(
        table(spark, "id league score", rows), "score", "rank", within
    )
    assert values(ranked_df, "id", "rank") == [
        (n, 1 + sum(other[1] == league and other[2] > score for other in rows))
        for n, league, score in rows
    ]


def test_connected_components_handle_long_paths_and_large_star_graphs(spark):
    nodes = random.Random(0).sample(range(-(10**12), 10**12), 700)
    edges = [*pairwise(nodes[:400]), *((nodes[400], leaf) for leaf in nodes[400:650])]
    nodes_df = table(spark, "id", zip(nodes))
    labelled_df = with_component(
        nodes_df, "id", table(spark, "src dst", edges), "label"
    )
    assert collect_components(labelled_df) == brute_force_components(nodes, edges)
    small_blocks_df = find_connected_components(
        table(spark, "src dst", edges), block_edges=20
    )
    assert values(small_blocks_df) == sorted(
        (node, min(component))
        for component in (nodes[:400], nodes[400:650])
        for node in component
    )


def test_radius_join_returns_each_pair_once(spark):
    points = make_random_points(60, 0.5)
    rows = [(n, *point) for n, point in enumerate(points)]
    pairs_df = join_within_radius(
        table(spark, "a lat lon", rows), table(spark, "b lat lon", rows), 25.0
    )
    assert values(pairs_df, "a", "b") == [
        (a, b)
        for a, p in enumerate(points)
        for b, q in enumerate(points)
        if haversine_km(p, q) <= 25
    ]


def test_proximity_edges_yield_same_components_as_all_pairs(spark):
    rng = random.Random(0)
    clustered_points = [
        (20 + rng.gauss(0, 0.0004), 20 + 0.0066 * cluster + rng.gauss(0, 0.0004))
        for cluster in range(10)
        for _ in range(60)
    ]
    points = [*make_random_points(100, 0.025), *clustered_points, *[(5.0, 5.0)] * 100]
    points_df = table(
        spark, "id lat lon", [(n, *point) for n, point in enumerate(points)]
    )
    edges_df = build_proximity_edges(points_df, "id", 0.5)
    all_pairs = [
        (a, b)
        for a, p in enumerate(points)
        for b in range(a)
        if haversine_km(p, points[b]) <= 0.5
    ]
    assert edges_df.count() < 3 * len(points) < len(all_pairs)
    labelled_df = with_component(points_df, "id", edges_df, "label")
    assert collect_components(labelled_df) == brute_force_components(
        range(len(points)), all_pairs
    )


def test_asof_join_matches_latest_observation_within_tolerance(spark):
    rng = random.Random(0)
    tolerance = timedelta(hours=3)
    observations = {
        (key, time_at(rng.randrange(100))): rng.choice([None, 1.0, 2.0])
        for key in [1, 2] * 40
    }
    left_rows = [
        (n, rng.choice([1, 2, 3, None]), time_at(rng.randrange(200) / 2))
        for n in range(500)
    ]
    observations_df = table(
        spark, "key time x", [(*key_time, x) for key_time, x in observations.items()]
    )
    left_df = table(spark, "id key time", left_rows)

    def find_latest_match(key, time) -> tuple:
        candidates = (
            (t, x)
            for (k, t), x in observations.items()
            if k == key and time - tolerance <= t <= time
        )
        return max((match for match in candidates if match[1]), default=(None, None))

    joined_df = asof_join(left_df, observations_df, ["key"], "time", ["x"], tolerance)
    assert values(joined_df, "id", "x_at", "x") == [
        (n, *find_latest_match(key, time)) for n, key, time in left_rows
    ]


def test_intervals_and_runs_span_day_boundaries(spark):
    rng, state, rows = random.Random(0), 0, []
    for hour in sorted(rng.sample(range(-300, 3000), 600)):
        state = rng.choice([state] * 4 + [None, 1, 2])
        rows.append((1, time_at(hour), state))
    series_df = table(spark, "key time state", rows)
    expected_intervals = list(pairwise(time for _, time, _ in rows))
    assert (
        values(
            get_consecutive_intervals(series_df, ["key"], "time"),
            "step_start",
            "step_end",
        )
        == expected_intervals
    )

    runs = [list(run) for _, run in groupby(rows, key=lambda row: row[2])]
    for min_length in (1, 5):
        runs_df = find_constant_runs(series_df, ["key"], "time", ["state"], min_length)
        assert values(
            runs_df, "run_start", "run_end", "state", "length", "is_last"
        ) == [
            (run[0][1], run[-1][1], run[0][2], len(run), run is runs[-1])
            for run in runs
            if len(run) >= min_length
        ]
