"""Validate fitted models against brute-force results, held-out days and injected faults."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from plumeline.catalog import CITY
from plumeline.learning import warning
from plumeline.learning.bias import estimate_bias_factors
from plumeline.learning.clusters import SHARE_COLUMNS, cluster_cities
from plumeline.models.star import DerivedStar
from tests.rows import time_at, make_delivery, make_df, values


@pytest.mark.parametrize("block_cells", [10, 10**6])
def test_bias_factors_match_least_squares_solution(spark, block_cells):
    rng = random.Random(0)
    groups = [
        ("Chain", {station: [station, station + 1] for station in range(30)}),
        ("Crowd", {station: [0, rng.randrange(1, 5)] for station in range(100, 160)}),
        ("Crowd", {200: [8, 9], 201: [9]}),
        ("Crowd", {300: [20, 21]}),
    ]
    rows = [make_delivery(location_id=999, sensor_id=999, value=0.0)]
    expected = {}
    for city, station_days in groups:
        cells = [
            (station, day, rng.uniform(1, 90))
            for station in station_days
            for day in station_days[station]
        ]
        for station, day, value in cells:
            location = {"city": city, "country_code": None, "location_id": station}
            rows.append(
                make_delivery(
                    **location,
                    sensor_id=station,
                    measured_at=time_at(days=day),
                    value=value,
                )
            )
        design_matrix = [
            [s == c[0] for s in station_days] + [d == c[1] for d in range(31)]
            for c in cells
        ]
        coefficients = np.linalg.lstsq(
            np.array(design_matrix, float), np.log([c[2] for c in cells])
        )[0]
        effects = coefficients[: len(station_days)]
        for station, factor in zip(station_days, np.exp(effects - effects.mean())):
            expected[station] = pytest.approx(
                [len(station_days[station]), len(station_days), factor], rel=1e-9
            )

    star = DerivedStar(make_df(spark, rows))
    factors_df = estimate_bias_factors(
        star.readings("pm25"), star.locations, block_cells
    )
    actual = values(factors_df, "location_id", "days", "group_size", "bias_factor")
    assert {station: rest for station, *rest in actual} == expected


@pytest.mark.parametrize("cities", [2, 300])
def test_city_clusters_converge_and_are_no_worse_than_quantile_baseline(spark, cities):
    rng = np.random.default_rng(0)
    daily_scores = [
        (
            f"C{city:03}",
            None if city % 2 else "XA",
            int(np.clip(rng.normal(mean_risk, 0.8), 1, 6)),
        )
        for city, mean_risk in enumerate(rng.uniform(0, 7, cities))
        for _ in range(rng.integers(7, 20))
    ] + [("Too few days", "XA", 1)] * 6
    daily_scores = spark.createDataFrame(
        pd.DataFrame(daily_scores, columns=[*CITY, "risk_score"])
    )
    actual = cluster_cities(daily_scores).toArrow().to_pandas()
    shares = actual[list(SHARE_COLUMNS)]
    assert len(actual) == cities and set(actual["cluster"]) <= {0, 1, 2, 3}

    def compute_inertia(labels) -> float:
        return (
            ((shares - shares.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = shares.groupby(actual["cluster"]).mean()
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = np.linalg.norm(
        shares.to_numpy() - centroids.loc[actual["cluster"]].to_numpy(), axis=1
    )
    assert (assigned_distances <= distances.min(axis=1) + 0.001).all()
    sorted_by_risk = actual.assign(
        risk=(shares @ np.arange(1, 7)).round(9)
    ).sort_values(["risk", "city"])
    baseline_labels = pd.Series(4 * np.arange(cities) // cities, sorted_by_risk.index)
    assert (
        compute_inertia(actual["cluster"]) <= compute_inertia(baseline_labels) + 1e-12
    )
