"""Estimation of each station's systematic bias, controlling for city-wide weather effects.

Within a city, the two-way fixed effects model ``ln(daily mean) = station effect + date effect`` is
fitted by least squares. It is solved directly, because iterative demeaning converges slowly when
stations share few dates.

The factor with more levels is *absorbed*: its effects are simple means once those of the *kept*
factor are known. The normal equations of the kept factor are sums over the absorbed levels, so
they can be built in parallel. The number of unknowns is bounded by the number of dates, regardless
of how many stations a city has.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.catalog import CITY
from plumeline.models.dimensions import with_city
from plumeline.operators.kernels import label_components
from plumeline.operators.keyed import join_null_safe
from plumeline.operators.lineage import materialize

# Approximate size (stations x dates) of the dense matrix block that one task builds.
BLOCK_CELLS = 1_000_000

_CITY_SCHEMA = "city string, country_code string"


def estimate_bias_factors(
    pm25: DataFrame, locations: DataFrame, block_cells: int = BLOCK_CELLS
) -> DataFrame:
    """Estimate each station's multiplicative bias relative to its group.

    A group is a connected component of stations linked by shared dates. The bias factors within
    a group multiply to 1.
    """
    daily_log_means = pm25.groupBy("location_id", "measured_date").agg(
        F.log(F.avg("value")).alias("y")
    )
    station_days = materialize(
        with_city(daily_log_means, locations).dropna(subset=["city", "y"])
    )
    station_days = _with_factor_roles(station_days, block_cells)

    with_effects = join_null_safe(
        station_days,
        _solve_normal_equations(_build_normal_equations(station_days)),
        [*CITY, "kept"],
    )
    station_effects = materialize(
        with_effects.groupBy("location_id", *CITY, "root").agg(
            F.count("*").alias("days"),
            F.expr("avg(if(keeps_stations, effect, y - effect)) AS effect"),
        )
    )
    group_stats = station_effects.groupBy(*CITY, "root").agg(
        F.count("*").alias("group_size"), F.avg("effect").alias("centre")
    )
    return join_null_safe(station_effects, group_stats, [*CITY, "root"]).selectExpr(
        "location_id",
        *CITY,
        "days",
        "group_size",
        "exp(effect - centre) AS bias_factor",
    )


def _with_factor_roles(station_days: DataFrame, block_cells: int) -> DataFrame:
    cardinalities = station_days.groupBy(*CITY).agg(
        F.approx_count_distinct("location_id").alias("stations"),
        F.approx_count_distinct("measured_date").alias("dates"),
    )
    return join_null_safe(station_days, cardinalities, CITY).selectExpr(
        *station_days.columns,
        "stations <= dates AS keeps_stations",
        "if(keeps_stations, location_id, unix_date(measured_date)) AS kept",
        "if(keeps_stations, unix_date(measured_date), location_id) AS absorbed",
        f"pmod(xxhash64(absorbed), ceil(stations * dates / {block_cells})) AS block",
    )


def _build_normal_equations(station_days: DataFrame) -> DataFrame:
    """Build the kept factor's sparse normal equations; diagonal rows hold the right-hand side."""

    def build_block_equations(block: pa.Table) -> pa.Table:
        levels, kept_idx = np.unique(block["kept"], return_inverse=True)
        _, absorbed_idx, counts = np.unique(
            block["absorbed"], return_inverse=True, return_counts=True
        )
        y = block["y"].to_numpy()
        incidence = np.zeros((len(counts), len(levels)))
        incidence[absorbed_idx, kept_idx] = 1
        overlap = (incidence.T / counts) @ incidence
        weights = np.diag(incidence.sum(axis=0)) - overlap
        targets = np.diag(
            np.bincount(
                kept_idx, y - (np.bincount(absorbed_idx, y) / counts)[absorbed_idx]
            )
        )
        a, b = np.nonzero(overlap)
        terms = {
            "a": levels[a],
            "b": levels[b],
            "weight": weights[a, b],
            "target": targets[a, b],
        }
        return pa.table(
            {name: pa.repeat(block[name][0], len(a)) for name in CITY} | terms
        )

    return (
        station_days.select(*CITY, "block", "kept", "absorbed", "y")
        .groupBy(*CITY, "block")
        .applyInArrow(
            build_block_equations,
            f"{_CITY_SCHEMA}, a long, b long, weight double, target double",
        )
        .groupBy(*CITY, "a", "b")
        .agg(F.sum("weight").alias("weight"), F.sum("target").alias("target"))
    )


def _solve_normal_equations(equations: DataFrame) -> DataFrame:
    """Solve for the ``effect`` of each kept level, relative to the ``root`` level of its group."""

    def solve(terms: pa.Table) -> pa.Table:
        levels, a = np.unique(terms["a"], return_inverse=True)
        b = np.searchsorted(levels, terms["b"])
        root = label_components(len(levels), a, b)
        weights = np.zeros((len(levels), len(levels)))
        weights[a, b] = terms["weight"]
        # Only differences within a group are identifiable, so fix the root's effect at 0.
        weights[root, root] += 1
        effect = np.linalg.solve(weights, np.bincount(a, terms["target"]))
        solution = {"kept": levels, "root": levels[root], "effect": effect}
        return pa.table(
            {name: pa.repeat(terms[name][0], len(levels)) for name in CITY} | solution
        )

    schema = f"{_CITY_SCHEMA}, kept long, root long, effect double"
    return equations.groupBy(*CITY).applyInArrow(solve, schema)
