"""Spherical distance joins, implemented as equi-joins on an Earth-centred 3D grid.

A chord is never longer than its arc, so a 3D grid finds all candidate pairs, including at the
poles and across the antimeridian. Points have ``lat`` and ``lon`` columns.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.functions.geo import EARTH_RADIUS_KM, to_cartesian, distance_km
from plumeline.operators.kernels import find_middle_values_in_range, coalesce_batches
from plumeline.operators.keyed import join_null_safe
from plumeline.operators.lineage import materialize

POSITION_COLUMNS = ("lat", "lon")

_AXES = ("x", "y", "z")

# Distances are rounded to the millimetre, so a slightly longer one can still be in range.
_TOLERANCE_KM = 1e-6

# Target number of query points and candidate points, respectively, per packed row.
_ASKING_BLOCK = 256
_OFFERED_BLOCK = 16_384


def join_within_radius(
    left: DataFrame, right: DataFrame, radius_km: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join rows that are at most ``radius_km`` apart and match on the join keys ``on``.

    The right position becomes ``other_lat`` and ``other_lon``, and ``distance_km`` is added.
    Callers aggregate rows with the same position first, to limit join fan-out.
    """
    search_km = radius_km + _TOLERANCE_KM

    def cell_index(coordinate: Column) -> Column:
        return F.floor(coordinate / (2 * search_km))

    for axis, coord in to_cartesian(*POSITION_COLUMNS).items():
        cell_range = F.sequence(
            cell_index(coord - search_km), cell_index(coord + search_km)
        )
        left = left.withColumn(f"_cell_{axis}", F.explode(cell_range))
        right = right.withColumn(f"_cell_{axis}", cell_index(coord))
    cell_key = [f"_cell_{axis}" for axis in _AXES]
    right = right.withColumnsRenamed({"lat": "other_lat", "lon": "other_lon"})
    distance = distance_km(*map(F.col, (*POSITION_COLUMNS, "other_lat", "other_lon")))
    pairs = (
        left.join(right, [*on, *cell_key])
        .drop(*cell_key)
        .withColumn("distance_km", distance)
    )
    return pairs.filter(F.col("distance_km") <= radius_km)


def find_middle_values_nearby(
    points: DataFrame, value: str, layer: str, radius_km: float
) -> DataFrame:
    """Return the count ``n`` and ``middle`` values of the points in range, per position and layer.

    ``middle`` holds the three sorted values starting at index ``n // 2 - 1``. ``layer`` is an
    integer column. Point pairs are never materialized as rows: the query points of a grid cell
    are hashed into blocks, each block receives the candidate points around the cell as packed
    arrays, and a task compares the two.

    ``points`` is read more than once, so it should be materialized or cheap to compute.
    """
    search_km = radius_km + _TOLERANCE_KM
    min_dot_product = EARTH_RADIUS_KM**2 * math.cos(
        (radius_km + _TOLERANCE_KM / 2) / EARTH_RADIUS_KM
    )
    candidates = points.select(layer, *POSITION_COLUMNS, value).withColumns(
        to_cartesian(*POSITION_COLUMNS)
    )
    query_points = candidates.drop(value).distinct()
    for axis in _AXES:
        low, centre, high = (
            F.floor((F.col(axis) + sign * search_km) / (2 * search_km))
            for sign in (-1, 0, 1)
        )
        candidates = candidates.withColumn(
            f"cell_{axis}", F.explode(F.sequence(low, high))
        )
        query_points = query_points.withColumn(f"cell_{axis}", centre)
    cell_key = [layer, *(f"cell_{axis}" for axis in _AXES)]

    def count_blocks(df: DataFrame, block_size: int, name: str) -> DataFrame:
        return df.groupBy(*cell_key).agg(F.ceil(F.count("*") / block_size).alias(name))

    def pack_blocks(df: DataFrame, block_count_column: str, *columns: str) -> DataFrame:
        block = F.pmod(F.xxhash64(*columns), block_count_column).alias("block")
        packed = F.flatten(F.collect_list(F.array(*_AXES, *columns))).alias("numbers")
        return (
            join_null_safe(df, block_counts, cell_key)
            .groupBy(*cell_key, "asking", block)
            .agg(packed)
        )

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(
                *(column.tolist() for column in batch.columns[:-1]), batch["numbers"]
            )
        )
        for (layer_id, *_), block in groupby(rows, lambda row: row[:-1]):
            queries, *nearby = (row[-1].values.to_numpy() for row in block)
            queries = queries.reshape(-1, 5)
            nearby = np.concatenate(nearby).reshape(-1, 4)
            n, middle = find_middle_values_in_range(
                queries[:, :3], nearby[:, :3], nearby[:, 3], min_dot_product
            )
            columns = (
                np.full(len(n), layer_id),
                *queries[:, 3:].T.copy(),
                n,
                *middle.T.copy(),
            )
            yield pa.record_batch(
                list(columns), [layer, *POSITION_COLUMNS, "n", "a", "b", "c"]
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(compare_blocks(batches), 4096):
            yield from table.combine_chunks().to_batches()

    block_counts = count_blocks(query_points, _ASKING_BLOCK, "asking").join(
        count_blocks(candidates, _OFFERED_BLOCK, "offered"), cell_key
    )
    query_block_ids = F.explode(F.sequence(F.lit(0), F.col("asking") - 1))
    query_blocks = pack_blocks(query_points, "asking", *POSITION_COLUMNS).withColumn(
        "is_offer", F.lit(False)
    )
    candidate_blocks = pack_blocks(candidates, "offered", value).withColumn(
        "block", query_block_ids
    )
    # Rows are few but expensive to process, so set the partition count instead of sizing by bytes.
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    output_schema = (
        f"{layer} long, lat double, lon double, n long, a double, b double, c double"
    )
    return (
        query_blocks.union(candidate_blocks.withColumn("is_offer", F.lit(True)))
        .repartition(num_partitions, *cell_key, "block")
        .sortWithinPartitions(*cell_key, "block", "is_offer")
        .select(*cell_key, "block", "numbers")
        .mapInArrow(process_partition, output_schema)
        .select(layer, *POSITION_COLUMNS, "n", F.array("a", "b", "c").alias("middle"))
    )


def find_nearby_grid_points(
    points: DataFrame, radius_km: float, per_degree: int
) -> DataFrame:
    """Pair each point with grid points in range: ``lat_index``, ``lon_index``, ``distance_km``.

    Grid points lie at integer multiples of ``1 / per_degree`` degrees. They are enumerated from
    each point's bounding box, so the full grid is never built.
    """
    angle = (radius_km + _TOLERANCE_KM) / EARTH_RADIUS_KM
    lat, lon = map(F.col, POSITION_COLUMNS)
    lon_offset = 180 * per_degree

    def index_range(centre: Column, half_width: Column | float) -> Column:
        bounds = F.floor((centre - half_width) * per_degree), F.ceil(
            (centre + half_width) * per_degree
        )
        return F.sequence(*(bound.cast("int") for bound in bounds))

    covers_pole = F.abs(lat) + math.degrees(angle) >= 90 - 1e-6
    lon_half_width = F.degrees(F.asin(math.sin(angle) / F.cos(F.radians(lat))))
    lon_indexes = F.when(
        covers_pole, F.sequence(F.lit(-lon_offset), F.lit(lon_offset - 1))
    ).otherwise(index_range(lon, lon_half_width))
    lat_index = F.col("lat_index")
    lon_index = F.col("lon_index")
    return (
        points.withColumn("lat_index", F.explode(index_range(lat, math.degrees(angle))))
        .filter(F.abs(lat_index) <= 90 * per_degree)
        .withColumn("lon_index", F.explode(lon_indexes))
        .withColumn(
            "lon_index",
            F.pmod(lon_index + lon_offset, F.lit(2 * lon_offset)) - lon_offset,
        )
        .withColumn(
            "distance_km",
            distance_km(lat, lon, lat_index / per_degree, lon_index / per_degree),
        )
        .filter(F.col("distance_km") <= radius_km)
    )


def build_proximity_edges(
    points: DataFrame, node: str, radius_km: float, layer: Sequence[str] = ()
) -> DataFrame:
    """Build edges (``src``, ``dst``) with the connected components of the ``radius_km`` graph.

    Points are only connected within their layer. The edge count is linear in the number of points
    regardless of density: cells are small enough that all points in one are in range of each
    other, so each links to the cell's hub (its smallest node), and two cells need only one edge.
    Their extreme points usually decide this; unresolved pairs are subdivided until resolved.

    ``points`` is read more than once, so it should be materialized or cheap to compute.
    """
    side = 0.55 * radius_km
    xyz_points = points.select(node, *layer, *POSITION_COLUMNS).withColumns(
        to_cartesian(*POSITION_COLUMNS)
    )
    positions = xyz_points.groupBy(*layer, *POSITION_COLUMNS, *_AXES).agg(
        F.min(node).alias("hub")
    )
    cells = materialize(_build_bounding_boxes(positions, layer, side))
    members = xyz_points.select(
        F.col(node).alias("src"), _grid_cell(layer, side).alias("cell")
    )
    hubs = cells.select("box.cell", F.col("hub").alias("dst"))
    edges = [members.join(hubs, "cell").select("src", "dst")]

    def select_anchors(hub_alias: str, box_alias: str) -> DataFrame:
        anchor = [
            F.col("box.outermost")[0][name].alias(name) for name in POSITION_COLUMNS
        ]
        layers = [f"box.cell.{name}" for name in layer]
        return cells.select(
            *layers,
            *anchor,
            F.col("hub").alias(hub_alias),
            F.col("box").alias(box_alias),
        )

    pairs = join_within_radius(
        select_anchors("src", "a"), select_anchors("dst", "b"), 3 * radius_km, layer
    )
    pairs = pairs.filter(F.col("src") < F.col("dst"))
    for depth in count(1):
        classified = materialize(_classify_box_pairs(pairs, radius_km))
        edges.append(classified.filter("linked").select("src", "dst"))
        unresolved = classified.filter(~F.col("linked")).join(
            edges[-1], ["src", "dst"], "left_anti"
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, edges)
        subcells = _build_bounding_boxes(positions, layer, side / 2**depth).select(
            "parent", "box"
        )
        pairs = unresolved.join(subcells.toDF("cell_a", "a"), "cell_a")
        pairs = pairs.join(subcells.toDF("cell_b", "b"), "cell_b")


def _grid_cell(layer: Sequence[str], side: float) -> Column:
    return F.struct(
        *layer, *(F.floor(F.col(axis) / side).alias(axis) for axis in _AXES)
    )


def _build_bounding_boxes(
    positions: DataFrame, layer: Sequence[str], side: float
) -> DataFrame:
    """Return each non-empty cell's hub, parent cell (twice the side length) and bounding box."""
    point = F.struct(*POSITION_COLUMNS, *_AXES)
    extremes = [
        agg_func(point, axis) for axis in _AXES for agg_func in (F.min_by, F.max_by)
    ]
    outermost = F.array_distinct(F.array(*extremes))
    extent = F.greatest(*(F.max(axis) - F.min(axis) for axis in _AXES))
    box = F.struct(
        "cell",
        outermost.alias("outermost"),
        ((F.size(outermost) == F.count("*")) | (extent < 1e-9)).alias("complete"),
        F.struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
    )
    with_cells = positions.withColumns(
        {"cell": _grid_cell(layer, side), "parent": _grid_cell(layer, 2 * side)}
    )
    boxes = with_cells.groupBy("cell", "parent").agg(
        F.min("hub").alias("hub"), box.alias("box")
    )
    return boxes.drop("cell")


def _classify_box_pairs(pairs: DataFrame, radius_km: float) -> DataFrame:
    """Return box pairs (``a``, ``b``) that are ``linked``, or whose interior points might be."""
    a, b = F.col("a"), F.col("b")

    def in_range(p: Column, q: Column) -> Column:
        return distance_km(p["lat"], p["lon"], q["lat"], q["lon"]) <= radius_km

    def axis_gap(axis: str) -> Column:
        separations = a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis]
        return F.greatest(*separations, F.lit(0.0))

    chord = (
        2
        * EARTH_RADIUS_KM
        * math.sin((radius_km + _TOLERANCE_KM) / (2 * EARTH_RADIUS_KM))
    )
    linked = F.exists(
        a["outermost"], lambda p: F.exists(b["outermost"], lambda q: in_range(p, q))
    )
    return (
        pairs.filter(sum(axis_gap(axis) ** 2 for axis in _AXES) <= chord**2)
        .withColumn("linked", linked)
        .filter(F.col("linked") | ~(a["complete"] & b["complete"]))
        .select(
            "src", "dst", "linked", a["cell"].alias("cell_a"), b["cell"].alias("cell_b")
        )
    )
