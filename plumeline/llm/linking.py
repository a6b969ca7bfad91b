"""Find the connected members of each group without enumerating all pairs.

Each task compares the members of one bounded tile and returns a spanning forest. Pairs that are
already connected are skipped, so a tile of near-duplicates costs one comparison per member.

A group too large for one tile is hash-partitioned into blocks, and its most representative member,
the pivot, is replicated to every block. Members that connect to the pivot within their block are
resolved in the first pass, so even duplicates that make up a third of the corpus take linear work.
Unmatched members are pruned to those that could still match, and only their blocks are then
compared with the other blocks, so no connection is lost.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.operators.lineage import Store

# Given a row index and candidate row indices in a tile, returns a mask of the matching candidates.
PairMatcher = Callable[[int, np.ndarray], np.ndarray]

_TILE_KEY = ("group", "low", "high")
_PASSTHROUGH_COLUMNS = ("group", "id", "weight", "pivot", "blocks", "label")
_OUTPUT_ROWS = 20_000


def find_spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    matcher_factory: Callable[..., PairMatcher],
    block_weight: int,
    store: Store,
    prune_candidates: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return edges (``src``, ``dst``) with the same connectivity as all within-group matches.

    ``members`` must be materialized and have bigint columns ``group``, ``id``, ``weight`` and
    ``typical``. ``payloads`` has ``id`` and the columns passed to ``matcher_factory`` for each
    tile, one sequence per column. ``prune_candidates`` receives complete groups and may drop
    members that provably have no match in their group.
    """
    block_roots = store(
        _link_tiles(
            _assign_blocks(members, block_weight, store), payloads, matcher_factory
        )
    )
    unresolved_groups = block_roots.filter("blocks > 1 AND root != pivot").select(
        "group"
    )
    if unresolved_groups.count() == 0:
        return _extract_edges(block_roots)
    multi_block = (
        block_roots.filter("blocks > 1").withColumn("label", F.col("root")).drop("root")
    )
    candidates = store(
        multi_block.join(
            store(unresolved_groups.distinct()), "group", "semi"
        ).distinct()
    )
    tiles = _build_unmatched_tiles(prune_candidates(candidates), block_weight, store)
    return _extract_edges(block_roots).union(
        store(_extract_edges(_link_tiles(tiles, payloads, matcher_factory)))
    )


def find_covering_edges(
    members: DataFrame,
    payloads: DataFrame,
    matcher_factory: Callable[..., PairMatcher],
    block_weight: int,
    store: Store,
) -> DataFrame:
    """Return edges that connect at least what ``find_spanning_edges`` does, in linear time.

    Members of a multi-block group are connected to the pivot without comparison, leaving false
    positives for a later, stricter step to remove.
    """
    assigned = _assign_blocks(members, block_weight, store)
    pivot_edges = assigned.filter("blocks > 1").selectExpr("id AS src", "pivot AS dst")
    return _extract_edges(
        _link_tiles(assigned.filter("blocks = 1"), payloads, matcher_factory)
    ).union(pivot_edges)


def _extract_edges(df: DataFrame) -> DataFrame:
    return df.filter("label != root").selectExpr("label AS src", "root AS dst")


def _block_count(weight: Column, block_weight: int) -> Column:
    return F.least(F.ceil(F.sum(weight) / block_weight), F.count(weight))


def _assign_blocks(members: DataFrame, block_weight: int, store: Store) -> DataFrame:
    """Assign each member to a block, deduplicating groups with identical membership."""
    groups = (
        members.groupBy("group")
        .agg(
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64("id")).alias("membership"),
            F.max("typical").alias("typical"),
            _block_count(F.col("weight"), block_weight).alias("blocks"),
            F.max_by("id", "typical").alias("pivot"),
        )
        .filter("size > 1")
        .groupBy("size", "membership", "typical", "blocks")
        .agg(F.min("group").alias("group"), F.min("pivot").alias("pivot"))
    )
    block_ids = F.when(
        F.col("id") == F.col("pivot"), F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(F.array(F.pmod(F.xxhash64("id"), "blocks")))
    # Materialize the groups before joining so Spark can split the skewed partition of a hot key.
    with_pivots = members.join(
        store(groups.select("group", "pivot", "blocks")), "group"
    )
    return with_pivots.withColumn("low", F.explode(block_ids)).withColumns(
        {"high": F.col("low"), "label": F.col("id"), "asks": F.lit(True)}
    )


def _build_unmatched_tiles(
    members: DataFrame, block_weight: int, store: Store
) -> DataFrame:
    """Pair each block of members not connected to the pivot with every block in its group."""
    is_unmatched = F.col("label") != F.col("pivot")
    block_counts = members.groupBy("group").agg(
        _block_count(F.when(is_unmatched, F.col("weight")), block_weight).alias(
            "loose"
        ),
        _block_count(F.when(~is_unmatched, F.col("weight")), block_weight).alias(
            "settled"
        ),
    )
    row_hash = F.xxhash64("id", "group")
    block_id = F.when(is_unmatched, F.pmod(row_hash, "loose")).otherwise(
        F.col("loose") + F.pmod(row_hash, "settled")
    )
    num_partners = F.col("loose") + F.when(is_unmatched, F.col("settled")).otherwise(0)
    return (
        members.join(store(block_counts.filter("loose > 0")), "group")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .withColumns(
            {
                "low": F.least(block_id, "partner"),
                "high": F.greatest(block_id, "partner"),
            }
        )
        .withColumn("asks", block_id == F.col("low"))
    )


def _link_tiles(
    tiles: DataFrame, payloads: DataFrame, matcher_factory: Callable[..., PairMatcher]
) -> DataFrame:
    """Assign each row a ``root``: the label of the first row in its tree within the tile."""
    output_columns = [*_PASSTHROUGH_COLUMNS, "root"]
    payload_columns = [name for name in payloads.columns if name != "id"]

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(np.array(rows, np.int64).T.copy()), output_columns)

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(
                *(column.to_numpy(False).tolist() for column in batch.columns)
            )
        )
        buffer = []
        for _, tile in groupby(rows, itemgetter(0, 1, 2)):
            columns = list(zip(*tile))
            _, _, *passthrough, is_probe = columns[: -len(payload_columns)]
            roots = _build_spanning_forest(
                passthrough[-1],
                sum(is_probe),
                matcher_factory(*columns[-len(payload_columns) :]),
            )
            buffer.extend(zip(*passthrough, roots))
            if len(buffer) >= _OUTPUT_ROWS:
                yield to_record_batch(buffer)
                buffer = []
        if buffer:
            yield to_record_batch(buffer)

    return (
        tiles.join(payloads, "id")
        .select("low", "high", *_PASSTHROUGH_COLUMNS, "asks", *payload_columns)
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, F.desc("asks"), F.col("id") != F.col("pivot"))
        .mapInArrow(
            link_partition, ", ".join(f"`{name}` long" for name in output_columns)
        )
    )


def _build_spanning_forest(
    labels: Sequence[int], num_probe_rows: int, matcher: PairMatcher
) -> list[int]:
    """Merge the labels of matching rows and return each row's root label.

    The first ``num_probe_rows`` rows are compared with the rest. If every row is a probe row,
    they are compared with each other.
    """
    first_row_by_label: dict[int, int] = {}
    roots = np.array(
        [first_row_by_label.setdefault(label, row) for row, label in enumerate(labels)]
    )
    num_components = len(first_row_by_label)
    for row in range(num_probe_rows):
        if num_components == 1:
            break
        start = num_probe_rows if num_probe_rows < len(labels) else row + 1
        candidates = start + np.flatnonzero(roots[start:] != roots[row])
        if len(candidates) and len(matches := candidates[matcher(row, candidates)]):
            merge_mask = np.zeros(len(labels), bool)
            merge_mask[roots[matches]] = merge_mask[roots[row]] = True
            num_components -= np.count_nonzero(merge_mask) - 1
            roots[merge_mask[roots]] = merge_mask.argmax()
    return [labels[root] for root in roots.tolist()]
