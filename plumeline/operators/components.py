"""Connected components by iterative graph contraction.

Each iteration merges every node into a neighbour or a subgraph it is known to be connected to.
Leaders (component representatives) are chosen by hash, so the graph shrinks by a constant factor
regardless of id order (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.operators.kernels import label_components, coalesce_batches
from plumeline.operators.lineage import materialize, temporary_steps

EDGES_PER_BLOCK = 500_000


def find_connected_components(
    input_edges: DataFrame, block_edges: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each connected ``node`` to its ``leader``, the smallest node in its component.

    ``input_edges`` has bigint ``src`` and ``dst`` columns. Tasks contract blocks of about
    ``block_edges`` edges until the remaining graph fits in a single block.
    """
    with temporary_steps() as materialize_step:
        mappings = []
        edges = materialize_step(_normalize_edges(input_edges))
        while edges.count() > block_edges:
            mappings.append(
                materialize_step(
                    _pick_random_leaders(edges, len(mappings), block_edges)
                )
            )
            relabeled = relabel_nodes(
                relabel_nodes(edges, "src", mappings[-1]), "dst", mappings[-1]
            )
            edges = materialize_step(_normalize_edges(relabeled))

        last_block = edges.withColumns(
            {"src_draw": F.col("src"), "dst_draw": F.col("dst")}
        )
        leaders = _contract_blocks(last_block.coalesce(1), block_edges)
        if not mappings:
            return materialize(leaders)
        # Compose the mappings in reverse order to join the small ones before the large ones.
        while mappings:
            leaders = relabel_nodes(mappings.pop(), "leader", leaders)
        leaders = materialize_step(leaders)
        min_nodes = leaders.groupBy("leader").agg(F.min("node")).toDF("node", "leader")
        return materialize(
            relabel_nodes(leaders, "leader", materialize_step(min_nodes))
        )


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Label each row with the smallest node of its component."""
    return relabel_nodes(
        df.withColumn(output_col, F.col(node_col)),
        output_col,
        find_connected_components(edges),
    )


def relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their leaders, leaving unmapped nodes unchanged."""
    mapping = leaders.select(F.col("node").alias(column), F.col("leader").alias("_new"))
    joined = df.join(mapping, column, "left")
    return joined.withColumn(column, F.coalesce("_new", column)).select(*df.columns)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return edges.filter(F.col("src") != F.col("dst")).select(*endpoints).distinct()


def _pick_random_leaders(edges: DataFrame, seed: int, block_edges: int) -> DataFrame:
    def hash_node(column: str):
        return F.xxhash64(column, F.lit(seed))

    hashed_edges = edges.withColumns(
        {"src_draw": hash_node("src"), "dst_draw": hash_node("dst")}
    )
    candidates = _contract_blocks(hashed_edges.sortWithinPartitions("src"), block_edges)
    return candidates.groupBy("node").agg(
        F.min_by("leader", hash_node("leader")).alias("leader")
    )


def _contract_blocks(edges: DataFrame, block_edges: int) -> DataFrame:
    """Per block, map each node to the connected node with the lowest sort key (``*_draw``)."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in coalesce_batches(batches, block_edges):
            endpoints = np.concatenate([block["src"], block["dst"]])
            sort_keys = np.concatenate([block["src_draw"], block["dst_draw"]])
            nodes, first_indices, inverse = np.unique(
                endpoints, return_index=True, return_inverse=True
            )
            order = np.argsort(sort_keys[first_indices], kind="stable")
            nodes, (src, dst) = nodes[order], np.argsort(order)[inverse].reshape(2, -1)
            leaders = nodes[label_components(len(nodes), src, dst)]
            yield pa.record_batch({"node": nodes, "leader": leaders})

    return edges.mapInArrow(contract, "node long, leader long")
