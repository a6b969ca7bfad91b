"""Global row indexes and ranks without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.operators.keyed import join_null_safe
from plumeline.operators.lineage import materialize

# monotonically_increasing_id() is the partition id times this, plus the row's partition offset.
ROWS_PER_PARTITION = 2**33


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based row index in the given sort order.

    Rows are range-partitioned and sorted, then offset by the row counts of preceding partitions.
    Only those counts, one per shuffle partition, are collected to the driver.
    """
    ordered = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id() % ROWS_PER_PARTITION,
            }
        )
    )
    row_counts = dict(ordered.groupBy("_range").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    offset = F.expr(f"array({', '.join(map(str, offsets))})[_range]")
    return ordered.withColumn(output_col, offset + F.col("_place")).drop(
        "_range", "_place"
    )


def with_rank(
    df: DataFrame, score_col: str, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Rank by descending score: 1 plus the number of rows in the group with a higher score."""
    indexed = with_row_index(df, [*within, F.desc(score_col)], "_position")
    score_offsets = indexed.groupBy(*within, score_col).agg(
        F.min("_position").alias("_ahead")
    )
    if within:
        group_offsets = indexed.groupBy(*within).agg(
            F.min("_position").alias("_before")
        )
        score_offsets = join_null_safe(score_offsets, group_offsets, within)
        score_offsets = score_offsets.withColumn(
            "_ahead", F.col("_ahead") - F.col("_before")
        )
    ranks = score_offsets.select(
        *within, score_col, (F.col("_ahead") + 1).cast("int").alias(output_col)
    )
    return join_null_safe(indexed.drop("_position"), ranks, [*within, score_col])
