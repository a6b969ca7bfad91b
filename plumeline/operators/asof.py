"""As-of join that matches each row to the latest observation at or before its timestamp."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeline.functions.clock import to_micros, micros_between, period_number
from plumeline.operators.sequences import cumulative_window

# Slice length in multiples of the tolerance. One in this many observations is copied to the next.
SLICE_LENGTH = 8


def asof_join(
    df: DataFrame,
    observations: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    tolerance: timedelta,
) -> DataFrame:
    """Add the latest non-null observation of each value column, and its time as ``<value>_at``.

    ``observations`` must have one row per key and timestamp. Observations more than ``tolerance``
    older than the row are ignored, and unmatched rows get nulls.

    Only the distinct timestamps of ``df`` are matched, and each key is partitioned into time
    slices. This avoids processing an entire key in one task or generating pairs of rows.
    """
    slice_duration = tolerance * SLICE_LENGTH
    expiry = f"timestamp_micros(unix_micros({time_col}) + {to_micros(tolerance)})"
    sliced_observations = observations.withColumn(
        "_slice",
        F.explode(
            F.sequence(
                period_number(time_col, slice_duration),
                period_number(expiry, slice_duration),
            )
        ),
    )
    lookups = df.select(*join_keys, time_col).dropna().distinct()
    lookups = lookups.withColumns(
        {"_slice": period_number(time_col, slice_duration), "_asked": F.lit(True)}
    )

    window = cumulative_window(
        Window.partitionBy(*join_keys, "_slice").orderBy(
            time_col, F.asc_nulls_first("_asked")
        )
    )
    asof_cols = []
    for name in value_cols:
        observed_at = F.max(F.when(F.isnotnull(name), F.col(time_col))).over(window)
        within_tolerance = micros_between(observed_at, time_col) <= to_micros(tolerance)
        asof_cols.append(F.when(within_tolerance, observed_at).alias(f"{name}_at"))
        asof_cols.append(
            F.when(within_tolerance, F.last(name, ignorenulls=True).over(window)).alias(
                name
            )
        )
    events = sliced_observations.unionByName(lookups, allowMissingColumns=True)
    matches = (
        events.select(*join_keys, time_col, "_asked", *asof_cols)
        .filter("_asked")
        .drop("_asked")
    )
    joined = df.join(matches, [*join_keys, time_col], "left")
    return joined.select(*df.columns, *joined.columns[len(df.columns) :])
