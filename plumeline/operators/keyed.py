"""Selection and joins by key."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

# A partition column value: an integer, or a date as days since the Unix epoch.
Partition = int | None

# Maximum in-memory size of a dimension table to broadcast.
BROADCAST_BYTES = 64 << 20


def top_n_per_key(
    df: DataFrame,
    key: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the limit map-side, so a hot key shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def first_per_key(
    df: DataFrame, key: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_n_per_key(df, key, order_by, 1, "_place").drop("_place")


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join on shared columns, treating nulls as equal as ``groupBy`` does.

    Also use this to join rows to an aggregate on the same key. It gives the aggregate its own
    exchange, which adaptive query execution needs in order to split skewed partitions.
    """
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return an upper bound on the in-memory size of flat rows. Spark only knows the disk size."""
    string_sizes = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_size = " + ".join([f"{24 * len(df.columns)}L", *string_sizes])
    return df.selectExpr(f"coalesce(sum({row_size}), 0)").first()[0]


def get_partition_values(df: DataFrame, column: str) -> set[Partition]:
    """Collect distinct partition values. These are days or buckets, so cardinality is low."""
    return {
        row[0]
        for row in df.selectExpr(_partition_value_sql(df, column)).distinct().collect()
    }


def filter_partitions(
    df: DataFrame, column: str, partitions: Collection[Partition]
) -> DataFrame:
    """Filter to the given partitions, as returned by ``get_partition_values``."""
    in_list = (
        ", ".join(str(value) for value in partitions if value is not None) or "NULL"
    )
    null_clause = f" OR {column} IS NULL" if None in partitions else ""
    return df.filter(f"{_partition_value_sql(df, column)} IN ({in_list}){null_clause}")


def _partition_value_sql(df: DataFrame, column: str) -> str:
    return (
        f"unix_date({column})" if df.schema[column].dataType == DateType() else column
    )
