"""Text normalization and constant lookups."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def literal(value: str | int | float) -> str:
    """Format a constant as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"double('{value}')" if isinstance(value, float) else str(value)


def normalize_text(col_name: str, common_values: Sequence[str]) -> Column:
    """Trim leading and trailing Unicode whitespace and convert to lowercase.

    ``common_values`` lists values that are already normalized. They skip the trim, which costs
    several times as much as reading the column.
    """
    cleaned = f"lower(btrim({col_name}, {literal(WHITE_SPACE)}))"
    return F.expr(
        f"if({col_name} IN {_format_sql_list(common_values)}, {col_name}, {cleaned})"
    )


def is_in(col_name: str, values: Iterable[str]) -> Column:
    return F.expr(f"{col_name} IN {_format_sql_list(values)}")


def lookup(col_name: str, mapping: Mapping) -> Column:
    """Look up a column's value in a small constant mapping; null if the key is missing."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return F.expr(f"CASE {col_name} {cases} END")


def _format_sql_list(values: Iterable[str]) -> str:
    return f"({', '.join(map(literal, values))})"
