"""Helpers for building multi-column expressions.

The state tables have up to 37 columns. Per-column expressions are built as SQL strings, which need
a single JVM call, whereas the Column API would need several for each column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places used to rank and compare scores, so that floating-point noise does not affect results.
SCORE_DECIMALS = 9


def quoted(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return F.expr(" AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns))


def count_true(conditions: Iterable[str]) -> Column:
    """Count the SQL conditions that are true, treating null as false."""
    return F.expr(" + ".join(f"IF({condition}, 1, 0)" for condition in conditions))


def sum_or_zero(expression: str, where: str = "true") -> Column:
    """Sum a SQL expression over the rows matching `where`, returning 0 if there are no non-null values."""
    return F.expr(f"coalesce(sum({expression}) FILTER (WHERE {where}), 0)")


def evaluate_once(**expressions: Column) -> Column:
    """Project expensive expressions as named columns, evaluating each once per row.

    Filter pushdown inlines a derived column's expression at every reference, which repeats the work and
    can make the generated code too large for the JVM to compile. A generator acts as an optimization
    barrier, and this one yields exactly one row per input row.
    """
    return F.inline(
        F.array(
            F.struct(
                *[expression.alias(name) for name, expression in expressions.items()]
            )
        )
    )


def format_key(key_columns: Iterable[str]) -> Column:
    """Concatenate the key values with '|', so that keys from different tables fit in one column."""
    return F.concat_ws("|", *[F.col(column).cast("string") for column in key_columns])


def is_distinct_sql(column: str, old: str, new: str) -> str:
    """Build a null-safe SQL inequality check for two values of a state column, with a tolerance for scores."""
    if column == "wilson_score":
        return f"NOT ({old} <=> {new} OR coalesce(abs({old} - {new}) <= 1e-{SCORE_DECIMALS}, false))"
    return f"NOT ({old} <=> {new})"


def is_valid_score(score_column: str = "wilson_score") -> Column:
    """Check that the score is between 0 and 1. Stored scores can be null or a sentinel such as -1."""
    return F.col(score_column).between(0, 1)


def ranking_order(score_column: str, tie_breaker: str = "track_id") -> list[Column]:
    """Return the sort order for a ranking: rounded score descending, then the tie-breaker ascending."""
    return [F.round(score_column, SCORE_DECIMALS).desc(), F.asc(tie_breaker)]
