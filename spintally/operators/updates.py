"""SQL UPDATE semantics for immutable DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from spintally.functions.columns import is_distinct_sql, quoted

_ASSIGNED = "_assigned"


@dataclass(frozen=True)
class Update:
    """A conditional update of selected columns. Other values are preserved and no rows are inserted or deleted.

    `joined` contains each target row exactly once, under the alias `stored`, joined to the source of the
    new values. `assignments` maps column names to SQL expressions over `joined`. Rows are selected by
    `where` alone, so a null is assigned like any other value.
    """

    joined: DataFrame
    columns: Sequence[str]
    where: Column
    assignments: Mapping[str, str]

    def rows(self) -> DataFrame:
        """Return the full table with the update applied."""
        return self._flagged().selectExpr(*map(self._value_after, self.columns))

    def assigned_rows(self) -> DataFrame:
        """Return only the updated rows with their new values, without reading the overwritten values."""
        return replace(
            self, joined=self.joined.filter(self.where), where=F.lit(True)
        ).rows()

    def counted_by(self, observation: Observation) -> Update:
        """Return a copy that reports `table_rows`, `rows_updated` and `rows_changed` to `observation` on write."""
        is_changed = " OR ".join(
            is_distinct_sql(column, f"stored.{column}", f"({expr})")
            for column, expr in self.assignments.items()
        )
        observed = self._flagged().observe(
            observation,
            F.expr("count(*) AS table_rows"),
            F.expr(f"count_if({_ASSIGNED}) AS rows_updated"),
            F.expr(f"count_if({_ASSIGNED} AND ({is_changed})) AS rows_changed"),
        )
        return replace(self, joined=observed)

    def _flagged(self) -> DataFrame:
        return self.joined.withColumn(_ASSIGNED, self.where)

    def _value_after(self, column: str) -> str:
        stored_column = f"stored.{quoted(column)}"
        if column not in self.assignments:
            return stored_column
        return f"IF({_ASSIGNED}, {self.assignments[column]}, {stored_column}) AS {quoted(column)}"


def update_from(
    target: DataFrame, source: DataFrame, key_columns: Sequence[str]
) -> Update:
    """Update matching `target` rows with the non-key columns of `source`, which must have one row per key."""
    flagged_source = source.withColumn("matched", F.lit(True)).alias("fresh")
    return Update(
        joined=target.alias("stored").join(flagged_source, list(key_columns), "left"),
        columns=target.columns,
        where=F.col("fresh.matched").isNotNull(),
        assignments={
            column: f"fresh.{column}"
            for column in source.columns
            if column not in key_columns
        },
    )
