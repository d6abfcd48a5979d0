"""Detect duplicate and conflicting keys, and deduplicate rows by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.functions.columns import all_not_null, format_key
from spintally.model import Table
from spintally.operators.joins import join_lookup


def find_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return keys that occur more than once, with their total and distinct row counts."""
    distinct_rows = (
        df.filter(all_not_null(table.key))
        .groupBy(*table.columns)
        .agg(F.count("*").alias("copies"))
    )
    return (
        distinct_rows.groupBy(*table.key)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter("row_count > 1")
        .select(
            F.lit(table.name).alias("table_name"),
            format_key(table.key).alias("key_text"),
            "row_count",
            "distinct_rows",
        )
    )


def find_conflicting_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return keys whose rows differ in any column. Exact duplicates are not conflicts.

    This runs before every rollover, so it shuffles a 64-bit fingerprint instead of the full row.
    Spark's hash skips nulls, so null flags are included to distinguish (null, 1) from (1, null).
    """
    return deduplicate_by_key(df, table).filter("conflicting").select(*table.key)


def deduplicate_by_key(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per key, dropping keys with nulls. Values are not meaningful where `conflicting` is true."""
    value_columns = [name for name in table.columns if name not in table.key]
    hash_args = ", ".join(f"{name}, isnull({name})" for name in value_columns)
    return (
        df.filter(all_not_null(table.key))
        .select(*table.columns, F.expr(f"xxhash64({hash_args}) AS fingerprint"))
        .groupBy(*table.key)
        .agg(
            *[F.max(name).alias(name) for name in value_columns],
            F.expr("min(fingerprint) <> max(fingerprint) AS conflicting"),
        )
    )


def find_conflicting_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return all rows that have a conflicting key."""
    return join_lookup(df, find_conflicting_keys(df, table), table.key, "left_semi")
