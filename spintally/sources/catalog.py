"""Named Parquet tables in the session's catalog."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from spintally.sources.buckets import BucketSpec
from spintally.sources.folders import Folder
from spintally.sources.schemas import to_stored_schema
from spintally.sources.scratch import write_and_read
from spintally.sources.tables import Tables


def catalog_tables(spark: SparkSession, qualified_names: Mapping[str, str]) -> Tables:
    """Return catalog tables from a mapping of declared names to qualified names. Namespaces may differ."""

    def load_table(name: str) -> DataFrame:
        # The session caches file listings and would otherwise miss files added by another process.
        spark.catalog.refreshTable(name)
        return spark.table(name)

    return Tables.at(qualified_names, load_table)


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    spark.sql(
        "CREATE NAMESPACE IDENTIFIER(:name) LOCATION :place",
        {"name": namespace, "place": location},
    )


def create_table(name: str, df: DataFrame) -> None:
    """Create a Parquet table from `df`. The table must not already exist."""
    df.write.format("parquet").saveAsTable(name)


def require_switchable(spark: SparkSession, name: str) -> None:
    """Raise unless the table can be safely repointed: it must be a single Parquet folder, optionally bucketed."""
    metadata = _describe_table(spark, name)
    is_parquet = metadata.get("Provider", "").lower() == "parquet"
    if (
        not is_parquet
        or "# Partition Information" in metadata
        or _parse_column_names(metadata.get("Sort Columns", ""))
    ):
        raise ValueError(
            f"{name} must be a Parquet table without partitions or sort columns"
        )


def write_sibling_folder(name: str, df: DataFrame) -> str:
    """Write `df` with the table's schema and bucketing to a new sibling folder, and return its location.

    The table can then own that folder, so inserting into or dropping the table does not affect any snapshot.
    """
    spark = df.sparkSession
    parent = Folder(spark, _describe_table(spark, name)["Location"].rpartition("/")[0])
    buckets = _buckets(spark, name)
    location = f"{parent.absolute_location}/{parent.reserve(spark.catalog.getTable(name).name)}"
    write = buckets.write if buckets else write_and_read
    write(to_stored_schema(df, spark.table(name).schema), location)
    return location


def set_table_location(spark: SparkSession, name: str, location: str) -> None:
    """Point a table at a different folder.

    The catalog update is atomic: readers see either the old data or the new data, and a failure
    leaves the table unchanged. Files at the previous location are not deleted.
    """
    spark.sql(
        "ALTER TABLE IDENTIFIER(:name) SET LOCATION :place",
        {"name": name, "place": location},
    )
    spark.catalog.refreshTable(name)


def _buckets(spark: SparkSession, name: str) -> BucketSpec | None:
    metadata = _describe_table(spark, name)
    if "Num Buckets" not in metadata:
        return None
    return BucketSpec(
        int(metadata["Num Buckets"]), _parse_column_names(metadata["Bucket Columns"])
    )


def _describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    """Return the table's metadata, with one entry per column and property."""
    metadata_df = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name})
    return {row.col_name: row.data_type for row in metadata_df.collect()}


def _parse_column_names(quoted_columns: str) -> tuple[str, ...]:
    return tuple(re.findall("`([^`]+)`", quoted_columns))
