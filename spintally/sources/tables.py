"""Access to a job's input tables, regardless of where each is stored."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from spintally.model import ALL_TABLES, Table
from spintally.sources.buckets import open_parquet
from spintally.sources.fingerprints import file_fingerprint
from spintally.sources.folders import Folder
from spintally.sources.schemas import conform_to_schema
from spintally.sources.stored import StoredTable

_DECLARED = {table.name: table for table in ALL_TABLES}

Fingerprint = Callable[[DataFrame], str]


@dataclass
class _LazyTable:
    table: Table
    origin: str
    load: Callable[[], DataFrame]
    fingerprint: Fingerprint

    @cached_property
    def rows(self) -> DataFrame:
        return conform_to_schema(self.load(), self.table)


class Tables:
    """A catalog of lazily loaded tables, so that an unreadable table fails only the code that reads it."""

    def __init__(self, sources: Mapping[Table, _LazyTable] | None = None) -> None:
        self._sources = dict(sources or {})

    @classmethod
    def at(
        cls,
        locations: Mapping[str, str],
        load: Callable[[str], DataFrame],
        fingerprint: Fingerprint = file_fingerprint,
    ) -> Tables:
        """Build a catalog from a mapping of declared names to paths or table names, each opened with `load`."""
        unknown = sorted(locations.keys() - _DECLARED.keys())
        if unknown:
            raise ValueError(
                f"unknown tables {unknown}; the known ones are {sorted(_DECLARED)}"
            )
        origins = {_DECLARED[name]: origin for name, origin in locations.items()}
        return cls(
            {
                table: _LazyTable(table, origin, partial(load, origin), fingerprint)
                for table, origin in origins.items()
            }
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table and validate it against its declared schema."""
        return self._source(table).rows

    def origin(self, table: Table) -> str:
        """Return a description of the table's source."""
        return self._source(table).origin

    def fingerprint(self, table: Table) -> str:
        """Return a fingerprint that changes whenever the table does. Used on restart to detect changed inputs."""
        return self._source(table).fingerprint(self.read(table))

    def with_rows(self, table: Table, df: DataFrame, origin: str) -> Tables:
        """Return a copy with `table` replaced by `df`. `origin` must distinguish DataFrames over the same files."""
        return self | Tables(
            {table: _LazyTable(table, origin, lambda: df, file_fingerprint)}
        )

    def amended(self, table: Table, df: DataFrame, description: str) -> Tables:
        """Like `with_rows`, for a `df` that is fully determined by the current table and `description`."""
        origin = f"{self.origin(table)} {description}"
        return self | Tables(
            {
                table: _LazyTable(
                    table, origin, lambda: df, lambda _: self.fingerprint(table)
                )
            }
        )

    def rearranged(
        self, table: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> Tables:
        """Return a copy with a result-preserving `transform` applied to `table`, keeping its origin and fingerprint."""
        origin = self.origin(table)
        source = _LazyTable(
            table,
            origin,
            lambda: transform(self.read(table)),
            lambda _: self.fingerprint(table),
        )
        return self | Tables({table: source})

    def __or__(self, other: Tables) -> Tables:
        """Merge two catalogs, e.g. from two databases. `other` takes precedence for tables present in both."""
        return Tables({**self._sources, **other._sources})

    def _source(self, table: Table) -> _LazyTable:
        if table not in self._sources:
            raise LookupError(f"no location was given for {table.name}")
        return self._sources[table]


def parquet_tables(spark: SparkSession, locations: Mapping[str, str]) -> Tables:
    """Build a catalog from a mapping of declared table names to Parquet files or folders.

    A `StoredTable` is read at its current version, since its folder also contains superseded rows.
    """

    def load_table(location: str) -> DataFrame:
        if Folder(spark, location).is_file():
            return spark.read.parquet(location)
        stored_table = StoredTable.at(spark, location)
        return stored_table.read() if stored_table else open_parquet(spark, location)

    return Tables.at(locations, load_table)


def table_location(base_dir: str, table: Table) -> str:
    """Return the path of `table` under `base_dir`."""
    return f"{str(base_dir).rstrip('/')}/{table.name}.parquet"


def folder_tables(spark: SparkSession, base_dir: str) -> Tables:
    """Build a catalog of tables stored under `base_dir` as `<declared name>.parquet`."""
    return parquet_tables(
        spark, {table.name: table_location(base_dir, table) for table in ALL_TABLES}
    )
