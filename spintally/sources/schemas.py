"""Validation and casting of source data against a table's declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from spintally.functions.columns import quoted
from spintally.model import STATE_TABLES, Table

# Maps alternative column names in stored tables to declared names. `current_date` is also a SQL keyword.
COLUMN_ALIASES = {"current_date": "stamp_date"}

_NTZ_TO_TIMESTAMP = (TimestampNTZType(), TimestampType())


class SchemaMismatchError(ValueError):
    """A declared column is missing from the source, or has a type that cannot be safely cast."""


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Conform `df` to the declared column names, types and order of `table`.

    Names match case-insensitively, numeric types are widened, and timestamps without a time zone are treated as UTC.
    Undeclared columns are preserved for state tables, because the job writes those tables back,
    and dropped for all other tables.
    """
    source_fields = {_declared_name(field.name): field for field in df.schema}
    errors = [
        error
        for field in table.schema
        if (error := _fault(source_fields.get(field.name), field))
    ]
    if errors:
        raise SchemaMismatchError(f"{table.name}: {'; '.join(errors)}")
    if df.schema == table.schema:
        return df
    cast_exprs = [
        _cast_expr(source_fields.pop(field.name), field) for field in table.schema
    ]
    extra_columns = (
        [quoted(field.name) for field in source_fields.values()]
        if table in STATE_TABLES
        else []
    )
    return df.selectExpr(*cast_exprs, *extra_columns)


def to_stored_schema(df: DataFrame, stored_schema: StructType) -> DataFrame:
    """Convert `df` to a stored table's column names, types and order. The inverse of `conform_to_schema`."""
    source_fields = {_declared_name(field.name): field for field in df.schema}
    missing_columns = [
        field.name
        for field in stored_schema
        if _declared_name(field.name) not in source_fields
    ]
    if missing_columns:
        raise SchemaMismatchError(
            f"the rows to store lack the columns {', '.join(missing_columns)}"
        )
    return df.selectExpr(
        *[
            _cast_expr(source_fields[_declared_name(field.name)], field)
            for field in stored_schema
        ]
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def _declared_name(name: str) -> str:
    return COLUMN_ALIASES.get(name.lower(), name.lower())


def _cast_expr(source: StructField, target: StructField) -> str:
    expr = quoted(source.name)
    if (source.dataType, target.dataType) == _NTZ_TO_TIMESTAMP:
        # A plain cast would use the session time zone.
        expr = f"timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {expr}))"
    return f"CAST({expr} AS {target.dataType.simpleString()}) AS {quoted(target.name)}"


def _fault(actual: StructField | None, expected: StructField) -> str | None:
    if actual is None:
        return f"column {expected.name} is missing"
    if not _is_safe_cast(actual.dataType, expected.dataType):
        return f"column {actual.name} is {actual.dataType.simpleString()}, not {expected.dataType.simpleString()}"
    return None


def _is_safe_cast(source: DataType, target: DataType) -> bool:
    if isinstance(target, LongType):
        return isinstance(source, IntegralType) or (
            isinstance(source, DecimalType) and source.scale == 0
        )
    if isinstance(target, DoubleType):
        return isinstance(source, NumericType)
    return source == target or (source, target) == _NTZ_TO_TIMESTAMP
