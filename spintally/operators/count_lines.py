"""Parse and validate the lines of the CSV count files delivered by resellers.

Spark's CSV reader is too permissive for this: it unquotes fields, accepts multiple number and
date formats, and does not report which field of a malformed line is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spintally.functions.columns import evaluate_once
from spintally.model import COUNT_COLUMNS, COUNTS, GRAINS, USER_KEY

SKIPPED, LOADED = "skipped", "loaded"

# 18 digits always fit in a bigint. Year 0000 is not a valid calendar year.
_ID_PATTERN = "[0-9]{1,18}"
_COUNT_PATTERN = "(-?[0-9]{1,18})?"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PADDING_CHARS = " \r"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a `verdict` to each line, plus the typed counts table columns, which are null unless it is 'loaded'.

    Null, blank and header lines are 'skipped'. A rejected line's verdict is its first validation error:
    'field_count', 'bad_id', 'bad_date_type', 'bad_date' or 'bad_count'. Supports streaming input.
    """
    num_columns = len(COUNTS.columns)
    split_lines = lines.select(
        "*", evaluate_once(fields=F.split("line_text", ",", num_columns + 1))
    )
    trimmed_fields = split_lines.withColumns(
        {
            name: F.btrim(F.get("fields", index), F.lit(_PADDING_CHARS))
            for index, name in enumerate(COUNTS.columns)
        }
    )
    first_column = COUNTS.columns[0]
    field_count = F.size("fields")
    is_blank = F.col("line_text").isNull() | (
        (field_count == 1) & (F.col(first_column) == "")
    )
    verdict = (
        F.when(is_blank | (F.col(first_column) == first_column), SKIPPED)
        .when(field_count != num_columns, "field_count")
        .when(~_all_match(_ID_PATTERN, *USER_KEY), "bad_id")
        .when(~F.col("date_type").isin(*GRAINS), "bad_date_type")
        .when(
            ~_all_match(_DATE_PATTERN, "startdate")
            | F.col("startdate").try_cast("date").isNull(),
            "bad_date",
        )
        .when(~_all_match(_COUNT_PATTERN, *COUNT_COLUMNS), "bad_count")
        .otherwise(LOADED)
    )
    cast_exprs = [
        f"IF(verdict = '{LOADED}', try_cast({name} AS {COUNTS.schema[name].dataType.simpleString()}), NULL)"
        f" AS {name}"
        for name in COUNTS.columns
    ]
    return trimmed_fields.select("*", evaluate_once(verdict=verdict)).selectExpr(
        *lines.columns, "verdict", *cast_exprs
    )


def get_valid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the valid lines as count rows, each with its line_id."""
    return parsed_lines.filter(F.col("verdict") == LOADED).select(
        "line_id", *COUNTS.columns
    )


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    rejected = parsed_lines.filter(~F.col("verdict").isin(SKIPPED, LOADED))
    return rejected.selectExpr("line_id", "file_name", "verdict AS reason", "line_text")


def summarize_file_loads(parsed_lines: DataFrame) -> DataFrame:
    """Return each file's line counts by outcome and the date range of its loaded lines."""
    verdict = F.col("verdict")
    return parsed_lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.count_if(verdict == SKIPPED).alias("skipped_lines"),
        F.count_if(verdict == LOADED).alias("loaded_lines"),
        F.count_if(~verdict.isin(SKIPPED, LOADED)).alias("rejected_lines"),
        F.min("startdate").alias("first_date"),
        F.max("startdate").alias("last_date"),
    )


def _all_match(pattern: str, *fields: str) -> Column:
    """Check that every field fully matches `pattern`. Uses `\\z` because `$` would allow a trailing newline."""
    return F.concat_ws(",", *fields).rlike(rf"\A{','.join([pattern] * len(fields))}\z")
