"""Tests for the daily job's handling of failed steps, interrupted runs, key conflicts and missed days."""

from dataclasses import replace
from pathlib import Path

import pytest

from spintally.model import TRACK_TOTALS
from spintally.operators.keys import find_conflicting_keys
from spintally.sources.tables import folder_tables, parquet_tables
from tests.support import (
    DEFAULT_IDS,
    make_df,
    values,
)


@pytest.fixture
def tables(spark, awkward_dir):
    return folder_tables(spark, awkward_dir)


def make_missing_tables(spark, base_dir, *tables):
    return parquet_tables(
        spark, {table.name: f"{base_dir}/nowhere" for table in tables}
    )


def test_conflicting_keys_include_null_mismatches_but_not_exact_duplicates(spark):
    rows = [
        DEFAULT_IDS | {"current_month_users": 1},
        DEFAULT_IDS | {"current_month_skipusers": 1},
        *[DEFAULT_IDS | {"track_id": 101, "current_month_users": 1}] * 2,
    ]
    assert values(
        find_conflicting_keys(make_df(spark, TRACK_TOTALS, rows), TRACK_TOTALS),
        "track_id",
    ) == [(100,)]
