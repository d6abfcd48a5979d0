"""Tests that approximate reports stay within their stated error bounds."""

import numpy as np

from spintally.analytics.reach import build_daily_sketches, estimate_track_reach
from spintally.model import COUNT_COLUMNS, GROUP_TRACK_KEY
from spintally.queries.audience import approx_rolling_audience, approx_track_listeners
from spintally.queries.base import SETTINGS
from spintally.queries.rankings import approx_score_quantiles
from tests.support import assert_same_rows


def assert_close(estimates_df, exact_table, key, *columns):
    assert_same_rows(
        estimates_df.drop(*columns), exact_table.drop_columns(list(columns))
    )
    actual, expected = (
        table.sort_by([(name, "ascending") for name in key])
        for table in (estimates_df.toArrow(), exact_table)
    )
    for column in columns:
        exact_values = expected[column].to_numpy()
        abs_error = np.abs(actual[column].to_numpy() - exact_values)
        assert np.mean(abs_error <= np.maximum(0.05 * exact_values, 2)) >= 0.99
        assert (
            np.all(abs_error <= np.maximum(0.2 * exact_values, 4))
            and not abs_error[exact_values == 0].any()
        )


def test_sketches_stay_small_and_accurate_for_popular_track(spark):
    counts_df = spark.range(600_000).selectExpr(
        "1L AS group_id",
        "1L AS station_id",
        "1L AS track_id",
        "id DIV 2 AS user_id",
        "'D' AS date_type",
        "date_sub(DATE '2024-03-05', int(id % 20) + 7) AS startdate",
        *[f"1L AS {name}" for name in COUNT_COLUMNS],
    )
    sketches_df = build_daily_sketches(counts_df, GROUP_TRACK_KEY)
    assert all(len(row.listeners) < 9000 for row in sketches_df.collect())
    (reach,) = estimate_track_reach(sketches_df, SETTINGS).collect()
    assert (reach.month_plays, reach.week_users) == (600_000, 0)
    assert abs(reach.month_users / 300_000 - 1) < 0.05
