"""Test the refresh and scoring rules against hand-calculated results."""

from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from spintally.functions.wilson import wilson_lower_bound, wilson_upper_bound
from spintally.model import COUNTS, TRACK_STATE, TRACK_TOTALS, USER_STATE, USER_TOTALS
from spintally.operators.rollover import (
    refresh_tracks,
    refresh_users,
    zero_fill_tracks,
    zero_fill_users,
)
from spintally.operators.scoring import (
    TRACK_SCORE,
    USER_SCORE,
    explain_scores,
    score_users,
    zero_fill_scores,
)
from spintally.queries.base import SETTINGS
from spintally.settings import RunSettings
from tests.support import (
    DEFAULT_IDS,
    TODAY,
    assert_same_rows,
    count_row,
    days_ago,
    make_df,
    track_row,
    user_row,
    values,
)

USER_PLAY_COLUMNS = (
    "user_id",
    "stamp_date",
    "current_day_plays",
    "current_week_plays",
    "current_month_plays",
)
TRACK_PLAY_COLUMNS = (
    "current_week_plays",
    "current_week_users",
    "current_month_plays",
    "current_month_users",
)


@pytest.fixture(scope="module")
def counts(spark):
    rows = [
        count_row(6, streams_count=2, likes_count=1),
        count_row(7, streams_count=3),
        count_row(30, streams_count=5),
        count_row(40, streams_count=7),
        count_row(3, streams_count=11, date_type="W"),
        count_row(39, user_id=2, streams_count=9),
        count_row(40, user_id=3, streams_count=4),
        count_row(3, user_id=4, streams_count=4),
        count_row(3, user_id=5, streams_count=4),
        count_row(-6, user_id=6, streams_count=6),
    ]
    return make_df(spark, COUNTS, rows)


@pytest.fixture(scope="module")
def users(spark):
    state_rows = [
        (1, days_ago(1), 9, 99, 99),
        (2, days_ago(1), 9, 99, 99),
        (3, days_ago(15), 9, 8, 8),
        (4, TODAY, 2, 1, 1),
        (5, None, 9, 3, 3),
        (6, days_ago(-2), 9, 99, 99),
    ]
    return make_df(
        spark,
        USER_STATE,
        [user_row(**dict(zip(USER_PLAY_COLUMNS, row))) for row in state_rows],
    )


def test_only_due_rows_with_recent_counts_are_refreshed(users, counts):
    assert values(
        refresh_users(users, counts, SETTINGS).rows(), *USER_PLAY_COLUMNS
    ) == [
        (1, TODAY, 0, 2, 5),
        (2, TODAY, 0, 0, 0),
        (3, days_ago(15), 9, 8, 8),
        (4, TODAY, 2, 1, 1),
        (5, None, 9, 3, 3),
        (6, TODAY, 0, 6, 6),
    ]


def test_refresh_is_idempotent(users, counts):
    refreshed_df = refresh_users(users, counts, SETTINGS).rows()
    assert_same_rows(refresh_users(refreshed_df, counts, SETTINGS).rows(), refreshed_df)


def test_grain_and_window_lengths_are_configurable(users, counts):
    extended_settings = replace(SETTINGS, week_days=8, month_days=31, lookback_days=41)
    assert values(
        refresh_users(users, counts, extended_settings).rows(), *USER_PLAY_COLUMNS
    )[:3] == [
        (1, TODAY, 0, 5, 10),
        (2, TODAY, 0, 0, 0),
        (3, TODAY, 0, 0, 0),
    ]
    weekly_update = refresh_users(users, counts, replace(SETTINGS, grain="W"))
    assert values(weekly_update.assigned_rows(), *USER_PLAY_COLUMNS) == [
        (1, TODAY, 0, 11, 11)
    ]


def test_all_null_sum_overwrites_stored_value(spark):
    state_df = make_df(
        spark, USER_STATE, [user_row(current_week_shares=4, current_month_shares=4)]
    )
    counts_df = make_df(
        spark,
        COUNTS,
        [count_row(1, shares_count=None), count_row(20, shares_count=None)],
    )
    share_columns = ("current_week_shares", "current_month_shares")
    assert values(
        refresh_users(state_df, counts_df, SETTINGS).rows(), *share_columns
    ) == [(0, None)]
    assert values(zero_fill_users(state_df, counts_df, SETTINGS), *share_columns) == [
        (0, 0)
    ]


def test_track_aggregates_include_unrefreshed_user_rows(spark, users, counts):
    tracks_df = make_df(
        spark, TRACK_STATE, [track_row(), track_row(track_id=101, current_week_plays=3)]
    )
    refreshed_df = refresh_tracks(
        tracks_df, refresh_users(users, counts, SETTINGS).rows(), SETTINGS
    ).rows()
    assert values(refreshed_df, "track_id", "stamp_date", *TRACK_PLAY_COLUMNS) == [
        (100, TODAY, 20, 5, 23, 5),
        (101, days_ago(1), 3, 0, 0, 0),
    ]


def test_zero_fill_returns_only_due_rows_and_refreshes_all_of_them(
    spark, users, counts
):
    filled_df = zero_fill_users(users, counts, SETTINGS)
    assert values(filled_df, "user_id", "stamp_date", "current_month_plays") == [
        (1, TODAY, 5),
        (2, TODAY, 0),
        (3, TODAY, 0),
        (6, TODAY, 6),
    ]
    tracks_df = make_df(
        spark, TRACK_STATE, [track_row(), track_row(track_id=101, current_week_plays=3)]
    )
    assert values(
        zero_fill_tracks(tracks_df, filled_df, SETTINGS), *TRACK_PLAY_COLUMNS
    ) == [(0, 0, 0, 0), (8, 2, 11, 2)]


def test_weights_match_exact_decimal_arithmetic(spark):
    row = track_row(
        current_week_likeusers=1, current_month_users=5, total_likes=4, total_dislikes=1
    )
    totals = [
        DEFAULT_IDS | {"current_month_users": 12, "current_month_skipusers": 3}
    ] * 2
    scored_df = explain_scores(
        make_df(spark, TRACK_STATE, [row]),
        make_df(spark, TRACK_TOTALS, totals),
        TRACK_SCORE,
    )
    assert values(scored_df, "positive_weight", "negative_weight", "wilson_score") == [
        (8.701, 1.601, pytest.approx(0.5402574933090808, abs=1e-15))
    ]


def test_score_is_unchanged_without_totals_and_null_for_invalid_weights(spark):
    rows = [
        user_row(user_id=1),
        user_row(user_id=2, total_likes=None),
        user_row(user_id=3, total_dislikes=-1),
    ]
    totals = [
        DEFAULT_IDS
        | {"user_id": user_id, "current_month_plays": 0, "current_month_skips": 0}
        for user_id in (2, 3, 4)
    ]
    state_df = make_df(spark, USER_STATE, [*rows, user_row(user_id=4)])
    totals = make_df(spark, USER_TOTALS, totals)
    update = score_users(state_df, totals, SETTINGS)
    baseline_score = pytest.approx(0.00013010330422431377)
    assert values(update.rows(), "user_id", "wilson_score") == [
        (1, 0.5),
        (2, None),
        (3, None),
        (4, baseline_score),
    ]
    assert values(zero_fill_scores(update), "user_id", "wilson_score") == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, baseline_score),
    ]
    assert values(explain_scores(state_df, totals, USER_SCORE), "user_id", "matched")[
        :2
    ] == [(1, False), (2, True)]


def test_wilson_bounds_are_ordered_and_lower_bound_is_monotonic(spark):
    p, q = F.col("p"), F.col("q")
    grid_df = spark.range(900).selectExpr(
        "pow(2, id DIV 30) / 1000 AS p", "pow(2, id % 30) / 1000 AS q"
    )
    lower = wilson_lower_bound(p, q)
    upper = wilson_upper_bound(p, q)
    invariants = (
        (lower > 0)
        & (p / (p + q)).between(lower, upper)
        & (upper <= 1)
        & (wilson_lower_bound(2 * p + 1, q) > lower)
        & (wilson_lower_bound(p, 2 * q + 1) < lower)
        & (wilson_lower_bound(p, q, z=2.576) < lower)
    )
    assert grid_df.filter(invariants).count() == 900


def test_wilson_lower_bound_is_null_for_invalid_weights(spark):
    weights_df = spark.sql(
        "SELECT * FROM VALUES (0, 0), (-1, 5), (5, -1), (1, -1), (NULL, 1), (1, NULL) AS t(p, q)"
    )
    assert (
        values(
            weights_df.select(wilson_lower_bound(F.col("p"), F.col("q")).alias("s")),
            "s",
        )
        == [(None,)] * 6
    )


def test_run_date_defaults_to_today_in_utc():
    before = datetime.now(UTC).date()
    assert before <= RunSettings().run_date <= datetime.now(UTC).date()


@pytest.mark.parametrize(
    "bad", [{"week_days": 0}, {"month_days": 5}, {"lookback_days": 29}, {"z": 0}]
)
def test_invalid_settings_are_rejected(bad):
    with pytest.raises(ValueError):
        RunSettings(**bad)
