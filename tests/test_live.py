"""Tests that each increment is counted exactly once when the rollover runs concurrently with a live writer."""

import pytest

from spintally.model import COUNTS, EVENTS, STATE_TABLES, TRACK_STATE, USER_STATE
from spintally.plans.live import LiveState, open_increment_log, increment_counters
from spintally.queries.base import SETTINGS
from spintally.sources.tables import folder_tables
from tests.support import (
    TODAY,
    SimulatedCrash,
    count_row,
    days_ago,
    event_row,
    make_df,
    outage_at_commit,
    track_row,
    user_row,
    values,
    write_tables,
)

LIKE_COLUMNS = ("stamp_date", "current_day_likes", "current_week_likes", "total_likes")


@pytest.fixture
def state(spark, tmp_path, home):
    """Return a function that opens a snapshot of the live tables as of each call."""
    rows_by_table = {
        COUNTS: [count_row(2, likes_count=10)],
        USER_STATE: [user_row(current_day_likes=7, total_likes=100)],
        TRACK_STATE: [track_row(current_day_likes=7, total_likes=100)],
    }
    tables = folder_tables(spark, write_tables(tmp_path / "tables", rows_by_table))
    return lambda: LiveState(spark, home, tables)


@pytest.fixture
def like(spark, home):
    """Return a function that writes one like event to the increment log."""

    def write_like(event_id, hour, **ids):
        event = event_row(event_id, hour, event_type="like", **ids)
        increment_counters(
            open_increment_log(spark, home), make_df(spark, EVENTS, [event])
        )

    return write_like


def test_counts_increments_before_during_and_after_rollover(state, like):
    like(1, hour=-1)
    like(2, hour=0)
    midnight_state = state()
    like(3, hour=0.1)
    like(4, hour=-2)
    midnight_state.roll_over(SETTINGS)
    like(5, hour=1)
    like(2, hour=0)
    for table in STATE_TABLES:
        assert values(state().read(table, TODAY), *LIKE_COLUMNS) == [
            (TODAY, 3, 11, 105)
        ]

    state().roll_over(SETTINGS.on(days_ago(-1)))
    for table in STATE_TABLES:
        assert values(state().read(table, days_ago(-1)), *LIKE_COLUMNS) == [
            (days_ago(-1), 0, 15, 105)
        ]


def test_new_listener_is_inserted_and_counted_once_in_daily_listeners(state, like):
    like(1, hour=1, user_id=2)
    state().roll_over(SETTINGS)
    like(2, hour=2, user_id=2)
    assert values(state().read(USER_STATE, TODAY), "user_id", "current_day_likes") == [
        (1, 0),
        (2, 2),
    ]
    assert values(
        state().read(TRACK_STATE, TODAY), "current_day_likes", "current_day_likeusers"
    ) == [(2, 1)]


@pytest.mark.parametrize("failing_commit", [3, 6])
def test_interrupted_or_repeated_rollover_applies_increments_exactly_once(
    state, like, failing_commit
):
    like(1, hour=-1)
    with outage_at_commit(failing_commit), pytest.raises(SimulatedCrash):
        state().roll_over(SETTINGS)
    like(2, hour=1)
    assert values(state().read(USER_STATE, TODAY), *LIKE_COLUMNS) == [
        (days_ago(1), 1, 0, 102)
    ]
    for _ in range(2):
        state().roll_over(SETTINGS)
    assert values(state().read(USER_STATE, TODAY), *LIKE_COLUMNS) == [
        (TODAY, 1, 11, 102)
    ]
