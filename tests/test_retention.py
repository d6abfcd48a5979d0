"""Tests for version expiry, score history and listener data erasure."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spintally.model import COUNTS, EVENTS, TRACK_STATE, USER_STATE, USER_TOTALS
from spintally.plans.retention import IncompleteErasureError, ScoreHistory
from spintally.queries.maintenance import inactive_listener_erasure
from spintally.sources.stored import open_counts_table
from tests.support import (
    DEFAULT_IDS,
    count_row,
    data_files,
    days_ago,
    event_row,
    make_df,
    track_row,
    user_row,
    values,
    write_tables,
)


def test_expire_bounds_table_size_across_overwrites_and_preserves_unmanaged_files(
    spark, home
):
    table = open_counts_table(spark, home)
    table.append(make_df(spark, COUNTS, [count_row(1), count_row(2)]))
    unmanaged_files = [
        Path(home, "notes.txt"),
        Path(home, "write=1-0123456789abcdef", "kept.txt"),
    ]
    for file in unmanaged_files:
        file.parent.mkdir(exist_ok=True)
        file.touch()
    for plays in range(10):
        table.overwrite_partitions(
            make_df(spark, COUNTS, [count_row(1, streams_count=plays)])
        )
        assert table.expire() == [str(unmanaged_files[1].parent)]
        assert len(data_files(home)) == 2
    assert values(table.read(), "streams_count") == [(0,), (9,)] and all(
        file.exists() for file in unmanaged_files
    )


def test_retained_versions_are_readable_after_expiry(spark, home):
    table = open_counts_table(spark, home)
    for plays in (1, 2, 3):
        table.overwrite(make_df(spark, COUNTS, [count_row(streams_count=plays)]))
    assert table.expire(keep_versions=2) == [] and len(data_files(home)) == 2
    assert values(table.read(version=2), "streams_count") == [(2,)]


def test_score_history_ignores_changes_within_tolerance_and_replayed_dates(spark, home):
    history = ScoreHistory(spark, home)
    scores = {6: [0.5], 5: [0.5 + 8e-10], 4: [0.5 + 16e-10], 3: [None], 2: [], 1: [0.5]}
    for age in (*scores, 1, 3):
        history.add(
            make_df(
                spark,
                TRACK_STATE,
                [track_row(wilson_score=score) for score in scores[age]],
            ),
            days_ago(age),
        )
    assert values(history.read(), "valid_from", "valid_to", "wilson_score") == [
        (days_ago(6), days_ago(3), 0.5),
        (days_ago(3), days_ago(2), None),
        (days_ago(1), None, 0.5),
    ]


@pytest.fixture
def listeners(tmp_path):
    """Write input tables where listener 1 has a recent count row, 2 has an event, and 3 and 4 are inactive."""
    return write_tables(
        tmp_path / "in",
        {
            COUNTS: [
                count_row(59),
                *[
                    count_row(60, user_id=user, streams_count=user)
                    for user in (1, 2, 3, 4)
                ],
            ],
            USER_STATE: [user_row(user_id=user) for user in (1, 2, 3, 4)],
            USER_TOTALS: [DEFAULT_IDS | {"user_id": user} for user in (1, 2, 3, 4)],
            EVENTS: [event_row(1, user_id=2)],
        },
    )


def test_erasure_removes_inactive_listeners_from_all_files_and_is_idempotent(
    spark, listeners, home
):
    for _ in range(2):
        counts_df = inactive_listener_erasure(spark, listeners, home=home)
        assert values(counts_df, "user_id", "streams_count") == [
            (None, 7),
            (1, 0),
            (1, 1),
            (2, 2),
        ]
        stored_ids = {
            user
            for file in data_files(home)
            for user in pq.ParquetFile(file).read()["user_id"].to_pylist()
        }
        assert stored_ids == {None, 1, 2}


def test_erasure_raises_when_dirs_from_earlier_runs_remain(
    spark, listeners, home, restart_program
):
    inactive_listener_erasure(spark, listeners, home=home, retention_days=90)
    restart_program()
    with pytest.raises(IncompleteErasureError) as exc_info:
        inactive_listener_erasure(spark, listeners, home=home)
    assert len(exc_info.value.folders) == 3 and all(
        data_files(folder) for folder in exc_info.value.folders
    )
