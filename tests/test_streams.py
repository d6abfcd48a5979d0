"""Test that streaming output is independent of arrival order, batch boundaries, compaction and restarts."""

import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spintally.model import (
    COUNTS,
    EVENTS,
    TRACK_STATE,
    TRACK_TOTALS,
    USER_KEY,
    USER_STATE,
    Table,
)
from spintally.queries.base import SETTINGS, read
from spintally.sources import stored
from spintally.sources.tables import table_location
from spintally.streaming.counters import SlidingWeek, UserRollover
from spintally.streaming.feeds import (
    CountFilesLoader,
    DailyCounts,
    EventRouter,
    LatestChanges,
)
from spintally.streaming.job import read_feed
from spintally.streaming.listening import (
    ListeningSessions,
    TrackLiveScores,
    UserLiveCounters,
)
from tests.support import (
    TODAY,
    SimulatedCrash,
    make_arrow_table,
    assert_same_rows,
    count_row,
    data_files,
    event_row,
    values,
)

# Maps each reference SQL query name to its job class and extra constructor arguments.
JOBS = {
    "stream_daily_counts": (DailyCounts, []),
    "stream_late_event_routing": (EventRouter, []),
    "stream_count_files_load": (CountFilesLoader, []),
    "stream_count_changes_upsert": (LatestChanges, []),
    "stream_user_rollover": (UserRollover, [USER_STATE, SETTINGS]),
    "stream_sliding_week": (SlidingWeek, []),
    "stream_user_live_counters": (UserLiveCounters, [USER_STATE, TODAY]),
    "stream_track_live_scores": (TrackLiveScores, [TRACK_STATE, TRACK_TOTALS]),
    "stream_listening_sessions": (ListeningSessions, []),
}


@pytest.fixture
def feed(tmp_path: Path) -> Path:
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


def write_feed_file(feed_dir, arrow_table):
    pq.write_table(arrow_table, feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet")


def crash_before_checkpoint(job):
    """Patch the job to crash after writing a batch to its tables but before checkpointing it."""
    original_apply = job.apply

    def apply_and_crash(batch_df, progress):
        original_apply(batch_df, progress)
        raise SimulatedCrash

    job.apply = apply_and_crash
    return job


@pytest.mark.parametrize(
    "name",
    ["stream_user_rollover", "stream_user_live_counters", "stream_track_live_scores"],
)
def test_single_key_batches_read_and_write_only_one_state_shard(
    spark, sample_dir, home, feed, monkeypatch, name
):
    monkeypatch.setattr(stored, "MAX_WRITES_PER_PARTITION", 2)
    job_cls, job_args = JOBS[name]
    input_dir = shutil.copytree(
        sample_dir, feed.parent / "tables", copy_function=shutil.copyfile
    )
    job = job_cls(
        spark,
        home,
        *[
            read(spark, input_dir, arg) if isinstance(arg, Table) else arg
            for arg in job_args
        ],
    )
    key = (
        read(spark, input_dir, USER_STATE)
        .filter(f"stamp_date < '{TODAY}'")
        .select(*USER_KEY)
        .first()
        .asDict()
    )
    write_feed_file(feed, pq.read_table(table_location(input_dir, job_cls.feed)))
    job.drain(feed)

    # From here on the input tables are unreadable, and every scan of a stored table is recorded.
    for file in input_dir.glob("*rolling.parquet"):
        file.write_bytes(b"")
    original_scan = stored.StoredTable._scan
    scanned_dirs = set()
    files_before = data_files(home)
    monkeypatch.setattr(
        stored.StoredTable,
        "_scan",
        lambda table, names: scanned_dirs.update(names) or original_scan(table, names),
    )
    for i in range(1, 4):
        write_feed_file(
            feed,
            make_arrow_table(
                job_cls.feed,
                [count_row(**key) if job_cls.feed is COUNTS else event_row(-i, **key)],
            ),
        )
    job.drain(feed, files_per_batch=1)
    accessed_dirs = scanned_dirs | {
        str(file.parent) for file in data_files(home) - files_before
    }
    shards = {
        re.search(r"shard=(?:.*_)?(\d+)$|event_date=2024-03-05$", path)[1]
        for path in accessed_dirs
    }
    assert len(shards - {None}) == 1


def test_user_rollover_leaves_state_unchanged_when_no_rows_are_due(
    spark, awkward_dir, home
):
    up_to_date_df = read(spark, awkward_dir, USER_STATE).filter(
        f"stamp_date = '{TODAY}'"
    )
    job = UserRollover(spark, home, up_to_date_df, SETTINGS)
    job.drain(table_location(awkward_dir, job.feed))
    assert_same_rows(job.result(), up_to_date_df)


def test_inactivity_gap_splits_sessions_and_late_event_merges_them(spark, home, feed):
    job = ListeningSessions(spark, home)
    three_days_of_plays = [
        event_row(event_id, hour=event_id / 4) for event_id in range(288)
    ]
    write_feed_file(
        feed,
        make_arrow_table(
            EVENTS,
            [*three_days_of_plays, event_row(1000, hour=72.25, event_type="skip")],
        ),
    )
    job.drain(feed)
    assert values(job.result(), "plays", "skips", "ended_on_skip") == [
        (0, 1, True),
        (288, 0, False),
    ]
    write_feed_file(
        feed,
        make_arrow_table(
            EVENTS,
            [event_row(1001, hour=72, event_type="like"), event_row(1002, hour=-0.25)],
        ),
    )
    job.drain(feed)
    assert values(job.result(), "plays", "skips", "ended_on_skip") == [(289, 1, True)]


def test_running_stream_processes_new_files(spark, home, feed):
    job = DailyCounts(spark, home)
    query = job.start(read_feed(spark, feed, EVENTS), every="100 milliseconds")
    try:
        for plays in (1, 2):
            staging_file = feed.parent / "draft.parquet"
            pq.write_table(
                make_arrow_table(EVENTS, [event_row(1), event_row(plays)]), staging_file
            )
            staging_file.rename(feed / f"{plays}.parquet")
            query.processAllAvailable()
            assert values(DailyCounts(spark, home).counts.read(), "streams_count") == [
                (plays,)
            ]
    finally:
        query.stop()
