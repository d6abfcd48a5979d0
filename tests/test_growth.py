"""Scalability tests for shuffle volume and rows per task."""

from contextlib import suppress

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from spintally.model import CHANGES, COUNTS, EVENTS, JOB_TABLES, USER_STATE, USER_TOTALS
from spintally.operators.changes import apply_changes
from spintally.operators.joins import MAX_BROADCAST_ROWS
from spintally.operators.ranking import leading_rows
from spintally.plans.catch_up import backfill_rollovers
from spintally.plans.daily import ConflictingKeysError
from spintally.plans.live import LiveState, open_increment_log, increment_counters
from spintally.queries import (
    audience,
    audits,
    maintenance,
    predictions,
    rankings,
    streams,
)
from spintally.queries.base import SETTINGS, load_tables, create_snapshot_store, read
from spintally.session import configured
from spintally.sources.buckets import BucketSpec
from spintally.sources.sizing import TASK_BYTES
from spintally.sources.tables import table_location
from spintally.streaming.counters import SlidingWeek
from tests.support import (
    make_arrow_table,
    change_row,
    days_ago,
    make_df,
    get_physical_plan,
    rows_moved,
    write_tables,
)

NUM_KEYS = 12_000


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with configured(
        spark, {MAX_BROADCAST_ROWS: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture(scope="module")
def even_dir(tmp_path_factory):
    """Write tables in small row groups, with one count row, user row and totals row for each of `NUM_KEYS` keys."""

    def make_row(table, index):
        ids = {
            "station_id": index % 4,
            "track_id": index % 200,
            "user_id": index // 200,
        }
        dates = {
            "date_type": "D",
            "startdate": days_ago(1 + index % 23),
            "stamp_date": days_ago(1),
        }
        return dict.fromkeys(table.columns, 1) | ids | dates | {"total_dislikes": 0}

    row_counts = {
        table: NUM_KEYS if "user_id" in table.key else 200 for table in JOB_TABLES
    }
    tables_dir = write_tables(tmp_path_factory.mktemp("even"), {})
    for table, num_rows in row_counts.items():
        arrow_table = make_arrow_table(
            table, (make_row(table, index) for index in range(num_rows))
        )
        pq.write_table(
            arrow_table, table_location(tables_dir, table), row_group_size=500
        )
    return tables_dir


@pytest.fixture
def user_step_shuffles(monkeypatch):
    """Return a list that records the shuffle count of each step that writes a user snapshot."""
    original_write = BucketSpec.write
    shuffle_counts = []

    def spy_write(bucket_spec, df, location):
        if "run_date=" in location:
            shuffle_counts.append(
                get_physical_plan(
                    bucket_spec.kept_in_joins(bucket_spec.arrange(df))
                ).count("Exchange")
            )
        return original_write(bucket_spec, df, location)

    monkeypatch.setattr(BucketSpec, "write", spy_write)
    return shuffle_counts


def peak_rows_per_task(spark, query, tables_dir):
    """Run the query and return the highest average number of rows read per task across its stages."""
    spark_context = spark.sparkContext._jsc.sc()
    first_stage_id = spark_context.dagScheduler().nextStageId()
    rows_per_task = []
    with configured(spark, {TASK_BYTES: "12k", "spark.sql.shuffle.partitions": "1"}):
        result_df = query(spark, tables_dir)
        assert result_df.sparkSession is spark and result_df.toArrow().num_rows
    spark_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, spark_context.dagScheduler().nextStageId()):
        # In a long-running session, skipped stages are evicted from the status store.
        with suppress(Py4JJavaError):
            stage = spark_context.statusStore().lastStageAttempt(stage_id)
            rows_per_task.append(
                (stage.inputRecords() + stage.shuffleReadRecords())
                / max(stage.numTasks(), 1)
            )
    return max(rows_per_task)


def test_leading_rows_avoids_shuffling_one_row_per_rank(spark):
    ranking_df = spark.range(1, 201).selectExpr("1 AS key", "id AS place")
    requests_df = spark.range(500).selectExpr(
        "1 AS key", "id AS asker", "160L AS depth"
    )
    with rows_moved(spark) as shuffled_rows:
        result = leading_rows(
            requests_df, ranking_df, ["key"], "depth", "place", 10
        ).toArrow()
    assert sorted(result["place"].to_pylist()) == sorted([*range(11, 161)] * 500)
    assert shuffled_rows[0] < result.num_rows / 10


def test_learned_skip_score_bounds_rows_per_task(spark, even_dir):
    assert (
        peak_rows_per_task(spark, predictions.learned_skip_score, even_dir)
        < NUM_KEYS / 2
    )


def test_stream_user_rollover_bounds_rows_per_task(spark, even_dir):
    assert (
        peak_rows_per_task(spark, streams.stream_user_rollover, even_dir) < NUM_KEYS / 2
    )


def test_large_change_batch_does_not_shuffle_unaffected_rows(spark, even_dir):
    counts_df = read(spark, even_dir, COUNTS)
    deletes = [
        change_row(1) | row.asDict() | {"change_type": "delete"}
        for row in counts_df.take(150)
    ]
    with configured(spark, {MAX_BROADCAST_ROWS: "100"}), rows_moved(
        spark
    ) as shuffled_rows:
        assert (
            apply_changes(counts_df, make_df(spark, CHANGES, deletes))
            .toArrow()
            .num_rows
            == NUM_KEYS - 150
        )
    assert shuffled_rows[0] < NUM_KEYS / 5


def test_history_backfill_bounds_rows_per_task(spark, even_dir):
    assert (
        peak_rows_per_task(spark, maintenance.track_history_backfill, even_dir)
        < NUM_KEYS / 2
    )


def test_backfill_quarantines_all_conflicting_rows_in_shared_totals(spark, even_dir):
    tables = load_tables(spark, even_dir)
    snapshots = create_snapshot_store(spark)
    row = dict.fromkeys(USER_TOTALS.columns, 1)
    totals_df = make_df(
        spark, USER_TOTALS, [row, row, row | {"current_month_plays": None}]
    )
    with pytest.raises(ConflictingKeysError):
        backfill_rollovers(
            tables.with_rows(USER_TOTALS, totals_df, "conflicting"),
            snapshots,
            SETTINGS,
            days_ago(-1),
        )
    assert snapshots.day(SETTINGS.run_date).quarantine(USER_TOTALS).count() == 3


def test_sliding_week_shuffles_each_listener_day_only_twice(spark, even_dir, home):
    job = SlidingWeek(spark, home)
    with rows_moved(spark) as shuffled_rows:
        job.apply(job.prepare(read(spark, even_dir, COUNTS)), {"stream": 1})
    track_days, track_weeks = 200 * 23, 200 * 29
    assert job.result().count() == track_weeks
    assert shuffled_rows[0] <= 3 * NUM_KEYS + 2 * track_days + track_weeks


def test_variant_parity_report_reuses_shuffles(spark, even_dir):
    with rows_moved(spark) as shuffled_rows:
        audits.variant_parity_report(spark, even_dir).collect()
    assert shuffled_rows[0] < 10 * NUM_KEYS


def test_count_profiling_bounds_rows_per_task(spark, even_dir):
    assert (
        peak_rows_per_task(spark, audits.count_quality_by_day, even_dir) < NUM_KEYS / 2
    )


def test_fatigue_curve_bounds_rows_per_task(spark, even_dir):
    assert (
        peak_rows_per_task(spark, audience.track_fatigue_curve, even_dir) < NUM_KEYS / 2
    )


def test_live_user_state_is_shuffled_once_and_stays_bucketed(
    spark, even_dir, awkward_dir, home
):
    tables = load_tables(spark, even_dir)
    increment_counters(
        open_increment_log(spark, home), read(spark, awkward_dir, EVENTS).limit(30)
    )
    with rows_moved(spark) as rollover_shuffled_rows:
        LiveState(spark, home, tables, 3).roll_over(SETTINGS)
    increment_counters(
        open_increment_log(spark, home), read(spark, awkward_dir, EVENTS).limit(60)
    )
    with rows_moved(spark) as read_shuffled_rows:
        assert (
            LiveState(spark, home, tables)
            .read(USER_STATE, SETTINGS.run_date)
            .toArrow()
            .num_rows
            >= NUM_KEYS
        )
    assert (
        rollover_shuffled_rows[0] < 10 * NUM_KEYS
        and read_shuffled_rows[0] < NUM_KEYS / 5
    )


def test_playlist_selection_bounds_rows_per_task(spark, even_dir):
    assert (
        peak_rows_per_task(spark, rankings.listener_station_playlist, even_dir)
        < NUM_KEYS / 2
    )


def test_backfill_reuses_shuffles_and_skips_them_on_restart(
    spark, even_dir, user_step_shuffles
):
    snapshots = create_snapshot_store(spark)
    backfill_rollovers(load_tables(spark, even_dir), snapshots, SETTINGS, days_ago(-1))
    with rows_moved(spark) as shuffled_rows:
        backfill_rollovers(
            load_tables(spark, even_dir), snapshots, SETTINGS, days_ago(-1)
        )
    assert user_step_shuffles == [0] * 4 and shuffled_rows[0] < 100
