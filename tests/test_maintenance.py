"""Tests for how maintenance jobs modify stored tables. The query tests cover the rows they return."""

import pytest
from pyspark.sql import functions as F

from spintally.analytics.reconciliation import (
    compute_stale_play_share,
    reconcile_tracks_with_users,
)
from spintally.model import (
    CHANGES,
    COUNT_COLUMNS,
    COUNTS,
    LIFETIME_TOTALS,
    TRACK_STATE,
    USER_KEY,
    USER_STATE,
    USER_TOTALS,
)
from spintally.operators.rebuilds import is_compactable, user_totals_from_counts
from spintally.operators.rollover import refresh_users, sum_counts
from spintally.plans import maintenance
from spintally.queries.base import SETTINGS, Workspace, read
from spintally.sources.stored import StoredTable
from tests.support import TODAY, assert_same_rows, days_ago, values


@pytest.fixture
def counts(spark, awkward_dir):
    return read(spark, awkward_dir, COUNTS)


@pytest.fixture
def users(spark, awkward_dir):
    return Workspace(spark, awkward_dir).updatable(USER_STATE)


def test_restatement_updates_only_week_and_month_counters_of_affected_rows(
    spark, awkward_dir, users, counts
):
    before_df = users.read()
    key = list(USER_KEY)
    counters = USER_STATE.counters("week", "month")
    restated_df = maintenance.restate_late_changes(
        users, counts, read(spark, awkward_dir, CHANGES), SETTINGS
    )
    after_df = users.read()
    assert_same_rows(after_df.drop(*counters), before_df.drop(*counters))
    assert_same_rows(
        after_df.join(restated_df, key, "left_anti"),
        before_df.join(restated_df, key, "left_anti"),
    )
    assert_same_rows(
        after_df.join(restated_df, key, "left_semi")[key + counters],
        restated_df[key + counters],
    )


def test_insert_missing_user_rows_preserves_existing_rows_and_is_idempotent(
    users, counts
):
    before_df = users.read()
    inserted_df = maintenance.insert_missing_user_rows(users, counts, SETTINGS)
    assert maintenance.insert_missing_user_rows(users, counts, SETTINGS).isEmpty()
    assert_same_rows(users.read(), before_df.union(inserted_df))


def test_insert_missing_track_rows_leaves_no_orphaned_user_rows(spark, awkward_dir):
    users_df = read(spark, awkward_dir, USER_STATE)
    tracks = Workspace(spark, awkward_dir).updatable(TRACK_STATE)
    before_df = tracks.read()
    inserted_df = maintenance.insert_missing_track_rows(tracks, users_df, SETTINGS)
    assert maintenance.insert_missing_track_rows(tracks, users_df, SETTINGS).isEmpty()
    assert_same_rows(tracks.read(), before_df.union(inserted_df))
    assert (
        reconcile_tracks_with_users(tracks.read(), users_df)
        .filter("finding = 'no_track_row'")
        .isEmpty()
    )


def test_repair_stuck_rows_clears_stale_plays_and_preserves_totals_scores_and_other_rows(
    users, counts
):
    before_df, key = users.read(), list(USER_KEY)
    repaired_df = maintenance.repair_stuck_rows(users, counts, SETTINGS)
    after_df = users.read()
    preserved_cols = [*key, *LIFETIME_TOTALS, "wilson_score"]
    assert set(values(repaired_df, "reason")) == {("frozen",), ("no_stamp",)}
    assert_same_rows(after_df[preserved_cols], before_df[preserved_cols])
    assert_same_rows(
        after_df.join(repaired_df, key, "left_anti"),
        before_df.join(repaired_df, key, "left_anti"),
    )
    non_future_df = after_df.filter(
        F.col("stamp_date").isNull() | (F.col("stamp_date") <= TODAY)
    )
    assert compute_stale_play_share(
        refresh_users(non_future_df, counts, SETTINGS).rows(), SETTINGS
    ).isEmpty()
    assert maintenance.repair_stuck_rows(users, counts, SETTINGS).isEmpty()


def test_compaction_preserves_totals_and_rollover_sums_and_is_idempotent(
    spark, awkward_dir, counts
):
    table = Workspace(spark, awkward_dir).updatable(COUNTS)
    monthly_df = maintenance.compact_months(table, SETTINGS)
    compacted_df = table.read()
    sum_exprs = [F.sum(name) for name in COUNT_COLUMNS]
    assert compacted_df.filter(is_compactable(SETTINGS)).isEmpty()
    assert compacted_df.count() == counts.count() - sum(
        row.rows_replaced - 1 for row in monthly_df.collect()
    )
    assert_same_rows(compacted_df.agg(*sum_exprs), counts.agg(*sum_exprs))
    assert_same_rows(sum_counts(compacted_df, SETTINGS), sum_counts(counts, SETTINGS))
    version = table.version
    assert maintenance.compact_months(table, SETTINGS).isEmpty()
    assert table.version == version


def test_refresh_totals_writes_one_row_per_key_and_is_idempotent(
    spark, awkward_dir, counts
):
    totals = Workspace(spark, awkward_dir).updatable(USER_TOTALS)
    recomputed_df = user_totals_from_counts(counts, SETTINGS)
    outcomes_df = maintenance.refresh_totals(totals, recomputed_df, USER_TOTALS)
    assert_same_rows(totals.read(), outcomes_df.drop("outcome"))
    assert set(
        values(
            maintenance.refresh_totals(totals, recomputed_df, USER_TOTALS), "outcome"
        )
    ) == {("unchanged",)}


def test_correct_lifetime_totals_updates_only_total_columns(spark, awkward_dir, counts):
    tracks = Workspace(spark, awkward_dir).updatable(TRACK_STATE)
    before_df = tracks.read()
    key_and_total_cols = [*TRACK_STATE.key, *LIFETIME_TOTALS]
    corrected_df = maintenance.correct_lifetime_totals(tracks, counts, TRACK_STATE)
    assert_same_rows(
        tracks.read().drop(*LIFETIME_TOTALS), before_df.drop(*LIFETIME_TOTALS)
    )
    assert_same_rows(
        tracks.read()[key_and_total_cols], corrected_df[key_and_total_cols]
    )


def test_backfill_rerun_overwrites_only_target_date_even_with_empty_input(
    spark, home, counts
):
    history = maintenance.open_history_table(spark, home)
    before_df = maintenance.backfill_history(history, counts, days_ago(2), SETTINGS)
    maintenance.backfill_history(history, counts, days_ago(1), SETTINGS.on(days_ago(1)))
    assert_same_rows(history.read(), before_df)
    maintenance.backfill_history(history, counts.limit(0), TODAY, SETTINGS)
    assert_same_rows(history.read(), before_df.filter(F.col("as_of") < TODAY))
