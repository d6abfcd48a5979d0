"""Streaming jobs that update rolling counters as count rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from spintally.functions.columns import quoted
from spintally.functions.periods import is_due_for_rollover
from spintally.model import (
    COUNTS,
    TRACK_KEY,
    USER_KEY,
    USER_STATE,
    bigint_fields,
    fields,
)
from spintally.operators.activity import get_daily_activity
from spintally.operators.joins import join_lookup
from spintally.operators.rollover import day_reset_assignments, sum_counts
from spintally.operators.trailing import aggregate_listener_days, trailing_totals
from spintally.session import rebind_to_session
from spintally.settings import RunSettings
from spintally.sources.incremental import (
    UpsertTable,
    combine_by_aggregate,
    combine_by_latest,
)
from spintally.sources.sizing import with_bounded_tasks, bounded_scan_session
from spintally.sources.stored import PartitionLayout, Progress, StoredTable, hash_layout
from spintally.streaming.job import KeyedStateJob, StreamJob

WEEK_DAYS = 7

_DAY_KEY = (*USER_KEY, "startdate")
_DAY_SCHEMA = StructType(
    bigint_fields(*USER_KEY)
    + fields(DateType(), "startdate")
    + bigint_fields("plays", "skips")
)
_WEEK_KEY = (*TRACK_KEY, "week_end")
_WEEK_SCHEMA = StructType(
    bigint_fields(*TRACK_KEY)
    + fields(DateType(), "week_end")
    + bigint_fields("week_plays", "week_skips", "week_users")
)


class UserRollover(KeyedStateJob):
    """Incrementally refreshes user rows for one run date as count rows arrive. Use a separate `home` per date.

    Runs the batch job's aggregation as a stateful stream. Each `users_df` row due for rollover seeds the state once,
    as a count row with null counts plus the columns a refresh preserves. Micro-batches never read the users table.
    """

    feed = COUNTS

    def __init__(
        self, spark: SparkSession, home: str, users_df: DataFrame, settings: RunSettings
    ) -> None:
        due_df = users_df.filter(is_due_for_rollover(settings)).drop(
            "stamp_date", *USER_STATE.counters()
        )
        seed_columns = {
            "date_type": F.lit(settings.grain),
            "startdate": F.lit(settings.run_date),
            "_due": F.lit(True),
        }
        super().__init__(spark, home, due_df.withColumns(seed_columns))
        self._settings = settings
        self._carried = [name for name in due_df.columns if name not in USER_KEY]
        self.users = UpsertTable(
            bounded_scan_session(spark),
            f"{home}/users",
            users_df.schema,
            combine_by_latest(USER_KEY),
            hash_layout(USER_KEY),
        )
        self.users.upsert(with_bounded_tasks(users_df), {USER_STATE.name: 1})

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        passthrough_aggs = [
            F.first(quoted(name), ignorenulls=True).alias(name)
            for name in self._carried
        ]
        is_refreshed = F.expr(
            "count(_due) > 0 AND count_if(_due IS NULL) > 0 AS _refreshed"
        )
        counts_df = self.with_initial(stream_df.select(*COUNTS.columns))
        refreshed_df = sum_counts(
            counts_df, self._settings, is_refreshed, *passthrough_aggs
        ).filter("_refreshed")
        return refreshed_df.withColumns(
            {
                name: F.expr(sql)
                for name, sql in day_reset_assignments(
                    USER_STATE, self._settings
                ).items()
            }
        )

    def apply(self, batch_df: DataFrame, progress: Progress) -> None:
        """Upsert full rows, so replays are safe to rewrite. Spark commits its state as the micro-batch is consumed."""
        self.users.upsert(batch_df)

    def result(self) -> DataFrame:
        return rebind_to_session(self.users.read(), self.spark)


class SlidingWeek(StreamJob):
    """Counts plays, skips and distinct listeners per station track over a seven-day window ending on each date.

    Daily activity is stored per listener. A micro-batch recomputes only the windows that contain one of its rows.
    """

    feed = COUNTS

    def __init__(self, spark: SparkSession, home: str) -> None:
        super().__init__(spark, home)
        self._days = StoredTable(
            spark, f"{home}/days", _DAY_SCHEMA, _calendar_week_layout("startdate")
        )
        self.weeks = UpsertTable(
            spark,
            f"{home}/weeks",
            _WEEK_SCHEMA,
            combine_by_latest(_WEEK_KEY),
            _calendar_week_layout("week_end"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_daily_activity(stream_df).select(*_DAY_SCHEMA.names)

    def apply(self, batch_df: DataFrame, progress: Progress) -> None:
        sum_by_day = combine_by_aggregate(_DAY_KEY, "sum({})")
        self._days.append(sum_by_day(with_bounded_tasks(batch_df)), progress)
        self._days.compact(sum_by_day)
        is_first_batch = self._days.version == 1
        self.weeks.upsert(
            (
                _aggregate_sliding_weeks(self._days.read())
                if is_first_batch
                else self._changed_weeks(batch_df)
            ),
            progress,
        )

    def result(self) -> DataFrame:
        return self.weeks.read()

    def _changed_weeks(self, batch_df: DataFrame) -> DataFrame:
        offset_days = WEEK_DAYS - 1
        dates_expr = f"explode(sequence(date_sub(startdate, {offset_days}), date_add(startdate, {offset_days}))) AS startdate"
        daily_df = self._days.read(
            self._days.partitions_of(
                batch_df.select("startdate").distinct().selectExpr(dates_expr)
            )
        )
        batch_keys_df = batch_df.select(*TRACK_KEY, "startdate").distinct()
        affected_df = join_lookup(
            daily_df,
            batch_keys_df.select(*TRACK_KEY).distinct(),
            TRACK_KEY,
            "left_semi",
        )
        week_ends_df = batch_keys_df.selectExpr(
            *TRACK_KEY,
            f"explode(sequence(startdate, date_add(startdate, {offset_days})))",
        )
        return _aggregate_sliding_weeks(affected_df).join(
            week_ends_df.toDF(*_WEEK_KEY), list(_WEEK_KEY), "left_semi"
        )


def _aggregate_sliding_weeks(daily_df: DataFrame) -> DataFrame:
    """Compute seven-day totals. Input is pre-aggregated, so one shuffle by listener serves both the sum and sort."""
    daily_df = with_bounded_tasks(daily_df).repartition(*USER_KEY)
    sum_columns = ("plays", "skips")
    totals_df = trailing_totals(
        aggregate_listener_days(daily_df, TRACK_KEY, sum_columns),
        TRACK_KEY,
        {"week": WEEK_DAYS},
        sum_columns,
    )
    return totals_df.withColumnRenamed("as_of", "week_end")


def _calendar_week_layout(date_column: str) -> PartitionLayout:
    return PartitionLayout(
        "monday", lambda: F.trunc(date_column, "week"), rebalanced=False
    )
