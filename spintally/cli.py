"""Command-line interface. Exit codes: 0 on success, 1 if a step failed, 2 on a usage error, 3 if a run was refused."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from spintally.model import (
    ALL_TABLES,
    JOB_TABLES,
    STATE_TABLES,
    TRACK_STATE,
    TRACK_TOTALS,
    USER_KEY,
    USER_STATE,
)
from spintally.plans.catch_up import backfill_rollovers, write_changeset
from spintally.plans.daily import ConflictingKeysError, run_rollover
from spintally.plans.in_place import (
    roll_over_catalog,
    roll_over_database,
    zero_fill_database,
)
from spintally.plans.live import LiveState
from spintally.plans.nightly import NightlyJob
from spintally.plans.zero_fill import run_zero_fill
from spintally.queries.index import QUERIES
from spintally.session import build_session
from spintally.settings import RunSettings
from spintally.sources.database import Database
from spintally.sources.outputs import ForeignOutputError
from spintally.sources.snapshots import RunDay, SnapshotStore
from spintally.sources.stored import StoredTable
from spintally.sources.tables import Tables, table_location, parquet_tables
from spintally.streaming.counters import SlidingWeek, UserRollover
from spintally.streaming.feeds import (
    CountFilesLoader,
    DailyCounts,
    EventRouter,
    LatestChanges,
)
from spintally.streaming.job import StreamJob, read_feed
from spintally.streaming.listening import (
    ListeningSessions,
    LiveWriter,
    TrackLiveScores,
    UserLiveCounters,
)

log = logging.getLogger(__name__)

OK, STEP_FAILED, REFUSED = 0, 1, 3

# Maps each streaming job name to its class and a factory for the constructor arguments after the session and home.
_STREAM_JOBS: dict[
    str, tuple[type[StreamJob], Callable[[Tables, RunSettings], tuple]]
] = {
    "daily-counts": (DailyCounts, lambda tables, settings: ()),
    "event-routing": (EventRouter, lambda tables, settings: ()),
    "count-files": (CountFilesLoader, lambda tables, settings: ()),
    "latest-changes": (LatestChanges, lambda tables, settings: ()),
    "sliding-week": (SlidingWeek, lambda tables, settings: ()),
    "sessions": (ListeningSessions, lambda tables, settings: ()),
    "live-writer": (LiveWriter, lambda tables, settings: ()),
    "user-rollover": (
        UserRollover,
        lambda tables, settings: (tables.read(USER_STATE), settings),
    ),
    "live-counters": (
        UserLiveCounters,
        lambda tables, settings: (tables.read(USER_STATE), settings.run_date),
    ),
    "live-scores": (
        TrackLiveScores,
        lambda tables, settings: (
            tables.read(TRACK_STATE),
            tables.read(TRACK_TOTALS),
            settings.z,
        ),
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a Spark session if none is provided."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = RunSettings(
            **{field.name: getattr(args, field.name) for field in fields(RunSettings)}
        )
    except ValueError as error:
        parser.error(str(error))
    if (
        args.command is _run_query
        and args.home
        and not _accepts_option(args.name, "home")
    ):
        parser.error(f"{args.name} keeps no tables in a home")
    if args.command is _run_database_rollover and args.only_changed and args.zero_fill:
        parser.error("--only-changed does not go with --zero-fill")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        run_days = args.command(spark or build_session(), args, settings)
    except (ConflictingKeysError, ForeignOutputError) as error:
        log.error("refused: %s", error)
        return REFUSED
    return OK if all(run_day.succeeded for run_day in run_days or ()) else STEP_FAILED


def _run_rollover(
    spark: SparkSession, args: Namespace, settings: RunSettings
) -> list[RunDay]:
    """Run the daily job on Parquet tables and publish dated snapshots."""
    snapshots = _snapshots(spark, args)
    tables = _with_snapshot_state(_tables(spark, args), snapshots, args)
    if args.until:
        run_days = list(
            backfill_rollovers(tables, snapshots, settings, args.until).values()
        )
    else:
        run_days = [run_rollover(tables, snapshots, settings)]
    if args.keep and all(run_day.succeeded for run_day in run_days):
        _print_folders(snapshots.expire(args.keep))
    return run_days


def _run_zero_fill(spark: SparkSession, args: Namespace, settings: RunSettings) -> None:
    """Run the zero-fill variant on Parquet tables and overwrite two plain Parquet folders."""
    run_zero_fill(_tables(spark, args), args.output, settings)


def _run_nightly(
    spark: SparkSession, args: Namespace, settings: RunSettings
) -> list[RunDay]:
    """Ingest the three feeds, insert missing state rows and run the daily job."""
    job = NightlyJob(spark, args.output, args.user_buckets)
    return [
        job.run(
            _with_snapshot_state(_tables(spark, args), job.snapshots, args), settings
        )
    ]


def _run_live_rollover(
    spark: SparkSession, args: Namespace, settings: RunSettings
) -> list[RunDay]:
    """Run the daily job alongside the live-writer stream that shares its output folder."""
    return [
        LiveState(
            spark, args.output, _tables(spark, args), args.user_buckets
        ).roll_over(settings)
    ]


def _run_database_rollover(
    spark: SparkSession, args: Namespace, settings: RunSettings
) -> list[RunDay] | None:
    """Run the daily job on a SQL database and write the results back."""
    database = _connect_database(spark, args)
    if args.zero_fill:
        return zero_fill_database(database, _resolve_table_names(args), settings)
    return [
        roll_over_database(
            database,
            _resolve_table_names(args),
            _snapshots(spark, args),
            settings,
            args.only_changed,
        )
    ]


def _run_catalog_rollover(
    spark: SparkSession, args: Namespace, settings: RunSettings
) -> list[RunDay]:
    """Run the daily job on catalog tables, preserving their names."""
    return [
        roll_over_catalog(_resolve_table_names(args), _snapshots(spark, args), settings)
    ]


def _print_status(
    spark: SparkSession, args: Namespace, settings: RunSettings
) -> list[RunDay]:
    """Print the status and snapshot locations of the run date's latest run as JSON."""
    run_day = SnapshotStore(spark, args.snapshots).day(settings.run_date)
    locations = (
        {table.name: run_day.location_of(table) for table in STATE_TABLES}
        if run_day.is_published
        else {}
    )
    print(
        json.dumps(
            {"state": run_day.state, "steps": run_day.steps, "snapshots": locations},
            indent=2,
        )
    )
    return [run_day]


def _expire_snapshots(
    spark: SparkSession, args: Namespace, settings: RunSettings
) -> None:
    """Expire old run dates or stored table versions, and print the folders that are no longer needed."""
    _print_folders(
        (
            StoredTable.at(spark, args.folder) or SnapshotStore(spark, args.folder)
        ).expire(args.keep)
    )


def _print_folders(locations: Sequence[str]) -> None:
    for location in locations:
        print(location)


def _export_changes(
    spark: SparkSession, args: Namespace, settings: RunSettings
) -> None:
    """Export the state rows that changed since the previous day; with --url, also upsert them into a database."""
    snapshots = SnapshotStore(spark, args.snapshots)
    old = snapshots.day(settings.days_back(1))
    new = snapshots.day(settings.run_date)
    changesets = {
        table: write_changeset(old, new, table, table_location(args.output, table))
        for table in STATE_TABLES
    }
    if args.url:
        _connect_database(spark, args).upsert(
            {
                _resolve_table_names(args)[table.name]: df
                for table, df in changesets.items()
            }
        )


def _run_stream(spark: SparkSession, args: Namespace, settings: RunSettings) -> None:
    """Run a streaming job on its feed files, resuming from the last checkpoint."""
    job_class, get_extra_args = _STREAM_JOBS[args.job]
    tables = _tables(spark, args)
    feed_df = read_feed(
        spark, tables.origin(job_class.feed), job_class.feed, args.files_per_batch
    )
    job = job_class(spark, args.output, *get_extra_args(tables, settings))
    job.start(feed_df, args.every).awaitTermination()
    if args.export:
        job.result().write.parquet(args.export)


def _run_query(spark: SparkSession, args: Namespace, settings: RunSettings) -> None:
    """Run a named query, and show or save its result."""
    options = {"settings": settings, "home": args.home}
    query_kwargs = {
        name: value
        for name, value in options.items()
        if _accepts_option(args.name, name)
    }
    result_df = QUERIES[args.name](spark, _tables(spark, args), **query_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _accepts_option(query_name: str, option: str) -> bool:
    return option in inspect.signature(QUERIES[query_name]).parameters


def _tables(spark: SparkSession, args: Namespace) -> Tables:
    default_locations = (
        {table.name: table_location(args.tables, table) for table in ALL_TABLES}
        if args.tables
        else {}
    )
    return parquet_tables(spark, default_locations | dict(args.table))


def _connect_database(spark: SparkSession, args: Namespace) -> Database:
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    return Database(spark, args.url, properties, args.connections, args.indexed_id)


def _snapshots(spark: SparkSession, args: Namespace) -> SnapshotStore:
    return SnapshotStore(spark, args.output, args.user_buckets)


def _with_snapshot_state(
    tables: Tables, snapshots: SnapshotStore, args: Namespace
) -> Tables:
    return (
        tables | snapshots.day(args.state_from).tables() if args.state_from else tables
    )


def _resolve_table_names(args: Namespace) -> dict[str, str]:
    return {table.name: table.name for table in JOB_TABLES} | dict(args.table)


def _parse_table_mapping(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    valid_names = [table.name for table in ALL_TABLES]
    if name not in valid_names or not location:
        raise ArgumentTypeError(
            f"expected NAME=PLACE, where NAME is one of {', '.join(valid_names)}"
        )
    return name, location


def _parse_count(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError("expected a whole number above 0")
    return int(text)


def _build_connection_parser(required: bool) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("--url", required=required, help="JDBC address")
    parser.add_argument(
        "--properties",
        type=Path,
        metavar="FILE",
        help="JSON with user, password and the like",
    )
    parser.add_argument(
        "--connections",
        type=_parse_count,
        default=8,
        help="per table (default: %(default)s)",
    )
    parser.add_argument(
        "--indexed-id",
        choices=USER_KEY,
        help="read by ranges of this id, which leads an index",
    )
    return parser


def _build_parser() -> ArgumentParser:
    defaults = RunSettings()
    run_opts = ArgumentParser(add_help=False)
    run_opts.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=defaults.run_date,
        help="default: today in UTC",
    )
    run_opts.add_argument(
        "--grain",
        default=defaults.grain,
        help="date_type of the counts to sum (default: %(default)s)",
    )
    run_opts.add_argument(
        "--week-days", type=int, default=defaults.week_days, help="default: %(default)s"
    )
    run_opts.add_argument(
        "--month-days",
        type=int,
        default=defaults.month_days,
        help="default: %(default)s",
    )
    run_opts.add_argument(
        "--lookback-days",
        type=int,
        default=defaults.lookback_days,
        help="default: %(default)s",
    )
    run_opts.add_argument(
        "--z",
        type=float,
        default=defaults.z,
        help="the scores' normal quantile (default: %(default)s)",
    )

    table_opts = ArgumentParser(add_help=False)
    table_opts.add_argument(
        "--table",
        type=_parse_table_mapping,
        action="append",
        default=[],
        metavar="NAME=PLACE",
        help="where one table is",
    )
    input_opts = ArgumentParser(add_help=False, parents=[table_opts])
    input_opts.add_argument(
        "--tables",
        metavar="FOLDER",
        help="folder with <name>.parquet for the other tables",
    )
    output_opts = ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="where the job keeps what it writes",
    )
    bucket_opts = ArgumentParser(add_help=False)
    bucket_opts.add_argument(
        "--user-buckets",
        type=_parse_count,
        metavar="N",
        help="keep the user rows in N buckets, which saves shuffling them",
    )
    snapshot_opts = ArgumentParser(add_help=False)
    snapshot_opts.add_argument(
        "--snapshots",
        required=True,
        metavar="FOLDER",
        help="where the daily job has published",
    )
    state_opts = ArgumentParser(add_help=False)
    state_opts.add_argument(
        "--state-from",
        type=date.fromisoformat,
        metavar="DATE",
        help="start from that date's snapshots in the output",
    )

    parser = ArgumentParser(prog="spintally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[..., object], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[*parents, run_opts],
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        return subparser

    rollover_parser = add_command(
        "rollover", _run_rollover, input_opts, output_opts, bucket_opts, state_opts
    )
    rollover_parser.add_argument(
        "--until", type=date.fromisoformat, metavar="DATE", help="catch up to this date"
    )
    rollover_parser.add_argument(
        "--keep",
        type=_parse_count,
        metavar="N",
        help="afterwards, expire all but the last N run dates",
    )
    add_command("zero-fill", _run_zero_fill, input_opts, output_opts)
    add_command(
        "nightly", _run_nightly, input_opts, output_opts, bucket_opts, state_opts
    )
    add_command(
        "live-rollover", _run_live_rollover, input_opts, output_opts, bucket_opts
    )
    add_command("catalog", _run_catalog_rollover, table_opts, output_opts, bucket_opts)
    add_command("status", _print_status, snapshot_opts)
    add_command(
        "changes",
        _export_changes,
        snapshot_opts,
        output_opts,
        table_opts,
        _build_connection_parser(required=False),
    )

    expire_parser = add_command("expire", _expire_snapshots)
    expire_parser.add_argument("folder", help="a snapshot store or a stored table")
    expire_parser.add_argument(
        "--keep",
        type=_parse_count,
        required=True,
        metavar="N",
        help="run dates or versions to keep",
    )

    database_parser = add_command(
        "database",
        _run_database_rollover,
        table_opts,
        bucket_opts,
        _build_connection_parser(required=True),
    )
    variant_group = database_parser.add_mutually_exclusive_group(required=True)
    variant_group.add_argument(
        "--output", metavar="FOLDER", help="where the snapshots are kept"
    )
    variant_group.add_argument(
        "--zero-fill",
        action="store_true",
        help="run the zero-filling form, which keeps none",
    )
    database_parser.add_argument(
        "--only-changed",
        action="store_true",
        help="write back just the rows that differ",
    )

    stream_parser = add_command("stream", _run_stream, input_opts, output_opts)
    stream_parser.add_argument("job", choices=_STREAM_JOBS)
    stream_parser.add_argument("--files-per-batch", type=_parse_count)
    mode_group = stream_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes' or so",
    )
    mode_group.add_argument(
        "--export",
        metavar="FOLDER",
        help="new Parquet folder for the job's table, once caught up",
    )

    query_parser = add_command("query", _run_query, input_opts)
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in QUERIES.items()
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    query_parser.add_argument(
        "--home",
        metavar="FOLDER",
        help="keep the tables that the query updates here, not in scratch",
    )
    query_parser.add_argument(
        "--output", metavar="FOLDER", help="new Parquet folder for the result"
    )
    return parser
