"""Test schema validation, stored tables and scratch space."""

from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from spintally.model import COUNT_KEY, COUNTS, EVENTS
from spintally.plans.ingest import BY_ARRIVAL
from spintally.sources import stored
from spintally.sources.folders import ConcurrentWriteError, Folder, Journal
from spintally.sources.incremental import (
    DeduplicatedLog,
    UpsertTable,
    combine_by_aggregate,
    combine_by_latest,
)
from spintally.sources.schemas import SchemaMismatchError, conform_to_schema
from spintally.sources.scratch import create_scratch_folder
from spintally.sources.stored import BY_STARTDATE, open_counts_table
from spintally.sources.tables import parquet_tables
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    count_row,
    days_ago,
    event_row,
    make_df,
    outage_at_commit,
    values,
)


def make_counts_df(spark, *ages_and_plays):
    return make_df(
        spark,
        COUNTS,
        [count_row(age, streams_count=count) for age, count in ages_and_plays],
    )


def test_conform_to_schema_upcasts_numeric_types_and_rejects_mismatches(spark):
    df = make_counts_df(spark, (1, 5))
    compatible_df = df.withColumn(
        "STREAMS_COUNT", F.col("streams_count").cast("smallint")
    ).withColumn("note", F.lit(1))
    assert_same_rows(
        conform_to_schema(
            compatible_df.select(*reversed(compatible_df.columns)), COUNTS
        ),
        df,
    )
    with pytest.raises(
        SchemaMismatchError,
        match="user_id is missing; column startdate is string, not date",
    ):
        conform_to_schema(
            df.drop("user_id").withColumn("startdate", F.lit("2024-01-01")), COUNTS
        )
    with pytest.raises(SchemaMismatchError, match="likes_count is double"):
        conform_to_schema(df.withColumn("likes_count", F.lit(1.5)), COUNTS)


def test_timestamp_ntz_is_interpreted_as_utc(spark):
    timestamp_ntz = F.lit("2024-04-07 02:30:00.000001").cast("timestamp_ntz")
    events_df = conform_to_schema(
        make_df(spark, EVENTS, [event_row(1)]).withColumn("event_time", timestamp_ntz),
        EVENTS,
    )
    assert events_df.toArrow()["event_time"].to_pylist() == [
        datetime(2024, 4, 7, 2, 30, 0, 1, UTC)
    ]


def test_parquet_tables_reads_only_current_snapshot_of_stored_table(spark, home):
    for count in (1, 2):
        open_counts_table(spark, home).overwrite(make_counts_df(spark, (1, count)))
    assert_same_rows(
        parquet_tables(spark, {COUNTS.name: home}).read(COUNTS),
        make_counts_df(spark, (1, 2)),
    )


def test_unknown_table_name_is_rejected(spark):
    with pytest.raises(ValueError, match="track_roling"):
        parquet_tables(spark, {"track_roling": "anywhere"})


def test_partition_overwrite_replaces_only_matching_dates(spark, home):
    table = open_counts_table(spark, home)
    null_date_df = make_df(spark, COUNTS, [count_row(startdate=None, streams_count=9)])
    table.overwrite_partitions(
        make_counts_df(spark, (1, 1), (1, 1), (2, 2)).union(null_date_df)
    )
    table.overwrite_partitions(make_counts_df(spark, (1, 5)))
    reopened = open_counts_table(spark, home)
    assert values(reopened.read(), "startdate", "streams_count") == [
        (None, 9),
        (days_ago(2), 2),
        (days_ago(1), 5),
    ]
    assert_same_rows(reopened.read(reopened.partitions_of(null_date_df)), null_date_df)
    assert [
        Path(file).parent.name for file in reopened.read([days_ago(2)]).inputFiles()
    ] == ["startdate=2024-03-03"]


def test_commits_are_atomic_and_reads_are_snapshot_isolated(spark, home):
    table = open_counts_table(spark, home)
    table.append(make_counts_df(spark, (1, 1), (2, 2)))
    snapshot_df = open_counts_table(spark, home).read()
    doubled_df = table.read().withColumn("streams_count", F.col("streams_count") * 2)
    with outage_at_commit(1), pytest.raises(SimulatedCrash):
        table.overwrite(doubled_df)
    assert values(open_counts_table(spark, home).read(), "streams_count") == [
        (1,),
        (2,),
    ]
    table.overwrite(doubled_df)
    assert values(open_counts_table(spark, home).read(), "streams_count") == [
        (2,),
        (4,),
    ]
    assert values(snapshot_df, "streams_count") == [(1,), (2,)]


def test_second_concurrent_writer_is_rejected(spark, home):
    first_writer = open_counts_table(spark, home)
    second_writer = open_counts_table(spark, home)
    first_writer.append(make_counts_df(spark, (1, 1)))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(make_counts_df(spark, (1, 2)))
    assert values(open_counts_table(spark, home).read(), "streams_count") == [(1,)]


def test_replayed_batch_is_skipped(spark, home):
    for batch_id in (1, 1, 2, 1):
        open_counts_table(spark, home).append(
            make_counts_df(spark, (1, batch_id)), {"feed": batch_id}
        )
    assert values(open_counts_table(spark, home).read(), "streams_count") == [
        (1,),
        (2,),
    ]


def test_journal_loads_latest_record(spark, home):
    for number in range(1, 20):
        Journal(spark, home).add(number=number)
        assert Journal(spark, home).current == {"number": number}


def test_log_deduplicates_by_id_and_preserves_offsets_after_compaction(
    spark, home, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_WRITES_PER_PARTITION", 2)
    log = DeduplicatedLog(spark, home, EVENTS.schema, "event_id", BY_ARRIVAL)
    offsets = []
    for event_ids in ([1, 1, 2], [2, 3], [3], [1, 4]):
        log.admit(make_df(spark, EVENTS, map(event_row, event_ids)))
        offsets.append(log.position)
    assert offsets[1] == offsets[2]
    assert set(log.stored.writes_per_partition().values()) == {1}
    assert values(log.read(), "event_id") == [(1,), (2,), (3,), (4,)]
    assert values(log.since(offsets[0]), "event_id") == [(3,), (4,)]
    assert values(log.since(offsets[3]), "event_id") == []


@pytest.mark.parametrize(
    ("combine", "expected"),
    [
        (combine_by_aggregate(COUNT_KEY, "sum({})"), [5, 5, 7, 8]),
        (combine_by_latest(COUNT_KEY), [5, None, 2, 1]),
    ],
    ids=["sum", "latest"],
)
def test_compaction_preserves_upsert_results(
    spark, home, monkeypatch, combine, expected
):
    monkeypatch.setattr(stored, "MAX_WRITES_PER_PARTITION", 2)
    table = UpsertTable(spark, home, COUNTS.schema, combine, BY_STARTDATE)
    for count, expected_count in zip([5, None, 2, 1], expected):
        table.upsert(make_counts_df(spark, (1, count)))
        assert values(table.read(), "streams_count") == [(expected_count,)]
    assert set(table.stored.writes_per_partition().values()) == {2}


def test_folder_deletes_only_paths_it_reserved(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    reserved_name = folder.reserve("own")
    for name in (reserved_name, "foreign"):
        (tmp_path / name).mkdir()
        folder.discard(name)
    assert [path.name for path in tmp_path.iterdir()] == ["foreign"]


def test_scratch_folder_is_created_in_shared_checkpoint_dir(spark):
    folder = Path(urlparse(create_scratch_folder(spark, "any")).path)
    assert folder.is_dir() and folder.parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "any")
