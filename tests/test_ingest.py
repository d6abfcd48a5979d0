"""Tests for ingesting files, events and changes, including duplicate deliveries and interrupted jobs."""

from datetime import date

import pytest

from spintally.model import CHANGES, COUNTS, EVENTS, EXPORT_LINES
from spintally.operators.count_lines import parse_lines
from spintally.plans.ingest import (
    ChangeIngestor,
    EventIngestor,
    LineIngestor,
    add_events,
)
from spintally.queries.base import read
from spintally.queries.ingest import count_changes_merge
from spintally.sources.stored import open_counts_table
from tests.support import (
    TODAY,
    SimulatedCrash,
    change_row,
    count_row,
    days_ago,
    event_row,
    make_df,
    outage_at_commit,
    values,
    write_tables,
)

# Synthetic input lines, most of them deliberately malformed.
LINE_VALIDATION_CASES = {
    None: "skipped",
    " \r": "skipped",
    " group_id ,anything": "skipped",
    "\ufeffgroup_id,2,3,4,D,2024-03-01,,,,,": "bad_id",
    ",": "field_count",
    "1,2,3,4,D,2024-03-01,1,1,1,1,1,": "field_count",
    "x," * 20_000: "field_count",
    '1,2,3,"4",d,never,x,,,,': "bad_id",
    "1,2,3,-4,D,2024-03-01,,,,,": "bad_id",
    "1,2,3,1234567890123456789,D,2024-03-01,,,,,": "bad_id",
    "1,2,3,４,D,2024-03-01,,,,,": "bad_id",
    "1,2,3,4,d,never,x,,,,": "bad_date_type",
    "1,2,3,4,D,2023-02-29,x,,,,": "bad_date",
    "1,2,3,4,D,2024-3-1,,,,,": "bad_date",
    "1,2,3,4,D,0000-01-01,,,,,": "bad_date",
    "1,2,3,4,D,2024-03-01,-,,,,": "bad_count",
    "1,2,3,4,D,2024-03-01,+1,,,,": "bad_count",
    "1,2,3,4,D,2024-03-01,,,,,1\n": "bad_count",
    "1,2,3,4,D,2024-03-01,\t1,,,,": "bad_count",
    " 007 ,2,3,999999999999999999,W,2024-02-29,-0, -12 ,,,\r": "loaded",
}


def line_rows(*lines):
    return [
        {"line_id": line_id, "file_name": "a.csv", "line_text": line}
        for line_id, line in enumerate(lines)
    ]


def test_parse_lines_reports_first_validation_error(spark):
    parsed_df = parse_lines(
        make_df(spark, EXPORT_LINES, line_rows(*LINE_VALIDATION_CASES))
    )
    assert dict(values(parsed_df, "line_text", "verdict")) == LINE_VALIDATION_CASES
    assert values(parsed_df.filter("group_id IS NOT NULL"), *COUNTS.columns) == [
        (7, 2, 3, 10**18 - 1, "W", date(2024, 2, 29), 0, -12, None, None, None)
    ]


def test_min_and_max_dates_can_be_stored(spark, home):
    ingestor = LineIngestor(spark, home)
    ingestor.admit(
        make_df(
            spark,
            EXPORT_LINES,
            line_rows("1,2,3,4,D,0001-01-01,,,,,", "1,2,3,4,D,9999-12-31,,,,,"),
        )
    )
    assert values(ingestor.loaded.read(), "startdate") == [(date.min,), (date.max,)]


@pytest.mark.parametrize("order", [1, -1], ids=["in order", "late"])
def test_change_merge_is_independent_of_batch_order(spark, tmp_path, home, order):
    morning = [
        change_row(1, hour=10, streams_count=1),
        change_row(2, hour=10, age=2, streams_count=2),
    ]
    afternoon = [
        change_row(3, hour=15) | {"change_type": "delete"},
        change_row(4, hour=15, age=2, streams_count=4),
    ]
    for batch_id, batch in enumerate([morning, afternoon][::order]):
        merged_df = count_changes_merge(
            spark, write_tables(tmp_path / str(batch_id), {CHANGES: batch}), home
        )
    assert values(merged_df, "startdate", "streams_count") == [(days_ago(2), 4)]


def test_resolving_new_changes_reads_only_affected_date_partitions(spark, home):
    ingestor = ChangeIngestor(spark, home)
    ingestor.admit(
        make_df(spark, CHANGES, [change_row(age, age=age) for age in range(1, 6)])
    )
    position = ingestor.log.position
    ingestor.admit(make_df(spark, CHANGES, [change_row(9, hour=13, age=2)]))
    latest_changes_df, affected_dates = ingestor.deciding_since(position)
    assert values(latest_changes_df, "change_id") == [(9,)] and affected_dates == {
        str(days_ago(2))
    }
    assert all(
        f"startdate={days_ago(2)}" in file for file in latest_changes_df.inputFiles()
    )


@pytest.mark.parametrize("failing_commit", [1, 2, 3])
def test_events_are_counted_exactly_once_after_crash_at_any_commit(
    spark, home, failing_commit
):
    today_rows = [
        count_row(0, streams_count=2),
        count_row(0, streams_count=None),
        count_row(0, date_type="W"),
    ]
    open_counts_table(spark, f"{home}/counts").append(
        make_df(spark, COUNTS, [*today_rows, count_row(3)])
    )
    events_df = make_df(
        spark,
        EVENTS,
        [event_row(1), event_row(1), event_row(2, hour=-1), event_row(3, user_id=None)],
    )

    def ingest_events():
        add_events(
            open_counts_table(spark, f"{home}/counts"),
            EventIngestor(spark, f"{home}/events"),
            events_df,
        )

    with outage_at_commit(failing_commit), pytest.raises(SimulatedCrash):
        ingest_events()
    ingest_events()
    ingest_events()
    assert values(
        open_counts_table(spark, f"{home}/counts").read(),
        "startdate",
        "date_type",
        "streams_count",
    ) == [
        (days_ago(3), "D", 0),
        (days_ago(1), "D", 1),
        (TODAY, "D", 3),
        (TODAY, "W", 0),
    ]
    quarantine_df = EventIngestor(spark, f"{home}/events").quarantine.read()
    assert values(quarantine_df, "event_id", "reason") == [(3, "missing_field")]
