"""Synthetic test tables with boundary values and low-cardinality IDs that force key collisions."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from itertools import product
from random import Random

from spintally.model import (
    CHANGES,
    COUNT_COLUMNS,
    COUNTS,
    EVENTS,
    EXPORT_LINES,
    LIFETIME_TOTALS,
    TRACK_STATE,
    TRACK_TOTALS,
    USER_STATE,
    USER_TOTALS,
    Table,
)
from tests.support import MIDNIGHT, Row, days_ago

ID_VALUES = {
    "group_id": [0, 7],
    "station_id": [-3, 5, 2**40],
    "track_id": [-1, *range(1, 13), 2**62],
    "user_id": [0, 1, 2, 5, 2**35],
}
AGES = [
    -300,
    -2,
    -1,
    0,
    1,
    2,
    5,
    6,
    7,
    8,
    9,
    14,
    15,
    28,
    29,
    30,
    31,
    32,
    38,
    39,
    40,
    41,
    58,
    59,
    64,
    65,
    95,
    96,
    125,
]
DELAYS = [
    *[timedelta(0)] * 6,
    timedelta(hours=48),
    timedelta(hours=48, microseconds=1),
    timedelta(minutes=-5),
    timedelta(minutes=-5, microseconds=-1),
    timedelta(days=9),
]
# Deliberately malformed field values.
BAD_FIELDS = [
    *[
        "",
        " ",
        "x",
        "-",
        "+1",
        "-1",
        "1.0",
        "1e3",
        "007",
        "9" * 19,
        '"5"',
        "\t5",
        "5\n",
        "５",
        "\ufeff5",
        "1,1",
    ],
    *[
        "d",
        "2024-02-30",
        "2023-02-29",
        "2024-02-29",
        "2024-3-1",
        "0000-01-01",
        "2024-03-01 00:00",
        "group_id",
    ],
]


def generate_edge_case_tables(seed: int) -> dict[Table, list[Row]]:
    generator = _RowGenerator(seed)
    return {
        COUNTS: generator.repeated(
            [generator.holed(generator.count(), COUNTS.columns) for _ in range(1100)]
        ),
        USER_STATE: generator.state(USER_STATE),
        TRACK_STATE: generator.state(TRACK_STATE),
        TRACK_TOTALS: generator.totals(TRACK_TOTALS),
        USER_TOTALS: generator.totals(USER_TOTALS),
        EVENTS: generator.repeated([generator.event(i) for i in range(900)]),
        CHANGES: generator.repeated([generator.change(i) for i in range(400)]),
        EXPORT_LINES: [generator.line(i) for i in range(400)],
    }


class _RowGenerator(Random):
    def ids(self) -> Row:
        return {name: self.choice(choices) for name, choices in ID_VALUES.items()}

    def amounts(self, columns: list[str] | tuple[str, ...]) -> Row:
        return {
            name: self.choices([0, 1, 2, 9, -1, None], [40, 30, 15, 8, 3, 4])[0]
            for name in columns
        }

    def holed(self, row: Row, nullable_columns: list[str]) -> Row:
        return row | {name: None for name in nullable_columns if self.random() < 0.02}

    def repeated(self, rows: list[Row]) -> list[Row]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def keys(self, table: Table) -> list[Row]:
        all_keys = product(*[ID_VALUES[name] for name in table.key])
        return [dict(zip(table.key, key)) for key in all_keys if self.random() < 0.93]

    def count(self) -> Row:
        start_date = (
            days_ago(self.choice(AGES)) if self.random() < 0.99 else date(1970, 1, 1)
        )
        grain = self.choices(["D", "W", "M", "d", "D ", ""], [80, 8, 6, 2, 2, 2])[0]
        return (
            self.ids()
            | {"date_type": grain, "startdate": start_date}
            | self.amounts(COUNT_COLUMNS)
        )

    def state(self, table: Table) -> list[Row]:
        stamp_dates = [None, *map(days_ago, [-1, 0, 1, 1, 1, 1, 2, 35])]
        scores = [None, -1.0, 0.0, 0.3, 0.3 + 1e-12, 0.7 - 1e-12, 1.0, 1.5]
        return [
            key
            | self.amounts([*table.counters(), *LIFETIME_TOTALS])
            | {
                "stamp_date": self.choice(stamp_dates),
                "wilson_score": self.choice(scores),
            }
            for key in self.keys(table)
        ]

    def totals(self, table: Table) -> list[Row]:
        return self.repeated(
            [key | self.amounts(table.counters()) for key in self.keys(table)]
        )

    def event(self, event_id: int) -> Row:
        midnight_offset = timedelta(
            minutes=15 * self.randint(-8, 8), microseconds=self.choice([0, 0, 0, -1])
        )
        event_time = (
            MIDNIGHT + timedelta(days=self.choice([0, 1, 1, 1, 8])) + midnight_offset
        )
        event_types = [
            "play",
            "play",
            "play",
            "skip",
            "skip",
            "like",
            "dislike",
            "share",
            "pause",
            "PLAY",
            "like ",
        ]
        row = self.ids() | {
            "event_id": event_id,
            "received_at": event_time + self.choice(DELAYS),
            "event_time": (
                event_time
                if self.random() < 0.99
                else datetime(1969, 12, 31, 23, 59, 59, 500, UTC)
            ),
            "event_type": self.choice(event_types),
            "client_info": self.choice(["", '{"platform": "télé"', "🎧" * 50]),
        }
        return self.holed(row, [*ID_VALUES, "event_time", "event_type", "client_info"])

    def change(self, change_id: int) -> Row:
        return self.count() | {
            "change_id": change_id,
            "changed_at": MIDNIGHT + timedelta(hours=self.randint(9, 11)),
            "change_type": self.choice(
                ["upsert", "upsert", "upsert", "delete", "UPSERT"]
            ),
            "track_id": self.choice([1, 2]),
            "startdate": days_ago(self.choice([6, 7, 29, 30])),
        }

    def line(self, line_id: int) -> Row:
        fields = [
            "" if value is None else str(value) for value in self.count().values()
        ]
        if self.random() < 0.5:
            fields[self.randrange(len(fields))] = self.choice(BAD_FIELDS)
        line_text = self.choice([",", ",", " , "]).join(fields) + self.choice(
            ["", "\r"]
        )
        if self.random() < 0.1:
            line_text = self.choice(
                [
                    None,
                    "",
                    " \r",
                    ",",
                    " group_id ,x",
                    "\ufeff" + ",".join(COUNTS.columns),
                ]
            )
        return {
            "line_id": line_id,
            "file_name": self.choice(["a.csv", "A.csv", "b/ü.csv"]),
            "line_text": line_text,
        }
