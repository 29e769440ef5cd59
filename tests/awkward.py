"""Generate small random tracker tables from the edge-case values most likely to break a report.

All data is synthetic, including the deliberately malformed text.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    MapType,
    TimestampNTZType,
)

from tallyboard.workitem import FIELD_TYPES, REQUIRED_FIELDS, WORKITEM_SCHEMA
from tests.helpers import RAW_ENTRY_SCHEMA, UPDATE_SCHEMA, moment, write_parquet_file

TABLE_SCHEMAS = {
    "workitem": WORKITEM_SCHEMA,
    "workitem_updates": UPDATE_SCHEMA,
    "workitem_archive": UPDATE_SCHEMA,
    "workitem_summary": (
        "id string, tenantid string, projectid string, stage string, assignee string"
    ),
    "workitem_intake": RAW_ENTRY_SCHEMA,
    "tenants": "tenantid string, tenant_name string, plan_name string, time_zone string",
    "employees": "login string, employee_name string, manager_id long",
    "managers": (
        "id long, manager_name string, department string, reports_to long, "
        "recorded_at timestamp_ntz"
    ),
    "employee_output": (
        "output_id long, id long, login string, work_date string, hours_worked double"
    ),
    "manager_ranks": "id long, rank_no long",
    "rank_levels": "rank_no long, rank_title string",
    "rank_awards": "rank_no long, award_name string",
}

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
NAMES = ["", "ann", "Ann", "ann ", "bo", "é", "é", "Ｚ", "\U0001f600"]
TEXTS = [None, *NAMES, 'a "b"\\\t\n/', "null", "x" * 40_000]
ITEMS = [*["28"] * 20, "028", "28 ", *NAMES, *map(str, range(30, 60))]
STAGES = [None, "", "Done", "Done", "Done", "done", "Done ", "Doing", "To-Do"]
STATUSES = [
    None,
    "",
    "In-Progress",
    "In-Progress",
    "In-Progress",
    "In\u2011Progress",
    "Open",
]
AMOUNTS = [
    *[None, 0.0, -0.0, 0.25, 0.5, 3.0, 8.0, -1.0, 9999.0] * 9,
    float("nan"),
    float("inf"),
]
NUMBERS = [None, -1, 0, 7, 7, 7, 7, *range(1, 12), 2**62, 2**62 + 1]
ZONES = ["Australia/Sydney", "Asia/Kathmandu", "Mars/Olympus", "+05:00", "EST", None]
MAPS = [
    None,
    {},
    {"a": None},
    {"a": ""},
    {"a": "1", "b": "2"},
    {"b": "2", "a": "1"},
    {"\U0001f600": 'q"\\\n\x01/', "Ｚ": "é", "": "x"},
]
TIMESTAMPS = [
    None,
    "1969-12-31T23:59:59.5",
    "2023-03-12T02:30",
    "2023-09-13T23:59:59.999999",
    "2023-09-14T00:00",
    "2023-10-01T00:00",
    "2023-10-23T00:00",
    "2023-10-23T23:59:59.999999",
    "2023-10-24T00:00",
    "2023-10-24T13:35:36.784",
    "2023-10-24T14:35:00.783999",
    "2023-10-24T14:35:00.784",
    "2023-10-24T14:35:36.784",
    "2023-10-24T14:59:59.784",
    "2023-10-24T14:59:59.784001",
    "2023-10-24T15:05:36.784",
    "2023-10-24T15:35:36.784",
    "2023-10-24T15:35:36.784001",
    "2023-11-05T01:30",
]
DATE_TEXTS = [
    *(
        "2023-09-14",
        "2023-09-30",
        "2023-10-01",
        "2024-02-29",
        "0001-01-01",
        "1582-10-10",
        None,
        "",
    ),
    *(
        "2023-02-29",
        "2023-8-3",
        "0000-01-01",
        "2023-09-14\n",
        " 2023-09-14",
        "２023-09-14",
    ),
]
MALFORMED_TEXTS = [
    *(
        None,
        "",
        " 1",
        "+1",
        "1.",
        "2,5",
        "1e3",
        "NaN",
        "2147483648",
        "TRUE",
        "2023-09-14",
        "[]",
    ),
    *(
        "2023-02-29 10:00:00",
        "2023-09-14 24:00:00",
        '{"a":1}',
        '{"a":"1","a":"2"}',
        "{'a':'1'}",
    ),
]


def write_tables(folder: Path, size: int, seed: int = 0) -> Path:
    """Write every tracker table to ``folder``, with row counts that scale with ``size``."""
    tables = RandomRowGenerator(seed).tables(size)
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet_file(
            folder / f"{name}.parquet", schema, tables[name] if size else []
        )
    return folder


class RandomRowGenerator(random.Random):
    """Generates random rows that satisfy only the tracker's not-null and unique key constraints."""

    def tables(self, size: int) -> dict[str, list]:
        pick = self.choice
        updates = [self.save(update_id) for update_id in range(6 * size)]
        modified = [self.altered(pick(updates)) for _ in range(size)]
        purged = [self.save(-i) for i in range(size)]
        zones = zip(NAMES, ZONES)
        return {
            "workitem": self.with_copies([self.item() for _ in range(2 * size)]),
            "workitem_updates": self.with_copies(updates),
            "workitem_archive": self.with_copies([*updates[:size], *modified, *purged]),
            "workitem_summary": self.with_copies(
                [self.save(0) for _ in range(2 * size)]
            ),
            "workitem_intake": [self.entry(entry_id) for entry_id in range(3 * size)],
            "tenants": [
                (key, pick(TEXTS), pick([None, "", "pro"]), zone) for key, zone in zones
            ],
            "employees": [(login, pick(TEXTS), pick(NUMBERS)) for login in NAMES[:-2]],
            "managers": self.with_copies([self.manager() for _ in range(size // 3)]),
            "employee_output": self.with_copies(
                [self.output(n) for n in range(2 * size)]
            ),
            "manager_ranks": [(pick(NUMBERS), pick(NUMBERS)) for _ in range(size // 5)],
            "rank_levels": [(pick(NUMBERS), pick(NAMES)) for _ in range(size // 5)],
            "rank_awards": [(pick(NUMBERS), pick(NAMES)) for _ in range(size // 10)],
        }

    def with_copies(self, rows: list) -> list:
        rows = [
            *rows,
            *self.sample(rows, len(rows) // 10),
            *rows[:1] * (len(rows) // 5),
        ]
        return self.sample(rows, len(rows))

    def moment(self) -> datetime | None:
        if self.random() < 0.5:
            return moment(self.choice(TIMESTAMPS))
        return datetime(2023, 9, 1) + self.randrange(60 * 96) * timedelta(minutes=15)

    def item(self) -> dict:
        values_by_type = {
            DoubleType: AMOUNTS,
            IntegerType: [None, 0, 150, -(2**31)],
            BooleanType: [True, False],
            MapType: MAPS,
        }
        values_by_name = {
            "id": ITEMS,
            "parentid": [*[None] * 10, "gone", *ITEMS],
            "projectid": NAMES[:4],
            "stage": STAGES,
            "status": STATUSES,
            "description": TEXTS,
        }
        row = {}
        for name, dtype in FIELD_TYPES.items():
            strings = NAMES if name in REQUIRED_FIELDS else TEXTS[:-1]
            pool = values_by_name.get(name) or values_by_type.get(type(dtype), strings)
            row[name] = (
                self.moment()
                if isinstance(dtype, TimestampNTZType)
                else self.choice(pool)
            )
        return row

    def save(self, update_id: int) -> dict:
        loaded_at = self.moment() or datetime(2023, 10, 24)
        assignee = self.choice([None, *NAMES])
        return self.item() | {
            "update_id": update_id,
            "assignee": assignee,
            "loaded_at": loaded_at,
        }

    def altered(self, update: dict) -> dict:
        other = self.save(update["update_id"])
        return update | {name: other[name] for name in self.sample(sorted(other), 4)}

    def entry(self, entry_id: int) -> tuple:
        values = [self.as_text(value) for value in self.item().values()]
        for _ in range(self.choice([0, 0, 1, 3])):
            values[self.randrange(len(values))] = self.choice(MALFORMED_TEXTS)
        invalid_arrays = [None, [], values[:-1], [*values, "x"]]
        return (
            entry_id,
            datetime(2023, 10, 1),
            self.choice([*[values] * 30, *invalid_arrays]),
        )

    def as_text(self, value) -> str | None:
        if isinstance(value, dict | bool):
            return json.dumps(value, ensure_ascii=self.random() < 0.5)
        if isinstance(value, datetime):
            return value.isoformat(" ", "seconds")
        return None if value is None else str(value)

    def manager(self) -> tuple:
        pick = self.choice
        return (
            pick(NUMBERS),
            pick([None, *NAMES]),
            pick(NAMES),
            pick(NUMBERS),
            self.moment(),
        )

    def output(self, index: int) -> tuple:
        pick = self.choice
        return (
            index // 2,
            pick(NUMBERS),
            pick([None, *NAMES]),
            pick(DATE_TEXTS),
            pick(AMOUNTS),
        )
