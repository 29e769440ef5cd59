"""Test the column expressions for strict parsing, wall-clock arithmetic and maps.

The malformed inputs are synthetic.
"""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType

from tallyboard.functions import times
from tallyboard.functions.maps import map_as_json
from tallyboard.functions.parsing import cast_string, is_castable, parse_date_strict
from tests.helpers import assert_rows, moment, settings, table

# For each type: valid strings mapped to their parsed values, followed by invalid strings.
PARSE_CASES = {
    "int": (
        {"0": 0, "-0": 0, "007": 7, "2147483647": 2**31 - 1, "-2147483648": -(2**31)},
        ["", " 1", "1 ", "1\n", "+1", "1.0", "2147483648", "٣", "9" * 400],
    ),
    "double": (
        {"2.5": 2.5, "-3": -3.0, "0012.250": 12.25},
        ["", "2,5", "NaN", "Infinity", "1e3", ".5", "5.", "1d", "0x10"],
    ),
    "boolean": ({"true": True, "false": False}, ["", "TRUE", "t", "1", "yes", " true"]),
    "timestamp_ntz": (
        {
            "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
            "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
        },
        [
            *(
                "2023-02-29 10:00:00",
                "2023-09-14 24:00:00",
                "2023-09-14 10:00:60",
                "2023-09-14",
            ),
            *(
                "2023-09-14T10:00:00",
                "2023-9-14 10:00:00",
                "0000-01-01 00:00:00",
                "now",
            ),
            *("2023-09-14 10:00:00.5", "2023-09-14 10:00:00Z"),
        ],
    ),
    "map<string, string>": (
        {
            "{}": {},
            ' { "a" : null , "A" : "\\u00e9\\n" } ': {"a": None, "A": "é\n"},
            '{"":"\\ud83d\\ude00"}': {"": "\U0001f600"},
            '{"long":"' + "\\n" * 50_000 + '"}': {"long": "\n" * 50_000},
        },
        [
            *(
                "",
                "null",
                "[]",
                '"a"',
                '{"a":1}',
                '{"a":true}',
                '{"a":{}}',
                "{'a':'b'}",
            ),
            *(
                '{"a":"b",}',
                '{"a":"b"} x',
                '{"a":"1","a":"2"}',
                '{"a":"1","\\u0061":"2"}',
            ),
            *('{"a":"line\nbreak"}', '{"a":"\\x"}', '{"a":"\\ud83d"}'),
        ],
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("type_name", PARSE_CASES)
def test_only_well_formed_strings_are_castable(spark, type_name, ansi):
    dtype, (valid, invalid) = DataType.fromDDL(type_name), PARSE_CASES[type_name]
    df = table(spark, "text string", zip([*valid, *invalid]))
    text = col("text")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_rows(
            df.where(is_castable(text, dtype)).select(text, cast_string(text, dtype)),
            valid.items(),
        )


def test_parse_date_strict_returns_null_for_invalid_dates(spark):
    valid = {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)}
    invalid = [
        None,
        "",
        "2023-02-29",
        "2023-9-4",
        "2023-09-14x",
        "2023-09-14\n",
        "14/09/2023",
    ]
    df = table(spark, "text string", zip([*valid, *invalid]))
    expected = valid | dict.fromkeys(invalid)
    assert_rows(df.select("text", parse_date_strict(col("text"))), expected.items())


@pytest.mark.parametrize(
    "day", ["2023-9-4", "2023-02-29", "20230914", "2023-09-14 ", "", None]
)
def test_parse_day_rejects_invalid_input(day):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        times.parse_day(day)


@pytest.mark.parametrize(
    "anchor",
    [
        "2023-10-24",
        "2023-10-24 14:35",
        "2023-10-24T14:35:36Z",
        "2023-10-24T24:00",
        None,
    ],
)
def test_parse_datetime_rejects_invalid_input(anchor):
    with pytest.raises(ValueError, match="ISO local"):
        times.parse_datetime(anchor)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_wall_clock_arithmetic_ignores_session_time_zone(spark, zone):
    # This timestamp falls in New York's daylight saving time (DST) gap.
    df = table(spark, "at timestamp_ntz", [(moment("2024-03-10T02:30:59.999"),)])
    ts = col("at")
    midnight = lit("2024-03-10").cast("timestamp_ntz")
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        formatted_cols = times.format_date(ts), times.format_time(ts)
        truncated_cols = times.floor_time(ts, times.HOUR), times.week_start(ts)
        assert_rows(
            df.select(
                *formatted_cols, *truncated_cols, times.seconds_between(midnight, ts)
            ),
            [
                (
                    "2024-03-10",
                    "02:30:59",
                    moment("2024-03-10T02:00"),
                    date(2024, 3, 4),
                    9059.999,
                )
            ],
        )


def test_maps_serialize_to_compact_json_in_code_point_order(spark):
    maps = [None, {}, {"\U0001f600": None, "Ｚ": 'a"\n/'}]
    df = table(spark, "fields map<string, string>", zip(maps))
    expected = [None, "{}", '{"Ｚ":"a\\"\\n/","\U0001f600":null}']
    assert_rows(df.select(map_as_json(col("fields"))), zip(expected))
