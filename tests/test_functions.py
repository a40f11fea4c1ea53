"""Tests for the parsing and date column expressions."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from subtide.functions import dates, parsing
from tests.support import create_df, settings


def assert_parsed_values(spark, parser, expected: dict) -> None:
    input_df = create_df(spark, "text string", [(text,) for text in expected])
    assert dict(input_df.select("text", parser("text")).collect()) == expected


def test_parse_integer_requires_full_match(spark):
    invalid = dict.fromkeys(
        [None, "", " 7", "7\n", "+7", "7.0", "71%", "1234567890", "٧"]
    )
    assert_parsed_values(
        spark,
        parsing.parse_integer,
        {"01": 1, "-3": -3, "999999999": 999999999, **invalid},
    )


def test_parse_money_requires_full_match(spark):
    invalid = dict.fromkeys(
        ["$49.50", "1,000", "1.234", ".5", "5.", "1e3", "123456789"]
    )
    assert_parsed_values(
        spark,
        parsing.parse_money,
        {"49.5": Decimal("49.50"), "-7": Decimal("-7.00"), **invalid},
    )


def test_parse_day_validates_date_and_drops_time(spark):
    valid = {"2024-02-29": date(2024, 2, 29), "2024-03-01T23:59:59": date(2024, 3, 1)}
    invalid = dict.fromkeys(
        ["2023-02-29", "2024-1-5", "2024", "31.10.23", " 2024-01-01", "soon"]
    )
    assert_parsed_values(spark, parsing.parse_day, valid | invalid)


def test_parse_day_uses_custom_format(spark):
    valid = {"01/31/2024": date(2024, 1, 31), "03/10/2024 02:30": date(2024, 3, 10)}
    invalid = dict.fromkeys(
        ["02/30/2024", "31/01/2024", "2024-01-31", "01/31/2024 soon", "", None]
    )
    assert_parsed_values(
        spark,
        lambda text: parsing.parse_day(text, "MM/dd/yyyy[ HH:mm]"),
        valid | invalid,
    )


def test_strip_trims_ascii_and_unicode_whitespace(spark):
    assert_parsed_values(
        spark, parsing.strip, {" \tScale Up \r\n": "Scale Up", " ": "", None: None}
    )


def test_extract_json_field_requires_single_valid_object(spark):
    valid = {
        '{"a": 1, "feature": "say \\"hi\\""}': 'say "hi"',
        ' { "feature" : "" } ': "",
        '{"f\\u0065ature": "r\\u00e9"}': "ré",
        '{"feature": 17}': "17",
        '{"feature": 1.50}': "1.50",
        '{"a": "1, 2]", "feature": 1e3 }': "1e3",
        '{"f\\u0065ature": -0.12345678901234567890123}': "-0.12345678901234567890123",
        '{"feature": 1e999}': "1e999",
        '{"feature": [1.0, "2", {"feature": 3E0}]}': '[1.0,"2",{"feature":3E0}]',
        '{"feature": "a\\" 1.50, <"}': 'a" 1.50, <',
        '{"feature": false}': "false",
        '{"feature": "null"}': "null",
        '{"feature": {"a": [1, 2]}}': '{"a":[1,2]}',
        '{"trace": "' + "x" * 100_000 + '", "feature": "last"}': "last",
    }
    missing = [
        None,
        "",
        "null",
        '"feature"',
        '{"feature": null}',
        '{"Feature": "x"}',
        '{"a": {"feature": "x"}}',
    ]
    # Synthetic examples of malformed JSON documents.
    invalid = [
        '[{"feature": "x"}]',
        '{"feature": "x", "cut',
        '{"feature": "x"} junk',
        '{"feature": "x"}}',
    ]
    invalid += [
        "{\"feature\": 'x'}",
        '{"feature": "x",}',
        '{"feature": "x"},{"a": 1}',
        '{"feature": "x", "a": NaN}',
    ]
    invalid += [
        '{"feature":"x"},"k":1',
        '{"feature":"x"}}] junk',
        '{"feature":"x"},{"feature":"y"}] junk',
    ]
    invalid += [
        '{"feature": 01}',
        '{"feature": 1.}',
        '{"feature": 1 2}',
        '{"feature": "x", 1: 2}',
    ]
    assert_parsed_values(
        spark,
        lambda text: parsing.extract_json_field(text, "feature"),
        valid | dict.fromkeys(missing + invalid),
    )


def test_extract_json_field_matches_strict_parser_on_fuzzed_documents(spark):
    rng = random.Random(3)
    documents = set()
    while len(documents) < 3000:
        chars = list('{"source": "web", "score": -10, "feature": "map view", "n": 0}')
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randrange(2)] = rng.choice(
                ["", *'"\\{}[],: \t\n0x']
            )
        documents.add("".join(chars))

    def parse_feature_strict(document):
        try:
            return json.loads(document).get("feature")
        except json.JSONDecodeError:
            return None

    assert_parsed_values(
        spark,
        lambda text: parsing.extract_json_field(text, "feature"),
        {text: parse_feature_strict(text) for text in documents},
    )


@pytest.mark.parametrize(
    "zone", ["UTC", "America/New_York", "America/Asuncion", "Pacific/Kiritimati"]
)
def test_date_arithmetic_ignores_session_time_zone(spark, zone):
    # The first two timestamps fall in DST gaps in New York and Asuncion, respectively.
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2023, 10, 1, 0, 15),
        datetime(1969, 12, 28, 23, 59, 59, 999999),
    ]
    rows = [(ts, ts + timedelta(hours=3, microseconds=1)) for ts in timestamps]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        result_df = create_df(
            spark, "start timestamp_ntz, end timestamp_ntz", rows
        ).select(
            dates.month_from_index(dates.month_index("start")),
            dates.week_from_index(dates.week_index("start")),
            dates.micros_between("start", "end"),
        )
        expected = [
            (
                ts.date().replace(day=1),
                ts.date() - timedelta(ts.weekday()),
                10_800_000_001,
            )
            for ts in timestamps
        ]
        assert result_df.collect() == expected


def test_inclusive_sequence_never_descends(spark):
    sequences = [
        dates.steps(1, 3),
        dates.steps(2, 2),
        dates.steps(3, 1),
        dates.steps(1, F.lit(None).cast("int")),
    ]
    assert spark.range(1).select(*sequences).first() == ([1, 2, 3], [2], None, None)


def test_month_end_handles_year_boundaries():
    assert [
        dates.month_end(date(2024, 1, 31), offset) for offset in (-1, 0, 1, 13)
    ] == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
        date(2025, 2, 28),
    ]
