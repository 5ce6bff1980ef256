"""Edge-case tests for column functions. The malformed strings are synthetic."""

import ast
import json
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtline import schemas
from courtline.functions import naming, nested, numbers, text, times
from tests.support import plain
from tests.support.rows import bookmaker, evaluate, feed_game, table_html, utc

NAME_PRICE_SCHEMA = schemas.make_struct(name=schemas.STRING, price=schemas.DOUBLE)


def assert_cases(spark, column_fn, cases, data_type=schemas.STRING):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def decode(spark, payloads):
    return evaluate(
        spark,
        lambda column: nested.parse_python_records(column, NAME_PRICE_SCHEMA),
        payloads,
    )


def test_trimmed_removes_only_leading_and_trailing_unicode_whitespace(spark):
    assert_cases(
        spark,
        text.trimmed,
        {"\t\xa0a  b\u2003\n": "a  b", " ": "", "\u200bx": "\u200bx", None: None},
    )


def test_decimal_number(spark):
    valid_cases = {" 1.91 ": 1.91, ".286": 0.286, "+5": 5.0, "-3.": -3.0, "1e2": 100.0}
    invalid_cases = dict.fromkeys(
        ["nan", "inf", "1,91", "PK", "--", "", "1f", "0x1p3", "1e999", "1\n", None]
    )
    assert_cases(spark, numbers.decimal_number, valid_cases | invalid_cases)


def test_whole_number(spark):
    cases = {
        "116": 116,
        " 116.0 ": 116,
        "-32768": -32768,
        "116.5": None,
        "32768": None,
        "1e999": None,
        "x": None,
    }
    assert_cases(spark, numbers.whole_number, cases)


def test_truth_value(spark):
    assert_cases(
        spark,
        numbers.truth_value,
        {"TRUE": True, " False ": False, "neutral": None, "1": None, "n": None},
    )


def test_instant_requires_time_zone_and_preserves_fractional_seconds(spark):
    cases = {
        "2024-01-05T09:00:00-08:00": utc("2024-01-05T17:00"),
        " 2024-01-05T17:00:00.123456Z ": utc("2024-01-05T17:00:00.123456"),
        "2024-01-05T18:00+0100": utc("2024-01-05T17:00"),
        **dict.fromkeys(
            ["2024-01-05T17:00:00", "2024-01-05", "2024-02-30T00:00:00Z", "TBD", "2024"]
        ),
    }
    assert_cases(spark, times.instant, cases)


def test_date_parsers_reject_invalid_and_partial_dates(spark):
    invalid_cases = dict.fromkeys(
        ["2024-02-30", "2024-2-3", "2024-02", "postponed", "0000-01-01", "2024-02-29 x"]
    )
    assert_cases(
        spark,
        times.calendar_date,
        invalid_cases | {"2024-02-29": date(2024, 2, 29), "2024-02-29 00:00:00": None},
    )
    assert_cases(
        spark,
        times.leading_date,
        invalid_cases | {" 2024-02-29 00:00:00": date(2024, 2, 29)},
    )


def test_local_date_handles_dst_transitions(spark):
    cases = {
        utc("2025-03-09T07:59:59"): date(2025, 3, 8),
        utc("2025-03-09T08:00"): date(2025, 3, 9),
        utc("2025-03-10T07:00"): date(2025, 3, 10),
        utc("2025-11-02T07:00"): date(2025, 11, 2),
        utc("2025-11-03T07:59:59"): date(2025, 11, 2),
        utc("1969-12-31T12:00"): date(1969, 12, 31),
    }
    assert_cases(
        spark,
        lambda column: times.local_date(column, times.PACIFIC),
        cases,
        schemas.TIMESTAMP,
    )


def test_format_iso_timestamp_disambiguates_repeated_dst_hour(spark):
    cases = {
        utc("2025-11-02T08:30"): "2025-11-02T01:30:00-07:00",
        utc("2025-11-02T09:30:00.25"): "2025-11-02T01:30:00.25-08:00",
        utc("2025-10-05T09:30"): "2025-10-05T02:30:00-07:00",
    }
    assert_cases(
        spark,
        lambda column: times.format_iso_timestamp(column, times.PACIFIC),
        cases,
        schemas.TIMESTAMP,
    )


def test_season_rolls_over_on_july_first(spark):
    assert_cases(
        spark,
        times.season_of,
        {date(2024, 6, 30): 2024, date(2024, 7, 1): 2025, None: None},
        schemas.DATE,
    )
    cases = {2024: [2022, 2023, 2024], 2021: [], None: []}
    assert_cases(
        spark,
        lambda last_season: times.seasons_between(F.lit(2022), F.col(last_season)),
        cases,
        schemas.INT,
    )


def test_snapshot_file_day_parses_only_valid_file_names(spark):
    invalid_names = [
        "odds_2024-02-30_0900.csv",
        "odds_2024-01-05_0900.csv.bak",
        "ODDS_2024-01-05_0900.csv",
        "odds_2024-01-05_0900.csv\n",
    ]
    assert_cases(
        spark,
        naming.snapshot_file_day,
        dict.fromkeys(invalid_names) | {"L1odds_2024-01-05_9999.csv": date(2024, 1, 5)},
    )


def test_literal_parser_matches_literal_eval(spark):
    payloads = [
        """[{'name': "O'Neil None", 'price': None, 'open': True}, {"name": 'a "True" b', 'price': 2}]""",
        r"[{'name': 'tab\t nbsp\xa0 it\'s \\x41 \\ é \U0001F3C0 \101 \a\v \x27\x5c'}]",
        " \n[{'name': 'x', 'price': +1.5e+1, 'more': {'deep': [False, 1,],},},]\xa0",
        "[{}]",
        "[]",
    ]
    expected = [
        [
            {name: record.get(name) for name in NAME_PRICE_SCHEMA.names}
            for record in ast.literal_eval(payload.strip())
        ]
        for payload in payloads
    ]
    assert decode(spark, payloads) == expected


def test_literal_parser_matches_python_on_uncommon_syntax(spark):
    prices = [
        "-.5",
        "2.",
        "+1.e1",
        "1_000",
        "(3)",
        ".",
        "1 2",
        "1__0",
        "01",
        "+None",
        "(,)",
        "true",
    ]
    names = ["u'a'", r"r'a\n\'b'", 'R"\\\\"', "('a')", "x'a'", "u 'a'"]
    containers = [
        "(1,2)",
        "()",
        "(1,)",
        "{1:2}",
        "{None: (), -1.5: [(0, {}),]}",
        "(1,2]",
        "[1,2)",
        "{x:1}",
        "{,}",
        "[1,,]",
    ]
    payloads = [f"[{{'price': {price}}}]" for price in prices] + [
        f"[{{'name': {name}}}]" for name in names
    ]
    payloads += [f"[{{'more': {container}, 'name': 'a'}}]" for container in containers]
    payloads += [
        "[{'key':'a'}], 'x': 1",
        "[,]",
        "({'name': 'a'},)",
        "[{}], None], 'x': [1",
        "[{}], []",
        "[{}], None",
    ]
    payloads += ["[{}], 'reached_end': True} x", "[{}], None], 'reached_end': True} x"]
    reference_results = map(plain.literal_list, payloads)
    expected = [
        records
        and [
            {name: record.get(name) for name in NAME_PRICE_SCHEMA.names}
            for record in records
        ]
        for records in reference_results
    ]
    assert dict(zip(payloads, decode(spark, payloads))) == dict(zip(payloads, expected))


def test_parse_json_value_rejects_json_injection(spark):
    payloads = [
        '{"name": "a"}, "x": 1',
        '{"name": "a"}, null], "x": [1',
        '{"name": "a"}, {}',
        '{"name": null} ',
    ]
    assert evaluate(
        spark,
        lambda column: nested.parse_json_value(column, NAME_PRICE_SCHEMA).isNull(),
        payloads,
    ) == [True, True, True, False]


def test_type_mismatch_nulls_only_affected_field(spark):
    decoded = decode(
        spark,
        [
            "[{'price': 'n/a', 'name': 'a'}, {'price': [1], 'name': 'b'}, {'price': True}]"
        ],
    )
    assert decoded == [
        [
            {"name": "a", "price": None},
            {"name": "b", "price": None},
            {"name": None, "price": None},
        ]
    ]


def test_literal_parser_returns_null_unless_input_is_complete_list_of_dicts(spark):
    valid_payload = repr(
        [{"name": "a]", "price": 1.5, "more": [{"x": None}]}, {"name": "b"}]
    )
    truncated = [valid_payload[:length] for length in range(len(valid_payload))]
    malformed = [
        valid_payload + " x",
        valid_payload + "]",
        valid_payload * 2,
        "{'name': 'a'}",
        "[1]",
        "[None]",
        "[[{}]]",
        "[{'name': null}]",
        "None",
        None,
    ]
    assert decode(spark, truncated + malformed) == [None] * (
        len(truncated) + len(malformed)
    )


def test_literal_parser_detects_corruption_at_any_position(spark):
    valid_payload = repr([feed_game(0, bookmaker(None), bookmaker())])
    tokens = ["", "]", "}", "[", "{", "'", ":", "x"]
    corrupted = [
        valid_payload[:pos] + token + valid_payload[pos + n_deleted :]
        for pos in range(len(valid_payload))
        for token in tokens
        for n_deleted in (0, 1)
    ]
    unparseable = [
        payload for payload in corrupted if plain.literal_list(payload) is None
    ]
    decoded = evaluate(
        spark,
        lambda column: nested.parse_python_records(column, schemas.GAME),
        unparseable,
    )
    assert len(decoded) > 1000 and decoded == [None] * len(unparseable)


def test_literal_parser_handles_large_input_without_truncation(spark):
    records = [{"name": f"it's \t{n}", "price": None} for n in range(20_000)] + [
        {"name": "x\\" * 50_000, "price": 1.0}
    ]
    assert decode(spark, [repr(records)]) == [records]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.sampled_from("'\"\\,]}xuNone \n") | st.characters(codec="utf-8")),
        min_size=30,
    )
)
def test_arbitrary_strings_round_trip_through_repr_and_decode(spark, names):
    record_lists = [[{"name": name, "price": None}] for name in names]
    assert decode(spark, list(map(repr, record_lists))) == record_lists


def test_json_converts_to_equivalent_python_literal(spark):
    value = [{"name": "null true", "price": None, "open": False, "big": 1e21}]
    assert (
        ast.literal_eval(evaluate(spark, nested.python_literal, [json.dumps(value)])[0])
        == value
    )


def test_parse_json_records_requires_well_formed_array(spark):
    payloads = [
        '[{"name": "a"}]',
        "[{'name': 'a'}]",
        '{"name": "a"}',
        '[{"name": "a"}',
        '[{"name": "a"}] x',
    ]
    decoded = evaluate(
        spark,
        lambda column: nested.parse_json_records(column, NAME_PRICE_SCHEMA),
        payloads,
    )
    assert decoded == [[{"name": "a", "price": None}], None, None, None, None]
