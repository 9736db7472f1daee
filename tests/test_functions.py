"""Edge-case tests for column expressions. Malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sluicebox.feeds import MONEY_TYPE
from sluicebox.functions import casts, csv_text, json_text, log_text, paths, times
from sluicebox.operators.frames import create_small_df
from tests.builders import parse_utc, collect_multiset


@pytest.fixture
def evaluate(spark):
    """Return a helper that maps each input to the result of an expression over column `x`."""

    def evaluate_expression(expression, inputs, data_type="string") -> dict:
        input_df = create_small_df(
            spark, [(value,) for value in inputs], f"x {data_type}"
        )
        return dict(collect_multiset(input_df.select("x", expression)).keys())

    return evaluate_expression


@pytest.mark.parametrize(
    "data_type, readable, unreadable",
    [
        (
            "int",
            {" 7\t": 7, "+4": 4, "-0012": -12, "2147483647": 2**31 - 1},
            ["7.0", "1e2", "2147483648", "1 2", "\x017", "٣"],
        ),
        ("bigint", {"9223372036854775807": 2**63 - 1}, ["9223372036854775808", "P-1"]),
        (
            MONEY_TYPE,
            {"10.005": Decimal("10.01"), "-.125": Decimal("-0.13"), " 7. ": Decimal(7)},
            ["99999999.995", "1,200", "¤5", "1e3", ".", "NaN"],
        ),
        (
            "boolean",
            {" TRUE ": True, "y": True, "1": True, "No": False, "f": False},
            ["maybe", "2"],
        ),
    ],
)
def test_parse_text_returns_typed_value_or_null(
    evaluate, data_type, readable, unreadable
):
    cases = readable | dict.fromkeys([*unreadable, "", None])
    assert evaluate(casts.parse_text("x", data_type), cases) == cases


def test_parse_date_accepts_only_valid_dates_in_strict_format(evaluate):
    cases = {"2024-02-29": date(2024, 2, 29)}
    cases |= dict.fromkeys(
        ["2026-02-29", "2026-3-1", "2026-03-01 ", "2026-03-01T10", "2026"]
    )
    assert evaluate(casts.parse_date("x"), cases) == cases


def test_extracts_date_week_and_hour_in_utc(evaluate):
    cases = {
        parse_utc("2026-03-01 23:59:59.999999"): (
            date(2026, 3, 1),
            date(2026, 2, 23),
            23,
        ),
        parse_utc("2026-03-02 00:00:00"): (date(2026, 3, 2), date(2026, 3, 2), 0),
        parse_utc("1969-12-31 23:59:59.500000"): (
            date(1969, 12, 31),
            date(1969, 12, 29),
            23,
        ),
    }
    date_parts = F.struct(times.utc_date("x"), times.utc_week("x"), times.utc_hour("x"))
    assert evaluate(date_parts, cases, "timestamp") == cases


def test_from_epoch_millis_returns_null_on_overflow(evaluate):
    cases = {1_500: parse_utc("1970-01-01 00:00:01.500"), 2**62: None}
    assert evaluate(times.from_epoch_millis("x"), cases, "bigint") == cases


def test_parses_log_timestamp_and_level(evaluate):
    timestamp = parse_utc("2026-03-01 10:00:00")
    cases = {
        "2026-03-01 10:00:00 INFO a=1": (timestamp, "INFO"),
        "2026-03-01 10:00:00\t warn_2:": (timestamp, "warn_2"),
        "2026-03-01 10:00:00.250 INFO": (timestamp, ""),
        "2026-02-30 10:00:00 ERROR": (None, "ERROR"),
        "2026-03-01 24:00:00 INFO": (None, "INFO"),
        "2026-03-01T10:00:00 INFO": (None, ""),
        " 2026-03-01 10:00:00 INFO": (None, ""),
        "": (None, ""),
    }
    assert (
        evaluate(
            F.struct(log_text.parse_log_timestamp("x"), log_text.parse_log_level("x")),
            cases,
        )
        == cases
    )


@pytest.mark.parametrize(
    "data_type, cases",
    [
        (
            "string",
            {"k=a": "a", "old_k=a k=b k=c": "b", "k= k=é=1": "é=1", "u?&k=a K=b": ""},
        ),
        (
            "bigint",
            {"k=12abc": 12, "k=-4\tk=5": 5, "k=#7": None, f"k={'9' * 20} k=1": None},
        ),
        (
            MONEY_TYPE,
            {
                "k=2.675": Decimal("2.68"),
                "k=1.2.3": None,
                "k=-1.5": None,
                "k=100000000": None,
            },
        ),
    ],
)
def test_parse_log_value_returns_first_non_empty_match_for_exact_key(
    evaluate, data_type, cases
):
    assert evaluate(log_text.parse_log_value("x", "k", data_type), cases) == cases


def test_json_validation_checks_entire_document(evaluate):
    objects = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}']
    arrays = ["[]", '[{"a": 1}, {}]']
    invalid_inputs = [
        "",
        " ",
        "null",
        "5",
        '"{}"',
        "[1]",
        "[[]]",
        "[{}, null]",
        '{"a": 1',
        "{} x",
        "{},{}",
    ]
    invalid_inputs += [
        "[{}],[{}]",
        "[{}]]}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        None,
    ]
    cases = dict.fromkeys(objects, (True, True)) | dict.fromkeys(arrays, (True, False))
    cases |= dict.fromkeys(invalid_inputs, (False, False))
    checks = F.struct(
        json_text.is_valid_json_records(F.col("x")),
        json_text.is_single_json_object(F.col("x")),
    )
    assert evaluate(checks, cases) == cases


def test_json_validation_matches_strict_parser(evaluate):
    def is_valid(text: str) -> bool:
        try:
            document = json.loads(text)
        except ValueError:
            return False
        return all(
            isinstance(record, dict)
            for record in (document if isinstance(document, list) else [document])
        )

    rng = random.Random(2)
    fragments = [
        '{"a":1}',
        "{}",
        "[",
        "]",
        "]]",
        "[[",
        ",",
        "}",
        '"x":',
        '"documents":',
        "1",
        "null",
        " ",
    ]
    inputs = {
        "".join(rng.choices(fragments, k=rng.randint(1, 7))) for _ in range(20_000)
    }
    inputs |= {
        '{"a":1}]],"x":[[1',
        '[{}],[{}]],"documents":[[{}],[{}]',
        "[{}],[{}]]}",
        '{"seal":[1]}',
    }
    assert evaluate(json_text.is_valid_json_records(F.col("x")), inputs) == {
        text: is_valid(text) for text in inputs
    }


def test_append_json_field_produces_valid_object(evaluate):
    append_expr = json_text.append_json_field(
        F.col("x"), "m", F.struct(F.lit(1).alias("n"))
    )
    for text, result in evaluate(
        append_expr, ["{}", " { }\n", '{"a": {}}', '{"a": "}"} ']
    ).items():
        assert json.loads(result) == json.loads(text) | {"m": {"n": 1}}


def test_csv_fields_round_trip_through_stdlib_writer(evaluate):
    rng = random.Random(7)
    rows = [
        [
            "".join(rng.choices('a,"\\ é', k=rng.randrange(5)))
            for _ in range(rng.randrange(2, 6))
        ]
        for _ in range(300)
    ]
    cases = {}
    for row in [*rows, ['",' * 50_000, "long"]]:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(row)
        cases[buffer.getvalue()] = "|".join(row)
    assert (
        evaluate(F.array_join(csv_text.split_fields(F.col("x")), "|"), cases) == cases
    )


def test_relative_path_strips_root_and_decodes_uri(evaluate):
    cases = {
        "file:/lake/raw/orders/a%20b+c%25.json": "orders/a b+c%.json",
        "file:///lake/raw/a.txt": "a.txt",
        "s3a://bucket/lake/raw/x/y/ü.csv": "x/y/ü.csv",
    }
    assert evaluate(paths.relative_path("x", root_depth=2), cases) == cases
