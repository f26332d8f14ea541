"""Validation and integer coercion of single feed values."""

import json

import pytest

from petrostar.operators.typed import typed_records
from tests.conftest import feed_frames

# JSON text of a sale value -> expected sale, or the expected reject reason.
SALE_CASES = [
    ("12", 12), ('"12"', 12), ('" 42 "', 42), ('"+7"', 7), ("12.7", 12), ("-12.7", -12),
    ("0.9", 0), ("1e3", 1000), ("true", 1), ("false", 0), ("-0.5", 0), ('"007"', 7),
    ("9223372036854775807", 9223372036854775807), ("-9223372036854775808", -9223372036854775808),
    ('"1_000"', "invalid_sale"), ('"12.7"', "invalid_sale"), ('"abc"', "invalid_sale"),
    ('""', "invalid_sale"), ("null", "invalid_sale"), ("[1]", "invalid_sale"),
    ('{"v": 1}', "invalid_sale"), ("9223372036854775808", "invalid_sale"), ("1e30", "invalid_sale"),
    ('"99999999999999999999"', "invalid_sale"), ('"+ 7"', "invalid_sale"),
]


def _body(sale_text, **extra):
    fields = {"country": '"Aland"', "petroleum_product": '"Petrol"', "year": '"2009"', "sale": sale_text}
    fields.update(extra)
    return "{" + ", ".join(f'"{k}": {v}' for k, v in fields.items() if v is not None) + "}"


def _typed(spark, bodies):
    lines, _ = feed_frames(spark, {1: bodies})
    return {r.position: r for r in typed_records(lines).collect()}


def test_sale_values(spark):
    rows = _typed(spark, [_body(text) for text, _ in SALE_CASES])
    for pos, (text, expected) in enumerate(SALE_CASES):
        row = rows[pos]
        if isinstance(expected, str):
            assert (row.reason, row.sale) == (expected, None), text
        else:
            assert (row.reason, row.sale) == (None, expected), text


def test_year_follows_the_same_rule(spark):
    rows = _typed(spark, [_body("1", year='"+2009"'), _body("1", year="2009.0"),
                          _body("1", year='"2009.5"'), _body("1", year='"n/a"'), _body("1", year=None)])
    assert [rows[i].year for i in range(2)] == [2009, 2009]
    assert [rows[i].reason for i in range(2, 5)] == ["invalid_year", "invalid_year", "missing_year"]


def test_names_and_reason_order(spark):
    # Invented bodies: every failure kind, checked in field order.
    bodies = [
        '{"year": "2009", "petroleum_product": "Petrol", "sale": 1}',
        '{"country": [1], "year": "x", "petroleum_product": "Petrol", "sale": 1}',
        '{"country": {"a": 1}, "petroleum_product": "Petrol", "year": "2009", "sale": 1}',
        '{"country": "A", "petroleum_product": ["P"], "year": "2009", "sale": 1}',
        '{"country": "A", "year": "bad", "sale": "bad"}',
        '{"country": null, "petroleum_product": 42, "year": 2009, "sale": 1}',
        '{"country": "  Caf\\u0065\\u0301 ", "petroleum_product": "", "year": 2009, "sale": 1}',
        '{"year":"2009","petrol',
        '[]', 'null', '""', '"text"', '',
        '{"country": "A", "petroleum_product": "P", "year": 2009, "sale": 1, "notes": "' + "x" * 5000 + '"}',
    ]
    rows = _typed(spark, bodies)
    reasons = [rows[i].reason for i in range(len(bodies))]
    assert reasons == ["missing_country", "invalid_country", "invalid_country", "invalid_product",
                       "missing_product", None, None, "malformed", "malformed", "malformed",
                       "malformed", "malformed", "malformed", None]
    assert (rows[5].country, rows[5].product) == (None, "42")
    assert rows[6].country == "  Café " and rows[6].product == ""
    assert all(rows[i].country is None and rows[i].sale is None for i in (0, 1, 7))


def test_only_one_json_object_is_a_record(spark):
    # Made-up bodies that a lenient parser would take for records.
    good = _body("1")
    bodies = [good + " trailing", good + good, good + "," + good, good.replace('"', "'"), _body("NaN"), " " + good + "\n"]
    rows = _typed(spark, bodies)
    assert [rows[i].reason for i in range(len(bodies))] == ["malformed"] * 5 + [None]


def test_numbers_as_names_keep_their_digits(spark):
    sent = ["1.50", "1e3", "-0.10", "42", "true"]
    rows = _typed(spark, [_body("1", country=text, extra='{"country": 7.0}') for text in sent])
    assert [rows[i].country for i in range(len(sent))] == sent


def test_landing_repeats_count_once(spark):
    from tests.conftest import LINES_SCHEMA
    body = _body("5")
    lines = spark.createDataFrame([(1, 0, body), (1, 0, body), (1, 1, body)], LINES_SCHEMA)
    rows = typed_records(lines).collect()
    assert sorted(r.position for r in rows) == [0, 1]


@pytest.mark.parametrize("value", [0, -3, 17, 2 ** 40])
def test_integers_round_trip(spark, value):
    rows = _typed(spark, [_body(json.dumps(value)), _body(json.dumps(str(value)))])
    assert rows[0].sale == value and rows[1].sale == value
