"""Turning the JSON values of a feed line into typed columns.

A feed line is one JSON object.  Its four sale fields are read with a declared
schema whose fields are VARIANT, so numbers, strings, booleans, nulls, arrays
and objects stay distinguishable, and a key that is absent (SQL NULL) stays
distinct from a JSON null (a variant null).  Other keys, such as long free-text
notes, are skipped by the parser and never materialised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON key -> output column name, in the order validation checks them.
FEED_FIELDS = (
    ("country", "country"),
    ("petroleum_product", "product"),
    ("year", "year"),
    ("sale", "sale"),
)

FEED_VALUE_SCHEMA = "country VARIANT, petroleum_product VARIANT, year VARIANT, sale VARIANT"

# A whole-number string: optional white space, optional sign, decimal digits,
# optional white space.  Underscores, decimal points and exponents are refused.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def parse_feed_body(body: Column | str) -> Column:
    """Parse a feed line into a struct of the four variant fields.

    The struct is NULL unless the line holds exactly one JSON value and that
    is an object.  Spark's parser stops after the first value of a text, so the
    line is read as an array, which has to hold one element.  The filter
    refers to the parsed array without parsing the line again.
    """
    text = F.col(body) if isinstance(body, str) else body
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"ARRAY<STRUCT<{FEED_VALUE_SCHEMA}>>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    single = F.filter(F.array(values), lambda v: F.size(v) == 1)
    return F.get(F.get(single, F.lit(0)), F.lit(0))


def is_json_object(parsed: Column) -> Column:
    """True when the parsed line was a well-formed JSON object."""
    return parsed.isNotNull()


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def json_integer(value: Column) -> Column:
    """A 64-bit integer from a variant, or NULL when the value is not one.

    Numbers are truncated toward zero and must fit in signed 64 bits; ``true``
    is 1 and ``false`` 0; strings must be whole numbers as in ``INTEGER_TEXT``.
    JSON null, arrays, objects and anything out of range give NULL.
    """
    kind = _kind(value)
    text = F.try_variant_get(value, "$", "string")
    digits = F.regexp_extract(text, INTEGER_TEXT, 1)
    from_text = F.when(digits != "", digits.try_cast("bigint"))
    return F.when(kind == "STRING", from_text).otherwise(F.try_variant_get(value, "$", "bigint"))


def json_name_invalid(value: Column) -> Column:
    """A name is invalid only when it is an array or an object."""
    kind = _kind(value)
    return kind.startswith("ARRAY") | kind.startswith("OBJECT")


def json_name(value: Column) -> Column:
    """A name as text: strings exactly as sent, other scalars as their JSON
    text, JSON null as NULL."""
    return F.try_variant_get(value, "$", "string")


def json_name_as_sent(value: Column, key: str, body: Column) -> Column:
    """``json_name`` of the field ``key`` of the line ``body``, where a number
    keeps the digits it was sent with, such as ``1.50`` or ``1e3``."""
    digits = F.regexp_extract(body, rf'"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    # A nested object may hold the same key, so the digits must give the value.
    same = digits.try_cast("double") == F.try_variant_get(value, "$", "double")
    rewritten = _kind(value).rlike("^(DECIMAL|DOUBLE|FLOAT)")
    return F.when(rewritten & same, digits).otherwise(json_name(value))
