"""The reason a feed line is rejected, or NULL when it is a valid sale record."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from petrostar.functions.coercion import (
    FEED_FIELDS,
    is_json_object,
    json_integer,
    json_name_invalid,
)

NAME_FIELDS = ("country", "petroleum_product")


def reason_for(is_object: Column, field: Callable[[str], Column]) -> Column:
    """First failure of one JSON value.

    ``malformed`` when the value is not a JSON object; then, field by field
    in the order country, product, year, sale: ``missing_<field>`` for an
    absent key and ``invalid_<field>`` for a value that cannot be used.
    ``field(key)`` gives the key's variant value, SQL NULL when absent.
    """
    reason = F.when(~is_object, F.lit("malformed"))
    for key, name in FEED_FIELDS:
        value = field(key)
        bad = json_name_invalid(value) if key in NAME_FIELDS else json_integer(value).isNull()
        reason = reason.when(value.isNull(), F.lit(f"missing_{name}"))
        reason = reason.when(bad, F.lit(f"invalid_{name}"))
    return reason


def feed_reason(parsed: Column) -> Column:
    """Reject reason of a line parsed by ``parse_feed_body``."""
    return reason_for(is_json_object(parsed), parsed.getField)
