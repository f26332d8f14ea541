"""Column expressions shared by the feed jobs and reports."""

from petrostar.functions.coercion import (
    FEED_FIELDS,
    FEED_VALUE_SCHEMA,
    json_integer,
    json_name,
    parse_feed_body,
)
from petrostar.functions.validation import feed_reason

__all__ = [
    "FEED_FIELDS",
    "FEED_VALUE_SCHEMA",
    "feed_reason",
    "json_integer",
    "json_name",
    "parse_feed_body",
]
