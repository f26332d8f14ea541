"""Readers and writers for the landed feed, its manifest and the stored star."""

from petrostar.sources.feed import read_feed_batches, read_feed_lines
from petrostar.sources.star import (
    STAR_SCHEMAS,
    STAR_TABLES,
    Star,
    append_star,
    create_star_if_absent,
    read_star,
    replace_star,
    table_path,
)

__all__ = [
    "STAR_SCHEMAS",
    "STAR_TABLES",
    "Star",
    "append_star",
    "create_star_if_absent",
    "read_feed_batches",
    "read_feed_lines",
    "read_star",
    "replace_star",
    "table_path",
]
