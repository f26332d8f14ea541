"""Typed sale records from landed feed lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrostar.functions.coercion import (
    FEED_FIELDS,
    is_json_object,
    json_integer,
    json_name_as_sent,
    json_name_invalid,
    parse_feed_body,
)

TYPED_COLUMNS = ("batch_id", "position", "country", "product", "year", "sale", "reason")
LINE_KEY = ("batch_id", "position")


def parse_lines(lines: DataFrame, keep_body: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each landed line into typed values and a reject reason, with the
    columns ``keep`` as they are.

    No deduplication: a landing repeat yields a repeated row.  Rejected rows
    carry NULL in all four value columns.  The work is staged so each
    field's variant kind and integer value are computed once per line.
    """
    extra = [*keep, *(["body"] if keep_body else [])]
    parsed = lines.select(*LINE_KEY, *extra, F.col("body").alias("_sent"), parse_feed_body("body").alias("_p"))
    p = F.col("_p")
    fields = parsed.select(
        *LINE_KEY, *extra, "_sent", is_json_object(p).alias("_object"),
        *[p.getField(key).alias(f"_v_{name}") for key, name in FEED_FIELDS])
    values = fields.select(
        *LINE_KEY, *extra, "_object",
        *[F.col(f"_v_{name}").isNull().alias(f"_missing_{name}") for _, name in FEED_FIELDS],
        json_name_invalid(F.col("_v_country")).alias("_bad_country"),
        json_name_invalid(F.col("_v_product")).alias("_bad_product"),
        json_name_as_sent(F.col("_v_country"), "country", F.col("_sent")).alias("_country"),
        json_name_as_sent(F.col("_v_product"), "petroleum_product", F.col("_sent")).alias("_product"),
        json_integer(F.col("_v_year")).alias("_year"),
        json_integer(F.col("_v_sale")).alias("_sale"))
    reason = F.when(~F.col("_object"), F.lit("malformed"))
    for _, name in FEED_FIELDS:
        bad = F.col(f"_bad_{name}") if name in ("country", "product") else F.col(f"_{name}").isNull()
        reason = reason.when(F.col(f"_missing_{name}"), F.lit(f"missing_{name}")).when(bad, F.lit(f"invalid_{name}"))
    with_reason = values.select("*", reason.alias("reason"))
    valid = F.col("reason").isNull()
    return with_reason.select(
        *LINE_KEY,
        *[F.when(valid, F.col(f"_{c}")).alias(c) for c in ("country", "product", "year", "sale")],
        "reason", *extra)


def keep_parsed_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Keep the rows of parsed lines that meet ``condition``.

    A plain filter on a parsed column is pushed below the parse, so Spark
    would run the JSON parser twice, once to filter and once to project.
    Selecting through a generator that yields a row only when the condition
    holds keeps one parse per line.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return (df.select(F.explode(F.when(condition, F.array(row))).alias("_row"))
            .select(*[F.col(f"_row.`{c}`").alias(c) for c in df.columns]))


def only_valid(df: DataFrame) -> DataFrame:
    """Parsed rows without a reject reason."""
    return keep_parsed_rows(df, F.col("reason").isNull())


def only_rejected(df: DataFrame) -> DataFrame:
    """Parsed rows with a reject reason."""
    return keep_parsed_rows(df, F.col("reason").isNotNull())


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per landed line.

    Rows with equal ``(batch_id, position)`` are copies of one line, so their
    parsed rows are equal too and a plain ``distinct`` keeps exactly one per
    key.  It plans as a hash aggregate on the row, with partial
    deduplication before the shuffle.
    """
    return df.distinct()


def typed_records(lines: DataFrame) -> DataFrame:
    """One typed row per distinct landed line ``(batch_id, position)``.

    Lines are parsed before deduplication so the shuffle carries only the
    small typed columns, never the raw text.
    """
    return distinct_lines(parse_lines(lines).select(*TYPED_COLUMNS))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Distinct rejected lines with their reason and original text.

    Only rejected rows keep their body through the deduplication shuffle.
    """
    rejected = only_rejected(parse_lines(lines, keep_body=True))
    return distinct_lines(rejected.select(*LINE_KEY, "reason", "body"))
