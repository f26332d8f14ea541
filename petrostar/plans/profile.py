"""What providers really send: the keys of their feed lines and the types of
the values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrostar.functions.coercion import is_json_object, parse_feed_body
from petrostar.operators.joins import broadcast_if_bounded
from petrostar.operators.typed import LINE_KEY, distinct_lines
from petrostar.plans.feed import TYPED_LINES_SQL


def _with_marked_strings(body: Column) -> Column:
    """The same JSON with an ``s`` at the start of every string, keys included.

    Escaped backslashes and quotes are first written as code points, so every
    quote left begins or ends a string.
    """
    plain = F.replace(F.replace(body, F.lit("\\\\"), F.lit("\\u005c")), F.lit('\\"'), F.lit("\\u0022"))
    return F.regexp_replace(plain, '"([^"]*+)"', '"s$1"')


def keys_and_types(body: Column) -> Column:
    """An array of the distinct ``key`` and ``value_type`` pairs at the top level
    of a JSON object, in a fixed order.

    Read as text, a quoted number looks like a number; the marks tell them apart.
    """
    entries = F.map_entries(F.from_json(_with_marked_strings(body), "MAP<STRING, STRING>"))

    def pair(entry: Column) -> Column:
        value = entry["value"]
        kind = (F.when(value.isNull(), "null").when(value.startswith("s"), "string")
                .when(value.isin("true", "false"), "boolean").when(value.startswith("["), "array")
                .when(value.startswith("{"), "object").otherwise("number"))
        return F.struct(F.substring(entry["key"], 2, 2**31 - 1).alias("key"), kind.alias("value_type"))

    return F.array_sort(F.array_distinct(F.transform(entries, pair)))


def feed_key_profile(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """For each provider, key and type of value: the number of lines holding it
    and when the first of them landed.

    Lines that are no JSON object are left out.  Deliveries missing from
    ``batches`` have a NULL provider.
    """
    objects = lines.select(*LINE_KEY, F.when(is_json_object(parse_feed_body("body")), F.col("body")).alias("body"))
    held = distinct_lines(objects.select(*LINE_KEY, keys_and_types(F.col("body")).alias("_held")))
    # A plain ``inline`` filters empty arrays out below the parse, so every line
    # would be parsed again for the filter.
    per_delivery = (held.select("batch_id", F.inline_outer("_held")).where("key IS NOT NULL")
                    .groupBy("batch_id", "key", "value_type").agg(F.count(F.lit(1)).alias("n")))
    manifest = broadcast_if_bounded(batches.select("batch_id", "source", "landed_at"))
    return (per_delivery.join(manifest, "batch_id", "left").groupBy("source", "key", "value_type")
            .agg(F.sum("n").alias("n_lines"), F.min("landed_at").alias("first_landed_at")))


FEED_KEY_PROFILE_SQL = "WITH " + TYPED_LINES_SQL + """,
held AS (SELECT DISTINCT t.batch_id, t.position, e.key,
                CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS value_type
         FROM (SELECT * FROM typed WHERE reason IS DISTINCT FROM 'malformed') t, json_each(t.body) e)
SELECT b.source, h.key, h.value_type, COUNT(*) AS n_lines, MIN(b.landed_at) AS first_landed_at
FROM held h LEFT JOIN feed_batches b USING (batch_id) GROUP BY b.source, h.key, h.value_type
"""
