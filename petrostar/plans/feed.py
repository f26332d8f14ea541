"""Jobs over the landed feed and its delivery manifest: validation, landing
and delivery quality, and totals straight from the feed.

Lines are parsed where they are read; shuffles carry the small typed columns
or a 64-bit hash of the text, and raw bodies travel only for the rows that
need them (rejects, candidate duplicates, redelivered files).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petrostar.functions.names import canonical_name
from petrostar.operators.arrival import with_landing
from petrostar.operators.dimensions import stacked_first_seen
from petrostar.operators.joins import broadcast_if_bounded
from petrostar.operators.typed import (
    LINE_KEY,
    distinct_lines,
    only_rejected,
    only_valid,
    parse_lines,
    rejected_lines,
    typed_records,
)

# Day length used to call a delivery late.
LATENESS_SECONDS = 86_400


def feed_typed_records(lines: DataFrame) -> DataFrame:
    """Every distinct line as a typed record or a reject reason."""
    return typed_records(lines)


def reject_reason_counts(lines: DataFrame) -> DataFrame:
    """Distinct rejected lines per reason."""
    rejected = only_rejected(parse_lines(lines))
    distinct = distinct_lines(rejected.select(*LINE_KEY, "reason"))
    return distinct.groupBy("reason").agg(F.count(F.lit(1)).alias("n_lines"))


def feed_rejects(lines: DataFrame) -> DataFrame:
    """Distinct rejected lines with reason and unchanged text."""
    return rejected_lines(lines)


def landing_repeats(lines: DataFrame) -> DataFrame:
    """Lines the landing stored more than once."""
    return (lines.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") >= 2))


def orphan_batches(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Batches present in the feed but missing from the manifest."""
    per = lines.groupBy("batch_id").agg(F.countDistinct("position").alias("lines"))
    return per.join(batches.select("batch_id"), "batch_id", "left_anti")


def late_batches(batches: DataFrame, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Deliveries landing more than ``lateness_seconds`` after extraction."""
    late = F.col("landed_at") > F.col("extracted_at") + F.make_dt_interval(secs=F.lit(lateness_seconds))
    delay = F.timestamp_diff("SECOND", F.col("extracted_at"), F.col("landed_at"))
    return batches.where(late).select("batch_id", "source", "extracted_at", "landed_at",
                                      delay.cast("bigint").alias("delay_seconds"))


def feed_batch_quality(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch: distinct lines, landing repeats, valid and rejected lines,
    and whether the announced record count holds."""
    per_line = parse_lines(lines).groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("_rows"), F.max(F.col("reason").isNull().cast("int")).alias("_valid"))
    per_batch = per_line.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("_rows").alias("_rows"),
        F.sum("_valid").alias("valid"))
    joined = per_batch.join(batches.select("batch_id", "source", "declared_records"), "batch_id", "full")
    n = F.coalesce(F.col("lines"), F.lit(0))
    return joined.select(
        "batch_id", "source", n.alias("lines"),
        (F.coalesce(F.col("_rows"), F.lit(0)) - n).alias("repeats"),
        F.coalesce(F.col("valid"), F.lit(0)).cast("bigint").alias("valid"),
        (n - F.coalesce(F.col("valid"), F.lit(0))).cast("bigint").alias("rejected"),
        "declared_records",
        (F.col("declared_records") == n).alias("declared_ok"))


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(F.col(text).cast("binary"), 256))


def duplicate_records_in_batch(lines: DataFrame) -> DataFrame:
    """Bodies standing at two or more positions of one batch, byte for byte.

    Texts are compared by their SHA-256 digests.  The text itself is read only
    for the first position of each repeated body.
    """
    per_line = distinct_lines(lines.select(*LINE_KEY, _digest("body").alias("_digest")))
    repeated = (per_line.groupBy("batch_id", "_digest")
                .agg(F.count(F.lit(1)).alias("n_positions"), F.min("position").alias("position"))
                .where(F.col("n_positions") >= 2).drop("_digest"))
    return (lines.join(repeated, list(LINE_KEY)).groupBy(*LINE_KEY)
            .agg(F.first("body").alias("body"), F.first("n_positions").alias("n_positions"))
            .select("batch_id", "body", "n_positions", F.col("position").alias("first_position")))


def redelivered_files(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Files delivered more than once, the first delivery, and whether all
    deliveries carry the same (position, body) lines.

    Contents are equal when every distinct (position, body) of the file is
    held by every one of its batches; bodies are compared by SHA-256 digest.
    """
    files = batches.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.min(F.struct("landed_at", "batch_id")).getField("batch_id").alias("first_batch_id"))
    files = files.where(F.col("n_batches") >= 2)
    members = batches.select("batch_id", "file_name").join(files.select("file_name"), "file_name", "left_semi")
    digests = lines.select(*LINE_KEY, _digest("body").alias("_digest"))
    held = (distinct_lines(digests.join(members, "batch_id").select("file_name", *LINE_KEY, "_digest"))
            .groupBy("file_name", "position", "_digest").agg(F.count(F.lit(1)).alias("_holders")))
    per_file = held.groupBy("file_name").agg(F.min("_holders").alias("_min_holders"))
    out = files.join(per_file, "file_name", "left")
    same = F.col("_min_holders").isNull() | (F.col("_min_holders") == F.col("n_batches"))
    return out.select("file_name", "n_batches", "first_batch_id", same.alias("same_content"))


def _valid(lines: DataFrame) -> DataFrame:
    return only_valid(typed_records(lines)).drop("reason")


def feed_product_totals(lines: DataFrame) -> DataFrame:
    """Total sale and record count per exact product value of valid records."""
    return _valid(lines).groupBy("product").agg(
        F.sum("sale").alias("total_sale"), F.count(F.lit(1)).alias("n_records"))


def feed_source_totals(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Valid totals per provider and product; unlisted batches have NULL source."""
    rec = _valid(lines).join(broadcast_if_bounded(batches.select("batch_id", "source")), "batch_id", "left")
    return rec.groupBy("source", "product").agg(
        F.sum("sale").alias("total_sale"), F.count(F.lit(1)).alias("n_records"))


def feed_extraction_day_totals(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Valid totals per extraction day and product, listed batches only."""
    days = broadcast_if_bounded(batches.select("batch_id", F.to_date("extracted_at").alias("day")))
    rec = _valid(lines).join(days, "batch_id")
    return rec.groupBy("day", "product").agg(
        F.sum("sale").alias("total_sale"), F.count(F.lit(1)).alias("n_records"))


def feed_member_first_seen(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Each distinct country, product and year with its first arrival and
    its number of valid records, from one aggregation over all three."""
    rec = with_landing(_valid(lines), batches)
    members = stacked_first_seen(rec)
    member = F.coalesce(F.col("text"), F.col("number").cast("string"))
    return members.select("dimension", member.alias("member"),
                          F.col("first.batch_id").alias("first_batch_id"),
                          F.col("first.position").alias("first_position"), "n_records")


def country_name_variants(lines: DataFrame) -> DataFrame:
    """Country spellings kept apart by the exact-match load that differ only
    in case, outer white space or Unicode composition.

    Records are counted per exact name first; the Python normalisation then
    runs once per distinct name, in Arrow batches.
    """
    per_name = (_valid(lines).where(F.col("country").isNotNull())
                .groupBy("country").agg(F.count(F.lit(1)).alias("n_records")))
    named = per_name.select(canonical_name("country").alias("canonical"),
                            F.col("country").alias("variant"), "n_records")
    # A window over the per-name table (one row per distinct name) keeps the
    # normalisation after the aggregation.
    variants = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return (named.withColumn("_variants", variants).where(F.col("_variants") >= 2)
            .select("canonical", "variant", "n_records"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the same tables (registered as views under their
# names), used by the tests to check the jobs above.


def _json_integer_sql(path: str) -> str:
    value = f"json_extract(body, '{path}')"
    num = f"trunc(CAST({value} AS DOUBLE))"
    return f"""CASE json_type(body, '{path}')
      WHEN 'BIGINT' THEN CAST({value} AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST({value} AS BIGINT)
      WHEN 'DOUBLE' THEN CASE WHEN {num} >= -9223372036854775808.0 AND {num} < 9223372036854775808.0
                              THEN CAST({num} AS BIGINT) END
      WHEN 'BOOLEAN' THEN CASE WHEN CAST({value} AS BOOLEAN) THEN 1 ELSE 0 END
      WHEN 'VARCHAR' THEN TRY_CAST(regexp_extract(json_extract_string(body, '{path}'),
                                                  '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT)
    END"""


def _json_name_sql(path: str) -> str:
    return f"""CASE json_type(body, '{path}')
      WHEN 'VARCHAR' THEN json_extract_string(body, '{path}')
      WHEN 'NULL' THEN NULL
      ELSE CAST(json_extract(body, '{path}') AS VARCHAR) END"""


def _reason_sql() -> str:
    parts = ["CASE WHEN NOT is_object THEN 'malformed'"]
    for key, name in (("country", "country"), ("petroleum_product", "product")):
        parts.append(f"WHEN t_{name} IS NULL THEN 'missing_{name}'")
        parts.append(f"WHEN t_{name} IN ('ARRAY', 'OBJECT') THEN 'invalid_{name}'")
    for name in ("year", "sale"):
        parts.append(f"WHEN t_{name} IS NULL THEN 'missing_{name}'")
        parts.append(f"WHEN v_{name} IS NULL THEN 'invalid_{name}'")
    return " ".join(parts) + " END"


TYPED_LINES_SQL = f"""
lines AS (SELECT DISTINCT batch_id, position, body FROM feed_records),
checked AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS json_body FROM lines),
objects AS (SELECT batch_id, position, body AS raw_body, COALESCE(json_type(json_body) = 'OBJECT', false) AS is_object,
                   CASE WHEN json_type(json_body) = 'OBJECT' THEN json_body END AS body FROM checked),
fields AS (
  SELECT batch_id, position, raw_body AS body, is_object,
    json_type(body, '$.country') AS t_country,
    json_type(body, '$.petroleum_product') AS t_product,
    json_type(body, '$.year') AS t_year,
    json_type(body, '$.sale') AS t_sale,
    {_json_name_sql('$.country')} AS v_country,
    {_json_name_sql('$.petroleum_product')} AS v_product,
    {_json_integer_sql('$.year')} AS v_year,
    {_json_integer_sql('$.sale')} AS v_sale
  FROM objects),
reasons AS (SELECT *, {_reason_sql()} AS reason FROM fields),
typed AS (
  SELECT batch_id, position,
         CASE WHEN reason IS NULL THEN v_country END AS country,
         CASE WHEN reason IS NULL THEN v_product END AS product,
         CASE WHEN reason IS NULL THEN v_year END AS year,
         CASE WHEN reason IS NULL THEN v_sale END AS sale,
         reason, body
  FROM reasons),
valid AS (SELECT * FROM typed WHERE reason IS NULL)
"""

FEED_TYPED_RECORDS_SQL = "WITH " + TYPED_LINES_SQL + """
SELECT batch_id, position, country, product, year, sale, reason FROM typed
"""

FEED_REJECTS_SQL = "WITH " + TYPED_LINES_SQL + """
SELECT batch_id, position, reason, body FROM typed WHERE reason IS NOT NULL
"""

REJECT_REASON_COUNTS_SQL = "WITH " + TYPED_LINES_SQL + """
SELECT reason, COUNT(*) AS n_lines FROM typed WHERE reason IS NOT NULL GROUP BY reason
"""

LANDING_REPEATS_SQL = """
SELECT batch_id, position, COUNT(*) AS n_rows FROM feed_records GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

ORPHAN_BATCHES_SQL = """
SELECT batch_id, COUNT(DISTINCT position) AS lines FROM feed_records
WHERE batch_id NOT IN (SELECT batch_id FROM feed_batches) GROUP BY batch_id
"""

LATE_BATCHES_SQL = """
SELECT batch_id, source, extracted_at, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(extracted_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM feed_batches WHERE epoch_us(landed_at) - epoch_us(extracted_at) > CAST(86400 AS BIGINT) * 1000000
"""

FEED_BATCH_QUALITY_SQL = "WITH " + TYPED_LINES_SQL + """,
rows_per_batch AS (SELECT batch_id, COUNT(*) AS n_rows FROM feed_records GROUP BY batch_id),
per_batch AS (SELECT batch_id, COUNT(*) AS lines, COUNT(*) FILTER (WHERE reason IS NULL) AS valid
              FROM typed GROUP BY batch_id),
ids AS (SELECT batch_id FROM feed_records UNION SELECT batch_id FROM feed_batches)
SELECT ids.batch_id, b.source, COALESCE(p.lines, 0) AS lines,
       COALESCE(r.n_rows, 0) - COALESCE(p.lines, 0) AS repeats,
       COALESCE(p.valid, 0) AS valid, COALESCE(p.lines, 0) - COALESCE(p.valid, 0) AS rejected,
       b.declared_records, b.declared_records = COALESCE(p.lines, 0) AS declared_ok
FROM ids LEFT JOIN feed_batches b USING (batch_id) LEFT JOIN per_batch p USING (batch_id)
LEFT JOIN rows_per_batch r USING (batch_id)
"""

DUPLICATE_RECORDS_IN_BATCH_SQL = """
WITH lines AS (SELECT DISTINCT batch_id, position, body FROM feed_records)
SELECT batch_id, body, COUNT(*) AS n_positions, MIN(position) AS first_position
FROM lines GROUP BY batch_id, body HAVING COUNT(*) >= 2
"""

REDELIVERED_FILES_SQL = """
WITH files AS (
  SELECT file_name, COUNT(*) AS n_batches, arg_min(batch_id, (landed_at, batch_id)) AS first_batch_id
  FROM feed_batches GROUP BY file_name HAVING COUNT(*) >= 2),
lines AS (SELECT DISTINCT r.batch_id, r.position, r.body, b.file_name
          FROM feed_records r JOIN feed_batches b USING (batch_id) WHERE b.file_name IN (SELECT file_name FROM files)),
held AS (SELECT file_name, position, body, COUNT(*) AS holders FROM lines GROUP BY 1, 2, 3)
SELECT f.file_name, f.n_batches, f.first_batch_id,
       COALESCE(MIN(h.holders) = f.n_batches, true) AS same_content
FROM files f LEFT JOIN held h USING (file_name) GROUP BY f.file_name, f.n_batches, f.first_batch_id
"""

FEED_PRODUCT_TOTALS_SQL = "WITH " + TYPED_LINES_SQL + """
SELECT product, CAST(SUM(sale) AS BIGINT) AS total_sale, COUNT(*) AS n_records FROM valid GROUP BY product
"""

FEED_SOURCE_TOTALS_SQL = "WITH " + TYPED_LINES_SQL + """
SELECT b.source, v.product, CAST(SUM(v.sale) AS BIGINT) AS total_sale, COUNT(*) AS n_records
FROM valid v LEFT JOIN feed_batches b USING (batch_id) GROUP BY 1, 2
"""

FEED_EXTRACTION_DAY_TOTALS_SQL = "WITH " + TYPED_LINES_SQL + """
SELECT CAST(b.extracted_at AS DATE) AS day, v.product, CAST(SUM(v.sale) AS BIGINT) AS total_sale,
       COUNT(*) AS n_records
FROM valid v JOIN feed_batches b USING (batch_id) GROUP BY 1, 2
"""

_ARRIVAL_SQL = """,
arrived AS (SELECT v.*, b.landed_at, b.batch_id IS NULL AS unlisted FROM valid v LEFT JOIN feed_batches b USING (batch_id))
"""

FEED_MEMBER_FIRST_SEEN_SQL = "WITH " + TYPED_LINES_SQL + _ARRIVAL_SQL + """
SELECT 'country' AS dimension, country AS member,
       arg_min(batch_id, (unlisted, landed_at, batch_id, position)) AS first_batch_id,
       arg_min(position, (unlisted, landed_at, batch_id, position)) AS first_position, COUNT(*) AS n_records
FROM arrived GROUP BY country
UNION ALL
SELECT 'product', product, arg_min(batch_id, (unlisted, landed_at, batch_id, position)),
       arg_min(position, (unlisted, landed_at, batch_id, position)), COUNT(*) FROM arrived GROUP BY product
UNION ALL
SELECT 'year', CAST(year AS VARCHAR), arg_min(batch_id, (unlisted, landed_at, batch_id, position)),
       arg_min(position, (unlisted, landed_at, batch_id, position)), COUNT(*) FROM arrived GROUP BY year
"""

APPROX_DISTINCT_FEED_MEMBERS_SQL = "WITH " + TYPED_LINES_SQL + """
SELECT 'country' AS dimension, COUNT(DISTINCT country) AS n_members FROM valid
UNION ALL SELECT 'product', COUNT(DISTINCT product) FROM valid
UNION ALL SELECT 'year', COUNT(DISTINCT year) FROM valid
"""

COUNTRY_NAME_VARIANTS_SQL = "WITH " + TYPED_LINES_SQL + """,
names AS (SELECT country, COUNT(*) AS n_records FROM valid WHERE country IS NOT NULL GROUP BY country),
canon AS (SELECT lower(trim(nfc_normalize(country))) AS canonical, country AS variant, n_records FROM names)
SELECT canonical, variant, n_records FROM canon
WHERE canonical IN (SELECT canonical FROM canon GROUP BY canonical HAVING COUNT(*) >= 2)
"""

JSON_ARRAY_FILE_SCAN_SQL = "WITH " + TYPED_LINES_SQL + """,
readable AS (SELECT batch_id FROM lines GROUP BY batch_id HAVING bool_and(COALESCE(json_valid(body), false)))
SELECT batch_id, position, country, product, year, sale, reason FROM typed
WHERE batch_id IN (SELECT batch_id FROM readable)
"""


def feed_star_reconciliation(lines: DataFrame, star) -> DataFrame:
    """Per exact product value: valid feed totals against the stored star's
    totals, with the differences, to show what a load would change.

    Both sides are aggregated before the full outer join, so the join meets
    one row per product on each side.
    """
    from petrostar.plans.reports import products
    feed_side = _valid(lines).groupBy("product").agg(
        F.sum("sale").alias("feed_total"), F.count(F.lit(1)).alias("feed_records"))
    facts = star.sales.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("sale").alias("_total"), F.count(F.lit(1)).alias("_facts"))
    star_side = (facts.join(products(star), "product_id").groupBy("product")
                 .agg(F.sum("_total").alias("star_total"), F.sum("_facts").alias("star_facts")))
    joined = feed_side.join(star_side, feed_side["product"].eqNullSafe(star_side["product"]), "full")
    product = F.coalesce(feed_side["product"], star_side["product"])
    return joined.select(
        product.alias("product"), "feed_total", "star_total",
        (F.coalesce(F.col("feed_total"), F.lit(0)) - F.coalesce(F.col("star_total"), F.lit(0))).alias("difference"),
        F.coalesce(F.col("feed_records"), F.lit(0)).alias("feed_records"),
        F.coalesce(F.col("star_facts"), F.lit(0)).alias("star_facts"))


FEED_STAR_RECONCILIATION_SQL = "WITH " + TYPED_LINES_SQL + """,
f AS (SELECT product, CAST(SUM(sale) AS BIGINT) AS feed_total, COUNT(*) AS feed_records FROM valid GROUP BY product),
s AS (SELECT p.product, CAST(SUM(x.sale) AS BIGINT) AS star_total, COUNT(*) AS star_facts
      FROM fact_sale x JOIN dim_product p ON x.product_id = p.id GROUP BY p.product)
SELECT COALESCE(f.product, s.product) AS product, f.feed_total, s.star_total,
       COALESCE(f.feed_total, 0) - COALESCE(s.star_total, 0) AS difference,
       COALESCE(f.feed_records, 0) AS feed_records, COALESCE(s.star_facts, 0) AS star_facts
FROM f FULL OUTER JOIN s ON f.product IS NOT DISTINCT FROM s.product
"""
