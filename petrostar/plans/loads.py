"""Loading the feed into the star.

* ``load_replace`` builds a fresh star from the whole feed and overwrites the
  stored one.
* ``load_array_files`` does the same from delivered JSON files.
* ``load_strict`` refuses the load, writing nothing, when any line is rejected.
* ``load_append`` adds the feed as a new batch: unseen members get new ids,
  stored ids never change, facts are appended.
* ``upsert_dimensions`` adds unseen members only.
* ``replay_batches`` rebuilds a star by appending each delivery in turn.

Ids are dense and follow arrival order (landing time, then batch id, then
position).  They are assigned by ``sequential_ids``, which never moves all
rows into one task.  Every job validates first, writes rejects to a quarantine
table, then writes dimensions before facts, so an interrupted load never
leaves a fact without its members.  Loads that replace a star switch readers to
the new one when it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrostar.operators.arrival import arrival_columns, with_landing
from petrostar.operators.dimensions import (
    DIMENSIONS,
    max_ids,
    number_stacked_members,
    resolve_keys,
    stacked_first_seen,
    stored_lookup,
    unseen_stacked,
)
from petrostar.operators.ids import sequential_ids
from petrostar.operators.typed import distinct_lines, only_rejected, parse_lines
from petrostar.plans.feed import TYPED_LINES_SQL
from petrostar.session import fresh_dir
from petrostar.sources.json_files import typed_elements
from petrostar.sources.star import (
    Star,
    append_star,
    create_star_if_absent,
    current_root,
    new_load_id,
    read_known_star,
    read_star,
    read_star_dimensions,
    replace_star,
    table_path,
    write_load,
)

QUARANTINE_TABLE = "feed_rejects"
BROKEN_FILES_TABLE = "broken_files"
FACT_COLUMNS = ["id", "country_id", "product_id", "year_id", "sale"]
LOADED_COLUMNS = FACT_COLUMNS + ["country", "product", "year"]


class FeedRejectedError(ValueError):
    """Raised by the strict load when any feed line fails validation."""


def typed_once(lines: DataFrame) -> DataFrame:
    """Each distinct line parsed once and checkpointed: typed values, reason
    and, for rejected lines only, the original text."""
    parsed = parse_lines(lines, keep_body=True)
    slim = parsed.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))
    return distinct_lines(slim).checkpoint(eager=True)


def arrival_records(typed: DataFrame, batches: DataFrame) -> DataFrame:
    """Valid records of ``typed_once`` with the manifest's landing time."""
    valid = typed.where(F.col("reason").isNull()).drop("reason", "body")
    return with_landing(valid, batches)


def write_quarantine(typed: DataFrame, root: str, mode: str) -> None:
    """Write every distinct rejected line, its reason and its text."""
    rejected = typed.where(F.col("reason").isNotNull()).select("batch_id", "position", "reason", "body")
    write_load(rejected, table_path(root, QUARANTINE_TABLE), new_load_id(), mode)


def build_star(records: DataFrame, stored: Star | None = None, keep: tuple[str, ...] = ()) -> tuple[Star, DataFrame]:
    """Number facts and members of ``records`` (from ``arrival_records``).

    Without ``stored`` every distinct value becomes a member.  With it,
    values matching a stored member (lowest id) reuse it and only unseen
    values become new members, numbered after the stored maximum; facts are
    numbered after the stored maximum fact id.  Returns the star of new rows
    and the new facts with their member values; facts also have the columns
    ``keep`` of their records.
    """
    tables = stored.tables() if stored is not None else {}
    tops = max_ids(tables) if stored is not None else {}
    facts = sequential_ids(records, arrival_columns(), "id", start=tops.get("fact_sale", 0) + 1)
    members = stacked_first_seen(facts)
    if stored is None:
        fresh = number_stacked_members(members)
        lookups = fresh
    else:
        known = {d.name: tables[d.table] for d in DIMENSIONS}
        starts = {d.name: tops[d.table] + 1 for d in DIMENSIONS}
        fresh = number_stacked_members(unseen_stacked(members, known), starts)
        lookups = {d.name: stored_lookup(known[d.name], d.value).unionByName(fresh[d.name])
                   for d in DIMENSIONS}
    loaded = resolve_keys(facts, lookups).select(*LOADED_COLUMNS, *keep)
    if stored is not None:
        # Materialised before anything is appended, so the writes cannot
        # change the lookups these facts were resolved against.
        loaded = loaded.checkpoint(eager=True)
    star = Star(countries=fresh["country"].select("id", "country"),
                products=fresh["product"].select("id", "product"),
                years=fresh["year"].select("id", "year"),
                sales=loaded.select(*FACT_COLUMNS, *keep))
    return star, loaded


def loaded_facts(star: Star) -> DataFrame:
    """Facts with their member values joined back by id."""
    c = star.countries.select(F.col("id").alias("country_id"), "country")
    p = star.products.select(F.col("id").alias("product_id"), "product")
    y = star.years.select(F.col("id").alias("year_id"), "year")
    out = star.sales.join(c, "country_id", "left").join(p, "product_id", "left").join(y, "year_id", "left")
    return out.select(*LOADED_COLUMNS)


def load_replace(spark: SparkSession, lines: DataFrame, batches: DataFrame, root: str) -> DataFrame:
    """Load the whole feed into a fresh star under ``root``, replacing it.

    Returns the stored facts with member values.  The ids depend only on the
    feed, so a rerun after a stop writes the same tables.
    """
    return _replace_star(spark, typed_once(lines), batches, root)


def _replace_star(spark: SparkSession, typed: DataFrame, batches: DataFrame, root: str) -> DataFrame:
    write_quarantine(typed, root, "overwrite")
    star, _ = build_star(arrival_records(typed, batches))
    replace_star(spark, star, root)
    return loaded_facts(read_star(spark, root))


def load_array_files(spark: SparkSession, files: str, batches: DataFrame, root: str) -> DataFrame:
    """Load the delivered JSON array files under ``files`` into a fresh star
    under ``root``, replacing it.

    Ids and facts equal those of ``load_replace`` over the same records.
    Files that are not a JSON array are listed in the table ``broken_files``.
    """
    typed, broken = typed_elements(spark, files)
    broken.write.mode("overwrite").parquet(table_path(root, BROKEN_FILES_TABLE))
    return _replace_star(spark, typed.checkpoint(eager=True), batches, root)


def load_strict(spark: SparkSession, lines: DataFrame, batches: DataFrame, root: str) -> DataFrame:
    """The all-or-nothing load: raise before any write if any line fails."""
    first_bad = only_rejected(parse_lines(lines)).select("batch_id", "position", "reason")
    bad = first_bad.limit(1).collect()
    if bad:
        row = bad[0]
        raise FeedRejectedError(
            f"feed line (batch {row.batch_id}, position {row.position}) rejected: {row.reason}; "
            "nothing was written")
    return load_replace(spark, lines, batches, root)


def load_append(spark: SparkSession, lines: DataFrame, batches: DataFrame, root: str) -> DataFrame:
    """Append the feed as a new batch to the star under ``root``.

    Returns the new facts with their member values.  Running it twice adds
    the batch twice, as a second delivery would.
    """
    create_star_if_absent(spark, root)
    stored = read_known_star(spark, root)
    typed = typed_once(lines)
    star, loaded = build_star(arrival_records(typed, batches), stored)
    write_quarantine(typed, root, "append")
    append_star(spark, star, root)
    return loaded


def upsert_dimensions(spark: SparkSession, lines: DataFrame, batches: DataFrame, root: str) -> DataFrame:
    """Add unseen feed values to the stored dimensions; return every member
    after the insert as ``(dimension, id, member)``."""
    create_star_if_absent(spark, root)
    stored = read_known_star(spark, root)
    members = stacked_first_seen(arrival_records(typed_once(lines), batches))
    known = {d.name: stored.tables()[d.table] for d in DIMENSIONS}
    tops = max_ids({d.name: known[d.name] for d in DIMENSIONS})
    fresh = number_stacked_members(unseen_stacked(members, known), {k: v + 1 for k, v in tops.items()})
    folder = current_root(spark, root)
    for dim in DIMENSIONS:
        fresh[dim.name].write.mode("append").parquet(table_path(folder, dim.table))
    return dimension_members(read_star(spark, root))


def dimension_members(star: Star) -> DataFrame:
    """All members of the three dimensions, values as text."""
    out = None
    for dim in DIMENSIONS:
        df = star.tables()[dim.table].select(F.lit(dim.name).alias("dimension"), "id",
                                             F.col(dim.value).cast("string").alias("member"))
        out = df if out is None else out.unionByName(df)
    return out


def replay_batches(spark: SparkSession, lines: DataFrame, batches: DataFrame, root: str) -> DataFrame:
    """Rebuild the star under ``root`` from empty by appending each delivered
    batch in arrival order, writing the star after each one.

    The loop runs over the delivery manifest (one id per delivered file);
    each step is a distributed append that reads its own delivery and the
    stored members, never the stored facts.  Typed records are computed once.
    """
    typed = typed_once(lines)
    records = arrival_records(typed, batches)
    # One folder for each delivery, so that a step reads its own records only.
    staged = fresh_dir(spark, "replay")
    records.hint("rebalance", F.col("batch_id")).write.partitionBy("batch_id").parquet(staged)
    records = spark.read.schema(records.schema).parquet(staged)
    order = (records.select("batch_id", "_unlisted", "landed_at").distinct()
             .orderBy("_unlisted", "landed_at", "batch_id"))
    batch_ids = [r.batch_id for r in order.toLocalIterator()]
    sizes = {r.batch_id: r.n for r in records.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")).toLocalIterator()}
    # Only these deliveries can hold members that the star lacks.
    first_seen = stacked_first_seen(records).select("first.batch_id").distinct()
    bringing_members = {r.batch_id for r in first_seen.toLocalIterator()}
    create_star_if_absent(spark, root)
    write_quarantine(typed, root, "overwrite")
    folder = current_root(spark, root)
    top = max_ids({"fact_sale": read_star(spark, root).sales})["fact_sale"]
    lookups = None
    for batch_id in batch_ids:
        delivery = records.where(F.col("batch_id") == batch_id)
        if batch_id in bringing_members:
            # Of the stored facts an append needs the highest id only.
            last_fact = spark.range(top, top + 1)
            star, _ = build_star(delivery, Star(*read_star_dimensions(spark, root).values(), last_fact))
            append_star(spark, star, root)
            lookups = None
        else:
            lookups = lookups or _member_lookups(spark, root)
            facts = sequential_ids(delivery, arrival_columns(), "id", start=top + 1)
            write_load(resolve_keys(facts, lookups).select(*FACT_COLUMNS), table_path(folder, "fact_sale"), new_load_id())
        top += sizes[batch_id]
    return loaded_facts(read_star(spark, root))


def _member_lookups(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Value to id over each stored dimension, read once."""
    stored = read_star_dimensions(spark, root)
    return {d.name: stored_lookup(stored[d.table], d.value).checkpoint(eager=True) for d in DIMENSIONS}


def star_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each of the four star tables under ``root``."""
    star = read_star(spark, root)
    out = None
    for name, df in star.tables().items():
        row = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        out = row if out is None else out.unionByName(row)
    return out


# ---------------------------------------------------------------- reference SQL
# DuckDB statements giving the rows each load must produce over the given
# tables: ids follow arrival order, which SQL states with row numbers.

_ARRIVED_SQL = "WITH " + TYPED_LINES_SQL + """,
arrived AS (SELECT v.*, b.landed_at, b.batch_id IS NULL AS unlisted FROM valid v LEFT JOIN feed_batches b USING (batch_id)),
ranked AS (SELECT *, ROW_NUMBER() OVER (ORDER BY unlisted, landed_at NULLS FIRST, batch_id, position) AS arrival FROM arrived)
"""

STAR_LOAD_REPLACE_SQL = _ARRIVED_SQL + """,
c AS (SELECT country, ROW_NUMBER() OVER (ORDER BY MIN(arrival)) AS country_id FROM ranked GROUP BY country),
p AS (SELECT product, ROW_NUMBER() OVER (ORDER BY MIN(arrival)) AS product_id FROM ranked GROUP BY product),
y AS (SELECT year, ROW_NUMBER() OVER (ORDER BY MIN(arrival)) AS year_id FROM ranked GROUP BY year)
SELECT r.arrival AS id, c.country_id, p.product_id, y.year_id, r.sale, r.country, r.product, r.year
FROM ranked r
JOIN c ON r.country IS NOT DISTINCT FROM c.country
JOIN p ON r.product IS NOT DISTINCT FROM p.product
JOIN y ON r.year IS NOT DISTINCT FROM y.year
"""

BATCH_REPLAY_IN_ORDER_SQL = STAR_LOAD_REPLACE_SQL


def _new_members_sql(value: str, table: str) -> str:
    return f"""
SELECT {value}, (SELECT COALESCE(MAX(id), 0) FROM {table}) + ROW_NUMBER() OVER (ORDER BY MIN(arrival)) AS id
FROM ranked r WHERE NOT EXISTS (SELECT 1 FROM {table} d WHERE d.{value} IS NOT DISTINCT FROM r.{value})
GROUP BY {value}
UNION ALL
SELECT {value}, MIN(id) FROM {table} GROUP BY {value}"""


STAR_LOAD_APPEND_SQL = _ARRIVED_SQL + f""",
c AS ({_new_members_sql("country", "dim_country")}),
p AS ({_new_members_sql("product", "dim_product")}),
y AS ({_new_members_sql("year", "dim_year")})
SELECT (SELECT COALESCE(MAX(id), 0) FROM fact_sale) + r.arrival AS id,
       c.id AS country_id, p.id AS product_id, y.id AS year_id, r.sale, r.country, r.product, r.year
FROM ranked r
JOIN c ON r.country IS NOT DISTINCT FROM c.country
JOIN p ON r.product IS NOT DISTINCT FROM p.product
JOIN y ON r.year IS NOT DISTINCT FROM y.year
"""


def _upserted_sql(name: str, value: str, table: str, text: str) -> str:
    return f"""
SELECT '{name}' AS dimension, id, {text} AS member FROM {table}
UNION ALL
SELECT '{name}', (SELECT COALESCE(MAX(id), 0) FROM {table}) + ROW_NUMBER() OVER (ORDER BY MIN(arrival)),
       {text}
FROM ranked r WHERE NOT EXISTS (SELECT 1 FROM {table} d WHERE d.{value} IS NOT DISTINCT FROM r.{value})
GROUP BY {value}"""


STAR_DIMENSION_UPSERT_SQL = _ARRIVED_SQL + (
    _upserted_sql("country", "country", "dim_country", "country") + "\nUNION ALL" +
    _upserted_sql("product", "product", "dim_product", "product") + "\nUNION ALL" +
    _upserted_sql("year", "year", "dim_year", "CAST(year AS VARCHAR)"))

STAR_CREATE_IF_ABSENT_SQL = """
SELECT 'dim_country' AS table_name, COUNT(*) AS n_rows FROM dim_country
UNION ALL SELECT 'dim_product', COUNT(*) FROM dim_product
UNION ALL SELECT 'dim_year', COUNT(*) FROM dim_year
UNION ALL SELECT 'fact_sale', COUNT(*) FROM fact_sale
"""


def member_id_drift(typed: DataFrame, batches: DataFrame, stored: Star) -> DataFrame:
    """Stored members whose id differs from the id a fresh load of the feed
    would give them, and members present on one side only.

    One row per (dimension, stored id or fresh id) pair that disagrees:
    ``member`` as text, ``stored_id`` NULL for a value the star lacks,
    ``fresh_id`` NULL for a stored value the feed does not hold.
    """
    fresh = number_stacked_members(stacked_first_seen(arrival_records(typed, batches)))
    out = None
    for dim in DIMENSIONS:
        f = fresh[dim.name].select(F.col(dim.value).alias("_fv"), F.col("id").alias("fresh_id"))
        s = stored.tables()[dim.table].select(F.col(dim.value).alias("_sv"), F.col("id").alias("stored_id"))
        j = f.join(s, f["_fv"].eqNullSafe(s["_sv"]), "full")
        present = F.col("fresh_id").isNotNull() | F.col("stored_id").isNotNull()
        rows = (j.where(present & ~F.col("fresh_id").eqNullSafe(F.col("stored_id")))
                .select(F.lit(dim.name).alias("dimension"),
                        F.coalesce(F.col("_fv"), F.col("_sv")).cast("string").alias("member"),
                        "stored_id", "fresh_id"))
        out = rows if out is None else out.unionByName(rows)
    return out


def _drift_sql(name: str, value: str, table: str) -> str:
    return f"""
SELECT '{name}' AS dimension, CAST(COALESCE(f.{value}, s.{value}) AS VARCHAR) AS member, s.id AS stored_id, f.id AS fresh_id
FROM (SELECT {value}, ROW_NUMBER() OVER (ORDER BY MIN(arrival)) AS id FROM ranked GROUP BY {value}) f
FULL OUTER JOIN {table} s ON f.{value} IS NOT DISTINCT FROM s.{value}
WHERE f.id IS DISTINCT FROM s.id"""


MEMBER_ID_DRIFT_SQL = _ARRIVED_SQL + (
    _drift_sql("country", "country", "dim_country") + "\nUNION ALL" +
    _drift_sql("product", "product", "dim_product") + "\nUNION ALL" +
    _drift_sql("year", "year", "dim_year"))
