"""Counts that describe a text, as Spark SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of characters other than space and the control characters
# tab to carriage return.
SPACES = r"[ \t-\r]+"
WINDOW = 5

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")


def _occurrences(text: Column, characters: str) -> Column:
    return (F.size(F.split(text, characters, -1)) - 1).cast("bigint")


def _repeated_words(hashes: Column, windows: Column) -> Column:
    """Words inside windows that occur twice or more.

    Sorting windows with their positions puts equal ones side by side.  Only
    texts with a repeated window take this path.
    """
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.cast("bigint").alias("i"))))
    # Bound as a lambda variable, so that it is computed once per text.
    repeated = F.transform(F.array(placed), lambda w: F.filter(
        w, lambda x, k: (x["h"] == F.get(w, k - 1)["h"]) | (x["h"] == F.get(w, k + 1)["h"])))
    starts = F.sort_array(F.transform(F.coalesce(F.get(repeated, F.lit(0)), F.array()), lambda x: x["i"]))
    zero = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end"))
    covered = F.aggregate(starts, zero, lambda total, i: F.struct(
        (total["n"] + i + WINDOW - F.greatest(i, total["end"])).alias("n"), (i + WINDOW).alias("end")))
    return F.when(F.size(windows) == F.size(F.array_distinct(windows)), F.lit(0).cast("bigint")).otherwise(covered["n"])


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` as one struct column ``row``, beside its text's statistics.

    * ``n_words``, ``word_chars``: words and the characters in them;
    * ``n_symbols``: characters ``#*$%&|<>``;
    * ``n_dup_lines``: lines holding a word that equal an earlier line;
    * ``n_repeat_words``: words in windows of five that occur again;
    * ``n_capitals``, ``n_marks``: letters A to Z, exclamation and question marks.

    A null text counts as empty.  The struct keeps ``docs``' own columns apart
    from these names.
    """
    base = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                       F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    words = F.filter(F.split("text", SPACES), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    hashed = (base.withColumn("words", words).withColumn("lines", lines)
              .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))))
    following = [lambda i, k=k: F.get(F.col("hashes"), i + k) for k in range(1, WINDOW)]
    windowed = hashed.withColumn("windows", F.when(F.size("hashes") < WINDOW, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0))),
                    lambda h, i: F.xxhash64(h, *(f(i) for f in following)))))
    statistics = F.struct(
        F.size("words").cast("bigint").alias("n_words"),
        F.aggregate("words", F.lit(0).cast("bigint"), lambda n, w: n + F.length(w)).alias("word_chars"),
        _occurrences(F.col("text"), r"[#*$%&|<>]").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col("hashes"), F.col("windows")).alias("n_repeat_words"),
        _occurrences(F.col("text"), "[A-Z]").alias("n_capitals"),
        _occurrences(F.col("text"), "[!?]").alias("n_marks"))
    # A generator of one row.  Spark moves filters below a projection, where
    # they would compute the statistics again, but not below a generator.
    return windowed.select("row", F.inline(F.array(statistics)))
