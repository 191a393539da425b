"""Remove runs of lines that were seen before, by windows of lines.

Lines are hashed.  From every line on, the shortest run of consecutive lines
with at least ``least_words`` words is a window.  Two places that share a run of
that many words share a window, so no such run is missed.  All windows are kept,
one for each line, and matched as a whole: a single line that many texts share
doesn't bring these together.  Each is joined with the first place where the same
window occurs.  From there the match is extended to both sides, as far as lines
agree, and the later one of the two runs is removed.

Only built-in expressions, joins and aggregations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.sources.workspace import new_work_dir


def _windows(hashes: Column, ends: Column, least_words: int) -> Column:
    """For each line with a whole window after it: the line's place, the smallest
    hash of the window's lines and the hash of the window.  ``ends`` counts the
    words up to each line's end."""
    def window(end: Column, i: Column) -> Column:
        before = F.when(i > 0, F.element_at(ends, i)).otherwise(F.lit(0))
        # every line has a word, so a window has no more lines than words
        size = F.size(F.filter(F.slice(ends, i + 1, F.lit(least_words)), lambda e: e - before < least_words)) + 1
        inside = F.slice(hashes, i + 1, size)
        return F.when(F.element_at(ends, -1) - before >= least_words, F.struct(
            i.alias("line"), F.array_min(inside).alias("fingerprint"), F.xxhash64(inside).alias("window")))

    return F.filter(F.transform(ends, window), lambda w: w.isNotNull())


def _agreeing_runs() -> Column:
    """Around each matched window, the lines up to the nearest ones that differ
    from the first place's, as numbers of the text's lines."""
    low, high = F.greatest("shift", F.lit(0)), F.least(F.size("hashes"), F.size("first_hashes") + F.col("shift")) - 1
    differ = F.filter(F.sequence(low, high), lambda i: F.get("hashes", i) != F.get("first_hashes", i - F.col("shift")))
    runs = F.transform("matched", lambda m: F.struct(
        (F.coalesce(F.array_max(F.filter(differ, lambda x: x < m)) + 1, low)).alias("from"),
        (F.coalesce(F.array_min(F.filter(differ, lambda x: x > m)) - 1, high)).alias("to")))
    return F.transform(F.array_distinct(runs), lambda r: F.struct(
        F.get("numbers", r["from"]).alias("from"), F.get("numbers", r["to"]).alias("to")))


def dedup_lines(docs: DataFrame, least_words: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``text`` without the removed lines, ``n_lines`` and ``n_removed``
    for every row of ``docs``.

    A run of lines with at least ``least_words`` words is removed where it has
    occurred before, in a document of a smaller key or further up in the same
    one.  Lines are compared without blanks at their ends.  Blank lines don't
    count, but those inside a removed run go with it.  A null text stays null and
    has no lines.  Rows that agree in key and text are one document and get the
    same result; a null key comes before all others.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("row"))
    lines = F.filter(F.transform(F.split("text", "\n"), lambda line, i: F.struct(
        i.alias("number"), F.xxhash64(F.btrim(line)).alias("hash"),
        F.regexp_count(line, F.lit(r"\S++")).alias("words"))), lambda x: x["words"] > 0)
    ends = F.aggregate("lines.words", F.array().cast("array<int>"), lambda done, n: F.concat(
        done, F.array(F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)) + n)))
    folder = new_work_dir(spark, "lines")
    (docs.where(F.col("text").isNotNull()).select("key", "row", lines.alias("lines"))
     .select("key", "row", F.col("lines.number").alias("numbers"), F.col("lines.hash").alias("hashes"), ends.alias("ends"))
     .where(F.get("ends", F.size("ends") - 1) >= least_words).write.parquet(folder))
    texts = spark.read.parquet(folder)

    windows = (texts.select("key", "row", F.explode(_windows(F.col("hashes"), F.col("ends"), least_words)).alias("w"))
               .select("key", "row", "w.*"))
    first = windows.groupBy("fingerprint", "window").agg(
        F.min(F.struct("key", "row", "line")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    matches = (windows.join(first, ["fingerprint", "window"])
               .where(F.struct("key", "row", "line") > F.col("first"))
               .groupBy("key", "row", F.col("first.key").alias("first_key"), F.col("first.row").alias("first_row"),
                        (F.col("line") - F.col("first.line")).alias("shift"))
               .agg(F.collect_set("line").alias("matched")))
    once = texts.select("key", "row", "numbers", "hashes").dropDuplicates(["key", "row"])
    own = once.select(F.col("key").alias("own_key"), F.col("row").alias("own_row"), "numbers", "hashes")
    other = once.select(F.col("key").alias("other_key"), F.col("row").alias("other_row"), F.col("hashes").alias("first_hashes"))
    runs = (matches
            .join(own, F.col("key").eqNullSafe(F.col("own_key")) & (F.col("row") == F.col("own_row")))
            .join(other, F.col("first_key").eqNullSafe(F.col("other_key")) & (F.col("first_row") == F.col("other_row")))
            .select(F.col("key").alias("cut_key"), F.col("row").alias("cut_row"), _agreeing_runs().alias("runs"))
            .groupBy("cut_key", "cut_row").agg(F.array_distinct(F.flatten(F.collect_list("runs"))).alias("runs")))
    split = F.split("text", "\n")
    kept = F.filter(split, lambda line, i: ~F.exists("runs", lambda r: i.between(r["from"], r["to"])))
    cut = F.col("runs").isNotNull()
    n_lines = F.coalesce(F.size(split), F.lit(0))
    return (docs.join(runs, F.col("key").eqNullSafe(F.col("cut_key")) & (F.col("row") == F.col("cut_row")), "left")
            .withColumn("kept", F.when(cut, kept))
            .select(F.col("key").alias(key), F.when(cut, F.array_join("kept", "\n")).otherwise(F.col("text")).alias(text),
                    F.when(F.col("text").isNull(), 0).otherwise(n_lines).alias("n_lines"),
                    F.when(cut, n_lines - F.size("kept")).otherwise(0).alias("n_removed")))
