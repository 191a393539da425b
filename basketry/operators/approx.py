"""Approximate reports: distinct counts, quantiles and heavy hitters.

These use Spark's mergeable sketches (theta sketches for distinct counts,
Greenwald-Khanna summaries for quantiles), which aggregate partially on each
task and merge in the shuffle, so their memory per group is fixed however
large the group grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.purchases import prepare_purchases

QUANTILE_PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_distinct_customers_monthly(purchases: DataFrame, log_entries: int = 14) -> DataFrame:
    """Estimated distinct buying customers and stock codes per month.

    Theta sketches of ``2 ** log_entries`` entries are exact up to that many
    distinct values and have a standard error below 1 % beyond.
    """
    def distinct(column: str) -> F.Column:
        return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(column, log_entries)), F.lit(0)).cast("long")

    p = prepare_purchases(purchases)
    return p.groupBy("month").agg(
        distinct("ckey").alias("customers"),
        distinct("StockCode").alias("stock_codes"))


def approx_line_amount_quantiles(purchases: DataFrame, probabilities=QUANTILE_PROBABILITIES,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of line amounts, overall ('ALL') and per
    Country ('(null)' for a null Country).  Rank error is at most
    1 / accuracy of the group size."""
    p = (prepare_purchases(purchases).where(F.col("amount").isNotNull())
         .select(F.coalesce("Country", F.lit("(null)")).alias("grp"),
                 F.col("amount").cast("double").alias("a")))
    probs = list(probabilities)
    per = p.groupBy("grp").agg(F.percentile_approx("a", probs, accuracy).alias("q"))
    overall = p.agg(F.percentile_approx("a", probs, accuracy).alias("q")).select(
        F.lit("ALL").alias("grp"), "q")
    both = per.unionByName(overall)
    return both.select("grp", F.posexplode("q").alias("i", "value")).select(
        "grp", F.element_at(F.array(*[F.lit(float(x)) for x in probs]), F.col("i") + 1).alias("p"),
        "value")


def approx_top_stock_codes(purchases: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` stock codes by number of lines (ties by code).

    Counting by code is a partial/final aggregation (one row per code and
    task before the shuffle), so counts are exact; the top-k is a
    take-ordered (per-partition top-k, then a merge of ``top`` rows per
    partition), never a sort of all codes in one task.
    """
    counts = purchases.groupBy("StockCode").agg(F.count(F.lit(1)).alias("lines"))
    best = counts.orderBy(F.col("lines").desc(), F.col("StockCode")).limit(top)
    w = Window.orderBy(F.col("lines").desc(), F.col("StockCode"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "StockCode", "lines")
