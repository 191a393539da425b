"""What was known about a customer at a moment: reviews in the light of earlier
purchases, and the chance of another purchase."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions import invoice_kind, line_amount, money_double, parse_customer_key, review_flag
from basketry.operators import duck

DAY_MICROSECONDS = 86_400_000_000


def review_purchase_context(reviews: DataFrame, dates: DataFrame, purchases: DataFrame) -> DataFrame:
    """For each dated review of a known customer: what they had spent when they
    posted it (``spent_before``), and the days since their last sale.

    Running totals go over a customer's days first and over the moments of one
    day then, so that a busy customer isn't one task's work.  Lines of the very
    moment of posting count.  Both values are null for who hadn't bought yet.
    """
    posted = (reviews.join(dates.where("posted_at IS NOT NULL").select("id_review", "posted_at"), "id_review")
              .select(parse_customer_key("cid").alias("CustomerID"), F.col("posted_at").alias("at"), "id_review",
                      review_flag("review_str").alias("positive_review"), F.lit(True).alias("is_review"))
              .where("CustomerID IS NOT NULL"))
    sold = F.when(invoice_kind("InvoiceNo") == "sale", F.col("InvoiceDate"))
    bought = (purchases.select(parse_customer_key("CustomerID").alias("CustomerID"), F.col("InvoiceDate").alias("at"),
                               line_amount().alias("amount"), sold.alias("sold"))
              .where("CustomerID IS NOT NULL").groupBy("CustomerID", "at")
              .agg(F.sum("amount").alias("amount"), F.max("sold").alias("sold")))
    events = (bought.withColumn("is_review", F.lit(False)).unionByName(posted, allowMissingColumns=True)
              .withColumn("day", F.to_date("at")))
    earlier = Window.partitionBy("CustomerID").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (events.groupBy("CustomerID", "day").agg(F.sum("amount").alias("amount"), F.max("sold").alias("sold"))
            .select("CustomerID", "day", F.sum("amount").over(earlier).alias("days_amount"),
                    F.max("sold").over(earlier).alias("days_sold")))
    same_day = (Window.partitionBy("CustomerID", "day").orderBy("at")
                .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    now = (events.withColumn("amount", F.sum("amount").over(same_day)).withColumn("sold", F.max("sold").over(same_day))
           .where("is_review").join(days, ["CustomerID", "day"]))
    spent = F.coalesce(F.col("amount") + F.col("days_amount"), "amount", "days_amount")
    since = F.timestamp_diff("MICROSECOND", F.coalesce("sold", "days_sold"), F.col("at")) / DAY_MICROSECONDS
    return now.select("id_review", "CustomerID", F.col("at").alias("posted_at"), "positive_review",
                      money_double(spent).alias("spent_before"), since.alias("days_since_sale"))


REVIEW_PURCHASE_CONTEXT_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS n, id_review, {duck.key('cid')} AS k, posted_at, {duck.FLAG} AS f
           FROM movie_reviews JOIN review_dates USING (id_review) WHERE posted_at IS NOT NULL),
p AS (SELECT {duck.key('CustomerID')} AS k, {duck.AMOUNT} AS amount, InvoiceDate,
             CASE WHEN InvoiceNo NOT LIKE 'C%' AND InvoiceNo NOT LIKE 'A%' THEN InvoiceDate END AS sold
      FROM purchase_lines)
SELECT id_review, r.k AS CustomerID, posted_at, f AS positive_review, {duck.money('sum(amount)')} AS spent_before,
       date_diff('microsecond', max(sold), posted_at) / {DAY_MICROSECONDS} AS days_since_sale
FROM r LEFT JOIN p ON r.k = p.k AND InvoiceDate <= posted_at
WHERE r.k IS NOT NULL GROUP BY n, id_review, r.k, posted_at, f
"""


def behavior_history(purchases: DataFrame, classified: DataFrame, dates: DataFrame) -> DataFrame:
    """The behaviour figures of every customer over time: a row for each stretch of days
    on which they stayed the same.

    ``classified`` needs id_review, cid and positive_review; reviews without a date in ``dates``
    are left out.  ``valid_to`` is null for the stretch that still holds.  Lines and
    reviews are added up by day first, so a customer's history is never longer than the calendar.
    """
    bought = purchases.select(parse_customer_key("CustomerID").alias("CustomerID"), F.to_date("InvoiceDate").alias("day"),
                              line_amount().alias("amount"), F.lit(1).alias("line"))
    wrote = (classified.join(dates.where("posted_at IS NOT NULL").select("id_review", "posted_at"), "id_review")
             .select(parse_customer_key("cid").alias("CustomerID"), F.to_date("posted_at").alias("day"),
                     F.col("positive_review").cast("int").alias("flag"), F.lit(1).alias("review")))
    sums = ("amount", "flag", "flags", "line", "review")
    days = (bought.unionByName(wrote, allowMissingColumns=True).where("CustomerID IS NOT NULL")
            .withColumn("flags", F.when(F.col("flag").isNotNull(), 1)).groupBy("CustomerID", "day").agg(*[F.sum(c).alias(c) for c in sums]))
    in_order = Window.partitionBy("CustomerID").orderBy("day")
    to_date = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    figures = F.struct(money_double(F.col("amount")).alias("amount_spent"), F.coalesce("flags", F.lit(0)).cast("int").alias("review_count"),
                       F.col("flag").cast("int").alias("review_score"))
    known = (days.select("CustomerID", "day", *[F.sum(c).over(to_date).alias(c) for c in sums])
             .where("line > 0 AND review > 0").select("CustomerID", "day", figures.alias("figures")))
    return (known.withColumn("last", F.lag("figures").over(in_order)).where(~F.col("figures").eqNullSafe(F.col("last")))
            .select("CustomerID", F.col("day").alias("valid_from"), F.date_sub(F.lead("day").over(in_order), 1).alias("valid_to"), "figures.*"))


BEHAVIOR_HISTORY_SQL = f"""
WITH e AS (SELECT {duck.key('CustomerID')} AS k, CAST(InvoiceDate AS DATE) AS day, {duck.AMOUNT} AS amount, NULL AS f, 1 AS p, 0 AS r
           FROM purchase_lines
           UNION ALL
           SELECT {duck.key('cid')}, CAST(posted_at AS DATE), NULL, {duck.FLAG}, 0, 1
           FROM movie_reviews JOIN review_dates USING (id_review) WHERE posted_at IS NOT NULL),
d AS (SELECT DISTINCT k, day FROM e WHERE k IS NOT NULL),
t AS (SELECT d.k, d.day, {duck.money('sum(amount)')} AS spent, CAST(count(f) AS INTEGER) AS c, CAST(sum(f) AS INTEGER) AS s
      FROM d JOIN e ON e.k = d.k AND e.day <= d.day GROUP BY d.k, d.day HAVING sum(p) > 0 AND sum(r) > 0),
n AS (SELECT *, row_number() OVER w AS n, lag(spent) OVER w AS spent0, lag(c) OVER w AS c0, lag(s) OVER w AS s0
      FROM t WINDOW w AS (PARTITION BY k ORDER BY day))
SELECT k AS CustomerID, day AS valid_from, lead(day) OVER (PARTITION BY k ORDER BY day) - 1 AS valid_to,
       spent AS amount_spent, c AS review_count, s AS review_score
FROM n WHERE n = 1 OR spent IS DISTINCT FROM spent0 OR c <> c0 OR s IS DISTINCT FROM s0
"""


def _habits(sales: DataFrame, moment: dt.datetime) -> DataFrame:
    """Buying habits of every customer by the sales before ``moment``."""
    until = F.lit(moment).cast("timestamp_ntz")
    age = F.timestamp_diff("HOUR", F.col("InvoiceDate"), until) / 24
    per_invoice = (sales.where(F.col("InvoiceDate") < until).groupBy("CustomerID", "InvoiceNo")
                   .agg(F.min(age).alias("age"), F.count(F.lit(1)).alias("lines")))
    recent = [F.log1p(F.count_if(F.col("age") <= days)).alias(f"invoices_{days}") for days in (30, 90)]
    return per_invoice.groupBy("CustomerID").agg(
        F.log1p(F.min("age")).alias("recency"), F.log1p(F.max("age")).alias("tenure"),
        F.log1p(F.count(F.lit(1))).alias("invoices"), F.log1p(F.sum("lines")).alias("lines"), *recent)


def repeat_purchase_model(purchases: DataFrame, as_of: dt.datetime = dt.datetime(2026, 9, 1),
                          horizon: dt.timedelta = dt.timedelta(days=90)) -> DataFrame:
    """How likely each customer is to buy within ``horizon`` from ``as_of`` on.

    The model learns from the last full horizon before ``as_of``: from the habits
    at its start, and who bought in it.  Without customers at that time
    there is nothing to learn, and everyone scores 0.5.
    """
    sales = (purchases.where(invoice_kind("InvoiceNo") == "sale")
             .select(parse_customer_key("CustomerID").alias("CustomerID"), "InvoiceNo", "InvoiceDate")
             .where("CustomerID IS NOT NULL"))
    start = as_of - horizon
    inside = F.col("InvoiceDate").between(F.lit(start).cast("timestamp_ntz"),
                                          F.lit(as_of - dt.timedelta(microseconds=1)).cast("timestamp_ntz"))
    again = sales.where(inside).select("CustomerID", F.lit(1.0).alias("label")).distinct()
    known = _habits(sales, start)
    gather = VectorAssembler(inputCols=known.columns[1:], outputCol="features")
    rows = gather.transform(known.join(again, "CustomerID", "left").fillna(0.0, ["label"])).select("features", "label")
    habits = _habits(sales, as_of)
    if rows.isEmpty():
        return habits.select("CustomerID", F.lit(0.5).alias("score"))
    model = LogisticRegression(regParam=0.01).fit(rows)
    return (model.transform(gather.transform(habits))
            .select("CustomerID", vector_to_array("probability")[1].alias("score")))
