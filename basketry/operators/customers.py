"""Customer history: RFM, cohorts, invoice gaps, ranks and price history.

Per-customer sequences are skewed (one customer carries a large share of
all lines), so ordered work that would otherwise be a per-customer window
uses ``basketry.operators.ranking``: exact positions from a range-partitioned
sort, and predecessors through an evenly hashed equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions import money_double
from basketry.operators import duck
from basketry.operators.purchases import invoices_with_country, prepare_purchases
from basketry.operators.ranking import carry_forward, exact_quantiles, ordered_positions, running_balance, with_value_ranks
from basketry.sources.workspace import shared_root

DEFAULT_AS_OF = "2026-12-01 00:00:00"


def _days_between(start, end) -> F.Column:
    return F.timestamp_diff("MICROSECOND", start, end) / 1e6 / 86400.0


def customer_rfm(purchases: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recency (whole days), frequency (sale invoices) and monetary value per
    customer with at least one sale invoice before ``as_of``."""
    cut = F.lit(as_of).cast("timestamp_ntz")
    p = (prepare_purchases(purchases)
         .where((F.col("InvoiceDate") < cut) & F.col("ckey").isNotNull()))
    sale = F.col("kind") == "sale"
    g = p.groupBy(F.col("ckey").alias("CustomerID")).agg(
        F.max(F.when(sale, F.col("InvoiceDate"))).alias("last_sale"),
        F.count_distinct(F.when(sale, F.col("InvoiceNo"))).alias("frequency"),
        money_double(F.sum("amount"), True).alias("monetary"))
    recency = F.floor(F.timestamp_diff("MICROSECOND", F.col("last_sale"), cut) / (86400 * 1_000_000))
    return (g.where(F.col("frequency") > 0)
            .select("CustomerID", recency.cast("int").alias("recency_days"), "frequency", "monetary"))


def customer_rfm_sql(as_of: str = DEFAULT_AS_OF) -> str:
    return f"""
WITH p AS (SELECT * FROM ({duck.PURCHASES}) WHERE InvoiceDate < TIMESTAMP '{as_of}' AND ckey IS NOT NULL),
g AS (SELECT ckey AS CustomerID, max(CASE WHEN kind = 'sale' THEN InvoiceDate END) AS last_sale,
             count(DISTINCT CASE WHEN kind = 'sale' THEN InvoiceNo END) AS frequency,
             coalesce({duck.money('sum(amount)')}, 0) AS monetary FROM p GROUP BY ckey)
SELECT CustomerID,
       CAST(floor((epoch_us(TIMESTAMP '{as_of}') - epoch_us(last_sale)) / 86400000000) AS INTEGER) AS recency_days,
       frequency, monetary
FROM g WHERE frequency > 0
"""


def _quintile(ranked: DataFrame, name: str) -> DataFrame:
    score = (1 + F.floor(5 * F.col("smaller") / F.col("group_rows"))).cast("int")
    return ranked.select("CustomerID", score.alias(name))


def rfm_scores(rfm: DataFrame) -> DataFrame:
    """Quintile scores 1-5; tied customers share a score, recent buyers score
    high on recency."""
    shared_root(rfm.sparkSession)
    base = rfm.select("CustomerID", (-F.col("recency_days")).alias("neg_recency"),
                      "frequency", "monetary").checkpoint()
    r = _quintile(with_value_ranks(base, [], "neg_recency"), "r_score")
    f = _quintile(with_value_ranks(base, [], "frequency"), "f_score")
    m = _quintile(with_value_ranks(base, [], "monetary"), "m_score")
    out = r.join(f, "CustomerID").join(m, "CustomerID")
    return out.select("CustomerID", "r_score", "f_score", "m_score",
                      F.concat_ws("", "r_score", "f_score", "m_score").alias("segment"))


def rfm_scores_sql(as_of: str = DEFAULT_AS_OF) -> str:
    return f"""
WITH r AS ({customer_rfm_sql(as_of)}), n AS (SELECT count(*) AS n FROM r),
s AS (SELECT CustomerID,
             CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
             CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
             CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n) AS INTEGER) AS m_score
      FROM r, n)
SELECT *, concat(r_score, f_score, m_score) AS segment FROM s
"""


def _sale_lines_with_key(purchases: DataFrame) -> DataFrame:
    return (prepare_purchases(purchases)
            .where((F.col("kind") == "sale") & F.col("ckey").isNotNull()))


def monthly_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort buying again k months later."""
    km = _sale_lines_with_key(purchases).select("ckey", "month").distinct()
    km = km.withColumn("cohort", F.min("month").over(Window.partitionBy("ckey")))
    offset = (F.months_between("month", "cohort")).cast("int")
    active = km.groupBy("cohort", offset.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active"))
    sizes = active.where(F.col("month_offset") == 0).select("cohort", F.col("active").alias("cohort_size"))
    return (active.join(sizes, "cohort")
            .select("cohort", "month_offset", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


MONTHLY_COHORT_RETENTION_SQL = f"""
WITH km AS (SELECT DISTINCT ckey, month FROM ({duck.PURCHASES}) WHERE kind = 'sale' AND ckey IS NOT NULL),
c AS (SELECT ckey, month, min(month) OVER (PARTITION BY ckey) AS cohort FROM km),
a AS (SELECT cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS month_offset, count(*) AS active
      FROM c GROUP BY 1, 2),
s AS (SELECT cohort, active AS cohort_size FROM a WHERE month_offset = 0)
SELECT cohort, month_offset, cohort_size, active, active / cohort_size AS retention FROM a JOIN s USING (cohort)
"""


def days_between_invoices(purchases: DataFrame) -> DataFrame:
    """Time since the customer's previous sale invoice, per customer and
    invoice (first invoice omitted).  Invoices are ordered by their earliest
    line time, ties by InvoiceNo."""
    # an invoice's time is over all its lines, whatever key they carry
    inv = (prepare_purchases(purchases).where(F.col("kind") == "sale")
           .groupBy("InvoiceNo", "ckey").agg(F.min("InvoiceDate").alias("t"))
           .withColumn("t", F.min("t").over(Window.partitionBy("InvoiceNo"))).where(F.col("ckey").isNotNull())
           .withColumn("_order", F.struct("t", "InvoiceNo")))
    return (carry_forward(inv, ["ckey"], "_order", F.col("t"), "prev_t").where(F.col("prev_t").isNotNull())
            .select(F.col("ckey").alias("CustomerID"), "InvoiceNo",
                    _days_between(F.col("prev_t"), F.col("t")).alias("gap_days")))


DAYS_BETWEEN_INVOICES_SQL = f"""
WITH s AS (SELECT * FROM ({duck.PURCHASES}) WHERE kind = 'sale'),
t AS (SELECT InvoiceNo, min(InvoiceDate) AS t FROM s GROUP BY 1),
i AS (SELECT DISTINCT ckey, InvoiceNo FROM s WHERE ckey IS NOT NULL),
o AS (SELECT ckey, InvoiceNo, t, lag(t) OVER (PARTITION BY ckey ORDER BY t, InvoiceNo) AS pt
      FROM i JOIN t USING (InvoiceNo))
SELECT ckey AS CustomerID, InvoiceNo, (epoch_us(t) - epoch_us(pt)) / 1e6 / 86400.0 AS gap_days
FROM o WHERE pt IS NOT NULL
"""


def new_vs_returning_customers_monthly(purchases: DataFrame) -> DataFrame:
    """Per month: new and returning buying customers and their revenue."""
    km = (_sale_lines_with_key(purchases).groupBy("ckey", "month")
          .agg(F.sum("amount").alias("s")))
    km = km.withColumn("first", F.min("month").over(Window.partitionBy("ckey")))
    new = F.col("month") == F.col("first")
    return km.groupBy("month").agg(
        F.count(F.when(new, 1)).alias("new_customers"),
        F.count(F.when(~new, 1)).alias("returning_customers"),
        money_double(F.sum(F.when(new, F.col("s"))), True).alias("new_revenue"),
        money_double(F.sum(F.when(~new, F.col("s"))), True).alias("returning_revenue"))


NEW_VS_RETURNING_CUSTOMERS_MONTHLY_SQL = f"""
WITH km AS (SELECT ckey, month, sum(amount) AS s FROM ({duck.PURCHASES})
            WHERE kind = 'sale' AND ckey IS NOT NULL GROUP BY 1, 2),
f AS (SELECT *, month = min(month) OVER (PARTITION BY ckey) AS is_new FROM km)
SELECT month, count(*) FILTER (WHERE is_new) AS new_customers,
       count(*) FILTER (WHERE NOT is_new) AS returning_customers,
       coalesce({duck.money('sum(s) FILTER (WHERE is_new)')}, 0) AS new_revenue,
       coalesce({duck.money('sum(s) FILTER (WHERE NOT is_new)')}, 0) AS returning_revenue
FROM f GROUP BY month
"""


def main_country(purchases: DataFrame) -> DataFrame:
    """Per non-null customer key: the country on most of its lines (ties by
    smallest text); null Country ignored; null when the customer has none."""
    p = prepare_purchases(purchases).where(F.col("ckey").isNotNull())
    per = p.groupBy("ckey", "Country").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy(F.col("ckey").alias("CustomerID")).agg(
        F.min_by("Country", F.struct(F.col("Country").isNull(), -F.col("n"), F.col("Country")))
        .alias("main_country"))


def customer_spend_rank(spend: DataFrame, countries: DataFrame) -> DataFrame:
    """Dense rank by spend within the main country and rank (with gaps)
    overall, both descending.  ``spend`` is customer_spend; ``countries`` is
    ``main_country``."""
    base = (spend.where(F.col("CustomerID").isNotNull() & F.col("amount_spent").isNotNull())
            .join(countries, "CustomerID", "left")
            .withColumn("_neg", -F.col("amount_spent")))
    overall = ordered_positions(base, [], "_neg").select(
        "CustomerID", (F.col("smaller") + 1).cast("int").alias("overall_rank"))
    values = base.select("main_country", "_neg").distinct()
    dense = ordered_positions(values, ["main_country"], "_neg").select(
        F.col("main_country").alias("_d_country"), F.col("_neg").alias("_d_neg"),
        (F.col("position") + 1).cast("int").alias("country_rank"))
    with_dense = base.join(dense, [F.col("_neg") == F.col("_d_neg"),
                                   F.col("main_country").eqNullSafe(F.col("_d_country"))])
    with_dense = with_dense.select("CustomerID", "main_country", "amount_spent", "country_rank")
    return (with_dense.join(overall, "CustomerID")
            .select("CustomerID", "main_country", "amount_spent", "country_rank", "overall_rank"))


CUSTOMER_SPEND_RANK_SQL = f"""
WITH s AS (SELECT ckey AS CustomerID, {duck.money('sum(amount)')} AS amount_spent
           FROM ({duck.PURCHASES}) WHERE ckey IS NOT NULL GROUP BY 1),
per AS (SELECT ckey, Country, count(*) AS n FROM ({duck.PURCHASES})
        WHERE ckey IS NOT NULL AND Country IS NOT NULL GROUP BY 1, 2),
mc AS (SELECT ckey AS CustomerID, arg_min(Country, (-n, Country)) AS main_country FROM per GROUP BY 1),
b AS (SELECT s.CustomerID, mc.main_country, amount_spent FROM s LEFT JOIN mc USING (CustomerID)
      WHERE amount_spent IS NOT NULL)
SELECT CustomerID, main_country, amount_spent,
       CAST(dense_rank() OVER (PARTITION BY main_country ORDER BY amount_spent DESC) AS INTEGER) AS country_rank,
       CAST(rank() OVER (ORDER BY amount_spent DESC) AS INTEGER) AS overall_rank
FROM b
"""


def cancellation_matching(purchases: DataFrame) -> DataFrame:
    """Each cancellation line matched to the latest sale line at or before
    it with the same customer key and StockCode (an as-of join).

    Sales and cancellations of one (customer, code) form one stream ordered
    by (InvoiceDate, sales before cancellations at the same instant, index), in
    which the last sale is carried forward to the cancellations after it.
    """
    p = prepare_purchases(purchases).where(F.col("kind").isin("sale", "cancellation"))
    is_cancel = F.col("kind") == "cancellation"
    keyed = p.where(F.col("ckey").isNotNull()).select(
        "ckey", "StockCode", "index", "InvoiceDate", is_cancel.alias("c"),
        F.struct("InvoiceDate", is_cancel.alias("c"), "index").alias("_order"))
    # only what some customer gave back can be matched
    keyed = keyed.join(keyed.where("c").select("ckey", "StockCode").distinct(), ["ckey", "StockCode"], "left_semi")
    sale = F.when(~F.col("c"), F.struct("index", "InvoiceDate"))
    matched = carry_forward(keyed, ["ckey", "StockCode"], "_order", sale, "sale").where("c").select(
        "index", F.col("sale.index").alias("matched_index"),
        _days_between(F.col("sale.InvoiceDate"), F.col("InvoiceDate")).alias("gap_days"))
    unkeyed = p.where(is_cancel & F.col("ckey").isNull()).select(
        "index", F.lit(None).cast("bigint").alias("matched_index"),
        F.lit(None).cast("double").alias("gap_days"))
    return matched.unionByName(unkeyed)


CANCELLATION_MATCHING_SQL = f"""
WITH p AS (SELECT * FROM ({duck.PURCHASES})),
c AS (SELECT index, ckey, StockCode, InvoiceDate FROM p WHERE kind = 'cancellation'),
s AS (SELECT index, ckey, StockCode, InvoiceDate FROM p WHERE kind = 'sale' AND ckey IS NOT NULL),
m AS (SELECT c.index, s.index AS si, s.InvoiceDate AS sd,
             row_number() OVER (PARTITION BY c.index ORDER BY s.InvoiceDate DESC, s.index DESC) AS rn
      FROM c JOIN s ON c.ckey = s.ckey AND c.StockCode = s.StockCode AND s.InvoiceDate <= c.InvoiceDate)
SELECT c.index, m.si AS matched_index, (epoch_us(c.InvoiceDate) - epoch_us(m.sd)) / 1e6 / 86400.0 AS gap_days
FROM c LEFT JOIN m ON c.index = m.index AND m.rn = 1
"""


def unbacked_refunds(purchases: DataFrame) -> DataFrame:
    """Cancelled lines that give back more units of an item than the customer still held:
    bought before and not yet returned.

    ``held`` is the count just before the line, ``unbacked`` what goes beyond it, and
    ``unbacked_amount`` its exact price.
    """
    units, is_cancel = F.col("Quantity").cast("bigint"), F.col("kind") == "cancellation"
    p = (prepare_purchases(purchases).where(F.col("kind").isin("sale", "cancellation") & F.col("ckey").isNotNull())
         .select("index", "ckey", "StockCode", "unit_price", F.struct("InvoiceDate", "index").alias("_order"),
                 F.when(is_cancel, F.least(units, F.lit(0))).otherwise(F.greatest(units, F.lit(0))).alias("change")))
    back = F.col("change") < 0
    # only what some customer gave back can be unbacked
    p = p.join(p.where(back).select("ckey", "StockCode").distinct(), ["ckey", "StockCode"], "left_semi")
    unbacked = -F.col("change") - F.col("held")
    return (running_balance(p, ["ckey", "StockCode"], "_order", F.col("change"), "held").where(back & (unbacked > 0))
            .select("index", F.col("ckey").alias("CustomerID"), "StockCode", (-F.col("change")).alias("returned"), "held",
                    unbacked.alias("unbacked"),
                    (unbacked.cast("decimal(20,0)") * F.col("unit_price")).cast("decimal(38,4)").alias("unbacked_amount")))


UNBACKED_REFUNDS_SQL = f"""
WITH p AS (SELECT *, CASE WHEN kind = 'sale' THEN greatest(Quantity, 0) ELSE least(Quantity, 0) END AS change
           FROM ({duck.PURCHASES}) WHERE kind IN ('sale', 'cancellation') AND ckey IS NOT NULL),
s AS (SELECT *, sum(change) OVER (PARTITION BY ckey, StockCode ORDER BY InvoiceDate, index ROWS UNBOUNDED PRECEDING) AS total
      FROM p),
h AS (SELECT *, total - change - least(0, coalesce(min(total) OVER (
          PARTITION BY ckey, StockCode ORDER BY InvoiceDate, index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS held
      FROM s)
SELECT index, ckey AS CustomerID, StockCode, -change AS returned, held, -change - held AS unbacked,
       (-change - held) * unit_price AS unbacked_amount
FROM h WHERE change < 0 AND -change > held
"""


def price_changes(purchases: DataFrame) -> DataFrame:
    """Every change of a stock code's positive sale price from one line to
    the next in (InvoiceDate, index) order."""
    p = (prepare_purchases(purchases)
         .where((F.col("kind") == "sale") & (F.col("unit_price") > 0))
         .select("index", "StockCode", "InvoiceDate", "unit_price",
                 F.struct("InvoiceDate", "index").alias("_order")))
    prev = carry_forward(p, ["StockCode"], "_order", F.col("unit_price"), "prev_unit_price")
    # exact difference, then a double division (decimal division would cap the scale)
    ch = ((F.col("unit_price") - F.col("prev_unit_price")).cast("double")
          / F.col("prev_unit_price").cast("double"))
    return (prev.where(F.col("prev_unit_price").isNotNull()
                       & (F.col("unit_price") != F.col("prev_unit_price")))
            .select("index", "StockCode", "InvoiceDate",
                    F.col("prev_unit_price").alias("old_price"),
                    F.col("unit_price").alias("new_price"), ch.cast("double").alias("change")))


PRICE_CHANGES_SQL = f"""
WITH p AS (SELECT index, StockCode, InvoiceDate, unit_price,
                  lag(unit_price) OVER (PARTITION BY StockCode ORDER BY InvoiceDate, index) AS old_price
           FROM ({duck.PURCHASES}) WHERE kind = 'sale' AND unit_price > 0)
SELECT index, StockCode, InvoiceDate, old_price, unit_price AS new_price,
       CAST((unit_price - old_price) / old_price AS DOUBLE) AS change
FROM p WHERE old_price IS NOT NULL AND unit_price <> old_price
"""


def median_invoice_value_by_country(purchases: DataFrame) -> DataFrame:
    """Exact lower median, 90th percentile and mean of sale invoice amounts
    per country (the country of the invoice's first line)."""
    inv = (invoices_with_country(purchases)
           .where((F.col("kind") == "sale") & F.col("amount").isNotNull())
           .select(F.col("first_country").alias("Country"), "amount"))
    q = exact_quantiles(inv, ["Country"], "amount", [0.5, 0.9])
    piv = q.groupBy("Country").agg(
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.9, F.col("value"))).alias("p90"))
    # the mean is rounded once, half-even, from whole cents
    cents = F.sum((F.col("amount").cast("decimal(20,2)") * 100).cast("long"))
    stats = inv.groupBy("Country").agg(F.count(F.lit(1)).alias("invoices"), cents.alias("cents"))
    rest = F.pmod("cents", "invoices")
    whole = F.expr("(cents - pmod(cents, invoices)) div invoices")
    up = (2 * rest > F.col("invoices")) | ((2 * rest == F.col("invoices")) & (F.pmod(whole, F.lit(2)) == 1))
    stats = stats.select("Country", "invoices", ((whole + up.cast("long")) / 100.0).alias("mean"))
    cond = stats["Country"].eqNullSafe(piv["Country"])
    return (stats.join(piv, cond).select(stats["Country"], "invoices", "median", "p90", "mean"))


MEDIAN_INVOICE_VALUE_BY_COUNTRY_SQL = f"""
WITH p AS (SELECT * FROM ({duck.PURCHASES})),
i AS (SELECT InvoiceNo, arg_min(Country, index) AS Country, {duck.money('sum(amount)')} AS amount,
             any_value(kind) AS kind FROM p GROUP BY InvoiceNo),
s AS (SELECT Country, amount, row_number() OVER (PARTITION BY Country ORDER BY amount) AS rn,
             count(*) OVER (PARTITION BY Country) AS n FROM i WHERE kind = 'sale' AND amount IS NOT NULL)
SELECT Country, any_value(n) AS invoices,
       max(amount) FILTER (WHERE rn = greatest(ceil(n * 0.5), 1)) AS median,
       max(amount) FILTER (WHERE rn = greatest(ceil(n * 0.9), 1)) AS p90,
       CAST(round_even(avg(CAST(amount AS DECIMAL(38,2))), 2) AS DOUBLE) AS mean
FROM s GROUP BY Country
"""


def daily_sales_rolling_7d(purchases: DataFrame) -> DataFrame:
    """Daily net revenue over the full day range with a trailing 7-day sum
    and average.  The day table is bounded by the calendar span, so its
    un-partitioned rolling window is small."""
    p = prepare_purchases(purchases).withColumn("day", F.to_date("InvoiceDate"))
    daily = p.groupBy("day").agg(F.sum("amount").alias("s"))
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    full = days.join(daily, "day", "left")
    w = Window.orderBy("day")
    seven = w.rowsBetween(-6, 0)
    roll = F.sum(F.coalesce("s", F.lit(0).cast("decimal(38,4)"))).over(seven)
    n = F.count(F.lit(1)).over(seven)
    rolling = money_double(roll, True)
    return full.select("day", money_double(F.col("s"), True).alias("revenue"),
                       rolling.alias("rolling_7d"), (rolling / n).alias("rolling_avg"))


DAILY_SALES_ROLLING_7D_SQL = f"""
WITH d AS (SELECT CAST(InvoiceDate AS DATE) AS day, sum(amount) AS s FROM ({duck.PURCHASES}) GROUP BY 1),
r AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
f AS (SELECT r.day, coalesce(d.s, 0) AS s FROM r LEFT JOIN d USING (day))
SELECT day, coalesce({duck.money('s')}, 0) AS revenue,
       {duck.money('sum(s) OVER w')} AS rolling_7d,
       {duck.money('sum(s) OVER w')} / count(*) OVER w AS rolling_avg
FROM f WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""
