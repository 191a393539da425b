"""Purchase-line reports: amounts, invoices, revenue by month and country.

All money is summed exactly as decimal and rounded half-even to cents at the
end (``money_double``).  Aggregations group on low-cardinality or naturally
bounded keys, so Spark's partial (map-side) aggregation collapses hot keys
such as the busiest customer before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions import (
    invoice_kind,
    line_amount,
    money_double,
    month_start,
    parse_customer_key,
    unit_price,
)
from basketry.operators import duck


def prepare_purchases(purchases: DataFrame) -> DataFrame:
    """Add the derived columns every purchase report uses: ``ckey`` (int
    customer key), ``unit_price``, ``amount``, ``kind`` and ``month``.
    Unused derivations are pruned by Catalyst, so this costs nothing."""
    return purchases.withColumns({
        "ckey": parse_customer_key("CustomerID"),
        "unit_price": unit_price("UnitPrice"),
        "amount": line_amount("Quantity", "UnitPrice"),
        "kind": invoice_kind("InvoiceNo"),
        "month": month_start("InvoiceDate"),
    })


def line_amounts(purchases: DataFrame) -> DataFrame:
    """Exact money amount of every purchase line: no rounding, nothing dropped."""
    p = prepare_purchases(purchases)
    return p.select("index", "unit_price", "amount")


LINE_AMOUNTS_SQL = f"SELECT index, {duck.PRICE} AS unit_price, {duck.AMOUNT} AS amount FROM purchase_lines"


def customer_spend(purchases: DataFrame) -> DataFrame:
    """Net spend and line count per customer key (null keys form one group)."""
    p = prepare_purchases(purchases)
    return (p.groupBy(F.col("ckey").alias("CustomerID"))
            .agg(money_double(F.sum("amount")).alias("amount_spent"),
                 F.count(F.lit(1)).alias("lines")))


CUSTOMER_SPEND_SQL = f"""
SELECT ckey AS CustomerID, {duck.money('sum(amount)')} AS amount_spent, count(*) AS lines
FROM ({duck.PURCHASES}) GROUP BY ckey
"""


def spend_text_rounding(purchases: DataFrame) -> DataFrame:
    """Customer spend summed as double and rounded through formatted text.

    This is the legacy metric: a binary floating-point sum, rounded half-even
    on its exact binary value by ``format_number`` and parsed back.  Kept for
    comparison with the exact-decimal ``customer_spend``.
    """
    from basketry.functions import format_amount, parse_amount
    from basketry.functions.keys import trim_whitespace

    price = trim_whitespace(F.col("UnitPrice")).try_cast("double")
    p = purchases.select(parse_customer_key("CustomerID").alias("CustomerID"),
                         (F.col("Quantity").cast("double") * price).alias("x"))
    total = p.groupBy("CustomerID").agg(F.sum("x").alias("total"))
    text = format_amount("total")
    return total.select("CustomerID", "total", text.alias("amount_text"),
                        parse_amount(text).alias("amount_spent"))


def invoices_with_country(purchases: DataFrame) -> DataFrame:
    """``invoice_totals`` plus ``first_country``: the Country of the invoice's
    line with the smallest index, used to place an invoice in a country.

    Lines are first reduced to one row per (invoice, customer key), so the
    distinct-customer count needs no Expand over raw lines."""
    p = prepare_purchases(purchases)
    per_key = p.groupBy("InvoiceNo", "ckey").agg(
        F.min("InvoiceDate").alias("d"), F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("s"), F.min("index").alias("i"),
        F.min_by("Country", "index").alias("c"))
    return (per_key.groupBy("InvoiceNo")
            .agg(F.min("d").alias("invoice_date"),
                 F.min("ckey").alias("CustomerID"),
                 F.count("ckey").alias("customers"),
                 F.sum("n").alias("lines"),
                 money_double(F.sum("s")).alias("amount"),
                 F.min_by("c", "i").alias("first_country"))
            .withColumn("kind", invoice_kind("InvoiceNo")))


def invoice_totals(purchases: DataFrame) -> DataFrame:
    """One row per invoice: date, customer, line count, net amount and kind."""
    return invoices_with_country(purchases).select(
        "InvoiceNo", "invoice_date", "CustomerID", "customers", "lines", "amount", "kind")


INVOICE_TOTALS_SQL = f"""
SELECT InvoiceNo, min(InvoiceDate) AS invoice_date, min(ckey) AS CustomerID,
       count(DISTINCT ckey) AS customers, count(*) AS lines,
       {duck.money('sum(amount)')} AS amount, any_value(kind) AS kind
FROM ({duck.PURCHASES}) GROUP BY InvoiceNo
"""


def monthly_revenue(purchases: DataFrame) -> DataFrame:
    """Monthly lines, invoices, customers, gross sales, returns and net revenue."""
    p = prepare_purchases(purchases)
    return (p.groupBy("month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("InvoiceNo").alias("invoices"),
                 F.count_distinct("ckey").alias("customers"),
                 money_double(F.sum(F.when(F.col("kind") == "sale", F.col("amount"))), True)
                 .alias("gross_sales"),
                 money_double(F.sum(F.when(F.col("kind") == "cancellation", F.col("amount"))), True)
                 .alias("returns"),
                 money_double(F.sum("amount"), True).alias("net_revenue")))


MONTHLY_REVENUE_SQL = f"""
SELECT month, count(*) AS lines, count(DISTINCT InvoiceNo) AS invoices,
       count(DISTINCT ckey) AS customers,
       coalesce({duck.money("sum(CASE WHEN kind = 'sale' THEN amount END)")}, 0) AS gross_sales,
       coalesce({duck.money("sum(CASE WHEN kind = 'cancellation' THEN amount END)")}, 0) AS returns,
       coalesce({duck.money('sum(amount)')}, 0) AS net_revenue
FROM ({duck.PURCHASES}) GROUP BY month
"""


def country_revenue(purchases: DataFrame) -> DataFrame:
    """Net revenue, invoices, customers and revenue share per Country text.

    The share divides by the total over all countries; the result has one row
    per country (a small, bounded set), so the final un-partitioned window
    runs over a handful of rows only.
    """
    p = prepare_purchases(purchases)
    per_country = (p.groupBy("Country")
                   .agg(money_double(F.sum("amount"), True).alias("net_revenue"),
                        F.count_distinct("InvoiceNo").alias("invoices"),
                        F.count_distinct("ckey").alias("customers")))
    total = F.sum("net_revenue").over(Window.partitionBy())
    return per_country.withColumn(
        "share", F.when(total != 0, F.col("net_revenue") / total))


COUNTRY_REVENUE_SQL = f"""
WITH c AS (
  SELECT Country, coalesce({duck.money('sum(amount)')}, 0) AS net_revenue,
         count(DISTINCT InvoiceNo) AS invoices, count(DISTINCT ckey) AS customers
  FROM ({duck.PURCHASES}) GROUP BY Country)
SELECT *, CASE WHEN sum(net_revenue) OVER () <> 0
               THEN net_revenue / sum(net_revenue) OVER () END AS share
FROM c
"""


def revenue_rollup_country_month(purchases: DataFrame) -> DataFrame:
    """Net revenue by (Country, month) with country subtotals and a grand total.

    Lines are first reduced to one exact partial sum per (Country, month);
    the rollup then runs over that small table, so the Expand that a rollup
    implies never touches raw lines.
    """
    p = prepare_purchases(purchases)
    cells = (p.groupBy("Country", "month")
             .agg(F.sum("amount").alias("s"), F.count(F.lit(1)).alias("n")))
    rolled = (cells.rollup("Country", "month")
              .agg(F.sum("s").alias("s"), F.sum("n").alias("lines"),
                   F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, "country_month")
             .when(F.col("gid") == 1, "country").otherwise("total"))
    return rolled.select(level.alias("level"), "Country", "month",
                         money_double(F.col("s"), True).alias("net_revenue"),
                         F.col("lines").cast("bigint").alias("lines"))


REVENUE_ROLLUP_COUNTRY_MONTH_SQL = f"""
SELECT CASE grouping(Country, month) WHEN 0 THEN 'country_month' WHEN 1 THEN 'country' ELSE 'total' END AS level,
       Country, month, coalesce({duck.money('sum(amount)')}, 0) AS net_revenue, count(*) AS lines
FROM ({duck.PURCHASES}) GROUP BY ROLLUP (Country, month)
"""


def hourly_sales_profile(purchases: DataFrame) -> DataFrame:
    """Sale invoices and revenue by ISO weekday (1 = Monday) and hour."""
    p = prepare_purchases(purchases).where(F.col("kind") == "sale")
    inv = p.groupBy("InvoiceNo").agg(F.min("InvoiceDate").alias("d"), F.sum("amount").alias("s"))
    weekday = ((F.dayofweek("d") + 5) % 7 + 1).alias("weekday")
    g = (inv.groupBy(weekday, F.hour("d").alias("hour"))
         .agg(F.count(F.lit(1)).alias("invoices"), F.sum("s").alias("s")))
    revenue = money_double(F.col("s"), True)
    return g.select("weekday", "hour", "invoices", revenue.alias("revenue"),
                    (revenue / F.col("invoices")).alias("avg_invoice"))


HOURLY_SALES_PROFILE_SQL = f"""
WITH inv AS (SELECT InvoiceNo, min(InvoiceDate) AS d, sum(amount) AS s
             FROM ({duck.PURCHASES}) WHERE kind = 'sale' GROUP BY InvoiceNo)
SELECT CAST(isodow(d) AS INTEGER) AS weekday, CAST(hour(d) AS INTEGER) AS hour, count(*) AS invoices,
       coalesce({duck.money('sum(s)')}, 0) AS revenue,
       coalesce({duck.money('sum(s)')}, 0) / count(*) AS avg_invoice
FROM inv GROUP BY 1, 2
"""

BASKET_BUCKETS = ((1, 1, "1"), (2, 4, "2-4"), (5, 9, "5-9"), (10, 19, "10-19"),
                  (20, 49, "20-49"), (50, 99, "50-99"), (100, None, "100+"))


def basket_size_histogram(purchases: DataFrame) -> DataFrame:
    """Sale invoices bucketed by line count, with quantity and share."""
    p = prepare_purchases(purchases).where(F.col("kind") == "sale")
    inv = p.groupBy("InvoiceNo").agg(F.count(F.lit(1)).alias("n"),
                                     F.sum("Quantity").alias("q"))
    bucket = None
    for lo, hi, name in BASKET_BUCKETS:
        cond = (F.col("n") >= lo) if hi is None else F.col("n").between(lo, hi)
        bucket = F.when(cond, name) if bucket is None else bucket.when(cond, name)
    g = inv.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("invoices"),
                                                F.sum("q").cast("bigint").alias("quantity"))
    return g.withColumn("share", F.col("invoices") / F.sum("invoices").over(Window.partitionBy()))


BASKET_SIZE_HISTOGRAM_SQL = f"""
WITH inv AS (SELECT InvoiceNo, count(*) AS n, sum(Quantity) AS q
             FROM ({duck.PURCHASES}) WHERE kind = 'sale' GROUP BY InvoiceNo),
b AS (SELECT CASE WHEN n = 1 THEN '1' WHEN n <= 4 THEN '2-4' WHEN n <= 9 THEN '5-9'
                  WHEN n <= 19 THEN '10-19' WHEN n <= 49 THEN '20-49' WHEN n <= 99 THEN '50-99'
                  ELSE '100+' END AS bucket, q FROM inv)
SELECT bucket, count(*) AS invoices, CAST(sum(q) AS BIGINT) AS quantity,
       count(*) / sum(count(*)) OVER () AS share
FROM b GROUP BY bucket
"""


def product_return_rates(purchases: DataFrame) -> DataFrame:
    """Per StockCode: quantity sold on sales, returned on cancellations, rate."""
    p = prepare_purchases(purchases)
    sold = F.sum(F.when((F.col("kind") == "sale") & (F.col("Quantity") > 0), F.col("Quantity"))
                 .otherwise(0))
    returned = -F.sum(F.when((F.col("kind") == "cancellation") & (F.col("Quantity") < 0),
                             F.col("Quantity")).otherwise(0))
    g = p.groupBy("StockCode").agg(sold.cast("bigint").alias("sold"),
                                   returned.cast("bigint").alias("returned"))
    return g.withColumn("return_rate",
                        F.when(F.col("sold") != 0, F.col("returned") / F.col("sold")))


PRODUCT_RETURN_RATES_SQL = f"""
WITH g AS (
  SELECT StockCode,
         CAST(sum(CASE WHEN kind = 'sale' AND Quantity > 0 THEN Quantity ELSE 0 END) AS BIGINT) AS sold,
         CAST(-sum(CASE WHEN kind = 'cancellation' AND Quantity < 0 THEN Quantity ELSE 0 END) AS BIGINT) AS returned
  FROM ({duck.PURCHASES}) GROUP BY StockCode)
SELECT *, CASE WHEN sold <> 0 THEN returned / sold END AS return_rate FROM g
"""


def top_stock_codes_by_revenue(purchases: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` stock codes by net revenue in each month (ties by code).

    Revenue is first aggregated to one row per (month, code); the per-month
    ranking window then sorts only those aggregates.
    """
    p = prepare_purchases(purchases)
    g = (p.groupBy("month", "StockCode")
         .agg(F.sum("amount").alias("s"))
         .where(F.col("s").isNotNull())
         .withColumn("revenue", money_double(F.col("s"))))
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc(), F.col("StockCode"))
    return (g.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select("month", "rank", "StockCode", "revenue"))


TOP_STOCK_CODES_BY_REVENUE_SQL = f"""
WITH g AS (SELECT month, StockCode, {duck.money('sum(amount)')} AS revenue
           FROM ({duck.PURCHASES}) GROUP BY month, StockCode HAVING sum(amount) IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, StockCode) AS INTEGER) AS rank FROM g)
SELECT month, rank, StockCode, revenue FROM r WHERE rank <= 10
"""


def stock_code_monthly_share(purchases: DataFrame) -> DataFrame:
    """Each stock code's net revenue per month and that month's share of the
    code's net revenue over all months (seasonality).  Codes whose amounts are
    all null are left out; the share is null when the code's total is 0."""
    p = prepare_purchases(purchases)
    g = (p.groupBy("StockCode", "month").agg(F.sum("amount").alias("s"))
         .where(F.col("s").isNotNull()))
    total = F.sum("s").over(Window.partitionBy("StockCode"))
    return g.select("StockCode", "month", money_double(F.col("s")).alias("revenue"),
                    F.when(total != 0, F.col("s").cast("double") / total.cast("double"))
                    .alias("share"))


STOCK_CODE_MONTHLY_SHARE_SQL = f"""
WITH g AS (SELECT StockCode, month, sum(amount) AS s FROM ({duck.PURCHASES})
           GROUP BY 1, 2 HAVING sum(amount) IS NOT NULL)
SELECT StockCode, month, {duck.money('s')} AS revenue,
       CASE WHEN sum(s) OVER (PARTITION BY StockCode) <> 0
            THEN CAST(s AS DOUBLE) / CAST(sum(s) OVER (PARTITION BY StockCode) AS DOUBLE) END AS share
FROM g
"""
