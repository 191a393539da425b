"""Units of every item that the coming weeks will sell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions import invoice_kind

WEEKS = 4
#: Numbers of past weeks that a forecast may rest on.
SPANS = (4, 8, 13, 26)
WEEK_MICROSECONDS = 7 * 86_400_000_000


def _median(since: int, span: int) -> Column:
    """Median of ``span`` weeks, from ``since`` weeks ago backwards."""
    ordered = F.array_sort(F.slice("history", since + 1, span))
    middle = [F.get(ordered, F.lit(i)) for i in ((span - 1) // 2, span // 2)]
    return F.greatest((middle[0] + middle[1]) / 2, F.lit(0.0))


def demand_forecast(purchases: DataFrame, as_of: str) -> DataFrame:
    """``StockCode``, ``week`` (1 to 4 from ``as_of`` on) and ``quantity`` for every item sold before.

    The forecast is the item's median week, weeks without a sale included: sales come in
    bursts, which an average would carry into every week.  How many weeks it looks
    back is what would have been best for the last four weeks before ``as_of``.
    """
    start = F.lit(as_of).cast("timestamp_ntz")
    # a week includes its first moment, so a line exactly seven days old is of the last week
    ago = F.ceil(F.timestamp_diff("MICROSECOND", F.col("InvoiceDate"), start) / WEEK_MICROSECONDS) - 1
    weekly = (purchases.where((invoice_kind("InvoiceNo") == "sale") & (F.col("InvoiceDate") < start))
              .groupBy("StockCode", ago.cast("int").alias("ago")).agg(F.sum("Quantity").alias("units")))
    recent = F.when(F.col("ago") < WEEKS + max(SPANS), F.struct("ago", "units"))
    units = F.map_from_entries(F.collect_list(recent))
    weeks = F.sequence(F.lit(0), F.lit(WEEKS + max(SPANS) - 1))
    items = weekly.groupBy("StockCode").agg(units.alias("units"), F.max("ago").alias("oldest")).select(
        "StockCode", "oldest", F.transform(weeks, lambda w: F.coalesce(F.try_element_at("units", w), F.lit(0))).alias("history"))
    errors = items.where(F.col("oldest") >= WEEKS).agg(*[F.sum(F.aggregate(
        F.slice("history", 1, WEEKS), F.lit(0.0), lambda total, n: total + F.abs(n - _median(WEEKS, span)))) for span in SPANS]).first()
    span = min(zip(errors, SPANS))[1] if errors[0] is not None else SPANS[0]
    return items.select("StockCode", F.explode(F.sequence(F.lit(1), F.lit(WEEKS))).alias("week"), _median(0, span).alias("quantity"))


def forecast_error(forecast: DataFrame, purchases: DataFrame, as_of: str) -> DataFrame:
    """One row: units ``sold`` in the forecast weeks, the forecast's absolute ``error``, and that of
    repeating the last week before (``repeat_error``)."""
    start = F.lit(as_of).cast("timestamp_ntz")
    week = (F.floor(F.timestamp_diff("MICROSECOND", start, F.col("InvoiceDate")) / WEEK_MICROSECONDS) + 1).cast("int")
    sales = (purchases.where(invoice_kind("InvoiceNo") == "sale").groupBy("StockCode", week.alias("week"))
             .agg(F.sum("Quantity").alias("units")))
    last = sales.where("week = 0").select("StockCode", F.col("units").alias("last"))
    rows = forecast.join(sales, ["StockCode", "week"], "left").join(last, "StockCode", "left").fillna(0, ["units", "last"])
    return rows.agg(F.sum("units").alias("sold"), F.sum(F.abs(F.col("quantity") - F.col("units"))).alias("error"),
                    F.sum(F.abs(F.col("last") - F.col("units"))).alias("repeat_error"))
