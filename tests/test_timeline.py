"""Run dates, text-key behaviour and the chance of another purchase."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from basketry.functions import invoice_kind, parse_customer_key
from basketry.plans import reports

REQUESTS = "run_id long, logical_date string, attempt int, requested_at timestamp_ntz, state string"


def test_repeat_purchases_of_the_next_90_days(spark, data_root):
    root = f"{data_root}/sf0.1"
    later = (spark.read.parquet(f"{root}/purchase_lines.parquet")
             .where(invoice_kind("InvoiceNo") == "sale")
             .where("InvoiceDate >= '2026-09-01' AND InvoiceDate < '2026-11-30'")
             .select(parse_customer_key("CustomerID").alias("CustomerID"), F.lit(1).alias("bought")).distinct())
    rows = reports.repeat_purchase_model(spark, root).join(later, "CustomerID", "left").fillna(0).toPandas()
    ranks, bought = rows["score"].rank(), rows["bought"] == 1
    n, m = bought.sum(), (~bought).sum()
    assert len(rows) >= 1000 and rows["score"].between(0, 1).all()
    assert (ranks[bought].sum() - n * (n + 1) / 2) / (n * m) >= 0.6
