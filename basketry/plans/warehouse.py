"""The analytics warehouse: products and customers as tables of their own, and
sales that refer to them.

Loading replaces all three tables, so a second load gives the same ones.  The new
tables are checked before they are read by reports: every key in the sales must be in
its product or customer table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import duck
from basketry.operators.purchases import prepare_purchases
from basketry.operators.quality import NORMAL_DESCRIPTION_SQL, normal_description
from basketry.sources import files


class BrokenKeys(RuntimeError):
    """Sales refer to products or customers that the warehouse doesn't have."""


def product_table(purchases: DataFrame) -> DataFrame:
    """One row for each StockCode with ``product_name``: the normal form of its
    descriptions that is on the most lines."""
    texts = purchases.groupBy("StockCode", "Description").agg(F.count(F.lit(1)).alias("lines"))
    forms = (texts.groupBy("StockCode", normal_description("Description").alias("form")).agg(F.sum("lines").alias("lines")))
    named = F.when(F.col("form").isNotNull(), F.struct(-F.col("lines"), F.col("form")))
    return forms.groupBy("StockCode").agg(F.min_by("form", named).alias("product_name"))


def customer_table(purchases: DataFrame) -> DataFrame:
    """One row for each readable customer key with ``customer_since``, the date of the first sale."""
    day = F.when(F.col("kind") == "sale", F.to_date("InvoiceDate"))
    return (prepare_purchases(purchases).where(F.col("ckey").isNotNull()).groupBy(F.col("ckey").alias("CustomerID"))
            .agg(F.min(day).alias("customer_since")))


def sales_table(purchases: DataFrame) -> DataFrame:
    """One row for each purchase line."""
    return prepare_purchases(purchases).select(
        "index", "InvoiceNo", "StockCode", F.col("ckey").alias("CustomerID"), "Country",
        F.to_date("InvoiceDate").alias("sale_date"), "kind", "Quantity", "amount")


KEYS = {"products": "StockCode", "customers": "CustomerID"}


def check_keys(spark: SparkSession, folder: str) -> None:
    """Fail if a non-null key in the sales is missing from its table, or stands there twice."""
    sales = files.read_parquet(spark, os.path.join(folder, "sales"))
    for name, key in KEYS.items():
        table = files.read_parquet(spark, os.path.join(folder, name))
        lost = sales.select(key).where(F.col(key).isNotNull()).distinct().join(table, key, "left_anti")
        doubled = table.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select(key)
        bad = [row[0] for row in lost.unionByName(doubled).limit(5).collect()]
        if bad:
            raise BrokenKeys(f"{key} missing from {name}, or not unique there: {bad}")


def load_warehouse(spark: SparkSession, purchases: DataFrame, folder: str) -> None:
    """Write the ``products``, ``customers`` and ``sales`` tables to ``folder``, replacing them."""
    for name, table in (("products", product_table), ("customers", customer_table), ("sales", sales_table)):
        files.write_parquet(table(purchases), os.path.join(folder, name))
    check_keys(spark, folder)


def described_sales(spark: SparkSession, folder: str) -> DataFrame:
    """All sales with the attributes of their product and customer.  Guests have none."""
    sales, products, customers = (files.read_parquet(spark, os.path.join(folder, n)) for n in ("sales", "products", "customers"))
    # guests are a large part of all lines and have no partner, so they don't take part in that join
    known = sales.where(F.col("CustomerID").isNotNull()).join(customers, "CustomerID", "left")
    guests = sales.where(F.col("CustomerID").isNull()).withColumn("customer_since", F.lit(None).cast("date"))
    return (known.unionByName(guests).join(products, "StockCode", "left")
            .select("index", "InvoiceNo", "StockCode", "product_name", "CustomerID", "customer_since", "Country",
                    "sale_date", "kind", "Quantity", "amount"))


DESCRIBED_SALES_SQL = f"""
WITH p AS ({duck.PURCHASES}),
forms AS (SELECT StockCode, {NORMAL_DESCRIPTION_SQL} AS form, count(*) AS n FROM p WHERE Description IS NOT NULL GROUP BY ALL),
products AS (SELECT StockCode, arg_min(form, (-n, form)) AS product_name FROM forms GROUP BY StockCode),
customers AS (SELECT ckey, min(CAST(InvoiceDate AS DATE)) AS customer_since FROM p WHERE kind = 'sale' GROUP BY ckey)
SELECT index, InvoiceNo, StockCode, product_name, p.ckey AS CustomerID, customer_since, Country,
       CAST(InvoiceDate AS DATE) AS sale_date, kind, Quantity, amount
FROM p LEFT JOIN products USING (StockCode) LEFT JOIN customers ON p.ckey = customers.ckey
"""
