"""Hand-computed rows, file and database round trips, jobs and streams."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import time
import zipfile

import pytest
from pyspark.sql import functions as F
from basketry.operators.reviews import classify_reviews
from basketry.sources import files, row_index
from tests.conftest import assert_same_rows

# Small invented review and purchase rows with hand-computed results.
REVIEWS = [("1", "A good film"), ("1", "GOOD from start to finish"),
           ("1", "Slow, but the ending was good."), ("2", "not good at all"), ("2", "goodness me"),
           ("3", "dull"), ("5", "good good good"), ("6", "quite good"), (None, "good but anonymous")]
PURCHASES = [
    ("100", "A1", "mug", "6", "2021-01-04 09:00:00", "2.55", "1", "France"),
    ("101", "B2", "lamp, tall", "100", "2021-01-05 10:30:00", "12.50", "1", "France"),
    ("C102", "A1", "mug", "-2", "2021-01-06 11:00:00", "2.55", "1", "France"),
    ("103", "C3", "pin", "1", "2021-01-06 12:00:00", "0.125", "2", "Spain"),
    ("C104", "B2", "lamp, tall", "-1", "2021-01-07 08:15:00", "12.50", "3", "Spain"),
    ("105", "A1", "mug", "3", "2021-01-08 14:00:00", "2.55", "4", "Italy"),
    ("106", "D4", None, "2", "2021-01-09 16:45:00", None, "6", "Italy"),
    ("107", "A1", "mug", "9", "2021-01-10 17:00:00", "2.55", None, "Italy"),
]
PURCHASE_COLS = "InvoiceNo string, StockCode string, Description string, Quantity string, " \
                "InvoiceDate string, UnitPrice string, CustomerID string, Country string"

# Invented review texts that are hard to keep intact in CSV.
ODD_TEXT = ["  padded  ", 'say "hi", then', "line one\nline two", "", None, "tab\there",
            "naïve déjà über", "ends with quote\"", "a,b,,c", "\r\nwindows\r\n"]


def odd_reviews(spark):
    rows = [(i, f"{i % 3}", t, str(i % 10)) for i, t in enumerate(ODD_TEXT)]
    rows.append(rows[1])
    return spark.createDataFrame(rows, "id_review string, cid string, review_str string, "
                                       "review_rating string")


def test_csv_round_trip_keeps_text(spark, scratch):
    df = odd_reviews(spark)
    target = os.path.join(scratch, "csv")
    files.write_csv(df, target, null_value="\\N")
    files.write_csv(df, target, null_value="\\N")
    back = files.read_csv_text(spark, target, null_value="\\N")
    assert_same_rows(back, df.collect())


def test_csv_default_null_is_empty_unquoted(spark, scratch):
    df = odd_reviews(spark).repartition(3)
    target = os.path.join(scratch, "csv")
    files.write_csv(df, target)
    assert_same_rows(files.read_csv_text(spark, target), df.collect())
    parts = [f for f in os.listdir(target) if f.endswith(".csv")]
    for f in parts:
        with open(os.path.join(target, f), encoding="utf-8") as fh:
            assert fh.readline().startswith("id_review,cid,review_str,review_rating")


def write_archive(path, header, rows):
    buf = io.StringIO(newline="")
    w = csv.writer(buf, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
    w.writerow(header)
    w.writerows(rows)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("data.csv", buf.getvalue())


def test_row_index_independent_of_splits(spark, scratch):
    df = spark.range(0, 30000).select(F.col("id").alias("source_index"),
                                      F.lit("x" * 20).alias("pad"))
    target = os.path.join(scratch, "csv")
    files.write_csv(df.repartitionByRange(3, "source_index").sortWithinPartitions("source_index"),
                    target)
    key = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(key)
    try:
        for size in ("64k", "128m"):
            spark.conf.set(key, size)
            scan = files.read_csv_text(spark, target, multi_line=False)
            out = row_index.with_file_order_index(scan).select(
                F.col("source_index").cast("long").alias("s"), "row_index")
            assert out.where(F.col("s") != F.col("row_index")).count() == 0
            assert out.count() == 30000
    finally:
        spark.conf.set(key, old)


def test_parquet_overwrite_is_last_writer_wins(spark, scratch):
    target = os.path.join(scratch, "p")
    files.write_parquet(odd_reviews(spark), target)
    nums = spark.range(5).repartition(3)
    files.write_parquet(nums, target)
    assert_same_rows(files.read_parquet(spark, target), nums.collect())


def _flow_inputs(spark, scratch):
    p_dir, r_dir = os.path.join(scratch, "p"), os.path.join(scratch, "r")
    os.makedirs(p_dir)
    os.makedirs(r_dir)
    cols = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
            "CustomerID", "Country"]
    write_archive(os.path.join(p_dir, "1.zip"), cols, PURCHASES[:5])
    write_archive(os.path.join(p_dir, "2.zip"), cols, PURCHASES[5:])
    write_archive(os.path.join(r_dir, "1.zip"), ["cid", "review_str"], REVIEWS)
    return p_dir, r_dir


def test_watermark_closes_days_and_drops_late_lines(spark, scratch):
    from basketry.streaming import revenue

    rows = [("2026-01-01 10:00:00", "2", "1.5"), ("2026-01-01 23:00:00", "1", "1.0"),
            ("2026-01-05 09:00:00", "1", "2.0"), ("2026-01-09 09:00:00", "1", "3.0"),
            ("2026-01-01 12:00:00", "1", "100.0")]
    landing = os.path.join(scratch, "landing")
    cols = ["index", "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
            "UnitPrice", "CustomerID", "Country"]
    for i, (when, qty, price) in enumerate(rows):
        one = spark.createDataFrame([(str(i), "1", "A", None, qty, when, price, "7", "UK")],
                                    ", ".join(f"{c} string" for c in cols))
        one.coalesce(1).write.mode("append").options(**files.csv_write_options()).csv(landing)
        time.sleep(1.1)  # files are picked up in modification-time order
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    q = revenue.start_daily_revenue_stream(spark, landing, sink, ckpt, lateness="1 day",
                                           files_per_batch=1)
    q.processAllAvailable()
    q.stop()
    got = {r.day.isoformat(): (r.revenue, r.lines) for r in spark.read.parquet(sink).collect()}
    # the 100.0 line for Jan 1 arrives after Jan 1 was closed and emitted, and is dropped
    assert got == {"2026-01-01": (4.0, 2), "2026-01-05": (2.0, 1)}


def test_classification_is_one_projection(spark, data_root):
    reviews = spark.read.parquet(f"{data_root}/sf0.001/movie_reviews.parquet")
    plan = classify_reviews(reviews)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
    assert "review_rating" not in plan and "id_review" not in plan


def test_work_folders_are_plain_paths(spark):
    """Embedded databases and Python's file functions take no ``file:`` address."""
    import os

    from basketry.sources.workspace import new_work_dir, shared_root

    assert shared_root(spark).startswith("file:/")
    folder = new_work_dir(spark, "plain")
    assert os.path.isabs(folder)
    spark.range(3).write.parquet(folder)
    assert os.path.exists(os.path.join(folder, "_SUCCESS"))
