"""Rules at their edges: truncation, rounding, small counts, ties and odd files."""

import datetime
import zipfile

import pytest

from basketry.functions import parse_customer_key
from basketry.functions.text import tokenize
from basketry.operators import approx, customers, graph, ranking
from basketry.sources import files

PURCHASE = ("index long, InvoiceNo string, StockCode string, Description string, Quantity long, "
            "InvoiceDate timestamp_ntz, UnitPrice string, CustomerID string, Country string")
DAY = datetime.datetime(2026, 3, 1, 12)


def purchases(spark, rows):
    """Lines from (invoice, code, customer) with the other columns filled in, or
    from dicts of the columns that differ."""
    names = [c.split(" ")[0] for c in PURCHASE.split(", ")]
    usual = dict(zip(names, (0, "1", "A", "thing", 1, DAY, "1.0", "7", "X")))
    return spark.createDataFrame([tuple((usual | {"index": i} | r)[n] for n in names) for i, r in enumerate(rows)], PURCHASE)


def test_customer_keys_are_cut_not_rounded(spark):
    texts = ["7.9999999999", "-7.99999999999", " 24816.0\t", "7.", "x", "2147483648", None, "1" * 30 + ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_customer_key("t")).collect()] == [7, -7, 24816, 7, None, None, None, None]


def test_a_line_separator_at_the_end_stays(spark):
    df = spark.createDataFrame([("Good  ",)], "t string")
    assert df.select(tokenize("t")).first()[0] == ["good", " "]


def test_small_distinct_counts_are_exact(spark):
    rows = [{"CustomerID": str(1000 * m + c), "InvoiceDate": datetime.datetime(2026, m, 1)}
            for m in range(1, 13) for c in range(99)]
    got = approx.approx_distinct_customers_monthly(purchases(spark, rows + [
        {"CustomerID": None, "InvoiceDate": datetime.datetime(2027, 1, 1)}])).collect()
    assert sorted((r["customers"], r["stock_codes"]) for r in got) == [(0, 1)] + [(99, 1)] * 12


def test_mean_is_rounded_once(spark):
    # 1,999 free invoices and ten of one unit: the mean is just above half a cent
    rows = [{"InvoiceNo": str(i), "UnitPrice": "1.0" if i < 11 else "0.0"} for i in range(2199)]
    assert customers.median_invoice_value_by_country(purchases(spark, rows)).first()["mean"] == 0.01


def test_pairs_at_the_minimum_are_listed(spark):
    rows = [{"InvoiceNo": str(i), "StockCode": c} for i in range(78) for c in ("AB" if i < 50 else "A" if i < 60 else "C")]
    got = graph.frequent_item_pairs(purchases(spark, rows)).collect()
    assert [(r["code_a"], r["code_b"], r["together"]) for r in got] == [("A", "B", 50)]
    assert got[0]["support"] == 50 / 78 and got[0]["confidence_ab"] == 50 / 60


def test_pairs_of_a_basket_in_many_parts(spark, monkeypatch):
    monkeypatch.setattr(graph, "BASKET_PART", 4)
    rows = [{"InvoiceNo": str(i), "StockCode": f"c{c:02d}"} for i in range(2) for c in range(30)]
    got = graph.frequent_item_pairs(purchases(spark, rows), min_invoices=2)
    assert got.count() == 30 * 29 // 2 and got.select("together").distinct().collect()[0][0] == 2


def test_ranks_with_mostly_tied_values(spark):
    values = [5] * 900 + list(range(100))
    df = spark.createDataFrame([("g" if i % 2 else None, v) for i, v in enumerate(values)], "g string, v long")
    for r in ranking.with_value_ranks(df, ["g"], "v").distinct().collect():
        own = [v for i, v in enumerate(values) if ("g" if i % 2 else None) == r["g"]]
        assert (r["smaller"], r["equal"], r["group_rows"]) == (sum(v < r["v"] for v in own), own.count(r["v"]), len(own))
    quantiles = {(r["g"], r["p"]): r["value"] for r in ranking.exact_quantiles(df, ["g"], "v", [0.5, 0.99]).collect()}
    assert quantiles["g", 0.5] == 5 and quantiles[None, 0.99] == sorted(values[::2])[494]


def test_whole_numbers_beyond_bigint_are_doubles(spark, scratch):
    spark.createDataFrame([("12345678901234567890",), ("1",)], "n string").write.csv(f"{scratch}/n", header=True)
    assert files.infer_csv_types(spark, f"{scratch}/n").first()["inferred_type"] == "double"
