"""Recommendations, warehouse keys, comparison of copies, and upkeep of staged datasets.

Rows are made up for the tests.
"""

import os
from collections import Counter

import pytest

from basketry.operators import comparison, recommendations
from basketry.plans import staged, warehouse
from basketry.sources import files
from basketry.sources.tables import purchase_lines
from tests.conftest import assert_same_rows

LINES = ("index long, InvoiceNo string, StockCode string, Description string, Quantity long, InvoiceDate timestamp_ntz, "
         "UnitPrice string, CustomerID string, Country string")


def sales(spark, baskets):
    """``(day, customer, codes)`` baskets as purchase lines."""
    from datetime import datetime, timedelta

    rows = [(1000 * i + j, f"5{i}", code, None, 1, datetime(2026, 1, 1) + timedelta(days=day), "1.0", customer, "X")
            for i, (day, customer, codes) in enumerate(baskets) for j, code in enumerate(codes)]
    return spark.createDataFrame(rows, LINES)


def test_partners_of_own_products_come_before_popular_ones(spark):
    baskets = [(1, f"{c}.0", ["TEA", "POT"] if c % 3 == 0 else ["MUG", "SHIP"]) for c in range(60)]
    baskets += [(2, "100", ["TEA"]), (2, "101", ["MUG", "POT", "TEA", "SHIP"]), (2, None, ["CUP"]), (50, "1", ["NEW"])]
    lines = sales(spark, baskets)
    got = {}
    for customer, rank, code in sorted(tuple(r) for r in recommendations.product_recommendations(
            lines, "2026-02-01", n=2, min_invoices=5).collect()):
        got.setdefault(customer, []).append(code)
        assert len(got[customer]) == rank
    assert got[100] == ["POT", "MUG"]  # twice as many customers bought a mug, but none of them with tea
    assert got[1] == ["TEA", "POT"] and got[3] == ["MUG"]
    assert 101 not in got  # has everything but the service


def test_recommendations_are_the_best_of_all_products(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "CUSTOMERS_A_PART", 10)
    monkeypatch.setattr(recommendations, "PARTNERS_A_BLOCK", 20)
    lines = sales(spark, [(1, str(i % 40), [f"P{i * j % 17:02}" for j in range(1, 5)]) for i in range(1, 120)])
    bought = {}
    for line in lines.collect():
        bought.setdefault(int(line["CustomerID"]), set()).add(line["StockCode"])
    affinity = {(r["StockCode"], r["other"]): r["affinity"] for r in recommendations.product_affinities(lines, 5).collect()}
    assert len(affinity) > 40
    expected = []
    for customer, own in bought.items():
        scores = {code: sum(code in theirs for theirs in bought.values()) / len(bought)
                  + sum(affinity.get((mine, code), 0) for mine in own) / len(own) for code in set().union(*bought.values()) - own}
        best = sorted(scores, key=lambda code: (-round(scores[code], 12), code))[:3]
        expected += [(customer, rank, code) for rank, code in enumerate(best, 1)]
    assert_same_rows(recommendations.product_recommendations(lines, "2026-02-01", n=3, min_invoices=5), expected)


def test_recommendations_are_bought_later(spark, data_root):
    lines, as_of = purchase_lines(spark, f"{data_root}/sf0.1"), "2026-09-01"
    found = recommendations.product_recommendations(lines, as_of).cache()
    quality = recommendations.later_purchase_share(found, lines, as_of).first()
    assert quality["customers"] >= 1000 and quality["share"] >= 0.15
    assert found.count() == 10 * found.select("CustomerID").distinct().count() == found.distinct().count()
    found.unpersist()


def test_csv_files_are_small_enough_for_one_task(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "RECORDS_A_FILE", 10)
    files.write_csv(spark.range(100).coalesce(1), scratch)
    assert sum(name.endswith(".csv") for name in os.listdir(scratch)) == 10
    assert files.read_csv_text(spark, scratch).count() == 100


def test_rows_beside_a_csv_dataset_are_compressed(spark, scratch):
    dataset = staged.StagedDataset("ids", os.path.join(scratch, "ids"), "id", csv=True)
    for path, ending in ((dataset.path, ".csv"), (f"{dataset.path}.next", ".csv.gz")):
        dataset.write(spark.range(3), path)
        assert any(name.endswith(ending) for name in os.listdir(path)) and dataset.read(spark, path).count() == 3


def test_warehouse_finds_broken_keys(spark, scratch):
    lines = sales(spark, [(1, "7.0", ["A", "B"]), (2, None, ["B"]), (3, "junk", ["B"])])
    for _ in range(2):
        warehouse.load_warehouse(spark, lines, scratch)
    assert warehouse.described_sales(spark, scratch).count() == 4
    products = warehouse.product_table(lines)
    for broken in (products.where("StockCode <> 'A'"), products.unionByName(products)):
        files.write_parquet(broken, os.path.join(scratch, "products"))
        with pytest.raises(warehouse.BrokenKeys, match="StockCode"):
            warehouse.check_keys(spark, scratch)


def test_copies_are_compared_as_multisets(spark):
    day = "2026-01-0{} 10:00:00"
    table = [("a", "b", day.format(1))] * 3 + [("ab", "", day.format(1)), (None, "x", day.format(2)), ("c", None, day.format(3))]
    copy = [("a", "b", day.format(1))] * 2 + [("a", "b", day.format(4)), ("ab", None, day.format(1)), (None, "x", day.format(2))]
    schema = "one string, two string, at string"
    got = {str(r["day"]): tuple(r)[1:] for r in comparison.compare_by_day(
        spark.createDataFrame(table, schema), spark.createDataFrame(copy, schema), "at").collect()}
    assert got == {"2026-01-01": (4, 3, 2, 1, True), "2026-01-02": (1, 1, 0, 0, False),
                   "2026-01-03": (1, 0, 1, 0, True), "2026-01-04": (0, 1, 0, 1, True)}


REVIEWS = [("1", "7.0", "mine"), ("2", " 7 ", "mine"), ("3", "70", "a, \"b\"\n c"), ("4", None, ""), ("5", "n/a", None), ("3", "70", "again")]


@pytest.mark.parametrize("keep_rows", [False, True])
def test_erased_customers_are_gone(spark, scratch, keep_rows):
    dataset = staged.StagedDataset("reviews", os.path.join(scratch, "reviews"), "cid", csv=True, keep_rows=keep_rows)
    dataset.write(spark.createDataFrame(REVIEWS, "id string, cid string, text string"), dataset.path)
    left = 6 if keep_rows else 4
    assert [tuple(r) for r in staged.erase_customers(spark, [dataset], [7]).collect()] == [("reviews", 6, 2, left)]
    assert [tuple(r) for r in staged.erase_customers(spark, [dataset], [7]).collect()] == [("reviews", left, 0, left)]
    others = [(i, None if c and c.strip() in ("7", "7.0") else c, t) for i, c, t in REVIEWS if keep_rows or t != "mine"]
    assert_same_rows(dataset.read(spark), others)


def test_a_stopped_change_loses_and_doubles_nothing(spark, scratch):
    """Stops at each write, and then a run that ends."""
    path = os.path.join(scratch, "numbers")
    files.write_parquet(spark.range(100), path)
    writes = []

    def run(stop):
        def write(rows, to):
            writes.append(to)
            if len(writes) == stop:
                rows.where("id % 2 = 0").write.mode("overwrite").parquet(to)
                os.remove(os.path.join(to, "_SUCCESS"))  # what a stopped write leaves behind
                raise KeyboardInterrupt
            files.write_parquet(rows, to)

        writes.clear()
        files.change_folder(spark, path, lambda at: files.read_parquet(spark, at), write, lambda rows: rows.where("id <> 5"))

    for stop in (1, 2, 1):
        with pytest.raises(KeyboardInterrupt):
            run(stop)
    run(0)
    assert sorted(r[0] for r in files.read_parquet(spark, path).collect()) == [i for i in range(100) if i != 5]
    run(0)
    assert len(writes) == 2
    os.remove(os.path.join(path, "_SUCCESS"))  # an export that is being written anew isn't overwritten by old rows
    with pytest.raises(FileNotFoundError):
        run(0)


def test_packed_exports_hold_the_same_records(spark, scratch):
    rows = [(str(i), ["", None, " a ", "x,\"y\"\nz"][i % 4], f"2026-01-0{1 + (i > 10) + (i > 190)}") for i in range(200)]
    table = spark.createDataFrame(rows, "id string, text string, day string")
    folder = os.path.join(scratch, "exports")
    table.repartition(5, "id").write.partitionBy("day").options(**files.csv_write_options()).csv(folder)
    before = {str(r["day"]): r for r in staged.compress_exports(spark, folder, bytes_a_file=700).collect()}
    counts = Counter(day for _, _, day in rows)
    assert {day: r["rows"] for day, r in before.items()} == counts
    assert all(r["files_after"] <= r["files_before"] for r in before.values())
    again = staged.compress_exports(spark, folder).collect()
    assert {str(r["day"]): r["rows"] for r in again} == counts and all(r["files_after"] == 1 for r in again)
    back = files.read_csv_text(spark, folder)
    assert_same_rows(back.select("id", "text", back["day"].cast("string")), rows)


def test_loads_are_filed_by_day_once(spark, scratch):
    """Made-up exports: the second has a late line, comes twice, and is stopped part way at first."""
    lines = [("1", "2026-01-01 10:00:00", "a, b"), ("2", "2026-01-02 10:00:00", ""), ("3", "2026-01-01 23:59:59", None), ("3", "2026-01-01 23:59:59", None)]
    exports, dataset = [os.path.join(scratch, name) for name in ("1", "2")], os.path.join(scratch, "by_day")
    schema = "index string, InvoiceDate string, Description string"
    for rows, export in ((lines[:2], exports[0]), (lines[2:], exports[1])):
        files.write_csv(spark.createDataFrame(rows, schema), export)
    staged.file_by_day(spark, exports[0], 1, dataset)
    spark.createDataFrame([(*lines[2], "2026-01-01", 2)], f"{schema}, day string, load int").write.mode("append").partitionBy("day", "load").parquet(dataset)
    for _ in range(2):
        staged.file_by_day(spark, exports[1], 2, dataset)
    assert_same_rows(files.read_parquet(spark, dataset).drop("day", "load"), lines)
    assert {str(r.day): tuple(r)[1:] for r in staged.loads_by_day(spark, dataset).collect()} == {"2026-01-01": (3, 2, 2), "2026-01-02": (1, 1, 1)}


def test_forecast_beats_the_last_week(spark, data_root):
    from basketry.operators import forecast

    lines, as_of = purchase_lines(spark, f"{data_root}/sf0.1"), "2026-09-01 00:00:00"
    found = forecast.demand_forecast(lines, as_of).cache()
    assert found.where("quantity IS NULL OR quantity < 0").isEmpty()
    quality = forecast.forecast_error(found, lines, as_of).first()
    assert quality["sold"] >= 1_000_000 and quality["error"] <= 0.75 * quality["repeat_error"]
    before = lines.where(f"InvoiceDate < timestamp_ntz'{as_of}'")
    assert_same_rows(forecast.demand_forecast(before, as_of), found.collect())
    found.unpersist()


def test_keywords_tell_well_rated_reviews(spark, data_root):
    from basketry.operators import model
    from basketry.sources.tables import movie_reviews

    reviews = movie_reviews(spark, f"{data_root}/sf0.1")
    found = model.learn_keywords(reviews)
    assert 1 <= found.count() <= 20 and model.keyword_quality(reviews, found) >= 0.64
    assert model.learn_keywords(reviews.where("false")).count() == 0
