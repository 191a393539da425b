"""Connected components on built graphs."""

from basketry.operators.components import connected_components
from basketry.operators.graph import stock_code_components


def _labels(spark, edges, kind="long"):
    df = spark.createDataFrame(edges, f"a {kind}, b {kind}")
    return dict(connected_components(df, "a", "b").collect())


def test_chain_star_and_loops(spark):
    chain = [(i, i + 1) for i in range(1000, 1150)]
    star = [(7, n) for n in range(20, 60)]
    got = _labels(spark, chain[::-1] + star + [(3, 3), (None, 4), (5, None)] + star)
    assert got == {n: 1000 for n in range(1001, 1151)} | {n: 7 for n in range(20, 60)}


def test_no_edges(spark):
    assert _labels(spark, []) == {}


def test_codes_of_a_long_chain_share_one_component(spark):
    codes = [f"C{i:04d}" for i in range(130)]
    lines = [(f"{i}", c) for i in range(129) for c in codes[i:i + 2]] + [("900", "LONE")]
    got = stock_code_components(spark.createDataFrame(lines, "InvoiceNo string, StockCode string"))
    rows = {r["StockCode"]: (r["component"], r["size"]) for r in got.collect()}
    assert rows == {c: ("C0000", 130) for c in codes} | {"LONE": ("LONE", 1)}
