"""Ranking, graph, similarity and sketch operators against brute force."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from basketry.functions.text import STOP_WORDS
from basketry.operators import approx, graph, ranking, similarity
from basketry.plans import reports


def test_ordered_positions_with_hot_group_and_ties(spark):
    rnd = random.Random(3)
    rows = [("hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", None]), rnd.randint(0, 40))
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int")
    out = ranking.ordered_positions(df, ["g"], "v", num_partitions=7).collect()
    by_group = defaultdict(list)
    for g, v in rows:
        by_group[g].append(v)
    positions = defaultdict(set)
    for r in out:
        vals = sorted(by_group[r.g])
        assert r.smaller == sum(1 for x in vals if x < r.v)
        assert r.equal == vals.count(r.v)
        assert r.group_rows == len(vals)
        assert vals[r.position] == r.v
        positions[r.g].add(r.position)
    for g, vals in by_group.items():
        assert positions[g] == set(range(len(vals)))


def test_exact_quantiles(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["x", "y", None]), float(rnd.randint(-50, 500))) for _ in range(2001)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.p): r.value for r in ranking.exact_quantiles(df, ["g"], "v", [0.5, 0.9, 0.01]).collect()}
    for g in ("x", "y", None):
        vals = sorted(v for k, v in rows if k == g)
        for p in (0.5, 0.9, 0.01):
            assert got[(g, p)] == vals[max(1, math.ceil(round(p * len(vals), 9))) - 1]


def _sale_memberships(folder):
    import duckdb
    return duckdb.sql(
        f"SELECT DISTINCT InvoiceNo, StockCode FROM '{folder}/purchase_lines.parquet' "
        "WHERE NOT (starts_with(InvoiceNo, 'C') OR starts_with(InvoiceNo, 'A'))").fetchall()


def test_components_against_union_find(spark, data_root):
    folder = f"{data_root}/sf0.001"
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_invoice = defaultdict(list)
    for inv, code in _sale_memberships(folder):
        parent.setdefault(code, code)
        by_invoice[inv].append(code)
    for codes in by_invoice.values():
        for c in codes[1:]:
            a, b = find(codes[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for c in parent:
        comps[find(c)].append(c)
    expected = {c: (min(m), len(m)) for m in comps.values() for c in m}
    got = {r.StockCode: (r.component, r.size) for r in reports.stock_code_components(spark, folder).collect()}
    assert got == expected


def test_pagerank_against_dense_power_iteration(spark, data_root):
    import numpy as np

    folder = f"{data_root}/sf0.001"
    m = _sale_memberships(folder)
    codes = sorted({c for _, c in m})
    idx = {c: i for i, c in enumerate(codes)}
    n = len(codes)
    by_invoice = defaultdict(list)
    for inv, code in m:
        by_invoice[inv].append(idx[code])
    w = np.zeros((n, n))
    for cs in by_invoice.values():
        for a, b in itertools.permutations(cs, 2):
            w[a, b] += 1
    tot = w.sum(1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        share = np.where(tot > 0, r / np.where(tot > 0, tot, 1), 0)
        new = 0.15 / n + 0.85 * (w.T @ share + r[tot == 0].sum() / n)
        if np.abs(new - r).sum() < 1e-15:
            r = new
            break
        r = new
    got = {x.StockCode: x.rank for x in reports.stock_code_pagerank(spark, folder).collect()}
    assert set(got) == set(codes)
    assert abs(sum(got.values()) - 1) < 1e-9
    for c, i in idx.items():
        assert got[c] == pytest.approx(r[i], rel=1e-6, abs=1e-12)


def test_frequent_pairs_against_counting(spark):
    rnd = random.Random(11)
    lines = []
    for inv in range(400):
        k = rnd.randint(1, 6)
        for code in rnd.sample(["A", "B", "C", "D", "E", "F", "G"], k):
            lines.append((str(inv), code))
    lines.append(("C9", "A"))
    df = spark.createDataFrame(lines, "InvoiceNo string, StockCode string")
    baskets = defaultdict(set)
    for inv, code in lines:
        if not inv.startswith("C"):
            baskets[inv].add(code)
    n = len(baskets)
    single = Counter(c for b in baskets.values() for c in b)
    pair = Counter(p for b in baskets.values() for p in itertools.combinations(sorted(b), 2))
    got = {(r.code_a, r.code_b): r for r in graph.frequent_item_pairs(df, min_invoices=60).collect()}
    expected = {p: t for p, t in pair.items() if t >= 60}
    assert set(got) == set(expected)
    for (a, b), t in expected.items():
        r = got[(a, b)]
        assert r.together == t
        assert r.support == pytest.approx(t / n)
        assert r.confidence_ab == pytest.approx(t / single[a])
        assert r.lift == pytest.approx((t / n) / ((single[a] / n) * (single[b] / n)))


def _shingles(text):
    stop = set(STOP_WORDS)
    t = re.sub(r"[ \t\n\x0b\f\r]+$", "", text.lower())
    toks = [x for x in re.split(r"[ \t\n\x0b\f\r]", t) if x and x not in stop] if t else []
    return {"\x01".join(toks[i:i + 3]) for i in range(len(toks) - 2)}


def test_near_duplicates_against_all_pairs(spark):
    rnd = random.Random(7)
    vocab = [f"w{i}" for i in range(60)]
    base = [" ".join(rnd.choice(vocab) for _ in range(40)) for _ in range(30)]
    rows, rid = [], 0
    for text in base:
        for variant in range(3):
            words = text.split()
            for _ in range(variant * 2):
                words[rnd.randrange(len(words))] = rnd.choice(vocab)
            rows.append((rid, "1", " ".join(words), 5))
            rid += 1
    rows.append((rid, "2", rows[0][2], 3))          # same text, another id
    rows.append((rid, "2", rows[0][2], 3))          # delivered twice
    rows.append((rid + 1, "3", "too short", 1))
    rows.append((rid + 2, "3", None, None))
    df = spark.createDataFrame(rows, "id_review bigint, cid string, review_str string, review_rating int")
    sh = {r[0]: _shingles(r[2]) for r in rows if r[2] is not None and len(_shingles(r[2])) > 0}
    truth = {}
    for a, b in itertools.combinations(sorted(sh), 2):
        j = len(sh[a] & sh[b]) / len(sh[a] | sh[b])
        if j >= 0.7:
            truth[(a, b)] = j
    got = {(r.id_a, r.id_b): r.similarity for r in similarity.near_duplicate_reviews(df).collect()}
    for pair, sim in got.items():
        assert pair in truth and sim == pytest.approx(truth[pair])
    strong = [p for p, s in truth.items() if s >= 0.8]
    assert strong and sum(p in got for p in strong) >= 0.9 * len(strong)


def test_approx_reports_within_bounds(spark, data_root):
    import duckdb

    folder = f"{data_root}/sf0.01"
    p = spark.read.parquet(f"{folder}/purchase_lines.parquet")
    exact = {r[0]: (r[1], r[2]) for r in duckdb.sql(
        "SELECT CAST(date_trunc('month', InvoiceDate) AS DATE), "
        "count(DISTINCT TRY_CAST(trunc(TRY_CAST(trim(CustomerID) AS DECIMAL(38,9))) AS INTEGER)), "
        f"count(DISTINCT StockCode) FROM '{folder}/purchase_lines.parquet' GROUP BY 1").fetchall()}
    for r in approx.approx_distinct_customers_monthly(p).collect():
        for est, true in ((r.customers, exact[r.month][0]), (r.stock_codes, exact[r.month][1])):
            assert est == true if true < 100 else abs(est - true) <= 0.05 * true
    n = p.count()
    counts = Counter(r.StockCode for r in p.select("StockCode").collect())
    top = approx.approx_top_stock_codes(p).collect()
    assert [r.rank for r in top] == list(range(1, 21))
    for r in top:
        assert abs(r.lines - counts[r.StockCode]) <= 0.001 * n
    twentieth = sorted(counts.values(), reverse=True)[19]
    listed = {r.StockCode for r in top}
    assert all(c in listed for c, k in counts.items() if k > twentieth + 0.002 * n)
    amounts = defaultdict(list)
    for r in p.select("Country", "Quantity", "UnitPrice").collect():
        try:
            a = float(r.Quantity) * float(r.UnitPrice.strip())
        except (TypeError, ValueError, AttributeError):
            continue
        amounts["ALL"].append(a)
        amounts[r.Country if r.Country is not None else "(null)"].append(a)
    for r in approx.approx_line_amount_quantiles(p).collect():
        vals = sorted(amounts[r.grp])
        target = max(1, math.ceil(r.p * len(vals)))
        lo = sum(1 for v in vals if v < r.value - 1e-9) + 1
        hi = sum(1 for v in vals if v <= r.value + 1e-9)
        assert lo - 0.01 * len(vals) <= target <= hi + 0.01 * len(vals)


def test_kmeans_segments_cover_every_customer(spark, data_root):
    from basketry.operators import customers, model

    rfm = customers.customer_rfm(spark.read.parquet(f"{data_root}/sf0.01/purchase_lines.parquet"))
    seg = model.customer_segments_kmeans(rfm, k=4).collect()
    assert sorted(r.CustomerID for r in seg) == sorted(r.CustomerID for r in rfm.collect())
    assert {r.segment for r in seg} <= {0, 1, 2, 3}
    assert all(r.distance >= 0 for r in seg)
    means = defaultdict(list)
    for r in seg:
        means[r.segment].append(r.monetary)
    ordered = [sum(v) / len(v) for _, v in sorted(means.items())]
    assert ordered == sorted(ordered)


def test_carry_forward_over_partitions(spark):
    """One group of most rows, others with nothing to carry, and a null group."""
    from basketry.operators.ranking import carry_forward

    rng = random.Random(3)
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", None]), i, rng.choice([None, None, None, i])) for i in range(3000)]
    rows += [("empty", i, None) for i in range(5)] + [("hot", 3000 + i, None) for i in range(2000)]
    got = carry_forward(spark.createDataFrame(rows, "g string, i long, v long").repartition(7), ["g"], "i", F.col("v"), "before")
    last, expected = {}, {}
    for g, i, v in rows:
        expected[g, i] = last.get(g)
        last[g] = last.get(g) if v is None else v
    assert {(r["g"], r["i"]): r["before"] for r in got.collect()} == expected


def test_running_balance_equals_a_loop(spark):
    """Made-up changes; one group holds most rows and spreads over several ranges."""
    import random

    from basketry.operators.ranking import running_balance

    rng = random.Random(3)
    rows = [(rng.choice(["a"] * 8 + ["b", None]), i, rng.randint(-9, 8)) for i in range(2000)]
    held, expected = {}, []
    for group, i, change in rows:
        expected.append((group, i, change, held.get(group, 0)))
        held[group] = max(0, held.get(group, 0) + change)
    got = running_balance(spark.createDataFrame(rows, "g string, i long, change long"), ["g"], "i", F.col("change"), "held")
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == expected
