"""The bought-together graph of stock codes.

Two codes are linked when they appear on the same sale invoice.  Listing the
code pairs of every invoice would grow with the square of the basket size,
so components and ranks work on the bipartite graph of (invoice, code)
memberships instead, whose size is the number of distinct lines:

* connected components: every code is linked to the smallest code of its
  invoice;
* PageRank: a code's weighted in-flow ``sum_u rank(u) w(u,v) / W(u)``
  equals ``sum over invoices i containing v of (S_i - rank(v) / W(v))`` with
  ``S_i = sum_{u in i} rank(u) / W(u)``, because ``w(u,v)`` counts the
  invoices holding both codes;
* frequent pairs: pairs of frequent codes only, counted.

Iterative loops checkpoint their state to the shared checkpoint folder every
few rounds, which bounds lineage and survives lost executors.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions import invoice_kind
from basketry.operators.components import connected_components
from basketry.sources.workspace import shared_root

CHECKPOINT_EVERY = 4
#: Codes of a basket that one part of its pairs covers on one side.
BASKET_PART = 500


def memberships(purchases: DataFrame) -> DataFrame:
    """Distinct (InvoiceNo, StockCode) pairs of sale lines."""
    return (purchases.where(invoice_kind("InvoiceNo") == "sale")
            .select("InvoiceNo", "StockCode").distinct())


def _checkpoint(df: DataFrame, step: int) -> DataFrame:
    if step % CHECKPOINT_EVERY == 0:
        shared_root(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def stock_code_components(purchases: DataFrame) -> DataFrame:
    """Each code's component (its smallest code, byte order) and size.

    Every code of an invoice is linked to the invoice's smallest code, which
    connects the basket with one edge a code.
    """
    edges = memberships(purchases)
    hub = edges.groupBy("InvoiceNo").agg(F.min("StockCode").alias("hub"))
    found = connected_components(edges.join(hub, "InvoiceNo"), "StockCode", "hub")
    labels = (edges.select("StockCode").distinct()
              .join(found, F.col("StockCode") == F.col("node"), "left")
              .select("StockCode", F.coalesce("component", "StockCode").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("StockCode", "component", "size")


def stock_code_pagerank(purchases: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                        check_every: int = 5) -> DataFrame:
    """PageRank of the weighted, undirected bought-together graph.

    Weight ``w(u,v)``: invoices holding both codes; ``W(u)``: u's total
    weight; dangling codes (no edge) spread their rank uniformly.  In an
    undirected graph a dangling code is isolated, so it receives no in-flow
    and the dangling mass ``D`` has the closed form
    ``n_d (1 - d) / N / (1 - d n_d / N)``; it is constant across iterations,
    leaving one bipartite propagation per iteration.  Every ``check_every``
    iterations the ranks are checkpointed and the run stops once the L1
    change over those iterations is below ``tol``.  Each iteration reads the
    previous ranks once, so a plan grows by one iteration at a time.
    """
    edges = memberships(purchases)
    basket = edges.groupBy("InvoiceNo").agg(F.count(F.lit(1)).alias("k"))
    edges = edges.join(basket, "InvoiceNo")
    nodes = _checkpoint(edges.groupBy("StockCode").agg(F.sum(F.col("k") - 1).alias("W")), 0)
    edges = _checkpoint(edges.where(F.col("k") > 1).select("InvoiceNo", "StockCode"), 0)
    counts = nodes.agg(F.count(F.lit(1)).alias("n"),
                       F.sum((F.col("W") == 0).cast("long")).alias("nd"),
                       F.sum("W").alias("total_w")).first()
    n, nd, total_w = counts["n"], counts["nd"] or 0, counts["total_w"] or 0
    if n == 0:
        return nodes.select("StockCode", F.lit(0.0).alias("rank"))
    dangling = nd * (1 - damping) / n / (1 - damping * nd / n)
    base = (1 - damping) / n + damping * dangling / n
    # start connected codes from the degree-proportional distribution (the
    # exact answer without teleport on an undirected graph), which is much
    # closer to the fixed point than the uniform one
    connected_mass = 1.0 - nd * base
    start = (F.lit(connected_mass) * F.col("W") / F.lit(float(total_w))) if total_w else F.lit(0.0)
    ranks = nodes.select("StockCode", "W",
                         F.when(F.col("W") == 0, F.lit(base)).otherwise(start).alias("rank"))
    shared_root(nodes.sparkSession)
    ranks = ranks.checkpoint(eager=True)
    previous = ranks
    for step in itertools.count(1):
        # one reference to the previous ranks per iteration keeps the plan linear
        own = ranks.where(F.col("W") > 0).select("StockCode", "W", (F.col("rank") / F.col("W")).alias("own"))
        e = (edges.join(own, "StockCode")
             .withColumn("invoice_sum", F.sum("own").over(Window.partitionBy("InvoiceNo"))))
        inflow = e.groupBy("StockCode", "W").agg(
            F.sum(F.col("invoice_sum") - F.col("own")).alias("inflow"))
        moved = inflow.select("StockCode", "W", (F.lit(base) + damping * F.col("inflow")).alias("rank"))
        isolated = nodes.where(F.col("W") == 0).select("StockCode", "W", F.lit(base).alias("rank"))
        ranks = moved.unionByName(isolated)
        if step % check_every == 0:
            ranks = ranks.checkpoint(eager=True)
            delta = (ranks.join(previous.select("StockCode", F.col("rank").alias("old")), "StockCode")
                     .agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0])
            if delta is None or delta < tol:
                break
            previous = ranks
    return ranks.select("StockCode", "rank")


def frequent_item_pairs(purchases: DataFrame, min_invoices: int = 50) -> DataFrame:
    """Code pairs on at least ``min_invoices`` sale baskets, with support,
    confidence both ways and lift.

    Codes on fewer baskets can't be in such a pair and go first.  The pairs of a
    large basket are listed in several parts, which different tasks take.
    """
    lines = memberships(purchases)
    shared_root(lines.sparkSession)
    lines = lines.checkpoint()
    n = lines.select("InvoiceNo").distinct().count()
    codes = lines.groupBy("StockCode").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= min_invoices)
    lines = lines.join(codes.select("StockCode"), "StockCode")
    parts = lines.groupBy("InvoiceNo").agg((1 + F.floor(F.count(F.lit(1)) / BASKET_PART)).alias("parts"))
    lines = lines.join(parts, "InvoiceNo")
    a = lines.select("InvoiceNo", F.col("StockCode").alias("code_a"), F.explode(F.sequence(F.lit(1), "parts")).alias("part"))
    b = lines.select("InvoiceNo", F.col("StockCode").alias("code_b"),
                     (1 + F.pmod(F.xxhash64("StockCode"), "parts")).alias("part"))
    pairs = (a.join(b, ["InvoiceNo", "part"]).where(F.col("code_a") < F.col("code_b"))
             .groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("together"))
             .where(F.col("together") >= min_invoices))
    j = (pairs.join(codes.select(F.col("StockCode").alias("code_a"), F.col("baskets").alias("na")), "code_a")
         .join(codes.select(F.col("StockCode").alias("code_b"), F.col("baskets").alias("nb")), "code_b"))
    total = F.lit(max(n, 1))
    return j.select(
        "code_a", "code_b", "together", (F.col("together") / total).alias("support"),
        (F.col("together") / F.col("na")).alias("confidence_ab"),
        (F.col("together") / F.col("nb")).alias("confidence_ba"),
        ((F.col("together") / total) / ((F.col("na") / total) * (F.col("nb") / total))).alias("lift"))
