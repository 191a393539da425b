"""Products that a customer may buy next.

A product's score for a customer is the chance that any customer buys it, plus what
the customer's own products add: how much more often than usual it stands on an
invoice with them.  With many invoices, nearly every product has nearly every other one as
a partner, so partners aren't joined to purchases row by row.  Tasks take some of the
customers and some of the products' partners, add up each customer's scores in
an array, and give back the best products only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions import parse_customer_key
from basketry.operators.graph import frequent_item_pairs
from basketry.operators.quality import sale_lines
from basketry.operators.ranking import ordered_positions
from basketry.sources.workspace import shared_root

#: Codes for postage, fees and manual entries, which nobody needs recommended.
SERVICES = ("SHIP", "WEBSHIP", "MAN", "FEE BANK", "FREIGHT", "ADJ")

CUSTOMERS_A_PART = 25_000
#: Partners of products that a task holds at once.
PARTNERS_A_BLOCK = 1_000_000
#: Stands for a product that every customer has; all products on offer are its partners.
ANY = -1


def product_affinities(purchases: DataFrame, min_invoices: int) -> DataFrame:
    """``(StockCode, other, affinity)``: by how much buying a product raises the
    chance that the other is on the same invoice."""
    pairs = frequent_item_pairs(purchases, min_invoices).where("lift > 1")
    sides = [F.struct(F.col(a).alias("StockCode"), F.col(b).alias("other"),
                      (F.col(confidence) * (1 - 1 / F.col("lift"))).alias("affinity"))
             for a, b, confidence in (("code_a", "code_b", "confidence_ab"), ("code_b", "code_a", "confidence_ba"))]
    return pairs.select(F.inline(F.array(*sides)))


def _best_products(n: int):
    """Function from the products of some customers, and partners of products, to each customer's ``n`` best partners."""
    def choose(bought: pa.Table, partners: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        lists = partners["partners"].combine_chunks()
        ends, pairs = lists.offsets.to_numpy(), lists.values
        other, affinity = (pairs.field(name).to_numpy() for name in ("other", "affinity"))
        place = {product: slice(*ends[i:i + 2]) for i, product in enumerate(partners["product"].to_pylist())}
        if ANY in place and bought.num_rows:
            popularity = np.full(other.max() + 1, -np.inf)
            popularity[other[place[ANY]]] = affinity[place[ANY]]
            bought = bought.sort_by("CustomerID")
            customers, starts = np.unique(bought["CustomerID"].to_numpy(), return_index=True)
            for customer, own in zip(customers.tolist(), np.split(bought["product"].to_numpy(), starts[1:])):
                score, known = popularity.copy(), [place[product] for product in own.tolist() if product in place]
                if known:
                    score += np.bincount(np.concatenate([other[at] for at in known]), minlength=len(score),
                                         weights=np.concatenate([affinity[at] for at in known])) / len(own)
                score[own[(own >= 0) & (own < len(score))]] = -np.inf
                least = np.partition(score, -n)[-n] if n < len(score) else -np.inf
                best = np.flatnonzero((score >= least) & (score > -np.inf))
                best = best[np.argsort(-score[best], kind="stable")][:n]
                found += zip([customer] * len(best), best.tolist(), score[best].tolist())
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                        ["CustomerID", "product", "score"])

    return choose


def product_recommendations(purchases: DataFrame, as_of: str, n: int = 10,
                            services: tuple[str, ...] = SERVICES, min_invoices: int = 50) -> DataFrame:
    """The ``n`` best products for each customer by what was bought before ``as_of``:
    ``(CustomerID, rank, StockCode)``, best first.

    Only sales to known customers count.  A customer's own products and ``services``
    are never recommended; there are fewer than ``n`` rows only where no other product is left.
    """
    shared_root(purchases.sparkSession)
    purchases = purchases.where(F.col("InvoiceDate") < F.lit(as_of).cast("timestamp_ntz"))
    bought = (sale_lines(purchases).select(parse_customer_key("CustomerID").alias("CustomerID"), "StockCode")
              .where(F.col("CustomerID").isNotNull()).distinct().checkpoint())
    total = max(1, bought.select("CustomerID").distinct().count())
    buyers = bought.groupBy("StockCode").agg(F.count(F.lit(1)).alias("buyers"))
    # numbers follow the codes' order, which decides between equal scores
    products = (ordered_positions(buyers, [], "StockCode")
                .select("StockCode", F.col("position").alias("product"), "buyers").checkpoint())
    offered = products.where(~F.col("StockCode").isin(*services))

    partners = (product_affinities(purchases, min_invoices).join(products.select("StockCode", "product"), "StockCode")
                .join(offered.select(F.col("StockCode").alias("other"), F.col("product").alias("number")), "other")
                .select("product", F.col("number").alias("other"), "affinity")
                .unionByName(offered.select(F.lit(ANY).cast("long").alias("product"), F.col("product").alias("other"),
                                            (F.col("buyers") / F.lit(total)).alias("affinity"))).checkpoint())
    parts, blocks = 1 + total // CUSTOMERS_A_PART, 1 + partners.count() // PARTNERS_A_BLOCK
    partners = (partners.groupBy((F.col("other") % blocks).alias("block"), "product")
                .agg(F.collect_list(F.struct("other", "affinity")).alias("partners"))
                .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    own = (bought.join(products, "StockCode", "left")
           .select("CustomerID", F.coalesce("product", F.lit(ANY - 1)).alias("product"),
                   F.pmod(F.xxhash64("CustomerID"), F.lit(parts)).cast("int").alias("part"),
                   F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")))
    best = (own.groupBy("part", "block").cogroup(partners.groupBy("part", "block"))
            .applyInArrow(_best_products(n), "CustomerID int, product long, score double"))
    order = Window.partitionBy("CustomerID").orderBy(F.desc("score"), "product")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .join(products, "product").select("CustomerID", "rank", "StockCode"))


def later_purchase_share(recommended: DataFrame, purchases: DataFrame, as_of: str) -> DataFrame:
    """How good recommendations were: ``customers`` that bought anything from ``as_of`` on,
    and the mean ``share`` of their recommended products that they then bought."""
    later = (sale_lines(purchases.where(F.col("InvoiceDate") >= F.lit(as_of).cast("timestamp_ntz")))
             .select(parse_customer_key("CustomerID").alias("CustomerID"), "StockCode", F.lit(1).alias("hit")).distinct())
    shares = (recommended.join(later.select("CustomerID").distinct(), "CustomerID", "left_semi")
              .join(later, ["CustomerID", "StockCode"], "left")
              .groupBy("CustomerID").agg(F.avg(F.coalesce("hit", F.lit(0))).alias("share")))
    return shares.agg(F.count(F.lit(1)).alias("customers"), F.avg("share").alias("share"))
