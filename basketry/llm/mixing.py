"""Mix sources to target weights under a token budget.

Documents belong to the leaves of a tree, for example domain, then language,
then source.  The budget runs down the tree: each node shares what it gets
among its children by their weights.  A child that can't use its share, because
all its documents over all allowed epochs hold fewer tokens, leaves the rest to
its siblings; only what they can't use either goes to the siblings of the parent.

A leaf reads its documents in epochs.  Each epoch has an order of its own, drawn
from a seed, and the last one stops where the leaf's budget is reached.  That
place is found from sums over ranges of the order and then within one range, so
no task sorts a whole leaf.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The order of an epoch is cut into 2**RANGE_BITS ranges.
RANGE_BITS = 16
#: Up to so many leaves, the plan goes to all executors instead of documents to the plan.
BROADCAST_LEAVES = 100_000

Path = tuple


def word_count(text: str) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S++")), F.lit(0)).cast("long")


def share_budget(available: Mapping[Path, float], weights: Mapping[Path, float], budget: float) -> dict[Path, float]:
    """Tokens for each leaf path.  ``weights`` are relative to siblings; a node
    that it doesn't name weighs 1."""
    capacity: dict[Path, float] = dict(available)
    children: dict[Path, list[Path]] = {}
    for leaf in sorted(available, key=repr):
        for depth in range(len(leaf)):
            node, child = leaf[:depth], leaf[:depth + 1]
            capacity[node] = capacity.get(node, 0) + available[leaf]
            siblings = children.setdefault(node, [])
            if child not in siblings[-1:]:
                siblings.append(child)

    def fill(node: Path, tokens: float) -> dict[Path, float]:
        if node in available:
            return {node: tokens}
        room = {c: capacity[c] for c in children[node]}
        given: dict[Path, float] = {}
        while room:
            total = sum(weights.get(c, 1.0) for c in room)
            shares = {c: tokens * weights.get(c, 1.0) / total if total else 0.0 for c in room}
            full = [c for c in room if shares[c] >= room[c]]
            if not full:
                given |= shares
                break
            for c in full:
                given[c] = room.pop(c)
                tokens -= given[c]
        return {leaf: n for c, part in given.items() for leaf, n in fill(c, part).items()}

    return fill((), min(budget, capacity[()])) if available else {}


def _order(key: str, epoch: Column, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch.cast("int"), F.col(key)), 1)


def mix_sources(docs: DataFrame, sizes: DataFrame, levels: Sequence[str], weights: Mapping[Path, float],
                share: float, epochs: int = 1, seed: int = 11, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that the mixture takes, with the column ``epoch``
    (from 0): a row comes once for each epoch that takes it.

    ``sizes`` has a row for each document with ``key``, the columns ``levels``
    and ``tokens``; ``share`` is the budget as a share of all tokens.  The
    document that crosses a leaf's budget is still taken.  A null level is a
    node of its own.  Rows with the same key are taken or left together, and a
    column of ``docs`` named ``epoch`` is replaced.  The tree's leaves, one row
    each, are held by the driver.
    """
    spark = docs.sparkSession
    leaf = F.to_json(F.array(*[F.col(c).cast("string") for c in levels]))
    sizes = sizes.select(F.col(key).alias("key"), leaf.alias("leaf"), "tokens", *levels)
    totals = {r["leaf"]: (tuple(r[c] for c in levels), r["tokens"] or 0)
              for r in sizes.groupBy("leaf", *levels).agg(F.sum("tokens").alias("tokens")).collect()}
    budgets = share_budget({path: n * epochs for path, n in totals.values()}, weights,
                           share * sum(n for _, n in totals.values()))
    plan = []
    for name, (path, n) in totals.items():
        whole = min(epochs, int(budgets[path] // n)) if n else 0
        plan.append((name, whole, float(budgets[path] - whole * n) if n and whole < epochs else 0.0))
    plan = spark.createDataFrame(plan, "leaf string, whole int, rest double")

    def held(small: DataFrame) -> DataFrame:
        return F.broadcast(small) if len(totals) <= BROADCAST_LEAVES else small

    placed = sizes.join(held(plan.where("rest > 0")), "leaf").select(
        "leaf", "tokens", "rest", _order("key", F.col("whole"), seed).alias("place"))
    placed = placed.withColumn("range", F.shiftright("place", 63 - RANGE_BITS))
    so_far = Window.partitionBy("leaf").orderBy("range")
    # the one range of each leaf in which its budget is reached
    ranges = (placed.groupBy("leaf", "range").agg(F.sum("tokens").alias("n"), F.first("rest").alias("rest"))
              .withColumn("before", F.sum("n").over(so_far) - F.col("n"))
              .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("n") >= F.col("rest"))))
    within = Window.partitionBy("leaf").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cutoffs = (placed.drop("rest").join(held(ranges), ["leaf", "range"])
               .withColumn("seen", F.col("before") + F.sum("tokens").over(within))
               .where(F.col("seen") >= F.col("rest"))
               .groupBy("leaf").agg(F.min("place").alias("last_place")))
    plan = plan.join(cutoffs, "leaf", "left").select(
        F.col("leaf").alias("_leaf"), F.col("whole").alias("_whole"),
        F.when(F.col("rest") > 0, F.coalesce("last_place", F.lit((1 << 63) - 1))).otherwise(-1).alias("_last"))
    taken = docs.drop("epoch").join(held(plan), leaf == F.col("_leaf"))
    return (taken.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_whole"))))
            .where((F.col("epoch") < F.col("_whole")) | (_order(key, F.col("epoch"), seed) <= F.col("_last")))
            .drop("_leaf", "_whole", "_last"))
