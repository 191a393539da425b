"""The prefix tree of conversations: which openings are shared, and what that saves.

Conversations that begin with the same turns share a node for each of them, so a
cache of processed prefixes has to hold every node's turn only once.  A node is
told by its depth and 128 bits over the turns that lead to it; the smallest of its
conversations owns it.

What a node adds to the nodes above it goes up in two steps.  Depths are cut into
bands of a fixed height.  Within a band, a conversation's own nodes add to all
their ancestors there, which lie on the conversation's own path.  What has come
together at the top of each band then goes to all bands above it, band by band.  So
no node is listed with all of its ancestors, and the number of rounds doesn't grow
with the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.ranking import ordered_positions
from basketry.sources.workspace import new_work_dir

BAND = 64
#: Ids of conversations that end at a node are joined to text for so many at a time.
IDS_A_TEXT = 256
NODE = ["depth", "k1", "k2"]


def _along(rows: DataFrame, values: list[str], total: Callable, add: Callable, downwards: bool) -> DataFrame:
    """Replace the values by their running totals along each conversation, from the
    first turn down or from the last one up.  Totals run within bands; those of
    whole bands, which are few, then run over the conversation."""
    order = F.col("depth") if downwards else F.col("depth").desc()
    band = F.col("band") if downwards else F.col("band").desc()
    inside = Window.partitionBy("conv", "band").orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv").orderBy(band).rowsBetween(Window.unboundedPreceding, -1)
    bands = (rows.groupBy("conv", "band").agg(*[total(v).alias(v) for v in values])
             .select("conv", "band", *[total(v).over(before).alias(f"{v}_before") for v in values]))
    return (rows.withColumns({v: total(v).over(inside) for v in values}).join(bands, ["conv", "band"])
            .withColumns({v: add(F.col(v), F.coalesce(f"{v}_before", F.lit(0).cast("long"))) for v in values})
            .drop(*[f"{v}_before" for v in values]))


def _hash_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One checksum for each run of rows with the same node, over their texts joined by commas."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))):
            if key != node:
                done += [(*node, digest.hexdigest())] if node else []
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), x)) for x in done], _ENDS)
    if node:
        yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), (*node, digest.hexdigest())))], _ENDS)


_ENDS = pa.schema([("depth", pa.int64()), ("k1", pa.int64()), ("k2", pa.int64()), ("ends_sha256", pa.string())])


def _ends(paths: DataFrame) -> DataFrame:
    """A checksum of the ascending ids of the conversations that end at each node."""
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string")), ",")
    return (paths.where("last").groupBy(*NODE, F.floor(F.col("conv") / IDS_A_TEXT).alias("range")).agg(ids.alias("ids"))
            .repartition(*NODE).sortWithinPartitions(*NODE, "range")
            .mapInArrow(_hash_ends, "depth long, k1 long, k2 long, ends_sha256 string"))


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and depth, the root's included: the node's
    key and its parent's, the size of its turn, and whether the conversation ends there."""
    content = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    rows = ordered_positions(
        turns.select("conv", F.struct("turn", F.xxhash64(*content).alias("h1"), F.xxhash64(*content[::-1], F.lit(1)).alias("h2"))
                     .alias("turn"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size")), ["conv"], "turn")
    depth = F.col("position") + 1
    rows = rows.select("conv", depth.alias("depth"), F.floor(depth / BAND).alias("band"), "size",
                       (depth == F.col("group_rows")).alias("last"),
                       # the depth is part of what is hashed, so that turns can't change places
                       F.xxhash64("position", "turn.h1", "turn.h2").alias("own1"),
                       F.xxhash64("turn.h2", "turn.h1", "position").alias("own2"))
    filled = rows.where("depth = 1").select("conv", F.lit(False).alias("last"))
    root = (conversations.select("conv", F.lit(True).alias("last")).unionByName(filled)
            .groupBy("conv").agg(F.min("last").alias("last")))
    nothing = F.lit(0).cast("long")
    rows = rows.unionByName(root.select("conv", "last", *[nothing.alias(c) for c in ("depth", "band", "size", "own1", "own2")]))
    rows = _along(rows.withColumns({"k1": F.col("own1"), "k2": F.col("own2")}), ["k1", "k2"], F.bit_xor,
                  lambda a, b: a.bitwiseXOR(b), True)
    return rows.select("conv", *NODE, "band", "size", "last", F.col("k1").bitwiseXOR(F.col("own1")).alias("p1"),
                       F.col("k2").bitwiseXOR(F.col("own2")).alias("p2"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """All nodes of the prefix tree of ``turns`` (``conversation``, ``turn``, ``role``, ``text``).

    ``conversations`` lists the ids of all conversations, those without turns
    included.  Ids are integers; rows without one are left out.  Turns come in the order of ``turn``, null first, and
    those with the same ``turn`` in an order that their content fixes.  A null role or text is
    an empty one.  Without conversations there are no nodes.

    Returns for each node its ``conversation`` (the smallest with these turns),
    ``depth`` (0 for the root), that of its parent as ``parent_<conversation>``, ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children from here down), ``saved_bytes``
    (from here down: UTF-8 bytes of each node's turn for every conversation after the
    first), and ``ends_sha256`` (of the ascending ids that end here, joined by commas).
    """
    spark = turns.sparkSession
    folder, own_at = new_work_dir(spark, "paths"), new_work_dir(spark, "nodes")
    conv = F.col(conversation).cast("long").alias("conv")
    _paths(turns.select(conv, "turn", "role", "text").where("conv IS NOT NULL"),
           conversations.select(conv).where("conv IS NOT NULL")).write.parquet(folder)
    paths = spark.read.parquet(folder)
    # a node where all conversations end has no children
    (paths.groupBy(*NODE).agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), F.min("band").alias("band"),
        F.min("last").cast("long").alias("n_leaves"), ((F.count(F.lit(1)) - 1) * F.max("size")).alias("saved_bytes"),
        F.min("p1").alias("p1"), F.min("p2").alias("p2")).write.parquet(own_at))
    nodes = spark.read.parquet(own_at)

    nothing, sums = F.lit(0).cast("long"), ["n_leaves", "saved_bytes"]
    place = ["conv", "band", *NODE]
    upwards = _along(paths.select(*place, *[nothing.alias(c) for c in sums], F.lit(True).alias("path"))
                     .unionByName(nodes.select(*place, *sums, F.lit(False).alias("path"))), sums, F.sum, Column.__add__, False)
    children = nodes.where("depth > 0").select((F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2"),
                                               *[nothing.alias(c) for c in sums], F.lit(1).cast("long").alias("n_children"))
    totals = (upwards.where("path").select(*NODE, *sums, nothing.alias("n_children")).unionByName(children)
              .groupBy(*NODE).agg(*[F.sum(c).alias(c) for c in (*sums, "n_children")]))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"),
                           F.col("conv").alias("parent"))
    return (nodes.drop(*sums).join(totals, NODE).join(_ends(paths), NODE, "left").join(parents, ["depth", "p1", "p2"], "left")
            .select(F.col("conv").alias(conversation), "depth", F.col("parent").alias(f"parent_{conversation}"), "n_convs",
                    "n_children", "n_leaves", "saved_bytes", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
