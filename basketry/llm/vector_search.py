"""Exact top-k search by inner product, in three phases with one threshold.

A score is the sum of partial scores over ``SLICES`` slices of the dimensions.

1. Every task takes the best rows of each slice's list and reports their whole
   scores.  The k-th best of these is a cutoff that the true k-th best score of a
   query can't be below.
2. A row that reaches the cutoff reaches a ``SLICES``-th of it in one slice at
   least.  With the cutoffs at hand, every task collects the rows that do.
3. Their scores are resolved over all slices, and those at or above the cutoff
   are ranked.

Tasks read the queries in blocks from a shared folder, so neither the queries nor
the rows have to fit into a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.sources.workspace import new_work_dir

SLICES = 4
ROWS, QUERIES = 8192, 256


def whole_numbers(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of each component, or null if the vector is null or
    has a null or non-finite component."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return F.when(F.forall(vector, lambda x: F.coalesce(finite(x.cast("double")), F.lit(False))),
                  F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and components of the vectors of each length."""
    lengths = pc.list_value_length(batch["vector"]).to_numpy(zero_copy_only=False)
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        flat = batch["vector"].take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        yield rows, flat.reshape(len(rows), int(n))


def _partial_scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Slices x queries x rows, in the smallest type that holds all sums exactly."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, queries.shape[1])
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
    queries, rows = queries.astype(kind), rows.astype(kind)
    cuts = np.linspace(0, queries.shape[1], SLICES + 1).astype(int)
    return np.stack([queries[:, a:b] @ rows[:, a:b].T for a, b in zip(cuts, cuts[1:])])


def _pairs(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[tuple]:
    """All blocks of queries against all blocks of rows of the same length."""
    system, path = pa.fs.FileSystem.from_uri(folder)
    queries = pa.dataset.dataset(path, filesystem=system, format="parquet")
    for batch in batches:
        for rows in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
            of_length = {m.shape[1]: (rows["id"].to_numpy()[at], m) for at, m in _matrices(rows)}
            for block in queries.to_batches(batch_size=QUERIES):
                for at, vectors in _matrices(block):
                    if vectors.shape[1] in of_length:
                        ids, matrix = of_length[vectors.shape[1]]
                        own = block["id"].to_numpy()[at]
                        yield block, at, own, ids, _partial_scores(vectors, matrix), own[:, None] == ids[None]


def _gather(folder: str, k: int):
    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, own, ids, parts, same in _pairs(batches, folder):
            n = min(k + 1, len(ids))
            best = np.concatenate([np.argpartition(-p, n - 1, axis=1)[:, :n] for p in parts], axis=1)
            best.sort(axis=1)
            scores = np.take_along_axis(parts.sum(0), best, 1).astype(np.float64)
            scores[np.take_along_axis(same, best, 1)] = -np.inf
            scores[:, 1:][best[:, 1:] == best[:, :-1]] = -np.inf
            scores = -np.sort(-scores, axis=1)[:, :k]
            there = np.isfinite(scores)
            yield pa.record_batch([pa.array(np.repeat(own, there.sum(1))), pa.array(scores[there].astype(np.int64))],
                                  ["query", "score"])

    return gather


def _collect(folder: str, k: int):
    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, at, own, ids, parts, same in _pairs(batches, folder):
            cutoff = block["cutoff"].to_numpy(zero_copy_only=False).astype(np.float64)[at]
            cutoff = np.where(np.isnan(cutoff), -np.inf, cutoff)[:, None]
            query, row = np.nonzero((parts.max(0) * SLICES >= cutoff) & ~same)
            scores = parts[:, query, row].sum(0)
            reach = scores >= cutoff[query, 0]
            query, row, scores = query[reach], row[reach], scores[reach].astype(np.int64)
            order = np.lexsort((ids[row], -scores, query))
            query, row, scores = query[order], row[order], scores[order]
            # of many equal scores, a task needs to send no more than the answer can hold
            sent = np.arange(len(query)) - np.searchsorted(query, query) < k
            yield pa.record_batch([pa.array(own[query[sent]]), pa.array(ids[row[sent]]), pa.array(scores[sent])],
                                  ["query", "id", "score"])

    return collect


def top_k(rows: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query``, ``rank`` (from 1), ``id`` and ``score`` of the k rows with the
    highest inner products for each query; ties go to the smaller id.

    Both tables have ``id`` (long) and ``vector`` (whole numbers).  A row is never
    an answer to the query of its own id, and only vectors of the same length are
    compared.  Null ids and vectors take no part.  Of queries with the same id,
    the smallest vector counts; rows with the same id are candidates each.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col("id").cast("long"), "vector").where("id IS NOT NULL AND vector IS NOT NULL")
    first, second = new_work_dir(spark, "queries"), new_work_dir(spark, "cutoffs")
    (queries.select(F.col("id").cast("long"), "vector").where("id IS NOT NULL AND vector IS NOT NULL")
     .groupBy("id").agg(F.min("vector").alias("vector")).write.parquet(first))
    asked = spark.read.parquet(first)
    best = Window.partitionBy("query").orderBy(F.desc("score"))
    cutoffs = (rows.mapInArrow(_gather(first, k), "query long, score long")
               .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
               .groupBy("query").agg(F.min("score").alias("lowest"), F.count(F.lit(1)).alias("n"))
               .select("query", F.when(F.col("n") == k, F.col("lowest")).alias("cutoff")))
    asked.join(cutoffs, F.col("id") == F.col("query"), "left").select("id", "vector", "cutoff").write.parquet(second)
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (rows.mapInArrow(_collect(second, k), "query long, id long, score long")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query", "rank", "id", "score"))
