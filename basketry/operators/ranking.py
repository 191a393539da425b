"""Exact ranks and quantiles without funnelling a group through one task.

A window ``PARTITION BY g ORDER BY v`` puts all rows of a group into one
task; with a group holding a third of the data (the busiest country, the
most popular stock code, or no group at all for a global rank) that task is
the whole job.  ``ordered_positions`` computes the same ranks in a way that
scales with the cluster instead:

1. range-partition the rows on ``(group, value)`` (Spark samples the keys to
   pick balanced bounds, so a hot group is spread over many partitions) and
   sort within each partition;
2. number rows within their partition with ``monotonically_increasing_id``
   (increasing in sorted order inside a partition);
3. aggregate to one row per (partition, group) -- a tiny table -- and take a
   running sum of counts over earlier partitions of the same group;
4. join that offset back.  Rows with equal (group, value) always land in one
   partition, so ties are resolved by a window over exactly the range
   partitioning, which needs no further exchange.

The numbered rows are checkpointed (to the session's shared checkpoint
folder) before they feed both the per-partition counts and the final join:
Spark samples range bounds per execution, so two executions of the same
range exchange may split rows differently, while the checkpoint fixes one
numbering that survives executor loss.  Everything stays in the JVM; the
only full shuffle of the rows is the range exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.sources.workspace import shared_root


def ordered_positions(df: DataFrame, group_cols: Sequence[str], value_col: str,
                      num_partitions: int | None = None) -> DataFrame:
    """Add, for each row with non-null ``value_col``:

    * ``position``: 0-based position within its group in ascending value order
      (ties in arbitrary but consistent order);
    * ``smaller``: rows of the group with a strictly smaller value;
    * ``equal``: rows of the group with the same value;
    * ``group_rows``: rows in the group.

    Rows with a null value are dropped.  Group keys may be null (one group).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols = list(group_cols)
    keyed = (df.where(F.col(value_col).isNotNull())
             .repartitionByRange(n, *group_cols, value_col)
             .sortWithinPartitions(*group_cols, value_col)
             .withColumn("_pid", F.spark_partition_id())
             .withColumn("_id", F.monotonically_increasing_id()))
    shared_root(spark)
    keyed = keyed.checkpoint(eager=True)
    same = Window.partitionBy(*group_cols, value_col)
    keyed = (keyed.withColumn("_first_eq", F.min("_id").over(same))
             .withColumn("equal", F.count(F.lit(1)).over(same)))
    blocks = keyed.groupBy("_pid", *group_cols).agg(F.min("_id").alias("_first"),
                                                    F.count(F.lit(1)).alias("_cnt"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid")
    blocks = blocks.select(
        F.col("_pid").alias("_b_pid"), *[F.col(c).alias("_b_" + c) for c in group_cols], "_first",
        F.coalesce(F.sum("_cnt").over(earlier.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy(*group_cols)).alias("group_rows"))
    cond = [F.col("_pid") == F.col("_b_pid")] + [
        F.col(c).eqNullSafe(F.col("_b_" + c)) for c in group_cols]
    out = keyed.join(blocks, cond, "inner").drop("_b_pid", *["_b_" + c for c in group_cols])
    return (out.withColumn("position", F.col("_id") - F.col("_first") + F.col("_offset"))
            .withColumn("smaller", F.col("_first_eq") - F.col("_first") + F.col("_offset"))
            .drop("_pid", "_id", "_first_eq", "_first", "_offset"))


def _value_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """One row per group and distinct non-null value, with ``equal``, ``smaller``
    and ``group_rows`` as in ``ordered_positions``.

    Rows are counted by value before anything is sorted, so a value that very
    many rows share is one row in its task.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_root(spark)
    counts = (df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col)
              .agg(F.count(F.lit(1)).alias("equal"))
              .repartitionByRange(n, *group_cols, value_col)
              .withColumn("_pid", F.spark_partition_id()).checkpoint())
    before = Window.partitionBy("_pid", *group_cols).orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (counts.groupBy("_pid", *group_cols).agg(F.sum("equal").alias("_rows"))
              .select(F.col("_pid").alias("_b_pid"), *[F.col(c).alias("_b_" + c) for c in group_cols],
                      F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
                      F.sum("_rows").over(Window.partitionBy(*group_cols)).alias("group_rows")))
    cond = [F.col("_pid") == F.col("_b_pid")] + [F.col(c).eqNullSafe(F.col("_b_" + c)) for c in group_cols]
    return (counts.withColumn("_before", F.coalesce(F.sum("equal").over(before), F.lit(0))).join(blocks, cond)
            .select(*group_cols, value_col, "equal", (F.col("_before") + F.col("_offset")).alias("smaller"), "group_rows"))


def with_value_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Add ``smaller``, ``equal`` and ``group_rows`` to every row with a non-null
    value; rows with equal values get the same."""
    keys = [*group_cols, value_col]
    ranks = _value_ranks(df, group_cols, value_col).withColumnsRenamed({c: "_r_" + c for c in keys})
    cond = [F.col(c).eqNullSafe(F.col("_r_" + c)) for c in group_cols] + [F.col(value_col) == F.col("_r_" + value_col)]
    return df.join(ranks, cond).drop(*["_r_" + c for c in keys])


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probabilities: Sequence[float]) -> DataFrame:
    """The value at 1-based position ``ceil(p * n)`` of each group's ascending
    non-null values (the lower median for p = 0.5), for every ``p``.

    Returns ``group_cols + [p, value, n]``.
    """
    ranks = _value_ranks(df, list(group_cols), value_col)
    # exact decimal product: 0.9 * 10 must give 9, not 9.000000000000002
    k = F.greatest(F.ceil(F.col("p").cast("decimal(12,8)") * F.col("group_rows")), F.lit(1)) - 1
    return (ranks.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probabilities])))
            .where((k >= F.col("smaller")) & (k < F.col("smaller") + F.col("equal")))
            .select(*group_cols, "p", F.col(value_col).alias("value"), F.col("group_rows").alias("n")))


def carry_forward(df: DataFrame, group_cols: Sequence[str], order_col: str, value: Column, name: str) -> DataFrame:
    """Add ``name``: the last non-null ``value`` among the rows before in ``order_col``
    order within the group, null where there is none.

    Rows are sorted once, by ranges, so that a huge group is spread over many
    partitions.  Each partition carries values forward by itself.  At most one group
    goes on into each partition from the one before, so what comes in from earlier
    partitions is a table of no more rows than there are partitions.
    ``order_col`` should order rows totally, for example by a struct that ends in a unique column.
    """
    spark = df.sparkSession
    groups, n = list(group_cols), int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_root(spark)
    placed = (df.withColumn("_value", value).repartitionByRange(n, *groups, order_col)
              .withColumn("_pid", F.spark_partition_id()).checkpoint())
    inside = Window.partitionBy("_pid", *groups).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    filled = F.when(F.col("_value").isNotNull(), F.col(order_col))
    incoming = (placed.groupBy("_pid", *groups).agg(F.max_by("_value", filled).alias("_value"))
                .select(F.col("_pid").alias("_in_pid"), *[F.col(c).alias("_in_" + c) for c in groups],
                        F.last("_value", ignorenulls=True).over(earlier).alias("_incoming")).where(F.col("_incoming").isNotNull()))
    same = [F.col("_pid") == F.col("_in_pid")] + [F.col(c).eqNullSafe(F.col("_in_" + c)) for c in groups]
    return (placed.withColumn("_inside", F.last("_value", ignorenulls=True).over(inside))
            .join(F.broadcast(incoming), same, "left").withColumn(name, F.coalesce("_inside", "_incoming"))
            .select(*df.columns, name))


def running_balance(df: DataFrame, group_cols: Sequence[str], order_col: str, change: Column, name: str) -> DataFrame:
    """Add ``name``: what the rows before in ``order_col`` order leave of a balance that
    begins at 0, adds each row's ``change`` and never falls below 0.

    Such a balance is the plain sum minus the lowest sum so far, if that is below 0.
    Both are found within ranges of the sorted rows first, and what earlier ranges add
    comes from a table of no more rows than there are ranges, as in ``carry_forward``.
    """
    spark = df.sparkSession
    groups, n = list(group_cols), int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_root(spark)
    placed = (df.withColumn("_change", change).repartitionByRange(n, *groups, order_col)
              .withColumn("_pid", F.spark_partition_id()).checkpoint())
    inside = Window.partitionBy("_pid", *groups).orderBy(order_col)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumn("_sum", F.sum("_change").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    incoming = (summed.groupBy("_pid", *groups).agg(F.sum("_change").alias("_total"), F.min("_sum").alias("_low"))
                .withColumn("_start", F.sum("_total").over(earlier))
                .withColumn("_lowest", F.min(F.coalesce("_start", F.lit(0)) + F.col("_low")).over(earlier))
                .where(F.col("_start").isNotNull())
                .select(F.col("_pid").alias("_in_pid"), *[F.col(c).alias("_in_" + c) for c in groups], "_start", "_lowest"))
    same = [F.col("_pid") == F.col("_in_pid")] + [F.col(c).eqNullSafe(F.col("_in_" + c)) for c in groups]
    start, zero = F.coalesce("_start", F.lit(0)), F.lit(0)
    lowest = F.least(zero, F.col("_lowest"), start + F.col("_least"))
    return (summed.withColumn("_least", F.min("_sum").over(before)).join(F.broadcast(incoming), same, "left")
            .withColumn(name, start + F.col("_sum") - F.col("_change") - lowest).select(*df.columns, name))
