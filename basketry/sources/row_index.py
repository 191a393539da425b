"""Dense row index in file order for splittable files.

``monotonically_increasing_id`` is increasing but has gaps, and a global
``row_number`` would send every row through one task.  Instead each file
split is numbered locally: the scan's hidden ``_metadata`` column names the
file and the split's start offset, per-split counts (one row per split) are
turned into starting offsets in (file name, split start) order, and the
offset is added to each row's position within its split.  Positions come
from ``monotonically_increasing_id`` relative to the first id of the split,
which is valid because the scan's partitioning of files into tasks is
deterministic, so every use of the scan numbers rows the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_file_order_index(scan: DataFrame, name: str = "row_index") -> DataFrame:
    """Add ``name``: the 0-based position of every record when the scanned
    files are taken in name order and records in file order.  ``scan`` must
    come straight from a file source (it reads ``_metadata``)."""
    rows = scan.select("*", F.col("_metadata.file_name").alias("_file"),
                       F.col("_metadata.file_block_start").alias("_start"),
                       F.monotonically_increasing_id().alias("_id"))
    splits = rows.groupBy("_file", "_start").agg(F.min("_id").alias("_first"),
                                                 F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_file", "_start", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (rows.join(splits, ["_file", "_start"])
            .withColumn(name, F.col("_offset") + F.col("_id") - F.col("_first"))
            .drop("_file", "_start", "_id", "_first", "_offset"))
