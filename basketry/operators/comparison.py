"""Comparison of a table with a copy of it, record by record.

Both sides are multisets: a record may occur several times, and each occurrence
pairs with one on the other side.  Records are told by a checksum of all their
columns, so only checksums and counts are shuffled, and records that occur very
often are added up before that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def record_checksum(columns: list[str]) -> Column:
    """SHA-256 of text columns; a null differs from an empty text, and text can't
    move from one column to the next."""
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat_ws(",", *parts), 256))


def compare_by_day(table: DataFrame, copy: DataFrame, date: str) -> DataFrame:
    """One row for each day of ``date`` that either side holds: ``table_lines``,
    ``export_lines``, ``missing`` (records of the table without an equal partner in the copy),
    ``surplus`` (the other way round) and ``alert`` where there are any.

    Both sides have the same columns, all of them text.  A changed record counts as
    missing and as surplus; a date that can't be read falls to the null day.
    """
    def counted(rows: DataFrame, side: int) -> DataFrame:
        return rows.select(F.left(date, F.lit(10)).try_cast("date").alias("day"), record_checksum(table.columns).alias("record"),
                           F.lit(1 - side).alias("table"), F.lit(side).alias("copy"))

    records = (counted(table, 0).unionByName(counted(copy, 1)).groupBy("day", "record")
               .agg(F.sum("table").alias("table"), F.sum("copy").alias("copy")))
    missing, surplus = (F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0))) for a, b in (("table", "copy"), ("copy", "table")))
    return (records.groupBy("day").agg(F.sum("table").alias("table_lines"), F.sum("copy").alias("export_lines"),
                                       missing.alias("missing"), surplus.alias("surplus"))
            .withColumn("alert", (F.col("missing") > 0) | (F.col("surplus") > 0)))
