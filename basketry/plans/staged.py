"""Upkeep of staged datasets: exports are filed by day, customers are erased on
request, and the many small files of daily exports are packed.

The last two jobs change folders in place.  They may be stopped at any moment and run again
(see ``files.change_folder``); a second run finds nothing more to do.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions import parse_customer_key
from basketry.sources import files
from basketry.sources.workspace import shared_root

#: Text that goes into one compressed file, which one task has to read.
BYTES_A_FILE = 256 << 20


@dataclass(frozen=True)
class StagedDataset:
    """A folder of CSV or Parquet rows with a customer's id in the column ``customer``.
    Erasing a customer deletes the rows, or with ``keep_rows`` only the id in them."""

    name: str
    path: str
    customer: str
    csv: bool = False
    keep_rows: bool = False

    def read(self, spark: SparkSession, path: str | None = None) -> DataFrame:
        return (files.read_csv_text if self.csv else files.read_parquet)(spark, path or self.path)

    def write(self, rows: DataFrame, path: str) -> None:
        if self.csv:  # rows that are kept beside the dataset only for a while take less room
            files.write_csv(rows, path, compression="none" if path == self.path else "gzip")
        else:
            files.write_parquet(rows, path)


def erase_customers(spark: SparkSession, datasets: Iterable[StagedDataset], customers: Iterable[int]) -> DataFrame:
    """Remove customers from every dataset, however their ids are written there.

    Returns ``dataset``, ``rows_before``, ``erased`` (rows deleted or stripped of their id)
    and ``rows_after``.  Rows whose id is null or unreadable are nobody's and stay.
    """
    wanted, report = [int(c) for c in customers], []
    for dataset in datasets:
        theirs = F.coalesce(parse_customer_key(dataset.customer).isin(wanted), F.lit(False))
        counts: list[int] = []

        def clean(rows: DataFrame) -> DataFrame:
            counts[:] = rows.agg(F.count(F.lit(1)), F.count_if(theirs)).first()
            if dataset.keep_rows:
                return rows.withColumn(dataset.customer, F.when(~theirs, F.col(dataset.customer)))
            return rows.where(~theirs)

        files.change_folder(spark, dataset.path, lambda path: dataset.read(spark, path), dataset.write, clean)
        report.append((dataset.name, *counts, dataset.read(spark).count()))
    return spark.createDataFrame(report, "dataset string, rows_before bigint, erased bigint, rows_after bigint")


def _sizes(spark: SparkSession, folder: str, when: str) -> DataFrame:
    return (files.data_files(spark, folder, "*.csv*").groupBy("day")
            .agg(F.count(F.lit(1)).alias(f"files_{when}"), F.sum("length").alias(f"bytes_{when}")))


def compress_exports(spark: SparkSession, folder: str, bytes_a_file: int = BYTES_A_FILE) -> DataFrame:
    """Pack daily exports, the CSV files in ``day=...`` folders, into few gzip files.

    Returns for each ``day`` its ``rows``, read back afterwards, and the number and total
    size of its files before and after.  A day never gets more files than it had.
    """
    shared_root(spark)
    before = _sizes(spark, folder, "before").checkpoint()

    def write(rows: DataFrame, path: str) -> None:
        rows.write.mode("overwrite").partitionBy("day").options(**files.csv_write_options(), compression="gzip").csv(path)

    def pack(rows: DataFrame) -> DataFrame:
        parts = before.select("day", F.least("files_before", F.ceil(F.col("bytes_before") / bytes_a_file)).alias("parts"))
        own = [c for c in rows.columns if c != "day"]
        return (rows.join(F.broadcast(parts), "day").repartition("day", F.pmod(F.xxhash64(*own), F.greatest("parts", F.lit(1))))
                .select(*rows.columns))

    files.change_folder(spark, folder, lambda path: files.read_csv_text(spark, path), write, pack)
    rows = files.read_csv_text(spark, folder).groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    return (before.join(_sizes(spark, folder, "after"), "day").join(rows, "day", "left")
            .select("day", F.coalesce("rows", F.lit(0)).alias("rows"), "files_before", "files_after", "bytes_before", "bytes_after"))


def file_by_day(spark: SparkSession, export: str, load: int, dataset: str) -> None:
    """File the lines of a purchase export, the load with this number, under the days of their
    invoices: ``day=.../load=...`` folders of ``dataset``.

    A load replaces only what the same load wrote before, so one that comes twice or
    is run again after a stop neither loses nor doubles a line.
    """
    rows = files.read_csv_text(spark, export).select("*", F.to_date("InvoiceDate").alias("day"), F.lit(load).alias("load"))
    (rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "load").parquet(dataset))


def loads_by_day(spark: SparkSession, dataset: str) -> DataFrame:
    """For each ``day`` its ``lines``, how many ``loads`` brought some, and the ``last_load``.
    Only folder names and row counts are read."""
    return spark.read.parquet(dataset).groupBy("day", "load").agg(F.count(F.lit(1)).alias("lines")).groupBy("day").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).cast("int").alias("loads"), F.max("load").alias("last_load"))
