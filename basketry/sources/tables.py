"""The input tables as Parquet files in one folder, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PURCHASE_LINES = "purchase_lines"
MOVIE_REVIEWS = "movie_reviews"
RUN_REQUESTS = "run_requests"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``{root}/{name}.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PURCHASE_LINES)


def movie_reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MOVIE_REVIEWS)


def run_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RUN_REQUESTS)
