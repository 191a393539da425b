"""CSV and Parquet folders.

CSV options are chosen so text survives a round trip byte for byte:
double-quote quoting with embedded quotes doubled (``escape='"'``), leading
and trailing blanks kept on write, multi-line records allowed on read, and a
null marker that differs from the empty string.  A multi-line CSV file cannot
be split, so parallelism comes from the number of part files, and tasks begin
a new one when a file has many records.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Written for null; the empty string is written as a quoted empty field.
DEFAULT_NULL = ""
# Read for a quoted empty field, then turned back into ''.  Spark's CSV reader
# would otherwise read both an unquoted empty field (null) and a quoted empty
# field ('') as null when the null marker is the empty string.
EMPTY_MARK = "\u0000"
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"
#: One task has to read a whole CSV file, so a file gets no more records than this.
RECORDS_A_FILE = 200_000


def csv_write_options(null_value: str = DEFAULT_NULL) -> dict[str, str]:
    return {
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "nullValue": null_value,
        "emptyValue": '""',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": TIMESTAMP_TEXT,
        "timestampFormat": TIMESTAMP_TEXT,
        "encoding": "UTF-8",
    }


def csv_read_options(null_value: str = DEFAULT_NULL, multi_line: bool = True) -> dict[str, str]:
    return {
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "nullValue": null_value,
        "emptyValue": EMPTY_MARK,
        "multiLine": str(multi_line).lower(),
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
        "mode": "FAILFAST",
    }


def write_csv(df: DataFrame, path: str, null_value: str = DEFAULT_NULL, compression: str = "none") -> None:
    """Write ``df`` as a CSV folder with a header in every part file,
    replacing whatever was at ``path``."""
    (df.write.mode("overwrite").option("maxRecordsPerFile", RECORDS_A_FILE)
     .options(**csv_write_options(null_value), compression=compression).csv(path))


def read_csv_text(spark: SparkSession, path: str, null_value: str = DEFAULT_NULL,
                  multi_line: bool = True) -> DataFrame:
    """Read a CSV folder or file with a header; every column nullable text.

    No type is inferred: the schema is the header's names, all strings.
    An unquoted empty field is null, a quoted empty field is ''.
    """
    return restore_empty(spark.read.options(**csv_read_options(null_value, multi_line)).csv(path))


def restore_empty(df: DataFrame) -> DataFrame:
    """Turn the quoted-empty marker back into the empty string."""
    return df.select([F.when(F.col(c) == EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) if kind == "string"
                      else F.col(c) for c, kind in df.dtypes])


def infer_csv_types(spark: SparkSession, path: str, null_value: str = DEFAULT_NULL) -> DataFrame:
    """One row per column, in header order: ``(position, column_name,
    inferred_type)`` with the type inferred from every value in the files.

    The type is the first of int, bigint, double, timestamp, string that
    reads all non-empty values; empty fields are ignored and an all-empty
    column is string.  Inference is Spark's own full pass over the data
    (``samplingRatio`` 1.0).
    """
    opts = csv_read_options(null_value)
    opts.update({"inferSchema": "true", "samplingRatio": "1.0", "timestampFormat": TIMESTAMP_TEXT,
                 "timestampNTZFormat": TIMESTAMP_TEXT, "preferDate": "false",
                 "nanValue": "\u0000NaN", "positiveInf": "\u0000Inf", "negativeInf": "\u0000-Inf"})
    schema = spark.read.options(**opts).csv(path).schema
    names = {"int": "int", "bigint": "bigint", "double": "double",
             "timestamp": "timestamp", "timestamp_ntz": "timestamp"}
    # Spark reads whole numbers beyond bigint as decimals
    rows = [(i + 1, f.name, "double" if isinstance(f.dataType, DecimalType)
             else names.get(f.dataType.simpleString(), "string"))
            for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, inferred_type string")


def as_text(df: DataFrame) -> DataFrame:
    """Every column rendered as text (timestamps as 'YYYY-MM-DD HH:MM:SS')."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.simpleString() in ("timestamp_ntz", "timestamp"):
            c = F.date_format(c, TIMESTAMP_TEXT)
        cols.append(c.cast("string").alias(f.name))
    return df.select(cols)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet folder, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a committed Spark write (``_SUCCESS``)."""
    try:
        spark.read.text(os.path.join(path, "_SUCCESS")).limit(1).collect()
    except AnalysisException:
        return False
    return True


def data_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """One row for each file in a folder whose name matches: ``path``, ``length``
    and the folder's partition columns.  No file is opened."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    return found.drop("modificationTime", "content")


def change_folder(spark: SparkSession, path: str, read: Callable[[str], DataFrame],
                  write: Callable[[DataFrame, str], None], change: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the rows of a folder by ``change`` of them, so that a stop at any moment
    loses and doubles none.

    New rows go to a spare folder beside it first, ``<path>.next``.  Only when they are
    complete is the folder itself overwritten from there.  A run that finds the folder
    incomplete but the spare complete follows one that was stopped in between, and
    brings that to its end first.  Afterwards a note takes the place of the spare rows.
    """
    spare = f"{path.rstrip('/')}.next"
    if not is_complete(spark, path):
        if not is_complete(spark, spare) or not data_files(spark, spare, "*.txt").isEmpty():
            raise FileNotFoundError(f"{path} is missing or was not completely written")
        write(read(spare), path)
    write(change(read(path)), spare)
    write(read(spare), path)
    spark.createDataFrame([("The rows were moved on.",)], "note string").coalesce(1).write.mode("overwrite").text(spare)
