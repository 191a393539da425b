"""Daily revenue from the purchase stream by event time, with a watermark.

Each purchase line counts toward the calendar day (UTC) of its InvoiceDate.
A day's total is emitted once, when the watermark -- the latest InvoiceDate
seen minus the allowed lateness -- passes the end of the day; lines for a
day that is already closed are dropped, as late data.  Lines within the
allowed lateness are always counted; as with any Spark watermark, a line a
little later than that may still count if it arrives before the day's
state is closed.  Windows align to UTC
midnight because InvoiceDate (a zone-less UTC time) is turned into an
instant by its epoch offset, independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.functions import line_amount, money_double
from basketry.streaming.behavior import purchase_stream

EPOCH = "1970-01-01 00:00:00"


def event_time(ts_text_or_ntz: F.Column) -> F.Column:
    """UTC wall-clock time (text or timestamp_ntz) as an instant."""
    ntz = ts_text_or_ntz.try_cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), ntz)
    return F.timestamp_micros(micros)


def daily_revenue(lines: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Windowed daily sums over a (streaming or batch) DataFrame of lines."""
    ev = lines.select(event_time(F.col("InvoiceDate")).alias("t"),
                      line_amount("Quantity", "UnitPrice").alias("amount"))
    g = (ev.withWatermark("t", lateness)
         .groupBy(F.window("t", "1 day"))
         .agg(F.sum("amount").alias("s"), F.count(F.lit(1)).alias("lines")))
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("window.start")) / 86400).cast("int"))
    return g.select(day.alias("day"), money_double(F.col("s"), True).alias("revenue"), "lines")


def start_daily_revenue_stream(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                               lateness: str = "2 days",
                               files_per_batch: int | None = None) -> StreamingQuery:
    """Start the stream; closed days append to the Parquet ``sink``."""
    out = daily_revenue(purchase_stream(spark, folder, files_per_batch=files_per_batch), lateness)
    return (out.writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).outputMode("append").start())
