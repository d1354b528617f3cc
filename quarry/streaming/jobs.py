"""Structured Streaming jobs: file-arrival ingestion, a streaming keyed upsert
that refreshes standings, and tumbling-window counts.

Every query runs from a checkpoint, so a stop and restart neither loses nor
repeats a file.  ``foreachBatch`` may replay its last batch after a failure;
the upserts it calls are version-aware and idempotent, so a replay leaves the
same tables.  Jobs run with ``trigger(availableNow=True)``: they process what
has arrived and stop, which is how a scheduled load uses them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def land_feed(df: DataFrame, path: str, by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write a feed to a landing folder as files, one folder per value of
    ``by`` (a dated drop per folder), so a file stream can pick them up.
    ``REBALANCE`` lets AQE split a very large drop over several files.  Use
    ``mode="append"`` to add newly arrived files beside earlier ones."""
    if by:
        df.hint("rebalance", *by).write.mode(mode).partitionBy(*by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over a landing folder (partition folders included)."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(path)


def stream_file_arrivals(spark: SparkSession, landing: str, schema: StructType, sink: str, checkpoint: str,
                         transform=None, max_files: int | None = None) -> None:
    """Ingest each newly arrived file once into a Parquet sink, stamping the
    arrival time as ``ingestion_date``; empty files add nothing."""
    s = file_stream(spark, landing, schema, max_files).withColumn("ingestion_date", F.current_timestamp())
    if transform is not None:
        s = transform(s)
    q = (s.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()


def stream_upsert(spark: SparkSession, landing: str, schema: StructType, checkpoint: str, handle_batch,
                  max_files: int | None = 1) -> None:
    """Run ``handle_batch(batch_df, batch_id)`` on each micro-batch of arriving
    files; the handler merges the batch and refreshes what it touches."""
    s = file_stream(spark, landing, schema, max_files)
    q = (s.writeStream.foreachBatch(handle_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def tumbling_counts(stream: DataFrame, ts: str, size: str, measures: dict[str, str],
                    start_offset: str | None = None) -> DataFrame:
    """Rows and sums per tumbling window of ``ts``; every window is kept (no
    watermark), so no row is dropped for arriving late."""
    w = F.window(ts, size, startTime=start_offset) if start_offset else F.window(ts, size)
    return stream.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(n) for n, c in measures.items()])


def stream_windows_to_table(spark: SparkSession, agg: DataFrame, sink: str, checkpoint: str) -> None:
    """Keep ``sink`` equal to the current window results: each micro-batch
    rewrites the table from the query's complete output."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    q = (agg.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def tumbling_batches(df: DataFrame, ts: str, hours: int, origin: dt.datetime) -> DataFrame:
    """Assign rows to windows of ``hours`` aligned to ``origin``, labelled by the end date."""
    size = hours * 3600
    offset = int(origin.timestamp()) % size
    w = F.window(ts, f"{hours} hours", startTime=f"{offset} seconds")
    return df.withColumn("window", w).withColumn("window_label", F.date_format(F.col("window.end"), "yyyy-MM-dd"))


__all__ = ["land_feed", "file_stream", "stream_file_arrivals", "stream_upsert", "tumbling_counts",
           "stream_windows_to_table", "tumbling_batches"]
