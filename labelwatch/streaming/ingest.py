"""Request-topic ingestion streams: typed requests, and which messages each micro-batch read.

``messages`` is any stream with the topic's columns (see ``sinks.topic``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwatch.functions.messages import decode_requests
from labelwatch.sinks.batches import read_committed
from labelwatch.streaming import run_query


def run_request_stream(messages: DataFrame, out_dir: str, checkpoint: str, drain: bool = True):
    """Decode the topic into typed request rows, appended exactly once to ``out_dir``.

    The file sink records committed batches in its own log next to the data, so a
    replayed micro-batch is never appended twice.
    """
    requests = decode_requests(messages, keep=("msg_offset", "msg_ts"))
    writer = (requests.writeStream.format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return run_query(writer, drain)


def run_batch_ledger(messages: DataFrame, out_root: str, checkpoint: str, drain: bool = True):
    """Record, per micro-batch, which messages it read (before any decoding).

    Writes ``offsets/batch_id=<n>`` (``msg_offset, batch_id``), replaced on replay;
    :func:`batch_counts` derives the raw message count of each micro-batch from it.
    """

    def process(batch_df: DataFrame, batch_id: int) -> None:
        offsets = batch_df.select("msg_offset", F.lit(batch_id).cast("bigint").alias("batch_id"))
        offsets.write.mode("overwrite").parquet(f"{out_root}/offsets/batch_id={batch_id}")

    return run_query(messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), drain)


def batch_offsets(spark: SparkSession, out_root: str) -> DataFrame:
    return read_committed(spark, f"{out_root}/offsets").select("msg_offset", "batch_id")


def batch_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Raw messages per micro-batch that received data."""
    return (batch_offsets(spark, out_root).groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("n_requests")).where(F.col("n_requests") > 0))
