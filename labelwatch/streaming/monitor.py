"""Monitoring streams over the prediction log.

The log arrives as whole batches in batch-id order (see ``sinks.prediction_log.stream_log``),
so exact duplicates of a batch written twice are always inside one micro-batch and
are dropped there without keeping state across micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwatch.operators.monitoring import drift_of_totals
from labelwatch.operators.sequences import carry_max
from labelwatch.operators.stats import distinct_log, label_totals
from labelwatch.sinks import prediction_log
from labelwatch.sinks.batches import committed_folders, read_committed
from labelwatch.sinks.stats_store import StatsStore
from labelwatch.streaming import run_query


def _batch_key(rows: DataFrame) -> int | None:
    """A micro-batch's key: the last log batch it holds (stable across replays)."""
    return rows.select(F.max("batch_id")).first()[0]


def run_monitor_stream(spark: SparkSession, log: DataFrame, store: StatsStore, checkpoint: str,
                       windows_root: str | None = None, keyed_log_root: str | None = None,
                       drain: bool = True):
    """Keep all-time per-label totals (and optionally daily windows and the keyed log).

    Each micro-batch writes its per-label totals to the store under its key, its
    per-day totals by request time to ``windows_root`` and its latest row per request
    id to ``keyed_log_root``. Late rows count fully in all-time totals.
    """
    store.bind(checkpoint)

    def process(batch_df: DataFrame, batch_id: int) -> None:
        rows = distinct_log(batch_df).persist()
        try:
            key = _batch_key(rows)
            if key is None:
                return
            store.write_delta(key, label_totals(rows, group=("batch_id",)))
            if windows_root:
                daily = label_totals(rows.withColumn("window_start", F.date_trunc("day", "request_ts")),
                                     group=("window_start",))
                daily.coalesce(1).write.mode("overwrite").parquet(f"{windows_root}/batch_id={key}")
            if keyed_log_root:
                prediction_log.KeyedLog(spark, keyed_log_root).merge(key, rows)
        finally:
            rows.unpersist()

    return run_query(log.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), drain)


def run_running_totals(log: DataFrame, out_root: str, checkpoint: str, drain: bool = True):
    """Keep all-time per-label totals in Spark's own state store, which the checkpoint covers.

    After each micro-batch the totals of all labels are written, so the newest part is the answer; there are
    only as many rows as the model has labels. ``log`` holds no batch twice: a stream can't drop a copy
    of any earlier row without keeping all rows as state.
    """
    totals = log.groupBy("prediction").agg(F.count(F.lit(1)).alias("count"), F.sum("score").alias("acc_score"))

    def process(batch_df: DataFrame, batch_id: int) -> None:
        # Unlike coalesce, this leaves each part of the state to a task of its own and gathers only the totals.
        batch_df.repartition(1).write.mode("overwrite").parquet(f"{out_root}/batch_id={batch_id}")

    writer = totals.writeStream.outputMode("complete").foreachBatch(process)
    return run_query(writer.option("checkpointLocation", checkpoint), drain)


def running_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """The totals after the last micro-batch of :func:`run_running_totals`."""
    parts = committed_folders(spark, out_root)
    schema = "prediction string, count bigint, acc_score double"
    return spark.read.schema(schema).parquet(parts[-1][1]) if parts else spark.createDataFrame([], schema)


def read_windows(spark: SparkSession, windows_root: str) -> DataFrame:
    rows = read_committed(spark, windows_root)
    return rows.groupBy("window_start", "prediction").agg(
        F.sum("count").cast("bigint").alias("count"), F.sum("acc_score").alias("acc_score"))


# Event-time windows with a per-batch watermark ---------------------------------------

WATERMARK_DELAY_US = 3600 * 1_000_000
WINDOWS = "window_start timestamp, prediction string, count bigint, acc_score double"
OPEN_WINDOWS = f"{WINDOWS}, max_ts_us bigint"


def run_watermarked_windows(spark: SparkSession, log: DataFrame, out_root: str, checkpoint: str,
                            store: StatsStore | None = None, delay_us: int = WATERMARK_DELAY_US,
                            drain: bool = True):
    """Daily per-label totals by request time, dropping rows behind the watermark.

    The watermark of log batch ``b`` is the greatest request time of all earlier log
    batches minus ``delay_us``; a row below its batch's watermark is late and left
    out of the windows (but still counted in the all-time ``store`` when given).
    Because the watermark is computed per log batch, the result does not depend on
    how many log batches a micro-batch holds.

    A window is appended to ``closed/`` once, by the micro-batch whose watermark passes its
    end. ``open/`` holds the windows still open after each micro-batch, with the greatest
    request time so far: a day or two of per-label totals, however long the stream runs.
    """
    if store is not None:
        store.bind(checkpoint)

    last: dict = {}  # the newest state, unless this run has just started

    def open_before(key: int) -> DataFrame | None:
        if "key" not in last or last["key"] >= key:
            states = [(k, f) for k, f in committed_folders(spark, f"{out_root}/open") if k < key]
            if not states:
                return None
            last["folder"] = max(states)[1]
        return spark.read.schema(OPEN_WINDOWS).parquet(last["folder"])

    def process(batch_df: DataFrame, batch_id: int) -> None:
        rows = distinct_log(batch_df).withColumn("ts_us", F.unix_micros("request_ts")).persist()
        try:
            summary = rows.agg(F.max("batch_id").alias("key"), F.max("ts_us").alias("max_ts")).first()
            key = summary["key"]
            if key is None:
                return
            if store is not None:
                store.write_delta(key, label_totals(rows, group=("batch_id",)))
            before = open_before(key)
            carried = before.agg(F.max("max_ts_us")).first()[0] if before is not None else None
            running = max(v for v in (carried, summary["max_ts"]) if v is not None)
            per_batch = rows.groupBy("batch_id").agg(F.max("ts_us").alias("batch_max"))
            # One row per log batch of this micro-batch.
            marks = carry_max(per_batch, "batch_id", {"earlier_max": "batch_max"}, inclusive=False)
            seen = F.greatest(F.col("earlier_max"), F.lit(carried).cast("bigint"))
            marks = marks.select("batch_id", (seen - delay_us).alias("watermark_us"))
            kept = rows.join(marks, "batch_id").where(
                F.col("watermark_us").isNull() | (F.col("ts_us") >= F.col("watermark_us")))
            windows = label_totals(kept.withColumn("window_start", F.date_trunc("day", "request_ts")),
                                   group=("window_start",))
            if before is not None:
                windows = windows.unionByName(before.drop("max_ts_us")).groupBy("window_start", "prediction").agg(
                    F.sum("count").alias("count"), F.sum("acc_score").alias("acc_score"))
            windows = windows.persist()
            ends = F.unix_micros(F.col("window_start") + F.expr("INTERVAL 1 DAY")) <= running - delay_us
            windows.where(ends).write.mode("overwrite").parquet(f"{out_root}/closed/batch_id={key}")
            # The window of the greatest request time is always open, so the time is never lost.
            still = windows.where(~ends).withColumn("max_ts_us", F.lit(running).cast("bigint"))
            still.write.mode("overwrite").parquet(f"{out_root}/open/batch_id={key}")
            windows.unpersist()
            last.update(key=key, folder=f"{out_root}/open/batch_id={key}")
        finally:
            rows.unpersist()

    return run_query(log.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), drain)


def closed_windows(spark: SparkSession, out_root: str) -> DataFrame:
    """The windows that the watermark has passed, each as it was appended."""
    return read_committed(spark, f"{out_root}/closed", WINDOWS)


# Spark-native event-time windows ---------------------------------------------------

def run_daily_windows_stream(log: DataFrame, out_dir: str, checkpoint: str,
                             delay: str = "1 hour", width: str = "1 day",
                             drain: bool = True):
    """Per-label totals in event-time windows of ``request_ts`` with Spark's watermark.

    Exact duplicate rows (a batch written twice) are dropped within the watermark
    delay, windows are kept in the state store until the watermark passes their end,
    and each closed window is appended once to ``out_dir`` (a Parquet sink whose commit
    log makes replays exactly-once). Rows behind the watermark are left out of the
    windows; the all-time totals kept by :func:`run_monitor_stream` still count them.
    State stays bounded by the windows still open.
    """
    writer = (_daily_windows(log, delay, width).writeStream.format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return run_query(writer, drain)


def _daily_windows(log: DataFrame, delay: str, width: str) -> DataFrame:
    return (log.withWatermark("request_ts", delay)
            .dropDuplicatesWithinWatermark()
            .groupBy(F.window("request_ts", width).alias("w"), "prediction")
            .agg(F.count(F.lit(1)).alias("count"), F.sum("score").alias("acc_score"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "prediction", "count", "acc_score"))


def run_drift_stream(spark: SparkSession, log: DataFrame, out_root: str, checkpoint: str, delay: str = "3 days", drain: bool = True):
    """Report how each label shifts from one day to the next as soon as a day is complete.

    A day closes when the watermark passes its end: no request is expected more than ``delay`` late then. Its totals
    leave Spark's state store once, are compared with the day before's, and the shifts are written below
    ``drift``. They equal the batch report's for all requests that are no later than that.
    """

    def process(closed: DataFrame, batch_id: int) -> None:
        totals = closed.select(F.to_date("window_start").alias("day"), "prediction", "count", "acc_score").persist()
        try:
            first = totals.agg(F.min("day")).first()[0]
            if first is None:
                return
            # Days close in order, so the day before lies in the newest earlier part, if it had requests.
            earlier = [folder for batch, folder in committed_folders(spark, f"{out_root}/days") if batch < batch_id]
            both = totals.unionByName(spark.read.schema(totals.schema).parquet(earlier[-1])) if earlier else totals
            shifts = drift_of_totals(both).where(F.col("window_start") >= F.lit(first).cast("timestamp"))
            shifts.write.mode("overwrite").parquet(f"{out_root}/drift/batch_id={batch_id}")
            totals.coalesce(1).write.mode("overwrite").parquet(f"{out_root}/days/batch_id={batch_id}")
        finally:
            totals.unpersist()

    writer = _daily_windows(log, delay, "1 day").writeStream.outputMode("append").foreachBatch(process)
    return run_query(writer.option("checkpointLocation", checkpoint), drain)
