"""The scoring stream: request messages in, per-label totals and a prediction log out.

The messages are any streaming DataFrame with the topic columns ``msg_offset``, ``msg_ts`` and
``value``: a message table's (``sinks.topic.stream_messages``) or a broker's (``sinks.topic.stream_kafka``).
The log has the columns that the monitoring reports read (request and scoring time, prediction,
score, path), and for an unusable message the message itself and the reason. Beside this log of
everything, ``by_request`` keeps the latest prediction of each request id.

Per micro-batch (``foreachBatch``):

1. decode the messages; unusable ones become ``bad_request`` rows, so the batch's
   log part keeps one row per raw message and :func:`batch_counts` counts them;
2. optionally spread the requests over ``rebalance`` tasks (a one-partition topic
   otherwise scores in one task);
3. score each distinct requested image once with the broadcast model (loaded once
   per Python worker) and join the results back to the requests;
4. write the batch's prediction-log part and how long that took, merge it into the log by
   request id, then write the batch's per-label totals to the statistics store. All are keyed
   by batch id, so a replay overwrites;
5. every ``compact_every`` micro-batches, fold the store's deltas into a snapshot.

The source offsets are checkpointed; a restarted query resumes after the last
committed micro-batch and replays an uncommitted one. The store is bound to the
checkpoint and refuses another one.
"""

from __future__ import annotations

import datetime
import json
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from labelwatch.functions.messages import decode_requests
from labelwatch.operators.models import ModelSpec
from labelwatch.operators.monitoring import batch_preview
from labelwatch.operators.pipeline import score_requests
from labelwatch.operators.scoring import ship_model
from labelwatch.operators.stats import label_totals
from labelwatch.sinks import fs, prediction_log
from labelwatch.sinks.batches import read_committed
from labelwatch.sinks.stats_store import StatsStore
from labelwatch.sources.corpus import ImageCorpus
from labelwatch.streaming import TRIGGER_INTERVAL, run_query

# Micro-batches between store compactions: an hour of 15 s triggers.
COMPACT_EVERY = 240


class Served(NamedTuple):
    """A model and the request time from which on it serves; the first model serves all requests before as well."""

    name: str
    model: ModelSpec
    since: datetime.datetime | None = None


class StreamInterrupted(RuntimeError):
    """Raised by an ``interrupt`` hook to stop the stream at a chosen point."""


def run_scoring_stream(spark: SparkSession, messages: DataFrame, files: DataFrame | ImageCorpus | None,
                       model: ModelSpec | Callable[[], list[Served]],
                       store: StatsStore, log_root: str, checkpoint: str, rebalance: int | None = None,
                       drain: bool = True,
                       interrupt: Callable[[int, str], bool] | None = None,
                       compact_every: int | None = COMPACT_EVERY,
                       preview: Callable[[int, list[Row]], None] | None = None):
    """Start (or resume) the scoring stream.

    ``files`` holds the images: a table that each micro-batch scans, an ``ImageCorpus`` of which it reads the
    buckets it needs, or ``None`` to read each requested file by its path.

    ``model`` is one model, or a function that gives the models in the order of their starting times. It is asked
    before each micro-batch, so a new model takes over without a restart. The log then names the model of
    each prediction, and each model has a statistics store of its own (:func:`model_store`).

    ``interrupt(batch_id, stage)`` is consulted after the log write (stage ``"log"``)
    and after the store write (``"store"``); returning True stops the stream there,
    as a crash would. Use it to rehearse recovery. ``preview`` is called with the first
    ten predictions of each micro-batch, by request id.

    Every ``compact_every`` micro-batches the store folds its deltas into a snapshot,
    so reading the totals of a stream that has run for weeks stays a read of one
    snapshot and a bounded number of deltas. A replayed batch at or below the
    snapshot is ignored by readers, so compaction never counts a batch twice.
    """
    store.bind(checkpoint)
    keyed = by_request(spark, log_root)

    def score(batch: DataFrame, serving: list[Served]) -> DataFrame:
        """Score each request with the model that serves at its time."""
        parts = []
        for one, following in zip(serving, [*serving[1:], None]):
            part = batch
            if one is not serving[0]:
                part = part.where(F.col("msg_ts") >= F.lit(one.since))
            if following:
                part = part.where(F.coalesce(F.col("msg_ts") < F.lit(following.since), F.lit(True)))
            parts.append(score_requests(part, files, ship_model(spark, one.model), rebalance).withColumn("model_name", F.lit(one.name)))
        return reduce(DataFrame.unionByName, parts)

    def add_totals(target: StatsStore, batch_id: int, logged: DataFrame) -> None:
        target.write_delta(batch_id, label_totals(logged))
        if compact_every and (batch_id + 1) % compact_every == 0:
            target.compact(batch_id)

    def process(batch_df: DataFrame, batch_id: int) -> None:
        started, counted = time.time(), Observation()
        decoded = decode_requests(batch_df, keep=("msg_offset", "msg_ts", "value"), with_reason=True)
        decoded = decoded.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
        if rebalance:
            decoded = decoded.repartition(rebalance)
        # Each message is decoded once; the distinct paths and the join back read the persisted rows.
        batch = decoded.persist()
        try:
            serving = model() if callable(model) else [Served("", model)]
            scored = score(batch, serving).select(
                "request_id", F.lit(batch_id).cast("bigint").alias("batch_id"), F.col("msg_ts").alias("request_ts"),
                F.current_timestamp().alias("scored_ts"), "prediction", "score", "path",
                "msg_offset", "reason", F.col("value").alias("bad_message"),
                *(["model_name"] if callable(model) else []))
            prediction_log.write_batch(log_root, batch_id, scored.observe(counted, F.count(F.lit(1)).alias("rows")))
            _write_run_time(spark, log_root, batch_id, counted.get["rows"], started)
            if interrupt and interrupt(batch_id, "log"):
                raise StreamInterrupted(f"stopped after the log write of batch {batch_id}")
            # The part's schema is the scored plan's, so reading it back starts no
            # schema-inference job.
            logged = spark.read.schema(scored.schema).parquet(f"{log_root}/batch_id={batch_id}")
            # Small jobs that don't depend on each other share the cluster.
            with ThreadPoolExecutor(4) as pool:
                jobs = [pool.submit(keyed.merge, batch_id, logged)]
                if callable(model):
                    for one in serving:
                        own = model_store(store, one.name).init()
                        own.bind(checkpoint)
                        jobs.append(pool.submit(add_totals, own, batch_id, logged.where(F.col("model_name") == one.name)))
                else:
                    jobs.append(pool.submit(add_totals, store, batch_id, logged))
                for job in jobs:
                    job.result()
            if preview:
                preview(batch_id, batch_preview(logged).orderBy("rank").collect())
            if interrupt and interrupt(batch_id, "store"):
                raise StreamInterrupted(f"stopped after batch {batch_id}")
        finally:
            batch.unpersist()

    # Raw messages per micro-batch, reported in the query's progress (observedMetrics).
    stream = messages.observe("raw_messages", F.count(F.lit(1)).alias("n_requests"))
    return run_query(stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), drain)


def model_store(store: StatsStore, name: str) -> StatsStore:
    """The statistics of one of several models that have served a stream."""
    return StatsStore(store.spark, f"{store.root}/models/{name}")


def by_request(spark: SparkSession, log_root: str) -> prediction_log.KeyedLog:
    """The latest prediction of each request id that the stream has logged."""
    return prediction_log.KeyedLog(spark, f"{log_root}/by_request")


def _write_run_time(spark: SparkSession, log_root: str, batch_id: int, rows: int, started: float) -> None:
    record = {"batch_id": batch_id, "n_requests": rows, "started_us": int(started * 1e6), "duration_ms": int(1000 * (time.time() - started))}
    fs.write_text(spark, f"{log_root}/run_times/batch-{batch_id}.json", json.dumps(record))


def run_times(spark: SparkSession, log_root: str) -> DataFrame:
    """How long each micro-batch took until its predictions were written, and whether that keeps up with the trigger.

    The records are stored beside the log, so they outlast the stream; a micro-batch that ran again has its
    last one."""
    stored = spark.read.schema("batch_id long, n_requests long, started_us long, duration_ms long").json(f"{log_root}/run_times")
    interval_ms = 1000 * int(TRIGGER_INTERVAL.split()[0])
    return stored.where("n_requests > 0").select(
        "batch_id", "n_requests", F.timestamp_micros("started_us").alias("started_ts"), "duration_ms",
        F.try_divide(1000.0 * F.col("n_requests"), F.col("duration_ms")).alias("rows_per_s"),
        (F.col("duration_ms") <= interval_ms).alias("keeping_up"))


def batch_counts(spark: SparkSession, log_root: str) -> DataFrame:
    """Raw messages per micro-batch: the log keeps one row per message, bad ones included."""
    return (read_committed(spark, log_root).groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("n_requests")))
