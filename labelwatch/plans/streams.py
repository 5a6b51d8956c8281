"""Streaming and store jobs over the service's tables.

Each job works in a fresh folder under the session's checkpoint folder: it streams the
request messages by offset, or the prediction log by batch, until the available input is
consumed, and returns what the sinks hold.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from labelwatch.functions.messages import decode_requests, encode_request
from labelwatch.operators import stats
from labelwatch.operators.models import ModelSpec, stand_in_model
from labelwatch.operators.monitoring import label_drift
from labelwatch.operators.numbering import number_rows
from labelwatch.plans import load
from labelwatch.plans.models import stored_model
from labelwatch.session import new_work_dir
from labelwatch.sinks import prediction_log
from labelwatch.sinks.batches import read_committed
from labelwatch.sinks.stats_store import StatsStore
from labelwatch.sinks.topic import publish_messages, read_messages, stream_messages
from labelwatch.sources.corpus import ImageCorpus
from labelwatch.sources.files import visible_files
from labelwatch.sources.ordered import stream_in_order
from labelwatch.streaming import ingest, late_images, monitor
from labelwatch.streaming.scoring import Served, StreamInterrupted, by_request, model_store, run_scoring_stream, run_times
from labelwatch.tables import table_path

# Intake cap: 150 messages per second over a 15-second trigger.
MESSAGES_PER_BATCH = 2250
# Files of a folder that one micro-batch scores at most. They wait already, so fewer and larger micro-batches serve them sooner.
FILES_PER_BATCH = 100_000
# The day in which the statistics are folded for compaction (end of 2026-03-15).
COMPACTION_BATCH = 80639
TOPIC = "inference-requests"
# When the candidate model takes over from the current one.
MODEL_SWITCH = datetime.datetime(2026, 3, 22, 17, 11, 10, tzinfo=datetime.timezone.utc)




def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request messages as a stream."""
    load(spark, tables_dir, "request_messages")
    return stream_messages(spark, table_path(tables_dir, "request_messages"), MESSAGES_PER_BATCH)


def _log(spark: SparkSession, tables_dir: str, work: str) -> DataFrame:
    """The prediction log as a stream, batch by batch."""
    prediction_log.write_in_batch_order(load(spark, tables_dir, "prediction_history"), f"{work}/log-source")
    return prediction_log.stream_log(spark, f"{work}/log-source")


# Request topic --------------------------------------------------------------------

def request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request topic as a stream of typed requests (declared schema, checkpointed)."""
    work = new_work_dir(spark, "request-stream")
    ingest.run_request_stream(_messages(spark, tables_dir), f"{work}/requests", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/requests").select("msg_offset", "msg_ts", "request_id", "path", "error")


def _ledger(spark: SparkSession, tables_dir: str) -> str:
    work = new_work_dir(spark, "ingest")
    ingest.run_batch_ledger(_messages(spark, tables_dir), f"{work}/ledger", f"{work}/checkpoint")
    return f"{work}/ledger"


def rate_limited_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message with the micro-batch it was read in, at most 2,250 per batch."""
    return ingest.batch_offsets(spark, _ledger(spark, tables_dir))


def batch_request_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages per micro-batch of the request stream, before decoding."""
    return ingest.batch_counts(spark, _ledger(spark, tables_dir))


def request_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number every corpus file, publish one JSON message each, read the topic back."""
    work = new_work_dir(spark, "publish")
    files = load(spark, tables_dir, "image_files").select("path")
    numbered = number_rows(files, ["path"], 1)
    requests = numbered.select("request_id", encode_request(F.col("request_id"), F.col("path")).alias("value"))
    publish_messages(requests, f"{work}/topic", TOPIC)
    back = decode_requests(read_messages(spark, f"{work}/topic"), keep=())
    return back.select("request_id", "path")


def publish_requests(spark: SparkSession, tables_dir: str, start: int = 1) -> DataFrame:
    """List the corpus as a directory scan sees it, number from ``start`` and publish."""
    work = new_work_dir(spark, "publish")
    files = visible_files(load(spark, tables_dir, "image_files")).select("path")
    numbered = number_rows(files, ["path"], start)
    requests = numbered.select("request_id", encode_request(F.col("request_id"), F.col("path")).alias("value"))
    publish_messages(requests, f"{work}/topic", TOPIC)
    back = read_messages(spark, f"{work}/topic")
    decoded = decode_requests(back, keep=("value",))
    return decoded.select("request_id", "path", F.col("value").cast("string").alias("value"))


# Scoring stream -------------------------------------------------------------------

def _scoring_setup(spark: SparkSession, tables_dir: str, purpose: str):
    work = new_work_dir(spark, purpose)
    store = StatsStore(spark, f"{work}/store").init()
    images = ImageCorpus.create(load(spark, tables_dir, "image_files"), f"{work}/images")
    return work, _messages(spark, tables_dir), store, images


def score_request_stream(spark: SparkSession, tables_dir: str, model: ModelSpec | None = None) -> DataFrame:
    """Score the request topic in micro-batches; all-time totals per predicted label."""
    work, messages, store, images = _scoring_setup(spark, tables_dir, "scoring")
    run_scoring_stream(spark, messages, images, model or stand_in_model(), store, f"{work}/log", f"{work}/checkpoint")
    return stats.with_confidence(store.totals())


def scoring_run_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the request topic with the deployed model and report how long each micro-batch took."""
    work, messages, store, images = _scoring_setup(spark, tables_dir, "run-times")
    run_scoring_stream(spark, messages, images, stored_model(spark, tables_dir, "classifier_current"), store,
                       f"{work}/log", f"{work}/checkpoint")
    return run_times(spark, f"{work}/log")


def serve_files(spark: SparkSession, requests: DataFrame, model: ModelSpec, times: int = 1,
                preview: Callable[[int, list[Row]], None] | None = None) -> tuple[DataFrame, DataFrame]:
    """Publish a message for each of ``requests`` (``request_id`` without gaps, ``path``), ``times`` over, and score the
    topic by reading each file by its path. Returns the log, one row per request id, and the totals per label."""
    work = new_work_dir(spark, "serve-files")
    store = StatsStore(spark, f"{work}/store").init()
    messages = requests.select("request_id", encode_request(F.col("request_id"), F.col("path")).alias("value"))
    for _ in range(times):
        publish_messages(messages, f"{work}/topic", TOPIC)
    run_scoring_stream(spark, stream_messages(spark, f"{work}/topic", FILES_PER_BATCH), None, model, store,
                       f"{work}/log", f"{work}/checkpoint", preview=preview)
    return by_request(spark, f"{work}/log").read(), stats.with_confidence(store.totals())


def serve_and_monitor_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serve the request stream with the deployed model and report, from the log that it
    writes, how each label's share shifts from day to day."""
    work, messages, store, images = _scoring_setup(spark, tables_dir, "serving")
    run_scoring_stream(spark, messages, images, stored_model(spark, tables_dir, "classifier_current"),
                       store, f"{work}/log", f"{work}/checkpoint")
    return label_drift(read_committed(spark, f"{work}/log")).drop("confidence_delta")


def switch_model_midstream(spark: SparkSession, tables_dir: str, at: datetime.datetime = MODEL_SWITCH) -> DataFrame:
    """Let a new model take over the running stream for requests made from ``at`` on; totals per model and label."""
    work, messages, store, images = _scoring_setup(spark, tables_dir, "switch-model")
    models = [Served("classifier_current", stored_model(spark, tables_dir, "classifier_current")),
              Served("classifier_candidate", stored_model(spark, tables_dir, "classifier_candidate"), at)]
    run_scoring_stream(spark, messages, images, lambda: models, store, f"{work}/log", f"{work}/checkpoint")
    totals = [stats.with_confidence(model_store(store, m.name).totals()).select(F.lit(m.name).alias("model_name"), "*") for m in models]
    return totals[0].unionByName(totals[1])


def await_late_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each request once its image has been uploaded, up to seven days later."""
    work, messages, _, images = _scoring_setup(spark, tables_dir, "late-images")
    arrived = load(spark, tables_dir, "image_files").select("path", F.col("modification_time").alias("arrived_ts"), F.unix_micros("modification_time").alias("arrived_us"))
    arrived.repartitionByRange("arrived_us").sortWithinPartitions("arrived_us").write.parquet(f"{work}/arrivals")
    arrivals = stream_in_order(spark, f"{work}/arrivals", "arrived_us", arrived.schema, rows=100_000)
    late_images.run_late_image_stream(spark, messages, arrivals, images, stored_model(spark, tables_dir, "classifier_current"),
                                      f"{work}/requests", f"{work}/checkpoint")
    return late_images.requests_so_far(spark, f"{work}/requests").select(
        "topic", "topic_partition", "msg_offset", "path", "wait_s", "prediction", "score")


def resume_scoring_after_stop(spark: SparkSession, tables_dir: str, model: ModelSpec | None = None) -> DataFrame:
    """Stop the scoring stream during a store write and after a batch, restart it from
    its checkpoint each time, and report the final totals."""
    work, _, store, images = _scoring_setup(spark, tables_dir, "resume")
    stops = {(0, "log"), (1, "store")}

    def interrupt(batch_id: int, stage: str) -> bool:
        if (batch_id, stage) in stops:
            stops.discard((batch_id, stage))
            return True
        return False

    for _ in range(len(stops) + 1):
        try:
            run_scoring_stream(spark, _messages(spark, tables_dir), images, model or stand_in_model(), store,
                               f"{work}/log", f"{work}/checkpoint", interrupt=interrupt)
            break
        except Exception as err:
            if "StreamInterrupted" not in str(err) and not isinstance(err, StreamInterrupted):
                raise
    return stats.with_confidence(store.totals())


# Prediction-log streams and the statistics store ----------------------------------

def _monitor(spark: SparkSession, tables_dir: str, purpose: str, seed: bool = False, **outputs):
    work = new_work_dir(spark, purpose)
    store = StatsStore(spark, f"{work}/store").init()
    if seed:
        store.seed(load(spark, tables_dir, "label_stats"))
    roots = {k: f"{work}/{k}" for k, v in outputs.items() if v}
    monitor.run_monitor_stream(spark, _log(spark, tables_dir, work), store, f"{work}/checkpoint",
                               windows_root=roots.get("windows_root"), keyed_log_root=roots.get("keyed_log_root"))
    return work, store, roots


def label_running_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time per-label totals kept as stream state across micro-batches of the prediction log."""
    work = new_work_dir(spark, "running-stats")
    # Batches that were written twice are dropped once, while the log is laid out in batch order.
    prediction_log.write_in_batch_order(stats.distinct_log(load(spark, tables_dir, "prediction_history")), f"{work}/log-source")
    monitor.run_running_totals(prediction_log.stream_log(spark, f"{work}/log-source"), f"{work}/totals", f"{work}/checkpoint")
    return monitor.running_totals(spark, f"{work}/totals")


def monitor_prediction_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the log; all-time totals, shares and mean confidence per label
    (daily windowed totals are kept beside them)."""
    _, store, _ = _monitor(spark, tables_dir, "monitor", windows_root=True)
    totals = stats.with_confidence(store.totals())
    n = totals.select(F.sum("count")).scalar()
    return totals.withColumn("share", F.col("count") / n)


def stats_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing store totals plus every batch of the log applied as increments."""
    _, store, _ = _monitor(spark, tables_dir, "upsert", seed=True)
    return store.totals()


def stats_init(spark: SparkSession, tables_dir: str, reset: bool = False) -> DataFrame:
    """Open the store (created if absent, holding the existing totals); reset only if asked."""
    work = new_work_dir(spark, "store")
    store = StatsStore(spark, f"{work}/store").init()
    store.seed(load(spark, tables_dir, "label_stats"))
    store.init(reset=reset)
    return store.totals()


def stats_compaction(spark: SparkSession, tables_dir: str, through_batch: int = COMPACTION_BATCH) -> DataFrame:
    """Fold the store's per-batch totals up to ``through_batch`` into one snapshot."""
    _, store, _ = _monitor(spark, tables_dir, "compaction")
    store.compact(through_batch)
    return store.snapshot().select("prediction", "count", "acc_score", "last_batch_id")


def prediction_log_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each batch into the log keyed by request id; a later batch replaces a row."""
    _, _, roots = _monitor(spark, tables_dir, "keyed-log", keyed_log_root=True)
    return prediction_log.KeyedLog(spark, roots["keyed_log_root"]).read()


def windowed_stats_with_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily per-label totals by request time with a one-hour watermark (closed windows)."""
    work = new_work_dir(spark, "windows")
    store = StatsStore(spark, f"{work}/store").init()
    monitor.run_watermarked_windows(spark, _log(spark, tables_dir, work), f"{work}/out", f"{work}/checkpoint", store=store)
    return monitor.closed_windows(spark, f"{work}/out")
