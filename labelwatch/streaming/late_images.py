"""Score requests as soon as their image exists, instead of logging a read error for images still to come.

Two streams feed one query: the request messages, and the arrivals of image files in order of time. What the query has to
remember lies in folders of its own, written per micro-batch and therefore unharmed by a restart: the arrivals
(``seen``, a path and a time each) and the requests still ``waiting``. A request leaves ``waiting`` when
its image has arrived, or when the arrivals have moved on by more than ``longest_wait`` since it was made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwatch.functions.messages import decode_requests
from labelwatch.operators.models import ModelSpec
from labelwatch.operators.pipeline import score_paths
from labelwatch.operators.scoring import ship_model
from labelwatch.sinks.batches import committed_folders, read_committed
from labelwatch.sources.corpus import ImageCorpus
from labelwatch.sources.files import READ_ERROR
from labelwatch.streaming import run_query

REQUEST = "topic string, topic_partition int, msg_offset long, msg_ts timestamp, path string"
ARRIVAL = "path string, arrived_ts timestamp"
SCORED = f"{REQUEST}, wait_s double, prediction string, score double"
LONGEST_WAIT = "7 days"


def run_late_image_stream(spark: SparkSession, messages: DataFrame, arrivals: DataFrame, files: DataFrame | ImageCorpus | None,
                          model: ModelSpec, out_root: str, checkpoint: str, longest_wait: str = LONGEST_WAIT, drain: bool = True):
    """Write one row per usable message to ``scored``, in the micro-batch in which its image is there.

    ``arrivals`` has ``path`` and ``arrived_ts`` and comes in the order of time; ``files`` holds the images themselves, as
    for the scoring stream. ``wait_s`` is how long a request had to wait. It is null, and the prediction a read error,
    if the image came later than ``longest_wait`` or not at all.
    """
    shipped = ship_model(spark, model)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            new = batch.where("arrived_ts is not null").select("path", "arrived_ts")
            new.write.mode("overwrite").parquet(f"{out_root}/seen/batch_id={batch_id}")
            requests = decode_requests(batch.where("msg_offset is not null").drop("path", "arrived_ts"), keep=("topic", "topic_partition", "msg_offset", "msg_ts"))
            requests = requests.where("error is null").select("topic", "topic_partition", "msg_offset", "msg_ts", "path")
            before = [folder for n, folder in committed_folders(spark, f"{out_root}/waiting") if n < batch_id]
            if before:
                requests = requests.unionByName(spark.read.schema(REQUEST).parquet(before[-1]))
            seen = [folder for n, folder in committed_folders(spark, f"{out_root}/seen") if n <= batch_id]
            seen = spark.read.schema(ARRIVAL).parquet(*seen)
            now = seen.agg(F.max("arrived_ts")).first()[0]

            limit = F.col("msg_ts") + F.expr(f"INTERVAL {longest_wait}")
            placed = requests.join(seen, "path", "left").withColumn("over", F.coalesce(F.lit(now) > limit, F.lit(False))).persist()
            open_ = F.col("arrived_ts").isNull() & ~F.col("over")
            placed.where(open_).select("topic", "topic_partition", "msg_offset", "msg_ts", "path").write.mode("overwrite").parquet(f"{out_root}/waiting/batch_id={batch_id}")
            late = F.greatest(F.lit(0.0), (F.unix_micros("arrived_ts") - F.unix_micros("msg_ts")) / 1e6)
            done = placed.where(~open_).withColumn("wait_s", F.when(F.col("arrived_ts") <= limit, late)).drop("arrived_ts", "over")
            scores = score_paths(done.where("wait_s is not null").select("path"), files, shipped)
            scored = done.join(scores, "path", "left")
            found = F.col("wait_s").isNotNull()
            scored = scored.withColumns({
                "prediction": F.when(found, F.coalesce("prediction", F.lit(READ_ERROR))).otherwise(READ_ERROR),
                "score": F.when(found, F.coalesce("score", F.lit(0.0))).otherwise(0.0),
            })
            scored.write.mode("overwrite").parquet(f"{out_root}/scored/batch_id={batch_id}")
            placed.unpersist()
        finally:
            batch.unpersist()

    both = messages.select("topic", "topic_partition", "msg_offset", "msg_ts", "value").unionByName(arrivals.select("path", "arrived_ts"), allowMissingColumns=True)
    return run_query(both.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), drain)


def requests_so_far(spark: SparkSession, out_root: str) -> DataFrame:
    """All requests that were read: the scored ones, and as read errors those that still wait."""
    scored = read_committed(spark, f"{out_root}/scored", SCORED)
    if scored is None:
        return spark.createDataFrame([], SCORED)
    waiting = spark.read.schema(REQUEST).parquet(committed_folders(spark, f"{out_root}/waiting")[-1][1])
    none = {"wait_s": F.lit(None).cast("double"), "prediction": F.lit(READ_ERROR), "score": F.lit(0.0)}
    return scored.unionByName(waiting.withColumns(none))
