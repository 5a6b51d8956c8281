"""The request topic: a message broker's, or a table of messages with offsets.

Both give streams and tables of the same columns, ``topic, topic_partition, msg_offset, msg_ts, key, value``, so
the jobs behind them don't differ. A message table has one partition. Publishing appends to it in one write,
and a stream reads it by offset (``sources.ordered``). The broker is read and written with Spark's Kafka
connector, which has to be on the class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelwatch.sinks import fs
from labelwatch.sources.ordered import stream_in_order

MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])


# Message tables ------------------------------------------------------------------------

def stream_messages(spark: SparkSession, path: str, max_offsets_per_trigger: int = 2250) -> DataFrame:
    """Subscribe to a message table from its first message, at most ``max_offsets_per_trigger`` at a time.

    The next offset is kept in the query's checkpoint, where a restarted query resumes."""
    return stream_in_order(spark, path, "msg_offset", MESSAGES, positions=max_offsets_per_trigger)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """A published message table from its first to its latest offset."""
    return spark.read.schema(MESSAGES).option("recursiveFileLookup", "true").parquet(path)


def publish_messages(requests: DataFrame, path: str, topic: str) -> None:
    """Append each of ``requests`` (``request_id``, ``value``) as a message without a key, in the order of request ids.

    Request ids are numbers without gaps, so offsets have none either; they go on from the last offset of the
    table. One producer may publish at a time."""
    spark = requests.sparkSession
    published = fs.glob(spark, f"{path}/from-*/_SUCCESS")
    start = read_messages(spark, path).agg(F.max("msg_offset")).first()[0] + 1 if published else 0
    first = requests.agg(F.min("request_id")).first()[0]
    if first is None:
        return
    messages = requests.select(
        F.lit(topic).alias("topic"), F.lit(0).alias("topic_partition"),
        (F.col("request_id") - first + start).alias("msg_offset"), F.current_timestamp().alias("msg_ts"),
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
    )
    messages.repartitionByRange("msg_offset").sortWithinPartitions("msg_offset").write.parquet(f"{path}/from-{start}")


# A broker --------------------------------------------------------------------------------

def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("topic"), F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"), F.col("key"), F.col("value"))


def stream_kafka(spark: SparkSession, brokers: str, topic: str, max_offsets_per_trigger: int | None = 2250,
                 starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to a Kafka topic; at most ``max_offsets_per_trigger`` messages per batch.

    Offsets are tracked in the query's checkpoint; ``starting_offsets`` applies only
    to a query without one.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return _kafka_columns(reader.load())


def read_kafka(spark: SparkSession, brokers: str, topic: str) -> DataFrame:
    """The topic from its earliest to its latest offset, as a bounded table."""
    return _kafka_columns(
        spark.read.format("kafka").option("kafka.bootstrap.servers", brokers).option("subscribe", topic)
        .option("startingOffsets", "earliest").option("endingOffsets", "latest").load())


def publish_kafka(requests: DataFrame, brokers: str, topic: str) -> None:
    """Publish ``value`` rows as unkeyed messages."""
    (requests.select(F.col("value").cast("binary").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic).save())
