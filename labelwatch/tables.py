"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table.

Job functions take the folder as an argument; nothing here names a fixed location.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas of the service's tables. Streams need a declared schema at the
# source, and batch reads use it to fail fast on drift instead of inferring.
REQUEST_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

IMAGE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

PREDICTION_HISTORY = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("request_ts", T.TimestampType()),
    T.StructField("scored_ts", T.TimestampType()),
    T.StructField("prediction", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("path", T.StringType()),
])

MODEL_OUTPUTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("probs", T.ArrayType(T.DoubleType())),
    T.StructField("error", T.StringType()),
])

STREAM_PROGRESS = T.StructType([
    T.StructField("query_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("trigger_ts", T.TimestampType()),
    T.StructField("num_input_rows", T.LongType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("start_offset", T.LongType()),
    T.StructField("end_offset", T.LongType()),
])

IMAGE_URLS = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("url", T.StringType()),
])

LABEL_STATS = T.StructType([
    T.StructField("prediction", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("acc_score", T.DoubleType()),
])

LABEL_MAP_TEXT = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "request_messages": REQUEST_MESSAGES,
    "image_files": IMAGE_FILES,
    "prediction_history": PREDICTION_HISTORY,
    "model_outputs": MODEL_OUTPUTS,
    "stream_progress": STREAM_PROGRESS,
    "image_urls": IMAGE_URLS,
    "label_stats": LABEL_STATS,
    "label_map_text": LABEL_MAP_TEXT,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema (if it has one)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
