"""Job functions: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding one ``<name>.parquet`` per table (request
messages, image files, prediction log, model outputs, stream progress, URL list,
statistics store, label map). Jobs that write (topics, stores, stream checkpoints)
do so in a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelwatch.session import apply_recommended_conf, ship_package
from labelwatch.tables import read_table


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    apply_recommended_conf(spark)
    ship_package(spark)
    return read_table(spark, tables_dir, name)
