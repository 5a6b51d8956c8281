"""Per-batch folders (``<root>/batch_id=<n>/``), each replaced whole when its batch is
replayed and committed by Spark with a ``_SUCCESS`` marker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelwatch.sinks import fs


def committed_folders(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    out = []
    for marker in fs.glob(spark, f"{root.rstrip('/')}/batch_id=*/_SUCCESS"):
        folder = marker[: -len("/_SUCCESS")]
        out.append((int(folder.rsplit("batch_id=", 1)[1]), folder))
    return sorted(out)


def read_committed(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """Rows of every committed batch folder (folders are read as leaves, so a
    ``batch_id`` data column never clashes with the folder name)."""
    folders = [f for _, f in committed_folders(spark, root)]
    if not folders:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*folders)
