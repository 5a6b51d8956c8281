"""Give every document the text of its neighbour in key order, without sorting in one task."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_ranges(documents: DataFrame, key: str, ranges: int) -> DataFrame:
    """Documents in descending ranges of ``key``, a partition for each, sorted within it.

    Each partition ends with the first document of the next range, and the last one with the
    very first document; these guests have ``guest`` true. Returns ``key``, ``text``, ``guest``.
    """
    spark = documents.sparkSession
    bounds = documents.select(F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 10_000)).first()[0] if ranges > 1 else []
    bounds = sorted(set(bounds or []))
    place = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]).cast("array<long>"), lambda b: b >= F.col("key")))
    placed = documents.withColumn("range", place)
    # One row for each range: its largest key, which also goes to the range before it.
    tops = [tuple(r) for r in placed.groupBy("range").agg(F.max("key")).orderBy("range").collect()]
    if not tops:
        return placed.select("key", "text", F.lit(False).alias("guest"))
    visits = [(tops[n][1], tops[n - 1][0]) for n in range(len(tops))]
    visited = spark.createDataFrame(visits, "key long, visited int")
    return (
        placed.join(F.broadcast(visited), "key", "left")
        .select("key", "text", F.explode(F.array_compact(F.array(
            F.struct(F.col("range").alias("range"), F.lit(False).alias("guest")),
            F.when(F.col("visited").isNotNull(), F.struct(F.col("visited").alias("range"), F.lit(True).alias("guest"))),
        ))).alias("to"))
        .repartitionById(len(bounds) + 1, F.col("to.range"))
        .select("key", "text", F.col("to.guest").alias("guest"))
        .sortWithinPartitions("guest", F.desc("key"), "text")
    )


def with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, str]]:
    """Key, text and next text of every document of a partition of :func:`in_ranges`."""
    before = None
    for batch in batches:
        for key, text, guest in zip(*(c.to_pylist() for c in batch.columns)):
            if before is not None:
                yield *before, text or ""
            if guest:
                return
            before = key, text or ""
