"""Drop lines that repeat across documents, with an index of line hashes that grows batch by batch.

The index is a set of runs: tables of line hashes, sorted by hash, with how many documents held
the line so far and the largest key among them. Documents come in batches, largest keys first. A
batch is merged against the runs: lines that are settled (in enough documents already) are left
out, all others are added as a new run. Whenever a level holds ``FAN_OUT`` runs they are merged
into one run of the next level, so a batch never meets more than a few runs on each level.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from labelwatch.llm.batches import pieces
from labelwatch.llm.wordhash import span_hashes, text_bytes
from labelwatch.session import new_work_dir

FAN_OUT = 3
_HASH = ["hash", "check"]


class LineIndex:
    """Levels of sorted runs of line hashes, each a Parquet table below ``folder``."""

    def __init__(self, spark, folder: str, min_documents: int):
        self.spark, self.folder, self.min_documents = spark, folder, min_documents
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def read(self) -> DataFrame | None:
        """One row for each line: its hashes, ``documents`` and ``keeper``."""
        return self._merged([run for level in self.levels for run in level])

    def add(self, keys: DataFrame) -> None:
        """Add a batch: one row (``hash``, ``check``, ``key``) for each line of each document, with
        keys below those of earlier batches."""
        new = keys.distinct().groupBy(*_HASH).agg(F.count("*").alias("documents"), F.max("key").alias("keeper"))
        known = self.read()
        if known is not None:
            known = known.select(*_HASH, F.col("documents").alias("before"), F.col("keeper").alias("first"))
            new = (
                new.join(known, _HASH, "left")
                .where(F.coalesce("before", F.lit(0)) < self.min_documents)
                .select(*_HASH, (F.col("documents") + F.coalesce("before", F.lit(0))).alias("documents"), F.coalesce("first", "keeper").alias("keeper"))
            )
        self._write(new, 0)

    def merge_all(self) -> DataFrame:
        """Merge all runs into one and read it."""
        runs = [run for level in self.levels for run in level]
        if len(runs) > 1:
            self.levels = [[]]
            self._write(self._merged(runs), 0)
        return self.read()

    def _merged(self, runs: list[str]) -> DataFrame | None:
        if not runs:
            return None
        rows = reduce(DataFrame.union, [self.spark.read.parquet(run) for run in runs])
        # A later run repeats a line with its count so far, so the largest count is the newest.
        return rows if len(runs) == 1 else rows.groupBy(*_HASH).agg(F.max("documents").alias("documents"), F.max("keeper").alias("keeper"))

    def _write(self, rows: DataFrame, level: int) -> None:
        path = f"{self.folder}/level{level}-run{self.written}"
        self.written += 1
        rows.sortWithinPartitions(*_HASH).write.parquet(path)
        self.levels[level].append(path)
        if len(self.levels[level]) == FAN_OUT:
            merged, self.levels[level] = self._merged(self.levels[level]), []
            if level + 1 == len(self.levels):
                self.levels.append([])
            self._write(merged, level + 1)


def line_keys(texts: pa.Array, min_characters: int) -> tuple[np.ndarray, ...]:
    """Lines whose key has at least ``min_characters`` characters: text index, line number, and two
    hashes of the key. A line's key is the line without white space at its ends, A-Z as a-z."""
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    # A break at the very end of a text opens an empty last line there, ahead of the next text's first.
    end = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    per_text = np.searchsorted(breaks, offsets[1:]) - np.searchsorted(breaks, offsets[:-1]) + 1
    owner = np.repeat(np.arange(len(texts)), per_text)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    solid = np.flatnonzero((data != 32) & ((data < 9) | (data > 13)))
    low, high = np.searchsorted(solid, start), np.searchsorted(solid, end)
    some = high > low
    first, last = solid[low[some]], solid[high[some] - 1] + 1
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long = characters[last] - characters[first] >= min_characters
    first, last = first[long], last[long]
    return owner[some][long], number[some][long], *span_hashes(data, first, last, fold_case=True, twice=True)


def drop_repeated_lines(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_characters: int = 20,
    min_documents: int = 3,
    batches: int = 4,
) -> DataFrame:
    """Drop every line whose key has ``min_characters`` or more and occurs in ``min_documents`` or
    more documents, except in the document with the largest key.

    Returns all rows and columns with ``text`` replaced, and ``n_lines`` and ``n_dropped`` added
    (columns of these names are replaced). Null and empty texts are one empty line, which
    stays; a null text stays null. Rows with equal keys count as one document, whether their
    texts are equal or not. Rows without a key keep their lines and count for no others. ``key`` is an integer column.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "repeated-lines")
    ranges = documents.select(F.percentile_approx(key, [i / batches for i in range(1, batches)], 1000)).first()[0] if batches > 1 else []
    batch = sum(((F.col("key") <= bound).cast("int") for bound in set(ranges or [])), F.lit(0))

    def lines_of(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(parts):
            owner, number, *hashes = line_keys(part.column("text"), min_characters)
            yield pa.RecordBatch.from_arrays(
                [
                    *(part.column(c).take(pa.array(owner)) for c in ("key", "whole")),
                    pa.array(number, pa.int32()), *(pa.array(h.view(np.int64)) for h in hashes),
                ],
                ["key", "whole", "line", *_HASH],
            )

    keyed = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("whole"), F.col(text).alias("text"))
    keyed.mapInArrow(lines_of, "key long, whole long, line int, hash long, check long").withColumn("batch", batch).write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema("key long, whole long, line int, hash long, check long, batch int").parquet(f"{folder}/lines")

    index = LineIndex(spark, folder, min_documents)
    for n in range(len(set(ranges or [])) + 1):
        index.add(lines.where(F.col("batch") == n).select("key", *_HASH))
    # Read from a table of its own, so that Spark can split the partitions of very common lines.
    settled = index.merge_all().where(F.col("documents") >= min_documents).select(*_HASH, "keeper")
    dropped = (
        lines.join(settled, _HASH)
        .where("key < keeper")
        .groupBy("key", "whole")  # line numbers hold for one text, and rows may share a key
        .agg(F.collect_set("line").alias("dropped"))
    )

    added = ["n_lines", "n_dropped"]
    kept = [c for c in documents.columns if c not in added]
    rows = documents.select(F.struct(*kept).alias("record"), F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("whole"))
    return _without_lines(rows.join(dropped, ["key", "whole"], "left"), kept, text)


@F.arrow_udf(StringType())
def _without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Texts without the lines of the given numbers; null where no numbers are given."""
    left: list[str | None] = [None] * len(texts)
    for n in np.flatnonzero(dropped.is_valid().to_numpy(zero_copy_only=False)).tolist():
        gone = set(dropped[n].as_py())
        left[n] = "\n".join(line for at, line in enumerate(texts[n].as_py().split("\n")) if at not in gone)
    return pa.array(left, pa.string())


def _without_lines(rows: DataFrame, kept: list[str], text: str) -> DataFrame:
    own = F.col("record").getField
    left = F.coalesce(_without(own(text), F.col("dropped")), own(text))
    breaks = F.length(own(text)) - F.length(F.replace(own(text), F.lit("\n")))
    return rows.select(
        *[left.alias(text) if c == text else own(c).alias(c) for c in kept],
        (F.coalesce(breaks, F.lit(0)) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
