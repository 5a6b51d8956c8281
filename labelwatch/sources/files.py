"""The image corpus as a file tree.

A corpus is either a real directory (read with Spark's ``binaryFile`` source) or a
table with the same columns (``path, modification_time, length, content``). A
directory scan skips empty files and names starting with ``_`` or ``.``, as Spark's
file listing does; :func:`visible_files` applies the same rule to a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Error bucket for a request whose file cannot be read.
READ_ERROR = "Cant read the image."


def file_name(path: Column) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(path, "/", -1)


def directory(path: Column) -> Column:
    """Path up to, not including, its last ``/``."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def is_visible(path: Column, length: Column) -> Column:
    """False for files a directory scan skips: empty, or named ``_...`` or ``....``."""
    name = file_name(path)
    return (length > 0) & ~name.startswith("_") & ~name.startswith(".")


def visible_files(files: DataFrame) -> DataFrame:
    return files.where(is_visible(F.col("path"), F.col("length")))


def file_manifest(files: DataFrame) -> DataFrame:
    """Every file a recursive directory scan lists, by path."""
    return visible_files(files).select("path")


def read_directory(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Read a real directory tree recursively as ``path, modification_time, length, content``.

    Paths are returned as plain paths (the ``file:`` scheme is removed) so they match
    the paths requests name. Content is read lazily per task on the executors.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(root)
    return df.select(
        F.regexp_replace(F.col("path"), r"^file:(//)?", "").alias("path"),
        F.col("modificationTime").alias("modification_time"),
        F.col("length"),
        F.col("content"),
    )


def fetch_content(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Attach the bytes of the file each request's path names.

    A path naming no file gives null content and the read-error bucket; an empty file
    gives empty content. Only the ``path`` and ``content`` columns of the corpus are
    read, and a request's row count is never changed (paths are unique in a corpus).
    The corpus side is shuffled once by path; a hot path (one image requested very
    often) stays on the request side, where adaptive execution splits a skewed
    partition.
    """
    corpus = files.select(F.col("path").alias("_file_path"), "content")
    joined = requests.join(corpus, requests["path"] == corpus["_file_path"], "left")
    return joined.select(
        *[requests[c] for c in requests.columns],
        F.col("content"),
        F.when(F.col("_file_path").isNull(), F.lit(READ_ERROR)).alias("error"),
    )
