"""Requests from a text list of image URLs, one URL per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelwatch.functions.messages import BAD_REQUEST
from labelwatch.operators.numbering import number_rows

_HTTP = r"(?i)^https?://[^/?#]+"
_FILE = r"(?i)^file://.+"


def strip_blank(text: Column) -> Column:
    """Remove white space (spaces, tabs, carriage returns, new lines) at both ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def is_valid_url(url: Column) -> Column:
    """``scheme://rest`` with scheme http or https and a host, or file and a non-empty rest."""
    return url.rlike(_HTTP) | url.rlike(_FILE)


def url_requests(lines: DataFrame) -> DataFrame:
    """Number valid URL lines 1, 2, ... in line order; malformed lines get ``bad_request``.

    Blank and white-space-only lines are dropped; repeated lines are numbered again.
    """
    rows = lines.select("line_no", strip_blank(F.col("url")).alias("url")).where(F.col("url") != "")
    rows = rows.withColumn("_valid", is_valid_url(F.col("url")))
    valid = number_rows(rows.where("_valid").select("line_no", "url"), ["line_no"], 1)
    invalid = rows.where(~F.col("_valid")).select(
        "line_no", "url", F.lit(None).cast("bigint").alias("request_id"))
    both = valid.select("line_no", "url", "request_id").unionByName(invalid)
    return both.select("line_no", "url", "request_id",
                       F.when(F.col("request_id").isNull(), F.lit(BAD_REQUEST)).alias("error"))


def url_path(url: Column) -> Column:
    """The local path a ``file://`` URL names (null for other schemes)."""
    return F.when(url.rlike(_FILE), F.regexp_replace(url, r"(?i)^file://", ""))
