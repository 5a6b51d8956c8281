"""Label map jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelwatch.plans import load
from labelwatch.sources.labelmap import parse_label_map, validate_label_map


def label_map_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class-id to synset-name map as a table."""
    return parse_label_map(load(spark, tables_dir, "label_map_text"))


def label_map_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_label_map(load(spark, tables_dir, "label_map_text"))
