"""The class-id to synset-name map, stored as protobuf text, one line per row.

::

    # comment
    entry {
      target_class: 449
      target_class_string: "n01440764"
    }

An entry runs from its ``entry {`` line to the next ``}``; its two fields may come
in either order. White space (tabs, carriage returns) around any line is ignored,
as are blank lines and ``#`` lines. Each line is assigned to its entry by the
nearest preceding ``entry {`` line, computed with a blocked running maximum so
that the map is parsed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwatch.operators.sequences import carry_max

_CLASS_LINE = r"^target_class\s*:\s*([+-]?[0-9]+)$"
_NAME_LINE = r'^target_class_string\s*:\s*"(.*)"$'


def read_label_map_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a label-map file as numbered lines (``line_no`` from 1, in file order)."""
    # A label map has a few lines per class, so the whole file fits a row.
    text = F.regexp_replace("value", r"(\r\n|\r|\n)$", "")
    lines = spark.read.text(path, wholetext=True).where("value != ''").select(F.posexplode(F.split(text, r"\r\n|\r|\n")).alias("at", "line"))
    return lines.select((F.col("at") + 1).cast("long").alias("line_no"), "line")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each line with its trimmed text, entry id (the ``entry {`` line number) and role."""
    text = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    staged = lines.select("line_no", text.alias("text")).select(
        "line_no", "text",
        F.when(F.col("text").rlike(r"^entry\s*\{$"), F.col("line_no")).alias("_start"),
        F.when(F.col("text") == "}", F.col("line_no")).alias("_end"),
    )
    marked = carry_max(staged, "line_no", {"last_start": "_start"}, inclusive=True)
    marked = carry_max(marked, "line_no", {"last_end_before": "_end"}, inclusive=False)
    in_entry = F.col("last_start").isNotNull() & (
        F.col("last_end_before").isNull() | (F.col("last_start") > F.col("last_end_before")))
    return marked.select(
        "line_no", "text",
        F.when(in_entry, F.col("last_start")).alias("entry_id"),
    )


def parse_label_map(lines: DataFrame) -> DataFrame:
    """One row per entry: ``class_id INT, label_name STRING``."""
    return _entries(classify_lines(lines)).select("class_id", "label_name")


def _entries(classified: DataFrame) -> DataFrame:
    fields = classified.where(F.col("entry_id").isNotNull()).select(
        "entry_id",
        F.when(F.col("text").rlike(_CLASS_LINE), F.regexp_extract("text", _CLASS_LINE, 1)).alias("_cls_text"),
        F.when(F.col("text").rlike(_NAME_LINE), F.regexp_extract("text", _NAME_LINE, 1)).alias("_name"),
    )
    return fields.groupBy("entry_id").agg(
        F.max(F.col("_cls_text").try_cast("int")).alias("class_id"),
        F.max("_name").alias("label_name"),
    )


def validate_label_map(lines: DataFrame) -> DataFrame:
    """One row of checks: entries parsed, ids unique and complete, names unique.

    Every id lies at or below the greatest id, so the ids in ``[1, max_id]`` are the
    ids of at least 1 and the whole check is one aggregation over the entries (plus
    a count of the lines outside any entry).
    """
    classified = classify_lines(lines)
    entries = _entries(classified)
    n_other = (classified.where(F.col("entry_id").isNull() & (F.col("text") != ""))
               .select(F.count(F.lit(1))).scalar())
    stats = entries.agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_distinct("class_id").alias("n_distinct_ids"),
        F.min("class_id").alias("min_id"),
        F.max("class_id").alias("max_id"),
        F.count_distinct(F.when(F.col("class_id") >= 1, F.col("class_id"))).alias("n_positive_ids"),
        F.count_distinct("label_name").alias("n_distinct_names"),
    )
    return stats.select(
        F.col("n_entries").cast("bigint"),
        F.col("n_distinct_ids").cast("bigint"),
        F.col("min_id").cast("int"),
        F.col("max_id").cast("int"),
        F.greatest(F.lit(0), F.coalesce(F.col("max_id"), F.lit(0)) - F.col("n_positive_ids"))
        .cast("bigint").alias("n_missing_ids"),
        (F.col("n_entries") - F.col("n_distinct_ids")).cast("bigint").alias("n_duplicate_ids"),
        F.col("n_distinct_names").cast("bigint"),
        n_other.cast("bigint").alias("n_other_lines"),
    )


def label_enrich(df: DataFrame, label_map: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """Attach ``label_name`` to each row whose prediction is a mapped class id.

    A left join: rows are never dropped or repeated (class ids are unique), error
    buckets and unmapped ids keep a null name. The map is joined on its id as text,
    so a non-numeric label is never cast; leading zeros do not count. Spark broadcasts the map when its measured
    size is under the broadcast threshold, else it sort-merge joins.
    """
    names = (label_map.where(F.col("class_id").isNotNull())
             .select(F.col("class_id").cast("string").alias("_class_key"), "label_name"))
    label = df[prediction_col]
    class_key = F.when(label.rlike("^[0-9]+$"), F.regexp_replace(label, "^0+(?=[0-9])", ""))
    joined = df.join(names, class_key == names["_class_key"], "left")
    return joined.drop("_class_key")
