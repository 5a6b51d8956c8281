"""Turn a table of documents into packed training sequences, stage by stage.

Each stage is a function of the session, the documents kept so far and the folder with the other
tables. ``run`` applies all stages in order and writes what each keeps, so that a stage can be
inspected and a failed run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwatch.llm import decontaminate, jaccard, lines, packing, toxicity
from labelwatch.session import new_work_dir, ship_package, without_old_shuffles
from labelwatch.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the lexicon learned from ``labels`` finds toxic."""
    ship_package(spark)
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_documents(docs, lexicon).where(F.col("score") < 0.5).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that occur in three or more documents, except in the last of them."""
    ship_package(spark)
    left = lines.drop_repeated_lines(docs)
    length = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group whose five-word shingles overlap by 80 percent."""
    ship_package(spark)
    linked = jaccard.link_documents(docs, size=5, percent=80)
    return docs.join(linked.where("component_id != doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    ship_package(spark)
    leaks = decontaminate.find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document a place in a training sequence of 4096 tokens."""
    ship_package(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences' plan."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus-pipeline")
    with without_old_shuffles(spark):
        for name, stage in STAGES:
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
            docs = spark.read.parquet(f"{folder}/{name}")
    return docs
