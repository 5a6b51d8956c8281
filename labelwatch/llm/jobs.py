"""One job for each operator: apply it to the ``documents`` table of a folder and report per document.

Every function takes the session and the folder with the tables, and returns a DataFrame.
Digests (``sha256``, ``crc32``) stand for the texts, so that results stay small and can be compared.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwatch.llm import decontaminate, jaccard, licenses, lines, ordering, packing, secrets, sharding, simhash, substrings, toxicity, urls
from labelwatch.session import checkpoint_root, ship_package
from labelwatch.tables import read_table

#: Sites to take or to leave, with the beginning of the path.
SITE_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, tables, "documents").select("doc_id", "text")


def _sha256(text: Column | str) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove passages of 20 words and more that occur earlier in the corpus."""
    left = substrings.remove_repeated_passages(_documents(spark, tables))
    return left.select("doc_id", "n_words", "n_removed", _sha256(F.col("text")).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Drop lines that occur in three or more documents from all but the last of them."""
    left = lines.drop_repeated_lines(_documents(spark, tables))
    return left.select("doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents whose four-word shingles overlap by 85 percent or more."""
    return jaccard.link_documents(_documents(spark, tables), size=4, percent=85)


def packed_sequences(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens. ``tokenizers`` is the folder with
    ``word_bpe_49k.json``; by default the one that TOKENIZER_DIR names."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(_documents(spark, tables), tokenizer))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Find passwords, access keys and long hexadecimal keys, also inside encoded text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(*(c.to_pylist() for c in batch.columns)):
                base, spans = secrets.find_secrets(text)
                kinds = [kind for kind, _, _ in base]
                rows.append((
                    key, *map(kinds.count, secrets.KINDS),
                    hashlib.sha256(secrets.joined(base).encode()).hexdigest(), secrets.joined(spans),
                ))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [*[pa.int64()] * 4, pa.string(), pa.string()])],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    return _documents(spark, tables).mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )


def edited_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint every document, and again with its last third replaced by the head of the next
    document, to see how well fingerprints tell edits from other texts. For every twentieth
    document ``n_near`` counts the other documents as near as slightly edited copies are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in ordering.with_next(batches):
            rows.append(row)
            size += len(row[1])
            if size >= 1 << 21:
                yield _edited(rows)
                rows, size = [], 0
        if rows:
            yield _edited(rows)

    checkpoint_root(spark)
    documents = _documents(spark, tables).select(F.col("doc_id").alias("key"), "text")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    prints = (
        ordering.in_ranges(documents, "key", ranges)
        .mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
        .checkpoint()
    )
    near = simhash.count_near(prints, F.col("doc_id") % 20 == 0, radius=simhash.EDITED)
    return prints.join(near, "doc_id", "left")


def _edited(rows: list[tuple[int, str, str]]) -> pa.RecordBatch:
    keys, texts, following = zip(*rows)
    edited = [t[: len(t) - len(t) // 3] + n[: len(t) // 3] for t, n in zip(texts, following)]
    own, changed, other = (simhash.fingerprints(pa.array(x, pa.string())) for x in (texts, edited, following))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(keys, pa.int64()), pa.array(map(len, texts), pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
            simhash.as_hex(own), simhash.as_hex(changed), simhash.likeness(own, changed), simhash.likeness(own, other),
        ],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Label documents by the licences that they name or whose notice they hold."""
    documents = _documents(spark, tables)
    found = licenses.phrase_places(F.col("text"))
    matches = (
        licenses.matching_blocks(documents)
        .groupBy("doc_id")
        .agg(F.collect_set("label").alias("matched"), F.max("containment").alias("containment"))
    )
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    none = F.array().cast("array<string>")
    return (
        documents.select("doc_id", found.alias("found"))
        .select("doc_id", "found.*")
        .join(matches, "doc_id", "left")
        .select(
            "doc_id", "n_words", F.col("n_places").alias("n_base"), "first_word", "last_word",
            joined("labels").alias("base_labels"),
            joined(F.array_union("labels", F.coalesce("matched", none))).alias("labels"),
            F.when(F.col("n_places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
        )
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find documents that hold a benchmark item, word for word or with changes."""
    return decontaminate.find_benchmark_items(_documents(spark, tables), read_table(spark, tables, "benchmark"))


def training_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shuffle all documents into 16 shards; ``grown_shard`` is the shard among 17."""
    placed = sharding.shuffle_into_shards(_documents(spark, tables), shards=16)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", "grown_shard",
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document with a lexicon learned from four fifths of the labelled ones."""
    held_out = lambda key: F.crc32(F.col(key).cast("string")) % 5 == 0
    documents, labels = _documents(spark, tables), read_table(spark, tables, "labels")
    lexicon = toxicity.learn_lexicon(documents, labels.where(~held_out("doc_id")))
    return toxicity.score_documents(documents, lexicon).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every address of ``pages`` by the site rules, and where none fits by names that spam sites use."""
    rules = [(*rule, 1) for rule in SITE_RULES] + [(name, "block", 0) for name in urls.SPAM_SITES]
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    return urls.judge_urls(pages, spark.createDataFrame(rules, "pattern string, verdict string, rank int")).select(
        "page_id", "host", "path", F.when(F.col("rank") == 1, F.col("rule")).alias("rule"), "verdict",
        F.when(F.col("rank") == 0, F.col("rule")).alias("spam_name"),
    )
