"""SimHash fingerprints of documents, and search for fingerprints that differ in few bits.

Every term of a text (a pair of adjacent words, and the last word) votes with its hash on each
of 128 bits, as often as it occurs; the majority decides the bit. Texts that share most terms
get fingerprints that differ in few bits.

For the search a fingerprint is cut into more than half as many blocks as bits may differ, so that
two near fingerprints differ in at most one bit of some block. There is a table for each block, where
a query looks up its own block and all those that differ from it in one bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelwatch.llm.batches import pieces
from labelwatch.llm.wordhash import mix, windows, words

BITS = 128
#: Bits in which the fingerprints of a text and of a slightly edited copy differ at most, mostly.
EDITED = 11
#: For each byte its eight bits as the eight bytes of an integer, so that one sum counts eight votes.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).copy().view(np.uint64)[:, 0]


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The fingerprint of each text as a row of 16 bytes; all zero for texts without words."""
    found = words(texts, fold_case=True)
    n = np.diff(found.first)
    terms = np.concatenate([windows(found.hash, 2), np.zeros(1, np.uint64)])[: len(found.hash)]
    last = found.first[1:][n > 0] - 1
    terms[last] = found.hash[last]
    out = np.zeros((len(n), BITS // 8), np.uint8)
    if not len(terms):
        return out
    votes = np.ascontiguousarray(np.stack([terms, mix(terms ^ np.uint64(0xA5A5A5A5A5A5A5A5))], axis=1)).view(np.uint8)
    # Sums of at most 255 terms fit into a byte for each bit; texts add up their sums.
    blocks = -(-n // 255)
    block_start = np.repeat(found.first[:-1], blocks) + 255 * (np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks))
    text_start = (np.cumsum(blocks) - blocks)[n > 0]
    for k in range(BITS // 8):
        sums = np.add.reduceat(_SPREAD[votes[:, k]], block_start).view(np.uint8).reshape(-1, 8)
        sums = np.add.reduceat(sums, text_start, axis=0, dtype=np.int64)
        out[n > 0, k] = np.packbits(2 * sums > n[n > 0][:, None], axis=1)[:, 0]
    return out


def as_hex(prints: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in prints], pa.string())


def likeness(a: np.ndarray, b: np.ndarray) -> pa.Array:
    """The share of bits in which fingerprints agree."""
    return pa.array(1 - np.unpackbits(a ^ b, axis=1).sum(axis=1) / BITS, pa.float64())


def fingerprint_documents(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (32 hexadecimal digits) of every row. Null and empty texts get
    zeros; equal texts get equal fingerprints."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield pa.RecordBatch.from_arrays([batch.column("key"), as_hex(fingerprints(batch.column("text")))], ["key", "fingerprint"])

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, fingerprint string").withColumnRenamed("key", key)


def _quarters(fingerprint: str) -> list[Column]:
    """The fingerprint as four integers."""
    return [F.conv(F.substring(fingerprint, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def count_near(prints: DataFrame, queries: Column, radius: int = 3, key: str = "doc_id", fingerprint: str = "fingerprint") -> DataFrame:
    """For each row that ``queries`` selects: how many other rows have a fingerprint that differs
    in at most ``radius`` bits. Returns ``key`` and ``n_near``.

    Equal fingerprints are searched once, however many rows share one. Null fingerprints are
    near nothing.
    """
    digits, tables = BITS // 4, radius // 2 + 1
    cuts = [digits * i // tables for i in range(tables + 1)]
    kinds = (
        prints.where(F.col(fingerprint).isNotNull())
        .groupBy(F.col(fingerprint).alias("print"))
        .agg(F.count("*").alias("rows"), F.max(queries.cast("int")).alias("asked"))
        .select("*", F.array(*_quarters("print")).alias("bits"))
    )
    block = lambda i: F.substring("print", cuts[i] + 1, cuts[i + 1] - cuts[i])
    # Blocks may be longer than an integer, so a digit is exchanged for those that differ in one bit.
    turned = lambda i: F.array(block(i), *[
        F.concat(
            F.substring("print", cuts[i] + 1, at - cuts[i]),
            F.translate(F.substring("print", at + 1, 1), "0123456789abcdef", "".join(f"{d ^ bit:x}" for d in range(16))),
            F.substring("print", at + 2, cuts[i + 1] - at - 1),
        )
        for at in range(cuts[i], cuts[i + 1]) for bit in (1, 2, 4, 8)
    ])
    asked = (
        kinds.where("asked = 1")
        .select(F.col("print").alias("query"), F.col("bits").alias("query_bits"), F.posexplode(F.array(*map(turned, range(tables)))).alias("table", "blocks"))
        .select("query", "query_bits", "table", F.explode("blocks").alias("block"))
    )
    all_prints = kinds.select("rows", "bits", F.posexplode(F.array(*map(block, range(tables)))).alias("table", "block"))

    def differ(low: int, high: int) -> Column:
        """Bits that differ between two digits' places."""
        mask = "0" * low + "f" * (high - low) + "0" * (digits - high)
        parts = [(q, int(mask[8 * q : 8 * q + 8], 16)) for q in range(4)]
        bits = lambda q, m: F.bit_count(F.col("query_bits")[q].bitwiseXOR(F.col("bits")[q]).bitwiseAND(F.lit(m).cast("long")))
        return sum((bits(q, m) for q, m in parts if m), F.lit(0))

    # A pair that meets in several tables counts at the first of them.
    first = F.lit(True)
    for i in range(tables - 1):
        first = first & ((F.col("table") <= i) | (differ(cuts[i], cuts[i + 1]) > 1))
    near = (
        asked.join(all_prints, ["table", "block"])
        .where((differ(0, digits) <= radius) & first)
        .groupBy("query")
        .agg((F.sum("rows") - 1).alias("n_near"))
    )
    wanted = prints.where(queries).select(F.col(key).alias(key), F.col(fingerprint).alias("query"))
    return wanted.join(near, "query", "left").select(key, F.coalesce("n_near", F.lit(0)).alias("n_near"))
