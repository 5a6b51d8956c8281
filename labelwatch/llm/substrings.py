"""Remove passages that occur earlier in the corpus, exactly, from a given number of words on.

A passage of 20 words that occurs twice shares more than those 20 words' ends: whatever the two
places are, a window of 8 words starts in both at a position that belongs to a difference cover
modulo 13. So only 4 of 13 positions are hashed and compared across the corpus at first. Only
where such an anchor occurs twice are the full windows around it hashed and compared.

Both comparisons look within an Arrow batch first. A hash that many documents share then
reaches the shuffle once for each batch and not once for each document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelwatch.llm.batches import pieces
from labelwatch.llm.wordhash import owners, windows, words

#: For any two positions there is a shift below the period that brings both into the cover.
PERIOD, COVER = 13, (0, 1, 3, 9)
#: Text that is compared within a task before anything is shuffled.
LOCAL_BYTES = 16 << 20


def _rows(group: np.ndarray, key: np.ndarray, at: np.ndarray, run: np.ndarray) -> pa.RecordBatch:
    """Rows for the shuffle. Those that need no comparison are grouped by their document, which
    deals them out evenly and compresses better than a hash."""
    return pa.RecordBatch.from_arrays(
        [pa.array(group.view(np.int64)), pa.array(key), pa.array(at.astype(np.int32)), pa.array(run.astype(np.int32))],
        ["group", "key", "at", "run"],
    )


def _anchors(length: int):
    """Rows for the anchors of each batch. ``run`` is 0 where other batches must be asked, 1 where
    the batch itself holds the anchor twice, and -1 for a row that only tells other batches."""
    size = length - PERIOD + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=LOCAL_BYTES):
            found = words(batch.column("text"))
            owner = owners(found.first)
            at = np.arange(len(owner)) - found.first[owner]
            left = found.first[owner + 1] - np.arange(len(owner))
            usable = np.isin(at % PERIOD, COVER) & (left >= size) & (at + left >= length)
            here = np.flatnonzero(usable[: max(0, len(owner) - size + 1)])
            # Anchors only point to places to compare, so seven bytes of the hash are enough.
            group = windows(found.hash, size)[here] >> np.uint64(8)
            key, at = pc.fill_null(batch.column("key"), 0).to_numpy()[owner[here]], at[here]
            _, first, which, count = np.unique(group, return_index=True, return_inverse=True, return_counts=True)
            alone = count[which] == 1
            yield _rows(group[alone], key[alone], at[alone], np.zeros(alone.sum()))
            twice = ~alone
            yield _rows(key[twice], key[twice], at[twice], np.ones(twice.sum()))
            tell = first[count > 1]
            yield _rows(group[tell], key[tell], at[tell], np.full(len(tell), -1))

    return run


def _windows(length: int):
    """Rows for the windows of each batch that hold a shared anchor. ``run`` is 0 for the first of
    equal windows, which must ask other batches; other windows are repeats, and ``run`` joins
    so many that start at consecutive words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=LOCAL_BYTES):
            found = words(batch.column("text"))
            n = len(found.hash)
            anchors = batch.column("anchors")
            counts = np.diff(anchors.offsets.to_numpy())
            place = np.repeat(found.first[:-1], counts) + anchors.flatten().to_numpy()
            owner = owners(found.first)
            # Windows that start up to a period before an anchor, in the same text.
            begin = np.maximum(place - PERIOD + 1, np.repeat(found.first[:-1], counts))
            held = np.cumsum(np.bincount(begin, minlength=n + 1) - np.bincount(place + 1, minlength=n + 1))[:n] > 0
            here = np.flatnonzero(held & (found.first[owner + 1] - np.arange(n) >= length))
            group = windows(found.hash, length)[here]
            key, at = pc.fill_null(batch.column("key"), 0).to_numpy()[owner[here]], here - found.first[owner[here]]
            order = np.lexsort((at, key, group))
            opens = np.concatenate([[True], group[order][1:] != group[order][:-1]])[: len(order)]
            leader = order[np.flatnonzero(opens)][np.cumsum(opens) - 1]
            repeat = np.zeros(len(order), bool)
            repeat[order] = (key[order] != key[leader]) | (at[order] != at[leader])
            first = ~repeat
            yield _rows(group[first], key[first], at[first], np.zeros(first.sum()))
            again = here[repeat]
            begins = np.flatnonzero(np.concatenate([[True], (np.diff(again) != 1) | (np.diff(owner[again]) != 0)])[: len(again)])
            long = np.diff(np.append(begins, len(again)))
            key, at = key[repeat][begins], at[repeat][begins]
            yield _rows(key, key, at, long)

    return run


def _without(length: int):
    """Texts without the words that repeated windows cover."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts, n_words, n_removed = [], [], []
            for text, repeats in zip(batch.column("text").to_pylist(), batch.column("repeats").to_pylist()):
                found = (text or "").encode().split()  # at ASCII white space only
                n_words.append(len(found))
                if repeats:
                    gone = np.zeros(len(found) + 1, np.int64)
                    for r in repeats:
                        gone[r["at"]] += 1
                        gone[r["at"] + max(r["run"], 1) - 1 + length] -= 1
                    found = [found[n] for n in np.flatnonzero(np.cumsum(gone)[:-1] == 0).tolist()]
                n_removed.append(n_words[-1] - len(found))
                texts.append(b" ".join(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                ["key", "text", "n_words", "n_removed"],
            )

    return run


def remove_repeated_passages(documents: DataFrame, length: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word covered by ``length`` consecutive words that also start earlier: in a
    document with a smaller key, or before in the same document.

    Returns ``key``, ``text`` (the words left, with single spaces), ``n_words`` and ``n_removed`` for
    every row. Words are split at ASCII white space. Null and empty texts have no words; shorter
    texts stay whole. Rows without a key stay whole and make nothing repeat. Rows with equal keys
    count as one place, so a fully repeated row doesn't remove itself. ``key`` is an integer.
    """
    if length < PERIOD + 1:
        raise ValueError(f"length must be at least {PERIOD + 1}")
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    columns = "group long, key long, at int, run int"

    anchors = rows.where("key is not null").mapInArrow(_anchors(length), columns)
    shared = (
        anchors.withColumn("many", F.count("*").over(Window.partitionBy("group")))
        .where("run > 0 or (run = 0 and many > 1)")
        .groupBy("key")
        .agg(F.collect_list("at").alias("anchors"))
    )
    # Both joins read the same shuffle of the texts.
    around = rows.join(shared, "key", "left").select(
        "key", F.when(F.col("anchors").isNotNull(), F.col("text")).alias("text"), F.coalesce("anchors", F.array().cast("array<int>")).alias("anchors")
    )
    asked = around.mapInArrow(_windows(length), columns)
    repeats = (
        asked.withColumn("place", F.rank().over(Window.partitionBy("group").orderBy("key", "at")))
        .where("run > 0 or place > 1")
        .groupBy("key")
        .agg(F.collect_list(F.struct("at", "run")).alias("repeats"))
    )
    left = rows.join(repeats, "key", "left").mapInArrow(_without(length), "key long, text string, n_words long, n_removed long")
    return left.withColumnRenamed("key", key).withColumnRenamed("text", text)
