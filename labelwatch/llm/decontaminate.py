"""Find benchmark items in documents, word for word or rephrased.

Benchmark items are cut into parts that fit into a passage, however long an item is. Parts and
passages of documents are compared as TF-IDF vectors in a latent space: a randomised singular
value decomposition of the parts, computed across the cluster. What of a passage lies outside that
space can't make it similar to any part. A passage is a candidate for an item if it has enough of
the weight of one of its parts, which is the same as a least cosine for the two lengths.
Candidates are then read: the longest common subsequence of words must cover most of the whole
item within a stretch of about the item's length, since any long text has common words in some order; and if the item has an answer, the text there must contain it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelwatch.llm.batches import pieces
from labelwatch.llm.wordhash import Words, owners, words

#: Words in a block; a passage is two blocks, and the next passage begins one block later. So any
#: run of one block's length, such as a part of an item, lies within a passage.
BLOCK = 32
#: Passes over the parts to find the latent space.
PASSES = 3
#: Share of a part's weight that a candidate passage has.
CANDIDATE = 0.5
#: Parts searched in one pass over the documents. The latent space has a dimension for each, since in a
#: smaller one some exact copies seem too far away; what is sent to every task stays below about 100 MB.
PARTS_AT_ONCE = 512
#: Length of the stretch that must hold an item's words, in lengths of the item: room for inserted words.
STRETCH = 1.5


class Items(NamedTuple):
    """Benchmark items, and what the search needs to know of their words."""

    ids: list
    words: list[np.ndarray]  #: hashes of each item's words
    answers: list[np.ndarray]  #: hashes of each answer's words; empty without one
    vocabulary: np.ndarray  #: hashes of all distinct words, sorted


def _words(texts: pa.Array) -> Words:
    return words(texts, fold_case=True, punctuation=False)


def _folded(texts: list[str | None]) -> list[np.ndarray]:
    found = _words(pa.array(texts, pa.string()))
    return [found.hash[a:b] for a, b in zip(found.first, found.first[1:])]


def read_items(benchmark: DataFrame, item: str, text: str, answer: str | None) -> Items:
    rows = benchmark.select(item, text, *([answer] if answer else [])).collect()
    texts = _folded([r[1] for r in rows])
    keep = [n for n, t in enumerate(texts) if len(t)]
    texts = [texts[n] for n in keep]
    answers = _folded([rows[n][2] for n in keep]) if answer else [np.zeros(0, np.uint64)] * len(keep)
    vocabulary = np.unique(np.concatenate([*texts, np.zeros(0, np.uint64)]))
    return Items([rows[n][0] for n in keep], texts, answers, vocabulary)


def _places(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The place of each word in the vocabulary, or -1."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, -1)


def _parts(items: Items) -> list[tuple[int, int, np.ndarray]]:
    """Each part's item, its first word there, and the places of its words in the vocabulary. A word
    counts once in a part, as in a passage. The last part of a long item is as long as the others
    and overlaps the one before."""
    return [
        (n, start, np.unique(_places(items.vocabulary, item[start : start + BLOCK])))
        for n, item in enumerate(items.words)
        for start in [*range(0, len(item) - BLOCK, BLOCK), max(0, len(item) - BLOCK)]
    ]


def word_weights(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Inverse frequency weights of the vocabulary, from all words of all documents (column ``text``)."""
    size = len(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size + 1, np.int64)
        for batch in pieces(batches):
            found = _words(batch.column("text"))
            counts += np.bincount(_places(vocabulary, found.hash) + 1, minlength=size + 1)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["word", "n"])

    rows = documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(size + 1)
    for r in rows:  # a row for each word of the benchmark at most
        counts[r["word"]] = r["n"]
    return np.log((counts.sum() + 1) / (counts[1:] + 1)) + 1e-3


def latent_basis(spark, items: Items, weights: np.ndarray) -> np.ndarray:
    """An orthonormal basis (words x rank) of the space that the items' parts span.

    Each pass multiplies the parts' matrix with the basis so far, one slice of parts in a task;
    the sums meet in a tree.
    """
    places = [place for _, _, place in _parts(items)]
    rank = min(len(places), len(items.vocabulary))
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((len(weights), rank)))[0]
    slices = max(1, len(places) // 500)
    rows = spark.sparkContext.parallelize(places, slices).glom()
    for _ in range(PASSES):
        shared = spark.sparkContext.broadcast(basis)

        def product(own: list[np.ndarray], shared=shared) -> np.ndarray:
            out = np.zeros_like(shared.value)
            for place in own:
                np.add.at(out, place, weights[place][:, None] * (weights[place] @ shared.value[place]))
            return out

        basis = np.linalg.qr(rows.map(product).treeReduce(np.add))[0]
        shared.destroy()
    return basis


def common_words(item: np.ndarray, passage: np.ndarray) -> int:
    """Length of the longest common subsequence, with the rows of the table as bits of an integer."""
    masks: dict[int, int] = {}
    for n, word in enumerate(item.tolist()):
        masks[word] = masks.get(word, 0) | 1 << n
    full = (1 << len(item)) - 1
    row = full
    for word in passage.tolist():
        if mask := masks.get(word):
            row = ((row + (row & mask)) | (row & ~mask)) & full
    return len(item) - row.bit_count()


def closest_stretch(item: np.ndarray, passage: np.ndarray, least: float) -> int:
    """The most words that the item has in common, in order, with a stretch of the passage that is about
    ``STRETCH`` times as long as the item; 0 if the whole passage has fewer than ``least``."""
    if common_words(item, passage) < least:
        return 0
    step = max(1, len(item) // 8)
    width = int(STRETCH * len(item)) + step
    return max(common_words(item, passage[k : k + width]) for k in range(0, max(1, len(passage) - width + step), step))


def _contains(passage: np.ndarray, answer: np.ndarray) -> bool:
    n = len(answer)
    return not n or any((passage[k : k + n] == answer).all() for k in np.flatnonzero(passage[: len(passage) - n + 1] == answer[0]))


def _search(items: Items, weights: np.ndarray, basis: np.ndarray, overlap: float):
    """Candidates of each batch, and the check of each."""
    in_basis = (weights[:, None] * basis).astype(np.float32)
    parts = _parts(items)
    latent = np.stack([in_basis[place].sum(axis=0) for _, _, place in parts])
    parts = [(n, start) for n, start, _ in parts]
    least = CANDIDATE * (latent**2).sum(axis=1)
    reach = weights**2

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = _words(batch.column("text"))
            n_words = np.diff(found.first)
            place = _places(items.vocabulary, found.hash)
            # Blocks of each text, with an empty one after its last.
            blocks = -(-n_words // BLOCK) + 1
            first_block = np.cumsum(blocks) - blocks
            owner = owners(found.first)
            block = first_block[owner] + (np.arange(len(owner)) - found.first[owner]) // BLOCK
            held = place >= 0
            most = np.bincount(block[held], reach[place[held]], minlength=blocks.sum())
            near = np.flatnonzero(most[:-1] + most[1:] >= least.min())
            best: dict[tuple[int, int], tuple[float, int]] = {}
            read = set()
            for low in range(0, len(near), 1024):
                for passage, part in sorted(_candidates(near[low : low + 1024], block, place, in_basis, latent, least)):
                    text = int(np.searchsorted(first_block, passage, side="right")) - 1
                    n, start = parts[part]
                    item = items.words[n]
                    at = found.first[text] + (passage - first_block[text]) * BLOCK
                    # Parts of one copy lead to the same place, which is read once.
                    begin = int(at - start)
                    if (text, n, begin) in read:
                        continue
                    read.add((text, n, begin))
                    a, b = max(found.first[text], begin - len(item)), min(found.first[text + 1], begin + 2 * BLOCK + len(item))
                    share = closest_stretch(item, found.hash[a:b], overlap * len(item)) / len(item)
                    if share >= overlap and share > best.get((text, n), (0,))[0] and _contains(found.hash[a:b], items.answers[n]):
                        best[text, n] = share, int(at - found.first[text])
            texts, numbers = zip(*best) if best else ((), ())
            shares, places = zip(*best.values()) if best else ((), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key").take(pa.array(texts, pa.int64())), pa.array(numbers, pa.int32()),
                    pa.array(places, pa.int64()), pa.array(shares, pa.float64()),
                ],
                ["key", "item", "near_word", "overlap"],
            )

    return run


def _candidates(near, block, place, in_basis, latent, least) -> Iterator[tuple[int, int]]:
    """Pairs of passage (its first block) and part that share enough weight."""
    low, high = np.searchsorted(block, near), np.searchsorted(block, near + 2)
    size = high - low
    word = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
    owner = np.repeat(np.arange(len(near)), size)
    known = place[word] >= 0
    word, owner = place[word[known]], owner[known]
    # A word counts once in a passage, however often it repeats.
    once = np.unique(owner * len(in_basis) + word)
    owner, word = once // len(in_basis), once % len(in_basis)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    if len(starts):
        # The first words of all passages are added up, then the second ones, longest passages first.
        lengths = np.diff(starts, append=len(word))
        longest = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[longest], lengths[longest]
        sums = in_basis[word[starts]]
        for k in range(1, lengths[0]):
            longer = np.searchsorted(-lengths, -k)
            sums[:longer] += in_basis[word[starts[:longer] + k]]
        for row, n in zip(*np.nonzero(sums @ latent.T >= least)):
            yield int(near[owner[starts[row]]]), int(n)


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    answer: str | None = None,
    overlap: float = 0.7,
) -> DataFrame:
    """Every document and benchmark item where a stretch about as long as the item has at least ``overlap``
    of its words in their order (and the item's ``answer``, if that column is named).

    Returns ``key``, ``item``, ``near_word`` (where the passage begins, in words) and ``overlap``. Null
    and empty texts and items match nothing; equal documents and equal items each match. Words
    are ASCII letters and digits and all other characters, A-Z as a-z. Large benchmarks are searched in slices.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind, item_kind = rows.schema["key"].dataType.simpleString(), benchmark.schema[item].dataType
    parts = benchmark.agg(F.sum(1 + F.regexp_count(item_text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")) / BLOCK)).first()[0]
    slices = 1 + int(parts or 0) // PARTS_AT_ONCE
    found = documents.sparkSession.createDataFrame([], f"{key} {kind}, {item} {item_kind.simpleString()}, near_word long, overlap double")
    for n in range(slices):
        part = benchmark.where(F.pmod(F.xxhash64(item, item_text), F.lit(slices)) == n)
        items = read_items(part, item, item_text, answer)
        if not items.ids:
            continue
        weights = word_weights(rows, items.vocabulary)
        basis = latent_basis(documents.sparkSession, items, weights)
        matches = rows.mapInArrow(_search(items, weights, basis, overlap), f"key {kind}, item int, near_word long, overlap double")
        names = F.array(*[F.lit(i).cast(item_kind) for i in items.ids])
        found = found.union(matches.select(F.col("key").alias(key), names[F.col("item")].alias(item), "near_word", "overlap"))
    return found
