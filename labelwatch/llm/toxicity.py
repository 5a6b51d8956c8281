"""Score documents for toxicity with a weighted lexicon.

The lexicon is learned from labelled documents: words and word beginnings that occur far more
often in toxic ones, weighted by the log of that ratio. Texts are folded first, so that
look-alike letters, accents and digits put for letters do not hide a word. An Aho-Corasick
automaton finds all entries in one pass over a text; an entry inside an exception phrase does
not count. The summed weights are normalised by the length of the text.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelwatch.llm.batches import pieces

#: Digits and signs written for letters.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "і": "i", "ј": "j", "ѕ": "s", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
#: Phrases in which an entry of the lexicon is harmless.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "class clown fish", "clown fish")
#: Lengths of the word beginnings that can become entries.
STEMS = range(4, 9)
#: An entry is at least five times as frequent in toxic documents, and not by chance.
LEAST_WEIGHT = math.log(5)
LEAST_EVIDENCE = 12.0


def _fold_table() -> dict[int, str]:
    table = {c: " " for c in range(128) if not chr(c).isalnum()}
    for c in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F)]:
        base = unicodedata.normalize("NFKD", chr(c))[0].lower()
        if base.isascii():
            table[c] = base if base.isalnum() else " "
    return table | {ord(k): v for k, v in (DIGITS | LOOKALIKES).items()}


_FOLD = _fold_table()


def fold(text: str) -> str:
    """Lower-case words of Latin letters, each with a space before it and after it."""
    return f" {text.lower().translate(_FOLD)} "


class Lexicon(NamedTuple):
    """Weighted entries, and how a text's summed weight becomes a score."""

    weights: dict[str, float]  #: " word beginning" -> weight
    middle: float  #: weight for each unit of length at which the score is 0.5
    exceptions: tuple[str, ...] = EXCEPTIONS


def _length(n_words: int) -> float:
    """Longer texts may hold a little more before they count as toxic."""
    return 1 + math.log1p(n_words / 1000)


class Matcher:
    """The automaton of a lexicon; made once in each task."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon, self.automaton = lexicon, ahocorasick.Automaton()
        for entry, weight in lexicon.weights.items():
            self.automaton.add_word(entry, (len(entry), weight))
        for phrase in lexicon.exceptions:
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
        self.automaton.make_automaton()

    def weight(self, folded: str) -> float:
        """Summed weights of the entries found, the longest at each word, outside exceptions."""
        if not len(self.automaton):
            return 0.0
        at: dict[int, float] = {}
        free: list[tuple[int, int]] = []
        for end, (length, weight) in self.automaton.iter(folded):
            if weight is None:
                free.append((end - length + 1, end))
            else:
                at[end - length + 1] = weight  # longer entries at the same place come later
        total, covered = 0.0, 0
        free.sort(reverse=True)
        for start in sorted(at):
            while free and free[-1][0] <= start:
                covered = max(covered, free.pop()[1])
            total += at[start] if start >= covered else 0.0
        return total

    def score(self, text: str | None) -> float:
        """0 to 1; 0 for texts without an entry, 0.5 at the lexicon's middle."""
        folded = fold(text or "")
        found = self.weight(folded)
        return found / (found + self.lexicon.middle * _length(folded.count(" "))) if found > 0 else 0.0


def _terms(text: str) -> set[str]:
    words = set(fold(text).split())
    return {w[:n] for w in words for n in STEMS if len(w) >= n} | {f"{w} " for w in words if len(w) > 2}


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a batch hold each term, by label."""
    for batch in pieces(batches):
        counts = (Counter(), Counter())
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            counts[toxic].update(_terms(text))
        terms = list(counts[0] | counts[1])
        columns = [pa.array([c[t] for t in terms], pa.int64()) for c in counts]
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *columns], ["term", "clean", "toxic"])


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    most_documents: int = 20_000,
    most_entries: int = 5_000,
    exceptions: tuple[str, ...] = EXCEPTIONS,
) -> Lexicon:
    """Learn the lexicon from at most about ``most_documents`` labelled documents, taken by a hash
    of their key. Rows without a key, text or label are left out; without toxic or without
    clean documents the lexicon is empty."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("toxic")
    )
    n = known.count()
    share = min(1.0, most_documents / max(n, 1))
    known = known.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20))))
    rows = (
        documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .where(F.col("text").isNotNull())
        .join(known, "key")
        .select("text", "toxic")
    )
    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return Lexicon({}, 1.0, exceptions)
    counts = (
        rows.mapInArrow(_count_terms, "term string, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    weight = F.log((F.col("toxic") + 0.5) / (totals[1] + 1)) - F.log((F.col("clean") + 0.5) / (totals[0] + 1))
    # Chernoff's bound on the chance of such a split of n documents, against as many chances as there are terms.
    share_toxic = totals[1] / sum(totals.values())
    n_docs = F.col("clean") + F.col("toxic")
    surprise = lambda part, expected: F.when(F.col(part) > 0, F.col(part) * F.log(F.col(part) / (n_docs * expected))).otherwise(0.0)
    chosen = (
        counts.where("toxic > 2")
        .select("term", weight.alias("weight"), (surprise("toxic", share_toxic) + surprise("clean", 1 - share_toxic)).alias("evidence"))
        .where((F.col("weight") >= LEAST_WEIGHT) & (F.col("evidence") >= LEAST_EVIDENCE))
        .orderBy(F.desc("evidence"), "term")
        .limit(most_entries)
        .collect()
    )
    lexicon = Lexicon({f" {r['term']}": r["weight"] for r in chosen}, 1.0, exceptions)
    return lexicon._replace(middle=_middle(rows, lexicon))


def _middle(rows: DataFrame, lexicon: Lexicon) -> float:
    """The weight for each unit of length that parts the labelled documents with fewest errors."""

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in pieces(batches):
            folded = [fold(t) for t in batch.column("text").to_pylist()]
            found = pa.array([matcher.weight(t) / _length(t.count(" ")) for t in folded], pa.float64())
            yield pa.RecordBatch.from_arrays([found, batch.column("toxic")], ["found", "toxic"])

    found = sorted((r["found"], r["toxic"]) for r in rows.mapInArrow(weigh, "found double, toxic int").where("found > 0").collect())
    clean_above, toxic_below, best, middle, before = sum(not t for _, t in found), 0, math.inf, 1.0, 0.0
    for value, toxic in found:
        if value > before and clean_above + toxic_below < best:
            best, middle = clean_above + toxic_below, (before + value) / 2
        clean_above, toxic_below, before = clean_above - (not toxic), toxic_below + toxic, value
    return middle


def score_documents(documents: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1; 0.5 and more means toxic) to every row; a column of that name is
    replaced. Null and empty texts score 0."""
    rest = [c for c in documents.columns if c != "score"]
    rows = documents.select(F.struct(*rest).alias("record"), F.col(text).alias("text"))
    score = _scorer(lexicon)
    return rows.select("record.*", score(F.col("text")).alias("score"))


def _scorer(lexicon: Lexicon):
    matchers: list[Matcher] = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not matchers:
            matchers.append(Matcher(lexicon))
        return pa.array([matchers[0].score(t.as_py()) for t in texts], pa.float64())

    return score
