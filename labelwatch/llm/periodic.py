"""Find stretches of a text that repeat the same words over and over, and keep one round of each.

A run is a stretch of words in which the words ``period`` places apart are identical, for at least
``repeats`` periods. Every word of a run occurs in it at least that often, so a word that is rarer
within a segment of the text can be in no run there and splits the segment. Splitting goes on until
nothing changes; most texts have no segment left then. What survives is scanned for lags: the
distance from each window of words to its next occurrence, with windows of 1, 2, 4, ... words. Inside
a run whose period is at most as long as the window that distance is the period everywhere,
so that a run shows as a stretch of equal distances.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from labelwatch.llm.batches import pieces

#: Splitting ends after so many rounds even if segments still change. The scan finds the same runs in
#: longer segments, so this only bounds the time for texts made to split one word at a time.
MOST_ROUNDS = 100
_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def find_runs(words: Sequence, repeats: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), by start and period: stretches of at least ``shortest`` words and
    ``repeats`` periods (three or more) that no neighbouring word extends. ``period`` is the smallest one."""
    numbers: dict = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    ids = _without_rare(ids, repeats, shortest)
    runs, size = [], 1
    while size // 2 * repeats < len(ids):
        at = np.flatnonzero(ids >= 0)
        if not len(at):
            break
        order = at[np.argsort(ids[at], kind="stable")]
        again = ids[order[1:]] == ids[order[:-1]]
        lag = np.zeros(len(ids), np.int64)
        lag[order[:-1][again]] = np.diff(order)[again]
        # Shorter periods were found with shorter windows.
        lag[(lag <= size // 2) | (lag > size)] = 0
        first = np.flatnonzero(np.diff(lag, prepend=0))
        period = lag[first]
        length = np.diff(first, append=len(lag)) + size - 1 + period
        found = (period > 0) & (length >= np.maximum(shortest, repeats * period))
        runs += zip(first[found].tolist(), length[found].tolist(), period[found].tolist())
        ids, size = _doubled(ids, at, size, repeats - 1), 2 * size
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _without_rare(ids: np.ndarray, repeats: int, shortest: int) -> np.ndarray:
    """Replace words that can be in no run by -1, segment by segment."""
    at, segment = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    for _ in range(MOST_ROUNDS):
        if not len(at):
            break
        _, which, count = np.unique(segment * len(ids) + ids[at], return_inverse=True, return_counts=True)
        stays = count[which] >= repeats
        if stays.all():
            break
        at = at[stays]
        segment = np.cumsum(np.diff(at, prepend=at[:1]) > 1)
        stays = np.bincount(segment)[segment] >= shortest if len(at) else stays[:0]
        at, segment = at[stays], segment[stays]
    left = np.full(len(ids), -1)
    left[at] = ids[at]
    return left


def _doubled(ids: np.ndarray, at: np.ndarray, size: int, least: int) -> np.ndarray:
    """Numbers of windows of ``2 * size`` words from those of ``size`` words, ``at`` the given places. Those that
    occur fewer than ``least`` times can be in no run with a longer period."""
    _, which, count = np.unique(ids[at], return_inverse=True, return_counts=True)
    ids[at[count[which] < least]] = -1
    longer = np.full(len(ids), -1)
    start = np.flatnonzero((ids[:-size] >= 0) & (ids[size:] >= 0))
    longer[start] = np.unique(ids[start] * (len(ids) + 1) + ids[start + size], return_inverse=True)[1]
    return longer


def collapse(text: str, runs: list[tuple[int, int, int]]) -> str:
    """The text without the words that a run holds after its first period, and without the space before them."""
    words = re.findall(rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", text.encode())
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b"".join(word for word, inside in zip(words, np.cumsum(change).tolist()) if not inside).decode()


def collapse_runs(documents: DataFrame, text: str = "text", repeats: int = 4, shortest: int = 6) -> DataFrame:
    """Collapse every run of repeated words in ``text`` to its first period.

    Words are separated by space and ``\\t \\n \\v \\f \\r``. Returns all rows and columns with ``text`` replaced and
    ``runs`` added (a column of that name is replaced): start, length and period of each run, counted in
    words. Texts without runs stay as they are. Null texts stay null and have no runs.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = batch.column("text").to_pylist()
            found = [find_runs((t or "").encode().split(), repeats, shortest) for t in texts]
            left = [collapse(t, runs) if runs else t for t, runs in zip(texts, found)]
            named = [[dict(zip(("start", "length", "period"), r)) for r in runs] for runs in found]
            yield pa.RecordBatch.from_arrays([batch.column("record"), pa.array(left, pa.string()), pa.array(named, to_arrow_type(T.ArrayType(_RUN)))], ["record", "text", "runs"])

    others = [c for c in documents.columns if c not in (text, "runs")]
    # A struct needs a field, so the length stands in where there are no other columns.
    record = F.struct(*others) if others else F.struct(F.length(text).alias("length"))
    rows = documents.select(record.alias("record"), F.col(text).alias("text"))
    schema = T.StructType([*rows.schema.fields, T.StructField("runs", T.ArrayType(_RUN))])
    done = rows.mapInArrow(run, schema)
    return done.select(*[F.col("text").alias(c) if c == text else F.col("record").getField(c).alias(c) for c in documents.columns if c != "runs"], "runs")
