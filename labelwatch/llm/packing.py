"""Pack tokenized documents into as few training sequences as possible.

Packing looks only at how many pieces there are of each length, a table with one row for each
length up to the capacity, however large the corpus is. Large lengths are rounded up within
groups of equal size (linear grouping), the best mix of ways to fill a sequence from these few
sizes is a small linear programme, and the actual pieces take the places of the rounded ones.
Small pieces and the rest follow by best fit, longest first. All sequences that hold the same
lengths are handled as one, so the plan is short too; each piece finds its place by its length
and its number among the pieces of that length.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelwatch.llm.batches import pieces
from labelwatch.llm.tokens import word_coder
from labelwatch.session import checkpoint_root

#: Pieces longer than this share of a sequence are grouped.
LARGE = 1 / 8
#: Numbers of groups to try. More round less, but round more ways of filling down.
GROUPS = (24, 64)
#: Text tokenized at a time; the work arrays take many times its size.
PIECE_BYTES = 1 << 20
#: Rows that are numbered together.
NUMBERED = 500_000


def token_pieces(
    documents: DataFrame,
    tokenizer: str,
    capacity: int = 4096,
    end_id: int = 1,
    key: str = "doc_id",
    text: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize documents, each closed by ``end_id``, and cut those longer than ``capacity``.

    Returns ``key``, ``piece`` (from 0), ``start`` (ids before it), ``length``, ``ids_crc32`` (of
    unsigned 32-bit little-endian ids) and, with ``with_ids``, ``ids``. Null and empty texts are
    one piece that holds ``end_id``. ``tokenizer`` is a tokenizer's JSON file; tasks get its content.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return rows.mapInArrow(_cut(definition, capacity, end_id, with_ids), schema + ", ids array<int>" * with_ids).withColumnRenamed("key", key)


def _cut(definition: str, capacity: int, end_id: int, with_ids: bool):
    """For ``mapInArrow``: the rows of ``token_pieces`` for batches of ``key`` and ``text``."""
    names = ["key", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_coder(definition)
        for batch in pieces(batches, size=PIECE_BYTES):
            flat, first = coder.encode(batch.column("text"))
            rows, ids = [], []
            for n, (low, high) in enumerate(zip(first, first[1:])):
                own = np.append(flat[low:high], np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start : start + capacity]
                    rows.append((n, piece, start, len(part), zlib.crc32(part.tobytes())))
                    ids.append(part)
            at, *numbers = np.array(rows, np.int64).T
            columns = [batch.column("key").take(pa.array(at)), pa.array(numbers[0], pa.int32()), *map(pa.array, numbers[1:])]
            if with_ids:
                columns.append(pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def pack(items: DataFrame, capacity: int = 4096, length: str = "length", order: list[str] = ["doc_id", "piece"]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row (columns of these names are replaced); sequences
    hold at most ``capacity``.

    Rows need a ``length`` from 1 to ``capacity``; others raise an error. ``order`` names columns
    that tell rows apart; of fully equal rows each gets its own place. The rows are written to the
    checkpoint folder once, so that their numbers stay the same if a task runs again.
    """
    checkpoint_root(items.sparkSession)
    items = items.checkpoint()
    salts = F.lit(1 + items.count() // NUMBERED)
    kept = [c for c in items.columns if c not in ("sequence_id", "offset")]
    salted = items.select(
        F.struct(*kept).alias("record"), F.col(length).alias("_length"), F.struct(*order).alias("_order"),
        F.pmod(F.xxhash64(*order), salts).alias("_salt"),
    )
    counts = salted.groupBy("_length", "_salt").agg(F.count("*").alias("_rows"))
    lengths = {r[0]: r[1] for r in counts.groupBy("_length").agg(F.sum("_rows")).collect()}  # at most `capacity` rows
    if any(n is None or not 1 <= n <= capacity for n in lengths):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    before = Window.partitionBy("_length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_length", "_salt", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    number = F.row_number().over(Window.partitionBy("_length", "_salt").orderBy("_order")) - 1
    numbered = (
        salted.withColumn("_number", number)
        .join(starts, ["_length", "_salt"])
        .withColumn("_number", F.col("_number") + F.col("_start"))
    )
    plan = items.sparkSession.createDataFrame(
        plan_sequences(lengths, capacity), "_length long, _low long, _high long, _first long, offset long"
    )
    return (
        numbered.join(F.broadcast(plan), "_length")
        .where("_number >= _low and _number < _high")
        .select("record.*", (F.col("_first") + F.col("_number") - F.col("_low")).alias("sequence_id"), "offset")
    )


def assemble(packed: DataFrame) -> DataFrame:
    """Join the ``ids`` of the pieces of each sequence, in order: ``sequence_id``, ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


class _Sequences:
    """Runs of sequences that are filled alike, sorted by free space, and the plan so far."""

    def __init__(self, capacity: int):
        self.capacity, self.opened = capacity, 0
        self.free: list[tuple[int, int, int]] = []  # free space, first sequence, how many
        self.plan: list[tuple[int, int, int, int, int]] = []
        self.placed: dict[int, int] = defaultdict(int)

    def open(self, count: int) -> int:
        self.opened += count
        return self.opened - count

    def put(self, length: int, first: int, count: int, offset: int) -> None:
        """The next ``count`` pieces of ``length`` go to consecutive sequences."""
        low = self.placed[length]
        self.plan.append((length, low, low + count, first, offset))
        self.placed[length] = low + count

    def best_fit(self, length: int, count: int) -> None:
        while count:
            at = bisect.bisect_left(self.free, (length, -1, -1))
            if at == len(self.free):
                new = -(-count // (self.capacity // length))
                self.free.append((self.capacity, self.open(new), new))
                continue
            space, first, many = self.free.pop(at)
            used = min(count, many)
            self.put(length, first, used, self.capacity - space)
            if used < many:
                self.free.insert(at, (space, first + used, many - used))
            if space > length:
                bisect.insort(self.free, (space - length, first, used))
            count -= used


def plan_sequences(lengths: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for so many pieces of each length.

    A row (length, low, high, first, offset) says: pieces number ``low`` to ``high`` of this length
    go to sequences ``first``, ``first + 1``, ..., each at ``offset``.
    """
    return min((_planned(lengths, capacity, groups) for groups in GROUPS), key=lambda s: s.opened).plan


def _planned(lengths: dict[int, int], capacity: int, most_groups: int) -> _Sequences:
    sequences, left = _Sequences(capacity), dict(lengths)
    large = sorted((n for n in lengths if capacity * LARGE < n <= capacity * (1 - LARGE)), reverse=True)
    groups = _equal_groups([(n, lengths[n]) for n in large], most_groups)
    if groups:
        for fill, times in _best_fillings([g[0][0] for g in groups], [sum(c for _, c in g) for g in groups], capacity):
            _substitute(sequences, groups, fill, times, left)
    for length in sorted(left, reverse=True):
        sequences.best_fit(length, left[length])
    return sequences


def _equal_groups(counts: list[tuple[int, int]], groups_wanted: int) -> list[deque]:
    """Cut (length, count) pairs, longest first, into groups of about as many pieces."""
    most = -(-sum(c for _, c in counts) // groups_wanted)
    groups: list[deque] = []
    room = 0
    for length, count in counts:
        while count:
            if not room:
                groups.append(deque())
                room = most
            taken = min(count, room)
            groups[-1].append((length, taken))
            count, room = count - taken, room - taken
    return groups


def _best_fillings(sizes: list[int], counts: list[int], capacity: int) -> list[tuple[list[int], int]]:
    """Ways to fill a sequence with pieces of few sizes, and how often to use each, for the fewest
    sequences; rounded down, so that a few pieces remain.

    The linear programme starts with one size in each way and adds a better way while there is
    one (column generation).
    """
    sizes_, demand = np.array(sizes), np.array(counts, float)
    ways = np.diag(capacity // sizes_).astype(float)
    use = demand / np.diag(ways)
    for _ in range(50 * len(sizes)):
        worth = np.linalg.solve(ways.T, np.ones(len(sizes)))
        way, value = _most_worth(sizes, worth, capacity)
        if value <= 1 + 1e-7:
            break
        change = np.linalg.solve(ways, way)
        ratio = np.full(len(sizes), np.inf)
        ratio[change > 1e-9] = use[change > 1e-9] / change[change > 1e-9]
        out = int(ratio.argmin())
        step = ratio[out]
        use = np.maximum(use - step * change, 0)
        ways[:, out], use[out] = way, step
    return [(ways[:, n].astype(int).tolist(), int(use[n] + 1e-6)) for n in range(len(sizes)) if use[n] >= 1 - 1e-6]


def _most_worth(sizes: list[int], worth: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The filling whose pieces are worth most together (a knapsack, one more piece at a time)."""
    best, picks = np.zeros(capacity + 1), []
    for _ in range(capacity // min(sizes)):
        new, pick = best.copy(), np.full(capacity + 1, -1)
        for n, (size, value) in enumerate(zip(sizes, worth)):
            with_it = best[: capacity + 1 - size] + value
            better = with_it > new[size:] + 1e-12
            new[size:][better], pick[size:][better] = with_it[better], n
        if (pick < 0).all():
            break
        best = new
        picks.append(pick)
    way, space = np.zeros(len(sizes)), capacity
    for pick in reversed(picks):
        if pick[space] >= 0:
            way[pick[space]] += 1
            space -= sizes[pick[space]]
    return way, float(best[capacity])


def _substitute(sequences: _Sequences, groups: list[deque], fill: list[int], times: int, left: dict[int, int]) -> None:
    """Open ``times`` sequences and give each ``fill[n]`` of the next pieces of group ``n``."""
    slots = [(group, need) for group, need in zip(groups, fill) if need]
    times = min([times, *(sum(count for _, count in group) // need for group, need in slots)])
    first = sequences.open(times)
    while times:
        # So many sequences at once as the next length of every group suffices for, or a single one.
        used = min([times, *(max(1, group[0][1] // need) for group, need in slots)])
        offset = 0
        for group, need in slots:
            for _ in range(need):
                length, count = group.popleft()
                sequences.put(length, first, used, offset)
                left[length] -= used
                offset += length
                if count > used:
                    group.appendleft((length, count - used))
        if offset < sequences.capacity:
            bisect.insort(sequences.free, (sequences.capacity - offset, first, used))
        first, times = first + used, times - used
