"""Mine hard negatives: for each anchor vector, similar vectors that have another label.

Anchors are clustered by direction. The angle between a vector and a cluster's centre bounds its inner
product with every member of the cluster, so one list of all vectors, sorted by that bound, serves the
whole cluster. Each member walks the list from the top and stops as soon as the bound shows that no
later vector can enter its result; so results are exact.

The lists are walked in parts. Vectors are dealt into blocks of rows and anchors into blocks of
neighbouring clusters, every pair of blocks is one task's work, and each anchor's best
rows of all blocks are merged.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelwatch.session import checkpoint_root

#: Rows and anchors that meet in one task.
BLOCK_ROWS, BLOCK_ANCHORS = 1 << 14, 1 << 16
#: Centres are fitted to at most this many anchors, those with the smallest hashes. All anchors are
#: assigned to a cluster; the sample has no influence on results.
CLUSTERS, SAMPLE = 32, 4096
#: Members that walk together, and rows of the list that they take in one step.
MEMBERS, STEP = 256, 2048


class Vectors(NamedTuple):
    """Rows of a task: keys, labels and integer vectors."""

    key: np.ndarray
    label: np.ndarray
    vector: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        return Vectors(*(column[rows] for column in self))


def as_matrix(column: pa.Array, width: int, scale: float) -> np.ndarray:
    """Vectors as rows of ``floor(scale * x)``; those shorter than ``width`` are filled up with zeros."""
    matrix = np.zeros((len(column), width))
    matrix[np.arange(width) < np.diff(column.offsets.to_numpy())[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * matrix)


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def _directions(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(_norms(matrix), 1e-300)[:, None]


def fit_centres(matrix: np.ndarray, clusters: int = CLUSTERS, rounds: int = 8) -> np.ndarray:
    """Directions around which the rows gather (k-means by angle)."""
    if not len(matrix):
        return np.zeros((1, matrix.shape[1]))
    points = _directions(matrix)
    centres = points[:: max(1, len(points) // clusters)][:clusters]
    for _ in range(rounds):
        nearest = np.argmax(points @ centres.T, axis=1)
        sums = np.stack([points[nearest == c].sum(axis=0) for c in range(len(centres))])
        centres = np.where(_norms(sums)[:, None] > 0, _directions(sums), centres)
    return centres


def upper_bounds(members: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each row, a bound on its inner product with every member, for members of length 1."""
    centre = _directions(_directions(members).sum(axis=0)[None])[0]
    angle = lambda matrix: np.arccos(np.clip(_directions(matrix) @ centre, -1, 1))
    # Rounding errors of the angles stay far below the margins.
    apart = np.maximum(angle(rows) - angle(members).max() - 1e-6, 0)
    return _norms(rows) * (np.cos(apart) + 1e-9)


def walk(members: Vectors, owner: np.ndarray, low: np.ndarray, high: np.ndarray, rows: Vectors, k: int, same_label: bool) -> tuple[np.ndarray, ...]:
    """The best ``k`` rows for each search, as arrays of search, row and score.

    A search belongs to the member ``owner`` and takes rows that score from ``low`` to ``high``, of the member's
    label or of all others. Higher scores are better, then smaller keys. A row is no match for itself.
    """
    bound = upper_bounds(members.vector, rows.vector)
    order = np.argsort(-bound, kind="stable")
    length = _norms(members.vector)
    best = np.full((len(owner), k), -np.inf)
    going = np.arange(len(owner))
    found = []
    for at in range(0, len(order), STEP):
        going = going[length[owner[going]] * bound[order[at]] >= np.maximum(low[going], best[going].min(axis=1))]
        if not len(going):
            break
        part = order[at : at + STEP]
        who, which = np.unique(owner[going], return_inverse=True)
        scores = members.vector[who] @ rows.vector[part].T
        fits = (members.label[who, None] == rows.label[part]) == same_label
        scores = np.where(fits & (members.key[who, None] != rows.key[part]), scores, -np.inf)[which]
        scores[(scores < low[going, None]) | (scores > high[going, None])] = -np.inf
        best[going] = np.partition(np.concatenate([best[going], scores], axis=1), -k, axis=1)[:, -k:]
        search, place = np.nonzero((scores >= best[going].min(axis=1)[:, None]) & (scores > -np.inf))
        found.append(_first(going[search], part[place], scores[search, place], rows.key, k))
    return _first(*map(np.concatenate, zip(*found)), rows.key, k) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def _first(search: np.ndarray, row: np.ndarray, score: np.ndarray, key: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The first ``k`` rows of each search."""
    order = np.lexsort((key[row], -score, search))
    search, row, score = search[order], row[order], score[order]
    first = np.flatnonzero(np.diff(search, prepend=-1))
    rank = np.arange(len(search)) - np.repeat(first, np.diff(first, append=len(search)))
    return search[rank < k], row[rank < k], score[rank < k]


def mine_hard_negatives(
    rows: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: float = 256,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """For every row that ``anchors`` selects and each of its ``positives`` best rows of the same label, the best
    ``negatives`` rows of other labels that score between the two given percentages of the positive's score.

    Scores are inner products of ``floor(scale * x)``, so they are whole numbers; up to 2**53 they are
    exact. Ties go to the smaller key. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null key, label or vector, or with a null or
    non-finite component, take no part. Shorter vectors count as filled up with zeros. Of rows with
    equal keys only one counts, that with the largest label and then vector. ``key`` and ``label`` are integer columns.
    """
    checkpoint_root(rows.sparkSession)
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    table = (
        rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~odd)
        .select(F.col(key).cast("long").alias("key"), F.struct(F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), anchors.alias("asks")).alias("row"))
        .groupBy("key").agg(F.max("row").alias("row")).select("key", "row.*")
        .checkpoint()
    )
    n_rows, n_anchors, width = table.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    blocks, slices = math.ceil(n_rows / BLOCK_ROWS) or 1, math.ceil(n_anchors / BLOCK_ANCHORS) or 1
    table = table.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int"))
    # Columns of their own, as anchors and rows meet in one plan.
    asking = table.where("asks").select(*[F.col(c).alias(c) for c in ("key", "label", "vector")])
    asking = _in_slices(asking, slices, width or 0, scale)

    def best(searches: DataFrame, k: int, same_label: bool) -> DataFrame:
        return _best_rows(searches, table, blocks, slices, k, same_label, width or 0, scale)

    anything = F.array(F.struct(F.lit(0).cast("long").alias("search"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = best(asking.withColumn("searches", anything), positives, True).select("anchor", F.col("key").alias("search"), F.col("score").alias("positive_score")).checkpoint()
    window = F.struct("search", *[(p * F.col("positive_score") / 100).alias(name) for name, p in zip(("low", "high"), percent)])
    searches = near.groupBy(F.col("anchor").alias("key")).agg(F.collect_list(window).alias("searches"))
    found = best(asking.join(searches, "key"), negatives, False)
    return found.join(near, ["anchor", "search"]).select(
        F.col("anchor").alias("anchor_id"), F.col("search").alias("positive_id"), "rank",
        F.col("key").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )


def _in_slices(anchors: DataFrame, slices: int, width: int, scale: float) -> DataFrame:
    """Add each anchor's ``cluster``, and a ``slice`` of neighbouring clusters; slices are of about equal size."""
    sample = anchors.select("vector").orderBy(F.xxhash64("key")).limit(SAMPLE).toArrow()["vector"].combine_chunks()
    centres = fit_centres(as_matrix(sample, width, scale))

    @F.arrow_udf("int")
    def nearest(vectors: pa.Array) -> pa.Array:
        return pa.array(np.argmax(_directions(as_matrix(vectors, width, scale)) @ centres.T, axis=1), pa.int32())

    clustered = anchors.withColumn("cluster", nearest("vector"))
    if slices == 1:
        return clustered.withColumn("slice", F.lit(0))
    # A large cluster is cut within, at the hash of the key.
    place = F.col("cluster") + F.pmod(F.xxhash64("key"), F.lit(1 << 20)) / (1 << 20)
    cuts = clustered.agg(F.percentile_approx(place, [i / slices for i in range(1, slices)], 10_000)).first()[0]
    return clustered.withColumn("slice", sum((place > cut).cast("int") for cut in cuts))


def _best_rows(anchors: DataFrame, rows: DataFrame, blocks: int, slices: int, k: int, same_label: bool, width: int, scale: float) -> DataFrame:
    """For each anchor's ``searches`` (an array of ``search``, ``low`` and ``high``) the best ``k`` rows: ``anchor``,
    ``search``, ``key``, ``score`` and ``rank``."""

    def vectors(table: pa.Table) -> Vectors:
        return Vectors(table["key"].to_numpy(), table["label"].to_numpy(), as_matrix(table["vector"].combine_chunks(), width, scale))

    def meet(asking: pa.Table, block: pa.Table) -> pa.Table:
        members, others = vectors(asking), vectors(block)
        cluster, searches = asking["cluster"].to_numpy(), asking["searches"].combine_chunks()
        owner = np.repeat(np.arange(len(cluster)), np.diff(searches.offsets.to_numpy()))
        search, low, high = (field.to_numpy(zero_copy_only=False) for field in searches.flatten().flatten())
        order = np.argsort(cluster, kind="stable")
        found = [np.zeros((4, 0), np.int64)]
        for group in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
            for some in np.split(group, range(MEMBERS, len(group), MEMBERS)):
                mine = np.flatnonzero(np.isin(owner, some))
                asked, row, score = walk(members.take(some), np.searchsorted(some, owner[mine]), low[mine], high[mine], others, k, same_label)
                found.append(np.stack([members.key[owner[mine[asked]]], search[mine[asked]], others.key[row], score.astype(np.int64)]))
        return pa.table(list(np.concatenate(found, axis=1)), ["anchor", "search", "key", "score"])

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    met = (
        anchors.withColumn("block", every(blocks)).groupBy("block", "slice")
        .cogroup(rows.withColumn("slice", every(slices)).groupBy("block", "slice"))
        .applyInArrow(meet, "anchor long, search long, key long, score long")
    )
    order = Window.partitionBy("anchor", "search").orderBy(F.desc("score"), "key")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
