import random

import pytest
from pyspark.sql import functions as F

from labelwatch.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, key string, block long"


def expected(rows: list[tuple], every: int, positives: int, count: int, scale: int) -> set[tuple]:
    """Compare every anchor with every row."""
    finite = lambda v: v is not None and all(x is not None and abs(x) < float("inf") for x in v)
    usable = {r[0]: (r[2], [int(scale * x // 1) for x in r[1]]) for r in rows if r[0] is not None and r[2] is not None and finite(r[1])}
    out = set()
    for a, (label, vector) in usable.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), k, other) for k, (other, v) in usable.items() if k != a)
        for minus_p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(s, k) for s, k, other in scored if other != label and 30 * -minus_p <= -100 * s <= 90 * -minus_p]
            out |= {(a, positive, n + 1, k, -minus_p, -s) for n, (s, k) in enumerate(fits[:count])}
    return out


@pytest.mark.parametrize("sizes", [{}, {"BLOCK_ROWS": 60, "BLOCK_ANCHORS": 20, "STEP": 7, "MEMBERS": 3, "CLUSTERS": 4}])
def test_matches_brute_force(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(negatives, name, value)
    r = random.Random(4)
    centres = [[r.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(n, [c + r.gauss(0, 0.3) for c in r.choice(centres)], r.randrange(3), "x", n) for n in range(300)]
    # A third of all rows share one vector, so that many scores are equal.
    rows += [(n, centres[0], n % 3, None, None) for n in range(300, 450)]
    inf, nan = float("inf"), float("nan")
    rows += [(n + 450, v, 1, None, 1) for n, v in enumerate([None, [], [1.0], [None] * 6, [inf] * 6, [nan] + [0.0] * 5, [0.0] * 6, [-1.0] * 6])]
    rows += [(None, centres[1], 1, None, 1), (460, centres[1], None, None, 1)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = negatives.mine_hard_negatives(table.union(table), F.col("vec_id") % 5 == 0, positives=3, negatives=4, scale=16)
    found = [tuple(row) for row in got.collect()]
    assert len(found) == len(set(found))
    as_float = [tuple(row) for row in table.collect()]
    assert set(found) == expected(as_float, 5, 3, 4, 16)


def test_empty_table(spark):
    assert negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_walk_ends_early():
    """Rows of far-away directions are never compared."""
    import numpy as np

    vectors = np.zeros((6000, 3))
    vectors[:3000, 0], vectors[3000:, 1] = 100 + np.arange(3000), 100
    rows = negatives.Vectors(np.arange(6000), np.zeros(6000, int), vectors)
    member = negatives.Vectors(np.array([-1]), np.array([0]), np.array([[7.0, 0, 0]]))
    seen = []

    class Watched(np.ndarray):
        def __getitem__(self, rows):
            seen.append(np.size(rows))
            return np.asarray(self)[rows]

    watched = rows._replace(label=rows.label.view(Watched))
    _, row, score = negatives.walk(member, np.array([0]), np.array([-np.inf]), np.array([np.inf]), watched, 2, True)
    assert row.tolist() == [2999, 2998] and score.tolist() == [7 * 3099, 7 * 3098]
    assert seen == [negatives.STEP]
