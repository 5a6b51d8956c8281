"""Gapless numbering in path order across many partitions."""

from labelwatch.operators.numbering import number_rows


def test_numbers_are_gapless_and_ordered(spark):
    paths = [f"/d/{chr(97 + i % 26)}/{i:05d}-é" for i in range(3000)]
    df = spark.createDataFrame([(p,) for p in paths], "path string").repartition(13)
    rows = number_rows(df, ["path"], start=41).collect()
    got = sorted((r.request_id, r.path) for r in rows)
    ordered = sorted(paths, key=lambda p: p.encode("utf-8"))
    assert got == [(41 + i, p) for i, p in enumerate(ordered)]
