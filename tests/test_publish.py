"""Numbering and encoding of requests, and publishing them to the topic, against brute force."""

import json

from labelwatch.plans import streams

_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def _write_corpus(spark, tables, paths):
    rows = [(p, None, n, bytes(n)) for p, n in paths]
    spark.createDataFrame(rows, _SCHEMA).write.parquet(f"{tables}/image_files.parquet")


def _expected(paths, start, visible_only):
    def visible(path, length):
        name = path.rsplit("/", 1)[-1]
        return length > 0 and not name.startswith(("_", "."))

    kept = [p for p, n in paths if not visible_only or visible(p, n)]
    ordered = sorted(kept, key=lambda p: p.encode("utf-8"))
    return {start + i: p for i, p in enumerate(ordered)}


# Made-up corpus: hidden and empty files, Unicode and white space in names, quotes,
# and paths that sort differently by code point and by UTF-8 byte.
PATHS = [
    ("/srv/img/b.jpg", 256),
    ("/srv/img/a.jpg", 256),
    ("/srv/img/_partial.jpg", 256),
    ("/srv/img/.hidden.jpg", 256),
    ("/srv/img/empty.jpg", 0),
    ("/srv/img/café — 1.jpg", 256),
    ("/srv/img/tab\there.jpg", 256),
    ("/srv/img/quote\"d.jpg", 256),
    ("/srv/img/ﬁsh.jpg", 256),
    ("/srv/img/\U0001f600.jpg", 256),
    ("/srv/_dir/inside.jpg", 256),
    ("/srv/img/ends with space .jpg", 256),
]


def test_publish_requests_skips_hidden_and_empty_files(spark, work_dir):
    tables = f"{work_dir}/tables"
    _write_corpus(spark, tables, PATHS)
    rows = streams.publish_requests(spark, tables, start=7).collect()
    expected = _expected(PATHS, 7, visible_only=True)
    assert len(rows) == len(expected)
    assert {r.request_id: r.path for r in rows} == expected
    for r in rows:
        assert json.loads(r.value) == [r.request_id, r.path]
