"""Request decoding, quarantine reasons and encoding."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from labelwatch.functions.messages import decode_requests, encode_request, quarantine_reasons

CASES = [
    # value, request_id, path, reason
    (b'[1, "/a.jpg"]', 1, "/a.jpg", None),
    (b'[4, "/c", 9]', 4, "/c", None),
    (b'["x", "/b"]', None, "/b", None),
    (b'[1.5, "/f"]', None, "/f", None),
    (b'  [7, "/pad.jpg"] \n', 7, "/pad.jpg", None),
    (b'[8, "/caf\\u00e9.jpg"]', 8, "/café.jpg", None),
    ('[9, "/café.jpg"]'.encode(), 9, "/café.jpg", None),
    (b'[10, "/q \\"x\\"\\t.jpg"]', 10, '/q "x"\t.jpg', None),
    (b'[11, "/a", {"k": 1, "k": 2}]', 11, "/a", None),
    (b'[1, "/a"] junk', None, None, "invalid_json"),
    (b'[1, "/a"][2, "/b"]', None, None, "invalid_json"),
    (b'[1, "/a"], [2, "/b"]', None, None, "invalid_json"),
    (b'[1, "/a"]]', None, None, "invalid_json"),
    (b'[1, "/a"]}', None, None, "invalid_json"),
    (b"  ", None, None, "invalid_json"),
    (b"null", None, None, "not_array"),
    (b"[2]", None, None, "short_array"),
    (b"[3, null]", None, None, "bad_path"),
    (b"[3, 5]", None, None, "bad_path"),
    (b"oops", None, None, "invalid_json"),
    (b'{"a": 1}', None, None, "not_array"),
    (b"", None, None, "empty"),
    (None, None, None, "empty"),
    (b'\xff\xfe[1, "/x"]', None, None, "invalid_utf8"),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(i, c[0]) for i, c in enumerate(CASES)]
    df = spark.createDataFrame(rows, "msg_offset bigint, value binary")
    out = {r.msg_offset: r for r in decode_requests(df).collect()}
    reasons = {r.msg_offset: r.reason for r in quarantine_reasons(df, keep=("msg_offset",)).collect()}
    return out, reasons


@pytest.mark.parametrize("i", range(len(CASES)))
def test_decode_cases(decoded, i):
    out, reasons = decoded
    _, request_id, path, reason = CASES[i]
    row = out[i]
    assert (row.request_id, row.path) == (request_id, path)
    assert row.error == ("bad_request" if reason else None)
    assert reasons.get(i) == reason


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=2**62), st.text(min_size=0, max_size=40)),
                min_size=1, max_size=20))
def test_encode_then_decode_round_trips(spark, requests):
    df = spark.createDataFrame([(i, rid, p) for i, (rid, p) in enumerate(requests)],
                               "msg_offset bigint, request_id bigint, path string")
    encoded = df.select("msg_offset", encode_request(F.col("request_id"), F.col("path")).alias("value"))
    back = {r.msg_offset: (r.request_id, r.path) for r in decode_requests(encoded).collect()}
    assert back == {i: req for i, req in enumerate(requests)}
