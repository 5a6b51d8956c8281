"""URL-list requests: blank lines dropped, malformed lines set aside, valid ones numbered."""

from labelwatch.sources.urls import url_requests

LINES = [
    "https://img.example/a.jpg",
    "   ",
    "  HTTP://IMG.EXAMPLE/B.JPG  ",
    "htps//img.example/x.jpg",
    "https:///nohost.jpg",
    "file:///srv/images/a.jpg",
    "file://",
    "https://img.example/a.jpg",
    "http://10.0.0.7:8080/p?q=1",
]


def test_url_requests(spark):
    df = spark.createDataFrame([(i + 1, u) for i, u in enumerate(LINES)], "line_no bigint, url string")
    rows = [(r.line_no, r.url, r.request_id, r.error) for r in url_requests(df).orderBy("line_no").collect()]
    assert rows == [
        (1, "https://img.example/a.jpg", 1, None),
        (3, "HTTP://IMG.EXAMPLE/B.JPG", 2, None),
        (4, "htps//img.example/x.jpg", None, "bad_request"),
        (5, "https:///nohost.jpg", None, "bad_request"),
        (6, "file:///srv/images/a.jpg", 3, None),
        (7, "file://", None, "bad_request"),
        (8, "https://img.example/a.jpg", 4, None),
        (9, "http://10.0.0.7:8080/p?q=1", 5, None),
    ]
