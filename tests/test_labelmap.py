"""Label-map parsing: fields in either order, padding, comments and blank lines."""

from labelwatch.sources.labelmap import label_enrich, parse_label_map, validate_label_map

LINES = [
    "# made-up label map for the test",
    "entry {",
    "  target_class: 2",
    '  target_class_string: "n0000002"',
    "}",
    "",
    "   # indented comment between entries",
    "entry {\r",
    '\ttarget_class_string: "n0000001"  ',
    "\ttarget_class: 1\r",
    "}",
    "entry {",
    "  target_class: 4",
    '  target_class_string: "n0000004"',
    "}",
]


def test_parse_and_validate(spark):
    lines = spark.createDataFrame([(i + 1, t) for i, t in enumerate(LINES)], "line_no bigint, line string")
    got = sorted(tuple(r) for r in parse_label_map(lines).collect())
    assert got == [(1, "n0000001"), (2, "n0000002"), (4, "n0000004")]
    check = validate_label_map(lines).first().asDict()
    assert check == {"n_entries": 3, "n_distinct_ids": 3, "min_id": 1, "max_id": 4, "n_missing_ids": 1,
                     "n_duplicate_ids": 0, "n_distinct_names": 3, "n_other_lines": 2}


def test_enrich_keeps_every_row(spark):
    lines = spark.createDataFrame([(i + 1, t) for i, t in enumerate(LINES)], "line_no bigint, line string")
    preds = spark.createDataFrame([("1",), ("0",), ("tf_error",), ("1",)], "prediction string")
    rows = sorted((r.prediction, r.label_name) for r in label_enrich(preds, parse_label_map(lines)).collect())
    assert rows == [("0", None), ("1", "n0000001"), ("1", "n0000001"), ("tf_error", None)]
