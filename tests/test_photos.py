"""Photo jobs and the JPEG decoder, against plain Python versions."""

import datetime as dt
from collections import defaultdict

import numpy as np
import onnxruntime
import pandas as pd
import pytest

from labelwatch.functions.jpeg import decode_grey
from labelwatch.plans import photos


def jpeg(levels: np.ndarray) -> bytes:
    """A JPEG with one flat grey level for each 8 x 8 block, for tests: every value is coded in a
    fixed number of bits, and no block has other waves."""
    segment = lambda kind, data: bytes([0xFF, kind]) + (len(data) + 2).to_bytes(2) + bytes(data)
    bits, before = "", 0
    for level in levels.reshape(-1).tolist():
        change, before = level - before, level
        size = abs(change).bit_length()
        bits += f"{size:04b}" + (f"{change if change > 0 else change + (1 << size) - 1:0{size}b}" if size else "") + "0"
    bits += "1" * (-len(bits) % 8)
    data = bytes(int(bits[n : n + 8], 2) for n in range(0, len(bits), 8)).replace(b"\xff", b"\xff\x00")
    height, width = 8 * levels.shape[0], 8 * levels.shape[1]
    return (
        b"\xff\xd8" + segment(0xDB, [0, *[8] * 64])
        + segment(0xC0, [8, *height.to_bytes(2), *width.to_bytes(2), 1, 1, 0x11, 0])
        + segment(0xC4, [0, 0, 0, 0, 12, *[0] * 12, *range(12)]) + segment(0xC4, [0x10, 1, *[0] * 15, 0])
        + segment(0xDA, [1, 1, 0, 0, 63, 0]) + data + b"\xff\xd9"
    )


def test_decoder_returns_the_encoded_levels():
    levels = np.random.default_rng(5).integers(-128, 128, (3, 5))
    assert (decode_grey(jpeg(levels)) == np.kron(levels + 128, np.ones((8, 8)))).all()


@pytest.mark.parametrize("content", [b"", b"\xff\xd8\xff", b"<html>", jpeg(np.zeros((8, 8), int))[:-2], jpeg(np.zeros((8, 8), int))[:60]])
def test_decoder_refuses_other_content(content):
    with pytest.raises(ValueError):
        decode_grey(content)


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def scored(tables):
    """Path -> time, label, prediction and score of each usable photo."""
    models = pd.read_parquet(f"{tables}/model_files.parquet").set_index("model_name")
    session, out = onnxruntime.InferenceSession(models.content["photo_classifier"]), {}
    table = pd.read_parquet(f"{tables}/photo_files.parquet")
    table["taken_ts"] = pd.to_datetime(table.taken_ts, utc=True).dt.tz_localize(None)
    for r in table.itertuples():
        try:
            pixels = decode_grey(r.content)
        except ValueError:
            continue
        if pixels.shape == (64, 64):
            probs = session.run(["softmax"], {"pixels": pixels[None]})[0][0]
            best = len(probs) - 1 - int(probs[::-1].argmax())
            out[r.path] = r.taken_ts, r.label, str(best), 100 * float(probs[best])
    return len(table), out


def test_one_prediction_for_each_photo(spark, tables, scored):
    n, want = scored
    rows = photos.score_jpeg_photos(spark, tables).collect()
    assert len(rows) == n and len({r.path for r in rows}) == n
    for r in rows:
        prediction, score = want[r.path][2:] if r.path in want else ("tf_error", 0.0)
        assert r.prediction == prediction and r.score == pytest.approx(score, rel=1e-5)


def test_accuracy_by_week(spark, tables, scored):
    groups = defaultdict(list)
    for taken, label, prediction, score in scored[1].values():
        if label is not None:
            groups[taken.date() - dt.timedelta(days=taken.weekday()), label].append((prediction == label, score))
    rows = photos.labelled_accuracy_by_week(spark, tables).collect()
    assert {(r.week_start, r.label): (r.n_photos, r.n_correct) for r in rows} == {k: (len(v), sum(c for c, _ in v)) for k, v in groups.items()}
    for r in rows:
        assert r.accuracy == r.n_correct / r.n_photos
        assert r.avg_confidence == pytest.approx(np.mean([s for _, s in groups[r.week_start, r.label]]), rel=1e-5)


def test_retrained_model_on_held_out_photos(spark, tables, scored):
    usable = {path: v for path, v in scored[1].items() if v[1] is not None}
    start = dt.datetime(2026, 3, 26)
    trained = pd.Series([v[1] for v in usable.values() if v[0] < start]).value_counts()
    result = photos.retrain_photo_classifier(spark, tables)
    rows = result.collect()
    assert {r.path: (r.label, r.deployed_prediction) for r in rows} == {p: v[1:3] for p, v in usable.items() if v[0] >= start}
    assert {r.prediction for r in rows} <= set(trained.index)
    known = [r for r in rows if trained.get(r.label, 0) >= 20]
    assert sum(r.prediction == r.label for r in known) >= 0.8 * len(known)
    summary = photos.held_out_accuracy(result).first()
    assert summary.n_photos == len(rows) and summary.accuracy == pytest.approx(np.mean([r.prediction == r.label for r in rows]))
