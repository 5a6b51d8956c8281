"""Jobs on trained models and on raw inputs, against plain Python versions."""

import datetime as dt
import json

import numpy as np
import onnxruntime
import pandas as pd
import pytest

from labelwatch.plans import models, reports


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/odd"


def _vectors(tables):
    files = pd.read_parquet(f"{tables}/image_files.parquet")
    out = {}
    for path, content in zip(files.path, files.content):
        x = np.frombuffer(content, "<f4") if len(content) == 256 else np.array([np.nan], "<f4")
        if np.isfinite(x).all():
            out[path] = x
    return out, len(files)


def _scores(tables, name, vectors):
    stored = pd.read_parquet(f"{tables}/model_files.parquet").set_index("model_name")
    session = onnxruntime.InferenceSession(stored.content[name])
    probs = session.run(["softmax"], {"features": np.stack(list(vectors.values()))})[0]
    best = probs.shape[1] - 1 - probs[:, ::-1].argmax(axis=1)
    return {p: (str(b), 100 * row[b]) for p, b, row in zip(vectors, best, probs)}


def _requested(tables):
    for ts, value in pd.read_parquet(f"{tables}/request_messages.parquet")[["msg_ts", "value"]].itertuples(index=False):
        try:
            message = json.loads(value.decode())
        except (AttributeError, ValueError):
            continue
        if isinstance(message, list) and len(message) > 1 and isinstance(message[1], str):
            yield ts, message[1]


def test_onnx_scoring(spark, tables):
    vectors, n = _vectors(tables)
    want = _scores(tables, "classifier_current", vectors)
    rows = models.onnx_model_scoring(spark, tables).collect()
    assert len(rows) == n
    for r in rows:
        label, score = want.get(r.path, ("tf_error", 0.0))
        assert r.prediction == label and r.score == pytest.approx(score)


def test_candidate_comparison(spark, tables):
    vectors, _ = _vectors(tables)
    now, new = (_scores(tables, f"classifier_{x}", vectors) for x in ("current", "candidate"))
    sent = pd.DataFrame([(*now[p], *new[p]) for _, p in _requested(tables) if p in vectors], columns=["a", "x", "b", "y"])
    want = {k: (len(g), (g.a != g.b).sum(), g.x.mean(), g.y.mean()) for k, g in sent.groupby("a")}
    rows = models.candidate_model_comparison(spark, tables).collect()
    assert {r.prediction: (r.n_requests, r.n_changed) for r in rows} == {k: v[:2] for k, v in want.items()}
    for r in rows:
        assert (r.current_confidence, r.candidate_confidence) == pytest.approx(want[r.prediction][2:])


def test_input_feature_drift(spark, tables):
    vectors, _ = _vectors(tables)
    corpus = np.stack(list(vectors.values())).astype(float)
    days = {}
    for ts, path in _requested(tables):
        if path in vectors:
            days.setdefault(ts.date(), []).append(vectors[path])
    rows = models.input_feature_drift(spark, tables).collect()
    assert len(rows) == 64 * len(days)
    for r in rows:
        mean = np.stack(days[r.day]).astype(float)[:, r.feature].mean()
        assert r.n_requests == len(days[r.day]) and r.mean_value == pytest.approx(mean)
        assert r["shift"] == pytest.approx((mean - corpus[:, r.feature].mean()) / corpus[:, r.feature].std())


def test_pending_requests(spark, tables):
    log = pd.read_parquet(f"{tables}/prediction_history.parquet")
    for column in ("request_ts", "scored_ts"):
        log[column] = pd.to_datetime(log[column], utc=True).dt.tz_localize(None)
    named = log[log.request_id.notna()].groupby("request_id").agg({"request_ts": "min", "scored_ts": "min"})
    nameless = log[log.request_id.isna()].drop_duplicates()[["request_ts", "scored_ts"]]
    both = pd.concat([named, nameless])
    made, scored = both.request_ts.to_numpy(), both.scored_ts.to_numpy()
    minutes = pd.date_range(both.request_ts.min().ceil("min"), both.scored_ts.max().floor("min"), freq="min")
    rows = {r.minute: r for r in reports.pending_requests_by_minute(spark, tables).collect()}
    assert len(rows) == len(minutes)
    for m in minutes[:: max(1, len(minutes) // 3000)]:
        waiting = made[(made <= m.to_datetime64()) & (scored > m.to_datetime64())]
        row = rows[m.to_pydatetime()]
        assert row.n_pending == len(waiting)
        oldest = (m - pd.Timestamp(waiting.min())) / dt.timedelta(seconds=1) if len(waiting) else None
        assert row.oldest_wait_s == (pytest.approx(oldest) if len(waiting) else None)
