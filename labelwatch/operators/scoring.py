"""Scoring with a user-supplied model.

The model's bytes are broadcast once; each Python worker loads them once and keeps
the loaded model for every later task and micro-batch (keyed by a content hash).
Scoring runs in ``mapInArrow``: payloads arrive as Arrow batches and are decoded to a
float32 matrix without a per-row Python loop, and the model sees whole batches.

A payload that is not exactly ``dim`` finite little-endian float32 values (unless the
model decodes its input itself), or a row whose model call fails, becomes a ``tf_error`` row; the other rows of its batch are
still scored. If a vectorized call fails, the batch is retried row by row so that
only the bad rows fail. A model that cannot be loaded fails the job.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelwatch.functions.probabilities import TF_ERROR
from labelwatch.operators.models import ModelSpec, resolve_loader

# A model call gets at most this many rows, and rows of about this many bytes; only a single larger payload
# exceeds that. So a task needs memory for one Arrow batch and one call, however many images it scores.
DEFAULT_CALL_ROWS = 4096
CALL_BYTES = 16 << 20


@dataclass(frozen=True)
class ShippedModel:
    """A model broadcast to the executors, with a counter of worker-side loads."""

    payload: Broadcast
    loader: object
    digest: str
    input_dim: int | None
    loads: Accumulator

    def predictor(self):
        return _worker_model(self)


_SHIPPED: dict[tuple[str, str], ShippedModel] = {}
_WORKER_MODELS: dict[str, object] = {}


def ship_model(spark: SparkSession, spec: ModelSpec) -> ShippedModel:
    """Broadcast a model once per session (again only if its bytes change)."""
    from labelwatch.session import ship_package

    ship_package(spark)
    sc = spark.sparkContext
    key = (sc.applicationId, spec.digest)
    if key not in _SHIPPED:
        # Fail on the driver if the model cannot be loaded, before any task runs.
        # The loader itself is shipped, as names are registered on the driver only.
        loader = resolve_loader(spec.loader)
        loader(spec.payload)
        _SHIPPED[key] = ShippedModel(sc.broadcast(spec.payload), loader, spec.digest,
                                     spec.input_dim, sc.accumulator(0))
    return _SHIPPED[key]


def _worker_model(model: ShippedModel):
    predict = _WORKER_MODELS.get(model.digest)
    if predict is None:
        predict = model.loader(model.payload.value)
        _WORKER_MODELS[model.digest] = predict
        model.loads.add(1)
    return predict


def decode_vectors(content: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode a BINARY Arrow column of little-endian float32 payloads.

    Returns ``(ok, x)``: a mask of rows holding exactly ``dim`` finite values, and the
    ``ok.sum() x dim`` float32 matrix of those rows.
    """
    n = len(content)
    nbytes = dim * 4
    if n == 0:
        return np.zeros(0, dtype=bool), np.zeros((0, dim), dtype=np.float32)
    if isinstance(content, pa.ChunkedArray):
        content = content.combine_chunks()
    if pa.types.is_large_binary(content.type):
        offset_type = np.int64
    else:
        content = content.cast(pa.binary()) if not pa.types.is_binary(content.type) else content
        offset_type = np.int32
    lengths = pc.fill_null(pc.binary_length(content), -1).to_numpy(zero_copy_only=False)
    ok = lengths == nbytes
    if not ok.any():
        return ok, np.zeros((0, dim), dtype=np.float32)
    buffers = content.buffers()
    offsets = np.frombuffer(buffers[1], dtype=offset_type)[content.offset:content.offset + n + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8)
    starts = offsets[:-1][ok].astype(np.int64)
    raw = data[starts[:, None] + np.arange(nbytes)[None, :]]
    x = np.ascontiguousarray(raw).view("<f4").reshape(-1, dim)
    finite = np.isfinite(x).all(axis=1)
    if not finite.all():
        idx = np.flatnonzero(ok)
        ok[idx[~finite]] = False
        x = x[finite]
    return ok, x


def _predict_guarded(predict, x: np.ndarray | list[bytes], call_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities for ``x`` and a mask of rows that scored; failures are isolated.

    A row with fewer classes than the others failed as well.
    """
    parts: list[np.ndarray] = []
    for start in range(0, len(x), call_rows):
        chunk = x[start:start + call_rows]
        try:
            probs = np.asarray(predict(chunk), dtype=np.float64)
            if probs.ndim != 2 or len(probs) != len(chunk):
                raise ValueError("model returned a different number of rows")
            parts.append(probs)
        except Exception:
            for i in range(len(chunk)):
                try:
                    parts.append(np.asarray(predict(chunk[i:i + 1]), dtype=np.float64).reshape(1, -1))
                except Exception:
                    parts.append(np.zeros((1, 0)))
    width = max((p.shape[1] for p in parts), default=0)
    ok = np.repeat([p.shape[1] == width > 0 for p in parts], [len(p) for p in parts]).astype(bool)
    probs = np.vstack([p if p.shape[1] == width else np.zeros((len(p), width)) for p in parts]) if parts else np.zeros((0, 0))
    return probs, ok & np.isfinite(probs).all(axis=1)


def _top1(probs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class id and probability of the best class, ties to the higher id."""
    width = probs.shape[1]
    cls = width - 1 - np.argmax(probs[:, ::-1], axis=1)
    return cls, probs[np.arange(probs.shape[0]), cls]


def _score_batch(batch: pa.RecordBatch, model: ShippedModel, content_col: str, keep: list[str],
                 mode: str, call_rows: int) -> pa.RecordBatch:
    n = batch.num_rows
    content = batch.column(batch.schema.get_field_index(content_col))
    if model.input_dim is None:
        ok = content.is_valid().to_numpy(zero_copy_only=False).copy()
        x = [payload for payload in content.to_pylist() if payload is not None]
    else:
        ok, x = decode_vectors(content, model.input_dim)
    probs = np.zeros((0, 0))
    if len(x):
        probs, scored = _predict_guarded(model.predictor(), x, call_rows)
        idx = np.flatnonzero(ok)
        ok[idx[~scored]] = False
        probs = probs[scored]
    out = {name: batch.column(batch.schema.get_field_index(name)) for name in keep}
    error = pa.array(np.where(ok, None, TF_ERROR), type=pa.string())
    if mode == "probs":
        width = probs.shape[1] if probs.size else 0
        lengths = np.where(ok, width, 0)
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        values = pa.array(probs.reshape(-1), type=pa.float64())
        out["probs"] = pa.ListArray.from_arrays(pa.array(offsets), values, mask=pa.array(~ok))
        out["error"] = error
    else:
        prediction = np.full(n, TF_ERROR, dtype=object)
        score = np.zeros(n, dtype=np.float64)
        if probs.shape[0]:
            cls, best = _top1(probs)
            prediction[ok] = cls.astype(str)
            score[ok] = best * 100.0
        out["prediction"] = pa.array(prediction, type=pa.string())
        out["score"] = pa.array(score, type=pa.float64())
        out["error"] = error
    return pa.RecordBatch.from_pydict(out)


def _calls(batch: pa.RecordBatch, content_col: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into consecutive parts of about ``CALL_BYTES`` of payload."""
    sizes = pc.fill_null(pc.binary_length(batch.column(content_col)), 0).to_numpy(zero_copy_only=False)
    start = held = 0
    for row, size in enumerate(sizes.tolist()):
        if held and held + size > CALL_BYTES:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    yield batch.slice(start)


def _scorer(model: ShippedModel, content_col: str, keep: list[str], mode: str, call_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for part in _calls(batch, content_col):
                    yield _score_batch(part, model, content_col, keep, mode, call_rows)

    return run


_OUTPUTS = {"probs": ("probs", "error"), "top1": ("prediction", "score", "error")}


def _output_schema(df: DataFrame, content_col: str, mode: str) -> tuple[list[str], T.StructType]:
    """Input columns pass through, except the payload and any column the scorer
    writes (an incoming ``error`` is replaced by the scorer's own)."""
    dropped = {content_col, *_OUTPUTS[mode]}
    fields = [f for f in df.schema.fields if f.name not in dropped]
    keep = [f.name for f in fields]
    if mode == "probs":
        fields += [T.StructField("probs", T.ArrayType(T.DoubleType())), T.StructField("error", T.StringType())]
    else:
        fields += [T.StructField("prediction", T.StringType()), T.StructField("score", T.DoubleType()),
                   T.StructField("error", T.StringType())]
    return keep, T.StructType(fields)


def score_probabilities(df: DataFrame, model: ShippedModel, content_col: str = "content",
                        call_rows: int = DEFAULT_CALL_ROWS) -> DataFrame:
    """Add ``probs`` (null on failure) and ``error`` (``tf_error`` or null); drop the payload.

    Select only the needed columns and filter before calling: the Python stage is a
    barrier to predicate pushdown and column pruning.
    """
    keep, schema = _output_schema(df, content_col, "probs")
    return df.mapInArrow(_scorer(model, content_col, keep, "probs", call_rows), schema)


def score_top1(df: DataFrame, model: ShippedModel, content_col: str = "content",
               call_rows: int = DEFAULT_CALL_ROWS) -> DataFrame:
    """Add ``prediction`` (class id as text, or ``tf_error``), ``score`` (100 x p, 0 on
    failure) and ``error``; the probability vector never leaves the Python stage."""
    keep, schema = _output_schema(df, content_col, "top1")
    return df.mapInArrow(_scorer(model, content_col, keep, "top1", call_rows), schema)


def partition_inference(files: DataFrame, model: ShippedModel) -> DataFrame:
    """Score every file: ``path``, ``probs`` (null for a bad file), ``error``."""
    return score_probabilities(files.select("path", "content"), model)


# Result type of the record-level scoring function.
RECORD_RESULT = T.StructType([T.StructField("prediction", T.StringType()),
                              T.StructField("score", T.DoubleType())])


def record_scorer(model: ShippedModel):
    """A column function scoring one payload per row: ``struct(prediction, score)``.

    It is a pandas UDF, so Spark still hands it Arrow batches, but each row's result
    depends only on that row and it can be used in ``select`` or SQL.
    """
    @F.pandas_udf(RECORD_RESULT)
    def score_image(content: pd.Series) -> pd.DataFrame:
        batch = pa.RecordBatch.from_pydict({"content": pa.array(content, type=pa.binary())})
        scored = _score_batch(batch, model, "content", [], "top1", DEFAULT_CALL_ROWS)
        return pd.DataFrame({"prediction": scored.column(0).to_pandas(),
                             "score": scored.column(1).to_pandas()})

    return score_image


def register_record_scorer(spark: SparkSession, model: ShippedModel, name: str = "score_image"):
    """Register the record scorer as a SQL function, e.g. ``SELECT score_image(content)``."""
    fn = record_scorer(model)
    spark.udf.register(name, fn)
    return fn
