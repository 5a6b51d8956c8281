"""Models the scorer can run. A model is serialized bytes plus the name of a loader.

A loader turns the bytes into a function from an ``n x dim`` float32 matrix to an
``n x classes`` matrix of class probabilities (float64). Loaders run on executors,
once per Python worker and model (see ``operators.scoring``).

A model with ``input_dim=None`` decodes its input itself: its function gets a list of
the undecoded payloads, of any length. It raises an error for a payload it can't take.

Built-in loaders
----------------
``linear_softmax``  softmax(W x + b) with weights stored as an ``.npz`` archive;
                    covers multinomial logistic regression trained with Spark ML.
``onnx``            an ONNX graph run by onnxruntime (imported on the worker only).

Other loaders register with :func:`register_loader` or are named as
``"package.module:function"``.
"""

from __future__ import annotations

import hashlib
import importlib
import io
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark import cloudpickle

Predict = Callable[[np.ndarray], np.ndarray]
Loader = Callable[[bytes], Predict]

_LOADERS: dict[str, Loader] = {}


def register_loader(name: str, loader: Loader) -> None:
    _LOADERS[name] = loader


def resolve_loader(name: str | Loader) -> Loader:
    """A loader by registered name, ``"module:function"`` path, or the callable itself."""
    if callable(name):
        return name
    if name in _LOADERS:
        return _LOADERS[name]
    if ":" in name:
        module, func = name.split(":", 1)
        return getattr(importlib.import_module(module), func)
    raise KeyError(f"unknown model loader {name!r}")


@dataclass(frozen=True)
class ModelSpec:
    """Serialized model, its loader and the width of its input vectors (None: it takes
    the undecoded bytes)."""

    payload: bytes = field(repr=False)
    loader: str | Loader
    input_dim: int | None = 64

    @property
    def digest(self) -> str:
        """Tells models apart by their bytes, input width and the loader's own code, so
        that two loaders of one name never share a loaded model."""
        loader = cloudpickle.dumps(resolve_loader(self.loader))
        return hashlib.sha256(b"\0".join([loader, repr(self.input_dim).encode(), self.payload])).hexdigest()


def _softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def load_linear_softmax(payload: bytes) -> Predict:
    with np.load(io.BytesIO(payload)) as archive:
        weights = np.asarray(archive["weights"], dtype=np.float64)
        bias = np.asarray(archive["bias"], dtype=np.float64) if "bias" in archive else None

    def predict(x: np.ndarray) -> np.ndarray:
        z = x.astype(np.float64) @ weights.T
        if bias is not None:
            z = z + bias
        return _softmax(z)

    return predict


def load_onnx(payload: bytes) -> Predict:
    import onnxruntime as ort

    session = ort.InferenceSession(payload, providers=["CPUExecutionProvider"])
    input_name = session.get_inputs()[0].name

    def predict(x: np.ndarray) -> np.ndarray:
        out = session.run(None, {input_name: x.astype(np.float32)})[0]
        return np.asarray(out, dtype=np.float64)

    return predict


register_loader("linear_softmax", load_linear_softmax)
register_loader("onnx", load_onnx)


def linear_softmax_model(weights: np.ndarray, bias: np.ndarray | None = None) -> ModelSpec:
    """Package a ``classes x dim`` weight matrix (and optional bias) as a model."""
    buf = io.BytesIO()
    arrays = {"weights": np.asarray(weights, dtype=np.float64)}
    if bias is not None:
        arrays["bias"] = np.asarray(bias, dtype=np.float64)
    np.savez(buf, **arrays)
    return ModelSpec(buf.getvalue(), "linear_softmax", int(arrays["weights"].shape[1]))


def stand_in_weights(n_classes: int = 10, dim: int = 64) -> np.ndarray:
    """Weights of the stand-in classifier used when no trained model is supplied.

    ``W[c][j] = ((31 c + 17 j) mod 23 - 11) / 4`` with both indexes from 0: a fixed,
    reproducible linear model that any SQL engine can recompute.
    """
    c = np.arange(n_classes)[:, None]
    j = np.arange(dim)[None, :]
    return (((31 * c + 17 * j) % 23) - 11) / 4.0


def stand_in_model(n_classes: int = 10, dim: int = 64) -> ModelSpec:
    return linear_softmax_model(stand_in_weights(n_classes, dim))


def model_from_file(spark, path: str, loader: str | Loader, input_dim: int | None = 64) -> ModelSpec:
    """Read a serialized model once, on the driver, as the scoring stream does."""
    data = spark.read.format("binaryFile").load(path).select("content").head()
    if data is None:
        raise FileNotFoundError(path)
    return ModelSpec(bytes(data[0]), loader, input_dim)
