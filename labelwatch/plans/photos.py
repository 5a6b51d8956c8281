"""Jobs on camera photos: score their JPEG bytes, check the model against people's labels
and retrain it."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwatch.functions.jpeg import decode_grey
from labelwatch.functions.probabilities import TF_ERROR
from labelwatch.operators.models import ModelSpec, model_from_file
from labelwatch.operators.scoring import score_top1, ship_model
from labelwatch.operators.training import train_softmax_classifier
from labelwatch.plans import load
from labelwatch.session import new_work_dir, ship_package
from labelwatch.sinks import fs

#: Height and width of the photos that the models take.
SHAPE = (64, 64)
#: Photos from this time on are held out when a new model is trained.
HELD_OUT_FROM = "2026-03-26 00:00:00"


def photo_pixels(content: bytes) -> np.ndarray:
    """Grey levels of a photo; ValueError unless it is a complete greyscale JPEG of the right size."""
    pixels = decode_grey(content)
    if pixels.shape != SHAPE:
        raise ValueError(f"the image has {pixels.shape} pixels")
    return pixels


def load_photo_onnx(payload: bytes) -> Callable[[list[bytes]], np.ndarray]:
    """Loader of ONNX models whose input is the grey levels of whole photos."""
    import onnxruntime

    session = onnxruntime.InferenceSession(payload, providers=["CPUExecutionProvider"])
    name = session.get_inputs()[0].name
    return lambda photos: session.run(None, {name: np.stack([photo_pixels(p) for p in photos])})[0]


def photo_features(content: bytes) -> np.ndarray:
    """Mean brightness, 0 to 1, of each 8 x 8 block of a photo."""
    return photo_pixels(content).reshape(8, 8, 8, 8).mean(axis=(1, 3)).reshape(-1) / 255


def load_photo_softmax(payload: bytes) -> Callable[[list[bytes]], np.ndarray]:
    """Loader of linear models that were trained on :func:`photo_features`."""
    from labelwatch.operators.models import load_linear_softmax

    predict = load_linear_softmax(payload)
    return lambda photos: predict(np.stack([photo_features(p) for p in photos]))


def deployed_model(spark: SparkSession, tables_dir: str, name: str = "photo_classifier") -> ModelSpec:
    """The photo model of ``model_files``; its bytes are read once, on the driver."""
    row = load(spark, tables_dir, "model_files").where(F.col("model_name") == name).select("content").first()
    if row is None:
        raise LookupError(f"no model {name!r} in model_files")
    return ModelSpec(bytes(row[0]), load_photo_onnx, None)


def score_jpeg_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand the undecoded bytes of every photo to the deployed model: one prediction per photo.

    Photos that the model can't take (empty, cut off, another size) are ``tf_error`` with score 0.
    """
    photos = load(spark, tables_dir, "photo_files").select("path", "content")
    return score_top1(photos, ship_model(spark, deployed_model(spark, tables_dir))).select("path", "prediction", "score")


def labelled_accuracy_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week and human label: how often the deployed model agrees, and how confident it is.

    Photos without a label and those that the model can't take are left out.
    """
    photos = load(spark, tables_dir, "photo_files").where(F.col("label").isNotNull()).select("taken_ts", "label", "content")
    scored = score_top1(photos, ship_model(spark, deployed_model(spark, tables_dir))).where(F.col("prediction") != TF_ERROR)
    correct = F.count_if(F.col("prediction") == F.col("label"))
    return scored.groupBy(F.to_date(F.date_trunc("week", "taken_ts")).alias("week_start"), "label").agg(
        F.count("*").alias("n_photos"), correct.alias("n_correct"), (correct / F.count("*")).alias("accuracy"),
        F.avg("score").alias("avg_confidence"))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, features = [], []
        for n, content in enumerate(batch.column("content").to_pylist()):
            try:
                features.append(photo_features(content or b""))
                kept.append(n)
            except ValueError:
                pass
        yield pa.RecordBatch.from_arrays(
            [batch.column("label").take(pa.array(kept, pa.int64())), pa.array(features, pa.list_(pa.float64()))], ["label", "features"])


def train_photo_model(photos: DataFrame) -> tuple[ModelSpec, list[str]]:
    """Train a classifier on labelled photos (``label``, ``content``); unusable photos are left out.

    Returns the model and the label of each of its class ids. Labels that no photo has can't be
    predicted. Only the labels and the fitted weights reach the driver.
    """
    ship_package(photos.sparkSession)
    examples = photos.where(F.col("label").isNotNull()).select("label", "content").mapInArrow(
        _features, "label string, features array<double>").persist()
    labels = [r[0] for r in examples.select("label").distinct().orderBy("label").collect()]
    ids = photos.sparkSession.createDataFrame(list(enumerate(labels)), "class_id int, label string")
    fitted = train_softmax_classifier(examples.join(ids, "label"), "features", "class_id", reg_param=0.03)
    examples.unpersist()
    return ModelSpec(fitted.payload, load_photo_softmax, None), labels


def retrain_photo_classifier(spark: SparkSession, tables_dir: str, held_out_from: str = HELD_OUT_FROM) -> DataFrame:
    """Retrain on labelled photos taken before ``held_out_from`` and let both models label the later ones.

    The new model is stored under the checkpoint folder and loaded from there, as a scoring job
    would. :func:`held_out_accuracy` sums the result up.
    """
    photos = load(spark, tables_dir, "photo_files").where(F.col("label").isNotNull()).select("path", "taken_ts", "label", "content")
    later = F.col("taken_ts") >= F.lit(held_out_from).cast("timestamp")
    model, labels = train_photo_model(photos.where(~later))
    path = f"{new_work_dir(spark, 'photo-model')}/weights.npz"
    fs.write_bytes(spark, path, model.payload)
    retrained = ship_model(spark, model_from_file(spark, path, load_photo_softmax, None))

    held_out = photos.where(later).select("path", "label", "content", F.col("content").alias("photo"))
    deployed = score_top1(held_out, ship_model(spark, deployed_model(spark, tables_dir))).where(
        F.col("prediction") != TF_ERROR).select("path", "label", "photo", F.col("prediction").alias("deployed_prediction"))
    names = F.array(*[F.lit(label) for label in labels])
    return score_top1(deployed, retrained, "photo").select(
        "path", "label", F.get(names, F.col("prediction").cast("int")).alias("prediction"), "deployed_prediction")


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """One row: how many held-out photos there are, and the share that each model labels as people do."""
    share = lambda column: F.avg((F.col(column) == F.col("label")).cast("double"))
    return predictions.agg(F.count("*").alias("n_photos"), share("prediction").alias("accuracy"), share("deployed_prediction").alias("deployed_accuracy"))
