"""Session-level helpers: the shared work folder, session settings and code shipping."""

from __future__ import annotations

import hashlib
import io
import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs rely on. Timestamps are read and bucketed in UTC; AQE re-plans
# joins and coalesces shuffle partitions at run time from measured sizes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Pin the runtime settings every job assumes (UTC time zone, AQE)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints, the statistics store and staged topics live below it. When
    the setting is absent on a local master (tests, a laptop), a fresh folder is
    made and registered; on a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running labelwatch jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="labelwatch-"))
    return sc.getCheckpointDir()


@contextmanager
def without_old_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each action as soon as it ends.

    Otherwise they stay until the JVM of the driver happens to collect garbage, so a job of many steps fills
    the executors' disks with files that nothing reads again. Meant for steps that end in a checkpoint.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def _package_zip() -> bytes:
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            if "__pycache__" in root:
                continue
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Make the ``labelwatch`` package importable on executors, once per session.

    Python workers on other hosts would not find the package otherwise. The zip is
    written next to the driver on a local master, and to the shared checkpoint
    folder on a cluster, then handed to ``addPyFile``.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    data = _package_zip()
    name = f"labelwatch-{hashlib.sha256(data).hexdigest()[:16]}.zip"
    if sc.master.startswith("local"):
        path = os.path.join(tempfile.mkdtemp(prefix="labelwatch-code-"), name)
        with open(path, "wb") as fh:
            fh.write(data)
    else:
        from labelwatch.sinks import fs

        path = f"{checkpoint_root(spark).rstrip('/')}/code/{name}"
        fs.write_bytes(spark, path, data)
    sc.addPyFile(path)
    _SHIPPED.add(key)
