"""Spark session settings and the shared work folder.

Jobs that deliver batches write their receipts, staged rows and ledgers under a
run folder inside the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so that every executor and a restarted driver see
the same files. A local session without that setting gets a fresh folder under
the system temp directory; a cluster session without it is refused, because a
machine-local folder is not visible to the other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Settings every session of this library should run with: UTC times, adaptive
# execution for runtime re-planning (partition coalescing, skew-join splitting,
# broadcast conversion on measured sizes) and Arrow for the Python boundary.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "intervalflow", **settings) -> SparkSession:
    """Create or reuse a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **settings}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime-settable SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. Only a local session may
    fall back to a folder of its own, and it records that folder as the
    session's checkpoint folder so later calls agree.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf_root = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_root:
        sc.setCheckpointDir(conf_root)
        return conf_root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local_root = tempfile.mkdtemp(prefix="intervalflow-")
    sc.setCheckpointDir(local_root)
    return sc.getCheckpointDir().rstrip("/")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Processors run inside ``mapInPandas`` on the executors, whose Python
    workers import this package. When the checkpoint folder is on the local
    file system (a local session), the package is zipped there once per
    application and added with ``addPyFile``; on a cluster it is expected to be
    shipped with the application (``--py-files`` or an installed wheel).
    """
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = checkpoint_root(spark)
    local_root = root.removeprefix("file:")
    if "://" in local_root or not os.path.isdir(local_root):
        _SHIPPED.add(sc.applicationId)
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(local_root, f"intervalflow-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def stored_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths in any store that Spark reads that match a pattern, in order."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(str(status.getPath()) for status in found or [])


def write_new_file(spark: SparkSession, name: str, text: str) -> bool:
    """Write a small file in any store that Spark writes, unless it exists; False if it does."""
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    try:
        out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, False)
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    out.write(bytearray(text.encode()))
    out.close()
    return True


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder name under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    path = f"{root}/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
