"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import io
import pathlib
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "vintagebook") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. A local-mode session
    without one gets a fresh private folder (set as its checkpoint folder),
    so that jobs also run in tests; elsewhere the setting is required.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or _LOCAL_DIRS.get(sc.applicationId)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="run-")
        _LOCAL_DIRS[sc.applicationId] = path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


_LOCAL_DIRS: dict[str, str] = {}


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one job run."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Jobs that run Python on executors call this; it zips the package in
    memory, writes the archive to the shared folder through Spark's own file
    system layer (so any store Spark can reach will do) and registers it.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package = pathlib.Path(__file__).resolve().parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent).as_posix())
    target = sc._jvm.org.apache.hadoop.fs.Path(fresh_dir(spark, "pyfiles"), f"{package.name}.zip")
    stream = target.getFileSystem(sc._jsc.hadoopConfiguration()).create(target)
    try:
        stream.write(bytearray(archive.getvalue()))
    finally:
        stream.close()
    sc.addPyFile(target.toString())
    _SHIPPED.add(key)
