"""Session settings the operators rely on, and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# SQL settings whose values change results: event times are UTC instants and
# a repeated JSON key keeps its last value.
REQUIRED_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that only affect speed; applied when the session has none.
DEFAULT_TUNING = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Stored tables repeat the same texts and long ids; this halves what is written.
COMPRESSION = "zstd"

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SHIPPED: set[str] = set()
_RUN_DIRS: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    The stateful and Arrow-batched steps run Python code on executors; the
    package is zipped once per application and handed to Spark, which
    distributes it with the tasks.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="cardpulse-pkg-"), "cardpulse.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the monitoring operators depend on."""
    ship_package(spark)
    for key, value in REQUIRED_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in DEFAULT_TUNING.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints and materialised intermediate tables go below it,
    so they survive the loss of any executor. A local-mode session without
    one gets a folder of its own (every task runs on this machine); on a
    cluster the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor and the driver share"
            )
        path = tempfile.mkdtemp(prefix="cardpulse-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once into a Parquet table below the shared checkpoint
    folder and continue from there.

    Later uses read the stored columns they need instead of recomputing the
    lineage, and a lost executor cannot force a recomputation past it. (A
    reliable ``checkpoint()`` of an unpersisted Dataset would compute it
    twice: once for the action, once more to write the files.)
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    store(df, path)
    return spark.read.parquet(path)


def store(df: DataFrame, path: str, folders_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as Parquet, in folders by some columns if any are given, and
    free the shuffle files of that job at once.

    The stored table replaces them. Spark would otherwise keep them until the
    JVM driver collects garbage, so that a chain of jobs holds the shuffles of
    all of them on disk.
    """
    spark = df.sparkSession
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.partitionBy(*folders_by).parquet(path, compression=COMPRESSION)
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one job run."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _RUN_DIRS.add(path)
    return path


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``new_run_dir`` named in this process."""
    if path not in _RUN_DIRS:
        raise ValueError(f"{path} was not made by this run")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _RUN_DIRS.discard(path)


@contextmanager
def passing_run_dirs(spark: SparkSession) -> Iterator[None]:
    """Delete the folders made inside the block when it ends.

    Write results out before that: DataFrames that read a stored stage can't
    be computed afterwards.
    """
    before = set(_RUN_DIRS)
    try:
        yield
    finally:
        for path in _RUN_DIRS - before:
            remove_run_dir(spark, path)
