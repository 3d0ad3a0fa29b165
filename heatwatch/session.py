"""Session settings and the shared working folder of a run."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job makes in its session: event-time windows are defined in UTC, and
# the JVM never compiles a method of more than 8000 bytes, so steps with longer generated code run faster without it.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Settings the jobs rely on: those above, adaptive execution with skew
# handling, and no web UI.
RECOMMENDED_CONF = {
    **JOB_CONF,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "heatwatch", conf: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``.  A local run or a test that
    has none gets a fresh local folder; on a cluster that is an error, since
    executors do not see each other's folders.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="heatwatch-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder, for one table written by one run."""
    root = checkpoint_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Free the shuffle files of each query built and run inside as soon as it ends.

    For steps whose result is kept elsewhere, so that a job of many steps
    needs disk for one of them at a time.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where a result feeds several later steps, so that it is neither
    recomputed nor re-planned for each of them, and where a lost executor
    should not force recomputation from the raw input.
    """
    checkpoint_root(df.sparkSession)
    with freed_shuffles(df.sparkSession):
        return df.select("*").checkpoint(eager=True)


def prepare(spark: SparkSession) -> None:
    """Make the settings of ``JOB_CONF`` in a session that may have been built without them."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
