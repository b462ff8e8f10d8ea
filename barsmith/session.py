"""Session settings the jobs rely on, and the shared work folder they write layers into.

Bar times are handled as UTC wall-clock values. Expressions in ``barsmith.functions.time`` are
written so they do not depend on the session time zone, but the session is pinned to UTC as well
so that anything a user adds (``show``, ``date_format`` on instants, SQL literals) agrees.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes. AQE re-plans shuffles at run time (coalescing small partitions,
# splitting skewed ones, turning joins with a small measured side into broadcasts).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_SETTINGS` to a running session and return it."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def get_session(master: str | None = None, app_name: str = "barsmith", **conf: str) -> SparkSession:
    """Build (or reuse) a session with the job settings applied.

    ``master`` is only set when given, so a cluster submission keeps its own master.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return configure_session(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local-mode session started without one (a laptop, a test) gets a fresh temporary folder,
    which is then set as the checkpoint folder so that ``DataFrame.checkpoint`` works as well. On
    a cluster a machine-local folder would not survive a lost executor, so the setting is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster (HDFS, object store)")
    local = tempfile.mkdtemp(prefix="barsmith-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has somewhere reliable to write (see :func:`checkpoint_root`)."""
    checkpoint_root(spark)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job.

    Layers written by the ``(spark, tables_dir)`` query functions live here; each call gets its
    own folder, so concurrent or repeated runs never see each other's files.
    """
    return f"{checkpoint_root(spark)}/barsmith/{name}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet into a work folder and read it back.

    For results that later steps read more than once: they are computed once, and a lost executor
    does not repeat the steps before them.
    """
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of landed tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
