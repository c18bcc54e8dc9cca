"""Session settings and the shared work folder.

Jobs that persist results (report tables, grid snapshots, backfills, stream
state) write below the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared by all executors, so a lost executor never takes a
committed result with it. Nothing is written to a machine-local folder.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

from pyspark.sql import SparkSession

from . import __version__

# Settings every job relies on: adaptive execution (coalescing and skew-join
# splitting at run time), UTC for day boundaries, and no web UI.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "paygrid",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    if session.sparkContext.master.startswith("local"):
        share_package(session)
    return session


def share_package(spark: SparkSession) -> None:
    """Let Python workers on this machine import paygrid from where the caller did.

    On a cluster the package is installed or shipped with the job instead.
    """
    folder = str(Path(__file__).resolve().parent.parent)
    known = spark.sparkContext.environment.get("PYTHONPATH")
    spark.sparkContext.environment["PYTHONPATH"] = f"{folder}:{known}" if known else folder


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: results written anywhere else could
    land on one machine's disk and vanish with it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; paygrid needs a shared folder "
            "for persisted results and checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, *key: object) -> str:
    """A stable folder for one job and one set of inputs.

    The same job over the same inputs and parameters, by the same library
    version, maps to the same folder, which is what lets a stopped run resume
    and a rerun find its output.
    """
    parts = (__version__, *key)
    digest = hashlib.sha1("\x1f".join(str(k) for k in parts).encode()).hexdigest()[:16]
    return f"{work_root(spark)}/paygrid/{job}/{digest}"
