"""Session settings and shared scratch locations.

Jobs that write (sinks, quarantines, streaming state) put their files under
the folder the cluster names in ``spark.checkpoint.dir``.  On a cluster a
missing setting is an error; only a local-mode session falls back to a
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# shuffles at run time, splits skewed join partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "corate", conf: dict | None = None) -> SparkSession:
    """Return a session with the recommended settings (used by the command line)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``).

    Only a local-mode session without the setting gets a folder of its own
    (a fresh temporary folder, also set as the checkpoint directory); on a
    cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write need a shared folder for their output")
        root = tempfile.mkdtemp(prefix="corate-checkpoints-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/corate/{name}/{uuid.uuid4().hex}"


def stage(spark: SparkSession, df, name: str):
    """Write ``df`` once as parquet under the checkpoint root and return it read back.

    Used where a job reads the same derived table in several branches: each
    branch then scans the staged files instead of recomputing (and reshuffling)
    the derivation, and the lineage is cut, so a lost executor only re-reads files.
    """
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
