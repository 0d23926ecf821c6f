"""Session settings and shared-folder helpers.

Jobs that must cut lineage or stage results write into the folder the
cluster names in ``spark.checkpoint.dir``; this module only reads it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # The parsing stages generate long methods; the JVM does not compile a
    # method over 8000 bytes of bytecode, so such a stage is better run
    # without whole-stage fusion than interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(app_name: str = "headcount", master: str | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution on and UTC as the session time zone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be set (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``) to a folder every executor reaches;
    its absence is an error.  Only a local-mode session, where driver and
    executors share one machine, gets a private temporary folder when none
    is set.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # a Spark Connect session has only its configuration
        sc = None
    root = (sc.getCheckpointDir() if sc else None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc is None:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir to a folder every executor can reach")
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
                "to a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="headcount-checkpoints-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/headcount/{purpose}-{uuid.uuid4().hex[:12]}"


def stage(df, purpose: str):
    """Write ``df`` once to a new Parquet folder in the shared folder and read it back.

    Used where one result feeds several branches (so its work is not
    repeated per branch) and where a result must not change when the tables
    it was computed from are appended to.  It also cuts the lineage, so a
    lost executor never forces the upstream to be recomputed.
    """
    spark = df.sparkSession
    path = work_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
