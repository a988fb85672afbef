"""Session helpers: a configured local session and per-job work folders.

Jobs that write (stores, checkpoints, quarantine) keep their files under the
shared folder the cluster names in ``spark.checkpoint.dir``. Each run takes a
fresh sub-folder, so reruns never see an earlier run's state unless they are
given its folder on purpose.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app: str = "orderflux", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with AQE, UTC session time and the UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be set (``spark.checkpoint.dir``); a local-mode
    session without one gets a new temporary folder, since its only executor is
    this machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderflux-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def job_workspace(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/orderflux/{job}/{uuid.uuid4().hex}"
