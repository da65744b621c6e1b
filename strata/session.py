"""Session defaults and the shared storage location of stored tables."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

LOCAL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "strata") -> SparkSession:
    """A local session with the settings the jobs are tuned for.

    On a cluster, use the cluster's session instead; the jobs only need
    ``spark.checkpoint.dir`` to name a shared folder.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in LOCAL_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a
    laptop), a fresh folder is made and set as the checkpoint directory.
    On a cluster without the setting this raises, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stored jobs")
    folder = tempfile.mkdtemp(prefix="strata-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def store_root(spark: SparkSession, source_dir: str) -> str:
    """Folder for the tables a job stores, one namespace per input folder.

    Jobs over different input folders never share stored tables, while
    reruns over the same input find and replace their own partitions.
    """
    source = os.path.abspath(source_dir) if "://" not in source_dir else source_dir
    tag = os.path.basename(source.rstrip("/")) or "root"
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
    return f"{checkpoint_dir(spark)}/strata/{tag}-{digest}"
