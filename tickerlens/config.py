"""Where jobs keep intermediate and output tables.

Jobs that must cut lineage or stage a table write it below the shared folder
the cluster names in ``spark.checkpoint.dir``.  Every run takes a fresh,
uniquely named sub-folder, so concurrent or repeated runs never collide and
nothing needs to be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    The setting must name storage every executor can reach (HDFS, S3, a
    shared mount); a machine-local folder would lose data with its executor.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own
        # scratch folder serves, created once per session.
        import tempfile

        root = tempfile.mkdtemp(prefix="tickerlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "before running jobs that stage or export tables"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint()`` use the work root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_root(spark) + "/rdd-checkpoints")
