"""Where jobs write their tables: a fresh folder under the shared checkpoint dir."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Tables a job writes must be visible to every executor and survive the loss
    of any of them, so they go to the cluster's shared checkpoint folder,
    never to a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, DBFS, ...) before running jobs that write tables"
        )
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, for one run of ``job``."""
    return f"{shared_root(spark)}/paysight/{job}/{uuid.uuid4().hex}"
