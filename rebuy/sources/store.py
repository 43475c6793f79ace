"""Where jobs put their outputs when the caller names no destination.

Outputs and lineage cuts go to the shared folder the cluster configures in
``spark.checkpoint.dir``, so they survive the loss of any executor. No
machine-local folder is ever chosen here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job outputs and lineage cuts.

    ``spark.checkpoint.dir`` when the session sets it (or a checkpoint folder
    was set on the context). A local session, whose one machine is the cluster,
    may do without and uses a ``_rebuy`` folder inside its table warehouse.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_rebuy"
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the shared folder and return it."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def output_path(spark: SparkSession, name: str, base: str | None = None) -> str:
    """Path of the output table ``name`` under ``base`` or the shared folder."""
    root = base.rstrip("/") if base else f"{shared_dir(spark)}/rebuy"
    return f"{root}/{name}"


def run_path(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A fresh, run-specific staging path for ``name``."""
    return output_path(spark, f"_runs/{name}-{uuid.uuid4().hex}", base)
