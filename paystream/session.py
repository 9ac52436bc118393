"""Session settings the library relies on and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# JSON objects with a repeated key keep the last value instead of failing to parse.
_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the message parser depends on."""
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    Jobs that write tables or streaming progress put them below this folder,
    which a cluster points at shared storage so that lost executors and a
    restarted driver still find them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs that write"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/paystream/{name}-{uuid.uuid4().hex[:12]}"
