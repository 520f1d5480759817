"""Session settings the operators rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Images may repeat a field name; the last occurrence wins, as in most JSON readers.
JSON_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings that image parsing depends on."""
    for key, value in JSON_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables and checkpoints live there so that every executor can
    read them back after a node is lost.  A cluster must have that setting; a
    session on one machine may leave it out and uses a folder in its catalog
    warehouse (``spark.sql.warehouse.dir``).
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_changelake_work"
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run of one dataset."""
    return f"{shared_dir(spark)}/changelake/{name}/run-{uuid.uuid4().hex}"
