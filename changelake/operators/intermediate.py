"""Writing intermediate tables, so that they are computed once and their size is known."""

from __future__ import annotations

from pyspark.sql import DataFrame

from changelake.session import run_dir
from changelake.sources.tables import write_paths

def materialize_all(frames: dict[str, DataFrame], prefix: str) -> dict[str, DataFrame]:
    """``materialize`` several frames, writing them as concurrent jobs."""
    paths = write_paths(frames, prefix)
    return {name: frames[name].sparkSession.read.parquet(path) for name, path in paths.items()}


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared work folder and read it back.

    Cuts the lineage so that several consumers reuse one computation, and the
    result survives the loss of the executors that computed it.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
