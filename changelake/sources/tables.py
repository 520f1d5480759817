"""Writing layer tables: fresh folders, catalog tables repointed after success.

A table is never overwritten in place.  Every run writes a new folder under
the shared work folder and only then repoints the catalog table at it, so a
failed run leaves the previous version readable, and a dimension can be read
and rewritten in one job without deleting its own input.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from changelake.session import run_dir


def write_fresh(
    df: DataFrame, name: str, partition_by: list[str] | None = None, row_group_bytes: int | None = None
) -> DataFrame:
    """Write ``df`` to a new folder for dataset ``name`` and return it read back.

    A task holds a whole row group in memory; ``row_group_bytes`` makes those of long texts smaller.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if row_group_bytes:
        writer = writer.option("parquet.block.size", row_group_bytes)
    writer.parquet(path)
    return spark.read.parquet(path)


def folder_of(df: DataFrame) -> str:
    """The folder that a written dataset was read back from."""
    return df.inputFiles()[0].rsplit("/", 1)[0]


def exists(spark: SparkSession, path: str) -> bool:
    """True when there is a file or folder at ``path``."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet dataset, or a typed empty frame while it does not exist."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_path(df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
    """Like ``write_fresh`` but return the folder written."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_paths(frames: dict[str, DataFrame], prefix: str) -> dict[str, str]:
    """Write several independent datasets to fresh folders as concurrent Spark jobs.

    Each write is its own job; submitting them together lets the scheduler
    fill idle executors while another job waits on a shuffle.  Returns the
    folders once every write has finished; any failure is raised.
    """
    if not frames:
        return {}
    with ThreadPoolExecutor(max_workers=min(8, len(frames))) as pool:
        futures = {name: pool.submit(write_path, df, f"{prefix}/{name}") for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def at_once(jobs: list[Callable[[], None]]) -> None:
    """Run independent Spark jobs concurrently, so that one with few tasks leaves no executor idle; any failure is raised."""
    with ThreadPoolExecutor(max_workers=min(8, len(jobs))) as pool:
        for job in [pool.submit(job) for job in jobs]:
            job.result()


def read_or_empty(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """A catalog table, or a typed empty frame on a first run."""
    if spark.catalog.tableExists(table):
        return spark.table(table)
    return spark.createDataFrame([], schema)


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _listing(spark: SparkSession, path: str) -> list:
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return list(location.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(location))


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a catalog database at ``location`` unless it exists."""
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quote(location)}")


def register(
    spark: SparkSession,
    table: str,
    path: str,
    comment: str,
    properties: dict[str, str],
) -> None:
    """Create ``table`` over ``path``, or repoint it there if it exists.

    The columns and partitions are those found at ``path``.  A partitioned table is
    created anew, as the catalog would keep the old folder of each known partition; the
    files, which are not the table's own, stay.

    Properties carry the catalog metadata (``data_owner``, ``refresh_frequency``
    and so on); ``owner`` is a reserved property name in Spark.
    """
    props = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in properties.items())
    divided = any(s.isDirectory() and "=" in s.getPath().getName() for s in _listing(spark, path))
    known = spark.catalog.tableExists(table)
    if known and (divided or any(c.isPartition for c in spark.catalog.listColumns(table))):
        spark.sql(f"DROP TABLE {table}")
        known = False
    if known:
        spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote(path)}")
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({props})")
        spark.sql(f"COMMENT ON TABLE {table} IS {_quote(comment)}")
    else:
        spark.sql(
            f"CREATE TABLE {table} USING parquet LOCATION {_quote(path)} "
            f"COMMENT {_quote(comment)} TBLPROPERTIES ({props})"
        )
    if divided:
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
