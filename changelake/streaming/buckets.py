"""A keyed table split into buckets, of which an update rewrites only those it touches.

A row's bucket is a hash of its ``primary_key``.  Spark's dynamic partition overwrite
replaces whole buckets and leaves the files of all others as they are.  The new rows
are written beside the table first: if a job is cut off while it replaces buckets, the
next one finishes the replacement before anything else.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.sources.tables import read_if_present

BUCKET = "bucket"
KEY = "primary_key"


def bucket_of(buckets: int) -> Column:
    """The bucket of a row, from its ``primary_key``."""
    return F.pmod(F.xxhash64(KEY), F.lit(buckets)).cast("int")


def touched_buckets(rows: DataFrame, buckets: int) -> list[int]:
    """The buckets that hold the keys of ``rows``."""
    return sorted(r[0] for r in rows.select(bucket_of(buckets)).distinct().collect())


class Bucketed:
    """A table with a ``primary_key`` column, kept in ``buckets`` parts under ``folder``.

    Choose ``buckets`` so that one holds a few hundred megabytes; the number is fixed
    once rows are written.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, buckets: int):
        self.spark, self.folder, self.buckets = spark, folder.rstrip("/"), buckets
        self.schema = schema
        self._stored = T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())])

    def read(self, touched: list[int] | None = None) -> DataFrame:
        """All rows, or those of the ``touched`` buckets alone."""
        rows = read_if_present(self.spark, f"{self.folder}/rows", self._stored)
        if touched is not None:
            rows = rows.where(F.col(BUCKET).isin(touched))
        return rows.where(F.col(KEY).isNotNull()).select(*self.schema.fieldNames())

    def replace(self, rows: DataFrame, touched: list[int]) -> None:
        """Make ``rows`` the whole content of the ``touched`` buckets."""
        self.finish()
        # A row without a key stands for the bucket itself: one that lost its last key is written too.
        marks = self.spark.createDataFrame([(b,) for b in touched], T.StructType([self._stored[BUCKET]]))
        placed = rows.select(*self.schema.fieldNames(), bucket_of(self.buckets).alias(BUCKET))
        staged = f"{self.folder}/staged/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        placed.unionByName(marks, allowMissingColumns=True).repartition(BUCKET).write.option("compression", "zstd").partitionBy(BUCKET).parquet(staged)
        self.finish()

    def finish(self) -> None:
        """Carry out the replacements that were written down in full but not marked as done."""
        for name in self._names("staged"):
            if self._path(f"staged/{name}/_SUCCESS") and not self._path(f"done/{name}"):
                rows = self.spark.read.schema(self._stored).parquet(f"{self.folder}/staged/{name}")
                # Staged files hold one bucket each, so there is nothing to shuffle.
                writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
                writer.partitionBy(BUCKET).parquet(f"{self.folder}/rows")
                self._files().mkdirs(self._hadoop_path(f"done/{name}"))

    def _hadoop_path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")

    def _files(self):
        return self._hadoop_path("rows").getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _path(self, name: str) -> bool:
        return self._files().exists(self._hadoop_path(name))

    def _names(self, name: str) -> list[str]:
        if not self._path(name):
            return []
        return sorted(s.getPath().getName() for s in self._files().listStatus(self._hadoop_path(name)))
