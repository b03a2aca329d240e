"""Intermediate tables on shared storage, and ranges of rows in key order.

``Scratch`` writes each step of a job as Parquet under ``spark.checkpoint.dir`` and
reads it back. That cuts the lineage, so a lost executor costs only the running
step, and it lets the shuffle files of a finished step be deleted at once. Folders
that a job no longer needs are dropped; a scratch only deletes what it wrote itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.session import work_dir
from staylens.sources.tables import session_setting

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A private folder of intermediate tables for one run of one job."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = work_dir(spark, purpose)
        self.written: set[str] = set()

    def path(self, name: str) -> str:
        """A new place for files of this job; every name can be used once."""
        if name in self.written:
            raise ValueError(f"{name} is already written")
        self.written.add(name)
        return f"{self.root}/{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the written rows."""
        path = self.path(name)
        with session_setting(self.spark, SHUFFLE_CLEANUP, "true"):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables written by this scratch that no later step reads."""
        for name in names:
            self.written.remove(name)
            where = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)
            self.written.add(name)
