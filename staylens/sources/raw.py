"""Readers for the raw scrape tables stored as Parquet in one folder.

A folder holds ``scrape_manifest``, ``raw_listings``, ``raw_calendar`` and
``raw_reviews`` as ``<name>.parquet``. Snapshot filters are plain column
predicates, so Spark pushes them into the Parquet scan and reads only the
row groups and columns a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import transforms

DEFAULT_SNAPSHOT = "2025-03-19"
EARLIER_SNAPSHOT = "2024-12-27"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def of_snapshot(df: DataFrame, snapshot: str | None) -> DataFrame:
    """Rows of one snapshot; None keeps every snapshot."""
    return df if snapshot is None else df.filter(F.col("snapshot_date") == F.lit(snapshot))


def raw_listings(spark, data_dir, snapshot=None) -> DataFrame:
    return of_snapshot(read_table(spark, data_dir, "raw_listings"), snapshot)


def raw_calendar(spark, data_dir, snapshot=None) -> DataFrame:
    return of_snapshot(read_table(spark, data_dir, "raw_calendar"), snapshot)


def raw_reviews(spark, data_dir, snapshot=None) -> DataFrame:
    return of_snapshot(read_table(spark, data_dir, "raw_reviews"), snapshot)


def scrape_manifest(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "scrape_manifest")


def clean_listings(spark, data_dir, snapshot=DEFAULT_SNAPSHOT, as_of=transforms.DEFAULT_AS_OF) -> DataFrame:
    return transforms.transform_listings(raw_listings(spark, data_dir, snapshot), as_of=as_of)


def clean_calendar(spark, data_dir, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    return transforms.transform_calendar(raw_calendar(spark, data_dir, snapshot))


def clean_reviews(spark, data_dir, snapshot=None) -> DataFrame:
    return transforms.transform_reviews(raw_reviews(spark, data_dir, snapshot))
