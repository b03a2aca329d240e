"""Versioned (type 2) history of listing attributes across snapshots.

The history table holds one row per listing version: the tracked values, the
snapshot the version started in (valid_from), the snapshot of the next version
(valid_to, NULL while open) and the last snapshot the listing was seen in. A
merge compares each incoming listing with its open version in one full outer
join on id; it never rewrites closed versions' values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRACKED = ["price", "room_type", "host_id", "neighbourhood_cleansed"]

HISTORY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("valid_from", T.StringType()),
    T.StructField("valid_to", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("room_type", T.StringType()),
    T.StructField("host_id", T.LongType()),
    T.StructField("neighbourhood_cleansed", T.StringType()),
    T.StructField("last_seen", T.StringType()),
])


def empty_history(spark: SparkSession) -> DataFrame:
    return history_view(spark.createDataFrame([], HISTORY_SCHEMA))


def merge_listing_snapshot(history: DataFrame | None, rows: DataFrame, snapshot: str) -> DataFrame:
    """Merge one snapshot's current listing rows (one per id) into the history.

    A listing whose tracked values equal its open version only extends it; a
    changed listing closes the open version at ``snapshot`` and opens a new one.
    A snapshot not later than the last merged one changes nothing, so reloading
    a snapshot adds no version.
    """
    incoming = rows.select("id", *TRACKED).withColumn("_snap", F.lit(snapshot))
    if history is None:
        return incoming.select(
            "id", F.col("_snap").alias("valid_from"), F.lit(None).cast("string").alias("valid_to"),
            *TRACKED, F.col("_snap").alias("last_seen"),
        )
    latest = history.agg(F.max("last_seen")).first()[0]
    if latest is not None and snapshot <= latest:
        return history
    closed = history.filter(F.col("valid_to").isNotNull())
    open_ = history.filter(F.col("valid_to").isNull()).alias("o")
    inc = incoming.alias("i")
    joined = open_.join(inc, F.col("o.id") == F.col("i.id"), "full_outer")
    same = F.lit(True)
    for c in TRACKED:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"i.{c}"))
    has_o, has_i = F.col("o.id").isNotNull(), F.col("i.id").isNotNull()

    kept_open = joined.filter(has_o & (~has_i | same)).select(
        F.col("o.id").alias("id"), F.col("o.valid_from"), F.col("o.valid_to"),
        *[F.col(f"o.{c}").alias(c) for c in TRACKED],
        F.when(has_i, F.lit(snapshot)).otherwise(F.col("o.last_seen")).alias("last_seen"),
    )
    closed_now = joined.filter(has_o & has_i & ~same).select(
        F.col("o.id").alias("id"), F.col("o.valid_from"), F.lit(snapshot).alias("valid_to"),
        *[F.col(f"o.{c}").alias(c) for c in TRACKED], F.col("o.last_seen"),
    )
    opened = joined.filter(has_i & (~has_o | ~same)).select(
        F.col("i.id").alias("id"), F.lit(snapshot).alias("valid_from"), F.lit(None).cast("string").alias("valid_to"),
        *[F.col(f"i.{c}").alias(c) for c in TRACKED], F.lit(snapshot).alias("last_seen"),
    )
    return closed.unionByName(kept_open).unionByName(closed_now).unionByName(opened)


def history_view(history: DataFrame) -> DataFrame:
    """The history with is_current: the open version of a listing seen in the latest merged snapshot."""
    latest = history.agg(F.max("last_seen")).first()[0]
    current = F.col("valid_to").isNull() & (F.col("last_seen") == F.lit(latest))
    return history.select(
        "id", "valid_from", "valid_to", *TRACKED, F.coalesce(current, F.lit(False)).alias("is_current")
    )
