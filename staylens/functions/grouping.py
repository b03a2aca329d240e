"""Skew-safe building blocks for per-group rankings.

A city or a neighbourhood may hold a large share of all rows, so nothing here
sorts a whole group in one task:

* ``top_k_per_group`` first keeps the top k inside (group, salt) buckets, then
  ranks the at most ``k * salt_buckets`` survivors of each group.
* ``value_ladder`` reduces a group to its distinct values with their counts and
  running counts, so ranks and order statistics are taken over distinct values
  rather than over every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    k: int,
    salt_cols: list[str],
    rank_col: str = "rank",
    salt_buckets: int = 64,
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order_cols`` (which must be a total order)."""
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    survivors = salted.withColumn("_local", F.row_number().over(local)).filter(F.col("_local") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (
        survivors.withColumn(rank_col, F.row_number().over(final))
        .filter(F.col(rank_col) <= k)
        .drop("_salt", "_local")
    )


def value_ladder(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Per group and distinct value: ``n_eq`` rows equal, ``n_le`` rows at most, ``n_gt`` above, ``n`` in group."""
    counts = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("n_eq"))
    ordered = Window.partitionBy(*group_cols).orderBy(F.col(value_col).asc())
    whole = Window.partitionBy(*group_cols)
    return (
        counts.withColumn("n_le", F.sum("n_eq").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("n", F.sum("n_eq").over(whole))
        .withColumn("n_gt", F.col("n") - F.col("n_le"))
    )


def order_statistic(ladder: DataFrame, group_cols: list[str], value_col: str, position: Column, name: str) -> DataFrame:
    """Per group, the value at 1-based ``position`` of the ascending sorted rows."""
    hit = ladder.filter((F.col("n_le") >= position) & (F.col("n_le") - F.col("n_eq") < position))
    return hit.select(*group_cols, F.col(value_col).alias(name))


def share_out(rows: DataFrame, *keys: str, most: int = 1_000_000) -> DataFrame:
    """Rows with equal keys together, in so many partitions that each has about ``most`` rows, whatever their size in files.

    Calendar rows take a byte or so in Parquet and in shuffle files, so partitions that are sized by
    bytes can have tens of millions of them. Grouping by the keys and more needs no further shuffle.
    The rows are counted at once, which reads no more than the columns they are filtered by.
    """
    return rows.repartition(rows.count() // most + 1, *keys)
