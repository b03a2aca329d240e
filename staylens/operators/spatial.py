"""Data-driven areas: density clusters of listing positions within each city.

Positions are snapped to a grid of ``cell_deg`` degrees. A cell holding at
least ``min_listings`` listings is dense; dense cells that touch (including
diagonally) form one cluster, found with the connected-components operator on
the cell adjacency graph (each dense cell links to at most eight neighbours, so
edges grow linearly). Listings in sparse cells get no cluster, as noise does in
density clustering. Everything is joins and aggregations; no city or cluster is
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.graph import connected_components
from staylens.operators.listings import with_coordinates


def cell_key(city, gx, gy) -> F.Column:
    return F.concat_ws("|", city, gx.cast("string"), gy.cast("string"))


def listing_location_clusters(
    spark: SparkSession, current: DataFrame, cell_deg: float = 0.005, min_listings: int = 3
) -> DataFrame:
    """(city, id, latitude, longitude, cluster_id, cluster_listings); cluster NULL for sparse cells."""
    located = with_coordinates(current).select(
        "city", "id", F.col("_lat").alias("latitude"), F.col("_lon").alias("longitude"),
        F.floor(F.col("_lat") / cell_deg).alias("gx"), F.floor(F.col("_lon") / cell_deg).alias("gy"),
    )
    cells = located.groupBy("city", "gx", "gy").agg(F.count(F.lit(1)).alias("n"))
    dense = cells.filter(F.col("n") >= min_listings).select(
        "city", "gx", "gy", cell_key(F.col("city"), F.col("gx"), F.col("gy")).alias("node")
    )
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) != (0, 0)])
    around = dense.select("city", "node", "gx", "gy", F.explode(offsets).alias("o")).select(
        "city", F.col("node").alias("src"), (F.col("gx") + F.col("o.dx")).alias("gx"), (F.col("gy") + F.col("o.dy")).alias("gy")
    )
    edges = around.join(dense, ["city", "gx", "gy"]).select("src", F.col("node").alias("dst"))
    comps = connected_components(spark, dense.select("node"), edges)
    cell_cluster = dense.join(comps, "node").select("city", "gx", "gy", F.col("component").alias("cluster_id"))
    clustered = located.join(cell_cluster, ["city", "gx", "gy"], "left")
    sizes = clustered.filter(F.col("cluster_id").isNotNull()).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("cluster_listings")
    )
    return clustered.join(sizes, "cluster_id", "left").select(
        "city", "id", "latitude", "longitude", "cluster_id", "cluster_listings"
    )
