"""Amenities that listings offer together, found as frequent itemsets."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.sources.tables import stage


def amenity_bundles(listings: DataFrame, percent: float = 12) -> DataFrame:
    """One row for each bundle and amenity in it: how surely listings with the others have it, too.

    ``listings`` holds raw rows; a listing has every amenity that any of its rows names. A
    bundle is a set of two or more amenities that at least ``percent`` of the listings
    with amenities have in full. Lift compares the confidence with the amenity's share
    among all of them.
    """
    spark = listings.sparkSession
    names = listings.select("id", F.explode(F.from_json("amenities", "array<string>")).alias("name")).filter("name IS NOT NULL")
    offers = stage(spark, names.groupBy("id").agg(F.collect_set("name").alias("items")), "amenity-sets")
    total = offers.count()
    if not total:
        return spark.createDataFrame([], "amenity string, others array<string>, listings long, confidence double, lift double")
    # The search rounds its limit up from a product of doubles, so it starts a little lower and the exact test follows.
    found = FPGrowth(minSupport=percent / 100 * (1 - 1e-12), minConfidence=1.0).fit(offers).freqItemsets
    sets = found.select(F.array_sort("items").alias("items"), F.col("freq").alias("listings"))
    sets = stage(spark, sets.filter(F.col("listings") * 100 >= F.lit(percent) * total), "amenity-bundles")
    members = sets.filter("size(items) > 1").select("items", "listings", F.explode("items").alias("amenity"))
    members = members.select("amenity", F.array_remove("items", F.col("amenity")).alias("others"), "listings")
    of_others = sets.select(F.col("items").alias("others"), F.col("listings").alias("with_others"))
    alone = sets.filter("size(items) = 1").select(F.col("items")[0].alias("amenity"), F.col("listings").alias("with_amenity"))
    confidence = F.col("listings") / F.col("with_others")
    return members.join(of_others, "others").join(alone, "amenity").select(
        "amenity", "others", "listings", confidence.alias("confidence"), (confidence / (F.col("with_amenity") / total)).alias("lift")
    )
