"""Comparisons of a listing with others like it: nearest comparables and weighted host groups."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.cleaning import parse_double, parse_int
from staylens.functions.measures import count_if
from staylens.operators.listings import EARTH_RADIUS_KM
from staylens.sources.scratch import Scratch

#: Cells around the globe, from about 300 m wide at the equator to the whole globe.
CELLS = (1 << 17, 1 << 14, 1 << 11, 1 << 8, 1 << 5, 1)


def listing_traits(raw_listings: DataFrame, current: DataFrame, **traits: Column) -> DataFrame:
    """(id, price, traits) of listings with a positive current price.

    A trait is the smallest value that can be read on any of the listing's rows; listings
    that lack one are left out.
    """
    values = raw_listings.groupBy("id").agg(*(F.min(value).alias(name) for name, value in traits.items())).dropna()
    return current.filter("price > 0").select("id", "price").join(values, "id")


def distance_km(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Great-circle distance by the haversine formula."""
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)
    inner = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(inner)))


def nearest(points: DataFrame, group: list[str], k: int) -> DataFrame:
    """(id, other, km) for the ``k`` nearest other points of each point's group, ties by smaller id.

    Points are (id, lat, lon) and the group's columns. Each point looks through its own
    and the eight surrounding grid cells. It is done once its ``k``-th neighbour is nearer
    than anything outside them can be; the rest go on with cells eight times as wide, until
    one cell is the whole globe. So crowded places only ever meet small cells. Of points
    at the same place, no more than ``k + 1`` can be among anyone's neighbours.
    """
    scratch = Scratch(points.sparkSession, "nearest")
    same_place = Window.partitionBy(*group, "lat", "lon").orderBy("id")
    others = points.withColumn("_n", F.row_number().over(same_place)).filter(F.col("_n") <= k + 1)
    others = scratch.keep(others.select(*group, F.col("id").alias("other"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon")), "others")
    found, left = [], points
    for cells in CELLS:
        width = 360 / cells
        row, column = F.floor((F.col("lat") + 90) / width), F.floor((F.col("lon") + 180) / width)
        around = F.array_distinct(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda step: F.pmod(column + step, F.lit(cells))))
        looked = left.withColumn("_y", F.explode(F.array_distinct(F.array(row - 1, row, row + 1)) if cells > 1 else F.array(F.lit(0).cast("long"))))
        looked = looked.withColumn("_x", F.explode(around))
        y = F.floor((F.col("_lat") + 90) / width) if cells > 1 else F.lit(0).cast("long")
        cell = others.withColumn("_y", y).withColumn("_x", F.pmod(F.floor((F.col("_lon") + 180) / width), F.lit(cells)))
        pairs = looked.join(cell, [*group, "_y", "_x"]).filter("id <> other").withColumn("km", distance_km("lat", "lon", "_lat", "_lon"))
        order = Window.partitionBy("id").orderBy("km", "other")
        ranked = pairs.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= k)
        if cells > 1:
            reach = EARTH_RADIUS_KM * F.asin(F.cos(F.radians("lat")) * math.sin(math.radians(width))) * (1 - 1e-9)
            ranked = scratch.keep(ranked.withColumn("_sure", reach).select("id", "other", "km", "_rank", "_sure"), f"found-{cells}")
            done = ranked.filter((F.col("_rank") == k) & (F.col("km") < F.col("_sure"))).select("id")
            left = scratch.keep(left.join(done, "id", "left_anti"), f"left-{cells}")
            ranked = ranked.join(done, "id", "left_semi")
        found.append(ranked.select("id", "other", "km"))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def comparable_listing_prices(raw_listings: DataFrame, current: DataFrame, k: int = 10) -> DataFrame:
    """Each listing's price against the lower median price of its nearest comparables.

    Comparable are other listings of the same city, room type and number of guests.
    """
    listings = listing_traits(
        raw_listings, current, city=F.col("city"), room_type=F.col("room_type"), accommodates=parse_int("accommodates"),
        lat=parse_double("latitude"), lon=parse_double("longitude"),
    )
    listings = Scratch(listings.sparkSession, "comparables").keep(listings, "listings")
    pairs = nearest(listings.drop("price"), ["city", "room_type", "accommodates"], k)
    prices = listings.select(F.col("id").alias("other"), F.col("price").alias("_price"))
    taken = pairs.join(prices, "other").groupBy("id").agg(
        F.count(F.lit(1)).cast("int").alias("comparables"), F.max("km").alias("farthest_km"), F.sort_array(F.collect_list("_price")).alias("_prices")
    )
    median = F.element_at("_prices", F.expr("int((comparables + 1) div 2)"))
    return listings.join(taken, "id").withColumn("median_price", median).select(
        "id", "city", "price", "comparables", "farthest_km", "median_price",
        (100 * (F.col("price") / F.col("median_price") - 1)).alias("price_gap_pct"),
    )


def superhost_price_effect(raw_listings: DataFrame, current: DataFrame) -> DataFrame:
    """How much more superhosts charge per city, plainly and for comparable listings.

    A logistic regression gives each listing's chance p of having a superhost, from its
    city, room type, number of guests and reviews. Other hosts' listings are then weighted
    by p / (1 - p), which makes them as a group like those of the superhosts.
    """
    number = lambda name, least: F.when(parse_int(name) >= least, parse_int(name))
    flag = F.col("host_is_superhost")
    rows = listing_traits(
        raw_listings, current, city=F.col("city"), room_type=F.col("room_type"), flag=F.when(flag.isin("t", "f"), flag),
        guests=number("accommodates", 1), reviews=number("number_of_reviews", 0),
    ).select(
        "city", "room_type", F.log("price").alias("log_price"), (F.col("flag") == "t").cast("double").alias("label"),
        F.log("guests").alias("log_guests"), F.log1p("reviews").alias("log_reviews"),
    )
    scratch = Scratch(rows.sparkSession, "superhosts")
    rows = scratch.keep(rows, "listings")
    kinds = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    if len(kinds) == 2:
        names = ["city", "room_type"]
        steps = [
            StringIndexer(inputCols=names, outputCols=[f"{name}_index" for name in names]),
            OneHotEncoder(inputCols=[f"{name}_index" for name in names], outputCols=[f"{name}_is" for name in names], dropLast=False),
            VectorAssembler(inputCols=["city_is", "room_type_is", "log_guests", "log_reviews"], outputCol="features"),
        ]
        featured = Pipeline(stages=steps).fit(rows).transform(rows)
        fitted = LogisticRegression(regParam=1 / sum(kinds.values()), standardization=False, tol=1e-13, maxIter=1000).fit(featured)
        # A fitted model holds its training summary and thereby the session, which can't be sent to tasks once
        # a job in it has used an Observation. A stored model has only the coefficients.
        where = scratch.path("model")
        fitted.save(where)
        chance = vector_to_array("probability")[1]
        weighted = LogisticRegressionModel.load(where).transform(featured).withColumn("weight", chance / (1 - chance))
    else:
        weighted = rows.withColumn("weight", F.lit(1.0))
    is_super = F.col("label") == 1
    means = weighted.groupBy("city").agg(
        count_if(is_super).alias("superhost_listings"), count_if(~is_super).alias("other_listings"),
        F.avg(F.when(is_super, F.col("log_price"))).alias("_super"), F.avg(F.when(~is_super, F.col("log_price"))).alias("_other"),
        (F.sum(F.when(~is_super, F.col("weight") * F.col("log_price"))) / F.sum(F.when(~is_super, F.col("weight")))).alias("_like"),
    )
    both = means.filter("superhost_listings > 0 AND other_listings > 0")
    return both.select(
        "city", "superhost_listings", "other_listings",
        F.exp(F.col("_super") - F.col("_other")).alias("raw_ratio"), F.exp(F.col("_super") - F.col("_like")).alias("adjusted_ratio"),
    )
