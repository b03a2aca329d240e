"""Listing-level operators: current rows, hosts, price ranks and outliers, geography.

All functions take cleaned listings DataFrames and return DataFrames. Grouping is
done with hash aggregation (partial aggregation before the shuffle), so a host
or city holding a large share of listings is combined inside each task first.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.cleaning import parse_int
from staylens.functions.grouping import order_statistic, top_k_per_group, value_ladder
from staylens.functions.measures import as_money, count_if, exact_mean, exact_ratio, ratio_pct
from staylens.functions.text import nfc_lower_trim

LATEST_LISTING_COLUMNS = [
    "id", "snapshot_date", "city", "last_scraped", "price", "host_id", "host_name", "room_type",
    "neighbourhood_cleansed", "number_of_reviews", "amenities",
]

ROOM_TYPES = {
    "entire_home_apt": "Entire home/apt",
    "private_room": "Private room",
    "shared_room": "Shared room",
    "hotel_room": "Hotel room",
}

EARTH_RADIUS_KM = 6371.0


def latest_listing_rows(listings: DataFrame, extra_columns=(), columns=None) -> DataFrame:
    """One row per (snapshot_date, id): the latest scrape, then the highest price.

    ``max_by`` over a (last_scraped, price) struct picks the row in a single hash
    aggregation (NULL sorts lowest in both fields), so repeated ids need no sort
    or window and combine map-side. Only the standard columns plus
    ``extra_columns`` are carried, so wide text columns stay out unless asked for.
    ``columns`` replaces the standard ones: Spark cannot prune fields that are packed
    into a struct, so callers that need few columns should name them.
    """
    standard = LATEST_LISTING_COLUMNS if columns is None else list(columns)
    wanted = standard + [c for c in extra_columns if c not in standard]
    columns = [c for c in wanted if c in listings.columns]
    body = [c for c in columns if c not in ("id", "snapshot_date")]
    row = F.struct(*[F.col(c) for c in body])
    key = F.struct(F.col("last_scraped"), F.col("price"))
    picked = listings.groupBy("snapshot_date", "id").agg(
        F.max_by(row, key).alias("_row"), F.count(F.lit(1)).alias("copies")
    )
    return picked.select("id", "snapshot_date", *[F.col("_row")[c].alias(c) for c in body], "copies")


def host_portfolio_summary(current: DataFrame) -> DataFrame:
    """Per host: listings, cities, entire homes, mean price, review counter total, name spellings."""
    return current.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("city").alias("cities"),
        count_if(F.col("room_type") == "Entire home/apt").alias("entire_homes"),
        exact_mean("price").alias("avg_price"),
        F.sum("number_of_reviews").alias("total_reviews"),
        F.count_distinct("host_name").alias("name_spellings"),
    )


def multi_listing_host_share(current: DataFrame) -> DataFrame:
    """Per city, the share of listings whose host has at least two listings there."""
    per_host = current.groupBy("city", "host_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_host.groupBy("city")
        .agg(
            F.sum("n").alias("listings"),
            F.count("host_id").alias("hosts"),
            F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n"))), F.lit(0)).cast("long").alias("multi_host_listings"),
        )
        .withColumn("share_pct", ratio_pct(F.col("multi_host_listings"), F.col("listings")))
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on keys where NULL equals NULL (a NULL neighbourhood is a group of its own)."""
    lcols, rcols = left.columns, [c for c in right.columns if c not in keys]
    l, r = left.alias("_l"), right.alias("_r")
    cond = None
    for k in keys:
        c = F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
        cond = c if cond is None else cond & c
    joined = l.join(r, cond, how)
    return joined.select(*[F.col(f"_l.{c}").alias(c) for c in lcols], *[F.col(f"_r.{c}").alias(c) for c in rcols])


def price_rank_in_neighbourhood(current: DataFrame) -> DataFrame:
    """Rank of each priced listing within (city, neighbourhood): 1 + listings priced strictly higher."""
    priced = current.filter(F.col("price").isNotNull()).select("city", "neighbourhood_cleansed", "id", "price")
    groups = ["city", "neighbourhood_cleansed"]
    ladder = value_ladder(priced, groups, "price").select(*groups, "price", "n_gt", "n")
    ranked = _null_safe_join(priced, ladder, groups + ["price"])
    return ranked.select(
        "city", "neighbourhood_cleansed", "id", "price",
        (F.col("n_gt") + 1).cast("int").alias("price_rank"),
        F.col("n").cast("long").alias("group_size"),
        F.when(F.col("n") == 1, F.lit(0.0))
        .otherwise(ratio_pct(F.col("n_gt"), F.col("n") - 1))
        .alias("price_percentile"),
    )


def price_outliers_by_neighbourhood(current: DataFrame, factor: float = 3.0) -> DataFrame:
    """Listings priced beyond factor x IQR outside the quartiles of their (city, neighbourhood).

    Quartiles are exact order statistics (positions ceil(n/4) and ceil(3n/4)) taken
    from the distinct-price ladder of each group; groups under 4 listings are skipped.
    """
    priced = current.filter(F.col("price").isNotNull()).select("city", "neighbourhood_cleansed", "id", "price")
    groups = ["city", "neighbourhood_cleansed"]
    ladder = value_ladder(priced, groups, "price").filter(F.col("n") >= 4)
    q1 = order_statistic(ladder, groups, "price", F.ceil(F.col("n") * 0.25), "q1")
    q3 = order_statistic(ladder, groups, "price", F.ceil(F.col("n") * 0.75), "q3")
    bounds = _null_safe_join(q1, q3, groups)
    joined = _null_safe_join(priced, bounds, groups)
    f = F.lit(str(factor)).cast("decimal(38,10)")
    p, lo, hi = as_money("price"), as_money("q1"), as_money("q3")
    iqr = hi - lo
    return joined.filter((p > hi + f * iqr) | (p < lo - f * iqr)).select(
        "city", "neighbourhood_cleansed", "id", "price", "q1", "q3"
    )


def listing_price_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Listings in both snapshots whose non-NULL price changed, with the change in percent."""
    o = old.filter(F.col("price").isNotNull()).select("id", F.col("price").alias("old_price"))
    n = new.filter(F.col("price").isNotNull()).select("id", "city", F.col("price").alias("new_price"))
    both = n.join(o, "id").filter(F.col("old_price") != F.col("new_price"))
    change = ratio_pct(as_money("new_price") - as_money("old_price"), as_money("old_price"))
    return both.select(
        "id", "city", "old_price", "new_price",
        change.alias("change_pct"),
    )


def room_type_price_pivot(listings: DataFrame) -> DataFrame:
    """One row per city with the mean price of each of the four room types side by side."""
    priced = listings.filter(F.col("price").isNotNull())
    pivoted = priced.groupBy("city").pivot("room_type", list(ROOM_TYPES.values())).agg(exact_mean("price"))
    cities = priced.select("city").distinct()
    out = cities.join(pivoted, "city", "left")
    return out.select("city", *[F.col(f"`{label}`").alias(name) for name, label in ROOM_TYPES.items()])


def price_rollup_city_neighbourhood(listings: DataFrame) -> DataFrame:
    """Listing rows and mean price per neighbourhood in city, per city and overall, in one rollup."""
    priced = listings.filter(F.col("price").isNotNull())
    rolled = priced.rollup("city", "neighbourhood_cleansed").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("listings"), exact_mean("price").alias("avg_price")
    )
    level = F.when(F.col("_gid") == 0, "neighbourhood").when(F.col("_gid") == 1, "city").otherwise("all")
    return rolled.select(level.alias("level"), "city", "neighbourhood_cleansed", "listings", "avg_price")


def top_listings_per_city(listings: DataFrame, k: int = 5) -> DataFrame:
    """The k most reviewed listings of every city by the site's counter."""
    candidates = listings.groupBy("city", "id").agg(F.max("number_of_reviews").alias("number_of_reviews"))
    ranked = top_k_per_group(
        candidates, ["city"], [F.col("number_of_reviews").desc_nulls_last(), F.col("id").asc()], k, salt_cols=["id"]
    )
    return ranked.select("city", F.col("rank").cast("int").alias("rank"), "id", "number_of_reviews")


def host_name_variants(listings: DataFrame) -> DataFrame:
    """Hosts with two or more exact name spellings, and whether they agree once normalised."""
    spellings = listings.filter(F.col("host_name").isNotNull()).select("host_id", "host_name").distinct()
    normal = spellings.withColumn("_norm", nfc_lower_trim(F.col("host_name")))
    return (
        normal.groupBy("host_id")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.array_sort(F.collect_list("host_name")).alias("names"),
            (F.count_distinct("_norm") == 1).alias("same_when_normalized"),
        )
        .filter(F.col("spellings") >= 2)
    )


def new_and_removed_listings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per city, listing ids that appeared, disappeared or stayed between two snapshots."""
    a = old.select("city", "id").distinct().withColumn("_a", F.lit(True))
    b = new.select("city", "id").distinct().withColumn("_b", F.lit(True))
    both = a.join(b, ["city", "id"], "full_outer")
    return both.groupBy("city").agg(
        count_if(F.col("_b") & F.col("_a").isNull()).alias("new_listings"),
        count_if(F.col("_a") & F.col("_b").isNull()).alias("removed_listings"),
        count_if(F.col("_a") & F.col("_b")).alias("retained_listings"),
    )


def amenity_frequency(current: DataFrame) -> DataFrame:
    """Listings per city offering each amenity, parsed from the JSON-style amenities text."""
    parsed = current.select(
        "city", "id", F.array_distinct(F.from_json("amenities", "array<string>")).alias("_names")
    )
    per_city = current.groupBy("city").agg(F.count(F.lit(1)).alias("_city_listings"))
    names = parsed.select("city", "id", F.explode("_names").alias("amenity")).filter(F.col("amenity").isNotNull())
    counts = names.groupBy("city", "amenity").agg(F.count(F.lit(1)).alias("listings"))
    return counts.join(per_city, "city").select(
        "city", "amenity", "listings", ratio_pct(F.col("listings"), F.col("_city_listings")).alias("pct_of_listings")
    )


def license_compliance_by_city(listings: DataFrame) -> DataFrame:
    """Per city and room type: listings open for booking in the coming year, and how many show a license number.

    ``listings`` holds raw rows. A license shows a number if it has a digit; words alone
    such as 'Exempt' show none. A listing counts once however often its row repeats.
    """
    active = listings.filter(parse_int("availability_365") > 0)
    shown = F.max(F.coalesce(F.col("license").rlike("[0-9]"), F.lit(False)))
    return (
        active.groupBy("city", "room_type", "id").agg(shown.alias("_shown"))
        .groupBy("city", "room_type")
        .agg(F.count(F.lit(1)).alias("active_listings"), count_if(F.col("_shown")).alias("licensed_listings"))
        .withColumn("licensed_pct", ratio_pct(F.col("licensed_listings"), F.col("active_listings")))
    )


def minimum_stay_mix(listings: DataFrame, before: str, after: str) -> DataFrame:
    """Per city and minimum stay: number and share of listings in two snapshots, and the change in points.

    ``listings`` holds raw rows. Repeated rows of a listing count once, with its smallest
    minimum stay; stays that cannot be read form a group of their own.
    """
    old, new = F.col("snapshot_date") == before, F.col("snapshot_date") == after
    stays = listings.filter(old | new).groupBy("snapshot_date", "city", "id").agg(
        F.min(parse_int("minimum_nights")).alias("minimum_nights")
    )
    mix = stays.groupBy("city", "minimum_nights").agg(
        count_if(old).alias("listings_before"), count_if(new).alias("listings_after")
    )
    totals = mix.groupBy("city").agg(F.sum("listings_before").alias("_old"), F.sum("listings_after").alias("_new"))
    n_old, n_new, all_old, all_new = (F.col(c) for c in ("listings_before", "listings_after", "_old", "_new"))
    return mix.join(totals, "city").select(
        "city", "minimum_nights", "listings_before", "listings_after",
        ratio_pct(n_old, all_old).alias("pct_before"),
        ratio_pct(n_new, all_new).alias("pct_after"),
        exact_ratio((n_new * all_old - n_old * all_new) * 100, all_old * all_new).alias("change_points"),
    )


def haversine_km(lat1, lon1, lat2, lon2) -> F.Column:
    """Great-circle distance on a sphere of radius 6371 km (all arguments in degrees)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def with_coordinates(current: DataFrame) -> DataFrame:
    from staylens.functions.cleaning import parse_double

    return current.withColumns({"_lat": parse_double("latitude"), "_lon": parse_double("longitude")}).filter(
        F.col("_lat").isNotNull() & F.col("_lon").isNotNull()
    )


def listings_within_radius(current: DataFrame, lat: float, lon: float, radius_km: float = 1.5) -> DataFrame:
    """Listings whose great-circle distance to (lat, lon) is at most radius_km.

    A latitude band computed from the radius is tested first; it is exact (no
    point outside it can be within the radius) and cheaper than the haversine.
    """
    located = with_coordinates(current)
    band = math.degrees(radius_km / EARTH_RADIUS_KM) + 1e-9
    near = located.filter(F.col("_lat").between(lat - band, lat + band))
    dist = haversine_km(F.lit(lat), F.lit(lon), F.col("_lat"), F.col("_lon"))
    return near.select("id", "city", dist.alias("distance_km")).filter(F.col("distance_km") <= radius_km)
