"""The thirteen fixed market analyses over cleaned listings and calendar tables.

Every function takes cleaned DataFrames of one snapshot and returns a DataFrame;
none reads or writes storage. Top-k results keep ``orderBy`` next to ``limit`` so
Spark plans them as a bounded per-task top-k (``TakeOrderedAndProject``) instead
of a global sort. Sort orders carry explicit tie-breakers so results repeat.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.measures import as_money, count_if, exact_mean, exact_ratio, ratio_pct, round2


def price_by_room_type_neighbourhood(listings: DataFrame, calendar: DataFrame, limit: int | None = 50) -> DataFrame:
    """Room type and neighbourhood pairs ranked by mean nightly calendar price.

    The mean is over listing-days with a positive price (unavailable days count),
    and a listing with two rows counts each day twice. The calendar is reduced to
    one sum and count per listing before the join, which shrinks the join input
    by the calendar's horizon (about 365x) while giving the same exact mean.
    """
    per_listing = (
        calendar.filter(F.col("price") > 0)
        .groupBy("listing_id", "city")
        .agg(F.sum(as_money("price")).alias("price_sum"), F.count(F.lit(1)).alias("price_days"))
    )
    keyed = listings.filter(F.col("room_type").isNotNull() & F.col("neighbourhood_cleansed").isNotNull()).select(
        "id", "city", "room_type", "neighbourhood_cleansed"
    )
    joined = keyed.join(per_listing, (keyed.id == per_listing.listing_id) & (keyed.city == per_listing.city), "inner")
    out = (
        joined.groupBy("room_type", "neighbourhood_cleansed")
        .agg(
            exact_ratio(F.sum("price_sum"), F.sum("price_days")).alias("avg_price"),
            F.count_distinct("id").alias("total_listings"),
        )
        .orderBy(F.col("avg_price").desc(), "room_type", "neighbourhood_cleansed")
    )
    return out.limit(limit) if limit is not None else out


def daily_availability(calendar: DataFrame, limit: int | None = 30) -> DataFrame:
    """Listing-day rows and the share open for booking, for the earliest days."""
    out = (
        calendar.groupBy("calendar_date")
        .agg(F.count(F.lit(1)).alias("total_listings"), count_if(F.col("available")).alias("available_listings"))
        .withColumn("pct_available", ratio_pct(F.col("available_listings"), F.col("total_listings")))
        .orderBy(F.col("calendar_date").asc_nulls_first())
    )
    return out.limit(limit) if limit is not None else out


def top_listings_by_reviews(listings: DataFrame, limit: int | None = 10) -> DataFrame:
    """The most reviewed listing rows by the site's counter."""
    out = listings.select("id", "name", "number_of_reviews", "price", "city").orderBy(
        F.col("number_of_reviews").desc_nulls_last(), F.col("id").asc_nulls_first()
    )
    return out.limit(limit) if limit is not None else out


def superhost_impact(listings: DataFrame) -> DataFrame:
    """Listings of superhosts ('t') against other hosts ('f'): count, mean rating and price."""
    return (
        listings.filter(F.col("host_is_superhost").isin("t", "f"))
        .groupBy("host_is_superhost")
        .agg(
            F.count("id").alias("total_listings"),
            exact_mean(F.col("review_scores_rating").cast("string")).alias("avg_rating"),
            exact_mean("price").alias("avg_price"),
        )
        .orderBy(F.col("total_listings").desc(), "host_is_superhost")
    )


def veteran_hosts_analysis(listings: DataFrame) -> DataFrame:
    """Hosts ordered by sign-up date, with their listing rows; one row per id and name spelling."""
    return (
        listings.filter(F.col("host_since").isNotNull())
        .groupBy("host_id", "host_name")
        .agg(F.count("id").alias("total_listings"), F.min("host_since").alias("first_listing_date"))
        .orderBy(
            F.col("first_listing_date").asc_nulls_first(),
            F.col("host_id").asc_nulls_first(),
            F.col("host_name").asc_nulls_first(),
        )
    )


def price_seasonality_analysis(calendar: DataFrame) -> DataFrame:
    """Mean price of available days per city and month of year (years merged)."""
    return (
        calendar.filter(F.col("available") & F.col("price").isNotNull())
        .groupBy("city", F.month("calendar_date").alias("month"))
        .agg(exact_mean("price").alias("average_price"))
        .orderBy(F.col("city").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


def occupancy_rate_estimation(calendar: DataFrame, limit: int | None = 100) -> DataFrame:
    """Share of unavailable calendar rows per listing; the most occupied first."""
    out = (
        calendar.groupBy("listing_id")
        .agg(count_if(~F.col("available")).alias("booked_days"), F.count(F.lit(1)).alias("total_days"))
        .withColumn("occupancy_rate", ratio_pct(F.col("booked_days"), F.col("total_days")))
        .orderBy(F.col("occupancy_rate").desc_nulls_last(), F.col("listing_id").asc_nulls_first())
    )
    return out.limit(limit) if limit is not None else out


def most_reviewed_hosts(listings: DataFrame, limit: int | None = 10) -> DataFrame:
    """Hosts whose listings carry the most reviews by the per-listing counters."""
    out = (
        listings.groupBy("host_id", "host_name")
        .agg(F.sum("number_of_reviews").alias("total_reviews"), F.count("id").alias("total_listings"))
        .orderBy(
            F.col("total_reviews").desc_nulls_last(),
            F.col("host_id").asc_nulls_first(),
            F.col("host_name").asc_nulls_first(),
        )
    )
    return out.limit(limit) if limit is not None else out


def price_distribution_by_property_type(listings: DataFrame, limit: int | None = 20) -> DataFrame:
    """Mean and lower median price for the most common property types.

    The median is Spark's quantile sketch at its default accuracy: an actual price
    whose rank is within n/10000 of the lower median, without sorting each group.
    """
    out = (
        listings.filter(F.col("price").isNotNull())
        .groupBy("property_type")
        .agg(
            F.count("id").alias("listing_count"),
            exact_mean("price").alias("avg_price"),
            F.percentile_approx("price", 0.5).alias("_median"),
        )
        .withColumn("median_price", round2(as_money("_median")))
        .drop("_median")
        .orderBy(F.col("listing_count").desc(), F.col("property_type").asc_nulls_first())
    )
    return out.limit(limit) if limit is not None else out


def listings_without_recent_reviews(listings: DataFrame, as_of="2025-03-19", limit: int | None = 100) -> DataFrame:
    """Listing rows last reviewed strictly more than 365 days before as_of, oldest first."""
    day = _dt.date.fromisoformat(str(as_of)) if not isinstance(as_of, _dt.date) else as_of
    cutoff = F.date_sub(F.lit(day), 365)
    out = (
        listings.filter(F.col("last_review") < cutoff)
        .select("id", "name", F.col("last_review").alias("last_review_date"), "number_of_reviews")
        .orderBy(F.col("last_review_date").asc_nulls_first(), F.col("id").asc_nulls_first())
    )
    return out.limit(limit) if limit is not None else out


def new_listings_trend(listings: DataFrame) -> DataFrame:
    """Listing rows counted by the month of their first review."""
    return (
        listings.filter(F.col("first_review").isNotNull())
        .groupBy(F.trunc("first_review", "month").alias("first_review_month"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("first_review_month")
    )


def _market_measures():
    return [
        F.count_distinct("id").alias("total_listings"),
        exact_mean("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count_distinct("room_type").alias("unique_room_types"),
        F.count_distinct("neighbourhood_cleansed").alias("unique_neighbourhoods"),
        F.count_distinct("host_id").alias("unique_hosts"),
    ]


def general_metrics(listings: DataFrame) -> DataFrame:
    """One-row market summary; also one row (counts 0, prices NULL) for empty input."""
    return listings.agg(*_market_measures())


def general_metrics_by_city(listings: DataFrame) -> DataFrame:
    """The market summary per city and snapshot."""
    return listings.groupBy("city", "snapshot_date").agg(*_market_measures())


def top_neighborhoods_by_price(listings: DataFrame, limit: int | None = 20) -> DataFrame:
    """Neighbourhoods with the highest mean listing price, with counts and price range."""
    out = (
        listings.filter(F.col("price").isNotNull())
        .groupBy("neighbourhood_cleansed")
        .agg(
            F.count("id").alias("total_listings"),
            exact_mean("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .orderBy(F.col("avg_price").desc_nulls_last(), F.col("neighbourhood_cleansed").asc_nulls_first())
    )
    return out.limit(limit) if limit is not None else out


def run_analysis(name: str, listings: DataFrame, calendar: DataFrame, as_of="2025-03-19") -> DataFrame:
    """Run one suite analysis by key over cleaned tables of one snapshot."""
    if name == "price_by_room_type_neighbourhood":
        return price_by_room_type_neighbourhood(listings, calendar)
    if name == "listings_without_recent_reviews":
        return listings_without_recent_reviews(listings, as_of=as_of)
    fn = SUITE[name]
    return fn(calendar) if name in CALENDAR_ANALYSES else fn(listings)


CALENDAR_ANALYSES = {"daily_availability", "price_seasonality_analysis", "occupancy_rate_estimation"}

# The suite in its run order.
SUITE = {
    "price_by_room_type_neighbourhood": price_by_room_type_neighbourhood,
    "daily_availability": daily_availability,
    "top_listings_by_reviews": top_listings_by_reviews,
    "superhost_impact": superhost_impact,
    "occupancy_rate_estimation": occupancy_rate_estimation,
    "most_reviewed_hosts": most_reviewed_hosts,
    "price_distribution_by_property_type": price_distribution_by_property_type,
    "listings_without_recent_reviews": listings_without_recent_reviews,
    "new_listings_trend": new_listings_trend,
    "general_metrics": general_metrics,
    "top_neighborhoods_by_price": top_neighborhoods_by_price,
    "veteran_hosts_analysis": veteran_hosts_analysis,
    "price_seasonality_analysis": price_seasonality_analysis,
}
