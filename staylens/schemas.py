"""Declared column rules for the three scraped datasets.

Raw files are read as text (ids as long) and every cleaning rule below is applied
only when its column is present, so files with extra or missing columns load
without error. Two profiles exist: ``full`` for first cleaning of raw files and
``light`` for re-cleaning tables that are already typed.
"""

from __future__ import annotations

from pyspark.sql import types as T

DATASETS = ("listings", "calendar", "reviews")

PARTITION_COLUMNS = ("city", "snapshot_date")

# Integer count columns of listings.
LISTING_INT_COLUMNS = ("accommodates", "beds", "number_of_reviews", "minimum_nights", "maximum_nights")
# Float measure columns of listings.
LISTING_FLOAT_COLUMNS = ("bathrooms", "bedrooms", "review_scores_rating", "reviews_per_month")
# Free-text columns of listings whose URLs, line breaks and quotes are removed.
LISTING_TEXT_COLUMNS = ("name", "description", "neighborhood_overview", "host_about")
# Date columns of listings.
LISTING_DATE_COLUMNS = ("last_scraped", "host_since", "first_review", "last_review")
# Money columns of calendar rows.
CALENDAR_PRICE_COLUMNS = ("price", "adjusted_price")

# Column order of the raw files as the scraper writes them.
RAW_LISTING_COLUMNS = (
    "id", "listing_url", "scrape_id", "last_scraped", "name", "description",
    "neighborhood_overview", "host_id", "host_name", "host_since", "host_location",
    "host_about", "host_response_rate", "host_is_superhost", "host_listings_count",
    "neighbourhood_cleansed", "latitude", "longitude", "property_type", "room_type",
    "accommodates", "bathrooms", "bathrooms_text", "bedrooms", "beds", "amenities",
    "price", "minimum_nights", "maximum_nights", "availability_365", "number_of_reviews",
    "first_review", "last_review", "review_scores_rating", "reviews_per_month",
    "license", "instant_bookable",
)
RAW_CALENDAR_COLUMNS = (
    "listing_id", "date", "available", "price", "adjusted_price", "minimum_nights", "maximum_nights",
)
RAW_REVIEW_COLUMNS = ("listing_id", "id", "date", "reviewer_id", "reviewer_name", "comments")

# Columns read as 64-bit integers; everything else in a raw file is text.
LONG_COLUMNS = {
    "listings": ("id", "scrape_id", "host_id"),
    "calendar": ("listing_id",),
    "reviews": ("listing_id", "id", "reviewer_id"),
}

RAW_COLUMNS = {
    "listings": RAW_LISTING_COLUMNS,
    "calendar": RAW_CALENDAR_COLUMNS,
    "reviews": RAW_REVIEW_COLUMNS,
}


def raw_schema(dataset: str) -> T.StructType:
    """Declared schema of one raw CSV file (without the partition columns)."""
    longs = set(LONG_COLUMNS[dataset])
    return T.StructType([
        T.StructField(name, T.LongType() if name in longs else T.StringType(), True)
        for name in RAW_COLUMNS[dataset]
    ])


def dataset_for_file(file_name: str | None) -> str | None:
    """Route a file name to its dataset: the first dataset name it contains, else None."""
    if file_name is None:
        return None
    for dataset in DATASETS:
        if dataset in file_name:
            return dataset
    return None
