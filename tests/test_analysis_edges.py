"""Hand-built edge cases for the market analyses: ties, NULLs, cut-offs and empty input."""

from __future__ import annotations

import datetime as dt

from staylens.operators import analyses, transforms

LISTING_SCHEMA = (
    "id long, host_id long, host_name string, host_is_superhost string, room_type string, "
    "neighbourhood_cleansed string, property_type string, price string, review_scores_rating string, "
    "number_of_reviews string, host_since string, first_review string, last_review string, name string, "
    "city string, snapshot_date string"
)


def _listings(spark, rows):
    return transforms.transform_listings(spark.createDataFrame(rows, LISTING_SCHEMA))


def _listing(i, **kw):
    base = dict(id=i, host_id=1, host_name="H", host_is_superhost="t", room_type="Entire home/apt",
                neighbourhood_cleansed="N", property_type="P", price="$10.00", review_scores_rating="4.50",
                number_of_reviews="1", host_since="2020-01-01", first_review="2020-02-03",
                last_review="2024-01-01", name="n", city="c", snapshot_date="2025-03-19")
    base.update(kw)
    return tuple(base.values())


def _calendar(spark, rows):
    df = spark.createDataFrame(rows, "listing_id long, date string, available string, price string, city string")
    return transforms.transform_calendar(df)


def test_a1_mean_is_weighted_by_listing_day(spark):
    listings = _listings(spark, [_listing(1), _listing(2)])
    cal = _calendar(spark, [(1, "2025-03-19", "t", "$100.00", "c"), (1, "2025-03-20", "f", "$100.00", "c"),
                            (1, "2025-03-21", "t", "$100.00", "c"), (2, "2025-03-19", "t", "$200.00", "c"),
                            (2, "2025-03-20", "t", "$0.00", "c")])
    row = analyses.price_by_room_type_neighbourhood(listings, cal).first()
    assert (row["avg_price"], row["total_listings"]) == (125.0, 2)


def test_a2_a7_null_availability_counts_in_total_only(spark):
    cal = _calendar(spark, [(1, "2025-03-19", "t", "$1", "c"), (1, "2025-03-19", "f", "$1", "c"),
                            (1, "2025-03-19", None, "$1", "c")])
    assert analyses.daily_availability(cal).first()["pct_available"] == 33.33
    assert analyses.occupancy_rate_estimation(cal).first()["occupancy_rate"] == 33.33


def test_a7_rounds_half_up(spark):
    rows = [(1, f"2025-{3 + d // 28:02d}-{1 + d % 28:02d}", "f" if d < 23 else "t", "$1", "c") for d in range(160)]
    assert analyses.occupancy_rate_estimation(_calendar(spark, rows)).first()["occupancy_rate"] == 14.38


def test_a4_matches_lowercase_flags_only(spark):
    listings = _listings(spark, [_listing(1, host_is_superhost="t"), _listing(2, host_is_superhost="f"),
                                 _listing(3, host_is_superhost="T"), _listing(4, host_is_superhost=None)])
    assert sorted(r["host_is_superhost"] for r in analyses.superhost_impact(listings).collect()) == ["f", "t"]


def test_a6_merges_months_of_different_years(spark):
    cal = _calendar(spark, [(1, "2025-03-01", "t", "$10", "c"), (1, "2026-03-01", "t", "$20", "c")])
    rows = analyses.price_seasonality_analysis(cal).collect()
    assert [(r["month"], r["average_price"]) for r in rows] == [(3, 15.0)]


def test_a9_median_is_the_lower_middle_price(spark):
    listings = _listings(spark, [_listing(i, price=f"${p}") for i, p in enumerate([10, 20, 30, 40])])
    row = analyses.price_distribution_by_property_type(listings).first()
    assert (row["avg_price"], row["median_price"]) == (25.0, 20.0)


def test_a10_cutoff_is_strict_and_skips_never_reviewed(spark):
    listings = _listings(spark, [_listing(1, last_review="2024-03-18"), _listing(2, last_review="2024-03-19"),
                                 _listing(3, last_review=None)])
    rows = analyses.listings_without_recent_reviews(listings, as_of="2025-03-19").collect()
    assert [r["id"] for r in rows] == [1] and rows[0]["last_review_date"] == dt.date(2024, 3, 18)


def test_a12_on_empty_input_is_one_row(spark):
    empty = _listings(spark, [_listing(1)]).limit(0)
    rows = analyses.general_metrics(empty).collect()
    assert len(rows) == 1
    assert rows[0]["total_listings"] == 0 and rows[0]["avg_price"] is None and rows[0]["unique_hosts"] == 0


def test_a5_a8_split_hosts_by_name_spelling(spark):
    listings = _listings(spark, [_listing(1, host_name="Ana"), _listing(2, host_name="ana"),
                                 _listing(3, host_name=None, number_of_reviews=None)])
    assert analyses.veteran_hosts_analysis(listings).count() == 3
    rows = {r["host_name"]: r["total_reviews"] for r in analyses.most_reviewed_hosts(listings).collect()}
    assert rows == {"Ana": 1, "ana": 1, None: None}
