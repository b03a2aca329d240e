"""Runnable jobs for listing, calendar, review and cross-snapshot questions.

Each job takes ``(spark, data_dir)`` plus keyword parameters, reads the raw
tables of that folder, cleans them with the load transforms and returns a lazy
DataFrame. Jobs that maintain a table (current listings, deduplicated calendar,
merged reviews, listing history) take its name as ``table``: later runs go on from
what it holds. Without a name they write it under the shared checkpoint folder.
They return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import duckdb_sql as sql
from staylens.operators import calendar as cal
from staylens.operators import history, listings, reviews
from staylens.operators import transforms
from staylens.sources import raw
from staylens.sources.raw import DEFAULT_SNAPSHOT, EARLIER_SNAPSHOT
from staylens.sources.tables import keep_partitions, replace_table, stage, table_exists


def current_listings(spark: SparkSession, data_dir: str, snapshot=None, extra_columns=(), columns=None) -> DataFrame:
    """Latest cleaned row per (snapshot_date, id), without writing it; ``columns`` narrows what is read and shuffled."""
    return listings.latest_listing_rows(raw.clean_listings(spark, data_dir, snapshot), extra_columns, columns)


def latest_listing_rows(spark, data_dir, table: str | None = None) -> DataFrame:
    """Write the current-listings table and return it; each snapshot replaces its own partition."""
    return keep_partitions(spark, current_listings(spark, data_dir), "current-listings", table, ["snapshot_date"])


def host_portfolio_summary(spark, data_dir, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    return listings.host_portfolio_summary(
        current_listings(
            spark, data_dir, snapshot,
            columns=["host_id", "host_name", "city", "room_type", "price", "number_of_reviews"],
        )
    )


def multi_listing_host_share(spark, data_dir, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    return listings.multi_listing_host_share(current_listings(spark, data_dir, snapshot, columns=["city", "host_id"]))


def price_rank_in_neighbourhood(spark, data_dir, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    return listings.price_rank_in_neighbourhood(
        current_listings(spark, data_dir, snapshot, columns=["city", "neighbourhood_cleansed", "price"])
    )


def price_outliers_by_neighbourhood(spark, data_dir, snapshot=DEFAULT_SNAPSHOT, factor=3.0) -> DataFrame:
    return listings.price_outliers_by_neighbourhood(
        current_listings(spark, data_dir, snapshot, columns=["city", "neighbourhood_cleansed", "price"])
    , factor=factor)


def listing_price_changes(spark, data_dir, old=EARLIER_SNAPSHOT, new=DEFAULT_SNAPSHOT) -> DataFrame:
    return listings.listing_price_changes(current_listings(spark, data_dir, old), current_listings(spark, data_dir, new))


def amenity_frequency(spark, data_dir, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    return listings.amenity_frequency(current_listings(spark, data_dir, snapshot))


def license_compliance_by_city(spark, data_dir, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    return listings.license_compliance_by_city(raw.raw_listings(spark, data_dir, snapshot))


def minimum_stay_mix(spark, data_dir, before=EARLIER_SNAPSHOT, after=DEFAULT_SNAPSHOT) -> DataFrame:
    return listings.minimum_stay_mix(raw.raw_listings(spark, data_dir), before, after)


def listings_within_radius(spark, data_dir, snapshot=DEFAULT_SNAPSHOT, lat=None, lon=None, radius_km=1.5) -> DataFrame:
    """Listings within radius_km of a point; by default the point of the smallest listing id."""
    current = current_listings(spark, data_dir, snapshot, extra_columns=["latitude", "longitude"])
    if lat is None or lon is None:
        located = listings.with_coordinates(current)
        first = located.agg(F.min_by(F.struct("_lat", "_lon"), F.col("id")).alias("p")).first()["p"]
        if first is None:
            return listings.listings_within_radius(current.limit(0), 0.0, 0.0, radius_km)
        lat, lon = first["_lat"], first["_lon"]
    return listings.listings_within_radius(current, lat, lon, radius_km)


def room_type_price_pivot(spark, data_dir, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    return listings.room_type_price_pivot(raw.clean_listings(spark, data_dir, snapshot))


def price_rollup_city_neighbourhood(spark, data_dir, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    return listings.price_rollup_city_neighbourhood(raw.clean_listings(spark, data_dir, snapshot))


def top_listings_per_city(spark, data_dir, snapshot=DEFAULT_SNAPSHOT, k=5) -> DataFrame:
    return listings.top_listings_per_city(raw.clean_listings(spark, data_dir, snapshot), k=k)


def host_name_variants(spark, data_dir) -> DataFrame:
    return listings.host_name_variants(raw.raw_listings(spark, data_dir))


def new_and_removed_listings(spark, data_dir, old=EARLIER_SNAPSHOT, new=DEFAULT_SNAPSHOT) -> DataFrame:
    return listings.new_and_removed_listings(raw.raw_listings(spark, data_dir, old), raw.raw_listings(spark, data_dir, new))


def listing_history_scd2(spark, data_dir, table: str | None = None) -> DataFrame:
    """Merge each new snapshot in date order into the listing history table and return it."""
    current = current_listings(spark, data_dir, columns=history.TRACKED)
    snapshots = sorted(r[0] for r in raw.raw_listings(spark, data_dir).select("snapshot_date").distinct().collect())
    kept = spark.table(table) if table and table_exists(spark, table) else None
    merged = kept.agg(F.max("last_seen")).first()[0] if kept is not None else None
    new = [snapshot for snapshot in snapshots if merged is None or snapshot > merged]
    for snapshot in new:
        rows = current.filter(F.col("snapshot_date") == snapshot)
        kept = stage(spark, history.merge_listing_snapshot(kept, rows, snapshot), "listing-history")
    if table and new:
        kept = replace_table(spark, kept, table)
    return history.history_view(kept) if kept is not None else history.empty_history(spark)


def availability_by_city_day(spark, data_dir, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    return cal.availability_by_city_day(raw.clean_calendar(spark, data_dir, snapshot))


def occupancy_by_neighbourhood(spark, data_dir, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    keys = raw.raw_listings(spark, data_dir, snapshot).select("id", "city", "neighbourhood_cleansed").distinct()
    return cal.occupancy_by_neighbourhood(keys, raw.clean_calendar(spark, data_dir, snapshot))


def estimated_revenue_by_listing(spark, data_dir, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    return cal.estimated_revenue_by_listing(raw.clean_calendar(spark, data_dir, snapshot))


def weekend_price_premium(spark, data_dir, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    return cal.weekend_price_premium(raw.clean_calendar(spark, data_dir, snapshot))


def approx_price_quantiles_by_city(spark, data_dir, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    return cal.approx_price_quantiles_by_city(raw.clean_calendar(spark, data_dir, snapshot))


def availability_runs(spark, data_dir, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    return cal.availability_runs(raw.clean_calendar(spark, data_dir, snapshot))


def inferred_bookings_between_snapshots(spark, data_dir, old=EARLIER_SNAPSHOT, new=DEFAULT_SNAPSHOT) -> DataFrame:
    return cal.inferred_bookings_between_snapshots(raw.clean_calendar(spark, data_dir, snapshot=None), old, new)


def calendar_price_changes(spark, data_dir, old=EARLIER_SNAPSHOT, new=DEFAULT_SNAPSHOT) -> DataFrame:
    return cal.calendar_price_changes(raw.clean_calendar(spark, data_dir, snapshot=None), old, new)


def dedupe_calendar_days(spark, data_dir, table: str | None = None) -> DataFrame:
    """Write the deduplicated calendar and return it; each snapshot replaces its own partition."""
    deduped = cal.dedupe_calendar_days(raw.clean_calendar(spark, data_dir, snapshot=None))
    return keep_partitions(spark, deduped, "calendar-days", table, ["snapshot_date"])


def review_activity_by_month(spark, data_dir) -> DataFrame:
    return reviews.review_activity_by_month(
        reviews.current_reviews(raw.raw_reviews(spark, data_dir), ["city", "date", "reviewer_id"])
    )


def rolling_review_counts(spark, data_dir, last_month="2025-02-01") -> DataFrame:
    return reviews.rolling_review_counts(
        reviews.current_reviews(raw.raw_reviews(spark, data_dir), ["listing_id", "date"]), last_month
    )


def repeat_reviewers(spark, data_dir) -> DataFrame:
    return reviews.repeat_reviewers(
        reviews.current_reviews(raw.raw_reviews(spark, data_dir), ["reviewer_id", "listing_id", "city", "date"])
    )


def review_term_frequency(spark, data_dir, k=20) -> DataFrame:
    latest = reviews.latest_review_rows(raw.raw_reviews(spark, data_dir))
    return reviews.review_term_frequency(latest, k=k)


def review_counter_reconciliation(spark, data_dir) -> DataFrame:
    return reviews.review_counter_reconciliation(current_listings(spark, data_dir), raw.raw_reviews(spark, data_dir))


def approx_distinct_reviewers_by_city(spark, data_dir) -> DataFrame:
    return reviews.approx_distinct_reviewers_by_city(raw.raw_reviews(spark, data_dir))


def merge_reviews_incremental(spark, data_dir, table: str | None = None) -> DataFrame:
    """Merge each snapshot's reviews file in date order into the merged reviews table."""
    rows = raw.raw_reviews(spark, data_dir)
    snapshots = sorted(r[0] for r in rows.select("snapshot_date").distinct().collect())
    kept = spark.table(table) if table and table_exists(spark, table) else None
    for snapshot in snapshots:
        merged = reviews.merge_reviews(kept, rows.filter(F.col("snapshot_date") == snapshot), snapshot)
        kept = stage(spark, merged, "merged-reviews")
    if table and snapshots:
        kept = replace_table(spark, kept, table)
    if kept is None:
        empty = transforms.transform_reviews(rows.limit(0))
        kept = reviews.merge_reviews(None, empty, "")
    return reviews.with_late_flag(kept).select(
        "id", "listing_id", "review_date", "reviewer_id", "comments", "city", "first_seen", "last_seen", "late"
    )


# Reference SQL (DuckDB, raw tables registered under their own names) stating each job's result.
_S = "2025-03-19"
_LALL = sql.clean_listings(None)
_LATEST_S = f"{_LALL}, {sql.latest_listings(_S)}"
_LATEST_ALL = f"{_LALL}, {sql.latest_listings(None)}"
_C = sql.clean_calendar(_S)
_CALL = sql.clean_calendar(None)
_R = sql.latest_reviews()


def _r2(expr: str) -> str:
    """Half-up rounding to 2 places of an exact (decimal) expression."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,10)), 2) AS DOUBLE)"


LATEST_LISTING_ROWS_SQL = f"""
WITH {_LATEST_ALL}
SELECT id, snapshot_date, city, last_scraped, price, host_id, host_name, room_type, neighbourhood_cleansed,
       number_of_reviews, amenities, copies FROM LL
"""

HOST_PORTFOLIO_SUMMARY_SQL = f"""
WITH {_LATEST_S}
SELECT host_id, count(*) AS listings, count(DISTINCT city) AS cities,
       count(*) FILTER (WHERE room_type = 'Entire home/apt') AS entire_homes, {sql.exact_mean('price')} AS avg_price,
       CAST(sum(number_of_reviews) AS BIGINT) AS total_reviews, count(DISTINCT host_name) AS name_spellings
FROM LL GROUP BY host_id
"""

MULTI_LISTING_HOST_SHARE_SQL = f"""
WITH {_LATEST_S}, H AS (SELECT city, host_id, count(*) AS n FROM LL GROUP BY city, host_id)
SELECT city, CAST(sum(n) AS BIGINT) AS listings, count(host_id) AS hosts,
       CAST(coalesce(sum(n) FILTER (WHERE n >= 2), 0) AS BIGINT) AS multi_host_listings,
       {sql.pct('coalesce(sum(n) FILTER (WHERE n >= 2), 0)', 'sum(n)')} AS share_pct
FROM H GROUP BY city
"""

PRICE_RANK_IN_NEIGHBOURHOOD_SQL = f"""
WITH {_LATEST_S}, P AS (SELECT * FROM LL WHERE price IS NOT NULL)
SELECT city, neighbourhood_cleansed, id, price,
       CAST(rank() OVER (PARTITION BY city, neighbourhood_cleansed ORDER BY price DESC) AS INTEGER) AS price_rank,
       count(*) OVER (PARTITION BY city, neighbourhood_cleansed) AS group_size,
       CASE WHEN count(*) OVER (PARTITION BY city, neighbourhood_cleansed) = 1 THEN 0.0 ELSE
       {sql.pct('rank() OVER (PARTITION BY city, neighbourhood_cleansed ORDER BY price DESC) - 1',
                'count(*) OVER (PARTITION BY city, neighbourhood_cleansed) - 1')} END AS price_percentile
FROM P
"""

PRICE_OUTLIERS_BY_NEIGHBOURHOOD_SQL = f"""
WITH {_LATEST_S}, P AS (SELECT city, neighbourhood_cleansed, id, price,
       row_number() OVER (PARTITION BY city, neighbourhood_cleansed ORDER BY price) AS pos,
       count(*) OVER (PARTITION BY city, neighbourhood_cleansed) AS n FROM LL WHERE price IS NOT NULL),
Q AS (SELECT city, neighbourhood_cleansed, max(price) FILTER (WHERE pos = ceil(0.25 * n)) AS q1,
             max(price) FILTER (WHERE pos = ceil(0.75 * n)) AS q3
      FROM P WHERE n >= 4 GROUP BY city, neighbourhood_cleansed)
SELECT P.city, P.neighbourhood_cleansed, id, price, q1, q3
FROM P JOIN Q ON P.city IS NOT DISTINCT FROM Q.city AND P.neighbourhood_cleansed IS NOT DISTINCT FROM Q.neighbourhood_cleansed
WHERE CAST(price AS DECIMAL(38,10)) > CAST(q3 AS DECIMAL(38,10)) + 3 * (CAST(q3 AS DECIMAL(38,10)) - CAST(q1 AS DECIMAL(38,10)))
   OR CAST(price AS DECIMAL(38,10)) < CAST(q1 AS DECIMAL(38,10)) - 3 * (CAST(q3 AS DECIMAL(38,10)) - CAST(q1 AS DECIMAL(38,10)))
"""

LISTING_PRICE_CHANGES_SQL = f"""
WITH {_LATEST_ALL}
SELECT n.id, n.city, o.price AS old_price, n.price AS new_price,
       CASE WHEN o.price <> 0 THEN {_r2('(CAST(n.price AS DECIMAL(38,10)) - CAST(o.price AS DECIMAL(38,10))) * 100 / CAST(o.price AS DECIMAL(38,10))')} END AS change_pct
FROM LL n JOIN LL o ON n.id = o.id AND n.snapshot_date = '2025-03-19' AND o.snapshot_date = '2024-12-27'
WHERE n.price IS NOT NULL AND o.price IS NOT NULL AND n.price <> o.price
"""

AMENITY_FREQUENCY_SQL = f"""
WITH {_LATEST_S},
A AS (SELECT DISTINCT city, id, unnest(CASE WHEN json_valid(amenities) AND json_type(amenities) = 'ARRAY'
      THEN from_json(amenities, '["VARCHAR"]') END) AS amenity FROM LL),
T AS (SELECT city, count(*) AS n FROM LL GROUP BY city)
SELECT A.city, amenity, count(*) AS listings, {sql.pct('count(*)', 'any_value(T.n)')} AS pct_of_listings
FROM A JOIN T USING (city) WHERE amenity IS NOT NULL GROUP BY A.city, amenity
"""

ROOM_TYPE_PRICE_PIVOT_SQL = f"""
WITH {sql.clean_listings(_S)}
SELECT city,
       {sql.exact_mean("CASE WHEN room_type = 'Entire home/apt' THEN price END")} AS entire_home_apt,
       {sql.exact_mean("CASE WHEN room_type = 'Private room' THEN price END")} AS private_room,
       {sql.exact_mean("CASE WHEN room_type = 'Shared room' THEN price END")} AS shared_room,
       {sql.exact_mean("CASE WHEN room_type = 'Hotel room' THEN price END")} AS hotel_room
FROM L WHERE price IS NOT NULL GROUP BY city
"""

PRICE_ROLLUP_CITY_NEIGHBOURHOOD_SQL = f"""
WITH {sql.clean_listings(_S)}
SELECT CASE grouping(city, neighbourhood_cleansed) WHEN 0 THEN 'neighbourhood' WHEN 1 THEN 'city' ELSE 'all' END AS level,
       city, neighbourhood_cleansed, count(*) AS listings, {sql.exact_mean('price')} AS avg_price
FROM L WHERE price IS NOT NULL GROUP BY ROLLUP (city, neighbourhood_cleansed)
"""

TOP_LISTINGS_PER_CITY_SQL = f"""
WITH {sql.clean_listings(_S)}, K AS (SELECT city, id, max(number_of_reviews) AS number_of_reviews FROM L GROUP BY city, id)
SELECT city, CAST(rk AS INTEGER) AS rank, id, number_of_reviews FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY number_of_reviews DESC NULLS LAST, id) AS rk FROM K)
WHERE rk <= 5
"""

HOST_NAME_VARIANTS_SQL = """
WITH N AS (SELECT DISTINCT host_id, host_name FROM raw_listings WHERE host_name IS NOT NULL)
SELECT host_id, count(*) AS spellings, list_sort(list(host_name)) AS names,
       count(DISTINCT lower(trim(nfc_normalize(host_name), ' \t\n\r\x0B\f'))) = 1 AS same_when_normalized
FROM N GROUP BY host_id HAVING count(*) >= 2
"""

NEW_AND_REMOVED_LISTINGS_SQL = """
WITH A AS (SELECT DISTINCT city, id FROM raw_listings WHERE snapshot_date = '2024-12-27'),
B AS (SELECT DISTINCT city, id FROM raw_listings WHERE snapshot_date = '2025-03-19'),
J AS (SELECT coalesce(A.city, B.city) AS city, A.id AS a, B.id AS b FROM A FULL JOIN B ON A.city = B.city AND A.id = B.id)
SELECT city, count(*) FILTER (WHERE a IS NULL) AS new_listings, count(*) FILTER (WHERE b IS NULL) AS removed_listings,
       count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS retained_listings
FROM J GROUP BY city
"""

AVAILABILITY_BY_CITY_DAY_SQL = f"""
WITH {_C}
SELECT city, calendar_date, count(*) AS total_rows, count(*) FILTER (WHERE available) AS available_rows,
       {sql.pct('count(*) FILTER (WHERE available)', 'count(*)')} AS pct_available
FROM C GROUP BY city, calendar_date
"""

OCCUPANCY_BY_NEIGHBOURHOOD_SQL = f"""
WITH {_C}, K AS (SELECT DISTINCT id, city, neighbourhood_cleansed FROM raw_listings WHERE snapshot_date = '{_S}')
SELECT K.city, neighbourhood_cleansed, count(DISTINCT K.id) AS listings,
       count(*) FILTER (WHERE NOT available) AS booked_days, count(*) AS total_days,
       {sql.pct('count(*) FILTER (WHERE NOT available)', 'count(*)')} AS occupancy_rate
FROM C JOIN K ON C.listing_id = K.id AND C.city = K.city GROUP BY K.city, neighbourhood_cleansed
"""

ESTIMATED_REVENUE_BY_LISTING_SQL = f"""
WITH {_C}
SELECT city, listing_id, count(*) FILTER (WHERE NOT available) AS booked_days,
       count(*) FILTER (WHERE NOT available AND price IS NOT NULL) AS priced_booked_days,
       CAST(sum(CAST(price AS DECIMAL(38,10))) FILTER (WHERE NOT available AND price IS NOT NULL) AS DOUBLE) AS estimated_revenue
FROM C GROUP BY city, listing_id
"""

WEEKEND_PRICE_PREMIUM_SQL = f"""
WITH {_C}, W AS (SELECT city,
  sum(CAST(price AS DECIMAL(38,10))) FILTER (WHERE dayofweek(calendar_date) IN (5, 6)) AS sw,
  count(*) FILTER (WHERE dayofweek(calendar_date) IN (5, 6)) AS nw,
  sum(CAST(price AS DECIMAL(38,10))) FILTER (WHERE dayofweek(calendar_date) NOT IN (5, 6)) AS sd,
  count(*) FILTER (WHERE dayofweek(calendar_date) NOT IN (5, 6)) AS nd
  FROM C WHERE price > 0 AND calendar_date IS NOT NULL GROUP BY city)
SELECT city, {sql.exact_mean_from('sw', 'nw')} AS weekend_avg, {sql.exact_mean_from('sd', 'nd')} AS weekday_avg,
       CASE WHEN nw > 0 AND nd > 0 AND sd <> 0 THEN
         {_r2('(CAST(sw AS DECIMAL(38,10)) * nd - CAST(sd AS DECIMAL(38,10)) * nw) * 100 / (CAST(sd AS DECIMAL(38,10)) * nw)')}
       END AS premium_pct
FROM W
"""

AVAILABILITY_RUNS_SQL = f"""
WITH {_C}, K AS (SELECT DISTINCT city, listing_id FROM C),
O AS (SELECT DISTINCT city, listing_id, calendar_date FROM C WHERE available AND calendar_date IS NOT NULL),
G AS (SELECT *, calendar_date - CAST(row_number() OVER (PARTITION BY city, listing_id ORDER BY calendar_date) AS INTEGER) AS g FROM O),
RU AS (SELECT city, listing_id, g, count(*) AS len, min(calendar_date) AS start FROM G GROUP BY ALL),
S AS (SELECT city, listing_id, sum(len) AS open_days, count(*) AS runs, max(len) AS longest,
      arg_min(start, (-len, start)) AS longest_start FROM RU GROUP BY ALL)
SELECT K.city, K.listing_id, CAST(coalesce(open_days, 0) AS BIGINT) AS open_days, coalesce(runs, 0) AS runs,
       CAST(coalesce(longest, 0) AS INTEGER) AS longest_run, longest_start AS longest_run_start
FROM K LEFT JOIN S USING (city, listing_id)
"""

INFERRED_BOOKINGS_BETWEEN_SNAPSHOTS_SQL = f"""
WITH {_CALL}, D AS (SELECT city, listing_id, snapshot_date, calendar_date, bool_or(available) AS open
      FROM C WHERE calendar_date IS NOT NULL AND snapshot_date IN ('2024-12-27', '2025-03-19') GROUP BY ALL),
O AS (SELECT * FROM D WHERE snapshot_date = '2024-12-27'), N AS (SELECT * FROM D WHERE snapshot_date = '2025-03-19'),
BOTH_ AS (SELECT DISTINCT O.city, O.listing_id FROM O JOIN N USING (city, listing_id))
SELECT B.city, B.listing_id,
  (SELECT count(*) FROM O JOIN N USING (city, listing_id, calendar_date) WHERE O.city = B.city AND O.listing_id = B.listing_id) AS common_days,
  (SELECT count(*) FROM O JOIN N USING (city, listing_id, calendar_date) WHERE O.city = B.city AND O.listing_id = B.listing_id AND O.open AND NOT N.open) AS newly_booked_days,
  (SELECT count(*) FROM O JOIN N USING (city, listing_id, calendar_date) WHERE O.city = B.city AND O.listing_id = B.listing_id AND NOT O.open AND N.open) AS newly_opened_days
FROM BOTH_ B
"""

DEDUPE_CALENDAR_DAYS_SQL = f"""
WITH {_CALL}
SELECT listing_id, calendar_date, snapshot_date,
  CASE WHEN count(DISTINCT ROW(city)) = 1 THEN any_value(city) END AS city,
  CASE WHEN count(DISTINCT ROW(available)) = 1 THEN any_value(available) END AS available,
  CASE WHEN count(DISTINCT ROW(price)) = 1 THEN any_value(price) END AS price,
  count(*) AS copies,
  count(DISTINCT ROW(available, price, adjusted_price, minimum_nights, maximum_nights, city)) > 1 AS conflict
FROM C WHERE calendar_date IS NOT NULL GROUP BY listing_id, calendar_date, snapshot_date
"""

CALENDAR_PRICE_CHANGES_SQL = f"""
WITH {_CALL}, D AS (SELECT listing_id, calendar_date, snapshot_date,
  CASE WHEN count(DISTINCT ROW(city)) = 1 THEN any_value(city) END AS city,
  CASE WHEN count(DISTINCT ROW(price)) = 1 THEN any_value(price) END AS price
  FROM C WHERE calendar_date >= DATE '{_S}' GROUP BY listing_id, calendar_date, snapshot_date)
SELECT n.listing_id, n.calendar_date, n.city, o.price AS old_price, n.price AS new_price,
       CASE WHEN o.price <> 0 THEN {_r2('(CAST(n.price AS DECIMAL(38,10)) - CAST(o.price AS DECIMAL(38,10))) * 100 / CAST(o.price AS DECIMAL(38,10))')} END AS change_pct
FROM D n JOIN D o USING (listing_id, calendar_date)
WHERE n.snapshot_date = '{_S}' AND o.snapshot_date = '{EARLIER_SNAPSHOT}' AND n.price <> o.price
"""

REVIEW_ACTIVITY_BY_MONTH_SQL = f"""
WITH {_R}
SELECT city, CAST(date_trunc('month', review_date) AS DATE) AS month, count(*) AS reviews,
       count(DISTINCT reviewer_id) AS reviewers
FROM R WHERE review_date IS NOT NULL GROUP BY ALL
"""

ROLLING_REVIEW_COUNTS_SQL = f"""
WITH {_R}, M AS (SELECT listing_id, CAST(date_trunc('month', review_date) AS DATE) AS month, count(*) AS n
      FROM R WHERE review_date IS NOT NULL GROUP BY ALL),
F AS (SELECT listing_id, min(month) AS first FROM M GROUP BY listing_id HAVING min(month) <= DATE '2025-02-01'),
G AS (SELECT listing_id, CAST(unnest(generate_series(first, DATE '2025-02-01', INTERVAL 1 MONTH)) AS DATE) AS month FROM F)
SELECT G.listing_id, G.month, CAST(coalesce(M.n, 0) AS BIGINT) AS reviews_in_month,
       CAST((SELECT coalesce(sum(n), 0) FROM M M2 WHERE M2.listing_id = G.listing_id AND M2.month <= G.month
             AND M2.month > G.month - INTERVAL 12 MONTH) AS BIGINT) AS reviews_trailing_12m
FROM G LEFT JOIN M USING (listing_id, month)
"""

REPEAT_REVIEWERS_SQL = f"""
WITH {_R}
SELECT reviewer_id, count(*) AS reviews, count(DISTINCT listing_id) AS listings, count(DISTINCT city) AS cities,
       min(review_date) AS first_review_date, max(review_date) AS last_review_date
FROM R GROUP BY reviewer_id HAVING count(DISTINCT listing_id) >= 2
"""

LICENSE_COMPLIANCE_BY_CITY_SQL = f"""
WITH A AS (SELECT city, room_type, id, bool_or(coalesce(regexp_matches(license, '[0-9]'), false)) AS shown FROM raw_listings
           WHERE snapshot_date = '{_S}' AND {sql.parse_int('availability_365')} > 0 GROUP BY ALL)
SELECT city, room_type, count(*) AS active_listings, count(*) FILTER (WHERE shown) AS licensed_listings,
       {sql.pct('count(*) FILTER (WHERE shown)', 'count(*)')} AS licensed_pct
FROM A GROUP BY city, room_type
"""

MINIMUM_STAY_MIX_SQL = f"""
WITH L AS (SELECT city, id, snapshot_date = '{_S}' AS late, min({sql.parse_int('minimum_nights')}) AS minimum_nights
           FROM raw_listings WHERE snapshot_date IN ('{EARLIER_SNAPSHOT}', '{_S}') GROUP BY ALL),
M AS (SELECT city, minimum_nights, count(*) FILTER (WHERE NOT late) AS a, count(*) FILTER (WHERE late) AS b FROM L GROUP BY ALL),
T AS (SELECT *, sum(a) OVER (PARTITION BY city) AS na, sum(b) OVER (PARTITION BY city) AS nb FROM M)
SELECT city, minimum_nights, a AS listings_before, b AS listings_after, {sql.pct('a', 'na')} AS pct_before,
       {sql.pct('b', 'nb')} AS pct_after,
       sign(b * na - a * nb) * ((abs(b * na - a * nb) * 20000 + na * nb) // nullif(2 * na * nb, 0)) / 100.0 AS change_points
FROM T
"""

REVIEW_TERM_FREQUENCY_SQL = """
WITH R AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC) AS rn
           FROM raw_reviews) WHERE rn = 1),
T AS (SELECT city, id, unnest(regexp_split_to_array(lower(nfc_normalize(comments)), '[^\\p{L}\\p{Nd}]+')) AS term
      FROM R WHERE comments IS NOT NULL),
PT AS (SELECT city, id, term, count(*) AS n FROM T WHERE term <> '' GROUP BY ALL),
A AS (SELECT city, term, count(*) AS reviews, sum(n) AS occurrences FROM PT GROUP BY ALL)
SELECT city, CAST(rk AS INTEGER) AS rank, term, reviews, CAST(occurrences AS BIGINT) AS occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY reviews DESC, term) AS rk FROM A) WHERE rk <= 20
"""

REVIEW_COUNTER_RECONCILIATION_SQL = f"""
WITH {_LATEST_ALL}, D AS (SELECT listing_id, snapshot_date, city, count(DISTINCT id) AS n FROM raw_reviews GROUP BY ALL)
SELECT LL.snapshot_date, LL.id, number_of_reviews AS counter, coalesce(D.n, 0) AS review_rows,
       number_of_reviews - coalesce(D.n, 0) AS difference
FROM LL LEFT JOIN D ON D.listing_id = LL.id AND D.snapshot_date = LL.snapshot_date AND D.city = LL.city
"""

MERGE_REVIEWS_INCREMENTAL_SQL = f"""
WITH {_R}, S AS (SELECT id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen FROM raw_reviews GROUP BY id),
E AS (SELECT min(snapshot_date) AS earliest FROM raw_reviews)
SELECT R.id, listing_id, review_date, reviewer_id, comments, city, first_seen, last_seen,
       coalesce(first_seen > earliest AND review_date < CAST(earliest AS DATE), false) AS late
FROM R JOIN S USING (id), E
"""

LISTINGS_WITHIN_RADIUS_SQL = f"""
WITH {_LATEST_S}, G AS (SELECT id, city, {sql.parse_double('latitude')} AS lat, {sql.parse_double('longitude')} AS lon FROM LL),
P AS (SELECT lat AS plat, lon AS plon FROM G WHERE id = (SELECT min(id) FROM G WHERE lat IS NOT NULL AND lon IS NOT NULL)),
D AS (SELECT id, city, 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(lat - plat) / 2), 2)
        + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2)))) AS distance_km
      FROM G, P WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT id, city, distance_km FROM D WHERE distance_km <= 1.5
"""

LISTING_HISTORY_SCD2_SQL = f"""
WITH {_LATEST_ALL},
S AS (SELECT id, snapshot_date, price, room_type, host_id, neighbourhood_cleansed,
             lag(price) OVER w AS p1, lag(room_type) OVER w AS p2, lag(host_id) OVER w AS p3,
             lag(neighbourhood_cleansed) OVER w AS p4, row_number() OVER w AS rn,
             max(snapshot_date) OVER (PARTITION BY id) AS last_snapshot
      FROM LL WINDOW w AS (PARTITION BY id ORDER BY snapshot_date)),
V AS (SELECT * FROM S WHERE rn = 1 OR price IS DISTINCT FROM p1 OR room_type IS DISTINCT FROM p2
      OR host_id IS DISTINCT FROM p3 OR neighbourhood_cleansed IS DISTINCT FROM p4)
SELECT id, snapshot_date AS valid_from, lead(snapshot_date) OVER (PARTITION BY id ORDER BY snapshot_date) AS valid_to,
       price, room_type, host_id, neighbourhood_cleansed,
       (lead(snapshot_date) OVER (PARTITION BY id ORDER BY snapshot_date) IS NULL
        AND last_snapshot = (SELECT max(snapshot_date) FROM raw_listings)) AS is_current
FROM V
"""

REFERENCE_SQL = {
    "latest_listing_rows": LATEST_LISTING_ROWS_SQL,
    "listing_history_scd2": LISTING_HISTORY_SCD2_SQL,
    "host_portfolio_summary": HOST_PORTFOLIO_SUMMARY_SQL,
    "multi_listing_host_share": MULTI_LISTING_HOST_SHARE_SQL,
    "price_rank_in_neighbourhood": PRICE_RANK_IN_NEIGHBOURHOOD_SQL,
    "price_outliers_by_neighbourhood": PRICE_OUTLIERS_BY_NEIGHBOURHOOD_SQL,
    "listing_price_changes": LISTING_PRICE_CHANGES_SQL,
    "amenity_frequency": AMENITY_FREQUENCY_SQL,
    "room_type_price_pivot": ROOM_TYPE_PRICE_PIVOT_SQL,
    "price_rollup_city_neighbourhood": PRICE_ROLLUP_CITY_NEIGHBOURHOOD_SQL,
    "top_listings_per_city": TOP_LISTINGS_PER_CITY_SQL,
    "host_name_variants": HOST_NAME_VARIANTS_SQL,
    "new_and_removed_listings": NEW_AND_REMOVED_LISTINGS_SQL,
    "availability_by_city_day": AVAILABILITY_BY_CITY_DAY_SQL,
    "occupancy_by_neighbourhood": OCCUPANCY_BY_NEIGHBOURHOOD_SQL,
    "estimated_revenue_by_listing": ESTIMATED_REVENUE_BY_LISTING_SQL,
    "weekend_price_premium": WEEKEND_PRICE_PREMIUM_SQL,
    "availability_runs": AVAILABILITY_RUNS_SQL,
    "inferred_bookings_between_snapshots": INFERRED_BOOKINGS_BETWEEN_SNAPSHOTS_SQL,
    "dedupe_calendar_days": DEDUPE_CALENDAR_DAYS_SQL,
    "review_activity_by_month": REVIEW_ACTIVITY_BY_MONTH_SQL,
    "rolling_review_counts": ROLLING_REVIEW_COUNTS_SQL,
    "repeat_reviewers": REPEAT_REVIEWERS_SQL,
    "license_compliance_by_city": LICENSE_COMPLIANCE_BY_CITY_SQL,
    "minimum_stay_mix": MINIMUM_STAY_MIX_SQL,
    "calendar_price_changes": CALENDAR_PRICE_CHANGES_SQL,
    "review_term_frequency": REVIEW_TERM_FREQUENCY_SQL,
    "review_counter_reconciliation": REVIEW_COUNTER_RECONCILIATION_SQL,
    "merge_reviews_incremental": MERGE_REVIEWS_INCREMENTAL_SQL,
    "listings_within_radius": LISTINGS_WITHIN_RADIUS_SQL,
}
