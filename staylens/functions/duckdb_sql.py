"""DuckDB spellings of the cleaning rules and exact measures, for reference SQL.

The reference SQL of a job restates its result independently of Spark, over the
raw tables registered as views under their own names. These helpers return SQL
text fragments; the exact means and percentages use integer arithmetic on whole
cents, so they round half up exactly like the Spark decimal measures.
"""

from __future__ import annotations

NUMBER_RE = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def number_text(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '{NUMBER_RE}') THEN trim({x}) END)"


def finite(x: str) -> str:
    return f"(CASE WHEN isfinite({x}) THEN {x} END)"


def clean_price(x: str) -> str:
    stripped = f"replace(replace({x}, '$', ''), ',', '')"
    return finite(f"TRY_CAST({number_text(stripped)} AS DOUBLE)")


def parse_int(x: str) -> str:
    d = f"trunc(TRY_CAST({number_text(x)} AS DOUBLE))"
    return f"(CASE WHEN {d} BETWEEN -2147483648 AND 2147483647 THEN CAST({d} AS INTEGER) END)"


def parse_float(x: str) -> str:
    return finite(f"TRY_CAST({number_text(x)} AS FLOAT)")


def parse_date(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN TRY_CAST({x} AS DATE) END)"


def parse_flag(x: str) -> str:
    return f"(lower({x}) = 't')"


def clean_text(x: str) -> str:
    no_urls = f"regexp_replace({x}, '(https?://|www\\.)[^ \\t\\n\\x0B\\f\\r]+', '', 'g')"
    return f"replace(replace(replace({no_urls}, chr(13), ' '), chr(10), ' '), '\"', '')"


def exact_mean(x: str) -> str:
    """Mean of a money column rounded half up to 2 places, from whole cents."""
    cents = f"sum(CAST(round({x} * 100) AS HUGEINT))"
    n = f"count({x})"
    return f"(CASE WHEN {n} > 0 THEN CAST(((2 * {cents} + {n}) // (2 * {n})) AS DOUBLE) / 100 END)"


def pct(a: str, n: str) -> str:
    """100 * a / n rounded half up to 2 places."""
    return (f"(CASE WHEN ({n}) > 0 THEN CAST(((20000 * CAST({a} AS HUGEINT) + ({n})) // (2 * ({n}))) AS DOUBLE) / 100 END)")


def clean_listings(snapshot: str | None = "2025-03-19", alias: str = "L") -> str:
    """A CTE body: raw listings of one snapshot (all when None) cleaned as transform_listings."""
    where = f"WHERE snapshot_date = '{snapshot}'" if snapshot else ""
    ints = ["accommodates", "beds", "number_of_reviews", "minimum_nights", "maximum_nights"]
    floats = ["bathrooms", "bedrooms", "review_scores_rating", "reviews_per_month"]
    texts = ["name", "description", "neighborhood_overview", "host_about"]
    dates = ["last_scraped", "host_since", "first_review", "last_review"]
    replaced = [f"{parse_int(c)} AS {c}" for c in ints] + [f"{parse_float(c)} AS {c}" for c in floats]
    replaced += [f"{clean_text(c)} AS {c}" for c in texts] + [f"{parse_date(c)} AS {c}" for c in dates]
    replaced.append(f"{clean_price('price')} AS price")
    excluded = ", ".join(ints + floats + texts + dates + ["price"])
    return f"{alias} AS (SELECT * EXCLUDE ({excluded}), {', '.join(replaced)} FROM raw_listings {where})"


def clean_calendar(snapshot: str | None = "2025-03-19", alias: str = "C") -> str:
    where = f"WHERE snapshot_date = '{snapshot}'" if snapshot else ""
    return (
        f"{alias} AS (SELECT listing_id, {parse_date('date')} AS calendar_date, {parse_flag('available')} AS available, "
        f"{clean_price('price')} AS price, {clean_price('adjusted_price')} AS adjusted_price, "
        f"minimum_nights, maximum_nights, city, snapshot_date FROM raw_calendar {where})"
    )


def latest_reviews(alias: str = "R") -> str:
    """A CTE body: one cleaned row per review id from the latest snapshot containing it."""
    return (
        f"{alias} AS (SELECT id, listing_id, {parse_date('date')} AS review_date, reviewer_id, reviewer_name, "
        f"{clean_text('comments')} AS comments, city, snapshot_date FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY id ORDER BY snapshot_date DESC) AS rn FROM raw_reviews) WHERE rn = 1)"
    )


def latest_listings(snapshot: str | None = "2025-03-19", alias: str = "LL") -> str:
    """A CTE body over a cleaned-listings CTE named L: one row per (snapshot_date, id), latest scrape."""
    where = f"WHERE snapshot_date = '{snapshot}'" if snapshot else ""
    return (
        f"{alias} AS (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY snapshot_date, id) AS copies, "
        f"row_number() OVER (PARTITION BY snapshot_date, id ORDER BY last_scraped DESC NULLS LAST, "
        f"price DESC NULLS LAST) AS rn FROM L {where}) WHERE rn = 1)"
    )


def parse_double(x: str) -> str:
    return finite(f"TRY_CAST({number_text(x)} AS DOUBLE)")


def exact_mean_from(total: str, n: str) -> str:
    """Mean from a decimal sum and a count, rounded half up to 2 places."""
    return f"(CASE WHEN {n} > 0 THEN CAST(round(CAST({total} AS DECIMAL(38,10)) / {n}, 2) AS DOUBLE) END)"
