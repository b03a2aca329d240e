"""Approximate jobs stay within their stated error against exact answers computed by DuckDB."""

from __future__ import annotations

import bisect
import math

import pytest

from compare import duckdb_rows
from staylens.functions import duckdb_sql as sql
from staylens.plans import insights


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_quantiles_rank_within_one_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r["city"]: r for r in insights.approx_price_quantiles_by_city(spark, data_dir).collect()}
    _, rows = duckdb_rows(data_dir, f"WITH {sql.clean_calendar('2025-03-19')} SELECT city, price FROM C WHERE price > 0")
    prices = {}
    for city, price in rows:
        prices.setdefault(city, []).append(price)
    assert set(got) == set(prices)
    for city, values in prices.items():
        values.sort()
        n, row = len(values), got[city]
        assert row["n"] == n
        assert row["p25"] <= row["p50"] <= row["p75"] <= row["p90"]
        for p, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            first, last = bisect.bisect_left(values, row[col]) + 1, bisect.bisect_right(values, row[col])
            assert first <= last
            assert first - 0.01 * n <= math.ceil(p * n) <= last + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_reviewers_within_five_percent_and_exact_when_small(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {(r["city"], r["snapshot_date"]): r for r in insights.approx_distinct_reviewers_by_city(spark, data_dir).collect()}
    _, exact = duckdb_rows(data_dir, "SELECT city, snapshot_date, count(DISTINCT reviewer_id), count(*) "
                                     "FROM raw_reviews GROUP BY ALL")
    assert len(got) == len(exact)
    for city, snapshot, reviewers, rows in exact:
        row = got[(city, snapshot)]
        assert row["review_rows"] == rows
        if reviewers < 100:
            assert row["reviewers_estimate"] == reviewers
        else:
            assert abs(row["reviewers_estimate"] - reviewers) <= 0.05 * reviewers
