"""Hand-built edge cases for the cleaning rules and the table transforms."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions import cleaning
from staylens.operators import transforms


def _apply(spark, values, rule, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(rule(F.col("v"))).collect()]


def test_clean_price_reads_money_without_locale(spark):
    got = _apply(spark, ["$1,250.00", "$0.00", "-$5", "1.234,56", "R$100", "N/A", "", None, "NaN", "1e2"],
                 cleaning.clean_price)
    assert got == [1250.0, 0.0, -5.0, 1.23456, None, None, None, None, None, 100.0]


def test_clean_text_order_of_steps(spark):
    values = ['see https://a.b/c, "ok"', "a\r\nb", "www.a.b\nnext", "awww.nice", "HTTP://A.B", 'ww"w.x']
    assert _apply(spark, values, cleaning.clean_text) == ["see  ok", "a  b", " next", "a", "HTTP://A.B", "www.x"]
    assert _apply(spark, ["www.x"], cleaning.clean_text) == [""]


def test_flatten_newlines_keeps_urls_and_quotes(spark):
    assert _apply(spark, ['"a"\nwww.b', "x\r\ny"], cleaning.flatten_newlines) == ['"a" www.b', "x  y"]


def test_parse_int_truncates_and_bounds(spark):
    got = _apply(spark, ["2", "2.0", "2.7", "two", "3000000000", "2147483647", "-0.5", " 3 ", "studio", "", "\u0661\u0662"],
                 cleaning.parse_int)
    assert got == [2, 2, 2, None, None, 2147483647, 0, 3, None, None, None]


def test_parse_float_reads_numbers_only(spark):
    got = _apply(spark, ["1.5", "4.87", "Infinity", "1e39", "abc"], cleaning.parse_float)
    assert got[0] == 1.5 and abs(got[1] - 4.87) < 1e-6 and got[2:] == [None, None, None]


def test_parse_date_requires_real_iso_days(spark):
    got = _apply(spark, ["2024-02-29", "2025-02-30", "2025-3-9", "19/03/2025", "2024/11/02", "unknown", " 2024-01-01"],
                 cleaning.parse_date)
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None]


def test_parse_flag(spark):
    assert _apply(spark, ["t", "T", "f", "true", "yes", "1", None], cleaning.parse_flag) == [
        True, True, False, False, False, False, None]


def test_calendar_transform_is_safe_on_typed_tables(spark):
    raw = spark.createDataFrame(
        [(1, "2025-03-19", "t", "$10.00", None, "x"), (1, "2025-03-20", None, "$0.00", "$1.00", "y")],
        "listing_id long, date string, available string, price string, adjusted_price string, extra string",
    )
    once = transforms.transform_calendar(raw)
    twice = transforms.retransform_calendar(once)
    assert once.columns == ["listing_id", "calendar_date", "available", "price", "adjusted_price", "extra"]
    assert twice.schema == once.schema
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)
    assert dict(once.dtypes)["available"] == "boolean"


def test_listing_transform_skips_absent_and_keeps_unknown_columns(spark):
    raw = spark.createDataFrame([(5, "$1,000.00", "2", "keep me")], "id long, price string, beds string, mystery string")
    out = transforms.transform_listings(raw, as_of="2025-03-19")
    assert out.columns == ["id", "price", "beds", "mystery", "processed_date"]
    assert out.first().asDict() == {"id": 5, "price": 1000.0, "beds": 2, "mystery": "keep me",
                                    "processed_date": "2025-03-19"}


def test_light_listing_profile_keeps_typed_values_and_replaces_processed_date(spark):
    raw = spark.createDataFrame([(1, "$12.50", "3", "4.87", "0.5", "a\nb")],
                                "id long, price string, beds string, review_scores_rating string, "
                                "reviews_per_month string, name string")
    stored = transforms.transform_listings(raw, as_of="2025-03-01")
    again = transforms.retransform_listings(stored, as_of="2025-03-19")
    assert again.schema == stored.schema
    a, b = stored.first().asDict(), again.first().asDict()
    assert b.pop("processed_date") == "2025-03-19" and a.pop("processed_date") == "2025-03-01"
    assert a == b


def test_reviews_light_profile_is_idempotent(spark):
    raw = spark.createDataFrame([(1, 10, "2024-11-02", "a\r\nb https://x.y")],
                                "listing_id long, id long, date string, comments string")
    once = transforms.retransform_reviews(raw)
    assert once.first()["comments"] == "a  b https://x.y"
    assert once.first()["review_date"] == dt.date(2024, 11, 2)
    assert transforms.retransform_reviews(once).collect() == once.collect()
    assert transforms.retransform_reviews(transforms.transform_reviews(raw)).collect() == (
        transforms.transform_reviews(raw).collect())


def test_stamp_partitions_replaces_and_moves_last(spark):
    df = spark.createDataFrame([("x", "old", 1, "2020-01-01")], "city string, a string, b int, snapshot_date string")
    out = transforms.stamp_partitions(df, "porto-claro", "2025-03-19")
    assert out.columns == ["a", "b", "city", "snapshot_date"]
    assert tuple(out.first()) == ("old", 1, "porto-claro", "2025-03-19")


@pytest.mark.parametrize("dtype", [T.DateType()])
def test_parse_dates_leaves_date_columns(spark, dtype):
    df = spark.createDataFrame([(dt.date(2024, 1, 2),)], T.StructType([T.StructField("review_date", dtype)]))
    assert transforms.parse_dates(df, ["review_date"]).first()[0] == dt.date(2024, 1, 2)
