"""Table-level cleaning of listings, calendar and reviews.

Each transform is one projection (rename plus ``withColumns``): no shuffle, no
row added or lost, unknown columns passed through in place. Every rule looks at
the column's current type first, so running a transform on an already cleaned
table keeps typed values instead of re-reading them as text (a stored boolean
``available`` stays a boolean, a double ``price`` stays a double).

``profile="full"`` is the first cleaning of raw files. ``profile="light"`` is the
re-cleaning of stored tables: fewer rules, and line breaks in review comments
are flattened instead of URLs being removed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens import schemas
from staylens.functions import cleaning

DEFAULT_AS_OF = "2025-03-19"


def _as_text(value: str | _dt.date | None) -> str:
    if value is None:
        return _dt.date.today().isoformat()
    if isinstance(value, _dt.date):
        return value.isoformat()
    return _dt.date.fromisoformat(str(value)).isoformat()


def _types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def _staged(df: DataFrame, texts: dict, values: dict, finals: dict) -> DataFrame:
    """Apply rules in three projections: text, parsed value, final value.

    Each intermediate is its own column, so Spark computes it once per row
    instead of once per reference inside the final expression (subexpression
    elimination does not reach into short-circuit branches).
    """
    if not finals:
        return df
    temps = list(texts) + list(values)
    if texts:
        df = df.withColumns(texts)
    if values:
        df = df.withColumns(values)
    return df.withColumns(finals).drop(*temps)


def cast_numerics(df: DataFrame, int_columns=(), float_columns=()) -> DataFrame:
    """Cast present columns to int or float; unreadable values become NULL."""
    types = _types(df)
    texts, values, finals = {}, {}, {}
    for name in int_columns:
        if name not in types or isinstance(types[name], T.IntegerType):
            continue
        text = F.col(name) if isinstance(types[name], T.StringType) else F.col(name).cast("string")
        values[f"__{name}_num"] = cleaning.decimal_text(text)
        finals[name] = cleaning.int_in_range(F.col(f"__{name}_num"))
    for name in float_columns:
        if name not in types or isinstance(types[name], T.FloatType):
            continue
        texts[f"__{name}_txt"] = F.col(name) if isinstance(types[name], T.StringType) else F.col(name).cast("string")
        values[f"__{name}_num"] = F.col(f"__{name}_txt").try_cast("float")
        finals[name] = cleaning.plain_number(F.col(f"__{name}_txt"), F.col(f"__{name}_num"))
    return _staged(df, texts, values, finals)


def clean_prices(df: DataFrame, columns) -> DataFrame:
    """Turn present money text columns into doubles; numeric columns are kept as doubles."""
    types = _types(df)
    texts, values, finals = {}, {}, {}
    for name in columns:
        if name not in types:
            continue
        if isinstance(types[name], T.StringType):
            texts[f"__{name}_txt"] = F.translate(F.col(name), "$,", "")
            values[f"__{name}_num"] = F.col(f"__{name}_txt").try_cast("double")
            finals[name] = cleaning.plain_number(F.col(f"__{name}_txt"), F.col(f"__{name}_num"))
        elif not isinstance(types[name], T.DoubleType):
            finals[name] = F.col(name).cast("double")
    return _staged(df, texts, values, finals)


def clean_text_columns(df: DataFrame, columns) -> DataFrame:
    types = _types(df)
    exprs = {c: cleaning.clean_text(c) for c in columns if isinstance(types.get(c), T.StringType)}
    return df.withColumns(exprs) if exprs else df


def flatten_newline_columns(df: DataFrame, columns) -> DataFrame:
    types = _types(df)
    exprs = {c: cleaning.flatten_newlines(c) for c in columns if isinstance(types.get(c), T.StringType)}
    return df.withColumns(exprs) if exprs else df


def parse_dates(df: DataFrame, columns) -> DataFrame:
    """Parse present 'yyyy-MM-dd' text columns; date columns are left as they are."""
    types = _types(df)
    exprs = {}
    for name in columns:
        if name not in types or isinstance(types[name], T.DateType):
            continue
        exprs[name] = cleaning.parse_date(F.col(name).cast("string"))
    return df.withColumns(exprs) if exprs else df


def parse_flags(df: DataFrame, columns) -> DataFrame:
    """Parse present 't'/'f' text columns; boolean columns are never re-read as text."""
    types = _types(df)
    exprs = {}
    for name in columns:
        if name not in types or isinstance(types[name], T.BooleanType):
            continue
        exprs[name] = cleaning.parse_flag(F.col(name).cast("string"))
    return df.withColumns(exprs) if exprs else df


def rename_columns(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename a column in place, keeping the column order; absent columns are ignored."""
    return df.withColumnRenamed(old, new) if old in df.columns else df


def stamp_processed_date(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Set processed_date to as_of as yyyy-MM-dd text, replacing an existing column."""
    return df.withColumn("processed_date", F.lit(_as_text(as_of)))


def stamp_partitions(df: DataFrame, city: str, snapshot_date: str) -> DataFrame:
    """Set the constant partition columns, replacing existing ones, as the last two columns."""
    body = [c for c in df.columns if c not in schemas.PARTITION_COLUMNS]
    return df.select(*body, F.lit(city).alias("city"), F.lit(snapshot_date).alias("snapshot_date"))


def transform_listings(df: DataFrame, as_of=DEFAULT_AS_OF, profile: str = "full") -> DataFrame:
    """Clean a listings table: typed counts and measures, numeric price, clean text, dates."""
    if profile == "full":
        df = cast_numerics(df, schemas.LISTING_INT_COLUMNS, schemas.LISTING_FLOAT_COLUMNS)
        df = clean_prices(df, ["price"])
        df = clean_text_columns(df, schemas.LISTING_TEXT_COLUMNS)
        df = parse_dates(df, schemas.LISTING_DATE_COLUMNS)
    elif profile == "light":
        floats = [c for c in schemas.LISTING_FLOAT_COLUMNS if c != "reviews_per_month"]
        df = cast_numerics(df, schemas.LISTING_INT_COLUMNS, floats)
        df = clean_prices(df, ["price"])
    else:
        raise ValueError(f"unknown profile {profile!r}")
    return stamp_processed_date(df, as_of)


def transform_calendar(df: DataFrame, profile: str = "full") -> DataFrame:
    """Clean a calendar table: calendar_date, numeric prices, boolean availability."""
    df = rename_columns(df, "date", "calendar_date")
    if profile == "full":
        df = parse_dates(df, ["calendar_date"])
    elif profile != "light":
        raise ValueError(f"unknown profile {profile!r}")
    df = clean_prices(df, schemas.CALENDAR_PRICE_COLUMNS)
    return parse_flags(df, ["available"])


def transform_reviews(df: DataFrame, profile: str = "full") -> DataFrame:
    """Clean a reviews table: review_date, and comments without URLs, breaks or quotes."""
    df = rename_columns(df, "date", "review_date")
    df = parse_dates(df, ["review_date"])
    if profile == "full":
        return clean_text_columns(df, ["comments"])
    if profile == "light":
        return flatten_newline_columns(df, ["comments"])
    raise ValueError(f"unknown profile {profile!r}")


def retransform_listings(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return transform_listings(df, as_of=as_of, profile="light")


def retransform_calendar(df: DataFrame) -> DataFrame:
    return transform_calendar(df, profile="light")


def retransform_reviews(df: DataFrame) -> DataFrame:
    return transform_reviews(df, profile="light")


TRANSFORMS = {
    "listings": transform_listings,
    "calendar": transform_calendar,
    "reviews": transform_reviews,
}
