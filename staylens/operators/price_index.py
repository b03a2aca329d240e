"""A price index from repeated prices of the same listings.

The logarithm of a night's price is its listing's level plus its month's level, by least
squares. Listing levels can be eliminated from the normal equations: what is left is one
equation per month, whose coefficients are sums over listings. Spark adds these up, so
only a table of months by months per city is left to solve, whatever the number of nights.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_equations(nights: DataFrame) -> DataFrame:
    """(city, month, other, coefficient, value, nights) from (city, listing_id, calendar_date, price) rows.

    A listing is open in a few dozen months at most, the calendar's horizon, so its pairs
    of months are few.
    """
    monthly = nights.groupBy("city", "listing_id", F.trunc("calendar_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.log("price")).alias("s")
    )
    listings = monthly.groupBy("city", "listing_id").agg(
        F.collect_list(F.struct("month", "n", "s")).alias("months"), F.sum("n").alias("all_n"), F.sum("s").alias("all_s")
    )
    pairs = listings.withColumn("a", F.explode("months")).withColumn("b", F.explode("months"))
    same = F.col("a.month") == F.col("b.month")
    own = lambda value: F.sum(F.when(same, value).otherwise(0))
    return pairs.groupBy("city", F.col("a.month").alias("month"), F.col("b.month").alias("other")).agg(
        (own(F.col("a.n")) - F.sum(F.col("a.n") * F.col("b.n") / F.col("all_n"))).alias("coefficient"),
        own(F.col("a.s") - F.col("a.n") * F.col("all_s") / F.col("all_n")).alias("value"),
        own(F.col("a.n")).cast("long").alias("nights"),
    )


def solve_city(rows: pd.DataFrame) -> pd.DataFrame:
    """Month levels relative to the earliest month; months that no chain of listings links to it have none."""
    months = np.sort(rows["month"].unique())
    at, other = np.searchsorted(months, rows["month"]), np.searchsorted(months, rows["other"])
    matrix, linked_to = np.zeros((len(months), len(months))), np.eye(len(months), dtype=bool)
    matrix[at, other] = rows["coefficient"]
    linked_to[at, other] = True
    own = rows[at == other].sort_values("month")
    linked = linked_to[0]
    while (wider := linked_to[linked].any(axis=0)).sum() > linked.sum():
        linked = wider
    level = np.full(len(months), np.nan)
    level[0] = 0
    rest = np.flatnonzero(linked)[1:]
    level[rest] = np.linalg.solve(matrix[np.ix_(rest, rest)], own["value"].to_numpy()[rest])
    index = pd.Series(100 * np.exp(level)).astype(object).where(~np.isnan(level), None)
    return pd.DataFrame({"city": rows["city"].iloc[0], "month": months, "nights": own["nights"].to_numpy(), "price_index": index})


def repeat_listing_price_index(calendar_days: DataFrame) -> DataFrame:
    """Monthly price level of each city, 100 in its earliest month, with the changing mix of listings taken out.

    ``calendar_days`` has one row per listing, day and snapshot; open nights with a price count.
    """
    nights = calendar_days.filter("available AND price > 0 AND city IS NOT NULL")
    schema = "city string, month date, nights long, price_index double"
    return month_equations(nights).groupBy("city").applyInPandas(solve_city, schema)
