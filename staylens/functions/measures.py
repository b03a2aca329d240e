"""Exact aggregate measures shared by the analyses.

Means and percentages are computed in decimal arithmetic and rounded half up to
two places, so a tie such as 14.375 always becomes 14.38 and results do not
depend on the order in which partial sums are combined across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any scraped price and for sums over billions of rows.
MONEY = "decimal(38,10)"
# Narrow enough for exact products with small factors.
TERM = "decimal(31,10)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_money(c: Column | str) -> Column:
    """A double price as an exact decimal.

    Spark converts a double to decimal through its shortest decimal text form,
    so 1.23456 becomes exactly 1.23456 (not its binary expansion). Values of 1e28
    and more, which only damaged input has, become NULL and count in no measure.
    """
    return _col(c).try_cast(MONEY)


def round2(c: Column) -> Column:
    """Round a decimal half up to two places and return a double."""
    return F.round(c, 2).cast("double")


def exact_ratio(part: Column, whole: Column, factor: int = 1) -> Column:
    """factor * part / whole rounded half up (away from zero) to 2 places in one step; NULL when whole is 0 or NULL.

    A decimal quotient keeps few places and would be rounded twice, so hundredths are
    counted by integer division instead, of magnitudes only: either side may be negative.
    """
    part, whole = part.try_cast(TERM), F.nullif(whole.try_cast(TERM), F.lit(0).cast(TERM))
    size, two = F.abs(whole), F.lit(2).cast("decimal(1,0)")
    hundredths = F.call_function("div", F.abs(part) * F.lit(200 * factor).cast("decimal(5,0)") + size, two * size)
    return F.when((part < 0) != (whole < 0), -hundredths).otherwise(hundredths) / F.lit(100.0)


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-NULL values, exact in decimal, rounded half up to 2 places."""
    money = as_money(c)
    return exact_ratio(F.sum(money), F.count(money))


def ratio_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to 2 places; NULL when whole is 0 or NULL."""
    return exact_ratio(part, whole, 100)


def count_if(cond: Column) -> Column:
    """Rows where cond is true (NULL counts as not true)."""
    return F.count(F.when(cond, F.lit(1)))
