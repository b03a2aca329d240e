"""Column-level cleaning rules for scraped rental text.

Every rule is a native Spark expression (no Python UDF), so it stays inside
whole-stage code generation and runs at scan speed. Each rule maps NULL to
NULL and maps text it cannot read to NULL instead of raising, whatever the
session's ANSI setting is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date written exactly as four digits, dash, two digits, dash, two digits.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

# URLs removed from free text: a scheme or "www." followed by non-blank characters.
URL_PATTERN = r"(https?://|www\.)\S+"

# Letters that Java's floating-point parser accepts beyond plain decimal notation:
# the type suffixes d/D/f/F and the hexadecimal marker x/X.
NON_DECIMAL_MARKS = "dDfFxX"

_INT_MIN, _INT_MAX = -2147483648, 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_number(text: Column, value: Column) -> Column:
    """``value`` when ``text`` was a plain, finite decimal number, else NULL.

    Spark's cast already trims surrounding white space and rejects anything that
    is not a number; it also accepts NaN, Infinity, type suffixes and hex. Those
    are ruled out by one character-class search and by ``value * 0 == 0``, which
    holds exactly for finite values. Each input is referenced as few times as
    possible, because Spark may inline this expression into pushed-down filters.
    """
    return F.when(~text.rlike(f"[{NON_DECIMAL_MARKS}]") & (value * 0 == 0), value)


def parse_double(c: Column | str) -> Column:
    """Read a plain decimal number as a double; anything else (NaN, words, overflow) is NULL."""
    c = _col(c)
    return plain_number(c, c.try_cast("double"))


def parse_float(c: Column | str) -> Column:
    """Read a plain decimal number as the nearest 32-bit float, NULL when unreadable."""
    c = _col(c)
    return plain_number(c, c.try_cast("float"))


def parse_int(c: Column | str) -> Column:
    """Read a plain decimal number truncated toward zero, NULL outside the 32-bit range.

    The text goes through an exact decimal (whose text form is exactly the plain
    decimal notation), so '2.7' gives 2 and '2147483647' survives while
    '3000000000' becomes NULL.
    """
    return int_in_range(decimal_text(_col(c)))


def decimal_text(text: Column) -> Column:
    """Text read as an exact decimal; ASCII only, since Java's decimal parser also reads other digits."""
    return F.when(~text.rlike("[^\\x00-\\x7F]"), text.try_cast("decimal(38,18)"))


def int_in_range(dec: Column) -> Column:
    """A decimal truncated toward zero to int, NULL outside the 32-bit range."""
    return F.when((dec > _INT_MIN - 1) & (dec < _INT_MAX + 1), dec.try_cast("int"))


def clean_price(c: Column | str) -> Column:
    """'$1,250.00' -> 1250.0. Deletes every '$' and ',' and reads the rest as a number.

    No locale handling: '1.234,56' gives 1.23456 and 'R$100' gives NULL. Zero and
    negative prices are kept.
    """
    return parse_double(F.translate(_col(c), "$,", ""))


def clean_text(c: Column | str) -> Column:
    """Delete URLs, then turn each CR and LF into one space, then delete double quotes."""
    no_urls = F.regexp_replace(_col(c), URL_PATTERN, "")
    return F.translate(no_urls, '\r\n"', "  ")


def flatten_newlines(c: Column | str) -> Column:
    """Turn each CR and each LF into one space, keeping everything else."""
    return F.translate(_col(c), "\r\n", "  ")


def parse_date(c: Column | str) -> Column:
    """Parse 'yyyy-MM-dd' text naming a real day; every other text is NULL.

    The pattern pins the exact form; the cast then rejects days that do not exist.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def parse_flag(c: Column | str) -> Column:
    """'t' in any case is true, other text false, NULL stays NULL."""
    return F.lower(_col(c)) == F.lit("t")
