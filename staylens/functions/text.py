"""Text helpers that Spark's built-in functions do not cover.

Spark SQL has no Unicode normalisation function, so NFC normalisation runs as
Arrow-batched pandas UDFs: one vectorised call per batch of rows, never a
per-row Python UDF. Everything after normalisation (splitting, counting) stays
in native Spark expressions.
"""

from __future__ import annotations

import functools
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Separator between terms of a comment: any character that is not a Unicode letter or decimal digit.
NON_WORD_PATTERN = r"[^\p{L}\p{Nd}]+"

# Text made only of characters up to U+02FF (Latin scripts) is already in NFC form: combining marks
# and every character that NFC rewrites lie at U+0300 or above.
NFC_STABLE_PATTERN = r"^[\x00-\x{2FF}]*$"


def _nfc(value):
    return None if value is None else unicodedata.normalize("NFC", value)


def _nfc_lower_batch(texts: pd.Series) -> pd.Series:
    return texts.map(lambda s: None if s is None else _nfc(s).lower())


def _nfc_lower_trim_batch(texts: pd.Series) -> pd.Series:
    return texts.map(lambda s: None if s is None else _nfc(s).strip().lower())


@functools.cache
def _udf(fn):
    return pandas_udf(fn, "string")


def nfc_lower(text: Column) -> Column:
    """NFC form, then lower case."""
    return _udf(_nfc_lower_batch)(text)


def nfc_lower_trim(text: Column) -> Column:
    """NFC form, surrounding white space removed, then lower case."""
    return _udf(_nfc_lower_trim_batch)(text)


def terms(normalised: Column) -> Column:
    """Array of terms of an NFC lower-cased text: split at non-letters and non-digits, empties dropped."""
    return F.filter(F.split(normalised, NON_WORD_PATTERN), lambda t: F.length(t) > 0)


def with_nfc_lower(df: DataFrame, column: str, output: str) -> DataFrame:
    """Add ``output``: ``column`` in NFC form and lower case.

    Rows whose text is already NFC-stable are lower-cased by Spark itself; only
    the others go through the Arrow-batched UDF. Spark evaluates a Python UDF on
    every row of its input, even inside a conditional, so the rows are split
    into two branches rather than wrapped in ``when``.
    """
    stable = F.col(column).rlike(NFC_STABLE_PATTERN)
    native = df.filter(stable | F.col(column).isNull()).withColumn(output, F.lower(F.col(column)))
    python = df.filter(~stable).withColumn(output, nfc_lower(F.col(column)))
    return native.unionByName(python)
