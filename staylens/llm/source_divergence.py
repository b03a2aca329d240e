"""How the wording of each source of texts differs from the other sources of its language.

Terms are runs of letters: A to Z, lower-cased, a to z, and every character beyond
ASCII. A language keeps the terms that enough of its documents have. A group, all
documents of one source in one language, gives each kept term the price

    1 + floor(SCALE * (count + 1) / (all its counts + number of kept terms))

and two prices p and q diverge by floor((p - q)**2 / q), a chi-squared term in integers.

Pairs of sources are priced by a sparse merge. The kept terms of a language are dealt
into slices; a group has one sorted array of term numbers and prices per slice, however
few of its terms fall there. For every unordered pair the two arrays of a slice meet.
The shorter one is searched for in the longer, which prices the shared terms; terms of
one side alone meet the other's price for a missing term, and terms that neither has
all cost the same. Both directions come from the same merge, and slices add up.

Defined results: null texts, languages and sources are empty strings; a group without
terms takes part with the price for missing terms; a language without kept terms has
values of 0; a language with one source has no pairs; repeated rows count each time.
Exact while a group has fewer than 9e12 terms in all.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from staylens.functions.grouping import top_k_per_group
from staylens.sources.scratch import Scratch

SCALE = 1_000_000_000
SLICE_TERMS = 50_000
#: Terms that a task counts before it hands on what it has.
HELD_TERMS = 1_000_000
SLICE_BYTES = 1 << 22


def lower_letters(value: int) -> int:
    """A to Z in lower case, other letters and all bytes beyond ASCII as they are, the rest as a blank."""
    return value + 32 if 65 <= value <= 90 else value if 97 <= value <= 122 or value >= 128 else 32


LETTERS = bytes(map(lower_letters, range(256)))


def terms(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, a few megabytes of it at a time."""
    data = text.encode().translate(LETTERS)
    begin = 0
    while begin < len(data):
        end = data.find(b" ", begin + SLICE_BYTES)
        end = len(data) if end < 0 else end
        yield data[begin:end].split()
        begin = end


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of every term in a group, and how many of its documents have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, having = defaultdict(Counter), defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in counts.items():
                words, of = list(found), having[lang, source]
                yield pa.RecordBatch.from_pydict(
                    {
                        "lang": pa.array([lang] * len(words), pa.string()), "source": pa.array([source] * len(words), pa.string()),
                        "term": pa.array(words, pa.binary()).cast(pa.string()),
                        "n": pa.array(found.values(), pa.int64()), "docs": pa.array(map(of.__getitem__, words), pa.int64()),
                    }
                )
            counts.clear()
            having.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
                group, seen = (lang.as_py(), source.as_py()), set()
                for part in terms(text.as_py()):
                    counts[group].update(part)
                    seen.update(part)
                having[group].update(seen)
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield from counted()
        yield from counted()

    partial = docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def price(count: Column, total: Column, kept: Column) -> Column:
    """1 + floor(SCALE * (count + 1) / (total + kept)), by long division a thousand at a time to stay within 64 bits."""
    of, quotient, rest = total + kept, F.lit(0), count + 1
    for _ in range(3):
        quotient, rest = quotient * 1000 + F.call_function("div", rest * 1000, of), (rest * 1000) % of
    return quotient + 1


def diverge(p: np.ndarray | int, q: np.ndarray | int) -> np.ndarray | int:
    return (p - q) ** 2 // q


def merge(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], no_a: int, no_b: int, kept: int) -> tuple[int, int]:
    """Sums of diverge(a, b) and of diverge(b, a) over the ``kept`` terms of a slice.

    Each side has sorted term numbers and their prices; ``no_a`` and ``no_b`` are the
    prices of terms that a side lacks.
    """
    (few, few_prices), (many, many_prices) = sorted((a, b), key=lambda side: len(side[0]))
    swapped = few is not a[0]
    at = np.searchsorted(many, few)
    both = np.zeros(len(few), bool)
    both[at < len(many)] = many[at[at < len(many)]] == few[at < len(many)]
    at, alone = at[both], np.ones(len(many), bool)
    alone[at] = False
    no_few, no_many = (no_b, no_a) if swapped else (no_a, no_b)
    neither = kept - len(few) - int(alone.sum())

    def total(f) -> int:
        shared = f(few_prices[both], many_prices[at]).sum()
        one_side = f(few_prices[~both], no_many).sum() + f(no_few, many_prices[alone]).sum()
        return int(shared + one_side) + neither * f(no_few, no_many)

    forward, back = total(diverge), total(lambda p, q: diverge(q, p))
    return (back, forward) if swapped else (forward, back)


def price_pairs(slices: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every ordered pair of sources of a language.

    ``slices`` has (lang, slice, kept, source, missing, terms, prices): a group's sorted
    terms within a slice of ``kept`` terms, and its price for a missing one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for at in range(batch.num_rows):
                side = lambda c: tuple(batch.column(f"{c}{x}")[at].values.to_numpy() for x in ("terms", "prices"))
                number = lambda c: batch.column(c)[at].as_py()
                out.append(merge(side("a_"), side("b_"), number("a_missing"), number("b_missing"), number("kept")))
            there, back = (pa.array(values, pa.int64()) for values in zip(*out))
            lang, a, b = (batch.column(c) for c in ("lang", "a_source", "b_source"))
            for source, item, value in ((a, b, there), (b, a, back)):
                yield pa.RecordBatch.from_arrays([lang, source, item, value], names=["lang", "source", "item", "value"])

    sides = [slices.select("lang", "slice", "kept", *(F.col(c).alias(f"{s}_{c}") for c in ("source", "missing", "terms", "prices"))) for s in "ab"]
    pairs = sides[0].join(sides[1].drop("kept"), ["lang", "slice"]).filter("a_source < b_source")
    values = pairs.mapInArrow(run, "lang string, source string, item string, value long")
    return values.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank) for (text, lang, source) rows.

    Part ``pair`` ranks all other sources of the language by how far the group's prices
    are from theirs. Part ``term`` ranks the terms that the group uses more than its
    language does, up to ``most_terms``.
    """
    scratch = Scratch(docs.sparkSession, "source-divergence")
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = scratch.keep(term_counts(docs), "counts")
    words = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    words = scratch.keep(words.filter(F.col("docs") >= least_docs).drop("docs"), "words")

    slices = words.count() // SLICE_TERMS + 1
    slice_of = F.pmod(F.xxhash64("term"), F.lit(slices)).cast("int")
    number = F.row_number().over(W.partitionBy("lang", "slice").orderBy("term"))
    numbered = words.withColumn("slice", slice_of).withColumn("number", number)
    kept = scratch.keep(counts.drop("docs").join(numbered, ["lang", "term"]), "kept")

    langs = words.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0)
    missing = F.when(F.col("v") > 0, price(F.lit(0), F.col("total"), F.col("v"))).otherwise(1)
    groups = scratch.keep(groups.withColumn("missing", missing), "groups")
    priced = kept.join(groups, ["lang", "source"]).withColumn("p", price(F.col("n"), F.col("total"), F.col("v")))

    size = numbered.groupBy("lang", "slice").agg(F.count(F.lit(1)).alias("kept"))
    everywhere = groups.select("lang", "source", "missing", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    entries = priced.groupBy("lang", "source", "slice").agg(F.sort_array(F.collect_list(F.struct("number", "p"))).alias("entries"))
    arrays = everywhere.join(entries, ["lang", "source", "slice"], "left").join(size, ["lang", "slice"], "left").select(
        "lang", "slice", "source", "missing", F.coalesce("kept", F.lit(0)).alias("kept"),
        F.coalesce("entries.number", F.array().cast("array<int>")).alias("terms"),
        F.coalesce("entries.p", F.array().cast("array<long>")).alias("prices"),
    )
    by_value = [F.col("value").desc(), F.col("item").asc()]
    pairs = price_pairs(scratch.keep(arrays, "arrays"))
    pairs = pairs.withColumn("rank", F.row_number().over(W.partitionBy("lang", "source").orderBy(*by_value)))

    q = price(F.col("lang_n"), F.col("lang_total"), F.col("v"))
    telling = priced.withColumn("q", q).filter("p > q").selectExpr("lang", "source", "term AS item", "(p - q) * (p - q) div q AS value")
    telling = top_k_per_group(telling, ["lang", "source"], by_value, most_terms, ["item"])
    parts = [rows.withColumn("part", F.lit(part)) for part, rows in (("pair", pairs), ("term", telling))]
    return parts[0].unionByName(parts[1]).select("lang", "source", "part", "item", "value", "rank")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank, for every language and source, the sources and the terms from which its wording differs most."""
    return audit_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
