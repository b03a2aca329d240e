"""Mixing sources to target weights by Pareto order sampling, in DataFrame operations only.

Every source gets a target number of words. Documents of a source are expected to
appear target / size times each on average: the whole part of that rate is given to
every document as certain copies, and the fraction is the mean chance of one copy more.
A document's own chance lies above that mean if it is long for its source, since long
texts hold more connected language, and below it if it is short; the words expected
from the source stay the same. The extra copies go to the documents with the smallest
ranking value (u / (1 - u)) / (p / (1 - p)), where p is the document's chance and u a
uniform number made from its key, until the source's target is reached. So the size of
the sample is fixed, and the same input always gives the same mix.

The cut is found without sorting a source in one task: ranking values fall into
``BINS`` equal bins, the words of every bin are summed, and only the documents of
the one bin in which the target is reached are ranked among themselves.

Defined results: a null or empty text has size 0 and is never taken; a null source is
a source of its own, after the others; a source without words gets a target of 0.
Rows with equal keys and texts are ranked next to each other, in any order. Columns to
keep travel in one column ``row``, so their names can't clash with those made here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from staylens.sources.scratch import Scratch

BINS = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"
#: Number of words at which a text is half as long as any can count.
HALF_LENGTH = 500


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def length_points(size: str) -> Column:
    """How long a text counts, from 0 to 1000; whole numbers, so that their sums are the same in any order."""
    return F.floor(F.col(size) * 1000 / (F.col(size) + HALF_LENGTH))


def source_targets(sizes: DataFrame, share: float, most_copies: float) -> DataFrame:
    """Targets for rows of (source, source_size, source_length, weight), in proportion to the weights.

    Together they are ``share`` times all words. No source gets more than
    ``most_copies`` times its size; what it can't take goes to the others by weight,
    until none is above its limit. Sources reach their limit in order of limit per
    weight, so running totals in that order give the level (words per weight) that
    would hold if all later sources stayed open; the largest level that the source
    itself can take is the final one.
    """
    everything, order = W.partitionBy(F.lit(0)), W.partitionBy(F.lit(0)).orderBy("_at", F.hash("source"), "source")
    limit = F.col("source_size") * most_copies
    capped = F.coalesce(F.sum("_limit").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(W.currentRow, W.unboundedFollowing))
    level = (F.lit(share) * F.sum("source_size").over(everything) - capped) / open_weight
    return (
        sizes.withColumn("_limit", limit)
        .withColumn("_at", F.col("_limit") / F.col("weight"))
        .withColumn("_level", level)
        .withColumn("_final", F.max(F.when(F.col("_level") <= F.col("_at"), F.col("_level"))).over(everything))
        .withColumn("target", F.least("_limit", F.coalesce(F.col("_final") * F.col("weight"), F.col("_limit"))))
        .select("source", "source_size", "source_length", "target")
    )


def order_sample(scratch: Scratch, sized: DataFrame, key: str, seed: int = 17) -> DataFrame:
    """Add ``copies`` to rows that have size, source, source_size, source_length and target.

    ``source_length`` is the source's sum of size times length points. The mean chance moves
    by at most its distance to 0 and 1, times how far the text's length lies from its source's.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key).cast("string")), 12) + 0.5) / float(1 << 52)
    chance = F.col("_rate") - F.floor("_rate")
    longer = (length_points("size") - F.col("source_length") / F.col("source_size")) / 1000
    own = chance + F.least(chance, 1 - chance) * longer
    odds = (F.col("_u") / (1 - F.col("_u"))) * (1 - own) / own
    ranked = (
        sized.withColumn("_rate", rate)
        .withColumn("_u", uniform)
        .withColumn("_value", F.when(chance > 0, odds / (1 + odds)))
        .withColumn("_bin", F.when(chance > 0, F.least(F.floor(F.col("_value") * BINS), F.lit(BINS - 1))))
        .withColumn("_wanted", F.col("target") - F.floor("_rate") * F.col("source_size"))
    )
    in_order = W.partitionBy("source").orderBy("_bin").rowsBetween(W.unboundedPreceding, -1)
    bins = ranked.filter("_bin IS NOT NULL").groupBy("source", "_bin", "_wanted").agg(F.sum("size").alias("_words"))
    bins = bins.withColumn("_before", F.coalesce(F.sum("_words").over(in_order), F.lit(0)))
    last = bins.filter("_before < _wanted AND _before + _words >= _wanted").groupBy(F.col("source").alias("_of"))
    last = scratch.keep(last.agg(F.min("_bin").alias("_last"), F.min("_before").alias("_before")), "last-bins")
    cut = ranked.join(last, F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of")
    running = W.partitionBy("source", "_bin").orderBy("_value", F.xxhash64(key, "size"), key, "size")
    inside = cut.filter("_bin = _last AND size > 0").withColumn("_run", F.sum("size").over(running.rowsBetween(W.unboundedPreceding, 0)))
    reached = F.col("_before") + F.col("_run") - F.col("size") / 2 <= F.col("_wanted")
    inside = inside.withColumn("_extra", reached.cast("int")).drop("_run")
    rest = cut.filter("NOT coalesce(_bin = _last AND size > 0, false)")
    rest = rest.withColumn("_extra", F.coalesce(F.col("_bin") < F.col("_last"), F.lit(False)).cast("int"))
    both = rest.unionByName(inside)
    copies = F.when(F.col("size") > 0, F.floor("_rate") + F.col("_extra")).otherwise(0).cast("int")
    return both.withColumn("copies", copies).drop("_rate", "_u", "_value", "_bin", "_wanted", "_last", "_before", "_extra", "source_length")


def mix_sources(
    docs: DataFrame, weights=(3, 1, 2), share: float = 1.5, most_copies: float = 2.0, key: str = "doc_id", carry: Sequence[str] = ()
) -> DataFrame:
    """(key, source, size, source_size, target, copies) for every row, and ``row`` with the columns to ``carry``.

    Sources in order of code point, a null source last, get the weights in turn. The
    list of sources is small beside the documents and is handled as one group.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    row = [F.struct(*carry).alias("row")] if carry else []
    sized = scratch.keep(docs.select(key, "source", word_count("text").alias("size"), *row), "sizes")
    length = F.sum(F.col("size") * length_points("size")).alias("source_length")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), length)
    place = F.row_number().over(W.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    targets = source_targets(sources.withColumn("weight", weight), share, most_copies)
    targets = scratch.keep(targets.withColumnRenamed("source", "_of"), "targets")
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
    return order_sample(scratch, joined, key)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    mixed = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source")
