"""Exact set-similarity join: listing descriptions that are near copies.

A description becomes the set of its 5-word shingles. Pairs in the same city
with Jaccard similarity of at least T are found exactly with prefix filtering
(Chaudhuri et al. 2006; the MapReduce form of Vernica et al. 2010): order all
shingles of a city from rarest to most common; two sets with Jaccard >= T must
share one of the first ``|s| - ceil(T * |s|) + 1`` shingles of each set. Only
listings sharing such a prefix shingle become candidates, common template
shingles sit at the end of the order and rarely in a prefix, and every
candidate is then verified exactly. No pair whose similarity reaches T is lost,
and no group of listings is expanded into all of its pairs just for sharing a
city or a common phrase. Listings with equal sets, such as a host's template text,
are compared as one and become pairs of listings only in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.cleaning import clean_text

SHINGLE_WORDS = 5


def shingle_sets(listings: DataFrame, text_col: str = "description", n: int = SHINGLE_WORDS) -> DataFrame:
    """(city, id, shingles): the distinct runs of n consecutive words of the cleaned, lower-cased text.

    The runs are built by zipping n shifted copies of the word array, so each
    row's words are computed once and no lambda re-evaluates them per shingle.
    """
    words = F.filter(F.split(F.lower(clean_text(F.col(text_col))), r"(?U)\s+"), lambda w: F.length(w) > 0)
    with_words = listings.select("city", "id", words.alias("_w")).filter(F.size("_w") >= n)
    w = F.col("_w")
    shifted = [F.slice(w, k + 1, F.greatest(F.size(w) - k, F.lit(0))).alias(f"w{k}") for k in range(n)]
    zipped = F.filter(F.arrays_zip(*shifted), lambda s: s[f"w{n - 1}"].isNotNull())
    shingles = F.transform(zipped, lambda s: F.concat_ws(" ", *[s[f"w{k}"] for k in range(n)]))
    return (
        with_words.select("city", "id", F.array_distinct(shingles).alias("shingles"))
        .withColumn("n_shingles", F.size("shingles"))
    )


def near_duplicate_pairs(sets: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs (city, id_a < id_b) whose shingle sets have Jaccard similarity >= threshold."""
    keyed = sets.withColumn("_key", F.sha2(F.array_join(F.array_sort("shingles"), "\n"), 256))
    distinct = keyed.groupBy("city", "_key").agg(F.min("id").alias("_set"))
    members = keyed.select("city", "id", "_key").join(distinct, ["city", "_key"]).select("city", "id", "_set")
    firsts = sets.join(distinct.select("city", F.col("_set").alias("id")), ["city", "id"], "left_semi")
    a = members.select("city", F.col("id").alias("_a"), F.col("_set").alias("_set_a"))
    b = members.select("city", F.col("id").alias("_b"), F.col("_set").alias("_set_b"))
    equal = a.join(b.withColumnRenamed("_set_b", "_set_a"), ["city", "_set_a"]).filter("_a < _b")
    similar = similar_sets(firsts, threshold).withColumnsRenamed({"id_a": "_set_a", "id_b": "_set_b"})
    expanded = similar.join(a, ["city", "_set_a"]).join(b, ["city", "_set_b"])
    return equal.select("city", F.col("_a").alias("id_a"), F.col("_b").alias("id_b"), F.lit(1.0).alias("jaccard")).unionByName(
        expanded.select("city", F.least("_a", "_b").alias("id_a"), F.greatest("_a", "_b").alias("id_b"), "jaccard")
    )


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of different sets with Jaccard similarity >= threshold, found by prefix filtering."""
    t = F.lit(str(threshold)).cast("decimal(12,6)")
    exploded = sets.select("city", "id", "n_shingles", F.explode("shingles").alias("shingle"))
    freq = exploded.groupBy("city", "shingle").agg(F.count(F.lit(1)).alias("_df"))
    ordered = exploded.join(freq, ["city", "shingle"])
    prefix_len = F.col("n_shingles") - F.ceil(t * F.col("n_shingles")).cast("int") + 1
    rank = F.row_number().over(Window.partitionBy("city", "id").orderBy("_df", "shingle"))
    prefixes = ordered.withColumn("_rank", rank).filter(F.col("_rank") <= prefix_len).select(
        "city", "id", "n_shingles", "shingle"
    )
    a, b = prefixes.alias("a"), prefixes.alias("b")
    candidates = (
        a.join(b, (F.col("a.city") == F.col("b.city")) & (F.col("a.shingle") == F.col("b.shingle"))
               & (F.col("a.id") < F.col("b.id")))
        .filter(
            (F.col("a.n_shingles") >= t * F.col("b.n_shingles")) & (F.col("b.n_shingles") >= t * F.col("a.n_shingles"))
        )
        .select(F.col("a.city").alias("city"), F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"))
        .distinct()
    )
    sa = sets.select("city", F.col("id").alias("id_a"), F.col("shingles").alias("_sa"))
    sb = sets.select("city", F.col("id").alias("id_b"), F.col("shingles").alias("_sb"))
    verified = candidates.join(sa, ["city", "id_a"]).join(sb, ["city", "id_b"])
    shared = F.size(F.array_intersect("_sa", "_sb"))
    union = F.size("_sa") + F.size("_sb") - shared
    return (
        verified.withColumns({"_shared": shared, "_union": union})
        .filter(F.col("_shared").cast("decimal(20,0)") >= t * F.col("_union"))
        .select("city", "id_a", "id_b", (F.col("_shared") / F.col("_union")).alias("jaccard"))
    )
