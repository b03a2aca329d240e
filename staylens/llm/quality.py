"""Document quality by hierarchical empirical Bayes.

A logistic classifier on the shape of a text (shares of capitals, signs, repeated words
and the like) and on its most telling word gives the evidence of the document itself.
Telling words are those that labelled documents of the bad kind have and the good ones
hardly ever: insults, for one. Where the document comes from
adds a prior: the mean evidence of all documents of its site, and within it of its
section, each shrunk towards the level above. How strongly a level shrinks is learned
from how much its groups really differ, so a site with few documents stays near the
global prior and a large one speaks for itself. A document's own evidence is left out
of the means that judge it.

The groups are sums over all documents, made before any join; documents then meet one
row for each group.

Defined results: a null or empty text has the shape 0 throughout; a null site or section
is a group of its own; labels that are null or belong to no document are ignored;
without labels of both kinds the evidence is even and every document is accepted;
rows that repeat a key are judged one by one, and columns besides those named are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.llm.words import ngram_hashes, utf8_parts, word_slices
from staylens.sources.scratch import Scratch

SIGNS = b"#$%&*+/<=>@[\\]^_`{|}~"
_CLASSES = np.zeros((4, 256), bool)
_CLASSES[0, 65:91] = True
_CLASSES[1, list(SIGNS)] = True
_CLASSES[2, 48:58] = True
_CLASSES[3, list(b"!?")] = True
#: Capital ASCII letters as small ones, other ASCII characters than letters and digits as spaces.
_PLAIN = np.array([ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)] + list(range(128, 256)), np.uint8)
SHAPE = ("capitals", "signs", "digits", "shouts", "repeated_words", "distinct_words", "word_length", "log_words", "telling_word")
#: Documents that the classifier learns from, at most.
LABELLED = 20_000

#: Sorted word hashes, and for each the share of bad documents among those that have the word.
TellingWords = tuple[np.ndarray, np.ndarray]


def plain_texts(texts: pa.Array) -> pa.Array:
    """The texts in small letters and without signs, byte for byte."""
    data, offsets = utf8_parts(texts)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(_PLAIN[data]))


def text_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(sketch, distinct words) of every text. Near copies mostly have the same sketch: their smallest hash of five words."""
    for _, _, words, _, _, offsets in word_slices(plain_texts(texts)):
        for low, high in zip(offsets, offsets[1:]):
            own = words[low:high]
            runs = ngram_hashes(own, min(5, max(len(own), 1)))
            yield (int(runs.min().view(np.int64)) if len(runs) else 0), np.unique(own).view(np.int64)


def telling_words(known: DataFrame) -> TellingWords:
    """All telling words of rows of (text, good), in which near copies count once. Their number is bounded by that of the labelled rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches, words = zip(*text_words(batch.column("text"))) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_pydict(
                {"sketch": pa.array(sketches, pa.int64()), "words": pa.array(words, pa.list_(pa.int64())), "bad": pc.equal(batch.column("good"), 0)}
            )

    once = known.select("text", "good").mapInArrow(run, "sketch long, words array<long>, bad boolean").groupBy("sketch", "bad")
    words = once.agg(F.min("words").alias("words")).select("bad", F.explode("words").alias("word"))
    counted = words.groupBy("word").agg(F.count_if("bad").alias("bad"), F.count("*").alias("n")).filter("bad >= 5")
    share = (F.col("bad") / (F.col("n") + 5)).alias("share")
    rows = counted.select("word", share).filter("share > 0.5").collect()
    hashes = np.array([row["word"] for row in rows], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], np.array([row["share"] for row in rows])[order]


def text_shapes(texts: pa.Array, telling: TellingWords) -> np.ndarray:
    """One row of ``SHAPE`` numbers for each text."""
    hashes, shares = telling
    data, text_offsets = utf8_parts(texts)
    out = np.zeros((len(texts), len(SHAPE)))
    slices = zip(word_slices(texts), word_slices(plain_texts(texts)))
    for (first, last, words, _, sizes, offsets), (_, _, plain, _, _, plain_offsets) in slices:
        bounds = text_offsets[first : last + 1]
        part = data[bounds[0] : bounds[-1]]
        length = np.maximum(np.diff(bounds), 1)
        rows = out[first:last]
        for place, members in enumerate(_CLASSES):
            rows[:, place] = np.diff(np.concatenate([[0], np.cumsum(members[part])])[bounds - bounds[0]]) / length
        count = np.diff(offsets)
        owner = np.repeat(np.arange(last - first), count)
        same = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        rows[:, 4] = np.bincount(owner[1:][same], minlength=last - first) / np.maximum(count, 1)
        order = np.lexsort((words, owner))
        fresh = np.ones(len(words), bool)
        fresh[1:] = (words[order][1:] != words[order][:-1]) | (owner[1:] != owner[:-1])
        rows[:, 5] = np.bincount(owner[fresh], minlength=last - first) / np.maximum(np.sqrt(count), 1) / 10
        rows[:, 6] = np.minimum(np.bincount(owner, weights=sizes, minlength=last - first) / np.maximum(count, 1), 50) / 10
        rows[:, 7] = np.log1p(count) / 10
        if len(hashes):
            at = np.minimum(np.searchsorted(hashes, plain), len(hashes) - 1)
            found = np.flatnonzero(hashes[at] == plain)
            np.maximum.at(rows[:, 8], np.searchsorted(plain_offsets, found, "right") - 1, shares[at[found]])
    return out


def with_shapes(docs: DataFrame, telling: TellingWords) -> DataFrame:
    """Replace the text by its shape."""
    others = [c for c in docs.columns if c not in ("text", "shape")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = text_shapes(batch.column("text"), telling)
            bounds = np.arange(len(shapes) + 1, dtype=np.int32) * len(SHAPE)
            shape = pa.ListArray.from_arrays(bounds, pa.array(shapes.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), shape], names=[*others, "shape"])

    schema = docs.select(*others).schema.add("shape", T.ArrayType(T.DoubleType()))
    return docs.select(*others, "text").mapInArrow(run, schema)


def text_evidence(shaped: DataFrame, labels: DataFrame, key: str) -> Column:
    """The log odds that a text is good, learned from the labelled documents of (key, good)."""
    known = shaped.join(F.broadcast(labels), key).select(F.col("good").cast("double").alias("label"), array_to_vector("shape").alias("features"))
    known = known.persist()
    if known.select("label").distinct().count() < 2:
        known.unpersist()
        return F.lit(0.0)
    model = LogisticRegression(regParam=1e-4, maxIter=60).fit(known)
    known.unpersist()
    terms = [F.element_at("shape", i + 1) * float(w) for i, w in enumerate(model.coefficients)]
    return F.least(F.greatest(sum(terms, F.lit(float(model.intercept))), F.lit(-20.0)), F.lit(20.0))


def log_odds(chance: Column) -> Column:
    inside = F.least(F.greatest(chance, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(inside / (1 - inside))


def shrinkage(groups: DataFrame, total: str, count: str, mean: float) -> float:
    """How many documents the level above counts for, from the spread between groups beyond their sampling error."""
    rate = F.col(total) / F.col(count)
    spread = F.sum(F.col(count) * (rate - mean) ** 2) / F.sum(count)
    noise = F.count("*") * mean * (1 - mean) / F.sum(count)
    row = groups.agg((spread - noise).alias("between")).first()
    between = max(row["between"] or 0.0, 1e-6)
    return float(min(max(mean * (1 - mean) / between - 1, 1.0), 1e5))


def judge_documents(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", site: str = "source", section: str = "lang", least: float = 0.5
) -> DataFrame:
    """(key, evidence, prior, quality, accepted) for every document; ``labels`` has the key and ``good``.

    The classifier learns from at most ``LABELLED`` labelled documents, chosen by the hash of their key.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    labels = labels.select(key, F.col("good").cast("int").alias("good")).filter("good IS NOT NULL")
    labels = scratch.keep(labels.orderBy(F.xxhash64(key), key, "good").limit(LABELLED), "labels")
    named = docs.select(key, F.struct(F.col(site)).alias("_site"), F.struct(F.col(section)).alias("_section"), "text")
    telling = telling_words(docs.select(key, "text").join(F.broadcast(labels), key))
    shaped = scratch.keep(with_shapes(named, telling), "shapes")
    odds = text_evidence(shaped, labels, key)
    judged = shaped.select(key, "_site", "_section", odds.alias("_odds"), (1 / (1 + F.exp(-odds))).alias("evidence"))
    judged = scratch.keep(judged, "evidence")

    sections = judged.groupBy("_site", "_section").agg(F.sum("evidence").alias("in_section"), F.count("*").alias("section_n"))
    sections = scratch.keep(sections, "sections")
    sites = sections.groupBy("_site").agg(F.sum("in_section").alias("in_site"), F.sum("section_n").alias("site_n"))
    everything = sites.agg(F.sum("in_site").alias("total"), F.sum("site_n").alias("n")).first()
    mean = min(max((everything["total"] or 0.0) / max(everything["n"] or 0, 1), 1e-6), 1 - 1e-6)
    site_weight = shrinkage(sites, "in_site", "site_n", mean)
    section_weight = shrinkage(sections, "in_section", "section_n", mean)
    groups = scratch.keep(sections.join(sites, "_site"), "groups")

    others = lambda total, n, weight, above: (F.col(total) - F.col("evidence") + weight * above) / (F.col(n) - 1 + weight)
    prior = others("in_section", "section_n", section_weight, others("in_site", "site_n", site_weight, F.lit(mean)))
    posterior = F.col("_odds") + log_odds(F.col("prior")) - log_odds(F.lit(mean))
    return (
        judged.join(groups, ["_site", "_section"])
        .withColumn("prior", prior)
        .withColumn("quality", 1 / (1 + F.exp(-posterior)))
        .select(key, "evidence", "prior", "quality", (F.round("quality", 9) >= least).alias("accepted"))
    )


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, good) of the labelled documents: good ones are of high quality and not toxic."""
    good = F.expr("cast(quality = 1 AND toxic = 0 AS int)").alias("good")
    return spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", good)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, from its text, its source and its language within the source."""
    return judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), quality_labels(spark, data_dir))
