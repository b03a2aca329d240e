"""Document fingerprints by I-Match over randomised lexicons.

A document's terms are its distinct words whose document frequency lies within a
band: neither so common that every document has them nor so rare that one typing
error makes a new one. Each of many random lexicons keeps a fixed share of all terms,
and the fingerprint has one hash for each lexicon, over the sorted terms that the
document has in it. Lexicons come in ``LEVELS`` densities, so that short and long
documents alike have lexicons that hold about one or two of their terms.

Two fingerprints are compared on the thinnest lexicons first, until ``ENOUGH`` of them
hold terms of either document: likeness is the share of those with equal hashes. An
edit changes only the hashes of lexicons that keep a changed term.

The lexicon is bounded: at most (mean distinct words of a document) / ``least_share``
words can reach the least document frequency, whatever the size of the corpus.

Defined results: a null text is an empty one; documents without a word in the band use
all their words; texts without words have an empty fingerprint; equal fingerprints have
likeness 1 and a fingerprint without terms has likeness 0 to any other.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.words import mix, word_slices

LEVELS, PER_LEVEL, ENOUGH = 6, 32, 24
_SEEDS = np.random.default_rng(7).integers(1, 2**63, LEVELS * PER_LEVEL, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Thinnest lexicons first: shares 1/4096, 1/1024, ... 1/4 of all terms, as bounds on 32-bit hashes.
_KEEPS = np.repeat([1 << (20 + 2 * level) for level in range(LEVELS)], PER_LEVEL).astype(np.uint64)


def distinct_words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first text, last text + 1, text number, word hash) for every distinct word of each text."""
    for first, last, words, _, _, offsets in word_slices(texts):
        owner = np.repeat(np.arange(last - first), np.diff(offsets))
        order = np.lexsort((words, owner))
        owner, words = owner[order], words[order]
        fresh = np.ones(len(words), bool)
        fresh[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
        yield first, last, owner[fresh], words[fresh]


def term_band(docs: DataFrame, least_share: float = 5e-4, most_share: float = 0.1) -> np.ndarray:
    """Sorted hashes of the words that occur in a share of documents within the band, counted over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [words for _, _, _, words in distinct_words(batch.column(0))]
            terms, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"term": terms.view(np.int64), "n": counts.astype(np.int64)})

    total = docs.count()
    frequency = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    band = frequency.filter((F.col("n") >= max(2, least_share * total)) & (F.col("n") <= most_share * total))
    return np.sort(band.select("term").toPandas()["term"].to_numpy(np.int64).view(np.uint64))


def fingerprints(texts: pa.Array, band: np.ndarray) -> np.ndarray:
    """One row of lexicon hashes for each text; 0 where a lexicon holds none of its terms."""
    out = np.zeros((len(texts), len(_SEEDS)), np.uint16)
    for first, last, owner, words in distinct_words(texts):
        inside = np.zeros(len(words), bool)
        if len(band):
            inside = band[np.minimum(np.searchsorted(band, words), len(band) - 1)] == words
        use = inside | ~np.isin(owner, owner[inside])
        owner, words = owner[use], words[use]
        if not len(words):
            continue
        begins = np.flatnonzero(np.diff(owner, prepend=-1))
        for place, (seed, keep) in enumerate(zip(_SEEDS, _KEEPS)):
            value = words * seed
            value ^= value >> np.uint64(29)
            value *= np.uint64(0x9E3779B97F4A7C15)
            kept = (value >> np.uint64(32)) < keep
            total = np.add.reduceat(np.where(kept, value | np.uint64(1), np.uint64(0)), begins)
            some = np.logical_or.reduceat(kept, begins)
            out[first + owner[begins], place] = np.where(some, mix(total) % np.uint64(65535) + np.uint64(1), 0)
    return out


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Row by row, the share of equal hashes among the first ``ENOUGH`` lexicons that hold terms of either row."""
    used = (left != 0) | (right != 0)
    used &= np.cumsum(used, axis=1) <= ENOUGH
    equal = ((left == right) & used).sum(axis=1)
    return np.where((left == right).all(axis=1), 1.0, equal / np.maximum(used.sum(axis=1), 1))


def fingerprint_text(row: np.ndarray) -> str:
    return base64.b64encode(row.astype("<u2").tobytes()).decode()


def with_next_row(docs: DataFrame, key: str) -> DataFrame:
    """Arrange rows so that each is followed by the next one in descending order of ``key``, across all partitions.

    Rows are dealt to ranges of keys. The last key of each range also goes, marked
    ``_tail``, to the end of the range after it; the largest key of all follows the
    smallest. Only one key for each range passes through the driver.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    at = F.col(key).cast("double")
    cuts = docs.select(at.alias("_key")).approxQuantile("_key", [i / ranges for i in range(1, ranges)], 0.1 / ranges)
    bounds = [-float("inf"), *sorted(set(cuts)), float("inf")]
    placed = docs.withColumn("_at", at)
    if len(bounds) > 2:
        placed = Bucketizer(splits=bounds, inputCol="_at", outputCol="_range").transform(placed)
    else:
        placed = placed.withColumn("_range", F.lit(0.0))
    placed = placed.drop("_at")
    tops = placed.select("_range", key).groupBy("_range").agg(F.max(key).alias("top")).orderBy("_range").collect()
    if not tops:
        return placed.withColumn("_tail", F.lit(False))
    follows = [(row["top"], tops[(i + 1) % len(tops)]["_range"]) for i, row in enumerate(tops)]
    heads = F.broadcast(spark.createDataFrame(follows, f"_top {docs.schema[key].dataType.simpleString()}, _to double"))
    tails = placed.join(heads, F.col(key) == F.col("_top")).withColumn("_range", F.col("_to")).drop("_top", "_to")
    both = placed.withColumn("_tail", F.lit(False)).unionByName(tails.withColumn("_tail", F.lit(True)))
    return both.repartitionByRange(ranges, "_range").sortWithinPartitions("_range", "_tail", F.col(key).desc())


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by as much of the beginning of the following text."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def compare_edits(docs: DataFrame, band: np.ndarray, key: str = "doc_id", rows: int = 500) -> DataFrame:
    """Fingerprints of every text and of an edit of it, with their likeness to each other and to the next text."""
    shared = docs.sparkSession.sparkContext.broadcast(band)
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for batch in batches:
            for low in range(0, batch.num_rows, rows):
                part = batch.slice(low, rows)
                columns = [part.column(c).to_pylist() for c in (key, "text", "_range", "_tail")]
                waiting += [(k, text or "", place, tail) for k, text, place, tail in zip(*columns)]
                if len(waiting) > 1:
                    yield compare(waiting)
                    waiting = waiting[-1:]

    def compare(block: list[tuple]) -> pa.RecordBatch:
        """Results for all rows of a block but the last, which the next block completes, and tails."""
        texts = [row[1] for row in block]
        edits = [edited(a, b) for a, b in zip(texts, texts[1:])]
        prints = fingerprints(pa.array(texts, pa.string()), shared.value)
        edit_prints = fingerprints(pa.array(edits, pa.string()), shared.value)
        out = {
            "doc_id": pa.array([row[0] for row in block[:-1]], pa.int64()),
            "n_chars": pa.array([len(text) for text in texts[:-1]], pa.int64()),
            "edited_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in edits],
            "fingerprint": [fingerprint_text(row) for row in prints[:-1]],
            "edited_fingerprint": [fingerprint_text(row) for row in edit_prints],
            "near_edited": likeness(prints[:-1], edit_prints),
            "near_next": likeness(prints[:-1], prints[1:]),
        }
        return pa.RecordBatch.from_pydict(out).filter(pa.array([not row[3] for row in block[:-1]]))

    return with_next_row(docs.select(key, "text"), key).mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, whose last third comes from the next document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return compare_edits(docs, term_band(docs))
