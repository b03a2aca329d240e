"""Collocations: phrases whose words stand together more often than their parts suggest.

Texts are lower-cased (A to Z) and cut into pieces at punctuation and line ends; blanks
and tabs part the words of a piece. Phrases are counted per language, level by level:

1. Words are counted, and the frequent ones get numbers. The texts are stored once as
   blocks of these numbers.
2. A phrase can only be frequent if the phrase without its last word is. Each block
   names the extensions of frequent phrases that it has, with their counts, but none
   higher than the threshold. Where these add up to the threshold, the phrase is a
   candidate; so no frequent phrase is missed.
3. Candidates become double-array tries of at most ``TRIE_PHRASES`` phrases. One trie at
   a time is broadcast, and every task walks it from all positions of its blocks at once
   and sums the phrases found. The same walk names the extensions for the next level.

What is broadcast thus has a fixed size; more phrases mean more tries and more walks.

Defined results: a null text is empty, a null language is ``und``; repeated rows count
each time; other columns are ignored; ties are broken by phrase; an empty table gives an
empty result. Exact while counts stay below 1e12.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from staylens.functions.grouping import top_k_per_group
from staylens.llm.token_files import slices_of_text
from staylens.llm.tries import DoubleArray
from staylens.sources.scratch import Scratch

#: Stands between pieces; no byte of any UTF-8 text.
BREAK = b"\xff"
PIECE_ENDS = b".,;:!?\n\v\f\r"
#: Positions after which a task ends its blocks, one per language.
BLOCK_WORDS = 1_000_000
NUMBERED_WORDS, TRIE_PHRASES = 50_000, 500_000


def folded(value: int) -> int:
    """A to Z in lower case, a tab as a blank, and the end of a piece as a break."""
    return value + 32 if 65 <= value <= 90 else 32 if value == 9 else BREAK[0] if value in PIECE_ENDS else value


FOLD = bytes(map(folded, range(256)))


def split_words(texts: list[str]) -> list[bytes]:
    """All words of some texts in order, with a break wherever a piece ends."""
    data = BREAK.join(text.encode() for text in texts) + BREAK
    return data.translate(FOLD).replace(BREAK, b" \xff ").split()


def word_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of one language's texts: the distinct words, how often each occurs, and the texts as places in that list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting = TaskContext.get().partitionId() << 33, {}

        def start():
            words = defaultdict()
            words.default_factory = words.__len__
            words[BREAK]
            return words, []

        def blocks() -> Iterator[pa.RecordBatch]:
            nonlocal number
            for lang, (words, parts) in waiting.items():
                places = np.concatenate(parts)
                names = pa.array([b"", *list(words)[1:]], pa.binary()).cast(pa.string())
                counts = pa.array(np.bincount(places, minlength=len(words)))
                lists = [pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), x) for x in (names, counts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([lang], pa.string()), *lists, pa.array([places.tobytes()], pa.binary())],
                    names=["block", "lang", "words", "counts", "places"],
                )
                number += 1
            waiting.clear()

        for batch in batches:
            for rows in slices_of_text(batch, size=1 << 22):
                by_lang = defaultdict(list)
                for lang, text in zip(rows.column("lang").to_pylist(), rows.column("text").to_pylist()):
                    by_lang[lang].append(text)
                for lang, texts in by_lang.items():
                    words, parts = waiting.setdefault(lang, start())
                    found = split_words(texts)
                    parts.append(np.fromiter(map(words.__getitem__, found), np.uint32, len(found)))
                if sum(len(part) for _, parts in waiting.values() for part in parts) > BLOCK_WORDS:
                    yield from blocks()
        yield from blocks()

    return docs.mapInArrow(run, "block long, lang string, words array<string>, counts array<long>, places binary")


def numbered(rows: DataFrame, order: list[str], most: int) -> tuple[DataFrame, int]:
    """Deal stored rows into shards of about ``most`` and number them: ``id`` = ``place`` * shards + ``shard``, never 0."""
    shards = rows.count() // most + 1
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64(*order), F.lit(shards)).cast("int"))
    place = F.row_number().over(W.partitionBy("shard").orderBy(*order))
    return dealt.withColumn("place", place).withColumn("id", F.expr(f"place * {shards}L + shard")), shards


def number_texts(blocks: DataFrame, words: DataFrame) -> DataFrame:
    """The texts of every block as word numbers; breaks and words without a number are 0."""
    entries = blocks.select("block", "lang", F.posexplode("words").alias("at", "text"))
    known = entries.join(words.select("lang", "text", "id"), ["lang", "text"])
    numbers = known.groupBy("block").agg(F.collect_list(F.shiftleft("id", 32).bitwiseOR(F.col("at").cast("long"))).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, places in zip(batch.column("ids"), batch.column("places")):
                packed, places = ids.values.to_numpy(), np.frombuffer(places.as_py(), np.uint32)
                number = np.zeros(int(places.max()) + 1, np.uint32)
                number[packed & 0xFFFFFFFF] = packed >> 32
                yield pa.RecordBatch.from_pydict({"ids": pa.array([number[places].tobytes()], pa.binary())})

    return blocks.select("block", "places").join(numbers, "block").select("ids", "places").mapInArrow(run, "ids binary")


def scan(texts: DataFrame, length: int, extend: bool, least: int, trie=None, shards: int = 1, shard: int = 0) -> DataFrame:
    """(id, word, n): counts of the trie's phrases (word 0) and, if asked for, of their extensions by one word, up to ``least``.

    Without a trie the phrases are the numbered words themselves.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for value in batch.column("ids"):
                words = np.frombuffer(value.as_py(), np.uint32)
                if trie is None:
                    at = np.flatnonzero(words)
                    ids = words[at].astype(np.int64)
                else:
                    at, places = trie.value.walk(words, length)
                    found = np.bincount(places)
                    totals = np.pad(totals, (0, max(0, len(found) - len(totals))))
                    totals[: len(found)] += found
                    ids = places.astype(np.int64) * shards + shard
                if extend:
                    inside = at + length < len(words)
                    following = words[at[inside] + length].astype(np.int64)
                    keys, n = np.unique((ids[inside] << 32 | following)[following > 0], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"key": keys, "n": np.minimum(n, least)})
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"key": (found * shards + shard) << 32, "n": totals[found]})

    sums = texts.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return sums.filter(F.col("n") >= least).select(F.shiftright("key", 32).alias("id"), F.expr("key & 4294967295L").alias("word"), "n")


def build_tries(phrases: DataFrame) -> DataFrame:
    """One row per shard with the arrays of its trie."""

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        words = np.array(rows.column("words").combine_chunks().flatten()).reshape(rows.num_rows, -1)
        trie = DoubleArray.build(words)
        arrays = {name: pa.array([getattr(trie, name).tobytes()], pa.binary()) for name in ("base", "check", "phrase")}
        return pa.table({"shard": rows.column("shard").slice(0, 1)} | arrays)

    return phrases.select("shard", "place", "words").groupBy("shard").applyInArrow(build, "shard int, base binary, check binary, phrase binary")


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10) -> tuple[DataFrame, DataFrame]:
    """(lang, words, text, a) for every phrase of up to ``longest`` words that occurs ``least`` times in a language, and (lang, n).

    ``words`` are the numbers of its words, ``a`` its count and ``n`` the number of all words of the language.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "phrases")
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = scratch.keep(word_blocks(docs), "blocks")
    listed = blocks.select("lang", F.inline(F.arrays_zip(F.col("words").alias("text"), F.col("counts").alias("a"))))
    counts = scratch.keep(listed.filter("text <> ''").groupBy("lang", "text").agg(F.sum("a").alias("a")), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("a").alias("n"))
    words, _ = numbered(counts.filter(F.col("a") >= least), ["lang", "text"], NUMBERED_WORDS)
    words = scratch.keep(words.select("id", "lang", F.array(F.col("id").cast("int")).alias("words"), "text", "a"), "words")
    texts = scratch.keep(number_texts(blocks, words), "texts")
    scratch.drop("blocks")
    found, shorter = [words], words
    extensions = scratch.keep(scan(texts, 1, True, least), "extensions-2")
    for length in range(2, longest + 1):
        heads = shorter.select("id", "lang", F.col("words").alias("head"), F.col("text").alias("start"))
        lasts = words.select(F.col("id").alias("word"), F.col("text").alias("last"))
        named = extensions.filter("word > 0").join(heads, "id").join(lasts, "word").select(
            "lang", F.concat("head", F.array(F.col("word").cast("int"))).alias("words"), F.concat_ws(" ", "start", "last").alias("text")
        )
        phrases, shards = numbered(scratch.keep(named, f"candidates-{length}"), ["words"], TRIE_PHRASES)
        phrases = scratch.keep(phrases, f"phrases-{length}")
        tries = scratch.keep(build_tries(phrases), f"tries-{length}")
        counted = []
        for shard in range(shards):
            for row in tries.filter(F.col("shard") == shard).collect():
                arrays = (np.frombuffer(row[name], np.int32) for name in ("base", "check", "phrase"))
                trie = spark.sparkContext.broadcast(DoubleArray(*arrays))
                scanned = scan(texts, length, length < longest, least, trie, shards, shard)
                counted.append(scratch.keep(scanned, f"scanned-{length}-{shard}"))
                trie.unpersist()
        if not counted:
            break
        extensions = counted[0]
        for more in counted[1:]:
            extensions = extensions.union(more)
        exact = extensions.filter("word = 0").select("id", F.col("n").alias("a"))
        shorter = phrases.join(exact, "id").select("id", "lang", "words", "text", "a")
        found.append(shorter)
    everything = found[0]
    for more in found[1:]:
        everything = everything.union(more)
    return everything.drop("id"), totals


def score_collocations(phrases: DataFrame, covered: int = 50) -> DataFrame:
    """Add the lowest-scoring cut (l, r, score) to phrases of two and more words, without those that a longer one covers.

    A phrase is covered if a longer one that holds it has at least ``covered`` percent of its count.
    """
    longer = phrases.filter("size(words) > 1")
    cuts = longer.withColumn("cut", F.explode(F.expr("sequence(1, size(words) - 1)")))
    parts = phrases.select("words", "a")
    for name, side in (("l", "slice(words, 1, cut)"), ("r", "slice(words, cut + 1, size(words) - cut)")):
        part = parts.select(F.col("words").alias(f"_{name}"), F.col("a").alias(name))
        cuts = cuts.withColumn(f"_{name}", F.expr(side)).join(part, f"_{name}")
    wide = lambda c, digits: F.col(c).cast(f"decimal({digits},0)")
    million = F.lit(1_000_000).cast("decimal(7,0)")
    score = F.call_function("div", wide("a", 12) * wide("a", 12) * million, wide("l", 12) * wide("r", 12))
    lowest = cuts.groupBy("lang", "words", "text", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low"))

    inner = "flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))))"
    held = phrases.filter("size(words) > 2").select(F.explode(F.expr(inner)).alias("words"), F.col("a").alias("outer"))
    held = held.groupBy("words").agg(F.max("outer").alias("outer"))
    kept = lowest.join(held, "words", "left").filter(F.expr(f"outer IS NULL OR 100 * outer < {covered} * a"))
    return kept.select("lang", F.col("text").alias("phrase"), "a", "low.l", "low.r", "low.score")


def mine_collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` highest-scoring collocations of every language."""
    phrases, totals = count_phrases(docs, longest, least)
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    ranked = top_k_per_group(score_collocations(phrases, covered), ["lang"], order, most, ["phrase"])
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language of the documents."""
    return mine_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
