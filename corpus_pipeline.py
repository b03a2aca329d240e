"""A corpus pipeline: from raw documents to token ids, in five stages.

Every stage takes (spark, docs, data_dir) and returns a DataFrame that is written and
read again before the next one starts, so a lost executor costs one stage at most. All
stages but the last return the columns of ``documents``, others included, whatever their names.

Defined results: rows that repeat a ``doc_id`` are one document, so they stay or go together and
no stage multiplies them; a null text is a document without words, which stays null until the mix
leaves it out, as it does with every text without words; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import byte_bpe, mixing, near_copies, passages, quality
from staylens.sources.scratch import Scratch


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    rejected = quality.judge_documents(docs, quality.quality_labels(spark, data_dir)).filter("NOT accepted")
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near copies."""
    copies = near_copies.near_copy_classes(docs).filter("id != component_id").select(F.col("id").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that earlier documents have; documents of which nothing is left go."""
    others = [name for name in docs.columns if name not in ("text", "n_chars")]
    cut = passages.remove_repeats(docs, carry=others).filter("n_removed = 0 OR n_removed < n_words")
    rest = cut.select("row.*", F.col("kept").alias("text"), F.length("kept").cast("long").alias("n_chars"))
    return rest.select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that every source comes near its share of the words."""
    mixed = mixing.mix_sources(docs, carry=docs.columns)
    return mixed.select("row", F.explode(F.array_repeat(F.lit(True), F.col("copies")))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, as little-endian unsigned 32-bit integers."""
    ids = byte_bpe.encode_texts(docs.select("doc_id", "source", "text"), byte_bpe.ByteBpe(byte_bpe.rank_file()))
    return ids.withColumn("n_tokens", F.expr("cast(length(ids) / 4 as long)"))


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", mix_to_weights),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's rows."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for place, (name, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, data_dir), f"{place}-{name.replace(' ', '-')}")
        if place:
            scratch.drop(f"{place - 1}-{STAGES[place - 1][0].replace(' ', '-')}")
    return docs
