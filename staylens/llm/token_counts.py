"""Token counts of whole texts, for size limits and cost estimates, without token ids.

Texts are cut into pre-tokens at places that no piece of the vocabulary reaches over.
A pre-token then always has the same number of tokens, wherever it stands. So:

1. Documents are gathered into blocks. A block lists its distinct pre-tokens, and for
   every document which of them it has and how often.
2. Blocks keep their pre-tokens in bundles, by a hash of the name. A bundle's parts from
   all blocks meet in one task, which counts each distinct pre-token once.
3. The counts go back to the blocks, where each document sums frequency times count.

Defined results: a null or empty text has no tokens; rows with equal keys are counted
one by one; a null key stays null; other columns are ignored; an empty table gives an
empty result.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from staylens.sources.scratch import Scratch

#: How the vocabulary writes a blank.
BLANK = "▁"
#: Stands at the cuts; half a character pair, which no valid text holds.
CUT = "\udc00"
#: A mark right after a letter. The vocabulary joins the two in no piece, just as it joins blanks only to what follows.
MARK = re.compile(r"[.,;:!?](?<=[A-Za-z].)")
JOINED = re.compile(rf"[^{BLANK}]{BLANK}|\n|[A-Za-z][.,;:!?]")
#: A block ends with the document that brings it to so many distinct pre-tokens or entries.
BLOCK_WORDS, BLOCK_ENTRIES = 200_000, 3_000_000
#: Ends every pre-token of a bundle; no byte of any UTF-8 text.
END = b"\xff"
#: Pre-tokens whose counts a task remembers.
KNOWN_WORDS = 500_000


def pre_tokens(text: str) -> list[str]:
    """Cut a text before blanks that follow anything else, around line feeds, and between a letter and a mark.

    The library puts one blank before every text that isn't empty.
    """
    if not text:
        return []
    text = MARK.sub(rf"{CUT}\g<0>", f" {text}".replace(BLANK, " "))
    return text.replace(" ", f"{CUT} ").replace(f" {CUT}", " ").replace("\n", f"{CUT}\n{CUT}").split(CUT)


class PieceCounter:
    """Counts the tokens of pre-tokens; loads the sentencepiece model where it is first used."""

    def __init__(self, path: str):
        self.path = path

    def __getstate__(self) -> dict:
        return {"path": self.path}

    @cached_property
    def library(self) -> SentencePieceProcessor:
        library = SentencePieceProcessor(model_file=self.path)
        for piece in map(library.id_to_piece, range(library.get_piece_size())):
            if JOINED.search(piece):
                raise ValueError(f"{self.path} has a piece that reaches over a cut: {piece!r}")
        return library

    def count(self, parts: list[str]) -> np.ndarray:
        """Tokens of each pre-token; a line feed before it, always two tokens with the library's blank, keeps its own start as it is."""
        ids = self.library.encode([f"\n{part}" for part in parts], num_threads=1)
        return np.fromiter(map(len, ids), np.int64, len(parts)) - 2


def packed(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers as all their lowest bytes, then all second ones, and so on; most high bytes are 0 and compress well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()


def bundled(words: list[str], bundles: int) -> tuple[list[bytes], np.ndarray]:
    """Pre-tokens dealt into bundles, and the place of each one when all bundles stand in a row."""
    names = [word.encode() + END for word in words]
    bundle = np.fromiter(map(zlib.crc32, names), np.int64, len(names)) % bundles
    order = np.argsort(bundle, kind="stable")
    place = np.empty(len(names), np.int64)
    place[order] = np.arange(len(names))
    bounds = np.searchsorted(bundle[order], np.arange(bundles + 1))
    return [b"".join(names[at] for at in order[low:high]) for low, high in zip(bounds, bounds[1:])], place


def frequency_blocks(docs: DataFrame, key: str, text: str, bundles: int) -> DataFrame:
    """Blocks of documents: keys, sizes in bytes, bundles of distinct pre-tokens, and each document's places in them and frequencies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33

        def start():
            words = defaultdict()
            words.default_factory = words.__len__
            return words, [], [], [], array("I"), array("I")

        def block() -> pa.RecordBatch:
            names, place = bundled(list(words), bundles)
            row = {
                "block": number, "keys": keys, "n_bytes": sizes, "entries": entries, "words": names,
                "places": packed(place[np.frombuffer(places, np.uint32)]), "times": packed(np.frombuffer(times, np.uint32)),
            }
            return pa.RecordBatch.from_pylist([row], schema=schema)

        words, keys, sizes, entries, places, times = start()
        for batch in batches:
            schema = pa.schema(
                [("block", pa.int64()), ("keys", pa.list_(batch.schema.field("key").type)), ("n_bytes", pa.list_(pa.int64())),
                 ("entries", pa.list_(pa.int64())), ("words", pa.list_(pa.binary())), ("places", pa.binary()), ("times", pa.binary())]
            )
            for doc, value, size in zip(*map(batch.column, ("key", "text", "size"))):
                found = Counter(pre_tokens(value.as_py() or ""))
                places.extend(map(words.__getitem__, found))
                times.extend(found.values())
                keys.append(doc.as_py())
                sizes.append(size.as_py())
                entries.append(len(found))
                if len(words) >= BLOCK_WORDS or len(places) >= BLOCK_ENTRIES:
                    yield block()
                    number += 1
                    words, keys, sizes, entries, places, times = start()
        if keys:
            yield block()

    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("size")
    columns = f"block long, keys array<{docs.schema[key].dataType.simpleString()}>, n_bytes array<long>, entries array<long>"
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), size)
    return rows.mapInArrow(run, f"{columns}, words array<binary>, places binary, times binary")


def count_each_once(blocks: DataFrame, counter: PieceCounter, bundles: int) -> DataFrame:
    """(block, counts): the tokens of a block's pre-tokens, bundle by bundle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in batches:
            counts = []
            for words in batch.column("words"):
                names = words.as_py().split(END)[:-1]
                new = [name for name in names if name not in known]
                known.update(zip(new, counter.count([name.decode() for name in new]).tolist()))
                counts.append(packed(np.fromiter(map(known.__getitem__, names), np.int64, len(names))))
                if len(known) > KNOWN_WORDS:
                    known.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("bundle"), pa.array(counts, pa.binary())], names=["block", "bundle", "counts"]
            )

    words = blocks.select("block", F.posexplode("words").alias("bundle", "words"))
    counted = words.repartition(bundles, "bundle").sortWithinPartitions("bundle").mapInArrow(run, "block long, bundle int, counts binary")
    in_order = F.sort_array(F.collect_list(F.struct("bundle", "counts")))
    return counted.groupBy("block").agg(in_order.getField("counts").alias("counts"))


def count_tokens(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_tokens) for every row, as the sentencepiece model at ``model`` would tokenize its whole text."""
    scratch = Scratch(docs.sparkSession, "token-counts")
    bundles = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = scratch.keep(frequency_blocks(docs, key, text, bundles), "blocks")
    counts = scratch.keep(count_each_once(blocks, PieceCounter(model), bundles), "counts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                keys, n_bytes, entries, counts, places, times = (batch.column(c)[at] for c in range(6))
                tokens = np.concatenate([unpacked(bundle.as_py()) for bundle in counts.values]).astype(np.int64)
                entries = entries.values.to_numpy()
                ends = np.cumsum(entries)
                sums = np.cumsum(tokens[unpacked(places.as_py())] * unpacked(times.as_py()))
                sums = np.concatenate([[0], sums])
                n_tokens = pa.array(sums[ends] - sums[ends - entries])
                yield pa.RecordBatch.from_arrays([keys.values, n_bytes.values, n_tokens], names=[key, "n_bytes", "n_tokens"])

    schema = T.StructType([T.StructField(key, docs.schema[key].dataType)]).add("n_bytes", "long").add("n_tokens", "long")
    joined = blocks.drop("words").join(counts, "block")
    return joined.select("keys", "n_bytes", "entries", "counts", "places", "times").mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None, limit: int = 4096) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it is over a model's context limit."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), model)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
