"""Byte-level BPE encoding and decoding by tree reduction.

A text is halved until its parts are short, the parts are encoded, and neighbours
are joined up the tree. Joining re-encodes only a window around the seam. The window
grows on either side until it ends at a sure cut: a white-space character that
follows anything else. No match of the split pattern can reach over such a place,
so the ids outside the window are final. Parts could thus be encoded anywhere and
in any grouping: joining is associative. Decoding concatenates up the same tree.

Defined results: a null text is an empty one and has no ids. Strings that look like
special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The split pattern that belongs to the rank files: contractions, letters, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 4096
LEAF_IDS = 4096
WINDOW = 64


class ByteBpe:
    """Encoder and decoder over a rank file (base64 token and rank on each line); loads it where it is first used."""

    def __init__(self, ranks: str, pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "pattern": self.pattern}

    @cached_property
    def leaf(self) -> tiktoken.Encoding:
        with open(self.ranks, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        return tiktoken.Encoding("ranks", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def lengths(self) -> np.ndarray:
        """Number of bytes of every id."""
        sizes = np.zeros(self.leaf.n_vocab, np.int64)
        for token, rank in self.leaf._mergeable_ranks.items():
            sizes[rank] = len(token)
        return sizes

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= LEAF_CHARS:
            return np.array(self.leaf.encode_ordinary(text), np.uint32)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self.join(left, self.encode(left), right, self.encode(right))

    def join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
        """Ids of ``left + right`` from the ids of both, re-encoding a window around the seam."""
        begin, end = last_cut(left), first_cut(right)
        before = count_ids(self.lengths, left_ids[::-1], len(left[begin:].encode()))
        after = count_ids(self.lengths, right_ids, len(right[:end].encode()))
        seam = left[begin:] + right[:end]
        return np.concatenate(
            [left_ids[: len(left_ids) - before], np.array(self.leaf.encode_ordinary(seam), np.uint32), right_ids[after:]]
        )

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= LEAF_IDS:
            return self.leaf.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def is_cut(text: str, at: int) -> bool:
    return text[at] in " \n" and not text[at - 1].isspace()


def last_cut(text: str) -> int:
    """The last sure cut of a text, or its start; the search window doubles until one is found."""
    width, seen = WINDOW, len(text)
    while seen > 1:
        low = max(1, len(text) - width)
        for at in range(seen - 1, low - 1, -1):
            if is_cut(text, at):
                return at
        seen, width = low, width * 2
    return 0


def first_cut(text: str) -> int:
    """The first sure cut of a text, or its end."""
    return next((at for at in range(1, len(text)) if is_cut(text, at)), len(text))


def count_ids(lengths: np.ndarray, ids: np.ndarray, size: int) -> int:
    """How many of the first ids make up ``size`` bytes."""
    width = WINDOW
    while size:
        total = np.cumsum(lengths[ids[:width]])
        if len(total) and total[-1] >= size:
            return int(np.searchsorted(total, size)) + 1
        width *= 2
    return 0


def encode_texts(docs: DataFrame, bpe: ByteBpe, text: str = "text", out: str = "ids") -> DataFrame:
    """Replace a text column by its ids: a binary column of little-endian unsigned 32-bit integers."""
    return replace_column(docs, text, out, lambda value: bpe.encode((value or b"").decode()).astype("<u4").tobytes())


def decode_ids(docs: DataFrame, bpe: ByteBpe, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add a binary column with the bytes that the ids stand for."""
    return replace_column(docs, ids, out, lambda value: bpe.decode(np.frombuffer(value or b"", "<u4")), keep=True)


def replace_column(docs: DataFrame, source: str, out: str, convert, keep: bool = False, rows: int = 256) -> DataFrame:
    """Apply ``convert`` (bytes to bytes) to one column; any other column named like the new one is dropped."""
    others = [c for c in docs.columns if c != out and (keep or c != source)]
    schema = T.StructType([docs.schema[c] for c in others]).add(out, T.BinaryType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                values = part.column("_source").cast(pa.binary()).to_pylist()
                new = pa.array([convert(value) for value in values], pa.binary())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), new], names=[*others, out])

    return docs.select(*others, docs[source].alias("_source")).mapInArrow(run, schema)


def rank_file(folder: str | None = None) -> str:
    """The default rank file, in a folder that defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_ids(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again and return digests of both."""
    bpe = ByteBpe(rank_file(tokenizers))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return decode_ids(encode_texts(docs, bpe), bpe).select(
        "doc_id",
        F.expr("cast(length(ids) / 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
