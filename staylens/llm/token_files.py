"""Token-id files compressed by a Re-Pair grammar, with random access.

A token file is a Parquet folder; each row is a shard of consecutive documents. In a
shard, frequent pairs of neighbouring ids are replaced by new symbols again and
again. The row keeps the rules (two symbols each), every rule's expansion length,
the remaining sequence and each document's number of ids. Running sums of expansion
lengths tell which symbol holds a given id, so any range of ids can be decoded
without the rest. Symbols are 16 bits wide while the vocabulary and the rules fit.

Encoding a text splits it where white space follows anything else; byte-level BPE
never joins ids over such a place. Every distinct piece is encoded once by the
tokenizers library and then looked up.

Defined results: a null or empty text has the end id alone; documents with equal ids
stand next to each other in any order; an empty table gives files without rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staylens.sources.scratch import Scratch

#: Stands at the cuts while a text is split; texts that hold it are not split, as it is one of RARE_SPACE.
MARK = "\x1e"
#: White space other than blanks and line feeds, and controls that some libraries count as white space.
RARE_SPACE = (
    r"[\t\v\f\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
SHARD_IDS = 2_000_000
BUCKET_BITS = 18

SHARD_SCHEMA = (
    "part int, first_id long, n_ids long, vocabulary int, rules binary, expansions binary, width int, sequence binary, "
    "doc_ids array<long>, doc_sizes array<int>"
)


def gather(pool: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The given ranges of a pool, one after the other."""
    ends = np.cumsum(sizes)
    return pool[np.repeat(begins - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


class PieceTokenizer:
    """Encodes whole texts and remembers the ids of at most ``most_pieces`` distinct pieces."""

    def __init__(self, path: str, most_pieces: int = 800_000):
        self.path, self.most_pieces = path, most_pieces
        self.known = pa.array([], pa.large_string())
        self.begins, self.sizes, self.pool = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def forget(self) -> None:
        """Drop the latest pieces beyond the limit again; those seen first are mostly the frequent ones."""
        if len(self.known) > self.most_pieces:
            self.known = pa.concat_arrays([self.known[: self.most_pieces]])
            self.begins, self.sizes = self.begins[: self.most_pieces].copy(), self.sizes[: self.most_pieces].copy()
            self.pool = self.pool[: int((self.begins + self.sizes).max(initial=0))].copy()

    @cached_property
    def library(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        library = Tokenizer.from_file(self.path)
        library.encode_special_tokens = True
        return library

    @cached_property
    def lengths(self) -> np.ndarray:
        """Number of bytes of every id; the vocabulary writes each byte as one character."""
        return np.array([len(self.library.id_to_token(x)) for x in range(self.library.get_vocab_size())], np.int64)

    def learn(self, new: pa.Array) -> np.ndarray:
        """Encode new pieces and return their places; those with a sure cut on both sides are encoded thousands at a time."""
        pieces = new.to_pylist()
        between = np.array([piece[:1] in (" ", "\n") and not piece[-1].isspace() for piece in pieces], bool)
        order = np.argsort(between, kind="stable")
        pieces, single = [pieces[at] for at in order], len(pieces) - int(between.sum())
        texts = pieces[:single] + ["".join(pieces[at : at + 5000]) for at in range(single, len(pieces), 5000)]
        ids = [x.ids for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        pool, new = np.fromiter(chain.from_iterable(ids), np.uint32), new.take(pa.array(order))
        ends = np.cumsum(pc.binary_length(new).to_numpy())
        bounds = np.concatenate([[0], np.searchsorted(np.cumsum(self.lengths[pool]), ends, "right")])
        places = np.empty(len(pieces), np.int64)
        places[order] = np.arange(len(self.known), len(self.known) + len(pieces))
        self.known = pa.concat_arrays([self.known, new])
        self.begins = np.concatenate([self.begins, len(self.pool) + bounds[:-1]])
        self.sizes = np.concatenate([self.sizes, np.diff(bounds)])
        self.pool = np.concatenate([self.pool, pool])
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each; a text with rare white space is one piece."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, RARE_SPACE)
        marked = pc.if_else(whole, "", texts)
        for space in " \n":
            marked = pc.replace_substring(marked, space, MARK + space)
        for space in " \n":
            marked = pc.replace_substring(marked, space + MARK, space)
        parts = pc.split_pattern(marked, MARK)
        bounds, flat = parts.offsets.to_numpy(), parts.values
        if pc.any(whole).as_py():
            at = np.zeros(len(flat), bool)
            at[bounds[:-1][whole.to_numpy(zero_copy_only=False)]] = True
            flat = pc.replace_with_mask(flat, pa.array(at), texts.filter(whole))
        coded = flat.dictionary_encode()
        found = pc.index_in(coded.dictionary, value_set=self.known)
        unknown = found.is_null()
        places = found.fill_null(0).to_numpy().astype(np.int64)
        if found.null_count:
            places[unknown.to_numpy(zero_copy_only=False)] = self.learn(coded.dictionary.filter(unknown))
        places = places[coded.indices.to_numpy()]
        sizes = self.sizes[places]
        ids, ends = gather(self.pool, self.begins[places], sizes), np.cumsum(sizes)
        self.forget()
        return ids, np.diff(np.concatenate([[0], ends])[bounds])


@lru_cache(maxsize=1)
def piece_tokenizer(path: str) -> PieceTokenizer:
    """The tokenizer of this Python process; later tasks go on with the pieces that earlier ones learned."""
    return PieceTokenizer(path)


def compress(ids: np.ndarray, vocabulary: int, rounds: int = 10, each: int = 1500, least: int = 8):
    """(rules, expansion lengths, sequence) of a Re-Pair grammar for one shard.

    Every round finds the most frequent pairs by hashed counts and replaces up to
    ``each`` of them together, from left to right where they overlap. ``rounds`` and
    ``each`` keep all symbols of a vocabulary of 50,257 ids within 16 bits.
    """
    sequence = ids.astype(np.uint32)
    rules, spans = [np.zeros((0, 2), np.uint32)], [np.zeros(0, np.int64)]
    known, buckets = 0, 1 << BUCKET_BITS
    for _ in range(rounds):
        if len(sequence) < 2:
            break
        left, right = sequence[:-1], sequence[1:]
        bucket = (left * np.uint32(0x9E3779B1) + right * np.uint32(0x85EBCA77)) >> np.uint32(32 - BUCKET_BITS)
        counts = np.bincount(bucket, minlength=buckets)
        top = np.argpartition(counts, -each)[-each:]
        top = top[counts[top] >= least]
        wanted = np.zeros(buckets, bool)
        wanted[top] = True
        places = np.flatnonzero(wanted[bucket])
        example = np.zeros(buckets, np.int64)
        example[bucket[places]] = places
        shown = example[bucket[places]]
        places = places[(left[places] == left[shown]) & (right[places] == right[shown])]
        fresh = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        in_run = np.arange(len(places)) - np.repeat(fresh, np.diff(fresh, append=len(places)))
        places = places[in_run % 2 == 0]
        counts = np.bincount(bucket[places], minlength=buckets)
        used = np.flatnonzero(counts >= least)
        if not len(used):
            break
        rule = np.stack([left[example[used]], right[example[used]]], axis=1)
        lengths = np.concatenate([np.ones(vocabulary, np.int64), *spans])
        rules.append(rule)
        spans.append(lengths[rule].sum(axis=1))
        symbol = np.zeros(buckets, np.uint32)
        symbol[used] = np.arange(len(used)) + vocabulary + known
        places = places[symbol[bucket[places]] > 0]
        sequence[places] = symbol[bucket[places]]
        keep = np.ones(len(sequence), bool)
        keep[places + 1] = False
        sequence, known = sequence[keep], known + len(rule)
    return np.concatenate(rules), np.concatenate(spans), sequence


class Shard:
    """A stored shard, of which any range of ids can be decoded."""

    def __init__(self, vocabulary: int, rules: bytes, expansions: bytes, width: int, sequence: bytes):
        self.vocabulary = vocabulary
        self.rules = np.frombuffer(rules, "<u4").reshape(-1, 2)
        self.lengths = np.concatenate([np.ones(vocabulary, np.int64), np.frombuffer(expansions, "<u4").astype(np.int64)])
        self.sequence = np.frombuffer(sequence, f"<u{width}")
        self.ends = np.cumsum(self.lengths[self.sequence])
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.pool = self.expand(np.arange(len(self.lengths), dtype=np.uint32))

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """Apply the rules until only ids are left."""
        while (rule := symbols >= self.vocabulary).any():
            at = np.cumsum(1 + rule) - 1 - rule
            wider = np.empty(len(symbols) + int(rule.sum()), np.uint32)
            wider[at] = symbols
            wider[at[rule]], wider[at[rule] + 1] = self.rules[symbols[rule] - self.vocabulary].T
            symbols = wider
        return symbols

    def decode(self, begin: int, end: int) -> np.ndarray:
        """The ids from ``begin`` to before ``end``, expanding only the symbols that hold them."""
        if begin >= end:
            return np.zeros(0, np.uint32)
        first, last = np.searchsorted(self.ends, [begin, end - 1], "right")
        symbols = self.sequence[first : last + 1]
        skip = begin - int(self.ends[first] - self.lengths[symbols[0]])
        return gather(self.pool, self.begins[symbols], self.lengths[symbols])[skip : skip + end - begin]


def slices_of_text(batch: pa.RecordBatch, column: str = "text", size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Cut a batch after about every ``size`` bytes of text."""
    filled = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64)) // size
    bounds = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), batch.num_rows]
    return (batch.slice(begin, end - begin) for begin, end in zip(bounds, bounds[1:]) if end > begin)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, key: str = "doc_id") -> None:
    """Encode (key, text) rows and write them as shards in ascending order of the key."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, waiting, size = TaskContext.get().partitionId(), 0, [], 0
        shared = piece_tokenizer(tokenizer)
        vocabulary = shared.library.get_vocab_size()

        def shard() -> pa.RecordBatch:
            keys, sizes, ids = (np.concatenate(x) for x in zip(*waiting))
            rules, spans, sequence = compress(ids, vocabulary)
            width = 2 if vocabulary + len(rules) <= 1 << 16 else 4
            row = {
                "part": part, "first_id": first, "n_ids": len(ids), "vocabulary": vocabulary,
                "rules": rules.astype("<u4").tobytes(), "expansions": spans.astype("<u4").tobytes(),
                "width": width, "sequence": sequence.astype(f"<u{width}").tobytes(),
                "doc_ids": keys.tolist(), "doc_sizes": sizes.tolist(),
            }
            return pa.RecordBatch.from_pylist([row], schema=SHARDS)

        for batch in batches:
            for rows in slices_of_text(batch):
                ids, sizes = shared.encode(rows.column("text"))
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                waiting.append((np.array(rows.column(key).to_pylist(), object), sizes + 1, ids))
                size += len(ids)
                if size >= SHARD_IDS:
                    yield shard()
                    first, waiting, size = first + size, [], 0
        if waiting:
            yield shard()

    ordered = docs.select(key, "text").repartitionByRange(key).sortWithinPartitions(key)
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.parquet(path)


SHARDS = pa.schema(
    [
        ("part", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()), ("vocabulary", pa.int32()),
        ("rules", pa.binary()), ("expansions", pa.binary()), ("width", pa.int32()), ("sequence", pa.binary()),
        ("doc_ids", pa.list_(pa.int64())), ("doc_sizes", pa.list_(pa.int32())),
    ]
)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every stored document; ``start`` counts the ids of all documents before it."""
    stored = spark.read.parquet(path)
    before = F.coalesce(F.sum("n").over(W.partitionBy(F.lit(0)).orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", before.alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                (row,) = batch.slice(at, 1).to_pylist()
                shard = Shard(row["vocabulary"], row["rules"], row["expansions"], row["width"], row["sequence"])
                ends = np.cumsum(row["doc_sizes"])
                for low in range(0, len(ends), 500):
                    sizes = np.array(row["doc_sizes"][low : low + 500], np.int64)
                    begin, end = int(ends[low] - sizes[0]), int(ends[low + len(sizes) - 1])
                    ids = shard.decode(begin, end).astype("<u4")
                    starts = ends[low : low + len(sizes)] - sizes
                    values = [ids[x - begin : x - begin + n].tobytes() for x, n in zip(starts, sizes)]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc_id": pa.array(row["doc_ids"][low : low + 500], pa.int64()),
                            "start": starts + row["before"] + row["first_id"],
                            "n_tokens": sizes,
                            "ids": pa.array(values, pa.binary()),
                        }
                    )

    joined = stored.join(F.broadcast(parts), "part")
    return joined.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and return each document's place, size and checksum."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    path = Scratch(spark, "token-files").path("ids")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, os.path.join(folder, "byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
