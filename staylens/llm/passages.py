"""Removing passages that repeat across documents: seed and extend over word windows.

A passage repeats if at least ``length`` consecutive words also stand in an earlier
document. Seeds are winnowed anchors: of the runs of ``ANCHOR`` words in each window of
``length`` words, the one with the smallest hash. Two documents that share a window
share its anchor, so only anchors that occur in several documents can lead to repeats.

From every shared anchor the match is extended both ways, over all windows of
``length`` words that it is the anchor of; a window repeats if the smallest document
that has it comes earlier. Neighbouring repeated windows together
are the maximal repeats, and their words are removed. Documents meet at an anchor or a
window only through counts and minima, never in pairs, so a passage that a third of
all documents share costs one row for each document.

Defined results: a null text has no words; shorter texts than a window keep all their
words; a repeat inside one document stays; of rows with equal ids all or none are
affected by each other's words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.words import ngram_hashes, utf8_parts, within_texts, word_slices
from staylens.sources.scratch import Scratch

ANCHOR = 6


def window_anchors(words: np.ndarray, inside: np.ndarray, length: int) -> np.ndarray:
    """The anchor of every window of ``length`` words: its smallest run of ``ANCHOR`` words."""
    grams = ngram_hashes(words, ANCHOR)
    least = grams[: len(inside)].copy()
    for shift in range(1, length - ANCHOR + 1):
        np.minimum(least, grams[shift : shift + len(inside)], out=least)
    return least


def slices(batch: pa.RecordBatch, length: int) -> Iterator[tuple]:
    """For each slice of texts: first text, last + 1, words, word offsets, first words of windows, their texts."""
    for first, last, words, starts, sizes, offsets in word_slices(batch.column("text")):
        inside = within_texts(offsets, length)
        begins = np.flatnonzero(inside)
        owner = np.searchsorted(offsets, begins, "right") - 1
        yield first, last, words, (starts, sizes, offsets), begins, owner, window_anchors(words, inside, length)[begins]


def distinct_rows(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return owner[fresh], values[fresh]


def anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    """(id, anchor) for every distinct anchor of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            for first, _, _, _, _, owner, anchors in slices(batch, length):
                owner, anchors = distinct_rows(owner, anchors)
                yield pa.RecordBatch.from_pydict({"id": ids[first + owner], "anchor": anchors.view(np.int64)})

    return docs.select("id", "text").mapInArrow(run, "id long, anchor long")


def is_member(values: np.ndarray, owner: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each value stands in the list of its owner; values must be in order of owner."""
    lists = lists.fill_null([]) if lists.null_count else lists
    found = np.zeros(len(values), bool)
    bounds = np.searchsorted(owner, np.arange(len(lists) + 1))
    offsets, flat = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False).view(np.uint64)
    for text in np.flatnonzero(np.diff(offsets)):
        low, high = bounds[text], bounds[text + 1]
        known = np.sort(flat[offsets[text] : offsets[text + 1]])
        part = values[low:high]
        found[low:high] = known[np.minimum(np.searchsorted(known, part), len(known) - 1)] == part
    return found


def window_rows(seeded: DataFrame, length: int) -> DataFrame:
    """(id, window) for every distinct window around shared anchors, from rows of (id, text, anchors)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            for first, last, words, _, begins, owner, anchors in slices(batch, length):
                shared = is_member(anchors, owner, batch.column("anchors").slice(first, last - first))
                owner, windows = distinct_rows(owner[shared], ngram_hashes(words, length)[begins[shared]])
                yield pa.RecordBatch.from_pydict({"id": ids[first + owner], "window": windows.view(np.int64)})

    return seeded.select("id", "text", "anchors").mapInArrow(run, "id long, window long")


def cut_windows(marked: DataFrame, length: int) -> DataFrame:
    """Remove the words of repeated windows: (id, n_words, n_removed, kept) from rows of (id, text, windows).

    A column ``row`` stays as it is, and a null text stays null.

    ``kept`` is the text without the removed words; what stood between kept words stays,
    and one white-space character stays where words were removed between others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, text_offsets = utf8_parts(batch.column("text"))
            for first, last, words, (starts, sizes, offsets), begins, owner, _ in slices(batch, length):
                lists = batch.column("windows").slice(first, last - first)
                begins = begins[is_member(ngram_hashes(words, length)[begins], owner, lists)]
                steps = np.zeros(len(words) + 1, np.int64)
                np.add.at(steps, begins, 1)
                np.add.at(steps, begins + length, -1)
                removed = np.cumsum(steps[:-1]) > 0
                total = np.concatenate([[0], np.cumsum(removed)])
                counts = total[offsets[1:]] - total[offsets[:-1]]
                texts, known = [], batch.column("text").slice(first, last - first).is_valid()
                for text in range(last - first):
                    low, high = offsets[text], offsets[text + 1]
                    begin, end = int(text_offsets[first + text]), int(text_offsets[first + text + 1])
                    texts.append(kept_text(data[begin:end], starts[low:high] - begin, sizes[low:high], removed[low:high]))
                out = {name: batch.column(name).slice(first, last - first) for name in same}
                out |= {"n_words": np.diff(offsets).astype(np.int64), "n_removed": counts.astype(np.int64)}
                out["kept"] = pc.if_else(known, pa.array(texts, pa.string()), pa.scalar(None, pa.string()))
                yield pa.RecordBatch.from_pydict(out)

    same = [name for name in ("id", "row") if name in marked.columns]
    schema = marked.select(*same).schema.add("n_words", "long").add("n_removed", "long").add("kept", "string")
    return marked.select(*same, "text", "windows").mapInArrow(run, schema)


def kept_text(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, removed: np.ndarray) -> str:
    """A text without its removed words and the white space that follows each of them."""
    if not removed.any():
        return data.tobytes().decode()
    edges = np.diff(removed.astype(np.int8), prepend=0, append=0)
    bounds = np.append(starts, len(data))
    parts, at = [], 0
    for low, high in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)):
        parts.append(data[at : bounds[low]].tobytes())
        at = int(bounds[high])
    return b"".join([*parts, data[at:].tobytes()]).decode()


def remove_repeats(docs: DataFrame, key: str = "doc_id", length: int = 13, carry: Sequence[str] = ()) -> DataFrame:
    """(id, n_words, n_removed, kept) for every row of (key, text), and ``row`` with the columns to ``carry``.

    Earlier means a smaller key. Rows that repeat a key are one document and take nothing from each other.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    docs = docs.select(F.col(key).cast("long").alias("id"), "text", *([F.struct(*carry).alias("row")] if carry else []))
    anchors = scratch.keep(anchor_rows(docs, length), "anchors")
    shared = scratch.keep(anchors.groupBy("anchor").count().filter("count > 1").select("anchor"), "shared-anchors")
    seeds = anchors.join(shared, "anchor").groupBy("id").agg(F.collect_list("anchor").alias("anchors"))
    seeds = scratch.keep(seeds, "seeds")
    scratch.drop("anchors", "shared-anchors")
    windows = scratch.keep(window_rows(docs.join(seeds, "id"), length), "windows")
    scratch.drop("seeds")
    first = windows.groupBy("window").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    first = scratch.keep(first.filter("n > 1").drop("n"), "first-documents")
    later = windows.join(first, "window").filter("id > first")
    repeated = scratch.keep(later.groupBy("id").agg(F.collect_list("window").alias("windows")), "repeats")
    scratch.drop("windows", "first-documents")
    return cut_windows(docs.join(repeated, "id", "left"), length)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words every document loses to earlier documents, and a digest of the words it keeps."""
    cut = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    words = F.trim(F.regexp_replace(F.coalesce("kept", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
