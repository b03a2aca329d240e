"""Near copies of texts: a Jaccard join on word 5-grams with a MinHash LSH forest.

Every text is the set of its runs of five words. Each tree of the forest sorts texts
by a signature of ``DEPTH`` MinHash values, of which equal prefixes form groups. A
prefix is shortened from ``DEPTH`` until all trees together find a pair at the
threshold with the target recall. Whether a pair is found depends on its two texts
alone. All pairs of a group are then checked exactly on the full sets, each pair in
the first tree that brings it together, so no link is wrong and hardly one is missed.

Texts with equal sets are one class and are compared once. Large groups are cut into
blocks, and each pair of blocks is a unit of work of bounded size. Tasks return a count
of links and one connecting edge for each text, never the pairs.

Defined results: a text of one to four words is one run; null texts and texts without
words link with nothing, not even each other; rows with an equal id and text count as
copies of each other; ids must be integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.links import LINK_SCHEMA, block_links, linked_classes, sorted_groups
from staylens.llm.words import mix, ngram_hashes, within_texts, word_slices
from staylens.sources.scratch import Scratch

SHINGLE, TREES, DEPTH = 5, 14, 8
BLOCK, SLAB = 384, 8192
_SEEDS = np.random.default_rng(11).integers(1, 2**63, (TREES, DEPTH), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def recall(depth: int, threshold: float, trees: int = TREES) -> float:
    """The chance that a pair at the threshold shares a prefix of this depth in some tree."""
    return 1 - (1 - threshold**depth) ** trees


def depth_for(threshold: float, target: float) -> int:
    """The longest prefix with the target recall, found by shortening the full signature."""
    depth = DEPTH
    while depth > 1 and recall(depth, threshold) < target:
        depth -= 1
    return depth


def text_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first text, bounds, shingles): the sorted distinct shingles of each text of a slice."""
    for first, last, words, _, _, offsets in word_slices(texts):
        inside = np.flatnonzero(within_texts(offsets, SHINGLE))
        owner = np.searchsorted(offsets, inside, "right") - 1
        shingles = ngram_hashes(words, SHINGLE)[inside]
        counts = np.diff(offsets)
        short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
        whole = [ngram_hashes(words[offsets[t] : offsets[t + 1]], int(counts[t])) for t in short]
        owner, shingles = np.concatenate([owner, short]), np.concatenate([shingles, *whole])
        order = np.lexsort((shingles, owner))
        owner, shingles = owner[order], shingles[order]
        fresh = np.ones(len(shingles), bool)
        fresh[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
        owner, shingles = owner[fresh], shingles[fresh]
        yield first, np.searchsorted(owner, np.arange(last - first + 1)), shingles


def signatures(docs: DataFrame, depth: int) -> DataFrame:
    """(id, low, high, keys): a 128-bit key of each text's set, and its prefix of ``depth`` values in every tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, bounds, shingles in text_sets(batch.column("text")):
                texts = np.flatnonzero(np.diff(bounds))
                if not len(texts):
                    continue
                begins = bounds[texts]
                keys = np.zeros((len(texts), TREES), np.uint64)
                for tree in range(TREES):
                    prefix = np.full(len(texts), tree + 1, np.uint64)
                    for level in range(depth):
                        value = shingles * _SEEDS[tree, level]
                        value ^= value >> np.uint64(31)
                        prefix = mix(prefix + np.minimum.reduceat(value * _SEEDS[tree, level], begins))
                    keys[:, tree] = prefix
                out = {"id": pa.array(batch.column("id")).take(pa.array(first + texts))}
                out["low"] = np.add.reduceat(mix(shingles), begins).view(np.int64)
                out["high"] = np.add.reduceat(mix(shingles ^ _SEEDS[0, 0]), begins).view(np.int64)
                flat = pa.array(keys.ravel().view(np.int64))
                out["keys"] = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * TREES, flat)
                yield pa.RecordBatch.from_pydict(out)

    return docs.select("id", "text").mapInArrow(run, "id long, low long, high long, keys array<long>")


def prefix_groups(scratch: Scratch, firsts: DataFrame) -> DataFrame:
    """(id, tree, grp, n) for every text and tree in which others share its prefix.

    Near copies often meet in most trees. A group with the same texts as one of an earlier tree
    brings no new pair together and is left out.
    """
    rows = firsts.select("id", F.posexplode("keys").alias("tree", "grp"))
    members = [F.count("*").alias("n"), F.min("id").alias("low"), F.max("id").alias("high"), F.bit_xor(F.xxhash64("id")).alias("mark")]
    shared = rows.groupBy("grp").agg(F.min("tree").alias("tree"), *members).filter("n > 1")
    shared = scratch.keep(shared.groupBy("n", "low", "high", "mark").agg(F.min_by("grp", "tree").alias("grp")).select("grp", "n"), "prefixes")
    return scratch.keep(rows.join(shared, "grp"), "groups")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(id, copies, groups, shingles) with the full set of each text as packed 64-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, bounds, shingles in text_sets(batch.column("text")):
                rows = batch.slice(first, len(bounds) - 1).select(["id", "copies", "groups"])
                packed = [shingles[low:high].tobytes() for low, high in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(packed, pa.binary())], names=[*rows.schema.names, "shingles"])

    groups = "array<struct<tree: int, grp: bigint, n: bigint>>"
    return docs.select("id", "copies", "groups", "text").mapInArrow(
        run, f"id long, copies long, groups {groups}, shingles binary"
    )


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The number of shared values of every pair of sets, from slabs of their incidence matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for low in range(0, int(shared.sum()), SLAB):
        begin, end = np.searchsorted(column, [low, low + SLAB])
        matrix = np.zeros((len(sets), min(SLAB, int(column[end - 1]) - low + 1)), np.float32)
        matrix[owner[begin:end], column[begin:end] - low] = 1
        common += matrix @ matrix.T
    return common


def check_group(group: pa.Table, threshold: float) -> dict[str, np.ndarray]:
    """The links among the texts of one unit of work whose first common tree is this one."""
    tree, crossing = group["tree"][0].as_py(), group["crossing"][0].as_py()
    sets = [np.frombuffer(value, np.uint64) for value in group["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    common = common_counts(sets)
    linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-9
    np.fill_diagonal(linked, False)
    if crossing:
        side = group["side"].to_numpy()
        linked &= side[:, None] != side[None, :]
    if linked.any():
        seen = np.zeros((len(sets), TREES), np.int64)
        for row, groups in enumerate(group["groups"].to_pylist()):
            for item in groups:
                seen[row, item["tree"]] = item["grp"]
        for earlier in range(tree):
            keys = seen[:, earlier]
            linked &= (keys[:, None] != keys[None, :]) | (keys == 0)[:, None]
    return block_links(group["id"].to_numpy(), group["copies"].to_numpy(), linked)


def verified_links(sets: DataFrame, threshold: float) -> DataFrame:
    """(node, links, hub) rows from every group, in units of at most two blocks of texts."""
    blocks = F.ceil(F.col("g.n") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("id"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(F.least(mine, other).alias("a"), F.greatest(mine, other).alias("b")))
    units = (
        sets.withColumn("g", F.explode("groups"))
        .withColumn("mine", mine)
        .withColumn("pair", F.explode(pairs))
        .select(
            F.xxhash64("g.grp", "pair.a", "pair.b").alias("unit"),
            F.col("g.tree").alias("tree"),
            (F.col("pair.a") != F.col("pair.b")).alias("crossing"),
            (F.col("mine") == F.col("pair.b")).cast("int").alias("side"),
            "id",
            "copies",
            "groups",
            "shingles",
        )
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "unit"):
            yield pa.RecordBatch.from_pydict(check_group(group, threshold))

    return units.repartition("unit").sortWithinPartitions("unit").mapInArrow(run, LINK_SCHEMA)


def near_copy_classes(docs: DataFrame, key: str = "doc_id", threshold: float = 0.8, target: float = 0.999) -> DataFrame:
    """(id, n_links, component_id) for every document of (key, text)."""
    scratch = Scratch(docs.sparkSession, "near-copies")
    docs = docs.select(F.col(key).alias("id"), "text")
    signed = scratch.keep(signatures(docs, depth_for(threshold, target)), "signatures")
    classes = signed.groupBy("low", "high").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    classes = scratch.keep(classes, "classes")
    members = scratch.keep(signed.join(classes, ["low", "high"]).select("id", "first", "copies"), "members")
    firsts = signed.join(classes.select(F.col("first").alias("id"), "copies"), "id")
    groups = prefix_groups(scratch, firsts.select("id", "keys"))
    wanted = groups.groupBy("id").agg(F.collect_list(F.struct("tree", "grp", "n")).alias("groups"))
    wanted = scratch.keep(wanted.join(classes.select(F.col("first").alias("id"), "copies"), "id"), "wanted")
    # Merged at any size, so that the disk taken for each text does not jump once the groups are too many to broadcast.
    texts = docs.join(wanted.hint("merge"), "id")
    links = scratch.keep(verified_links(shingle_sets(texts), threshold), "links")
    found = linked_classes(scratch, members, links).dropDuplicates(["id"])
    return docs.select("id").join(found, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of near copies and the smallest id of its class of near copies."""
    found = near_copy_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
