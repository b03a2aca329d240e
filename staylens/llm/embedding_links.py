"""Near-duplicate embeddings: exact cosine links by dual traversal of cover trees.

Unit vectors with a cosine of at least ``threshold`` are at most sqrt(2 - 2 threshold)
apart, so all bounds work on distances. Vectors with the same label are compared:

* The top of the tree is shared. A bounded number of centres is drawn from the large
  labels, each vector belongs to its nearest centre, and a vector is also sent to
  another centre's cell only if it can have a partner inside that cell's covering radius.
* Each task gets one cell, or two, in blocks of bounded size, and builds a cover tree for
  each side: levels of centres with halving radii, where every node knows the distance to
  its farthest descendant.
* Both trees are descended together. A pair of nodes is dropped when their centres are
  farther apart than both covering radii and the link distance; pairs of single vectors
  that remain are decided by their cosine in double precision.

Tasks return a count of links and one connecting edge for each vector, not the pairs;
equal vectors are compared once.

Defined results: vectors without a label, null, empty or zero vectors, and those with null
or non-finite components link with nothing; vectors of different length don't link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.links import LINK_SCHEMA, block_links, linked_classes, sorted_groups
from staylens.sources.scratch import Scratch

CELL, MOST_CENTRES, BLOCK = 2000, 4096, 2500
SLACK = 1e-7


def unit_rows(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = np.array(vectors.to_pylist(), np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (left @ right.T)))


class CoverTree:
    """Levels of nodes over unit vectors; node i of a level has a centre, a parent in the level above and a radius."""

    def __init__(self, points: np.ndarray, finest: float):
        self.points = points
        owner, radius = np.zeros(len(points), np.int64), 2.0
        self.levels = [self.level(np.zeros(1, np.int64), np.zeros(1, np.int64), owner)]
        while radius > finest:
            radius /= 2
            sizes = np.bincount(owner)
            single = np.flatnonzero(sizes[owner] == 1)
            centres, parents, fresh = single.tolist(), owner[single].tolist(), np.full(len(points), -1)
            fresh[single] = np.arange(len(single))
            order = np.argsort(owner, kind="stable")
            ends = np.cumsum(sizes)
            for parent in np.flatnonzero(sizes > 1):
                inside = order[ends[parent] - sizes[parent] : ends[parent]]
                while len(inside):
                    near = distances(points[inside[:1]], points[inside])[0] <= radius
                    near[0] = True
                    fresh[inside[near]] = len(centres)
                    centres.append(inside[0])
                    parents.append(parent)
                    inside = inside[~near]
            owner = fresh
            self.levels.append(self.level(np.array(centres), np.array(parents), owner))
        alone = np.arange(len(points))
        self.levels.append((alone, owner, np.zeros(len(points))))

    def level(self, centres: np.ndarray, parents: np.ndarray, owner: np.ndarray):
        """A level's centres and parents, with the distance from each centre to its farthest descendant."""
        gap = np.sqrt(np.maximum(0.0, 2.0 - 2.0 * np.einsum("ij,ij->i", self.points, self.points[centres[owner]])))
        reach = np.zeros(len(centres))
        np.maximum.at(reach, owner, gap)
        return centres, parents, reach + SLACK


def close_pairs(left: CoverTree, right: CoverTree, threshold: float) -> np.ndarray:
    """The matrix of links between two trees' vectors, by descending both trees together."""
    limit = np.sqrt(2.0 - 2.0 * threshold) + SLACK
    alive = np.ones((1, 1), bool)
    for (a, up_a, reach_a), (b, up_b, reach_b) in zip(left.levels, right.levels):
        some_a, some_b = np.flatnonzero(alive.any(axis=1)[up_a]), np.flatnonzero(alive.any(axis=0)[up_b])
        cosine = left.points[a[some_a]] @ right.points[b[some_b]].T
        gap = np.sqrt(np.maximum(0.0, 2.0 - 2.0 * cosine))
        near = alive[np.ix_(up_a[some_a], up_b[some_b])] & (gap <= reach_a[some_a][:, None] + reach_b[some_b][None, :] + limit)
        alive = np.zeros((len(a), len(b)), bool)
        alive[np.ix_(some_a, some_b)] = near
    linked = np.zeros_like(alive)
    linked[np.ix_(some_a, some_b)] = near & (cosine >= threshold)
    return linked


def check_unit(group: pa.Table, threshold: float) -> dict[str, np.ndarray]:
    """Links inside one block, or between two blocks."""
    nodes, copies = group["id"].to_numpy(), group["copies"].to_numpy()
    points, side = unit_rows(group["embedding"]), group["side"].to_numpy()
    finest = np.sqrt(2.0 - 2.0 * threshold) / 2
    linked = np.zeros((len(nodes), len(nodes)), bool)
    if group["crossing"][0].as_py():
        one, two = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        if len(one) and len(two):
            linked[np.ix_(one, two)] = close_pairs(CoverTree(points[one], finest), CoverTree(points[two], finest), threshold)
        linked |= linked.T
    else:
        tree = CoverTree(points, finest)
        linked = close_pairs(tree, tree, threshold)
        linked |= linked.T
        np.fill_diagonal(linked, False)
    return block_links(nodes, copies, linked)


def draw_centres(vectors: DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """Unit centres for each large group of (label, length), about one for ``CELL`` vectors and few thousand in all."""
    sizes = vectors.groupBy("label", "length").agg(F.count("*").alias("n"))
    share = 1.0 / max(CELL, vectors.count() / MOST_CENTRES)
    chance = F.pmod(F.xxhash64("id", F.lit(5)), F.lit(1 << 20)) / float(1 << 20)
    large = sizes.filter(F.col("n") > 1.5 / share).select("label", "length")
    drawn = vectors.join(large, ["label", "length"]).filter(chance < share).select("label", "length", "embedding")
    centres: dict[tuple, list] = {}
    for row in drawn.orderBy("label", "length", "id").collect():
        centres.setdefault((row["label"], row["length"]), []).append(row["embedding"])
    return {group: unit_rows(pa.array(rows)) for group, rows in centres.items()}


def cell_rows(vectors: DataFrame, centres: dict, reach: dict | None, limit: float) -> DataFrame:
    """(id, cell, other, gap): a vector's own cell, and with ``reach`` also every cell that can hold a partner of it."""
    shared = vectors.sparkSession.sparkContext.broadcast((centres, reach))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, reach = shared.value
        for batch in batches:
            out: list[tuple[np.ndarray, ...]] = []
            group = list(zip(batch.column("label").to_pylist(), batch.column("length").to_pylist()))
            ids = batch.column("id").to_numpy()
            for name in dict.fromkeys(group):
                rows = np.flatnonzero([g == name for g in group])
                if name not in centres:
                    none = np.zeros(len(rows), np.int64)
                    out.append((ids[rows], none, none, np.zeros(len(rows))))
                    continue
                gap = distances(unit_rows(batch.column("embedding").take(pa.array(rows))), centres[name])
                own = gap.argmin(axis=1)
                wanted = np.zeros(gap.shape, bool)
                if reach is not None:
                    radius = np.array([reach.get((*name, cell), -np.inf) for cell in range(gap.shape[1])])
                    wanted = gap <= radius[None, :] + limit
                wanted[np.arange(len(rows)), own] = True
                row, cell = np.nonzero(wanted)
                out.append((ids[rows[row]], own[row], cell, gap[row, cell]))
            columns = [np.concatenate(x) for x in zip(*out)]
            yield pa.RecordBatch.from_pydict(dict(zip(("id", "cell", "other", "gap"), columns)))

    return vectors.select("id", "label", "length", "embedding").mapInArrow(run, "id long, cell long, other long, gap double")


def near_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """(id, n_links, component_id) for every row of (id, embedding, label)."""
    scratch = Scratch(vectors.sparkSession, "embedding-links")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    usable = usable.select("id", "label", F.size("embedding").alias("length"), "embedding")
    classes = usable.groupBy("label", "length", "embedding").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    classes = scratch.keep(classes, "classes")
    members = usable.join(classes, ["label", "length", "embedding"]).select("id", "first", "copies")
    members = scratch.keep(members, "members")
    firsts = classes.withColumnRenamed("first", "id")

    centres = draw_centres(firsts)
    limit = float(np.sqrt(2.0 - 2.0 * threshold)) + SLACK
    own = cell_rows(firsts, centres, None, limit).join(firsts.select("id", "label", "length"), "id")
    cells = own.groupBy("label", "length", "cell").agg(F.max("gap").alias("reach"), F.count("*").alias("n"))
    cells = scratch.keep(cells, "cells")
    large = cells.join(cells.groupBy("label", "length").count().filter("count > 1"), ["label", "length"])
    reach = {(r["label"], r["length"], r["cell"]): r["reach"] for r in large.collect()}
    placed = cell_rows(firsts, centres, reach, limit).join(firsts, "id")

    sizes = lambda name: cells.select("label", "length", F.col("cell").alias(name), F.col("n").alias(f"{name}_n"))
    block = lambda name: F.ceil(F.col(f"{name}_n") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("id"), block("cell")).cast("int")
    same = F.col("cell") == F.col("other")
    rows = placed.join(sizes("cell"), ["label", "length", "cell"]).join(sizes("other"), ["label", "length", "other"])
    rows = rows.withColumn("mine", mine).withColumn("theirs", F.explode(F.sequence(F.lit(0), block("other") - 1)))
    here, there = F.struct(F.col("cell").alias("c"), F.col("mine").alias("b")), F.struct(F.col("other").alias("c"), F.col("theirs").alias("b"))
    units = rows.select(
        F.xxhash64("label", "length", F.least(here, there), F.greatest(here, there)).alias("unit"),
        (~(same & (F.col("mine") == F.col("theirs")))).alias("crossing"),
        (here > there).cast("int").alias("side"),
        "id",
        "copies",
        "embedding",
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "unit"):
            yield pa.RecordBatch.from_pydict(check_unit(group, threshold))

    found = units.repartition("unit").sortWithinPartitions("unit").mapInArrow(run, LINK_SCHEMA)
    linked = linked_classes(scratch, members, scratch.keep(found, "links"))
    return vectors.select("id").join(linked, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of links and the smallest id that links reach from it."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").withColumnRenamed("vec_id", "id")
    found = near_vectors(vectors.select("id", "embedding", "label"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
