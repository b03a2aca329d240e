"""What similarity joins share: rows streamed in groups, links counted inside a block, and classes of linked rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.graph import connected_components
from staylens.sources.scratch import Scratch

LINK_SCHEMA = "node long, links long, hub long"


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Whole groups of equal ``key``, one table at a time, from batches sorted by it."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        if waiting and waiting[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        for low, high in zip(bounds, bounds[1:]):
            if low:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(low, high - low))
    if waiting:
        yield pa.Table.from_batches(waiting)


def block_links(nodes: np.ndarray, copies: np.ndarray, linked: np.ndarray) -> dict[str, np.ndarray]:
    """One row for each node with links: how many rows it links to, and the smallest node it can reach in the block.

    ``linked`` is the block's symmetric matrix of links. Every node counts a linked
    node with all its copies.
    """
    links = linked @ copies.astype(np.float64)
    hubs = nodes.copy()
    while True:
        reach = np.minimum(hubs, np.where(linked, hubs[None, :], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
        if (reach == hubs).all():
            break
        hubs = reach
    some = linked.any(axis=1)
    return {"node": nodes[some], "links": links[some].astype(np.int64), "hub": hubs[some]}


def linked_classes(scratch: Scratch, members: DataFrame, links: DataFrame) -> DataFrame:
    """(id, n_links, component_id) from rows of (id, first, copies) and the links between the classes' first rows.

    ``members`` names for every row the smallest id among its exact copies and their
    number. Copies link to one another and share the links of their class. The classes are
    written before the join, so Spark can split one with very many copies.
    """
    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    edges = links.select(F.col("node").alias("src"), F.col("hub").alias("dst"))
    groups = connected_components(members.sparkSession, totals, edges)
    classes = scratch.keep(totals.join(groups, "node").withColumnRenamed("node", "first"), "linked-classes")
    return members.join(classes, "first", "left").select(
        "id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
