"""Rounding in one step, absurd prices, and loads that go on past unreadable files."""

from __future__ import annotations

import gzip

from staylens.functions.measures import exact_mean
from staylens.operators import graph


def test_absurd_prices_count_in_no_mean(spark):
    assert spark.createDataFrame([(1e30,), (10.0,), (20.01,)], "price double").agg(exact_mean("price")).first()[0] == 15.01


def test_a_long_chain_is_one_component(spark):
    chain = [(0, 60)] + [(n, n - 1) for n in range(60, 1, -1)]
    nodes = spark.range(62).withColumnRenamed("id", "node")
    found = graph.connected_components(spark, nodes, spark.createDataFrame(chain, "src long, dst long")).collect()
    assert {(r["node"], r["component"]) for r in found} == {(n, 0) for n in range(61)} | {(61, 61)}
