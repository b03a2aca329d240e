"""Operators without a SQL statement, checked against brute-force Python on small inputs."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from staylens.functions.grouping import top_k_per_group, value_ladder
from staylens.operators import graph, history, similarity, spatial
from staylens.plans import insights


def _union_find_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find_on_a_chain_and_a_hub(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(0, 60)]
    edges += [(100, j) for j in range(101, 140)]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    nodes = sorted({n for e in edges for n in e} | {500, 501})
    df_nodes = spark.createDataFrame([(n,) for n in nodes], "node long")
    df_edges = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in graph.connected_components(spark, df_nodes, df_edges).collect()}
    assert got == _union_find_components(nodes, edges)


def _shingles(text, n=5):
    import re

    cleaned = re.sub(r"(https?://|www\.)[^ \t\n\x0b\f\r]+", "", text).replace("\r", " ").replace("\n", " ")
    words = cleaned.replace('"', "").lower().split()
    return {" ".join(words[i:i + n]) for i in range(len(words) - n + 1)}


def test_near_duplicates_match_all_pairs_brute_force(spark):
    rng = random.Random(9)
    vocab = [f"w{i}" for i in range(30)]
    base = [rng.choice(vocab) for _ in range(40)]
    rows = []
    for i in range(40):
        words = list(base) if i % 3 else [rng.choice(vocab) for _ in range(40)]
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = rng.choice(vocab)
        rows.append(("c" if i % 5 else "d", i, " ".join(words)))
    rows.append(("c", 99, "too short"))
    df = spark.createDataFrame(rows, "city string, id long, description string")
    got = {(r["id_a"], r["id_b"]): r["jaccard"] for r in
           similarity.near_duplicate_pairs(similarity.shingle_sets(df), 0.8).collect()}
    expected = {}
    for (c1, i1, t1), (c2, i2, t2) in itertools.combinations(rows, 2):
        s1, s2 = _shingles(t1), _shingles(t2)
        if c1 != c2 or not s1 or not s2:
            continue
        j = len(s1 & s2) / len(s1 | s2)
        if j >= 0.8:
            expected[(min(i1, i2), max(i1, i2))] = j
    assert set(got) == set(expected) and expected
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in expected)


def test_template_descriptions_are_compared_once_and_keep_every_pair(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [("c", i, text if i else text + " more") for i in range(60)]
    df = spark.createDataFrame(rows, "city string, id long, description string")
    sets = similarity.shingle_sets(df)
    pairs = similarity.near_duplicate_pairs(sets, 0.8).collect()
    assert {(r["id_a"], r["id_b"]) for r in pairs} == set(itertools.combinations(range(60), 2)) and len(pairs) == 1770
    assert {r["jaccard"] for r in pairs if r["id_a"] == 0} == {36 / 37}


def test_location_clusters_join_touching_dense_cells(spark):
    pts = [("c", i, "0.001", f"{0.001 + 0.0101 * (i // 3)}") for i in range(9)]
    pts += [("c", 50, "5.0", "5.0"), ("c", 51, "x", "1")]
    df = spark.createDataFrame(pts, "city string, id long, latitude string, longitude string")
    out = {r["id"]: (r["cluster_id"], r["cluster_listings"])
           for r in spatial.listing_location_clusters(spark, df, cell_deg=0.01, min_listings=3).collect()}
    assert len({out[i][0] for i in range(9)}) == 1 and out[0][1] == 9
    assert out[50] == (None, None) and 51 not in out


def test_top_k_per_group_matches_a_plain_window(spark):
    rng = random.Random(1)
    rows = [("hot" if i % 3 else f"g{i % 7}", i, rng.randrange(20)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, id long, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = top_k_per_group(df, ["g"], order, 5, salt_cols=["id"], salt_buckets=16)
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).filter("rank <= 5")
    assert sorted(map(tuple, got.select("g", "id", "v", "rank").collect())) == sorted(
        map(tuple, plain.select("g", "id", "v", "rank").collect()))


def test_value_ladder_counts(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", 3.0), (None, 2.0)], "g string, p double")
    got = {(r["g"], r["p"]): (r["n_eq"], r["n_le"], r["n_gt"], r["n"]) for r in value_ladder(df, ["g"], "p").collect()}
    assert got == {("a", 1.0): (2, 2, 1, 3), ("a", 3.0): (1, 3, 0, 3), (None, 2.0): (1, 1, 0, 1)}


def test_listing_history_reload_adds_no_version(spark):
    def rows(price):
        return spark.createDataFrame(
            [(1, price, "Entire home/apt", 7, "N"), (2, 50.0, "Private room", 8, None)],
            "id long, price double, room_type string, host_id long, neighbourhood_cleansed string")

    h = history.merge_listing_snapshot(None, rows(10.0), "2024-12-27")
    h = history.merge_listing_snapshot(h, rows(12.0), "2025-03-19")
    again = history.merge_listing_snapshot(h, rows(12.0), "2025-03-19")
    view = sorted(map(tuple, history.history_view(again).collect()), key=str)
    assert view == sorted([
        (1, "2024-12-27", "2025-03-19", 10.0, "Entire home/apt", 7, "N", False),
        (1, "2025-03-19", None, 12.0, "Entire home/apt", 7, "N", True),
        (2, "2024-12-27", None, 50.0, "Private room", 8, None, True),
    ], key=str)


def test_listing_history_job_versions_follow_changes(spark, data_root):
    data_dir = f"{data_root}/odd"
    out = insights.listing_history_scd2(spark, data_dir).collect()
    current = insights.current_listings(spark, data_dir).collect()
    by_id = {}
    for r in current:
        by_id.setdefault(r["id"], []).append(r)
    expected = set()
    for lid, snaps in by_id.items():
        snaps.sort(key=lambda r: r["snapshot_date"])
        starts = [s for k, s in enumerate(snaps) if k == 0 or any(
            s[c] != snaps[k - 1][c] for c in ("price", "room_type", "host_id", "neighbourhood_cleansed"))]
        for k, s in enumerate(starts):
            valid_to = starts[k + 1]["snapshot_date"] if k + 1 < len(starts) else None
            current_flag = valid_to is None and snaps[-1]["snapshot_date"] == "2025-03-19"
            expected.add((lid, s["snapshot_date"], valid_to, s["price"], s["room_type"], s["host_id"],
                          s["neighbourhood_cleansed"], current_flag))
    assert set(map(tuple, out)) == expected
