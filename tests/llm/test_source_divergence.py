"""Source divergence against a brute-force version over all kept terms."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows: list[tuple]) -> list[tuple]:
    counts, having = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(found)
        having[lang or ""].update(set(found))
    out = []
    for lang in having:
        kept = [term for term, docs in having[lang].items() if docs >= 3]

        def prices(count):
            total = sum(count[term] for term in kept)
            return {term: 1 + 10**9 * (count[term] + 1) // (total + len(kept)) for term in kept}

        own = {source: prices(count) for (of, source), count in counts.items() if of == lang}
        whole = prices(sum((count for (of, _), count in counts.items() if of == lang), Counter()))
        f = lambda p, q: (p - q) ** 2 // q
        for source, p in own.items():
            parts = {"pair": [(sum(f(p[t], q[t]) for t in kept), item) for item, q in own.items() if item != source]}
            parts["term"] = [(f(p[t], whole[t]), t) for t in kept if counts[lang, source][t] and p[t] > whole[t]]
            for part, values in parts.items():
                order = sorted(values, key=lambda x: (-x[0], x[1].encode()))[: 200 if part == "term" else None]
                out += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(order, 1)]
    return out


@pytest.mark.parametrize("slice_terms", [50_000, 20])
def test_audit_matches_brute_force(spark, corpus, monkeypatch, slice_terms):
    monkeypatch.setattr(source_divergence, "SLICE_TERMS", slice_terms)
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 500)
    monkeypatch.setattr(source_divergence, "SLICE_BYTES", 300)
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    rows = [(r["text"], r["lang"], r["source"]) for r in docs.collect()]
    found = source_divergence.source_divergence(spark, corpus)
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows))


def test_groups_without_terms_repeated_rows_and_extra_columns(spark):
    rows = [("The THE cat", "x", "a")] * 3 + [("cat", "x", "b"), ("12 ?", "x", "c"), (None, "x", None), ("", "y", "a"), ("rare", "y", "b"), ("the", None, None)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    for name in ("term", "n", "slice", "p", "kept", "item", "value"):
        docs = docs.withColumn(name, F.lit(name))
    found = sorted(map(tuple, source_divergence.audit_sources(docs).collect()))
    assert found == sorted(expected(rows)) and ("y", "a", "pair", "b", 0, 1) in found
    assert source_divergence.audit_sources(docs.limit(0)).count() == 0


def test_prices_are_exact_for_huge_counts(spark):
    counts = [(0, 1, 1), (10**12, 8 * 10**12, 10**11), (7, 9, 4), (8 * 10**12, 8 * 10**12, 1)]
    rows = spark.createDataFrame(counts, "n long, total long, v long")
    found = rows.select("n", "total", "v", source_divergence.price(F.col("n"), F.col("total"), F.col("v"))).collect()
    assert len(found) == 4 and all(p == 1 + 10**9 * (n + 1) // (total + v) for n, total, v, p in found)


def test_merging_is_the_same_both_ways():
    rng = np.random.default_rng(1)
    for sizes in ((0, 9), (5, 70), (40, 40), (99, 1), (0, 0)):
        sides = [(np.sort(rng.choice(99, size, False)).astype(np.int32), rng.integers(1, 10**9, size)) for size in sizes]
        full = [np.full(99, missing) for missing in (3, 8)]
        for prices, (terms, known) in zip(full, sides):
            prices[terms] = known
        p, q = full
        assert source_divergence.merge(*sides, 3, 8, 99) == (((p - q) ** 2 // q).sum(), ((p - q) ** 2 // p).sum())
        assert source_divergence.merge(*sides[::-1], 8, 3, 99) == (((p - q) ** 2 // p).sum(), ((p - q) ** 2 // q).sum())
