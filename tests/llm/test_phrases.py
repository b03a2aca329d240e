"""Phrase tries and collocations against brute-force versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import phrases
from staylens.llm.tries import DoubleArray

LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows: list[tuple], longest: int = 3, least: int = 10, most: int = 2000) -> list[tuple]:
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(a for phrase, a in f.items() if len(phrase) == 1)
        candidates = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= least}
        covered = {
            phrase[i : i + k] for phrase, a in candidates.items() for k in range(2, len(phrase)) for i in range(len(phrase) - k + 1)
            if 100 * a >= 50 * f[phrase[i : i + k]]
        }
        scored = []
        for phrase, a in candidates.items():
            if phrase not in covered:
                cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


@pytest.fixture(scope="module")
def prose() -> list[tuple]:
    """Invented prose with frequent phrases, odd separators and some languages."""
    rng = random.Random(8)
    words = ["the", "The", "of", "a", "new", "york", "City", "é", "漢字", "x\x1cy", "\x00", "in", "to", "b"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\x0b", " ! ", "\xa0"]
    def text(n):
        return "".join(rng.choice(words + ["new york city", "of the"] * 2) + rng.choice(gaps) for _ in range(n))
    rows = [(text(rng.randint(0, 60)), rng.choice(["en", "en", "fr", None])) for _ in range(300)]
    return rows + [(None, "en"), ("", "de"), (text(5000), "en"), ("la " * 300, "la"), ("la " * 300, "la")]


@pytest.mark.parametrize("size", [500_000, 40])
def test_collocations_match_brute_force(spark, prose, monkeypatch, size):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", size)
    monkeypatch.setattr(phrases, "NUMBERED_WORDS", size)
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 1000)
    docs = spark.createDataFrame(prose, "text string, lang string").repartition(3)
    for name in ("id", "words", "word", "n", "block", "shard", "phrase"):
        docs = docs.withColumn(name, F.lit(name))
    found = phrases.mine_collocations(docs)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(prose)


def test_longer_phrases_and_short_lists(spark, prose):
    docs = spark.createDataFrame(prose, "text string, lang string")
    found = phrases.mine_collocations(docs, longest=4, least=20, most=25).collect()
    assert sorted(map(tuple, found)) == expected(prose, longest=4, least=20, most=25)


def test_nothing_frequent_gives_nothing(spark):
    docs = spark.createDataFrame([("a b c", "en"), (None, None)], "text string, lang string")
    assert phrases.mine_collocations(docs).count() == 0 and phrases.mine_collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_for_huge_counts(spark):
    a, l, r = 600_000_000_007, 900_000_000_011, 800_000_000_003
    rows = [("x", [1], "p", l), ("x", [2], "q", r), ("x", [1, 2], "p q", a)]
    row = phrases.score_collocations(spark.createDataFrame(rows, "lang string, words array<int>, text string, a long")).first()
    assert row["score"] == 10**6 * a * a // (l * r)


def test_tries_find_exactly_their_phrases():
    rng = np.random.default_rng(5)
    for high, count in ((9, 60), (700, 3000), (2**31 - 1, 500), (3, 1)):
        known = np.unique(rng.integers(1, high, (count, 2)) if high > 3 else np.array([[1, 2]]), axis=0)
        trie = DoubleArray.build(known)
        words = np.concatenate([rng.choice(known.ravel(), 4000), [0, 0], known[rng.integers(0, len(known), 500)].ravel()]).astype(np.uint32)
        at, places = trie.walk(words, 2)
        number = {tuple(pair): n for n, pair in enumerate(known.tolist(), 1)}
        pairs = zip(words[:-1].tolist(), words[1:].tolist())
        assert dict(zip(at.tolist(), places.tolist())) == {i: number[pair] for i, pair in enumerate(pairs) if pair in number}
