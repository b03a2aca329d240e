"""Corpus operators against brute-force versions, exact round trips and held-out accuracy."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from staylens.llm import byte_bpe, embedding_links, imatch, language, mixing, near_copies, passages, quality, token_files, warc
from staylens.sources.scratch import Scratch

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def components(ids, pairs):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_archives_return_every_page_and_point_copies_to_the_last(spark, tmp_path):
    pages = [(n, f"http://example.org/{n}", f"<p>page {n % 37}</p>" * 30) for n in range(200)]
    pages += [(200, None, None), (201, "http://example.org/a\r\nb", ""), (202, None, "é" * 70000)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    last = {html or "": n for n, _, html in pages}
    got = {r["page_id"]: r for r in warc.page_archive(spark, str(tmp_path)).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        body, row = (html or "").encode(), got[page]
        assert row["error"] is None
        assert (row["payload_bytes"], row["payload_digest"]) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        expected = ("response", None) if last[html or ""] == page else ("revisit", last[html or ""])
        assert (row["record_type"], row["refers_to"]) == expected


def test_damaged_records_are_reported_and_the_rest_is_read(spark, tmp_path):
    # The damage below is made up for this test.
    good = warc.format_record("urn:a", "http://example.org", None, b"hello", "2025-01-01T00:00:00Z")
    records = [good, good.replace(b"hello", b"hallo"), good.replace(b"Content-Length: 5", b"Content-Length: 6"), b"no header", good]
    frames = [zstandard.compress(record) for record in records]
    (tmp_path / "whole.warc.zst").write_bytes(b"".join(frames))
    (tmp_path / "short.warc.zst").write_bytes(frames[0] + frames[4][:-9])
    rows = warc.read_archives(spark, str(tmp_path)).orderBy("archive", "position").collect()
    assert [row["error"] is None for row in rows] == [True, False, True, False, False, False, True]
    assert rows[0]["payload"] == b"hello" and rows[1]["error"] == "truncated frame"


def test_languages_of_held_out_texts_are_found(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = language.document_languages(spark, folder).filter("held_out")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").filter("lang IS NOT NULL")
    right, total = found.join(truth, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert total > 100 and right > 0.97


def test_texts_without_letters_have_no_language(spark):
    model = language.learn_filter(spark.createDataFrame([("abc abc", "x"), ("def", "y"), (None, "z"), ("gh", None)], "text string, lang string"))
    assert model.languages == ["x", "y"]
    rows = [(None,), ("",), ("12 !?",), ("ABC",), ("漢字",)]
    found = language.identify_languages(spark.createDataFrame(rows, "text string").withColumn("n", F.monotonically_increasing_id()), model)
    assert [row["lang_pred"] for row in found.orderBy("n").collect()] == ["und", "und", "und", "x", "x"]


def test_repeated_passages_match_brute_force(spark, corpus, texts):
    first, expected = {}, {}
    for doc in sorted(texts):
        words = WORD.findall(texts[doc] or "")
        windows = [tuple(words[i : i + 13]) for i in range(len(words) - 12)]
        removed = {i + k for i, window in enumerate(windows) if first.get(window, doc) < doc for k in range(13)}
        for window in windows:
            first.setdefault(window, doc)
        kept = " ".join(word for i, word in enumerate(words) if i not in removed)
        expected[doc] = (len(words), len(removed), hashlib.sha256(kept.encode()).hexdigest())
    got = {r["doc_id"]: tuple(r)[1:] for r in passages.repeated_passages(spark, corpus).collect()}
    assert got == expected


def test_near_copies_match_brute_force(spark, corpus, texts):
    sets = {}
    for doc, text in texts.items():
        words = WORD.findall(text or "")
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    linked = lambda a, b: a and b and 5 * len(a & b) >= 4 * len(a | b)
    pairs = [(a, b) for a in sets for b in sets if a < b and linked(sets[a], sets[b])]
    links = defaultdict(int)
    for pair in pairs:
        for doc in pair:
            links[doc] += 1
    classes = components(sets, pairs)
    got = {r["doc_id"]: (r["n_links"], r["component_id"]) for r in near_copies.near_copies(spark, corpus).collect()}
    assert len(pairs) > 10 and got == {doc: (links[doc], classes[doc]) for doc in sets}


def test_texts_that_meet_again_in_a_later_tree_are_not_compared_again(spark):
    firsts = spark.createDataFrame([(1, [10, 20, 30]), (2, [10, 20, 30]), (3, [11, 21, 30])], "id long, keys array<long>")
    groups = near_copies.prefix_groups(Scratch(spark, "groups"), firsts).select("id", "tree", "grp", "n").collect()
    assert sorted(map(tuple, groups)) == [(1, 0, 10, 2), (1, 2, 30, 3), (2, 0, 10, 2), (2, 2, 30, 3), (3, 2, 30, 3)]


def test_large_groups_of_near_copies_are_split_and_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 16)
    base = [f"w{i}" for i in range(300)]
    rows = [(n, " ".join(base[:n] + [f"x{n}"] + base[n + 1 :])) for n in range(80)]
    found = near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(row["n_links"], row["component_id"]) for row in found} == {(79, 0)}


def test_pairs_at_the_threshold_are_found_whatever_else_is_there(spark):
    assert near_copies.recall(near_copies.depth_for(0.8, 0.999), 0.8) >= 0.999
    rng = random.Random(8)
    rows = []
    for pair in range(400):
        # 40 runs of five words in each text, 36 of them shared: a similarity of 36 / 44.
        words = [f"p{pair}w{n}" for n in range(44)]
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(words[:40] + [f"q{pair}n{n}" for n in range(4)]))]
    rng.shuffle(rows)
    found = near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).filter("n_links = 1").count()
    assert found >= 0.99 * len(rows)


def test_quality_follows_labels_and_shrinks_sparse_sites(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumnRenamed("quality", "label")
    found = quality.document_quality(spark, folder).join(labels, "doc_id").collect()
    clean = [row["accepted"] for row in found if row["label"] == 1 and row["toxic"] == 0]
    poor = [row["accepted"] for row in found if row["label"] == 0]
    assert np.mean(clean) > 0.98 and np.mean(poor) < 0.1


def test_quality_learns_insults_from_labels(spark):
    rng = np.random.default_rng(3)
    words = [f"w{n}" for n in range(300)]
    rows = []
    for doc in range(600):
        text = list(rng.choice(words, 60))
        if doc % 4 == 0:
            # Insults made up for the test, once in small letters and once not.
            text[int(rng.integers(60))] = ("blorf", "Snarg!")[doc % 8 // 4]
        rows.append((doc, " ".join(text), f"s{doc % 5}", None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = docs.filter("doc_id < 400").selectExpr("doc_id", "int(doc_id % 4 != 0) AS good")
    held_out = quality.judge_documents(docs, labels).filter("doc_id >= 400").collect()
    assert len(held_out) == 200 and all(row["accepted"] == (row["doc_id"] % 4 != 0) for row in held_out)


def test_fingerprints_follow_edits(spark, corpus, texts):
    got = {r["doc_id"]: r for r in imatch.document_fingerprints(spark, corpus).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(got) == sorted(texts)
    by_text = {}
    for doc, following in zip(order, order[1:] + order[:1]):
        text, row = texts[doc] or "", got[doc]
        edit = text[: len(text) - len(text) // 3] + (texts[following] or "")[: len(text) // 3]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edit.encode()).hexdigest())
        assert by_text.setdefault(text, row["fingerprint"]) == row["fingerprint"]
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1
    assert np.mean([r["near_edited"] for r in got.values()]) > np.mean([r["near_next"] for r in got.values()]) + 0.1


def test_token_files_return_the_tokenizers_ids(spark, corpus, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    got = {r["doc_id"]: tuple(r)[1:] for r in token_files.document_token_files(spark, corpus).collect()}
    start = 0
    for doc in sorted(texts):
        ids = np.array(library.encode(texts[doc] or "", add_special_tokens=False).ids + [0], "<u4")
        assert got[doc] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_any_range_of_a_compressed_shard_can_be_read():
    rng = np.random.default_rng(3)
    ids = np.concatenate([rng.integers(0, 25, 30000), np.full(999, 7), rng.integers(0, 9, 5000)]).astype(np.uint32)
    rules, spans, sequence = token_files.compress(ids, 100)
    assert len(sequence) < 0.7 * len(ids)
    shard = token_files.Shard(100, rules.astype("<u4").tobytes(), spans.astype("<u4").tobytes(), 4, sequence.astype("<u4").tobytes())
    for begin, size in rng.integers(0, 18000, (200, 2)):
        assert (shard.decode(begin, begin + size) == ids[begin : begin + size]).all()


def test_tree_encoding_equals_encoding_at_once(monkeypatch):
    monkeypatch.setattr(byte_bpe, "LEAF_CHARS", 6)
    bpe, rng = byte_bpe.ByteBpe(byte_bpe.rank_file()), random.Random(1)
    parts = ["a", "the", " ", "\n", "  ", "'s", "é", "\t", "1", "!", "ing", "\x1c", "漢", "😀", " \n x", " ", "<|endoftext|>"]
    for _ in range(1500):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 60)))
        ids = bpe.encode(text)
        assert ids.tolist() == bpe.leaf.encode_ordinary(text) and bpe.decode(ids) == text.encode()


def test_document_ids_decode_to_the_text(spark, corpus, texts):
    for row in byte_bpe.document_ids(spark, corpus).collect():
        assert row["decoded_sha256"] == hashlib.sha256((texts[row["doc_id"]] or "").encode()).hexdigest()


def test_mixture_meets_targets_and_repeats(spark, corpus, texts):
    mixed = mixing.source_mixture(spark, corpus).collect()
    assert {r["doc_id"]: r["size"] for r in mixed} == {doc: len(WORD.findall(text or "")) for doc, text in texts.items()}
    sources = defaultdict(list)
    for row in mixed:
        sources[row["source"]].append(row)
        assert row["taken"] in (0, row["size"], 2 * row["size"])
    names = sorted((s for s in sources if s is not None)) + [None]
    size = {s: sum(r["size"] for r in sources[s]) for s in names}
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, still = dict.fromkeys(names, 0.0), set(names)
    while still:
        left = 1.5 * sum(size.values()) - sum(target[s] for s in names if s not in still)
        for s in still:
            target[s] = left * weight[s] / sum(weight[x] for x in still)
        if not (over := {s for s in still if target[s] > 2 * size[s]}):
            break
        target |= {s: 2.0 * size[s] for s in over}
        still -= over
    for s in names:
        assert sources[s][0]["target"] == pytest.approx(target[s]) and sources[s][0]["source_size"] == size[s]
        assert abs(sum(r["taken"] for r in sources[s]) - target[s]) <= max(r["size"] for r in sources[s])
    again = mixing.source_mixture(spark, corpus).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, mixed), key=repr)


def test_long_texts_have_better_odds_in_a_mix(spark):
    rows = [(n, " ".join(["w"] * (50 if n % 2 else 2000)), "ab"[n // 2 % 2]) for n in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, weights=(1, 1), share=0.5)
    taken = {(r["source"], r["size"]): r["share"] for r in mixed.groupBy("source", "size").agg(F.avg("copies").alias("share")).collect()}
    words = mixed.agg(F.sum(F.col("copies") * F.col("size")) / F.sum("size")).first()[0]
    for source in "ab":
        # Length points are 90 and 800 of 1000, and 782 on average over words.
        assert taken[source, 50] == pytest.approx(0.5 - 0.5 * 0.692, abs=0.04)
        assert taken[source, 2000] == pytest.approx(0.5 + 0.5 * 0.018, abs=0.02)
    assert words == pytest.approx(0.5, abs=0.002)


def test_embedding_links_match_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(embedding_links, "CELL", 60)
    monkeypatch.setattr(embedding_links, "BLOCK", 40)
    rng = np.random.default_rng(4)
    points = rng.normal(size=(40, 8))[rng.integers(0, 40, 400)] + rng.normal(size=(400, 8)) * rng.choice([0, 0.03, 0.3], (400, 1))
    rows = [(n, [float(x) for x in np.float32(p)], int(n % 2)) for n, p in enumerate(points)]
    odd = [None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] * 8, rows[0][1][:5]]
    rows += [(400 + i, v, 0) for i, v in enumerate(odd)] + [(450, rows[0][1], None), (451, rows[0][1], 0)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    good = [r for r in rows if r[0] < 400 or r[0] == 451]
    unit = np.array([r[1] for r in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in good])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    pairs = [(good[a][0], good[b][0]) for a, b in zip(*np.nonzero(np.triu(linked, 1)))]
    links = defaultdict(int)
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    classes = components([r[0] for r in rows], pairs)
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_links.embedding_classes(spark, str(tmp_path)).collect()}
    assert len(pairs) > 100 and got == {r[0]: (links[r[0]], classes[r[0]]) for r in rows}


def test_empty_tables_give_empty_results(spark, empty_corpus):
    jobs = [
        warc.page_archive, language.document_languages, passages.repeated_passages, quality.document_quality,
        near_copies.near_copies, imatch.document_fingerprints, token_files.document_token_files,
        byte_bpe.document_ids, mixing.source_mixture, embedding_links.embedding_classes, corpus_pipeline.run,
    ]
    for job in jobs:
        assert job(spark, empty_corpus).count() == 0, job.__name__


def test_stages_do_not_multiply_repeated_rows(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    thrice = docs.unionByName(docs).unionByName(docs)
    cut = corpus_pipeline.cut_repeated_passages(spark, thrice, corpus)
    once = corpus_pipeline.cut_repeated_passages(spark, docs, corpus)
    assert sorted(map(tuple, cut.collect()), key=repr) == sorted([tuple(row) for row in once.collect()] * 3, key=repr)
    assert once.filter("doc_id = 90 AND text IS NULL").count() == 1
    mixed = corpus_pipeline.mix_to_weights(spark, thrice, corpus)
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 6
    words = lambda rows: rows.select(F.sum(mixing.word_count("text"))).first()[0]
    assert words(mixed) <= 1.6 * words(thrice)


def test_stages_keep_extra_columns_and_odd_rows(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    for name in ("_site", "id", "ids", "first", "copies", "size", "target", "copy", "kept", "accepted", "n_words"):
        docs = docs.withColumn(name, F.lit(name))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, corpus).columns == docs.columns, name
        assert stage(spark, docs, corpus).count() > 0, name
    assert corpus_pipeline.encode(spark, docs, corpus).count() == docs.count()
