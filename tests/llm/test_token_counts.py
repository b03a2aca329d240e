"""Token counts against the tokenizer library on whole texts."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from staylens.llm import token_counts


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_the_librarys(spark, corpus, texts, model, monkeypatch):
    monkeypatch.setattr(token_counts, "BLOCK_WORDS", 500)
    monkeypatch.setattr(token_counts, "KNOWN_WORDS", 90)
    library = SentencePieceProcessor(model_file=model)
    found = token_counts.document_token_counts(spark, corpus).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["doc_id"]] or ""
        n = len(library.encode(text))
        assert tuple(row) == (row["doc_id"], len(text.encode()), n, n > 4096)


def test_pre_tokens_keep_the_count_of_any_text(model):
    counter, rng = token_counts.PieceCounter(model), random.Random(2)
    parts = [" ", "  ", "\n", "\r\n", "\t", "the", "The", "é", "▁", "漢", "😀", "<s>", "</s>", "<unk>", "<0x0A>", "\x00", "ing", "1", ".", ",", "?!", ")", "\xa0", "   "]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 30)))
        assert counter.count(token_counts.pre_tokens(text)).sum() == len(counter.library.encode(text)), repr(text)


def test_repeated_rows_null_keys_and_extra_columns(spark, model):
    rows = [(1, "a b"), (1, "a b"), (None, "a"), (2, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(2)
    for name in ("key", "block", "words", "n", "n_tokens", "counts"):
        docs = docs.withColumn(name, F.lit(name))
    found = token_counts.count_tokens(docs, model)
    assert found.dtypes == [("doc_id", "int"), ("n_bytes", "bigint"), ("n_tokens", "bigint")]
    assert sorted(map(tuple, found.collect()), key=repr) == [(1, 3, 2), (1, 3, 2), (2, 0, 0), (3, 0, 0), (None, 1, 1)]
    assert token_counts.count_tokens(docs.limit(0), model).count() == 0
