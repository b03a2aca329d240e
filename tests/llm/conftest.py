"""Small tables made for the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, folder, name: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Invented texts: copies, near copies, shared passages, nulls, odd white space and one long text."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéñ漢") for _ in range(rng.randint(1, 6)))
    out: dict[int, str | None] = {n: " ".join(word() for _ in range(rng.randint(0, 120))) for n in range(60)}
    passage = " ".join(word() for _ in range(30))
    for n in range(60, 75):
        out[n] = f"{out[n - 60]} {passage}\n{out[n - 50]}"
    for n in range(75, 90):
        words = (out[n - 30] or "").split()
        out[n] = " ".join(words[:-1] + [word()])
    out |= {90: None, 91: "", 92: " \t\n ", 93: out[7], 94: out[7], 95: "x" * 5000, 96: "la " * 400, 97: "one", 98: "one"}
    out[99] = "  ".join(word() for _ in range(30000)) + "\x1c\x85 end"
    return out


@pytest.fixture(scope="session")
def corpus(spark, texts, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(n, t, None if n % 7 == 0 else "ab"[n % 2], None if n % 9 == 0 else f"s{n % 4}", None) for n, t in texts.items()]
    write(spark, folder, "documents", rows, DOCUMENT)
    write(spark, folder, "labels", [(n, n % 3 % 2, 0) for n in range(0, 120, 2)] + [(1, None, None)], "doc_id long, quality int, toxic int")
    return folder


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("empty"))
    write(spark, folder, "documents", [], DOCUMENT)
    write(spark, folder, "labels", [], "doc_id long, quality int, toxic int")
    write(spark, folder, "pages", [], "page_id long, url string, html string")
    write(spark, folder, "embeddings", [], "vec_id long, embedding array<float>, label int")
    return folder
