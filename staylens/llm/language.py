"""Language identification with one bit-sliced Bloom filter for all languages.

Every slot of the filter is a bit mask with one bit per language. Looking up a
character n-gram is an AND over a few slots and gives all languages that use the
n-gram at once. A text's score for a language is the share of its n-grams that the
language knows, after taking off the hits that the filter's known false-positive
rate explains.

An n-gram belongs to a language if it makes up at least ``least_share`` of the
n-grams in that language's texts, so a language has at most 1 / least_share of them,
however large the corpus is, and the filter's size depends on the number of
languages alone.

Defined results: null texts and texts without a letter are ``und`` with score 0; a
text whose n-grams no language knows gets the language with the most training
texts; ties go to the language with more of them, then to the first by name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.words import mix

UNKNOWN = "und"
PIECE = 1 << 20
_LETTER_BITS: list[np.ndarray] = []


def is_letter() -> np.ndarray:
    """For each code point, whether it is a letter; built once in each Python process."""
    if not _LETTER_BITS:
        _LETTER_BITS.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _LETTER_BITS[0]


def letter_trigrams(text: str) -> np.ndarray:
    """Codes of all runs of three characters inside words; each word has a blank before and after it."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = is_letter()[points]
    points = np.where(letters, points, 0).astype(np.uint64)
    keep = letters.copy()
    keep[1:] |= letters[:-1]
    points = np.concatenate([np.zeros(1, np.uint64), points[keep], np.zeros(1, np.uint64)])
    codes = (points[:-2] << np.uint64(42)) | (points[1:-1] << np.uint64(21)) | points[2:]
    return codes[points[1:-1] != 0]


def trigrams(text: str | None) -> Iterator[np.ndarray]:
    """The trigrams of a whole text, in pieces of bounded size."""
    for at in range(0, len(text or ""), PIECE):
        yield letter_trigrams(text[at : at + PIECE])


@dataclass
class LanguageFilter:
    """Slots of language bits, each language's false-positive rate, and the languages in order of preference."""

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray
    hashes: int = 3

    @classmethod
    def build(cls, languages: list[str], members: list[np.ndarray], bits: int = 16, hashes: int = 3) -> LanguageFilter:
        size = max(64, bits * max((len(m) for m in members), default=1))
        flags = np.zeros((size, len(languages)), bool)
        for language, codes in enumerate(members):
            for place in cls.places(codes, size, hashes):
                flags[place, language] = True
        return cls(languages, np.packbits(flags, axis=1), flags.mean(axis=0) ** hashes, hashes)

    @staticmethod
    def places(codes: np.ndarray, size: int, hashes: int) -> Iterator[np.ndarray]:
        first = mix(codes)
        second = mix(first) | np.uint64(1)
        for turn in range(hashes):
            yield ((first + np.uint64(turn) * second) % np.uint64(size)).astype(np.int64)

    def hits(self, codes: np.ndarray) -> np.ndarray:
        """How many of the n-grams each language's filter holds."""
        masks = None
        for place in self.places(codes, len(self.slots), self.hashes):
            masks = self.slots[place] if masks is None else masks & self.slots[place]
        return np.unpackbits(masks, axis=1, count=len(self.languages)).sum(axis=0, dtype=np.int64)

    def decide(self, text: str | None) -> tuple[str, float]:
        total, found = 0, np.zeros(len(self.languages), np.int64)
        for codes in trigrams(text):
            total += len(codes)
            found += self.hits(codes)
        if not total or not self.languages:
            return UNKNOWN, 0.0
        share = np.clip((found / total - self.false_rate) / (1 - self.false_rate), 0, 1)
        best = int(share.argmax())
        return self.languages[best], float(share[best])


def learn_filter(labelled: DataFrame, least_share: float = 2e-4) -> LanguageFilter:
    """A filter from rows of (text, lang); rows without a language or a text teach nothing."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                by_language.setdefault(lang, []).extend(trigrams(text))
            for lang, parts in by_language.items():
                codes, counts = np.unique(np.concatenate(parts or [np.zeros(0, np.uint64)]), return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([lang] * len(codes), pa.string()), "code": codes.astype(np.int64), "n": counts.astype(np.int64)}
                )

    rows = labelled.select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    counts = rows.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    counts = counts.persist()
    totals = {r["lang"]: r["total"] for r in counts.groupBy("lang").agg(F.sum("n").alias("total")).collect()}
    languages = sorted(totals, key=lambda lang: (-totals[lang], lang))
    members = []
    for lang in languages:
        common = counts.filter((F.col("lang") == lang) & (F.col("n") >= least_share * totals[lang])).select("code")
        members.append(common.toPandas()["code"].to_numpy(np.int64).astype(np.uint64))
    counts.unpersist()
    return LanguageFilter.build(languages, members)


def identify_languages(docs: DataFrame, model: LanguageFilter, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row; the rows' own language is never read."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c not in (text, "lang_pred", "score")]
    schema = docs.select(*others).schema.add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.decide(value.as_py()) for value in batch.column(text)]
            columns = [batch.column(c) for c in others]
            columns += [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*others, "lang_pred", "score"])

    return docs.select(*others, text).mapInArrow(predict, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a fifth of the documents, chosen by id, is held out of the training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_filter(docs.filter(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
