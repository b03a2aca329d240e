"""Words and word n-grams of whole texts as 64-bit hashes, computed on Arrow batches with NumPy.

A word is a maximal run of bytes other than the six ASCII white-space characters
(space and U+0009 to U+000D), taken unchanged. Word hashes are polynomial sums of
random byte values, so equal words always have equal hashes and different words
differ except with a chance of about 2**-64 per pair. Texts are handled in slices
of about ``SLICE_BYTES``, so memory stays bounded whatever a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_RANDOM = np.random.default_rng(20_240_611)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
_IS_WORD = _BYTE_VALUES != 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NGRAM_BASE = np.uint64(0xD6E8FEB86659FD93)


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    factors = np.full(count, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


_BYTE_POWERS = powers(_BASE, 4096)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def utf8_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the n + 1 byte offsets of its texts; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets


def _slice_words(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and byte length of every word; a word ends where a text starts."""
    is_word = _IS_WORD[data]
    begins = is_word.copy()
    begins[1:] &= ~is_word[:-1]
    inner = text_starts[text_starts < len(data)]
    begins[inner] = is_word[inner]
    starts = np.flatnonzero(begins)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none
    data, is_word = data[starts[0] :], is_word[starts[0] :]
    relative = starts - starts[0]
    place = np.arange(len(data)) - np.repeat(relative, np.diff(relative, append=len(data)))
    table = _BYTE_POWERS if place.max() < len(_BYTE_POWERS) else powers(_BASE, int(place.max()) + 1)
    hashes = np.add.reduceat(_BYTE_VALUES[data] * table[place], relative)
    lengths = np.add.reduceat(is_word, relative, dtype=np.int64)
    return mix(hashes), starts, lengths


def _cut_points(data: np.ndarray, begin: int, end: int) -> list[int]:
    """Places that cut one long text into slices without splitting a word."""
    cuts = [begin]
    while end - cuts[-1] > SLICE_BYTES:
        at = cuts[-1] + SLICE_BYTES
        while at < end:
            breaks = np.flatnonzero(~_IS_WORD[data[at : min(end, at + SLICE_BYTES)]])
            if len(breaks):
                at += int(breaks[0])
                break
            at = min(end, at + SLICE_BYTES)
        cuts.append(at)
    return cuts + [end] if cuts[-1] < end or len(cuts) == 1 else cuts


def word_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (first text, last text + 1, word hashes, word starts, word lengths, word offsets per text).

    Every yield covers whole texts: several short ones, or a single long one. Word
    starts are byte positions in the column's data; ``offsets`` has one more entry
    than there are texts in the yield.
    """
    data, offsets = utf8_parts(texts)
    first, count = 0, len(texts)
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), count)
        begin, end = int(offsets[first]), int(offsets[last])
        cuts = _cut_points(data, begin, end) if last == first + 1 else [begin, end]
        parts = []
        for low, high in zip(cuts, cuts[1:]):
            inner = offsets[first:last] - low
            hashes, starts, lengths = _slice_words(data[low:high], inner[inner >= 0])
            parts.append((hashes, starts + low, lengths))
        hashes, starts, lengths = (np.concatenate(x) for x in zip(*parts))
        yield first, last, hashes, starts, lengths, np.searchsorted(starts, offsets[first : last + 1])
        first = last


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words: entry i covers words i to i + size - 1."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for place, factor in enumerate(powers(_NGRAM_BASE, size)):
        total += words[place : place + count] * factor
    return mix(total)


def within_texts(offsets: np.ndarray, size: int) -> np.ndarray:
    """Which entries of ``ngram_hashes`` over several texts' words lie inside one text."""
    count = int(offsets[-1]) - size + 1
    if count <= 0:
        return np.zeros(0, bool)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:count]
    return np.arange(count) + size <= ends
