"""Words of many texts hashed at once with numpy, straight from Arrow's text buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Word characters are ASCII letters, digits and every byte of a non-ASCII character.
_IS_WORD = np.zeros(256, bool)
for _a, _b in ((48, 58), (65, 91), (97, 123), (128, 256)):
    _IS_WORD[_a:_b] = True
_BASE = 0x9E3779B97F4A7C15  # an odd multiplier, so that its powers can be divided out again
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * 2 + 1
_CHUNK_BYTES = 1 << 20
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n, _CHUNK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of every bit of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _hash_words(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, first bytes and ends of the words in ``data``, and their first five bytes' hashes; no word
    crosses a position in ``breaks``."""
    word = _IS_WORD[data]
    left = np.concatenate(([False], word[:-1]))
    left[breaks[breaks < len(data)]] = False
    starts = np.flatnonzero(word & ~left)
    right = np.concatenate((word[1:], [False]))
    right[breaks[(breaks > 0) & (breaks <= len(data))] - 1] = False
    ends = np.flatnonzero(word & ~right) + 1
    power, inverse = _power_tables(len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUE[data] * power[: len(data)], dtype=np.uint64)))
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    stems = mix((sums[np.minimum(ends, starts + 5)] - sums[starts]) * inverse[starts] + np.uint64(1))
    return hashes, stems, starts, ends


def hashed_words(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Lower-case words of the texts as 64-bit hashes, in chunks of about a megabyte of whole texts.

    Yields the index of the chunk's first text, the hashes of its words, the hashes of the words' first
    five bytes, and for each text the position of its first word, with the total as the last entry.
    Null texts have no words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _CHUNK_BYTES, "right")) - 1)
        breaks = offsets[at : to + 1] - offsets[at]
        hashes, stems, starts, _ = _hash_words(data[offsets[at] : offsets[to]], breaks)
        yield at, hashes, stems, np.searchsorted(starts, breaks)
        at = to


def shingles(words: np.ndarray, firsts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words that stays inside one text, and the position of its first word.

    A text of one to ``n - 1`` words has one shingle, of all its words.
    """
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    left = np.repeat(firsts[1:], np.diff(firsts)) - np.arange(len(words))  # words from here to the text's end
    sizes = np.repeat(np.diff(firsts), np.diff(firsts))
    full = np.zeros(len(words), np.uint64)
    for k in range(min(n, len(words))):
        step = np.uint64(pow(_BASE, k + 1, 1 << 64))
        full[: len(words) - k] += np.where(left[: len(words) - k] > k, words[k:] * step, np.uint64(0))
    keep = (left >= n) | ((left == sizes) & (sizes < n))
    return mix(full[keep]), np.flatnonzero(keep)
