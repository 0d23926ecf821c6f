"""Hashes of words, shingles and lines, computed with numpy inside Spark tasks.

A word is a run of characters other than the ASCII space and the control
characters 9 to 13, so texts can be cut as UTF-8 bytes.  All hashes are 64
bits wide and depend on the bytes alone: every task and every run gives the
same value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_STEP = np.uint64(0x9E3779B97F4A7C15)
PIECE = 1 << 20  # bytes of a long text hashed at a time: hashing takes some forty times their size


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
PLACE_VALUES = mix(np.arange(1, 33, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in an array of UTF-8 bytes."""
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def segment_hashes(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One hash for each of the consecutive, non-empty segments that make up ``data``."""
    if not len(lengths):
        return np.empty(0, dtype=np.uint64)
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(data)) - np.repeat(firsts, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _STEP, dtype=np.uint64))
    return mix(np.add.reduceat(BYTE_VALUES[data] * powers[place], firsts) + lengths.astype(np.uint64))


def pieces(text: bytes) -> Iterator[bytes]:
    """The text in pieces of about ``PIECE`` bytes, cut between words only."""
    first = 0
    while len(text) - first > PIECE:
        data = np.frombuffer(text, dtype=np.uint8, offset=first + PIECE)
        at = step = 0
        while at < len(data):  # to the next space, which is near in most texts
            step = max(2 * step, 256)
            spaces = np.flatnonzero(IS_SPACE[data[at : at + step]])
            if len(spaces):
                at += int(spaces[0])
                break
            at += step
        end = min(first + PIECE + at, len(text))
        yield text[first:end]
        first = end
    if first < len(text):
        yield text[first:]


def _piece_hashes(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, dtype=np.uint8)
    starts, ends = word_bounds(data)
    return segment_hashes(data[~IS_SPACE[data]], ends - starts)


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word of a UTF-8 text, in order."""
    if len(text) <= PIECE:
        return _piece_hashes(text)
    return np.concatenate([_piece_hashes(piece) for piece in pieces(text)])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each window of ``width`` words; fewer words make one window."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64) * _STEP
    for i in range(width):
        total += words[i : len(words) - width + 1 + i] * PLACE_VALUES[i % 32]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_set(text: bytes | None, width: int = 5) -> np.ndarray:
    """The distinct shingles of a text, A-Z lower-cased, as sorted hashes."""
    if not text:
        return np.empty(0, dtype=np.uint64)
    return distinct(window_hashes(word_hashes(text.lower()), width))
