"""Words of many texts at once: byte ranges and 64-bit hashes in numpy arrays.

Letters A-Z count as a-z. All bytes of a non-ASCII character belong to words,
so words can be cut on UTF-8 bytes without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 22
HASHED_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
UNCHANGED = np.arange(256, dtype=np.uint8)

#: Every character but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Digits, letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


class Words(NamedTuple):
    """Words of the rows ``first`` to ``last`` (exclusive) of a column.

    Row ``first + i`` has the words ``bounds[i]`` to ``bounds[i + 1]``; word
    ``j`` is ``data[starts[j]:ends[j]]``.
    """

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def byte_column(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each row; NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def row_chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes; a longer row is a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def split_words(texts: pa.Array, of_words: np.ndarray, limit: int = CHUNK_BYTES, fold: np.ndarray = LOWER) -> Iterator[Words]:
    """Cut a text column into words of the bytes marked in ``of_words``.

    ``fold`` maps each byte before it is looked up and hashed.
    """
    if not len(texts):
        return
    data, offsets = byte_column(texts)
    for first, last in row_chunks(offsets, limit):
        begin = offsets[first]
        rows = offsets[first : last + 1] - begin
        lower = fold[data[begin : offsets[last]]]
        inside = of_words[lower]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(lower))]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        starts = np.flatnonzero(opens)
        yield Words(
            first, last, lower, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, rows)
        )


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(size: int) -> list[np.ndarray]:
    """BASE and its inverse modulo 2**64, to the powers 0 to ``size``."""
    if len(_powers[0]) < size:
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors)
    return _powers


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; the ranges are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        begin = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, begin + HASHED_BYTES, "right")))
        part = data[begin : ends[upto - 1]]
        powers, inverse = _powers_to(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[part] * powers[: len(part)], out=sums[1:])
        s, e = starts[done:upto] - begin, ends[done:upto] - begin
        out[done:upto] = (sums[e] - sums[s]) * inverse[s]
        done = upto
    return mix(out)


def hash_spans(hashes: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """A hash of each run ``hashes[first:last]``, in any order and overlapping."""
    powers, inverse = _powers_to(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[: len(hashes)], out=sums[1:])
    return mix((sums[lasts] - sums[firsts]) * inverse[firsts])


def hash_words(words: Words) -> np.ndarray:
    return hash_ranges(words.data, words.starts, words.ends)


def hash_shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """The distinct hashes, sorted, of each row's runs of ``size`` words.

    A row of fewer words has one run, the whole of it; a row without words has none.
    """
    runs = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for i in range(size):
        runs = runs * np.uint64(BASE) + hashes[i : i + len(runs)]
    runs = mix(runs)
    out = []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if last - first >= size:
            found = np.sort(runs[first : last - size + 1])
            out.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif last > first:
            whole = np.uint64(last - first)
            for h in hashes[first:last]:
                whole = mix(np.array([whole ^ h]))[0]
            out.append(np.array([whole]))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
