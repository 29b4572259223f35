"""Words of whole text columns as flat numpy arrays.

Tasks receive texts as Arrow batches.  The functions here find and hash all
words of a batch at once, byte by byte in numpy, so no Python object is made
per word.  Words and word sequences are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

# Bytes of text hashed at once; a longer text is still taken whole.
CHUNK_BYTES = 1 << 20

# White space that separates words: space and \t \n \v \f \r.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93  # odd, so it has an inverse modulo 2**64
_POSITIONS = 1 << 16


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (SplitMix64's finish)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@cache
def _factors() -> np.ndarray:
    """One odd random factor per position in a word."""
    return mix(np.arange(1, _POSITIONS + 1, dtype=np.uint64) * _STEP) | np.uint64(1)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def byte_table(members: tuple[int, ...]) -> np.ndarray:
    """A truth table over byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


WORD_BYTES = ~byte_table(SPACES)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


@dataclass
class Words:
    """The words of consecutive texts.

    Word ``i`` covers bytes ``starts[i]`` to ``ends[i]`` of ``data``; text
    ``t`` has words ``first[t]`` to ``first[t + 1]`` and bytes
    ``offsets[t]`` to ``offsets[t + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every run of ``size`` words within a text."""
        return windows(self.hashes, self.first, size)


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every run of ``size`` values that stays inside one text."""
    n = len(hashes)
    if n < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    up, down = _powers(1 << int(n).bit_length())
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * up[:n], out=sums[1:])
    found = mix((sums[size:] - sums[:-size]) * down[: n - size + 1] + np.uint64(size))
    crossing = np.zeros(n + size + 1, np.int32)
    inner = first[1:-1]
    np.add.at(crossing, np.maximum(inner - size + 1, 0), 1)
    np.add.at(crossing, inner, -1)
    whole = np.flatnonzero(np.cumsum(crossing[: n - size + 1]) == 0)
    return found[whole], whole


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true bytes, cut where a text begins."""
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(inside)]
    opens[edges] = inside[edges]
    closes = np.zeros(len(inside) + 1, bool)
    closes[1:] = inside
    closes[1:-1] &= ~inside[1:]
    ends = offsets[1:][offsets[1:] > 0]
    closes[ends] = inside[ends - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes)


def find_words(
    data: np.ndarray, offsets: np.ndarray, members: np.ndarray = WORD_BYTES, lower: bool = True
) -> Words:
    """Words are runs of bytes in ``members``; with ``lower`` A-Z count as a-z."""
    inside = members[data]
    starts, ends = runs(inside, offsets)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(data, offsets, starts, ends, first, np.empty(0, np.uint64))
    sizes = ends - starts
    begins = np.cumsum(sizes) - sizes
    letters = data[inside]
    if lower:
        letters = LOWER[letters]
    place = np.arange(len(letters), dtype=np.int64) - np.repeat(begins, sizes)
    place &= _POSITIONS - 1
    terms = (letters.astype(np.uint64) + np.uint64(1)) * _factors()[place]
    sums = np.add.reduceat(terms, begins) + sizes.astype(np.uint64) * _STEP
    return Words(data, offsets, starts, ends, first, mix(sums))


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of whole texts of about ``limit`` bytes.

    Yields the first and last row, the UTF-8 bytes and the texts' offsets in
    them.  A NULL text counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, places, letters = texts.buffers()
    offsets = np.frombuffer(places, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(letters or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def text_of(batch: pa.RecordBatch) -> pa.Array:
    """The ``text`` of each row: a column, or else a field of the ``doc_id`` structs."""
    if "text" in batch.schema.names:
        return batch.column("text")
    rows = batch.column("doc_id")
    return rows.flatten()[rows.type.get_field_index("text")]
