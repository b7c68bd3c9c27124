"""Whole batches of texts as NumPy arrays of word hashes.

Words are maximal runs of bytes other than the six ASCII white-space
characters. Hashing a batch at once costs a few nanoseconds a byte, where a
loop over words would cost a microsecond a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0xD6E8FEB86659FD93
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * STEP
    return h ^ (h >> np.uint64(32))


_CODE = mix(np.arange(1, 257, dtype=np.uint64) * STEP)
_CODE[_SPACE] = 0
_LOWER_CODE = _CODE.copy()
_LOWER_CODE[65:91] = _CODE[97:123]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the odd base and of its inverse modulo 2**64."""
    if len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """Words of consecutive texts: hash, first byte and end byte of each.

    ``first[i]`` to ``first[i + 1]`` are the words of text ``i``; ``data`` is
    the UTF-8 of all texts, in which text ``i`` starts at ``bounds[i]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


def hash_words(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> Words:
    """Hash every word of the texts ``data[bounds[i]:bounds[i + 1]]``.

    ``lower`` folds A-Z. Equal words have equal hashes in every process.
    """
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < n)]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    opens[cuts] = closes[cuts] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    up, down = _power_tables(n)
    if len(starts):
        sums = np.add.reduceat((_LOWER_CODE if lower else _CODE)[data] * up[:n], starts)
        hashes = mix(sums * down[starts])
    else:
        hashes = np.empty(0, np.uint64)
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds), data, bounds)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of whole texts of about ``block_bytes``.

    Yields the first row, the UTF-8 bytes and the texts' bounds in them. Null
    texts are empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(at, at[low] + block_bytes, "right")) - 1)
        yield low, raw[at[low]:at[high]], at[low:high + 1] - at[low]
        low = high


def shingles(words: Words, i: int, size: int) -> np.ndarray:
    """Hashes of the word runs of ``size`` in text ``i``, in text order.

    A shorter text gives its whole word sequence as one; a text without words
    gives none.
    """
    h = words.hashes[words.first[i]:words.first[i + 1]]
    size = min(size, len(h))
    if not size:
        return h
    out = h[:len(h) - size + 1].copy()
    for k in range(1, size):
        out = out * STEP + h[k:len(h) - size + 1 + k]
    return mix(out + np.uint64(size))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut sorted Arrow batches into one table per run of equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for low, high in zip(cuts, cuts[1:]):
            if low:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(low, high - low))
    if held:
        yield pa.Table.from_batches(held)
