"""Vectorised word and shingle hashes of Arrow text batches.

A word is a run of bytes other than space and the controls 0x09-0x0D; ``A-Z`` count as
``a-z``. Both rules touch single-byte characters only, so they hold for any UTF-8 text.
Hashes have 64 bits and are the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
_RNG = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C17
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < size:
        known = np.full(max(size, 1 << 16), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if size <= 1 << 21:  # only a single long text needs more, so that isn't kept
            _POWERS[base] = known
    return known


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; one-to-one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_table(lower: bool = True, drop: bytes = b"") -> np.ndarray:
    """Value of each byte in a word's hash; 0 leaves the byte out."""
    table = _BYTE.copy()
    if lower:
        table[65:91] = table[97:123]
    table[list(SPACES + drop)] = 0
    return table


PLAIN = byte_table()


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string array; null rows are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def by_size(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes``, so that the
    working arrays stay small. A single longer text stays whole."""
    offsets = text_buffers(batch.column(column))[1]
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def own_copy(values: pa.Array) -> pa.Array:
    """The same values in memory of their own. A column shares its batch's memory, so keeping
    a few ids would keep all texts that came with them."""
    return values.take(pa.array(np.arange(len(values))))


def word_hashes(texts: pa.Array, table: np.ndarray = PLAIN) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of all rows in turn, and the offsets of each row's words."""
    data, offsets = text_buffers(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = _IN_WORD[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    fresh = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[fresh] = inside[fresh]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | starts[1:]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * _powers(_BASE, len(data))[:len(data)], out=sums[1:])
    hashes = (sums[ends + 1] - sums[starts]) * _powers(_BASE_INVERSE, len(data))[starts]
    if not table[data[starts]].all() or not table[data[ends]].all():
        # A word may start with bytes left out, or have no others: shift those hashes.
        hashes = _shifted(data, table, starts, ends, sums)
    rows = np.searchsorted(starts, offsets)
    kept = hashes != 0
    if not kept.all():
        rows = np.concatenate([[0], np.cumsum(kept)])[rows]
        hashes = hashes[kept]
    return mix(hashes), rows


_IN_WORD = np.ones(256, bool)
_IN_WORD[list(SPACES)] = False


def _shifted(data, table, starts, ends, sums) -> np.ndarray:
    """Word hashes that do not depend on where bytes were left out."""
    counted = table[data] != 0
    place = np.cumsum(counted) - counted  # a byte's place among those that count
    np.cumsum(table[data] * _powers(_BASE, len(data))[place], out=sums[1:])
    return (sums[ends + 1] - sums[starts]) * _powers(_BASE_INVERSE, len(data))[place[starts]]


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words within a row, and the offsets of each row's runs.

    A row with fewer words gives one hash, of its whole sequence; one without words none.
    """
    counts = np.diff(rows)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(out[-1]) + np.repeat(rows[:-1] - out[:-1], runs)
    last = np.repeat(rows[1:], runs)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = total * _STEP + np.where(at + k < last, padded[at + k], np.uint64(0))
    return mix(total), out


def distinct_sorted(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, and their offsets."""
    values = values.copy()
    for start, end in zip(rows[:-1], rows[1:]):
        values[start:end].sort()
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    first[rows[:-1][rows[:-1] < len(values)]] = True
    return values[first], np.concatenate([[0], np.cumsum(first)])[rows]
