"""64-bit fingerprints of the words of many texts, computed with numpy inside tasks.

A word's fingerprint is a polynomial over its bytes modulo 2**64, read from
running sums, so a whole Arrow column is hashed without a Python step per word.
Upper-case A-Z counts as lower case. Words never cross texts.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that belong to words when words are split at ASCII white space.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes that belong to words of digits, letters and non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BLOCK = 1 << 18
_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_VALUE[0x41:0x5B] = _VALUE[0x61:0x7B]
_PLACE = np.random.default_rng(21).integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words(NamedTuple):
    """Words of several texts: ``hashes[offsets[r]:offsets[r + 1]]`` are those of text r."""

    offsets: np.ndarray
    hashes: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit integers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    steps = np.full(_BLOCK + 1, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _long_word(data: np.ndarray) -> int:
    total, up = 0, _powers(_BASE)
    for at in range(0, len(data), _BLOCK):
        part = data[at:at + _BLOCK]
        total += int((_VALUE[part] * up[:len(part)]).sum()) * pow(_BASE, at, 2**64)
    return total % 2**64


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    up, down, low = _powers(_BASE), _powers(_INVERSE), 0
    while low < len(starts):
        base = starts[low]
        high = int(np.searchsorted(ends, base + _BLOCK, "right"))
        if high == low:  # a word longer than a block
            out[low] = _long_word(data[base:ends[low]])
            low += 1
            continue
        size = ends[high - 1] - base
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_VALUE[data[base:base + size]] * up[:size], out=sums[1:])
        first, last = starts[low:high] - base, ends[low:high] - base
        out[low:high] = (sums[last] - sums[first]) * down[first]
        low = high
    return mixed(out)


class Runs(NamedTuple):
    """Runs of bytes in several texts: run i is ``data[starts[i]:ends[i]]``, text r is ``data[bounds[r]:bounds[r + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def runs(texts: pa.Array, belongs: np.ndarray) -> Runs:
    """The maximal runs of bytes that ``belongs`` marks; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]] if raw else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = belongs[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = inside & edge[:-1]
    starts[1:] |= inside[1:] & ~inside[:-1]
    ends = inside & edge[1:]
    ends[:-1] |= inside[:-1] & ~inside[1:]
    return Runs(data, bounds, np.flatnonzero(starts), np.flatnonzero(ends) + 1)


def words(texts: pa.Array, belongs: np.ndarray) -> Words:
    """Fingerprints of the maximal runs of bytes that ``belongs`` marks; a null text has none."""
    found = runs(texts, belongs)
    return Words(np.searchsorted(found.starts, found.bounds), hashes(found.data, found.starts, found.ends))


def grams(found: Words, size: int) -> Words:
    """Fingerprints of every run of ``size`` consecutive words.

    A text with fewer words, but at least one, has its whole sequence as one run.
    """
    counts = np.diff(found.offsets)
    short = (counts > 0) & (counts < size)
    n = len(found.hashes)
    padded = np.concatenate([found.hashes, np.zeros(size, np.uint64)])
    total = np.zeros(n, np.uint64)
    left = np.repeat(found.offsets[1:], counts) - np.arange(n)
    for place in range(size):
        term = padded[place:place + n] * _PLACE[place]
        total += term if place == 0 else np.where(left > place, term, np.uint64(0))
    valid = left >= size
    valid[found.offsets[:-1][short]] = True
    kept = np.concatenate([[0], np.cumsum(valid)])
    return Words(kept[found.offsets], mixed(total[valid]))


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``size`` bytes of text, or one row, each.

    ``column`` may be the struct ``document``, whose field ``text`` counts then. After the
    last batch the process gives the memory that it no longer uses back to the system.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(text_of(batch, column)), 0).to_numpy(zero_copy_only=False)
        groups = np.cumsum(lengths, dtype=np.int64) // size
        edges = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(lengths)] if len(lengths) else []
        for low, high in zip(edges, edges[1:]):
            yield batch.slice(low, high - low)
        del batch
    release_memory()


def text_of(batch: pa.RecordBatch, column: str = "document") -> pa.Array:
    """The texts of a batch: those of a column, or of the field ``text`` of a column of structs."""
    found = batch[column]
    return (pc.struct_field(found, "text") if pa.types.is_struct(found.type) else found).cast(pa.large_string())


def release_memory() -> None:
    """Give free memory back. Python processes outlive their tasks and would keep the most that any of them needed."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
