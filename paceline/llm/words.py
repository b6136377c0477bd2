"""Words of Arrow string columns as 64-bit hashes, without a Python string per word.

Spark hands text to Python tasks as Arrow buffers.  The functions here find words in
those UTF-8 bytes with numpy and give each word a hash, so a task works on whole
batches.  A word's hash is a polynomial over its bytes modulo 2**64, taken from one
running sum, then mixed; equal words have equal hashes everywhere and always.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space that ends a word: space and the controls tab to carriage return.
WHITE_SPACE = (0x20, *range(0x09, 0x0E))
#: Every ASCII byte that is no letter; bytes of other scripts count as letters.
NON_LETTERS = tuple(b for b in range(128) if not chr(b).isalpha())
#: Every ASCII byte that is neither letter nor digit.
PUNCTUATION = tuple(b for b in range(128) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15
_STEP = 1 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_TABLES: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """Words of a batch of texts; text ``i`` owns words ``offsets[i]`` to ``offsets[i+1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (one value maps to one value)."""
    with np.errstate(over="ignore"):
        v = values.astype(np.uint64, copy=True)
        v ^= v >> np.uint64(31)
        v *= np.uint64(0x7FB5D329728EA185)
        v ^= v >> np.uint64(27)
        v *= np.uint64(0x81DADEF4BC2DD44D)
        v ^= v >> np.uint64(33)
    return v


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    if len(_TABLES.get("up", ())) < n:
        size = max(n, _STEP + 4096)
        with np.errstate(over="ignore"):
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                _TABLES[name] = np.cumprod(steps, dtype=np.uint64)
    return _TABLES["up"], _TABLES["down"]


def text_bytes(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column, A-Z in lower case if wanted, and where each text begins; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    return _LOWER[raw] if lower else raw, bounds - bounds[0]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``starts`` to ``ends``; ``starts`` ascend, ranges may overlap a little."""
    out = np.empty(len(starts), np.uint64)
    lo = 0
    with np.errstate(over="ignore"):
        while lo < len(starts):
            at = starts[lo]
            hi = int(np.searchsorted(starts, at + _STEP))
            stop = int(ends[lo:hi].max())
            up, down = _powers(stop - at + 1)
            sums = np.zeros(stop - at + 1, np.uint64)
            # One is added so that zero bytes count too.
            np.cumsum((data[at:stop].astype(np.uint64) + np.uint64(1)) * up[: stop - at], out=sums[1:])
            first = starts[lo:hi] - at
            out[lo:hi] = (sums[ends[lo:hi] - at] - sums[first]) * down[first]
            lo = hi
    return mix(out)


def split_words(column: pa.Array, separators: tuple[int, ...] = WHITE_SPACE, lower: bool = True) -> Words:
    """Words (runs of bytes other than ``separators``) of every text, in order."""
    data, bounds = text_bytes(column, lower)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[data]
    first, last = inside.copy(), inside.copy()
    if len(data):
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        begins = bounds[:-1][bounds[:-1] < len(data)]
        first[begins] = inside[begins]
        finals = bounds[1:][bounds[1:] > 0] - 1
        last[finals] = inside[finals]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(range_hashes(data, starts, ends), np.searchsorted(starts, bounds), starts, ends, data)


def owners(offsets: np.ndarray) -> np.ndarray:
    """The text that each word belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` words in a row, and the text of each.

    A text with fewer words gives its whole sequence as one shingle; one without words gives none.
    """
    owner = owners(offsets)
    n = len(words)
    place = np.arange(n)
    end = offsets[1:][owner]
    total = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            there = place + k < end
            factor = np.uint64(pow(_BASE, 2 * k + 1, 1 << 64))
            total += np.where(there, (words[np.minimum(place + k, max(n - 1, 0))] + np.uint64(k + 1)) * factor, np.uint64(0))
    keep = (place + size <= end) | (place == offsets[:-1][owner])
    return mix(total[keep]), owner[keep]


def distinct_in_text(values: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of every text in ascending order, and the offsets of each text's values.

    ``owner`` names the text of each value and ascends.
    """
    values = values.copy()
    bounds = np.searchsorted(owner, np.arange(texts + 1))
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[lo:hi].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[keep], np.searchsorted(owner[keep], np.arange(texts + 1))


def slices(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into row ranges whose texts hold about ``most_bytes`` at most (always one row at least)."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        lengths = pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)
        block = np.cumsum(lengths) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            if hi > lo:
                yield batch.slice(lo, hi - lo)
