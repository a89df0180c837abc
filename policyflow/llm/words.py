"""Words of whole texts as numpy arrays, for use inside Arrow tasks.

A word is a run of characters other than space and the five ASCII controls
from tab to carriage return.  A slice of texts becomes one array of word codes
into a dictionary of distinct words, so costly work is done once per distinct
word and the rest is array arithmetic.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass
class Words:
    """Word codes of several texts; text ``i`` holds ``codes[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    codes: np.ndarray
    dictionary: pa.Array

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def with_end(self, values: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """One value per word, followed in each text by ``end``; and the texts' new offsets."""
        offsets = self.offsets + np.arange(len(self.offsets))
        spread = np.full(offsets[-1], end, values.dtype)
        spread[np.arange(len(self.codes)) + self.owners()] = values[self.codes]
        return spread, offsets

    def owners(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def free_memory() -> None:
    """Hand freed memory back to the system, as Python workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``max_bytes`` of text, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // max_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for first, last in zip(edges, edges[1:]):
        if last > first:
            yield batch.slice(first, last - first)
            free_memory()


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts (null: no words); ``lower`` turns A-Z into a-z first."""
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    edges = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)])
    blank = pc.index(encoded.dictionary, "").as_py() if len(encoded.dictionary) else -1
    if blank >= 0:
        kept = codes != blank
        edges = np.concatenate([[0], np.cumsum(kept, dtype=np.int64)])[edges]
        codes = codes[kept]
    return Words(edges, codes, encoded.dictionary)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each string's bytes, eight bytes at a time over all strings."""
    count = len(strings)
    if not count:
        return np.empty(0, np.uint64)
    strings = pa.concat_arrays([strings.cast(pa.large_string())])
    edges = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset : strings.offset + count + 1]
    body = np.frombuffer(strings.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
    data = np.concatenate([body, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    at, left = edges[:-1] - edges[0], np.diff(edges)
    hashes = mix(left.astype(np.uint64) + np.uint64(seed) * _STEP + _STEP)
    alive = np.flatnonzero(left > 0)
    while len(alive):
        rest = left[alive]
        chunk = eight[at[alive]]
        short = rest < 8
        chunk[short] &= (np.uint64(1) << (rest[short] * 8).astype(np.uint64)) - np.uint64(1)
        hashes[alive] = mix((hashes[alive] ^ chunk) + _STEP)
        at[alive] += 8
        left[alive] -= 8
        alive = alive[rest > 8]
    return hashes


def window_hashes(words: np.ndarray, size: int, factor: int) -> np.ndarray:
    """Hash of the ``size`` words that start at each position, as far as whole windows fit.

    Doubling joins two half windows, so the work grows with the logarithm of
    ``size``.
    """
    factor = np.array([factor | 1], np.uint64)
    total, done, current, width = None, 0, words, 1
    power = factor
    while True:
        if size & width:
            if total is None:
                total, done = current, width
            else:
                usable = len(words) - (done + width) + 1
                if usable <= 0:
                    return np.empty(0, np.uint64)
                total, done = total[:usable] * power + current[done : done + usable], done + width
        if done == size:
            return mix(total[: max(0, len(words) - size + 1)])
        if len(current) <= width:
            return np.empty(0, np.uint64)
        current = current[:-width] * power + current[width:]
        power, width = power * power, width * 2


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values, and each value's index among them."""
    if not len(values):
        return values, np.empty(0, np.int64)
    encoded = pa.array(values).dictionary_encode()
    found = encoded.dictionary.to_numpy()
    order = np.argsort(found)
    rank = np.empty(len(found), np.int64)
    rank[order] = np.arange(len(found))
    return found[order], rank[encoded.indices.to_numpy()]
