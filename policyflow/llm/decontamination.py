"""Find documents that hold items of a benchmark.

MinHash containment search: an item is represented by the shingles with the
smallest hashes, and a document is a candidate if it holds enough of these.
Items are partitioned by size.  Small ones keep all their shingles; from larger
ones a fixed number is drawn, and each partition has its own number of hits to
ask for.  A document may be of any length, as only the item's side is sampled.
Candidates are verified by comparing the words of all shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.llm.words import Words, hash_strings, mix, slices, split_words, window_hashes
from policyflow.session import materialize
from policyflow.shipping import ship_package

SLICE_BYTES = 6 << 20
ITEM_BYTES = 32 << 20
SKETCH = 16
FOUND = "benchmark_items"
FOUND_TYPE = "array<struct<item_id: bigint, shared: int, shingles: int>>"


def plain_words(texts: pa.Array) -> Words:
    """Words in lower case, without characters that are neither letters nor digits; empty ones go."""
    words = split_words(texts)
    plain = pc.replace_substring_regex(pc.utf8_lower(words.dictionary), r"[^\p{L}\p{M}\p{N}]+", "")
    kept = (pc.binary_length(plain).to_numpy(zero_copy_only=False) > 0)[words.codes]
    return Words(np.concatenate([[0], np.cumsum(kept)])[words.offsets], words.codes[kept], plain)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every shingle of one text."""
    hashes = window_hashes(hash_strings(words.dictionary)[words.codes], size, 0xD6E8FEB86659FD93)
    room = np.repeat(words.offsets[1:], words.lengths)[: len(hashes)]
    start = np.flatnonzero(np.arange(len(hashes)) + size <= room)
    return start, hashes[start]


def _spelled(words: Words, start: np.ndarray, size: int) -> list[str]:
    """The words of the shingles that begin at ``start``."""
    codes = words.codes[start[:, None] + np.arange(size)].ravel()
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(codes) + 1, size), pa.int32()), words.dictionary.take(pa.array(codes)))
    return pc.binary_join(lists, " ").to_pylist()


@dataclass
class ItemIndex:
    """Sampled shingle hashes in order with their items, and all shingles of each item for verification."""

    ids: list[int]
    keys: np.ndarray
    items: np.ndarray
    needed: np.ndarray
    hashes: list[np.ndarray]
    shingles: list[frozenset[str]]

    @staticmethod
    def build(ids: list[int], texts: pa.Array, size: int, threshold: float) -> ItemIndex:
        words = plain_words(texts)
        start, hashes = shingle_hashes(words, size)
        edges = np.searchsorted(start, words.offsets)
        all_ids, own_hashes, shingles, keys, items, needed = [], [], [], [], [], []
        for i, a, b in zip(ids, edges, edges[1:]):
            if i is None or a == b:
                continue
            own = np.unique(hashes[a:b])
            sample = own[np.argsort(mix(own ^ np.uint64(0x5851F42D4C957F2D)))[:SKETCH]]
            whole = len(own) <= SKETCH
            needed.append(int(np.ceil(threshold * len(own) - 1e-9)) if whole else max(1, int(threshold * SKETCH / 3)))
            keys.append(sample)
            items.append(np.full(len(sample), len(all_ids)))
            own_hashes.append(own)
            shingles.append(frozenset(_spelled(words, start[a:b], size)))
            all_ids.append(i)
        keys, items = (np.concatenate(x) if x else np.empty(0, t) for x, t in ((keys, np.uint64), (items, np.int64)))
        order = np.argsort(keys, kind="stable")
        return ItemIndex(all_ids, keys[order], items[order], np.array(needed, int), own_hashes, shingles)

    def search(self, texts: pa.Array, size: int, threshold: float) -> list[list[dict]]:
        """For each text the items of which it holds at least ``threshold`` of the shingles."""
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        words = plain_words(texts)
        start, hashes = shingle_hashes(words, size)
        if not len(self.keys) or not len(start):
            return found
        marked = np.zeros(1 << 20, bool)
        marked[self.keys >> np.uint64(44)] = True
        maybe = np.flatnonzero(marked[hashes >> np.uint64(44)])
        low, high = (np.searchsorted(self.keys, hashes[maybe], side) for side in ("left", "right"))
        times = high - low
        at = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        text = np.searchsorted(words.offsets, start[np.repeat(maybe, times)], "right") - 1
        # The same sampled shingle counts once per text.
        hits = np.unique(np.stack([text, self.items[at], self.keys[at].view(np.int64)]), axis=1)[:2]
        pairs, n = np.unique(hits, axis=1, return_counts=True)
        edges = np.searchsorted(start, words.offsets)
        for i, item in pairs[:, n >= self.needed[pairs[1]]].T.tolist():
            own = slice(edges[i], edges[i + 1])
            alike = start[own][np.isin(hashes[own], self.hashes[item])]
            shared = len(self.shingles[item].intersection(_spelled(words, alike, size)))
            if shared >= threshold * len(self.shingles[item]) - 1e-9:
                found[i].append({"item_id": self.ids[item], "shared": shared, "shingles": len(self.shingles[item])})
        return found


def mark_benchmark_items(documents: DataFrame, benchmark: DataFrame, keep: list[str], size: int = 5,
                         threshold: float = 0.8, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """Return the columns ``keep`` of ``documents`` with the array ``benchmark_items``.

    An entry names an item of ``benchmark`` (item_id, text) of whose distinct
    shingles of ``size`` words the document holds at least ``threshold``, with
    the numbers shared and in all.  Items are sent to all tasks in blocks of
    about ``item_bytes`` of text, one pass over the documents for each block.
    Items without an id or shorter than a shingle are never found; null and
    short texts hold none.  Repeated rows are judged each, and a column named
    ``benchmark_items`` is replaced.
    """
    spark = documents.sparkSession
    ship_package(spark)
    keep = [c for c in keep if c.lower() != FOUND]
    work = list(dict.fromkeys([*keep, "text"]))
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-total // item_bytes))
    rows = documents.select(*work).withColumn(FOUND, F.array().cast(FOUND_TYPE))
    for block in range(blocks):
        if block:  # written, so that a task holds one block at a time
            rows = materialize(rows, "benchmark-pass")
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().toArrow()
        texts = own["text"].combine_chunks() if own.num_rows else pa.array([], pa.string())
        index = spark.sparkContext.broadcast(ItemIndex.build(own["item_id"].to_pylist(), texts, size, threshold))
        columns = keep if block == blocks - 1 else work

        def search(batches: Iterator[pa.RecordBatch], index=index, columns=columns) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text", SLICE_BYTES):
                    found = index.value.search(part["text"], size, threshold)
                    before = part[FOUND].to_pylist()
                    made = pa.array([a + b for a, b in zip(before, found)], part.schema.field(FOUND).type)
                    yield pa.RecordBatch.from_arrays([*(part[c] for c in columns), made], [*columns, FOUND])

        rows = rows.mapInArrow(search, rows.select(*columns, FOUND).schema)
    return rows
