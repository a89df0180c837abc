"""Group near copies: documents whose SimHash fingerprints differ in few bits.

Distinct fingerprints are joined with themselves through a binary trie.  Pairs
of nodes are walked down together; each bit in which their paths differ uses up
one unit of the error budget, and a pair that exceeds it is dropped with all
that lies below.

To spread the join, fingerprints meet in groups: two fingerprints within the
budget of ``max_bits`` agree on one of ``max_bits + 1`` parts of the bits, and
within the rest again on one of as many smaller parts, and so on as long as a
group is large.  Every task reports the
groups it connects as stars, never as pairs, and the connected components of
the stars are the result.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.llm.words import slices, split_words
from policyflow.operators.components import connected_components
from policyflow.session import materialize
from policyflow.shipping import ship_package

SEED = 42
SLICE_BYTES = 2 << 20
LEAF_PAIRS = 64
FRONTIER = 1 << 16
# Shingles of a text that are hashed at a time, so that memory doesn't follow the longest text.
PIECE_SHINGLES = 1 << 18
# Fingerprints that one task joins; larger groups are split again.
GROUP_PRINTS = 1 << 17


def text_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """SimHash of each text's shingles: a bit is set if more than half of the shingle hashes set it."""
    words = split_words(texts, lower=True)
    spaced = pc.binary_join_element_wise(words.dictionary, "", " ").take(pa.array(words.codes)).cast(pa.large_string())
    edges = np.zeros(len(words.codes) + 1, np.int64)
    edges[1:] = np.cumsum(pc.binary_length(spaced).to_numpy(zero_copy_only=False))
    data = memoryview(pa.concat_arrays([spaced]).buffers()[2] or b"")
    counts = np.where(words.lengths > 0, np.maximum(words.lengths - shingle + 1, 1), 0)
    places = np.concatenate([[0], np.cumsum(counts)])
    ones = np.zeros((len(counts), 64), np.int64)
    digest = xxhash.xxh64_intdigest
    for begin in range(0, int(places[-1]), PIECE_SHINGLES):
        end = min(begin + PIECE_SHINGLES, int(places[-1]))
        cut = np.clip(places, begin, end)
        held = np.flatnonzero(np.diff(cut))
        text = np.repeat(held, np.diff(cut)[held])
        first = np.arange(begin, end) - places[text] + words.offsets[text]
        last = np.minimum(first + shingle, words.offsets[text + 1])
        hashes = np.fromiter(
            (digest(data[a:b], SEED) for a, b in zip(edges[first].tolist(), (edges[last] - 1).tolist())), np.uint64, len(first))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones[held] += np.add.reduceat(bits, cut[held] - begin, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > counts[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def _hook(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Give linked positions and all that share their labels the smallest label among them."""
    while len(left):
        a, b = labels[left], labels[right]
        differ = a != b
        left, right, a, b = left[differ], right[differ], a[differ], b[differ]
        if not len(left):
            break
        parent = np.arange(len(labels))
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, up := parent[parent]):
            parent = up
        labels = parent[labels]
    return labels


def trie_components(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Label each of the sorted distinct fingerprints by the first one it is connected with.

    Node pairs whose members are all connected already are not walked further.
    """
    labels = np.arange(len(prints))
    ones = {}
    near = np.flatnonzero(np.bitwise_count(prints[1:] ^ prints[:-1]) <= max_bits)
    labels = _hook(labels, near, near + 1)
    waiting = [(63, np.array([[0, len(prints), 0, len(prints), 0]], np.int64))]
    while waiting:
        bit, pairs = waiting.pop()
        if len(pairs) > FRONTIER:
            waiting.append((bit, pairs[FRONTIER:]))
            pairs = pairs[:FRONTIER]
        breaks = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
        a, a_end, b, b_end, _ = pairs.T
        done = (breaks[a] == breaks[a_end - 1]) & (breaks[b] == breaks[b_end - 1]) & (labels[a] == labels[b])
        pairs = pairs[~done]
        size = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2])
        leaf = (size <= LEAF_PAIRS) | (bit < 0)
        if leaf.any():
            a, a_end, b, b_end, _ = pairs[leaf].T
            width, n = b_end - b, size[leaf]
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            left = np.repeat(a, n) + at // np.repeat(width, n)
            right = np.repeat(b, n) + at % np.repeat(width, n)
            linked = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
            labels = _hook(labels, left[linked], right[linked])
        pairs = pairs[~leaf]
        if len(pairs):
            if bit not in ones:
                ones[bit] = np.concatenate([[0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1))]).astype(np.int64)
            count = ones[bit]
            a, a_end, b, b_end, used = pairs.T
            a_mid, b_mid = a_end - (count[a_end] - count[a]), b_end - (count[b_end] - count[b])
            same = (a == b) & (a_end == b_end)
            below = np.concatenate([
                np.stack([a, a_mid, b, b_mid, used], 1), np.stack([a_mid, a_end, b_mid, b_end, used], 1),
                np.stack([a, a_mid, b_mid, b_end, used + 1], 1), np.stack([a_mid, a_end, b, b_mid, used + 1], 1)[~same],
            ])
            below = below[(below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (below[:, 4] <= max_bits)]
            if len(below):
                waiting.append((bit - 1, below))
    return labels


def _narrower(masks: list[int], max_bits: int) -> list[list[int]]:
    """For each choice of bits that fingerprints agree on, its extensions by one of ``max_bits + 1`` parts of the other bits.

    Two fingerprints within ``max_bits`` that agree on a choice agree on one of its extensions as well.
    """
    parts, result = max_bits + 1, []
    for mask in masks:
        rest = [bit for bit in range(64) if not mask >> bit & 1]
        result.append([mask | sum(1 << bit for bit in rest[len(rest) * i // parts : len(rest) * (i + 1) // parts]) for i in range(parts)])
    return result


def _split(groups: DataFrame, masks: list[int], max_bits: int) -> tuple[DataFrame, list[int]]:
    """Deal the rows of ``groups``, which agree on the bits of ``masks[part]``, to the extensions of that choice."""
    signed = lambda mask: F.lit(mask - (mask >> 63 << 64))
    children = _narrower(masks, max_bits)
    choices = F.array(*[F.array(*[F.struct(F.lit(at * len(c) + i).alias("part"), signed(mask).alias("mask")) for i, mask in enumerate(c)])
                        for at, c in enumerate(children)])
    rows = groups.select("print", "node", F.explode(F.element_at(choices, F.col("part") + 1)).alias("choice"))
    rows = rows.select("print", "node", "choice.part", F.col("print").bitwiseAND(F.col("choice.mask")).alias("value"))
    return rows, [mask for c in children for mask in c]


def near_copy_components(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Return (doc_id, fingerprint, component_id), one row per input row.

    ``fingerprint`` has 16 hexadecimal digits, ``component_id`` is the smallest
    doc_id reachable over links of at most ``max_bits`` differing bits.  Words
    have A-Z lower-cased; a text shorter than a shingle counts as one shingle.
    Null and blank texts have fingerprint zero and are linked like all others.
    Rows without an id get a fingerprint and their group's component, but never
    name one.  An empty table gives no rows.
    """
    spark = documents.sparkSession
    ship_package(spark)

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                prints = text_fingerprints(part["text"], shingle).view(np.int64)
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "print": prints})

    prints = materialize(documents.select("doc_id", "text").mapInArrow(fingerprint, "doc_id long, print long"), "fingerprints")
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("node"))

    def join(table: pa.Table) -> pa.Table:
        table = table.append_column("unsigned", pa.array(table["print"].to_numpy().view(np.uint64))).sort_by("unsigned")
        labels = trie_components(table["unsigned"].to_numpy(), max_bits)
        node = table["node"].to_numpy()
        linked = labels != np.arange(len(labels))
        return pa.table({"a": node[linked], "b": node[labels[linked]]})

    # Groups shrink with every part they agree on, until at most 2^15 different fingerprints can be in one.
    groups, masks = _split(nodes.where("node is not null").select("print", "node", F.lit(0).alias("part")), [0], max_bits)
    links, more = [], True
    while more:
        groups, masks = _split(groups, masks, max_bits)
        # A group of one has nothing to join; counting first keeps it out of Python.
        sizes = materialize(groups.groupBy("part", "value").agg(F.count("*").alias("n")).where("n > 1"), "print-groups")
        more = not sizes.where(F.col("n") > GROUP_PRINTS).isEmpty()
        small = groups.join(sizes.where(F.col("n") <= GROUP_PRINTS), ["part", "value"])
        links.append(small.groupBy("part", "value").applyInArrow(join, "a long, b long"))
        groups = groups.join(sizes.where(F.col("n") > GROUP_PRINTS), ["part", "value"], "left_semi")
    found = connected_components(functools.reduce(DataFrame.unionAll, links))
    labelled = nodes.join(found, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labelled, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
