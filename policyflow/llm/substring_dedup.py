"""Remove passages that an earlier document already holds.

A window is a run of ``size`` words of one document.  Every word covered by a
window that also starts in a document with a smaller id is removed; windows are
judged on the input.

First a count-min sketch estimates how often each window occurs: every block of
documents contributes a partial sketch, and the shards that own ranges of cells
merge them.  Estimates are never too low, so only windows estimated once are
set aside.  A second pass groups the rest exactly, by 128-bit keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from policyflow.llm.row_blocks import (
    answer, pack_numbers, question_schema, questions, read_block, shard_count, total_bytes, unpack_numbers,
    with_answers, write_blocks,
)
from policyflow.llm.schemas import extended
from policyflow.llm.words import Words, hash_strings, split_words, window_hashes
from policyflow.session import materialize

CELLS_PER_WINDOW = 4
BLOCK_BYTES = 4 << 20
SECOND_ROW = np.uint64(1 << 63)


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of every whole window, and two independent hashes of its words."""
    hashes = hash_strings(words.dictionary)[words.codes]
    first = window_hashes(hashes, size, 0xD6E8FEB86659FD93)
    second = window_hashes(hashes, size, 0xA0761D6478BD642F)
    room = np.repeat(words.offsets[1:], words.lengths)[: len(first)]
    start = np.flatnonzero(np.arange(len(first)) + size <= room)
    return start, first[start], second[start]


def _cells(first: np.ndarray, second: np.ndarray, bits: int) -> np.ndarray:
    """Each window's cell in both rows of a sketch of ``2 ** bits`` cells a row, spread over all keys."""
    drop, place = np.uint64(64 - bits), np.uint64(63 - bits)
    return np.concatenate([first >> drop << place, (second >> drop << place) + SECOND_ROW])


def remove_repeated_passages(documents: DataFrame, size: int = 50) -> DataFrame:
    """Return the rows of ``documents`` with three more columns.

    ``kept_text`` holds the remaining words joined by one space, ``n_words``
    counts the words before and ``n_removed`` those taken out; columns of these
    names are replaced.  A null text has no words.  Documents shorter than a
    window stay whole, as do rows with equal ids when no smaller id holds the
    passage.  Rows without an id count as later than all others.  An empty
    table gives no rows.
    """
    made = ["kept_text", "n_words", "n_removed"]
    documents = documents.select(*(c for c in documents.columns if c.lower() not in made))
    blocks = write_blocks(documents, "text", BLOCK_BYTES)
    windows = total_bytes(blocks) // 6 + 1
    shards = shard_count(documents.sparkSession, windows)
    bits = min(60, max(16, (CELLS_PER_WINDOW * windows).bit_length()))
    no_id = np.iinfo(np.int64).max

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, payload in zip(batch["block"].to_pylist(), batch["payload"]):
                cells = _cells(*_windows(split_words(read_block(payload)["text"]), size)[1:], bits)
                cells, times = np.unique(cells, return_counts=True)
                yield from questions(block, cells, shards, times=np.minimum(times, 2))

    def merge(keys: np.ndarray, sent: dict[str, np.ndarray]) -> dict:
        at = pa.array(keys).dictionary_encode().indices.to_numpy()
        return {"repeated": (np.bincount(at, sent["times"].astype(float)) > 1)[at]}

    sketches = materialize(answer(blocks.mapInArrow(sketch, question_schema("times")), merge, ["times"], ["repeated"]),
                           "window-sketches")

    def suspects(rows: pa.RecordBatch, repeated: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Windows that both sketch rows estimate above one, in order of their keys, then of owner."""
        words = split_words(rows["text"])
        start, first, second = _windows(words, size)
        at = np.unique(_cells(first, second, bits), return_inverse=True)[1]
        hit = (repeated[at].reshape(2, -1) > 0).all(axis=0)
        start, first, second = start[hit], first[hit], second[hit] >> np.uint64(32)
        owner = pc.fill_null(rows["doc_id"], no_id).to_numpy(zero_copy_only=False)[words.owners()[start]]
        order = np.lexsort((owner, second, first))
        start, first, second, owner = start[order], first[order], second[order], owner[order]
        lead = np.ones(len(order), bool)
        lead[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        return words, start, owner, lead, np.array([first, second])

    def exact_keys(block: int, rows: pa.RecordBatch, given: dict[str, np.ndarray]) -> pa.Table:
        _, _, owner, lead, keys = suspects(rows, given["repeated"])
        sent = questions(block, keys[0][lead], shards, check=keys[1][lead],
                         owner=owner[lead].astype(np.uint64) ^ SECOND_ROW)
        return pa.Table.from_batches(sent, asked)

    def earliest(keys: np.ndarray, sent: dict[str, np.ndarray]) -> dict:
        order = np.lexsort((sent["owner"], sent["check"], keys))
        key, check, owner = keys[order], sent["check"][order], sent["owner"][order]
        lead = np.ones(len(order), bool)
        lead[1:] = (key[1:] != key[:-1]) | (check[1:] != check[:-1])
        later = np.empty(len(order), bool)
        later[order] = owner > owner[np.flatnonzero(lead)][np.cumsum(lead) - 1]
        return {"later": later}

    asked = pa.schema({"shard": pa.int32(), "block": pa.int64(), "keys": pa.binary(), "check": pa.binary(),
                       "owner": pa.binary()})
    exact = answer(with_answers(blocks, sketches, ["repeated"], exact_keys, question_schema("check", "owner")),
                   earliest, ["check", "owner"], ["later"])

    def cut(block: int, rows: pa.RecordBatch, given: dict[str, np.ndarray]) -> pa.Table:
        words, start, owner, lead, _ = suspects(rows, given["repeated"])
        group = np.cumsum(lead) - 1
        held = (owner > owner[np.flatnonzero(lead)][group]) | (given["later"][group] > 0) if len(start) else lead
        change = np.bincount(start[held], minlength=len(words.codes) + size)
        change[size:] -= np.bincount(start[held], minlength=len(words.codes) + size)[:-size]
        kept = np.cumsum(change)[: len(words.codes)] == 0
        edges = np.concatenate([[0], np.cumsum(kept)])[words.offsets]
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(edges, pa.int32()),
                                                        words.dictionary.take(pa.array(words.codes[kept]))), " ")
        table = pa.Table.from_batches([rows])
        for name, column in zip(made, (texts, words.lengths, words.lengths - np.diff(edges))):
            table = table.append_column(name, pa.array(column))
        return table

    schema = extended(documents, "kept_text string, n_words long, n_removed long")
    return with_answers(blocks, sketches.unionByName(exact, allowMissingColumns=True), ["repeated", "later"], cut, schema)
