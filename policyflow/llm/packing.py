"""Pack tokenised documents into training sequences of balanced cost.

The cost of a piece of ``n`` tokens is estimated as a linear part plus a
quadratic part for attention.  Documents are taken by descending cost, and each
goes to the cheapest sequence that still has room for it.  What fits nowhere is
cut over the sequences with the most room, so all sequences end up full.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain
from operator import attrgetter, itemgetter
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from policyflow.llm.words import slices, split_words
from policyflow.shipping import ship_package

SLICE_BYTES = 8 << 20
LINEAR, QUADRATIC = 1.0, 1.0 / 4096
KNOWN_WORDS = 1_200_000
CALL_WORDS = 2_000
ALPHANUMERIC = np.isin(np.arange(256), list(f"{ascii_letters}{digits}".encode()))
_LOADED: dict[str, WordTokenizer] = {}


class WordTokenizer:
    """Token ids of single words, by the parts of a tokenizer that drops white space.

    The tokenizer never joins characters across white space, so words can be
    handled one by one.  Where it also splits a letter or digit from the
    punctuation after it, the punctuation that ends a word is handled apart:
    texts hold far fewer distinct words without it.  Many are normalised and
    split in one call, and the ids of recent ones are kept.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        split = self.whole.pre_tokenizer.pre_tokenize_str
        self.marks = "".join(mark for mark in punctuation if len(split(f"a{mark}")) == len(split(f"1{mark}")) == 2)
        vocabulary, suffix = self.whole.get_vocab(), getattr(self.whole.model, "end_of_word_suffix", None)
        self.last = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {"": 0}
        self.ids = pa.array([[]], pa.list_(pa.uint32()))

    def _letters(self, words: list[str]) -> pa.ListArray | None:
        """Ids of words of letters alone, each up to a token that ends a word; None if such tokens don't tell the words apart."""
        ids = np.array(self.whole.encode(" ".join(words), add_special_tokens=False).ids, np.uint32)
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) != len(words) or ends[-1] != len(ids):
            return None
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids))

    def _together(self, words: list[str]) -> pa.ListArray | None:
        """Ids of each word; None if a word holds a special token or white space of another kind."""
        joined = " ".join(words)
        text = self.whole.normalizer.normalize_str(joined)
        if text.count(" ") != len(words) - 1 or any(s in joined for s in self.special):
            return None
        ends = np.cumsum(np.fromiter(map(len, text.split(" ")), np.int64, len(words)) + 1)
        pieces, spans = zip(*self.whole.pre_tokenizer.pre_tokenize_str(text))
        found = list(map(self.whole.model.tokenize, pieces))
        edges = np.concatenate([[0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))])
        begins = np.fromiter(map(itemgetter(0), spans), np.int64, len(spans))
        offsets = edges[np.searchsorted(begins, np.concatenate([[0], ends]))]
        ids = np.fromiter(map(attrgetter("id"), chain.from_iterable(found)), np.uint32, edges[-1])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))

    def _encode(self, words: list[str]) -> pa.ListArray:
        together = self._letters(words) if self.last.any() and all(map(str.isalpha, words)) else None
        if together is None:
            together = self._together(words)
        if together is None:
            alone = [self.whole.encode(word, add_special_tokens=False).ids for word in words]
            return pa.array(alone, pa.list_(pa.uint32()))
        return together

    def _places(self, words: list[str]) -> np.ndarray:
        """Where each word stands among the known ones; new words are encoded first."""
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        new = sorted((w for w in words if w not in self.known), key=str.isalpha)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        first = bisect_left(new, True, key=str.isalpha)
        parts = [self._encode(some[at : at + CALL_WORDS]) for some in (new[:first], new[first:]) for at in range(0, len(some), CALL_WORDS)]
        self.ids = pa.concat_arrays([self.ids, *parts])
        return np.fromiter(map(self.known.__getitem__, words), np.int32, len(words))

    def _halves(self, words: pa.Array) -> pa.Array:
        """Each word as two strings: up to its last letter or digit, and the punctuation after it (often none)."""
        words = pa.concat_arrays([words.cast(pa.large_string())])
        _, edges, data = words.buffers()
        edges = np.frombuffer(edges, np.int64)[: len(words) + 1]
        stems = pc.binary_length(pc.ascii_rtrim(words, characters=self.marks)).to_numpy()
        before = np.frombuffer(data, np.uint8)[np.maximum(edges[:-1] + stems - 1, 0)]
        cut = (stems > 0) & ALPHANUMERIC[before]
        for special in self.special:
            cut &= ~pc.match_substring(words, special).to_numpy(zero_copy_only=False)
        halves = np.repeat(edges, 2)[1:]
        halves[1:-1:2] = np.where(cut, edges[:-1] + stems, edges[1:])
        return pa.LargeStringArray.from_buffers(2 * len(words), pa.py_buffer(halves), data)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Ids of each word."""
        if not len(words):
            return self.ids[:0]
        halves = self._halves(words).dictionary_encode()
        places = self._places(halves.dictionary.to_numpy(zero_copy_only=False).tolist())
        found = self.ids.take(pa.array(places[halves.indices.to_numpy()]))
        return pa.ListArray.from_arrays(pa.array(found.offsets.to_numpy()[::2]), found.flatten())


def token_ids(texts: pa.Array, tokenizer: WordTokenizer, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each followed by ``end_id``, and the texts' offsets."""
    words = split_words(texts)
    ids = tokenizer.encode(words.dictionary)
    ids = pa.concat_arrays([ids, pa.array([[end_id]], ids.type)])
    codes, offsets = words.with_end(np.arange(len(ids) - 1, dtype=np.int32), len(ids) - 1)
    found = ids.take(pa.array(codes))
    return found.flatten().to_numpy(), found.offsets.to_numpy()[offsets].astype(np.int64)


def balanced_pieces(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Place documents in sequences: rows of (document, start, length, sequence, offset).

    All sequences hold ``capacity`` tokens but for a last few, whose lengths are
    falling powers of two that need no padding.
    """
    whole, rest = np.divmod(lengths, capacity)
    document = np.repeat(np.arange(len(lengths)), whole)
    start = (np.arange(len(document)) - np.repeat(np.cumsum(whole) - whole, whole)) * capacity
    full = len(document)
    pieces = [np.stack([document, start, np.full(full, capacity), np.arange(full), np.zeros(full, int)], 1)]
    count, left = divmod(int(rest.sum()), capacity)
    room = np.array([capacity] * count + [1 << b for b in range(left.bit_length() - 1, -1, -1) if left >> b & 1])
    size, cost = room.copy(), np.zeros(len(room))
    price = LINEAR * rest + QUADRATIC * rest.astype(float) ** 2
    placed = []
    for i in np.argsort(-price, kind="stable").tolist():
        n, done = int(rest[i]), 0
        while n:
            fits = np.flatnonzero(room >= n)
            at = int(fits[np.argmin(cost[fits])]) if len(fits) else int(np.argmax(room))
            part = min(n, int(room[at]))
            placed.append((i, int(whole[i]) * capacity + done, part, full + at, int(size[at] - room[at])))
            room[at] -= part
            cost[at] += LINEAR * part + QUADRATIC * part * part
            n, done = n - part, done + part
    return np.concatenate([*pieces, np.array(placed, int).reshape(-1, 5)])


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Return one row per piece: (doc_id, start, length, ids, doc_tokens, sequence_id, offset).

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers.  Every
    document ends with ``end_id``; a null or empty text is that id alone.  Each
    task packs the documents it reads, some megabytes at a time, so nothing is
    shuffled.  Repeated rows are packed as often as they occur; an empty table
    gives no rows.
    """
    ship_package(documents.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _LOADED:
            _LOADED[tokenizer_path] = WordTokenizer(shared.value)
        sequence = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids, edges = token_ids(part["text"], _LOADED[tokenizer_path], end_id)
                lengths = np.diff(edges)
                document, start, length, place, offset = balanced_pieces(lengths, capacity).T
                data, begin = memoryview(ids.astype("<u4").tobytes()), (edges[document] + start) * 4
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"].take(pa.array(document)), "start": start, "length": length,
                    "ids": pa.array([bytes(data[a:b]) for a, b in zip(begin.tolist(), (begin + length * 4).tolist())], pa.binary()),
                    "doc_tokens": lengths[document], "sequence_id": place + sequence, "offset": offset,
                })
                sequence += int(place.max(initial=-1)) + 1

    return documents.select("doc_id", "text").mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
