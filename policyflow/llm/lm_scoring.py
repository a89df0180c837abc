"""Score texts with a language model whose n-gram estimates are mixed by context frequency.

Deleted interpolation: the probability of a token is a weighted sum of a
uniform estimate and the maximum-likelihood estimates of every n-gram length.
The weights depend on how often the longest context was seen (one bucket per
power of two) and are learned by expectation-maximisation on training texts
whose own counts are left out.

Tokens are the text's words with A-Z lower-cased, then one end token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow.llm.row_blocks import (
    answer, question_schema, questions, read_block, shard_count, total_bytes, with_answers, write_blocks,
)
from policyflow.llm.words import distinct, hash_strings, mix, split_words
from policyflow.session import materialize

END = np.uint64(0x5851F42D4C957F2D)
CELLS_PER_BIT = 4
ONE = np.uint64(1)


def token_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the n-grams that end at each token, one row per length, and the texts' offsets.

    Single tokens have odd keys, longer n-grams even ones.
    """
    words = split_words(texts, lower=True)
    tokens, offsets = words.with_end(hash_strings(words.dictionary), END)
    grams, before = [tokens | ONE], END | ONE
    for length in range(2, order + 1):
        history = np.empty_like(tokens)
        history[1:] = grams[-1][:-1]
        history[offsets[:-1]] = before
        grams.append(mix(history * np.uint64(2 * length + 1) + tokens) & ~ONE)
        before = mix(np.array([before], np.uint64) * np.uint64(2 * length + 1) + END)[0] & ~ONE
    return np.array(grams), offsets


def estimates(counts: np.ndarray, offsets: np.ndarray, n_texts: float, n_tokens: float,
              n_words: float) -> tuple[np.ndarray, np.ndarray]:
    """Uniform and maximum-likelihood estimates of each token, and the bucket of its longest context."""
    rows = [np.full(counts.shape[1], 1.0 / (n_words + 1)), counts[0] / max(n_tokens, 1.0)]
    context = np.full(counts.shape[1], n_tokens)
    for length in range(1, len(counts)):
        context = np.empty(counts.shape[1])
        context[1:] = counts[length - 1][:-1]
        context[offsets[:-1]] = n_texts
        rows.append(counts[length] / np.maximum(context, 1.0))
    return np.array(rows), np.floor(np.log2(context + 1)).astype(np.int64)


def learn_weights(cells: list[tuple[int, list[int], int]], parts: int, rounds: int = 60) -> np.ndarray:
    """Mixture weights per bucket by expectation-maximisation on counted estimates.

    ``cells`` holds (bucket, estimates as rounded logarithms with -1 for zero,
    count).  Buckets without events take the weights of the nearest lower one.
    """
    weights = np.full((64, parts), 1.0 / parts)
    filled: set[int] = set()
    for bucket in sorted({b for b, _, _ in cells}):
        levels = np.array([x for b, x, _ in cells if b == bucket], float)
        times = np.array([n for b, _, n in cells if b == bucket], float)
        values = np.where(levels < 0, 0.0, 2.0 ** (-levels / CELLS_PER_BIT))
        current = weights[bucket]
        for _ in range(rounds):
            shares = values * current
            shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1e-300)
            current = (shares * times[:, None]).sum(axis=0) / times.sum()
        # No estimate may lose all weight: later counts can hold what these texts did not.
        weights[bucket] = (current + 1e-6) / (1 + parts * 1e-6)
        filled.add(bucket)
    for bucket in range(1, 64):
        if bucket not in filled and filled and bucket > min(filled):
            weights[bucket] = weights[bucket - 1]
    return weights


def score_texts(documents: DataFrame, training: Column, tuning: Column, order: int = 2) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, train_tokens, base_score, score), one row per input row.

    ``training`` marks rows to count, ``tuning`` those of them on which the
    weights are learned (null: no).  ``base_score`` is the log10 probability
    under single-token counts smoothed by 0.1, ``score`` that of the
    interpolated model.  A null or empty text holds just the end token.
    Repeated rows count as often as they occur; an empty table gives no rows.
    Without any training row every token has the same estimate.
    """
    role = F.when(F.coalesce(training, F.lit(False)), F.when(F.coalesce(tuning, F.lit(False)), 1).otherwise(2)).otherwise(0)
    blocks = write_blocks(documents.select("doc_id", "text", role.cast("int").alias("role")), "text")
    shards = shard_count(documents.sparkSession, total_bytes(blocks) * order // 8)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, payload in zip(batch["block"].to_pylist(), batch["payload"]):
                rows = read_block(payload)
                grams, offsets = token_ngrams(rows["text"], order)
                owner = np.tile(np.repeat(rows["role"].to_numpy(), np.diff(offsets)), order)
                keys, at = distinct(grams.ravel())
                yield from questions(block, keys, shards, fit=np.bincount(at[owner == 2], minlength=len(keys)),
                                     tune=np.bincount(at[owner == 1], minlength=len(keys)))

    def total(keys: np.ndarray, sent: dict[str, np.ndarray]) -> dict:
        encoded = pa.array(keys).dictionary_encode()
        at, found = encoded.indices.to_numpy(), encoded.dictionary.to_numpy()
        fit, tune = (np.bincount(at, sent[k].astype(float)).astype(np.uint64) for k in ("fit", "tune"))
        word, end = (found & ONE) == 1, found == END
        sizes = [(word & (fit + tune > 0)).sum(), *(x[y].sum() for y in (word, end) for x in (fit, tune))]
        return {"count": (fit + tune)[at], "fit": fit[at], "totals": [int(x) for x in sizes]}

    asked = blocks.mapInArrow(ask, question_schema("fit", "tune"))
    counts = materialize(answer(asked, total, ["fit", "tune"], ["count", "fit"]), "ngram-counts")
    sizes = counts.agg(*(F.coalesce(F.sum(F.col("totals")[i]), F.lit(0)) for i in range(5))).first()
    n_words, fit_tokens, tune_tokens, fit_texts, tune_texts = sizes
    n_texts, n_tokens = fit_texts + tune_texts, fit_tokens + tune_tokens

    def events(block: int, rows: pa.RecordBatch, given: dict[str, np.ndarray]) -> pa.Table:
        grams, offsets = token_ngrams(rows["text"], order)
        _, at = distinct(grams.ravel())
        values, bucket = estimates(given["fit"][at].reshape(order, -1).astype(float), offsets, fit_texts, fit_tokens, n_words)
        chosen = np.repeat(rows["role"].to_numpy() == 1, np.diff(offsets))
        with np.errstate(divide="ignore"):
            level = np.where(values > 0, np.round(-np.log2(values) * CELLS_PER_BIT), -1)[:, chosen].astype(np.int64)
        code = bucket[chosen]
        for row in level:
            code = code * 512 + row + 1
        cells, times = np.unique(code, return_counts=True)
        return pa.table({"cell": cells, "times": times})

    learned = with_answers(blocks, counts, ["fit"], events, "cell long, times long")
    cells = []
    for row in learned.groupBy("cell").agg(F.sum("times").alias("times")).collect():
        code, levels = row.cell, []
        for _ in range(order + 1):
            code, level = divmod(code, 512)
            levels.insert(0, level - 1)
        cells.append((code, levels, row.times))
    weights = learn_weights(cells, order + 1)

    def score(block: int, rows: pa.RecordBatch, given: dict[str, np.ndarray]) -> pa.Table:
        grams, offsets = token_ngrams(rows["text"], order)
        _, at = distinct(grams.ravel())
        found = given["count"][at].reshape(order, -1).astype(float)
        values, bucket = estimates(found, offsets, n_texts, n_tokens, n_words)
        mixed = np.log10((weights[bucket].T * values).sum(axis=0))
        base = np.log10((found[0] + 0.1) / (n_tokens + 0.1 * (n_words + 1)))
        sums = lambda x: np.add.reduceat(x, offsets[:-1])
        return pa.table({
            "doc_id": rows["doc_id"], "n_tokens": np.diff(offsets), "n_known": sums((found[0] > 0).astype(np.int64)),
            "train_tokens": np.full(rows.num_rows, n_tokens), "base_score": sums(base), "score": sums(mixed),
        })

    return with_answers(blocks, counts, ["count"], score,
                        "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
