"""Judge the quality of texts by how well a model of trusted text predicts them.

The model is an interpolated Kneser-Ney model of word pairs with the three
discounts of its modified form.  The logarithm of a pair's probability is a sum
of a part for each word, which holds for pairs never seen, and a correction for
pairs that were seen.  Word parts are few and go to every task.  Seen pairs are
split over shards; documents send their pairs there, the shards join them with
the model's and return sums per document.  A Bloom filter of the seen pairs
keeps most others from being sent.

A text is rejected if its perplexity lies above a high quantile of what trusted
texts of its language have that the model was not trained on.

A few toxic words in ordinary prose barely move the perplexity.  So a second
model learns from toxic texts how likely each word is to continue one, and a
text's toxicity is the largest log ratio of that chance to the trusted model's
among its words.  It has a limit per language of the same kind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow.llm.bloom import BloomFilter
from policyflow.llm.row_blocks import pack_numbers, pack_sorted, unpack_numbers, unpack_sorted
from policyflow.llm.words import distinct, hash_strings, mix, slices, split_words
from policyflow.session import materialize
from policyflow.shipping import ship_package

END = np.uint64(0x5851F42D4C957F2D)
SLICE_BYTES = 6 << 20
# Text whose pairs one shard joins with the model's.
SHARD_BYTES = 64 << 20


def word_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each token and of the one before it, and the texts' offsets; texts begin after and close with an end token."""
    words = split_words(texts, lower=True)
    tokens, offsets = words.with_end(hash_strings(words.dictionary), END)
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[offsets[:-1]] = END
    return before, tokens, offsets


def pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _discounts(counts: DataFrame, column: str) -> list[float]:
    """Discounts for counts of one, two and more, from how many counts are one to four."""
    n = [x or 0 for x in counts.agg(*(F.count_if(F.col(column) == i) for i in range(1, 5))).first()]
    if not all(n):
        return [0.5, 0.75, 0.9]
    share = n[0] / (n[0] + 2 * n[1])
    return [min(max(i + 1 - (i + 2) * share * n[i + 1] / n[i], 0.05), i + 0.95) for i in range(3)]


def _discount(count: Column, by: list[float]) -> Column:
    return F.when(count == 1, by[0]).when(count == 2, by[1]).otherwise(by[2])


def _count_pairs(texts: DataFrame, label: str) -> DataFrame:
    """How often each pair of words stands in the column ``text``: (key, before, word, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                before, tokens, _ = word_pairs(part["text"])
                keys, at = distinct(pair_keys(before, tokens))
                lead = np.empty(len(keys), np.int64)
                lead[at] = np.arange(len(at))
                yield pa.RecordBatch.from_pydict({
                    "key": keys.view(np.int64), "before": before[lead].view(np.int64), "word": tokens[lead].view(np.int64),
                    "n": np.bincount(at, minlength=len(keys))})

    return materialize(texts.select("text").mapInArrow(count, "key long, before long, word long, n long")
                       .groupBy("key", "before", "word").agg(F.sum("n").alias("n")), label)


def _word_shares(pairs: DataFrame) -> tuple[DataFrame, float, int]:
    """Discounted chance of each word to continue a text whatever stands before it, (word, share), what is left for all words, and their number.

    A share follows the number of different words before a word.
    """
    types = pairs.groupBy("word").agg(F.count("*").alias("types"))
    by = _discounts(types, "types")
    n_words, n_types, held = types.agg(F.count("*"), F.sum("types"), F.sum(_discount(F.col("types"), by))).first()
    share = (F.col("types") - _discount(F.col("types"), by)) / (n_types or 1)
    return types.select("word", share.alias("share")), (held or 0) / (n_types or 1), n_words


def train_pair_model(texts: DataFrame) -> tuple[DataFrame, DataFrame, float, float]:
    """Model of the column ``text``: (word, value, share), (key, value) of seen pairs, the value of unknown words, and what the shares leave."""
    pairs = _count_pairs(texts, "trusted-pairs")
    by = _discounts(pairs, "n")
    contexts = pairs.groupBy(F.col("before").alias("word")).agg(
        F.sum("n").alias("total"), F.sum(_discount(F.col("n"), by)).alias("held"))
    shares, left, n_words = _word_shares(pairs)
    if not n_words:
        return pairs.selectExpr("word", "0D AS value", "0D AS share"), pairs.selectExpr("key", "0D AS value"), 0.0, 0.0
    unknown = left / (n_words + 1)
    single = F.col("share") + unknown
    words = materialize(shares.join(contexts, "word").select("word", "share", single.alias("single"), (F.col("held") / F.col("total")).alias("back"), "total"),
                        "trusted-words")
    after = words.select("word", "single")
    ahead = words.select(F.col("word").alias("before"), "back", "total")
    seen = (F.col("n") - _discount(F.col("n"), by)) / F.col("total") / (F.col("back") * F.col("single"))
    return (words.select("word", F.log(F.col("single") * F.col("back")).alias("value"), "share"),
            pairs.join(after, "word").join(ahead, "before").select("key", F.log1p(seen).alias("value")), float(np.log(unknown)), left)


def _with_toxicity(words: DataFrame, left: float, texts: DataFrame) -> tuple[DataFrame, float]:
    """Add ``toxicity`` to the words of the trusted model, and the words that only toxic texts hold; also that of unknown words.

    Both models spread what their shares leave over the words of both, so that
    the size of a model's own vocabulary does not count.  Without toxic or
    trusted texts the toxicity is zero for all words.
    """
    toxic, toxic_left, n_toxic = _word_shares(_count_pairs(texts, "toxic-pairs"))
    if not n_toxic or not left:
        return words.select("word", "value", F.lit(0.0).alias("toxicity")), 0.0
    both = materialize(words.join(toxic.withColumnRenamed("share", "toxic_share"), "word", "full"), "rated-words")
    n_words = both.count() + 1
    chance = lambda share, left: F.coalesce(share, F.lit(0.0)) + left / n_words
    toxicity = F.log(chance("toxic_share", toxic_left) / chance("share", left))
    value = F.coalesce("value", F.lit(float("nan")))
    return both.select("word", value.alias("value"), toxicity.alias("toxicity")), float(np.log(toxic_left / left))


def judge_quality(documents: DataFrame, trusted: DataFrame, toxic: DataFrame, model_texts: int = 6000, quantile: float = 0.995,
                  toxic_quantile: float = 0.99) -> DataFrame:
    """Return (doc_id, lang, n_tokens, perplexity, threshold, toxicity, toxicity_limit, keep), one row per input row.

    ``trusted`` lists the ``doc_id`` of trusted documents, ``toxic`` that of toxic
    ones.  Each model learns from at most about ``model_texts`` of them, chosen by
    a hash; the other trusted ones set the limits of their language: ``quantile``
    of their perplexities and ``toxic_quantile`` of their toxicities.  A language
    without such texts takes the limits of all.  Texts above a limit and texts
    without words are not kept.  Without trusted texts every other text is kept,
    and without toxic ones only the perplexity counts.  Equal figures get equal
    verdicts.
    """
    spark = documents.sparkSession
    ship_package(spark)
    trusted, toxic = (ids.select("doc_id").where("doc_id is not null").distinct() for ids in (trusted, toxic))
    place = F.pmod(F.xxhash64("doc_id", F.lit("quality model")), F.lit(1_000_000))
    chosen = place < int(min(0.8, model_texts / max(1, trusted.count())) * 1_000_000)
    toxic = toxic.where(place < int(min(1.0, model_texts / max(1, toxic.count())) * 1_000_000))
    words, pairs, unknown, left = train_pair_model(documents.join(F.broadcast(trusted.where(chosen)), "doc_id").select("text"))
    words, unknown_toxicity = _with_toxicity(words, left, documents.join(F.broadcast(toxic), "doc_id").select("text"))
    table = words.toArrow().sort_by("word")
    pairs = materialize(pairs, "pair-model")
    # The model's texts are a bounded sample, and so are its words and pairs.
    seen = BloomFilter.build(pairs.select("key").toArrow()["key"].to_numpy())
    shared = spark.sparkContext.broadcast((*(table[c].to_numpy() for c in ("word", "value", "toxicity")), seen))
    text_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-text_bytes // SHARD_BYTES))
    ask_schema = "shard int, slice long, keys binary, times binary, texts binary, rows binary"

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per shard the slice's distinct pairs of known words and the texts that hold them; the slice's own figures go along once."""
        known, values, toxicities, seen = shared.value
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                before, tokens, offsets = word_pairs(part["text"])
                value, hit, toxicity = np.full(len(tokens), unknown), np.zeros(len(tokens), bool), np.full(len(tokens), unknown_toxicity)
                if len(known):
                    found, at = distinct(tokens)
                    place = np.minimum(np.searchsorted(known, found.view(np.int64)), len(known) - 1)
                    same = known[place] == found.view(np.int64)
                    toxicity = np.where(same, toxicities[place], unknown_toxicity)[at]
                    same &= ~np.isnan(values[place])
                    value, hit = np.where(same, values[place], unknown)[at], same[at]
                base = np.add.reduceat(value, offsets[:-1])
                both = hit.copy()
                both[1:] &= hit[:-1]
                both[offsets[:-1]] = hit[offsets[:-1]]
                keys = pair_keys(before[both], tokens[both])
                maybe = seen.passes(keys)
                keys, text = keys[maybe], np.repeat(np.arange(part.num_rows), np.diff(offsets))[both][maybe]
                order = np.argsort(keys)
                keys, text = keys[order], text[order]
                lead = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
                own = pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "lang": part["lang"], "n_tokens": np.diff(offsets), "base": base,
                                                  "toxicity": np.maximum.reduceat(toxicity, offsets[:-1])})
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, own.schema) as writer:
                    writer.write_batch(own)
                shard = (keys[lead] >> np.uint64(33)) * np.uint64(shards) >> np.uint64(31)
                edges = np.searchsorted(shard, np.arange(shards + 1, dtype=np.uint64))
                ends = np.append(lead, len(keys))
                home = number % shards
                rows = [(s, a, b) for s, (a, b) in enumerate(zip(edges.tolist(), edges[1:].tolist())) if b > a or s == home]
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([s for s, _, _ in rows], pa.int32()), "slice": pa.array([number] * len(rows), pa.int64()),
                    "keys": pa.array([pack_sorted(keys[lead[a:b]]) for _, a, b in rows], pa.binary()),
                    "times": pa.array([pack_numbers(np.diff(ends[a : b + 1])) for _, a, b in rows], pa.binary()),
                    "texts": pa.array([pack_numbers(text[ends[a] : ends[b]]) for _, a, b in rows], pa.binary()),
                    "rows": pa.array([sink.getvalue().to_pybytes() if s == home else None for s, _, _ in rows], pa.binary()),
                })
                number += 1

    def join(left: pa.Table, right: pa.Table) -> pa.Table:
        """Sum up, for each text of each slice, the corrections of its pairs that the model has seen."""
        right = right.sort_by("unsigned")
        known, values = right["unsigned"].to_numpy(), right["value"].to_numpy()
        sums = []
        for keys, times, texts in zip(*(left[c].to_pylist() for c in ("keys", "times", "texts"))):
            keys, texts = unpack_sorted(keys), unpack_numbers(texts).astype(np.int64)
            found = np.zeros(len(keys))
            if len(known) and len(keys):
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                found = np.where(known[at] == keys, values[at], 0.0)
            sums.append(np.bincount(texts, np.repeat(found, unpack_numbers(times).astype(np.int64))).astype("<f4").tobytes())
        return pa.table({"slice": left["slice"], "sums": pa.array(sums, pa.binary()), "rows": left["rows"]})

    def join_shard(left: pa.Table, right: pa.Table) -> pa.Table:
        return join(left, right.append_column("unsigned", pa.array(right["key"].to_numpy().view(np.uint64))))

    def add_up(table: pa.Table) -> pa.Table:
        rows = next(pa.ipc.open_stream(x).read_all() for x in table["rows"].to_pylist() if x)
        total = rows["base"].to_numpy().copy()
        for part in table["sums"].to_pylist():
            part = np.frombuffer(part, "<f4")
            total[: len(part)] += part
        return rows.select(["doc_id", "lang", "n_tokens", "toxicity"]).append_column(
            "perplexity", pa.array(np.exp(-total / rows["n_tokens"].to_numpy())))

    asked = documents.select("doc_id", "lang", "text").mapInArrow(ask, ask_schema)
    # The same division of the keys as in ask().
    model = pairs.withColumn("shard", F.shiftright(F.shiftrightunsigned("key", 33) * shards, 31).cast("int"))
    scored = materialize(
        asked.groupBy("shard").cogroup(model.groupBy("shard")).applyInArrow(join_shard, "slice long, sums binary, rows binary")
        .groupBy("slice").applyInArrow(add_up, "doc_id long, lang string, n_tokens long, toxicity double, perplexity double"), "perplexities")
    held_back = scored.join(trusted.where(~chosen), "doc_id", "left_semi").where("n_tokens > 1")
    limits = [F.percentile_approx("perplexity", quantile, 10_000).alias("threshold"),
              F.percentile_approx("toxicity", toxic_quantile, 10_000).alias("toxicity_limit")]
    overall = held_back.agg(*limits).first()
    own = held_back.where("lang is not null").groupBy("lang").agg(*limits)
    threshold, toxicity_limit = (F.coalesce(c, F.lit(overall[c]).cast("double"), F.lit(float("inf"))) for c in ("threshold", "toxicity_limit"))
    # One row per language of the trusted texts.
    return scored.join(F.broadcast(own), "lang", "left").select(
        "doc_id", "lang", "n_tokens", "perplexity", threshold.alias("threshold"), "toxicity", toxicity_limit.alias("toxicity_limit"),
        ((F.col("n_tokens") > 1) & (F.col("perplexity") <= threshold) & (F.col("toxicity") <= toxicity_limit)).alias("keep"))
