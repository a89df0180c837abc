"""Recognise the language of texts with character language models.

One interpolated Kneser-Ney model of character five-grams is trained per
language and kept as sorted arrays of n-gram hashes with their probabilities.
A text gets the language whose model needs the fewest bits per letter, and is
rejected if even that model needs far more than it did on held-back texts of
its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow.llm.schemas import extended
from policyflow.llm.words import distinct, mix, slices, split_words
from policyflow.shipping import ship_package

ORDER = 5
SLICE_BYTES = 4 << 20
SETTLED = 100
UNDETERMINED = "und"
# Share of held-back texts that set the limits; those above may carry a wrong label.
CALIBRATED = 0.98
_LETTERS: list[np.ndarray] = []


def letter_grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Character five-grams of the lower-cased words, and the word each belongs to.

    Only letters count; zero stands for the edge of a run of letters.  Each run
    gives one five-gram per letter and one for its end.
    """
    if not _LETTERS:
        _LETTERS.append(np.array([chr(i).isalpha() for i in range(0x110000)]))
    text = "\n".join(words.to_pylist()).lower() + "\n"
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.cumsum(chars == 10) - (chars == 10)
    chars = np.where(_LETTERS[0][chars], chars, 0).astype(np.int32)
    grams = np.zeros((ORDER, len(chars)), np.int32)
    grams[-1] = chars
    inside = np.ones(len(chars), bool)
    for back in range(1, ORDER):
        inside[back:] &= chars[:-back] > 0
        inside[:back] = False
        grams[-1 - back, back:] = np.where(inside[back:], chars[:-back], 0)
    used = (chars > 0) | (grams[-2] > 0)
    return grams[:, used], owner[used]


def suffix_keys(grams: np.ndarray) -> list[np.ndarray]:
    """Hashes of the last 1, 2, ... characters."""
    keys = [mix(grams[-1].astype(np.uint64) + np.uint64(1))]
    for row in grams[-2::-1]:
        keys.append(mix(keys[-1] * np.uint64(0x9E3779B97F4A7C15) + row.astype(np.uint64)))
    return keys


@dataclass
class CharacterModel:
    """For each length: sorted n-gram hashes with log probabilities, sorted context hashes with log back-off weights."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    floor: float

    @staticmethod
    def train(grams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Interpolated Kneser-Ney: below the longest n-grams, types before an n-gram count, not its tokens."""
        floor = -np.log(len(np.unique(grams[-1])) + 1.0)
        keys, before = suffix_keys(grams), [np.zeros(grams.shape[1], np.uint64), *suffix_keys(grams[:-1])]
        lower_keys, lower = None, None
        model = CharacterModel([], [], floor)
        for length in range(1, ORDER + 1):
            found, first, at = np.unique(keys[length - 1], return_index=True, return_inverse=True)
            if length == ORDER:
                times = np.bincount(at, counts)
            else:
                _, longer = np.unique(keys[length], return_index=True)
                times = np.bincount(at[longer], minlength=len(found)).astype(float)
            once, twice = (times == 1).sum(), (times == 2).sum()
            discount = once / (once + 2 * twice) if once else 0.5
            contexts, of = np.unique(before[length - 1][first], return_inverse=True)
            total, types = np.bincount(of, times), np.bincount(of)
            back = discount * types / total
            under = np.exp(floor) if lower is None else np.exp(lower[np.searchsorted(lower_keys, keys[length - 2][first])])
            chance = np.log(np.maximum(times - discount, 0) / total[of] + back[of] * under)
            model.grams.append((found, chance))
            model.contexts.append((contexts, np.log(back)))
            lower_keys, lower = found, chance
        return model

    def log_chances(self, grams: np.ndarray) -> np.ndarray:
        """Log probability of the last character of each five-gram after the others."""
        keys, before = suffix_keys(grams), [np.zeros(grams.shape[1], np.uint64), *suffix_keys(grams[:-1])]
        chances, open_ = np.zeros(grams.shape[1]), np.arange(grams.shape[1])
        for length in range(ORDER, 0, -1):
            for (known, values), wanted in ((self.grams[length - 1], keys[length - 1]), (self.contexts[length - 1], before[length - 1])):
                at = np.minimum(np.searchsorted(known, wanted[open_]), len(known) - 1)
                hit = known[at] == wanted[open_]
                chances[open_[hit]] += values[at[hit]]
                if known is self.grams[length - 1][0]:
                    open_ = open_[~hit]
        chances[open_] += self.floor
        return chances


def text_bits(texts: pa.Array, models: list[CharacterModel]) -> tuple[np.ndarray, np.ndarray]:
    """Cross-entropy per letter of each text under each model, and the letters counted."""
    words = split_words(texts)
    grams, owner = letter_grams(words.dictionary)
    keys, at = distinct(suffix_keys(grams)[-1])
    lead = np.empty(len(keys), np.int64)
    lead[at] = np.arange(len(at))
    n_words, n_texts = len(words.dictionary), len(texts)
    of = words.owners()
    letters = np.bincount(of, np.bincount(owner, minlength=n_words)[words.codes], n_texts)
    bits = np.zeros((len(models), n_texts))
    for row, model in zip(bits, models):
        word = np.bincount(owner, model.log_chances(grams[:, lead])[at], n_words)
        row[:] = -np.bincount(of, word[words.codes], n_texts) / np.maximum(letters, 1)
    return bits, letters


@dataclass
class LanguageModels:
    languages: list[str]
    models: list[CharacterModel]
    usual: np.ndarray
    excess: np.ndarray

    def surprise(self, bits: np.ndarray, letters: np.ndarray, language: np.ndarray) -> np.ndarray:
        """Bits per letter above what is usual, given more weight up to SETTLED letters."""
        return (bits - self.usual[language]) * np.sqrt(np.minimum(letters, SETTLED))


def train_language_models(documents: DataFrame, learning: Column, letters: int = 3_000_000) -> LanguageModels:
    """Learn from ``text`` and ``lang`` of the rows that ``learning`` marks.

    At most about ``letters`` characters of whole texts are used per language,
    chosen by a hash of ``doc_id``; a fifth of them calibrates the rejection.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.where(F.coalesce(learning, F.lit(False)) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.sum(F.length("text")).alias("n")).collect() if r.n}
    share = F.lit(0.0)
    for language, n in sizes.items():
        share = F.when(F.col("lang") == language, min(1.0, letters / n)).otherwise(share)
    place = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("language sample")), F.lit(1_000_000)) / 1_000_000
    train = rows.where(place < share * 0.8).select("lang", "text")
    check = rows.where(place >= 1 - share * 0.2).select("lang", "text")
    columns = [f"c{i}" for i in range(ORDER)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                for language in pc.unique(part["lang"]).to_pylist():
                    words = split_words(part.filter(pc.equal(part["lang"], language))["text"])
                    grams, owner = letter_grams(words.dictionary)
                    keys, at = distinct(suffix_keys(grams)[-1])
                    lead = np.empty(len(keys), np.int64)
                    lead[at] = np.arange(len(at))
                    times = np.bincount(words.codes, minlength=len(words.dictionary))[owner]
                    data = {"lang": pa.array([language] * len(keys), pa.string())}
                    data |= {c: row[lead] for c, row in zip(columns, grams)}
                    yield pa.RecordBatch.from_pydict(data | {"n": np.bincount(at, times).astype(np.int64)})

    schema = ", ".join(["lang string", *(f"{c} int" for c in columns), "n long"])
    counted = train.mapInArrow(count, schema).groupBy("lang", *columns).agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(pc.unique(counted["lang"]).to_pylist())
    models = []
    for language in languages:
        own = counted.filter(pc.equal(counted["lang"], language)).sort_by([(c, "ascending") for c in columns])
        models.append(CharacterModel.train(np.array([own[c].to_numpy() for c in columns]), own["n"].to_numpy()))
    shared = spark.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                bits, n = text_bits(part["text"], shared.value)
                known = pc.index_in(part["lang"], pa.array(languages, pa.string()))
                at = pc.fill_null(known, -1).to_numpy(zero_copy_only=False)
                fit = (at >= 0) & (n > 0)
                yield pa.RecordBatch.from_pydict({"at": at[fit].astype(np.int32), "bits": bits[at[fit], np.flatnonzero(fit)], "n": n[fit]})

    learned = LanguageModels(languages, models, np.zeros(len(models)), np.full(len(models), np.inf))
    if models:
        seen = check.mapInArrow(measure, "at int, bits double, n double").toPandas()
        for at, own in seen.groupby("at"):
            learned.usual[at] = np.quantile(own.bits, 0.5, weights=np.minimum(own.n, SETTLED), method="inverted_cdf")
        if len(seen):
            # The common limit is the least, for languages with few held-back texts.
            seen["surprise"] = learned.surprise(seen.bits.values, seen.n.values, seen["at"].values)
            learned.excess[:] = max(0.0, np.quantile(seen.surprise, CALIBRATED, method="lower"))
            for at, own in seen.groupby("at"):
                learned.excess[at] = max(learned.excess[at], np.quantile(own.surprise, CALIBRATED, method="lower"))
    return learned


def identify_languages(documents: DataFrame, learned: LanguageModels, keep: list[str], slack: float = 12.0) -> DataFrame:
    """Return the columns ``keep`` of ``documents`` with lang_pred, lang_score and lang_rejected.

    Columns of these names are replaced.  ``lang_pred`` is ``und`` for a text
    without letters, or if nothing was learned; such texts are rejected.  A text
    is also rejected if its bits per letter exceed what is usual for the
    language by more than ``slack`` times the excess that nearly all held-back
    texts of the language stay below.  A few wrong labels do not lift that, and
    ``slack`` leaves room for the rare odd text in a known language.  Short texts
    may exceed it by more.  ``lang_score`` compares the languages, from 0
    to 1.  Equal fits go to the first language by name.
    """
    spark = documents.sparkSession
    ship_package(spark)
    made = ["lang_pred", "lang_score", "lang_rejected"]
    keep = [c for c in keep if c.lower() not in made]
    source = documents.select(*dict.fromkeys([*keep, "text"]))
    shared = spark.sparkContext.broadcast(learned)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        know = shared.value
        names = np.array([*know.languages, UNDETERMINED], object)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                if know.models:
                    bits, n = text_bits(part["text"], know.models)
                    best = bits.argmin(axis=0)
                    least = bits.min(axis=0)
                    score = 1 / np.exp((least - bits) * np.minimum(n, 50)).sum(axis=0)
                    reject = know.surprise(least, n, best) > slack * know.excess[best]
                    blank = n == 0
                else:
                    best, score, reject = np.zeros(part.num_rows, int), np.zeros(part.num_rows), np.ones(part.num_rows, bool)
                    blank = reject
                best[blank] = len(know.languages)
                columns = [part[c] for c in keep] + [pa.array(names[best], pa.string()), pa.array(np.where(blank, 0.0, score)), pa.array(reject | blank)]
                yield pa.RecordBatch.from_arrays(columns, [*keep, *made])

    schema = extended(source.select(*keep), "lang_pred string, lang_score double, lang_rejected boolean")
    return source.mapInArrow(predict, schema)
