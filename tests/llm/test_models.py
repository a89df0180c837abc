"""Language, quality, licence and benchmark operators against plain versions of their definitions, on made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from policyflow.llm.decontamination import mark_benchmark_items
from policyflow.llm.language_id import ORDER, CharacterModel, letter_grams
from policyflow.llm.license_rules import RULES, SENTENCES, recognize_licenses
from policyflow.llm.quality_model import judge_quality

SCHEMA = "doc_id long, text string, lang string"


def plain_character_chances(counts: Counter):
    """Interpolated Kneser-Ney over character five-grams, by dictionaries."""
    times = {ORDER: counts}
    for length in range(ORDER - 1, 0, -1):
        times[length] = Counter(gram[1:] for gram in {g[-length - 1:] for g in counts})
    letters = len({gram[-1] for gram in counts}) + 1
    discount, total, types = {}, {}, {}
    for length, own in times.items():
        once, twice = (sum(n == k for n in own.values()) for k in (1, 2))
        discount[length] = once / (once + 2 * twice) if once else 0.5
        total[length], types[length] = Counter(), Counter()
        for gram, n in own.items():
            total[length][gram[:-1]] += n
            types[length][gram[:-1]] += 1

    def chance(gram: tuple) -> float:
        length = len(gram)
        if not length:
            return 1 / letters
        context = gram[:-1]
        if context not in total[length]:
            return chance(gram[1:])
        back = discount[length] * types[length][context] / total[length][context]
        return max(times[length][gram] - discount[length], 0) / total[length][context] + back * chance(gram[1:])

    return chance


def test_character_model_follows_its_definition():
    rng = random.Random(2)
    grams, _ = letter_grams(pa.array(["".join(rng.choices("abcde", k=rng.randint(1, 9))) for _ in range(300)]))
    counts = Counter(map(tuple, grams.T.tolist()))
    rows = np.array(sorted(counts), np.int32).T
    model = CharacterModel.train(rows, np.array([counts[tuple(g)] for g in rows.T.tolist()]))
    asked, _ = letter_grams(pa.array(["".join(rng.choices("abcdefg", k=rng.randint(1, 9))) for _ in range(300)]))
    chance = plain_character_chances(counts)
    assert model.log_chances(asked) == pytest.approx([math.log(chance(tuple(g))) for g in asked.T.tolist()])


def discounts(counts) -> list[float]:
    n = [sum(c == k for c in counts) for k in range(1, 5)]
    if not all(n):
        return [0.5, 0.75, 0.9]
    share = n[0] / (n[0] + 2 * n[1])
    return [min(max(i + 1 - (i + 2) * share * n[i + 1] / n[i], 0.05), i + 0.95) for i in range(3)]


def tokens(text: str | None) -> list:
    return [None, *re.findall("[^\x20\x09-\x0d]+", (text or "").lower()), None]


def pair_counts(texts) -> Counter:
    return Counter(pair for text in texts for pair in zip(tokens(text), tokens(text)[1:]))


def word_shares(pairs: Counter) -> tuple[dict, float]:
    types = Counter(word for _, word in pairs)
    by = discounts(types.values())
    return {w: (n - by[min(n, 3) - 1]) / len(pairs) for w, n in types.items()}, sum(by[min(n, 3) - 1] for n in types.values()) / len(pairs)


def test_perplexity_and_toxicity_follow_their_definitions(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(rng.choices(words, weights=range(1, 41), k=rng.randint(1, 60))) + " odd" * (i % 7 == 0), "xx") for i in range(200)]
    rows += [(200 + i, " ".join([*rng.choices(words, k=20), "grux"]), "xx") for i in range(20)] + [(300, "", "xx"), (301, None, None), (302, "never seen", "yy")]
    texts = spark.createDataFrame(rows, SCHEMA)
    place = F.pmod(F.xxhash64("doc_id", F.lit("quality model")), F.lit(1_000_000))
    sampled = {r[0] for r in texts.where(place < 800_000).select("doc_id").collect()}
    got = {r.doc_id: r for r in judge_quality(texts, texts.where("doc_id < 150"), texts.where("doc_id between 200 and 219")).collect()}

    pairs = pair_counts(text for i, text, _ in rows if i < 150 and i in sampled)
    toxic_shares, toxic_left = word_shares(pair_counts(text for i, text, _ in rows if 200 <= i < 220))
    shares, left = word_shares(pairs)
    by, total, held = discounts(pairs.values()), Counter(), defaultdict(float)
    for (before, _), n in pairs.items():
        total[before] += n
        held[before] += by[min(n, 3) - 1]
    unknown, union = left / (len(shares) + 1), len(shares.keys() | toxic_shares.keys()) + 1

    def chance(before, word) -> float:
        single = shares.get(word, 0) + unknown
        if before not in total:
            return single
        n = pairs[before, word]
        return (n - by[min(n, 3) - 1] if n else 0) / total[before] + held[before] / total[before] * single

    for i, text, _ in rows:
        own = tokens(text)
        bits = -sum(math.log(chance(*pair)) for pair in zip(own, own[1:])) / (len(own) - 1)
        toxicity = max(math.log((toxic_shares.get(w, 0) + toxic_left / union) / (shares.get(w, 0) + left / union)) for w in own[1:])
        assert (got[i].perplexity, got[i].toxicity) == (pytest.approx(math.exp(bits), rel=1e-4), pytest.approx(toxicity))
        assert got[i].keep == (len(own) > 2 and got[i].perplexity <= got[i].threshold and got[i].toxicity <= got[i].toxicity_limit)
    assert len({r.threshold for r in got.values()}) == 1


def test_licence_sentences_match_a_plain_search_for_their_order(spark):
    rng = random.Random(7)
    names, rows, want = list(SENTENCES), [], {}
    for i in range(400):
        rule = rng.choice(RULES)[1]
        ids = sorted([*rule, *rng.choices(names, k=rng.randint(0, 3))], key=lambda _: rng.random() if i % 2 else 0)
        parts = [x for name in ids for x in (name, None) if x or rng.random() < 0.5]
        text = " ".join((SENTENCES[name].capitalize() if name else "Some licensed words of no meaning") + rng.choice([".", ";\n", "!\n\n"]) for name in parts)
        rows.append((i, text, "xx"))

        def in_order(rule: list[str]) -> bool:
            left = iter(ids)
            return all(name in left for name in rule)

        want[i] = (ids, list(dict.fromkeys(name for name, rule in RULES if in_order(rule))))
    got = recognize_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.sentence_ids, r.licenses) for r in got} == want


def test_benchmark_items_match_a_comparison_with_every_text(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([3, 5, 8, 30, 200])))) for i in range(60)]
    rows = []
    for i in range(120):
        text = rng.choices(words, k=rng.randint(0, 400))
        for _, item in rng.sample(items, 2):
            # Whole items, cut ones and such with a few other words.
            part = [w if rng.random() > 0.03 else "other" for w in item.split()][: rng.choice([None, None, -3, 20])]
            at = rng.randint(0, len(text))
            text[at:at] = part
        rows.append((i, ", ".join(text).upper(), "xx"))
    rows.append((120, None, None))

    def shingles(text: str | None) -> set:
        plain = re.findall(r"\w+", (text or "").lower())
        return {tuple(plain[k : k + 5]) for k in range(len(plain) - 4)}

    want = {}
    for i, text, _ in rows:
        own = shingles(text)
        shared = {j: (len(own & shingles(item)), len(shingles(item))) for j, item in items}
        want[i] = {(j, *n) for j, n in shared.items() if n[1] and n[0] >= 0.8 * n[1]}
    assert sum(map(len, want.values())) > 60
    texts, benchmark = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    for item_bytes in (1 << 20, 5000):
        got = mark_benchmark_items(texts, benchmark, ["doc_id"], item_bytes=item_bytes).collect()
        assert {r.doc_id: {tuple(x) for x in r.benchmark_items} for r in got} == want
