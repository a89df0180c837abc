"""Hard negatives against all products computed one by one."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from policyflow.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute(rows, scale=256):
    usable = {}
    for vec_id, vector, label, _ in rows:
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = [math.floor(scale * float(np.float32(x))) for x in vector]
        usable[vec_id] = min(usable.get(vec_id, (label, whole)), (label, whole))
    result = []
    for anchor in (i for i in usable if i % 10 == 0):
        label, vector = usable[anchor]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other == label) for i, (other, v) in usable.items() if i != anchor)
        for s, positive, _ in [x for x in scored if x[2]][:5]:
            fitting = [x for x in scored if not x[2] and 80 * -s <= 100 * -x[0] <= 100 * -s][:5]
            result += [(anchor, positive, n, i, -s, -t) for n, (t, i, _) in enumerate(fitting, 1)]
    return sorted(result)


def made_up(count, spread, seed):
    """Vectors around a few centres, of different lengths, with repeated and unusable rows."""
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 0.4) for _ in range(8)] for _ in range(5)]
    rows = []
    for i in range(count):
        long = draw.choice([0.3, 1, 1, 2])
        rows.append((i, [long * (x + draw.gauss(0, spread)) for x in draw.choice(centres)], draw.randrange(4), "x"))
    rows += [(count + i, rows[0][1], i % 3, "x") for i in range(60)]
    odd = [None, [math.nan] * 8, [1.0] * 7 + [None], [math.inf] + [1.0] * 7]
    return rows + rows[:5] + [(5000 + i * 10, v, 1, "x") for i, v in enumerate(odd)] + [
        (6000, [0.0] * 8, 1, "x"), (6001, [1.0] * 8, None, "x"), (None, [1.0] * 8, 1, "x")]


@pytest.mark.parametrize("spread", [0.02, 0.5])
def test_equals_brute_force_over_several_blocks(spark, monkeypatch, spread):
    monkeypatch.setattr(mining, "BLOCK_ROWS", 150)
    rows = made_up(400, spread, 3)
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == brute(rows)


def test_pruning_leaves_out_rows_that_cannot_reach_the_floor():
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(20, 16))
    centres *= 400 / np.linalg.norm(centres, axis=1)[:, None]
    vectors = np.floor(np.repeat(centres, 50, axis=0) + draw.normal(size=(1000, 16)))
    lengths = np.linalg.norm(vectors, axis=1)
    bucket = mining.Bucket(vectors, lengths, np.arange(1000), np.zeros(1000, int))
    scores = vectors @ vectors[0]
    floor = float(np.sort(scores)[-5])
    kept = bucket.candidates(vectors[0], lengths[0], floor)
    assert set(np.flatnonzero(scores >= floor)) <= set(kept.tolist())
    assert len(kept) < 500
    assert bucket.candidates(vectors[0], lengths[0], lengths.max() * lengths[0] * 1.01) is None


def test_very_large_components_stay_exact(spark):
    rows = [(0, [3e9, 1.0], 1, "x"), (1, [3e7, 2.0], 1, "x"), (2, [3e7, 1.0], 2, "x"), (3, [3e30, 1.0], 3, "x")]
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0, scale=1)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 90_000_000_000_000_002, 90_000_000_000_000_001)]


def test_no_usable_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mining.hard_negatives(empty, F.lit(True)).collect() == []
    assert mining.hard_negatives(spark.createDataFrame([(1, None, 1, "x")], SCHEMA), F.lit(True)).collect() == []
