"""The similarity join against scores of all pairs."""

from __future__ import annotations

import random

import pytest

from policyflow import queries
from policyflow.operators import similar_names
from policyflow.operators.similar_names import similar_pairs


def typo(draw, name):
    letters = list(name)
    for _ in range(draw.choice([1, 1, 2, 3, len(name) // 12])):
        at = draw.randrange(len(letters) + 1)
        letters[at : at + draw.randrange(2)] = draw.choice(["", "a", "é", "b"])
    return "".join(letters)


def test_tokens_are_not_broadcast(spark, scratch, monkeypatch):
    """Few names have many tokens, so the size of the names must not decide how tokens are joined."""
    plans = []
    monkeypatch.setattr(similar_names, "materialize", lambda df, label: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df)
    rows = [(1, "north", "jayazbhandarkar"), (2, "north", "jayabhandarkar")]
    spark.createDataFrame(rows, "id long, scope string, name string").write.parquet(f"{scratch}/names")
    pairs = similar_pairs(spark.read.parquet(f"{scratch}/names")).collect()
    assert [tuple(r) for r in pairs] == [(2, 1, 97)]
    assert plans and "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]
