"""Exact copies against a grouping in plain Python."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from policyflow.llm.exact_dedup import exact_copies

SCHEMA = "doc_id long, text string, keep_id string"


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def expected(rows, sign):
    """One row per row: the kept id is the group's first by ``sign`` times the id, nulls last."""
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[lowered(text)].append(doc_id)
    result = []
    for text, ids in groups.items():
        ids.sort(key=lambda i: (i is None, 0 if i is None else sign * i))
        digest = hashlib.sha256(text.encode()).hexdigest()
        result += [(i, ids[0], len(ids), n == 0, digest) for n, i in enumerate(ids)]
    return sorted(result, key=str)


# Texts are made up; "the same" is a third of all rows, so its group crosses many ranges.
ROWS = (
    [(i, "The SAME text", "x") for i in range(0, 300, 2)]
    + [(i, f"text {i % 90}", None) for i in range(1, 400, 2)]
    + [(1000 + i, "É" if i % 2 else "é", "x") for i in range(6)]
    + [(2000, None, None), (2001, "", "x"), (None, "", None), (None, "alone", "x"), (2002, " ", "x")]
    + [(2003, "w" * 70 + str(i % 3), "x") for i in range(9)]
    + [(2004, "long " * 400_000, "x"), (2005, "LONG " * 400_000, "x")]
)


@pytest.mark.parametrize("partitions", [1, 40])
@pytest.mark.parametrize("sign", [1, -1])
def test_groups_equal_brute_force(spark, partitions, sign):
    documents = spark.createDataFrame(ROWS, SCHEMA).repartition(7)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = exact_copies(documents, F.col("doc_id") * sign)
        rows = sorted((tuple(r) for r in found.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert rows == expected(ROWS, sign)


def test_empty_table_gives_no_rows(spark):
    assert exact_copies(spark.createDataFrame([], SCHEMA)).collect() == []
