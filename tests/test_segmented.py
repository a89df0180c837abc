"""Neighbours and running values across range partitions equal plain windows.

The rows are made up: a few keys, one of them holding most rows, spread over
many small partitions so that keys cross partition edges.
"""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from policyflow.operators.segmented import running_count, running_last_marked, with_neighbours


def make_rows(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 40)}"
        rows.append((i, key, rnd.choice([None, rnd.randint(0, 500)]), rnd.random() < 0.3, f"v{i}"))
    return spark.createDataFrame(rows, "row_id long, k string, t int, flag boolean, v string")


def test_neighbours_match_windows(spark):
    df = make_rows(spark)
    got = with_neighbours(df, ["k"], ["t", "row_id"], ["v"], partitions=17)
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_last(), "row_id")
    want = df.select("row_id", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n"))
    assert sorted(got.select("row_id", "prev_v", "next_v").collect()) == sorted(want.collect())


def test_running_last_marked_matches_window(spark):
    df = make_rows(spark)
    ranged = with_neighbours(df, ["k"], ["t", "row_id"], ["v"], partitions=23)
    got = running_last_marked(ranged, ["k"], ["t", "row_id"], F.col("flag"), F.col("v"), "last_v")
    w = (
        Window.partitionBy("k")
        .orderBy(F.col("t").asc_nulls_last(), "row_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    want = df.select("row_id", F.last(F.when(F.col("flag"), F.col("v")), ignorenulls=True).over(w).alias("x"))
    assert sorted(got.select("row_id", "last_v").collect()) == sorted(want.collect())


def test_running_count_matches_window(spark):
    df = make_rows(spark)
    ranged = with_neighbours(df, ["k"], ["t", "row_id"], ["v"], partitions=23)
    got = running_count(ranged, ["k"], ["t", "row_id"], F.col("flag"), "n")
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_last(), "row_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("row_id", F.count(F.when(F.col("flag"), F.lit(1))).over(w).alias("n"))
    assert sorted(got.select("row_id", "n").collect()) == sorted(want.collect())
