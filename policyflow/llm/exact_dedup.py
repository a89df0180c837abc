"""Find exact copies of texts by sorting whole contents.

Rows are dealt to ranges of their normalised bytes by sampled splitters, and each
range is sorted outside memory, so equal texts become neighbours.  A task then
reads its range once and compares every text with the one before it, in full.
A group of copies may cross any number of ranges: the order within a group
follows the rows' rank, so even a text that a third of all rows hold is spread
evenly.  Groups at the edges of neighbouring ranges are compared and joined
afterwards, from at most two rows a range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow.llm.words import free_memory
from policyflow.session import materialize
from policyflow.shipping import ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Splitters hold this much of a text and its digest, so that samples of very long texts stay small.
SPLITTER_CHARS = 64

_GROUPS = "doc_id long, digest binary, keep_id long, group_size long, kept boolean, part int, edge string, edge_text string"


def _rows_of_run(ids: pa.Array, digest: bytes, part: int, edge: str | None, text: str) -> pa.RecordBatch:
    """All rows of one group within a range; the first row of a group at an edge carries the text."""
    n = len(ids)
    return pa.RecordBatch.from_pydict({
        "doc_id": ids, "digest": pa.array([digest] * n, pa.binary()), "keep_id": pa.array([ids[0].as_py()] * n, pa.int64()),
        "group_size": pa.array([n] * n, pa.int64()), "kept": pa.array([True] + [False] * (n - 1)),
        "part": pa.array([part] * n, pa.int32()), "edge": pa.array([edge] * n, pa.string()),
        "edge_text": pa.array([text if edge else None] + [None] * (n - 1), pa.string())})


def _whole_runs(batch: pa.RecordBatch, starts: np.ndarray, part: int) -> pa.RecordBatch:
    """Rows of groups that begin and end inside ``batch``, which ``starts`` delimits."""
    sizes = np.diff(starts)
    first, last = int(starts[0]), int(starts[-1])
    ids, lead = batch["doc_id"], pa.array(np.repeat(starts[:-1], sizes))
    n = last - first
    return pa.RecordBatch.from_pydict({
        "doc_id": ids.slice(first, n), "digest": batch["digest"].slice(first, n), "keep_id": ids.take(lead),
        "group_size": pa.array(np.repeat(sizes, sizes)), "kept": pa.array(np.isin(np.arange(first, last), starts)),
        "part": pa.array(np.full(n, part, np.int32)), "edge": pa.nulls(n, pa.string()), "edge_text": pa.nulls(n, pa.string())})


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group equal neighbours of one sorted range.

    Of an open group only the ids, one text and one digest are held.  The first
    and the last group of the range are marked ``start`` and ``end``, or ``whole`` if
    there is no other.
    """
    part = TaskContext.get().partitionId()
    ids: list[pa.Array] = []
    text = digest = None
    runs = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch["text"]
        changes = np.flatnonzero(pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)) + 1
        if not ids or texts[0].as_py() != text:
            changes = np.concatenate([[0], changes])
        if not len(changes):
            ids.append(batch["doc_id"])
            continue
        if ids:
            if changes[0]:
                ids.append(batch["doc_id"].slice(0, changes[0]))
            yield _rows_of_run(pa.concat_arrays(ids), digest, part, None if runs else "start", text)
            runs += 1
        if not runs and len(changes) > 1:
            first = slice(int(changes[0]), int(changes[1]))
            yield _rows_of_run(batch["doc_id"][first], batch["digest"][first.start].as_py(), part, "start", texts[first.start].as_py())
            changes, runs = changes[1:], 1
        if len(changes) > 1:
            yield _whole_runs(batch, changes, part)
            runs += len(changes) - 1
        last = int(changes[-1])
        ids, text, digest = [batch["doc_id"].slice(last)], texts[last].as_py(), batch["digest"][last].as_py()
        free_memory()
    if ids:
        yield _rows_of_run(pa.concat_arrays(ids), digest, part, "end" if runs else "whole", text)


def _joined_groups(groups: DataFrame) -> list[tuple]:
    """Facts of the groups that cross ranges: (part, edge, keep_id, group_size, whether the kept row is here).

    Texts are compared in Spark; the driver sees at most two rows a range, without texts.
    """
    spark = groups.sparkSession
    edges = groups.where("edge_text is not null")
    known = edges.select("part", "edge", "keep_id", "group_size").collect()
    left = {r["part"]: r for r in known if r["edge"] != "start"}
    right = {r["part"]: r for r in known if r["edge"] != "end"}
    order = sorted(left)
    if len(order) < 2:
        return []
    pairs = F.broadcast(spark.createDataFrame(list(zip(order, order[1:])), "before int, after int"))
    ends = edges.where("edge <> 'start'").select(F.col("part").alias("before"), F.col("edge_text").alias("end_text"))
    begins = edges.where("edge <> 'end'").select(F.col("part").alias("after"), F.col("edge_text").alias("start_text"))
    same = ends.join(pairs, "before").join(begins, "after").where("end_text = start_text")
    continued = {r["after"] for r in same.select("after").collect()}
    joined: list[tuple] = []
    chain: list = []
    for part in [*order, None]:
        if part in continued:
            chain.append(right[part])
            if right[part]["edge"] == "whole":
                continue
        if len(chain) > 1:
            size = sum(r["group_size"] for r in chain)
            joined += [(r["part"], r["edge"], chain[0]["keep_id"], size, r is chain[0]) for r in chain]
        chain = [left[part]] if part is not None else []
    return joined


def exact_copies(documents: DataFrame, rank: Column | None = None) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256), one row per row of ``documents``.

    Texts are equal when they are identical after A-Z became a-z; null counts as
    empty.  Of each group the row with the smallest ``rank`` stays, by default
    the smallest ``doc_id``; nulls come last.  ``keep_id`` is its id (null if it has
    none).  Rows that tie, also repeated rows, are counted each, and exactly one of
    a group stays.  ``text_sha256`` is the digest of the normalised text in UTF-8.  Other
    columns are ignored, and an empty table gives no rows.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rank = F.col("doc_id") if rank is None else rank
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), rank.alias("rank"),
        F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER).alias("text"),
    ).withColumns({"digest": F.unhex(F.sha2("text", 256)), "head": F.substring("text", 1, SPLITTER_CHARS), "row": F.monotonically_increasing_id()})
    within = [F.col("rank").asc_nulls_last(), F.col("row")]
    ranges = rows.repartitionByRange("head", "digest", *within).sortWithinPartitions("head", "digest", "text", *within)
    groups = materialize(ranges.select("doc_id", "digest", "text").mapInArrow(_compare_neighbours, _GROUPS), "exact-copies")
    schema = "part int, edge string, joined_keep long, joined_size long, leads boolean"
    joined = F.broadcast(spark.createDataFrame(_joined_groups(groups), schema))
    crosses = F.col("joined_size").isNotNull()
    return groups.drop("edge_text").join(joined, ["part", "edge"], "left").select(
        "doc_id",
        F.when(crosses, F.col("joined_keep")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("joined_size", "group_size").alias("group_size"),
        (F.col("kept") & F.coalesce("leads", F.lit(True))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
