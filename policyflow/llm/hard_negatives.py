"""Mine hard negatives: rows of another label that score almost as high as an anchor's true matches.

Scores are inner products of vectors turned into whole numbers, so they are exact
and ties are real.  The search prunes by single coordinates.  Rows lie in buckets
of similar length, each with its coordinates as sorted lists.  A row can only
reach a wanted score if every one of its coordinates lies in a range that follows
from the anchor's coordinate and that score; the ranges of the anchor's largest
coordinates are cut from the sorted lists and intersected, and what is left is
scored in full.

Anchors meet all rows in blocks of bounded size, first those of their own label,
then the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyflow.operators.segmented import PART, range_partition
from policyflow.session import materialize
from policyflow.shipping import ship_package

BLOCK_ROWS = 20_000
BUCKET_ROWS = 2_048
FOCUS = 4
# Products up to this size are exact in floating point.
EXACT = float(1 << 53)
LONG = (1 << 63) - 1


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([chunk.flatten() for chunk in column.chunks])
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Bucket:
    """Rows of similar length with a sorted list of each coordinate of their directions."""

    def __init__(self, vectors: np.ndarray, lengths: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.vectors, self.ids, self.labels = vectors, ids, labels
        self.longest = float(lengths.max())
        self.directions = vectors / np.where(lengths > 0, lengths, 1)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def sorted_list(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        if coordinate not in self.lists:
            values = self.directions[:, coordinate]
            order = np.argsort(values, kind="stable")
            self.lists[coordinate] = values[order], order
        return self.lists[coordinate]

    def candidates(self, anchor: np.ndarray, length: float, floor: float) -> np.ndarray | slice | None:
        """Rows whose product with ``anchor`` may reach ``floor``; a slice if none can be left out."""
        reach = length * self.longest
        if floor <= 0:
            return slice(None)
        if floor > reach * (1 + 1e-9):
            return None
        # A row within this angle of the anchor may reach the floor; one at a larger angle can't.
        widest = np.arccos(min(1.0, floor / reach)) + 1e-7
        found, best = [], len(self.ids)
        for coordinate in np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]:
            angle = np.arccos(np.clip(anchor[coordinate] / length, -1, 1))
            low, high = np.cos(min(np.pi, angle + widest)) - 1e-9, np.cos(max(0.0, angle - widest)) + 1e-9
            values, order = self.sorted_list(int(coordinate))
            first, last = np.searchsorted(values, low), np.searchsorted(values, high, "right")
            if last - first < len(self.ids):
                found.append((last - first, coordinate, low, high, order[first:last]))
        if not found:
            return slice(None)
        found.sort(key=lambda f: f[0])
        best = found[0][4]
        for _, coordinate, low, high, _ in found[1:]:
            values = self.directions[best, coordinate]
            best = best[(values >= low) & (values <= high)]
        return best

    def scores(self, rows: np.ndarray | slice, anchor: np.ndarray, length: float) -> np.ndarray:
        """Exact products; those beyond the range of a long become its ends."""
        if length * self.longest < EXACT:
            return (self.vectors[rows] @ anchor).astype(np.int64)
        whole = [int(x) for x in anchor]
        exact = (sum(int(x) * y for x, y in zip(row, whole)) for row in self.vectors[rows])
        return np.array([min(max(x, -LONG), LONG) for x in exact], np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties by smaller id."""
    if len(scores) > k:
        near = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[near], ids[near]
    top = np.lexsort((ids, -scores))[:k]
    return scores[top], ids[top]


def _search(rows: pa.Table, anchors: pa.Table, same_label: bool, k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(anchor, ceiling, scores, ids): per anchor and ceiling, the best ``k`` of these rows between floor and ceiling.

    Buckets are visited from the longest rows down, so that floors rise early.
    """
    vectors, lengths = _matrix(rows["vector"]), rows["length"].to_numpy()
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    order = np.lexsort((ids, -lengths))
    buckets = [Bucket(vectors[at], lengths[at], ids[at], labels[at])
               for at in (order[i : i + BUCKET_ROWS] for i in range(0, len(order), BUCKET_ROWS))]
    columns = [anchors[c].to_pylist() for c in ("vec_id", "label", "length", "floors", "ceilings")]
    for anchor, own, label, length, floors, ceilings in zip(_matrix(anchors["vector"]), *columns):
        held = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in ceilings]
        floors = list(floors)
        for bucket in buckets:
            at = bucket.candidates(anchor, length, float(min(floors)))
            if at is None:
                break
            fits = (bucket.labels[at] == label) & (bucket.ids[at] != own) if same_label else bucket.labels[at] != label
            scores, found = bucket.scores(at, anchor, length)[fits], bucket.ids[at][fits]
            for i, ceiling in enumerate(ceilings):
                inside = (scores >= floors[i]) & (scores <= ceiling)
                if inside.any():
                    held[i] = _best(np.concatenate([held[i][0], scores[inside]]), np.concatenate([held[i][1], found[inside]]), k)
                    if len(held[i][0]) == k:
                        floors[i] = int(held[i][0][-1])
        for ceiling, (scores, found) in zip(ceilings, held):
            yield own, ceiling, scores, found


def _visitor(same_label: bool, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def visit(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [x for x in _search(rows, anchors, same_label, k) if len(x[2])] if anchors.num_rows and rows.num_rows else []
        sizes = [len(scores) for _, _, scores, _ in found]
        joined = lambda arrays: pa.array(np.concatenate([np.empty(0, np.int64), *arrays]), pa.int64())
        return pa.table({"anchor_id": pa.array(np.repeat([f[0] for f in found], sizes).astype(np.int64)),
                         "ceiling": pa.array(np.repeat([f[1] for f in found], sizes).astype(np.int64)),
                         "found_id": joined(f[3] for f in found), "score": joined(f[2] for f in found)})

    return visit


def _best_rows(anchors: DataFrame, blocks: DataFrame, parts: int, sides: int, same_label: bool, k: int) -> DataFrame:
    """Let every anchor meet every block; keep the ``k`` best rows per (anchor, ceiling), numbered from 1.

    ``anchors`` carry ``floors`` and ``ceilings`` of the scores wanted.  A pair of an anchor
    and a block is left out if the block's longest row can't reach the lowest floor.
    """
    longest = F.broadcast(blocks.groupBy(F.col(PART).alias("block")).agg(F.max("length").alias("longest")))
    reach = F.col("length") * F.col("longest") * (1 + 1e-9)
    asking = anchors.select(
        *[F.col(c).alias(c) for c in anchors.columns], F.pmod(F.xxhash64("vec_id"), F.lit(sides)).cast("int").alias("side"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("block"),
    ).join(longest, "block").where(reach >= F.array_min("floors").cast("double"))
    held = blocks.withColumnRenamed(PART, "block").withColumn("side", F.explode(F.sequence(F.lit(0), F.lit(sides - 1))))
    found = asking.groupBy("block", "side").cogroup(held.groupBy("block", "side")).applyInArrow(
        _visitor(same_label, k), "anchor_id long, ceiling long, found_id long, score long")
    order = Window.partitionBy("anchor_id", "ceiling").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   share: int = 80, scale: int = 256) -> DataFrame:
    """Return (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Components are multiplied by
    ``scale`` and rounded down.  An anchor's positives are the ``positives`` other rows
    of its label with the highest product; for each, the ``negatives`` highest rows
    of other labels are returned that score at most as high as the positive and at
    least ``share`` hundredths of it.  Ties go to the smaller id.  All rows are
    searched; nothing is approximated.

    Rows without an id, a label or a vector, with a null or non-finite component,
    or of another length than most, take no part.  Of rows that share an id the one
    smallest by label and vector counts.  Other columns are ignored.  Positives that score
    below zero have no negatives, and an empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    out = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False))
    whole = F.transform(F.col("embedding"), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
                         & F.forall("embedding", finite)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks")).alias("row"))
    rows = rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = materialize(rows.withColumn("length", F.sqrt(squares)), "whole-vectors")
    widths = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asking"))
    width = widths.orderBy(F.desc("n"), "width").first()
    if width is None:
        return spark.createDataFrame([], out)
    rows = rows.where(F.size("vector") == width["width"])
    parts = -(-width["n"] // BLOCK_ROWS)
    blocks = range_partition(rows, [], ["length", "vec_id"], parts)
    sides = max(1, -(-width["asking"] // BLOCK_ROWS))

    anchors = blocks.where("asks").select("vec_id", "label", "vector", "length")
    anywhere = {"floors": F.array(F.lit(-LONG)), "ceilings": F.array(F.lit(LONG))}
    best = materialize(_best_rows(anchors.withColumns(anywhere), blocks, parts, sides, True, positives), "positives")

    # A negative scores at least the floor, the smallest whole number that is ``share`` hundredths of the positive.
    ranges = best.where("score >= 0").select("anchor_id", F.col("score").alias("ceiling"), F.ceil(
        F.col("score").cast("decimal(20,0)") * share / 100).cast("long").alias("floor")).distinct()
    ranges = ranges.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("ceiling", "floor"))).alias("ranges"))
    seeking = anchors.join(ranges, F.col("vec_id") == F.col("anchor_id")).select(
        *anchors.columns, F.col("ranges.floor").alias("floors"), F.col("ranges.ceiling").alias("ceilings"))
    others = _best_rows(seeking, blocks, parts, sides, False, negatives)
    matches = best.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("ceiling"))
    return matches.join(others, ["anchor_id", "ceiling"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"),
        F.col("ceiling").alias("positive_score"), F.col("score").alias("negative_score"))
