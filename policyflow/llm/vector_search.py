"""Nearest neighbours by inner product through an inverted multi-index.

Each vector is cut in two halves, and each half is assigned to the nearest of
``centroids`` centroids; the pair is the vector's cell.  A query walks the
centroid pairs, with a heap, by the inner product that the better vectors of the
cell may reach, until the cells seen hold enough candidates.  These are ranked
by their exact inner product.  Distance would miss long vectors, which may be
the best matches and yet lie far away.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyflow.llm.schemas import extended
from policyflow.session import materialize
from policyflow.shipping import ship_package

GROUP_ROWS = 20_000
BAND = 16
# So many standard deviations above its centroid's score a cell is rated.
LEAD = 2.0


def usable(vector: Column) -> Column:
    """Whether a vector has a component other than zero and all are finite numbers."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(number(x), F.lit(False))) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return (centers**2).sum(1) - 2 * points @ centers.T + (points**2).sum(1)[:, None]


def train_centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's k-means; starts from rows spread over the sample."""
    centers = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)]
    for _ in range(rounds):
        at = _distances(points, centers).argmin(1)
        sums = np.zeros_like(centers)
        np.add.at(sums, at, points)
        size = np.bincount(at, minlength=len(centers))[:, None]
        centers = np.where(size > 0, sums / np.maximum(size, 1), centers)
    return centers


def spreads(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Standard deviation, along one direction, of the points that belong to each centroid."""
    distances = _distances(points, centers)
    at, size = distances.argmin(1), max(1, points.shape[1])
    squares = np.bincount(at, np.maximum(distances.min(1), 0), len(centers))
    return np.sqrt(squares / np.maximum(np.bincount(at, minlength=len(centers)), 1) / size)


def costs(queries: np.ndarray, centers: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Negative inner product that the better vectors of each centroid may reach with each query."""
    return -(queries @ centers.T + LEAD * np.linalg.norm(queries, axis=1)[:, None] * spread)


def cells_by_cost(first: np.ndarray, second: np.ndarray, filled: np.ndarray, enough: int) -> list[tuple[int, int]]:
    """Centroid pairs by rising summed cost until their cells hold ``enough`` vectors."""
    rows, columns = np.argsort(first), np.argsort(second)
    heap, found, held = [(first[rows[0]] + second[columns[0]], 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        row, column = int(rows[i]), int(columns[j])
        if filled[row, column]:
            found.append((row, column))
            held += filled[row, column]
        if j + 1 < len(columns):
            heapq.heappush(heap, (first[row] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (first[rows[i + 1]] + second[column], i + 1, 0))
    return found


def best_matches(queries: np.ndarray, query_ids: np.ndarray, wanted: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 cells: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of ``vectors`` for each query among the cells it wants.

    Equal vectors are scored once, so their scores are equal to the last bit and
    the smaller ids win.
    """
    order = np.argsort(ids, kind="stable")
    vectors, ids, cells = vectors[order] + 0.0, ids[order], cells[order]
    rows = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.shape[1] * 8))).ravel()
    _, lead, group = np.unique(rows, return_index=True, return_inverse=True)
    members = np.argsort(group, kind="stable")
    begin = np.searchsorted(group[members], np.arange(len(lead) + 1))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for at in range(0, len(queries), 256):
        scores = queries[at : at + 256] @ vectors[lead].T
        scores[~wanted[at : at + 256][:, cells[lead]]] = -np.inf
        for i, row in enumerate(scores, at):
            keep = min(k + 1, len(row))
            edge = np.partition(row, len(row) - keep)[len(row) - keep]
            near = np.flatnonzero((row >= edge - 1e-9) & (row > -np.inf))
            if not len(near):
                continue
            chosen = np.concatenate([members[begin[g] : min(begin[g + 1], begin[g] + k + 1)] for g in near])
            chosen = chosen[ids[chosen] != query_ids[i]]
            exact = (vectors[chosen] * queries[i]).sum(axis=1)
            top = np.lexsort((ids[chosen], -exact))[:k]
            found.append((np.full(len(top), query_ids[i]), ids[chosen][top], exact[top]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 2 + (np.empty(0),)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, centroids: int = 128, candidates: int = 4000,
                    share: float = 0.35, sample: int = 20_000) -> DataFrame:
    """Return (query_id, rank, vec_id, score): each query's ``k`` nearest other rows found.

    ``vectors`` has ``vec_id`` and ``embedding``.  Nearness is the inner product
    in double precision, ties go to the smaller id.  A query looks at cells until
    they hold ``candidates`` vectors or ``share`` of all, whichever is more; the
    defaults find nine of ten true neighbours even among vectors without any
    clusters and of very different lengths, and clustered ones need far less.
    Centroids are fitted on at most ``sample`` vectors; every vector is indexed.
    Rows without an id, vectors that are null, zero or not finite, and vectors of
    another length than most take no part.  Pairs of repeated ids appear once.
    An empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    out = "query_id long, vec_id long, score double"
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    widths = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == widths.width)
    half = widths.width // 2
    points = _matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").toArrow()["embedding"])
    centers = [train_centroids(points[:, :half], centroids), train_centroids(points[:, half:], centroids)]
    spread = [spreads(points[:, :half], centers[0]), spreads(points[:, half:], centers[1])]
    n_second = len(centers[1])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = _matrix(batch["embedding"])
                yield batch.append_column("row", pa.array(_distances(matrix[:, :half], centers[0]).argmin(1), pa.int32())) \
                    .append_column("cell", pa.array(_distances(matrix[:, half:], centers[1]).argmin(1), pa.int32()))

    index = materialize(rows.mapInArrow(assign, extended(rows, "row int, cell int")), "vector-index")
    filled = np.zeros((len(centers[0]), n_second), np.int64)
    asking = 0
    for r in index.groupBy("row", "cell").agg(F.count("*").alias("n"), F.count_if("asks").alias("q")).collect():
        filled[r.row, r.cell] = r.n
        asking += r.q
    enough = max(candidates, int(share * filled.sum()))
    # Cells meet queries in bands of BAND first centroids. Both sides of a crowded band are dealt out, so no task gets more than GROUP_ROWS of either.
    band_rows = np.add.reduceat(filled.sum(1), np.arange(0, len(filled), BAND))
    parts = np.maximum(1, -(-band_rows // GROUP_ROWS)).tolist()
    query_parts = max(1, -(-asking // GROUP_ROWS))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            matrix = _matrix(batch["embedding"])
            first, second = costs(matrix[:, :half], centers[0], spread[0]), costs(matrix[:, half:], centers[1], spread[1])
            at, band, part, wanted = [], [], [], []
            for i in range(len(matrix)):
                cells: dict[int, np.ndarray] = {}
                for r, c in cells_by_cost(first[i], second[i], filled, enough):
                    cells.setdefault(r // BAND, np.zeros(BAND * n_second, bool))[r % BAND * n_second + c] = True
                for b, mask in cells.items():
                    for p in range(parts[b]):
                        at.append(i), band.append(b), part.append(p), wanted.append(np.packbits(mask).tobytes())
            picked = batch.take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_pydict({"query_id": picked["vec_id"], "query": picked["embedding"], "band": pa.array(band, pa.int32()),
                                              "part": pa.array(part, pa.int32()), "wanted": pa.array(wanted, pa.binary())})

    visits = index.where("asks").select("vec_id", "embedding").repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "vec_id"
    ).mapInArrow(visit, "query_id long, query array<double>, band int, part int, wanted binary")
    visits = visits.withColumn("side", F.pmod(F.xxhash64("query_id"), F.lit(query_parts)).cast("int"))
    dealt = F.pmod(F.xxhash64("vec_id"), F.element_at(F.array(*map(F.lit, parts)), F.col("band") + 1)).cast("int")
    entries = index.select("vec_id", "embedding", F.floor(F.col("row") / BAND).cast("int").alias("band"),
                           (F.col("row") % BAND * n_second + F.col("cell")).alias("cell")).withColumn("part", dealt)
    entries = entries.withColumn("side", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))))

    def rank(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        wanted = np.frombuffer(b"".join(left["wanted"].to_pylist()), np.uint8).reshape(left.num_rows, -1)
        wanted = np.unpackbits(wanted, axis=1) > 0
        query, vec, score = best_matches(_matrix(left["query"]), left["query_id"].to_numpy(), wanted, _matrix(right["embedding"]),
                                         right["vec_id"].to_numpy(), right["cell"].to_numpy(), k)
        return pa.table({"query_id": query, "vec_id": vec, "score": score})

    keys = ["band", "part", "side"]
    found = visits.groupBy(*keys).cogroup(entries.groupBy(*keys)).applyInArrow(rank, out)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
