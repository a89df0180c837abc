"""Rows in compressed blocks, and questions about the corpus that blocks ask by key.

Several operators need, for every word position, a figure over the whole
corpus: how often an n-gram occurs, which document holds a window first.
Shuffling one row per position costs many times the text.  Instead rows are
written once as compressed blocks.  Each block sends its distinct keys, sorted
and split over shards of the key range; each shard combines what all blocks
sent and answers every block in the order of its keys; answers and blocks then
meet by block number.  A key held by a third of all rows arrives once per
block, so no shard grows with a frequent key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from policyflow.llm.words import free_memory, slices
from policyflow.session import materialize
from policyflow.shipping import ship_package

BLOCK_BYTES = 6 << 20
SHARD_KEYS = 2_000_000


def write_blocks(rows: DataFrame, text: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Write ``rows`` as blocks of about ``block_bytes`` of text; returns (block, payload, n_bytes).

    Block numbers come from task and position and are fixed by the write, so a
    lost executor never changes them afterwards.
    """
    ship_package(rows.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, text, block_bytes):
                sink = pa.BufferOutputStream()
                options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
                with pa.ipc.new_stream(sink, part.schema, options=options) as writer:
                    writer.write_batch(part)
                yield pa.RecordBatch.from_pydict(
                    {"block": [number], "payload": [sink.getvalue().to_pybytes()], "n_bytes": [part.nbytes]}
                )
                number += 1

    return materialize(rows.mapInArrow(pack, "block long, payload binary, n_bytes long"), "row-blocks")


def read_block(payload: bytes | pa.Scalar) -> pa.RecordBatch:
    free_memory()
    data = payload.as_buffer() if isinstance(payload, pa.Scalar) else payload
    return pa.ipc.open_stream(data).read_all().combine_chunks().to_batches()[0]


def pack_numbers(values: np.ndarray) -> bytes:
    """Unsigned numbers as byte planes, as many as the largest needs; shuffles compress these well."""
    values = values.astype("<u8")
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    return bytes([width]) + np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def unpack_numbers(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, : data[0]] = planes.T
    return values.view("<u8").ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack_numbers(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack_numbers(data), dtype=np.uint64)


def shard_count(spark: SparkSession, keys: int) -> int:
    """Shards that hold about SHARD_KEYS keys each, three per shuffle partition at least."""
    return max(3 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-keys // SHARD_KEYS))


def questions(block: int, keys: np.ndarray, shards: int, **values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per shard with the block's sorted distinct ``keys`` in it and their values."""
    width = np.uint64((1 << 64) // shards + 1)
    edges = np.searchsorted(keys, np.arange(1, shards, dtype=np.uint64) * width)
    edges = [0, *edges.tolist(), len(keys)]
    rows = [(s, a, b) for s, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
    if rows:
        columns = {
            "shard": pa.array([s for s, _, _ in rows], pa.int32()),
            "block": pa.array([block] * len(rows), pa.int64()),
            "keys": pa.array([pack_sorted(keys[a:b]) for _, a, b in rows], pa.binary()),
        }
        columns |= {k: pa.array([pack_numbers(v[a:b]) for _, a, b in rows], pa.binary()) for k, v in values.items()}
        yield pa.RecordBatch.from_pydict(columns)


def question_schema(*values: str) -> str:
    return ", ".join(["shard int, block long, keys binary", *(f"{v} binary" for v in values)])


def answer(asked: DataFrame, combine: Callable[[np.ndarray, dict[str, np.ndarray]], dict],
           values: list[str], answers: list[str]) -> DataFrame:
    """Let each shard combine what the blocks sent; returns (block, shard, totals, answers...).

    ``combine`` gets all sent keys of the shard, with the values sent beside
    them, and returns an answer for each sent key.  It may also return a
    list of numbers ``totals`` about the whole shard, which stands in the shard's
    first row.
    """

    def of_shard(table: pa.Table) -> pa.Table:
        free_memory()
        parts = [unpack_sorted(x) for x in table["keys"].to_pylist()]
        edges = np.cumsum([0, *map(len, parts)])
        found = combine(np.concatenate(parts),
                        {v: np.concatenate([unpack_numbers(x) for x in table[v].to_pylist()]) for v in values})
        columns = {"block": table["block"], "shard": table["shard"],
                   "totals": pa.array([found.get("totals")] + [None] * (len(parts) - 1), pa.list_(pa.int64()))}
        for name in answers:
            columns[name] = pa.array([pack_numbers(found[name][a:b]) for a, b in zip(edges, edges[1:])], pa.binary())
        return pa.table(columns)

    schema = ", ".join(["block long, shard int, totals array<long>", *(f"{a} binary" for a in answers)])
    return asked.groupBy("shard").applyInArrow(of_shard, schema)


def with_answers(blocks: DataFrame, answers: DataFrame, names: list[str],
                 use: Callable[[int, pa.RecordBatch, dict[str, np.ndarray]], pa.Table],
                 schema: str | StructType) -> DataFrame:
    """Bring each block together with its answers, in the order of the keys it sent."""

    def of_block(left: pa.Table, right: pa.Table) -> pa.Table:
        free_memory()
        right = right.sort_by("shard")
        given = {n: np.concatenate([np.empty(0, np.uint64), *(unpack_numbers(x) for x in right[n].to_pylist() if x)])
                 for n in names}
        result = use(left["block"][0].as_py(), read_block(left["payload"][0]), given)
        del given, right
        free_memory()  # the worker may next wait idle beside others
        return result

    return (
        blocks.select("block", "payload").groupBy("block")
        .cogroup(answers.select("block", "shard", *names).groupBy("block"))
        .applyInArrow(of_block, schema)
    )


def total_bytes(blocks: DataFrame) -> int:
    return blocks.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
