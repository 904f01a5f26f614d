"""Best-fit packing: fill training sequences of a fixed length with documents.

Documents become token ids ending in an end id; longer ones are cut into full
pieces, the first taking what is left over.  The pieces are packed by best-fit
decreasing: longest first, each into the open sequence with the least room that
still fits, which a segment tree over remaining capacities finds in logarithmic
time.

Pieces of one length are interchangeable, so the packing needs only how many
there are of each length: at most ``capacity`` numbers, whatever the size of the
corpus.  The tree places whole runs of equal pieces, with the same outcome as
placing them one by one, and each piece then looks up its place by its rank
among those of its length.  No task ever holds the pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise import session
from ratewise.llm.encoding import BYTE_LEVEL, encoder, slices, tokenizer_file
from ratewise.llm.storage import store


class Run(NamedTuple):
    """Pieces ``rank .. rank + pieces`` of one length, ``per`` to a sequence from ``sequence`` on."""

    length: int
    rank: int
    pieces: int
    sequence: int
    per: int
    offset: int


class OpenSequences:
    """Segment tree over remaining capacities; a leaf lists the runs of sequences with that much room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.filled[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.runs[room].append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._mark(room)
        return run

    def tightest(self, length: int) -> int | None:
        """The least room of an open sequence that fits ``length``."""
        node = length + self.leaves
        while not self.filled[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[Run]:
    """Where the pieces of each length go, given how many there are."""
    runs, bins, opened = [], OpenSequences(capacity), 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = bins.tightest(length)
            if room is None:
                room = capacity
                first, free = opened, -(-left // (capacity // length))
                opened += free
            else:
                first, free = bins.take(room)
            per = room // length
            used = min(free, -(-left // per))
            placed = min(left, used * per)
            runs.append(Run(length, rank, placed, first, per, capacity - room))
            full, rest = divmod(placed, per)
            bins.add(room - per * length, first, full)
            bins.add(room - rest * length, first + full, 1 if rest else 0)
            bins.add(room, first + used, free - used)
            rank, left = rank + placed, left - placed
    return runs


PIECES = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
    ("ids_crc32", pa.int64()), ("tokens", pa.binary()), ("part", pa.int32()), ("nth", pa.int64()),
])
_PIECES_SQL = ("doc_id long, piece int, start long, length long, ids_crc32 long, tokens binary, "
               "part int, nth long")


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Token pieces of ``doc_id, text``; ``nth`` counts those of a length within the task ``part``."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for s in slices(texts):
                rows = []
                for doc_id, raw in zip(ids[s], encoder(tokenizer).encode(texts[s])):
                    raw += end
                    n, start = len(raw) // 4, 0
                    length = n % capacity or capacity
                    for piece in range(-(-n // capacity)):
                        tokens = raw[4 * start : 4 * (start + length)]
                        rows.append((doc_id, piece, start, length, zlib.crc32(tokens), tokens, part, seen[length]))
                        seen[length] += 1
                        start, length = start + length, capacity
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, _PIECES_SQL)


def pack(docs: DataFrame, writer: session.TableWriter, tokenizer: str | None = None, end_id: int = 2,
         capacity: int = 1024) -> DataFrame:
    """Pack ``docs`` (``doc_id, text``) into sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``piece``, ``start`` (the document's ids
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit integers), ``tokens`` (those bytes), ``sequence_id`` and ``offset``.

    A null text is an empty one and gives the end id alone.  Rows with null or
    repeated ids are packed like any other, each on its own.  An empty table
    gives no rows.  Other columns are ignored.
    """
    spark = docs.sparkSession
    pieces = store(cut_pieces(docs, tokenizer or tokenizer_file(BYTE_LEVEL), end_id, capacity), writer, "pieces")
    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = store(by_part.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), writer, "ranks")
    counts = {r["length"]: r["n"] for r in ranks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        best_fit_decreasing(counts, capacity),
        "length long, run_rank long, run_pieces long, run_sequence long, per long, run_offset long",
    )
    at = F.col("before") + F.col("nth") - F.col("run_rank")
    # The plan has a few rows for each of at most `capacity` lengths, so it can be sent to every task.
    return (
        pieces.join(ranks.drop("n"), ["length", "part"])
        .join(F.broadcast(plan), (pieces["length"] == plan["length"]) & (at >= 0) & (at < F.col("run_pieces")))
        .select(
            "doc_id", "piece", "start", pieces["length"], "ids_crc32", "tokens",
            (F.col("run_sequence") + F.floor(at / F.col("per"))).cast("long").alias("sequence_id"),
            (F.col("run_offset") + at % F.col("per") * pieces["length"]).alias("offset"),
        )
    )


def packed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents packed into 1,024-token sequences: where each piece lies, and its checksum."""
    session.prepare(spark)
    docs = session.read_table(spark, table_dir, "documents")
    return pack(docs, session.TableWriter(spark, "packing")).drop("tokens")
