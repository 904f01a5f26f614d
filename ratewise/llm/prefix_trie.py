"""The prefix trie of conversations: every opening that conversations share, and what storing it once saves.

A prefix is known by a digest, which combines a hash of each turn and its place.
Most prefixes belong to one conversation alone.  A count-min sketch of all
digests never counts too few, so a prefix that it counts once is in no other
conversation: its node is complete where its row lies.  Only the others, which
are shared or seem to be, are grouped.

Sums over subtrees need no walk through the trie.  Each node leaves its value with
its lowest conversation, at its depth.  What the members of a node hold from that
depth on is then the sum over the node's subtree.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise import session
from ratewise.llm.storage import store
from ratewise.operators.ordering import global_positions

CHUNK_TURNS = 4096
SKETCH_ROWS = 2
MOST_CELLS = 1 << 24
BLOCK_CELLS = 1 << 14
PIECE_IDS = 8192


def _running(rows: DataFrame, columns: dict[str, str], total: Callable[[Column], Column],
             add: Callable[[Column, Column], Column], down: bool = False) -> DataFrame:
    """Running totals of ``columns`` (new name to old) over the turns of each conversation, equal depths together.

    They are taken within chunks of turns, whose own totals then follow, so a
    very long conversation is spread over tasks.
    """
    turn = lambda c: F.col(c).desc() if down else F.col(c)
    chunked = rows.withColumn("chunk", F.floor(F.col("depth") / CHUNK_TURNS))
    within = Window.partitionBy("conv_id", "chunk").orderBy(turn("depth")).rangeBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy(turn("chunk")).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunked.groupBy("conv_id", "chunk").agg(*(total(F.col(c)).alias(n) for n, c in columns.items()))
    earlier = chunks.select("conv_id", "chunk", F.lag("chunk").over(Window.partitionBy("conv_id").orderBy(turn("chunk"))).alias("any"),
                            *(total(F.col(n)).over(before).alias(f"earlier_{n}") for n in columns)).where("any is not null").drop("any")
    own = chunked.withColumns({n: total(F.col(c)).over(within) for n, c in columns.items()})
    return own.join(earlier, ["conv_id", "chunk"], "left").withColumns(
        {n: add(F.col(n), F.coalesce(f"earlier_{n}", F.lit(0).cast("long"))) for n in columns}
    ).drop("chunk", *(f"earlier_{n}" for n in columns))


def prefixes(turns: DataFrame, writer: session.TableWriter) -> DataFrame:
    """One row per turn: its ``depth``, the digest ``a, b`` of the turns up to it, its parent's ``pa, pb``, and ``last``."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.substring(role, 1, 64).alias("role"),
        F.substring(text, 1, 64).alias("start"), F.char_length(text).cast("long").alias("chars"),
        F.xxhash64(role, text).alias("h"), F.xxhash64(F.lit(1), text, role).alias("k"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), *map(F.col, ("role", "start", "h", "k"))]
    placed = global_positions(hashed, order, writer, "pos").drop("turn", "role", "start")
    spans = placed.groupBy("conv_id").agg(F.min("pos").alias("first"), F.max("pos").alias("final"))
    numbered = placed.join(spans, "conv_id").select(
        "conv_id", (F.col("pos") - F.col("first") + 1).alias("depth"), "chars", (F.col("pos") == F.col("final")).alias("last"), "h", "k")
    own = numbered.withColumns({"h": F.xxhash64("depth", "h"), "k": F.xxhash64("depth", "k")})
    both = lambda x, y: x.bitwiseXOR(y)
    return store(_running(own, {"a": "h", "b": "k"}, F.bit_xor, both).select(
        "conv_id", "depth", "chars", "last", "a", "b", both(F.col("a"), F.col("h")).alias("pa"),
        both(F.col("b"), F.col("k")).alias("pb")), writer, "prefixes")


def _cells(a: np.ndarray, b: np.ndarray, width: int) -> list[np.ndarray]:
    a, b = a.astype(np.uint64), b.astype(np.uint64) | np.uint64(1)
    return [((a + np.uint64(r) * b) >> np.uint64(20)) % np.uint64(width) + np.uint64(r * width) for r in range(SKETCH_ROWS)]


def repeated_cells(digests: DataFrame, width: int) -> np.ndarray:
    """The count-min sketch of all digests ``a, b``, one bit per cell: whether it counts more than one.

    Its size has a bound, so tasks and the driver hold little of it at any size of the input.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH_ROWS * width, np.uint8)
        for batch in batches:
            for cells in _cells(*(c.to_numpy() for c in batch.columns), width):
                cell, times = np.unique(cells, return_counts=True)
                counts[cell] = np.minimum(counts[cell] + np.minimum(times, 2), 2)
        blocks = counts.reshape(-1, BLOCK_CELLS)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([blocks[i].tobytes() for i in used], pa.binary())], names=["block", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = np.frombuffer(counts.as_py(), np.uint8)
                sums[block] = np.minimum(sums.get(block, 0) + counts, 2).astype(np.uint8)
        bits = [np.packbits(c > 1).tobytes() for c in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(bits, pa.binary())], names=["block", "counts"])

    schema = "block long, counts binary"
    merged = digests.select("a", "b").mapInArrow(count, schema).repartition("block").mapInArrow(merge, schema)
    out = np.zeros((SKETCH_ROWS * width // BLOCK_CELLS, BLOCK_CELLS // 8), np.uint8)
    for block, bits in merged.collect():
        out[block] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def _list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the conversations ``conv_id`` of each ``a, b``, ascending and joined by commas.

    Sorted ids are first joined in pieces by all tasks; only the hashing of the
    pieces, in order, needs one task for each list.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, ids = (c.to_numpy() for c in batch.columns)
            new = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
            starts = np.union1d([0] if len(a) else [], np.union1d(new, np.arange(0, len(a), PIECE_IDS))).astype(int)
            texts = [",".join(map(str, ids[s:e].tolist())) for s, e in zip(starts, [*starts[1:], len(a)])]
            yield pa.RecordBatch.from_arrays([*(pa.array(c[starts]) for c in (a, b, ids)), pa.array(texts, pa.string())],
                                             names=["a", "b", "conv_id", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        row = lambda: pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([sha.hexdigest()])],
                                                 names=["a", "b", "ends_sha256"])
        for batch in batches:
            for a, b, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if node == (a, b):
                    sha.update(b",")
                else:
                    if node:
                        yield row()
                    node, sha = (a, b), hashlib.sha256()
                sha.update(ids.encode())
        if node:
            yield row()

    ranged = ends.select("a", "b", "conv_id").repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    joined = ranged.mapInArrow(pieces, "a long, b long, conv_id long, ids string")
    return joined.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(digest, "a long, b long, ends_sha256 string")


def build_trie(turns: DataFrame, writer: session.TableWriter, conversations: DataFrame | None = None,
               most_cells: int = MOST_CELLS) -> DataFrame:
    """One row per distinct prefix of the conversations given as ``conv_id, turn, role, text``.

    ``conv_id`` (the lowest that starts with the prefix), ``depth`` (its turns; 0
    for the root), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    and ``saved_tokens`` of its subtree (code points of last texts, once for each
    conversation but one), and ``ends_sha256`` (of the ids that end there).

    Turns follow each other by number, null first; equal numbers by role, start
    and hash of the text.  Null roles and texts are empty.  Rows without
    ``conv_id`` are left out.  ``conversations`` may add ids without turns.
    Without any conversation there is no row, not even a root.  Beyond
    ``most_cells`` prefixes the sketch tells fewer of them apart, and more are
    grouped; the result is the same.
    """
    steps = prefixes(turns, writer)
    ids = turns.select(F.col("conv_id").cast("long"))
    ids = (ids.unionAll(conversations.select(F.col("conv_id").cast("long"))) if conversations else ids).where("conv_id is not null").distinct()
    width = min(most_cells, max(BLOCK_CELLS, 1 << math.ceil(math.log2(4 * steps.count() + 1))))
    bits = steps.sparkSession.sparkContext.broadcast(repeated_cells(steps, width))

    @F.pandas_udf("boolean")
    def maybe_shared(a: pd.Series, b: pd.Series) -> pd.Series:
        cells = _cells(a.to_numpy(), b.to_numpy(), width)
        return pd.Series(np.logical_and.reduce(
            [bits.value[c >> np.uint64(3)] >> (np.uint64(7) - c % np.uint64(8)).astype(np.uint8) & 1 for c in cells]))

    steps = store(steps.withColumn("shared", maybe_shared("a", "b")), writer, "screened")
    zero = F.lit(0).cast("long")
    roots = ids.join(steps.where("depth = 1").select("conv_id", F.lit(False).alias("last")), "conv_id", "left").select(
        "conv_id", zero.alias("depth"), zero.alias("chars"), F.coalesce("last", F.lit(True)).alias("last"),
        *(x.alias(n) for n, x in (("a", zero), ("b", zero), ("pa", F.lit(None).cast("long")), ("pb", F.lit(None).cast("long")))))
    members = store(steps.where("shared").drop("shared").unionByName(roots), writer, "members")
    alone = steps.where("not shared")

    nodes = members.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.max("chars").alias("chars"), F.max("pa").alias("pa"), F.max("pb").alias("pb"))
    nodes = store(nodes, writer, "nodes")
    children = nodes.select("pa", "pb").unionAll(alone.select("pa", "pb")).where("pa is not null").groupBy(
        F.col("pa").alias("a"), F.col("pb").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = store(nodes.join(children, ["a", "b"], "left").withColumn("n_children", F.coalesce("n_children", zero)), writer, "counted")

    values = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
                          (F.col("n_children") == 0).cast("long").alias("leaf"))
    values = values.unionAll(alone.where("last").select("conv_id", "depth", zero, F.lit(1).cast("long")))
    held = members.select("conv_id", "depth", zero.alias("saved"), zero.alias("leaf"), "a", "b").unionByName(values, allowMissingColumns=True)
    below = _running(held, {"saved_tokens": "saved", "n_leaves": "leaf"}, F.sum, lambda x, y: x + y, down=True)
    sums = below.where("a is not null").groupBy("a", "b").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    none = F.sha2(F.lit("").cast("binary"), 256)
    grouped = nodes.join(sums, ["a", "b"]).join(_list_digests(members.where("last")), ["a", "b"], "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", none))
    single = alone.withColumns({
        "n_convs": F.lit(1).cast("long"), "n_children": F.when(F.col("last"), 0).otherwise(1).cast("long"),
        "n_leaves": F.lit(1).cast("long"), "saved_tokens": zero,
        "ends_sha256": F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(none)})
    columns = ["conv_id", "depth", "pa", "pb", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    # Below a prefix that only one conversation has, the parent is its own; the others are among the grouped nodes.
    parents = nodes.where("n_children > 0").select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent"))
    linked = grouped.select(*columns).unionAll(single.select(*columns)).join(parents, ["pa", "pb"], "left")
    parent = F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id")).alias("parent_conv_id")
    return linked.select("conv_id", "depth", parent, *columns[4:])
