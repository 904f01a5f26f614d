"""Exact duplicate removal by deterministic block naming.

A text, less its white space, is cut into blocks of a fixed size.  All blocks
are sorted, and each gets the number of its value in that order as its name.
Then adjacent names are paired, the pairs sorted and named the same way, until
one name is left of each document.  Two documents have the same name exactly if
their texts are equal: names tell blocks apart by their content, so none collide.

Blocks are sorted by a hash and then by themselves, because choosing the ranges of
a sort takes samples to the driver, and hashes are small.  Each sort is spread over
all tasks by that hash and the row that holds the block, so a block that many
documents share is split between tasks; names then continue across the seams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise import session
from ratewise.llm.storage import number_rows, store

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BLOCK_BYTES = 4096


def squeezed(text: Column) -> Column:
    """The text without its white space; a null one is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the values of sorted ``block`` within the task, keeping the first and last as ``edge``."""
    part, last, rank, held = TaskContext.get().partitionId(), None, -1, None
    names = ["row", "at", "blocks", "part", "rank", "edge"]

    def out(batch, ranks, edges):
        n = batch.num_rows
        edge = [None] * n
        for i in edges:
            edge[i] = batch.column("block")[i].as_py()
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in names[:3]), pa.array(np.full(n, part)), pa.array(ranks),
             pa.array(edge, pa.binary())], names=names)

    for batch in batches:
        if not batch.num_rows:
            continue
        block = batch.column("block")
        new = np.ones(batch.num_rows, np.int64)
        new[0] = last is None or block[0].as_py() != last
        new[1:] = pc.not_equal(block[1:], block[:-1]).to_numpy(zero_copy_only=False)
        ranks = rank + np.cumsum(new)
        if held:
            yield out(*held)
        held = (batch, ranks, [0] if last is None else [])
        last, rank = block[-1].as_py(), int(ranks[-1])
    if held:
        yield out(held[0], held[1], [*held[2], held[0].num_rows - 1])


def name_blocks(blocks: DataFrame, writer: session.TableWriter, level: int) -> DataFrame:
    """Replace ``block`` of ``row, at, blocks, block`` by ``name``, its number among all sorted values."""
    hashed = blocks.withColumn("hash", F.xxhash64("block"))
    ranged = hashed.repartitionByRange("hash", "row").sortWithinPartitions("hash", "block").drop("hash")
    numbered = store(
        ranged.mapInArrow(_number_runs, "row long, at long, blocks long, part long, rank long, edge binary"),
        writer, f"names-{level}")
    # One row a task: its values, and whether its first continues the task before.
    in_order = Window.orderBy("part")
    tasks = numbered.where("edge is not null").groupBy("part").agg(
        F.min_by("edge", "rank").alias("first"), F.max_by("edge", "rank").alias("last"), (F.max("rank") + 1).alias("values"))
    before = F.lag("last").over(in_order)
    clash = (before != F.col("first")) & (F.xxhash64(before) == F.xxhash64("first"))
    joined = F.when(clash, F.raise_error(F.lit("two blocks with one hash at the border of a task: repeat with other block sizes")).cast("long")
                    ).otherwise(F.coalesce((before == F.col("first")).cast("long"), F.lit(0)))
    offsets = tasks.select("part", "values", joined.alias("joined")).select(
        "part", (F.sum(F.col("values") - F.col("joined")).over(in_order) - F.col("values")).alias("offset"))
    return numbered.join(F.broadcast(offsets), "part").select(
        "row", "at", "blocks", (F.col("offset") + F.col("rank")).alias("name"))


def _paired(named: DataFrame) -> DataFrame:
    """Adjacent names of a row side by side as the next level's ``block``."""
    half = F.floor(F.col("at") / 2).cast("long")
    side = lambda odd: F.max(F.when(F.col("at") % 2 == odd, F.col("name")))
    raw = lambda c: F.unhex(F.lpad(F.hex(F.coalesce(c, F.lit(-1))), 16, "0"))
    return named.groupBy("row", half.alias("half"), F.ceil(F.col("blocks") / 2).cast("long").alias("n")).agg(
        side(0).alias("left"), side(1).alias("right")
    ).select("row", F.col("half").alias("at"), F.col("n").alias("blocks"),
             F.concat(raw(F.col("left")), raw(F.col("right"))).alias("block"))


def find_copies(rows: DataFrame, writer: session.TableWriter, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Groups of equal texts among numbered rows (``row, doc`` with ``doc.doc_id`` and ``doc.text``).

    One row per document: ``row``, ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` of the text without white space.  The row with
    the most code points stays, then that with the smallest id, a null id last;
    of rows equal in both, the first.  Null and empty texts are equal.  An empty
    table gives no rows.
    """
    text = F.col("doc.text").cast("string")
    size = F.greatest(F.ceil(F.octet_length("plain") / block_bytes), F.lit(1))
    cut = F.transform(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1),
                      lambda i: F.substring(F.col("plain"), i * block_bytes + 1, F.lit(block_bytes)))
    plain = rows.select("row", squeezed(text).cast("binary").alias("plain"))
    blocks = plain.withColumn("blocks", size).select("row", "blocks", F.posexplode(cut).alias("at", "block"))
    facts = store(rows.select(
        "row", F.col("doc.doc_id").alias("doc_id"), F.coalesce(F.char_length(text), F.lit(0)).alias("chars"),
        F.ceil(F.octet_length(squeezed(text)) / block_bytes).alias("blocks"),
        F.sha2(squeezed(text).cast("binary"), 256).alias("text_sha256")), writer, "facts")
    most = facts.agg(F.max("blocks")).first()[0] or 1
    done = []
    for level in range(math.ceil(math.log2(max(most, 1))) + 1):
        named = name_blocks(blocks.select("row", F.col("at").cast("long"), "blocks", "block"), writer, level)
        done.append(named.where("blocks = 1").select("row", F.lit(level).alias("level"), "name"))
        blocks = _paired(named.where("blocks > 1"))
    identity = facts.join(reduce(DataFrame.unionAll, done), "row")
    best = F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id", "row")
    groups = identity.groupBy("level", "name").agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("group_size"))
    return identity.join(groups, ["level", "name"]).select(
        "row", "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, writer: session.TableWriter) -> DataFrame:
    """``docs`` with one row left of each group of equal texts, in its own columns."""
    rows = number_rows(docs, writer)
    # Few rows are dropped. Stored first, they are small enough to send to the texts, which then stay in place.
    dropped = store(find_copies(rows, writer).where("not kept").select("row"), writer, "dropped")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def document_copies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document with its group of equal texts and the one of them that stays."""
    session.prepare(spark)
    writer = session.TableWriter(spark, "exact_copies")
    rows = number_rows(session.read_table(spark, table_dir, "documents").select("doc_id", "text"), writer)
    return find_copies(rows, writer).drop("row")
