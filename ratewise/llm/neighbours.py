"""Approximate nearest neighbours by multiprobe p-stable hashing.

A hash function projects vectors on a random Gaussian direction and cuts the line
into slots of one width; a few functions together make a table's buckets.  A
neighbour at some distance lands in a nearby slot with a probability that follows
from the normal distribution, so a query visits perturbed buckets in order of
their estimated success until they hold a neighbour with the wanted probability.
Candidates of all tables are merged and ranked by exact inner products.

Largest inner product becomes smallest distance by one more coordinate that
brings every indexed vector to the same length.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise import session
from ratewise.llm.storage import store

TABLES = 2
WIDTH = 1.5
BUCKET_ROWS = 1000
SHARD_ROWS = 16384
BLOCK_QUERIES = 32768
SAMPLE_ROWS = 4096


class Index(NamedTuple):
    """Directions (table, function, coordinate), offsets, greatest length and usual neighbour distance."""

    directions: np.ndarray
    offsets: np.ndarray
    longest: float
    distance: float

    def project(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Position of each vector on each table's lines, in slot widths."""
        size = np.linalg.norm(vectors, axis=1)
        if query:
            unit, extra = vectors / size[:, None], np.zeros(len(vectors))
        else:
            unit = vectors / self.longest
            extra = np.sqrt(np.maximum(0, 1 - (size / self.longest) ** 2))
        return np.einsum("nd,tfd->ntf", np.column_stack([unit, extra]), self.directions) / WIDTH + self.offsets


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_index(vectors: DataFrame, neighbours: int, seed: int = 3) -> Index:
    """Directions at random; the neighbour distance from at most SAMPLE_ROWS vectors, the first by a hash."""
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    count, longest = vectors.agg(F.count(F.lit(1)), F.max(norm)).first()
    sample = np.array([r[0] for r in vectors.orderBy(F.xxhash64(F.lit(seed), "vec_id")).limit(SAMPLE_ROWS).select("vector").collect()])
    functions = max(1, round(math.log(max(count / BUCKET_ROWS, 1), 3)))
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(TABLES, functions, sample.shape[1] + 1))
    unit = sample / np.linalg.norm(sample, axis=1)[:, None]
    products = np.sort(unit[:256] @ (sample / longest).T, axis=1)[:, :-1]
    nth = min(products.shape[1], max(1, round(neighbours * len(sample) / count))) if products.shape[1] else 0
    near = np.median(products[:, -nth]) if nth else 1.0
    return Index(directions, rng.random((TABLES, functions)), float(longest), math.sqrt(max(2 - 2 * near, 1e-4)))


def probes(position: np.ndarray, spread: float, wanted: float) -> Iterator[tuple[int, ...]]:
    """Buckets around a query's position by falling probability of a neighbour, until ``wanted`` is reached.

    ``spread`` is the standard deviation of a neighbour's position.
    """
    options = []
    for x in position:
        reach = max(2, math.ceil(4 * spread))
        slots = range(math.floor(x) - reach, math.floor(x) + reach + 1)
        under = [0.5 * (1 + math.erf((s - x) / spread / math.sqrt(2))) for s in [*slots, slots[-1] + 1]]
        options.append(sorted(((b - a, s) for a, b, s in zip(under, under[1:], slots)), reverse=True))
    chance = lambda at: math.prod(o[i][0] for o, i in zip(options, at))
    start = (0,) * len(options)
    heap, seen, total = [(-chance(start), start)], {start}, 0.0
    while heap and total < wanted:
        p, at = heapq.heappop(heap)
        total -= p
        yield tuple(o[i][1] for o, i in zip(options, at))
        for k in range(len(at)):
            after = (*at[:k], at[k] + 1, *at[k + 1 :])
            if after[k] < len(options[k]) and after not in seen:
                seen.add(after)
                heapq.heappush(heap, (-chance(after), after))


def _buckets(vectors: DataFrame, index: Index, wanted: float | None) -> DataFrame:
    """``id, table, bucket``: the bucket that holds each vector or, if ``wanted``, those it visits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            places = index.project(np.stack(batch.column(1).to_numpy(zero_copy_only=False)), wanted is not None)
            rows, tables, names = [], [], []
            for i, by_table in enumerate(places):
                for t, place in enumerate(by_table):
                    visited = [tuple(np.floor(place).astype(int).tolist())] if wanted is None else list(
                        probes(place, index.distance / WIDTH, wanted))
                    rows += [i] * len(visited)
                    tables += [t] * len(visited)
                    names += [",".join(map(str, b)) for b in visited]
            for k in range(0, len(rows), 20_000):
                some = pa.array(rows[k : k + 20_000])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(some), pa.array(tables[k : k + 20_000], pa.int32()), pa.array(names[k : k + 20_000]),
                ], names=["row", "table", "bucket"])

    return vectors.select("row", "vector").mapInArrow(run, "row long, table int, bucket string")


def inner_products(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Products of pairs of rows, added up in one order, so that equal vectors score equally."""
    total = np.zeros(len(vectors))
    for k in range(vectors.shape[1]):
        total += query[:, k] * vectors[:, k]
    return total


def _nearest_in_shard(neighbours: int):
    def run(queries: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and held.num_rows:
            vectors, ids = np.array(held.column("vector").to_pylist()), held.column("id").to_numpy()
            names = np.array(held.column("bucket").to_pylist())
            members = {str(b): np.flatnonzero(names == b) for b in np.unique(names)}
            for start in range(0, queries.num_rows, 256):
                some = queries.slice(start, 256)
                asked, own = np.array(some.column("vector").to_pylist()), some.column("id").to_numpy()
                visits = [set(v) for v in some.column("buckets").to_pylist()]
                products = np.full((len(own), len(ids)), -np.inf)
                for bucket, at in members.items():
                    visiting = [i for i, v in enumerate(visits) if bucket in v]
                    products[np.ix_(visiting, at)] = asked[visiting] @ vectors[at].T
                products[own[:, None] == ids[None, :]] = -np.inf
                nth = max(0, len(ids) - neighbours)
                least = np.maximum(np.partition(products, nth, axis=1)[:, nth], -1e300)
                # Rounding may differ by place in a matrix product, so near ties are scored again and then cut.
                q, v = np.nonzero(products >= (least - 1e-9 * np.maximum(1, np.abs(least)))[:, None])
                score = inner_products(asked[q], vectors[v])
                order = np.lexsort([ids[v], -score, q])
                place = np.arange(len(q)) - np.searchsorted(q[order], q[order])
                order = order[place < neighbours]
                out.append(pa.table({"query_id": own[q[order]], "vec_id": ids[v[order]], "score": score[order]}))
        return pa.concat_tables(out) if out else NONE

    return run


NONE = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})


def _search(rows: DataFrame, probing: DataFrame, held: DataFrame, counts: DataFrame, shards: int, queries: int,
            neighbours: int) -> DataFrame:
    """Best candidates of each query, first in each shard of buckets and then over all.

    Buckets are dealt to shards whole, and in parts where one is as large as a shard.
    The ``queries`` are dealt to blocks, and each block meets a shard in a task of its
    own.  A block is so large that it visits every shard, so each gets all the rows.
    """
    keys, cell = ["table", "bucket"], ["table", "shard", "block"]
    blocks = max(1, math.ceil(queries / BLOCK_QUERIES))
    parts = counts.select(*keys, F.ceil(F.col("rows") / SHARD_ROWS).cast("int").alias("parts"))
    shard = F.pmod(F.xxhash64(*keys, "part"), F.lit(shards)).alias("shard")
    # Both sides need the vectors, under columns of their own.
    vectors = lambda: rows.select(F.col("row").alias("of"), F.col("vec_id").alias("id"), F.col("vector").alias("vector"))
    dealt = held.join(parts, keys).withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts")).cast("int")).select(
        "row", *keys, shard).join(vectors(), F.col("row") == F.col("of")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = probing.join(parts, keys).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "row", *keys, shard).groupBy("row", "table", "shard").agg(F.collect_set("bucket").alias("buckets")).join(
        vectors(), F.col("row") == F.col("of")).withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int"))
    found = asked.groupBy(*cell).cogroup(dealt.groupBy(*cell)).applyInArrow(
        _nearest_in_shard(neighbours), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)


def nearest(vectors: DataFrame, queries: Column, writer: session.TableWriter, neighbours: int = 20,
            recall: float = 0.97) -> DataFrame:
    """The ``neighbours`` rows of ``vec_id, embedding`` with the largest inner product for each query row.

    ``queries`` says which rows are queries; a row is no neighbour of itself.
    Returns ``query_id, rank, vec_id, score``, ties going to the smaller id.
    Vectors that are null, zero or have null or non-finite components take no
    part, nor do those of another length than most.  A query that finds too few
    candidates in its buckets is compared with every row.  Rows that repeat an id
    count as one another's copies: they are not found by that id, and a query row
    that is repeated gets one list.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & usable(F.col("vector")))
    rows = store(rows.select("*", F.coalesce(queries, F.lit(False)).alias("query"), F.monotonically_increasing_id().alias("row")),
                 writer, "vectors")
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(
        F.count(F.lit(1)).alias("count"), F.count_if("query").alias("queries")).orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == sizes["size"])
    index = fit_index(rows, neighbours)
    held = store(_buckets(rows, index, None), writer, "buckets")
    counts = store(held.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("rows")), writer, "counts")
    asked, shards = rows.where("query"), math.ceil(sizes["count"] / SHARD_ROWS)
    visited = _buckets(asked, index, 1 - (1 - recall) ** (1 / TABLES))
    found = store(_search(rows, visited, held, counts, shards, sizes["queries"], neighbours), writer, "found")
    enough = min(neighbours, sizes["count"] - 1)
    short = asked.join(found.where(F.col("rank") >= enough), F.col("query_id") == asked["vec_id"], "left_anti")
    if enough > 0 and (left := short.count()):
        one = counts.where("table = 0")
        names = one.agg(F.collect_list("bucket").alias("buckets"))
        every = short.select("row", F.lit(0).alias("table")).join(F.broadcast(names)).select(
            "row", "table", F.explode("buckets").alias("bucket"))
        more = _search(rows, every, held.where("table = 0"), one, shards, left, neighbours)
        found = found.join(short, F.col("query_id") == short["vec_id"], "left_anti").unionByName(more)
    return found.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    session.prepare(spark)
    return nearest(session.read_table(spark, table_dir, "embeddings"), F.col("vec_id") % 20 == 0,
                   session.TableWriter(spark, "neighbours"))
