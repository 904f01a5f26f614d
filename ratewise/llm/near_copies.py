"""N-gram Jaccard join: texts whose sets of word shingles are at least 80% alike.

Candidates come from MinHash signatures in several trees: documents with a common
prefix in one tree meet.  The prefix is the longest that lets the trees together
reach the target recall at the threshold.  It is the same for all documents, so a
tree is searched by grouping equal prefixes.  Pairs that meet are then verified on
their full shingle sets.

Equal sets are one member of the forest, however many documents share them.  A
prefix with many members is dealt out in cells of two bounded parts each, which
together hold every pair.  A task compares the members of a cell and returns, for
each, its number of links and one link that joins it to its group: no list of
pairs is ever written.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise import session
from ratewise.llm.storage import number_rows, store
from ratewise.llm.words import LETTERS, hashed, mix, part_words

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 16
PART_MEMBERS = 1024


def prefix_length(recall: float = 0.995, threshold: float = THRESHOLD, trees: int = TREES, longest: int = 8) -> int:
    """The longest prefix with which the forest finds a pair at the threshold with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def shingles(words: np.ndarray, bounds: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, and their bounds; a shorter text is one shingle."""
    count = np.diff(bounds)
    size = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    ends = np.concatenate([[0], np.cumsum(size)])
    first = np.repeat(bounds[:-1] - ends[:-1], size) + np.arange(ends[-1])
    last = np.repeat(bounds[1:], size)
    out = np.zeros(len(first), np.uint64)
    for k in range(width):
        inside = first + k < last
        word = np.where(inside, words[np.minimum(first + k, len(words) - 1)], np.uint64(k + 1)) if len(words) else out
        out = mix(out * np.uint64(3) + word)
    return out, ends


def sign(rows: DataFrame, trees: int, length: int) -> DataFrame:
    """``row, shared`` (a digest of the shingle set), ``prefixes`` (one of each tree) and the set itself."""
    rng = np.random.default_rng(7)
    odd = rng.integers(1, 2**31, trees * length, np.uint32) * np.uint32(2) + np.uint32(1)
    plus = rng.integers(0, 2**32, trees * length, np.uint32)
    names = ["row", "shared", "prefixes", "shingles"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s, texts in hashed(part_words(batch.column(1)), LETTERS):
                full, ends = shingles(texts.words(), texts.bounds)
                some = np.flatnonzero(np.diff(ends))
                if not len(some):
                    continue
                values, starts = (full >> np.uint64(32)).astype(np.uint32), ends[some]
                least = [np.minimum.reduceat(values * a + b, starts) for a, b in zip(odd, plus)]
                prefixes = np.zeros((len(some), trees), np.uint64)
                for k, v in enumerate(least):
                    prefixes[:, k // length] = mix(prefixes[:, k // length] * np.uint64(3) + v)
                sets = [np.unique(values[ends[i] : ends[i + 1]]).tobytes() for i in some]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[s].take(pa.array(some)),
                    pa.array([hashlib.blake2b(x, digest_size=16).digest() for x in sets], pa.binary()),
                    pa.array(list(prefixes.astype(np.int64)), pa.list_(pa.int64())), pa.array(sets, pa.binary()),
                ], names=names)

    text = F.col("doc.text").cast("string").alias("text")
    return rows.select("row", text).mapInArrow(run, "row long, shared binary, prefixes array<long>, shingles binary")


def alike(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of the sets have a Jaccard similarity of ``threshold`` or more."""
    size = np.array([len(x) for x in sets])
    _, at, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1  # a value that one set alone has is in no intersection
    column = np.cumsum(common) - 1
    owner, use = np.repeat(np.arange(len(sets)), size), common[at]
    both, width = np.zeros((len(sets), len(sets)), np.float32), 4096
    owner, column = owner[use], column[at[use]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(common.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        both += has @ has.T
    return both >= threshold * (size[:, None] + size[None, :] - both) - 1e-3


def verify(tree: int, prefixes: np.ndarray, sets: list[np.ndarray], part: np.ndarray, crossed: bool,
           threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each member of a cell: its links found here first, and the lowest member of its group here."""
    linked = alike(sets, threshold)
    np.fill_diagonal(linked, False)
    if crossed:
        linked &= part[:, None] != part[None, :]
    group, label = np.arange(len(sets)), None
    while label is None or (label != group).any():
        label = group
        group = np.minimum(label, np.where(linked, label[None, :], len(sets)).min(axis=1))
        group = group[group]
    for earlier in range(tree):  # a pair that met in an earlier tree was counted there
        linked &= prefixes[:, None, earlier] != prefixes[None, :, earlier]
    return linked.sum(axis=1), group


def _verify_cells(threshold: float):
    keys = ["tree", "prefix", "low", "high"]

    def cell(table: pa.Table) -> pa.RecordBatch | None:
        rows = table.column("row").to_numpy()
        part = table.column("part").to_numpy()
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        sets = [np.frombuffer(x, np.uint32) for x in table.column("shingles").to_pylist()]
        prefixes = np.array(table.column("prefixes").to_pylist())
        links, group = verify(table.column("tree")[0].as_py(), prefixes, sets, part, low != high, threshold)
        some = (links > 0) | (group != np.arange(len(rows)))
        if not some.any():
            return None
        return pa.RecordBatch.from_arrays(
            [pa.array(rows[some]), pa.array(rows[group[some]]), pa.array(links[some].astype(np.int64))],
            names=["row", "other", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            key = np.stack([held.column(k).to_numpy() for k in keys])
            ends = [*(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1).tolist()]
            for a, b in zip([0, *ends], ends):
                if b - a > 1 and (out := cell(held.slice(a, b - a))):
                    yield out
            held = held.slice(ends[-1]) if ends else held
        if held is not None and held.num_rows > 1 and (out := cell(held)):
            yield out

    return run


def find_links(texts: DataFrame, sets: DataFrame, writer: session.TableWriter, threshold: float = THRESHOLD, trees: int = TREES,
               part_members: int = PART_MEMBERS) -> DataFrame:
    """Links among ``texts`` (``row, prefixes``): ``row``, ``other`` of its group and the ``links`` found there.

    ``sets`` has the shingles of these rows, and may have more rows.
    """
    entries = texts.select("row", F.posexplode("prefixes").alias("tree", "prefix"))
    crowds = entries.groupBy("tree", "prefix").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    met = store(entries.join(crowds, ["tree", "prefix"]), writer, "crowded").join(texts.select("row", "prefixes"), "row")
    met = store(met, writer, "met")
    # Where all members of a crowd already met in one earlier tree, it brings no new pair.
    again = [F.min(F.col("prefixes")[k]) == F.max(F.col("prefixes")[k]) for k in range(trees)]
    new = met.groupBy("tree", "prefix", "members").agg(F.array(*again).alias("again")).where(
        ~F.exists(F.slice("again", F.lit(1), F.col("tree")), lambda x: x)).drop("again")
    parts = F.ceil(F.col("members") / part_members).cast("int")
    crowded = met.select("row", "tree", "prefix").join(new, ["tree", "prefix"]).groupBy("row").agg(
        F.collect_list(F.struct("tree", "prefix", parts.alias("parts"))).alias("crowds"))
    dealt = sets.join(crowded, "row").select("row", "prefixes", "shingles", F.explode("crowds").alias("crowd")).select(
        "row", "prefixes", "shingles", "crowd.*", F.pmod(F.xxhash64("row"), F.col("crowd.parts")).cast("int").alias("part"))
    cells = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "tree", "prefix", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"),
        "row", "part", "prefixes", "shingles")
    keys = ["tree", "prefix", "low", "high"]
    return cells.repartition(*keys).sortWithinPartitions(*keys, "row").mapInArrow(
        _verify_cells(threshold), "row long, other long, links long")


def components(edges: DataFrame, writer: session.TableWriter) -> DataFrame:
    """``row, root`` of every row that ``edges`` (``a, b``) join, ``root`` being the lowest row it reaches.

    Alternates two steps until nothing changes: each row hands its higher
    neighbours to its lowest one, then each row hands it its lower ones.
    """
    def attach(pairs: DataFrame, higher: bool) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        joined = pairs.join(least, "a")
        if higher:
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.select("a", F.col("least").alias("b"))
        return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(own)

    edges = store(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), writer, "edges-0")
    state, step = None, 0
    while state != (state := tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())):
        step += 1
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = attach(both, True).where("a <> b").distinct()
        edges = store(attach(large, False).where("a <> b").distinct(), writer, f"edges-{step}")
    return edges.select(F.col("a").alias("row"), F.col("b").alias("root"))


def find_near_copies(rows: DataFrame, writer: session.TableWriter, threshold: float = THRESHOLD) -> DataFrame:
    """Classes of alike texts among numbered rows (``row, doc`` with ``doc.doc_id`` and ``doc.text``).

    One row per document: ``row``, ``doc_id``, ``class_id`` (the lowest id of
    its class), ``class_size``, ``links`` (other texts at least ``threshold``
    alike; copies with the same shingles are one text) and ``kept`` (one
    document of each class).  Words are runs of letters and digits; a text of
    fewer than five is one shingle.  Texts without words, null ones included,
    are alike to none.  Sets hold 32-bit hashes, so two texts of n shingles may
    seem to share n * n / 2**32 more than they do.
    """
    signed = store(sign(rows, TREES, prefix_length(threshold=threshold)), writer, "signed")
    shared = signed.groupBy("shared").agg(F.min("row").alias("text"))
    members = store(signed.select("row", "shared").join(shared, "shared").select("row", "text"), writer, "members")
    texts = signed.select("row", "prefixes").join(members.where("row = text").select("row"), "row", "left_semi")
    links = store(find_links(store(texts, writer, "texts"), signed, writer, threshold), writer, "links")
    roots = components(links.select(F.col("row").alias("a"), F.col("other").alias("b")), writer)
    counts = links.groupBy(F.col("row").alias("text")).agg(F.sum("links").alias("links"))
    found = (
        rows.select("row", F.col("doc.doc_id").alias("doc_id"))
        .join(members, "row", "left")
        .join(roots.withColumnRenamed("row", "text"), "text", "left")
        .join(counts, "text", "left")
        .select("row", "doc_id", F.coalesce("root", "text", "row").alias("root"),
                F.coalesce("links", F.lit(0)).alias("links"))
    )
    found = store(found, writer, "found")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    classes = found.groupBy("root").agg(first, F.count(F.lit(1)).alias("class_size"))
    return found.join(classes, "root").select(
        "row", "doc_id", F.col("first.doc_id").alias("class_id"), "class_size", "links",
        (F.col("row") == F.col("first.row")).alias("kept"))


def drop_near_copies(docs: DataFrame, writer: session.TableWriter) -> DataFrame:
    """``docs`` with one document left of each class of alike texts, in its own columns."""
    rows = number_rows(docs, writer)
    # Few rows are dropped. Stored first, they are small enough to send to the texts, which then stay in place.
    dropped = store(find_near_copies(rows, writer).where("not kept").select("row"), writer, "dropped")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def document_near_copies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document with its class of texts at least 80% alike and its number of links."""
    session.prepare(spark)
    writer = session.TableWriter(spark, "near_copies")
    rows = number_rows(session.read_table(spark, table_dir, "documents").select("doc_id", "text"), writer)
    return find_near_copies(rows, writer).drop("row")
