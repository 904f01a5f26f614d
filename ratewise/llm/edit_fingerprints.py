"""Fingerprints whose differing bits tell how many edits lie between two texts.

A walk goes over the characters of a text.  At each step it writes down the
character it stands on, then stays or moves on by one, as a random table shared
by all texts says for that step and character.  Two equal stretches are written
down alike, and after an insertion or deletion the two walks soon meet again, so
few edits change few places of what is written.

A fingerprint samples that sequence.  Each of its bits is drawn from the
character at one step, the one with the least random number among all steps of
the walk, so that texts of slightly different length still sample the same steps.

Alike texts are found by banding: fingerprints that agree in a random selection
of bits meet, and are then compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ratewise import session
from ratewise.llm.near_copies import components
from ratewise.llm.storage import store

BITS = 1024
SEED = 13
STEPS = 256  # steps in a table of moves
TABLES = 64  # after so many tables they come again
FEW = 32  # walks that are quicker one by one than side by side
GROUP_CHARS = 1 << 22
THRESHOLD = 0.9
PART_MEMBERS = 1024


@lru_cache(maxsize=TABLES)
def _table(number: int) -> tuple[np.ndarray, list[bytes]]:
    table = np.random.default_rng([SEED, number]).integers(0, 2, (STEPS, 256), np.uint8)
    table[:, 0] = 0
    return table, [row.tobytes() for row in table]


def _moves(block: int) -> tuple[np.ndarray, list[bytes]]:
    """For each step of a block and each character class, whether the walk moves on; at class 0, the end, it stays."""
    return _table(block % TABLES)


@lru_cache(maxsize=1)
def _samples(longest: int = 1 << 40) -> tuple[list[np.ndarray], np.ndarray]:
    """For each bit, the steps that have the least random number so far, and its value for each character class."""
    rng = np.random.default_rng(SEED)
    value = rng.integers(0, 2, (BITS, 256), np.uint8)
    steps = []
    for _ in range(BITS):
        at, least, own = 0, rng.random(), [0]
        while at <= longest:
            at += int(min(rng.geometric(max(least, 1e-15)), 1 << 50))
            least *= rng.random()
            own.append(at)
        steps.append(np.array(own))
    return steps, value


def _classes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character classes 1 to 255 of all texts, a 0 after each, and where each text begins."""
    points = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(points < 127, points + 1, 128 + (points * np.uint32(0x9E3779B1) >> np.uint32(8)) % 128).astype(np.uint8)
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    codes[starts[1:] - 1] = 0
    return codes, starts[:-1]


def fingerprint(texts: list[str]) -> np.ndarray:
    """One row of ``BITS / 64`` numbers for each text."""
    if not texts:
        return np.zeros((0, BITS // 64), np.int64)
    order = np.argsort([-len(t) for t in texts], kind="stable")
    codes, at = _classes([texts[i] for i in order])
    ends = np.append(at[1:], len(codes))  # each text with the 0 after it
    length, written, width, block = np.zeros(len(texts), np.int64), [], len(texts), 0
    while width > FEW:
        seen, now = np.empty((STEPS, width), np.uint8), at[:width]
        for row, moves in zip(seen, _moves(block)[0]):
            np.take(codes, now, out=row)
            now += moves[row]
        written.append(seen)
        length[:width] += np.count_nonzero(seen, axis=0)
        going = np.flatnonzero(codes[now])
        width, block = int(going[-1]) + 1 if len(going) else 0, block + 1
    rest = []
    for start, end in zip(at[:width], ends):
        walk, text, here, k = bytearray(), codes[start:end].tobytes(), 0, block
        while text[here]:
            for moves in _moves(k)[1]:
                c = text[here]
                walk.append(c)
                here += moves[c]
            k += 1
        rest.append(np.frombuffer(walk, np.uint8))
        length[len(rest) - 1] += np.count_nonzero(rest[-1])
    # Where the value of step s of each text lies: in a block of walks side by side, or in the text's own rest.
    widths = np.array([*(s.shape[1] for s in written), 1], np.int64)
    offsets = np.cumsum([0, *widths[:-1] * STEPS])
    flat = np.concatenate([*(s.ravel() for s in written), *rest, np.zeros(1, np.uint8)])
    own = np.full(len(texts), len(flat) - 1)
    own[: len(rest)] = offsets[-1] + np.cumsum([0, *map(len, rest)])[:-1]
    bits, last = np.empty((len(texts), BITS), np.uint8), np.maximum(length, 1)
    steps, value = _samples()
    for k, least in enumerate(steps):
        step = least[np.searchsorted(least, last) - 1]
        in_block = np.minimum(step // STEPS, block)
        side_by_side = offsets[in_block] + step % STEPS * widths[in_block] + np.arange(len(texts))
        place = np.where(step < block * STEPS, side_by_side, own + np.where(own < len(flat) - 1, step - block * STEPS, 0))
        bits[order, k] = value[k][flat[place]]
    return np.packbits(bits, axis=1).view(">i8").astype(np.int64)


def fingerprint_columns(rows: DataFrame, texts: Sequence[str]) -> DataFrame:
    """``rows`` with each column of ``texts`` replaced by the fingerprints of its whole texts.

    A null text counts as empty.  All other columns stay as they are.
    """
    schema = StructType([StructField(f.name, ArrayType(LongType())) if f.name in texts else f for f in rows.schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(batch.columns)
            for i, name in enumerate(batch.schema.names):
                if name in texts:
                    all_texts, prints, group, size = columns[i], [], [], 0
                    for text in all_texts:
                        group.append(text.as_py() or "")
                        size += len(group[-1])
                        if size >= GROUP_CHARS:
                            prints.append(fingerprint(group))
                            group, size = [], 0
                    flat = np.concatenate([*prints, fingerprint(group)]).ravel()
                    ends = np.arange(len(all_texts) + 1, dtype=np.int32) * (BITS // 64)
                    columns[i] = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return rows.withColumns({c: F.col(c).cast("string") for c in texts}).mapInArrow(run, schema)


def likeness(a: Column, b: Column) -> Column:
    """About the share of two walks that is the same: 1 for equal fingerprints, near 0 for unrelated ones."""
    different = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    return F.greatest(F.lit(0.0), 1 - 2 * different / F.lit(BITS))


def as_text(prints: Column) -> Column:
    """A fingerprint in hexadecimal digits."""
    return F.array_join(F.transform(prints, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def band_sizes(rows: int, threshold: float = THRESHOLD, recall: float = 0.99) -> tuple[int, int]:
    """Bits in a band, so that unrelated fingerprints rarely meet, and bands to find a pair at the threshold."""
    bits = max(8, math.ceil(math.log2(max(rows, 1))) + 6)
    return bits, math.ceil(math.log(1 - recall) / math.log1p(-((1 + threshold) / 2) ** bits))


def _compare(threshold: float):
    """For each member of a cell, the lowest row of those it is linked with there."""
    keys = ["band", "key", "low", "high"]

    def cell(table: pa.Table) -> pa.RecordBatch:
        rows, part = table.column("row").to_numpy(), table.column("part").to_numpy()
        prints = np.array(table.column("print").to_pylist(), np.int64)
        signs = np.unpackbits(prints.view(np.uint8), axis=1).astype(np.float32) * 2 - 1
        linked = signs @ signs.T >= threshold * BITS
        if table.column("low")[0].as_py() != table.column("high")[0].as_py():
            linked &= part[:, None] != part[None, :]
        group, before = np.arange(len(rows)), None
        while before is None or (group != before).any():
            before = group
            group = np.minimum(before, np.where(linked, before[None, :], len(rows)).min(axis=1))
        some = group != np.arange(len(rows))
        return pa.RecordBatch.from_arrays([pa.array(rows[some]), pa.array(rows[group[some]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            key = np.stack([held.column(k).to_numpy() for k in keys])
            ends = (np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1).tolist()
            for a, b in zip([0, *ends], ends):
                if b - a > 1:
                    yield cell(held.slice(a, b - a))
            held = held.slice(ends[-1]) if ends else held
        if held is not None and held.num_rows > 1:
            yield cell(held)

    return run


def find_alike(prints: DataFrame, writer: session.TableWriter, threshold: float = THRESHOLD) -> DataFrame:
    """``row, first`` of rows given as ``row, print``: the lowest row of those joined by a likeness of ``threshold``.

    Equal fingerprints are one member of the search.  A crowded band is dealt out
    in cells of two bounded parts each, which together hold all of its pairs.
    """
    members = store(prints.groupBy("print").agg(F.min("row").alias("row")), writer, "members")
    bits, bands = band_sizes(members.count(), threshold)
    rng = np.random.default_rng(SEED)
    chosen = np.zeros((bands, BITS), np.uint8)
    for band in chosen:
        band[rng.choice(BITS, bits, replace=False)] = 1
    masks = np.packbits(chosen, axis=1).view(">i8").astype(np.int64).tolist()
    sampled = [F.xxhash64(*(F.col("print")[i].bitwiseAND(F.lit(m)) for i, m in enumerate(mask) if m)) for mask in masks]
    keys = members.select("row", F.posexplode(F.array(*sampled)).alias("band", "key"))
    crowds = keys.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "band", "key", F.ceil(F.col("n") / PART_MEMBERS).cast("int").alias("parts"))
    met = store(keys.join(crowds, ["band", "key"]), writer, "met")
    cells = met.join(members, "row").withColumn("part", F.pmod(F.xxhash64("row"), "parts").cast("int")).withColumn(
        "with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "band", "key", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"), "row", "part", "print")
    order = ["band", "key", "low", "high"]
    links = cells.repartition(*order).sortWithinPartitions(*order, "row").mapInArrow(_compare(threshold), "a long, b long")
    joined = components(store(links, writer, "links"), writer).select("row", F.col("root").alias("first"))
    firsts = members.join(joined, "row", "left").select("print", F.coalesce("first", "row").alias("first"))
    return prints.join(firsts, "print").select("row", "first")
