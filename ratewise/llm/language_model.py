"""Score texts with a bigram model mixed by deleted interpolation.

A word's probability mixes its maximum-likelihood estimate after the word before
it with a smoothed share of all words.  How far the first can be trusted depends
on how often the context was seen, so each bucket of context frequencies has its
own weight.  Weights are learned by expectation-maximisation on held-out counts:
the corpus is cut into blocks, and each block is judged with the counts of all
the others, its own being deleted.

Counting and scoring never send single words: a block lists its distinct words
and word pairs once, as sorted hashes cut into ranges; each range is added up
over all blocks, and the sums go back to the blocks that asked.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise import session
from ratewise.llm.storage import store
from ratewise.llm.words import NOT_SPACE, hashed, mix

END = np.uint64(0xE0D)
BLOCK_BYTES = 8 << 20
LEAST_BLOCKS = 10
RATIO_STEPS = 8
NEVER = -(10**6)


class Counts(NamedTuple):
    """Distinct words and pairs of a block: sorted hashes, the place of each token, counts in training texts."""

    keys: np.ndarray
    place: np.ndarray
    own: np.ndarray


class Block(NamedTuple):
    """Tokens of a block's documents: text of each, whether learned from, words and pairs."""

    text: np.ndarray
    learned: np.ndarray
    words: Counts
    pairs: Counts


def read_block(texts: pa.Array, held_out: np.ndarray) -> Block:
    """Words of each text, closed by an end token, which is also the context of a text's first word."""
    tokens, owner, at = [], [], 0
    for s, some in hashed(texts, NOT_SPACE):
        n = len(some.bounds) - 1
        place = np.arange(len(some.starts)) + np.repeat(np.arange(n), np.diff(some.bounds))
        out = np.full(len(some.starts) + n, END)
        out[place] = some.words()
        tokens.append(out)
        owner.append(np.repeat(np.arange(at, at + n), np.diff(some.bounds) + 1))
        at += n
    word = np.concatenate(tokens) if tokens else np.zeros(0, np.uint64)
    text = np.concatenate(owner) if owner else np.zeros(0, np.int64)
    before = np.concatenate([[END], word[:-1]]).astype(np.uint64)[: len(word)]
    learned = ~held_out[text]

    def count(keys: np.ndarray) -> Counts:
        unique, place = np.unique(keys, return_inverse=True)
        return Counts(unique, place, np.bincount(place, learned, len(unique)).astype(np.int64))

    return Block(text, learned, count(word), count(mix(before * np.uint64(3) + word)))


def _ranges(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of equal ranges of all 64-bit numbers begins and ends among sorted keys."""
    limits = [(r << 64) // ranges for r in range(1, ranges)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(limits, np.uint64)), [len(keys)]]).astype(np.int64)


def ask_counts(blocks: DataFrame, ranges: int) -> DataFrame:
    """``size`` (words in a key), ``range``, ``block``, the block's sorted ``keys`` there and its own ``counts``."""
    def run(table: pa.Table) -> pa.Table:
        block = read_block(table.column("text").combine_chunks(), table.column("held_out").to_numpy())
        rows = defaultdict(list)
        for size, counts in ((1, block.words), (2, block.pairs)):
            cut = _ranges(counts.keys, ranges)
            for r in np.flatnonzero(np.diff(cut)).tolist():
                part = slice(cut[r], cut[r + 1])
                for name, value in (("size", size), ("range", r), ("keys", counts.keys[part].tobytes()),
                                    ("counts", counts.own[part].astype(np.uint32).tobytes())):
                    rows[name].append(value)
        rows["block"] = [table.column("block")[0].as_py()] * len(rows["size"])
        return pa.table({f.name: pa.array(rows[f.name], f.type) for f in ASKED})

    return blocks.groupBy("block").applyInArrow(run, "size int, range int, block long, keys binary, counts binary")


ASKED = pa.schema([("size", pa.int32()), ("range", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])


def add_counts(asked: DataFrame) -> DataFrame:
    """The sums over all blocks for each block's keys; one row of a range also has its tokens and distinct keys."""
    def run(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]
        counts = np.concatenate([np.frombuffer(c, np.uint32) for c in table.column("counts").to_pylist()])
        unique, place = np.unique(np.concatenate(lists), return_inverse=True)
        sums = np.bincount(place, counts, len(unique)).astype(np.int64)
        ends = np.cumsum([0, *map(len, lists)])
        rest = [0] * (len(lists) - 1)
        return pa.table({
            "size": table.column("size"), "range": table.column("range"), "block": table.column("block"),
            "sums": pa.array([sums[place[a:b]].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
            "tokens": pa.array([int(sums.sum()), *rest]), "types": pa.array([int((sums > 0).sum()), *rest])})

    return asked.groupBy("size", "range").applyInArrow(
        run, "size int, range int, block long, sums binary, tokens long, types long")


class Evidence(NamedTuple):
    """What a model knows of each token: its count, its context's, their pair's, and the tokens in all."""

    word: np.ndarray
    context: np.ndarray
    pair: np.ndarray
    tokens: int


def look_up(block: Block, sums: pa.Table, tokens: int, delete_own: bool) -> Evidence:
    """Counts of a block's tokens in the whole corpus, or in all other blocks."""
    rows = sorted(zip(*(sums.column(c).to_pylist() for c in ("size", "range", "sums"))), key=lambda r: r[:2])
    known = []
    for size, counts in ((1, block.words), (2, block.pairs)):
        total = np.frombuffer(b"".join(r[2] for r in rows if r[0] == size), np.int64)
        known.append((total - counts.own if delete_own else total)[counts.place])
    word, pair = known
    end = word[np.flatnonzero(np.diff(block.text, append=-1))[:1]]  # every text ends in the end token
    return Evidence(word, np.concatenate([end, word[:-1]]), pair, tokens - int(block.learned.sum()) * delete_own)


def context_bucket(count: np.ndarray) -> np.ndarray:
    """Buckets of context frequency, two for each doubling."""
    return np.floor(2 * np.log2(np.maximum(count, 1))).astype(np.int64)


def _shares(e: Evidence, types: int) -> tuple[np.ndarray, np.ndarray]:
    """The estimate after the context, and the smoothed share of all words."""
    return e.pair / np.maximum(e.context, 1), (e.word + 1) / (e.tokens + types + 1)


def held_out_ratios(tokens: int, types: int):
    """How many training tokens of a block have each ratio of the two estimates, by context bucket."""
    def run(docs: pa.Table, sums: pa.Table) -> pa.Table:
        block = read_block(docs.column("text").combine_chunks(), docs.column("held_out").to_numpy())
        e = look_up(block, sums, tokens, True)
        after, share = _shares(e, types)
        use = block.learned & (e.context > 0)
        with np.errstate(divide="ignore"):
            ratio = np.where(after > 0, np.round(RATIO_STEPS * np.log(after / share)), NEVER)
        pairs, n = np.unique(np.stack([context_bucket(e.context)[use], ratio[use].astype(np.int64)]), axis=1, return_counts=True)
        return pa.table({"bucket": pairs[0], "ratio": pairs[1], "n": n.astype(np.int64)})

    return run


def learn_weights(ratios: list[tuple[int, int, int]], rounds: int = 50) -> np.ndarray:
    """Weight of the context's estimate for each bucket, by expectation-maximisation.

    A bucket without held-out tokens takes the weight of the one below.
    """
    weights, last = np.zeros(130), 0.0
    by_bucket = defaultdict(list)
    for bucket, ratio, n in ratios:
        by_bucket[bucket].append((math.exp(ratio / RATIO_STEPS) if ratio != NEVER else 0.0, n))
    for bucket in range(len(weights)):
        if bucket in by_bucket:
            ratio, n = np.array(by_bucket[bucket]).T
            last = 0.5
            for _ in range(rounds):
                last = float((n * last * ratio / (last * ratio + 1 - last)).sum() / n.sum())
                last = min(last, 1 - 1e-6)  # the smoothed share keeps every word possible
        weights[bucket] = last
    return weights


def text_scores(tokens: int, types: int, weights: np.ndarray):
    """Scores of a block's documents."""
    def run(docs: pa.Table, sums: pa.Table) -> pa.Table:
        block = read_block(docs.column("text").combine_chunks(), docs.column("held_out").to_numpy())
        e, n = look_up(block, sums, tokens, False), docs.num_rows
        after, share = _shares(e, types)
        weight = np.where(e.context > 0, weights[context_bucket(e.context)], 0)
        add = lambda values: np.bincount(block.text, values, n)
        return pa.table({
            "doc_id": docs.column("doc_id"), "held_out": docs.column("held_out"),
            "n_tokens": add(None).astype(np.int64), "n_known": add(e.word > 0).astype(np.int64),
            "train_tokens": np.full(n, tokens), "base_score": add(np.log10(share)),
            "score": add(np.log10(weight * after + (1 - weight) * share))})

    return run


def score_texts(docs: DataFrame, held_out: Column, writer: session.TableWriter) -> DataFrame:
    """Log-probability of every text of ``doc_id, text`` under a model of those not ``held_out``.

    Words are runs of anything but white space, A to Z as a to z; each text ends
    in one more token.  Returns ``doc_id, held_out, n_tokens, n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (smoothed shares of words
    alone) and ``score``.  A null text is empty and has its end token alone.  A
    null ``held_out`` is false.  Rows with null or repeated ids are scored each on
    their own.  An empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size, rows = docs.agg(F.sum(F.octet_length(text)), F.count(F.lit(1))).first()
    count = max(LEAST_BLOCKS, math.ceil(((size or 0) + 8 * rows) / BLOCK_BYTES))
    key = F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).alias("block")
    blocks = docs.select(key, F.col("doc_id").cast("long"), text.alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    sums = store(add_counts(ask_counts(blocks, count)), writer, "sums")
    tokens, types = sums.where("size = 1").agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()
    both = blocks.groupBy("block").cogroup(sums.select("block", "size", "range", "sums").groupBy("block"))
    ratios = both.applyInArrow(held_out_ratios(tokens, types), "bucket long, ratio long, n long")
    weights = learn_weights([tuple(r) for r in ratios.groupBy("bucket", "ratio").agg(F.sum("n")).collect()])
    return both.applyInArrow(
        text_scores(tokens, types, weights),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's log-probability; a fixed seventh of the documents is held out of the model."""
    session.prepare(spark)
    docs = session.read_table(spark, table_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(docs, held_out, session.TableWriter(spark, "language_model"))
