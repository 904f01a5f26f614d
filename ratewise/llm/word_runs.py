"""Periodic runs: stretches of a text in which a group of words repeats back to back.

A run has a smallest period q, so that words q apart are identical, and no
neighbouring word extends it.  A suffix automaton grows by one word at a time.
Its suffix links form a tree, in which the path from the new state to the root
holds all stretches that end at the new word.  A link-cut tree keeps that path
in segments of states with the same last occurrence.  Each new word recolours
the path (an access), and every segment it meets tells how far back its longest
stretch last ended.  A stretch that last ended one period ago, and spans several
periods, lies in a run, which is then extended word by word in both directions.

Most words of most texts can't be in a run, because one of their neighbours does
not come again soon enough.  ``repetitive`` finds the remaining parts from the
distances between equal words, so only those pass through the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_PERIODS = 4
MIN_WORDS = 6

Run = tuple[int, int, int]  # start, length, period


def number_words(words: list[bytes]) -> np.ndarray:
    """A number for each word, the same for equal words."""
    seen: dict[bytes, int] = {}
    return np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))


def repetitive(words: np.ndarray, periods: int = MIN_PERIODS) -> list[tuple[int, int]]:
    """Parts of the text, as (start, end), that together contain every run of ``periods`` periods.

    After the first period of a run, every word occurs at most one period
    earlier.  So a run with a period of up to ``reach`` words contains more than
    ``(periods - 1) * reach / 2`` words in a row that are at most ``reach`` from
    their last occurrence.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    back = np.full(n, n + 1)
    same = words[order[1:]] == words[order[:-1]]
    back[order[1:][same]] = np.diff(order)[same]
    parts, far, reach = [], np.arange(n), 1
    while (periods - 1) * reach < 2 * n:
        far = far[back[far] > reach]
        edges = np.concatenate([[-1], far, [n]])
        long = np.flatnonzero(np.diff(edges) - 1 >= (periods - 1) * (reach // 2 + 1))
        parts += [(max(0, int(edges[k]) + 1 - reach), int(edges[k + 1])) for k in long]
        reach *= 2
    merged: list[tuple[int, int]] = []
    for start, end in sorted(parts):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _alike(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, in direction ``step``, equal the word one ``period`` away on the run's side."""
    count, width = 0, 16
    while True:
        if step > 0:
            here = words[at + count : at + count + width]
            there = words[at + count - period : at + count - period + len(here)]
        else:
            end = at - count + 1
            here = words[max(0, end - width) : end][::-1]
            there = words[max(0, end - width) + period : end + period][::-1]
        wrong = np.flatnonzero(here != there)
        if len(wrong):
            return count + int(wrong[0])
        count += len(here)
        if len(here) < width:
            return count
        width *= 2


class SuffixPaths:
    """A suffix automaton over words whose suffix links are held in a link-cut tree.

    State 0 means none and state 1 is the root.  ``left``, ``right`` and ``up``
    are the splay trees of the path segments; ``ends`` holds, at the top of each
    splay tree, where the segment's stretches last ended.
    """

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}, {}]
        self.link, self.length = [0, 0], [0, 0]
        self.left, self.right, self.up, self.ends = [0, 0], [0, 0], [0, 0], [-1, -1]
        self.last, self.size = 1, 0

    def _state(self, length: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.length.append(length)
        for column in (self.link, self.left, self.right, self.up):
            column.append(0)
        self.ends.append(-1)
        return len(self.length) - 1

    def _to_top(self, x: int) -> None:
        """Splay ``x`` to the top of its segment."""
        left, right, up = self.left, self.right, self.up
        while True:
            p = up[x]
            if not p or (left[p] != x and right[p] != x):
                return
            g = up[p]
            inner = g and (left[g] == p or right[g] == p)
            if inner and (left[g] == p) == (left[p] == x):
                self._rotate(p)
            elif inner:
                self._rotate(x)
            self._rotate(x)

    def _rotate(self, x: int) -> None:
        left, right, up = self.left, self.right, self.up
        p = up[x]
        g = up[p]
        if left[p] == x:
            child = left[p] = right[x]
            right[x] = p
        else:
            child = right[p] = left[x]
            left[x] = p
        if child:
            up[child] = p
        up[p], up[x] = x, g
        if g and left[g] == p:
            left[g] = x
        elif g and right[g] == p:
            right[g] = x
        else:
            self.ends[x] = self.ends[p]

    def append(self, word: int) -> list[tuple[int, int]]:
        """Add a word; return (distance, length) of each segment between its state and the root.

        ``length`` is that of the longest stretch which ends here and last ended
        ``distance`` words ago.
        """
        moves, link, length = self.next, self.link, self.length
        at = self.size
        self.size = at + 1
        new = self._state(at + 1, {})
        p, self.last = self.last, new
        while p and word not in moves[p]:
            moves[p][word] = new
            p = link[p]
        if not p:
            parent = 1
        else:
            parent = q = moves[p][word]
            if length[q] != length[p] + 1:
                parent = self._split(q, length[p] + 1)
                while p and moves[p].get(word) == q:
                    moves[p][word] = parent
                    p = link[p]
        link[new] = self.up[new] = parent
        return self._recolour(new, at)

    def _split(self, q: int, size: int) -> int:
        """A new state for the shorter stretches of ``q``, placed above it in the same segment."""
        short = self._state(size, dict(self.next[q]))
        self.link[short], self.link[q] = self.link[q], short
        self._to_top(q)
        above = self.left[q]
        self.left[short], self.left[q], self.up[short] = above, short, q
        if above:
            self.up[above] = short
        return short

    def _recolour(self, state: int, at: int) -> list[tuple[int, int]]:
        right, up, ends, length = self.right, self.up, self.ends, self.length
        met, below, x = [], state, up[state]
        while x:
            self._to_top(x)
            end = ends[x]
            met.append((at - end, length[x]))
            if right[x]:
                ends[right[x]] = end
            right[x], below = below, x
            x = up[x]
        self._to_top(state)
        ends[state] = at
        return met


def find_runs(words: np.ndarray, periods: int = MIN_PERIODS, least: int = MIN_WORDS) -> list[Run]:
    """All runs of at least ``periods`` periods and ``least`` words, by start and period."""
    found = []
    for start, end in repetitive(words, periods):
        paths, known = SuffixPaths(), {}
        for at, word in enumerate(words[start:end].tolist(), start):
            for period, length in paths.append(word):
                if length >= (periods - 1) * period and known.get(period, 0) <= at:
                    known[period] = stop = at + 1 + _alike(words, at + 1, period, 1)
                    first = at - period + 1 - _alike(words, at - period, period, -1)
                    if stop - first >= least:
                        found.append((first, stop - first, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def without_repeats(words: list[bytes], runs: list[Run]) -> bytes:
    """The words that no run contains after its first period, joined by spaces."""
    if not runs:
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)])


def mark_runs(docs: DataFrame, periods: int = MIN_PERIODS, least: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of documents given as ``doc_id, text``.

    ``runs`` lists start (word number from 0), length and period of every run,
    by start and period; ``collapsed`` is the text with each run cut down to its
    first period, words joined by single spaces.  Words end at ASCII white space.
    Null and empty texts have no runs and an empty ``collapsed``.  Each row is
    handled by itself, repeated ids too; other columns are ignored.
    """
    pair = [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                found = find_runs(number_words(words), periods, least)
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                texts.append(without_repeats(words, found).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(runs, pa.list_(pa.struct(pair))), pa.array(texts, pa.string())],
                names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(marked: DataFrame) -> DataFrame:
    """Per document: number of runs, the one with the most periods, and digests of all runs and of the collapsed text.

    Among runs with equally many periods the first counts, then that with the
    smallest period.  Ratios are compared exactly, as products.  A document
    without runs has nulls there.
    """
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    top = F.aggregate(F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.get("runs", F.lit(0)),
                      lambda best, r: F.when(more(r, best), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return marked.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(F.lit(1000) * F.col("top.length") / F.col("top.period")).cast("long").alias("exponent_milli"),
        digest(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "")).alias("runs_sha256"),
        digest(F.col("collapsed")).alias("collapsed_sha256"))
