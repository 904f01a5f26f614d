"""Periodic runs against a plain search over all periods."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewise.llm import word_runs

SCHEMA = "doc_id long, text string, runs string, period long"


def all_runs(words, periods=4, least=6):
    found = []
    for q in range(1, len(words) // periods + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            part = words[i : j + q]
            if j > i and len(part) >= max(least, periods * q):
                if not any(part[d:] == part[:-d] for d in range(1, q)):
                    found.append((i, len(part), q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), min_size=1, max_size=7),
       st.integers(0, 40), st.lists(st.integers(0, 2), max_size=12))
def test_runs_equal_a_plain_search(before, unit, size, after):
    words = before + (unit * size)[:size] + after
    assert word_runs.find_runs(np.array(words, np.int64)) == all_runs(words)


def test_periods_and_shortest_run_are_parameters():
    words = np.array([1, 2, 1, 2, 1, 2, 3])
    assert word_runs.find_runs(words) == []
    assert word_runs.find_runs(words, periods=3) == [(0, 6, 2)]
    assert word_runs.find_runs(words, periods=3, least=7) == []


#: Null, empty, blank, very long and repeated rows; the last columns clash with names used inside.
TEXTS = [(1, None), (2, ""), (3, " \n\t"), (4, "a b " * 4 + "c"), (4, "a b " * 4 + "c"), (5, "no run here at all"),
         (None, "x " * 6), (6, "é é " * 5 + "A a A a"), (7, "one two three " * 20_000), (8, "q " * 5)]


def test_documents_with_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, "r", 0) for i, t in TEXTS], SCHEMA)
    got = sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in word_runs.mark_runs(docs).collect())
    want = []
    for i, text in TEXTS:
        words = (text or "").encode().split()
        runs = [(0, 60_000, 3)] if i == 7 else all_runs(words)
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        want.append((i or 0, runs, b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()))
    assert got == sorted(want)


def test_digests_name_the_run_with_most_periods(spark):
    text = "a b " * 4 + "c " + "d " * 6 + "e " + "f " * 6
    rows = spark.createDataFrame([(1, text), (2, "plain")], "doc_id long, text string")
    first, second = word_runs.run_digests(word_runs.mark_runs(rows)).orderBy("doc_id").collect()
    assert first[1:6] == (3, 9, 6, 1, 6000)
    assert first["runs_sha256"] == hashlib.sha256(b"0,8,2\n9,6,1\n16,6,1\n").hexdigest()
    assert first["collapsed_sha256"] == hashlib.sha256(b"a b c d e f").hexdigest()
    assert second[1:6] == (0, None, None, None, None) and second["runs_sha256"] == hashlib.sha256(b"").hexdigest()


def test_no_documents(spark):
    assert word_runs.mark_runs(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("size", [1, 7, 500])
def test_parts_cover_every_run(size):
    rng = np.random.default_rng(size)
    for _ in range(20):
        words = rng.integers(0, 50, 600)
        start, period = int(rng.integers(0, 300)), int(rng.integers(1, 60))
        end = min(600, start + 4 * period + size)
        words[start:end] = words[start + (np.arange(end - start) % period)]
        parts = word_runs.repetitive(words)
        assert all(any(a <= s and s + n <= b for a, b in parts) for s, n, _ in all_runs(words.tolist()))
