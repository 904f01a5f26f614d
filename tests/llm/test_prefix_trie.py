"""The prefix trie against one built in plain Python. All turns are made up for these tests."""

import hashlib
from collections import defaultdict

import pytest

from ratewise import session
from ratewise.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, a string"
LONG = [(50 + k, t, "user", f"{t % 3}") for k in range(3) for t in range(40 - k)]
ROWS = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (2, 0, "user", "hi"), (2, 1, "assistant", "no"),
    (3, 0, "user", "hi"), (3, 1, "assistant", "hello"), (10, 0, "user", "hi"), (10, 1, "assistant", "hello"),
    (4, None, "user", "hi"), (4, 5, None, None), (5, 5, "user", "hi"), (5, 7, "", ""), (6, 0, "user", "x" * 50_000),
    (7, 0, "user", "hi"), (7, 0, "user", "hi"), (8, 0, "use", "rhi"), (None, 0, "user", "hi"), (9, None, None, None), *LONG,
]


def plain_trie(rows, ids=()):
    turns = defaultdict(list, {c: [] for c in ids})
    for c, t, r, x in rows:
        if c is not None:
            turns[c].append((t is not None, t or 0, r or "", x or ""))
    texts = {c: tuple(t[2:] for t in sorted(v)) for c, v in turns.items()}
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in texts.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    out = set()
    for node, m in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(m) if len(texts[c]) == len(node))
        out.add((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]),
                 sum(not children[n] for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def built(spark, rows, ids=None, **options):
    turns = spark.createDataFrame([(*r, 0, "a") for r in rows], SCHEMA)
    extra = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None
    got = prefix_trie.build_trie(turns, session.TableWriter(spark, "test_trie"), extra, **options).collect()
    assert len(got) == len(set(got))
    return {tuple(r) for r in got}


@pytest.mark.parametrize("ids", [None, [1, 70, 71]])
def test_trie_with_odd_rows(spark, ids):
    assert built(spark, ROWS, ids) == plain_trie(ROWS, ids or ())


def test_long_conversations_in_chunks_and_a_crowded_sketch(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHUNK_TURNS", 3)
    monkeypatch.setattr(prefix_trie, "BLOCK_CELLS", 8)
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", 2)
    assert built(spark, ROWS, most_cells=8) == plain_trie(ROWS)


def test_no_conversations(spark):
    assert built(spark, []) == set()
