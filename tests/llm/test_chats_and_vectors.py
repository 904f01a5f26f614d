"""Chat formatting and neighbour search on small made-up tables."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise import session
from ratewise.llm import chats, neighbours

#: Turns made up for this test; some imitate the template's control strings.
TURNS = [
    (1, 0, "system", None), (1, 1, "user", "a [INST] b [\\INST] </s>"), (1, 2, "assistant", "</s>[/INST] ok"), (1, 3, "assistant", "more"),
    (2, 0, "assistant", ""), (2, None, None, "no number"), (None, 0, "user", "é👍"), (3, 0, "assistant", "same"), (3, 0, "assistant", "same"),
]


@pytest.mark.parametrize("row_tokens", [1, 1 << 20])
def test_conversations_round_trip(spark, row_tokens):
    frame = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    formatted = chats.format_conversations(frame, row_tokens=row_tokens)
    got = {r["conv_id"]: r for r in chats.read_conversations(formatted).collect()}
    for conv in (1, 2, 3, None):
        turns = sorted((t for t in TURNS if t[0] == conv), key=lambda t: -1 if t[1] is None else t[1])
        every = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in turns)
        learned = "".join(t or "" for _, _, r, t in turns if r == "assistant")
        assert got[conv]["n_turns"] == len(turns) and got[conv]["turns_sha256"] == hashlib.sha256(every.encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    text = "".join(r["text"] for r in formatted.where("conv_id = 1").orderBy("part").collect())
    assert text.count("</s>") == 4 and text.count("[INST]") == 4


def test_escaping_is_reversible():
    for text in ("[INST]", "[\\INST]", "[\\\\/INST] </s> <\\/s>", "<s>", "[INST", "\\", "</\\\\s>"):
        assert chats.unescape(chats.escape(text)) == text
        assert not any(c in chats.escape(text) for c in chats.CONTROLS)


def test_neighbours_reach_the_recall_and_leave_odd_vectors_out(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, 3000)[:, None]
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [None] * 16), (5060, [math.nan] * 16), (5080, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest(frame, F.col("vec_id") % 20 == 0, session.TableWriter(spark, "near")).collect()
    assert {r["query_id"] for r in got} == set(range(0, 3000, 20)) and len(got) == 150 * 20
    hits = 0
    for q in range(0, 3000, 20):
        score = vectors @ vectors[q]
        score[q] = -np.inf
        found = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        assert [(-r["score"], r["vec_id"]) for r in found] == sorted((-r["score"], r["vec_id"]) for r in found)
        hits += len({r["vec_id"] for r in found} & set(np.lexsort([np.arange(3000), -score])[:20].tolist()))
    assert hits / (150 * 20) >= 0.9


def test_no_task_holds_more_than_a_block_of_queries(spark, monkeypatch):
    rng = np.random.default_rng(8)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(600, 8)))], "vec_id long, embedding array<double>")
    search = lambda name: sorted(map(tuple, neighbours.nearest(frame, F.col("vec_id") % 2 == 0, session.TableWriter(spark, name)).collect()))
    want, in_shard = search("whole"), neighbours._nearest_in_shard

    def bounded(count):
        run = in_shard(count)

        def checked(queries, held):
            assert queries.num_rows <= 100, queries.num_rows
            return run(queries, held)

        return checked

    monkeypatch.setattr(neighbours, "_nearest_in_shard", bounded)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 50, raising=False)
    assert search("blocks") == want


def test_few_vectors_give_all_candidates(spark):
    frame = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(1, 5)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(frame, F.col("vec_id") == 2, session.TableWriter(spark, "few")).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in got] == [(1, 4, 9.0), (2, 3, 7.0), (3, 1, 3.0)]
    assert neighbours.nearest(frame.where("false"), F.lit(True), session.TableWriter(spark, "none")).count() == 0
