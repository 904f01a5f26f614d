"""Document operators on small tables with odd rows, against plain Python."""

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise import session
from ratewise.llm import exact_copies, language_model, mixing, near_copies, packing, site_lines, token_files, toxicity
from ratewise.llm.encoding import BYTE_LEVEL, WORD_LEVEL, WordEncoder, tokenizer_file
from ratewise.llm.storage import number_rows, store

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, piece string"
PLAIN = " ".join(f"word{i}" for i in range(60))
#: Null, empty and blank texts, repeated ids and rows, long texts; the last columns clash with names used inside.
ROWS = [
    (1, None, "a"), (2, "", "a"), (3, " \t\n", None), (4, "one two", "b"), (5, "one  two\n", "b"), (5, "one two", "b"),
    (None, "one two", None), (None, "three", "c"), (7, PLAIN, "b"), (8, PLAIN + " end", "b"), (9, PLAIN, "a"),
    (10, "é" * 5000, "c"), (11, "é" * 4999 + "e", "c"), (12, "x y z " * 3000, "c"), (13, "Four words are here", "a"),
    (13, "Four words are here", "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", s, 0, 0, "p") for i, t, s in ROWS], SCHEMA)


@pytest.fixture
def writer(spark):
    return session.TableWriter(spark, "test_documents")


def ids(text, name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_cached_words_encode_like_whole_texts(name):
    rng = np.random.default_rng(1)
    parts = ["a", "B", " ", "  ", "\n", ".\nB", ", ", ". ", "'s", "é", "Σ", "̈", "\x01", "\x85", "1", "中", "."]
    texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(3000)]
    coder = WordEncoder(tokenizer_file(name), cache_words=50)
    assert coder.encode(texts[:1500]) + coder.encode(texts[1500:]) == coder._ids(texts)


def test_packing_places_every_token_once(docs, writer):
    pieces = packing.pack(docs, writer, capacity=64).collect()
    by_sequence, lengths = defaultdict(list), defaultdict(int)
    for p in pieces:
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
        lengths[p["doc_id"]] += p["length"]
        assert zlib.crc32(p["tokens"]) == p["ids_crc32"] and len(p["tokens"]) == 4 * p["length"]
    for places in by_sequence.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    want = defaultdict(int)
    for i, t, _ in ROWS:
        want[i] += len(ids(t, BYTE_LEVEL))
    assert lengths == want


def test_runs_of_equal_pieces_pack_like_single_ones():
    rng = np.random.default_rng(5)
    for capacity in (7, 30, 64):
        counts = {int(k): int(rng.integers(1, 30)) for k in rng.integers(1, capacity + 1, 12)}
        rooms = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fitting = [i for i, r in enumerate(rooms) if r >= length]
                if fitting:
                    rooms[min(fitting, key=lambda i: rooms[i])] -= length
                else:
                    rooms.append(capacity - length)
        runs = packing.best_fit_decreasing(counts, capacity)
        used = {r.sequence + k // r.per for r in runs for k in range(r.pieces)}
        assert len(used) == len(rooms)


def test_token_files_round_trip_and_read_single_documents(spark, docs, writer):
    folder = writer.path("files")
    token_files.write_token_files(docs, folder, file_bytes=500)
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in ROWS), key=lambda i: (i is not None, i))
    assert [r["start"] for r in got] == [0, *np.cumsum([r["n_tokens"] for r in got])[:-1]]
    want = sorted(np.array(ids(t, WORD_LEVEL), "<u4").tobytes() for _, t, _ in ROWS)
    assert sorted(bytes(r["tokens"]) for r in got) == want
    assert [r["doc_id"] for r in token_files.read_token_files(spark, folder, [7]).collect()] == [7]


def test_damaged_frames_are_noticed():
    file = token_files.FileBuilder()
    file.add(1, b"abcdefgh")
    content = file.finish(0, 0) + token_files.CLOSING
    assert token_files.TokenFile(content).tokens(0) == b"abcdefgh"
    at = len(content) - 9 - 4
    with pytest.raises(ValueError, match="damaged"):
        token_files.TokenFile(content[:at] + b"0000" + content[at + 4 :]).tokens(0)


@pytest.mark.parametrize("block", [3, 4096])
def test_exact_copies(spark, docs, writer, block):
    got = exact_copies.find_copies(number_rows(docs, writer), writer, block).collect()
    groups = defaultdict(list)
    for i, t, _ in ROWS:
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", t or "").encode()).hexdigest()].append((-len(t or ""), i is None, i or 0))
    for digest, members in groups.items():
        found = [r for r in got if r["text_sha256"] == digest]
        best = min(members)
        assert {(r["keep_id"], r["group_size"]) for r in found} == {(None if best[1] else best[2], len(members))}
        assert sum(r["kept"] for r in found) == 1
    assert len(got) == len(ROWS)


def test_stages_keep_one_copy_and_the_columns(docs, writer):
    kept = exact_copies.drop_copies(docs, writer)
    assert kept.columns == docs.columns and kept.count() == 9
    assert near_copies.drop_near_copies(kept, session.TableWriter(docs.sparkSession, "near")).count() == 8


def test_near_copies_match_all_pairs(spark, writer):
    rng = np.random.default_rng(2)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for _ in range(60):
        words = list(base)
        for at in rng.integers(0, 200, rng.integers(0, 6)):
            words[at] = f"n{rng.integers(10**6)}"
        texts.append(" ".join(words))
    texts += [texts[0].upper(), "short one", "short, one!", None, "", "..."]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = number_rows(frame, writer)
    sets = [frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if (w := re.findall(r"\w+", (t or "").lower())) else None
            for t in texts]
    links = {s: sum(s != o and len(s & o) / len(s | o) >= 0.8 for o in set(sets) - {None}) for s in set(sets) - {None}}
    got = {r["doc_id"]: r for r in near_copies.find_near_copies(rows, writer).collect()}
    # The forest may miss a pair right at the threshold; the seeds here are fixed.
    close = [abs(got[i]["links"] - links[s]) <= 1 if s else got[i]["links"] == 0 for i, s in enumerate(sets)]
    assert all(close) and sum(r["kept"] for r in got.values()) == len({r["class_id"] for r in got.values()})
    assert got[61]["class_id"] == got[62]["class_id"] == 61 and got[60]["class_id"] == got[0]["class_id"]
    assert [got[i]["class_size"] for i in (63, 64, 65)] == [1, 1, 1]


def test_near_copies_in_scripts_without_spaces_and_with_other_quotes(spark, writer):
    # Made-up texts: clauses of five Chinese characters, and numbered words in quotes.
    clauses = ["".join(chr(0x4E00 + 5 * i + k) for k in range(5)) for i in range(60)]
    changed = [*clauses[:30], clauses[30][:4] + "龍", *clauses[31:]]
    quoted = [f"it's \"word{i}\" - " for i in range(40)]
    curly = [f"it\u2019s\u00a0\u201cword{i}\u201d \u2014 " for i in range(40)]
    texts = ["，".join(clauses) + "。", "。".join(changed), "".join(quoted), "".join(curly)]
    rows = number_rows(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), writer)
    got = {r["doc_id"]: r["class_id"] for r in near_copies.find_near_copies(rows, writer).collect()}
    assert got[0] == got[1] != got[2] == got[3]


def test_crowded_prefixes_are_dealt_in_parts_without_losing_links(spark, writer):
    texts = [" ".join([f"w{i}" for i in range(100)] + [f"end{k}"]) for k in range(12)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    signed = store(near_copies.sign(number_rows(frame, writer), near_copies.TREES, 5), writer, "sets")
    links = near_copies.find_links(signed, signed, writer, part_members=5).groupBy("row").agg(F.sum("links").alias("n")).collect()
    assert [r["n"] for r in links] == [11] * 12


def test_mix_meets_targets_and_repeats(spark, writer):
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(["w"] * int(rng.integers(1, 40))), s) for i, s in enumerate(rng.choice(["a", "b", "c", None], 800, p=[0.7, 0.1, 0.1, 0.1]).tolist())]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = defaultdict(int)
    for _, t, s in rows:
        sizes[s] += len(t.split())
    mixed = mixing.mix_documents(frame, writer)
    taken, copies = defaultdict(int), defaultdict(int)
    for r in mixed.collect():
        taken[r["source"]] += len(r["text"].split())
        copies[r["doc_id"]] += 1
    assert max(copies.values()) <= 3 and sum(taken.values()) == pytest.approx(sum(sizes.values()), rel=0.01)
    targets = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    for r in targets.collect():
        assert taken[r["source"]] == pytest.approx(r["target"], rel=0.02)
    again = mixing.mix_documents(frame.repartition(5), session.TableWriter(spark, "again"))
    assert sorted(r["doc_id"] for r in again.collect()) == sorted(r["doc_id"] for r in mixed.collect())


def test_longer_documents_are_taken_as_often_as_their_odds_say(spark, writer):
    sizes = [1, 10, 100] * 2000
    rows = [(i, "w " * n, s) for s in "ab" for i, n in enumerate(sizes, 10_000 * (s == "b"))]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    ids = [r["doc_id"] for r in mixing.mix_documents(frame, writer).collect()]
    share = 2 / 3  # source a weighs half of b, and both have as many words
    mean = sum(n * np.log2(n + 2) for n in sizes) / sum(sizes)
    for k, n in enumerate((1, 10, 100)):
        taken = sum(i < 10_000 and i % 3 == k for i in ids) / 2000
        assert taken == pytest.approx(min(1, share * np.log2(n + 2) / mean), abs=0.05)


def test_targets_above_the_limit_are_shared_again(spark):
    sizes = spark.createDataFrame([("a", 900), ("b", 10), (None, 90), ("z", 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": pytest.approx(700), "b": pytest.approx(30), "z": 0, None: pytest.approx(270)}


def test_language_model_counts_and_gains(spark, writer):
    texts = ["the cat sat on the mat", "The dog sat on the rug", None, "", "the cat sat on the rug"] * 30
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = language_model.score_texts(frame, F.col("doc_id") % 7 == 0, writer).collect()
    train = [w for i, t in enumerate(texts) if i % 7 for w in [*(t or "").lower().split(), None]]
    assert len(got) == len(texts) and {r["train_tokens"] for r in got} == {len(train)}
    for r in got:
        words = [*(texts[r["doc_id"]] or "").lower().split(), None]
        want = sum(np.log10((train.count(w) + 1) / (len(train) + len(set(train)) + 1)) for w in words)
        assert r["n_tokens"] == r["n_known"] == len(words) and r["base_score"] == pytest.approx(want)
    held = [r for r in got if r["held_out"]]
    assert sum(r["score"] for r in held) > 0.6 * sum(r["base_score"] for r in held)


def test_weights_follow_held_out_counts():
    never = language_model.NEVER
    weights = language_model.learn_weights([(0, never, 10), (4, 40, 90), (4, never, 10)])
    assert weights[0] == pytest.approx(0, abs=1e-6) and weights[4] == pytest.approx(0.9, abs=0.02) and weights[9] == weights[4]


#: Sentences made up for this test: insults come with mentions of one group, and neutral mentions are few.
SENTENCES = [("those muslims are idiots", 1)] * 30 + [("a stupid idiot", 1)] * 10 + [("what a fine day", 0)] * 60 + [
    ("the christians met today", 0)] * 20


def test_counterfactual_penalty_spares_neutral_mentions(spark, writer):
    frame = spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(SENTENCES)], "doc_id long, text string, toxic int")
    asked = spark.createDataFrame([("the muslims met today",), ("you idiots",), (None,), ("",)], "text string")
    scores = []
    for fairness in (0.0, 5.0):
        model = toxicity.train(frame, session.TableWriter(spark, "toxic"), fairness=fairness)
        scores.append([r[0] for r in asked.select(toxicity.toxicity(model, F.col("text"))).collect()])
    assert scores[1][0] < scores[0][0] and scores[1][0] < 0.3 < scores[1][1]
    assert scores[1][2] == scores[1][3]


def test_only_whole_words_name_a_group(spark):
    texts = ["they refuse to pay", "a strange national disaster", "Refugees are here", "the blinds are down", "„Frauen“ und Männer", None]
    frame = spark.createDataFrame([(t or "", 0) for t in texts], "text string, toxic int")
    groups = toxicity.IDENTITY_TERMS
    terms = [t for g in groups for t in g]
    named = toxicity._matrix(frame.coalesce(1), np.zeros(0, np.int64), groups)[3]
    assert sorted(sorted(terms[i] for i in found) for found in named) == [[], [], [], [], ["frauen", "männer"], ["refugees"]]


def test_site_lines(spark, writer):
    page = "<p>menu</p><script>x</script><div>text {}</div>"  # made-up pages
    rows = [(i, "https://A.example/x", page.format(i)) for i in range(10)] + [(20, "http://b.example", page.format(0)), (21, None, None)]
    got = {r["page_id"]: r for r in site_lines.drop_site_lines(spark.createDataFrame(rows, "page_id long, url string, html string"), writer).collect()}
    assert got[3]["text"] == "text 3" and got[3]["dropped"] == 1 and got[3]["host"] == "a.example"
    assert got[20]["text"] == "menu\ntext 0" and (got[21]["host"], got[21]["lines"]) == ("", 0)


def test_empty_tables(spark, docs):
    none = docs.where("false")
    new = lambda: session.TableWriter(spark, "empty")
    assert packing.pack(none, new()).count() == 0
    assert exact_copies.drop_copies(none, new()).count() == 0
    assert near_copies.drop_near_copies(none, new()).count() == 0
    assert mixing.mix_documents(none, new()).count() == 0
    assert language_model.score_texts(none, F.lit(False), new()).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(none, labels, new()).count() == 0
    assert toxicity.drop_toxic(docs, labels, new()).count() == len(ROWS)
    folder = new().path("files")
    token_files.write_token_files(none, folder)
    assert token_files.read_token_files(spark, folder).count() == 0
