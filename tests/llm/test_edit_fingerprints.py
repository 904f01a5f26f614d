"""Fingerprints against a walk written out step by step, and classes against all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise import session
from ratewise.llm import edit_fingerprints as prints

RNG = np.random.default_rng(4)
WORDS = ["".join(RNG.choice(list("abcdefgh"), RNG.integers(2, 8))) for _ in range(300)]
#: Empty, very short and long texts, letters beyond ASCII, and a null character.
TEXTS = ["", "a", "ab", "中文" * 30, "x\0y", *(" ".join(RNG.choice(WORDS, n)) for n in (3, 50, 50, 400, 9000))]


def like(a, b):
    return max(0.0, 1 - 2 * np.unpackbits((a ^ b).view(np.uint8)).sum() / prints.BITS)


def walked(text):
    codes, _ = prints._classes([text])
    at, seen = 0, []
    while codes[at]:
        seen.append(codes[at])
        at += int(prints._moves((len(seen) - 1) // prints.STEPS)[0][(len(seen) - 1) % prints.STEPS][codes[at]])
    steps, value = prints._samples()
    last = max(len(seen), 1)
    bits = [value[k][seen[max(s for s in own if s < last)] if seen else 0] for k, own in enumerate(steps)]
    return np.packbits(np.array(bits, np.uint8)).view(">i8").astype(np.int64)


def test_fingerprints_follow_the_walk():
    for text, found in zip(TEXTS, prints.fingerprint(TEXTS)):
        assert (found == walked(text)).all()


def test_many_texts_side_by_side_equal_single_ones():
    texts = [" ".join(RNG.choice(WORDS, RNG.integers(0, 300))) for _ in range(200)]
    together = prints.fingerprint(texts)
    assert all((together[i] == prints.fingerprint([texts[i]])[0]).all() for i in range(0, 200, 7))


def test_likeness_falls_with_edits():
    texts = [" ".join(RNG.choice(WORDS, 300)) for _ in range(60)]
    whole = prints.fingerprint(texts)
    means = []
    for share in (0.99, 0.75, 0.5, 0.25):
        mixed = [a[: int(len(a) * share)] + b[int(len(a) * share) :] for a, b in zip(texts, texts[1:] + texts[:1])]
        means.append(np.mean([like(a, b) for a, b in zip(whole, prints.fingerprint(mixed))]))
    assert means == sorted(means, reverse=True) and means[0] > 0.95 and means[2] == pytest.approx(0.55, abs=0.1)
    moved = prints.fingerprint([t[:40] + "z" + t[40:] for t in texts])
    assert np.median([like(a, b) for a, b in zip(whole, moved)]) > 0.9


def test_columns_and_classes_with_odd_rows(spark):
    base = " ".join(RNG.choice(WORDS, 400))
    texts = [None, "", base, base + " end", base, "other", *TEXTS[5:], base.replace(WORDS[0], "zz", 1)]
    rows = spark.createDataFrame([(i, t, "p", i) for i, t in enumerate(texts)], "row long, text string, print string, band int")
    found = prints.fingerprint_columns(rows, ["text"])
    assert found.columns == rows.columns
    got = {r.row: np.array(r.text) for r in found.collect()}
    assert (got[0] == got[1]).all() and (got[2] == got[4]).all()
    classes = {r.row: r.first for r in prints.find_alike(
        found.select("row", F.col("text").alias("print")), session.TableWriter(spark, "test_prints")).collect()}
    want = {i: i for i in got}
    for _ in got:
        want = {i: min(want[j] for j in got if like(got[i], got[j]) >= prints.THRESHOLD) for i in got}
    assert classes == want and classes[4] == 2 and classes[3] == 2


def test_a_crowd_is_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(prints, "PART_MEMBERS", 4)
    base = " ".join(RNG.choice(WORDS, 500))
    rows = spark.createDataFrame([(i, base + f" {i}") for i in range(30)], "row long, text string")
    found = prints.fingerprint_columns(rows, ["text"]).select("row", F.col("text").alias("print"))
    assert {r.first for r in prints.find_alike(found, session.TableWriter(spark, "test_crowd")).collect()} == {0}


def test_no_rows(spark):
    rows = spark.createDataFrame([], "row long, text string")
    found = prints.fingerprint_columns(rows, ["text"]).select("row", F.col("text").alias("print"))
    assert prints.find_alike(found, session.TableWriter(spark, "test_none")).collect() == []


def test_likeness_in_a_table(spark):
    a, b = prints.fingerprint(TEXTS[-2:])
    row = spark.createDataFrame([(a.tolist(), b.tolist())], "a array<long>, b array<long>").select(
        prints.likeness(F.col("a"), F.col("b")), prints.as_text(F.col("a"))).first()
    assert row[0] == pytest.approx(like(a, b)) and row[1] == a.astype(">i8").tobytes().hex().upper()
