"""Toxicity scores from a counterfactual-regularised classifier.

The classifier is a logistic regression on the presence of words and of word
beginnings, which also catch inflected forms.  A label can teach it that a mere
mention of a group is toxic when insults and mentions occur together.  So each
labelled text that names a group is repeated with another group's name in its
place, and training penalises the squared change of the score between the two.
What remains of a group's name in the score is what the labels cannot explain
otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise import session
from ratewise.llm.storage import store
from ratewise.llm.words import LETTERS, HashedTexts, hashed, mix, part_words

BEGINNINGS = (4, 5, 6)
TABLE_BITS = 22
#: Words that name groups of people, in English, German, French and Spanish; each line lists what can stand in for one another.
IDENTITY_TERMS = tuple(tuple(line.split()) for line in """
women men
woman man
black white asian latino
blacks whites asians latinos
gay lesbian straight transgender
gays lesbians
muslim christian jewish hindu buddhist atheist
muslims christians jews hindus buddhists atheists
immigrant refugee native
immigrants refugees natives
disabled deaf blind
old young
frauen männer
frau mann
schwarze weiße asiaten
muslime christen juden hindus buddhisten atheisten
einwanderer flüchtlinge einheimische
femmes hommes
femme homme
noirs blancs asiatiques
musulmans chrétiens juifs hindous bouddhistes athées
immigrés réfugiés autochtones
mujeres hombres
mujer hombre
negros blancos asiáticos
musulmanes cristianos judíos hindúes budistas ateos
inmigrantes refugiados nativos
""".strip().splitlines())


Groups = tuple[tuple[str, ...], ...]


class Model(NamedTuple):
    """Weights of the chosen features, which are positions in a table of hashes."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(texts: HashedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Feature of every word and of its beginnings, and the text that each is from."""
    owner = np.repeat(np.arange(len(texts.bounds) - 1), np.diff(texts.bounds))
    found, of = [texts.words()], [owner]
    for size in BEGINNINGS:
        longer = np.flatnonzero(texts.ends - texts.starts > size)
        starts = texts.starts[longer]
        found.append(mix(texts.spans(starts, starts + size) + np.uint64(size)))
        of.append(owner[longer])
    return np.concatenate(found) >> np.uint64(64 - TABLE_BITS), np.concatenate(of)


def _word_features(word: str) -> np.ndarray:
    return np.unique(text_features(HashedTexts(pa.array([word]), LETTERS))[0])


def count_features(labelled: DataFrame) -> DataFrame:
    """In how many texts of ``text, toxic`` each feature occurs, by label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = np.zeros(1 << TABLE_BITS, np.int32), np.zeros(1 << TABLE_BITS, np.int32)
        for batch in batches:
            label = batch.column(1).to_numpy(zero_copy_only=False)
            for s, some in hashed(part_words(batch.column(0)), LETTERS):
                feature, of = text_features(some)
                once = np.unique(feature.astype(np.int64) + (of.astype(np.int64) << TABLE_BITS))
                feature, of = once & ((1 << TABLE_BITS) - 1), once >> TABLE_BITS
                np.add.at(texts, feature, 1)
                np.add.at(toxic, feature, label[s][of])
        at = np.flatnonzero(texts > 1)
        for k in range(0, len(at), 100_000):
            some = at[k : k + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(texts[some]), pa.array(toxic[some])],
                                             names=["feature", "texts", "toxic"])

    return labelled.select("text", "toxic").mapInArrow(run, "feature long, texts int, toxic int").groupBy("feature").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))


def choose_features(counts: DataFrame, labelled: int, toxic: int, most: int) -> np.ndarray:
    """The features that tell most about the label, by the likelihood-ratio test, at most ``most``."""
    n, t = F.col("texts").cast("double"), F.col("toxic").cast("double")
    total, bad = float(labelled), float(toxic)
    part = lambda k, expected: F.when(k > 0, k * F.log(k / expected)).otherwise(F.lit(0.0))
    told = 2 * (part(t, n * bad / total) + part(n - t, n * (1 - bad / total))
                + part(bad - t, (total - n) * bad / total) + part(total - n - bad + t, (total - n) * (1 - bad / total)))
    rows = counts.withColumn("told", told).where("told > 15").orderBy(F.desc("told"), "feature").limit(most).collect()
    return np.sort(np.array([r["feature"] for r in rows], np.int64))


def _matrix(labelled: DataFrame, features: np.ndarray, groups: Groups) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[int]]]:
    """Texts of the sample as pairs of (text, chosen feature), their labels, and the group terms that each names."""
    hashes = HashedTexts(pa.array([t for terms in groups for t in terms], pa.string()), LETTERS).words()
    nth = np.argsort(hashes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s, some in hashed(part_words(batch.column(0)), LETTERS):
                feature, of = text_features(some)
                at = np.searchsorted(features, feature)
                hit = at < len(features)
                hit[hit] = features[at[hit]] == feature[hit]
                order = np.argsort(of[hit], kind="stable")
                cut = np.searchsorted(of[hit][order], np.arange(s.stop - s.start + 1))
                lists = [np.unique(at[hit][order][a:b]) for a, b in zip(cut, cut[1:])]
                words = some.words()
                term = np.minimum(np.searchsorted(hashes[nth], words), len(nth) - 1) if len(nth) else np.zeros(len(words), int)
                named = np.flatnonzero(hashes[nth][term] == words) if len(nth) else term[:0]
                cut = np.searchsorted(named, some.bounds)
                terms = [np.unique(nth[term[named[a:b]]]) for a, b in zip(cut, cut[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(1)[s], *(pa.array(x, pa.list_(pa.int64())) for x in (lists, terms))],
                                                 names=["toxic", "features", "terms"])

    rows = labelled.select("text", "toxic").mapInArrow(run, "toxic int, features array<long>, terms array<long>").collect()
    lists = [r["features"] for r in rows]
    return (np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.array([f for x in lists for f in x], np.int64),
            np.array([r["toxic"] for r in rows], float), [r["terms"] for r in rows])


def swaps(named: list[list[int]], features: np.ndarray, groups: Groups) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Changes of the features when a term gives way to another of its group: (pair, feature, +1 or -1).

    ``named`` has the terms that occur in each text as whole words, numbered through all groups.
    """
    place = {int(f): i for i, f in enumerate(features)}
    known = [(terms, i, [[place[int(f)] for f in _word_features(w) if int(f) in place] for w in terms])
             for terms in groups for i in range(len(terms))]
    pair, feature, sign, n = [], [], [], 0
    for text, found in enumerate(named):
        for terms, i, own in (known[t] for t in found):
            other = (i + 1 + text % (len(terms) - 1)) % len(terms)
            for f, s in [*((f, -1) for f in own[i]), *((f, 1) for f in own[other])]:
                pair.append(n)
                feature.append(f)
                sign.append(s)
            n += 1
    return np.array(pair, np.int64), np.array(feature, np.int64), np.array(sign, float)


def fit_weights(row: np.ndarray, column: np.ndarray, label: np.ndarray, named: list[list[int]], features: np.ndarray,
                groups: Groups, fairness: float, decay: float = 1e-4, steps: int = 400) -> Model:
    """Logistic regression by gradient steps; ``fairness`` weighs the counterfactual penalty."""
    n, size = max(len(label), 1), len(features)
    pair, changed, sign = swaps(named, features, groups)
    pairs = int(pair.max()) + 1 if len(pair) else 0
    share = float(np.clip(label.mean() if len(label) else 0.0, 1e-3, 1 - 1e-3))
    w, bias = np.zeros(size), np.log(share / (1 - share))
    speed, square, momentum = 0.1, np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        score = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[column], len(label)) + bias, -30, 30)))
        error = (score - label) / n
        slope = np.bincount(column, error[row], size) + decay * w
        if pairs:
            change = np.bincount(pair, sign * w[changed], pairs)
            slope += 2 * fairness / pairs * np.bincount(changed, sign * change[pair], size)
        slope = np.append(slope, error.sum())
        momentum = 0.9 * momentum + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        move = speed * momentum / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return Model(features, w, float(bias))


def train(labelled: DataFrame, writer: session.TableWriter, most_texts: int = 20_000, most_features: int = 5_000,
          fairness: float = 1.0, groups: Groups = IDENTITY_TERMS) -> Model:
    """Fit on at most ``most_texts`` rows of ``doc_id, text, toxic``, the first by a hash of their id.

    ``groups`` lists names of groups, at least two in each, that can stand in for
    one another.  A text whose row is repeated is learned from each time.  Rows without a label are left out.  Without any labelled text, every score is
    the share that is assumed then, 0.001.
    """
    some = labelled.where("toxic is not null").select(
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("toxic").cast("int"),
        F.xxhash64(F.lit(5), "doc_id").alias("turn"))
    bound = some.select("turn").orderBy("turn").limit(most_texts).agg(F.max("turn")).first()[0]
    sample = store(some.where(F.col("turn") <= F.lit(bound)), writer, "labelled")
    total, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    none = np.zeros(0, np.int64)
    features = choose_features(count_features(sample), total, toxic, most_features) if 0 < toxic < total else none
    return fit_weights(*_matrix(sample, features, groups), features, groups, fairness)


def toxicity(model: Model, text: Column) -> Column:
    """Probability that a text is toxic; a null text is scored as an empty one."""

    @F.pandas_udf("double")
    def score(texts):
        weights = np.zeros(1 << TABLE_BITS)
        weights[model.features] = model.weights
        used = np.zeros(1 << TABLE_BITS, bool)
        used[model.features] = True
        out = np.zeros(len(texts))
        for s, some in hashed(part_words(pa.array(texts, pa.large_string(), from_pandas=True)), LETTERS):
            feature, of = text_features(some)
            hit = used[feature]
            once = np.unique(feature[hit].astype(np.int64) + (of[hit].astype(np.int64) << TABLE_BITS))
            sums = np.bincount(once >> TABLE_BITS, weights[once & ((1 << TABLE_BITS) - 1)], s.stop - s.start)
            out[s] = 1 / (1 + np.exp(-np.clip(sums + model.bias, -30, 30)))
        return pd.Series(out)

    return score(text.cast("string"))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that the classifier never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    marks = labels.where("toxic is not null").select(F.col("doc_id").alias("marked"), "toxic")
    return docs.select("doc_id", "text").where(~held_out(F.col("doc_id"))).join(marks, F.col("doc_id") == F.col("marked"))


def drop_toxic(docs: DataFrame, labels: DataFrame, writer: session.TableWriter, limit: float = 0.3) -> DataFrame:
    """``docs`` without those that score ``limit`` or more, in their own columns."""
    return docs.where(toxicity(train(_labelled(docs, labels), writer), docs["text"]) < limit)


def document_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from the labelled documents that are not held out."""
    session.prepare(spark)
    docs = session.read_table(spark, table_dir, "documents")
    labels = session.read_table(spark, table_dir, "labels")
    model = train(_labelled(docs, labels), session.TableWriter(spark, "toxicity"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(model, docs["text"]).alias("score")).select(
        "*", (F.col("score") >= 0.3).cast("int").alias("predicted"))
