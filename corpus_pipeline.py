"""Prepare a corpus for training: filter, remove copies, mix sources, pack sequences.

Each stage takes the documents that the one before it kept and returns those it
keeps, in the same columns; the last returns where every piece of text lies in
the training sequences.  Stages are written as Parquet and read back, so a stage
starts from files, not from the plans before it.  The work tables of a stage are
deleted when the next one starts, or at the end of ``run``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise import session
from ratewise.llm import exact_copies, mixing, near_copies, packing, toxicity

#: Writers of the work tables of stages that ran and were not followed by another one yet.
_work: list[session.TableWriter] = []


def work_tables(spark: SparkSession, stage: str) -> session.TableWriter:
    """A place for the work tables of ``stage``; those of finished stages, whose results are stored, go."""
    discard_work(spark)
    _work.append(session.TableWriter(spark, f"pipeline_{stage}"))
    return _work[-1]


def discard_work(spark: SparkSession) -> None:
    while _work:
        _work.pop().discard(spark)


def remove_toxic(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents below the toxicity limit."""
    labels = session.read_table(spark, table_dir, "labels")
    return toxicity.drop_toxic(docs, labels, work_tables(spark, "toxicity"))


def remove_copies(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.drop_copies(docs, work_tables(spark, "copies"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document of each class of texts at least 80% alike."""
    return near_copies.drop_near_copies(docs, work_tables(spark, "near_copies"))


def mix_sources(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mixing.mix_documents(docs, work_tables(spark, "mix"))


def pack_sequences(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Token pieces and their places in training sequences."""
    return packing.pack(docs, work_tables(spark, "packing"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages over the documents in ``table_dir``."""
    session.prepare(spark)
    writer = session.TableWriter(spark, "pipeline")
    docs = session.read_table(spark, table_dir, "documents")
    for _, stage in STAGES:
        docs = writer(stage(spark, docs, table_dir), "stage")
    discard_work(spark)
    return docs
