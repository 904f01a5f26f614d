"""Lookup tables that go to the rows, so that the rows stay where they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A table with at most so many numbers, about 100 MB, is sent whole to every executor.
SENT_VALUES = 10_000_000


def sent_if_small(table: DataFrame, width: int | None = None) -> DataFrame:
    """Mark a stored table for a broadcast join if it is small; a larger one is joined by shuffling both sides.

    ``width`` is the count of numbers in a row, if it differs from that of columns.
    """
    return F.broadcast(table) if table.count() * (width or len(table.columns)) <= SENT_VALUES else table
