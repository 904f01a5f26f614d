"""Tables that an operator keeps in the shared work folder between its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise import session


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python in small batches: they hold whole texts, which may be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")


def store(df: DataFrame, writer: session.TableWriter, name: str) -> DataFrame:
    """Write ``df`` with strong compression under the run's folder and read it back."""
    path = writer.path(name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def number_rows(docs: DataFrame, writer: session.TableWriter) -> DataFrame:
    """Store ``docs`` as ``row`` (a unique number) and ``doc`` (the whole original row).

    Ids in the data may be null or repeated; the stored number identifies a row
    through every later step and re-run task.  Nesting the original row keeps
    its column names apart from an operator's own.
    """
    whole = F.struct(*[docs[f"`{c}`"] for c in docs.columns])
    return store(docs.select(F.monotonically_increasing_id().alias("row"), whole.alias("doc")), writer, "rows")
