"""Delivered ratings without resends, by a stateful stream.

What was accepted before is held in Spark's state store, so a batch looks up its
own ratings there and never reads the accepted ones again.  State, source progress
and file sink share one checkpoint: after a stop or a lost executor a batch is
repeated as a whole, and each rating lands once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.sources.delimited import RATING_FIELDS, parse_rating_lines
from ratewise.streaming.deliveries import delivery_stream

OUTPUT = "line_id bigint, user_id bigint, movie_id bigint, rating double, epoch_s bigint"


def run_available(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str) -> None:
    """Append the new ratings of every file that has arrived to ``out_dir``, then stop.

    A rating keeps the ``line_id`` of a line in the first batch that holds it;
    where that batch holds several, any of them.
    """
    valid = parse_rating_lines(delivery_stream(spark, source_dir)).where("valid").select("line_id", *RATING_FIELDS)
    query = valid.dropDuplicates(RATING_FIELDS).writeStream.format("parquet").option("path", out_dir).option(
        "checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def first_deliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(OUTPUT).parquet(out_dir)
