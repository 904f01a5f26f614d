"""Structured Streaming ingestion of rating delivery files.

Delivery files (Parquet with ``line_id, file_name, received_at, value``)
arrive in a folder.  One streaming query reads them in arrival order and
handles each micro-batch with ``foreachBatch``:

* valid lines that are not resends are appended to ``ratings``;
* invalid lines go to ``quarantine`` with the rule they break;
* per event day, on-time and too-late counts go to ``day_parts``, and days
  whose end lies seven days before the latest arrival seen are emitted once to
  ``daily_closed``;
* per movie, running count, sum and latest arrival are merged into the
  versioned ``movie_totals`` table.

Every output of batch ``n`` is written under ``batch_id=n`` (or as version
``n + 1``) with overwrite, and the streaming checkpoint records which batches
are done, so a batch replayed after a stop or a lost executor rewrites the
same files: each line lands exactly once.  Resends are found against the
keys accepted by earlier batches (``seen``, kept by month of rating, so that a
batch reads only the months that its lines name) and, within a batch, by the
earliest arrival.  Files are expected to arrive in ``received_at`` order,
so the first arrival of a rating is also its smallest ``line_id``; a resend
that arrived before its original would keep the earlier arrival instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewise.sources import versioned
from ratewise.sources.delimited import RATING_FIELDS, parse_rating_lines

LINE_SCHEMA = "line_id bigint, file_name string, received_at timestamp, value string"
WEEK = 7 * 86400
SEEN_SCHEMA = "user_id bigint, movie_id bigint, rating double, epoch_s bigint, batch_id bigint, month bigint"


def rated_month() -> Column:
    """Number of the 30-day span that a rating was given in."""
    return F.floor(F.col("epoch_s") / (30 * 86400)).alias("month")


def delivery_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The delivery folder as a stream of lines, oldest files first."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _has_data(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and any(st.getPath().getName().startswith("batch_id=") for st in fs.listStatus(p))


class DeliveryBatches:
    """The per-micro-batch work; ``out_dir`` holds every sink table."""

    def __init__(self, out_dir: str, late_after_s: int = WEEK, close_after_s: int = WEEK):
        self.out = out_dir.rstrip("/")
        self.late_after_s = late_after_s
        self.close_after_s = close_after_s

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(name)}/batch_id={batch_id}")

    def _accept(self, spark: SparkSession, parsed: DataFrame, batch_id: int) -> DataFrame:
        """Write and return the batch's valid lines that no earlier line equals."""
        first = Window.partitionBy(*RATING_FIELDS).orderBy("received_at", "line_id")
        fresh = parsed.where("valid").withColumn("_rn", F.row_number().over(first)).where("_rn = 1").select(
            "line_id", "file_name", "received_at", *RATING_FIELDS
        )
        if _has_data(spark, self.path("seen")):
            # Calendar months only, not keys, come to the driver.
            months = [r[0] for r in fresh.select(rated_month()).distinct().collect()]
            seen = spark.read.schema(SEEN_SCHEMA).parquet(self.path("seen"))
            known = seen.where((F.col("batch_id") < batch_id) & F.col("month").isin(months))
            fresh = fresh.join(known.select(*RATING_FIELDS), RATING_FIELDS, "left_anti")
        self._write(fresh, "ratings", batch_id)
        accepted = spark.read.parquet(f"{self.path('ratings')}/batch_id={batch_id}")
        keys = accepted.select(*RATING_FIELDS, rated_month())
        keys.repartition("month").write.mode("overwrite").partitionBy("month").parquet(
            f"{self.path('seen')}/batch_id={batch_id}")
        return accepted

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_rating_lines(batch).persist()
        try:
            self._process(spark, parsed, batch_id)
        finally:
            parsed.unpersist()

    def _process(self, spark: SparkSession, parsed: DataFrame, batch_id: int) -> None:
        self._write(parsed.where(~F.col("valid")).select("line_id", "file_name", "value", "reason"),
                    "quarantine", batch_id)
        accepted = self._accept(spark, parsed, batch_id)

        on_time = F.col("epoch_s") >= F.unix_seconds("received_at") - F.lit(self.late_after_s)
        day = F.to_date(F.timestamp_seconds("epoch_s"))
        parts = accepted.groupBy(day.alias("event_day")).agg(
            F.count_if(on_time).alias("n_on_time"),
            F.sum(F.when(on_time, F.col("rating"))).alias("sum_on_time"),
            F.count_if(~on_time).alias("n_late"),
        )
        self._write(parts, "day_parts", batch_id)
        latest = parsed.agg(F.max("received_at").alias("max_received"))
        self._write(latest, "progress", batch_id)
        self._emit_closed_days(spark, batch_id)
        self._merge_movie_totals(spark, accepted, batch_id)

    def _emit_closed_days(self, spark: SparkSession, batch_id: int) -> None:
        progress = spark.read.parquet(self.path("progress")).where(F.col("batch_id") <= batch_id)
        marks = progress.agg(
            F.max("max_received").alias("now"),
            F.max(F.when(F.col("batch_id") < batch_id, F.col("max_received"))).alias("before"),
        ).first()
        if marks["now"] is None:
            return
        closes = F.unix_seconds(F.to_timestamp(F.date_add("event_day", 1))) + F.lit(self.close_after_s)
        now = F.unix_seconds(F.lit(marks["now"]).cast("timestamp"))
        closing = closes <= now
        if marks["before"] is not None:
            closing = closing & (closes > F.unix_seconds(F.lit(marks["before"]).cast("timestamp")))
        parts = spark.read.parquet(self.path("day_parts")).where(F.col("batch_id") <= batch_id)
        self._write(day_totals(parts.where(closing)), "daily_closed", batch_id)

    def _merge_movie_totals(self, spark: SparkSession, accepted: DataFrame, batch_id: int) -> None:
        delta = accepted.groupBy("movie_id").agg(
            F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating"),
            F.max("received_at").alias("last_received"),
        )
        previous = versioned.read_before(spark, self.path("movie_totals"), batch_id + 1)
        if previous is not None:
            delta = previous.select("movie_id", "n_ratings", "sum_rating", "last_received").unionByName(delta)
        totals = delta.groupBy("movie_id").agg(
            F.sum("n_ratings").alias("n_ratings"), F.sum("sum_rating").alias("sum_rating"),
            F.max("last_received").alias("last_received"),
        ).withColumn("mean_rating", F.col("sum_rating") / F.col("n_ratings"))
        versioned.write_version(totals, self.path("movie_totals"), batch_id + 1)


class ScoredBatches(DeliveryBatches):
    """Scores each accepted line with the effect tables that are current when its batch starts.

    ``effects_path`` is a versioned table of ``effect, key_value, b, n`` rows, so
    a refresh takes hold from the next batch on.
    """

    def __init__(self, out_dir: str, effects_path: str):
        super().__init__(out_dir)
        self.effects_path = effects_path

    def _process(self, spark: SparkSession, parsed: DataFrame, batch_id: int) -> None:
        accepted = self._accept(spark, parsed, batch_id)
        effects = versioned.read_latest(spark, self.effects_path)
        mean = effects.where("effect = 'mu'").first()["b"]
        pred = F.lit(mean)
        for name in ("movie", "user"):
            table = effects.where(F.col("effect") == name).select(F.col("key_value").alias(f"{name}_id"), F.col("b").alias(f"b_{name}"))
            accepted = accepted.join(table, f"{name}_id", "left")
            pred = pred + F.coalesce(f"b_{name}", F.lit(0.0))
        self._write(accepted.select("line_id", "user_id", "movie_id", "rating", pred.alias("pred")), "scored", batch_id)


def day_totals(parts: DataFrame) -> DataFrame:
    """Per event day with on-time lines: count, mean rating and lines dropped as too late."""
    out = parts.groupBy("event_day").agg(
        F.sum("n_on_time").alias("n_ratings"), F.sum("sum_on_time").alias("_sum"), F.sum("n_late").alias("n_late_dropped")
    ).where(F.col("n_ratings") > 0)
    return out.select(
        "event_day", F.col("n_ratings").cast("bigint"), (F.col("_sum") / F.col("n_ratings")).alias("mean_rating"),
        F.col("n_late_dropped").cast("bigint"),
    )


def run_available(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                  max_files_per_trigger: int | None = None, batches: DeliveryBatches | None = None) -> None:
    """Process every file that has arrived, then stop; the checkpoint makes the next run resume."""
    query: StreamingQuery = (
        delivery_stream(spark, source_dir, max_files_per_trigger).writeStream
        .foreachBatch(batches or DeliveryBatches(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingested_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/ratings").drop("batch_id")


def scored_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/scored").drop("batch_id")


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/quarantine").drop("batch_id")


def daily_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """The daily statistics after all input: every batch's parts summed per day."""
    return day_totals(spark.read.parquet(f"{out_dir.rstrip('/')}/day_parts"))


def closed_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """The days emitted as they closed, each once."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/daily_closed").drop("batch_id")


def movie_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current per-movie totals table."""
    t = versioned.read_latest(spark, f"{out_dir.rstrip('/')}/movie_totals")
    return t.select("movie_id", "n_ratings", "sum_rating", "mean_rating", "last_received")
