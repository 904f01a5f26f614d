"""Session settings and the shared work folder every job writes into.

Jobs cut lineage by writing tables to the folder named by the cluster in
``spark.checkpoint.dir``.  A job never invents a machine-local folder on a
cluster; only a local-mode session without that setting (a laptop or a test)
gets a fresh folder under the system temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock for years and days, and
# adaptive execution so joins switch to broadcast only when the runtime size of
# the small side is known to be under the threshold, and skewed partitions
# (one title holds a tenth of all ratings) are split.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the job settings to a session supplied by the caller."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratewise-checkpoints-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/ratewise-runs/{job}-{uuid.uuid4().hex[:12]}"


def lasting_table(writer: TableWriter, name: str) -> str:
    """Where a table that outlives its run is kept: under the setting ``spark.ratewise.tables``, else in the run's folder."""
    folder = writer.spark.conf.get("spark.ratewise.tables", None)
    return f"{folder.rstrip('/')}/{name}" if folder else writer.path(name)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back.

    Reading the written table back cuts the lineage, so later stages reuse the
    stored rows instead of recomputing the plan, and a lost executor only costs
    the re-read of its files.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` from ``table_dir``."""
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


class TableWriter:
    """Writes the intermediate and result tables of one job run under its folder."""

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.spark = spark
        self.folder = folder or run_folder(spark, job)
        self._own = folder is None
        self._n = 0

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` (made unique within the run) and read it back."""
        self._n += 1
        return write_table(df, self.path(f"{name}-{self._n:03d}"))

    def table(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write a named output table of the run and read it back."""
        return write_table(df, self.path(name), partition_by)

    def discard(self, spark: SparkSession) -> None:
        """Delete the tables written here, once nothing reads them any more.

        Only a folder that this writer named itself is deleted; one given by the caller stays.
        """
        if self._own:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
