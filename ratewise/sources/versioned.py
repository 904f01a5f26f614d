"""Tables replaced atomically by writing numbered versions.

A table folder holds ``v=000001``, ``v=000002``, ...; each version is a
complete Parquet table, committed when Spark writes its ``_SUCCESS`` marker.
Readers take the highest committed version, so they see either the old or
the new table, never a half-written one.  Writing version ``n`` again (a
retried job) overwrites only that version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Committed version numbers of the table at ``path``, ascending."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[2:]))
    return sorted(out)


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    versions = committed_versions(spark, path)
    if not versions:
        return None
    return spark.read.parquet(f"{path.rstrip('/')}/v={versions[-1]:06d}")


def write_version(df: DataFrame, path: str, version: int | None = None) -> DataFrame:
    """Write ``df`` as the next (or the given) version and return it read back."""
    spark = df.sparkSession
    if version is None:
        versions = committed_versions(spark, path)
        version = (versions[-1] + 1) if versions else 1
    target = f"{path.rstrip('/')}/v={version:06d}"
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def read_before(spark: SparkSession, path: str, version: int) -> DataFrame | None:
    """The highest committed version below ``version``, or None."""
    earlier = [v for v in committed_versions(spark, path) if v < version]
    if not earlier:
        return None
    return spark.read.parquet(f"{path.rstrip('/')}/v={earlier[-1]:06d}")
