"""Stage store: save a stage result with its schema and reuse it on restart.

A stage counts as complete only when its folder carries Spark's ``_SUCCESS``
marker, which the output committer writes after all tasks have committed. A
half-written stage is therefore recomputed and overwritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs_and_path(spark, path)
    return fs.exists(p)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    fs, p, _ = _fs_and_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def file_versions(spark: SparkSession, files: list[str]) -> list[tuple[str, int, int]]:
    """Name, length and modification time of each file; folders are listed once."""
    fs_path = [_fs_and_path(spark, folder) for folder in sorted({f.rpartition("/")[0] for f in files})]
    wanted = {f.rpartition(":")[2].lstrip("/") for f in files}
    found = []
    for fs, path, _ in fs_path:
        for status in fs.listStatus(path):
            name = status.getPath().toUri().toString()
            if name.rpartition(":")[2].lstrip("/") in wanted:
                found.append((name, status.getLen(), status.getModificationTime()))
    return sorted(found)


def is_complete(spark: SparkSession, path: str) -> bool:
    fs, p, jvm = _fs_and_path(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))


def saved_or_compute(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame], on_compute: Callable[[str], None] | None = None
) -> DataFrame:
    """Read the stage at ``path`` if complete, else compute, save and read it back.

    Reading back cuts the lineage, so later stages do not recompute this one
    and a lost executor costs at most the current stage.
    """
    if not is_complete(spark, path):
        df = compute()
        df.write.mode("overwrite").parquet(path)
        if on_compute is not None:
            on_compute(path)
    return spark.read.parquet(path)
