"""Writers. Every write replaces what an earlier run left at the same place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_overwrite(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None, **options) -> str:
    """Replace the folder at ``path`` with ``df`` in any format.

    Spark commits the job atomically per folder: a failed write leaves no
    ``_SUCCESS`` marker, and readers of stage results check for it.
    """
    writer = df.write.mode("overwrite").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.save(path)
    return path


def write_csv_plain(df: DataFrame, path: str) -> str:
    """Headerless comma-separated text, nulls as empty fields."""
    return write_overwrite(df, path, fmt="csv", header=False, sep=",", nullValue="", emptyValue='""')


def read_csv_plain(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless comma text by position with the given types."""
    return (
        spark.read.format("csv")
        .schema(schema)
        .option("header", False)
        .option("sep", ",")
        .option("nullValue", "")
        .option("recursiveFileLookup", False)
        .load(path)
    )
