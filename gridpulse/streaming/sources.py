"""Delivery streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridpulse.sources.schemas import ACTIVITY, READINGS


def delivery_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Stream of rows from Parquet delivery files landing in ``landing``.

    Files are taken oldest first, ``files_per_batch`` per micro-batch.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(landing)
    )


def activity_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    return delivery_stream(spark, landing, ACTIVITY, files_per_batch)


def readings_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    return delivery_stream(spark, landing, READINGS, files_per_batch)


def run(writers, available_now: bool = True, state_partitions: int | None = None):
    """Start configured stream writers together and wait until all caught up.

    With ``available_now`` each query processes what has landed and stops;
    otherwise the queries keep running after catching up and are returned.
    ``state_partitions`` fixes the number of state-store partitions of a
    stateful query on its first start (it is kept in the checkpoint after).
    """
    writers = writers if isinstance(writers, (list, tuple)) else [writers]
    spark = writers[0]._df.sparkSession
    old = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        queries = [(w.trigger(availableNow=True) if available_now else w).start() for w in writers]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    for q in queries:
        if available_now:
            q.awaitTermination()
        else:
            q.processAllAvailable()
        if q.exception() is not None:
            raise q.exception()
    return queries
