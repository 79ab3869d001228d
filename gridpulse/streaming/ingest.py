"""Streaming ingest and deduplication of deliveries.

Each output of an ingest is its own streaming query with a file sink, which
commits every micro-batch exactly once through its checkpoint: a restart never
writes a delivery twice and never skips one. Merges keep their table by day and
publish each batch as a new version of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.functions import time as TM
from gridpulse.operators import sensors as S
from gridpulse.plans.ingest import RECORD, READING, STORED_ACTIVITY, classify_activity, merge_distinct, reading_day
from gridpulse.sources.kept import PARTITION, KeptTables, Part
from gridpulse.streaming.sources import activity_stream, readings_stream, run

# The table that a merge keeps.
MERGED = "merged"


def _file_sink(df: DataFrame, path: str, checkpoint: str, partition_by: str | None = None):
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(partition_by)
    return w


def ingest_activity_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, available_now: bool = True, state_partitions: int | None = None, files_per_batch: int = 1) -> DataFrame:
    """Accepted activity rows appended by UTC day; rejected rows quarantined with a reason."""
    classified = classify_activity(activity_stream(spark, landing, files_per_batch))
    accepted = classified.where(F.col("reason").isNull()).drop("reason")
    rejected = classified.where(F.col("reason").isNotNull()).drop("day")
    run(
        [_file_sink(accepted, f"{out}/accepted", f"{checkpoint}/accepted", "day"), _file_sink(rejected, f"{out}/quarantine", f"{checkpoint}/quarantine")],
        available_now,
        state_partitions,
    )
    return spark.read.schema(STORED_ACTIVITY).parquet(f"{out}/accepted")


def ingest_readings_stream(
    spark: SparkSession,
    landing: str,
    legend: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    state_partitions: int | None = None, files_per_batch: int = 1,
) -> DataFrame:
    """Readings with parsed times appended by UTC day; unusable rows quarantined.

    The registry is a static table joined to every micro-batch.
    """
    classified = S.classify_readings(readings_stream(spark, landing, files_per_batch), legend)
    accepted = classified.where(F.col("reason").isNull()).select(
        "sensor_id", "reading_time", "time_instant", "measurement", "source_file",
        TM.utc_date_of(F.col("reading_time")).alias("day"),
    )
    rejected = classified.where(F.col("reason").isNotNull()).drop("reading_time")
    run(
        [_file_sink(accepted, f"{out}/accepted", f"{checkpoint}/accepted", "day"), _file_sink(rejected, f"{out}/quarantine", f"{checkpoint}/quarantine")],
        available_now,
        state_partitions,
    )
    return spark.read.schema(accepted.schema).parquet(f"{out}/accepted").drop("day")


def _merge_stream(spark: SparkSession, stream: DataFrame, record: list[str], day: Column, out: str, checkpoint: str, available_now: bool, state_partitions: int | None) -> DataFrame:
    """Merge each batch into the days that it brings rows for; returns the merged table.

    Nothing is held between batches but the table itself, so a redelivery is
    recognised however late it comes. A batch that is repeated after a stop
    changes nothing, and neither does the order of deliveries.
    """
    kept, schema = KeptTables(spark, out), stream.schema
    part = F.coalesce(day.cast("string"), F.lit("undated"))

    def merge(batch: DataFrame, _: int) -> None:
        tables = kept.newest()
        parts = tables.get(MERGED, {})
        touched = {row[0] for row in batch.select(part).distinct().collect()}
        rows = batch.unionByName(kept.read([parts[p] for p in touched if p in parts], schema)).withColumn(PARTITION, part)
        # Equal records meet in one range, and a range holds few days.
        ranges = rows.repartitionByRange(PARTITION, *record[:2])
        written = kept.write(merge_distinct(ranges, [PARTITION, *record]), MERGED)
        kept.publish({**tables, MERGED: parts | {p: Part(path) for p, path in written.items()}})

    run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge), available_now, state_partitions)
    return kept.read(kept.newest().get(MERGED, {}).values(), schema)


def merge_activity_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, available_now: bool = True, state_partitions: int | None = None, files_per_batch: int = 1) -> DataFrame:
    """Each distinct activity record stored once, in its UTC day's partition, with its smallest file name."""
    stream = activity_stream(spark, landing, files_per_batch)
    return _merge_stream(spark, stream, RECORD, TM.utc_date(F.col("time_interval")), out, checkpoint, available_now, state_partitions)


def dedupe_readings_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, available_now: bool = True, state_partitions: int | None = None, files_per_batch: int = 1) -> DataFrame:
    """Each distinct reading stored once, however often it is redelivered."""
    stream = readings_stream(spark, landing, files_per_batch)
    return _merge_stream(spark, stream, READING, reading_day(), out, checkpoint, available_now, state_partitions)
