"""Activity ingest, delivery merges, late rows and delivery quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.functions import time as TM
from gridpulse.session import fresh_dir, output_dir
from gridpulse.sources import read_table
from gridpulse.sources.schemas import ACTIVITY, MEASURES, READINGS

RECORD = [f.name for f in ACTIVITY.fields if f.name != "source_file"]
READING = [f.name for f in READINGS.fields if f.name != "source_file"]

LATE_ACTIVITY_ROWS_SQL = """
WITH a AS (SELECT *, make_date(1970, 1, 1) + ((time_interval - (((time_interval % 86400000) + 86400000) % 86400000)) // 86400000)::INTEGER AS event_day,
                  try_cast(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})\\.[^.]*$', 1) AS DATE) AS delivery_day
           FROM activity WHERE time_interval IS NOT NULL)
SELECT *, (delivery_day - event_day)::INTEGER AS days_late FROM a
WHERE delivery_day IS NOT NULL AND delivery_day > event_day
"""

ACTIVITY_DAILY_MERGE_SQL = """
SELECT square_id, time_interval, country_code, sms_in_activity, sms_out_activity, call_in_activity,
       call_out_activity, internet_traffic_activity, min(source_file) AS source_file
FROM activity GROUP BY ALL
"""

READINGS_DAILY_MERGE_SQL = """
SELECT sensor_id, time_instant, measurement, min(source_file) AS source_file FROM readings GROUP BY ALL
"""

INGEST_ACTIVITY_SQL = """
SELECT *, make_date(1970, 1, 1) + ((time_interval - (((time_interval % 86400000) + 86400000) % 86400000)) // 86400000)::INTEGER AS day
FROM activity WHERE square_id IS NOT NULL AND time_interval IS NOT NULL
"""

ACTIVITY_QUALITY_REPORT_SQL = f"""
WITH late AS ({LATE_ACTIVITY_ROWS_SQL}),
lc AS (SELECT source_file, count(*) AS late_rows FROM late GROUP BY source_file),
d AS (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM activity) GROUP BY source_file),
q AS (SELECT source_file, count(*) AS rows,
             count(*) FILTER (WHERE square_id IS NULL) AS null_square_id,
             count(*) FILTER (WHERE time_interval IS NULL) AS null_time_interval,
             count(*) FILTER (WHERE time_interval % 600000 <> 0) AS off_slot,
             count(*) FILTER (WHERE sms_in_activity IS NULL AND sms_out_activity IS NULL AND call_in_activity IS NULL
                              AND call_out_activity IS NULL AND internet_traffic_activity IS NULL) AS all_measures_null,
             count(*) FILTER (WHERE sms_in_activity < 0 OR sms_out_activity < 0 OR call_in_activity < 0
                              OR call_out_activity < 0 OR internet_traffic_activity < 0) AS negative_measure
      FROM activity GROUP BY source_file)
SELECT q.*, coalesce(lc.late_rows, 0) AS late_rows, q.rows - d.n AS repeated_rows
FROM q JOIN d USING (source_file) LEFT JOIN lc USING (source_file)
"""


# Accepted activity as stored; read back with it, since a day-partitioned
# table without rows has no file that would tell its schema.
STORED_ACTIVITY = T.StructType([*ACTIVITY.fields, T.StructField("day", T.DateType())])


def classify_activity(activity: DataFrame) -> DataFrame:
    """Activity rows with ``reason`` (null when accepted) and UTC ``day``."""
    reason = F.when(F.col("square_id").isNull(), F.lit("null square_id")).when(
        F.col("time_interval").isNull(), F.lit("null time_interval")
    )
    return activity.select(*ACTIVITY.fieldNames(), reason.alias("reason"), TM.utc_date(F.col("time_interval")).alias("day"))


def write_activity_ingest(classified: DataFrame, out: str, mode: str = "overwrite") -> None:
    accepted = classified.where(F.col("reason").isNull()).drop("reason")
    # Rebalance by day: few files per day, while a hot day is still split
    # across writer tasks by adaptive execution.
    accepted.hint("rebalance", "day").write.mode(mode).partitionBy("day").parquet(f"{out}/accepted")
    classified.where(F.col("reason").isNotNull()).drop("day").write.mode(mode).parquet(f"{out}/quarantine")


def ingest_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted activity rows stored by UTC day; rows without cell or time quarantined."""
    out = output_dir(spark, "ingest_activity")
    write_activity_ingest(classify_activity(read_table(spark, data_dir, "activity")), out)
    return spark.read.schema(STORED_ACTIVITY).parquet(f"{out}/accepted")


def merge_distinct(rows: DataFrame, record: list[str]) -> DataFrame:
    """One row per distinct record (nulls equal), with the smallest source file.

    Grouping is idempotent and order-free: merging a delivery again, or in
    another order, gives the same table.
    """
    return rows.groupBy(*record).agg(F.min("source_file").alias("source_file"))


def activity_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """All activity deliveries merged into one day-partitioned, duplicate-free table.

    The merged table is written to a new folder and only read once the write
    has committed, so a stopped merge never exposes half a delivery.
    """
    merged = merge_distinct(read_table(spark, data_dir, "activity"), RECORD)
    path = fresh_dir(spark, "activity_merged")
    merged = merged.withColumn("day", TM.utc_date(F.col("time_interval")))
    merged.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    return spark.read.schema(STORED_ACTIVITY).parquet(path).select(*ACTIVITY.fieldNames())


def readings_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reading deliveries merged into one table holding each reading once."""
    merged = merge_distinct(read_table(spark, data_dir, "readings"), READING)
    path = fresh_dir(spark, "readings_merged")
    merged.write.parquet(path)
    return spark.read.parquet(path).select(*READINGS.fieldNames())


def delivery_day(source_file) -> F.Column:
    """The YYYY-MM-DD date at the end of a delivery file name, before its extension."""
    return F.try_to_date(F.regexp_extract(source_file, r"(\d{4}-\d{2}-\d{2})\.[^.]*$", 1), "yyyy-MM-dd")


def reading_day() -> F.Column:
    """The date that starts a reading's time, in the orders that sensors write it."""
    start = F.substring("time_instant", 1, 10)
    return F.coalesce(*[F.try_to_date(start, pattern) for pattern in ("yyyy/MM/dd", "dd/MM/yyyy", "yyyy-MM-dd")])


def late_rows(activity: DataFrame) -> DataFrame:
    a = activity.where(F.col("time_interval").isNotNull()).select(
        *ACTIVITY.fieldNames(),
        TM.utc_date(F.col("time_interval")).alias("event_day"),
        delivery_day(F.col("source_file")).alias("delivery_day"),
    )
    return a.where(F.col("delivery_day").isNotNull() & (F.col("delivery_day") > F.col("event_day"))).withColumn(
        "days_late", F.datediff("delivery_day", "event_day")
    )


def late_activity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows delivered in a later day's file than their own day."""
    return late_rows(read_table(spark, data_dir, "activity"))


def activity_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per activity delivery file: rows and counts of each kind of defect.

    Identical rows share every flag, so the rows are first reduced to distinct
    rows with their multiplicity (map-side combined), then summed per file.
    """
    act = read_table(spark, data_dir, "activity")
    distinct = act.groupBy(*ACTIVITY.fieldNames()).agg(F.count(F.lit(1)).alias("_n"))
    ms = [F.col(c) for c in MEASURES]
    all_null = F.lit(True)
    neg = F.lit(False)
    for m in ms:
        all_null = all_null & m.isNull()
        neg = neg | F.coalesce(m < 0, F.lit(False))
    ev = TM.utc_date(F.col("time_interval"))
    dd = delivery_day(F.col("source_file"))
    late = F.col("time_interval").isNotNull() & dd.isNotNull() & (dd > ev)
    n = F.col("_n")

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("long")

    return distinct.groupBy("source_file").agg(
        F.sum(n).cast("long").alias("rows"),
        weighted(F.col("square_id").isNull()).alias("null_square_id"),
        weighted(F.col("time_interval").isNull()).alias("null_time_interval"),
        weighted(F.col("time_interval") % 600000 != 0).alias("off_slot"),
        weighted(all_null).alias("all_measures_null"),
        weighted(neg).alias("negative_measure"),
        weighted(late).alias("late_rows"),
        F.sum(n - 1).cast("long").alias("repeated_rows"),
    )
