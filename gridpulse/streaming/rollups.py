"""Streaming rollups kept current per delivery.

Running aggregates live in Spark's state store (checkpointed, so a restart
never counts a delivery twice). After every micro-batch the complete
aggregate, which is bounded by the number of cells or windows, is passed to
``foreachBatch`` and published by overwriting the result table; replaying a
batch after a failure rewrites the same table. Sliding windows are too many for
that: their rows are kept by day, and each batch renews the days it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.config import DEFAULT, JobConfig
from gridpulse.functions import time as TM
from gridpulse.functions.activity import row_total
from gridpulse.operators import reports as R
from gridpulse.operators import sensors as S
from gridpulse.operators import zoning as Z
from gridpulse.sources.kept import PARTITION, KeptTables, Part
from gridpulse.streaming.sources import activity_stream, readings_stream, run

# Distance of the starts of sliding windows.
STEP_MS = 600_000
STEP_ROWS = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("square_id", T.LongType()), T.StructField("step", T.LongType()), T.StructField("total", T.DoubleType())]
)
HOT_CELLS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("square_id", T.LongType()),
        T.StructField("total", T.DoubleType()),
    ]
)


def _publish(path: str, transform=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(path)

    return write


def _complete(df: DataFrame, checkpoint: str, handler):
    return df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(handler)


def _kept_rows(stream: DataFrame, cfg: JobConfig) -> DataFrame:
    kept = stream.where(F.col("square_id").isNotNull() & F.col("time_interval").isNotNull())
    return kept.select(
        "square_id",
        "time_interval",
        TM.band_of(F.col("time_interval"), cfg.working_start_s, cfg.working_end_s).alias("band"),
        row_total().alias("total"),
    )


def band_totals_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, cfg: JobConfig = DEFAULT, available_now: bool = True, state_partitions: int | None = None, files_per_batch: int = 1) -> DataFrame:
    """Per cell and band: running activity total and row count."""
    rows = _kept_rows(activity_stream(spark, landing, files_per_batch), cfg)
    agg = rows.groupBy("square_id", "band").agg(F.sum("total").alias("band_total"), F.count(F.lit(1)).alias("rows"))
    run(_complete(agg, checkpoint, _publish(out)), available_now, state_partitions)
    return spark.read.parquet(out)


def zone_labels_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, cfg: JobConfig = DEFAULT, available_now: bool = True, state_partitions: int | None = None, files_per_batch: int = 1) -> DataFrame:
    """Zone label of every cell, republished after each delivery.

    The state holds one row per cell (band totals and row statistics); each
    batch relabels all cells against the band statistics of all rows so far.
    """
    rows = _kept_rows(activity_stream(spark, landing, files_per_batch), cfg)
    per_cell = rows.groupBy("square_id").agg(
        F.sum(F.when(F.col("band") == TM.WORKING, F.col("total"))).alias("working_total"),
        F.sum(F.when(F.col("band") == TM.LIVING, F.col("total"))).alias("living_total"),
        F.sum("total").alias("general_square_activity"),
        F.min("total").alias("min_square_activity"),
        F.max("total").alias("max_square_activity"),
        F.sum("total").alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
    )

    def label(batch: DataFrame) -> DataFrame:
        cells = batch.withColumn("avg_square_activity", F.col("_sum") / F.col("_n")).drop("_sum", "_n")
        zones, _ = Z.zones_and_stats(cells)
        return zones

    run(_complete(per_cell, checkpoint, _publish(out, label)), available_now, state_partitions)
    return spark.read.parquet(out)


def cell_pollution_stream(
    spark: SparkSession,
    landing: str,
    legend: DataFrame,
    cells: DataFrame,
    widths,
    out: str,
    checkpoint: str,
    cfg: JobConfig = DEFAULT,
    available_now: bool = True,
    state_partitions: int | None = None, files_per_batch: int = 1,
) -> DataFrame:
    """Per-cell pollution kept current as readings arrive.

    The state holds one row per sensor id (counts, extremes, converted sums);
    each batch joins those with the static registry and the static zoned
    cells through the bucketed reach join.
    """
    per_sensor = S.reading_stats_by_sensor(readings_stream(spark, landing, files_per_batch), cfg)
    cols = ["square_id", *R.POLLUTION_COLUMNS]

    def report(batch: DataFrame) -> DataFrame:
        lines = S.line_stats_from_sensor_stats(batch, legend, cfg)
        pol = R.cell_pollution(cells, lines, widths, cfg)
        j = cells.select("square_id").join(pol, "square_id", "left")
        return j.select(
            "square_id", F.coalesce(F.col("sensor_count"), F.lit(0)).cast("long").alias("sensor_count"), *cols[2:]
        )

    run(_complete(per_sensor, checkpoint, _publish(out, report)), available_now, state_partitions)
    return spark.read.parquet(out)


def busiest_cells(rows: DataFrame) -> DataFrame:
    """Busiest cell of every one-hour window that starts on the rows' ``day`` (ties: smaller id).

    ``step`` counts the ten minutes since the epoch. Cells are summed once per hour,
    for its six windows together, so rows are copied into two hours, not into six windows.
    """
    hour = F.explode(F.array_distinct(F.transform(F.array(F.col("step") - 5, F.col("step")), lambda s: (s - F.pmod(s, F.lit(6)))))).alias("first")
    rows = rows.select("day", "square_id", "step", "total", hour).where(F.col("day") == TM.utc_date(F.col("first") * STEP_MS))
    after = F.col("step") - F.col("first")
    cells = rows.groupBy("day", "first", "square_id").agg(*[F.sum(F.when(after.between(k, k + 5), F.col("total"))).alias(f"total{k}") for k in range(6)])
    best = cells.groupBy("day", "first").agg(*[F.max(F.struct(F.col(f"total{k}").alias("total"), (-F.col("square_id")).alias("id"))).alias(f"best{k}") for k in range(6)])
    windows = F.inline(F.array(*[F.struct((F.col("first") + k).alias("start"), F.col(f"best{k}").alias("best")) for k in range(6)]))
    return best.select("day", windows).where(F.col("best.total").isNotNull()).select(
        "day",
        F.timestamp_millis(F.col("start") * STEP_MS).alias("window_start"),
        F.timestamp_millis((F.col("start") + 6) * STEP_MS).alias("window_end"),
        (-F.col("best.id")).alias("square_id"),
        F.col("best.total").alias("total"),
    )


def sliding_hot_cells_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, cfg: JobConfig = DEFAULT, available_now: bool = True, state_partitions: int | None = None, files_per_batch: int = 1) -> DataFrame:
    """Busiest cell of every one-hour window sliding by ten minutes.

    Windows stay open, so a late row still counts. Rows are kept by the day in
    which their windows start, and each batch makes only the windows of the days
    that it brings rows for anew. A batch that is repeated after a stop replaces
    its own rows.
    """
    kept = KeptTables(spark, out)
    stream = _kept_rows(activity_stream(spark, landing, files_per_batch), cfg)
    step = (F.col("time_interval") - F.pmod("time_interval", F.lit(STEP_MS))) / STEP_MS
    # The first rows of a day also belong to the last windows of the day before.
    days = F.array_distinct(F.array(TM.utc_date(F.col("time_interval") - 5 * STEP_MS), TM.utc_date(F.col("time_interval"))))
    stream = stream.select(F.explode(days).alias("day"), "square_id", step.cast("long").alias("step"), "total")

    def publish(batch: DataFrame, batch_id: int) -> None:
        tables = kept.newest()
        name = F.concat_ws("_", "day", F.lit(batch_id))
        rows = tables.get("rows", {}) | {p: Part(path) for p, path in kept.write(batch.withColumn(PARTITION, name), "rows").items()}
        touched = {p.split("_")[0] for p in rows if p.endswith(f"_{batch_id}")}
        found = busiest_cells(kept.read([part for p, part in rows.items() if p.split("_")[0] in touched], STEP_ROWS))
        windows = kept.write(found.withColumn(PARTITION, F.col("day").cast("string")).drop("day"), "windows")
        kept.publish({"rows": rows, "windows": tables.get("windows", {}) | {p: Part(path) for p, path in windows.items()}})

    run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish), available_now, state_partitions)
    return kept.read(kept.newest().get("windows", {}).values(), HOT_CELLS)


def hourly_activity_watermark_stream(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    lateness: str = "1 day",
    cfg: JobConfig = DEFAULT,
    available_now: bool = True,
    state_partitions: int | None = None, files_per_batch: int = 1,
) -> DataFrame:
    """Hourly activity per cell, each hour closed once the event-time watermark
    passes its end plus ``lateness``; rows arriving after that are dropped.
    Closed hours are appended to a file sink exactly once."""
    rows = _kept_rows(activity_stream(spark, landing, files_per_batch), cfg).withColumn("ts", F.timestamp_millis(F.col("time_interval")))
    agg = (
        rows.withWatermark("ts", lateness)
        .groupBy(F.window("ts", "1 hour").alias("w"), "square_id")
        .agg(F.sum("total").alias("total"), F.count(F.lit(1)).alias("rows"))
        .select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"), "square_id", "total", "rows")
    )
    w = agg.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
    run(w, available_now, state_partitions)
    return spark.read.parquet(out)
