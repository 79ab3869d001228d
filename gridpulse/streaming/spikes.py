"""Streaming spike flags: readings far above the same sensor's recent level.

Per sensor and unit, the state keeps an exponentially weighted mean and variance of
its converted readings (three numbers, whatever the history length). A
reading is flagged when, after a warm-up, it exceeds the recent mean by
``k`` recent standard deviations and by a factor ``ratio`` of the mean.
Readings update the state in time order within each micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridpulse.config import DEFAULT, JobConfig
from gridpulse.functions import timeparse as TP
from gridpulse.functions import units as U
from gridpulse.operators import sensors as S
from gridpulse.streaming.sources import readings_stream, run

SPIKES = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("reading_time", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("recent_mean", T.DoubleType()),
        T.StructField("recent_std", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
    ]
)
STATE = T.StructType(
    [T.StructField("n", T.LongType()), T.StructField("mean", T.DoubleType()), T.StructField("var", T.DoubleType())]
)


def _detector(alpha: float, k: float, ratio: float, warmup: int):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        n, mean, var = state.get if state.exists else (0, 0.0, 0.0)
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(["reading_time", "value"], kind="stable")
        flagged = []
        for t, v, f in zip(pdf["reading_time"], pdf["value"].to_numpy(dtype=float), pdf["source_file"]):
            if not np.isfinite(v):
                continue
            std = float(np.sqrt(var))
            if n >= warmup and v > mean + k * std and v > ratio * abs(mean):
                flagged.append((key[0], t, v, mean, std, f))
            if n == 0:
                mean, var = v, 0.0
            else:
                d = v - mean
                mean = mean + alpha * d
                var = (1 - alpha) * (var + alpha * d * d)
            n += 1
        state.update((n, mean, var))
        yield pd.DataFrame(flagged, columns=SPIKES.fieldNames())

    return update


def sensor_spikes_stream(
    spark: SparkSession,
    landing: str,
    legend: DataFrame,
    out: str,
    checkpoint: str,
    cfg: JobConfig = DEFAULT,
    alpha: float = 0.1,
    k: float = 4.0,
    ratio: float = 3.0,
    warmup: int = 8,
    available_now: bool = True,
    state_partitions: int | None = None,
    files_per_batch: int = 1,
) -> DataFrame:
    """Flagged spikes appended to a file sink as readings stream in."""
    lines = S.usable_lines(legend, cfg).select("sensor_id", "uom", "time_instant_format").distinct()
    rows = readings_stream(spark, landing, files_per_batch).join(lines, "sensor_id")
    rows = rows.select(
        "sensor_id",
        "uom",
        TP.parse_reading_time(F.col("time_instant"), F.col("time_instant_format")).alias("reading_time"),
        U.convert(F.col("measurement"), F.col("uom"), cfg).alias("value"),
        "source_file",
    ).where(F.col("reading_time").isNotNull() & F.col("value").isNotNull())
    flagged = rows.groupBy("sensor_id", "uom").applyInPandasWithState(
        _detector(alpha, k, ratio, warmup), SPIKES, STATE, "append", GroupStateTimeout.NoTimeout
    )
    w = flagged.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
    run(w, available_now, state_partitions)
    return spark.read.schema(SPIKES).parquet(out)
