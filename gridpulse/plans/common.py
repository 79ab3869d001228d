"""Shared steps of the jobs: input loading and single-scan zoning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.config import DEFAULT, JobConfig
from gridpulse.operators import grid as GR
from gridpulse.operators import zoning as Z
from gridpulse.session import fresh_dir
from gridpulse.sources import read_table
from gridpulse.sources.sinks import write_overwrite


def inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in ("activity", "readings", "legend", "grid")}


def zones(spark: SparkSession, activity: DataFrame, job: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Zones per cell, reading the activity rows once.

    The per-cell activity table (one row per cell) is saved under the job's
    work folder and both the band statistics and the votes are computed from
    it; the literal rules save their band statistics instead, as they label
    single rows and so read the activity twice.
    """
    # A folder of this run only: the returned zones read it lazily, so a later
    # run of the same job must not replace it underneath.
    base = fresh_dir(spark, f"{job}-zones")
    if cfg.literal:
        write_overwrite(Z.band_stats(activity, cfg), f"{base}/band_stats_literal")
        return Z.literal_zones_with_stats(activity, spark.read.parquet(f"{base}/band_stats_literal"), cfg)
    write_overwrite(Z.cell_activity(activity, cfg), f"{base}/cell_activity")
    z, _ = Z.zones_and_stats(spark.read.parquet(f"{base}/cell_activity"))
    return z


def zones_with_geometry(spark: SparkSession, t: dict[str, DataFrame], job: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    return GR.zones_with_geometry(zones(spark, t["activity"], job, cfg), GR.grid_cells(t["grid"]), cfg)
