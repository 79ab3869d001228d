"""The whole job from delivered files: delimited text and GeoJSON in, comma-separated text out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.config import DEFAULT, JobConfig
from gridpulse.operators import reports as R
from gridpulse.operators import zoning as Z
from gridpulse.plans.report import ZonePollutionJob
from gridpulse.session import fresh_dir
from gridpulse.sources import text as TX
from gridpulse.sources.sinks import write_csv_plain


class TextReportJob(ZonePollutionJob):
    """The zone and pollution job with its outputs as text without a header, nulls as empty fields."""

    def _publish(self, report: DataFrame) -> DataFrame:
        stats = self.spark.read.schema(Z.BAND_STATS).parquet(f"{self.stage_dir}/band_stats").select(*Z.BAND_STATS_COLUMNS)
        for band in (Z.TM.WORKING, Z.TM.LIVING):
            write_csv_plain(stats.where(F.col("band") == band), f"{self.out}/band_stats/{band}")
        write_csv_plain(report, f"{self.out}/report")
        write_csv_plain(R.top_polluted(report, self.cfg.top_k), f"{self.out}/top_polluted")
        write_csv_plain(R.top_clean(report, self.cfg.top_k), f"{self.out}/top_clean")
        write_csv_plain(R.unknown_cells(report), f"{self.out}/unknown_cells")
        return report


def report_from_raw_files(spark: SparkSession, activity: str, readings: str, legend: str, grid: str, out_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Zones, band statistics, the report and its subsets from four paths or globs of files.

    The inputs are also offered to SQL as the views activity, readings, legend
    and grid. Outputs replace earlier ones under ``out_dir``: band_stats/working,
    band_stats/living, report, top_polluted, top_clean and unknown_cells.
    """
    tables = {
        "activity": TX.scan_activity(spark, activity),
        "readings": TX.scan_readings(spark, readings),
        "legend": TX.scan_legend(spark, legend),
        "grid": TX.scan_geojson(spark, grid),
    }
    for name, table in tables.items():
        TX.register_view(table, name)
    return TextReportJob(spark, tables, out_dir, fresh_dir(spark, "raw-files-stages"), cfg).run()
