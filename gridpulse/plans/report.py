"""Cell report jobs: geometry join, pollution report, subsets, whole job."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.config import DEFAULT, LITERAL_CONFIG, JobConfig
from gridpulse.operators import grid as GR
from gridpulse.operators import reports as R
from gridpulse.operators import sensors as S
from gridpulse.operators import spatial as SP
from gridpulse.operators import zoning as Z
from gridpulse.plans import common
from gridpulse.plans import zoning as ZP
from gridpulse.session import output_dir, work_dir
from gridpulse.sources import read_table
from gridpulse.sources.schemas import REPORT
from gridpulse.sources.sinks import read_csv_plain, write_csv_plain, write_overwrite
from gridpulse.sources.stages import file_versions, is_complete, path_exists


from gridpulse.plans.grid import GRID_CELLS_SQL

# Zoned cells with vertices, centre and scale (corrected rules), DuckDB SQL.
ZONES_WITH_GEOMETRY_SQL = f"""
WITH z AS ({ZP.ACTIVITY_ZONES_SQL}), c AS ({GRID_CELLS_SQL})
SELECT z.*, c.cell_id, x1, y1, x2, y2, x3, y3, x4, y4, x5, y5,
       (x1 + x3) / 2 AS x_center, (y1 + y3) / 2 AS y_center,
       CASE WHEN x1 = x3 THEN NULL ELSE 235.0::DOUBLE / abs(x1 - x3) END AS coeff_x,
       CASE WHEN y1 = y3 THEN NULL ELSE 235.0::DOUBLE / abs(y1 - y3) END AS coeff_y
FROM z LEFT JOIN c ON z.square_id = c.cell_id
"""

# Readings paired with usable registry lines, converted, with reach radius.
NORMALISED_READINGS_SQL = """
SELECT r.sensor_id, r.time_instant,
       CASE l.uom WHEN 'mg/m3' THEN r.measurement * 1.0::DOUBLE / 1000.0::DOUBLE
                  WHEN 'g/m' THEN r.measurement * 100.0::DOUBLE / 1.0::DOUBLE
                  WHEN 'ppb' THEN r.measurement * 0.12::DOUBLE / 1e9::DOUBLE END AS measurement,
       l.sensor_street_name, l.sensor_lat, l.sensor_long, l.sensor_type, l.uom, l.time_instant_format,
       CASE WHEN r.sensor_id > 0 THEN 500 END::INTEGER AS sensor_radius
FROM readings r JOIN legend l ON r.sensor_id = l.sensor_id
WHERE l.sensor_type IS NOT NULL AND l.sensor_type NOT IN ('Ozono', 'Ozone')
"""

# Every reading row that reaches a cell, by brute force over all pairs.
REACH_SQL = f"""
SELECT z.square_id, n.sensor_id, n.measurement, n.sensor_type, n.time_instant, n.time_instant_format,
       ((z.x_center - n.sensor_lat) * z.coeff_x) * ((z.x_center - n.sensor_lat) * z.coeff_x)
     + ((z.y_center - n.sensor_long) * z.coeff_y) * ((z.y_center - n.sensor_long) * z.coeff_y) AS d2
FROM ({ZONES_WITH_GEOMETRY_SQL}) z JOIN ({NORMALISED_READINGS_SQL}) n
  ON ((z.x_center - n.sensor_lat) * z.coeff_x) * ((z.x_center - n.sensor_lat) * z.coeff_x)
   + ((z.y_center - n.sensor_long) * z.coeff_y) * ((z.y_center - n.sensor_long) * z.coeff_y)
   < n.sensor_radius::DOUBLE * n.sensor_radius::DOUBLE
"""

CELL_REPORT_SQL = f"""
WITH z AS ({ZONES_WITH_GEOMETRY_SQL}), m AS ({REACH_SQL}),
a AS (SELECT square_id, count(DISTINCT sensor_id) AS sc, fsum(measurement) AS sp, min(measurement) AS mn,
             max(measurement) AS mx, avg(measurement) AS av FROM m GROUP BY square_id)
SELECT z.square_id, coalesce(a.sc, 0) AS sensor_count, a.sp AS square_pollution,
       a.mn AS min_square_pollution, a.mx AS max_square_pollution, a.av AS avg_square_pollution,
       z.general_square_activity AS square_activity, z.min_square_activity, z.max_square_activity,
       z.avg_square_activity, z.square_zone_type
FROM z LEFT JOIN a ON z.square_id = a.square_id
"""

TOP_POLLUTED_SQL = f"""
SELECT (row_number() OVER (ORDER BY square_pollution DESC NULLS LAST, square_id))::INTEGER AS rank, *
FROM ({CELL_REPORT_SQL}) WHERE square_zone_type IN ('living', 'working') QUALIFY rank <= 5
"""

TOP_CLEAN_SQL = f"""
SELECT (row_number() OVER (ORDER BY square_pollution, square_id))::INTEGER AS rank, *
FROM ({CELL_REPORT_SQL})
WHERE square_zone_type IN ('living', 'working') AND square_pollution > 0 QUALIFY rank <= 5
"""

UNKNOWN_CELLS_SQL = f"""
SELECT * FROM ({CELL_REPORT_SQL}) WHERE sensor_count = 0 OR square_zone_type = 'none'
"""

# The whole report under the legacy rules: literal zones, centre from
# vertices 1 and 2 (latitude) and 1 and 3 (longitude), the legacy reach test.
CELL_REPORT_LITERAL_SQL = f"""
WITH zl AS ({ZP.ACTIVITY_ZONES_LITERAL_SQL}), c AS ({GRID_CELLS_SQL}),
z AS (SELECT zl.*, (x1 + x2) / 2 AS xc, (y1 + y3) / 2 AS yc,
             CASE WHEN x1 = x2 THEN 0.0 ELSE 235.0::DOUBLE / abs(x1 - x2) END AS cx,
             CASE WHEN y1 = y3 THEN 0.0 ELSE 235.0::DOUBLE / abs(y1 - y3) END AS cy
      FROM zl LEFT JOIN c ON zl.square_id = c.cell_id),
n AS ({NORMALISED_READINGS_SQL}),
m AS (SELECT z.square_id, n.sensor_id, n.measurement FROM z JOIN n
      ON (z.xc - n.sensor_lat) * (z.xc - n.sensor_lat) * (z.cx * z.cx)
         + (z.yc - n.sensor_long) * (z.xc - n.sensor_long) * (z.cy * z.cy)
         < n.sensor_radius::DOUBLE * n.sensor_radius::DOUBLE),
a AS (SELECT square_id, count(DISTINCT sensor_id) AS sc, fsum(measurement) AS sp, min(measurement) AS mn,
             max(measurement) AS mx, avg(measurement) AS av FROM m GROUP BY square_id)
SELECT z.square_id, coalesce(a.sc, 0) AS sensor_count, a.sp AS square_pollution,
       a.mn AS min_square_pollution, a.mx AS max_square_pollution, a.av AS avg_square_pollution,
       z.general_square_activity AS square_activity, z.min_square_activity, z.max_square_activity,
       z.avg_square_activity, z.square_zone_type
FROM z LEFT JOIN a ON z.square_id = a.square_id
"""

RELOAD_REPORT_SQL = f"""
SELECT square_id, sensor_count, square_zone_type, square_pollution, min_square_pollution,
       max_square_pollution, avg_square_pollution, square_activity, min_square_activity,
       max_square_activity, avg_square_activity
FROM ({CELL_REPORT_SQL})
"""


def _zones(spark: SparkSession, data_dir: str, cfg: JobConfig, job: str) -> DataFrame:
    return common.zones(spark, read_table(spark, data_dir, "activity"), job, cfg)


def widths_for(grid: DataFrame, cfg: JobConfig):
    """Bucket widths of the radius join, from the geometry of every feature.

    Taken over all features, repeated ids included, the smallest scale is at
    most that of the cells kept, so the widths stay a safe bound; no shuffle
    is needed to deduplicate ids first.
    """
    if cfg.literal:
        return None, None
    feats = GR.features(grid)
    cols = []
    for i in range(5):
        position = F.get(F.col("ring"), i)
        cols += [F.get(position, 1).alias(f"x{i + 1}"), F.get(position, 0).alias(f"y{i + 1}")]
    geo = GR.with_center_and_scale(feats.select(*cols), cfg)
    return SP.reach_widths(geo, float(cfg.sensor_radius_m))


def zones_with_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zoned cells with ring vertices, centre and metres per degree."""
    grid = read_table(spark, data_dir, "grid")
    return GR.zones_with_geometry(_zones(spark, data_dir, DEFAULT, "zones_with_geometry"), GR.grid_cells(grid), DEFAULT)


def normalised_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-ozone readings with registry attributes, converted unit and radius."""
    return S.normalised_readings(read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "legend"))


def report_frame(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT, job: str = "cell_report") -> DataFrame:
    """The cell report, zoning from a saved per-cell table (no side outputs)."""
    grid = read_table(spark, data_dir, "grid")
    zwg = GR.zones_with_geometry(_zones(spark, data_dir, cfg, job), GR.grid_cells(grid), cfg)
    lines = S.sensor_line_stats(read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "legend"), cfg)
    return R.cell_report(zwg, lines, widths_for(grid, cfg), cfg)


def cell_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zoned cell: sensors in reach, pollution and activity statistics."""
    return report_frame(spark, data_dir, DEFAULT)


def top_polluted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five classified cells with the largest total pollution."""
    return R.top_polluted(report_frame(spark, data_dir, job="top_polluted"), DEFAULT.top_k)


def top_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five classified cells with the smallest positive pollution."""
    return R.top_clean(report_frame(spark, data_dir, job="top_clean"), DEFAULT.top_k)


def unknown_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells without a sensor in reach or without a zone label."""
    return R.unknown_cells(report_frame(spark, data_dir, job="unknown_cells"))


# --------------------------------------------------------------------------
# The whole job, restartable per stage.

STAGES = ("zones", "zones_with_geometry", "sensor_lines", "report")


class ZonePollutionJob:
    """Four inputs to zones, band statistics, the report and its subsets.

    Each stage result is written as Parquet (with its schema) under
    ``stage_dir`` and read back before the next stage starts, which cuts the
    lineage: a lost executor costs at most the running stage, and the report
    is computed once although four outputs derive from it. With ``resume``,
    stages whose folder is complete are reused, so a stopped run restarted on
    the same inputs continues where it stopped.

    Outputs under ``out_dir``: band_stats/band=<band>, report, top_polluted,
    top_clean, unknown_cells; each replaces what an earlier run left.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: dict[str, DataFrame],
        out_dir: str,
        stage_dir: str,
        cfg: JobConfig = DEFAULT,
        resume: bool = False,
    ):
        self.spark, self.t, self.out, self.stage_dir, self.cfg, self.resume = (
            spark,
            tables,
            out_dir.rstrip("/"),
            stage_dir.rstrip("/"),
            cfg,
            resume,
        )
        self.computed: list[str] = []

    def _stage(self, name: str, compute) -> DataFrame:
        path = f"{self.stage_dir}/{name}"
        if not (self.resume and is_complete(self.spark, path)):
            compute(path)
            self.computed.append(name)
        return self.spark.read.parquet(path)

    def _zones(self, path: str) -> None:
        act = self.t["activity"]
        if self.cfg.literal:
            stats = Z.band_stats(act, self.cfg)
            write_overwrite(stats, f"{self.stage_dir}/band_stats", partition_by="band")
            stats = self.spark.read.schema(Z.BAND_STATS).parquet(f"{self.stage_dir}/band_stats")
            zones = Z.literal_zones_with_stats(act, stats, self.cfg)
        else:
            cells_path = f"{self.stage_dir}/cell_activity"
            write_overwrite(Z.cell_activity(act, self.cfg), cells_path)
            zones, stats = Z.zones_and_stats(self.spark.read.parquet(cells_path))
            write_overwrite(stats, f"{self.stage_dir}/band_stats", partition_by="band")
        write_overwrite(zones, path)

    def run(self, stop_after: str | None = None) -> DataFrame | None:
        zones = self._stage("zones", self._zones)
        if stop_after == "zones":
            return None
        grid = self.t["grid"]
        zwg = self._stage(
            "zones_with_geometry",
            lambda p: write_overwrite(GR.zones_with_geometry(zones, GR.grid_cells(grid), self.cfg), p),
        )
        if stop_after == "zones_with_geometry":
            return None
        lines = self._stage(
            "sensor_lines",
            lambda p: write_overwrite(S.sensor_line_stats(self.t["readings"], self.t["legend"], self.cfg), p),
        )
        if stop_after == "sensor_lines":
            return None
        widths = (None, None) if self.cfg.literal else SP.reach_widths(zwg, float(self.cfg.sensor_radius_m))
        report = self._stage("report", lambda p: write_overwrite(R.cell_report(zwg, lines, widths, self.cfg), p))
        if stop_after == "report":
            return None
        return self._publish(report)

    def _publish(self, report: DataFrame) -> DataFrame:
        stats = self.spark.read.schema(Z.BAND_STATS).parquet(f"{self.stage_dir}/band_stats")
        write_overwrite(stats, f"{self.out}/band_stats", partition_by="band")
        write_overwrite(report, f"{self.out}/report")
        write_overwrite(R.top_polluted(report, self.cfg.top_k), f"{self.out}/top_polluted")
        write_overwrite(R.top_clean(report, self.cfg.top_k), f"{self.out}/top_clean")
        write_overwrite(R.unknown_cells(report), f"{self.out}/unknown_cells")
        return self.spark.read.parquet(f"{self.out}/report")


def input_fingerprint(tables: dict[str, DataFrame], cfg: JobConfig) -> str:
    """Stable id of the inputs and the rules, naming stage folders.

    A file that is replaced at its place changes it by length or time.
    """
    files = {name: file_versions(df.sparkSession, list(df.inputFiles())) for name, df in sorted(tables.items())}
    blob = json.dumps({"files": files, "cfg": repr(cfg)}, sort_keys=True)
    return hashlib.sha256(blob.encode()).hexdigest()[:16]


def run_zone_pollution_report(
    spark: SparkSession,
    data_dir: str,
    cfg: JobConfig = DEFAULT,
    out_dir: str | None = None,
    resume: bool = False,
    stop_after: str | None = None,
    stage_dir: str | None = None,
) -> DataFrame | None:
    tables = {n: read_table(spark, data_dir, n) for n in ("activity", "readings", "legend", "grid")}
    name = "zone_pollution_report" + ("_literal" if cfg.literal else "")
    out = out_dir or output_dir(spark, name + ("_resumed" if resume else ""))
    if stage_dir is None:
        stage_dir = (
            f"{work_dir(spark)}/stages/{name}-{input_fingerprint(tables, cfg)}" if resume else f"{out}/_stages"
        )
    return ZonePollutionJob(spark, tables, out, stage_dir, cfg, resume).run(stop_after)


def zone_pollution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: zones, band statistics, report and its subsets, written out."""
    return run_zone_pollution_report(spark, data_dir, DEFAULT)


def zone_pollution_report_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job under the legacy rules, for comparison with old results."""
    return run_zone_pollution_report(spark, data_dir, LITERAL_CONFIG)


def resume_zone_pollution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job, reusing every stage a stopped earlier run completed."""
    return run_zone_pollution_report(spark, data_dir, DEFAULT, resume=True)


def reload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the report as headerless comma text and read it back by position."""
    path = f"{output_dir(spark, 'reload_report')}/report_csv"
    write_csv_plain(report_frame(spark, data_dir, job="reload_report").select(*R.REPORT_COLUMNS), path)
    return read_report_text(spark, path)


def read_report_text(spark: SparkSession, path: str) -> DataFrame:
    """A saved text report, typed by position, zone type moved to third."""
    cols = [c for c in R.REPORT_COLUMNS]
    order = ["square_id", "sensor_count", "square_zone_type"] + [c for c in cols if c not in ("square_id", "sensor_count", "square_zone_type")]
    if not path_exists(spark, path):
        return spark.createDataFrame([], REPORT).select(*order)
    return read_csv_plain(spark, path, REPORT).select(*order)
