"""The nightly production job: merge a night's deliveries and publish the report.

Activity and readings are kept as tables that hold each distinct record once,
with the names of all deliveries that carried it. A night's new records are
added to the partitions of the days they describe, late rows included; what is
kept already is not written again. A record that comes again leaves a row marked
``repeated``, which only names its further deliveries. Totals by cell and by
sensor are kept beside the tables, and the report is made from these alone.
Tables, totals and report become visible together, by publishing one new version
(see ``sources.kept``).
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.config import DEFAULT, JobConfig
from gridpulse.functions import time as TM
from gridpulse.functions import units as U
from gridpulse.operators import grid as GR
from gridpulse.operators import reports as R
from gridpulse.operators import sensors as S
from gridpulse.operators import zoning as Z
from gridpulse.operators.spatial import CELL_GEOMETRY, reach_pairs
from gridpulse.plans import common
from gridpulse.plans.ingest import READING, RECORD, delivery_day, reading_day
from gridpulse.plans.report import CELL_REPORT_SQL, widths_for
from gridpulse.session import fresh_dir
from gridpulse.sources.kept import PARTITION, KeptTables, Part, Tables
from gridpulse.sources.schemas import ACTIVITY, READINGS, REPORT

# The report on distinct records: each record counts once, however often it was delivered.
NIGHTLY_REPORT_REFRESH_SQL = f"""
WITH activity AS (SELECT DISTINCT * EXCLUDE (source_file) FROM main.activity),
readings AS (SELECT DISTINCT * EXCLUDE (source_file) FROM main.readings)
SELECT * FROM ({CELL_REPORT_SQL})
"""

# The same without the night whose activity deliveries hold the most rows.
WITHDRAW_DELIVERY_SQL = f"""
WITH a AS (SELECT *, regexp_extract(source_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})\\.[^.]*$', 1) AS night FROM main.activity),
r AS (SELECT *, regexp_extract(source_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})\\.[^.]*$', 1) AS night FROM main.readings),
busiest AS (SELECT night FROM a GROUP BY night ORDER BY count(*) DESC, nullif(night, '') NULLS LAST LIMIT 1),
activity AS (SELECT DISTINCT * EXCLUDE (source_file, night) FROM a WHERE night NOT IN (FROM busiest)),
readings AS (SELECT DISTINCT * EXCLUDE (source_file, night) FROM r WHERE night NOT IN (FROM busiest))
SELECT * FROM ({CELL_REPORT_SQL})
"""

# Name of the partition of rows without a day, and of the night of deliveries without a date.
UNDATED = "undated"
REPORTS = "report"


class Kind(NamedTuple):
    """A kept table: its record, the day that names a record's partition, and its totals, which can be merged."""

    record: list[str]
    schema: T.StructType
    part: Column
    totals: Callable[[DataFrame], DataFrame]
    merged: Callable[[DataFrame], DataFrame]
    totals_schema: T.StructType


def _kinds(spark: SparkSession, cfg: JobConfig) -> dict[str, Kind]:
    def kind(record: list[str], schema: T.StructType, day: Column, totals: Callable[[DataFrame], DataFrame], merged: Callable[[DataFrame], DataFrame]) -> Kind:
        notes = [T.StructField("source_files", T.ArrayType(T.StringType())), T.StructField("repeated", T.BooleanType())]
        kept = T.StructType([*(schema[c] for c in record), *notes])
        part = F.coalesce(day.cast("string"), F.lit(UNDATED))
        return Kind(record, kept, part, totals, merged, merged(totals(spark.createDataFrame([], kept))).schema)

    return {
        "activity": kind(RECORD, ACTIVITY, TM.utc_date(F.col("time_interval")), lambda rows: Z.cell_activity_parts(rows, (), cfg), Z.merge_cell_parts),
        "readings": kind(READING, READINGS, reading_day(), lambda rows: S.reading_stats_by_sensor(rows, cfg), S.merge_sensor_stats),
    }


def night_of(source_file: Column) -> Column:
    """The night of a delivery: the date in its name."""
    return F.coalesce(delivery_day(source_file).cast("string"), F.lit(UNDATED))


class NightlyReport:
    """Kept tables of one city under ``root`` and the report made from them.

    The registry and the grid are given anew to each run. Rows are counted
    once however often they are delivered, so nights may be repeated and come
    in any order.
    """

    def __init__(self, spark: SparkSession, root: str, legend: DataFrame, grid: DataFrame, cfg: JobConfig = DEFAULT) -> None:
        self.spark, self.legend, self.grid, self.cfg = spark, legend, grid, cfg
        self.kept = KeptTables(spark, root)
        self.kinds = _kinds(spark, cfg)

    @cached_property
    def _reach(self) -> DataFrame:
        """Every registry line with each cell that it reaches; the same for all nights of a run."""
        cells = GR.with_center_and_scale(GR.grid_cells(self.grid), self.cfg).withColumnRenamed("cell_id", "square_id")
        lines = S.usable_lines(self.legend, self.cfg).select("sensor_id", "sensor_lat", "sensor_long", "sensor_type", "uom")
        lines = lines.withColumn("sensor_radius", U.sensor_radius(F.col("sensor_id"), self.cfg))
        pairs = reach_pairs(cells.select("square_id", *CELL_GEOMETRY), lines, widths_for(self.grid, self.cfg))
        folder = fresh_dir(self.spark, "nightly-reach")
        pairs.select("square_id", *lines.columns).write.parquet(folder)
        return self.spark.read.parquet(folder)

    def merge(self, **deliveries: DataFrame) -> DataFrame:
        """Add deliveries (``activity``, ``readings`` or both) and publish; returns the new report."""
        tables = self.kept.newest()
        with ThreadPoolExecutor() as pool:
            list(pool.map(lambda name: self._add(tables, name, deliveries[name]), deliveries))
        return self._publish(tables)

    def withdraw(self, source_files: Iterable[str]) -> DataFrame:
        """Take deliveries back and publish; returns the new report.

        A record that another delivery carried too stays. Deliveries that were
        never merged, or are withdrawn already, change nothing.
        """
        tables, gone = self.kept.newest(), frozenset(source_files)
        left = {name: {p: part.files - gone for p, part in tables.get(name, {}).items() if part.files & gone} for name in self.kinds}
        with ThreadPoolExecutor() as pool:
            list(pool.map(lambda name: self._remove(tables, name, left[name], gone), [name for name, own in left.items() if own]))
        return self._publish(tables)

    def _records(self, name: str, parts: Collection[Part]) -> DataFrame:
        """Each distinct record of some partitions once, with the names of all its deliveries."""
        rows, record = self.kept.read(parts, self.kinds[name].schema), self.kinds[name].record
        if not any(part.earlier for part in parts):
            return rows.select(*record, "source_files")
        return rows.groupBy(*record).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("source_files")))).alias("source_files"))

    def _add(self, tables: Tables, name: str, rows: DataFrame) -> None:
        """Add the records of deliveries that aren't kept yet, and their part of the totals."""
        kind, old = self.kinds[name], tables.get(name, {})
        files: dict[str, frozenset[str]] = {}
        for row in rows.select(kind.part.alias(PARTITION), "source_file").distinct().collect():
            files[row.part] = files.get(row.part, frozenset()) | {row.source_file}
        # Equal records meet in one range. Most are unique, so looking for repeats before would only fill memory.
        ranges = rows.select(*kind.record, "source_file", kind.part.alias(PARTITION)).repartitionByRange(PARTITION, *kind.record[:2])
        names = frozenset().union(*files.values())
        if len(names) == 1:
            # The usual night: nothing has to be gathered for each record.
            distinct = ranges.drop("source_file").distinct().withColumn("source_files", F.array(*map(F.lit, names)))
        else:
            distinct = ranges.groupBy(PARTITION, *kind.record).agg(F.array_sort(F.array_distinct(F.collect_list("source_file"))).alias("source_files"))
        new = self.kept.write(distinct.withColumn("repeated", F.lit(False)), name)
        known = sorted(new.keys() & old.keys())
        if known:
            arrived = self.kept.read([Part(new.pop(p)) for p in known], kind.schema)
            new |= self.kept.write(self._unknown(kind, arrived, self.kept.read([old[p] for p in known], kind.schema)), name)
        if new:
            added = {p: Part(path, files[p]) for p, path in new.items()}
            self._total(tables, name, added.values(), tables.get(f"{name}_totals", {}).values())
            for p in added.keys() & old.keys():
                added[p] = Part(new[p], files[p] | old[p].files, (*old[p].earlier, old[p].path))
            tables[name] = old | added

    def _unknown(self, kind: Kind, arrived: DataFrame, kept: DataFrame) -> DataFrame:
        """What ``arrived`` adds to the kept rows of its days: new records, and further deliveries of ``repeated`` ones.

        Mostly a few late rows arrive for days that are complete, so the kept
        rows are only looked through, neither moved nor written again.
        """
        same = reduce(and_, (kept[c].eqNullSafe(arrived[c]) for c in kind.record))
        met = kept.join(arrived, same, "left_semi").withColumn("repeated", F.lit(True))
        before, now = (F.flatten(F.collect_list(F.when(F.col("repeated") == known, F.col("source_files")))) for known in (True, False))
        records = arrived.unionByName(met).groupBy(*kind.record).agg(F.array_except(now, before).alias("source_files"), F.bool_or("repeated").alias("repeated"))
        return records.where(F.size("source_files") > 0).withColumn(PARTITION, kind.part)

    def _remove(self, tables: Tables, name: str, left: dict[str, frozenset[str]], gone: frozenset[str]) -> None:
        """Write the partitions named in ``left`` anew without the deliveries in ``gone``, and renew the totals."""
        kind, parts = self.kinds[name], [tables[name][p] for p in left]
        # Only names that occur in these partitions, however many are withdrawn.
        names = sorted(gone & frozenset().union(*(part.files for part in parts)))
        files = F.array_except("source_files", F.array(*map(F.lit, names)))
        rows = self._records(name, parts).select(*kind.record, files.alias("source_files"), F.lit(False).alias("repeated"), kind.part.alias(PARTITION))
        written = self.kept.write(rows.where(F.size("source_files") > 0).hint("rebalance", PARTITION), name)
        tables[name] = {p: part for p, part in tables[name].items() if p not in left} | {p: Part(path, left[p]) for p, path in written.items()}
        self._total(tables, name, tables[name].values())

    def _total(self, tables: Tables, name: str, parts: Iterable[Part], before: Iterable[Part] = ()) -> None:
        """Save the totals of the records in ``parts``, added to those ``before``."""
        kind = self.kinds[name]
        totals = kind.totals(self.kept.read(parts, kind.schema).where("NOT repeated"))
        totals = kind.merged(totals.unionByName(self.kept.read(before, kind.totals_schema)))
        folders = self.kept.write(totals.withColumn(PARTITION, F.lit("all")), f"{name}_totals")
        tables[f"{name}_totals"] = {p: Part(path) for p, path in folders.items()}

    def _publish(self, tables: Tables) -> DataFrame:
        """Make the report from the totals, and publish it with all tables."""
        cells, sensors = (self.kept.read(tables.get(f"{name}_totals", {}).values(), kind.totals_schema) for name, kind in self.kinds.items())
        zones, _ = Z.zones_and_stats(Z.with_mean_activity(cells))
        in_reach = S.line_stats_from_sensor_stats(sensors, self._reach, self.cfg, ("square_id",))
        report = R.with_pollution(zones, R.pollution_in_reach(in_reach))
        tables[REPORTS] = {p: Part(path) for p, path in self.kept.write(report.withColumn(PARTITION, F.lit("all")), REPORTS).items()}
        self.kept.publish(tables)
        return self.kept.read(tables[REPORTS].values(), REPORT)

    def report(self) -> DataFrame:
        """The last published report."""
        return self.kept.read(self.kept.newest().get(REPORTS, {}).values(), REPORT)

    def table(self, name: str) -> DataFrame:
        """A kept table: each distinct record once, with the first of its deliveries by name."""
        rows = self._records(name, self.kept.newest().get(name, {}).values())
        return rows.select(*self.kinds[name].record, F.get("source_files", 0).alias("source_file"))


def nightly_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every night's deliveries merged one after another, each with a new report; returns the last.

    Builds the kept tables of a city from the archive of its deliveries. The
    archive is split by night first, so that each night reads its own rows only.
    """
    t = common.inputs(spark, data_dir)
    folder = fresh_dir(spark, "nightly")
    city = NightlyReport(spark, f"{folder}/kept", t["legend"], t["grid"])
    archive = {}
    for name in city.kinds:
        split = t[name].withColumn("night", night_of(F.col("source_file")))
        split.hint("rebalance", "night").write.partitionBy("night").parquet(f"{folder}/archive/{name}")
        schema = T.StructType([*t[name].schema, T.StructField("night", T.StringType())])
        archive[name] = spark.read.schema(schema).parquet(f"{folder}/archive/{name}")
    nights = {row.night for rows in archive.values() for row in rows.select("night").distinct().collect()}
    # Deliveries without a date come last, as their name sorts after all digits.
    for night in sorted(nights):
        city.merge(**{name: rows.where(F.col("night") == night).drop("night") for name, rows in archive.items()})
    return city.report() if nights else city.merge()


def busiest_night(activity: DataFrame) -> str | None:
    """The night whose activity deliveries hold the most rows; the earliest of several."""
    nights = activity.groupBy(night_of(F.col("source_file")).alias("night")).agg(F.count(F.lit(1)).alias("n"))
    first = nights.orderBy(F.desc("n"), "night").first()
    return first.night if first else None


def withdraw_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report after the busiest night's deliveries are taken back from the kept tables."""
    t = common.inputs(spark, data_dir)
    city = NightlyReport(spark, f"{fresh_dir(spark, 'withdrawn')}/kept", t["legend"], t["grid"])
    city.merge(activity=t["activity"], readings=t["readings"])
    night = busiest_night(t["activity"])
    names = t["activity"].select("source_file").unionByName(t["readings"].select("source_file")).distinct()
    return city.withdraw(row.source_file for row in names.where(night_of(F.col("source_file")) == F.lit(night)).collect())
