"""Sensor jobs: registry, ingest, audits, daily and hourly statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridpulse.config import DEFAULT
from gridpulse.functions import time as TM
from gridpulse.functions import units as U
from gridpulse.operators import sensors as S
from gridpulse.session import output_dir
from gridpulse.sources import read_table
from gridpulse.sources.sinks import write_overwrite

ORPHAN_READINGS_SQL = """
SELECT sensor_id, count(*) AS rows, count(*) FILTER (WHERE measurement IS NULL) AS null_measurements,
       min(source_file) AS first_file, max(source_file) AS last_file
FROM readings WHERE sensor_id NOT IN (SELECT sensor_id FROM legend WHERE sensor_id IS NOT NULL)
GROUP BY sensor_id
"""

CONFLICTING_READINGS_SQL = """
SELECT sensor_id, time_instant, count(*) AS rows, count(DISTINCT measurement) AS "values",
       min(measurement) AS min_value, max(measurement) AS max_value
FROM readings WHERE time_instant IS NOT NULL
GROUP BY sensor_id, time_instant HAVING count(DISTINCT measurement) >= 2
"""

SENSOR_REGISTRY_SQL = """
WITH v AS (SELECT sensor_id, sensor_street_name, sensor_lat, sensor_long, sensor_type, uom, time_instant_format,
                  count(*) AS n FROM legend GROUP BY ALL),
a AS (SELECT sensor_id, sum(n)::BIGINT AS line_count, count(*) AS version_count FROM v GROUP BY sensor_id)
SELECT a.sensor_id, line_count, version_count, version_count > 1 AS conflict,
       CASE WHEN version_count = 1 THEN v.sensor_street_name END AS sensor_street_name,
       CASE WHEN version_count = 1 THEN v.sensor_lat END AS sensor_lat,
       CASE WHEN version_count = 1 THEN v.sensor_long END AS sensor_long,
       CASE WHEN version_count = 1 THEN v.sensor_type END AS sensor_type,
       CASE WHEN version_count = 1 THEN v.uom END AS uom,
       CASE WHEN version_count = 1 THEN v.time_instant_format END AS time_instant_format
FROM a JOIN (SELECT DISTINCT ON (sensor_id) * FROM v) v ON a.sensor_id = v.sensor_id
"""

SENSOR_TYPE_UNIT_AUDIT_SQL = """
WITH g AS (SELECT sensor_type, uom, count(*) AS lines, count(DISTINCT sensor_id) AS sensors FROM legend GROUP BY ALL),
p AS (SELECT DISTINCT sensor_type, uom, sensor_id FROM legend),
c AS (SELECT sensor_id, count(*) AS n FROM readings GROUP BY sensor_id),
r AS (SELECT p.sensor_type, p.uom, sum(c.n) AS readings FROM p JOIN c ON p.sensor_id = c.sensor_id GROUP BY ALL)
SELECT g.sensor_type, g.uom, g.lines, g.sensors, coalesce(r.readings, 0)::BIGINT AS readings,
       g.sensor_type IS NULL OR g.sensor_type IN ('Ozono', 'Ozone') AS excluded,
       coalesce(g.uom IN ('mg/m3', 'g/m', 'ppb'), false) AS convertible
FROM g LEFT JOIN r ON g.sensor_type IS NOT DISTINCT FROM r.sensor_type AND g.uom IS NOT DISTINCT FROM r.uom
"""


def _duck_time(text: str, fmt: str) -> str:
    """DuckDB expression: ``text`` parsed with the per-row pattern ``fmt`` as a
    UTC timestamp, null unless it matches field for field."""
    mask = f"replace(replace(replace(replace(replace({fmt}, 'yyyy', '####'), 'MM', '##'), 'dd', '##'), 'HH', '##'), 'mm', '##')"

    def part(token):
        return f"substr({text}, strpos({fmt}, '{token}'), {len(token)})"

    iso = (
        f"{part('yyyy')} || '-' || {part('MM')} || '-' || {part('dd')} || ' ' || {part('HH')} || ':' || {part('mm')} || ':00'"
    )
    fields = " AND ".join(f"strpos({fmt}, '{t}') > 0" for t in ("yyyy", "MM", "dd", "HH", "mm"))
    return (
        f"CASE WHEN {text} IS NOT NULL AND {fmt} IS NOT NULL AND strpos({fmt}, '#') = 0 AND strpos({text}, '#') = 0 "
        f"AND regexp_replace({text}, '[0-9]', '#', 'g') = {mask} AND {fields} AND {part('HH')} < '24' "
        f"THEN try_cast({iso} AS TIMESTAMP) END"
    )


# Normalised readings whose time parses with their own line's pattern, as DuckDB SQL.
TIMED_READINGS_SQL = f"""
SELECT r.sensor_id, r.time_instant, {_duck_time('r.time_instant', 'l.time_instant_format')} AS reading_time,
       CASE l.uom WHEN 'mg/m3' THEN r.measurement * 1.0::DOUBLE / 1000.0::DOUBLE
                  WHEN 'g/m' THEN r.measurement * 100.0::DOUBLE / 1.0::DOUBLE
                  WHEN 'ppb' THEN r.measurement * 0.12::DOUBLE / 1e9::DOUBLE END AS value,
       l.sensor_lat, l.sensor_long, l.sensor_type, CASE WHEN r.sensor_id > 0 THEN 500 END AS sensor_radius
FROM readings r JOIN legend l ON r.sensor_id = l.sensor_id
WHERE l.sensor_type IS NOT NULL AND l.sensor_type NOT IN ('Ozono', 'Ozone')
  AND {_duck_time('r.time_instant', 'l.time_instant_format')} IS NOT NULL
"""

SENSOR_DAILY_STATS_SQL = f"""
SELECT sensor_id, reading_time::DATE AS day, count(*) AS rows, count(value) AS value_rows, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS avg_value, sum(value) AS sum_value
FROM ({TIMED_READINGS_SQL}) GROUP BY ALL
"""

CITY_POLLUTION_BY_HOUR_SQL = f"""
SELECT sensor_type, date_trunc('hour', reading_time) AS hour_start, count(DISTINCT sensor_id) AS sensors,
       count(*) AS readings, avg(value) AS mean_value
FROM ({TIMED_READINGS_SQL}) WHERE value IS NOT NULL GROUP BY ALL
"""

# Readings with their reject reason (null when accepted), as DuckDB SQL.
CLASSIFIED_READINGS_SQL = f"""
WITH f AS (SELECT sensor_id, count(*) AS n, count(time_instant_format) AS nf,
                  count(DISTINCT time_instant_format) AS d, max(time_instant_format) AS fmt
           FROM legend GROUP BY sensor_id),
j AS (SELECT r.*, f.n, CASE WHEN f.n = f.nf AND f.d = 1 THEN f.fmt END AS fmt FROM readings r LEFT JOIN f USING (sensor_id))
SELECT sensor_id, time_instant, measurement, source_file, {_duck_time('time_instant', 'fmt')} AS reading_time,
       CASE WHEN n IS NULL THEN 'unknown sensor' WHEN fmt IS NULL THEN 'unknown format'
            WHEN {_duck_time('time_instant', 'fmt')} IS NULL THEN 'bad time' END AS reason
FROM j
"""

INGEST_READINGS_SQL = f"""
SELECT sensor_id, reading_time, time_instant, measurement, source_file
FROM ({CLASSIFIED_READINGS_SQL}) WHERE reason IS NULL
"""

SENSOR_READING_GAPS_SQL = f"""
WITH t AS (SELECT DISTINCT sensor_id, reading_time FROM ({INGEST_READINGS_SQL})),
g AS (SELECT sensor_id, reading_time,
             epoch_us(reading_time) - epoch_us(lag(reading_time) OVER (PARTITION BY sensor_id ORDER BY reading_time)) AS gap
      FROM t)
SELECT sensor_id, count(*) AS times, min(reading_time) AS first_time, max(reading_time) AS last_time,
       max(gap) / 3600000000.0::DOUBLE AS max_gap_hours
FROM g GROUP BY sensor_id
"""

READINGS_QUALITY_REPORT_SQL = f"""
WITH c AS ({CLASSIFIED_READINGS_SQL}),
conv AS (SELECT sensor_id, bool_or(coalesce(uom IN ('mg/m3', 'g/m', 'ppb'), false)) AS ok FROM legend GROUP BY sensor_id),
d AS (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT sensor_id, time_instant, measurement, source_file FROM readings)
      GROUP BY source_file)
SELECT c.source_file, count(*) AS rows, count(*) FILTER (WHERE measurement IS NULL) AS null_measurement,
       count(*) FILTER (WHERE measurement < 0) AS negative_measurement,
       count(*) FILTER (WHERE reason IN ('bad time', 'unknown format')) AS bad_time,
       count(*) FILTER (WHERE reason = 'unknown sensor') AS orphan_rows,
       count(*) FILTER (WHERE conv.ok = false) AS unconvertible_rows,
       count(*) - max(d.n) AS repeated_rows
FROM c LEFT JOIN conv USING (sensor_id) JOIN d USING (source_file)
GROUP BY c.source_file
"""


def _readings(spark, data_dir):
    return read_table(spark, data_dir, "readings")


def _legend(spark, data_dir):
    return read_table(spark, data_dir, "legend")


def sensor_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per sensor id; lines of disagreeing ids are quarantined."""
    legend = _legend(spark, data_dir)
    reg = S.sensor_registry(legend)
    out = output_dir(spark, "sensor_registry")
    write_overwrite(reg, f"{out}/registry")
    conflicting = reg.where(F.col("conflict")).select("sensor_id")
    write_overwrite(legend.join(conflicting, "sensor_id", "left_semi"), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/registry")


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors reporting readings while missing from the registry."""
    r = _readings(spark, data_dir)
    known = _legend(spark, data_dir).select("sensor_id")
    orphans = r.join(known, "sensor_id", "left_anti")
    return orphans.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("measurement").isNull()).alias("null_measurements"),
        F.min("source_file").alias("first_file"),
        F.max("source_file").alias("last_file"),
    )


def sensor_type_unit_audit(spark: SparkSession, data_dir: str, cfg=DEFAULT) -> DataFrame:
    """Per (type, unit) as written: lines, sensors, readings, excluded, convertible."""
    legend = _legend(spark, data_dir)
    groups = legend.groupBy("sensor_type", "uom").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("sensor_id").alias("sensors")
    )
    pairs = legend.select("sensor_type", "uom", "sensor_id").distinct()
    per_sensor = _readings(spark, data_dir).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n"))
    reads = pairs.join(per_sensor, "sensor_id").groupBy("sensor_type", "uom").agg(F.sum("n").alias("readings"))
    j = groups.join(
        reads,
        groups["sensor_type"].eqNullSafe(reads["sensor_type"]) & groups["uom"].eqNullSafe(reads["uom"]),
        "left",
    )
    return j.select(
        groups["sensor_type"],
        groups["uom"],
        "lines",
        "sensors",
        F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("readings"),
        (~U.usable_type(groups["sensor_type"], cfg)).alias("excluded"),
        U.convertible_unit(groups["uom"], cfg).alias("convertible"),
    )


def sensor_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC day: rows and statistics of converted readings."""
    n = S.normalised_readings_timed(_readings(spark, data_dir), _legend(spark, data_dir))
    n = n.withColumn("day", TM.utc_date_of(F.col("reading_time")))
    return n.groupBy("sensor_id", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("value").alias("value_rows"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
        F.sum("value").alias("sum_value"),
    )


def city_pollution_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-wide hourly mean of converted readings per pollutant type."""
    n = S.normalised_readings_timed(_readings(spark, data_dir), _legend(spark, data_dir)).where(F.col("value").isNotNull())
    n = n.withColumn("hour_start", TM.utc_hour_start_of(F.col("reading_time")))
    return n.groupBy("sensor_type", "hour_start").agg(
        F.count_distinct("sensor_id").alias("sensors"),
        F.count(F.lit(1)).alias("readings"),
        F.avg("value").alias("mean_value"),
    )


# Columns of stored readings; named on reading, as a table without rows has no file.
ACCEPTED_READINGS = "sensor_id long, reading_time timestamp, time_instant string, measurement double, source_file string"


def ingest_readings_frame(readings: DataFrame, legend: DataFrame) -> DataFrame:
    return S.classify_readings(readings, legend)


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted readings with parsed UTC time, stored by day; the rest quarantined."""
    classified = S.classify_readings(_readings(spark, data_dir), _legend(spark, data_dir))
    out = output_dir(spark, "ingest_readings")
    write_readings_ingest(classified, out)
    return spark.read.schema(ACCEPTED_READINGS).parquet(f"{out}/accepted").drop("day")


def write_readings_ingest(classified: DataFrame, out: str, mode: str = "overwrite") -> None:
    accepted = classified.where(F.col("reason").isNull()).select(
        "sensor_id", "reading_time", "time_instant", "measurement", "source_file", TM.utc_date_of(F.col("reading_time")).alias("day")
    )
    accepted.hint("rebalance", "day").write.mode(mode).partitionBy("day").parquet(f"{out}/accepted")
    rejected = classified.where(F.col("reason").isNotNull()).drop("reading_time")
    rejected.write.mode(mode).parquet(f"{out}/quarantine")


EARTH_RADIUS_M = 6_371_000.0

SENSOR_DUPLICATE_POSITIONS_SQL = """
WITH p AS (SELECT sensor_id, sensor_lat AS lat, sensor_long AS long, count(*) AS lines FROM legend
           WHERE sensor_lat IS NOT NULL AND sensor_long IS NOT NULL GROUP BY ALL)
SELECT a.sensor_id, a.lat AS lat_1, a.long AS long_1, a.lines AS lines_1, b.lat AS lat_2, b.long AS long_2, b.lines AS lines_2,
       2 * 6371000.0::DOUBLE * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.long - a.long) / 2) ** 2)) AS distance_m
FROM p a JOIN p b ON a.sensor_id = b.sensor_id AND (a.lat, a.long) < (b.lat, b.long)
"""


def sensor_duplicate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors that the registry places at several positions, pair by pair.

    Gives the registry lines at each position and the great-circle distance
    between them, so that the registry can be fixed.
    """
    placed = _legend(spark, data_dir).dropna(subset=["sensor_lat", "sensor_long"])
    positions = placed.groupBy("sensor_id", "sensor_lat", "sensor_long").agg(F.count(F.lit(1)).alias("lines"))
    first, second = (positions.toDF("sensor_id", f"lat_{i}", f"long_{i}", f"lines_{i}") for i in (1, 2))
    pairs = first.join(second, "sensor_id").where(F.struct("lat_1", "long_1") < F.struct("lat_2", "long_2"))

    def half_chord(a: str, b: str):
        return F.pow(F.sin(F.radians(F.col(b) - F.col(a)) / 2), 2)

    across = half_chord("lat_1", "lat_2") + F.cos(F.radians("lat_1")) * F.cos(F.radians("lat_2")) * half_chord("long_1", "long_2")
    return pairs.withColumn("distance_m", 2 * EARTH_RADIUS_M * F.asin(F.sqrt(across)))


def sensor_reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: distinct reading times, span and longest silence in hours.

    The window runs over each sensor's distinct reading times, which grow with
    the reporting period, not with the number of delivered rows.
    """
    classified = S.classify_readings(_readings(spark, data_dir), _legend(spark, data_dir))
    times = classified.where(F.col("reason").isNull()).select("sensor_id", "reading_time").distinct()
    w = Window.partitionBy("sensor_id").orderBy("reading_time")
    gaps = times.select(
        "sensor_id",
        "reading_time",
        (F.unix_micros("reading_time") - F.unix_micros(F.lag("reading_time").over(w))).alias("_gap"),
    )
    return gaps.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("times"),
        F.min("reading_time").alias("first_time"),
        F.max("reading_time").alias("last_time"),
        (F.max("_gap") / F.lit(3_600_000_000.0)).alias("max_gap_hours"),
    )


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor and time pairs reported with two or more different values."""
    r = _readings(spark, data_dir).where(F.col("time_instant").isNotNull())
    g = r.groupBy("sensor_id", "time_instant").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("measurement").alias("values"),
        F.min("measurement").alias("min_value"),
        F.max("measurement").alias("max_value"),
    )
    return g.where(F.col("values") >= 2)


def approx_sensor_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: exact count and approximate median of converted readings."""
    n = S.normalised_readings(_readings(spark, data_dir), _legend(spark, data_dir)).where(F.col("measurement").isNotNull())
    return n.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("value_rows"),
        F.percentile_approx("measurement", 0.5, 10000).alias("median_value"),
    )


def readings_quality_report(spark: SparkSession, data_dir: str, cfg=DEFAULT) -> DataFrame:
    """Per readings delivery file: rows and counts of each kind of defect.

    Identical rows share every flag, so rows are first reduced to distinct rows
    with their multiplicity; the file totals weight each flag by it.
    """
    readings = _readings(spark, data_dir)
    legend = _legend(spark, data_dir)
    distinct = readings.groupBy(*readings.columns).agg(F.count(F.lit(1)).alias("_n"))
    classified = S.classify_readings(distinct, legend)
    convertible = legend.groupBy("sensor_id").agg(F.max(U.convertible_unit(F.col("uom"), cfg)).alias("_conv"))
    j = classified.join(convertible, "sensor_id", "left")
    n = F.col("_n")

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("long")

    known = F.col("_conv").isNotNull()
    return j.groupBy("source_file").agg(
        F.sum(n).cast("long").alias("rows"),
        weighted(F.col("measurement").isNull()).alias("null_measurement"),
        weighted(F.col("measurement") < 0).alias("negative_measurement"),
        weighted(F.col("reason").isin("bad time", "unknown format")).alias("bad_time"),
        weighted(F.col("reason") == "unknown sensor").alias("orphan_rows"),
        weighted(known & ~F.col("_conv")).alias("unconvertible_rows"),
        F.sum(n - 1).cast("long").alias("repeated_rows"),
    )
