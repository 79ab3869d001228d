"""Per-cell pollution and activity report, and its three subsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridpulse.config import DEFAULT, JobConfig
from gridpulse.operators.spatial import reach_pairs

REPORT_COLUMNS = [
    "square_id",
    "sensor_count",
    "square_pollution",
    "min_square_pollution",
    "max_square_pollution",
    "avg_square_pollution",
    "square_activity",
    "min_square_activity",
    "max_square_activity",
    "avg_square_activity",
    "square_zone_type",
]
POLLUTION_COLUMNS = REPORT_COLUMNS[1:6]
CLASSIFIED = ("living", "working")


def stable_sum(col: str) -> F.Column:
    """Sum of a column's non-null values, independent of arrival order.

    Used over the few registry lines that reach one cell: the values are
    sorted before adding, so cells reached by the same lines get bit-equal
    totals and rank ties are broken by cell id, not by float rounding.
    Null when there is no non-null value.
    """
    values = F.array_sort(F.collect_list(F.col(col)))
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.count(F.col(col)) > 0, total)


def cell_pollution(cells: DataFrame, line_stats: DataFrame, widths, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per reached cell: distinct sensors and pollution sum/min/max/mean.

    ``line_stats`` holds one pre-aggregated row per registry line (see
    sensors.sensor_line_stats); totals over lines equal totals over the
    reaching reading rows, and the mean is total sum over total count.
    """
    c = cells.select("square_id", "x_center", "y_center", "coeff_x", "coeff_y")
    return pollution_in_reach(reach_pairs(c, line_stats, widths, cfg.literal))


def pollution_in_reach(pairs: DataFrame) -> DataFrame:
    """``cell_pollution`` from the pairs of a cell and the statistics of a line that reaches it."""
    agg = pairs.groupBy("square_id").agg(
        F.count_distinct("sensor_id").alias("sensor_count"),
        stable_sum("sum_value").alias("square_pollution"),
        F.min("min_value").alias("min_square_pollution"),
        F.max("max_value").alias("max_square_pollution"),
        F.sum("value_rows").alias("_n"),
    )
    return agg.select(
        "square_id",
        "sensor_count",
        "square_pollution",
        "min_square_pollution",
        "max_square_pollution",
        F.when(F.col("_n") > 0, F.col("square_pollution") / F.col("_n")).alias("avg_square_pollution"),
    )


def cell_report(zwg: DataFrame, line_stats: DataFrame, widths, cfg: JobConfig = DEFAULT) -> DataFrame:
    """One row per zoned cell with its pollution and activity statistics."""
    return with_pollution(zwg, cell_pollution(zwg, line_stats, widths, cfg))


def with_pollution(zones: DataFrame, pol: DataFrame) -> DataFrame:
    """The report of zoned cells, given the pollution of those that a sensor reaches."""
    z = zones.select(
        "square_id",
        F.col("general_square_activity").alias("square_activity"),
        "min_square_activity",
        "max_square_activity",
        "avg_square_activity",
        "square_zone_type",
    )
    j = z.join(pol, "square_id", "left")
    return j.select(
        "square_id",
        F.coalesce(F.col("sensor_count"), F.lit(0)).cast("long").alias("sensor_count"),
        *REPORT_COLUMNS[2:],
    )


def _ranked(df: DataFrame, order, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *df.columns)


def top_polluted(report: DataFrame, k: int = 5) -> DataFrame:
    """Classified cells with the largest pollution; nulls fill spare places."""
    cls = report.where(F.col("square_zone_type").isin(*CLASSIFIED))
    return _ranked(cls, [F.col("square_pollution").desc_nulls_last(), F.col("square_id").asc()], k)


def top_clean(report: DataFrame, k: int = 5) -> DataFrame:
    """Classified cells with the smallest positive pollution."""
    cls = report.where(F.col("square_zone_type").isin(*CLASSIFIED) & (F.col("square_pollution") > 0))
    return _ranked(cls, [F.col("square_pollution").asc(), F.col("square_id").asc()], k)


def unknown_cells(report: DataFrame) -> DataFrame:
    """Cells with no sensor in reach or with zone type 'none'."""
    return report.where((F.col("sensor_count") == 0) | (F.col("square_zone_type") == "none"))
