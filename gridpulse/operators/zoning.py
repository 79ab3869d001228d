"""Activity zoning: time bands, band statistics, labels and per-cell zones.

Corrected rules, in one shuffle of the activity rows:

1. every kept row gets its band and row total;
2. one aggregation by ``square_id`` yields both band totals and the cell's
   row statistics (map-side partial aggregation absorbs hot cells);
3. band statistics (at most two rows) are aggregated from that per-cell table
   and joined back by band key, a broadcast of a proven two-row table;
4. the per-band labels are voted per cell without a further shuffle, since the
   per-cell table stays hash-partitioned by ``square_id``.

The literal rules label single rows, so they need the band statistics before
labelling and read the activity rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.config import DEFAULT, JobConfig
from gridpulse.functions import activity as A
from gridpulse.functions import time as TM

BAND_STATS = T.StructType(
    [
        T.StructField("band", T.StringType()),
        *[T.StructField(name, T.DoubleType()) for name in ("min_total", "max_total", "avg_total")],
        T.StructField("cell_count", T.LongType()),
    ]
)
BAND_STATS_COLUMNS = BAND_STATS.fieldNames()
ZONE_COLUMNS = [
    "square_id",
    "square_zone_type",
    "general_square_activity",
    "min_square_activity",
    "max_square_activity",
    "avg_square_activity",
]


def fill_numeric_nulls(df: DataFrame, value=0) -> DataFrame:
    """Nulls to ``value`` in every numeric column, keys included (literal rules)."""
    numeric = [f.name for f in df.schema.fields if f.dataType.typeName() in ("integer", "long", "double", "float", "short", "decimal")]
    return df.fillna(value, subset=numeric)


def banded_rows(activity: DataFrame, cfg: JobConfig = DEFAULT, keys: tuple[str, ...] = ()) -> DataFrame:
    """(square_id, band, total) and ``keys`` per kept activity row.

    Corrected: rows without cell or time are dropped, each row has one band.
    Literal: nulls become 0 first; a row appears once per band it is in.
    """
    if cfg.literal:
        rows = fill_numeric_nulls(activity.select(*keys, "square_id", "time_interval", *A.MEASURES_COLUMNS))
        return rows.select(
            *keys,
            "square_id",
            F.explode(TM.literal_bands(F.col("time_interval"), cfg.working_start_s, cfg.working_end_s)).alias("band"),
            A.row_total().alias("total"),
        )
    return activity.where(F.col("square_id").isNotNull() & F.col("time_interval").isNotNull()).select(
        *keys,
        "square_id",
        TM.band_of(F.col("time_interval"), cfg.working_start_s, cfg.working_end_s).alias("band"),
        A.row_total().alias("total"),
    )


def cell_activity(activity: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """One row per cell: band totals and row statistics over all its rows.

    Columns: square_id, working_total, living_total (null when the cell has no
    row in the band), general/min/max/avg_square_activity.
    """
    rows = banded_rows(activity, cfg)
    working = F.col("band") == TM.WORKING
    living = F.col("band") == TM.LIVING
    return rows.groupBy("square_id").agg(
        F.sum(F.when(working, F.col("total"))).alias("working_total"),
        F.sum(F.when(living, F.col("total"))).alias("living_total"),
        F.sum("total").alias("general_square_activity"),
        F.min("total").alias("min_square_activity"),
        F.max("total").alias("max_square_activity"),
        F.avg("total").alias("avg_square_activity"),
    )


def cell_activity_parts(activity: DataFrame, keys: tuple[str, ...], cfg: JobConfig = DEFAULT) -> DataFrame:
    """``cell_activity`` for each value of ``keys``, with the row count that ``merge_cell_activity`` needs."""
    rows = banded_rows(activity, cfg, keys)
    return rows.groupBy(*keys, "square_id").agg(
        F.sum(F.when(F.col("band") == TM.WORKING, F.col("total"))).alias("working_total"),
        F.sum(F.when(F.col("band") == TM.LIVING, F.col("total"))).alias("living_total"),
        F.sum("total").alias("general_square_activity"),
        F.min("total").alias("min_square_activity"),
        F.max("total").alias("max_square_activity"),
        F.count(F.lit(1)).alias("activity_rows"),
    )


def merge_cell_parts(parts: DataFrame) -> DataFrame:
    """The ``cell_activity_parts`` per cell of all rows, from those of disjoint parts of them."""
    merge = {"min_square_activity": F.min, "max_square_activity": F.max}
    names = ("working_total", "living_total", "general_square_activity", "min_square_activity", "max_square_activity", "activity_rows")
    return parts.groupBy("square_id").agg(*[merge.get(c, F.sum)(c).alias(c) for c in names])


def merge_cell_activity(parts: DataFrame) -> DataFrame:
    """The ``cell_activity`` of all rows, from that of disjoint parts of them."""
    return with_mean_activity(merge_cell_parts(parts))


def with_mean_activity(cells: DataFrame) -> DataFrame:
    """The ``cell_activity`` of cells given by their merged parts."""
    return cells.withColumn("avg_square_activity", F.col("general_square_activity") / F.col("activity_rows")).drop("activity_rows")


def mean_within(value: str) -> F.Column:
    """Mean of a column, kept between its extremes, which rounding can put it beyond."""
    return F.least(F.greatest(F.avg(value), F.min(value)), F.max(value))


def cell_band_rows(cells: DataFrame) -> DataFrame:
    """Per-cell table to one row per (square_id, band) the cell has rows in."""
    bands = F.array(
        F.struct(F.lit(TM.WORKING).alias("band"), F.col("working_total").alias("band_total")),
        F.struct(F.lit(TM.LIVING).alias("band"), F.col("living_total").alias("band_total")),
    )
    keep = [c for c in cells.columns if c not in ("working_total", "living_total")]
    return (
        cells.select(*keep, F.inline(bands))
        .where(F.col("band_total").isNotNull())
    )


def band_stats_from_totals(band_rows: DataFrame) -> DataFrame:
    """Min, max, mean and count of cell band totals per band (at most 2 rows)."""
    return band_rows.groupBy("band").agg(
        F.min("band_total").alias("min_total"),
        F.max("band_total").alias("max_total"),
        mean_within("band_total").alias("avg_total"),
        F.count("band_total").alias("cell_count"),
    )


def with_band_labels(band_rows: DataFrame, stats: DataFrame, value_col: str = "band_total") -> DataFrame:
    """Attach band statistics and the threshold label to each banded row.

    ``stats`` has one row per band, so it is broadcast by construction.
    """
    s = stats.select(
        "band",
        F.col("min_total").alias("band_min"),
        F.col("avg_total").alias("band_avg"),
        F.col("max_total").alias("band_max"),
    )
    joined = band_rows.join(F.broadcast(s), "band")
    return joined.withColumn(
        "label", A.label_by_thresholds(F.col(value_col), F.col("band_min"), F.col("band_avg"), F.col("band_max"))
    )


def band_labels(activity: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per (square_id, band): band total, its label and the band statistics."""
    rows = cell_band_rows(cell_activity(activity, cfg))
    return with_band_labels(rows, band_stats_from_totals(rows)).select(
        "square_id", "band", "band_total", "label", "band_min", "band_avg", "band_max"
    )


def zones_from_labels(labelled: DataFrame, literal: bool = False) -> DataFrame:
    """Vote the labels of each cell's rows into its zone type."""
    agg = labelled.groupBy("square_id").agg(
        F.count_if(F.col("label") == A.LIVING).alias("living_votes"),
        F.count_if(F.col("label") == A.WORKING).alias("working_votes"),
        F.max("general_square_activity").alias("general_square_activity"),
        F.max("min_square_activity").alias("min_square_activity"),
        F.max("max_square_activity").alias("max_square_activity"),
        F.max("avg_square_activity").alias("avg_square_activity"),
    )
    return agg.withColumn(
        "square_zone_type", A.majority_label(F.col("living_votes"), F.col("working_votes"), literal)
    ).select(*ZONE_COLUMNS)


def band_stats(activity: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Band statistics of per-cell band totals, one row per band with rows."""
    if cfg.literal:
        rows = banded_rows(activity, cfg)
        totals = rows.groupBy("square_id", "band").agg(F.sum("total").alias("band_total"))
        return band_stats_from_totals(totals).select(*BAND_STATS_COLUMNS)
    return band_stats_from_totals(cell_band_rows(cell_activity(activity, cfg))).select(*BAND_STATS_COLUMNS)


def activity_zones(activity: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Zone type and activity statistics per cell."""
    if cfg.literal:
        return _literal_zones(activity, cfg)
    rows = cell_band_rows(cell_activity(activity, cfg))
    return zones_from_labels(with_band_labels(rows, band_stats_from_totals(rows)))


def zones_and_stats(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(zones, band statistics) from a saved per-cell activity table."""
    rows = cell_band_rows(cells)
    stats = band_stats_from_totals(rows)
    return zones_from_labels(with_band_labels(rows, stats)), stats.select(*BAND_STATS_COLUMNS)


def _literal_zones(activity: DataFrame, cfg: JobConfig) -> DataFrame:
    rows = banded_rows(activity, cfg)
    totals = rows.groupBy("square_id", "band").agg(F.sum("total").alias("band_total"))
    return literal_zones_with_stats(activity, band_stats_from_totals(totals), cfg)


def literal_zones_with_stats(activity: DataFrame, stats: DataFrame, cfg: JobConfig) -> DataFrame:
    """Literal zones from given band statistics (band, min/max/avg_total)."""
    rows = banded_rows(activity, cfg)
    labelled = with_band_labels(rows, stats, value_col="total")
    agg = labelled.groupBy("square_id").agg(
        F.count_if(F.col("label") == A.LIVING).alias("living_votes"),
        F.count_if(F.col("label") == A.WORKING).alias("working_votes"),
        F.sum("total").alias("general_square_activity"),
        F.min("total").alias("min_square_activity"),
        F.max("total").alias("max_square_activity"),
        F.avg("total").alias("avg_square_activity"),
    )
    return agg.withColumn(
        "square_zone_type", A.majority_label(F.col("living_votes"), F.col("working_votes"), literal=True)
    ).select(*ZONE_COLUMNS)


def union_bands(working: DataFrame, living: DataFrame) -> DataFrame:
    """All rows of two labelled bands, duplicates kept (UNION ALL by name)."""
    return working.unionByName(living)
