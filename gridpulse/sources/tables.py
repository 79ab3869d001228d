"""Columnar inputs: one Parquet table per input under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input with its declared schema (no inference, pruned columns)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    names = names or list(SCHEMAS)
    return {n: read_table(spark, data_dir, n) for n in names}
