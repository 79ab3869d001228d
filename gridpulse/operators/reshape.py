"""Nested data: explode arrays, expand structs, flatten, pivot vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def explode_array(df: DataFrame, column: str) -> DataFrame:
    """One row per element; a null or empty array gives one null row.

    The exploded column moves last.
    """
    others = [F.col(_q(c)) for c in df.columns if c != column]
    return df.select(*others, F.explode_outer(F.col(_q(column))).alias(column))


def expand_struct(df: DataFrame, column: str) -> DataFrame:
    """Replace a struct by its fields, named ``parent_child`` and appended last."""
    dtype = df.schema[column].dataType
    names = set(df.columns) - {column}
    fields = []
    for f in dtype.fields:
        new = f"{column}_{f.name}"
        if new in names:
            raise ValueError(f"flattening {column!r} would create a duplicate column {new!r}")
        names.add(new)
        fields.append(F.col(_q(column)).getField(f.name).alias(new))
    others = [F.col(_q(c)) for c in df.columns if c != column]
    return df.select(*others, *fields)


def flatten_nested(df: DataFrame) -> DataFrame:
    """Explode or expand the leftmost array or struct column until none is left.

    Sibling arrays multiply rows; map columns stay as they are.
    """
    while True:
        target = next(
            (f for f in df.schema.fields if isinstance(f.dataType, (T.ArrayType, T.StructType))), None
        )
        if target is None:
            return df
        if isinstance(target.dataType, T.ArrayType):
            df = explode_array(df, target.name)
        else:
            df = expand_struct(df, target.name)


def coordinate_ordinal(df: DataFrame, key: str, order: str, out: str = "rn") -> DataFrame:
    """Number each key's rows from 1 in ``order`` (a window per key)."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(key).orderBy(order)))


def pivot_vertices(df: DataFrame, key: str = "cell_id", ordinal: str = "rn", value: str = "coordinates") -> DataFrame:
    """Pivot numbered coordinate values 1..10 to y1, x1, ..., y5, x5 per key.

    Odd ordinals are longitudes (y) and even ones latitudes (x), since GeoJSON
    positions are [longitude, latitude]. Pivot values are given explicitly, so
    Spark runs no extra job to discover them.
    """
    names = {}
    for i in range(1, 11):
        names[i] = f"{'y' if i % 2 else 'x'}{(i + 1) // 2}"
    wide = df.groupBy(key).pivot(ordinal, list(range(1, 11))).agg(F.first(value))
    return wide.select(key, *[F.col(str(i)).alias(names[i]) for i in range(1, 11)])
