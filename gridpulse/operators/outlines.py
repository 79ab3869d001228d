"""Outlines of areas that are unions of boxes.

A part of a box's side belongs to the outline if no other box of the area lies
beyond it. Each box is compared only with those that touch it. The parts left
are chained into rings, one connected piece of boundary at a time: what a task
holds is no longer than the rings that it returns.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridpulse.operators.components import connected_components
from gridpulse.session import fresh_dir

BOUNDS = ["lat_min", "lat_max", "lon_min", "lon_max"]
Position = tuple[float, float]


def _touching(boxes: DataFrame, width: float) -> DataFrame:
    """Each box with ``near``, the boxes of its area that it overlaps or touches, itself included."""
    spread = boxes
    for axis in ("lat", "lon"):
        first, last = (F.floor(F.col(f"{axis}_{end}") / width) for end in ("min", "max"))
        spread = spread.withColumn(f"{axis}_bucket", F.explode(F.sequence(first, last)))
    other = spread.select("area", "lat_bucket", "lon_bucket", F.struct(*BOUNDS).alias("other"))
    meets = [(F.col(f"{a}_min") <= F.col(f"other.{a}_max")) & (F.col(f"other.{a}_min") <= F.col(f"{a}_max")) for a in ("lat", "lon")]
    met = spread.join(other, ["area", "lat_bucket", "lon_bucket"]).where(meets[0] & meets[1])
    return met.groupBy("area", *BOUNDS).agg(F.collect_set("other").alias("near"))


def _open_parts(side: str, along: str) -> Column:
    """The parts (low, high) of one side of a box that have nothing of the area beyond them.

    The side lies at the bound ``side`` and runs from ``along``'s minimum to its maximum.
    """
    across, end = side.split("_")
    at, low, high = F.col(side), F.col(f"{along}_min"), F.col(f"{along}_max")
    reaching = F.filter("near", lambda n: (n[f"{across}_min"] <= at) & (at <= n[f"{across}_max"]))
    ends = F.flatten(F.transform(reaching, lambda n: F.array(n[f"{along}_min"], n[f"{along}_max"])))
    cuts = F.array_sort(F.array_distinct(F.filter(ends, lambda c: (c >= low) & (c <= high))))
    parts = F.zip_with(F.slice(cuts, 1, F.size(cuts) - 1), F.slice(cuts, 2, F.size(cuts) - 1), lambda a, b: F.struct(a.alias("low"), b.alias("high")))

    def beyond(n: Column) -> Column:
        return n[f"{across}_max"] > at if end == "max" else n[f"{across}_min"] < at

    return F.filter(parts, lambda p: ~F.exists(reaching, lambda n: beyond(n) & (n[f"{along}_min"] <= p["low"]) & (n[f"{along}_max"] >= p["high"])))


def _boundary(near: DataFrame) -> DataFrame:
    """(area, x, y, to_x, to_y): the outline's parts, with the area on their left."""
    sides = []
    for side, along, forward in (("lat_min", "lon", True), ("lon_max", "lat", True), ("lat_max", "lon", False), ("lon_min", "lat", False)):
        start, stop = ("low", "high") if forward else ("high", "low")

        def directed(p: Column) -> Column:
            at = F.col(side)
            ends = (p[start], at, p[stop], at) if along == "lon" else (at, p[start], at, p[stop])
            return F.struct(*[e.alias(name) for e, name in zip(ends, ("x", "y", "to_x", "to_y"))])

        sides.append(F.transform(_open_parts(side, along), directed))
    return near.select("area", F.explode(F.concat(*sides)).alias("part")).select("area", "part.*").distinct()


def chain(parts: list[tuple[Position, Position]]) -> list[list[Position]]:
    """Closed rings of directed parts, none of which passes a position twice.

    Each ring has only the corners, starts at the smallest and ends with it again.
    """
    leaving: dict[Position, list[Position]] = defaultdict(list)
    for start, stop in parts:
        leaving[start].append(stop)
    rings = []
    for first in sorted(leaving):
        while leaving[first]:
            path, place, came = [first], {first: 0}, first
            while True:
                at = path[-1]
                # Where boundaries meet in a corner, the left turn stays with the same box.
                to = max(leaving[at], key=lambda p: (at[0] - came[0]) * (p[1] - at[1]) - (at[1] - came[1]) * (p[0] - at[0]))
                leaving[at].remove(to)
                came = at
                if to not in place:
                    place[to] = len(path)
                    path.append(to)
                    continue
                ring = path[place[to] :]
                for passed in ring[1:]:
                    del place[passed]
                del path[place[to] + 1 :]
                around = zip(ring[-1:] + ring[:-1], ring, ring[1:] + ring[:1])
                corners = [b for a, b, c in around if not (a[0] == b[0] == c[0] or a[1] == b[1] == c[1])]
                least = corners.index(min(corners))
                rings.append(corners[least:] + corners[: least + 1])
                if to == first:
                    break
    return rings


def _rings(parts: pd.DataFrame) -> pd.DataFrame:
    rings = chain(list(zip(zip(parts["x"], parts["y"]), zip(parts["to_x"], parts["to_y"]))))
    # From its smallest corner, an outer ring runs east and a hole north.
    holes = [ring[0][0] == ring[1][0] for ring in rings]
    return pd.DataFrame({"area": parts["area"].iloc[0], "is_hole": holes, "ring": [[list(p) for p in ring] for ring in rings]})


def outlines(spark: SparkSession, boxes: DataFrame, width: float = 1 / 64) -> DataFrame:
    """(area, ring_number, is_hole, ring) of each union of boxes with the same ``area``.

    ``boxes`` has ``area`` (a long) and the box's bounds; boxes may repeat or
    overlap. Those without extent or with a null bound add nothing. ``ring`` is
    a list of [longitude, latitude]. Outer rings run counterclockwise and come
    first, holes clockwise. ``width`` is the side in degrees of the squares in
    which touching boxes are looked for.
    """
    folder = fresh_dir(spark, "outlines")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    extended = boxes.where("lat_min < lat_max AND lon_min < lon_max").select("area", *BOUNDS).distinct()
    parts = _boundary(_touching(saved(extended, "boxes"), width))
    # Equal hashes of two positions would only bring their rings into one task.
    parts = saved(parts.withColumns({"node": F.xxhash64("area", "x", "y"), "to": F.xxhash64("area", "to_x", "to_y")}), "parts")
    pieces = connected_components(spark, parts.select("node").distinct(), parts.select(F.col("node").alias("u"), F.col("to").alias("v")))
    rings = parts.join(pieces, "node").groupBy("area", "component").applyInPandas(_rings, "area long, is_hole boolean, ring array<array<double>>")
    order = Window.partitionBy("area").orderBy("is_hole", F.get("ring", 0))
    return rings.select("area", F.row_number().over(order).alias("ring_number"), "is_hole", "ring")
