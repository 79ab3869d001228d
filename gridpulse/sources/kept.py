"""Tables kept from run to run, in versions that are published by one write.

A kept table is split into partitions. Each lies in a folder of the run that
last replaced it, and in those of later runs that added rows to it. No run ever
writes into an older folder. A version lists
the folders of every partition of every table, and counts only once its own
small table is complete. So readers see all changes of a run or none of them,
a stopped run leaves the last version as it was, and a run costs as much as the
partitions that it touches.

Folders that no later version lists are left in place: readers of older
versions may still need them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from gridpulse.sources.stages import child_names, is_complete

PARTITION = "part"
VERSION = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("part", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("files", T.ArrayType(T.StringType())),
        T.StructField("earlier", T.ArrayType(T.StringType())),
    ]
)


class Part(NamedTuple):
    """Newest folder of a partition, the deliveries that brought its rows, and its earlier folders."""

    path: str
    files: frozenset[str] = frozenset()
    earlier: tuple[str, ...] = ()


# Partitions by name, for each table.
Tables = dict[str, dict[str, Part]]


class KeptTables:
    """The newest version of the tables under ``root``, and the way to the next one."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def newest(self) -> Tables:
        """The last complete version; empty before the first."""
        numbers = sorted((int(n) for n in child_names(self.spark, f"{self.root}/versions") if n.isdigit()), reverse=True)
        tables: Tables = {}
        for number in numbers:
            path = f"{self.root}/versions/{number}"
            if is_complete(self.spark, path):
                for row in self.spark.read.schema(VERSION).parquet(path).collect():
                    tables.setdefault(row.table, {})[row.part] = Part(row.path, frozenset(row.files), tuple(row.earlier or ()))
                break
        return tables

    def publish(self, tables: Tables) -> None:
        """Make ``tables`` the newest version.

        Of two runs that publish at the same time one fails, as both write to
        the same new folder.
        """
        taken = [int(n) for n in child_names(self.spark, f"{self.root}/versions") if n.isdigit()]
        rows = [
            {"table": table, "part": name, "path": part.path, "files": sorted(part.files), "earlier": list(part.earlier)}
            for table, parts in tables.items()
            for name, part in parts.items()
        ]
        version = self.spark.createDataFrame(pa.Table.from_pylist(rows, to_arrow_schema(VERSION))).coalesce(1)
        version.write.mode("error").parquet(f"{self.root}/versions/{max(taken, default=0) + 1}")

    def write(self, df: DataFrame, table: str) -> dict[str, str]:
        """Save rows in a new folder, split by their column ``part``; returns each partition's folder."""
        folder = f"{self.root}/{table}/{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(PARTITION).parquet(folder)
        prefix = f"{PARTITION}="
        return {name.removeprefix(prefix): f"{folder}/{name}" for name in child_names(self.spark, folder) if name.startswith(prefix)}

    def read(self, parts: Iterable[Part], schema: T.StructType) -> DataFrame:
        """Rows of partitions, without their column ``part``."""
        paths = [path for part in parts for path in (*part.earlier, part.path)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
