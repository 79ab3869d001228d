"""Exact nearest codes by Hamming distance with multi-index hashing.

A binary code is cut into segments. If two codes differ in at most ``d`` bits,
then in one of ``m`` segments they differ in at most ``d // m``, so all codes
within a distance are found by looking up one segment value after another
that differs little from the query's. The search goes on one differing bit at
a time until the distance of the kth code found is covered; then no code that
was not seen can be nearer. Nothing is compared with the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.session import fresh_dir
from gridpulse.sources.tables import table_path

NEIGHBOURS = 10
CODE_BITS = 64


def sign_code(vector: Column, bits: int = CODE_BITS) -> Column:
    """The signs of a vector's first ``bits`` components as one long; null without that many numbers."""
    signs = F.aggregate(
        F.slice(vector, 1, bits), F.lit(0).cast("long"), lambda code, x: F.shiftleft(code, 1).bitwiseOR(F.when(x > 0, 1).otherwise(0).cast("long"))
    )
    whole = (F.size(vector) >= bits) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x))
    return F.when(whole, signs)


def _segment(code: Column, i: int, width: int) -> Column:
    return F.shiftrightunsigned(code, i * width).bitwiseAND(F.lit((1 << width) - 1).cast("long"))


def segment_count(codes: int) -> int:
    """8 or 4 segments; a segment has up to 65,536 values, fewer for few codes."""
    return 8 if codes <= 4096 else 4


def nearest_codes(queries: DataFrame, codes: DataFrame, k: int = NEIGHBOURS, segments: int | None = None) -> DataFrame:
    """The ``k`` codes nearest to each query: ``query``, ``rank`` from 1, ``id``, ``distance``.

    Both tables have ``id`` and ``code``, a long. Rows of equal distance rank
    by id. A query finds itself if it is in ``codes``. Rows with a null id or
    code are left out; repeated rows count once. With fewer than ``k`` codes,
    all are returned. ``segments`` is 4, 8 or 16.
    """
    spark = queries.sparkSession
    folder = fresh_dir(spark, "nearest-codes")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    # Of the ids with the same code, no more than the k smallest can be near enough.
    by_id = Window.partitionBy("code").orderBy("id")
    known = codes.select("id", "code").dropna().distinct()
    entries = saved(known.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k).drop("n"), "entries")
    distinct = entries.groupBy("code").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    m = segments or segment_count(distinct.count())
    width = CODE_BITS // m

    def cut(code: str) -> Column:
        return F.posexplode(F.array(*[_segment(F.col(code), i, width) for i in range(m)])).alias("segment", "value")

    index = saved(distinct.select("code", "first", "n", cut("code")), "index")
    masks = spark.range(1 << width).select(F.col("id").alias("mask"), F.bit_count("id").alias("flips"))
    asked = saved(queries.select(F.col("id").alias("query"), F.col("code").alias("query_code")).dropna().distinct(), "queries")

    nearest_first = Window.partitionBy("query", "query_code").orderBy("distance", "first")
    best, open_ = None, asked
    for flips in range(width + 1):
        # All values of the queries' segments with this many bits changed.
        probes = (
            open_.select("query", "query_code", cut("query_code"), F.lit(flips).alias("flips"))
            .join(F.broadcast(masks.where(F.col("flips") == flips)), "flips")
            .withColumn("value", F.col("value").bitwiseXOR(F.col("mask")))
        )
        distance = F.bit_count(F.col("query_code").bitwiseXOR(F.col("code"))).alias("distance")
        seen = probes.join(index, ["segment", "value"]).select("query", "query_code", "code", "first", "n", distance).distinct()
        if best is not None:
            seen = seen.unionByName(best).distinct()
        ranked = seen.withColumn("place", F.row_number().over(nearest_first)).where(F.col("place") <= k).drop("place")
        best = saved(ranked, f"best{flips}")
        # Every code nearer than this has been seen.
        covered = m * (flips + 1) - 1
        sure = best.where(F.col("distance") <= covered).groupBy("query", "query_code").agg(F.sum("n").alias("found")).where(F.col("found") >= k)
        open_ = saved(asked.join(sure, ["query", "query_code"], "left_anti"), f"open{flips}")
        if open_.isEmpty():
            break

    order = Window.partitionBy("query", "query_code").orderBy("distance", "id")
    found = best.select("query", "query_code", "code", "distance").join(entries, "code").withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k).select("query", "rank", "id", "distance")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hundredth vector, the ten whose signs differ least from its own."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    codes = vectors.select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    found = nearest_codes(codes.where(F.col("id") % 100 == 0), codes)
    return found.select(F.col("query").alias("query_id"), F.col("rank").cast("long"), F.col("id").alias("vec_id"), F.col("distance").cast("long"))
