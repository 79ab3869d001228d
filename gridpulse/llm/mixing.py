"""Mixing of sources to target weights by systematic sampling.

A source's share of the mix gives the copies that each of its documents is
expected to get. These are summed along the source's documents, one random
offset is added, and a document is taken once for each whole number that its
stretch of the running sum passes. Documents stand in order of size, so that
the words taken stay close to the target, not only the documents.

No window holds a whole source: a source's documents are dealt into blocks,
ranked within their block, and the blocks' counts are summed along the
source. Both the blocks and their number grow with the root of the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.session import fresh_dir
from gridpulse.sources.tables import table_path

# Weights of the sources in order of their names, repeated.
WEIGHTS = (3, 1, 2)
# Words of the mix per word of input, and the most copies of a document.
MIX_SHARE, MOST_COPIES = 1.5, 2
# Offsets drawn per source; the one that meets the target best is used.
DRAWS = 16
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between white space as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target``, the words that the mix should take from each source.

    ``sources`` has one row per source with ``source`` and ``source_size``.
    The mix is shared out by weight. No source gives more than
    ``MOST_COPIES`` times its size; what it can't give goes to the others by
    weight. A source is capped when its cap lies below the level that is left
    after all sources with a lower cap per weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    everything = Window.partitionBy()
    by_cap = Window.orderBy(F.col("_cap") / F.col("_weight"), "_place")
    earlier = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    capped = F.col("_cap") * F.col("_weights_left") <= F.col("_words_left") * F.col("_weight")
    return (
        sources.withColumn("_place", F.row_number().over(by_name) - 1)
        .withColumn("_weight", weights[F.col("_place") % len(WEIGHTS)])
        .withColumn("_cap", F.col("source_size") * float(MOST_COPIES))
        .withColumn("_words", F.sum("source_size").over(everything) * MIX_SHARE)
        .withColumn("_words_left", F.col("_words") - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0)))
        .withColumn("_weights_left", F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0)))
        .withColumn("_capped", capped)
        .withColumn("_words_left", F.col("_words") - F.coalesce(F.sum(F.when(F.col("_capped"), F.col("_cap"))).over(everything), F.lit(0.0)))
        .withColumn("_weights_left", F.sum(F.when(~F.col("_capped"), F.col("_weight"))).over(everything))
        .withColumn("target", F.when(F.col("_capped"), F.col("_cap")).otherwise(F.col("_words_left") * F.col("_weight") / F.col("_weights_left")))
        .drop("_place", "_weight", "_cap", "_words", "_words_left", "_weights_left", "_capped")
    )


def _copies(offset: Column) -> Column:
    """Whole numbers passed by the document's stretch of the running sum."""
    passed = F.floor(offset + F.col("rank") * F.col("rate")) - F.floor(offset + (F.col("rank") - 1) * F.col("rate"))
    return F.least(passed, F.ceil("rate"))


def mix(docs: DataFrame, size: Column, source_col: str = "source", seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``size`` gives a document's words. Returns one row per row of ``docs``:
    ``row`` (a struct of all its columns), ``size``, ``source_size``,
    ``target`` and ``copies``. A null source is a source of its own, last in
    order. Repeated ids and rows count as documents of their own. An empty
    table gives no rows. The same rows and seed give the same mix.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "mixing")
    sized = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        docs[source_col].alias("source"),
        size.alias("size"),
        F.xxhash64(*[docs[c] for c in docs.columns], F.lit(seed)).alias("tie"),
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    source_targets(totals).write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources").withColumnRenamed("source", "_source")

    blocks = F.ceil(F.sqrt("documents") / 8)
    block = Window.partitionBy("source", "block").orderBy("size", "tie")
    (
        sized.join(sources.select("_source", "documents"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("block", F.pmod("tie", blocks))
        .withColumn("place", F.row_number().over(block))
        .select("row", "source", "size", "block", "place")
        .write.parquet(f"{folder}/placed")
    )
    placed = spark.read.parquet(f"{folder}/placed")
    along = Window.partitionBy("_source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        placed.groupBy(F.col("source").alias("_source"), F.col("block").alias("_block"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(along), F.lit(0)))
        .join(sources.withColumnRenamed("_source", "_name"), F.col("_source").eqNullSafe(F.col("_name")))
        .select("_source", "_block", "before", "source_size", "target", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"))
    )
    ranked = placed.join(before, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))).select(
        "row", "source", "size", "source_size", "target", "rate", (F.col("before") + F.col("place")).alias("rank")
    )

    # Multiples of 1/1024 add to whole numbers without rounding.
    offsets = [F.pmod(F.xxhash64("source", F.lit(seed), F.lit(i)), F.lit(1024)) / 1024 for i in range(DRAWS)]
    taken = [F.sum(F.col("size") * _copies(o)).alias(f"t{i}") for i, o in enumerate(offsets)]
    misses = F.array(*[F.struct(F.abs(F.col(f"t{i}") - F.col("target")).alias("miss"), offsets[i].alias("offset")) for i in range(DRAWS)])
    (
        ranked.groupBy("source", "target").agg(*taken)
        .select(F.col("source").alias("_source"), F.array_min(misses)["offset"].alias("offset"))
        .write.parquet(f"{folder}/offsets")
    )
    best = spark.read.parquet(f"{folder}/offsets")
    return ranked.join(best, F.col("source").eqNullSafe(F.col("_source"))).select(
        "row", "size", "source_size", "target", _copies(F.col("offset")).cast("int").alias("copies")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, by source weights."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = fresh_dir(spark, "document-sizes")
    docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).write.parquet(folder)
    return mix(spark.read.parquet(folder), F.col("size")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
