"""From raw documents to training sequences, in five stages.

Each stage takes all that the one before it kept. Its result is saved before
the next stage reads it, so a failure costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm import language, mixing, near_copies, packing, secrets
from gridpulse.llm.tokens import vocabulary_path
from gridpulse.session import fresh_dir
from gridpulse.sources.tables import table_path


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language, and fill in missing languages.

    Only null texts and texts without a letter go. The model is learned from
    the documents that name their language.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], language.VOCABULARY)
    model = language.learn(docs, vocabulary)
    found = docs.withColumn("_found", language.identify(F.col("text"), *model, vocabulary))
    # Without labelled documents nothing can be told apart, and all with letters stay.
    in_language = F.col("text").rlike(r"\p{L}") if not model[0] else F.col("_found.lang") != language.UNKNOWN
    return found.where(in_language).withColumn("lang", F.coalesce("lang", "_found.lang")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id of each group of near copies.

    Each row is a document of its own, also if its id is repeated or null.
    """
    folder = fresh_dir(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    # Saved, so that every read finds the same numbers.
    numbered = spark.read.parquet(folder)
    groups = near_copies.near_copies(numbered, id_col="_row").withColumnRenamed("id", "_row").join(numbered.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "_row"))["_row"]
    kept = groups.groupBy("component").agg(first.alias("_row")).select("_row")
    return numbered.join(kept, "_row", "left_semi").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace keys, tokens and passwords; every document stays.

    Secrets are matched to texts by the text's hash, so ids may repeat or be null.
    Short ones that could be common words go only where they are assigned.
    """
    hashed = docs.withColumn("_text", F.xxhash64("text"))
    found = secrets.find_secrets(hashed, id_col="_text").where("secret")
    alone = secrets.stands_out(F.col("value"))
    by_text = found.groupBy(F.col("id").alias("_text")).agg(
        F.collect_set(F.when(alone, F.col("value"))).alias("_secrets"), F.collect_set(F.when(~alone, F.col("value"))).alias("_assigned")
    )
    joined = hashed.join(by_text, "_text", "left")
    changed = F.col("_secrets").isNotNull()
    text = F.when(changed, secrets.redact(secrets.redact_assigned(F.col("text"), F.col("_assigned")), F.col("_secrets"))).otherwise(F.col("text"))
    n_chars = F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return joined.withColumn("text", text).withColumn("n_chars", n_chars).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's weight in the mix asks for."""
    mixed = mixing.mix(docs, mixing.word_count(F.col("text")))
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mixed.select("row", copies).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences that hold every document of the mix."""
    return packing.pack(docs, vocabulary_path())


STAGES = [
    ("language_id", identify_languages),
    ("near_copies", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the saved sequences."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
