"""Toxicity scores by sparse logistic regression over hashed n-grams.

Features are the words of a text, its pairs of neighbouring words and its
pairs with one word between, hashed into a fixed number of weights. They are
learned with FTRL-proximal: every weight has its own learning rate, and an L1
penalty keeps those at zero that don't help. Few weights are left, so the
model is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.words import LETTERS_AND_DIGITS, find_words, hash_words, mixed, text_groups
from gridpulse.sources.tables import table_path

BITS = 20
# Texts of each label learned from, chosen by a hash of their id; the mean size of the sample.
EXAMPLES_PER_LABEL = 8000
# Examples shown in all; a small sample is gone through more often.
UPDATES = 60_000
ALPHA, BETA, L1, L2 = 1.0, 1.0, 10.0, 1.0

_NEXT, _SKIP = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and weight place of each feature, one for each time that it occurs."""
    starts, ends, firsts = find_words(data, bounds, LETTERS_AND_DIGITS)
    words = hash_words(data, starts, ends)
    of = np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))
    texts, hashes = [of], [words]
    for gap, salt in ((1, _NEXT), (2, _SKIP)):
        same = np.flatnonzero(of[gap:] == of[:-gap])
        texts.append(of[same])
        hashes.append(mixed(words[same] * salt + words[same + gap]))
    return np.concatenate(texts), (np.concatenate(hashes) >> np.uint64(64 - BITS)).astype(np.int64)


class FollowTheLeader:
    """FTRL-proximal for logistic loss over sets of features.

    Place 0 past the features holds the bias, which has no penalty.
    """

    def __init__(self) -> None:
        self.z = np.zeros((1 << BITS) + 1)
        self.n = np.zeros((1 << BITS) + 1)

    def weights(self, at) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        l1 = np.where(np.asarray(at) == 1 << BITS, 0.0, L1)
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2)

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        n = self.n[at]
        self.z[at] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / ALPHA * w
        self.n[at] = n + slope * slope


def learn(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the weights that are not zero; the last is the bias.

    ``examples`` has ``id``, ``text`` and ``label`` (0 or 1), and must be a
    bounded sample: one task goes through all of it, in order of a hash of the
    id. Null labels are left out; null texts count as empty. A model of no
    examples at all finds nothing toxic.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in text_groups(batch.column(1)):
                of, at = features(data, bounds)
                keys = np.unique(of << (BITS + 1) | at)
                cut = np.searchsorted(keys, np.arange(end - first + 1) << (BITS + 1))
                at = (keys & ((1 << BITS + 1) - 1)).astype("<i4")
                sets = pa.array([at[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:])], pa.binary())
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([part.column(0), sets, part.column(2)], names=["place", "features", "label"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = FollowTheLeader(), []
        for batch in batches:
            seen += zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
        if not seen:
            return
        for _ in range(-(-UPDATES // max(1, len(seen)))):
            for sets, label in seen:
                model.learn(np.append(np.frombuffer(sets, "<i4"), 1 << BITS), label)
        w = model.weights(np.arange((1 << BITS) + 1))
        kept = np.append(np.flatnonzero(w[:-1]), 1 << BITS)
        yield pa.RecordBatch.from_arrays([pa.array(kept, pa.int64()), pa.array(w[kept], pa.float64())], names=["place", "weight"])

    rows = examples.where(F.col("label").isNotNull()).select(F.xxhash64("id").alias("place"), "text", F.col("label").cast("int").alias("label"))
    sets = rows.mapInArrow(extract, "place long, features binary, label int")
    model = sets.repartition(1).sortWithinPartitions("place", "features", "label").mapInArrow(train, "place long, weight double").toArrow()
    if not len(model):
        return np.array([1 << BITS]), np.array([-35.0])
    return model["place"].to_numpy(), model["weight"].to_numpy()


def toxicity(text: Column, places: np.ndarray, weights: np.ndarray) -> Column:
    """Probability that ``text`` is toxic. Null and empty texts get that of a text without features."""
    model = SparkSession.getActiveSession().sparkContext.broadcast((places, weights))

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.zeros((1 << BITS) + 1, np.float32)
        table[model.value[0]] = model.value[1]
        for texts in columns:
            total = np.full(len(texts), float(table[-1]))
            for first, end, data, bounds in text_groups(texts):
                of, at = features(data, bounds)
                useful = np.flatnonzero(table[at])
                keys = np.unique(of[useful] << (BITS + 1) | at[useful])
                total[first:end] += np.bincount(keys >> (BITS + 1), table[keys & ((1 << BITS + 1) - 1)], end - first)
            yield pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))

    return F.arrow_udf(score, "double")(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones.

    A fifth of the documents, by a checksum of the id, is held out: their
    labels are not learned from, so that they show how good the scores are.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", F.col("toxic").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    usable = labels.where(~held_out & F.col("label").isNotNull())
    toxic, clean = usable.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    share = F.when(F.col("label") == 1, EXAMPLES_PER_LABEL / max(1, toxic)).otherwise(EXAMPLES_PER_LABEL / max(1, clean))
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # The sample's size is bounded, so no text is shuffled to find its own.
    model = learn(docs.join(F.broadcast(sample), "doc_id").withColumnRenamed("doc_id", "id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), *model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
