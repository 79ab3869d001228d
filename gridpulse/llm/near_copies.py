"""Near copies among documents by order-sensitive MinHash and alignment.

A text is the sequence of its five-word shingles, repeats numbered. A sketch
takes the few shingles with the smallest hashes and keeps them in text order,
so texts share it only if they share these shingles in the same order: the
more edits lie between two texts, the fewer sketches they share. Pairs that
share a sketch are aligned, and count as near copies if the shingles matched
in order make up at least 0.8 of all shingles of the two.

Groups of copies can be huge, so pairs are not formed freely:

1. Texts with the same words are one class, and one of them stands for it.
2. Within the texts that share a sketch, each is compared with one centre,
   the text whose sketches are shared most. In a group of copies that is
   mostly the text that they were made from.
3. Texts of a sketch that isn't one group by then are joined on their rarest
   shingles. Similar texts differ in few shingles, so they must share one of
   these; a passage that many texts have in common is never among them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridpulse.llm.words import NOT_SPACE, find_words, hash_words, mixed, text_groups
from gridpulse.operators.components import connected_components
from gridpulse.session import fresh_dir
from gridpulse.sources.tables import table_path

SHINGLE = 5
SIMILARITY = 0.8
# At 0.8, two texts share none of 12 sketches of 3 shingles once in 5,000 pairs.
SKETCHES, IN_SKETCH = 12, 3
# Shorter texts have no near copies but exact ones: one shingle is over a fifth.
FEWEST_SHINGLES = 4
# Most bytes handed to Python at once; a longer row goes alone. Bounds a task's memory.
BATCH_BYTES = 8 << 20

_rng = np.random.default_rng(20240229)
_SKETCH_FACTORS = _rng.integers(0, 1 << 32, SKETCHES, np.uint32) | np.uint32(1)
_WORD_FACTORS = _rng.integers(0, 1 << 63, SHINGLE, np.int64).astype(np.uint64) | np.uint64(1)


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of a text's shingles in order; the nth repeat of one differs from it."""
    words = words.astype(np.uint64)
    n = max(len(words) - SHINGLE + 1, min(len(words), 1))
    found = np.zeros(n, np.uint64)
    for i, factor in enumerate(_WORD_FACTORS[: len(words)]):
        found += (words[i : i + n] + np.uint64(1)) * factor
    found = mixed(found)
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    fresh = np.ones(n, bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    if not fresh.all():
        place = np.arange(n)
        repeat = place - np.maximum.accumulate(np.where(fresh, place, 0))
        found[order] = np.where(repeat > 0, mixed(ranked + repeat.astype(np.uint64)), ranked)
    return found


def sketches(found: np.ndarray) -> np.ndarray:
    """Hash of each sketch: its smallest shingles in text order."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    short ^= short >> np.uint32(15)
    place = np.arange(len(found), dtype=np.uint64)
    least = np.empty((SKETCHES, IN_SKETCH), np.int64)
    # One at a time, so that a very long text needs little memory.
    for i, factor in enumerate(_SKETCH_FACTORS):
        keys = (short * factor).astype(np.uint64) << np.uint64(32) | place
        keys.partition(IN_SKETCH - 1)
        least[i] = keys[:IN_SKETCH] & np.uint64(0xFFFFFFFF)
    least.sort(axis=1)
    in_order = found[least]
    total = np.arange(1, SKETCHES + 1, dtype=np.uint64)
    for i in range(IN_SKETCH):
        total = mixed(total * np.uint64(31) + in_order[:, i])
    return total.view(np.int64)


def alignment(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the shingles of two texts that match in order; 0 when below ``SIMILARITY``.

    Shingles are distinct within a text, so the best alignment is the longest
    rising run of matched places. Matches further off the diagonal than the
    unmatched shingles of a similar pair allow are left out.
    """
    n, m = len(a), len(b)
    # The small addend keeps whole results from being rounded down.
    band = int((n + m) * (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-9)
    if abs(n - m) > band:
        return 0.0
    order = np.argsort(b)
    at = np.minimum(np.searchsorted(b, a, sorter=order), m - 1)
    places = order[at]
    matched = np.flatnonzero((b[places] == a) & (np.abs(places - np.arange(n)) <= band))
    run = places[matched]
    length = len(run)
    if length > 1 and (run[1:] < run[:-1]).any():
        ends: list[int] = []
        for place in run.tolist():
            i = bisect_left(ends, place)
            ends[i : i + 1] = [place]
        length = len(ends)
    share = length / (n + m - length)
    return share if share >= SIMILARITY else 0.0


def _read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Class key, sketches and word codes of every text."""
    for batch in batches:
        for first, end, data, bounds in text_groups(batch.column(1)):
            starts, ends, firsts = find_words(data, bounds, NOT_SPACE)
            words = hash_words(data, starts, ends)
            codes = (words >> np.uint64(48)).astype("<u2")
            keys, count, shared, kept = [], [], [], []
            for i, j in zip(firsts[:-1], firsts[1:]):
                own = words[i:j]
                order = np.arange(1, j - i + 1, dtype=np.uint64)
                keys.append((mixed(own + order).sum() if j > i else None, mixed(own ^ mixed(order)).sum() if j > i else None))
                found = shingles(codes[i:j])
                fit = len(found) >= FEWEST_SHINGLES
                count.append(len(found))
                shared.append(sketches(found) if fit else None)
                kept.append(codes[i:j].tobytes() if fit else None)
            key = [pa.array([None if k[x] is None else int(k[x].astype(np.int64)) for k in keys], pa.int64()) for x in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, end - first), *key, pa.array(count, pa.int32()),
                    pa.array(shared, pa.list_(pa.int64())), pa.array(kept, pa.binary()),
                ],
                names=["id", "key1", "key2", "shingles", "sketches", "words"],
            )


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs that are near copies."""
    last, last_shingles = None, np.empty(0, np.uint64)
    for batch in batches:
        near = []
        for a, b in zip(batch.column("a_words"), batch.column("b_words")):
            a, b = a.as_py(), b.as_py()
            if b != last:
                last, last_shingles = b, shingles(np.frombuffer(b, "<u2"))
            near.append(alignment(shingles(np.frombuffer(a, "<u2")), last_shingles) > 0)
        yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))


def _read_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Id, group and all shingles of texts given by their word codes."""
    for batch in batches:
        found = [pa.array(shingles(np.frombuffer(words.as_py(), "<u2")).view(np.int64)) for words in batch.column("words")]
        lengths = np.cumsum([0, *map(len, found)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(lengths), pa.concat_arrays(found) if found else pa.array([], pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("group"), lists], names=["id", "group", "found"])


def _least_shared(total: Column) -> Column:
    """The fewest shingles that similar texts with ``total`` shingles together have in common."""
    return F.ceil(total * (SIMILARITY / (1 + SIMILARITY)) - 1e-9)


def _rare_shingles(texts: DataFrame) -> DataFrame:
    """(id, group, size, shingle, place) of the rarest fifth of each text's shingles, from the rarest on.

    ``texts`` has id, group and the shingles ``found``. Those of one text only
    are counted but left out.
    """
    each = texts.select("id", "group", F.size("found").alias("size"), F.explode("found").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    order = Window.partitionBy("id").orderBy(F.coalesce("n", F.lit(1)), "shingle")
    placed = each.join(common, "shingle", "left").withColumn("place", F.row_number().over(order))
    most = F.col("size") - F.ceil(F.col("size") * SIMILARITY - 1e-9) + 1
    return placed.where(F.col("n").isNotNull() & (F.col("place") <= most)).drop("n")


def _likely_pairs(rare: DataFrame) -> DataFrame:
    """(a, b), a < b, of different groups that may be similar by their rarest shingle in common.

    The shingles from that one on must be enough for what similar texts share.
    """
    x, y = (rare.select("shingle", *[F.col(c).alias(f"{p}_{c}") for c in ("id", "group", "size", "place")]) for p in "xy")
    y = y.where(F.col("y_place") <= F.col("y_size") - _least_shared(2 * F.col("y_size")) + 1)
    longer = (F.col("x_size") > F.col("y_size")) | ((F.col("x_size") == F.col("y_size")) & (F.col("x_id") > F.col("y_id")))
    left = F.least(F.col("x_size") - F.col("x_place"), F.col("y_size") - F.col("y_place")) + 1
    pairs = x.join(y, "shingle").where(longer & (F.col("x_group") != F.col("y_group")) & (left >= _least_shared(F.col("x_size") + F.col("y_size"))))
    return pairs.select(F.least("x_id", "y_id").alias("a"), F.greatest("x_id", "y_id").alias("b")).distinct()


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """What runs inside hands Python batches of at most ``BATCH_BYTES``."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, component): the smallest id among the near copies that each document leads to.

    Ids are integers. Returns one row per id that is not null; an id that is
    repeated is one document, linked by all its texts. Words are what stands
    between white space, in lower case for A to Z. Texts without words, null
    ones too, are copies of nothing. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "near-copies")

    def saved(df: DataFrame, name: str) -> DataFrame:
        with _small_batches(spark):
            df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL")
    read = saved(
        texts.mapInArrow(_read_texts, "id long, key1 long, key2 long, shingles int, sketches array<long>, words binary"),
        "texts",
    )
    same_words = read.where("key1 IS NOT NULL").groupBy("key1", "key2", "shingles").agg(F.min("id").alias("first"))
    classes = saved(
        read.select("id", "key1", "key2", "shingles").join(same_words, ["key1", "key2", "shingles"]).select("id", "first"), "classes"
    )
    firsts = classes.where("id = first").select("id").distinct()
    standing = read.where("sketches IS NOT NULL").join(firsts, "id")
    sketched = saved(standing.select("id", F.explode("sketches").alias("sketch")), "sketched")
    sharing = sketched.groupBy("sketch").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = saved(sketched.join(sharing, "sketch"), "shared")
    central = shared.groupBy("id").agg(F.sum(F.log2("n")).alias("weight"))
    centres = (
        shared.join(central, "id").groupBy("sketch").agg(F.max(F.struct(F.round("weight", 6).alias("weight"), (-F.col("id")).alias("id")))["id"].alias("centre"))
        .select("sketch", (-F.col("centre")).alias("centre"))
    )
    centres = saved(centres, "centres")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        words = read.where("words IS NOT NULL").select("id", "words")
        a = words.select(F.col("id").alias("a"), F.col("words").alias("a_words"))
        b = words.select(F.col("id").alias("b"), F.col("words").alias("b_words"))
        return saved(pairs.join(a, "a").join(b, "b").mapInArrow(_aligned, "a long, b long"), name)

    with_centre = shared.join(centres, "sketch").where("id != centre").select(F.col("id").alias("a"), F.col("centre").alias("b"))
    to_centre = linked(with_centre.distinct(), "to-centre")

    # Texts that share a sketch and are still apart from its centre's group.
    groups = saved(connected_components(spark, firsts.withColumnRenamed("id", "node"), to_centre.toDF("u", "v")), "groups")
    centre_group = centres.join(groups, F.col("centre") == F.col("node")).select("sketch", F.col("component").alias("centre_group"))
    grouped = saved(
        shared.select("sketch", "id").join(groups.toDF("id", "group"), "id").join(centre_group, "sketch").withColumn("apart", F.col("group") != F.col("centre_group")),
        "grouped",
    )
    split = grouped.where("apart").select("sketch").distinct()
    compared = grouped.join(split, "sketch", "left_semi").select("id", "group").distinct()
    texts_apart = read.where("words IS NOT NULL").select("id", "words").join(compared, "id")
    shingled = saved(texts_apart.mapInArrow(_read_shingles, "id long, group long, found array<long>"), "shingled")
    pairs = _likely_pairs(saved(_rare_shingles(shingled), "rare"))
    tried = with_centre.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    across = linked(pairs.join(tried, ["a", "b"], "left_anti"), "across")

    links = classes.toDF("u", "v").unionByName(to_centre.toDF("u", "v")).unionByName(across.toDF("u", "v"))
    ids = texts.select(F.col("id").alias("node")).distinct()
    return connected_components(spark, ids, links).select(F.col("node").alias("id"), "component")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id of its group of near copies."""
    found = near_copies(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select(F.col("id").alias("doc_id"), F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
