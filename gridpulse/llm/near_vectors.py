"""Near-duplicate vectors by cross-polytope hashing.

Vectors are rotated at random, by fast Hadamard transforms between random
sign changes, and hashed to the axis that they lie nearest to, with its sign.
Two rotations make one bucket. A near vector may fall just across an edge, so
a vector is also put into the buckets of axes that are almost as near
(multiprobe). Vectors in a bucket are compared in double precision.

Vectors are only linked within their label. Buckets can be large: they are
dealt into blocks, and pairs of blocks are compared as matrices, so no task
holds a whole bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.operators.components import connected_components
from gridpulse.session import fresh_dir
from gridpulse.sources.tables import table_path

SIMILARITY = 0.98
# Bucket tables, and how much less than on the nearest axis a vector's part on
# another may be for that axis to be probed too. In 64 dimensions all of 3,000
# random pairs with a cosine of exactly 0.98 shared a bucket.
TABLES, MARGIN = 2, 0.04
# Vectors of a bucket in one block, and pairs compared at once.
BLOCK, PAIRS = 512, 100_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = x.shape
    half = 1
    while half < width:
        x = x.reshape(n, -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        half *= 2
    return x.reshape(n, width) / np.sqrt(width)


def axes(unit: np.ndarray, rotation: int) -> np.ndarray:
    """Which axes, with sign, each row lies nearest to or almost so: (rows, 2 x width) of booleans."""
    width = 1 << max(1, (unit.shape[1] - 1).bit_length())
    x = np.zeros((len(unit), width))
    x[:, : unit.shape[1]] = unit
    signs = np.random.default_rng(1000 + rotation).choice([-1.0, 1.0], (3, width))
    for s in signs:
        x = hadamard(x * s)
    both = np.hstack([x, -x])
    return both >= both.max(axis=1, keepdims=True) - MARGIN


def buckets(unit: np.ndarray) -> list[list[int]]:
    """The buckets that each vector is put in, in order."""
    found: list[list[int]] = [[] for _ in unit]
    for table in range(TABLES):
        first, second = axes(unit, 2 * table), axes(unit, 2 * table + 1)
        width = second.shape[1]
        for row, a in zip(*np.nonzero(first)):
            found[row] += ((table * width + a) * width + np.flatnonzero(second[row])).tolist()
    return [sorted(b) for b in found]


def _in_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("vector").to_pylist()
        found: list[list[int]] = [[]] * len(vectors)
        for size in {len(v) for v in vectors}:
            own = [i for i, v in enumerate(vectors) if len(v) == size]
            x = np.array([vectors[i] for i in own], float)
            for i, b in zip(own, buckets(x / np.linalg.norm(x, axis=1, keepdims=True))):
                found[i] = b
        yield batch.append_column("buckets", pa.array(found, pa.list_(pa.int64())))


def _pairs(starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows within groups of rows that stand together."""
    row = np.arange(ends[-1])
    partners = np.repeat(ends, ends - starts) - row - 1
    upto = np.cumsum(partners)
    first = 0
    while first < len(row):
        last = max(first + 1, int(np.searchsorted(upto, upto[first] - partners[first] + PAIRS, "right")))
        n = partners[first:last]
        a = np.repeat(row[first:last], n)
        yield a, a + 1 + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        first = last


def _compare(rows: pa.Table) -> pa.RecordBatch:
    """Links within each tile of ``rows``, which stand tile by tile.

    A pair that shares several buckets counts in the first of them only.
    Each linked vector gets the number of vectors that it is linked with and
    the smallest id that it leads to.
    """
    tile = np.stack([rows[c].to_numpy() for c in ("size", "label_key", "bucket", "low", "high")])
    change = np.flatnonzero((tile[:, 1:] != tile[:, :-1]).any(axis=0)) + 1
    starts, ends = np.append(0, change), np.append(change, len(rows))
    ids, copies, block, bucket = (rows[c].to_numpy() for c in ("id", "copies", "block", "bucket"))
    across = tile[3] != tile[4]
    vectors = rows["vector"].to_pylist()
    lists = rows["buckets"].to_pylist()
    own = np.full((len(rows), max(map(len, lists))), -1, np.int64)
    for i, b in enumerate(lists):
        own[i, : len(b)] = b
    links, roots = np.zeros(len(rows), np.int64), ids.copy()
    left, right = [], []
    width = max(map(len, vectors))
    x = np.zeros((len(rows), width))
    for i, v in enumerate(vectors):
        x[i, : len(v)] = v
    norm = np.sqrt((x * x).sum(axis=1))
    for a, b in _pairs(starts, ends):
        apart = ~across[a] | (block[a] != block[b])
        a, b = a[apart], b[apart]
        near = np.einsum("ij,ij->i", x[a], x[b]) >= SIMILARITY * norm[a] * norm[b]
        a, b = a[near], b[near]
        earlier = np.zeros(len(a), bool)
        for column in own.T:
            shared = (own[b] == column[a][:, None]).any(axis=1)
            earlier |= shared & (column[a] >= 0) & (column[a] < bucket[a])
        a, b = a[~earlier], b[~earlier]
        links += np.bincount(a, copies[b], len(rows)).astype(np.int64) + np.bincount(b, copies[a], len(rows)).astype(np.int64)
        left.append(a)
        right.append(b)
    a, b = np.concatenate(left), np.concatenate(right)
    while len(a) and (roots[a] != roots[b]).any():
        least = np.minimum(roots[a], roots[b])
        np.minimum.at(roots, a, least)
        np.minimum.at(roots, b, least)
    linked = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays([pa.array(v[linked]) for v in (ids, links, roots)], names=["id", "links", "root"])


def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted rows, a tile at a time or many small ones together."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        last = rows.select(["size", "label_key", "bucket", "low", "high"]).slice(len(rows) - 1).to_pylist()[0]
        same = np.ones(len(rows), bool)
        for name, value in last.items():
            same &= rows[name].to_numpy() == value
        cut = int(np.argmax(same))
        if cut:
            yield _compare(rows.slice(0, cut))
        rest = rows.slice(cut)
    if rest is not None and len(rest):
        yield _compare(rest)


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(id, n_links, component): other vectors linked with each one, and the smallest id that it leads to.

    Two vectors are linked if their labels are equal and their cosine is at
    least ``SIMILARITY``. Vectors that are null, zero or hold null or
    non-finite numbers, or whose label is null, are linked with nothing, nor
    are vectors of different length. Ids are integers. One row per id that is
    not null: repeated rows count once, and an id with several vectors has the
    links of all. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    folder = fresh_dir(spark, "near-vectors")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    rows = rows.where("id IS NOT NULL")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = rows.where(F.col("label").isNotNull() & finite).distinct()

    # Equal vectors are compared once.
    same = usable.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    members = saved(usable.join(same, ["label", "vector"]).select("id", "first", "copies"), "members")
    single = same.select(F.col("first").alias("id"), F.xxhash64("label").alias("label_key"), F.size("vector").alias("size"), "copies", "vector")
    hashed = saved(single.mapInArrow(_in_buckets, "id long, label_key long, size int, copies long, vector array<double>, buckets array<long>"), "hashed")

    bucket = ["size", "label_key", "bucket"]
    placed = hashed.select("id", "size", "label_key", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy(*bucket).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"), F.count(F.lit(1)).alias("n")).where("n > 1")
    dealt = placed.join(shared, bucket).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "id", *bucket, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    tile = [*bucket, "low", "high"]
    full = tiles.join(hashed.select("id", "size", "label_key", "copies", "vector", "buckets"), ["id", "size", "label_key"])
    compared = full.repartition(*tile).sortWithinPartitions(*tile).mapInArrow(_compare_tiles, "id long, links long, root long")
    links = saved(compared, "links")

    groups = connected_components(
        spark, members.select(F.col("id").alias("node")).distinct(),
        links.select(F.col("id").alias("u"), F.col("root").alias("v")).unionByName(members.select(F.col("id").alias("u"), F.col("first").alias("v"))),
    )
    others = links.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    counted = members.join(others, "first", "left").groupBy("id").agg(F.sum(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (
        rows.select("id").distinct().join(counted, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )


def vector_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its near duplicates counted, and whether it stands for its group."""
    found = near_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
    return found.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )
