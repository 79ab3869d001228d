"""Hard negatives for contrastive training, from candidate lists that anchors share.

An anchor's hard negatives are rows of other labels that score almost as high
as its positives. Scores are inner products. Anchors that point the same way
share one list of candidates, sorted by a bound that no anchor of the cluster
can exceed: a candidate's length times the cosine of its angle to the
cluster's centre, less the widest angle of an anchor to that centre. Each
anchor walks down the list and stops once the bound shows that no later
candidate can change its result.

Anchors are dealt to groups and rows to blocks, so that a task holds one of
each, and a block's lists are sorted within it. An anchor's best of all blocks
are then put together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridpulse.session import fresh_dir

# Most anchors of a group and rows of a block, on average.
GROUP_ANCHORS, BLOCK_ROWS = 4096, 8192
# Cluster centres, found among at most so many anchors.
CENTRES, SAMPLE = 64, 4096
# Candidates scored at once.
_STEP = 512
# Added to bounds, so that rounding never hides a candidate.
_SLACK = 1e-6


class Wanted(NamedTuple):
    """A wish of an anchor: its best rows with scores from ``low`` to ``high``."""

    low: float
    high: float


def find_centres(vectors: np.ndarray, k: int = CENTRES, rounds: int = 8) -> np.ndarray:
    """Unit vectors that the given ones gather around (spherical k-means)."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    units = np.divide(vectors, lengths, out=np.zeros_like(vectors), where=lengths > 0)
    centres = units[np.linspace(0, len(units) - 1, min(k, len(units))).astype(int)]
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.where(size > 0, size, 1), centres)
    return centres


def _angles(vectors: np.ndarray, lengths: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip((vectors @ centre) / np.where(lengths > 0, lengths, 1), -1, 1))


def shared_list(anchors: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows in order of the most that any of the anchors, at length 1, can score with them, and that bound."""
    sizes, lengths = np.linalg.norm(anchors, axis=1), np.linalg.norm(rows, axis=1)
    units = anchors / np.where(sizes > 0, sizes, 1)[:, None]
    centre = units.mean(axis=0)
    centre /= np.linalg.norm(centre) or 1
    widest = _angles(anchors, sizes, centre).max()
    bound = lengths * (np.cos(np.maximum(_angles(rows, lengths, centre) - widest, 0)) + _SLACK)
    order = np.argsort(-bound, kind="stable")
    return order, bound[order]


def _best(scores: np.ndarray, ids: np.ndarray, wanted: list[Wanted], k: int) -> list[np.ndarray]:
    """Places of the best ``k`` for each wish; ties go to the smaller id."""
    order = np.lexsort((ids, -scores))
    ranked = scores[order]
    return [order[(ranked >= w.low) & (ranked <= w.high)][:k] for w in wanted]


def walk(anchors: np.ndarray, rows: np.ndarray, ids: np.ndarray, allowed, wanted: list[list[Wanted]], k: int) -> list[list[tuple[np.ndarray, np.ndarray]]]:
    """(ids, scores) of the best rows for each wish of each anchor of one cluster.

    ``allowed(anchors, rows)`` tells which rows count for which anchors. Products
    are exact where components are whole numbers and sums stay below 2**53.
    """
    order, bound = shared_list(anchors, rows)
    sizes = np.linalg.norm(anchors, axis=1)
    found = [(np.empty(0), np.empty(0, np.int64))] * len(anchors)
    lowest = np.array([min((w.low for w in own), default=np.inf) for own in wanted])
    highest = np.array([max((w.high for w in own), default=-np.inf) for own in wanted])
    walking = np.flatnonzero(lowest <= highest)
    for start in range(0, len(order), _STEP):
        most = sizes * bound[start] + _SLACK
        walking = np.array([a for a in walking if _may_change(found[a][0], wanted[a], k, most[a])], np.int64)
        if not len(walking):
            break
        places = order[start : start + _STEP]
        scores = anchors[walking] @ rows[places].T
        fits = (scores >= lowest[walking, None]) & (scores <= highest[walking, None]) & allowed(walking, places)
        for i in np.flatnonzero(fits.any(axis=1)):
            a = walking[i]
            s, n = np.r_[found[a][0], scores[i, fits[i]]], np.r_[found[a][1], ids[places[fits[i]]]]
            kept = np.unique(np.concatenate(_best(s, n, wanted[a], k)))
            found[a] = s[kept], n[kept]
    return [[(n[best], s[best]) for best in _best(s, n, own, k)] for (s, n), own in zip(found, wanted)]


def _may_change(scores: np.ndarray, wanted: list[Wanted], k: int, most: float) -> bool:
    """Whether a row that scores ``most`` at best could still be among the results."""
    return any(w.low <= min(most, w.high) and np.count_nonzero((scores <= w.high) & (scores > most)) < k for w in wanted)


def _search(anchors: pa.Table, rows: pa.Table, k: int, same_label: bool) -> pa.Table:
    """Best rows of one block for each wish of one group of anchors."""

    def matrix(table: pa.Table) -> np.ndarray:
        return np.array(table["vector"].combine_chunks().flatten(), np.float64).reshape(len(table), table["size"][0].as_py())

    out = {"anchor_id": [], "wish": [], "id": [], "score": []}
    if len(anchors) and len(rows):
        vectors, candidates = matrix(anchors), matrix(rows)
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        anchor_ids, anchor_labels, clusters = (anchors[c].to_numpy() for c in ("id", "label", "cluster"))
        wishes = anchors["wanted"].to_pylist()
        for cluster in np.unique(clusters):
            own = np.flatnonzero(clusters == cluster)

            def allowed(at: np.ndarray, places: np.ndarray) -> np.ndarray:
                same = anchor_labels[own[at], None] == labels[places]
                return same & (anchor_ids[own[at], None] != ids[places]) if same_label else ~same

            wanted = [[Wanted(w["low"], w["high"]) for w in wishes[a]] for a in own]
            for a, results in zip(own, walk(vectors[own], candidates, ids, allowed, wanted, k)):
                for wish, (found, scores) in enumerate(results):
                    out["anchor_id"].append(np.full(len(found), anchor_ids[a]))
                    out["wish"].append(np.full(len(found), wish, np.int32))
                    out["id"].append(found)
                    out["score"].append(scores.astype(np.int64))
    types = {"anchor_id": pa.int64(), "wish": pa.int32(), "id": pa.int64(), "score": pa.int64()}
    return pa.table({name: pa.array(np.concatenate(out[name]) if out[name] else [], kind) for name, kind in types.items()})


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least: int = 80) -> DataFrame:
    """The best-scoring rows of other labels below each positive of each anchor.

    ``rows`` and ``anchors`` have id (long), label and vector (whole numbers);
    ids are unique and anchors are also rows. Rows with a null in any of these,
    or a component that isn't finite, take no part; vectors of different lengths don't meet. An anchor's
    positives are its ``positives`` best-scoring other rows of the same label.
    For each, the ``negatives`` best rows of other labels follow that score at
    least ``least`` percent of the positive and no more than it. Ties go to
    the smaller id. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score; without anchors there are no rows.
    """
    spark = rows.sparkSession
    folder = fresh_dir(spark, "hard-negatives")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def usable(df: DataFrame) -> DataFrame:
        columns = F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector")
        whole = "id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
        return df.select(*columns).where(whole).withColumn("size", F.size("vector"))

    everything, asking = saved(usable(rows), "rows"), saved(usable(anchors), "anchors")
    blocks, groups = everything.count() // BLOCK_ROWS + 1, asking.count() // GROUP_ANCHORS + 1
    sample = asking.orderBy(F.xxhash64("id")).limit(SAMPLE).select("size", "vector").collect()
    by_size = {size: find_centres(np.array([r.vector for r in sample if r.size == size])) for size in {r.size for r in sample} if size > 0}

    @F.arrow_udf("int")
    def nearest_centre(vectors: pa.Array) -> pa.Array:
        centres = (by_size.get(len(v), np.zeros((1, len(v)))) for v in vectors)
        return pa.array([int((c @ np.array(v.as_py(), float)).argmax()) for v, c in zip(vectors, centres)], pa.int32())

    clustered = saved(asking.withColumn("cluster", nearest_centre("vector")), "clustered")
    # Anchors of one cluster go to the same group, as far as they fit. There are few clusters.
    clusters = clustered.groupBy("size", "cluster").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("size", "cluster").rowsBetween(Window.unboundedPreceding, -1))
    place = F.coalesce("before", F.lit(0)) + F.pmod(F.xxhash64("id"), "n")
    dealt = clustered.join(clusters.withColumn("before", before), ["size", "cluster"])
    grouped = dealt.withColumn("group", F.floor(place / GROUP_ANCHORS).cast("int")).drop("before", "n")

    def search(asked: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Best ``k`` rows for each wish of all anchors, over all blocks."""
        left = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        right = everything.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        keys = "size", "group", "block"
        found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
            lambda a, b: _search(a, b, k, same_label), "anchor_id long, wish int, id long, score long"
        )
        best = Window.partitionBy("anchor_id", "wish").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    anything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    best = saved(search(grouped.withColumn("wanted", anything), positives, True), "positives")
    # Whole numbers throughout: a percentage of the score is rounded up.
    low = F.ceil(F.col("score") * least / F.lit(100)).cast("double")
    wishes = best.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", low.alias("low"), F.col("score").cast("double").alias("high")))).alias("wanted"))
    asked = grouped.join(wishes.withColumnRenamed("anchor_id", "id"), "id")
    found = search(asked, negatives, False).select("anchor_id", (F.col("wish") + 1).alias("positive"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    chosen = best.select("anchor_id", F.col("rank").alias("positive"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(chosen, ["anchor_id", "positive"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
