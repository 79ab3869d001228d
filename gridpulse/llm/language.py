"""Language identification by unigrams summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability.
A word's probability in a language is the sum over all ways to cut it into
pieces, which the forward algorithm finds in one pass, so the score does not
hang on one tokenizer's cut. A text belongs to the language in which its
words are most likely. The piece probabilities are learned from labelled
texts by expectation maximisation over the same segmentations.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.words import LETTERS, LOWER, find_words, hash_words, mixed, power_tables, text_groups
from gridpulse.session import fresh_dir
from gridpulse.sources.tables import table_path

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
UNKNOWN = "und"
# Labelled texts learned from, per language; the mean size of the sample.
TEXTS_PER_LANGUAGE = 2000
ROUNDS = 3
# Words longer than this many bytes are scored in parts.
LONGEST_WORD = 32
# Words times languages worked on together.
_BLOCK = 40_000
# Expected count that every piece has besides what the texts give it.
_SMOOTHING = 0.05
_INITIAL = np.uint64(0x5851F42D4C957F2D)


class Pieces:
    """Hashes of the vocabulary's pieces, for look-up of many at once.

    A piece at the start of a word and the same piece within a word count as
    two. All single bytes are pieces, so every word has a segmentation.
    """

    def __init__(self, words: list[bytes]):
        letters = bytes(np.flatnonzero(LETTERS).astype(np.uint8))
        initial = {w[1:] for w in words if w[:1] == b" "} | {bytes([b]) for b in letters}
        inner = {w for w in words} | {bytes([b]) for b in letters}
        lower = bytes(LOWER)
        keys = []
        self.longest = 1
        for pieces, is_initial in ((initial, True), (inner, False)):
            kept = sorted({p.translate(lower) for p in pieces if p and not p.strip(letters) and len(p) <= LONGEST_WORD})
            data = np.frombuffer(b" ".join(kept), np.uint8)
            starts, ends, _ = find_words(data, np.array([0, len(data)]), LETTERS)
            self.longest = max(self.longest, int((ends - starts).max()))
            raw = hash_words(data, starts, ends)
            keys.append(raw ^ _INITIAL if is_initial else raw)
        self.keys = np.unique(np.concatenate(keys))

    @classmethod
    def read(cls, path: str) -> Pieces:
        with open(path, "rb") as f:
            return cls([base64.b64decode(line.split()[0]) for line in f if line.strip()])

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each piece, or the number of pieces for what is none."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at, len(self.keys))


def _cuts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: Pieces) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """(end, length, words, pieces) of the substrings of words sorted by falling length."""
    lengths = ends - starts
    longest = int(lengths[0])
    power, inverse = power_tables(longest + 1)
    at = np.minimum(starts[:, None] + np.arange(longest), len(data) - 1)
    sums = np.zeros((len(starts), longest + 1), np.uint64)
    np.cumsum((LOWER[data[at]].astype(np.uint64) + np.uint64(1)) * power[:longest], axis=1, out=sums[:, 1:])
    for end in range(1, longest + 1):
        n = int(np.searchsorted(-lengths, -end, "right"))
        for length in range(1, min(end, pieces.longest) + 1):
            key = mixed((sums[:n, end] - sums[:n, end - length]) * inverse[end - length])
            yield end, length, n, pieces.find(key ^ _INITIAL if length == end else key)


def _blocks(starts: np.ndarray, ends: np.ndarray, languages: int = 1) -> Iterator[np.ndarray]:
    order = np.argsort(starts - ends, kind="stable")
    step = max(1, _BLOCK // languages)
    for i in range(0, len(order), step):
        yield order[i : i + step]


def word_likelihoods(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: Pieces, p: np.ndarray) -> np.ndarray:
    """Log-probability of each word in each language, over all segmentations."""
    p = np.vstack([p, np.zeros(p.shape[1])])
    out = np.empty((len(starts), p.shape[1]))
    for part in _blocks(starts, ends, p.shape[1]):
        s, e = starts[part], ends[part]
        forward = np.zeros((int(e[0] - s[0]) + 1, len(part), p.shape[1]))
        forward[0] = 1
        for end, length, n, piece in _cuts(data, s, e, pieces):
            known = np.flatnonzero(piece < len(pieces))
            forward[end, known] += forward[end - length, known] * p[piece[known]]
        out[part] = np.log(np.maximum(forward[e - s, np.arange(len(part))], 1e-300))
    return out


def expected_pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, weight: np.ndarray, pieces: Pieces, p: np.ndarray) -> np.ndarray:
    """How often each piece is used in one language, over all segmentations."""
    p = np.append(p, 0.0)
    found = np.zeros(len(p))
    for part in _blocks(starts, ends):
        s, e = starts[part], ends[part]
        cuts = list(_cuts(data, s, e, pieces))
        forward = np.zeros((int(e[0] - s[0]) + 1, len(part)))
        backward = np.zeros_like(forward)
        forward[0] = 1
        backward[e - s, np.arange(len(part))] = 1
        for end, length, n, piece in cuts:
            forward[end, :n] += forward[end - length, :n] * p[piece]
        for end, length, n, piece in reversed(cuts):
            backward[end - length, :n] += backward[end, :n] * p[piece]
        scale = weight[part] / np.maximum(backward[0], 1e-300)
        for end, length, n, piece in cuts:
            used = forward[end - length, :n] * p[piece] * backward[end, :n] * scale[:n]
            found += np.bincount(piece, used, len(p))
    return found[:-1]


def learn(labelled: DataFrame, vocabulary: str, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> tuple[list[str], np.ndarray]:
    """Languages, and each piece's probability in each of them.

    Learns from about ``TEXTS_PER_LANGUAGE`` texts of each language, chosen by
    a hash of their id. Rows with a null language are left out.
    """
    spark = labelled.sparkSession
    labelled = labelled.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")
    ).where(F.col("lang").isNotNull())
    texts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    langs = sorted(texts)
    if not langs:
        return [], np.empty((0, 0))
    share = F.array(*[F.lit(TEXTS_PER_LANGUAGE / texts[name]) for name in langs])
    place = F.array_position(F.array(*[F.lit(name) for name in langs]), F.col("lang"))
    chosen = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.element_at(share, place.cast("int")) * 1_000_000
    sample = labelled.where(chosen).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = np.array(batch.column(0).to_pylist(), object)
            for first, end, data, bounds in text_groups(batch.column(1)):
                starts, ends, firsts = find_words(data, bounds, LETTERS, LONGEST_WORD)
                of = np.repeat(lang[first:end], np.diff(firsts))
                words = pd.DataFrame({"lang": of, "h": hash_words(data, starts, ends), "i": np.arange(len(starts))})
                seen = words.groupby(["lang", "h"], sort=False)["i"].agg(["first", "size"]).reset_index()
                word = [data[starts[i] : ends[i]].tobytes() for i in seen["first"]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seen["lang"], pa.string()), pa.array(word, pa.binary()), pa.array(seen["size"], pa.int64())],
                    names=["lang", "word", "n"],
                )

    folder = fresh_dir(spark, "language-words")
    counted = sample.mapInArrow(count, "lang string, word binary, n long")
    counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).write.parquet(folder)
    words = spark.read.parquet(folder)
    pieces = Pieces.read(vocabulary)
    p = np.full((len(pieces), len(langs)), 1 / len(pieces))

    for _ in range(ROUNDS):
        now = spark.sparkContext.broadcast(p)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, found = Pieces.read(vocabulary), np.zeros(now.value.shape)
            for batch in batches:
                lang = np.array(batch.column(0).to_pylist(), object)
                weight = batch.column(2).to_numpy().astype(float)
                word = batch.column(1).to_pylist()
                for k, name in enumerate(langs):
                    own = np.flatnonzero(lang == name)
                    size = np.array([len(word[i]) for i in own], np.int64)
                    ends = np.cumsum(size)
                    data = np.frombuffer(b"".join(word[i] for i in own), np.uint8)
                    found[:, k] += expected_pieces(data, ends - size, ends, weight[own], known, now.value[:, k])
            piece, k = np.nonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece, pa.int64()), pa.array(k, pa.int64()), pa.array(found[piece, k], pa.float64())], names=["piece", "lang", "n"]
            )

        got = words.mapInArrow(expect, "piece long, lang long, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n")).toArrow()
        n = np.full(p.shape, _SMOOTHING)
        n[got["piece"].to_numpy(), got["lang"].to_numpy()] += got["n"].to_numpy()
        p = n / n.sum(axis=0)
        now.unpersist()
    return langs, p


def identify(text: Column, langs: list[str], p: np.ndarray, vocabulary: str) -> Column:
    """The language of ``text`` as a struct of ``lang`` and ``score``.

    ``score`` is the language's probability among those learned. A text that
    is null or has no letter is ``und`` with score 0, as is every text when no
    language was learned. Ties go to the first language in order.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not langs:
        return unknown
    model = SparkSession.getActiveSession().sparkContext.broadcast(p)

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = Pieces.read(vocabulary)
        for texts in columns:
            best, sure = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            for first, end, data, bounds in text_groups(texts):
                starts, ends, firsts = find_words(data, bounds, LETTERS, LONGEST_WORD)
                _, one, which = np.unique(hash_words(data, starts, ends), return_index=True, return_inverse=True)
                likely = word_likelihoods(data, starts[one], ends[one], pieces, model.value)
                of = np.repeat(np.arange(end - first), np.diff(firsts))
                total = np.stack([np.bincount(of, column[which], end - first) for column in likely.T], axis=1)
                best[first:end] = total.argmax(axis=1)
                sure[first:end] = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            names = pa.array(langs, pa.string()).take(pa.array(best))
            yield pa.StructArray.from_arrays([names, pa.array(sure)], names=["lang", "score"])

    # So marked, a text is scored once, also if a filter and a column both use the result.
    scored = F.arrow_udf(score, "lang string, score double").asNondeterministic()(text)
    return F.when(text.rlike(r"\p{L}"), scored).otherwise(unknown)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document.

    A quarter of the documents, by a checksum of the id, is held out: their
    labels are not learned from, so that they show how good the predictions are.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    model = learn(docs.where(~held_out), vocabulary)
    found = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), *model, vocabulary).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
