"""Spelling variants grouped under their common form.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. That single error lies in one half of a word, so the other half
occurs unchanged in the near word, at the same end. The search follows from it:

1. Words go to the blocks of their possible halves, so that a word meets all
   words that begin or end as it does, and no others.
2. Each block builds an FM-index over its words, each followed by a delimiter.
   The index is read from the end of words backwards; a second one, over words
   written backwards, is read from their start forwards.
3. A word is matched exactly over the half at which it starts, then across the
   other half up to the delimiter with one error allowed. At each place only
   the letters that really occur there are followed.

A half that very many words share is split over several blocks; the words that
search it go to all of them. So the rows of a block stay bounded, and no pairs
are formed but those that are near.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.session import fresh_dir

# Rows that a block aims at, and the most that one half brings to a block.
BLOCK_ROWS = 40_000
SHORTEST = 7
FEWEST = 2
# How many times as often as a word its form occurs.
RATIO = 10
# Words searched at the same time.
_AT_ONCE = 10_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words under way in a search: their numbers, letters still to match, and suffix ranks.
Threads = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def words_of(text: Column, shortest: int = SHORTEST) -> Column:
    """All runs of at least ``shortest`` Latin letters, in lower case for A to Z."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(rf"[a-zÀ-ÿ]{{{shortest},}}"), F.lit(0))


def _join(parts: list[Threads]) -> Threads:
    return tuple(np.concatenate(column) for column in zip(*parts)) if parts else (np.empty(0, np.int64),) * 4


class WordIndex:
    """FM-index of distinct words, read from their ends backwards."""

    def __init__(self, words: list[str]) -> None:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.alphabet, codes = np.unique(letters, return_inverse=True)
        ends = np.cumsum(lengths)
        # Delimiters (0) stand before, between and after the words.
        text = np.zeros(len(letters) + len(words) + 1, np.int64)
        text[np.arange(len(letters)) + np.repeat(np.arange(len(words)), lengths) + 1] = codes + 1
        self.n = len(text)
        suffixes = self._sorted_suffixes(text, int(lengths.max(initial=0)) + 1)
        before = text[suffixes - 1]
        by_letter = np.argsort(before, kind="stable")
        self.before = before
        # Ranks of suffixes, sorted by the letter before them: a search step is one look-up.
        self.steps = before[by_letter] * self.n + by_letter
        word_at = np.full(self.n, -1)
        word_at[np.r_[0, ends[:-1] + np.arange(1, len(words))][: len(words)]] = np.arange(len(words))
        self.delimiters = len(words) + 1
        self.words = word_at[suffixes[: len(words) + 1]]

    @staticmethod
    def _sorted_suffixes(text: np.ndarray, longest: int) -> np.ndarray:
        """Places in the text in the order of what follows there, up to the next delimiter at least."""
        rank, width = text, 1
        while width <= longest:
            rank = np.unique(rank * (len(text) + 1) + np.roll(rank, -width), return_inverse=True)[1]
            width *= 2
        return np.argsort(rank, kind="stable")

    def _extend(self, threads: Threads, letters: np.ndarray) -> Threads:
        """The threads that can go on with ``letters``, with their new ranks; letters to match stay."""
        word, left, low, high = threads
        low, high = (np.searchsorted(self.steps, letters * self.n + rank) for rank in (low, high))
        alive = (low < high) & (letters >= 0)
        return word[alive], left[alive], low[alive], high[alive]

    def _branches(self, threads: Threads) -> tuple[Threads, np.ndarray]:
        """Every thread once for each letter that occurs before it, and those letters."""
        word, left, low, high = threads
        sigma = len(self.alphabet) + 1
        few = high - low <= sigma
        size = (high - low)[few]
        at = np.repeat(np.flatnonzero(few), size)
        rank = np.repeat(low[few], size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        many = np.flatnonzero(~few)
        keys = np.concatenate([np.unique(at * sigma + self.before[rank]), (many[:, None] * sigma + np.arange(sigma)).ravel()])
        keys = keys[keys % sigma > 0]
        at = keys // sigma
        return (word[at], left[at], low[at], high[at]), keys % sigma

    def near(self, words: list[str], longer: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """(word, indexed word) for each that has one error in the first half and ends alike.

        ``longer`` gives the middle letter of a word to its first half.
        """
        found = [self._near(words[i : i + _AT_ONCE], i, longer) for i in range(0, len(words), _AT_ONCE)]
        a, b = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 2
        return a, b

    def _near(self, words: list[str], first: int, longer: bool) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        codes = np.searchsorted(self.alphabet, letters)
        known = self.alphabet[np.minimum(codes, len(self.alphabet) - 1)] == letters
        codes = np.where(known, codes + 1, -1)

        def following(threads: Threads) -> np.ndarray:
            return codes[starts[threads[0]] + threads[1] - 1]

        def matched(threads: Threads) -> Threads:
            """Threads with letters left, one letter further."""
            word, left, low, high = threads
            return self._extend((word, left - 1, low, high), following(threads))

        half = (lengths + longer) // 2
        everything = np.zeros(len(words), np.int64)
        exact = np.arange(len(words)), lengths, everything, everything + self.delimiters
        ready, wrong = [], []
        while len(exact[0]):
            free = exact[1] <= half[exact[0]]
            ready.append(tuple(x[free] for x in exact))
            exact = matched(tuple(x[~free] for x in exact))
        exact = _join(ready)
        while len(exact[0]):
            branches, letter = self._branches(exact)
            wrong.append(self._extend(branches, letter))
            unfinished = exact[1] > 0
            exact = tuple(x[unfinished] for x in exact)
            wrong.append((exact[0], exact[1] - 1, exact[2], exact[3]))
            replaced = branches[1] > 0
            replaced[replaced] = following(tuple(x[replaced] for x in branches)) != letter[replaced]
            word, left, low, high = (x[replaced] for x in branches)
            wrong.append(self._extend((word, left - 1, low, high), letter[replaced]))
            exact = matched(exact)
        threads, done = _join(wrong), []
        while len(threads[0]):
            whole = threads[1] == 0
            done.append(tuple(x[whole] for x in threads))
            threads = matched(tuple(x[~whole] for x in threads))
        ended = _join(done)
        word, _, low, _ = self._extend(ended, np.zeros(len(ended[0]), np.int64))
        pairs = np.unique(np.stack([word + first, self.words[low]], axis=1), axis=0)
        return pairs[:, 0], pairs[:, 1]


def _search_block(rows: pa.Table) -> pa.Table:
    """Near pairs between the words of a block that search and those that are indexed."""
    out = []
    for forwards in (False, True):
        own = rows.filter(pc.equal(rows["forwards"], forwards))
        counts = dict(zip(own["word"].to_pylist(), own["n"].to_pylist()))

        def chosen(role: str) -> list[str]:
            return sorted(set(own.filter(own[role])["word"].to_pylist()))

        indexed, searching = chosen("indexed"), chosen("searches")
        if not indexed or not searching:
            continue
        turn = slice(None, None, -1 if forwards else 1)
        a, b = WordIndex([w[turn] for w in indexed]).near([w[turn] for w in searching], longer=forwards)
        near = [indexed[i] for i in b]
        out.append(pa.table({"word": pa.array([searching[i] for i in a], pa.string()), "near": pa.array(near, pa.string()), "near_n": pa.array([counts[w] for w in near], pa.int64())}))
    return pa.concat_tables(out) if out else pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})


def _halves(vocabulary: DataFrame) -> DataFrame:
    """Each word with the halves at which it can be found, and whether it is found or searches there.

    A word is found under the half of any word that is up to one letter
    shorter or longer, and searches under its own.
    """
    size = F.length("word")
    # The last half of a word has as many letters as the first, or one more.
    last, first = (lambda n: n - F.floor(n / 2)), (lambda n: F.floor(n / 2))
    ends = [
        F.struct(F.lit(forwards).alias("forwards"), cut("word", half(size + i).cast("int")).alias("half"), (half(size + i) == half(size)).alias("searches"))
        for forwards, cut, half in ((False, F.right, last), (True, F.left, first))
        for i in (-1, 0, 1)
    ]
    return vocabulary.select("word", "n", F.inline(F.array_distinct(F.array(*ends))))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two words of ``vocabulary`` (word, n) that are one letter apart, both ways round."""
    spark = vocabulary.sparkSession
    folder = fresh_dir(spark, "word-halves")
    _halves(vocabulary).write.parquet(folder)
    halves = spark.read.parquet(folder)
    blocks = halves.count() // BLOCK_ROWS + 1
    shared = halves.groupBy("forwards", "half").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("parts")).where("parts > 1")
    split = halves.join(shared, ["forwards", "half"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), "parts").cast("int")
    # Found in one part of its half; searches all of them.
    parts = split.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).where("searches OR part = own")
    block = F.pmod(F.xxhash64("forwards", "half", "part"), F.lit(blocks))
    rows = parts.select("word", "n", "forwards", "searches", (F.col("part") == F.col("own")).alias("indexed"), block.alias("block"))
    return rows.groupBy("block").applyInArrow(_search_block, "word string, near string, near_n long").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each word's chain of forms.

    A form occurs more often than its word, so chains end. Each round doubles
    the steps taken.
    """
    spark = forms.sparkSession
    folder = fresh_dir(spark, "word-roots")
    forms.select("word", F.col("form").alias("root")).write.parquet(f"{folder}/0")
    rounds = 0
    while True:
        roots = spark.read.parquet(f"{folder}/{rounds}")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        rounds += 1
        roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).write.parquet(f"{folder}/{rounds}")


def spelling_variants(words: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST, ratio: int = RATIO) -> DataFrame:
    """Words with the form that they are probably a misspelling of.

    ``words`` has a column ``word`` with one row per occurrence. Those of
    fewer than ``shortest`` letters (two at least) or ``fewest`` occurrences are left out, as
    are nulls. A word's form is its most frequent near word (on a tie the first by code
    points) if that occurs ``ratio`` times as often, at least 2. Returns word, form, root (the
    form's form and so on, or the word itself), n, n_near and form_n, one row
    per distinct word; an empty table gives no rows.
    """
    spark = words.sparkSession
    folder = fresh_dir(spark, "vocabulary")
    long = words.select(F.col("word").cast("string").alias("word")).where(F.length("word") >= max(shortest, 2))
    long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= fewest).write.parquet(f"{folder}/words")
    vocabulary = spark.read.parquet(f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form")))
    near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")).write.parquet(f"{folder}/near")
    near = vocabulary.join(spark.read.parquet(f"{folder}/near"), "word", "left")
    frequent = -F.col("best.n") >= max(ratio, 2) * F.col("n")
    found = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.n")).alias("form_n"))
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
