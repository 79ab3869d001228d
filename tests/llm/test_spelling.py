"""Spelling variants against a plain comparison of all words. The words are made up."""

import random
from collections import Counter

from pyspark.sql import functions as F

from gridpulse.llm import spelling


def one_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def expected(counts, ratio):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= ratio * counts[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {(w, forms[w], root(w), counts[w], len(near[w]), counts.get(forms[w])) for w in counts}


def made_up_words(rng, letters, n):
    words = ["".join(rng.choice(letters) for _ in range(rng.randrange(6, 12))) for _ in range(n)]
    for _ in range(3 * n):
        word = rng.choice(words)
        i = rng.randrange(len(word) + 1)
        words.append(rng.choice([word[:i] + word[i + 1 :], word[:i] + rng.choice(letters) + word[i:], word[:i] + rng.choice(letters) + word[i + 1 :]]))
    return [w for w in words for _ in range(rng.choice([1, 2, 3, 25, 60]) if rng.random() < 0.5 else 2)]


def test_variants_equal_plain_comparison(spark, monkeypatch):
    rng = random.Random(11)
    words = made_up_words(rng, "abé", 150) + made_up_words(rng, "abcdefghijklmnopqrstuvwxyzÿ", 150) + ["a" * 3000, "a" * 3001] * 2 + ["once-only"]
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 7 and n >= 2}
    rows = [(w, "a clashing name") for w in words] + [(None, "x"), ("", "x")]
    table = spark.createDataFrame(rows, "word string, n string")
    for rows_of_block in (spelling.BLOCK_ROWS, 40):
        monkeypatch.setattr(spelling, "BLOCK_ROWS", rows_of_block)
        got = spelling.spelling_variants(table).collect()
        assert len(got) == len(counts) and {tuple(r) for r in got} == expected(counts, 10)
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_short_words(spark):
    counts = Counter({"ab": 40, "abc": 2, "b": 50, "xy": 3, "ac": 3})
    table = spark.createDataFrame([(w,) for w in counts.elements()], "word string")
    got = {tuple(r) for r in spelling.spelling_variants(table, shortest=2, ratio=5).collect()}
    assert got == expected({w: n for w, n in counts.items() if len(w) > 1}, 5)


def test_words_of_a_text(spark):
    texts = spark.createDataFrame([("Naïveté ÀBCDEFG_shorter short WordsWithoutEnd×",), (None,), ("",)], "text string")
    got = [r.w for r in texts.coalesce(1).select(spelling.words_of(F.col("text")).alias("w")).collect()]
    assert got == [["naïveté", "Àbcdefg", "shorter", "wordswithoutend×"], None, []]
