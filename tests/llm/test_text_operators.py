"""Words, tokens, packing, language and toxicity against plain Python versions."""

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gridpulse.llm import language, mixing, packing, toxicity, words
from gridpulse.llm.tokens import WordTokenizer, vocabulary_path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
TEXTS = [
    "Hello, World! It's 2024... don't", "", None, "   ", "ÀÉÎ naïve café x", "a\x1cb", "é decomposed", "日本語 テスト <|endoftext|> </s>",
    "x" * 300, "one two\nthree\tfour",
]


def frame(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", [None] * len(texts))[i], columns.get("source", [None] * len(texts))[i], None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_word_hashes_equal_for_equal_words_only():
    column = pa.array(TEXTS)
    seen = {}
    for first, end, data, bounds in words.text_groups(column):
        starts, ends, firsts = words.find_words(data, bounds, words.LETTERS_AND_DIGITS)
        hashes = words.hash_words(data, starts, ends)
        for i in range(first, end):
            text = re.sub("[A-Z]", lambda m: m[0].lower(), TEXTS[i] or "")
            found = re.findall("[a-z0-9\x80-\U0010ffff]+", text)
            own = hashes[firsts[i - first] : firsts[i - first + 1]].tolist()
            assert len(own) == len(found)
            for word, h in zip(found, own):
                assert seen.setdefault(word, h) == h
    assert len(set(seen.values())) == len(seen)


@pytest.mark.parametrize("special", [False, True])
def test_token_ids_are_those_of_the_library(special):
    plain = Tokenizer.from_file(vocabulary_path())
    plain.encode_special_tokens = not special
    encode = WordTokenizer(vocabulary_path(), special_tokens=special).encode
    assert (49407 in encode("the end<|endoftext|> or not")) == special
    letters = [chr(c) for c in range(0x21, 0x250)]
    named = ["one <|endoftext|>two", "<|ENDOFTEXT|>", "a<|startoftext|>b <|endoftext"]
    for text in [*filter(None, TEXTS), *letters, *("a" + c + "B" for c in letters), *named]:
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_every_token_is_packed_once(spark):
    texts = TEXTS + ["word " * 9000, "word " * 4095, "tail " * 50] * 2
    docs = frame(spark, texts).withColumn("start", F.lit("a clashing name"))
    pieces = packing.pack(docs.coalesce(1), vocabulary_path()).collect()
    encode = WordTokenizer(vocabulary_path()).encode
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own])
        assert ids.tolist() == [*encode(text).tolist(), packing.END_OF_DOCUMENT]
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
    for s in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == s), key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        size = sum(p.length for p in own)
        assert size <= 4096 and size & (size - 1) == 0
    assert packing.pack(docs.limit(0), vocabulary_path()).count() == 0


def test_costs_are_balanced():
    lengths = np.random.default_rng(1).integers(10, 2000, 3000).tolist()
    _, cost = packing.assign(lengths, 4096)
    full = cost[: sum(lengths) // 4096]
    assert full.max() / full.min() < 1.2


def test_mix_meets_its_targets(spark):
    # Made-up sources: a large one, one that is too small for its share, and one without a name.
    sizes = [("a", 1 + i % 97) for i in range(3000)] + [("b", 5)] * 4 + [(None, 1 + i % 50) for i in range(900)] + [("c", 0)] * 3
    docs = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(sizes)], "doc_id long, source string, words long").withColumn("size", F.lit("clash"))
    mixed = mixing.mix(docs, F.col("words"))
    rows = mixed.select("row.*", "target", "source_size", "copies").collect()
    assert len(rows) == len(sizes) and max(r.copies for r in rows) <= 2
    total = sum(n for _, n in sizes) * 1.5
    weights, left = {"a": 3, "b": 1, "c": 2, None: 3}, dict.fromkeys(["a", "b", "c", None])
    size = {s: sum(n for t, n in sizes if t == s) for s in left}
    capped = set()
    while True:
        free = total - sum(2 * size[s] for s in capped)
        want = {s: free * weights[s] / sum(weights[t] for t in left if t not in capped) for s in left if s not in capped}
        over = {s for s in want if want[s] > 2 * size[s]}
        if not over:
            break
        capped |= over
    for s in left:
        own = [r for r in rows if r.source == s]
        target = 2 * size[s] if s in capped else want[s]
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.copies * r.words for r in own) - target) <= 100
    again = {r["row"].doc_id: r.copies for r in mixing.mix(docs.repartition(7), F.col("words")).collect()}
    assert again == {r.doc_id: r.copies for r in rows}


def test_all_segmentations_are_summed():
    pieces = language.Pieces([b" ab", b"ab", b"b", b"c", b" a", b"bc"])
    p = np.random.default_rng(2).random((len(pieces), 2))
    data = np.frombuffer(b"abc", np.uint8)

    def piece(text, initial):
        h = words.hash_words(np.frombuffer(text, np.uint8), np.array([0]), np.array([len(text)]))
        return p[pieces.find(h ^ language._INITIAL if initial else h)[0]]

    want = piece(b"a", 1) * piece(b"b", 0) * piece(b"c", 0) + piece(b"ab", 1) * piece(b"c", 0) + piece(b"a", 1) * piece(b"bc", 0)
    got = language.word_likelihoods(data, np.array([0]), np.array([3]), pieces, p)[0]
    assert np.exp(got) == pytest.approx(want)


def test_languages_of_held_out_documents(spark, testdata):
    found = language.document_languages(spark, f"{testdata}/sf0.01")
    docs = spark.read.parquet(f"{testdata}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = found.join(docs, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.99 * len(rows) > 100


def test_texts_without_letters_have_no_language(spark):
    docs = frame(spark, ["the cat", "12 34 !", None, "", "le chat"], lang=["en", "en", "en", None, "fr"])
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], language.VOCABULARY)
    model = language.learn(docs, vocabulary)
    got = [r.f.lang for r in docs.select("doc_id", language.identify(F.col("text"), *model, vocabulary).alias("f")).orderBy("doc_id").collect()]
    assert got == ["en", "und", "und", "und", "fr"]
    nothing = language.learn(docs.limit(0), vocabulary)
    assert {r.f.lang for r in docs.select(language.identify(F.col("text"), *nothing, vocabulary).alias("f")).collect()} == {"und"}


def test_texts_are_scored_once_for_filter_and_column(spark, capsys):
    docs = frame(spark, ["the cat", "12 34 !", "le chat", "a cat"], lang=["en", "en", "fr", None])
    found = corpus_pipeline.identify_languages(spark, docs, "")
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert {r.text: r.lang for r in found.collect()} == {"the cat": "en", "le chat": "fr", "a cat": "en"}


def test_toxicity_is_learned(spark):
    # Made-up texts: a pair of words is toxic only when they stand together.
    calm = ["good day to you friend number %d" % i for i in range(60)] + ["bad day", "you fool of a friend", None, ""] * 5
    toxic = ["friend %d you bad fool" % i for i in range(60)]
    rows = [(i, t, int(i >= len(calm))) for i, t in enumerate(calm + toxic)]
    model = toxicity.learn(spark.createDataFrame(rows, "id long, text string, label int"))
    texts = spark.createDataFrame([("hello you bad fool",), ("good day",), (None,), ("",)], "text string")
    scores = [r.s for r in texts.coalesce(1).select(toxicity.toxicity(F.col("text"), *model).alias("s")).collect()]
    assert scores[0] > 0.5 > max(scores[1:]) and scores[2] == scores[3]
    assert len(model[0]) < 200


def test_without_labels_nothing_is_toxic(spark, scratch):
    # Made-up texts with no label to learn from.
    texts = spark.createDataFrame([(1, "you fool"), (2, None), (3, "")], "doc_id long, text string")
    texts.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    got = toxicity.document_toxicity(spark, scratch).collect()
    assert len(got) == 3 and all(r.predicted == 0 and 0 <= r.score < 1e-9 for r in got)


def test_checksums_choose_the_held_out_rows(spark):
    assert spark.range(3).select(F.crc32(F.col("id").cast("string"))).first()[0] == zlib.crc32(b"0")
