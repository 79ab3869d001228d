"""Licences named or quoted in texts, by a positional index of rare words.

Licence texts share most of their words, so each template is looked up by its
rarest ones. Where several of them stand in a text at the distances that they
have in the template, the template's place is known to a few words. It counts
as found if the key phrase that the licence can't do without is there too.
Short names of licences are phrases whose words stand in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.sources.tables import table_path

# Names of licences, and the label that each stands for.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Typical passages of public licences, each with a phrase that it must contain.
TEMPLATES = {
    "mit": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
        "permission is hereby granted free of charge",
    ),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met redistributions of source code must retain the above copyright notice this list of "
        "conditions and the following disclaimer",
        "redistribution and use in source and binary forms",
    ),
    "apache": (
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the "
        "license you may obtain a copy of the license at http www apache org licenses license 2 0",
        "apache license",
    ),
    "gpl": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
        "license as published by the free software foundation either version 3 of the license or at your option any later version",
        "gnu general public license",
    ),
    "lgpl": (
        "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
        "public license as published by the free software foundation",
        "gnu lesser general public license",
    ),
    "mpl": (
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not "
        "distributed with this file you can obtain one at http mozilla org mpl 2 0",
        "mozilla public license",
    ),
    "isc": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies",
        "permission to use copy modify and or distribute this software",
    ),
    "cc-by-nc": (
        "this work is licensed under a creative commons attribution noncommercial 4 0 international license cc by nc 4 0",
        "cc by nc",
    ),
    "cc-by-sa": (
        "this work is licensed under a creative commons attribution sharealike 4 0 international license cc by sa 4 0",
        "cc by sa",
    ),
}

# Words of a template that are looked up, and how many of them must agree on its place.
RARE_WORDS, AGREEING = 8, 2
# Words that may have been added or lost between two of them.
SLACK = 3
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text: letters, digits and what isn't ASCII, with A to Z in lower case."""
    plain = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(plain, F.lit(f"({WORD})"), F.lit(1))


def rare_words(split: DataFrame) -> dict[str, int]:
    """How many texts have each word of the templates and names, from ``words``."""
    texts = [text for text, _ in TEMPLATES.values()] + list(PHRASES)
    vocabulary = sorted({w for text in texts for w in text.split()})
    known = F.array(*[F.lit(w) for w in vocabulary])
    counted = split.select(F.explode(F.array_intersect("words", known)).alias("word")).groupBy("word").count()
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in counted.collect()}


def _named(phrase: str, label: str, frequency: dict[str, int]) -> Column:
    """Places where the words of ``phrase`` stand in a row, found by its rarest word."""
    parts = phrase.split()
    rarest = min(parts, key=frequency.__getitem__)
    first = F.transform(F.filter("hits", lambda h: h["word"] == rarest), lambda h: h["at"] - parts.index(rarest))
    in_row = F.filter(first, lambda at: (at >= 0) & (F.slice("words", F.greatest(at, F.lit(0)) + 1, len(parts)) == F.array(*map(F.lit, parts))))
    return F.transform(in_row, lambda at: F.struct(at.cast("long").alias("start"), F.lit(label).alias("label")))


def _looked_up(template: str, frequency: dict[str, int]) -> dict[str, int]:
    """Place in the template of each of its rarest words, of those that occur once."""
    parts = template.split()
    single = sorted((w for w in parts if parts.count(w) == 1), key=lambda w: (frequency[w], parts.index(w)))
    return {w: parts.index(w) for w in single[:RARE_WORDS]}


def _quoted(label: str, frequency: dict[str, int]) -> Column:
    """Best place of a template in the text, or null: start, share of rare words in place, label."""
    template, key = TEMPLATES[label]
    rare = _looked_up(template, frequency)
    offset = F.create_map(*[x for w, at in rare.items() for x in (F.lit(w), F.lit(at))])
    starts = F.array_sort(F.transform(F.filter("hits", lambda h: h["word"].isin(*rare)), lambda h: h["at"] - offset[h["word"]]))
    key_at = f" {template} ".index(f" {key} ")
    before = len(template[:key_at].split())

    def agreeing(starts: Column) -> Column:
        def at(start: Column, i: Column) -> Column:
            # Starts are sorted, so those that agree with this one follow it.
            agree = F.lit(1)
            for n in range(2, len(rare) + 1):
                agree = F.when(F.get(starts, i + n - 1) <= start + SLACK, n).otherwise(agree)
            around = F.slice("words", F.greatest(start + before - SLACK, F.lit(0)) + 1, len(key.split()) + 3 * SLACK)
            has_key = F.contains(F.concat(F.lit(" "), F.array_join(around, " "), F.lit(" ")), F.lit(f" {key} "))
            return F.when(
                (agree >= AGREEING) & has_key,
                F.struct((agree / len(rare)).alias("share"), (-start).cast("long").alias("start"), F.lit(label).alias("label")),
            )

        return F.array_max(F.transform(starts, at))

    # A one-element array names the sorted starts, so that they are found once.
    return F.transform(F.array(starts), agreeing)[0]


def find_licences(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` (a struct of all columns of ``docs``) with the licences found in it.

    ``n_words`` counts the text's words. ``named`` lists ``start`` (in words,
    from 0) and ``label`` of every licence name. ``quoted`` lists ``label``,
    ``start`` and ``share`` (rare words found in place) of the best match of
    each template that occurs. Null and empty texts have no words. Repeated
    rows are scanned each. An empty table gives no rows.
    """
    split = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), words(docs[text_col].cast("string")).alias("words"))
    frequency = rare_words(split)
    looked_up = {w for text, _ in TEMPLATES.values() for w in _looked_up(text, frequency)}
    looked_up |= {min(p.split(), key=frequency.__getitem__) for p in PHRASES}
    hits = F.filter(
        F.transform("words", lambda w, i: F.when(w.isin(*sorted(looked_up)), F.struct(w.alias("word"), i.alias("at")))), lambda h: h.isNotNull()
    )
    found = split.withColumn("hits", hits)
    named = F.array_sort(F.concat(*[_named(p, label, frequency) for p, label in PHRASES.items()]))
    quoted = F.filter(F.array(*[_quoted(label, frequency) for label in TEMPLATES]), lambda q: q.isNotNull())
    return found.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        named.alias("named"),
        F.transform(quoted, lambda q: F.struct(q["label"].alias("label"), (-q["start"]).alias("start"), q["share"].alias("share"))).alias("quoted"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of every document: names counted and placed, all labels, and how sure they are."""
    found = find_licences(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
    starts = F.transform("named", lambda p: p["start"])
    names = F.transform("named", lambda p: p["label"])
    return found.select(
        "row.doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(names)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(names, F.transform("quoted", lambda q: q["label"]))), ",").alias("labels"),
        F.when(F.size("named") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("quoted", lambda q: q["share"])), F.lit(0.0))).alias("score"),
    )
