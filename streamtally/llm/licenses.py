"""License scan: finds notices of known licenses in texts, also where some words differ.

Diagonal voting: the hashes of all runs of GRAM_WORDS words of a text are
joined with those of the notices below. Each hit votes for a diagonal, its
place in the text minus its place in the notice. Neighbouring diagonals are
merged, since an added or missing word shifts the rest of a notice by one. A
span is accepted if it holds at least MIN_SHARE of the notice's runs. A few
phrases of consecutive words name a license by themselves.

Defined cases: null and empty texts have no words and no labels; repeated rows
are labelled alike. Case is ignored; words are digits, letters and all
characters beyond ASCII.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.llm.positions import at_positions, text_words
from streamtally.sources.tables import read_table

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Usual notices of each license.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                 "http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
]
GRAM_WORDS = 4
MAX_SHIFT = 3
MIN_SHARE = 0.6


def gram(words: str, place: str) -> Column:
    return F.xxhash64(*[F.get(words, F.col(place) + o) for o in range(GRAM_WORDS)])


def notice_spans(docs: DataFrame, key: str, text: str, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """key, label, first_word, last_word and share (0 to 1) of each accepted notice in docs."""
    spark = docs.sparkSession
    table = spark.createDataFrame([(i, *notice) for i, notice in enumerate(notices)], "notice int, label string, text string")
    grams = at_positions(table.withColumn("words", text_words("text")), "words", "notice_at", GRAM_WORDS).where(
        "notice_at is not null").select("notice", "label", "notice_at", gram("words", "notice_at").alias("hash"),
                                        (F.size("words") - GRAM_WORDS + 1).alias("grams"))
    placed = at_positions(docs.select(F.col(key).alias("key"), text_words(text).alias("words")), "words", "at", GRAM_WORDS)
    # the list of notices is part of the code, so its runs always fit into memory
    hits = placed.select("key", "at", gram("words", "at").alias("hash")).join(F.broadcast(grams), "hash")
    votes = hits.groupBy("key", "notice", "label", "grams", (F.col("at") - F.col("notice_at")).alias("diagonal")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.collect_set("notice_at").alias("found"))
    order = Window.partitionBy("key", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > MAX_SHIFT, F.lit(True))
    spans = votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(order)).groupBy(
        "key", "notice", "label", "grams", "span").agg(
        F.min("first").alias("first_word"), (F.max("last") + GRAM_WORDS - 1).alias("last_word"), F.collect_list("found").alias("found"))
    share = F.size(F.array_distinct(F.flatten("found"))) / F.col("grams")
    return spans.select("key", "label", "first_word", "last_word", share.alias("share")).where(F.col("share") >= MIN_SHARE)


def phrase_places(words: str, phrase: str) -> Column:
    """Starts of a phrase's words among the words; texts without its last word are not searched."""
    parts = phrase.split()
    here = lambda i: reduce(Column.__and__, [F.get(words, i + o) == part for o, part in enumerate(parts)])
    last = F.size(words) - len(parts)
    return F.when((last >= 0) & F.array_contains(words, parts[-1]), F.filter(F.sequence(F.lit(0), last), here)).otherwise(
        F.array().cast("array<int>"))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Words, phrase counts and places, labels and score for each row of docs."""
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(id_column, text).alias("key"))
    spans = notice_spans(rows, "key", "text").groupBy("key").agg(F.collect_set("label").alias("found"), F.max("share").alias("share"))
    words = rows.select("doc_id", "key", text_words("text").alias("words"))
    names = {phrase: f"places_{k}" for k, phrase in enumerate(PHRASES)}
    base = words.select("doc_id", "key", F.size("words").cast("long").alias("n_words"),
                        *[phrase_places("words", phrase).alias(name) for phrase, name in names.items()])
    places = F.concat(*names.values())
    labels = F.array_compact(F.array(*[F.when(F.size(name) > 0, F.lit(PHRASES[phrase])) for phrase, name in names.items()]))
    base = base.select("doc_id", "key", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).cast("long").alias("first_word"),
                       F.array_max(places).cast("long").alias("last_word"), F.array_sort(F.array_distinct(labels)).alias("base"))
    all_labels = F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>"))))
    return base.join(spans, "key", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
        F.array_join(all_labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """License labels of every document."""
    return scan_licenses(read_table(spark, base_dir, "documents"))
