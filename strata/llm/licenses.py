"""License scanning by diagonal voting.

Every run of three words of every text is hashed and joined to the places where
the same words stand in known license wordings. A hit at word ``p`` of the text
and word ``t`` of the wording votes for the diagonal ``p - t``, that is, for a
copy of the wording starting there. Words added or left out move the rest of a
copy to a neighbouring diagonal, so diagonals close together are merged. A copy
counts when enough of the wording is present and stands close enough together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.staging import read_table

GRAM = 3
# Neighbouring diagonals at most this many words apart belong to one copy.
DRIFT = 4
# Least share of a wording's word runs in a copy, and of a copy's word runs that vote.
COVERAGE = 0.6
DENSITY = 0.5

# Phrases that name a license by themselves; only their exact words count.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Passages of notices and license texts, by label.
WORDINGS = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl", "released under the gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("public-domain", "this is free and unencumbered software released into the public domain"),
]

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _grams(words: Column) -> Column:
    """Hashes of all runs of ``GRAM`` words, in order."""

    def of(words: Column) -> Column:
        starts = F.when(F.size(words) >= GRAM, F.sequence(F.lit(0), F.size(words) - GRAM)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[words[i + k] for k in range(GRAM)]))

    return F.transform(F.array(words), of)[0]


def _wording_places(spark: SparkSession) -> DataFrame:
    """Where each word run stands in the wordings: one row per place, as many as the constants above have words."""
    rows = [(i, label, text, True) for i, (text, label) in enumerate(PHRASES.items())]
    rows += [(len(rows) + i, label, text, False) for i, (label, text) in enumerate(WORDINGS)]
    grams = spark.createDataFrame(rows, "wording int, label string, text string, exact boolean").withColumn("grams", _grams(_words(F.col("text"))))
    return grams.select("wording", "label", "exact", F.size("grams").alias("wording_grams"), F.posexplode("grams").alias("place", "gram"))


def license_copies(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Copies of license wordings: key, label, exact, first_word, last_word (both counted from 0) and coverage.

    Rows with the same ``key`` must have the same text. A text repeated in many
    rows or a wording repeated in one text is found everywhere.
    """
    found = (
        docs.select(F.col(key).alias("key"), F.posexplode_outer(_grams(_words(F.col(text)))).alias("at", "gram"))
        .join(F.broadcast(_wording_places(docs.sparkSession)), "gram")
        .groupBy("key", "wording", "label", "exact", "wording_grams", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.collect_set("place").alias("places"))
    )
    by_diagonal = Window.partitionBy("key", "wording").orderBy("diagonal")
    # The exact phrases are shorter than the drift: each of their diagonals stands for itself.
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -(2**30)).over(by_diagonal) > DRIFT)
    copies = (
        found.withColumn("apart", apart.cast("int"))
        .withColumn("copy", F.sum("apart").over(by_diagonal))
        .groupBy("key", "wording", "label", "exact", "wording_grams", "copy")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("voted"),
            F.min(F.col("diagonal") + F.array_min("places")).alias("first_word"),
            (F.max(F.col("diagonal") + F.array_max("places")) + GRAM - 1).alias("last_word"),
        )
    )
    coverage = F.col("voted") / F.col("wording_grams")
    density = F.col("voted") / (F.col("last_word") - F.col("first_word") - GRAM + 2)
    return copies.filter(F.when(F.col("exact"), coverage == 1).otherwise((coverage >= COVERAGE) & (density >= DENSITY))).select(
        "key", "label", "exact", "first_word", "last_word", coverage.alias("coverage")
    )


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(labels), ",")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's license phrases and the labels found in it; documents without any have empty labels and score 0."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    keyed = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    exact = F.when(F.col("exact"), F.col("first_word")).cast("long")
    found = (
        license_copies(keyed, "key", "text")
        .groupBy("key")
        .agg(
            F.count(exact).alias("n_base"),
            F.min(exact).alias("first_word"),
            F.max(exact).alias("last_word"),
            _joined(F.collect_set(F.when(F.col("exact"), F.col("label")))).alias("base_labels"),
            _joined(F.collect_set("label")).alias("labels"),
            F.max("coverage").alias("score"),
        )
    )
    sizes = keyed.select("doc_id", "key", F.size(_words(F.col("text"))).cast("long").alias("n_words"))
    return (
        sizes.join(found, "key", "left")
        .select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )
