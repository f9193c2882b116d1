"""License scans by diagonal voting of word n-grams.

Every run of K words of every document is hashed and joined with the runs of a
set of license templates.  A passage copied from a template gives hits whose
places in document and template differ by the same number, its diagonal, so
hits are counted per diagonal.  Words added or left out move the rest of the
passage to a diagonal nearby, and such neighbours are merged.  A merged
span counts as found when it covers enough of its template densely enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from friendlens.session import work_dir

# Words are what stands between these: ASCII letters, digits and all that isn't ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
K = 2
# Phrases count wherever their words stand one after another.
PHRASES = [("mit", "mit license"), ("apache", "apache license"),
           ("gpl", "general public license")]
# Notices and opening passages of common licenses.
PASSAGES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files the software to deal in the software "
            "without restriction including without limitation the rights to use copy modify merge "
            "publish distribute sublicense and or sell copies of the software"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this "
               "file except in compliance with the license you may obtain a copy of the license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the "
            "terms of the gnu general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
            "permitted provided that the following conditions are met"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with "
            "or without fee is hereby granted"),
    ("cc-by", "licensed under cc by"),
    ("cc-by", "this work is licensed under a creative commons attribution"),
]
# Diagonals this far apart or less are one passage with words added or left out.
NEAR_DIAGONALS = 4
LEAST_COVERAGE = 0.6
# A passage with fewer runs says too little when a part is missing, so it must be whole.
WHOLE_RUNS = 8


def _words() -> Column:
    """The lower-case words of ``text``; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), BETWEEN_WORDS), "")


def _template_runs(docs: DataFrame) -> DataFrame:
    """The runs of all templates, a table of fixed size: one row per distinct run.

    ``places`` lists where the run stands: template, place there, and how many
    runs the template has.
    """
    places: dict[str, list[tuple[int, int, int]]] = {}
    for number, (_, text) in enumerate(PHRASES + PASSAGES):
        words = text.split()
        for i in range(len(words) - K + 1):
            places.setdefault(" ".join(words[i:i + K]), []).append(
                (number, i, len(words) - K + 1))
    table = docs.sparkSession.createDataFrame(
        list(places.items()), "run string, places array<struct<template:int,at:int,runs:int>>")
    return table.select(F.xxhash64(*(F.split_part("run", F.lit(" "), F.lit(i + 1))
                                     for i in range(K))).alias("hash"), "run", "places")


def template_hits(docs: DataFrame) -> DataFrame:
    """Places where a document holds a run of a template: row, template, at, place, runs.

    Hashes find the runs, and the words themselves are compared after.
    """
    texts = docs.select("doc_id", _words().alias("_w"))
    places = texts.select("doc_id", "_w", F.explode(
        F.sequence(F.lit(0), F.greatest(F.size("_w") - K, F.lit(0)))).alias("place"))
    run = [F.get("_w", F.col("place") + i) for i in range(K)]
    return (places.withColumn("hash", F.xxhash64(*run))
            .join(F.broadcast(_template_runs(docs)), "hash")
            .where(F.concat_ws(" ", *run) == F.col("run"))
            .select("doc_id", F.col("place").cast("long"), F.inline("places")))


def license_spans(hits: DataFrame) -> DataFrame:
    """Verified passages: doc_id, label, first and last word, coverage, phrase or not."""
    diagonal = (F.col("place") - F.col("at")).alias("diagonal")
    votes = hits.groupBy("doc_id", "template", "runs", diagonal).agg(
        F.collect_set("at").alias("found"), F.min("place").alias("first"),
        F.max("place").alias("last")).withColumn("votes", F.size("found"))
    is_phrase = F.col("template") < len(PHRASES)
    # A phrase must stand there whole; parts of passages are worth merging.
    votes = votes.where((F.col("votes") == F.col("runs")) | (~is_phrase & (F.col("votes") > 1)))
    order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    step = F.col("diagonal") - F.lag("diagonal").over(order)
    starts = F.when(is_phrase | F.coalesce(step > NEAR_DIAGONALS, F.lit(True)), 1).otherwise(0)
    merged = (votes.withColumn("_new", starts)
              .withColumn("_span", F.sum("_new").over(order))
              .groupBy("doc_id", "template", "runs", "_span")
              .agg(F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("votes"),
                   F.min("first").alias("first"), (F.max("last") + K - 1).alias("last")))
    # A run of the template counts once, however often the passage holds it.
    coverage = F.col("votes") / F.col("runs")
    least = F.when(F.col("runs") < WHOLE_RUNS, 1.0).otherwise(LEAST_COVERAGE)
    dense = F.col("votes") >= LEAST_COVERAGE * (F.col("last") - F.col("first") - K + 2)
    return (merged.where((coverage >= least) & dense)
            .select("doc_id", _label("template"), is_phrase.alias("is_phrase"), "first", "last",
                    coverage.alias("coverage")))


def _label(template: str) -> Column:
    labels = F.lit([label for label, _ in PHRASES + PASSAGES])
    return F.get(labels, F.col(template)).alias("label")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """What each document says about licenses, a row per doc_id.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` speak of the phrases alone:
    how many there are, the first word of the first and of the last (counted
    from 0), and their labels.  ``labels`` adds those of verified passages, and
    ``score`` is the largest coverage of any template.  Null texts are empty.
    """
    work_dir(docs.sparkSession)
    spans = license_spans(template_hits(docs).checkpoint())
    start = F.when(F.col("is_phrase"), F.col("first"))
    found = spans.groupBy("doc_id").agg(
        F.count(start).alias("n_base"), F.min(start).alias("first_word"),
        F.max(start).alias("last_word"),
        F.collect_set(F.when(F.col("is_phrase"), F.col("label"))).alias("_base"),
        F.collect_set("label").alias("_all"), F.max("coverage").alias("score"))
    counted = docs.select("doc_id", F.size(_words()).cast("long").alias("n_words"))

    def joined(column: str) -> Column:
        return F.coalesce(F.array_join(F.array_sort(column), ","), F.lit(""))

    return counted.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word", "last_word", joined("_base").alias("base_labels"),
        joined("_all").alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
