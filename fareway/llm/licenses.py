"""Find license notices in whole texts by diagonal voting.

Every run of k words of a document whose hash is that of a run in a license template votes for the
diagonal on which it lies: its place in the document less its place in the template. A notice that is
quoted word for word puts all its votes on one diagonal. Words put in or left out move the rest to a
neighbouring one, so neighbouring diagonals are merged before the covered share is judged.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    label: str
    text: str
    phrase: bool = False  # a phrase counts only word for word


PHRASES = [
    Template("gpl", "gnu general public license", phrase=True),
    Template("apache", "apache license", phrase=True),
    Template("cc-by", "cc by", phrase=True),
    Template("mit", "mit license", phrase=True),
]

_FREE = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
_CREATIVE = "This work is licensed under a Creative Commons "

#: Openings of common license notices.
NOTICES = [
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                    "associated documentation files, to deal in the Software without restriction"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                    "is hereby granted"),
    Template("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
                       "with the License"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met"),
    Template("gpl", _FREE + "General Public License as published by the Free Software Foundation"),
    Template("lgpl", _FREE + "Lesser General Public License as published by the Free Software Foundation"),
    Template("agpl", _FREE + "Affero General Public License as published by the Free Software Foundation"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                    "License"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
    Template("cc-by", _CREATIVE + "Attribution 4.0 International License"),
    Template("cc-by-sa", _CREATIVE + "Attribution-ShareAlike 4.0 International License"),
    Template("cc-by-nd", _CREATIVE + "Attribution-NoDerivatives 4.0 International License"),
    Template("cc-by-nc", _CREATIVE + "Attribution-NonCommercial 4.0 International License"),
    Template("cc-by-nc-sa", _CREATIVE + "Attribution-NonCommercial-ShareAlike 4.0 International License"),
    Template("cc-by-nc-nd", _CREATIVE + "Attribution-NonCommercial-NoDerivatives 4.0 International License"),
]


def license_words(text: Column) -> Column:
    """Lower-case words of a text: digits, letters and anything outside ASCII. Null has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def _runs(rows: DataFrame, words: Column) -> DataFrame:
    """All runs of two and of four words as rows: ``hash``, ``run`` (its length) and ``at`` (its first word).

    Hashes of four words are made of those of two. One more row, of run 0, stands for the text itself.
    """
    def joined(items: Column, by: int) -> Column:
        return F.zip_with(F.slice(items, 1, F.greatest(F.size(items) - by, F.lit(0))),
                          F.slice(items, by + 1, F.size(items)), lambda a, b: F.xxhash64(a, b))

    pairs = F.greatest(F.col("n_words") - 1, F.lit(0))
    return (rows.withColumn("words", words).withColumn("n_words", F.size("words").cast("long"))
            .withColumn("pairs", joined(F.col("words"), 1))
            .withColumn("hashes", F.concat("pairs", joined(F.col("pairs"), 2), F.array(F.lit(0).cast("long"))))
            .select(*rows.columns, "n_words", F.posexplode_outer("hashes").alias("n", "hash"))
            .withColumn("run", F.when(F.col("n") < pairs, 2)
                        .when(F.col("n") < pairs + F.greatest(pairs - 2, F.lit(0)), 4).otherwise(0))
            .withColumn("at", F.when(F.col("run") == 4, F.col("n") - pairs).otherwise(F.col("n")))
            .drop("n"))


def _template_runs(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """The runs that can vote: of four words, or of two in shorter templates."""
    rows = F.inline(F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(("template", *Template._fields), (i, *t))])
                              for i, t in enumerate(templates)]))
    longest = F.when(F.col("n_words") < 4, 2).otherwise(4)
    return (_runs(spark.range(1).select(rows), license_words(F.col("text")))
            .where(F.col("run") == longest)
            .select("template", "label", "phrase", F.col("hash").alias("_hash"), F.col("run").alias("_run"),
                    F.col("at").alias("place"), (F.col("n_words") - longest + 1).alias("runs")))


def find_licenses(docs: DataFrame, templates: Sequence[Template] = (*PHRASES, *NOTICES), key: str = "doc_id",
                  text: str = "text", max_shift: int = 3, min_share: float = 0.6) -> DataFrame:
    """License notices of every document, and where its word-for-word phrases stand.

    Returns one row per key and text: ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (number
    of places of phrases, their smallest and largest start, words counted from 0); ``base_labels`` and
    ``labels``, sorted and comma-joined; ``score``, the greatest share of a template found (1 for
    phrases, 0 for none); ``spans``, the notices with label, first word, last word and score.

    Diagonals at most ``max_shift`` apart count as one notice. It counts if at least ``min_share`` of the
    template's runs voted for it. Where notices overlap, the one with the greatest share counts, so a variant of a
    license isn't taken for the license itself. Templates have two words at least. A null or empty text has no words
    and no notices; rows that repeat both key and text give one row; other columns play no part.
    """
    document = ["key", "content", "n_words"]
    runs = _runs(docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("content"), F.col(text).alias("text")),
                 license_words(F.col("text"))).drop("text")
    votes = runs.join(_template_runs(docs.sparkSession, templates),
                      (F.col("hash") == F.col("_hash")) & (F.col("run") == F.col("_run")), "left")
    diagonals = (votes.where(F.col("template").isNotNull() | (F.col("run") == 0))
                 .withColumn("diagonal", F.col("at") - F.col("place"))
                 .groupBy(*document, "template", "label", "phrase", "runs", "diagonal")
                 .agg(F.collect_set("place").alias("places"), F.min("at").alias("first"), F.max(F.col("at") + F.col("run") - 1).alias("last")))
    in_order = Window.partitionBy(*document, "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order) > F.when(F.col("phrase"), 0).otherwise(max_shift)
    spans = (diagonals.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
             .withColumn("notice", F.sum("apart").over(in_order))
             .groupBy(*document, "template", "label", "phrase", "runs", "notice")
             .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("votes"))
             .withColumn("score", F.col("votes") / F.col("runs"))
             .withColumn("found", F.col("score") >= F.when(F.col("phrase"), 1.0).otherwise(min_share))
             .withColumn("exact", F.col("found") & F.col("phrase")))
    # Notices that overlap form a passage, of which the best counts.
    notice = F.col("found") & ~F.col("phrase")
    along = Window.partitionBy(*document).orderBy("first", "last", "template")
    reached = F.max(F.when(notice, F.col("last"))).over(along.rowsBetween(Window.unboundedPreceding, -1))
    rank = F.when(notice, F.struct("score", "votes", "template", "first"))
    spans = (spans.withColumn("opens", (notice & F.coalesce(reached < F.col("first"), F.lit(True))).cast("int"))
             .withColumn("passage", F.sum("opens").over(along.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("best", F.max(rank).over(Window.partitionBy(*document, "passage")))
             .withColumn("found", F.col("exact") | (notice & (rank == F.col("best")))))
    joined = lambda found: F.array_join(F.array_sort(F.collect_set(F.when(F.col(found), F.col("label")))), ",")
    return (spans.groupBy(*document)
            .agg(F.count_if("exact").alias("n_base"),
                 F.min(F.when(F.col("exact"), F.col("first"))).cast("long").alias("first_word"),
                 F.max(F.when(F.col("exact"), F.col("first"))).cast("long").alias("last_word"),
                 joined("exact").alias("base_labels"), joined("found").alias("labels"),
                 F.coalesce(F.max(F.when(F.col("found"), F.col("score"))), F.lit(0.0)).alias("score"),
                 F.sort_array(F.collect_list(F.when(F.col("found"), F.struct(
                     "first", "last", "label", "score")))).alias("spans"))
            .withColumnRenamed("key", key).drop("content"))
