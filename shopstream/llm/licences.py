"""Licences stated in documents, by likeness to licence templates.

A passage and a template are compared by the Dice coefficient of their word
pairs.  Two sets can only reach a coefficient if their sizes are close and they
share many pairs, so every passage that is like a template holds one of the
template's rarest pairs.  Only around these are any passages compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.sources.tables import read_table

LEAST_DICE = 0.8

#: Notices as licensors ask for them, and the permission texts of short licences.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file"
                   " except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            " associated documentation files (the \"Software\"), to deal in the Software without restriction,"
            " including without limitation the rights to use, copy, modify, merge, publish, distribute,"
            " sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is"
            " furnished to do so, subject to the following conditions:"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are"
                     " permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse"
                     " or promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
            " is hereby granted, provided that the above copyright notice and this permission notice appear in"
            " all copies."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
                " General Public License as published by the Free Software Foundation, either version 3 of the"
                " License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring"
                " rights to this work."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International"
                     " License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International"
                     " License."),
]

#: The notices, and the tag that names a licence in a source file.
TEMPLATES = NOTICES + [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in NOTICES})]


def normalised_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def size_ratio(least_dice: float) -> float:
    """How small one of two sets can be, as a share of the other, and how much of the other it must hold."""
    return least_dice / (2 - least_dice)


def rare_pairs(pairs: list[str], least_dice: float) -> list[str]:
    """Pairs of a template of which every passage like it holds at least one.

    Long pairs come first, since they are rarer than short ones as a rule.
    """
    distinct = sorted(set(pairs), key=lambda pair: (-len(pair), pair))
    return distinct[:len(distinct) - math.ceil(size_ratio(least_dice) * len(distinct) - 1e-9) + 1]


def template_places(spark: SparkSession, templates: list[tuple[str, str]], least_dice: float) -> list[tuple]:
    """Every place of a rare pair in a template.

    Each is ``(pair, place, licence, template_pairs, length, shortest,
    longest)``; lengths of the template and of passages like it count pairs.
    """
    ratio = size_ratio(least_dice)
    places = []
    for licence, words in spark.createDataFrame(templates, "licence string, template string").select(
            "licence", normalised_words(F.col("template"))).collect():
        if len(words) < 2:
            raise ValueError(f"a template of {licence} has less than two words")
        pairs = [f"{one} {two}" for one, two in zip(words, words[1:])]
        distinct, rare = sorted(set(pairs)), rare_pairs(pairs, least_dice)
        places += [(pair, place, licence, distinct, len(pairs), math.ceil(ratio * len(distinct) - 1e-9),
                    math.floor(len(distinct) / ratio + 1e-9) + len(pairs) - len(distinct))
                   for place, pair in enumerate(pairs) if pair in rare]
    return places


def dice(pairs: Column, template_pairs: Column) -> Column:
    return 2 * F.size(F.array_intersect(pairs, template_pairs)) / (
        F.size(F.array_distinct(pairs)) + F.size(template_pairs))


def similar_passages(docs: DataFrame, templates: list[tuple[str, str]], least_dice: float) -> DataFrame:
    """Passages around rare pairs that are like a template; those of one notice overlap."""
    places = template_places(docs.sparkSession, templates, least_dice)
    rare = sorted({place[0] for place in places})
    reach = max(place[-1] for place in places)
    # A row for each place in a fixed list of templates: always small.
    known = docs.sparkSession.createDataFrame(
        places, "pair string, place int, licence string, template_pairs array<string>, length int, shortest int,"
                " longest int")

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                        normalised_words(F.col("text").cast("string")).alias("words"))

    def pair_at(word: Column, at: Column) -> Column:
        return F.concat_ws(" ", word, F.get("words", at + 1))

    starts = F.array_compact(F.transform("words", lambda word, at: F.when(
        word.isin(sorted({pair.split()[0] for pair in rare})) & pair_at(word, at).isin(rare), at)))
    before = lambda at: F.greatest(at - reach, F.lit(0))
    around = F.transform(starts, lambda at: F.struct(
        at.alias("at"), pair_at(F.get("words", at), at).alias("pair"), before(at).alias("skipped"),
        F.slice("words", before(at) + 1, at - before(at) + reach + 2).alias("near")))
    # The outer form keeps Spark from looking for the pairs twice, to see whether there are any.
    near = texts.select("doc_id", "text_key", F.explode_outer(around).alias("around")).select(
        "doc_id", "text_key", "around.*")

    # From here on, places count from the first of the words nearby.
    begin = F.col("at") - F.col("place") - F.col("skipped")
    pairs = F.zip_with(F.slice("near", 1, F.size("near") - 1), F.slice("near", 2, F.size("near") - 1),
                       lambda one, two: F.concat_ws(" ", one, two))
    met = (near.join(F.broadcast(known), "pair").select("*", begin.alias("begin"), pairs.alias("pairs"))
           .where(F.size(F.array_intersect("pairs", "template_pairs")) >= F.col("shortest")))

    def passage(start: Column, length: Column) -> Column:
        first = F.greatest(start, F.lit(0))
        found = F.slice("pairs", first + 1, F.greatest(start + length - first, F.lit(0)))
        return F.struct(dice(found, F.col("template_pairs")).alias("dice"), (-F.size(found)).alias("shorter"),
                        (-first).alias("earlier"))

    whole = passage(F.col("begin"), F.col("length"))
    lengths = F.sequence("shortest", "longest")
    others = F.concat(F.transform(lengths, lambda length: passage(F.col("begin"), length)),
                      F.transform(lengths, lambda length: passage(F.col("begin") + F.col("length") - length, length)))
    best = F.when(whole["dice"] == 1, F.array(whole)).otherwise(F.array(F.array_max(others)))
    first, n_words = -F.col("best.earlier"), 1 - F.col("best.shorter")
    return (met.select("*", F.explode_outer(best).alias("best")).where(F.col("best.dice") >= least_dice)
            .select("doc_id", "text_key", (F.col("skipped") + first).alias("first_word"), n_words.alias("n_words"),
                    F.array_join(F.slice("near", first + 1, n_words), " ").alias("passage"), "licence",
                    F.col("best.dice").alias("dice"))
            .distinct())


def licence_passages(docs: DataFrame, templates: list[tuple[str, str]] | None = None,
                     least_dice: float = LEAST_DICE) -> DataFrame:
    """Passages of ``docs`` that state a licence, wherever they stand and however lines are broken.

    One row for each: ``doc_id``, ``first_word`` (from 0), ``n_words``,
    ``passage`` (its normalised words), ``licence`` and ``dice``.  A passage
    begins or ends where the template would, laid over the text at one of the
    template's rare pairs, and has any length that allows ``least_dice``.  Of
    passages that overlap, the most alike is reported, then the longest, the
    first, and the last by licence name.  Null and empty texts state nothing.
    Rows equal in ``doc_id`` and text are one document.
    """
    document = ["doc_id", "text_key"]
    end = F.col("first_word") + F.col("n_words")
    in_order = Window.partitionBy(document).orderBy("first_word", "n_words", "licence", "dice")
    reached = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # Passages that overlap, directly or over others, are judged together.
    groups = (similar_passages(docs, templates or TEMPLATES, least_dice)
              .withColumn("apart", F.coalesce(F.col("first_word") >= reached, F.lit(True)).cast("int"))
              .withColumn("group", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy(*document, "group")
              .agg(F.sort_array(F.collect_list(F.struct("dice", "n_words", (-F.col("first_word")).alias("earlier"),
                                                        "licence", "passage")), asc=False).alias("found")))

    def overlap(one: Column, other: Column) -> Column:
        return (one["n_words"] - one["earlier"] > -other["earlier"]) & (
            other["n_words"] - other["earlier"] > -one["earlier"])

    kept = F.aggregate("found", F.slice("found", 1, 0), lambda best, one: F.when(
        F.exists(best, lambda other: overlap(one, other)), best).otherwise(F.concat(best, F.array(one))))
    return groups.select("doc_id", F.explode_outer(kept).alias("one")).select(
        "doc_id", (-F.col("one.earlier")).alias("first_word"), "one.n_words", "one.passage", "one.licence", "one.dice")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements in the table ``documents``."""
    return licence_passages(read_table(spark, tables_dir, "documents"))
