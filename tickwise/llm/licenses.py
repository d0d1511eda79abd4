"""Licence notices found by Dice similarity of word bigrams."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.corpus import fixed

#: Licence identifiers and the notices that put a text under them.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
)


def word_pairs(text: Column) -> Column:
    """Hashes of neighbouring words in order, lower-cased; punctuation and line ends only separate words."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    pair = lambda tokens: F.transform(
        F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))), lambda word, i: F.xxhash64(word, F.get(tokens, i + 1)))
    return F.get(F.transform(F.array(words), pair), F.lit(0))


def _passages(license: str, pairs: list[int], least: float) -> Column:
    """Passages of ``all`` as long as a notice of these ``pairs`` that start with one of them and are similar enough.

    A passage that shares ``c`` of the notice's ``b`` distinct pairs has at
    least ``c`` itself, so its similarity is at most 2c / (c + b); texts and
    passages with fewer common pairs than that needs are pruned.
    """
    known, length = set(pairs), len(pairs)
    needed = math.ceil(least * len(known) / (2 - least) - 1e-9)
    own = F.filter("hits", lambda x: x["pair"].isin(list(known)))

    def similarity(hits: Column) -> Column:
        def at(x: Column, i: Column) -> Column:
            near = F.filter(F.slice(hits, i + 1, length), lambda y: y["at"] < x["at"] + length)
            common = F.size(F.array_distinct(F.transform(near, lambda y: y["pair"])))
            size = F.size(F.array_distinct(F.slice("all", x["at"] + 1, length)))
            return F.when(common >= needed, F.struct(
                (-2 * common / (size + len(known))).alias("unlike"), F.lit(license).alias("license"), x["at"].alias("first"), F.lit(length + 1).alias("n_words")))

        return F.when(F.size(hits) >= needed, F.filter(F.array_compact(F.transform(hits, at)), lambda x: x["unlike"] <= -least))

    return F.coalesce(F.get(F.transform(F.array(own), similarity), F.lit(0)), F.array())


def _best_apart(passages: Column) -> Column:
    """The most similar passages, none of which overlaps a better one; ties by licence name and place."""
    overlap = lambda x: lambda y: (x["first"] < y["first"] + y["n_words"]) & (y["first"] < x["first"] + x["n_words"])
    return F.aggregate(
        F.array_sort(passages), F.filter(passages, lambda _: F.lit(False)),
        lambda kept, x: F.when(F.exists(kept, overlap(x)), kept).otherwise(F.concat(kept, F.array(x))))


def license_matches(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Licence notices in ``docs``: ``doc_id, word, n_words, license, dice``.

    Whole texts are compared, whatever their line ends: a passage as long as a
    template that starts at word number ``word`` (from 0) matches if the Dice
    similarity of their word pairs is ``least`` or more. Where matches overlap,
    the most similar one counts, ties by licence name. Each of several notices
    in a text has its row. Null and empty texts have none; rows that repeat an
    id are texts of their own.
    """
    known = docs.sparkSession.createDataFrame(list(templates), "license string, notice string")
    known = known.select("license", word_pairs(F.col("notice")).alias("pairs")).where("size(pairs) > 0").collect()
    every = sorted({pair for row in known for pair in row["pairs"]})
    texts = fixed(docs.select("doc_id", "text"), all=word_pairs(F.col("text"))).drop("text")
    hit = lambda pair, i: F.when(pair.isin(every), F.struct(i.alias("at"), pair.alias("pair")))
    texts = fixed(texts, hits=F.array_compact(F.transform("all", hit))).where("size(hits) > 0")
    texts = fixed(texts, passages=F.concat(*[_passages(row["license"], row["pairs"], least) for row in known])).where("size(passages) > 0")
    return texts.select("doc_id", F.explode(_best_apart(F.col("passages"))).alias("best")).select(
        "doc_id", F.col("best.first").alias("word"), "best.n_words", "best.license", (-F.col("best.unlike")).alias("dice"))
