"""Find licence notices, standard headers and whole licence texts.

Texts are reduced to lower-case words and compared with templates by the Dice
coefficient of their word bigrams: every line, and every stretch of a template's
size, across line breaks. A text that reaches the threshold with a template must
hold one of a third of the template's bigrams, so texts without any of the rarest
third are passed over. It is all DataFrame functions in one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# SPDX identifiers and the names by which short notices call a licence.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
}
_GNU = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
    "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
# Standard headers, and the passages by which licence texts open.
HEADERS = [
    ("AGPL-3.0", _GNU.format("program", "Affero General", "3")),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("GPL-2.0", _GNU.format("program", "General", "2")),
    ("GPL-3.0", _GNU.format("program", "General", "3")),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("LGPL-2.1", _GNU.format("library", "Lesser General", "2.1")),
    ("LGPL-3.0", _GNU.format("library", "Lesser General", "3")),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
]


def known_templates() -> list[tuple[str, str]]:
    """Short notices, standard headers and the licence texts in ``licenses/``, each with its SPDX identifier."""
    openings = ("Licensed under the", "Released under the", "This work is licensed under the")
    notices = [(key, f"{opening} {name}") for key, names in NAMES.items() for name in names for opening in openings]
    texts = [(path.stem, path.read_text("utf-8")) for path in sorted((Path(__file__).parent / "licenses").glob("*.txt"))]
    return notices + HEADERS + texts + [(key, f"SPDX-License-Identifier: {key}") for key, _ in texts]


def _bigrams(text: str) -> list[str]:
    words = re.sub("[^a-z0-9]+", " ", text.lower()).split()
    return [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " ")), " ")


def _pair(words: Column, at: Column) -> Column:
    return F.concat_ws(" ", F.get(words, at), F.get(words, at + 1))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _likeness(bigrams: Column, template: Column, start: Column, size: Column, slack: Column, threshold: float) -> Column:
    """How like the template ``size`` bigrams from ``start`` are; up to ``slack`` other bigrams don't count."""
    own = template["bigrams"]

    def compare(part: Column) -> Column:
        def rate(common: Column) -> Column:
            shared = F.size(common)
            other = F.greatest(F.size(F.array_distinct(part)) - slack, shared)
            first = start + F.array_position(part, F.get(common, F.lit(0))).cast("int") - 1
            last = start + F.array_position(part, F.get(common, shared - 1)).cast("int") - 1
            return F.struct(
                (threshold * (other + F.size(own)) - 2 * shared).alias("order"),
                (-2.0 * shared / (other + F.size(own))).alias("unlike"),
                template["license"].alias("license"),
                first.alias("first"),
                last.alias("last"),
            )

        return _with(F.array_intersect(part, own), rate)

    return _with(F.slice(bigrams, start + 1, size), compare)


def find_notices(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] | None = None,
    threshold: float = 0.8,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """``id_column``, ``line`` (from 0), ``license`` and ``dice`` of each passage that is like a template.

    ``line`` is where the passage starts. Of passages that overlap, the one that shares most
    bigrams beyond the threshold stays; then the one most like its template, then the first licence by name.
    Stretches start at every bigram shared with a template of up to 63 bigrams, and 32 times in the length
    of a longer one; these are longer by the distance between two, so that they miss none.
    templates: licence and text, each of two words at least; by default ``known_templates()``.
    """
    found = [(key, _bigrams(x)) for key, x in (known_templates() if templates is None else templates)]
    # 2 * shared / (a + b) >= t with shared <= a bounds the share of a template that must be there.
    part = threshold / (2 - threshold)
    rare = set()
    for _, own in found:
        longest = sorted(set(own), key=lambda x: (-len(x), x))
        rare.update(longest[: int(len(longest) * (1 - part) + 1e-9) + 1])

    first = {x.split(" ")[0] for x in rare}  # spares most words the making of a bigram

    def held(words: Column) -> Column:
        starts = lambda at: F.get(words, at).isin(*sorted(first)) & _pair(words, at).isin(*sorted(rare))
        return F.exists(F.sequence(F.lit(0), F.size(words) - 1), starts)

    near = docs.where(F.exists(F.array(_words(F.col(text))), held))

    rows = F.transform(F.split(text, "\n"), lambda x: F.filter(_words(x), lambda word: word != ""))
    near = near.select(F.col(id_column).alias("key"), rows.alias("rows"))
    numbers = F.flatten(F.transform("rows", lambda row, k: F.transform(row, lambda _: k)))
    near = near.select("key", "rows", F.flatten("rows").alias("words"), numbers.alias("lines"))

    literals = [
        F.struct(
            F.lit(key).alias("license"),
            F.split(F.lit("|".join(dict.fromkeys(own))), "[|]").alias("bigrams"),
            F.lit(len(own)).alias("size"),
        )
        for key, own in found
    ]
    known = docs.sparkSession.range(1).select(F.array(*literals).alias("templates"))

    def passages(bigrams: Column) -> Column:
        starts = F.filter(
            F.sequence(F.lit(0), F.size("lines") - 1),
            lambda at: F.coalesce(F.get("lines", at - 1) != F.get("lines", at), F.lit(True)),
        )
        length = lambda at: F.size(F.get("rows", F.get("lines", at))) - 1
        whole = F.transform(starts, lambda at: F.struct(at.alias("at"), length(at).alias("size")))

        def compare(distinct: Column, lines: Column) -> Column:
            least = lambda x: F.size(x["bigrams"]) * part - 1e-9
            likely = F.filter(
                "templates",
                lambda x: (F.size(distinct) >= least(x)) & (F.size(F.array_intersect(distinct, x["bigrams"])) >= least(x)),
            )

            def places(x: Column) -> Column:
                step = F.greatest(F.lit(1), F.floor(x["size"] / 32).cast("int"))
                stretches = F.transform(
                    F.filter(
                        F.sequence(F.lit(0), F.size(bigrams) - 1, step),
                        lambda at: (step > 1) | F.array_contains(x["bigrams"], F.get(bigrams, at)),
                    ),
                    lambda at: _likeness(bigrams, x, at, x["size"] + step - 1, step - 1, threshold),
                )
                sized = F.filter(lines, lambda y: y["size"].between(least(x), F.size(x["bigrams"]) / part + 1e-9))
                of_lines = F.transform(sized, lambda y: _likeness(bigrams, x, y["at"], y["size"], F.lit(0), threshold))
                return F.filter(F.concat(stretches, of_lines), lambda y: y["unlike"] <= -threshold)

            return F.array_sort(F.flatten(F.transform(likely, places)))

        both = F.struct(F.array_distinct(bigrams).alias("distinct"), whole.alias("lines"))
        return _with(both, lambda x: compare(x["distinct"], x["lines"]))

    def apart(kept: Column, x: Column) -> Column:
        overlaps = F.exists(kept, lambda y: (y["first"] <= x["last"]) & (x["first"] <= y["last"]))
        return F.when(overlaps, kept).otherwise(F.array_append(kept, x))

    bigrams = F.transform(F.sequence(F.lit(0), F.size("words") - 2), lambda at: _pair(F.col("words"), at))
    best = _with(_with(bigrams, passages), lambda x: F.reduce(x, F.slice(x, 1, 0), apart))
    # explode_outer: Spark would compute the passages twice to drop texts without any.
    placed = near.where(F.size("words") > 1).crossJoin(F.broadcast(known)).select("key", "lines", F.explode_outer(best).alias("best"))
    return placed.where(F.col("best").isNotNull()).select(
        F.col("key").alias(id_column),
        F.get("lines", F.col("best.first")).alias("line"),
        F.col("best.license"),
        (-F.col("best.unlike")).alias("dice"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices in every document of ``root``."""
    return find_notices(spark.read.parquet(f"{root}/documents.parquet"))
