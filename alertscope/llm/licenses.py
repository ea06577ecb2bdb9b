"""Licences of files: by likeness of their statements to known ones, else from the nearest directory above.

Every sentence of a whole text that speaks of licences or rights is compared
with the templates below by the cosine of TF-IDF vectors, held as rows of
(sentence, word, weight). Lines that a header wraps are joined first. A licence
with a version only matches a sentence that names this version. Equal sentences
are scored once. An SPDX line settles the licence by itself. A file without a
statement of its own takes the licence of the closest directory above it that
has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertscope.sources.tables import new_run_dir

_GNU = [
    "This work is licensed under the GNU {0}General Public License, version {1}.",
    "GNU {0}General Public License Version {1}",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public License "
    "as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.",
]
_CREATIVE = [
    "Licensed under CC {0} {2}.",
    "This work is licensed under a Creative Commons {1} {2} International License.",
    "Creative Commons {1} {2} International Public License",
]

#: Licence ids and the sentences by which files and licence texts name them.
TEMPLATES = {
    "Apache-1.1": ["The Apache Software License, Version 1.1"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Apache License Version 2.0, January 2004",
    ],
    "MIT": [
        "Released under the MIT License.",
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "ISC": [
        "ISC License",
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    **{f"GPL-{v}": [line.format("", v) for line in _GNU] for v in ("2.0", "3.0")},
    **{f"LGPL-{v}": [line.format("Lesser ", v) for line in _GNU] for v in ("2.1", "3.0")},
    "AGPL-3.0": [line.format("Affero ", "3.0") for line in _GNU],
    "BSD-2-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted", "BSD 2-Clause License"],
    "BSD-3-Clause": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission.",
        "BSD 3-Clause License",
        "Use of this source code is governed by a BSD-style license.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License Version 2.0"],
    **{
        f"EPL-{v}": [
            f"Eclipse Public License - v {v}",
            f"This program and the accompanying materials are made available under the terms of the Eclipse Public License v {v}",
        ]
        for v in ("1.0", "2.0")
    },
    "CC-BY-4.0": [line.format("BY", "Attribution", "4.0") for line in _CREATIVE],
    "CC-BY-SA-4.0": [line.format("BY-SA", "Attribution-ShareAlike", "4.0") for line in _CREATIVE],
    "CC-BY-NC-4.0": [line.format("BY-NC", "Attribution-NonCommercial", "4.0") for line in _CREATIVE],
    "Proprietary": ["All rights reserved."],
}

#: Licences whose text is another one's and a clause more.
EXTENDS = {"BSD-3-Clause": "BSD-2-Clause"}

#: Of these, a sentence must contain one, in any case, to be compared; each template sentence does.
SPEAKS = ("license", "licence", "rights reserved", "hereby granted", "redistribution and use", "endorse or promote", "cc by")

SPDX = r"SPDX-License-Identifier:[\x20\t(]*([A-Za-z0-9.-]+?)(?:-only|-or-later)?(?![A-Za-z0-9.-])"

LICENSE_FILE = r"(?i)^(licen[sc]e|copying)(\.\w+)?$"

_WORD = r"[^a-z0-9.-]+"

#: What is cut from a word; version 3.0 is also written 3.
_EDGES = r"^[.-]+|(?:\.0)?[.-]*$"

_SENTENCE = r"\n|(?<=[.!?])\s+"

#: The break after a long line that ends no sentence, with the comment marks of the next line.
_WRAPPED = r"(?<=[^\n]{40}[^\n.!?:])[\x20\t]*\r?\n[\x20\t]*(?:[#*/;%]+[\x20\t]*)*(?=[^\s#*/;%])"


def _words(sentence: str) -> list[str]:
    words = (re.sub(_EDGES, "", word) for word in re.split(_WORD, sentence.lower()))
    return [word for word in words if word]


def version_pattern(license: str) -> str:
    """What a sentence must match to name the version of `license`; a version like 3.0 may be written 3."""
    version = re.search(r"-(\d+)\.(\d+)$", license)
    if not version:
        return ""
    minor = r"(?:\.0)?" if version[2] == "0" else rf"\.{version[2]}"
    return rf"(?<![0-9.]){version[1]}{minor}(?!\.?[0-9])"


def template_weights() -> tuple[list[tuple[str, int, str, float]], dict[str, float], float]:
    """(licence, sentence, word, weight) of the templates as unit vectors; each word's rarity; that of any other word."""
    sentences = [(name, Counter(_words(s))) for name, all_of in TEMPLATES.items() for s in all_of]
    seen = Counter(word for _, counts in sentences for word in counts)
    rarity = {word: math.log((1 + len(sentences)) / (1 + n)) + 1 for word, n in seen.items()}
    rows = []
    for number, (name, counts) in enumerate(sentences):
        norm = math.sqrt(sum((n * rarity[word]) ** 2 for word, n in counts.items()))
        rows += [(name, number, word, n * rarity[word] / norm) for word, n in counts.items()]
    return rows, rarity, math.log(1 + len(sentences)) + 1


def _speaks(text: Column) -> Column:
    return reduce(or_, (F.contains(text, F.lit(phrase)) for phrase in SPEAKS))


def _sentences(files: DataFrame) -> DataFrame:
    spoken = files.where(_speaks(F.lower("text")))
    # Each line also counts by itself, as text that ends no sentence may stand before a statement.
    both = (F.filter(F.split(text, _SENTENCE), lambda s: _speaks(F.lower(s))) for text in (F.col("text"), F.regexp_replace("text", _WRAPPED, " ")))
    return spoken.select("file_id", F.explode(F.array_union(*both)).alias("sentence"))


def stated_licenses(files: DataFrame, least: float = 0.75) -> DataFrame:
    """Per file (file_id, text) with a licence statement: file_id, license and similarity of the likeliest statement.

    Of equally similar licences, the first by name counts. Of an SPDX line, the
    first licence counts, without "-only" or "-or-later", at similarity 1. Texts
    that are NULL or state no licence give no row.
    """
    spark = files.sparkSession
    rows, rarity, other = template_weights()
    templates = F.broadcast(spark.createDataFrame(rows, "license string, template int, word string, weight double"))
    rarities = F.broadcast(spark.createDataFrame(list(rarity.items()), "word string, rarity double"))
    versions = F.broadcast(spark.createDataFrame([(name, version_pattern(name)) for name in TEMPLATES], "license string, version string"))
    folder = new_run_dir(spark, "license-sentences")
    _sentences(files).write.parquet(folder)  # used twice below, without the texts
    sentences = spark.read.parquet(folder)
    spdx = F.regexp_extract("sentence", SPDX, 1)
    identified = sentences.where(spdx != "").select("file_id", F.struct(F.lit(-2.0).alias("distance"), spdx.alias("license")).alias("best"))

    bare = F.transform(F.split(F.lower("sentence"), _WORD), lambda w: F.regexp_replace(w, _EDGES, ""))
    words = sentences.where(spdx == "").select("sentence").distinct().select("sentence", F.explode(bare).alias("word")).where("word != ''")
    words = words.groupBy("sentence", "word").count().join(rarities, "word", "left")
    words = words.select("sentence", "word", (F.col("count") * F.coalesce("rarity", F.lit(other))).alias("value"))
    norms = words.groupBy("sentence").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))
    products = words.join(templates, "word").groupBy("sentence", "license", "template").agg(F.sum(F.col("value") * F.col("weight")).alias("product"))
    likeness = products.join(norms, "sentence").select("sentence", "license", F.round(F.col("product") / F.col("norm"), 6).alias("similarity"))
    likely = likeness.where(F.col("similarity") >= least).join(versions, "license").where(F.expr("sentence rlike version"))
    best = likely.groupBy("sentence").agg(F.min(F.struct((-F.col("similarity")).alias("distance"), "license")).alias("best"))

    found = sentences.join(best, "sentence").select("file_id", "best").unionByName(identified)
    found = found.groupBy("file_id").agg(F.min("best").alias("best"), F.collect_set("best.license").alias("all"))  # at most all templates' names
    license = F.col("best.license")
    for longer, shorter in EXTENDS.items():
        license = F.when((F.col("best.distance") >= -1) & (license == shorter) & F.array_contains("all", longer), longer).otherwise(license)
    return found.select("file_id", license.alias("license"), F.least(-F.col("best.distance"), F.lit(1.0)).alias("similarity"))


def file_licenses(files: DataFrame) -> DataFrame:
    """Per file (file_id, path, text): its licence, and where that comes from.

    file_id; license, NULL if none applies; similarity of the file's own
    statement, NULL if it has none; inherited_from, the directory whose licence
    file counts instead. A NULL path lies in no directory. file_id is expected
    to be unique; rows that repeat one share their statements.
    """
    stated = stated_licenses(files.select("file_id", "text"))
    name = F.regexp_extract("path", r"[^/]*$", 0)
    placed = files.select("file_id", F.regexp_replace("path", r"/?[^/]*$", "").alias("directory"), name.rlike(LICENSE_FILE).alias("governs"))
    folder = new_run_dir(files.sparkSession, "licenses")
    placed.join(stated, "file_id", "left").write.parquet(folder)  # used three times below, without the texts
    known = files.sparkSession.read.parquet(folder)
    governing = known.where("governs and license is not null").groupBy("directory").agg(
        F.min(F.struct((-F.col("similarity")).alias("distance"), "license")).alias("best")
    ).select(F.col("directory").alias("above"), F.col("best.license").alias("inherited"))

    # Each directory looks upwards once, however many files it holds.
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    directories = known.where("license is null and directory is not null").select("directory").distinct()
    nearest = (
        directories.select("directory", F.explode(F.array_distinct(above)).alias("above"))
        .join(governing, "above")
        .groupBy("directory")
        .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "inherited")).alias("nearest"))
    )
    return known.join(nearest, "directory", "left").select(
        "file_id",
        F.coalesce("license", "nearest.inherited").alias("license"),
        "similarity",
        F.when(F.col("license").isNull(), F.col("nearest.above")).alias("inherited_from"),
    )
