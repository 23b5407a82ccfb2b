"""Licences of source trees: notices matched to templates, and inherited down directories.

Notices, from single lines to whole files, are compared with licence texts,
standard headers and short notices by the cosine of sparse TF-IDF vectors.  A
file without a notice of its own takes the licence of the nearest directory
above it that has a licence file.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import stored
from stratum.operators.joins import sized_broadcast

# The notices that name each licence, as its authors word them.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Proprietary", "All rights reserved. Unauthorized copying of this file is strictly prohibited"),
]
RESERVED = "All rights reserved"
_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by"
    " the Free Software Foundation, either version {1} of the License, or (at your option) any later version."
)
_WARRANTY = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of"
    " MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have received a copy of the"
    " GNU {0} along with this program. If not, see https://www.gnu.org/licenses/."
)
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
    " You may obtain a copy of the License at"
)
_APACHE_REST = (
    ' http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the'
    ' License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License'
    " for the specific language governing permissions and limitations under the License."
)
_GNU = [
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
]
_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
HEADERS = [("Apache-2.0", _APACHE), ("Apache-2.0", _APACHE + _APACHE_REST), ("MPL-2.0", _MPL)]
HEADERS += [(name, text.format(title, version)) for name, title, version in _GNU for text in (_GRANT, _GRANT + _WARRANTY)]
_NON_COMMERCIAL = (
    " Attribution-NonCommercial 4.0 International. NonCommercial means not primarily intended for or directed towards commercial advantage or"
    " monetary compensation. Reproduce and Share the Licensed Material, in whole or in part, for NonCommercial purposes only; and produce,"
    " reproduce, and Share Adapted Material for NonCommercial purposes only."
)
# Every template and every notice has one of these, also across a line's end.
NOTICE = r"(?i)licen[sc]e|public\W+domain|permission\W+is\W+hereby|redistribution\W+and\W+use|all\W+rights\W+reserved"
# A notice that only points to the licence file.
POINTER = r"(?i)\b(licen[sc]e|copying)(\.\w+)?\W+file\b|\bfile\W+(called\W+|named\W+)?(licen[sc]e|copying)\b|\bsee\W+(the\W+)?(licen[sc]e|copying)\b"
LICENCE_FILE = r"(?i)^(un)?(licen[sc]e|copying|notice)([.\-_].*)?$"


def _terms(text: Column) -> Column:
    """Lower-case words and version numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.\-][\p{L}\p{N}]+)*"), 0)


def _notices(text: Column) -> Column:
    """Lines, paragraphs and comments that speak of licensing, and the whole text around them, each as its words."""
    until = lambda part: F.element_at(F.split(part, r"\*/|-->"), 1)
    parts = F.concat(
        F.split(text, r"\n"),
        F.split(text, r"\n[^\p{L}\p{N}\n]*\n"),
        F.transform(F.split(text, r"/\*|<!--|\"\"\"|'''"), until),
        F.split(text, r"\n(?![ \t]*(?://|#|;|--|%|\*))[^\n]*"),  # what is left are runs of comment lines
        F.array(text),
        F.regexp_extract_all(text, F.lit(r"(?i)all\W+rights\W+reserved"), 0),
    )
    said = F.array_distinct(F.filter(parts, lambda part: part.rlike(NOTICE)))
    words = F.array_distinct(F.transform(said, lambda part: F.array_join(_terms(part), " ")))
    return F.transform(words, lambda w: F.struct(F.unhex(F.md5(w)).alias("notice"), w.alias("words")))


def templates() -> list[tuple[str, str]]:
    """Licence names with short notices, standard headers and full texts."""
    texts = {path.stem: path.read_text(encoding="utf-8") for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}
    # these two differ from their sisters by little more than the name and the term added here
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU General Public", "GNU Affero General Public").replace("GNU GENERAL PUBLIC", "GNU AFFERO GENERAL PUBLIC")
    texts["CC-BY-NC-4.0"] = texts["CC-BY-4.0"] + _NON_COMMERCIAL
    return [*TEMPLATES, *HEADERS, *texts.items(), ("Proprietary", RESERVED)]


def file_licences(files: DataFrame, least_cosine: float = 0.7) -> DataFrame:
    """The licence of each file of ``path, text``: ``path, licence, cosine, from_path``.

    A notice is a line, paragraph or comment that speaks of licensing, or the
    whole text around it.  A file has the licence of its notice closest to a
    template, from ``least_cosine`` up; ties go to the name first in the alphabet.
    Whole licence texts count before short notices, and bare reserved rights only
    if nothing else is recognised.  A file
    without a notice, or whose notices point to a licence file, inherits from the
    nearest ancestor directory's licence file, named LICENSE, COPYING or the like,
    and ``from_path`` names that file.  Otherwise ``licence`` is null: a notice
    that no template matches may say anything.  Null texts are empty, a null path
    inherits nothing, repeated rows are kept and other columns ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    speaks = text.rlike(NOTICE)
    noted = files.select("path", F.when(speaks, _notices(text)).alias("notices"), (~speaks | text.rlike(POINTER)).alias("inherits"))
    noted = stored(noted, "notices")
    said = noted.select("path", F.inline("notices"))
    notices = said.groupBy("notice").agg(F.count("*").alias("files"), F.first("words").alias("words"))
    matched = stored(_closest_templates(stored(notices, "distinct-notices"), least_cosine), "licences")
    own = said.select("path", "notice").distinct().join(matched, "notice")
    best = F.min(F.struct("rank", (-F.col("cosine")).alias("order"), "licence", "cosine")).alias("best")
    own = stored(own.groupBy("path").agg(best).select("path", "best.licence", "best.cosine"), "own")
    directory = F.regexp_replace("path", r"/?[^/]*$", "")
    # the licence file of each directory: the closest match, then the first name
    held = own.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE)).groupBy(directory.alias("above"))
    held = held.agg(F.min(F.struct((-F.col("cosine")).alias("order"), F.col("path").alias("from_path"), "licence", "cosine")).alias("held"))
    # each directory, not each file, looks along its ancestors
    parts = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    directories = noted.where("path is not null").select(directory.alias("directory")).distinct()
    inherited = directories.select("directory", F.inline(F.filter(ancestors, lambda a: (a["depth"] == 0) | (a["above"] != "")))).join(held, "above")
    inherited = stored(inherited.groupBy("directory").agg(F.max_by("held", "depth").alias("held")), "inherited")
    found = noted.select("path", "inherits", directory.alias("directory")).join(own, "path", "left")
    # sent to all tasks up to a checked number of directories, so that a large directory's files stay spread
    found = found.join(sized_broadcast(inherited, max_rows=200_000), "directory", "left")
    mine = F.col("licence").isNotNull()
    held = F.when(F.col("inherits"), F.col("held"))
    return found.select(
        "path",
        F.coalesce("licence", held["licence"]).alias("licence"),
        F.coalesce("cosine", held["cosine"]).alias("cosine"),
        F.when(mine, F.col("path")).otherwise(held["from_path"]).alias("from_path"),
    )


def _closest_templates(notices: DataFrame, least_cosine: float) -> DataFrame:
    """The best template of each distinct notice: ``notice, rank, licence, cosine``.

    A term's weight falls with the number of files whose notices hold it,
    counted over all of them, and grows with the logarithm of its count, or else
    long prose would resemble long licences by its articles and prepositions.
    """
    spark = notices.sparkSession
    known = spark.createDataFrame([(n, name, text) for n, (name, text) in enumerate(templates())], "template int, licence string, text string")
    # licences share sentences, so a whole text tells more than a short notice
    known = known.withColumn("rank", F.when(F.col("text") == RESERVED, 2).when(F.col("text").isin([text for _, text in TEMPLATES + HEADERS]), 1).otherwise(0))
    times = (F.log(F.count("*")) + 1).alias("times")
    terms = notices.select("notice", "files", F.explode(F.split("words", " ")).alias("term")).groupBy("notice", "files", "term").agg(times)
    wanted = known.select("template", "licence", "rank", F.explode(_terms(F.col("text"))).alias("term")).groupBy("template", "licence", "rank", "term").agg(times)
    total = F.lit(1.0 + (notices.agg(F.sum("files")).first()[0] or 0))
    frequency = terms.groupBy("term").agg((F.log(total / (1 + F.sum("files"))) + 1).alias("rarity"))
    weighted = terms.join(frequency, "term").withColumn("weight", F.col("times") * F.col("rarity"))
    norms = weighted.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    wanted = wanted.join(frequency, "term", "left").withColumn("weight", F.col("times") * F.coalesce("rarity", F.log(total) + 1))
    of_template = wanted.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("of_template"))
    wanted = wanted.join(of_template, "template").select("term", "template", "licence", "rank", F.col("weight").alias("other"), "of_template")
    shared = weighted.select("notice", "term", "weight").join(F.broadcast(wanted), "term")  # the terms of the templates above
    cosines = shared.groupBy("notice", "template", "licence", "rank", "of_template").agg(F.sum(F.col("weight") * F.col("other")).alias("product"))
    cosines = cosines.join(norms, "notice").select("notice", "rank", "licence", F.round(F.col("product") / F.col("norm") / F.col("of_template"), 9).alias("cosine"))
    best = cosines.where(F.col("cosine") >= least_cosine).groupBy("notice").agg(F.min(F.struct("rank", (-F.col("cosine")).alias("order"), "licence", "cosine")).alias("best"))
    return best.select("notice", "best.rank", "best.licence", "best.cosine")
