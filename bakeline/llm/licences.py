"""Licences of files, from their own text or from the directories above."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bakeline.llm.shared import pinned

#: Sentences that name a licence.
STATEMENTS = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General
Public License as published by the Free Software Foundation, either version {1} of the License, or (at your option)
any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public License
for more details. You should have received a copy of the GNU {0}General Public License along with this program."""
#: Headers that licences prescribe for the files under them.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    "GPL-2.0": _GNU.format("", "2"),
    "GPL-3.0": _GNU.format("", "3"),
    "LGPL-2.1": _GNU.format("Lesser ", "2.1"),
    "LGPL-3.0": _GNU.format("Lesser ", "3"),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
}
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-][^/]*)?$"
_WORD = re.compile(r"[^\W_]+")
#: Comments that a file begins with, lines that name a copyright's holder,
#: lines without words, and ends of sentences.
_COMMENT = re.compile(r"\s*(?:#![^\n]*\n\s*)?(/\*.*?\*/|<!--.*?-->|(?:[ \t]*(?:#|//|--|;|%)[^\n]*(?:\n|$))+)", re.S)
_HOLDER = re.compile(r"^\W*(?:copyright|\(c\)|©)[^\n]*\d{4}[^\n]*$", re.M)
_GAP, _END = re.compile(r"\n(?:[\W_]*\n)+"), re.compile(r"[.;:!?]\s")


def known_texts() -> list[tuple[str, str]]:
    """Licences with their full texts, standard headers and statements."""
    full = [(path.stem, path.read_text("utf-8")) for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))]
    return full + [*HEADERS.items(), *STATEMENTS.items()]


def word_counts(files: DataFrame) -> DataFrame:
    """Number of files that hold each word: word, found."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "found"])

        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(set(_WORD.findall((text.as_py() or "").lower())))
                if len(found) > 1 << 18:
                    yield told()
                    found.clear()
        yield told()

    return files.select("text").mapInArrow(counted, "word string, found bigint").groupBy("word").agg(F.sum("found").alias("found"))


def passages(text: str, telling: set[str]) -> set[str]:
    """What may state a licence in a lower-cased text: the whole, the comment it
    begins with, their paragraphs, and lines and sentences with a telling word."""
    text = _HOLDER.sub("", text)
    header = _COMMENT.match(text)
    out = {text, *_GAP.split(text)}
    if header:
        out |= {header[1], *_GAP.split(header[1])}
    if any(w in text for w in telling):
        for part in list(out):
            out.update(x for x in (*part.splitlines(), *_END.split(part)) if any(w in x for w in telling))
    return out


def own_licences(files: DataFrame, templates: list[tuple[str, str]], least: float) -> DataFrame:
    """Best licence that a file states: adds licence and score, drops the text.

    Compares each passage with each template by the cosine of their TF-IDF word
    vectors, with the words' frequencies among all files. Python workers know
    those of template words and of words in over 1% of the files. A passage
    that could reach ``least`` if its other words were no rarer than that goes
    on with these words, and a join finds their frequencies."""
    counts = pinned(word_counts(files))
    total = files.count()
    texts = [(name, Counter(_WORD.findall(_HOLDER.sub("", text.lower())))) for name, text in templates]
    words = sorted(set().union(*(c for _, c in texts)))
    common = counts.where((F.col("found") > total / 100) | F.col("word").isin(words))
    rarity = dict.fromkeys(words, math.log(total + 1) + 1) | {r.word: math.log((total + 1) / (r.found + 1)) + 1 for r in common.collect()}
    rare = math.log((total + 1) / (total / 100 + 1)) + 1
    weights = {w: np.array([c[w] * rarity[w] for _, c in texts]) for w in words}
    norms = np.sqrt(sum(x**2 for x in weights.values()))
    weights = {w: x / norms for w, x in weights.items()}
    # A statement can't be matched without one of its heaviest words.
    telling: set[str] = set()
    for k in range(len(texts) - len(STATEMENTS), len(texts)):
        rest = 1.0
        for word in sorted(texts[k][1], key=lambda w: -weights[w][k]):
            if rest < least**2:
                break
            telling.add(word)
            rest -= weights[word][k] ** 2

    def claims(text: str) -> Iterator[dict]:
        for passage in passages(text.lower(), telling):
            dots, square, others = np.zeros(len(texts)), 0.0, []
            for w, n in Counter(_WORD.findall(passage)).items():
                if w not in rarity:
                    others.append({"word": w, "n": n})
                    continue
                square += (n * rarity[w]) ** 2
                if w in weights:
                    dots += n * rarity[w] * weights[w]
            best = int(dots.argmax())
            if dots[best] > 0 and dots[best] >= least * math.sqrt(square + sum((x["n"] * rare) ** 2 for x in others)):
                yield {"licence": texts[best][0], "dot": float(dots[best]), "square": square, "others": others}

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([list(claims(text.as_py() or "")) for text in batch.column(place)], kind)
            kept = [c for i, c in enumerate(batch.columns) if i != place]
            yield pa.RecordBatch.from_arrays([*kept, found], names=[*(n for n in batch.schema.names if n != "text"), "claims_"])

    place = files.columns.index("text")
    other = pa.list_(pa.struct([("word", pa.string()), ("n", pa.int64())]))
    kind = pa.list_(pa.struct([("licence", pa.string()), ("dot", pa.float64()), ("square", pa.float64()), ("others", other)]))
    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in files.schema if f.name != "text")
    told = files.mapInArrow(matched, f"{kinds}claims_ array<struct<licence:string,dot:double,square:double,others:array<struct<word:string,n:bigint>>>>")
    told = pinned(told.withColumn("row_", F.monotonically_increasing_id()))
    claimed = told.select("row_", F.posexplode("claims_").alias("at", "claim"))
    weight = F.col("other.n") * (F.log((F.lit(total) + 1) / (F.col("found") + 1)) + 1)
    rest = claimed.select("row_", "at", F.explode("claim.others").alias("other")).withColumn("word", F.col("other.word")).join(counts, "word")
    rest = rest.groupBy("row_", "at").agg(F.sum(weight * weight).alias("rest"))
    score = F.col("claim.dot") / F.sqrt(F.col("claim.square") + F.coalesce("rest", F.lit(0.0)))
    scored = claimed.join(rest, ["row_", "at"], "left").select("row_", score.alias("score"), "claim.licence").where(F.col("score") >= least)
    best = scored.groupBy("row_").agg(F.max(F.struct("score", "licence")).alias("best"))
    return told.join(best, "row_", "left").select(*[c for c in files.columns if c != "text"], "best.licence", "best.score")


def licences(files: DataFrame, least: float = 0.8) -> DataFrame:
    """Licence of every file (path, text): adds licence, score, inherited_from.

    A file without a statement of its own takes that of the nearest directory
    above it with a licence file; of several there, the best match counts,
    then the first name. Paths are split at slashes. Files without any licence
    have nulls, as have null texts and paths outside licensed directories.
    Repeated rows get equal answers. Columns of these three names in the input
    are replaced."""
    files = files.drop("licence", "score", "inherited_from")
    own = pinned(own_licences(files, known_texts(), least))
    name = F.regexp_extract("path", "[^/]*$", 0)
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    given = own.where(name.rlike(LICENCE_FILE) & F.col("licence").isNotNull()).groupBy(folder.alias("folder"))
    given = given.agg(F.min(F.struct((-F.col("score")).alias("order"), "licence")).alias("given")).select("folder", F.col("given.licence").alias("given"))
    parts = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    open_folders = own.where("licence is null and path is not null").select(folder.alias("own_folder"), above.alias("above")).distinct()
    nearest = (
        open_folders.select("own_folder", F.explode("above").alias("folder")).join(given, "folder")
        .groupBy("own_folder").agg(F.max(F.struct(F.length("folder").alias("depth"), "folder", "given")).alias("nearest"))
    )
    joined = own.withColumn("own_folder", F.when(F.isnull("licence"), folder)).join(nearest, "own_folder", "left")
    return joined.select(
        *[c for c in files.columns if c != "text"], F.coalesce("licence", "nearest.given").alias("licence"), "score",
        F.col("nearest.folder").alias("inherited_from"),
    )
