"""Licence detection by TF-IDF cosine, with inheritance down the folder tree.

Sparse TF-IDF vectors are compared with those of known licences: the whole text
of a file, its comment blocks and its paragraphs with full licence texts and
standard headers, and every line that names a licence with short notices.  The
closest decides for the file.  A file without a licence takes that of the
nearest licence file in its folder or in a folder above, found by joining
folders with the ancestors of their paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from importlib.resources import files as package_files

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.session import new_run_dir
from jobmarket.sources.tables import write_table

# SPDX identifiers with lines that announce the licence in files.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "SPDX-License-Identifier: GPL-2.0",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "SPDX-License-Identifier: LGPL-3.0",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "BSD-3-Clause": [
        "Licensed under the 3-Clause BSD License.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
        "License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
    ],
    "CC0-1.0": [
        "To the extent possible under law, the author has dedicated all copyright to the public "
        "domain under CC0 1.0.",
    ],
}
MIN_COSINE = 0.7

_GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {kind} General Public License ")
_GNU_VERSIONS = [
    "as published by the Free Software Foundation, either version {version} of the License, or "
    "(at your option) any later version. ",
    "as published by the Free Software Foundation, version {version} of the License. ",
    "version {version} as published by the Free Software Foundation. ",
]
_GNU_WARRANTY = (
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
    "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. "
    "See the GNU {kind} General Public License for more details. ")
_GNU_ENDINGS = [
    "You should have received a copy of the GNU {kind} General Public License along with this "
    "program. If not, see <https://www.gnu.org/licenses/>.",
    "You should have received a copy of the GNU {kind} General Public License along with this "
    "program; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth "
    "Floor, Boston, MA 02110-1301 USA.",
]
_GNU_HEADERS = [_GNU_GRANT + version + rest for version in _GNU_VERSIONS
                for rest in ("", *(_GNU_WARRANTY + ending for ending in _GNU_ENDINGS))]
_GNU_LICENCES = {
    "GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.1": ("Lesser", "2.1"),
    "LGPL-3.0": ("Lesser", "3"), "AGPL-3.0": ("Affero", "3"),
}
_APACHE_GRANT = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
    "except in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0 ")
_APACHE_WARRANTY = (
    "Unless required by applicable law or agreed to in writing, software distributed under the "
    'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
    "either express or implied. See the License for the specific language governing permissions "
    "and limitations under the License.")
# Headers that licences ask to be put in every file.
HEADERS = {
    **{name: [header.format(kind=kind, version=version) for header in _GNU_HEADERS]
       for name, (kind, version) in _GNU_LICENCES.items()},
    "Apache-2.0": [_APACHE_GRANT, _APACHE_GRANT + _APACHE_WARRANTY],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/."],
}
# Licences whose full text is nearly another one's: that one, the words that
# differ, and words that it lacks.
_VARIANTS = {
    "AGPL-3.0": (
        "GPL-3.0", {"GNU GENERAL": "GNU AFFERO GENERAL", "GNU General": "GNU Affero General",
                    "GNU Affero Affero": "GNU Affero"},
        "Remote Network Interaction. If you modify the Program, your modified version must "
        "prominently offer all users interacting with it remotely through a computer network an "
        "opportunity to receive the Corresponding Source of your version."),
    "CC-BY-4.0": ("CC-BY-SA-4.0", {"-ShareAlike": "", "ShareAlike": "", "BY-SA": ""}, ""),
    "CC-BY-NC-4.0": (
        "CC-BY-SA-4.0", {"ShareAlike": "NonCommercial", "BY-SA": ""},
        "NonCommercial means not primarily intended for or directed towards commercial advantage "
        "or monetary compensation. Reproduce and Share the Licensed Material for NonCommercial "
        "purposes only; produce, reproduce, and Share Adapted Material for NonCommercial purposes "
        "only. Used other than for NonCommercial purposes."),
}

# Only lines with one of these can be licence notices; every notice has one.
_NAMES_LICENCE = r"(?i)licen[cs]e|hereby granted|public domain"
# Only texts with one of these can hold a header or a licence text, whose phrases
# may be broken over lines.
_MAY_LICENSE = r"(?i)licen[cs]e|permission|redistribution|public\s+domain"
# Comment marks at the start and end of a line.
_MARKS = re.compile(
    r"""^\s*(?:/\*+|\*+(?!/)|//+!?|\#+|--+|;+|%+|<!--|\(\*|\"{3}|'{3}|(?:rem|dnl)\b)|(?:\*+/|-->|\*\)|\"{3}|'{3})\s*$""",
    re.IGNORECASE)
# Comments that go on over lines without marks of their own.
_LONG_COMMENTS = {"/*": "*/", "<!--": "-->", "(*": "*)", '"""': '"""', "'''": "'''"}
_TERM = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
_LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)(\.[a-z]+)?$"


class NoticeIndex:
    """TF-IDF vectors of known notices, headers or licence texts."""

    def __init__(self, notices: dict[str, list[str]]):
        rows = [(name, Counter(_TERM.findall(line.lower())))
                for name, lines in notices.items() for line in lines]
        seen = Counter(term for _, terms in rows for term in terms)
        self.n = len(rows)
        self.idf = {term: math.log((1 + self.n) / (1 + k)) + 1 for term, k in seen.items()}
        self.rows = [(name, self._vector(terms)) for name, terms in rows]

    def _vector(self, terms: Counter) -> dict[str, float]:
        unseen = math.log(1 + self.n) + 1
        vector = {t: k * self.idf.get(t, unseen) for t, k in terms.items()}
        norm = math.sqrt(sum(v * v for v in vector.values())) or 1.0
        return {t: v / norm for t, v in vector.items()}

    def nearest(self, line: str) -> tuple[float, str]:
        """Cosine and name of the closest notice; the first name on a tie."""
        vector = self._vector(Counter(_TERM.findall(line.lower())))
        return max(
            ((sum(w * notice[t] for t, w in vector.items() if t in notice), name)
             for name, notice in self.rows), key=lambda found: found[0])


@cache
def license_texts() -> dict[str, list[str]]:
    """Full texts and standard headers of known licences."""
    folder = package_files("jobmarket.llm") / "license_texts"
    texts = {path.name.removesuffix(".txt"): path.read_text("utf-8") for path in folder.iterdir()}
    for name, (base, words, more) in _VARIANTS.items():
        text = texts[base]
        for old, new in words.items():
            text = text.replace(old, new)
        texts[name] = f"{text}\n{more}"
    return {name: [*([texts[name]] if name in texts else []), *HEADERS.get(name, [])]
            for name in sorted(texts.keys() | HEADERS.keys())}


def text_blocks(text: str) -> set[str]:
    """The whole text, its comment blocks and its paragraphs, without comment marks."""
    whole, comments, paragraphs = [], [[]], [[]]
    closing, before = "", False
    for line in text.splitlines():
        bare = line.strip()
        plain = _MARKS.sub("", line).strip()
        opened = next((o for o in _LONG_COMMENTS if bare.startswith(o)), "") if not closing else ""
        comment = bool(closing) or _MARKS.match(line) is not None
        if opened and _LONG_COMMENTS[opened] not in bare[len(opened):]:
            closing = _LONG_COMMENTS[opened]
        elif closing and closing in bare:
            closing = ""
        if comment != before:
            comments.append([])
        if comment != before or not plain:
            paragraphs.append([])
        whole.append(plain)
        paragraphs[-1].append(plain)
        if comment:
            comments[-1].append(plain)
        before = comment
    return {"\n".join(lines).strip() for lines in (whole, *comments, *paragraphs)} - {""}


def detect_license(
    text: Column, notices: dict[str, list[str]] = NOTICES, min_cosine: float = MIN_COSINE,
) -> Column:
    """Struct (license, cosine) of the known licence that a text is closest to.

    Lines are compared with ``notices``, longer parts with full texts and headers.

    Both are NULL if no line reaches ``min_cosine``, and for a NULL text.
    """
    templates = license_texts()

    @F.arrow_udf("license string, cosine double")
    def detect(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index, full = NoticeIndex(notices), NoticeIndex(templates)
        named, licensing = re.compile(_NAMES_LICENCE), re.compile(_MAY_LICENSE)
        known: dict[str, tuple[float, str]] = {}
        for column in columns:
            likely = pc.fill_null(pc.match_substring_regex(column, _MAY_LICENSE), False)
            found: list[dict | None] = [None] * len(column)
            for i in pc.indices_nonzero(likely).to_pylist():
                text = column[i].as_py()
                best = max((full.nearest(block) for block in sorted(text_blocks(text))
                            if licensing.search(block)), key=lambda f: f[0], default=(0.0, ""))
                for line in text.splitlines():
                    if named.search(line):
                        if line not in known:
                            if len(known) > 10_000:
                                known.clear()
                            known[line] = index.nearest(line)
                        best = max(best, known[line], key=lambda f: f[0])
                if best[0] >= min_cosine:
                    found[i] = {"license": best[1], "cosine": min(best[0], 1.0)}
            yield pa.array(found, pa.struct([("license", pa.string()), ("cosine", pa.float64())]))

    return detect.asNondeterministic()(text)


def _folder(path: Column) -> Column:
    """Everything before the last slash; empty for a file at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(
    files: DataFrame, id_col: str, path_col: str = "path", text_col: str = "text",
    notices: dict[str, list[str]] = NOTICES, min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """One row per row of ``files``: its licence and where that comes from.

    ``origin`` is ``own`` for a licence in the file, ``folder`` for the nearest
    licence file (LICENSE, COPYING and the like) in its folder or above, and
    NULL without a licence.  If a folder has several licence files, the one with
    the larger cosine counts, then the first name.  A file without a path
    inherits nothing.

    Returns the id column, path, license, cosine (own licences only), origin and
    folder (of the licence file).
    """
    run_dir = new_run_dir(files.sparkSession, "licenses")
    scanned = write_table(
        files.select(
            F.col(id_col).alias("id"), F.col(path_col).alias("path"),
            detect_license(F.col(text_col), notices, min_cosine).alias("own"))
        .select("id", "path", _folder(F.col("path")).alias("folder"), "own.*"),
        f"{run_dir}/scanned.parquet")

    granted = (
        scanned.where(F.col("license").isNotNull() & F.col("path").rlike(_LICENCE_FILE))
        .groupBy("folder").agg(
            F.min(F.struct(-F.col("cosine"), F.col("license").alias("name"))).alias("best"))
        .select(F.col("folder").alias("above"), F.col("best.name").alias("inherited"))
    )
    # Folders are few beside files: each looks for its ancestors' licences once.
    parts = F.split("folder", "/")
    depths = F.sequence(F.lit(0), F.when(F.col("folder") == "", 0).otherwise(F.size(parts)))
    ancestors = scanned.where("folder is not null").select("folder").distinct().select(
        "folder", F.explode(depths).alias("depth")).withColumn(
        "above", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/"))
    inherited = ancestors.join(granted, "above").groupBy("folder").agg(
        F.max(F.struct("depth", "inherited", "above")).alias("nearest"))
    own = F.col("license").isNotNull()
    return scanned.join(inherited, "folder", "left").select(
        F.col("id").alias(id_col), "path",
        F.coalesce("license", "nearest.inherited").alias("license"), "cosine",
        F.when(own, "own").when(F.col("nearest").isNotNull(), "folder").alias("origin"),
        F.when(~own, F.col("nearest.above")).alias("folder"),
    )
