"""Licence texts and notices, by digest of their canonical form.

A text is brought into a canonical form -- lower case, no copyright lines, one
spelling of words that licences write in several ways, no punctuation -- and
its SHA-256 looked up among those of known licences by a hash join. The whole
document is looked up, and each of its lines, since a notice such as
``Released under the MIT License.`` usually stands alone on a line.

Short texts are listed here. Of long ones ``license_digests.csv`` has the
digests, with and without the appendix on how to apply the licence.
"""

from __future__ import annotations

import csv
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.llm.support import stored

COPYRIGHT_LINE = r"(?m)^[^\n]*(?:copyright (?:\(c\)|©|[0-9]{4}|<)|\(c\) [0-9]{4}|© ?[0-9]{4}|all rights reserved)[^\n]*$"
# Spellings that licences use for the same word.
SAME_WORDS = (("licence", "license"), ("sub-license", "sublicense"), ("non-commercial", "noncommercial"), ("merchantibility", "merchantability"), ("copyright holder", "copyright owner"), ("&", " and "))

# Short notices by which works name their licence.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\");",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License, version 3."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
}
_AS_IS = "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
# Full licence texts, without their copyright lines.
TEXTS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.\n\n" + _AS_IS,
    "0BSD": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n\n" + _AS_IS,
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.\n\nPermission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:\n\n1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.\n2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.\n3. This notice may not be removed or altered from any source distribution.",
}
# Titles that often stand above a full text.
TITLES = {"MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"], "ISC": ["ISC License"], "0BSD": ["BSD Zero Clause License"], "Zlib": ["zlib License"]}


def canonical_text(text: Column) -> Column:
    """The form in which texts that differ only in case, punctuation, copyright lines or spelling agree."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    for written, meant in SAME_WORDS:
        text = F.replace(text, F.lit(written), F.lit(meant))
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def text_digest(text: Column) -> Column:
    """SHA-256 of the canonical form."""
    return F.sha2(canonical_text(text), 256)


def known_licenses(spark) -> DataFrame:
    """(license, digest) of the built-in notices, SPDX tags and full texts, with and without title."""
    with files(__package__).joinpath("license_digests.csv").open(encoding="utf-8") as file:
        long_texts = [(r["license"], r["digest"]) for r in csv.DictReader(file)]
    rows = [(name, text) for name, notices in NOTICES.items() for text in notices]
    rows += [(name, f"{title}\n\n{text}") for name, text in TEXTS.items() for title in ["", *TITLES[name]]]
    rows += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({*NOTICES, *TEXTS, *(name for name, _ in long_texts)})]
    short = spark.createDataFrame(rows, "license string, text string").select("license", text_digest(F.col("text")).alias("digest"))
    return short.unionByName(spark.createDataFrame(long_texts, "license string, digest string"))


def find_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, canonical_sha256, license, notices) for every document.

    ``license`` is that of the whole text, ``notices`` the sorted distinct
    licences of its lines; NULL and an empty array when none is known.
    ``known`` has (license, digest), a catalogue that fits in memory, with
    digests by ``text_digest``. NULL and
    empty texts carry no licence. Repeated rows and NULL ids are kept; other
    columns are not read.
    """
    catalogue = known.filter(F.col("digest") != F.sha2(F.lit(""), 256)).groupBy("digest").agg(F.min("license").alias("license"))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    text_key = F.sha2("text", 256).alias("text_key")
    lines = rows.select(text_key, F.explode(F.split("text", "\n")).alias("line"))
    noted = lines.select("text_key", text_digest(F.col("line")).alias("digest")).join(F.broadcast(catalogue), "digest")
    notices = stored(noted.groupBy("text_key").agg(F.sort_array(F.collect_set("license")).alias("notices")), "license-notices")
    whole = rows.select("doc_id", text_key, text_digest(F.col("text")).alias("digest")).join(F.broadcast(catalogue), "digest", "left")
    return whole.join(notices, "text_key", "left").select(
        "doc_id", F.col("digest").alias("canonical_sha256"), "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )
