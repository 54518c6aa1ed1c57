"""Finding texts that are, as a whole, a known licence or licence notice.

Texts are put into a canonical form (case, punctuation, copyright lines and
equivalent spellings do not matter), and the digest of that form is joined to the
digests of the known licences. A document, each of its paragraphs and each of its
lines counts as a text of its own, so a notice inside a longer document is found too.
A licence of several paragraphs is looked for wherever its first words stand: as many
characters as the licence has are digested from there, however the lines are broken.
"""

from __future__ import annotations

from functools import reduce
from importlib.resources import files
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Licence names as notices write them.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL version 2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL version 3", "GPL-3.0"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL-2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL-3.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
}

#: Creative Commons licences: every combination of conditions, with its short and long name.
CONDITIONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _version in ("2.0", "3.0", "4.0"):
    for _short, _long in CONDITIONS.items():
        NAMES[f"CC-{_short}-{_version}"] = [
            f"CC {_short} {_version}", f"Creative Commons {_long} {_version} International License",
            f"Creative Commons {_long} {_version}"]

#: How a notice begins; the name follows.
OPENINGS = [
    "Licensed under", "Released under", "Distributed under", "Available under", "This work is licensed under",
    "This file is licensed under", "This project is licensed under", "This software is licensed under",
    "This software is released under", "This work is released under", "License:", "SPDX-License-Identifier:",
]

_PERMISSION_NOTICE = """
The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""

_BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR
ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON
ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

#: Whole licence texts. Copyright lines are left out, as the canonical form drops them.
TEXTS = {
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
""" + _PERMISSION_NOTICE + """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
""",
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER,
}

#: Longer licences are kept as files, named by licence.
for _file in sorted((files("brandpulse.llm") / "license_texts").iterdir(), key=lambda file: file.name):
    if _file.name.endswith(".txt"):
        TEXTS[_file.name.removesuffix(".txt")] = _file.read_text(encoding="utf-8")

#: Where a licence's terms end; what follows tells how to apply it, and copies often leave it out.
ENDS = ["END OF TERMS AND CONDITIONS"]

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

#: The notices that licences ask to put at the head of a file.
HEADERS = {"Apache-2.0": [_APACHE_HEADER], "MPL-2.0": [_MPL_HEADER]}

#: Licences of the GNU project: name and version.
_GNU = {
    "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3"),
}
for _id, (_kind, _version) in _GNU.items():
    HEADERS[_id] = [
        f"""
This {work} is free software: you can redistribute it and/or modify it under the terms of the
GNU {_kind} Public License as published by the Free Software Foundation, {which}.

This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {_kind} Public License
for more details.

You should have received a copy of the GNU {_kind} Public License along with this {work}. {where}
"""
        for work in ("program", "library", "software", "file")
        for which in (f"either version {_version} of the License, or (at your option) any later version",
                      f"version {_version} of the License", f"version {_version}")
        for where in ("If not, see <https://www.gnu.org/licenses/>.",
                      "if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.")]


def wordings(name: str) -> list[str]:
    """A licence's whole text with and without its name and closing advice, its headers, their first paragraphs, and SPDX lines."""
    texts = [TEXTS[name]] if name in TEXTS else []
    for end in ENDS:
        texts += [text[:text.index(end) + size] for text in texts[:1] if end in text for size in (0, len(end))]
    texts += [f"{title}\n{text}" for text in texts for title in [*NAMES[name], f"{NAMES[name][0]} ({name})"]]
    for header in HEADERS.get(name, []):
        texts += [header, header.strip().split("\n\n")[0]]
    return texts + [f"SPDX-License-Identifier: {name}{suffix}" for suffix in ("", "-only", "-or-later")]


#: Spellings that mean the same, applied in this order to lower-case text without punctuation.
EQUIVALENT = [
    ("licence", "license"), ("sub license", "sublicense"), ("non commercial", "noncommercial"),
    ("non infringement", "noninfringement"), ("share alike", "sharealike"), ("no derivatives", "noderivatives"),
    ("copyright owner", "copyright holder"), (" the ", " "), (" version ", " "), (" v ", " "),
    (" https ", " http "),
]


#: What follows the word "copyright" where a line of a licence begins with it by chance; a holder's name follows otherwise.
TERMS = [
    "also", "and", "are", "disclaimer", "doctrines", "holder", "holders", "if", "including", "interest", "law", "laws", "license",
    "licence", "like", "line", "more", "notice", "notices", "on", "or", "owner", "owners", "ownership", "patent", "permission",
    "statement", "the software", "then", "those", "treaty",
]
COPYRIGHT_LINE = (r"(?m)^[^\w\n]*(copyright[^\w\n]++(?!(" + "|".join(TERMS) + r")\b)|copyright\d|©|\(c\)\s*\d{4}"
                  r"|all rights reserved[^\w\n]*$).*$")


def plain(text: Column) -> Column:
    """Lower-case words with single spaces; line breaks stay and copyright lines are blank."""
    text = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, ""), r"[^\p{L}\p{N}\n]+", " ")
    return F.replace(F.replace(text, F.lit(" \n"), F.lit("\n")), F.lit("\n "), F.lit("\n"))


def canonical(part: Column) -> Column:
    """One plain text on one line, with equivalent spellings alike."""
    part = F.concat(F.lit(" "), F.regexp_replace(part, "\n+", " "), F.lit(" "))
    for spelling, same in EQUIVALENT:
        part = F.replace(part, F.lit(spelling), F.lit(same))
    return F.trim(F.regexp_replace(part, "  +", " "))


def known_licenses(spark: SparkSession, extra: dict[str, list[str]] | None = None) -> DataFrame:
    """``license_id``, ``digest`` and ``length`` of each known text's canonical form.

    The table is as large as the lists above, about a thousand rows. ``extra`` adds
    texts by licence."""
    rows = [(name, text) for name in NAMES for text in wordings(name)]
    rows += [(name, f"{opening} {the}{written}") for name, all_written in NAMES.items() for written in all_written
             for opening in OPENINGS for the in ("", "the ")]
    rows += [(name, text) for name, texts in (extra or {}).items() for text in texts]
    known = spark.createDataFrame(rows, "license_id string, text string")
    form = canonical(plain(F.col("text")))
    return known.select("license_id", F.sha2(form, 256).alias("digest"), F.length(form).alias("length")).distinct()


#: Words by which the beginning of a licence is recognised.
FIRST_WORDS = 5


def known_passages(spark: SparkSession) -> DataFrame:
    """``license_id``, ``digest``, ``length`` and first words (``opening``) of the texts with several paragraphs, without titles."""
    rows = []
    for name in NAMES:
        texts = [TEXTS[name]] if name in TEXTS else []
        texts += [text[:text.index(end)] for text in texts for end in ENDS if end in text]
        rows += [(name, text) for text in texts + HEADERS.get(name, []) if "\n\n" in text.strip()]
    form = canonical(plain(F.col("text")))
    return spark.createDataFrame(rows, "license_id string, text string").select(
        "license_id", F.sha2(form, 256).alias("digest"), F.length(form).alias("length"),
        F.substring_index(form, " ", FIRST_WORDS).alias("opening")).distinct()


def telling_words(openings: list[str]) -> list[str]:
    """The longest word of each opening that every spelling has, so that texts without any need no closer look."""
    changed = {word for _, same in EQUIVALENT for word in same.split()}
    return sorted({max((word for word in opening.split() if not any(part in word for part in changed)), key=len) for opening in openings})


def _passages(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences that fill neither a whole document nor a paragraph of it."""
    licenses = known_passages(docs.sparkSession)
    openings = sorted(row.opening for row in licenses.select("opening").distinct().collect())
    lower = F.lower("text")
    text = docs.where(reduce(or_, [lower.contains(word) for word in telling_words(openings)])).select("id", plain(F.col("text")).alias("text"))
    longest = licenses.agg(F.max("length")).first()[0]
    digests = [row.digest for row in known.select("digest").distinct().collect()]
    # The look-ahead lets passages overlap, as some licences quote their own notice.
    tail = F.lit(rf"(?<![^ ])(?=((?:{'|'.join(openings)}) .{{0,{longest}}}))")
    paragraphs = F.transform(F.split("text", "\n\n+"), lambda part: F.sha2(canonical(part), 256))
    return (text.withColumn("whole", canonical(F.col("text")))
            .withColumn("tails", F.regexp_extract_all("whole", tail, F.lit(1)))
            .where((F.size("tails") > 0) & ~F.sha2("whole", 256).isin(digests))
            .select("id", F.filter(paragraphs, lambda digest: digest.isin(digests)).alias("found"), F.posexplode("tails").alias("position", "tail"))
            .withColumn("opening", F.substring_index("tail", " ", FIRST_WORDS))
            .join(F.broadcast(licenses), "opening")
            .where((F.sha2(F.substring("tail", F.lit(1), F.col("length")), 256) == F.col("digest"))
                   & F.substring("tail", F.col("length") + 1, F.lit(1)).isin("", " ") & ~F.array_contains("found", F.col("digest")))
            .select("id", "license_id", F.lit("passage").alias("scope"), "position"))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  extra: dict[str, list[str]] | None = None) -> DataFrame:
    """One row for each text that is a known licence: the document's id, ``license_id``,
    ``scope`` (``document``, ``paragraph``, ``line`` or ``passage``) and ``position``, the number of
    that paragraph or line from 0; for a passage, which runs over several paragraphs or ends inside one, its
    number among the places where the document reads like the beginning of a licence.

    A single-line paragraph counts as a line, and a single-line document as a
    document only. Null and empty texts match nothing; repeated rows match each time.
    """
    known = known_licenses(docs.sparkSession, extra)
    # No text can match whose canonical length no licence has, which spares most digests.
    lengths = [row.length for row in known.select("length").distinct().collect()]
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    text = docs.select("id", plain(F.col("text")).alias("text"))

    several = r"[^\n]\n+[^\n]"
    unit = F.explode(F.array(F.lit("document"), F.lit("paragraph"), F.lit("line"))).alias("scope")
    parts = (F.when(F.col("scope") == "document", F.array("text"))
             .when(~F.col("text").rlike(several), F.array().cast("array<string>"))
             .when(F.col("scope") == "line", F.split("text", "\n"))
             .otherwise(F.split("text", "\n\n+")))
    found = (text.select("id", "text", unit)
             .select("id", "scope", F.posexplode(parts).alias("position", "part"))
             .where((F.col("scope") != "paragraph") | F.col("part").rlike(several))
             .withColumn("part", canonical(F.col("part")))
             .where(F.length("part").isin(lengths))
             .withColumn("digest", F.sha2("part", 256)))
    found = found.join(F.broadcast(known.drop("length")), "digest").select("id", "license_id", "scope", "position")
    return found.unionByName(_passages(docs, known)).withColumnRenamed("id", id_col)
