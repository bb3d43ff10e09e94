"""Licence detection by canonical digests, in DataFrame functions only.

A text is brought into a canonical form: lower case, title and copyright lines
and list marks dropped, punctuation and white space reduced to single spaces,
equivalent spellings made one. Its SHA-256 digest is looked up among those of known licences with a hash
join. Each line is looked up as well, so that a licence notice inside other text
is found.
"""

from __future__ import annotations

from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.sources.tables import read_table

#: Spellings that mean the same in licences: each first is replaced by its second.
EQUIVALENT = {
    "licence": "license", "sub license": "sublicense", "organisation": "organization", "favour": "favor",
    "judgement": "judgment", "merchantibility": "merchantability", "non infringement": "noninfringement",
    "copyright holder": "copyright owner", "version 2 0": "version 2", "version 3 0": "version 3",
    "https ": "http ", "notice including the next paragraph shall": "notice shall",
}

#: Lines that differ between copies of one licence: who holds the copyright, and "All rights reserved".
_OWNER_LINE = (r"(?m)^[^\p{L}\p{N}\n©]*(?:(?:copyright|©|\(c\))[^\n]*(?:\b\d{4}|[\[{<](?:yyyy|year))[^\n]*"
               r"|copyright[ \t]*(?:©|\(c\))[^\n]*|all rights reserved[^\p{L}\p{N}\n]*)$")
_LIST_MARK = r"(?m)^[^\p{L}\p{N}\n]*(?:\d{1,2}|[a-z])[.)][ \t]+"
#: Lines at the start, in canonical form, that only name a licence or an owner; something must follow them.
_TITLE = (r"^\s*(?:(?:(?=[^\n]*\b(?:license|licence|mit)\b)(?: ?\b(?:the|mit|x11|expat|isc|bsd|new|revised|simplified|modified"
          r"|[23]|clause|apache|gnu|lesser|library|general|public|mozilla|license|licence|version|0)\b)+ ?"
          r"|copyright [^\n]{1,100})\n\s*)+(?=\S)")
#: Names and addresses that vary within a licence text, each with what takes their place.
_VARYING = {
    r"(neither the name of|is provided by|as is and|in no event shall) .{1,100}? "
    r"(nor the names of its contributors|as is|disclaim|be liable)s?\b": "$1 $2",
    r" (?:51 franklin st(?:reet)?|59 temple place|675 mass ave) .{0,30}?ma 0\d{4}(?: \d{4})?(?: usa)?": "",
}

_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_BSD_TWO = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""


def _whole_texts() -> list[tuple[str, str]]:
    """(SPDX name, text) of the long licences, with and without the advice on use that follows the terms."""
    found = []
    for file in sorted(files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name):
        name, text, end = file.name.removesuffix(".txt"), file.read_text("utf-8"), "END OF TERMS AND CONDITIONS"
        terms, mark, _ = text.partition(end)
        found += [(name, t) for t in dict.fromkeys([text, terms, terms + mark])]
    return found


#: (SPDX name, text) of licences and of the usual notices that name one. Texts may be extended by the caller.
KNOWN_LICENSES = [
    ("MIT", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""),
    ("ISC", """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""),
    ("BSD-2-Clause", _BSD_TWO + _DISCLAIMER),
    ("BSD-3-Clause", _BSD_TWO + """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
""" + _DISCLAIMER),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MIT", "MIT License"), ("MIT", "The MIT License"), ("MIT", "The MIT License (MIT)"),
    ("ISC", "ISC License"), ("ISC", "The ISC License"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"),
    *_whole_texts(),
]


def canonical_lines(text: Column) -> Column:
    """The canonical form of a text, its lines kept apart; lines about the copyright's owner become empty."""
    plain = F.regexp_replace(F.lower(text), _OWNER_LINE, "")
    plain = F.regexp_replace(plain, _LIST_MARK, "")
    return F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")


def canonical_text(lines: Column) -> Column:
    """Canonical lines joined to one text in which equivalent spellings are one."""
    joined = F.trim(F.regexp_replace(lines, r"\s+", " "))
    return reduce(lambda c, pair: F.replace(c, F.lit(pair[0]), F.lit(pair[1])), EQUIVALENT.items(), joined)


def canonical_whole(lines: Column) -> Column:
    """The canonical form of a whole text: without titles, and with varying names and addresses made one."""
    text = canonical_text(F.regexp_replace(lines, _TITLE, ""))
    return reduce(lambda c, pair: F.regexp_replace(c, *pair), _VARYING.items(), text)


def scan_licenses(docs: DataFrame, known: list[tuple[str, str]] | None = None, text_col: str = "text") -> DataFrame:
    """Licences that each document is, or names in a line of its own.

    Adds text_digest (SHA-256 of the whole text's canonical form), license (the
    known licence that the whole text equals, or null) and notices (sorted names
    of licences whose notice fills a line). The text column is dropped. Null and
    empty texts, and texts without a letter or digit, have a null digest and no
    licence. `known` lists (name, text); it is broadcast and should stay below
    some thousand entries.
    """
    spark = docs.sparkSession
    new = ("text_digest", "license", "notices")
    digest = F.sha2(canonical_whole(canonical_lines(F.col("text"))), 256)
    names = (spark.createDataFrame(known or KNOWN_LICENSES, "known_license string, text string")
             .select("known_license", digest.alias("known_digest")).groupBy("known_digest")
             .agg(F.min("known_license").alias("known_license")))
    by_digest = {r["known_digest"]: r["known_license"] for r in names.collect()}
    lookup = F.create_map(*(F.lit(x) for pair in by_digest.items() for x in pair))
    rest = [c for c in docs.columns if c != text_col and c not in new]
    rows = docs.select(*(F.col(f"`{c}`") for c in rest), canonical_lines(F.col(f"`{text_col}`")).alias("_lines"))
    whole = canonical_whole(F.col("_lines"))
    # Only lines with a word that every notice has need a digest.
    lines = F.filter(F.split("_lines", "\n"), lambda x: x.contains("licen"))
    found = F.filter(F.transform(lines, lambda x: lookup[F.sha2(canonical_text(x), 256)]), lambda x: x.isNotNull())
    scanned = rows.select(*(F.col(f"`{c}`") for c in rest), F.when(whole != "", F.sha2(whole, 256)).alias("text_digest"),
                          F.coalesce(F.array_sort(F.array_distinct(found)), F.array().cast("array<string>"))
                          .alias("notices"))
    return (scanned.join(F.broadcast(names), scanned["text_digest"] == names["known_digest"], "left")
            .select(*(scanned[f"`{c}`"] for c in rest), "text_digest", F.col("known_license").alias("license"), "notices"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence that each document is or names."""
    return scan_licenses(read_table(spark, tables_dir, "documents", "doc_id", "text"))
