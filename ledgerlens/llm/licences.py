"""Licence scans: whole texts, passages, paragraphs and lines looked up by the digest of their canonical form."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, "
    "TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL '
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN "
    "ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
    "THIS SOFTWARE."
)

#: Where the terms of a longer licence begin after its title, and where they end before its appendix.
_BEGIN = r"(?m)^ *(?:Everyone is permitted to copy|TERMS AND CONDITIONS FOR USE|1\. Definitions|Redistribution and use)"
_END = r"(?mi)^ *(?:END OF TERMS AND CONDITIONS|EXHIBIT A -.*)$"

#: Notices that the appendices of longer licences ask for: the licence meant, the text that has it, its first and last words.
_NOTICES = [
    ("Apache-2.0", "Apache-2.0", "Licensed under the Apache License", "limitations under the License."),
    ("GPL-2.0-or-later", "GPL-2.0-only", "This program is free software", "for more details."),
    ("GPL-3.0-or-later", "GPL-3.0-only", "This program is free software", "for more details."),
    ("LGPL-2.0-or-later", "LGPL-2.0-only", "This library is free software", "for more details."),
    ("LGPL-2.1-or-later", "LGPL-2.1-only", "This library is free software", "for more details."),
    ("MPL-2.0", "MPL-2.0", "This Source Code Form is subject to", "MPL/2.0/."),
]


def _longer_licences() -> list[tuple[str, str]]:
    """The terms of the licences in ``licence_texts``, their notices, and the usual forms of the BSD licences."""
    texts = {x.stem: x.read_text() for x in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}
    terms = {k: re.split(_END, x[re.search(_BEGIN, x).start() :])[0] for k, x in texts.items()}
    bsd = terms.pop("BSD-3-Clause")
    forms = [bsd]
    for one in ("HOLDER", "OWNER"):
        form = bsd.replace("the University", "the copyright holder").replace("REGENTS AND", "COPYRIGHT HOLDERS AND")
        forms.append(form.replace("REGENTS OR", f"COPYRIGHT {one} OR"))
    forms = [("BSD-3-Clause", x) for x in forms] + [("BSD-2-Clause", re.sub(r"(?s)\n3\. .*?permission\.", "", x)) for x in forms]
    forms += [(name, re.sub(r"(?m)^\d\. ", "* ", x)) for name, x in forms]
    notices = [(name, re.search(f"(?s){re.escape(a)}.*?{re.escape(b)}", texts[of])[0]) for name, of, a, b in _NOTICES]
    return [*terms.items(), *forms, *notices]


#: Full texts and usual notices of common licences, by SPDX identifier.
KNOWN_LICENCES = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:\n\nThe above copyright notice "
        "and this permission notice shall be included in all copies or substantial portions of the Software.\n\n" + _WARRANTY,
    ),
    ("ISC", f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n\n{_ISC_WARRANTY}"),
    ("0BSD", f"{_ISC_GRANT}.\n\n{_ISC_WARRANTY}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *_longer_licences(),
]

#: Spellings that mean the same in a licence, each with the one that stands for both.
EQUIVALENT_SPELLINGS = [
    ("licence", "license"),
    ("sub-license", "sublicense"),
    ("sub license", "sublicense"),
    ("non-commercial", "noncommercial"),
    ("non-infringement", "noninfringement"),
    ("merchantibility", "merchantability"),
    ("organisation", "organization"),
    ("favour", "favor"),
    ("whilst", "while"),
    ("https:", "http:"),
]

#: What is compared as an entire text, the widest first.
SCOPES = ("document", "passage", "paragraph", "line", "sentence")
#: Known texts of so many characters are also found as a passage of any number of lines and paragraphs.
PASSAGE = 200
#: A passage is looked up where a line begins with as many words of a known text.
FIRST_WORDS = 4

#: Stands where a sentence begins within a line.
_SENTENCE = "\ue000"
#: A copyright line up to its end or to what it says about rights; lines of a licence that speak of copyright are none.
_COPYRIGHT_LINE = (
    r"(?m)^[\s*#/;-]*(?:copyright[\s:]*(?:\(c\)|©|\d{4}|[<\[{])|\(c\)\s*(?:copyright|\d{4})|©)(?:(?!all rights reserved|(?:released|licensed) under).)*"
)


def canonical(text: Column | str) -> Column:
    """Lower case, one spelling, no copyright lines and no punctuation; line breaks and begins of sentences stay."""
    out = F.regexp_replace(F.lower(text), r"(?<=[.!?;:])[ \t]+", f" {_SENTENCE}")
    out = F.regexp_replace(out, _COPYRIGHT_LINE, "")
    for spelling, standard in EQUIVALENT_SPELLINGS:
        out = F.replace(out, F.lit(spelling), F.lit(standard))
    return F.regexp_replace(out, rf"[^\p{{L}}\p{{N}}\n{_SENTENCE}]+", " ")


def _in_lines(marked: Column) -> Column:
    return F.translate(marked, _SENTENCE, " ")


def _one_line(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def _digests(part: Column) -> Column:
    return F.transform(part, lambda x: F.sha2(_one_line(x), 256))


def _heads(known: list[str]) -> str:
    """A pattern for the first words of all known texts."""
    return "|".join(sorted({" ".join(x.split(" ")[:FIRST_WORDS]).replace(" ", r"\s+") for x in known}))


def _passages(text: Column, known: list[str]) -> Column:
    """Digests of what follows each line that begins like a known text, cut to the length of every such text."""
    known = [x for x in known if len(x) >= PASSAGE]
    nothing = F.array().cast("array<string>")
    if not known:
        return nothing
    begin = rf"(?m)^ *(?=(?:{_heads(known)})\b)"
    lengths = sorted({len(x) for x in known})
    # No more than the longest text is ever put together. Each part begins with some words, so so many parts hold it.
    longest = lengths[-1] + 1
    most = longest // min(len(" ".join(x.split(" ")[:FIRST_WORDS])) for x in known) + 2

    def cut(rest: Column) -> Column:
        whole = F.filter(F.array(*map(F.lit, lengths)), lambda n: (F.length(rest) >= n) & F.substring(rest, n + 1, F.lit(1)).isin("", " "))
        return F.transform(whole, lambda n: F.sha2(F.substring(rest, F.lit(1), n), 256))

    def found(parts: Column) -> Column:
        rest = lambda i: F.substring(F.array_join(F.slice(parts, i + 1, most), " "), 1, longest)
        return F.flatten(F.transform(parts, lambda _, i: F.flatten(F.transform(F.array(rest(i)), cut))))

    parts = F.transform(F.split(text, begin), lambda x: F.substring(_one_line(x), 1, longest))
    return F.when(text.rlike(begin), F.flatten(F.transform(F.array(F.filter(parts, lambda x: x != "")), found))).otherwise(nothing)


def _sentences(text: Column, known: list[str]) -> Column:
    """Digests of the sentences that begin like a short known text. They may go on over lines, or begin with one."""
    known = [x for x in known if len(x) < PASSAGE]
    nothing = F.array().cast("array<string>")
    if not known:
        return nothing
    begin = rf"(?:{_heads(known)})\b"
    parts = F.concat(F.split(text, rf"{_SENTENCE}|\n\s*\n"), F.split(text, rf"{_SENTENCE}|\n"))
    return F.when(text.rlike(begin), _digests(F.filter(parts, lambda x: x.rlike(rf"^\s*{begin}")))).otherwise(nothing)


def _at_level(digests: str, level: int) -> Column:
    return F.transform(F.array_distinct(digests), lambda x: F.struct(x.alias("digest"), F.lit(level).alias("level")))


def scan_licences(
    docs: DataFrame, known: Iterable[tuple[str, str]] = tuple(KNOWN_LICENCES), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find documents that are, or contain, the entire text of a known licence or notice.

    ``known`` lists (licence, text). Returns ``id_col``, ``licence`` and
    ``scope`` (``document``, ``passage``, ``paragraph``, ``line`` or ``sentence``, the widest that
    matches), one row for each document row and licence. A passage begins with a line and may
    have any number of lines and paragraphs; notices under ``PASSAGE`` characters
    must be a whole paragraph, line or sentence. Texts without a licence,
    NULL and empty ones give no row. The catalogue is small, so Spark may send it
    to all tasks; texts are not shuffled.
    """
    spark = docs.sparkSession
    texts = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text")) for name, text in known])
    listed = spark.range(1).select(F.inline(texts)).select("licence", _one_line(_in_lines(canonical("text"))).alias("text")).distinct().collect()
    digests = [F.struct(F.lit(r["licence"]).alias("licence"), F.lit(hashlib.sha256(r["text"].encode()).hexdigest()).alias("digest")) for r in listed]
    catalogue = spark.range(1).select(F.inline(F.array(*digests)))

    units = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), canonical(text_col).alias("marked"))
    units = units.select("id", "row", "marked", _in_lines(F.col("marked")).alias("text"))
    units = units.select(
        "id",
        "row",
        _digests(F.array("text")).alias("document"),
        _passages(F.col("text"), [r["text"] for r in listed]).alias("passage"),
        _digests(F.split("text", r"\n\s*\n")).alias("paragraph"),
        _digests(F.split("text", "\n")).alias("line"),
        _sentences(F.col("marked"), [r["text"] for r in listed]).alias("sentence"),
    )
    scopes = [_at_level(scope, level) for level, scope in enumerate(SCOPES)]
    units = units.select("id", "row", F.inline(F.concat(*scopes)))
    found = units.join(catalogue, "digest").groupBy("id", "row", "licence").agg(F.min("level").alias("level"))
    scope = F.element_at(F.array(*map(F.lit, SCOPES)), F.col("level") + 1)
    return found.select(F.col("id").alias(id_col), "licence", scope.alias("scope"))
