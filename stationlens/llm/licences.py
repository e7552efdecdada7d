"""Recognising texts that are a known licence, whatever their layout or holder.

A text is brought to a canonical form (case, punctuation, copyright lines and
equivalent spellings do not matter) and its digest is looked up among the digests
of the known licences. The whole text must be the licence.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""

# SPDX names and texts, without titles and copyright lines.
LICENCES = {
    "MIT": _GRANT,
    "ISC": f"""{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all
copies.

{_ISC_WARRANTY}""",
    "0BSD": f"{_ISC_GRANT}.\n\n{_ISC_WARRANTY}",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software.
If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution.""",
} | {f.stem: f.read_text(encoding="utf-8") for f in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}

# A form and the one that stands for it; applied to lower-case words without punctuation.
SPELLINGS = {"licence": "license", "sublicence": "sublicense", "sub license": "sublicense",
             "non infringement": "noninfringement", "acknowledgement": "acknowledgment",
             "merchantibility": "merchantability", "favour": "favor", "whilst": "while"}

_TITLE = r"(?im)\A\s*(the\s+)?[\w\- ]{0,30}\blicen[cs]e\b[\w\-. ()]{0,30}$"
# A notice names a year or a holder; lines of a licence that begin with the same words do not.
_NO_HOLDER = ("holders?|notices?|owners?|ownership|licen[cs]es?|statements?|laws?|permission|treaty|disclaimer|interest|"
              "doctrines|resulting|and|or|of|are|if|on|(?-i:the)")
_COPYRIGHT = (rf"(?im)^\W*(copyright[ \t]+(?!({_NO_HOLDER})\b)\S|copyright(\(c\)|©)|\(c\)\s*(copyright\b|\d{{4}})|©"
              r"|all rights reserved).*$")


def canonical(text: Column) -> Column:
    """Lower-case words without titles, copyright lines, punctuation and spelling variants."""
    text = F.regexp_replace(F.regexp_replace(text, _TITLE, ""), _COPYRIGHT, "")
    text = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for form, standard in SPELLINGS.items():
        text = F.replace(text, F.lit(f" {form} "), F.lit(f" {standard} "))
    return F.trim(F.regexp_replace(text, " +", " "))


def licence_matches(documents: DataFrame, licences: dict[str, str] = LICENCES) -> DataFrame:
    """(doc_id, digest, licence), one row per row; ``licence`` is null for other texts.

    Null texts have no digest; empty ones and those of punctuation only match nothing.
    """
    spark: SparkSession = documents.sparkSession
    known = spark.createDataFrame(sorted(licences.items()), "licence string, text string").select(
        "licence", F.sha2(canonical(F.col("text")), 256).alias("digest"))
    digests = documents.select("doc_id", F.sha2(canonical(F.col("text")), 256).alias("digest"))
    return digests.join(F.broadcast(known), "digest", "left").select("doc_id", "digest", "licence")
