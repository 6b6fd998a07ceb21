"""Licence scan: canonical digests of texts and lines joined to those of known licences.

Two copies of a licence rarely agree byte for byte. The canonical form drops what
may differ (case, punctuation, line breaks, copyright lines) and settles equivalent
spellings, so equal licences have equal digests.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.storage import value_table

# Spellings that mean the same in licence texts: (canonical, equivalents).
EQUIVALENT_SPELLINGS = [
    ("license", ["licence"]), ("sublicense", ["sub license", "sub licence"]),
    ("noncommercial", ["non commercial"]), ("merchantability", ["merchantibility"]),
    ("acknowledgment", ["acknowledgement"]), ("whilst", ["while"]), ("organization", ["organisation"]),
    ("copyright holder", ["copyright owner"]), ("version 2", ["version 2 0", "v2 0", "v2"]),
    ("version 3", ["version 3 0", "v3 0", "v3"]), ("and", ["&"]), ("http", ["https"]),
]

# The shortest licences in full, and the notices that refer to longer ones.
KNOWN_LICENCES = {
    "MIT": [
        "Released under the MIT License.", "Licensed under the MIT License.", "MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR
THE USE OR OTHER DEALINGS IN THE SOFTWARE."""],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF
USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.", "Apache License, Version 2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License."""],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["Released into the public domain under CC0 1.0."],
}


# Titles under which short licences are published; longer ones open with theirs.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "ISC License (ISCL)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License',
                     "Simplified BSD License", "BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "BSD License", "New BSD License",
                     'BSD 3-Clause "New" or "Revised" License', "Modified BSD License"],
}
TEXT_FOLDER = Path(__file__).with_name("licence_texts")
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
PUBLISHER_ADDRESS = r"51 Franklin Street, Fifth Floor,\s+Boston,\s+MA\s+02110-1301,?\s+USA"
OLDER_ADDRESSES = ["59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA"]


def published_forms(name: str, text: str) -> set[str]:
    """The forms in which a licence that opens with its title is usually found.

    With its title, another one or none; with or without what follows the terms;
    with an earlier address of its publisher; with each paragraph in one line; and
    short licences with points instead of numbers.
    """
    title, body = re.split(r"\n\s*\n", text, maxsplit=1)
    bodies = {body, body.partition(END_OF_TERMS)[0] + END_OF_TERMS} if END_OF_TERMS in body else {body}
    for older in OLDER_ADDRESSES:
        moved = {re.sub(PUBLISHER_ADDRESS, older, b) for b in bodies}
        bodies |= moved | {b.replace("GNU Lesser General", "GNU Library General") for b in moved if name == "GPL-2.0"}
    if name in TITLES:
        bodies |= {re.sub(r"(?m)^ *\d\. ", "* ", b) for b in bodies}
    bodies |= {re.sub(r"(?<=\S)[ \t]*\n[ \t]*(?=\S)", " ", b) for b in bodies}
    return bodies | {f"{t}\n\n{b}" for t in {title, *TITLES.get(name, [])} for b in bodies}


def known_licences() -> dict[str, list[str]]:
    """Notices and full texts of the common licences; a file is named by licence, then ``_`` and its variant."""
    found = {name: set(texts) for name, texts in KNOWN_LICENCES.items()}
    for name in ("MIT", "ISC"):
        found[name] |= published_forms(name, f"{TITLES[name][0]}\n\n{KNOWN_LICENCES[name][-1]}")
    for file in TEXT_FOLDER.glob("*.txt"):
        name = file.stem.split("_")[0]
        found.setdefault(name, set()).update(published_forms(name, file.read_text(encoding="utf-8")))
    return {name: sorted(texts) for name, texts in found.items()}


# A whole line that only names the holder of a copyright.
COPYRIGHT_LINE = r"(?im)^[^\p{L}\p{N}\n]*(copyright\b(?! notice| holder| owner)|\(c\)|©|all rights reserved).*$"


def canonical(text: Column) -> Column:
    """Lower-case words and digits in canonical spelling, each between single spaces.

    Every word has spaces of its own, so replacing a spelling can't touch part of a
    word and finds it next to itself too.
    """
    spaced = F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, "")), r"[^\p{L}\p{N}&]+", "  ")
    out = F.concat(F.lit("  "), spaced, F.lit("  "))
    for chosen, others in EQUIVALENT_SPELLINGS:
        for other in others:
            out = F.replace(out, *(F.lit(f" {x.replace(' ', '  ')} ") for x in (other, chosen)))
    return F.trim(out)


def scan_licences(docs: DataFrame, licences: Mapping[str, list[str]] | None = None) -> DataFrame:
    """Where documents hold a known licence: (doc_id, licence, line_no).

    ``line_no`` is 0 if the entire text is the licence, else the number of a line
    that is a licence notice; a text of one line gives 0 only. ``licences`` maps a
    name to its texts and defaults to the common licences. Null and empty texts match nothing; repeated rows give repeated
    results; other columns are ignored; an empty table gives no rows.
    """
    licences = known_licences() if licences is None else licences
    pairs = [(name, text) for name, texts in licences.items() for text in texts]
    known = docs.sparkSession.createDataFrame(pa.table(
        {"licence": pa.array([p[0] for p in pairs], pa.string()), "known": pa.array([p[1] for p in pairs], pa.string())}))
    # Never null, so the join needs no null check that would compute the digest again.
    digest = lambda text: F.coalesce(F.sha2(F.encode(canonical(text), "UTF-8"), 256), F.lit("")).alias("digest")
    # Digests are worked out once, so the plan of the scan doesn't carry the long texts.
    digests = value_table(docs.sparkSession, sorted(set(map(tuple, known.select(
        "licence", digest(F.col("known"))).collect()))), "licence string, digest string")
    lines = F.split("text", r"\r\n|\n|\r")
    whole = docs.select("doc_id", F.lit(0).alias("line_no"), digest(F.col("text")))
    single = (docs.where(F.col("text").contains("\n") | F.col("text").contains("\r"))
              .select("doc_id", F.posexplode(lines).alias("at", "line")).where("line != ''")
              .select("doc_id", (F.col("at") + 1).alias("line_no"), digest(F.col("line"))))
    return (whole.unionByName(single).join(F.broadcast(digests), "digest")
            .select("doc_id", "licence", "line_no"))
