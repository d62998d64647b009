"""Licence scan: which licences a text is under or quotes.

Texts and licence templates are reduced to lower-case words and compared by the Dice
coefficient of their sets of word pairs. A template whose size rules out a sufficient
coefficient is not compared. Compared are single lines, paragraphs of lines that consist of
licence wording (licence texts are usually wrapped), sequences of such paragraphs with
nothing but blank lines between them, and the whole text.

The templates are a fixed list that travels inside the expression; nothing is shuffled.
Null and empty texts hold no licence. Of equal scores the first identifier wins.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

THRESHOLD = 0.8
WORDING = 0.5            # share of a line's word pairs that occur in some template
UNIT = "struct<first:int,last:int,pairs:array<bigint>>"
FOUND = "struct<name:string,score:double,first_line:int,last_line:int>"

#: SPDX identifiers and the names under which notices refer to them.
NAMES = {
    "Apache-2.0": "the Apache License, Version 2.0",
    "MIT": "the MIT License",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "ISC": "the ISC License",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "LGPL-2.1": "the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "CC0-1.0": "CC0 1.0",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
}
NOTICES = ("Licensed under {}.", "Released under {}.", "This work is licensed under {}.")

#: Licence texts and standard headers, without their copyright lines.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
        NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
        EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
        ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
        OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
        SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
        INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
        IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
        PERFORMANCE OF THIS SOFTWARE.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "CC0-1.0": """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights
        to this software to the public domain worldwide. This software is distributed without any warranty. You should have
        received a copy of the CC0 Public Domain Dedication along with this software. If not, see
        <http://creativecommons.org/publicdomain/zero/1.0/>.""",
}

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. """
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
    derived from this software without specific prior written permission. """
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
    IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
    PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
    TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""
TEXTS |= {"BSD-2-Clause": BSD_CONDITIONS + BSD_DISCLAIMER, "BSD-3-Clause": BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER}

#: The header of the GNU licences; notices of every version name either place to get a copy.
GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by
    the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This {work} is
    distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""
GNU_COPY = " You should have received a copy of the GNU {name} along with this {work}. If not, {copy}"
COPIES = ("see <https://www.gnu.org/licenses/>.",
          "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.")
GNU = {
    "GPL-2.0": ("program", "General Public License", "2"),
    "GPL-3.0": ("program", "General Public License", "3"),
    "LGPL-2.1": ("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0": ("program", "Lesser General Public License", "3"),
    "AGPL-3.0": ("program", "Affero General Public License", "3"),
}

CREATIVE_COMMONS = "This work is licensed under the Creative Commons {} 4.0 International License."
CREATIVE_COMMONS_COPY = """ To view a copy of this license, visit http://creativecommons.org/licenses/{}/4.0/ or send a letter to
    Creative Commons, PO Box 1866, Mountain View, CA 94042, USA."""
ATTRIBUTIONS = {"by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nc": "Attribution-NonCommercial",
                "by-nd": "Attribution-NoDerivatives", "by-nc-sa": "Attribution-NonCommercial-ShareAlike"}


def templates() -> list[tuple[str, str]]:
    """Identifiers with the notices, tags, headers and texts that stand for them."""
    known = [(name, notice.format(title)) for name, title in NAMES.items() for notice in NOTICES]
    known += [(name, f"SPDX-License-Identifier: {name}{ending}") for name in NAMES
              for ending in (("", "-only", "-or-later") if name in GNU else ("",))]
    known += TEXTS.items()
    for name, (work, title, version) in GNU.items():
        header = GNU_HEADER.format(work=work, name=title, version=version)
        known += [(name, header), *((name, header + GNU_COPY.format(work=work, name=title, copy=copy)) for copy in COPIES)]
    for code, title in ATTRIBUTIONS.items():
        notice = CREATIVE_COMMONS.format(title)
        known += [(f"CC-{code.upper()}-4.0", notice), (f"CC-{code.upper()}-4.0", notice + CREATIVE_COMMONS_COPY.format(code))]
    return known


def word_pairs(text: Column) -> Column:
    """Distinct hashes of neighbouring lower-case words."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    pairs = F.transform(F.array(words), lambda w: F.when(F.size(w) > 1, F.zip_with(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(1))), F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(1))), lambda a, b: F.xxhash64(a, b))))[0]
    return F.array_distinct(F.coalesce(pairs, F.array().cast("array<long>")))


class LicenseScanner:
    """Finds licences in a text column; the templates are prepared once."""

    def __init__(self, spark: SparkSession, known: list[tuple[str, str]] | None = None, threshold: float = THRESHOLD):
        rows = spark.createDataFrame(known or templates(), "name string, body string").select("name", word_pairs(F.col("body")).alias("pairs")).collect()
        self.threshold = threshold
        self.templates = [(r["name"], r["pairs"]) for r in rows]
        self.vocabulary = sorted({p for r in rows for p in r["pairs"]})

    def _best(self, pairs: Column) -> Column:
        """The best template for a set of word pairs, or null: struct of (score, name)."""
        ratio = self.threshold / (2 - self.threshold)
        scores = [F.when(F.size(pairs).between(ratio * len(own), len(own) / ratio), F.struct(
            (2.0 * F.size(F.array_intersect(pairs, _longs(own))) / (F.size(pairs) + len(own))).alias("score"),
            F.lit(-i).alias("order"), F.lit(name).alias("name"))) for i, (name, own) in enumerate(self.templates)]
        best = F.array_max(F.array(*scores))
        return F.transform(F.array(best), lambda b: F.when(b["score"] >= self.threshold, b))[0]

    def scan(self, text: Column) -> Column:
        """All licences of a text: array of (name, score, first_line, last_line), lines counted from 0.

        Of overlapping passages with the same licence the closest stays, and nothing is
        reported inside a passage that equals another template.
        """
        found = F.transform(F.array(F.split(F.coalesce(text, F.lit("")), "\n")), self._scan_lines)[0]
        return F.coalesce(found, F.array().cast(f"array<{FOUND}>"))

    def _scan_lines(self, bodies: Column) -> Column:
        largest = max(len(own) for _, own in self.templates) * (2 - self.threshold) / self.threshold
        lines = F.filter(F.transform(bodies, lambda body, i: F.struct(i.alias("line"), word_pairs(body).alias("pairs"))), lambda line: F.size(line["pairs"]) > 0)

        def passage(first: Column, last: Column) -> Column:
            body = F.array_join(F.slice(bodies, first + 1, last - first + 1), " ")
            return F.struct(first.alias("first"), last.alias("last"), word_pairs(body).alias("pairs"))

        def paragraphs(kept: Column) -> Column:
            """Runs of directly neighbouring lines; ``run`` stays the same over lines without word pairs."""
            def join(done: Column, line: Column) -> Column:
                last = F.try_element_at(done, F.lit(-1))
                before = F.coalesce(last["until"], F.lit(0))
                here = lambda first, start: F.struct(first.alias("first"), line["line"].alias("last"), (line["place"] - line["nth"]).alias("run"),
                                                     start.alias("from"), (before + F.size(line["pairs"])).alias("until"))
                return F.when(last["last"] == line["line"] - 1, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(here(last["first"], last["from"])))
                              ).otherwise(F.concat(done, F.array(here(line["line"], before))))

            return F.aggregate(kept, F.array().cast("array<struct<first:int,last:int,run:int,from:int,until:int>>"), join)

        def sequences(runs: Column) -> Column:
            """Every paragraph with the following ones of its run, as far as a template can be that large."""
            return F.flatten(F.transform(runs, lambda p, i: F.transform(
                F.filter(F.slice(runs, i + 1, F.lit(int(largest) + 1)), lambda q: (q["run"] == p["run"]) & (
                    (q["first"] == p["first"]) & (q["last"] > q["first"]) | (q["first"] > p["first"]) & (q["until"] - p["from"] <= largest))),
                lambda q: passage(p["first"], q["last"]))))

        def judge(u: Column) -> Column:
            return F.transform(F.array(self._best(u["pairs"])), lambda b: F.when(b.isNotNull(), F.struct(
                b["name"].alias("name"), b["score"].alias("score"), u["first"].alias("first_line"), u["last"].alias("last_line"))))[0]

        def judged(all_lines: Column) -> Column:
            placed = F.transform(all_lines, lambda line, i: F.struct(line["line"].alias("line"), i.alias("place"), line["pairs"].alias("pairs")))
            worded = F.filter(placed, lambda line: F.size(F.filter(line["pairs"], lambda p: p.isin(self.vocabulary))) >= WORDING * F.size(line["pairs"]))
            numbered = F.transform(worded, lambda line, i: F.struct(
                line["line"].alias("line"), line["place"].alias("place"), i.alias("nth"), line["pairs"].alias("pairs")))
            parts = F.transform(F.array(numbered), lambda kept: F.when(F.size(kept) > 0, F.concat(
                F.transform(kept, lambda line: F.struct(line["line"].alias("first"), line["line"].alias("last"), line["pairs"].alias("pairs"))),
                F.transform(F.array(paragraphs(kept)), sequences)[0])))[0]
            # The pairs within lines are a part of all pairs: where they are too many, no template is as large as the text.
            whole = F.when(F.size(F.array_distinct(F.flatten(F.transform(all_lines, lambda line: line["pairs"])))) <= largest,
                           F.array(passage(F.lit(0), F.size(bodies) - 1)))
            units = F.concat(*[F.coalesce(u, F.array().cast(f"array<{UNIT}>")) for u in (parts, whole)])
            return F.array_compact(F.transform(units, judge))

        return closest(F.transform(F.array(lines), judged)[0])


def closest(found: Column) -> Column:
    """``found`` without weaker finds of a licence on the same lines and without fragments of an exact template, in line order."""
    def add(kept: Column, f: Column) -> Column:
        known = F.exists(kept, lambda k: (k["first_line"] <= f["last_line"]) & (f["first_line"] <= k["last_line"]) & (
            (k["name"] == f["name"]) | (k["score"] == 1) & (f["score"] < 1) & (k["first_line"] <= f["first_line"]) & (f["last_line"] <= k["last_line"])))
        return F.when(known, kept).otherwise(F.concat(kept, F.array(f)))

    def by_score(a: Column, b: Column) -> Column:
        return F.when(a["score"] > b["score"], -1).when(a["score"] < b["score"], 1).when(
            a["first_line"] != b["first_line"], a["first_line"] - b["first_line"]).otherwise(a["last_line"] - b["last_line"])

    def by_line(a: Column, b: Column) -> Column:
        return F.when(a["first_line"] != b["first_line"], a["first_line"] - b["first_line"]).otherwise(a["last_line"] - b["last_line"])

    return F.array_sort(F.aggregate(F.array_sort(found, by_score), F.array().cast(f"array<{FOUND}>"), add), by_line)


def _longs(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{v}L' for v in values)})")


def best_license(found: Column) -> Column:
    """The licence with the highest score, the earliest of equals; null if there is none."""
    def better(a: Column, b: Column) -> Column:
        return F.when(a["score"] > b["score"], -1).when(a["score"] < b["score"], 1).otherwise(a["first_line"] - b["first_line"])

    return F.get(F.array_sort(found, better), F.lit(0))
