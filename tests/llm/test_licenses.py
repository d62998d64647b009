"""Licence scans against a plain computation of the same coefficient."""

import re

import pytest
from pyspark.sql import functions as F

from meteolake.llm.licenses import NAMES, TEXTS, LicenseScanner, best_license, templates

from .rows import documents, prose


def plain_best(text):
    """Highest Dice coefficient over word pairs with any template."""
    def pairs(t):
        words = re.findall(r"[^\W_]+", t.lower())
        return set(zip(words, words[1:]))

    own = pairs(text)
    return max((2 * len(own & p) / (len(own) + len(p)), name) for name, p in ((n, pairs(t)) for n, t in templates()))


NOTICES = ["Licensed under the Apache License, Version 2.0.", "This work is licensed under the GNU General Public License, version 3.",
           "released UNDER the mit license", "Released under CC BY-SA 4.0!", TEXTS["ISC"].replace("\n", " "), prose(1, 9), "the License"]


def test_lines(spark):
    rows = documents(spark, NOTICES).select("text", best_license(LicenseScanner(spark).scan(F.col("text"))).alias("best")).collect()
    for r in rows:
        score, name = plain_best(r["text"])
        assert (r["best"] is not None) == (score >= 0.8), r["text"]
        if r["best"]:
            assert r["best"]["name"] == name and r["best"]["score"] == pytest.approx(score)


def test_wrapped_text_inside_a_document(spark):
    wrapped = "\n".join(line.strip() for line in TEXTS["MIT"].split("\n"))
    texts = [f"{prose(1, 30)}\n{prose(2, 30)}\n{wrapped}\n\n{prose(3, 30)}\nLicensed under CC BY 4.0.", None, "", "\n\n", prose(4, 3000)]
    found = [r["f"] for r in documents(spark, texts, name="own", score=1).select(LicenseScanner(spark).scan(F.col("text")).alias("f")).collect()]
    lines = wrapped.count("\n")
    assert {(f["name"], f["first_line"], f["last_line"]) for f in found[0]} == {("MIT", 2, 2 + lines), ("CC-BY-4.0", 5 + lines, 5 + lines)}
    assert found[1:] == [[], [], [], []]


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>."""


def names_and_lines(spark, texts):
    rows = documents(spark, texts).select("doc_id", LicenseScanner(spark).scan(F.col("text")).alias("f")).collect()
    return [[(f["name"], f["first_line"], f["last_line"]) for f in r["f"]] for r in sorted(rows, key=lambda r: r["doc_id"])]


def test_texts_with_their_blank_lines(spark):
    inside = f"{prose(1, 30)}\n\n{{}}\n\n{prose(2, 30)}"
    texts = {"MIT": MIT, "Apache-2.0": APACHE, "GPL-3.0": GPL}
    found = names_and_lines(spark, [inside.format(t) for t in texts.values()] + [f"{GPL}\n\n{MIT}", "Licensed\nunder\nthe\nMIT\nLicense"])
    assert [[f[:2] for f in own] for own in found] == [[("MIT", 2)], [("Apache-2.0", 2)], [("GPL-3.0", 2)], [("GPL-3.0", 0), ("MIT", 13)], [("MIT", 0)]]
    assert [own[0][2] for own in found[:2]] == [17, 12]      # the last line of the MIT text is a single word


def test_every_licence_by_its_tag_and_text(spark):
    gpl2 = GPL.replace("software:", "software;").replace("version 3", "version 2")
    agpl = GPL.replace("General", "Affero General")
    lesser = GPL.replace("General", "Lesser General")
    texts = [(name, f"# SPDX-License-Identifier: {name}") for name in NAMES]
    texts += [("GPL-2.0", gpl2), ("AGPL-3.0", agpl), ("LGPL-3.0", lesser), ("LGPL-2.1", lesser.replace("program", "library").replace("version 3", "version 2.1"))]
    texts += [(name, text.replace("\n\n", "\n")) for name, text in texts[-4:]]
    texts += [(name, re.sub(r"([.:]) +(?=[A-Z0-9])", r"\1\n\n", " ".join(text.split()))) for name, text in TEXTS.items()]
    texts += [("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-\nShareAlike 4.0 International License.")]
    best = best_license(LicenseScanner(spark).scan(F.col("text")))["name"]
    rows = documents(spark, [text for _, text in texts]).select("doc_id", best.alias("name")).collect()
    assert [r["name"] for r in sorted(rows, key=lambda r: r["doc_id"])] == [name for name, _ in texts]
