"""Personal data against Python's regular expressions. All addresses and numbers are made up."""

import re

from pyspark.sql import functions as F

from meteolake.llm.personal_data import KINDS, SpanJudge, chosen_spans, example_spans, learn_spans, redact_documents, spans_text

from .rows import WORDS, documents, prose

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    out = []
    for kind in KINDS:
        for m in re.finditer(PATTERNS[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda: 13 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]():
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


TEXTS = [
    None, "", "nothing here", "write to jo.doe+x@mail.example.org, or a@b and c@d.e.", "x@y.zz@w.vv ..@a.b-._p@q.r",
    "1.2.3.4.5.6.7.8 then 999.1.1.1 and 010.000.255.256 or 0000255.1.1.1", "card 4111 1111 1111 1111; 4111-1111-1111-1112 5500000000000004",
    "+1 (212) 555-0100 and +44 20 7946 0000. +1-2 +123456789012345678", "é🙂 +1 (212) 555-0100 🙂 é@x.y a🙂b@c.d", "9" * 5000, "a" * 20000 + "@", "1 2 " * 300,
    "+1 (212) 555-0100 4111111111111111 10.0.0.1 me@example.com " * 5,
]


def test_certain_spans_are_those_of_the_patterns(spark):
    rows = documents(spark, TEXTS).select("text", spans_text(chosen_spans(F.col("text"), SpanJudge())).alias("s")).collect()
    for r in rows:
        assert r["s"] == plain_spans(r["text"]), (r["text"] or "")[:80]


def test_learned_spans_join_the_certain_ones(spark):
    texts = [f"{prose(i, 12)} mail {WORDS[i % 24]}@example.org {prose(i + 1, 5)} 4111111111111111 {prose(i, 3)} call +1 (212) 555-0{i:03d}" for i in range(200)]
    texts += [f"{prose(i, 5)} serial {4 * 10**15 + 10 * i + 1}" for i in range(200)]      # few of them have a right check digit
    texts += ["please mail janet [at] example.org today", None, "version 1.2.3"]
    judge = learn_spans(documents(spark, texts))
    assert judge.trees and "email" in judge.thresholds
    last = documents(spark, texts[-3:]).select(spans_text(chosen_spans(F.col("text"), judge)).alias("s")).collect()
    assert [r["s"] for r in last] == ["email:12:34", "", ""]


def test_a_number_without_country_code_is_found_among_ordinary_ones(spark):
    texts = [f"{prose(i, 9)} call +1 (212) 555-{i:04d} {prose(i, 4)}" for i in range(150)]
    texts += [f"{prose(i, 5)} part {i % 90 + 10} 1234 5678{i % 10} {prose(i, 3)}" for i in range(40)]      # not in the proposed form
    texts += ["please call (212) 555-0199 today", "+1 (212) 555-0100"]
    judge = learn_spans(documents(spark, texts))
    rows = documents(spark, texts).select("text", spans_text(chosen_spans(F.col("text"), judge)).alias("s")).collect()
    assert rows[-2]["s"] == "phone:12:26"
    assert all(r["s"] == plain_spans(r["text"]) for r in rows if r["text"] != texts[-2])


def test_proposals_count_as_examples_only_where_no_certain_case_is(spark):
    texts = ["+1 (212) 555-0100", "order 212 555 0100", "me@x.org", "4111111111111112"]
    found = documents(spark, texts).select(F.explode(example_spans(F.col("text"))).alias("s")).select("s.kind", "s.certain").collect()
    assert sorted(map(tuple, found)) == [("card", False), ("email", True), ("phone", False), ("phone", True)]


def test_redaction(spark):
    docs = documents(spark, ["me@example.com", None, "", "ip 10.0.0.1, é +1 (212) 555-0100.", "x"], spans="own", n_chars=1)
    clean = redact_documents(docs, judge=SpanJudge())
    assert clean.columns == docs.columns
    assert [r["text"] for r in clean.orderBy("doc_id").collect()] == ["<EMAIL>", None, "", "ip <IP>, é <PHONE>.", "x"]
    assert redact_documents(docs.limit(0)).count() == 0
