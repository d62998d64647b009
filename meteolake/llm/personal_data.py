"""Personal data: find e-mail addresses, IP addresses, card and phone numbers, and redact them.

Fixed rules find the certain cases. High-recall generators also propose spans that only
resemble them (an address written with "(at)", a phone number without its country code, a
card number with a wrong check digit). Gradient-boosted trees judge those by format and
context: they learn what certain cases look like, rewritten in the proposed forms, against
the proposals found elsewhere. Features leave out the very tests the rules apply. A
threshold per kind, calibrated on held-out spans, decides which proposals count. Certain
spans always stay.

All of it is Spark SQL expressions and Spark's own tree learner. Training counts span
features over all texts; the features have few levels each, so the table of counts stays
small whatever the corpus holds. Null texts are empty texts. Without any certain case to
learn from, no span is added.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

#: What the fixed rules match, leftmost first; possessive and anchored at the start of a run
#: (or where the last match ended), so that long runs take linear time.
RULES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Spans that resemble the certain cases.
GENERATORS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)+",
    "phone": r"(?<![0-9+(])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
}
#: How a certain case would look among the proposals: an address spelled out, a number without its country code.
REWRITTEN = {
    "email": lambda value: F.regexp_replace(value, "@", " (at) "),
    "phone": lambda value: F.regexp_extract(value, r"\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}$", 0),
}
CUES = {"email": "mail|contact|write", "ip": "ip|host|server|address", "card": "card|visa|credit|pay", "phone": "phone|tel|call|mobile|fax"}
CONTEXT = 24             # characters before a span that may hold a cue

PRECISION = 0.95         # share of certain cases among the held-out spans above a threshold
TREES, DEPTH = 12, 3
FEATURES = ("kind", "digits", "groups", "last_group", "letters", "cue", "edge")

SPAN = "struct<kind:string,start:int,end:int,certain:boolean,features:array<double>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _matches(text: Column, pattern: str) -> Column:
    """Non-overlapping matches with their code-point offsets: array of (value, start, end)."""
    kind = "array<struct<value:string,start:int,end:int>>"

    def walk(done: Column, step: Column) -> Column:
        start = done["at"] + F.length(step["gap"])
        end = start + F.length(step["value"])
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(F.struct(
            step["value"].alias("value"), start.alias("start"), end.alias("end")))).alias("found"))

    def locate(values: Column) -> Column:
        steps = F.zip_with(values, F.slice(F.split(text, pattern, -1), 1, F.greatest(F.size(values), F.lit(1))),
                           lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
        return F.aggregate(steps, F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found")), walk,
                           lambda done: done["found"])

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                lambda values: F.when(F.size(values) > 0, locate(values)).otherwise(F.array().cast(kind)))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _certain(kind: str, value: Column) -> Column:
    """What a rule's match must also satisfy."""
    if kind == "ip":
        return value.rlike(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(13, 19), _luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _features(kind: str, text: Column, match: Column) -> Column:
    """Format and context of a span, each with few levels; nothing that a rule tests by itself."""
    value = match["value"]
    before = F.substring(text, F.greatest(match["start"] - CONTEXT, F.lit(0)) + 1, F.least(match["start"], F.lit(CONTEXT)))
    after = F.substring(text, match["end"] + 1, F.lit(1))
    last = F.regexp_extract(value, r"([0-9]*)[^0-9]*$", 1)
    levels = (
        F.lit(KINDS.index(kind)),
        F.least(F.length(_digits(value)), F.lit(20)),
        F.least(F.size(F.split(value, r"[^0-9]+")), F.lit(8)),
        F.least(F.length(last), F.lit(6)),
        F.least(F.length(F.regexp_replace(value, "[^A-Za-z]", "")) / 8, F.lit(4)).cast("int"),
        F.lower(before).rlike(CUES[kind]).cast("int"),
        before.rlike(r"[\p{L}\p{N}]$").cast("int") + after.rlike(r"^[\p{L}\p{N}]").cast("int"),
    )
    return F.array(*[level.cast("double") for level in levels])


def _span(kind: str, text: Column, match: Column, certain: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), match["start"].alias("start"), match["end"].alias("end"),
                    certain.alias("certain"), _features(kind, text, match).alias("features"))


def _spans(kind: str, text: Column) -> Column:
    """Certain spans of a kind and the proposals beside them."""
    span = lambda match, certain: _span(kind, text, match, certain)
    spans = F.transform(_matches(text, RULES[kind]), lambda m: span(m, _certain(kind, m["value"])))
    if kind == "card":     # a wrong check digit makes a proposal, a wrong length does not
        spans = F.filter(spans, lambda s: s["certain"] | s["features"][1].between(13, 19))
    if kind in GENERATORS:
        spans = F.concat(spans, F.transform(_matches(text, GENERATORS[kind]), lambda m: span(m, F.lit(False))))
    return spans


def proposed_spans(text: Column) -> Column:
    """All certain and proposed spans of a text, by kind and start: array of ``SPAN``."""
    text = F.coalesce(text, F.lit(""))
    found = F.when(text.rlike("[0-9@]|[\\[(]at[\\])]"), F.concat(*[_spans(kind, text) for kind in KINDS]))
    return F.coalesce(found, F.array()).cast(f"array<{SPAN}>")


def _touches_any(span: Column, others: Column) -> Column:
    return F.exists(others, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))


def example_spans(text: Column) -> Column:
    """What the trees learn from: certain cases in the proposed forms, and the proposals that touch no certain case."""
    text = F.coalesce(text, F.lit(""))

    def rewritten(kind: str) -> Column:
        certain = F.filter(_matches(text, RULES[kind]), lambda m: _certain(kind, m["value"]))
        changed = F.transform(certain, lambda m: F.struct(REWRITTEN[kind](m["value"]).alias("value"), m["start"].alias("start"), m["end"].alias("end")))
        return F.transform(F.filter(changed, lambda m: m["value"] != ""), lambda m: _span(kind, text, m, F.lit(True)))

    def examples(spans: Column) -> Column:
        certain = F.filter(spans, lambda s: s["certain"])
        others = F.filter(spans, lambda s: ~s["certain"] & ~_touches_any(s, certain))
        as_they_are = F.filter(certain, lambda s: ~s["kind"].isin(*REWRITTEN))
        return F.concat(others, as_they_are, *[rewritten(kind) for kind in REWRITTEN])

    return _let(proposed_spans(text), lambda spans: F.when(F.size(spans) > 0, examples(spans)).otherwise(spans))


@dataclass
class SpanJudge:
    """Boosted trees as an SQL expression, and the score from which a proposal of a kind counts."""

    trees: list = field(default_factory=list)          # (weight, nested (feature, threshold, left, right) or leaf)
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, features: Column) -> Column:
        def value(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(features[feature] <= threshold, value(left)).otherwise(value(right))

        margin = reduce(lambda a, b: a + b, [value(tree) * weight for weight, tree in self.trees], F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))

    def accepts(self, span: Column) -> Column:
        if not self.thresholds:
            return F.lit(False)
        least = F.coalesce(*[F.when(span["kind"] == k, F.lit(t)) for k, t in self.thresholds.items()], F.lit(2.0))
        return self.score(span["features"]) >= least


def _tree(node) -> float | tuple:
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild())


def learn_spans(docs: DataFrame, *, text: str = "text", precision: float = PRECISION) -> SpanJudge:
    """Fit the trees on the examples' features counted over all texts, and calibrate a threshold per kind.

    Where every example is a certain case, all proposals in the same form count.
    """
    spans = docs.select(F.explode(example_spans(F.col(text))).alias("span"))
    held_out = F.pmod(F.xxhash64("span.start", "span.end", "span.features"), F.lit(4)) == 0
    counts = (spans.groupBy(F.col("span.features").alias("features"), F.col("span.certain").alias("certain"), held_out.alias("held_out"))
              .agg(F.count("*").cast("double").alias("n")))
    counts = docs.sparkSession.createDataFrame(counts.toArrow())  # a few thousand rows at most, by the features' levels
    training = counts.where("not held_out").select(
        array_to_vector("features").alias("features"), F.col("certain").cast("double").alias("label"), "n").coalesce(1)
    judge = SpanJudge()
    if training.select("label").distinct().count() == 2:
        model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, weightCol="n", seed=7).fit(training)
        judge.trees = [(float(w), _tree(t._java_obj.rootNode())) for w, t in zip(model.treeWeights, model.trees, strict=True)]
    scored = (counts.where("held_out").groupBy(F.col("features")[0].cast("int").alias("kind"), judge.score(F.col("features")).alias("score"))
              .agg(F.sum(F.col("n") * F.col("certain").cast("int")).alias("certain"), F.sum("n").alias("n"))
              .orderBy("kind", F.desc("score")).collect())
    for i, kind in enumerate(KINDS):
        certain = total = 0.0
        for row in (r for r in scored if r["kind"] == i):
            certain, total = certain + row["certain"], total + row["n"]
            if certain / total >= precision and row["score"] >= 0.5:     # more likely than not, however rare mistakes are
                judge.thresholds[kind] = row["score"]
    return judge


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def chosen_spans(text: Column, judge: SpanJudge) -> Column:
    """Certain spans, and accepted proposals that touch none of them, by kind and start."""
    def choose(spans: Column) -> Column:
        certain = F.filter(spans, lambda s: s["certain"])
        added = F.filter(spans, lambda s: ~s["certain"] & judge.accepts(s) & ~_touches_any(s, certain))
        return F.when(F.size(added) == 0, certain).otherwise(F.concat(*[
            F.array_sort(of_kind(F.concat(certain, added), kind), lambda a, b: a["start"] - b["start"]) for kind in KINDS]))

    return _let(proposed_spans(text), lambda spans: F.when(F.size(spans) > 0, choose(spans)).otherwise(spans))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    kind = "struct<kind:string,start:int,end:int>"

    def merge(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["kind"].alias("kind"), last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] > span["start"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    def replace(merged: Column) -> Column:
        parts = F.transform(merged, lambda s, i: F.concat(
            _between(text, F.when(i > 0, merged[i - 1]["end"]).otherwise(0), s["start"]), F.lit("<"), F.upper(s["kind"]), F.lit(">")))
        return F.concat(F.array_join(parts, ""), _between(text, F.element_at(merged, -1)["end"], F.length(text)))

    bare = F.array_sort(F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))),
                        lambda a, b: a["start"] - b["start"])
    merged = F.aggregate(bare, F.array().cast(f"array<{kind}>"), merge)
    return F.when(F.size(spans) > 0, _let(merged, replace)).otherwise(text)


def _between(text: Column, start: Column, end: Column) -> Column:
    return F.substring(text, start + 1, end - start)


def redact_documents(docs: DataFrame, *, text: str = "text", judge: SpanJudge | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; null texts stay null."""
    judge = judge or learn_spans(docs, text=text)
    clean = _let(chosen_spans(F.col(text), judge), lambda spans: redacted(F.col(text), spans))
    return docs.withColumn(text, clean).select(docs.columns)
