"""Document fingerprints: one-permutation MinHash with optimal densification.

Every five-word shingle is hashed once. The top byte of the hash names one of 256 bins,
and each bin keeps its smallest hash. An empty bin borrows from a bin that pseudo-random
tries choose; the tries depend only on the bin's number, so equal sets borrow alike.
Of each bin's hash, mixed with the bin's number, the four lowest bits are stored, one
hexadecimal digit a bin. Unequal hashes agree in four bits by chance once in sixteen
times, which the likeness corrects.

Everything is SQL expressions on single rows. Texts of fewer words than a shingle are one
shingle; texts without words (null texts too) have an empty fingerprint, which is like
itself alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BINS = 256
TRIES = 16               # borrowed from at random before the remaining bins are ranked


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _shingles(text: Column) -> Column:
    """One hash per shingle of lower-case words."""
    def combine(words: Column) -> Column:
        return F.when(F.size(words) < SHINGLE_WORDS, F.when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<long>"))
                      ).otherwise(F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS),
                                              lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)])))

    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")
    return _let(F.transform(words, lambda word: F.xxhash64(word)), combine)


def _bin(value: Column) -> Column:
    return F.shiftright(value, 56).cast("int") + BINS // 2


def _lowest_per_bin(hashes: Column) -> Column:
    """The first hash of every bin that has one, in bin order."""
    return _let(F.sort_array(hashes), lambda ordered: F.filter(
        ordered, lambda h, i: (i == 0) | (F.shiftright(h, 56) != F.shiftright(F.get(ordered, i - 1), 56))))


def _digits(lowest: Column) -> Column:
    """One digit per bin, empty bins filled.

    A digit depends on the hash and on the bin, so hashes that stand in many bins of a
    short text do not agree by chance in all of them at once.
    """
    empty = lambda n: F.array_repeat(F.lit(None).cast("long"), n)

    def spread(h: Column, i: Column) -> Column:
        return F.concat(F.array(h), empty(F.coalesce(_bin(F.get(lowest, i + 1)), F.lit(BINS)) - _bin(h) - 1))

    def fill(cells: Column) -> Column:
        tried = lambda b, t: F.get(cells, F.pmod(F.xxhash64(b, F.lit(t)), F.lit(BINS)).cast("int"))
        last = lambda b: F.array_min(F.transform(lowest, lambda h: F.struct(F.xxhash64(b, _bin(h)).alias("rank"), h.alias("hash"))))["hash"]
        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.hex(F.xxhash64(
            F.coalesce(F.get(cells, b), *[tried(b, t) for t in range(TRIES)], last(b)), b).bitwiseAND(15))), "")

    row = F.concat(empty(_bin(F.get(lowest, F.lit(0)))), F.flatten(F.transform(lowest, spread)))
    return F.lower(_let(row, fill))


def fingerprint(text: Column) -> Column:
    """256 hexadecimal digits, or nothing for a text without words."""
    return _let(_lowest_per_bin(_shingles(text)), lambda lowest: F.when(F.size(lowest) > 0, _digits(lowest)).otherwise(""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles (0 to 1) of the texts behind two fingerprints."""
    same = F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y), lambda x: x)) / BINS
    corrected = (same - 1 / 16) / (1 - 1 / 16)
    return (F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0)
            .otherwise(F.greatest(corrected, F.lit(0.0))))


def with_next(docs: DataFrame, *, key: str, buckets: int) -> tuple[DataFrame, Window]:
    """``docs`` dealt into buckets of neighbouring keys, and the window that walks each bucket downwards.

    A bucket ends with a copy (``carried``) of the row that follows its last one, so that
    ``lead`` reaches the next row everywhere; after the smallest key follows the largest.
    Bucket borders come from approximate percentiles and the driver sees one key a bucket.
    Rows of equal keys follow each other in the order of their text.
    """
    order = F.coalesce(F.col(key), F.lit(-(2**63)))
    shares = [i / buckets for i in range(1, buckets)]
    borders = sorted(set(docs.select(F.percentile_approx(order, shares, F.lit(10 * buckets))).first()[0] or []))
    step = max(1, int(len(borders) ** 0.5))
    every = F.array(*[F.lit(b).cast("long") for b in borders]).cast("array<long>")
    coarse = F.array(*[F.lit(b).cast("long") for b in borders[step - 1 :: step]]).cast("array<long>")
    below = lambda values: F.size(F.filter(values, lambda b: b < order))
    bucket = _let(below(coarse) * step, lambda at: at + below(F.slice(every, at + 1, F.lit(step))))
    tops = docs.select(order.alias("top"), bucket.alias("bucket")).groupBy("bucket").agg(F.max("top").alias("top")).orderBy("bucket").collect()
    carried_to = {row["top"]: tops[(i + 1) % len(tops)]["bucket"] for i, row in enumerate(tops)}
    carried = F.create_map(*[F.lit(x).cast(t) for top, to in carried_to.items() for x, t in ((top, "long"), (to, "int"))]) if tops else F.lit(None)
    target = F.try_element_at(carried, order) if tops else F.lit(None).cast("int")
    places = F.array_compact(F.array(F.struct(bucket.alias("bucket"), F.lit(False).alias("carried")),
                                     F.when(target.isNotNull(), F.struct(target.alias("bucket"), F.lit(True).alias("carried")))))
    dealt = docs.withColumn("__place", F.explode(places)).withColumns({"__bucket": F.col("__place.bucket"), "__carried": F.col("__place.carried")})
    walk = Window.partitionBy("__bucket").orderBy("__carried", order.desc(), "text")
    return dealt.drop("__place"), walk
