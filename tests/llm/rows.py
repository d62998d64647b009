"""Small made-up documents that the text operators are tested with."""

from __future__ import annotations

import random

WORDS = ("river stone market window garden letter morning winter engine silver paper mountain "
         "bridge candle forest island pepper ribbon saddle thunder velvet walnut yellow zebra").split()


def prose(seed: int, n: int) -> str:
    """Invented text of ``n`` words."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(("", "", "s", "ed", "ing")) for _ in range(n))


def documents(spark, texts, **extra):
    """One row per text with ids from 0; ``extra`` adds constant columns that operators must carry or ignore."""
    from pyspark.sql import functions as F

    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return df.withColumns({name: F.lit(value) for name, value in extra.items()})
