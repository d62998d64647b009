"""Language identification by a mixture over languages.

Every language is a distribution over letter trigrams (word edges included), counted
from labelled texts. A document is a mixture: each word comes from one language, and
expectation-maximisation estimates the share of every language from the words' trigram
likelihoods. A document may use several languages; how many is chosen by penalised
likelihood, so a second language must explain the text better than chance would.

Defined results: null texts and texts without a letter are ``und`` with score 0, as is
every text when there was nothing to learn from. Texts are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
GRAM_BITS = 16                 # trigrams are hashed to this many bits
MAX_TRAINING_DOCUMENTS = 20_000
PENALTY = 3.0                  # log-likelihood an added language must gain, times log(words)
ITERATIONS = 25
CHARS_AT_ONCE = 1_000_000      # texts are handled in groups of about this size


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigrams of all letters in order, where each word starts among them, and each word's text."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer(("\n".join(lowered) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letters()[np.minimum(codes, 0x10FFFF)], codes, 0).astype(np.uint32)
    at = np.flatnonzero(codes)
    before = np.where(at > 0, codes[at - 1], 0).astype(np.uint32)
    mixed = before * np.uint32(0x9E3779B1) ^ codes[at] * np.uint32(0x85EBCA6B) ^ codes[at + 1] * np.uint32(0xC2B2AE35)
    grams = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - GRAM_BITS)
    starts = np.flatnonzero(before == 0)
    text_ends = np.cumsum([len(t) + 1 for t in lowered])
    return grams, starts, np.searchsorted(text_ends, at[starts], side="right")


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed trigrams, one row per language."""

    languages: tuple[str, ...]
    log_p: np.ndarray

    def shares(self, texts: list[str]) -> np.ndarray:
        """The share of every language in every text; rows of zeros where nothing can be told."""
        out = np.zeros((len(texts), len(self.languages)))
        if not self.languages:
            return out
        group: list[int] = []
        size = 0
        for i, text in enumerate(texts):
            group.append(i)
            size += len(text)
            if size >= CHARS_AT_ONCE or i == len(texts) - 1:
                out[group] = self._mixtures([texts[j] for j in group])
                group, size = [], 0
        return out

    def _mixtures(self, texts: list[str]) -> np.ndarray:
        shares = np.zeros((len(texts), len(self.languages)))
        grams, starts, text_of = _grams(texts)
        if not len(starts):
            return shares
        fit = np.stack([np.add.reduceat(row[grams], starts) for row in self.log_p])
        base = fit.max(0)
        fit = np.exp(fit - base)                               # language x word
        first = np.flatnonzero(np.diff(text_of, prepend=-1))   # where each text's words start
        known = text_of[first]
        shares[known] = _choose_languages(fit, first).T
        return shares


def _maximise(fit: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares and log-likelihood of each text after expectation-maximisation over its allowed languages."""
    n = np.diff(np.append(first, fit.shape[1]))
    share = allowed / allowed.sum(0)
    for _ in range(ITERATIONS):
        weighted = fit * np.repeat(share, n, axis=1)
        total = weighted.sum(0) + 1e-30
        new = np.stack([np.add.reduceat(row / total, first) for row in weighted]) / n
        moved = np.abs(new - share).max()
        share = new
        if moved < 1e-3:
            break
    likelihood = np.add.reduceat(np.log((fit * np.repeat(share, n, axis=1)).sum(0) + 1e-30), first)
    return share, likelihood


def _choose_languages(fit: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Start from all languages and drop the smallest while penalised likelihood does not fall."""
    n = np.diff(np.append(first, fit.shape[1]))
    cost = PENALTY * np.log(n + 1.0)
    share, likelihood = _maximise(fit, first, np.ones((len(fit), len(n))))
    allowed = np.ones_like(share, bool)
    open_ = np.arange(len(n))
    # A text that one language explains nearly as well as all together needs no search.
    best = share.argmax(0)
    alone = np.add.reduceat(np.log(fit[np.repeat(best, n), np.arange(fit.shape[1])] + 1e-30), first)
    single = likelihood - alone <= cost
    share[:, single] = np.eye(len(fit))[:, best[single]]
    open_ = open_[~single]
    while len(open_):
        smallest = np.where(allowed[:, open_], share[:, open_], np.inf).argmin(0)
        fewer = allowed[:, open_].copy()
        fewer[smallest, np.arange(len(open_))] = False
        words = np.concatenate([np.arange(first[t], first[t] + n[t]) for t in open_])
        starts = np.cumsum(n[open_]) - n[open_]
        new_share, new_likelihood = _maximise(fit[:, words], starts, fewer.astype(float))
        keep = likelihood[open_] - new_likelihood <= cost[open_]
        accepted = open_[keep]
        share[:, accepted], likelihood[accepted] = new_share[:, keep], new_likelihood[keep]
        allowed[:, accepted] = fewer[:, keep]
        open_ = accepted[allowed[:, accepted].sum(0) > 1]
    return share


def learn_languages(labelled: DataFrame, *, text: str = "text", lang: str = "lang", key: str = "doc_id",
                    max_documents: int = MAX_TRAINING_DOCUMENTS) -> LanguageModel:
    """Count trigrams per language over about ``max_documents`` labelled texts.

    The sample is chosen by a hash of ``key``, so it does not depend on row order. Counts
    are summed on the cluster; the driver receives at most 2^16 sums per language. Rows
    without text or label teach nothing.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key"))
    rows = rows.where("text is not null and lang is not null")
    available = labelled.where(F.col(lang).isNotNull()).count()
    if available > max_documents:
        rows = rows.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(1_000_000 * max_documents / available))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                grams = _grams(list(texts))[0]
                sums[language] = sums.get(language, 0) + np.bincount(grams, minlength=1 << GRAM_BITS)
        for language, n in sums.items():
            used = np.flatnonzero(n)
            yield pd.DataFrame({"lang": language, "gram": used, "n": n[used]})

    counts = (rows.select("text", "lang").mapInPandas(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(counts["lang"].unique()))
    log_p = np.empty((len(languages), 1 << GRAM_BITS), np.float32)
    for i, language in enumerate(languages):
        own = counts[counts["lang"] == language]
        n = np.full(1 << GRAM_BITS, 0.05)
        n[own["gram"]] += own["n"]
        log_p[i] = np.log(n / n.sum())
    return LanguageModel(languages, log_p)


def language_column(model: LanguageModel, text: Column) -> Column:
    """A struct for each text: ``lang_pred``, ``score`` (its share, 0 to 1) and ``languages`` with all shares."""

    @F.pandas_udf("lang_pred string, score double, languages string")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            shares = model.shares([t if t is not None else "" for t in texts])
            rows = []
            for row in shares:
                if not row.any():
                    rows.append((UNDETERMINED, 0.0, ""))
                    continue
                found = sorted((i for i in np.flatnonzero(row > 0)), key=lambda i: (-row[i], i))
                rows.append((model.languages[found[0]], min(1.0, float(row[found[0]])),
                             ",".join(f"{model.languages[i]}:{row[i]:.3f}" for i in found)))
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "languages"])

    return identify(text)
