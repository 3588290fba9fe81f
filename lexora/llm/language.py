"""Language identification by rank-order profiles.

A language's profile lists its most frequent letter n-grams (one to three
letters, word borders included) in order.  A text is given the language whose
profile is nearest to the text's own list: for each of the text's n-grams the
distance counts how many places apart the two ranks are, and ``PROFILE`` places
where the profile lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexora.llm.shared import map_rows, texts_of
from lexora.session import cut_lineage

PROFILE = 300
UNKNOWN = "und"
BORDER = 0x110000  # one more than the last code point
PART = 1 << 20  # characters counted at once; a border is assumed between parts


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(BORDER)), bool, BORDER)


def _grams(text: str) -> np.ndarray:
    """Every n-gram as one number: 21 bits a character."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    signs = np.where(letter, points, BORDER).astype(np.int64)
    signs = signs[letter | np.concatenate(([True], letter[:-1]))]  # one border between words
    inner = signs[1:-1] != BORDER
    pairs = signs[:-1] << 21 | signs[1:]
    return np.concatenate((signs[signs != BORDER], pairs, (pairs[:-1] << 21 | signs[2:])[inner]))


def count_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a whole text and how often each occurs; none without letters."""
    parts = [np.unique(_grams(text[k : k + PART]), return_counts=True) for k in range(0, len(text), PART)]
    if len(parts) == 1:
        grams, counts = parts[0]
    elif parts:
        grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([c for _, c in parts])).astype(np.int64)
    else:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return (grams, counts) if len(grams) and grams[0] < BORDER else (grams[:0], counts[:0])


def learn_profiles(labelled: DataFrame, fit_docs: int = 5_000) -> dict[str, list[int]]:
    """Profiles from rows with ``text`` and ``lang``; rows where either is null are left out.

    About ``fit_docs`` documents of each language are read, chosen by a hash of
    ``doc_id``; all of them where a language has fewer.  The result has
    ``PROFILE`` numbers for each language.
    """
    known = texts_of(labelled, "lang").where("text is not null and lang is not null")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    fit = (
        known.join(F.broadcast(sizes), "lang")  # a row for each language
        .where(F.pmod(F.xxhash64("doc_id"), F.col("n")) < fit_docs)
        .select("lang", "text")
    )

    def start():
        totals: dict[str, dict[int, int]] = {}

        def step(lang: str | None = None, text: str | None = None) -> Iterator[tuple]:
            if text is None:
                return ((name, g, n) for name, own in totals.items() for g, n in own.items())
            own = totals.setdefault(lang, {})
            for gram, n in zip(*(x.tolist() for x in count_grams(text))):
                own[gram] = own.get(gram, 0) + n
            return ()

        return step

    counted = map_rows(fit, start, "lang string, gram long, n long", at_end=True)
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = (
        counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= PROFILE)
    )
    profiles: dict[str, list[int]] = {}
    for row in sorted(ranked.collect(), key=lambda r: (r.lang, r.place)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


class Nearest:
    """The language with the smallest out-of-place distance to a text."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.names = sorted(profiles)
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self.places = np.full((len(self.grams), len(self.names)), -1)
        for column, name in enumerate(self.names):
            self.places[np.searchsorted(self.grams, profiles[name]), column] = np.arange(len(profiles[name]))

    def __call__(self, text: str | None) -> tuple[str, float]:
        """The language and 1 minus its distance as a share of the largest possible one.

        ``und`` and 0 for null texts, texts without a letter and when no profile exists;
        equal distances go to the first name.
        """
        grams, counts = count_grams(text or "")
        if not len(grams) or not self.names:
            return UNKNOWN, 0.0
        top = grams[np.lexsort((grams, -counts))[:PROFILE]]
        spot = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        places = np.where((self.grams[spot] == top)[:, None], self.places[spot], -1)
        apart = np.where(places < 0, PROFILE, np.abs(places - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return self.names[best], 1 - float(apart[best]) / (PROFILE * len(top))


def identify(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document, by its whole text.

    Repeated rows each get a row; an empty table gives an empty result.
    """

    def start():
        nearest = Nearest(profiles)
        return lambda doc_id, text: [(doc_id, *nearest(text))]

    return map_rows(texts_of(docs), start, "doc_id long, lang_pred string, score double")


def familiar(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``doc_id`` of every document whose text is like those known in its predicted language.

    It has at least half the mean score of all documents labelled with that language.
    Texts in other languages mostly score about a third; short or noisy ones more than half.
    Without profiles no language can be told apart, so every document with a letter stays.
    """
    if not profiles:
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}"))).select("doc_id")

    def start():
        nearest = Nearest(profiles)
        return lambda doc_id, text, lang: [(doc_id, lang, *nearest(text))]

    found = cut_lineage(map_rows(texts_of(docs, "lang"), start, "doc_id long, lang string, lang_pred string, score double"))
    limits = found.where("lang = lang_pred").groupBy("lang_pred").agg((F.avg("score") / 2).alias("limit"))
    scored = found.join(F.broadcast(limits), "lang_pred", "left")  # a row for each language
    return scored.where("score > 0 and score >= coalesce(limit, 0)").select("doc_id")
