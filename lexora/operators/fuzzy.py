"""Typo-tolerant name matching (trigrams) and the frequency rank.

Trigram set of a string: lower-case it, split it into words at every character
that is not a letter or digit, pad each word with two spaces before and one
after, and take every 3-character substring.  Similarity is the Jaccard index
of two sets (0 when both are empty).
"""

from __future__ import annotations

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexora.functions.match import WEIGHTS, weight_of
from lexora.functions.query import ParsedQuery

_WORDS = regex.compile(r"[\p{L}\p{N}]+")
SIMILARITY_THRESHOLD = 0.3
# The sum of 1/j^2 over j >= 1 (pi^2 / 6), the normaliser of the frequency rank.
ZETA2 = 1.64493406685


def trigram_set(text: str | None) -> list[str]:
    """Driver-side twin of :func:`trigrams` for a literal string."""
    out = set()
    for w in _WORDS.findall((text or "").lower()):
        padded = "  " + w + " "
        out.update(padded[i : i + 3] for i in range(len(padded) - 2))
    return sorted(out)


def trigrams(text: Column) -> Column:
    """array<string> trigram set of a text column."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0)
    per_word = F.transform(
        words,
        lambda w: F.transform(
            F.sequence(F.lit(0), F.length(w)),
            lambda i: F.substring(F.concat(F.lit("  "), w, F.lit(" ")), i + 1, 3),
        ),
    )
    return F.array_distinct(F.flatten(per_word))


def similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two trigram arrays; round it after comparing it with a threshold."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(0.0)).otherwise(inter / union)


def with_similarity(df: DataFrame, name_col: str, text: str, out: str = "similarity") -> DataFrame:
    lit_set = F.array(*[F.lit(t) for t in trigram_set(text)]).cast("array<string>")
    return df.withColumn(out, similarity(trigrams(F.col(name_col)), lit_set))


def trigram_postings(entities: DataFrame, name_col: str = "name") -> DataFrame:
    """(trigram, entity_type, entity_id, n_trigrams); names with no trigram give no rows."""
    t = entities.select("entity_type", "entity_id", trigrams(F.col(name_col)).alias("_t"))
    return t.select(
        F.explode("_t").alias("trigram"), "entity_type", "entity_id", F.size("_t").cast("int").alias("n_trigrams")
    )


def similar_by_postings(postings: DataFrame, text: str, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Entities with similarity >= threshold to ``text``, found through trigram postings.

    similarity = shared / (n_trigrams + |text set| - shared); only postings of
    the text's trigrams are read.
    """
    tset = trigram_set(text)
    if not tset:
        return postings.sparkSession.createDataFrame([], "entity_type string, entity_id bigint, similarity double")
    shared = postings.where(F.col("trigram").isin(tset)).groupBy("entity_type", "entity_id").agg(
        F.count(F.lit(1)).alias("_shared"), F.first("n_trigrams").alias("_n")
    )
    sim = F.col("_shared") / (F.col("_n") + len(tset) - F.col("_shared"))
    return shared.select("entity_type", "entity_id", sim.alias("similarity")).where(F.col("similarity") >= threshold)


def _lexeme_is(lexeme: str):
    def pred(e: Column) -> Column:
        return e["lexeme"] == lexeme

    return pred


def _item_score(occ: Column) -> Column:
    """(w_m + sum_j w_j / j^2 - w_m / m^2) / zeta(2) over one lexeme's occurrences in position order."""
    ws = F.transform(occ, lambda e: weight_of(e["weight"]))
    wmax = F.array_max(ws)
    m = F.array_position(ws, wmax).cast("double")
    total = F.aggregate(
        F.transform(ws, lambda w, i: w / ((i + 1) * (i + 1))), F.lit(0.0), lambda a, x: a + x
    )
    return F.when(F.size(occ) == 0, F.lit(0.0)).otherwise((wmax + total - wmax / (m * m)) / F.lit(ZETA2))


def frequency_rank(pq: ParsedQuery, vec: Column) -> Column:
    """The frequency rank of a vector for a query (items are its distinct lexemes)."""
    items = pq.all_lexemes
    n = len(items)
    if n == 0:
        return F.lit(0.0)
    if len(pq.clauses) > 1 or n == 1:
        scores = [_item_score(F.filter(vec, _lexeme_is(lx))) for lx in items]
        total = scores[0]
        for s in scores[1:]:
            total = total + s
        return F.round(total / n, 6)
    occ = F.filter(vec, lambda e: e["lexeme"].isin(items))

    def pair_factor(x: Column, y: Column) -> Column:
        d = F.abs(x["pos"] - y["pos"]).cast("double")
        c = F.sqrt(weight_of(x["weight"]) * weight_of(y["weight"]) / (1.005 + 0.05 * F.exp(d / 1.5 - 2)))
        return F.when((x["lexeme"] != y["lexeme"]) & (d <= 100), 1.0 - c).otherwise(F.lit(1.0))

    def has_pair(x: Column, y: Column) -> Column:
        return x["lexeme"] != y["lexeme"]

    idx = F.when(F.size(occ) > 0, F.sequence(F.lit(0), F.size(occ) - 1)).otherwise(F.array().cast("array<int>"))
    prod = F.aggregate(
        idx, F.lit(1.0),
        lambda acc, i: acc * F.aggregate(
            idx, F.lit(1.0),
            lambda a, j: a * F.when(j > i, pair_factor(F.get(occ, i), F.get(occ, j))).otherwise(F.lit(1.0)),
        ),
    )
    any_pair = F.exists(occ, lambda x: F.exists(occ, lambda y: has_pair(x, y)))
    return F.round(F.when(any_pair, 1.0 - prod).otherwise(F.lit(1e-20)), 6)


__all__ = [
    "trigram_set", "trigrams", "similarity", "with_similarity", "trigram_postings", "similar_by_postings",
    "frequency_rank", "WEIGHTS", "SIMILARITY_THRESHOLD",
]
