"""Full-text indexing and search over long free-text documents (simple analysis).

Simple analysis keeps every token (no stop words, no stemming), so every
result here can be checked exactly.  Every token has weight D.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexora.functions.analyze import SIMPLE, token_array
from lexora.functions.match import filter_match, with_cover_density
from lexora.functions.query import ParsedQuery, parse_query
from lexora.operators.index import lookup
from lexora.operators.order import attach_count, top_k_positions

DOCUMENT_WEIGHT = "D"


def analyze_simple(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, token, pos): every lower-case token numbered from 1 in text order."""
    return docs.select(key, F.posexplode(token_array(F.col(text))).alias("_i", "token")).select(
        key, "token", (F.col("_i") + 1).cast("int").alias("pos")
    )


def document_postings(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(token, key, positions, tf): one row per token and document.

    The shuffle key is (token, document), so a token found in most documents
    still spreads evenly; each group holds one document's positions only.
    """
    toks = analyze_simple(docs, key, text)
    return toks.groupBy("token", key).agg(F.array_sort(F.collect_list("pos")).alias("positions")).withColumn(
        "tf", F.size("positions").cast("int")
    ).select("token", key, "positions", "tf")


def with_document_vector(docs: DataFrame, text: str = "text", out: str = "search_vector") -> DataFrame:
    """A weight-D vector of the simple tokens of ``text``."""
    toks = token_array(F.col(text))
    vec = F.transform(
        toks,
        lambda t, i: F.struct(t.alias("lexeme"), (i + 1).cast("int").alias("pos"), F.lit(DOCUMENT_WEIGHT).alias("weight")),
    )
    return docs.withColumn(out, vec)


def candidates(postings: DataFrame, pq: ParsedQuery, key: str = "doc_id") -> DataFrame:
    """Documents that hold all the words that some clause of the query asks for."""
    asked = [sorted({lx for i in c.positive for lx in i.lexemes}) for c in pq.clauses]
    held = lookup(postings.withColumnRenamed("token", "lexeme"), pq.positive_lexemes).groupBy(key).agg(
        F.collect_set("lexeme").alias("_held")
    )
    whole = [F.size(F.array_except(F.array(*map(F.lit, words)), "_held")) == 0 for words in asked]
    return held.where(reduce(or_, whole, F.lit(False))).select(key)


def search_documents(
    docs: DataFrame, q: str, k: int = 100, key: str = "doc_id", text: str = "text", postings: DataFrame | None = None
) -> DataFrame:
    """Top ``k`` documents for a web-style query: doc_id, r, position, total_count.

    With ``postings`` (from :func:`document_postings`) only the texts of candidates are analysed.
    """
    pq = parse_query(q, SIMPLE)
    if postings is not None and not pq.has_negation_only_clause:
        found = candidates(postings, pq, key).withColumnRenamed(key, "_found")
        docs = docs.join(found, F.col(key).eqNullSafe(F.col("_found")), "left_semi")
    v = with_document_vector(docs.select(key, text), text)
    hits = filter_match(v, pq)
    hits = with_cover_density(hits, pq, weight=DOCUMENT_WEIGHT).select(key, "r")
    top = top_k_positions(hits, [F.col("r").desc(), F.col(key).asc()], k)
    return attach_count(top.withColumn("position", F.col("position").cast("int")), hits).select(
        key, "r", "position", "total_count"
    )
