"""Column expressions for matching, cover-density ranking, name tiers and marks.

A parsed query (``query.ParsedQuery``) is folded into array expressions over a
search-vector column, so matching and scoring stay in the JVM.  Per-row helper
columns (``_occ``, ``_lexmap`` ...) are added with ``withColumn`` so each is
computed once per row and not once per lambda call; ``drop_helpers`` removes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexora.functions.analyze import PIECE_PATTERN, TOKEN_PATTERN
from lexora.functions.query import Item, ParsedQuery

# Field weights of the cover-density and frequency ranks.
WEIGHTS = {"A": 1.0, "B": 0.4, "C": 0.2, "D": 0.1}
# Ranks of the tiered search by entity type and name tier (exact, prefix, contains, other); all but exact ones add r.
RANK_BOOSTS = {"schema": (10.0, 8.0, 8.0, 5.0), "table": (9.0, 7.0, 7.0, 4.0), "column": (8.0, 6.5, 6.0, 3.0)}
VIA_COLUMNS = 5.5  # of tables found through columns, plus the columns' mean r
_HELPERS = ("_occ", "_lexmap", "_pocc", "_plex", "_pidx")


def weight_of(w: Column) -> Column:
    return (
        F.when(w == "A", F.lit(WEIGHTS["A"]))
        .when(w == "B", F.lit(WEIGHTS["B"]))
        .when(w == "C", F.lit(WEIGHTS["C"]))
        .otherwise(F.lit(WEIGHTS["D"]))
    )


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in _HELPERS if c in df.columns])


def _least(cols: list[Column]) -> Column:
    return cols[0] if len(cols) == 1 else F.least(*cols)


def _greatest(cols: list[Column]) -> Column:
    return cols[0] if len(cols) == 1 else F.greatest(*cols)


def prefilter(pq: ParsedQuery, vec: str) -> Column:
    """Cheap necessary condition for a match: some positive lexeme occurs.

    Queries with a negation-only clause can match rows without any lexeme, so
    they get no prefilter.
    """
    if pq.is_empty:
        return F.lit(False)
    if pq.has_negation_only_clause:
        return F.lit(True)
    return F.arrays_overlap(F.col(f"{vec}.lexeme"), F.array(*[F.lit(x) for x in pq.positive_lexemes]))


def _item_present(item: Item) -> Column:
    if len(item.terms) == 1:
        return F.array_contains(F.col("_occ.lexeme"), item.terms[0][0])
    first = item.terms[0][0]
    rest = item.terms[1:]

    def at_start(x: Column) -> Column:
        cond = x["lexeme"] == first
        for lex, off in rest:
            cond = cond & F.coalesce(F.try_element_at(F.col("_lexmap"), x["pos"] + off) == lex, F.lit(False))
        return cond

    # a missing neighbour must count as false, not NULL, or a negated phrase would drop the row
    return F.coalesce(F.exists(F.col("_occ"), at_start), F.lit(False))


def with_match(df: DataFrame, pq: ParsedQuery, vec: str = "search_vector", out: str = "matched") -> DataFrame:
    """Add boolean column ``out``: the row's vector satisfies the query."""
    if pq.is_empty:
        return df.withColumn(out, F.lit(False))
    df = df.withColumn("_occ", F.filter(F.col(vec), lambda e: e["lexeme"].isin(pq.all_lexemes)))
    if pq.has_phrase:
        df = df.withColumn("_lexmap", F.map_from_arrays(F.col("_occ.pos"), F.col("_occ.lexeme")))
    clause_cols = []
    for clause in pq.clauses:
        cond = F.lit(True)
        for it in clause.positive:
            cond = cond & _item_present(it)
        for it in clause.negative:
            cond = cond & ~_item_present(it)
        clause_cols.append(cond)
    pred = clause_cols[0]
    for c in clause_cols[1:]:
        pred = pred | c
    return df.withColumn(out, pred)


def filter_match(df: DataFrame, pq: ParsedQuery, vec: str = "search_vector") -> DataFrame:
    """Rows whose vector satisfies the query (helper columns dropped)."""
    if pq.is_empty:
        return df.where(F.lit(False))
    df = df.where(prefilter(pq, vec))
    return drop_helpers(with_match(df, pq, vec, "_matched").where(F.col("_matched")).drop("_matched"))


def _sum_weights(occ: Column) -> Column:
    return F.aggregate(occ, F.lit(0.0), lambda a, x: a + weight_of(x["weight"]))


def with_cover_density(
    df: DataFrame, pq: ParsedQuery, vec: str = "search_vector", out: str = "r", weight: str | None = None
) -> DataFrame:
    """Add the cover-density rank ``out`` (rounded to 6 places).

    Covers are found in one pass over the row's occurrences of positive query
    lexemes: for each end e, B(e) is the largest start b such that the run
    b..e satisfies the query; a new cover starts wherever B(e) takes a new
    value.  ``weight`` forces one weight for every entry (simple documents).
    """
    pos_lex = pq.positive_lexemes
    if not pos_lex:
        return df.withColumn(out, F.lit(0.0))
    df = df.withColumn("_pocc", F.filter(F.col(vec), lambda e: e["lexeme"].isin(pos_lex)))

    def w_of(x: Column) -> Column:
        return F.lit(WEIGHTS[weight]) if weight else weight_of(x["weight"])

    if pq.sums_weights:
        r = F.aggregate(F.col("_pocc"), F.lit(0.0), lambda a, x: a + w_of(x))
        return df.withColumn(out, F.round(r, 6)).drop("_pocc")

    n = F.size(F.col("_pocc"))
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    items: list[Item] = []
    for c in pq.clauses:
        for it in c.positive:
            if it not in items:
                items.append(it)
    if any(len(it.terms) > 1 for it in items):
        df = df.withColumn("_plex", F.map_from_arrays(F.col("_pocc.pos"), F.col("_pocc.lexeme")))
        df = df.withColumn("_pidx", F.map_from_arrays(F.col("_pocc.pos"), idx))

    init = F.struct(
        *[F.lit(-1).cast("int").alias(f"L{k}") for k in range(len(items))],
        F.lit(-1).cast("int").alias("prevB"),
        F.lit(0.0).cast("double").alias("r"),
    )

    def merge(acc: Column, e: Column) -> Column:
        x = F.get(F.col("_pocc"), e)
        new_l = []
        for k, it in enumerate(items):
            if len(it.terms) == 1:
                ends, start = x["lexeme"] == it.terms[0][0], e
            else:
                mo = it.max_offset
                base = x["pos"] - mo
                ends = F.lit(True)
                for lex, off in it.terms:
                    if off == mo:
                        ends = ends & (x["lexeme"] == lex)
                    else:
                        ends = ends & (F.try_element_at(F.col("_plex"), base + off) == lex)
                start = F.try_element_at(F.col("_pidx"), base)
            new_l.append(F.when(ends, start).otherwise(acc[f"L{k}"]).cast("int"))
        per_clause = []
        for c in pq.clauses:
            if not c.positive:  # the entry alone satisfies it unless it is what the clause excludes
                excluded = [i.terms[0][0] for i in c.negative if len(i.terms) == 1]
                per_clause.append(F.when(x["lexeme"].isin(excluded), -1).otherwise(e))
            else:
                per_clause.append(_least([new_l[items.index(it)] for it in c.positive]))
        b = _greatest(per_clause)
        cnt = e - b + 1
        inv_sum = F.aggregate(F.slice(F.col("_pocc"), b + 1, cnt), F.lit(0.0), lambda a, y: a + 1.0 / w_of(y))
        noise = (x["pos"] - F.get(F.col("_pocc"), b)["pos"]) - (cnt - 1)
        score = (cnt / inv_sum) / (1 + noise)
        is_new = (b >= 0) & (b != acc["prevB"])
        return F.struct(
            *[new_l[k].alias(f"L{k}") for k in range(len(items))],
            b.cast("int").alias("prevB"),
            (acc["r"] + F.when(is_new, score).otherwise(F.lit(0.0))).cast("double").alias("r"),
        )

    r = F.aggregate(idx, init, merge, lambda acc: acc["r"])
    return df.withColumn(out, F.round(r, 6)).drop("_pocc", "_plex", "_pidx")


def like_pattern(q: str) -> str:
    """Raw query as a LIKE body: ``_`` and ``%`` stay wildcards, ``\\x`` makes x literal."""
    out, i = [], 0
    while i < len(q):
        ch = q[i]
        if ch == "\\":
            if i + 1 < len(q):
                nxt = q[i + 1]
                out.append("\\" + nxt if nxt in "_%\\" else nxt)
                i += 2
            else:
                out.append("\\\\")
                i += 1
            continue
        out.append(ch)
        i += 1
    return "".join(out)


def name_tier(name: Column, q: str) -> Column:
    """exact / prefix / contains / other of a name against the raw query, ignoring case."""
    lname = F.lower(name)
    body = like_pattern(q)
    return (
        F.when(lname == F.lower(F.lit(q)), F.lit("exact"))
        .when(F.like(lname, F.lower(F.lit(body + "%"))), F.lit("prefix"))
        .when(F.like(lname, F.lower(F.lit("%" + body + "%"))), F.lit("contains"))
        .otherwise(F.lit("other"))
    )


def tiered_rank(result_type: Column, tier: Column, r: Column) -> Column:
    """The flagship rank: a boost by entity type and name tier on top of r."""
    def boosted(level: str) -> Column:
        exact, prefix, contains, other = RANK_BOOSTS[level]
        return (
            F.when(tier == "exact", F.lit(exact))
            .when(tier == "prefix", prefix + r)
            .when(tier == "contains", contains + r)
            .otherwise(other + r)
        )

    rank = F.when(result_type == "schema", boosted("schema")).when(result_type == "table", boosted("table")).otherwise(boosted("column"))
    return F.round(rank.cast("double"), 6)


def mark_words(text: Column, vec: Column, lexemes: list[str], weight: str = "A", shift: Column | int = 0) -> Column:
    """Wrap words of ``text`` whose vector entry (given weight) has a query lexeme in <mark> tags.

    The k-th word of the text is the vector entry at position k + shift, so no
    re-analysis is needed.  Separators and case are kept exactly.
    """
    src = F.coalesce(text, F.lit(""))
    if not lexemes:
        return src
    shift_col = shift if isinstance(shift, Column) else F.lit(shift)
    marked_pos = F.transform(
        F.filter(vec, lambda e: (e["weight"] == weight) & e["lexeme"].isin(lexemes)), lambda e: e["pos"]
    )
    pieces = F.regexp_extract_all(src, F.lit(PIECE_PATTERN), 0)
    first_is_word = F.regexp_like(src, F.lit("^" + TOKEN_PATTERN))
    step = F.when(first_is_word, F.lit(2)).otherwise(F.lit(1))

    def mark(p: Column, i: Column) -> Column:
        is_word = F.regexp_like(p, F.lit("^" + TOKEN_PATTERN))
        word_no = F.floor((i + step) / 2).cast("int") + shift_col
        return F.when(
            is_word & F.array_contains(marked_pos, word_no), F.concat(F.lit("<mark>"), p, F.lit("</mark>"))
        ).otherwise(p)

    return F.array_join(F.transform(pieces, mark), "")
