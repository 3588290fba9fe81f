"""Marked excerpts of long text.

Choosing excerpts is a sequential, greedy choice per text, so it runs as a
small Pandas UDF.  Searches call it only on the rows of the returned page.

Rule: the text is cut into words and separators.  Marked words (their
numbers come from the search vector, so no re-analysis happens) are grouped
into runs where neighbours are at most ``max_words`` apart; each run becomes
an excerpt of at most ``max_words`` words, padded with context on both sides
that no other excerpt shows.
Up to ``max_fragments`` excerpts with the most marks (then the earliest) are
kept and joined in text order with `` ... ``.  A text without marks gives its
first ``min_words`` words.
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lexora.functions.analyze import PIECE_PATTERN, TOKEN_PATTERN

_PIECES = regex.compile(PIECE_PATTERN)
_WORD = regex.compile("^" + TOKEN_PATTERN)
MARK_START = "<mark>"
MARK_END = "</mark>"


def fragments(text: str | None, marked: list[int] | None, max_fragments: int = 3, max_words: int = 50,
              min_words: int = 15) -> str:
    """Excerpts of ``text`` with words numbered in ``marked`` (1-based) wrapped in marks."""
    if not text:
        return ""
    pieces = _PIECES.findall(text)
    word_piece = [i for i, p in enumerate(pieces) if _WORD.match(p)]
    n_words = len(word_piece)
    marks = sorted({m for m in (marked or []) if 1 <= m <= n_words})

    def render(first_word: int, last_word: int) -> str:
        lo, hi = word_piece[first_word - 1], word_piece[last_word - 1]
        out = []
        mark_pieces = {word_piece[m - 1] for m in marks}
        for i in range(lo, hi + 1):
            out.append(MARK_START + pieces[i] + MARK_END if i in mark_pieces else pieces[i])
        return "".join(out)

    if n_words == 0:
        return ""
    if not marks:
        return render(1, min(n_words, min_words))
    if n_words <= max_words:
        return render(1, n_words)
    runs: list[list[int]] = [[marks[0]]]
    for m in marks[1:]:
        if m - runs[-1][0] < max_words:
            runs[-1].append(m)
        else:
            runs.append([m])
    chosen = sorted(runs, key=lambda r: (-len(r), r[0]))[:max_fragments]
    chosen.sort(key=lambda r: r[0])
    parts, last = [], 0
    for run, following in zip(chosen, [r[0] for r in chosen[1:]] + [n_words + 1]):
        span = run[-1] - run[0] + 1
        pad = max(0, (max_words - span) // 2)
        first = max(last + 1, run[0] - pad)
        last = min(following - 1, first + max_words - 1)
        parts.append(render(first, last))
    return " ... ".join(parts)


@F.pandas_udf(StringType())
def _fragments_udf(text: pd.Series, marked: pd.Series) -> pd.Series:
    return pd.Series(
        [fragments(t, None if m is None else list(m)) for t, m in zip(text, marked)], dtype=object
    )


def fragment_column(text: Column, vec: Column, lexemes: list[str], weight: str = "B") -> Column:
    """Marked excerpts of a description whose words are the ``weight`` entries of ``vec``.

    The description's word k is the entry at position k + (largest name position).
    """
    if not lexemes:
        marked = F.array().cast("array<int>")
    else:
        shift = F.coalesce(
            F.array_max(F.transform(F.filter(vec, lambda e: e["weight"] != weight), lambda e: e["pos"])), F.lit(0)
        )
        marked = F.transform(
            F.filter(vec, lambda e: (e["weight"] == weight) & e["lexeme"].isin(lexemes)), lambda e: e["pos"] - shift
        )
    return F.coalesce(_fragments_udf(text, marked), F.lit(""))
