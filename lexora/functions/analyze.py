"""Text analysis: tokens, stop words and stems, as Spark column expressions.

Tokenizing and lower-casing run in the JVM (``regexp_extract_all`` and
``lower``).  Stemming runs in one Arrow UDF that takes a whole array of tokens
per row and stems only the distinct words of each Arrow batch, so a hot word
costs one stem per batch and no shuffle is needed to build a vocabulary.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from lexora.functions.stem import stem

# A token is a maximal run of Unicode letters and digits; everything else separates.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# Word runs and separator runs, alternating, for re-assembling marked text.
PIECE_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"

# The 127 English stop words of PostgreSQL's english configuration, in its order.
STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now",
)
_STOP_SET = frozenset(STOP_WORDS)
_TOKEN_RE = regex.compile(TOKEN_PATTERN)

ENGLISH = "english"
SIMPLE = "simple"


def _has_digit(word: str) -> bool:
    return any(unicodedata.category(ch).startswith("N") for ch in word)


def english_lexeme(token: str) -> str | None:
    """Lexeme of one lower-case token, or None for a stop word."""
    if token in _STOP_SET:
        return None
    if _has_digit(token):
        return token
    return stem(token)


def tokenize(text: str | None) -> list[str]:
    """Lower-case tokens of a string (driver-side twin of :func:`token_array`)."""
    if not text:
        return []
    return [t.lower() for t in _TOKEN_RE.findall(text)]


def analyze_text(text: str | None, config: str = ENGLISH) -> list[tuple[str, int]]:
    """(lexeme, position) pairs of a string; stop words keep their position."""
    out = []
    for i, tok in enumerate(tokenize(text), start=1):
        lex = english_lexeme(tok) if config == ENGLISH else tok
        if lex is not None:
            out.append((lex, i))
    return out


def _english_lexemes_arrow(tokens: pa.Array) -> pa.Array:
    if isinstance(tokens, pa.ChunkedArray):
        tokens = tokens.combine_chunks()
    flat = pc.list_flatten(tokens)
    if len(flat) == 0:
        return tokens.cast(pa.list_(pa.string()))
    uniq = pc.unique(flat)
    lexemes = pa.array([None if w is None else english_lexeme(w) for w in uniq.to_pylist()], pa.string())
    mapped = pc.take(lexemes, pc.index_in(flat, value_set=uniq))
    offsets = pc.subtract(tokens.offsets, tokens.offsets[0])
    return pa.ListArray.from_arrays(offsets, mapped, mask=tokens.is_null())


def entries_of_two(first: pa.Array, second: pa.Array, weights: tuple[str, str], config: str = ENGLISH) -> pa.Array:
    """Entries (lexeme, pos, weight) of two fields' tokens; the second's positions go on after the first's last kept one."""
    n, rows, lexemes, places = len(first), [], [], []
    last = np.zeros(n, np.int64)
    for tokens in (first, second):
        if isinstance(tokens, pa.ChunkedArray):
            tokens = tokens.combine_chunks()
        found = _english_lexemes_arrow(tokens) if config == ENGLISH else tokens
        lexeme, row = pc.list_flatten(found), pc.list_parent_indices(found).to_numpy()
        starts = found.offsets.to_numpy() - found.offsets[0].as_py()
        kept = np.flatnonzero(lexeme.is_valid().to_numpy(zero_copy_only=False))
        row = row[kept]
        place = kept - starts[row] + 1 + last[row]
        last[row] = place  # of equal rows the last one counts
        rows.append(row)
        lexemes.append(lexeme.take(pa.array(kept)))
        places.append(place)
    row = np.concatenate(rows)
    order = np.argsort(row, kind="stable")
    entries = pa.StructArray.from_arrays([
        pa.concat_arrays(lexemes).take(pa.array(order)),
        pa.array(np.concatenate(places)[order], pa.int32()),
        pc.if_else(pa.array(order < len(rows[0])), *weights),
    ], ["lexeme", "pos", "weight"])
    ends = np.cumsum(np.bincount(row, minlength=n)[:n])
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), entries)


english_lexemes_udf = F.arrow_udf(_english_lexemes_arrow, ArrayType(StringType()))


def token_array(text: Column) -> Column:
    """Lower-case tokens of a text column; NULL text gives an empty array."""
    raw = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)
    return F.transform(raw, lambda t: F.lower(t))


def lexeme_array(text: Column, config: str = ENGLISH) -> Column:
    """Per-token lexemes; element i belongs to position i+1, NULL marks a dropped stop word."""
    toks = token_array(text)
    if config == SIMPLE:
        return toks
    if config != ENGLISH:
        raise ValueError(f"unknown text search configuration: {config!r}")
    return english_lexemes_udf(toks)


def positioned(lexemes: Column, weight: str, shift: Column | int = 0) -> Column:
    """array<struct<lexeme, pos, weight>> of the kept lexemes, positions shifted."""
    shift_col = shift if isinstance(shift, Column) else F.lit(shift)
    entries = F.transform(
        lexemes,
        lambda x, i: F.struct(
            x.alias("lexeme"), (i + 1 + shift_col).cast("int").alias("pos"), F.lit(weight).alias("weight")
        ),
    )
    return F.filter(entries, lambda e: e["lexeme"].isNotNull())
