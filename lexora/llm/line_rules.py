"""Quality rules that clean a text line by line first, with DataFrame operations only.

Each line is judged on its own: running text ends a sentence somewhere, menus are
short entries between separators, shouted or garbled lines have signs on every
few words, and boilerplate repeats well-known phrases.  Lines that fail are taken
out.  A document goes if that takes too much of its text, or if it is too short or
repeats itself.  All steps work inside a row, so nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexora.llm.shared import texts_of

BLANK = r"\x20\x09-\x0D"
WORD = f"[^{BLANK}]+"
SYMBOLS = "#*$%&|<>"
# Java searches classes of signs up to U+00FF much faster than others, so those come first or apart.
SENTENCE_END = rf"""[.!?]["'»)\]]*(?:[{BLANK}]|$)""", "[…。！？।؟”’]"
SEPARATORS = "|", "||", "»", ">>", ">", "·", "/", "//", "•"  # standing alone
SEPARATOR = "[|»>·/]", "•"
SIGNS = r"[!?#*$%&<>=~^]{2}"
BOILERPLATE = (
    "all rights reserved", "cookie policy", "uses cookies", "use of cookies", "privacy policy", "terms of use",
    "terms of service", "enable javascript", "licensed under", "lorem ipsum", "click here", "sign up for our",
)
WINDOW = 3  # words
LEAST_WORDS = 50
MOST_REPEATED = 0.5  # of the words
MOST_LOST = 0.3  # of the characters in words


def _boilerplate(lower: Column) -> Column:
    return reduce(Column.__or__, (F.contains(lower, F.lit(phrase)) for phrase in BOILERPLATE))


def _has(text: Column, patterns: tuple[str, ...]) -> Column:
    return reduce(Column.__or__, (F.regexp_like(text, F.lit(p)) for p in patterns))


def good_line(line: Column) -> Column:
    """Whether a line, a struct of its ``text`` and ``words``, passes the punctuation and navigation rules.

    A line without words does.  Words are only counted in lines with such signs.
    """
    words, text = line["words"], line["text"]
    signs = F.size(F.filter(words, lambda w: F.regexp_like(w, F.lit(SIGNS))))
    separators = F.size(F.filter(words, lambda w: w.isin(*SEPARATORS)))
    return (F.size(words) == 0) | (
        _has(text, SENTENCE_END)
        & (~F.regexp_like(text, F.lit(SIGNS)) | (4 * signs < F.size(words)))
        & (~_has(text, SEPARATOR) | (separators < 2) | (8 * separators < F.size(words)))
    )


def _characters(words: str) -> Column:
    """Code points of all words."""
    return F.length(F.array_join(words, "")).cast("long")


def _repeated_words(words: DataFrame) -> DataFrame:
    """Replace ``words`` by ``n_repeat_words``, the number of words in windows that occur twice or more.

    Windows are sorted by a 64-bit hash, so equal ones are neighbours.  Every column is used
    more than once by the next, which keeps Spark from computing it again for each element.
    """
    window = F.transform(
        "hashes", lambda h, i: F.struct(F.xxhash64(h, *(F.get("hashes", i + k) for k in range(1, WINDOW))).alias("h"), i.alias("i"))
    )
    whole = F.greatest(F.size("hashes") - WINDOW + 1, F.lit(0))  # the last ones lack words
    return (
        words.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("sorted", F.sort_array(F.slice(window, F.lit(1), whole)))
        .withColumn("equal", F.expr("filter(transform(sorted, (x, k) -> if(x.h = get(sorted, k + 1).h, k, null)), k -> k is not null)"))
        .withColumn("places", F.expr("sort_array(array_distinct(flatten(transform(equal, k -> array(sorted[k].i, sorted[k + 1].i)))))"))
        .withColumn("n_repeat_words", F.expr(
            f"aggregate(transform(places, (x, k) -> least({WINDOW}, coalesce(get(places, k + 1) - x, {WINDOW}))), 0L, (n, x) -> n + x)"
        ))
        .drop("words", "hashes", "sorted", "equal", "places")
    )


def clean(docs: DataFrame) -> DataFrame:
    """Every document with its measures, the verdict ``kept`` and ``cleaned``, the text without failed lines.

    Measures of the whole text: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one) and ``n_repeat_words``.  ``base_failed`` marks texts
    that are too short or repeat too much; ``lost`` is the share of ``word_chars`` in failed lines.  A null text
    counts as empty and fails.  Repeated rows each get a row; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.transform(
        F.split(text, "\n", -1), lambda t: F.struct(t.alias("text"), F.regexp_extract_all(t, F.lit(WORD), F.lit(0)).alias("words"))
    )
    symbols = reduce(Column.__add__, (F.length(text) - F.length(F.replace(text, F.lit(c), F.lit(""))) for c in SYMBOLS))
    measured = (
        texts_of(docs).select("doc_id", lines.alias("lines"), symbols.cast("long").alias("n_symbols"), F.lower(text).alias("lower"))
        .withColumn("suspect", _boilerplate(F.col("lower"))).drop("lower")
        .withColumn("good", F.filter("lines", good_line))
        .withColumn("good", F.when(F.col("suspect"), F.filter("good", lambda line: ~_boilerplate(F.lower(line["text"])))).otherwise(F.col("good")))
        .withColumn("worded", F.expr("transform(filter(lines, x -> size(x.words) > 0), x -> x.text)"))
        .select(
            "doc_id", "n_symbols", F.array_join("good.text", "\n").alias("cleaned"),
            F.flatten("lines.words").alias("words"), F.flatten("good.words").alias("good_words"),
            (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"),
        )
        .withColumns({"n_words": F.size("words").cast("long"), "word_chars": _characters("words"), "good_chars": _characters("good_words")})
        .drop("good_words")
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (
        _repeated_words(measured)
        .withColumn("base_failed", failed)
        .withColumn("lost", F.coalesce(1 - F.try_divide("good_chars", "word_chars"), F.lit(0.0)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= MOST_LOST))
        .drop("good_chars")
    )
