"""Spelling suggestions: for every asked word that no text holds, the most similar known one.

Words are compared by their trigrams.  Two sets with a similarity of s or more share at least a share s of the
larger one, so if each set is ordered from rare to frequent trigrams, the two have one in common among the
first few.  Only words that meet there, and whose sizes can fit, are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexora.functions.analyze import STOP_WORDS, english_lexemes_udf, token_array
from lexora.operators.fuzzy import SIMILARITY_THRESHOLD, similarity, trigrams
from lexora.session import cut_lineage


def words_of(text: Column) -> Column:
    """Distinct lower-case words without stop words, not stemmed."""
    return F.array_distinct(F.filter(token_array(text), lambda w: ~w.isin(*STOP_WORDS)))


def most_similar(asked: DataFrame, known: DataFrame, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """(word, suggestion, similarity) for each ``word`` of ``asked`` with a word of ``known`` (``word``, ``uses``) at the threshold.

    Ties go to the word with more uses, then to the bytewise smaller one.
    """
    sets = asked.select("word", F.lit(True).alias("asked"), F.lit(0).cast("bigint").alias("uses")).unionByName(
        known.select("word", F.lit(False).alias("asked"), F.col("uses").cast("bigint"))
    )
    sets = cut_lineage(sets.withColumn("grams", trigrams(F.col("word"))))
    frequency = cut_lineage(sets.where("not asked").select(F.explode("grams").alias("gram")).groupBy("gram").agg(F.count("*").alias("often")))
    # The first n - ceil(s n) + 1 trigrams of n, from rare to frequent.
    ranked = (
        sets.select("word", "asked", F.size("grams").alias("n"), F.explode("grams").alias("gram")).join(frequency, "gram", "left")
        .groupBy("word", "asked", "n").agg(F.sort_array(F.collect_list(F.struct(F.coalesce("often", F.lit(0)).alias("often"), "gram"))).alias("ranked"))
        .select("word", "asked", "n", F.explode(F.slice("ranked", F.lit(1), F.col("n") - F.ceil(F.col("n") * threshold - 1e-9).cast("int") + 1)).alias("g"))
        .select("word", "asked", "n", "g.gram")
    )
    a = ranked.where("asked").select(F.col("word").alias("word"), F.col("n").alias("n"), "gram")
    b = ranked.where("not asked").select(F.col("word").alias("suggestion"), F.col("n").alias("m"), "gram")
    fits = F.least("n", "m") >= threshold * F.greatest("n", "m") - 1e-9
    pairs = a.join(b, "gram").where(fits).select("word", "suggestion").distinct()
    mine = sets.where("asked").select("word", F.col("grams").alias("own"))
    theirs = sets.where("not asked").select(F.col("word").alias("suggestion"), "uses", "grams")
    scored = pairs.join(mine, "word").join(theirs, "suggestion").withColumn("similarity", similarity(F.col("own"), F.col("grams")))
    # The greatest of (similarity, uses), then the smallest word among its equals.
    scored = cut_lineage(scored.where(F.col("similarity") >= threshold).select("word", "suggestion", F.struct("similarity", "uses").alias("score")))
    best = scored.groupBy("word").agg(F.max("score").alias("score"))
    return scored.join(best, ["word", "score"]).groupBy("word", "score").agg(F.min("suggestion").alias("suggestion")).select(
        "word", "suggestion", "score.similarity"
    )


def spelling_suggestions(requests: DataFrame, names: DataFrame, postings: DataFrame) -> DataFrame:
    """One row for each word of the valid ``requests`` whose lexeme has no postings, with its most similar word in ``names``."""
    words = requests.select("request_id", F.explode(words_of(F.col("q"))).alias("word"))
    counted = cut_lineage(words.groupBy("word").agg(F.count_distinct("request_id").alias("requests")))
    stemmed = counted.withColumn("lexeme", english_lexemes_udf(F.array("word"))[0])
    asked = cut_lineage(stemmed.join(postings.select("lexeme").distinct(), "lexeme", "left_anti").select("word", "requests"))
    known = names.select(F.explode(words_of(F.col("name"))).alias("word")).groupBy("word").agg(F.count("*").alias("uses"))
    return asked.join(most_similar(asked, known), "word", "left").select(
        "word", "requests", "suggestion", F.round("similarity", 6).alias("similarity")
    )
