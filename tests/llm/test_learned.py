"""Learned operators on held-out documents, and the whole corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from lexora.llm import language, quality, queries
from lexora.session import cut_lineage

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet")
    found = queries.language_identification(spark, FOLDER).where("held_out").join(docs, "doc_id").where("lang is not null")
    share = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert share >= 0.98


def test_language_of_odd_texts(spark):
    rows = [(1, "the river and the stone", "en"), (2, "der Fluss und der Stein", "de"), (3, None, "en"), (4, "12 !?", None), (5, "", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, profiles).collect()}
    assert found == {1: ("en", 1.0), 2: ("de", 1.0), 3: ("und", 0.0), 4: ("und", 0.0), 5: ("und", 0.0)}
    assert language.learn_profiles(docs.limit(0)) == {}
    assert {r.lang_pred for r in language.identify(docs, {}).collect()} == {"und"}
    long = "the river and the stone " * 100_000
    assert language.Nearest(profiles)(long)[0] == "en"


def test_only_texts_in_a_learned_language_stay(spark):
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet").where("lang is not null")
    short = docs.where("lang != 'es' and length(text) between 20 and 80").limit(20).selectExpr("doc_id + 1000000 as doc_id", "text", "cast(null as string) as lang")
    other = [
        (-1, "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto."),
        (-2, "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem."),
    ]
    # Spanish is not learned here: its documents have no label.
    hidden = docs.select("doc_id", "text", F.when(F.col("lang") != "es", F.col("lang")).alias("lang"))
    table = cut_lineage(hidden.union(short).union(spark.createDataFrame(other, "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))))
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, table, FOLDER).collect()}
    spanish = {r.doc_id for r in docs.where("lang = 'es'").collect()}
    assert not kept & {-1, -2} and len(kept & spanish) <= 0.1 * len(spanish)
    assert {r.doc_id for r in table.collect()} - spanish - {-1, -2} == kept - spanish


def test_quality_of_held_out_documents(spark):
    labels = spark.read.parquet(f"{FOLDER}/labels.parquet")
    found = queries.quality_scores(spark, FOLDER).where("held_out").join(labels, "doc_id")
    right = {r.quality: r.share for r in found.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("share")).collect()}
    assert right[1] >= 0.95 and right[0] >= 0.8


def test_quality_of_odd_texts(spark):
    rows = [(1, "plain words here", 1), (2, "### $$$ ###", 0), (3, None, 1), (4, "", None), (5, "x" * 1_000_000, 0)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scores = {r.doc_id: r.score for r in quality.score(labelled, quality.learn(labelled, labelled)).collect()}
    assert scores[1] > 0.5 > scores[2] and scores[3] == scores[4] and all(0 <= s <= 1 for s in scores.values())
    assert quality.learn(labelled, labelled.limit(0)).bias.tolist() == [0, 0]


def test_pipeline_keeps_the_columns_and_removes_copies(spark):
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet")
    kept = [docs]
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept.append(cut_lineage(stage(spark, kept[-1], FOLDER)))
        assert kept[-1].columns == docs.columns
    counts = [k.count() for k in kept]
    assert counts[0] >= counts[1] > counts[2] > counts[3] > 0
    packed = corpus_pipeline.run(spark, FOLDER)
    full = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert full.agg(F.max("n")).first()[0] <= 2048 and full.agg(F.avg("n")).first()[0] > 2000


def test_different_texts_with_one_id_or_none_stay(spark):
    first, second, third = (" ".join(f"{name}{k}" for k in range(60)) for name in "abc")
    rows = [(5, first), (5, second), (5, f"{second} "), (3, f"{first} more"), (None, third), (None, f"{third} {second}"), (None, third), (7, first)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = cut_lineage(corpus_pipeline.without_copies(spark, docs, ""))
    found = sorted((r.doc_id or 0, r.text.strip()) for r in kept.collect())
    assert found == sorted([(0, third), (0, f"{third} {second}"), (3, f"{first} more"), (5, first), (5, second)])
    texts = {r.text.strip() for r in corpus_pipeline.without_near_copies(spark, kept, "").collect()}
    assert texts >= {first, second, third, f"{third} {second}"}


def test_without_labels_only_texts_without_letters_go(spark):
    rows = [(1, "plain words"), (2, "12 !?"), (3, None), (4, "жук")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 4}


def test_stages_take_columns_named_like_their_own(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(1, text, "en", "a", 7, "x", "y", "z"), (2, f"{text} ", "en", "a", 8, "x", "y", "z"), (3, "some other words", "en", "b", 9, None, "y", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _id int, _text string, _digest string, _draw string")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = cut_lineage(stage(spark, docs, ""))
        assert docs.columns[4:] == ["_id", "_text", "_digest", "_draw"]
    assert {(r._id, r._text, r._digest, r._draw) for r in docs.collect()} <= {(8, "x", "y", "z"), (9, None, "y", "z")}


def test_every_stage_takes_odd_rows_and_empty_tables(spark):
    rows = [(1, None, None, None, 1), (1, None, None, None, 1), (2, "", "en", "a", 2), (None, "the same words", "en", None, 3), (3, "the same words", None, "a", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, same int")
    for _, stage in corpus_pipeline.STAGES:
        for table in (docs, docs.limit(0)):
            assert stage(spark, table, "").count() <= 2 * len(rows)
