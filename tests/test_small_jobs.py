"""Jobs over the small hand-written catalog, with rows worked out by hand."""

import pytest

from lexora import jobs


@pytest.fixture(scope="module")
def folder(spark, golden, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    for relation, name in jobs.TABLE_FILES.items():
        golden.relation(relation).write.parquet(f"{root}/{name}.parquet")
    return root


def test_counts_of_a_lexeme(spark, folder):
    found = jobs.lexeme_document_frequency(spark, folder).where("lexeme = 'user'").collect()
    assert {(r.entity_type, r.entities, r.occurrences, r.name_entities) for r in found} == {
        ("schema", 2, 2, 2), ("table", 3, 4, 2), ("column", 5, 6, 3)
    }


def test_vocabulary_and_frequent_lexemes(spark, folder):
    sizes = {r.scope: r for r in jobs.vocabulary_size_approx(spark, folder).collect()}
    assert {k: r.entities for k, r in sizes.items()} == {"schema": 3, "table": 5, "column": 7, "all": 15}
    # custom, order, invoic, sale, user, ident, data, audit
    assert sizes["schema"].approx_lexemes == pytest.approx(8, rel=0.05)
    shares = {r.lexeme: r.approx_share for r in jobs.top_lexemes_approx(spark, folder).collect()}
    assert shares["user"] == pytest.approx(10 / 15, abs=0.001) and shares["sale"] == pytest.approx(1 / 15, abs=0.001)


def test_frequency_rank(spark, folder):
    # One description word: 0.4 / (pi^2 / 6).
    assert {tuple(r) for r in jobs.rank_frequency(spark, folder, "customer").collect()} == {
        ("schema", 1, 0.243171), ("table", 2, 0.243171)
    }


def test_search_by_text_or_similar_name(spark, folder):
    rows = jobs.search_hybrid(spark, folder, "customer", "user").orderBy("position").collect()
    assert [(r.entity_type, r.entity_id, r.score) for r in rows] == [
        ("column", 1, 1.0), ("schema", 2, 1.0), ("column", 3, 0.625), ("table", 1, 0.571429), ("column", 5, 0.454545),
        ("schema", 3, 0.454545), ("table", 3, 0.384615), ("schema", 1, 0.243171), ("table", 2, 0.243171),
    ]


def test_tables_of_matching_columns(spark, folder):
    rows = jobs.search_with_parents(spark, folder, "email").orderBy("position").collect()
    assert [(r.result_type, r.entity_id, r.rank, r.total_count) for r in rows] == [("column", 2, 1.4, 2), ("table", 1, 1.12, 2)]
