"""The hand-written golden catalog: vectors, both searches, pages, roll-ups and listings."""

import pytest
from lexora.jobs import schemas_of_owner
from lexora.operators.vectors import vector_backfill
from lexora.plans.search import page_summary, search, search_catalog, search_unpaged, flagship_hits
from lexora.sources.catalog import Catalog, validate_catalog

VECTORS = {
    ("schema", 1): "sale:1A custom:2B order:3B invoic:5B",
    ("schema", 2): "user:1A ident:2B data:3B",
    ("schema", 3): "audit:1A user:2A",
    ("table", 1): "user:1A regist:2B user:3B account:4B",
    ("table", 2): "order:1A purchas:2B made:3B custom:6B",
    ("table", 3): "user:1A account:2A admin:3B set:4B",
    ("table", 4): "session:1A login:2B histori:3B user:6B",
    ("table", 5): "invoic:1A",
    ("column", 1): "user:1A login:2B handl:3B",
    ("column", 2): "email:1A email:2B user:5B",
    ("column", 3): "user:1A id:2A user:4B place:6B order:8B",
    ("column", 4): "note:1A free:2B text:3B user:6B",
    ("column", 5): "admin:1A user:2A account:3B holder:4B",
    ("column", 6): "creat:1A session:2B start:3B",
    ("column", 7): "total:1A",
}

FLAGSHIP = [
    ("user", {}, "s2=10 s3=9 t1=8.4 c1=8 t3=8 c3=7.9 c5=7 t2=6.4 t4=4.4 c2=3.4 c4=3.4"),
    ("user account", {}, "t3=5 t1=4.4 c5=3.571429"),
    ('"user account"', {}, "t3=5 t1=4.4 c5=3.571429"),
    ("user AND profile", {}, ""),
    ("user OR customer", {}, "s2=6 s3=6 s1=5.4 t1=5.4 t3=5 t2=4.4 c3=4.4 t4=4.4 c1=4 c5=4 c2=3.4 c4=3.4"),
    ("user -admin", {}, "t2=6.4 s2=6 s3=6 t1=5.4 c3=4.4 t4=4.4 c1=4 c2=3.4 c4=3.4"),
    ("(user OR customer) AND email", {}, "t2=6.4 s2=6 s3=6 t1=5.4 t3=5 c3=4.4 t4=4.4 c1=4 c5=4 c2=3.4 c4=3.4"),
    ("user_account", {}, "t3=9 t1=4.4 c5=3.571429"),
    ('"account user"', {}, ""),
    ("user order", {}, "t2=5.6 c3=3.1"),
    ("-user", {}, "t4=5.5 s1=5 t2=4 t5=4 c7=3 c6=3"),
    ("user", {"owner_id": 2}, "s2=10 s3=9 c3=7.9 t2=6.4 c4=3.4"),
    ("user", {"schema_id": 3}, "s2=10 s3=9 t4=4.4"),
]


def keyed(rows):
    def num(x):
        return f"{x:.6f}".rstrip("0").rstrip(".")

    return " ".join(f"{r.result_type[0]}{r.entity_id}={num(r.rank)}" for r in rows)


def test_vectors(golden):
    got = {
        (r.entity_type, r.entity_id): " ".join(f"{e.lexeme}:{e.pos}{e.weight}" for e in r.search_vector)
        for r in vector_backfill(golden).collect()
    }
    assert got == VECTORS


@pytest.mark.parametrize("q,filters,expected", FLAGSHIP)
def test_flagship_order(golden_index, q, filters, expected):
    rows = search_unpaged(golden_index, q, **filters).orderBy("position").collect()
    assert keyed(rows) == expected
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))


def test_search_catalog(golden_index):
    rows = search_catalog(golden_index, "user").orderBy("position").collect()
    assert keyed(rows) == "c3=1.4 t1=1.4 t2=1.26 c5=1 c1=1 s3=1 s2=1 t3=1 c2=0.4 c4=0.4 t4=0.4"
    rows = search_catalog(golden_index, "user", owner_id=2).orderBy("position").collect()
    assert keyed(rows) == "c3=1.4 t2=1.26 c4=0.4"
    assert all(r.total_count == 3 for r in rows)
    without = search_catalog(golden_index, "user", include_parent_tables=False).collect()
    assert {(r.result_type, r.entity_id) for r in without} == {
        ("column", 3), ("table", 1), ("column", 5), ("column", 1), ("schema", 3), ("schema", 2), ("table", 3),
        ("column", 2), ("column", 4), ("table", 4)}


def test_matched_columns_and_highlights(golden_index):
    rows = {(r.result_type, r.entity_id): r for r in search(golden_index, "user", page_size=20).collect()}
    t2 = rows[("table", 2)]
    assert [(m.id, m.name, m.name_highlight) for m in t2.matched_columns] == [
        (3, "user_id", "<mark>user</mark>_id"), (4, "notes", "notes")]
    assert t2.description_highlight == "Purchases made by a customer"
    assert rows[("table", 1)].name_highlight == "<mark>users</mark>"
    assert rows[("schema", 3)].description_highlight == ""
    assert rows[("table", 3)].owner_id is None and rows[("table", 3)].owner_name is None
    assert all(r.matched_columns is None for k, r in rows.items() if k != ("table", 2))
    for r in rows.values():
        assert r.name_highlight.replace("<mark>", "").replace("</mark>", "") == r.name


def test_pages(golden_index):
    page3 = search(golden_index, "user", page_no=3, page_size=4).orderBy("position").collect()
    assert keyed(page3) == "t4=4.4 c2=3.4 c4=3.4" and {r.total_count for r in page3} == {11}
    assert search(golden_index, "user", page_no=4, page_size=4).count() == 0
    summary = page_summary(flagship_hits(golden_index, "user"), "user", 4, 4).first()
    assert (summary.total_count, summary.total_pages, summary.page) == (11, 3, 4)
    empty = page_summary(flagship_hits(golden_index, "the"), "the", 1, 20).first()
    assert (empty.total_count, empty.total_pages, empty.query) == (0, 0, "the")
    with pytest.raises(ValueError):
        search(golden_index, "", page_no=1)
    with pytest.raises(ValueError):
        search(golden_index, "user", page_no=0)
    with pytest.raises(ValueError):
        search(golden_index, "user", page_size=101)
    same = search(golden_index, "user", include_parent_tables=False).collect()
    assert keyed(sorted(same, key=lambda r: r.position)) == FLAGSHIP[0][2]


def test_schemas_by_owner(golden):
    assert [r.id for r in schemas_of_owner(golden, 1).orderBy("position").collect()] == [3, 2]
    assert [r.id for r in schemas_of_owner(golden, 2).orderBy("position").collect()] == [1]
    assert schemas_of_owner(golden, 3).count() == 0


def test_validation_rules(spark, golden):
    # one made-up bad row per rule
    o = golden.owners.unionByName(spark.createDataFrame([(4, "Dup Mail", "ada@example.com", None)], golden.owners.schema))
    s = golden.schemas.unionByName(
        spark.createDataFrame([(3, "audit_user", "changed", None), (9, None, None, None)], golden.schemas.schema)
    )
    t = golden.tables.unionByName(spark.createDataFrame(
        [(6, "x" * 256, None, 1, None, None), (7, "lost", None, 99, None, None), (8, "orphaned", None, 1, 77, None)],
        golden.tables.schema))
    c = golden.columns.unionByName(spark.createDataFrame([(8, "c", None, 55, None)], golden.columns.schema))
    got = {(r.relation, r.rule, r.id) for r in validate_catalog(Catalog(o, s, t, c)).collect()}
    assert got == {
        ("owners", "duplicate_email", 1), ("owners", "duplicate_email", 4), ("schemas", "duplicate_id", 3),
        ("schemas", "null_name", 9), ("tables", "name_too_long", 6), ("tables", "orphan_schema", 7),
        ("tables", "orphan_owner", 8), ("columns", "orphan_table", 8),
    }
    assert validate_catalog(golden).count() == 0
