"""Stemming, stop words, tokenizing and the web-style query grammar."""

from lexora.functions.analyze import analyze_text, english_lexeme, tokenize
from lexora.functions.query import parse_query
from lexora.functions.stem import stem

PORTER2 = {
    "created": "creat", "registered": "regist", "purchases": "purchas", "history": "histori", "settings": "set",
    "identity": "ident", "customer": "custom", "handle": "handl", "large": "larg", "economy": "economi",
    "invoices": "invoic", "notes": "note", "sales": "sale", "orders": "order", "session": "session",
    "placed": "place", "caresses": "caress", "ponies": "poni", "ties": "tie", "cats": "cat", "agreed": "agre",
    "hopping": "hop", "tanned": "tan", "falling": "fall", "filing": "file", "happy": "happi", "sky": "sky",
    "relational": "relat", "generously": "generous", "generate": "generat", "communication": "communic",
    "arsenal": "arsenal", "knightly": "knight", "consignment": "consign", "skies": "sky", "dying": "die",
    "innings": "inning", "proceeding": "proceed", "cry": "cri", "by": "by", "say": "say", "beautifully": "beauti",
}


def test_porter2_words():
    assert {w: stem(w) for w in PORTER2} == PORTER2


def test_stop_words_and_digits():
    assert english_lexeme("the") is None and english_lexeme("now") is None
    assert english_lexeme("should") is None
    assert english_lexeme("v2users") == "v2users"
    assert english_lexeme("users") == "user"


def test_tokens_split_on_underscore_and_keep_positions():
    assert analyze_text("user_id") == [("user", 1), ("id", 2)]
    assert analyze_text("created_at") == [("creat", 1)]
    assert analyze_text("The user of the account") == [("user", 2), ("account", 5)]
    assert tokenize("Héllo-WÖRLD 名前") == ["héllo", "wörld", "名前"]


def test_grammar_or_phrase_negation():
    pq = parse_query('(user OR customer) AND email')
    assert [[i.terms for i in c.items] for c in pq.clauses] == [[(("user", 0),)], [(("custom", 0),), (("email", 0),)]]
    pq = parse_query('"user of account" -admin')
    (c,) = pq.clauses
    assert c.items[0].terms == (("user", 0), ("account", 2)) and not c.items[0].negated
    assert c.items[1].negated and c.items[1].terms == (("admin", 0),)
    assert parse_query("user_account").clauses[0].items[0].terms == (("user", 0), ("account", 1))
    assert parse_query("the").is_empty and parse_query('""').is_empty and parse_query("OR").is_empty
    assert parse_query("-").is_empty
    assert parse_query("-user").has_negation_only_clause
    assert len(parse_query("or user or or admin or").clauses) == 2
    assert parse_query('"unclosed phrase').clauses[0].items[0].terms == (("unclos", 0), ("phrase", 1))
