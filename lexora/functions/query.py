"""Web-style search strings.

Grammar: bare words are ANDed, ``"..."`` is a phrase (an unclosed quote runs
to the end), ``or`` in any case between items separates clauses, and a ``-``
directly before a word or phrase negates it.  Parentheses and punctuation only
separate words; ``and`` and ``not`` are ordinary stop words.  A white-space run
that holds several tokens (``user_account``) is a phrase.  Every query is an OR
of clauses, each an AND of possibly negated items.

The parser is a small per-string helper.  Single searches parse their string
once on the driver and fold it into column expressions; batch searches call it
per distinct string inside a Pandas UDF.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from lexora.functions.analyze import ENGLISH, analyze_text, tokenize


@dataclass(frozen=True)
class Item:
    """A word or phrase: lexemes with offsets from the first one."""

    negated: bool
    terms: tuple[tuple[str, int], ...]

    @property
    def lexemes(self) -> tuple[str, ...]:
        return tuple(t[0] for t in self.terms)

    @property
    def max_offset(self) -> int:
        return max(t[1] for t in self.terms)


@dataclass(frozen=True)
class Clause:
    items: tuple[Item, ...]

    @property
    def positive(self) -> tuple[Item, ...]:
        return tuple(i for i in self.items if not i.negated)

    @property
    def negative(self) -> tuple[Item, ...]:
        return tuple(i for i in self.items if i.negated)


@dataclass(frozen=True)
class ParsedQuery:
    text: str
    clauses: tuple[Clause, ...] = field(default_factory=tuple)

    @property
    def is_empty(self) -> bool:
        return not self.clauses

    @property
    def positive_lexemes(self) -> list[str]:
        return sorted({lx for c in self.clauses for i in c.positive for lx in i.lexemes})

    @property
    def all_lexemes(self) -> list[str]:
        return sorted({lx for c in self.clauses for i in c.items for lx in i.lexemes})

    @property
    def has_negation_only_clause(self) -> bool:
        return any(not c.positive for c in self.clauses)

    @property
    def sums_weights(self) -> bool:
        """Whether every occurrence of a positive lexeme is a cover of its own."""
        alone = all(len(c.positive) == 1 and len(c.positive[0].terms) == 1 for c in self.clauses if c.positive)
        excluded = {lx for c in self.clauses if not c.positive for i in c.negative for lx in i.lexemes}
        return (alone or self.has_negation_only_clause) and not excluded & set(self.positive_lexemes)

    @property
    def has_phrase(self) -> bool:
        return any(len(i.terms) > 1 for c in self.clauses for i in c.items)


_OR = object()


def _analyze_item(text: str, negated: bool, config: str) -> Item | None:
    pairs = analyze_text(text, config)
    if not pairs:
        return None
    first = pairs[0][1]
    return Item(negated, tuple((lex, pos - first) for lex, pos in pairs))


def _lex(q: str):
    """Yield (negated, raw item text) pairs and _OR markers."""
    i, n = 0, len(q)
    while i < n:
        ch = q[i]
        if ch.isspace() or ch in "()":  # parentheses before an item only separate
            i += 1
            continue
        if ch == '"':
            j = q.find('"', i + 1)
            j = n if j < 0 else j
            yield (False, q[i + 1 : j])
            i = j + 1
            continue
        j = i
        while j < n and not q[j].isspace() and q[j] != '"':
            j += 1
        run = q[i:j]
        if run == "-" and j < n and q[j] == '"':
            k = q.find('"', j + 1)
            k = n if k < 0 else k
            yield (True, q[j + 1 : k])
            i = k + 1
            continue
        if run.startswith("-"):
            yield (True, run[1:])
        elif tokenize(run) == ["or"]:
            yield _OR
        else:
            yield (False, run)
        i = j


def parse_query(q: str | None, config: str = ENGLISH) -> ParsedQuery:
    """Parse a web-style search string into clauses of analyzed items."""
    if q is None:
        return ParsedQuery("", ())
    clauses: list[Clause] = []
    current: list[Item] = []
    for tok in _lex(q):
        if tok is _OR:
            if current:
                clauses.append(Clause(tuple(current)))
            current = []
            continue
        item = _analyze_item(tok[1], tok[0], config)
        if item is not None:
            current.append(item)
    if current:
        clauses.append(Clause(tuple(current)))
    return ParsedQuery(q, tuple(clauses))
