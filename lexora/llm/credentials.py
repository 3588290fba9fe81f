"""Scans for secrets: known forms, and strings that look random.

``assign``, ``access`` and ``hex`` spans match fixed patterns.  ``entropy`` spans are
parts of long unbroken strings where the Shannon entropy of a sliding window
reaches the limit of the string's character class.  Each piece between signs is also
judged by its own class, so a name or path before a key does not hide it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

from pyspark.sql import DataFrame

from lexora.llm.shared import map_rows, texts_of

KINDS = "assign", "access", "hex", "entropy"
ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
WORDS = re.compile("password|passwd|secret|token|api_?key")
LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")  # holds every access, hex and entropy span
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
PIECE = re.compile(r"[A-Za-z0-9]{20,}")  # of a long string, between signs
LEAST = {"assign": 6, "access": 20, "hex": 24}

WINDOW = 20
# Character classes with the bits per character from which a window looks random.
CLASSES = (
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 3.0),
    (re.compile(r"[0-9a-z]+|[0-9A-Z]+"), 3.7),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.9),
)
# Long strings that are no secrets: words, numbers, UUIDs, dates with times, paths of words.
ALLOWED = tuple(
    re.compile(p)
    for p in (
        # Atomic groups and possessive repeats: each sign run is tried in one way only.
        r"(?>[A-Z]?[a-z]+|[A-Z]+)?(?:[+=/_-]++(?>[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,8})?)*+",
        r"[0-9+/_=-]+",
        r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T_-][0-9-]+Z?",
    )
)
PART = [0.0, *(n * log2(n) for n in range(1, WINDOW + 2))]  # a window gains a character before it loses one


def random_parts(string: str) -> Iterator[tuple[int, int]]:
    """Start and end of each run of windows whose entropy reaches the limit of the string's class."""
    if len(string) < WINDOW or any(p.fullmatch(string) for p in ALLOWED):
        return
    limit = next((bits for chars, bits in CLASSES if chars.fullmatch(string)), CLASSES[-1][1])
    most = (log2(WINDOW) - limit) * WINDOW + 1e-9  # of the sum of n log n over the window's counts
    counts = dict.fromkeys(string, 0)
    total, begin, end = 0.0, -1, -1
    for place, char in enumerate(string):
        total += PART[counts[char] + 1] - PART[counts[char]]
        counts[char] += 1
        first = place - WINDOW
        if first >= 0:
            gone = string[first]
            total += PART[counts[gone] - 1] - PART[counts[gone]]
            counts[gone] -= 1
        if first >= -1 and total <= most:
            if begin >= 0 and first + 1 > end:
                yield begin, end
                begin = -1
            begin, end = begin if begin >= 0 else first + 1, place + 1
    if begin >= 0:
        yield begin, end


def find(text: str) -> list[tuple[int, int, int]]:
    """All spans of a whole text as (start, index in ``KINDS``, end), sorted; ends are exclusive."""
    spans = []
    if WORDS.search(text.lower()):  # the full pattern is slower
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST["assign"]]
    for run in LONG.finditer(text):
        at, string = run.start(), run[0]
        for kind, pattern in ((1, ACCESS), (2, HEX)):
            least = LEAST[KINDS[kind]]
            spans += [(at + m.start(), kind, at + m.end()) for m in pattern.finditer(string) if len(m[0]) >= least]
        random = set(random_parts(string))
        for m in PIECE.finditer(string):
            if m[0] != string:
                random |= {(m.start() + a, m.start() + b) for a, b in random_parts(m[0])}
        spans += [(at + a, 3, at + b) for a, b in random]
    return sorted(spans)


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points) of every document.

    Null texts count as empty; documents without secrets have an empty list.  Repeated rows
    each get a row; an empty table gives an empty result.
    """

    def step(doc_id: int, text: str | None) -> list[tuple]:
        return [(doc_id, [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find(text or "")])]

    return map_rows(texts_of(docs), lambda: step, 'doc_id long, spans array<struct<kind:string,start:long,`end`:long>>')
