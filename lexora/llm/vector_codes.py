"""Vector compression: every part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned by Lloyd's iteration over integer vectors, so results are exact and
do not depend on how the rows are dealt out.  Each task puts the same part of its vectors
in a tree of boxes and walks it together with a tree over the codebook.  Distance bounds
between two boxes rule out most entries.  When one entry is left for a box, the box's
stored sum is added to that entry as a whole; only points in leaves with several
possible entries are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexora.llm.shared import map_rows
from lexora.session import cut_lineage

LEAF = 32  # points in a leaf
GROUP = 8  # entries in a leaf of the codebook's tree
BLOCK = 1 << 14  # vectors in one tree
LARGEST = 1 << 27  # of a component, so that squared distances and entry numbers fit in 64 bits

Codebooks = list[np.ndarray]  # of each part: entries x components


def _halved(points: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Indexes of the points as boxes x members for each level of a tree: every box is halved along its longest side.

    The last index may repeat to fill up the boxes.
    """
    depth = max(0, -(-len(points) // leaf) - 1).bit_length()
    order = np.minimum(np.arange(-(-len(points) >> depth) << depth), len(points) - 1)[None]
    levels = [order]
    for _ in range(depth):
        own = points[order]
        side = (own.max(axis=1) - own.min(axis=1)).argmax(axis=1)
        values = np.take_along_axis(own, side[:, None, None], axis=2)[..., 0]
        half = order.shape[1] // 2
        order = np.take_along_axis(order, np.argpartition(values, half, axis=1), axis=1).reshape(-1, half)
        levels.append(order)
    return levels


def _bounds(low: np.ndarray, high: np.ndarray, low_b: np.ndarray, high_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance between boxes."""
    gap = np.maximum(np.maximum(low - high_b, low_b - high), 0)
    reach = np.maximum(high - low_b, high_b - low)
    return (gap * gap).sum(axis=-1), (reach * reach).sum(axis=-1)


class PointTree:
    """One part of a block of vectors, as boxes with the sum and number of their points."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.levels = _halved(points, LEAF)
        filled = self.levels[-1].reshape(-1)
        self.real = np.zeros(len(filled), bool)
        self.real[np.unique(filled, return_index=True)[1]] = True
        self.real = self.real.reshape(self.levels[-1].shape)
        own = points[self.levels[-1]]
        low, high = own.min(axis=1), own.max(axis=1)
        total, number = (own * self.real[..., None]).sum(axis=1), self.real.sum(axis=1)
        self.boxes = [(low, high, total, number)]
        for _ in self.levels[1:]:
            low, high = low.reshape(-1, 2, low.shape[1]).min(axis=1), high.reshape(-1, 2, high.shape[1]).max(axis=1)
            total, number = total.reshape(-1, 2, total.shape[1]).sum(axis=1), number.reshape(-1, 2).sum(axis=1)
            self.boxes.append((low, high, total, number))
        self.boxes.reverse()

    def walk(self, entries: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Every box that belongs to one entry as (level, boxes, entries), then (-1, points, entries) for what is left.

        Equal distances go to the first entry.
        """
        groups = _halved(entries, GROUP)[-1]
        group_low, group_high = entries[groups].min(axis=1), entries[groups].max(axis=1)
        open_boxes = np.zeros(1, np.int64)
        for level, (low, high, *_) in enumerate(self.boxes):
            low, high = low[open_boxes, None], high[open_boxes, None]
            near, far = _bounds(low, high, group_low, group_high)
            box, group = np.nonzero(near <= far.min(axis=1, keepdims=True))
            possible = np.zeros((len(open_boxes), len(entries)), bool)
            possible[box[:, None], groups[group]] = True
            near, far = _bounds(low, high, entries, entries)
            possible &= near <= far.min(axis=1, keepdims=True)
            one = possible.sum(axis=1) == 1
            yield level, open_boxes[one], possible[one].argmax(axis=1)
            open_boxes, possible = open_boxes[~one], possible[~one]
            if level + 1 < len(self.boxes):
                open_boxes = np.concatenate((2 * open_boxes, 2 * open_boxes + 1))
        if len(open_boxes):
            box, entry = np.nonzero(possible)
            apart = self.points[self.levels[-1][open_boxes[box]]] - entries[entry, None]
            ranked = (apart * apart).sum(axis=2) * len(entries) + entry[:, None]
            best = np.minimum.reduceat(ranked, np.flatnonzero(np.diff(box, prepend=-1)), axis=0) % len(entries)
            real = self.real[open_boxes]
            yield -1, self.levels[-1][open_boxes][real], best[real]

    def sums(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum and number of the points nearest to each entry."""
        totals, numbers = np.zeros_like(entries), np.zeros(len(entries), np.int64)
        for level, own, entry in self.walk(entries):
            total, number = self.boxes[level][2:] if level >= 0 else (self.points, np.ones(len(self.points), np.int64))
            np.add.at(totals, entry, total[own])
            np.add.at(numbers, entry, number[own])
        return totals, numbers

    def codes(self, entries: np.ndarray) -> np.ndarray:
        """The nearest entry of every point."""
        out = np.empty(len(self.points), np.int64)
        for level, own, entry in self.walk(entries):
            if level < 0:
                out[own] = entry
            else:
                out[self.levels[level][own]] = entry[:, None]
        return out


def _cut(vectors: list[list[int]], width: int, parts: int) -> list[np.ndarray]:
    """The parts of vectors; shorter vectors end in zeros."""
    table = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(table, vectors):
        row[: len(vector)] = vector
    if table.size and max(-int(table.min()), int(table.max())) >= LARGEST:
        raise ValueError(f"components must be smaller than {LARGEST}")
    return [table[:, k * width // parts : (k + 1) * width // parts] for k in range(parts)]


def learn(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> Codebooks:
    """Codebooks for ``vectors`` (``vec_id``, ``vector`` of integers), which start as the vectors with the smallest ids.

    Each round assigns all parts and moves every entry to the floor of its parts' mean;
    entries without parts stay.  With fewer vectors there are fewer entries; with none, no codebooks.
    """
    width = vectors.agg(F.max(F.size("vector"))).first()[0]
    first = vectors.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()
    if not first:
        return []
    books = _cut([r.vector for r in first], width, parts)
    for _ in range(rounds):
        found = map_rows(vectors.select("vector"), lambda: _Totals(books, width), "part int, entry int, place int, total long, n long", at_end=True)
        rows = found.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()
        books = [book.copy() for book in books]
        for r in rows:  # one for each component of the codebooks
            books[r.part][r.entry, r.place] = r.total // r.n
    return books


class _Totals:
    """Adds up the parts of a task's vectors by their nearest entry, one block at a time."""

    def __init__(self, books: Codebooks, width: int):
        self.books, self.width, self.waiting = books, width, []
        self.totals, self.numbers = [np.zeros_like(b) for b in books], [np.zeros(len(b), np.int64) for b in books]

    def __call__(self, *vector: list[int]) -> list[tuple]:
        self.waiting.extend(vector)
        if self.waiting and (len(self.waiting) == BLOCK or not vector):
            for k, points in enumerate(_cut(self.waiting, self.width, len(self.books))):
                total, number = PointTree(points).sums(self.books[k])
                self.totals[k] += total
                self.numbers[k] += number
            self.waiting = []
        if vector:
            return []
        return [
            (part, int(entry), place, int(total[entry, place]), int(number[entry]))
            for part, (total, number) in enumerate(zip(self.totals, self.numbers))
            for entry in np.flatnonzero(number) for place in range(total.shape[1])
        ]


class _Codes:
    """Codes and errors of a task's vectors, one block at a time."""

    def __init__(self, books: Codebooks, width: int):
        self.books, self.width, self.waiting = books, width, []

    def __call__(self, *row) -> Iterator[tuple]:
        if row:
            self.waiting.append(row)
        if not self.waiting or row and len(self.waiting) < BLOCK:
            return iter(())
        *carried, vectors = zip(*self.waiting)
        codes, errors = np.empty((len(vectors), len(self.books)), np.uint8), np.zeros(len(vectors), np.int64)
        for k, points in enumerate(_cut(vectors, self.width, len(self.books))):
            own = PointTree(points).codes(self.books[k])
            codes[:, k], apart = own, points - self.books[k][own]
            errors += (apart * apart).sum(axis=1)
        self.waiting = []
        return zip(*carried, map(bytes, codes), errors.tolist())


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """Replace ``vector`` by ``codes`` (a byte for each part) and ``error``, the squared distance to the coded vector.

    Repeated rows each get a row; an empty table gives an empty result.
    """
    width = sum(book.shape[1] for book in books)
    carried = vectors.drop("vector")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in carried.schema), "codes binary", "error long"])
    return map_rows(vectors.select(*carried.columns, "vector"), lambda: _Codes(books, width), schema, at_end=True)


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, Codebooks]:
    """Learn codebooks of up to 256 entries and encode all vectors with them; other columns stay."""
    vectors = cut_lineage(vectors)
    books = learn(vectors, parts, entries, rounds)
    return encode(vectors, books), books


def decode(codes: bytes, books: Codebooks) -> np.ndarray:
    """The coded vector."""
    return np.concatenate([book[code] for book, code in zip(books, codes)])
