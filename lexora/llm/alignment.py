"""Alignment of two tokenizers' tokens over the same text, and counts of the ids that end together.

Both token lists are given as arrays of byte ends.  While tokens match one to one, the two
arrays agree at a constant shift between their indexes; such a stretch is jumped in
steps that double as long as whole slices are equal and then halve.  Where they differ, a short
walk goes on to the next common end, which closes an irregular group and sets the new shift.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexora.llm.shared import map_rows, texts_of
from lexora.session import cut_lineage

# How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WIDTH = 1 << 16  # more than the ids of either vocabulary
LONG_BLANK = re.compile(r"\s{1000}")
SPACE = "▁"
TOKENS = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
_loaded: dict[tuple[str, bytes], Tokenizers] = {}


def _byte_signs() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: its own if it can be seen, else one from U+0100 on."""
    seen = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _with_lengths(tokens: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    return tokens, np.array([len(t) for t in tokens])


class Tokenizers:
    """Both tokenizers with the bytes of every id; no text is taken for a special token."""

    def __init__(self, byte_level: str, pieces: bytes):
        signs = _byte_signs()
        vocabulary = {bytes(signs[c] for c in token): i for token, i in json.loads(byte_level)["model"]["vocab"].items() if all(c in signs for c in token)}
        special = {t["id"] for t in json.loads(byte_level)["added_tokens"]}
        vocabulary = {token: i for token, i in vocabulary.items() if i not in special}
        self.first = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        self.slower = Tokenizer.from_str(byte_level)
        self.slower.encode_special_tokens = True  # their strings in a text are ordinary text
        of_first = {i: token for token, i in vocabulary.items()}
        self.first_bytes = _with_lengths([of_first.get(i, b"") for i in range(WIDTH)])
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.second_bytes = _with_lengths([
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))
        ])

    def first_ids(self, text: str) -> list[int]:
        """Ids of the first tokenizer.  The faster library gives up on very long runs of white space."""
        if LONG_BLANK.search(text):
            return self.slower.encode(text, add_special_tokens=False).ids
        return self.first.encode_ordinary(text)

    def __call__(self, text: str | None) -> list[np.ndarray]:
        """Ids and byte ends of both; nothing if either one's bytes are not those of a space and the text."""
        if not text:
            return []
        data, out = f" {text}".encode(), []
        both = (self.first_ids(f" {text}"), *self.first_bytes), (self.second.encode(text, num_threads=1), *self.second_bytes)
        for ids, known, lengths in both:
            ids = np.array(ids)
            ends = np.cumsum(lengths[ids])
            if ends[-1:] != len(data) or b"".join(map(known.__getitem__, ids.tolist())) != data:
                return []
            out += [ids, ends]
        return out


def align(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Cut two lists of ends, with an equal last one, into groups; the index after each group's last token in both."""
    stops_a, stops_b, i, j = [], [], 0, 0
    while i < len(a):
        end, other = a[i], b[j]
        if end == other:
            begin, shift, step = i, j - i, 1
            while i < len(a) and a[i : i + step] == b[j : j + step]:
                i, j, step = i + step, j + step, 2 * step
            while step > 1 and i < len(a):
                step //= 2
                if a[i : i + step] == b[j : j + step]:
                    i, j = i + step, j + step
            i = min(i, len(a))
            stops_a.extend(range(begin + 1, i + 1))
            stops_b.extend(range(begin + shift + 1, i + shift + 1))
        else:
            while end != other:
                if end < other:
                    i += 1
                    end = a[i]
                else:
                    j += 1
                    other = b[j]
            i, j = i + 1, j + 1
            stops_a.append(i)
            stops_b.append(j)
    return stops_a, stops_b


class Grouped:
    """Writes groups as ``a1,a2|b1;a3|b2,b3`` in decimal ids."""

    def __init__(self):
        # A row of characters for each id with each of the signs that may follow, filled up with zeros.
        self.signs = np.array([f"{i}{sign}" for i in range(WIDTH) for sign in ",|;"], "S6").view(np.uint8).reshape(-1, 6)

    def __call__(self, ids_a: np.ndarray, ids_b: np.ndarray, stops_a: np.ndarray, stops_b: np.ndarray) -> bytes:
        last_a, last_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
        last_a[stops_a - 1], last_b[stops_b - 1] = 1, 2
        before_a = np.repeat(np.concatenate(([0], stops_b[:-1])), np.diff(stops_a, prepend=0))
        before_b = np.repeat(stops_a, np.diff(stops_b, prepend=0))
        tokens = np.empty(len(ids_a) + len(ids_b), np.int64)
        tokens[np.arange(len(ids_a)) + before_a] = 3 * ids_a + last_a
        tokens[np.arange(len(ids_b)) + before_b] = 3 * ids_b + last_b
        characters = self.signs[tokens].reshape(-1)
        return characters[characters != 0].tobytes()[:-1]


def tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Numbers of tokens and groups of every text, a digest of its groups, and ``links``, the pairs of ids that end together.

    The files default to byte_bpe_50k.json and piece_bpe_32k.model in TOKENIZER_DIR.  Texts
    that are null, empty or not kept whole by either tokenizer have no tokens.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(pieces or os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        shared = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def start():
        if shared.value not in _loaded:  # later tasks of the worker use them again
            _loaded[shared.value] = Tokenizers(*shared.value)
        both, written = _loaded[shared.value], Grouped()

        def step(doc_id: int, text: str | None) -> Iterator[tuple]:
            found = both(text)
            if not found:
                yield doc_id, 0, 0, 0, "", b""
                return
            ids_a, ends_a, ids_b, ends_b = found
            stops = [np.array(x) for x in align(ends_a.tolist(), ends_b.tolist())]
            links = (ids_a[stops[0] - 1] * WIDTH + ids_b[stops[1] - 1]).astype("<u4")
            digest = hashlib.sha256(written(ids_a, ids_b, *stops)).hexdigest()
            yield doc_id, len(ids_a), len(ids_b), len(links), digest, links.tobytes()

        return step

    return map_rows(texts_of(docs), start, TOKENS)


def count_links(aligned: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All linked pairs in order and how often each is linked in the whole corpus.

    Of two tokens that end together one is the end of the other.  So there are at
    most as many pairs as the two vocabularies have bytes, whatever the corpus.
    """

    def start():
        pairs, numbers, waiting = np.empty(0, np.uint32), np.empty(0, np.int64), []

        def step(links: bytes | None = None) -> Iterator[tuple]:
            nonlocal pairs, numbers, waiting
            waiting.append(np.frombuffer(links or b"", "<u4"))
            if links is None or len(waiting) == 1000:
                new, n = np.unique(np.concatenate(waiting), return_counts=True)
                pairs, place = np.unique(np.concatenate((pairs, new)), return_inverse=True)
                numbers, waiting = np.bincount(place, np.concatenate((numbers, n)), len(pairs)).astype(np.int64), []
            return zip(pairs.tolist(), numbers.tolist()) if links is None else iter(())

        return step

    counted = map_rows(aligned.select("links"), start, "pair long, n long", at_end=True)
    table = counted.groupBy("pair").agg(F.sum("n").alias("n")).toArrow().sort_by("pair")
    return table["pair"].to_numpy(), table["n"].to_numpy()


def compare(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Add to ``tokens`` how well its links are borne out: ``n_best`` and ``count_sum``.

    ``n_best`` counts links whose pair is the one its second id is most often linked in, ties included;
    ``count_sum`` adds up the corpus-wide counts of all links.  Repeated rows each count and get a row; an
    empty table gives an empty result.
    """
    aligned = cut_lineage(tokens(docs, byte_level, pieces))
    pairs, numbers = count_links(aligned)
    most = np.zeros(WIDTH, np.int64)
    np.maximum.at(most, pairs % WIDTH, numbers)
    shared = docs.sparkSession.sparkContext.broadcast((pairs, numbers, numbers == most[pairs % WIDTH]))

    def start():
        pairs, numbers, best = shared.value

        def step(*row) -> list[tuple]:
            place = np.searchsorted(pairs, np.frombuffer(row[-1], "<u4"))
            return [(*row[:-1], int(best[place].sum()), int(numbers[place].sum()))]

        return step

    return map_rows(aligned, start, TOKENS.replace("links binary", "n_best long, count_sum long"))
