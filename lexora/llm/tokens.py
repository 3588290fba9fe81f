"""Token ids of whole texts with a tokenizer file whose tokens never span white space."""

from __future__ import annotations

import os
import string
import struct
from itertools import islice
from unicodedata import is_normalized

from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.normalizers import Sequence
from tokenizers.pre_tokenizers import ByteLevel

SIZE = 4  # bytes of an id: unsigned, little-endian
_encoders: dict[str, WordEncoder] = {}


def _parts(word: str) -> tuple[str, ...]:
    """A word of letters in lower case and the signs after it, which the tokenizer treats apart; else the word."""
    core = word.rstrip(string.punctuation)
    low = core.lower()
    if not low.isalpha() or "Σ" in core:  # whose lower case depends on its place
        return (word,)
    return (low, word[len(core) :]) if len(core) < len(word) else (low,)


class WordEncoder:
    """Ids of each word as bytes.  Words are split at blanks and line ends, and the usual ones remembered.

    The ids of a text are those of its words in order, because the tokenizer drops
    white space and treats what stands between it on its own.
    """

    LONGEST, MOST = 40, 300_000  # length and number of the words remembered
    FIRST = 100_000  # words that stay when there are too many: usual ones come early, most later ones only once

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        # For lower-cased letters alone, which need no normalizing or splitting.
        self.letters = Tokenizer.from_str(tokenizer)
        self.letters.normalizer = Sequence([])
        self.letters.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """A null text counts as empty."""
        if len(self.known) > self.MOST:
            self.known = dict(islice(self.known.items(), self.FIRST))
        known, words = self.known, (text or "").replace("\n", " ").split(" ")
        new = {word: _parts(word) for word in set(words) if word not in known}
        parts = [part for part in {p for own in new.values() for p in own} if part not in known]
        plain = [part for part in parts if part.isalpha() and part.lower() == part and is_normalized("NFC", part)]
        others = list(set(parts).difference(plain))
        for tokenizer, some in (self.letters, plain), (self.tokenizer, others):
            for part, found in zip(some, tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                ids = found.ids
                known[part] = struct.pack(f"<{len(ids)}I", *ids)
        for word, own in new.items():
            known[word] = b"".join([known[part] for part in own])
        ids = b"".join(map(known.__getitem__, words))
        for word in (*new, *parts):
            if len(word) > self.LONGEST:
                known.pop(word, None)
        return ids


def tokenizer_file(spark: SparkSession, path: str | None = None):
    """The tokenizer's JSON as a broadcast value; ``path`` defaults to word_bpe_49k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encoder(shared) -> WordEncoder:
    """The worker's own encoder for a value from ``tokenizer_file``; later tasks use it again."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use all cores
    if shared.value not in _encoders:
        _encoders[shared.value] = WordEncoder(shared.value)
    return _encoders[shared.value]
