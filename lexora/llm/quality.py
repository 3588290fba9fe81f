"""A supervised quality classifier on subword embeddings.

Each word has the average of the learned vectors of its hashed form and of its
hashed character n-grams.  A document has the average of its words, and softmax over
two classes gives its score.  Vectors and output weights are trained together by
stochastic gradient descent.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexora.llm.shared import map_rows, texts_of

BUCKETS = 1 << 16
WIDTH = 8
GRAMS = (2, 3)
AGAIN = "\x02"  # stands for a word that repeats the one before it
LONGEST = 64  # characters of a word whose n-grams are used one by one; longer words are cut into parts


def words_of(text: str | None) -> list[str]:
    """Words with their case and signs; a repeated word is replaced by a mark."""
    words = (text or "").split()
    return words[:1] + [AGAIN if a == b else b for a, b in zip(words, words[1:])]


def features(word: str) -> list[int]:
    """Buckets of a word and of its character n-grams, borders included."""
    if len(word) > LONGEST:
        return [f for k in range(0, len(word), LONGEST) for f in features(word[k : k + LONGEST])]
    framed = f"\x03{word}\x03"
    grams = [framed[k : k + n] for n in GRAMS for k in range(len(framed) - n + 1)]
    return [xxhash.xxh32_intdigest(g) % BUCKETS for g in (framed, *grams)]


def _softmax(x: np.ndarray) -> np.ndarray:
    powers = np.exp(x - x.max())
    return powers / powers.sum()


class Classifier:
    """Vectors for hashed features, output weights and biases of the classes 0 and 1."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.vectors = draw.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
        self.output = draw.normal(0, 0.5, (WIDTH, 2)).astype(np.float32)
        self.bias = np.zeros(2, np.float32)

    def fit(self, texts: list[str], classes: list[int], rounds: int = 8, rate: float = 0.5) -> Classifier:
        """One step for each text and round.  A step's length is set by the text's weights, so long texts count alike."""
        known: dict[str, list[int]] = {}
        rows = []
        for text in texts:
            weights: Counter = Counter()
            counts = Counter(words_of(text))
            for word, n in counts.items():
                own = known.get(word) or known.setdefault(word, features(word))
                for f in own:
                    weights[f] += n / len(own)
            if weights:
                share = np.fromiter(weights.values(), np.float32) / counts.total()
                rows.append((np.fromiter(weights, np.int64), share))
            else:
                rows.append((np.empty(0, np.int64), np.empty(0, np.float32)))
        draw = np.random.default_rng(1)
        for done in range(rounds):
            now = rate * (1 - done / rounds)
            for k in draw.permutation(len(rows)).tolist():
                spots, share = rows[k]
                mean = share @ self.vectors[spots]
                wrong = _softmax(mean @ self.output + self.bias)
                wrong[classes[k]] -= 1
                back = self.output @ wrong
                self.output -= now * np.outer(mean, wrong)
                self.bias -= 0.1 * now * wrong
                if len(spots):
                    self.vectors[spots] -= np.outer(share * (now / (share @ share)), back)
        return self


class Scorer(dict):
    """What each word adds to the score; a document's score needs only their mean."""

    MOST = 400_000

    def __init__(self, model: Classifier):
        super().__init__()
        self.weights = (model.vectors @ (model.output[:, 1] - model.output[:, 0])).astype(float)
        self.bias = float(model.bias[1] - model.bias[0])

    def __missing__(self, word: str) -> float:
        value = float(self.weights[features(word)].mean())
        if len(word) <= LONGEST:
            if len(self) >= self.MOST:
                self.clear()
            self[word] = value
        return value

    def __call__(self, text: str | None) -> float:
        words: Iterable[str] = words_of(text)
        x = self.bias + (sum(map(self.__getitem__, words)) / len(words) if words else 0.0)
        return 1 / (1 + math.exp(-x)) if x > -700 else 0.0


def learn(docs: DataFrame, labels: DataFrame, fit_docs: int = 1_500) -> Classifier:
    """A classifier from the texts of ``docs`` and the ``label`` (0 or 1) of each ``doc_id`` in ``labels``.

    About ``fit_docs`` labels of either class, chosen by a hash of ``doc_id``, are looked up
    in ``docs``; all of them where there are fewer.  Their whole texts are trained on where
    Spark's driver runs.  Rows with another label are left out.
    """
    known = labels.select("doc_id", "label").where("label in (0, 1)")
    sizes = known.groupBy("label").agg(F.count("*").alias("n"))
    fit = known.join(F.broadcast(sizes), "label").where(F.pmod(F.xxhash64("doc_id"), F.col("n")) < fit_docs)
    found = texts_of(docs).join(F.broadcast(fit), "doc_id")  # the sample is small, so no text is shuffled
    rows = sorted(found.select("doc_id", "text", "label").collect(), key=lambda r: (r.doc_id, r.text or "", r.label))
    return Classifier().fit([r.text for r in rows], [r.label for r in rows])


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document, by its whole text.

    Texts that are null or have no word get the score of the biases alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2 MB

    def start():
        scorer = Scorer(shared.value)
        return lambda doc_id, text: [(doc_id, scorer(text))]

    return map_rows(texts_of(docs), start, "doc_id long, score double")
