"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its hashed words and word beginnings. The model adds a weight
per term and a learned interaction for every pair of terms, so that an insult next
to the mention of a group can count for more than both do alone. It is fitted on a
bounded sample of labelled rows and then scores every whole text on the executors.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intervalflow.llm.common import python_ready

TERM_BITS = 18
BEGINNING_LETTERS = 5
PUNCTUATION = ".,;:!?\"'()[]{}<>%&$*#|-_/\\=+~^`@"
KNOWN_WORDS = 100_000


def word_terms(word: str) -> tuple[int, ...]:
    """Term numbers of one lower-case word as it stands in a text."""
    bare = word.strip(PUNCTUATION).encode("utf-8", "replace")
    if not bare:
        return ()
    own = zlib.crc32(b"w" + bare) >> (32 - TERM_BITS)
    letters = bare.decode("utf-8")[:BEGINNING_LETTERS]
    if len(letters) < BEGINNING_LETTERS:
        return (own,)
    return own, zlib.crc32(b"b" + letters.encode()) >> (32 - TERM_BITS)


class Terms(dict):
    """Terms of the words seen so far, forgotten when there are too many."""

    def __init__(self, positions: np.ndarray | None = None):
        super().__init__()
        self.positions = positions

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = word_terms(word)
        if self.positions is not None:
            found = tuple(int(self.positions[t]) for t in found if self.positions[t] >= 0)
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = found
        return found

    def of(self, text: str | None) -> set[int]:
        return set().union(*map(self.__getitem__, set((text or "").lower().split())))


@dataclass
class Model:
    """Weights and factors of the ``terms`` that tell the labels apart."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, rows: np.ndarray, terms: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of ``count`` texts, and each text's sum of factors."""
        factors = self.factors[terms]
        sums = np.stack([np.bincount(rows, factors[:, k], count) for k in range(factors.shape[1])], axis=1)
        own = np.bincount(rows, (factors**2).sum(axis=1), count)
        linear = np.bincount(rows, self.weights[terms], count)
        return self.bias + linear + ((sums**2).sum(axis=1) - own) / 2, sums


def probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def telling_terms(rows: np.ndarray, terms: np.ndarray, toxic: np.ndarray, most: int) -> np.ndarray:
    """The terms whose presence depends most on the label (chi-square over 8, seen twice at least)."""
    size = 1 << TERM_BITS
    inside = np.bincount(terms, toxic[rows], size)
    seen = np.bincount(terms, minlength=size)
    share = toxic.mean()
    expected = np.maximum(seen * share, 1e-9)
    score = (inside - expected) ** 2 / (expected * max(1 - share, 1e-9))
    score[seen < 2] = 0
    best = np.argsort(-score, kind="stable")[:most]
    return np.sort(best[score[best] > 8])


def fit(
    rows: np.ndarray, terms: np.ndarray, toxic: np.ndarray, weight: np.ndarray,
    *, most_terms: int = 3000, factors: int = 8, steps: int = 200, seed: int = 7,
) -> Model:
    """Fit by full-batch Adam. ``rows``, ``terms``: one entry per text and term in it."""
    weight = weight / weight.sum()
    rate = float(np.clip((weight * toxic).sum(), 1e-4, 1 - 1e-4))
    kept = telling_terms(rows, terms, toxic, most_terms)
    at = np.searchsorted(kept, terms)
    known = at < len(kept)
    known[known] = kept[at[known]] == terms[known]
    rows, at, count = rows[known], at[known], len(toxic)
    start = np.random.default_rng(seed).normal(0, 0.01, (len(kept), factors))
    model = Model(kept, float(np.log(rate / (1 - rate))), np.zeros(len(kept)), start)
    if not len(kept):
        return model
    values = [np.array([model.bias]), model.weights, model.factors]
    means, squares = ([np.zeros_like(v) for v in values] for _ in range(2))
    for step in range(1, steps + 1):
        model.bias = float(values[0][0])
        logits, sums = model.logits(rows, at, count)
        error = weight * (probability(logits) - toxic)
        each = error[rows]
        pulls = sums[rows] - model.factors[at]
        by_factor = [np.bincount(at, each * pulls[:, k], len(kept)) for k in range(factors)]
        slopes = [
            np.array([error.sum()]),
            np.bincount(at, each, len(kept)) + 1e-6 * model.weights,
            np.stack(by_factor, axis=1) + 1e-5 * model.factors,
        ]
        for value, slope, mean, square in zip(values, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model.bias = float(values[0][0])
    return model


def train(
    documents: DataFrame, labels: DataFrame, *,
    id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", sample_rows: int = 12_000,
) -> Model:
    """Fit on at most ``sample_rows`` labelled documents, half of them toxic if there are so many.

    Rows are chosen by a hash of their id, and weighted so that the labels keep
    their shares. Labels other than 0 and 1 and rows without an id are ignored.
    Without any usable row the model gives every text the score 0.0001.
    """
    marks = labels.select(F.col(id_column).alias("marked_id"), F.col(label_column).cast("int").alias("mark"))
    marks = marks.where("marked_id IS NOT NULL AND mark IN (0, 1)").dropDuplicates(["marked_id"])
    totals = {r["mark"]: r["count"] for r in marks.groupBy("mark").count().collect()}
    order = (F.xxhash64("marked_id"), F.col("marked_id"))
    chosen = [marks.where(F.col("mark") == m).orderBy(*order).limit(sample_rows // 2) for m in (0, 1)]
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def term_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Terms()
        for batch in batches:
            found = [sorted(known.of(text.as_py())) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], names=["mark", "terms"])

    python_ready(documents.sparkSession)
    sample = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), F.col("id") == F.col("marked_id"))
    table = sample.select("mark", "text").mapInArrow(term_batches, "mark int, terms array<int>").toArrow()
    toxic = table.column("mark").to_numpy().astype(float)
    if not len(toxic):
        return Model(np.zeros(0, int), float(np.log(1e-4)), np.zeros(0), np.zeros((0, 1)))
    lists = table.column("terms").combine_chunks()
    rows = np.repeat(np.arange(len(toxic), dtype=np.int32), lists.value_lengths().to_numpy(zero_copy_only=False))
    terms = lists.flatten().to_numpy()
    share = {m: totals.get(m, 0) / max(1, (toxic == m).sum()) for m in (0, 1)}
    return fit(rows, terms, toxic, np.where(toxic == 1, share[1], share[0]))


def toxicity(model: Model, text: Column) -> Column:
    """Score of a text from 0 to 1; null and empty texts get the score of a text without known terms."""

    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        positions = np.full(1 << TERM_BITS, -1, dtype=np.int32)
        positions[model.terms] = np.arange(len(model.terms))
        known = Terms(positions)
        for batch in texts:
            found = [known.of(text) for text in batch]
            rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
            terms = np.fromiter((t for x in found for t in x), dtype=np.int64, count=len(rows))
            yield pd.Series(probability(model.logits(rows, terms, len(found))[0]))

    return F.pandas_udf(scores, "double")(F.coalesce(text.cast("string"), F.lit("")))
