"""A small text classifier: naive Bayes over hashed letter sequences.

Used where another operator needs soft evidence about a text's language or
domain. Letter sequences overlap and are far from independent, so the evidence
of a text is the mean over its words, counted for ``FULL_WORDS`` words at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intervalflow.llm.common import python_ready

BUCKETS = 1 << 14
FULL_WORDS = 12
#: Letter sequences of a word that count as independent.
WORD_SEQUENCES = 2
MOST_CLASSES = 100
BYTES_AT_ONCE = 1 << 20
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@dataclass
class Classes:
    """Log-probabilities of the letter buckets (rows) under each class (columns)."""

    names: list[str]
    shares: np.ndarray
    logs: np.ndarray


def letter_sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the three bytes around every byte of a word, where words start among these, and words per text."""
    spaced = pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    offsets = np.frombuffer(spaced.buffers()[1], np.int32, len(spaced) + 1, spaced.offset * 4)
    raw = np.frombuffer(spaced.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    blank = BLANK[raw]
    around = np.pad(np.where(blank, 32, raw).astype(np.uint32), 1, constant_values=32)
    inside = np.flatnonzero(~blank)
    mixed = around[inside] * np.uint32(2654435761) + around[inside + 1] * np.uint32(2246822519) + around[inside + 2] * np.uint32(3266489917)
    first = np.flatnonzero(np.r_[True, blank][inside])
    ends = np.searchsorted(inside[first], offsets - offsets[0])
    return (mixed >> np.uint32(32 - 14)).astype(np.int32), first, np.diff(ends)


def parts_of(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in runs of a few megabytes."""
    rows = max(1, len(texts) * BYTES_AT_ONCE // max(1, texts.nbytes))
    for start in range(0, len(texts), rows):
        yield texts.slice(start, rows)


def train_classes(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", class_column: str, rows_per_class: int = 2000
) -> Classes:
    """Fit on about ``rows_per_class`` documents of each class, chosen by a hash of their id.

    Rows without a class, id or text don't count. Up to 100 classes are allowed.
    """
    rows = documents.select(
        F.col(id_column).alias("id"), F.col(class_column).cast("string").alias("class"), F.col(text_column).cast("string").alias("text")
    ).where("id IS NOT NULL AND class IS NOT NULL")
    totals = {r["class"]: r["count"] for r in rows.groupBy("class").count().limit(MOST_CLASSES + 1).collect()}
    if not 0 < len(totals) <= MOST_CLASSES:
        raise ValueError(f"{class_column} must hold between 1 and {MOST_CLASSES} classes")
    names = sorted(totals)
    part = F.element_at(F.create_map(*[F.lit(x) for n in names for x in (n, min(1.0, rows_per_class / totals[n]))]), F.col("class"))
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(names), BUCKETS), dtype=np.int64)
        for batch in batches:
            for at, name in enumerate(names):
                for texts in parts_of(batch.column(1).filter(pc.equal(batch.column(0), name))):
                    counts[at] += np.bincount(letter_sequences(pc.fill_null(texts, ""))[0], minlength=BUCKETS)
        row, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (row, bucket, counts[row, bucket])], names=["class", "bucket", "seen"]
        )

    python_ready(documents.sparkSession)
    counted = rows.where(draw < part).select("class", "text").mapInArrow(count_batches, "class long, bucket long, seen long")
    logs = np.full((BUCKETS, len(names)), 0.5)
    for r in counted.groupBy("class", "bucket").agg(F.sum("seen").alias("seen")).toArrow().to_batches():
        logs[r.column("bucket").to_numpy(), r.column("class").to_numpy()] += r.column("seen").to_numpy()
    shares = np.array([totals[n] for n in names], dtype=float)
    return Classes(names, shares / shares.sum(), np.log(logs / logs.sum(axis=0)))


def text_evidence(classes: Classes, text: Column) -> Column:
    """``words`` of a text and its log-likelihood ``by_class``, in the order of the names; zeros without words."""

    def evidence(means: np.ndarray, words: np.ndarray) -> np.ndarray:
        return means * np.minimum(words, FULL_WORDS)[:, None]

    return _by_class(classes, text, lambda logs: logs, evidence)


def text_memberships(classes: Classes, text: Column) -> Column:
    """``words`` of a text and the part of them that belongs to each class (``by_class``).

    The part is the mean of the words' own probabilities, so a text in two languages
    belongs to both. A text without words gets the classes' shares.
    """
    prior = np.log(classes.shares)

    def probabilities(logs: np.ndarray) -> np.ndarray:
        weights = logs * WORD_SEQUENCES + prior
        weights = np.exp(weights - weights.max(axis=1, keepdims=True))
        return weights / weights.sum(axis=1, keepdims=True)

    return _by_class(classes, text, probabilities, lambda means, words: np.where(words[:, None] > 0, means, classes.shares))


def _by_class(
    classes: Classes, text: Column, of_words: Callable[[np.ndarray], np.ndarray], of_texts: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Column:
    """Mean over a text's words of ``of_words``, applied to the words' mean log-probabilities."""
    size = len(classes.names)

    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        columns = np.ascontiguousarray(classes.logs.T, dtype=np.float32)
        for batch in batches:
            counts, found = [np.zeros(0, np.int64)], [np.zeros((0, size))]
            for texts in parts_of(batch):
                buckets, first, words = letter_sequences(texts)
                text_of = np.repeat(np.arange(len(texts)), words)
                means = np.zeros((len(texts), size))
                if len(first):
                    lengths = np.diff(np.r_[first, len(buckets)])
                    logs = np.stack([np.add.reduceat(column[buckets], first) / lengths for column in columns], axis=1)
                    values = of_words(logs)
                    means = np.stack([np.bincount(text_of, values[:, i], len(texts)) for i in range(size)], axis=1) / np.maximum(words, 1)[:, None]
                counts.append(words)
                found.append(of_texts(means, words))
            pa.default_memory_pool().release_unused()  # the worker lives on and shares its executor's memory
            values = pa.array(np.concatenate(found).ravel(), pa.float64())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, size), pa.int32()), values)
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(counts), pa.int64()), lists], names=["words", "by_class"])

    return F.arrow_udf(classify, "words long, by_class array<double>")(F.coalesce(text.cast("string"), F.lit("")))


def normalised(logs: Column, size: int) -> Column:
    """Probabilities in proportion to the exponentials of ``size`` logarithms."""
    top = F.array_max(logs)
    total = sum((F.exp(logs[i] - top) for i in range(size)), F.lit(0.0))
    return F.array(*[F.exp(logs[i] - top) / total for i in range(size)])
