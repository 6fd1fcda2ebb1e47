"""Texts as flat arrays of words, so that whole batches are worked on at once.

A word is a longest run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once. A longer text is worked on by itself.
TEXT_AT_ONCE = 1 << 23


def slices(batches: Iterator[pa.RecordBatch], size: int = TEXT_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``size`` bytes; their second column holds the texts."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and where each text's words start; one more number gives the end. Null texts have none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    parts, starts = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    # White space at either end of a text leaves an empty part there.
    is_word = pc.greater(pc.binary_length(parts), 0)
    before = np.concatenate([[0], np.cumsum(is_word.to_numpy(zero_copy_only=False), dtype=np.int64)])
    return parts.filter(is_word), before[starts]


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of the values between each start and the next."""
    before = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return before[starts[1:]] - before[starts[:-1]]


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair of numbers."""
    with np.errstate(over="ignore"):
        both = left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + (right.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        both ^= both >> np.uint64(32)
        both *= np.uint64(0xBF58476D1CE4E5B9)
        return both ^ (both >> np.uint64(29))
