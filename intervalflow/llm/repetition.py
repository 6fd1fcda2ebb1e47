"""Periodic runs: stretches of a text that repeat the same few or many words over and over.

Words are numbered and compared at a distance. Short periods are found by comparing all
words at each distance. For longer ones, the lowest hash among neighbouring word groups
is marked on several scales. Inside a run these marks repeat at the distance of the
period, so two equal marks within reach of each other give a place and a distance to try;
the stretch around them that repeats is then measured by doubling steps.

Whole batches of texts are searched as one array. A number that occurs nowhere else
stands between two texts, so no run can cross it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intervalflow.llm.common import python_ready
from intervalflow.llm.word_arrays import mixed, slices, words_of

#: A run has at least so many words, and at least two periods.
MIN_LENGTH = 12
#: Periods below this are found by comparing all words at that distance. A power of two.
SHORT = 16

RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def long_enough(found: np.ndarray) -> np.ndarray:
    """Those rows of start, end and period that are runs."""
    length = found[:, 1] - found[:, 0]
    return found[(length >= MIN_LENGTH) & (length >= 2 * found[:, 2])]


def short_runs(words: np.ndarray) -> Iterator[np.ndarray]:
    """Runs with periods under ``SHORT``."""
    for period in range(1, min(SHORT, len(words))):
        equal = np.flatnonzero(words[:-period] == words[period:])
        if len(equal):
            breaks = np.flatnonzero(np.diff(equal) > 1)
            starts, ends = equal[np.r_[0, breaks + 1]], equal[np.r_[breaks, len(equal) - 1]] + 1 + period
            yield long_enough(np.column_stack([starts, ends, np.full(len(starts), period)]))


def group_hashes(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of the 1, 2, 4, ... words from each place, up to ``longest``."""
    hashes = [mixed(words, words)]
    while 2 << (len(hashes) - 1) <= longest:
        half = 1 << (len(hashes) - 1)
        hashes.append(mixed(hashes[-1][:-half], hashes[-1][half:]))
    return hashes


def spread(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The lowest or highest of the ``width`` values from each place; ``width`` is a power of two."""
    step = 1
    while step < width:
        values = choose(values[:-step], values[step:])
        step *= 2
    return values


def marked_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places whose hash is the lowest of some ``width`` neighbours, ties included."""
    lowest = np.pad(spread(hashes, width, np.minimum), width - 1)
    return np.flatnonzero(spread(lowest, width, np.maximum) == hashes)


def equal_marks(places: np.ndarray, keys: np.ndarray, width: int, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places with equal keys less than ``reach`` apart, one for each distance that occurs.

    Groups of ``width`` words that recur within half their length lie in a run of a shorter
    period, evenly spaced. They are taken together as one cluster: two clusters are as far
    apart as their nearest members, or some steps more. So the number of pairs stays in
    proportion to the marks, however often a group recurs. Pairs within a cluster are left
    out, as they only find the shorter period again.
    """
    order = np.argsort(keys, kind="stable")
    places, keys = places[order], keys[order]
    gaps = np.diff(places)
    joined = (keys[1:] == keys[:-1]) & (gaps <= width // 2)
    first = np.flatnonzero(np.r_[True, ~joined])
    last = np.r_[first[1:], len(places)] - 1
    steps = np.gcd.reduceat(np.r_[0, np.where(joined, gaps, 0)], first)
    key, first, last = keys[first], places[first], places[last]
    left = np.arange(len(key))
    for ahead in range(1, len(key)):
        left = left[left + ahead < len(key)]
        left = left[(key[left] == key[left + ahead]) & (first[left + ahead] - last[left] < reach)]
        if not len(left):
            return
        right = left + ahead
        step = np.maximum(np.gcd(steps[left], steps[right]), 1)
        room = last[left] - first[left]
        more = (room + last[right] - first[right]) // step
        pair = np.repeat(np.arange(len(left)), more + 1)
        shift = (np.arange(len(pair)) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1)) * step[pair]
        back = np.minimum(shift, room[pair])
        yield last[left][pair] - back, first[right][pair] + shift - back


def measured(hashes: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Start, end and period of the stretches around pairs of places that repeat at the pair's distance."""
    after, before = np.zeros_like(left), np.zeros_like(left)
    for level in range(len(hashes) - 1, -1, -1):
        table, size = hashes[level], 1 << level
        # Twice the greatest size is more than half a text, so two steps of it are enough.
        for _ in range(2 if level == len(hashes) - 1 else 1):
            fits = np.flatnonzero(right + after < len(table))
            same = fits[table[(left + after)[fits]] == table[(right + after)[fits]]]
            after[same] += size
            fits = np.flatnonzero(left - before >= size)
            same = fits[table[(left - before)[fits] - size] == table[(right - before)[fits] - size]]
            before[same] += size
    return np.column_stack([left - before, right + after, right - left])


def long_runs(words: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """Runs with periods from ``SHORT`` on, in texts of at most ``longest`` words.

    For periods from ``scale`` up to twice that, groups and neighbourhoods of half the scale
    fit into the first period of a run together, so its next period has equal marks.
    """
    if longest < 2 * SHORT:
        return
    hashes = group_hashes(words, longest)
    scale, level = SHORT, SHORT.bit_length() - 2
    while 2 * scale <= longest:
        width = 1 << level
        places = marked_places(hashes[level], width)
        for left, right in equal_marks(places, hashes[level][places], width, 2 * scale):
            useful = (right - left >= scale) & (right - left < 2 * scale)
            yield long_enough(measured(hashes, left[useful], right[useful]))
        scale, level = 2 * scale, level + 1


def periodic_runs(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Start, end and smallest period of all runs, in order, of texts whose words begin at ``starts``.

    Texts of about equal length are searched together, so short texts don't take part in the larger scales.
    """
    lengths = np.diff(starts)
    classes = np.frexp(lengths)[1]
    found = [np.empty((0, 3), np.int64)]
    for size in np.unique(classes[lengths >= MIN_LENGTH]):
        chosen = np.flatnonzero((classes == size) & (lengths >= MIN_LENGTH))
        ends = np.cumsum(lengths[chosen] + 1)
        # Each text is followed by a number of its own.
        within = np.arange(ends[-1]) - np.repeat(ends - lengths[chosen] - 1, lengths[chosen] + 1)
        places = within + np.repeat(starts[chosen], lengths[chosen] + 1)
        joined = words[np.minimum(places, len(words) - 1)]
        joined[ends - 1] = -1 - np.arange(len(chosen))
        for runs in [*short_runs(joined), *long_runs(joined, int(lengths[chosen].max()))]:
            if len(runs):
                shift = places[runs[:, 0]] - runs[:, 0]
                found.append(np.column_stack([runs[:, 0] + shift, runs[:, 1] + shift, runs[:, 2]]))
    runs = np.unique(np.concatenate(found), axis=0)
    # A run also repeats at multiples of its period, over the same words.
    first = np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][: len(runs)]
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_repeats(count: int, runs: np.ndarray) -> np.ndarray:
    """Which words to keep: all but those that a run contains after its first period."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def collapse_repetition(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All periodic runs of every whole text, and the text with each run cut to its first period.

    A run is a stretch of consecutive words that repeats with a smallest ``period`` at least
    twice, has 12 words or more and can't be extended by a neighbouring word; ``start``
    counts words from 0. Runs are in order of start, then period. The ``collapsed`` text has
    its words joined by one space. Null, empty and blank texts have no words and no runs.
    Rows are independent: repeated ids and rows without an id come back as often as they stand.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, starts = words_of(batch.column(1))
            runs = periodic_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), starts)
            text = np.searchsorted(starts, runs[:, 0], side="right") - 1
            keep = without_repeats(len(words), runs)
            kept_before = np.concatenate([[0], np.cumsum(keep)])[starts]
            collapsed = pa.ListArray.from_arrays(pa.array(kept_before.astype(np.int32)), words.filter(pa.array(keep)))
            fields = {"start": runs[:, 0] - starts[text], "length": runs[:, 1] - runs[:, 0], "period": runs[:, 2]}
            offsets = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            listed = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(v) for v in fields.values()], list(fields)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(starts)), listed, pc.binary_join(collapsed, " ")], names=["doc_id", "n_words", "runs", "collapsed"]
            )

    python_ready(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(search, RUNS)


def repetition_report(documents: DataFrame) -> DataFrame:
    """Per document: the number of runs, its longest run, and checksums of all runs and of the collapsed text.

    Of equally long runs, the one with the smallest start, then period, counts as the longest.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = collapse_repetition(documents).withColumn("longest", longest)
    length, period = F.col("longest").getField("length"), -F.col("longest").getField("col3")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest").getField("col2")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
