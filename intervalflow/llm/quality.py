"""Quality rules as a short-circuit cascade.

Each rule bounds one measure of a text. On a sample, every rule's cost and the texts that
it rejects are measured. The rule that rejects most per second comes first, then the
rule that does so among the texts left, and so on. A text that one rule has rejected isn't
measured for the later ones. The order changes the time only: a text is kept if it passes all rules.
"""

from __future__ import annotations

import dataclasses
import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intervalflow.llm.common import python_ready
from intervalflow.llm.word_arrays import mixed, slices, sums, words_of

#: Texts in the sample that sets the order of the rules.
SAMPLE_TEXTS = 4_000
SYMBOLS = "[#*$%&|<>]"


class Texts:
    """Some texts and their words. A word's own properties are looked up once for equal words."""

    def __init__(self, texts: pa.Array, words: pa.DictionaryArray, starts: np.ndarray):
        self.texts, self.starts = texts, starts
        self.numbers, self.distinct = words.indices.to_numpy(), words.dictionary

    @classmethod
    def read(cls, texts: pa.Array) -> Texts:
        words, starts = words_of(texts)
        return cls(texts, words.dictionary_encode(), starts)

    def chosen(self, rows: np.ndarray) -> Texts:
        lengths = np.diff(self.starts)
        wanted = np.zeros(len(lengths), bool)
        wanted[rows] = True
        numbers = self.numbers[np.repeat(wanted, lengths)]
        starts = np.concatenate([[0], np.cumsum(lengths[rows])])
        return Texts(self.texts.take(pa.array(rows)), pa.DictionaryArray.from_arrays(pa.array(numbers), self.distinct), starts)

    def per_text(self, of_word: pa.Array) -> np.ndarray:
        """Sums over the words of each text."""
        return sums(pc.cast(of_word, pa.int64()).to_numpy(zero_copy_only=False)[self.numbers], self.starts)

    @cached_property
    def count(self) -> np.ndarray:
        return np.diff(self.starts)


def word_chars(texts: Texts) -> np.ndarray:
    return texts.per_text(pc.utf8_length(texts.distinct))


def symbols(texts: Texts) -> np.ndarray:
    return texts.per_text(pc.count_substring_regex(texts.distinct, SYMBOLS))


def repeated_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of the text."""
    lists = pc.split_pattern(pc.fill_null(texts.texts, ""), "\n")
    lines = lists.flatten().dictionary_encode()
    text = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    numbers = lines.indices.to_numpy()
    has_word = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)), 0).to_numpy(zero_copy_only=False)[numbers]
    distinct = np.unique((text * len(lines.dictionary) + numbers)[has_word]) // max(1, len(lines.dictionary))
    return np.bincount(text[has_word], minlength=len(lists)) - np.bincount(distinct, minlength=len(lists))


def repeated_words(texts: Texts) -> np.ndarray:
    """Words in windows of three that the text holds twice or more."""
    numbers, text = texts.numbers, np.repeat(np.arange(len(texts.count)), texts.count)
    covered = np.zeros(len(numbers), bool)
    at = np.flatnonzero(text[:-2] == text[2:])
    keys = mixed(mixed(numbers[at], numbers[at + 1]), mixed(numbers[at + 2], text[at]))
    order = np.argsort(keys)
    equal = keys[order[1:]] == keys[order[:-1]]
    again = at[order[np.r_[False, equal] | np.r_[equal, False]]] if len(at) else at
    for shift in range(3):
        covered[again + shift] = True
    return sums(covered, texts.starts)


def shouted_words(texts: Texts) -> np.ndarray:
    """Words of two letters or more without a small one."""
    return texts.per_text(pc.match_substring_regex(texts.distinct, r"^[^\p{Ll}]*\p{Lu}[^\p{Ll}]*\p{Lu}[^\p{Ll}]*$"))


def words_without_letters(texts: Texts) -> np.ndarray:
    return texts.per_text(pc.invert(pc.match_substring_regex(texts.distinct, r"\pL")))


def word_count(texts: Texts) -> np.ndarray:
    return texts.count


@dataclasses.dataclass(frozen=True)
class Rule:
    """Rejects texts whose measure is under ``low`` or over ``high``, per word if ``per_word``."""

    measure: Callable[[Texts], np.ndarray]
    low: float = 0
    high: float = float("inf")
    per_word: bool = True

    def rejects(self, values: np.ndarray, words: np.ndarray) -> np.ndarray:
        scale = words if self.per_word else 1
        return (values < self.low * scale) | (values > self.high * scale if self.high < float("inf") else False)


#: Common rules for web text. A page of one word over and over fails by its repeated words.
RULES = (
    Rule(word_count, low=50, per_word=False),
    Rule(repeated_words, high=0.5),
    Rule(symbols, high=0.1),
    Rule(word_chars, low=2, high=15),
    Rule(repeated_lines, high=0.05),
    Rule(shouted_words, high=0.3),
    Rule(words_without_letters, high=0.3),
)


def trials(documents: DataFrame, rules: tuple[Rule, ...], reported: tuple, text_column: str) -> tuple[dict[int, int], list[float]]:
    """On a sample: how many texts fail each set of rules (as bits), and each rule's seconds."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts.read(batch.column(1))
            failed, seconds = np.zeros(batch.num_rows, np.int64), []
            for number, rule in enumerate(rules):
                start = time.thread_time()
                failed |= rule.rejects(rule.measure(texts), texts.count).astype(np.int64) << number
                # Reported measures are taken of every text anyway.
                seconds.append(0.0 if rule.measure in reported else time.thread_time() - start)
            sets, counts = np.unique(failed, return_counts=True)
            spent = [seconds] + [[0.0] * len(rules)] * (len(sets) - 1)
            yield pa.RecordBatch.from_arrays([pa.array(sets), pa.array(counts), pa.array(spent, pa.list_(pa.float64()))], names=["failed", "texts", "seconds"])

    share = min(1.0, SAMPLE_TEXTS / max(1, documents.count()))
    sample = documents.select(F.lit(0), F.col(text_column).cast("string")).sample(share, seed=1)
    tried = sample.mapInArrow(measure, "failed long, texts long, seconds array<double>")
    spent = [F.sum(F.col("seconds")[number]).alias(f"rule{number}") for number in range(len(rules))]
    rows = tried.groupBy("failed").agg(F.sum("texts").alias("texts"), *spent).collect()
    return {row["failed"]: row["texts"] for row in rows}, [sum(row[f"rule{number}"] for row in rows) for number in range(len(rules))]


def cascade_order(failed: dict[int, int], seconds: list[float]) -> list[int]:
    """The rules by texts rejected per second among those that the rules before them left."""
    order, left = [], list(range(len(seconds)))
    while left:
        best = max(left, key=lambda number: sum(n for bits, n in failed.items() if bits >> number & 1) / (seconds[number] + 1e-9))
        failed = {bits: n for bits, n in failed.items() if not bits >> best & 1}
        order.append(best)
        left.remove(best)
    return order


def judged_documents(
    documents: DataFrame, *, rules: tuple[Rule, ...] = RULES, reported: tuple[Callable[[Texts], np.ndarray], ...] = (),
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """``doc_id`` and ``kept`` of every document: whether its whole text passes all rules.

    The ``reported`` measures follow as columns with their functions' names, taken of all
    texts. Null and empty texts have no words. Rows are independent, so repeated ids and
    rows without an id come back as often as they stand.
    """
    python_ready(documents.sparkSession)
    order = cascade_order(*trials(documents, rules, reported, text_column))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts.read(batch.column(1))
            known = {measure: measure(texts) for measure in reported}
            kept, left = np.arange(batch.num_rows), texts
            for number in order:
                rule = rules[number]
                values = known[rule.measure][kept] if rule.measure in known else rule.measure(left)
                passed = np.flatnonzero(~rule.rejects(values, texts.count[kept]))
                if len(passed) < len(kept):
                    kept, left = kept[passed], left.chosen(passed)
            verdict = np.zeros(batch.num_rows, bool)
            verdict[kept] = True
            columns = [pa.array(verdict), *[pa.array(values.astype(np.int64)) for values in known.values()]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "kept", *[measure.__name__ for measure in reported]])

    schema = ", ".join(["doc_id long", "kept boolean", *[f"{measure.__name__} long" for measure in reported]])
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(judge, schema)


def quality_report(documents: DataFrame) -> DataFrame:
    """Per document its measures, whether it fails by length or repeated words alone, and whether it is kept."""
    judged = judged_documents(documents, reported=(word_count, word_chars, symbols, repeated_lines, repeated_words))
    return judged.select(
        "doc_id",
        F.col("word_count").alias("n_words"),
        "word_chars",
        F.col("symbols").alias("n_symbols"),
        F.col("repeated_lines").alias("n_dup_lines"),
        F.col("repeated_words").alias("n_repeat_words"),
        ((F.col("word_count") < 50) | (100 * F.col("repeated_words") > 50 * F.col("word_count"))).alias("base_failed"),
        "kept",
    )
