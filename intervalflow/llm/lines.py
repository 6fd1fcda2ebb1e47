"""Removal of passages that stand elsewhere before: three lines or more, or about fifty words anywhere.

Every window of three consecutive lines is hashed. Windows found more than once in
the corpus keep their first occurrence, by document id and line; the lines covered
by later ones are removed. What is left is cut into short units of a few words, at places
that the letters around them decide, and compared in windows of three units. Equal
passages are cut alike wherever they stand, so this finds passages inside long lines or
across line ends. A removed line or word always has an equal one further up, so no text
disappears from the corpus altogether.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intervalflow.llm.common import BROADCAST_ROWS, small_side, stored

#: Lines or units in a window.
WINDOW = 3
#: Most words in a unit.
UNIT_WORDS = 8
#: Repeated units are removed from so many words in a row on, as some words at either end of a passage share units with their surroundings.
REPEATED_WORDS = 40
#: First letters of nearly every second word, in Latin, Greek, Cyrillic, Hebrew, Arabic, Indic, Japanese, Chinese and Korean writing.
CUT_LETTERS = "b-fp-tB-FP-T0-4α-κΑ-Κа-иА-Ип-тП-Т\u05d0-\u05d9\u0621-\u062e\u0905-\u091c\u3041-\u3068\u30a1-\u30c8\u4e00-\u74ff\uac00-\uc1ff"
#: A unit ends behind a word with one of these first letters or of six characters, or at its most words.
UNIT = rf"\s*+(?:(?:\S++\s++){{0,{UNIT_WORDS - 1}}}?(?:\S{{6}}|[{CUT_LETTERS}]\S*+)\s++|(?:\S++\s*+){{1,{UNIT_WORDS}}})"
#: Repeated hashes that may be broadcast, eight bytes each.
REPEATED_KEYS = 4_000_000
SPACE = " \t\n\x0b\f\r"


def windows_of(documents: DataFrame, units: Column, halves: int) -> DataFrame:
    """``(doc_id, at, high)``, with ``low`` for two ``halves``: the hashes of every run of ``WINDOW`` units, from 0."""
    hashes = documents.select("doc_id", F.transform(units, lambda unit: F.xxhash64(unit)).alias("units"))

    def hashed(at: Column) -> Column:
        window = [F.get("units", at + n) for n in range(WINDOW)]
        return F.xxhash64(*window) if halves == 1 else F.struct(F.xxhash64(*window).alias("high"), F.xxhash64(F.lit(1), *window).alias("low"))

    windows = F.when(F.size("units") >= WINDOW, F.transform(F.sequence(F.lit(0), F.size("units") - WINDOW), hashed))
    # A plain explode would first filter by the array's size, and so hash all windows again.
    rows = hashes.select("doc_id", F.posexplode_outer(windows).alias("at", "high")).where("high IS NOT NULL")
    return rows if halves == 1 else rows.select("doc_id", "at", "high.*")


def lines_of(text: Column) -> Column:
    return F.split(text, "\n")


def units_of(text: Column) -> Column:
    """The text in units of a few words, each with the white space after it."""
    return F.regexp_extract_all(text, F.lit(UNIT), F.lit(0))


def later_windows(windows: DataFrame, label: str, least: int = WINDOW) -> DataFrame:
    """``(covered_id, covered)``: the runs of at least ``least`` units in which a document repeats windows from further up."""
    # Half of a hash is enough to leave out nearly all other windows, so only that is shuffled.
    # The windows are hashed again for their places, which takes less than to store them all.
    key = [name for name in ("high", "low") if name in windows.columns]
    repeated = stored(windows.groupBy("high").count().where("count > 1").drop("count"), f"repeated-{label}")
    places = stored(windows.join(small_side(repeated, REPEATED_KEYS), "high"), f"places-{label}")
    first = stored(places.groupBy(*key).agg(F.min(F.struct("doc_id", "at")).alias("first")), f"first-{label}")
    later = places.join(small_side(first), key).where(F.struct("doc_id", "at") != F.col("first"))
    starts = stored(later.groupBy("doc_id").agg(F.sort_array(F.collect_set("at")).alias("starts")), f"starts-{label}")
    runs = F.filter(covered_runs(F.col("starts")), lambda run: run["end"] - run["begin"] >= least)
    covered = stored(starts.select(F.col("doc_id").alias("covered_id"), runs.alias("covered")).where(F.size("covered") > 0), f"covered-{label}")
    count = covered.agg(F.coalesce(F.sum(F.size("covered")), F.lit(0))).first()[0]
    return F.broadcast(covered) if count <= BROADCAST_ROWS else covered


def without_repeated_passages(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, text, removed_lines)`` of every document, without its repeated passages.

    ``removed_lines`` is the number of lines that the text has lost. Words are what
    white space separates. Null texts and rows without an id stay as they are. Of rows
    that share an id, each loses the places of repeated windows.
    """
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    by_line = without_lines(texts, later_windows(windows_of(texts.where("doc_id IS NOT NULL"), lines_of(F.col("text")), halves=2), "line"))
    # A line end counts as a space, so that passages match however their lines are broken. Half a hash
    # will do here: a passage is removed only if many windows in a row are found elsewhere.
    in_one_line = F.replace(F.col("text"), F.lit("\n"), F.lit(" "))
    windows = windows_of(by_line.where("doc_id IS NOT NULL"), units_of(in_one_line), halves=1)
    # Fewer units can't hold enough words, so documents that only share short phrases are not cut up again.
    return without_words(by_line, later_windows(windows, "unit", least=-(-REPEATED_WORDS // UNIT_WORDS)))


def covered_runs(starts: Column) -> Column:
    """``begin`` and ``end`` of the runs of units that the windows at ``starts`` cover together."""
    begins = F.filter(starts, lambda at, i: (i == 0) | (at > F.get(starts, i - 1) + WINDOW))
    ends = F.filter(starts, lambda at, i: F.coalesce(F.get(starts, i + 1) > at + WINDOW, F.lit(True)))
    return F.arrays_zip(begins.alias("begin"), F.transform(ends, lambda at: at + WINDOW).alias("end"))


def kept_runs(covered: Column, size: Column) -> Column:
    """``begin`` and ``end`` of the runs of units between the covered ones."""
    ends = F.concat(F.array(F.lit(0)), F.transform(covered, lambda run: run["end"]))
    begins = F.concat(F.transform(covered, lambda run: run["begin"]), F.array(size))
    return F.filter(F.arrays_zip(ends.alias("begin"), begins.alias("end")), lambda run: run["begin"] < run["end"])


def run_of(units: Column, begin: Column, end: Column) -> Column:
    return F.slice(units, begin + 1, end - begin)


def opened(texts: DataFrame, covered: DataFrame, units: Column, least_words: int = 0) -> DataFrame:
    """Add the ``units`` and the kept ``runs`` of covered documents; both are null for others.

    Covered runs of fewer than ``least_words`` words are kept."""
    joined = texts.join(covered, F.col("doc_id") == F.col("covered_id"), "left").withColumn("units", F.when(F.col("covered").isNotNull(), units))
    if least_words:
        words = lambda run: F.size(F.split(F.trim(F.array_join(run_of(F.col("units"), run["begin"], run["end"]), ""), F.lit(SPACE)), r"\s+"))
        joined = joined.withColumn("covered", F.filter("covered", lambda run: words(run) >= least_words))
    return joined.withColumn("runs", kept_runs(F.col("covered"), F.size("units")))


def without_lines(texts: DataFrame, covered: DataFrame) -> DataFrame:
    """Remove the covered runs of lines."""
    kept = F.flatten(F.transform("runs", lambda run: run_of(F.col("units"), run["begin"], run["end"])))
    return opened(texts, covered, lines_of(F.col("text"))).select("doc_id", "text", "units", kept.alias("kept")).select(
        "doc_id",
        F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.concat_ws("\n", "kept")).alias("text"),
        F.when(F.col("kept").isNull(), F.lit(0)).otherwise(F.size("units") - F.size("kept")).alias("removed_lines"),
    )


def without_words(texts: DataFrame, covered: DataFrame) -> DataFrame:
    """Remove the covered runs of units that hold enough words; other units keep the white space after them.

    Where a removed passage held a line end, the words around it stay on separate lines.
    """
    units, runs = F.col("units"), F.col("runs")

    def with_line_end(run: Column, place: Column) -> Column:
        text = F.array_join(run_of(units, run["begin"], run["end"]), "")
        following = F.get(runs, place + 1)["begin"]
        line_end = F.array_join(run_of(units, run["end"], following), "").contains("\n") & ~text.endswith("\n")
        return F.when(line_end, F.concat(F.rtrim(text), F.lit("\n"))).otherwise(text)

    left = F.array_join(F.transform(runs, with_line_end), "")
    lines = [F.size(F.split(c, "\n")) for c in ("text", "left")]
    return opened(texts, covered, units_of(F.col("text")), REPEATED_WORDS).withColumn("left", left).select(
        "doc_id", F.coalesce("left", "text").alias("text"),
        F.when(F.col("left").isNull(), F.col("removed_lines")).otherwise(F.col("removed_lines") + lines[0] - lines[1]).alias("removed_lines"),
    )
