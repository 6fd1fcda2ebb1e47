"""Documents that hold benchmark questions, also with other numbers, names or units.

Texts are turned into templates: numbers, names (capitalised words) and units after a
number become typed placeholders. Windows of five template words are hashed and
joined with those of the benchmark. A document that holds most windows of an item is
then checked slot by slot: the value in an item's slot must stand for one value in
one of the item's occurrences, as in a re-parameterised question, and not for changing ones.

Names are told by their capital letter, which is lost in copies in another letter case. Windows of the
plain words in lower case are therefore joined as well, and a document counts that holds most of either kind.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intervalflow.llm.common import small_side, stored

WINDOW_WORDS = 5
#: Items with fewer words are everyday phrases and match nothing.
LEAST_WORDS = 3
#: Private-use characters that stand for a number, a name and a unit.
NUMBER, NAME, UNIT = "\ue001", "\ue002", "\ue003"
SLOTS = f"[{NUMBER}{NAME}{UNIT}]"
UNITS = (
    "mm|cm|m|km|mg|g|kg|t|ml|l|s|sec|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|meters?|metres?|"
    "miles?|feet|inch|inches|pounds?|litres?|liters?|grams?|dollars?|euros?|cents?|percent|degrees?|mph|w|kw|v|hz"
)


def with_words(rows: DataFrame, text_column: str) -> DataFrame:
    """Replace a text by its ``words``, its ``templates`` and its ``plain`` words, one of each for every word.

    White space is evened out first and no later step touches it, which keeps the
    lists aligned. Plain words are the letters and digits in lower case. A word without any
    has an empty template. ``template_hashes`` and ``plain_hashes`` stand for the last two.
    """
    even = F.btrim(F.regexp_replace(F.coalesce(F.col(text_column), F.lit("")), r"\s+", " "))
    out = F.regexp_replace(even, rf"(?<!\p{{L}})\p{{Lu}}\p{{L}}*+", NAME)
    out = F.regexp_replace(out, r"\p{N}++(?:[.,:/]\p{N}++)*+", NUMBER)
    out = F.regexp_replace(out, rf"(?<={NUMBER} ?)(?i:{UNITS})(?!\p{{L}})", UNIT)
    out = F.regexp_replace(F.lower(out), rf"[^ \p{{L}}{NUMBER}{NAME}{UNIT}]++", "")
    plain = F.regexp_replace(F.lower(even), r"[^ \p{L}\p{N}]++", "")
    rows = rows.withColumns({"words": F.split(even, " "), "templates": F.split(out, " "), "plain": F.split(plain, " ")}).drop(text_column)
    hashes = {name: F.transform(words, lambda word: F.xxhash64(word)) for name, words in (("template_hashes", "templates"), ("plain_hashes", "plain"))}
    return rows.withColumns(hashes)


def windows_of(hashes: Column, length: int = WINDOW_WORDS, *kind: Column) -> Column:
    """Hashes of all windows of ``length`` word hashes, by their start; none for shorter texts. ``kind`` is hashed too."""
    starts = F.sequence(F.lit(1), F.size(hashes) - (length - 1))
    windows = F.transform(starts, lambda i: F.xxhash64(*kind, F.slice(hashes, i, length)))
    return F.when(F.size(hashes) >= length, windows).otherwise(F.array().cast("array<bigint>"))


def plain_windows(length: int) -> Column:
    return windows_of(F.col("plain_hashes"), length, F.lit(length))


def plain_item_windows(benchmark: DataFrame, item_column: str, text_column: str) -> tuple[DataFrame, list[int]]:
    """``(item_id, window)`` of the items' plain words, and the window lengths in use.

    An item shorter than a window is one window by itself.
    """
    items = with_words(benchmark.where(F.col(item_column).isNotNull()).select(F.col(item_column).alias("item_id"), F.col(text_column).alias("text")), "text")
    items = items.where(F.size(F.filter("plain", lambda word: word != "")) >= LEAST_WORDS)
    length = F.least(F.size("plain"), F.lit(WINDOW_WORDS))
    lengths = [row["length"] for row in items.select(length.alias("length")).distinct().orderBy("length").collect()]
    windows = [items.where(length == n).select("item_id", F.explode(plain_windows(n)).alias("window")) for n in lengths or [WINDOW_WORDS]]
    return reduce(DataFrame.unionByName, windows), lengths


def benchmark_windows(benchmark: DataFrame, item_column: str, text_column: str) -> DataFrame:
    """``(item_id, start, window, words, templates)`` of the windows with two plain words at least."""
    items = with_words(
        benchmark.where(F.col(item_column).isNotNull()).select(F.col(item_column).alias("item_id"), F.col(text_column).alias("text")), "text"
    )
    windows = items.select("item_id", "words", "templates", F.posexplode(windows_of(F.col("template_hashes"))).alias("start", "window"))
    cut = {c: F.slice(c, F.col("start") + 1, WINDOW_WORDS) for c in ("words", "templates")}
    plain = F.size(F.filter("templates", lambda word: word.rlike(r"^\p{L}+$")))
    return windows.withColumns(cut).where(plain >= 2)


def contaminated(
    documents: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text", least_share: float = 0.8, least_consistency: float = 0.5,
) -> DataFrame:
    """``(doc_id, item_id, share, consistency)`` for every document and item it holds.

    ``share`` is the part of the item's distinct windows found in the document,
    ``consistency`` the part of its slots that follow the commonest value for the
    item's value, in the occurrence where most do (1 without slots and for a copy in the item's own
    words, in any letter case). Rows without an id, null and empty texts, and items of fewer
    than three words match nothing.
    """
    texts = documents.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    windows = stored(benchmark_windows(benchmark, item_column, item_text_column), "benchmark-windows")
    plain, lengths = plain_item_windows(benchmark, item_column, item_text_column)
    both = windows.select("item_id", "window", F.lit(False).alias("literal")).unionByName(plain.withColumn("literal", F.lit(True)))
    distinct = stored(both.distinct(), "item-windows")
    sizes = distinct.groupBy("item_id", "literal").agg(F.count("*").alias("windows"))
    of_text = F.concat(windows_of(F.col("template_hashes")), *[plain_windows(n) for n in lengths])
    found = with_words(texts, "text").select("doc_id", F.explode(of_text).alias("window"))
    held = found.join(small_side(distinct), "window").distinct().groupBy("doc_id", "item_id", "literal").agg(F.count("*").alias("held"))
    share = F.col("held") / F.col("windows")
    matches = stored(
        held.join(sizes, ["item_id", "literal"]).select("doc_id", "item_id", "literal", share.alias("share")).where(share >= least_share), "candidates"
    )
    candidates = matches.where("NOT literal").drop("literal")
    by_template = candidates.join(slot_consistency(texts, windows, candidates, least_share), ["doc_id", "item_id"], "left").select(
        "doc_id", "item_id", "share", F.coalesce("consistency", F.lit(1.0)).alias("consistency")
    ).where(F.col("consistency") >= least_consistency)
    literal = matches.where("literal").select("doc_id", "item_id", "share", F.lit(1.0).alias("consistency"))
    return by_template.unionByName(literal).groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.max("consistency").alias("consistency"))


def slot_consistency(texts: DataFrame, windows: DataFrame, candidates: DataFrame, least_share: float) -> DataFrame:
    """``(doc_id, item_id, consistency)`` of the candidates whose items have slots: the best of all occurrences.

    Windows of one occurrence lie about as far from each other as in the item, so
    they are grouped by their distance from the item's own places. Groups are half an
    item wide and overlap, which allows for added or missing words and keeps
    neighbouring occurrences apart. A group counts if it holds ``least_share`` of the item's
    windows; the document as a whole counts as well.
    """
    chosen = texts.join(small_side(candidates.select("doc_id").distinct()), "doc_id", "left_semi")
    opened = with_words(chosen, "text").select("doc_id", "words", F.posexplode(windows_of(F.col("template_hashes"))).alias("at", "window"))
    lengths = windows.groupBy("item_id").agg(F.countDistinct("window").alias("windows"), (F.max("start") + WINDOW_WORDS).alias("length"))
    items = stored(windows.withColumnRenamed("words", "item_words").join(lengths, "item_id"), "item-places")
    distance = 2 * (F.col("at") - F.col("start")) / F.col("length")
    groups = F.array(F.lit(None).cast("long"), 2 * F.floor(distance), 2 * F.floor(distance + 0.5) + 1)
    own = F.slice("words", F.col("at") + 1, WINDOW_WORDS).alias("own")
    found = stored(
        opened.join(small_side(items), "window").join(candidates.select("doc_id", "item_id"), ["doc_id", "item_id"], "left_semi")
        .select("doc_id", "item_id", "window", "windows", F.arrays_zip("item_words", own, "templates").alias("slots"), F.explode(groups).alias("occurrence")),
        "item-occurrences",
    )
    key = ["doc_id", "item_id", "occurrence"]
    whole = found.groupBy(*key).agg((F.countDistinct("window") / F.first("windows")).alias("held"))
    by_value = (
        found.select(*key, F.explode("slots").alias("slot")).where(F.col("slot.templates").rlike(SLOTS))
        .groupBy(*key, F.col("slot.item_words").alias("value"), F.col("slot.own").alias("own")).count()
        .groupBy(*key, "value").agg(F.max("count").alias("most"), F.sum("count").alias("all"))
    )
    consistency = by_value.groupBy(*key).agg((F.sum("most") / F.sum("all")).alias("consistency"))
    same = [consistency[c].eqNullSafe(whole[c]) for c in key]
    return (
        consistency.join(whole, same).where(consistency["occurrence"].isNull() | (F.col("held") >= least_share))
        .groupBy(consistency["doc_id"], consistency["item_id"]).agg(F.max("consistency").alias("consistency"))
    )
