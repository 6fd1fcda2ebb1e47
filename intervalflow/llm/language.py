"""Language of web pages by fusing several kinds of evidence.

The posterior of a language combines the likelihood of the visible text, the language
declared in the markup (as reliable as it proves over all pages), and a prior for the
page's host. Host priors are smoothed towards those of the address suffix, and these
towards the whole crawl's. All counts are grouped aggregates of soft text votes, so a
host with a third of all pages costs no more than one row after partial aggregation.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intervalflow.llm.common import small_side, stored
from intervalflow.llm.text_classes import Classes, normalised, text_evidence

#: Pages that a parent level of the host hierarchy counts for.
PARENT_PAGES = 5.0
HIDDEN = re.compile(r"<(script|style|nav|template)\b.*?</\1\s*>|<!--.*?-->", re.S | re.I)
TAG = re.compile(r"<[^>]*>")


def visible_text(markup: Column) -> Column:
    """Text of a page without tags, scripts, styles, menus and comments."""

    def strip(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield pd.Series([html.unescape(TAG.sub(" ", HIDDEN.sub(" ", page))) for page in batch], dtype=object)

    return F.pandas_udf(strip, "string")(F.coalesce(markup.cast("string"), F.lit("")))


def declared_language(markup: Column, names: list[str]) -> Column:
    """Main part of the root element's language, ``other`` if unknown to the model, ``none`` if missing."""
    code = F.lower(F.regexp_extract(markup, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1))
    return F.when(code.isin(names), code).when(F.coalesce(code, F.lit("")) == "", F.lit("none")).otherwise(F.lit("other"))


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))


def identify_languages(
    pages: DataFrame, classes: Classes, *, id_column: str = "page_id", url_column: str = "url", markup_column: str = "html"
) -> DataFrame:
    """One row per page: its ``language``, the ``confidence``, and the evidence it rests on.

    A page without text, declaration or address gets the crawl's commonest language with
    that language's share as confidence. Pages without an id, and repeated rows, come
    back like any other.
    """
    names, size = classes.names, len(classes.names)
    url, markup = F.col(url_column), F.col(markup_column)
    read = stored(
        pages.select(
            F.col(id_column).alias("page_id"), host_of(url).alias("host"), declared_language(markup, names).alias("declared"),
            text_evidence(classes, visible_text(markup)).alias("text"),
        ).select(
            "page_id", "host", F.regexp_extract("host", r"\.([^.]+)$", 1).alias("suffix"), "declared",
            F.col("text.words").alias("words"), F.col("text.by_class").alias("logs"),
        ),
        "page-evidence",
    )
    votes = read.withColumn("vote", normalised(F.col("logs"), size)).where("words > 0")

    def totals(*keys: str) -> DataFrame:
        sums = F.array(*[F.sum(F.col("vote")[i]) for i in range(size)])
        return votes.groupBy(*keys).agg(sums.alias("seen"))

    def smoothed(seen: Column, parent: Column) -> Column:
        """Shares of the counts, with the parent's shares counted as ``PARENT_PAGES`` pages."""
        whole = F.aggregate(seen, F.lit(0.0), lambda a, b: a + b)
        return F.transform(F.arrays_zip(seen.alias("n"), parent.alias("p")), lambda x: (x["n"] + PARENT_PAGES * x["p"]) / (whole + PARENT_PAGES))

    uniform = F.array(*[F.lit(1.0 / size)] * size)
    crawl = totals().select(smoothed(F.coalesce("seen", F.array(*[F.lit(0.0)] * size)), uniform).alias("crawl")).first()["crawl"]
    crawl = [x if x is not None else 1.0 / size for x in crawl]
    overall = F.array(*[F.lit(float(x)) for x in crawl])
    suffixes = totals("suffix").select("suffix", smoothed(F.col("seen"), overall).alias("suffix_prior"))
    hosts = stored(
        totals("host", "suffix").join(suffixes, "suffix").select(F.col("host").alias("known_host"), smoothed(F.col("seen"), F.col("suffix_prior")).alias("prior")),
        "host-priors",
    )
    declared = {r["declared"]: r["seen"] for r in totals("declared").collect()}
    seen = {i: sum(x[i] for x in declared.values()) for i in range(size)}
    reliability = F.create_map(*[
        part for code in [*names, "other", "none"]
        for part in (F.lit(code), F.array(*[
            F.log(F.lit((declared.get(code, [0.0] * size)[i] + 0.5) / (seen[i] + 0.5 * (size + 2)))) for i in range(size)
        ]))
    ])
    joined = read.join(small_side(hosts, 200_000), F.col("host") == F.col("known_host"), "left")
    prior = F.coalesce("prior", overall)
    logs = F.array(*[F.col("logs")[i] + reliability[F.col("declared")][i] + F.log(prior[i]) for i in range(size)])
    fused = joined.select("page_id", "host", "declared", "words", normalised(F.col("logs"), size).alias("by_text"), normalised(logs, size).alias("p"))
    best = F.array_position("p", F.array_max("p")).cast("int")
    by_text = F.array_position("by_text", F.array_max("by_text")).cast("int")
    labels = F.array(*[F.lit(n) for n in names])
    return fused.select(
        "page_id", F.element_at(labels, best).alias("language"), F.array_max("p").alias("confidence"),
        F.when(F.col("words") > 0, F.element_at(labels, by_text)).alias("text_language"), "declared", "host",
    )
