"""Sampling rates that bring the corpus to wanted domain shares.

Documents belong to domains softly: a classifier trained on labelled rows gives
each one a probability per domain. The rates are the nonnegative numbers that
bring the expected tokens of every domain to its target, found by
projected-gradient least squares. A step needs one small aggregate over all
documents; the rate itself is a column expression over a document's
probabilities, so nothing is joined back.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intervalflow.llm.common import stored
from intervalflow.llm.text_classes import Classes, text_memberships, train_classes


@dataclass
class Mix:
    """Domains, and the gradient steps that lead from rate one to the fitted rates.

    ``missing`` has the tokens that domains lack (or have too many, if negative) where
    no rates reach the targets; it is empty if they are met.
    """

    classes: Classes
    pulls: list[np.ndarray] = field(default_factory=list)
    missing: dict[str, float] = field(default_factory=dict)

    def rate(self, p: Column) -> Column:
        """Rate of a document with domain probabilities ``p``: step, then raise to zero at least, again and again."""
        rate = F.lit(1.0)
        for pull in self.pulls:
            step = sum((p[i] * float(x) for i, x in enumerate(pull)), F.lit(0.0))
            rate = F.greatest(F.lit(0.0), rate - step)
        return rate

    def rate_of_text(self, text: Column) -> Column:
        return self.rate(text_memberships(self.classes, text)["by_class"])


def domain_tokens(members: DataFrame, rate: Column, size: int) -> np.ndarray:
    """Expected tokens of each domain at the given rates."""
    sums = [F.sum(rate * F.col("tokens") * F.col("p")[i]) for i in range(size)]
    return np.array([x or 0.0 for x in members.agg(*sums).first()], dtype=float)


def fit_mix(members: DataFrame, mix: Mix, targets: np.ndarray, *, tolerance: float = 1e-3) -> Mix:
    """Add gradient steps to ``mix`` until the domains' tokens differ from ``targets`` by ``tolerance`` at most.

    ``members`` has ``tokens`` and the probabilities ``p``. Errors are weighted by
    the inverse second moments of ``p``, which lets small domains converge as fast
    as large ones. Steps end early only when they no longer bring the tokens closer; the
    remaining gap is then kept in ``mix.missing`` and warned of.
    """
    size = len(targets)
    cells = [F.sum(F.col("tokens") * F.col("p")[i] * F.col("p")[j]) for i in range(size) for j in range(size)]
    moments = np.array([x or 0.0 for x in members.agg(*cells).first()], dtype=float).reshape(size, size)
    inverse = np.linalg.inv(moments + np.eye(size) * 1e-6 * max(1.0, np.trace(moments)))
    closest = np.inf
    while True:
        error = domain_tokens(members, mix.rate(F.col("p")), size) - targets
        gap = np.abs(error).sum()
        if gap <= tolerance * max(1.0, targets.sum()):
            return mix
        if gap > closest * (1 - tolerance):
            break
        closest = gap
        mix.pulls.append(inverse @ error)
    mix.missing = {name: -float(x) for name, x in zip(mix.classes.names, error)}
    warnings.warn(f"No rates reach the wanted tokens; missing by domain: {mix.missing}", stacklevel=2)
    return mix


def mix_to_targets(
    documents: DataFrame, shares: dict[str, float], *, class_column: str, id_column: str = "doc_id",
    text_column: str = "text", keep_all: bool = False,
) -> tuple[DataFrame, Mix]:
    """Fit rates so that domain ``d`` of ``class_column`` gets the part ``shares[d]`` of all tokens.

    Returns the documents as ``(id, tokens, p)`` and the fitted mix. A domain without a
    share gets none. The total stays as it is, or with ``keep_all`` grows until no
    domain has to shrink. Texts that are null or have no words count no tokens and
    follow the corpus' average; without any labelled row every rate is one.
    """
    labelled = documents.where(F.col(class_column).isNotNull() & F.col(id_column).isNotNull())
    if labelled.isEmpty():
        mix = Mix(Classes(["all"], np.ones(1), np.zeros((1 << 14, 1))))
    else:
        mix = Mix(train_classes(documents, id_column=id_column, text_column=text_column, class_column=class_column))
    found = documents.select(F.col(id_column).alias("id"), text_memberships(mix.classes, F.col(text_column)).alias("found"))
    members = stored(found.select("id", F.col("found.words").alias("tokens"), F.col("found.by_class").alias("p")), "domain-members")
    absent = sorted(name for name, share in shares.items() if share > 0 and name not in mix.classes.names)
    if absent:
        warnings.warn(f"No labelled document belongs to {absent}; the other domains share their parts", stacklevel=2)
    wanted = np.array([max(0.0, shares.get(name, 0.0)) for name in mix.classes.names])
    if not wanted.sum():
        return members, mix
    wanted /= wanted.sum()
    present = domain_tokens(members, F.lit(1.0), len(wanted))
    total = present.sum()
    if keep_all:
        total = max(total, (present[wanted > 0] / wanted[wanted > 0]).max())
    return members, fit_mix(members, mix, wanted * total)


def copies_of(rate: Column, *key: Column) -> Column:
    """A whole number of copies for each document, drawn from its key, that averages the rate."""
    draw = F.pmod(F.xxhash64(F.lit("copies"), *key), F.lit(1_000_000)) / 1_000_000
    return F.floor(rate + draw).cast("int")
