"""Fill-in-the-middle texts, periodic runs and quality rules against plain versions, odd rows included."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from intervalflow.llm import fill_in_middle, quality, repetition

SPACE = "\\x20\\x09-\\x0D"
WORD = re.compile(f"[^{SPACE}]+")
UNIT = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
SCHEMA = "doc_id long, text string, runs int, frames string, `a.b` int, words string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: nulls, blanks, marks, odd characters, repetition, long texts, repeated rows and a missing id."""
    rng = random.Random(3)
    words = ["so", "là", "\U0001f600", "Tree,", "a\x1cb", "x\xa0y", "###", "NO!!", "12"]
    rows = [(i, "".join(rng.choice(words) + rng.choice([" ", "\n", " \t ", "\r\n"]) for _ in range(rng.randrange(90)))) for i in range(80)]
    for i in range(80, 160):
        block = [rng.choice(words) for _ in range(rng.randrange(1, 40))]
        rows.append((i, " ".join([rng.choice(words) for _ in range(rng.randrange(30))] + block * rng.randrange(1, 6) + block[: rng.randrange(len(block))])))
    many = [str(rng.randrange(10_000)) for _ in range(40_000)]
    rows += [(200, None), (201, ""), (202, " \n\t"), (203, "one <S> two"), (204, " ".join(many)), (205, " ".join(many[:9000] * 3)), (206, "a" * 200_000)]
    return [*rows, rows[3], rows[3], (None, "no id"), (3, "another text of the same id")]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, text, 1, "x", 2, "y") for i, text in texts], SCHEMA).repartition(3)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def moved(doc_id, text):
    units = UNIT.findall(text)
    drawn = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, sha(text), sha(text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), form, len(prefix), len(middle), sha(output), sha(text)


def test_moved_middles_match_a_plain_version(documents, texts):
    found = fill_in_middle.documents_with_moved_middles(documents)
    assert Counter(map(tuple, found.collect())) == Counter(moved(i, text or "") for i, text in texts)


def test_frames_split_at_units_and_join_to_the_text():
    # Made-up text with words across the frame size and white space at its end.
    text = ("äb cde  f\n" * 50 + "x" * 90 + "  ").encode()
    for size in (1, 7, 64, 10_000):
        parts = list(fill_in_middle.pieces(text, size))
        assert b"".join(parts) == text
        assert [u for part in parts for u in UNIT.findall(part.decode())] == UNIT.findall(text.decode())
    frames = [zstandard.compress(part) for part in fill_in_middle.pieces(text, 64)]
    units = np.cumsum([len(UNIT.findall(zstandard.decompress(f).decode())) for f in frames]).tolist()
    chars = np.cumsum([len(zstandard.decompress(f).decode()) for f in frames]).tolist()
    whole = UNIT.findall(text.decode())
    for cuts in ([0, 0], [0, len(whole)], [5, 5], [3, 70], [units[0], units[1]], [len(whole), len(whole)]):
        parts, counts = fill_in_middle.parts_of(frames, units, chars, cuts)
        want = ["".join(whole[a:b]) for a, b in zip([0, *cuts], [*cuts, len(whole)])]
        assert [b"".join(fill_in_middle.read_stream(b"".join(p))).decode() for p in parts] == want
        assert counts == [len(part) for part in want]


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(12, 2 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted((start, period, end - start) for (start, end), period in found.items())


def nested_texts(rng):
    """Made-up number sequences with runs inside runs, Fibonacci words and plain noise."""
    kind, few = rng.randrange(4), rng.choice([1, 2, 3, 40])
    if kind == 0:
        return [rng.randrange(few) for _ in range(rng.randrange(300))]
    if kind == 1:
        short, long = [0], [0, 1]
        while len(long) < 250:
            short, long = long, long + short
        return long[: rng.randrange(250)]
    block = [0, 1] * rng.randrange(1, 30) + [rng.randrange(3)] * rng.randrange(4) + [1, 0] * rng.randrange(1, 30)
    return (block * rng.randrange(1, 5))[rng.randrange(6) :] + ([9] + block if kind == 3 else [])


def test_runs_match_a_plain_search():
    rng = random.Random(8)
    for _ in range(150):
        chosen = [nested_texts(rng) for _ in range(rng.randrange(1, 6))]
        starts = np.cumsum([0] + [len(text) for text in chosen])
        got = repetition.periodic_runs(np.array([w for text in chosen for w in text], np.int64), starts)
        want = [(start + shift, start + shift + length, period) for shift, text in zip(starts, chosen) for start, period, length in plain_runs(text)]
        assert [tuple(run) for run in got] == want


def test_collapsed_texts_match_a_plain_version(documents, texts):
    small = [(i, text) for i, text in texts if len(text or "") < 5000]
    found = {(r["doc_id"], r["collapsed"]): r for r in repetition.collapse_repetition(documents).collect()}
    report = Counter(map(tuple, repetition.repetition_report(documents).collect()))
    assert sum(report.values()) == len(texts)
    for doc_id, text in small:
        words = WORD.findall(text or "")
        runs = [(start, length, period) for start, period, length in plain_runs(words)]
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        collapsed = " ".join(word for at, word in enumerate(words) if at not in dropped)
        row = found[doc_id, collapsed]
        assert row["n_words"] == len(words) and [tuple(r) for r in row["runs"]] == runs
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        exponent = 1000 * best[1] // best[2] if runs else None
        assert report[doc_id, len(runs), *best, exponent, sha("".join("{},{},{}\n".format(*r) for r in runs)), sha(collapsed)]


def test_a_long_repeated_text_is_one_run(documents):
    row = repetition.collapse_repetition(documents).where("doc_id = 205").first()
    assert [tuple(r) for r in row["runs"]] == [(0, 27_000, 9_000)]
    assert len(row["collapsed"].split()) == 9_000


def measures(text):
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {at + shift for at in range(len(words) - 2) if windows[tuple(words[at : at + 3])] > 1 for shift in range(3)}
    lines = Counter(line for line in text.split("\n") if WORD.search(line))
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(covered)


def test_quality_measures_match_a_plain_version(documents, texts):
    want = Counter()
    for doc_id, text in texts:
        values = measures(text or "")
        want[doc_id, *values, values[0] < 50 or 100 * values[4] > 50 * values[0]] += 1
    rows = quality.quality_report(documents).collect()
    assert Counter(tuple(row)[:-1] for row in rows) == want
    assert not any(row["kept"] for row in rows if row["base_failed"])


def test_the_order_of_rules_changes_no_verdict(documents, texts, monkeypatch):
    verdicts = []
    for order in (range(len(quality.RULES)), reversed(range(len(quality.RULES)))):
        monkeypatch.setattr(quality, "cascade_order", lambda *tried, order=list(order): order)
        verdicts.append(Counter(map(tuple, quality.judged_documents(documents).collect())))
    assert verdicts[0] == verdicts[1] and sum(verdicts[0].values()) == len(texts)


def test_rules_come_by_texts_rejected_per_second_among_those_left():
    # Made-up sample: rule 1 rejects most, but slowly; after rule 0, rule 2 has nothing left to reject.
    assert quality.cascade_order({0b001: 10, 0b101: 30, 0b010: 60}, [1.0, 10.0, 1.0]) == [0, 1, 2]


def test_rejected_texts_are_not_measured_again(spark):
    """The second rule would fail on texts that the first one rejects."""

    def only_long(texts):
        assert (texts.count > 2).all()
        return texts.count

    rules = (quality.Rule(quality.word_count, low=3, per_word=False), quality.Rule(only_long, low=4, per_word=False))
    texts = quality.Texts.read(pa.array(["a b", "a b c", None, "a b c d"]))
    left = texts.chosen(np.flatnonzero(~rules[0].rejects(rules[0].measure(texts), texts.count)))
    assert rules[1].rejects(rules[1].measure(left), left.count).tolist() == [True, False]


@pytest.mark.parametrize("operator", [fill_in_middle.documents_with_moved_middles, repetition.repetition_report, quality.quality_report])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
