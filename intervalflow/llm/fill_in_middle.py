"""Training texts whose middle part stands last, so that a model learns to fill gaps.

Texts are stored as independent zstandard frames, each with the number of units and
characters up to its end. A unit is a word with the white space before it, or the white
space at the end of the text. To cut a text after a given unit, only the frame that holds
the place is decompressed. The other frames move as they are: frames one after another
are again a valid zstandard stream, which readers decompress piece by piece.
"""

from __future__ import annotations

import hashlib
import io
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intervalflow.llm.common import python_ready, stored
from intervalflow.llm.word_arrays import slices

PREFIX, SUFFIX, MIDDLE = MARKS = (b"<P>", b"<S>", b"<M>")
#: Bytes of text in a frame; it goes on to the end of the unit.
FRAME_BYTES = 1 << 16
UNIT_END = re.compile(rb"[^ \t-\r](?=[ \t-\r])")

FRAMED = "doc_id long, marked boolean, frames array<binary>, units array<long>, chars array<long>"
MOVED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"
CHECKED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"


def columns_of(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary()}
    kinds |= {f"array<{name}>": pa.list_(kind) for name, kind in kinds.items()}
    types = [kinds[field.split()[1]] for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names=columns_of(schema))


def characters(text: bytes) -> int:
    return len(text.decode("utf-8", "replace"))


def pieces(text: bytes, size: int = FRAME_BYTES) -> Iterator[bytes]:
    """The text in pieces of about ``size`` bytes that end where a unit ends."""
    start = 0
    while start < len(text):
        found = UNIT_END.search(text, start + size - 1) if start + size < len(text) else None
        end = found.end() if found else len(text)
        yield text[start:end]
        start = end


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit of a text ends: at white space after a word, and at the end."""
    code = np.frombuffer(text, np.uint8)
    space = (code == 32) | ((code >= 9) & (code <= 13))
    return np.append(np.flatnonzero(space[1:] > space[:-1]) + 1, len(text))


def framed_texts(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every whole text as compressed frames, with the units and characters up to the end of each.

    ``marked`` tells whether the text holds one of the marks of the output. Null texts are empty and have no frames.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), pc.fill_null(batch.column(1).cast(pa.binary()), b"").to_pylist()):
                frames, units, chars, n, c = [], [], [], 0, 0
                for piece in pieces(text):
                    n += len(piece.split()) + piece[-1:].isspace()
                    c += characters(piece)
                    frames.append(zstandard.compress(piece, 1))
                    units.append(n)
                    chars.append(c)
                rows.append((doc_id, any(mark in text for mark in MARKS), frames, units, chars))
            yield table(rows, FRAMED)

    python_ready(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(compress, FRAMED)


def parts_of(frames: list[bytes], units: list[int], chars: list[int], cuts: list[int]) -> tuple[list[list[bytes]], list[int]]:
    """The frames between the cuts, and their characters. A frame with a cut inside is opened and split."""
    parts, counts = [[] for _ in range(len(cuts) + 1)], [0] * (len(cuts) + 1)
    units_before = chars_before = 0
    for frame, units_after, chars_after in zip(frames, units, chars):
        place = bisect_right(cuts, units_before)
        inside = [cut - units_before for cut in cuts[place:] if cut < units_after]
        if inside:
            text = zstandard.decompress(frame)
            ends = unit_ends(text)
            bounds = [0, *[int(ends[cut - 1]) for cut in inside], len(text)]
            for number, (start, end) in enumerate(zip(bounds, bounds[1:]), place):
                if end > start:
                    parts[number].append(zstandard.compress(text[start:end], 1))
                    counts[number] += characters(text[start:end])
        else:
            parts[place].append(frame)
            counts[place] += chars_after - chars_before
        units_before, chars_before = units_after, chars_after
    return parts, counts


def with_moved_middles(framed: DataFrame, *, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Move the middle of some texts to their end; ``framed`` comes from :func:`framed_texts`.

    Returns ``doc_id``, the number of units ``n``, the ``form``, the characters of prefix and
    middle, and the ``output`` as a zstandard stream. Forms: ``plain`` is the text as it was,
    ``psm`` has prefix, suffix, middle behind their marks, ``spm`` suffix, prefix, middle.
    Cuts and forms depend on the seed and the id only, so repeated rows agree and a rerun
    changes nothing. Rows without an id share one draw. Empty texts and those that hold a
    mark stay plain.
    """

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = {mark: zstandard.compress(mark) for mark in MARKS}
        for batch in batches:
            rows = []
            for doc_id, marked, frames, units, chars in zip(*[column.to_pylist() for column in batch.columns]):
                n = units[-1] if units else 0
                drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
                h1, h2, h3, h4 = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
                if not n or marked or h3 % 100 >= percent:
                    rows.append((doc_id, n, "plain", None, None, b"".join(frames)))
                    continue
                (prefix, middle, suffix), counts = parts_of(frames, units, chars, sorted([h1 % (n + 1), h2 % (n + 1)]))
                first, second = [marks[PREFIX], *prefix], [marks[SUFFIX], *suffix]
                form = "spm" if h4 % 100 < suffix_first_percent else "psm"
                order = second + first if form == "spm" else first + second
                rows.append((doc_id, n, form, counts[0], counts[1], b"".join([*order, marks[MIDDLE], *middle])))
            yield table(rows, MOVED)

    return framed.select(*columns_of(FRAMED)).mapInArrow(move, MOVED)


def read_stream(output: bytes) -> Iterator[bytes]:
    """The decompressed pieces of an output, in order."""
    with zstandard.ZstdDecompressor().stream_reader(io.BytesIO(output), read_across_frames=True) as reader:
        while piece := reader.read(FRAME_BYTES):
            yield piece


def restored(text: bytes, form: str) -> bytes:
    """The original text of an output."""
    if form == "plain":
        return text
    before, middle = text.split(MIDDLE)
    if form == "psm":
        prefix, suffix = before.removeprefix(PREFIX).split(SUFFIX)
    else:
        suffix, prefix = before.removeprefix(SUFFIX).split(PREFIX)
    return prefix + middle + suffix


def checked_outputs(moved: DataFrame) -> DataFrame:
    """SHA-256 of every output, and of the original text as rebuilt from it."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for *kept, form, prefix, middle, output in zip(*[column.to_pylist() for column in batch.columns]):
                text, digest = [], hashlib.sha256()
                for piece in read_stream(output):
                    digest.update(piece)
                    text.append(piece)
                original = hashlib.sha256(restored(b"".join(text), form))
                rows.append((*kept, form, prefix, middle, digest.hexdigest(), original.hexdigest()))
            yield table(rows, CHECKED)

    return moved.select(*columns_of(MOVED)).mapInArrow(check, CHECKED)


def documents_with_moved_middles(documents: DataFrame) -> DataFrame:
    """Frame all documents, move their middles and check every output."""
    return checked_outputs(with_moved_middles(stored(framed_texts(documents), "text-frames")))
