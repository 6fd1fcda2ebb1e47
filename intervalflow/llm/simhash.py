"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints within ``radius`` bits of each other are linked. Six bit fields are
cut from a fingerprint; two fingerprints that differ in at most four bits agree
on two whole fields at least, so comparing within the fifteen field pairs finds
every link. Inside a group the fingerprints are stored as bit planes (plane ``p``
holds bit ``p`` of 64 rows per machine word), distances of 64 pairs are counted
at a time with carry-save adders, and words whose pairs are all too far apart
are dropped before the remaining planes are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intervalflow.llm.common import python_ready, small_side, stored
from intervalflow.llm.components import connected_components, merge

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16

FIELD_STARTS = (0, 11, 22, 33, 44, 54, 64)
#: Rows that one task compares at most with each other, before a group is split.
GROUP_ROWS = 25_000
#: Groups up to this size are compared side by side, larger ones from pivots.
SIDE_BY_SIDE_ROWS = 256
ROWS_AT_ONCE = 150_000
EVERY_LANE = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint_bytes(text: str | None, shingle_words: int) -> bytes:
    """The fingerprint of one text, big-endian; eight zero bytes without words."""
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return bytes(8)
    width = min(shingle_words, len(words))
    shingles = zip(*(words[i:] for i in range(width)))
    total, ones = len(words) - width + 1, np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_digest
    for start in range(0, total, HASHES_AT_ONCE):
        count = min(HASHES_AT_ONCE, total - start)
        joined = b"".join([digest(b" ".join(next(shingles)), HASH_SEED) for _ in range(count)])
        bits = np.unpackbits(np.frombuffer(joined, dtype=np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return np.packbits(ones * 2 > total).tobytes()


def fingerprints(documents: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """``(id, fingerprint)`` of every row, the fingerprint as a signed long."""

    def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = b"".join(fingerprint_bytes(text.as_py(), shingle_words) for text in batch.column(1))
            values = np.frombuffer(found, dtype=">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], names=["id", "fingerprint"])

    python_ready(documents.sparkSession)
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(fingerprint_batches, "id long, fingerprint long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 planes of ``ceil(n / 64)`` words; lane ``i`` of plane ``p`` is bit ``p`` of row ``i``."""
    padded = np.zeros(-(-len(values) // 64) * 64, dtype="<i8")
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def lanes(flags: np.ndarray) -> np.ndarray:
    """Pack one flag per row into words, as in the planes."""
    padded = np.zeros(-(-len(flags) // 64) * 64, dtype=bool)
    padded[: len(flags)] = flags
    return np.packbits(padded, bitorder="little").view("<u8")


def rows_of(words: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Row numbers of the lanes set in ``words``, which stand at ``positions``."""
    word, lane = np.nonzero(np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return positions[word] * 64 + lane


def _add(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry-save addition of three bits in every lane: carry, sum."""
    odd = a ^ b
    return (a & b) | (odd & c), odd ^ c


def close_lanes(
    difference: Callable[[int, np.ndarray], np.ndarray], wanted: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Lanes of ``wanted`` that differ in at most ``radius`` (0 to 7) planes.

    ``difference(p, positions)`` gives plane ``p`` of the difference for the words
    at ``positions``. Returns the words that still have such lanes and their positions.
    """
    positions = np.flatnonzero(wanted)
    over = ~wanted[positions]
    ones, twos, fours = (np.zeros(len(positions), dtype=np.uint64) for _ in range(3))
    for start in range(0, 64, 8):
        planes = [difference(p, positions) for p in range(start, start + 8)]
        pair_a, ones = _add(ones, planes[0], planes[1])
        pair_b, ones = _add(ones, planes[2], planes[3])
        four_a, twos = _add(twos, pair_a, pair_b)
        pair_a, ones = _add(ones, planes[4], planes[5])
        pair_b, ones = _add(ones, planes[6], planes[7])
        four_b, twos = _add(twos, pair_a, pair_b)
        eight, fours = _add(fours, four_a, four_b)
        over |= eight
        equal = ~over
        for bit, counter in ((4, fours), (2, twos), (1, ones)):
            if radius & bit:
                equal &= counter
            else:
                over |= equal & counter
                equal &= ~counter
        alive = over != EVERY_LANE
        if not alive.all():
            positions, over, ones, twos, fours = (x[alive] for x in (positions, over, ones, twos, fours))
        if not len(positions):
            break
    return ~over, positions


def _link_side_by_side(groups: np.ndarray, values: np.ndarray, radius: int, parent: np.ndarray) -> None:
    """Compare row ``i`` with row ``i + shift`` for every shift within a group."""
    planes = bit_planes(values)
    padded = np.concatenate([planes, np.zeros((64, SIDE_BY_SIDE_ROWS // 64 + 2), dtype=np.uint64)], axis=1)
    for shift in range(1, SIDE_BY_SIDE_ROWS):
        same = groups[:-shift] == groups[shift:]
        if not same.any():
            break
        word, bit = divmod(shift, 64)

        def difference(p: int, at: np.ndarray, word: int = word, bit: int = bit) -> np.ndarray:
            other = padded[p, at + word]
            if bit:
                other = (other >> np.uint64(bit)) | (padded[p, at + word + 1] << np.uint64(64 - bit))
            return padded[p, at] ^ other

        first = rows_of(*close_lanes(difference, lanes(same), radius))
        merge(parent, first, first + shift)


def _link_from_pivots(values: np.ndarray, radius: int) -> np.ndarray:
    """Sets of one large group: each pivot takes the rows near it out of those left."""
    parent, planes = np.arange(len(values)), bit_planes(values)
    left = lanes(np.ones(len(values), dtype=bool))
    for seed in range(len(values)):
        if not left[seed // 64] >> np.uint64(seed % 64) & np.uint64(1):
            continue
        left[seed // 64] &= ~(np.uint64(1) << np.uint64(seed % 64))
        waiting = [seed]
        while waiting and left.any():
            bits = int(values[waiting.pop()])
            flip = [EVERY_LANE if bits >> p & 1 else np.uint64(0) for p in range(64)]
            words, at = close_lanes(lambda p, at, flip=flip: planes[p, at] ^ flip[p], left, radius)
            left[at] &= ~words
            near = rows_of(words, at)
            parent[near] = seed
            waiting.extend(near.tolist())
    return parent


def link_groups(groups: np.ndarray, values: np.ndarray, radius: int) -> np.ndarray:
    """For rows sorted by group: the first row of each row's linked set within its group."""
    parent = np.arange(len(values))
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[starts, len(values)])
    for start, size in zip(starts[sizes > SIDE_BY_SIDE_ROWS], sizes[sizes > SIDE_BY_SIDE_ROWS]):
        parent[start : start + size] = start + _link_from_pivots(values[start : start + size], radius)
    chosen = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= SIDE_BY_SIDE_ROWS), sizes))
    if len(chosen):
        own = np.arange(len(chosen))
        _link_side_by_side(groups[chosen], values[chosen], radius, own)
        parent[chosen] = chosen[own]
    return parent


def _link_batches(radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []

        def linked(columns: list[np.ndarray]) -> pa.RecordBatch:
            groups, values, nodes = columns
            parent = link_groups(groups, values, radius)
            moved = np.flatnonzero(parent != np.arange(len(parent)))
            return pa.RecordBatch.from_arrays(
                [pa.array(nodes[moved]), pa.array(nodes[parent[moved]])], names=["a", "b"]
            )

        for batch in batches:
            held.append([batch.column(i).to_numpy() for i in range(3)])
            if sum(len(x[0]) for x in held) < ROWS_AT_ONCE:
                continue
            columns = [np.concatenate(x) for x in zip(*held)]
            whole = int(np.searchsorted(columns[0], columns[0][-1]))  # the last group may go on
            held = [[x[whole:] for x in columns]]
            if whole:
                yield linked([x[:whole] for x in columns])
        if held:
            yield linked([np.concatenate(x) for x in zip(*held)])

    return link


def fingerprint_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all ``(node, fingerprint)`` rows within ``radius`` bits.

    The links span each linked set instead of naming every pair in it. A group
    that agrees on two fields and has more than ``GROUP_ROWS`` rows is cut into
    parts, and every pair of parts is compared in a task of its own.
    """
    if not 0 <= radius <= 4:
        raise ValueError("six bit fields find links of up to 4 differing bits")
    fields = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(FIELD_STARTS, FIELD_STARTS[1:])]
    masks = [x | y for x, y in combinations(fields, 2)]
    keys = [
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)))
        for i, m in enumerate(masks)
    ]
    rows = nodes.select("node", "fingerprint", F.explode(F.array(*keys)).alias("key"))
    large = stored(rows.groupBy("key").count().where(F.col("count") > GROUP_ROWS), "large-groups")
    parts = F.coalesce(F.ceil(F.col("count") / GROUP_ROWS), F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    grouped = (
        rows.join(small_side(large), "key", "left")
        .withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "fingerprint", "node")
    )
    python_ready(nodes.sparkSession)
    return grouped.repartition("group").sortWithinPartitions("group").mapInArrow(_link_batches(radius), "a long, b long")


def simhash_components(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", *, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """One row per document: ``id``, ``fingerprint`` (hex) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most ``radius``
    differing bits, the document itself included. Texts that are null, empty or
    blank have fingerprint zero and are linked like any other. Rows without an id
    keep their fingerprint and get no component. Repeated rows come back repeated.
    """
    prints = stored(fingerprints(documents, id_column, text_column, shingle_words), "fingerprints")
    nodes = stored(prints.where("id IS NOT NULL").groupBy("fingerprint").agg(F.min("id").alias("node")), "distinct-fingerprints")
    components = connected_components(fingerprint_links(nodes, radius))
    of_print = (
        nodes.join(components, "node", "left")
        .select(F.col("fingerprint").alias("print"), F.coalesce("component", "node").alias("component_id"))
    )
    return (
        prints.join(of_print, F.col("fingerprint") == F.col("print"), "left")
        .select(
            "id",
            F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
            F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
        )
    )
