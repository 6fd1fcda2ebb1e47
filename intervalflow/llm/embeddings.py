"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of at least ``c`` are at most ``sqrt(2 - 2c)`` apart. Vectors are
sorted by the cells of a grid of that width over their leading principal axes and cut
into blocks. The sequence is joined with itself recursively: an interval pair is
split further only if the boxes around both intervals come close enough, so blocks
that are provably distant never meet. Surviving block pairs are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intervalflow.llm.common import python_ready, stored
from intervalflow.llm.components import connected_components, merge
from intervalflow.llm.sharding import in_line

LEADING_AXES = 6
BLOCK_ROWS = 4096
FAN_OUT = 8
ROWS_AT_ONCE = 1024


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """The leading axes (columns) of the unit vectors' scatter, from one sum per task."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            rows = unit_rows(batch.column(0), size)
            rows = np.hstack([rows, np.ones((len(rows), 1))])
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = vectors.select("vector").mapInArrow(sums, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    table = cells.toArrow()
    total = np.zeros((size + 1) ** 2)
    total[table.column("cell").to_numpy()] = table.column("value").to_numpy()
    total = total.reshape(size + 1, size + 1)
    count, mean = max(1.0, total[-1, -1]), total[:-1, -1] / max(1.0, total[-1, -1])
    _, axes = np.linalg.eigh(total[:-1, :-1] / count - np.outer(mean, mean))
    return axes[:, ::-1][:, :LEADING_AXES]


def unit_rows(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of one length as unit rows in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def in_grid_order(vectors: DataFrame, size: int, width: float) -> DataFrame:
    """Vectors with their ``place`` on the leading axes, numbered in grid order."""
    axes = principal_axes(vectors, size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spots = unit_rows(batch.column(2), size) @ axes
            lists = pa.FixedSizeListArray.from_arrays(pa.array(spots.ravel()), axes.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["node", "copies", "vector", "place"])

    placed = vectors.select("node", "copies", "vector").mapInArrow(place, "node long, copies long, vector array<double>, place array<double>")
    return in_line(placed.withColumn("cells", F.transform("place", lambda x: F.floor(x / width))), "cells", "node")


def close_blocks(ordered: DataFrame, width: float) -> DataFrame:
    """Pairs ``(a, b)``, ``a <= b``, of blocks whose boxes are at most ``width`` apart."""
    axes = range(len(ordered.select("place").first()["place"]))
    ends = [F.min(F.col("place")[i]).alias(f"low{i}") for i in axes] + [F.max(F.col("place")[i]).alias(f"high{i}") for i in axes]
    boxes = [stored(ordered.groupBy(F.col("block").alias("part")).agg(*ends), "boxes")]
    last = boxes[0].agg(F.max("part")).first()[0]
    while last >= FAN_OUT:
        last //= FAN_OUT
        again = [f(F.col(f"{n}{i}")).alias(f"{n}{i}") for i in axes for n, f in (("low", F.min), ("high", F.max))]
        boxes.append(boxes[-1].groupBy(F.expr(f"part div {FAN_OUT}").alias("part")).agg(*again))
    whole = F.sequence(F.lit(0), F.lit(last))
    pairs = ordered.sparkSession.range(1).select(F.explode(whole).alias("a")).withColumn("b", F.explode(whole)).where("a <= b")
    for level in reversed(boxes):
        left = level.select([F.col(c).alias(f"a_{c}") for c in level.columns])
        right = level.select([F.col(c).alias(f"b_{c}") for c in level.columns])
        gap = sum((
            F.greatest(F.lit(0.0), F.col(f"a_low{i}") - F.col(f"b_high{i}"), F.col(f"b_low{i}") - F.col(f"a_high{i}")) ** 2 for i in axes
        ), F.lit(0.0))
        pairs = pairs.join(left, F.col("a") == F.col("a_part")).join(right, F.col("b") == F.col("b_part")).where(gap <= width**2 + 1e-9).select("a", "b")
        if level is not boxes[0]:
            inner = [F.explode(F.sequence(F.col(c) * FAN_OUT, F.col(c) * FAN_OUT + FAN_OUT - 1)) for c in "ab"]
            pairs = pairs.withColumn("a2", inner[0]).withColumn("b2", inner[1]).where("a2 <= b2").select(F.col("a2").alias("a"), F.col("b2").alias("b"))
    return pairs


def packed_blocks(ordered: DataFrame, size: int) -> DataFrame:
    """One row per block with its nodes, copies and unit vectors as raw numbers."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        rows = unit_rows(table.column("vector").combine_chunks(), size)
        raw = [table.column("node").to_numpy().tobytes(), table.column("copies").to_numpy().tobytes(), rows.tobytes()]
        return pa.table([table.column("block")[:1], *[pa.array([x]) for x in raw]], names=["block", "nodes", "copies", "vectors"])

    return ordered.select("block", "node", "copies", "vector").groupBy("block").applyInArrow(pack, "block long, nodes binary, copies binary, vectors binary")


def linked_in_pair(a: tuple, b: tuple, same: bool, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes of two blocks with links, the first node each is linked to in these blocks, and their number of links."""
    (a_nodes, a_copies, a_rows), (b_nodes, b_copies, b_rows) = a, b
    shift = 0 if same else len(a_nodes)
    nodes = a_nodes if same else np.concatenate([a_nodes, b_nodes])
    parent, links = np.arange(len(nodes)), np.zeros(len(nodes), dtype=np.int64)
    for start in range(0, len(a_nodes), ROWS_AT_ONCE):
        near = a_rows[start : start + ROWS_AT_ONCE] @ b_rows.T >= cosine
        if same:
            near[np.arange(len(near)), start + np.arange(len(near))] = False
        rows, columns = np.nonzero(near)
        links[: len(a_nodes)] += np.bincount(rows + start, b_copies[columns], len(a_nodes)).astype(np.int64)
        if not same:
            links[shift:] += np.bincount(columns, a_copies[rows + start], len(b_nodes)).astype(np.int64)
        merge(parent, rows + start, columns + shift)
    linked = np.flatnonzero(links)
    return nodes[linked], nodes[parent[linked]], links[linked]


def vector_links(ordered: DataFrame, size: int, cosine: float, width: float) -> DataFrame:
    """``(a, b, links)``: for each node and block pair the links it has there, and a node of the same linked set."""
    partners = close_blocks(ordered, width).groupBy(F.col("a").alias("block")).agg(F.collect_list("b").alias("partners"))
    blocks = stored(packed_blocks(ordered, size).join(partners, "block"), "blocks")
    a, b = (blocks.select([F.col(c).alias(f"{side}_{c}") for c in blocks.columns]) for side in "ab")
    # Each task reads two parts of the written blocks, so that no block is shuffled once per partner.
    pairs = a.join(b.drop("b_partners").hint("shuffle_replicate_nl"), F.array_contains("a_partners", F.col("b_block"))).drop("a_partners")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                a, b = (
                    (np.frombuffer(n, np.int64), np.frombuffer(c, np.int64), np.frombuffer(v).reshape(-1, size))
                    for n, c, v in ([batch.column(f"{side}_{c}")[row].as_py() for c in ("nodes", "copies", "vectors")] for side in "ab")
                )
                same = batch.column("a_block")[row].as_py() == batch.column("b_block")[row].as_py()
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in linked_in_pair(a, b, same, cosine)], names=["a", "b", "links"])

    return pairs.mapInArrow(compare, "a long, b long, links long")


def near_duplicate_vectors(
    vectors: DataFrame, *, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = 0.9
) -> DataFrame:
    """One row per vector: ``id``, ``n_links``, ``component_id`` (smallest id reachable) and ``kept``.

    Equal vectors are compared once and count with their copies. Vectors that are null,
    empty or zero, or hold null or non-finite numbers, link with nothing. Vectors of
    different lengths don't link either; each length has a join of its own. Rows
    without an id get no component and aren't counted.
    """
    python_ready(vectors.sparkSession)
    vector = F.col(vector_column).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(
        F.col(id_column).alias("id"), F.when(usable & F.col(id_column).isNotNull(), vector).alias("vector")
    ).withColumns({"h1": F.xxhash64("vector"), "h2": F.xxhash64(F.lit(1), "vector")})
    distinct = stored(
        rows.where("vector IS NOT NULL").groupBy("h1", "h2").agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
        "distinct-vectors",
    )
    lengths = distinct.groupBy(F.size("vector").alias("size")).count().where("count > 1").orderBy("size").collect()
    found = distinct.select("node").limit(0).select(F.col("node").alias("a"), F.col("node").alias("b"), F.lit(0).cast("long").alias("links"))
    width = float(np.sqrt(2 - 2 * cosine))
    for size in [row["size"] for row in lengths]:
        comparable = distinct.where(F.size("vector") == size)
        ordered = in_grid_order(comparable, size, width).withColumn("block", F.expr(f"position div {BLOCK_ROWS}"))
        found = found.unionByName(stored(vector_links(ordered, size, cosine, width), "vector-links"))
    components = connected_components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    nodes = distinct.select("h1", "h2", "node", "copies").join(links, "node", "left").join(components, "node", "left")
    of_vector = nodes.select(
        "h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    keyed = rows.select("id", *[F.when(F.col("vector").isNotNull(), F.col(h)).alias(h) for h in ("h1", "h2")])
    return keyed.join(of_vector, ["h1", "h2"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    ).withColumn("kept", F.col("id") == F.col("component_id"))
