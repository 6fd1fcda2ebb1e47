"""Even shards that keep linked documents together, by balanced label propagation.

Documents that share a group are linked. Large groups are placed first, each in the
fewest shards that hold it. All other linked documents start in shards of their own and
move, round by round, towards the shard where most of their groups' members are, as far
as that shard's quota allows. Groups that the rounds leave apart are brought together
where most of their members are. A last pass lays all documents in one line,
shard after shard with the smallest groups at both ends, and cuts it into equal counts,
so that sizes are exactly even and a boundary cuts the smallest group around, if any.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from intervalflow.llm.common import small_side, stored

#: Groups larger than an even shard's share divided by this are placed one by one.
PLACED_PARTS = 50


def share_of(*values: Column | str) -> Column:
    """A number from 0 to 1 that depends on the values only."""
    return F.pmod(F.xxhash64(*values), F.lit(1 << 40)) / float(1 << 40)


def drawn_shard(draw: Column, room: list[float]) -> Column:
    """The shard that a number from 0 to 1 falls in when each has a part as large as its room."""
    room = [max(0.0, x) for x in room]
    bounds = [sum(room[: s + 1]) / (sum(room) or 1.0) for s in range(len(room) - 1)]
    return sum(((draw >= bound).cast("int") for bound in bounds), F.lit(0))


def pack(sizes: list[tuple[int, int]], room: list[float]) -> list[tuple[int, int, int, int]]:
    """``(group, shard, begin, end)``: the members of each group that a shard takes; ``room`` is used up.

    The largest groups come first. One that fits a shard goes where it leaves least
    room; others fill the emptiest shards until the rest fits one.
    """
    places = []
    for group, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        left = size
        while left > 0:
            fitting = [s for s in range(len(room)) if room[s] >= left]
            shard = min(fitting, key=room.__getitem__) if fitting else max(range(len(room)), key=room.__getitem__)
            taken = left if fitting or room[shard] < 1 else int(room[shard])
            places.append((group, shard, size - left, size - left + taken))
            room[shard] -= taken
            left -= taken
    return places


def first_places(links: DataFrame, documents: int, shards: int) -> tuple[DataFrame, list[int]]:
    """``(id, shard)`` to start from, and the groups that no single shard could take.

    Documents whose largest group is a large one start where that lies, others each in a shard of its own draw.
    """
    members = links.groupBy("group").agg(F.count("*").alias("members"))
    homes = stored(links.join(members, "group").groupBy("id").agg(F.max(F.struct("members", "group")).alias("home")).select("id", "home.group"), "homes")
    large = homes.groupBy("group").count().where(F.col("count") * shards * PLACED_PARTS > documents)
    room = [float((s + 1) * documents // shards - s * documents // shards) for s in range(shards)]
    places = pack([(r["group"], r["count"]) for r in large.collect()], room)
    divided = sorted({group for group, _, begin, _ in places if begin > 0})
    before, table = 0, []
    for group, shard, begin, end in sorted(places, key=lambda x: (x[0], x[2])):
        if group in divided:
            table.append((group, shard, before, before + end - begin))
            before += end - begin
        else:
            table.append((group, shard, None, None))
    targets = F.broadcast(links.sparkSession.createDataFrame(table, "`group` long, shard int, begin long, end long"))
    inside = F.col("group").isin(divided)
    whole = homes.where(~inside).join(targets, "group", "left")
    placed = whole.select("id", F.coalesce("shard", drawn_shard(share_of("id"), room)).alias("shard"))
    if divided:
        ranked = in_line(homes.where(inside), "group", "id").join(targets, "group")
        placed = placed.unionByName(ranked.where("position >= begin AND position < end").select("id", "shard"))
    return stored(placed, "placed"), divided


def admitted_parts(load: list[float], asked: list[int], leaving: list[int], quota: float) -> list[float]:
    """Part of the wishes for each shard that it can take, given that others leave it."""
    part = [1.0] * len(load)
    for _ in range(20):
        mean = sum(a * p for a, p in zip(asked, part)) / max(1, sum(asked))
        part = [min(1.0, max(0.0, quota - has + out * mean) / max(1, a)) for has, out, a in zip(load, leaving, asked)]
    return part


def propagate(links: DataFrame, documents: int, shards: int, patience: int) -> DataFrame:
    """``(id, shard)`` of the linked documents after moving towards their groups.

    ``links`` has ``id`` and ``group``; a document may be in several groups. Members of a
    group and shard are counted before they are joined, so that large groups cost one
    row per shard. Full shards attract nobody, and whole groups are admitted to a shard
    or wait for the next round. Rounds end when no document wants to move, or when
    ``patience`` of them in a row have cut no fewer links than the best before.
    """
    placed, divided = first_places(links, documents, shards)
    links = links.where(~F.col("group").isin(divided)) if divided else links
    quota = documents / shards
    best, fewest, waited = placed, None, 0
    for turn in count():
        counts = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
        load = [counts.get(s, 0) for s in range(shards)]
        votes = links.join(placed, "id").groupBy("group", "shard").agg(F.count("*").alias("members"))
        choice = F.struct("members", share_of("group", "shard", F.lit(turn)).alias("draw"), "shard")
        kept = votes.groupBy("group").agg((F.sum("members") - F.max("members")).alias("cut"))
        cut = kept.agg(F.sum("cut")).first()[0] or 0
        if fewest is None or cut < fewest:
            best, fewest, waited = placed, cut, 0
        else:
            waited += 1
        if not cut or waited >= patience:
            break
        of_group = votes.groupBy("group").agg(
            F.max(F.when(F.col("shard").isin([s for s in range(shards) if load[s] < quota]), choice)).alias("best"),
            F.map_from_entries(F.collect_list(F.struct("shard", "members"))).alias("members"),
        )
        gain = F.col("best.members") - F.coalesce(F.col("members")[F.col("shard")], F.lit(0))
        pulls = (
            links.join(placed, "id").join(of_group, "group").where((gain >= 0) & (F.col("best.shard") != F.col("shard")))
            .groupBy("id").agg(F.max(F.struct(gain.alias("gain"), "group", F.col("best.shard").alias("target"))).alias("pull"))
        )
        wishes = stored(placed.join(pulls, "id", "left").select("id", "shard", "pull.group", "pull.target"), "wishes")
        moving = wishes.where("target IS NOT NULL")
        asked = {r["target"]: r["count"] for r in moving.groupBy("target").count().collect()}
        if not asked:
            break
        leaving = {r["shard"]: r["count"] for r in moving.groupBy("shard").count().collect()}
        parts = admitted_parts(load, [asked.get(s, 0) for s in range(shards)], [leaving.get(s, 0) for s in range(shards)], quota)
        part = F.get(F.array(*[F.lit(float(x)) for x in parts]), F.coalesce("target", F.lit(0)))
        accepted = F.col("target").isNotNull() & (share_of("group", F.lit(turn)) < part)
        placed = stored(wishes.select("id", F.when(accepted, F.col("target")).otherwise(F.col("shard")).alias("shard")), "placed")
    return gathered(links, best) if fewest else best


def gathered(links: DataFrame, placed: DataFrame) -> DataFrame:
    """``placed`` with the members of each group that still lies apart moved to the shard that has most of them.

    A document of several such groups follows the one with most members there.
    """
    votes = links.join(placed, "id").groupBy("group", "shard").agg(F.count("*").alias("members"))
    apart = votes.groupBy("group").agg(F.count("*").alias("parts"), F.max(F.struct("members", "shard")).alias("most")).where("parts > 1")
    target = links.join(apart, "group").groupBy("id").agg(F.max("most").alias("most"))
    return stored(placed.join(target, "id", "left").select("id", F.coalesce("most.shard", "shard").alias("shard")), "gathered")


def in_line(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``position``, gapless from 0, in the given order.

    Rows are range-partitioned by all order columns, so equal leading values spread
    over tasks; only the counts of the parts meet in one place.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    marked = stored(sorted_rows.withColumn("mark", F.monotonically_increasing_id()), "line")
    part, place = F.shiftright("mark", 33), F.col("mark").bitwiseAND(F.lit((1 << 33) - 1))
    counts = marked.groupBy(part.alias("part")).agg(F.count("*").alias("members"))
    before = F.sum("members").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return marked.join(F.broadcast(offsets), part == F.col("part")).withColumn("position", F.col("before") + place).drop("mark", "part", "before")


def balanced_shards(
    documents: DataFrame, shards: int, *, id_column: str = "doc_id", text_column: str = "text", rounds: int = 8
) -> DataFrame:
    """Put every document into one of ``shards`` shards whose counts differ by one at most.

    Documents with equal texts are linked. Returns ``id``, ``size`` (UTF-8 bytes of the
    text plus 1), ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 in each shard). A null
    text counts as an empty one. Rows without an id and repeated rows each get a slot.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = stored(
        documents.select(
            F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group"),
        ),
        "documents-sized",
    )
    total = rows.count()
    shared = stored(rows.groupBy("group").agg(F.count("*").alias("members")).where("members > 1"), "shared-texts")
    links = stored(rows.where("id IS NOT NULL").join(small_side(shared), "group").select("id", "group").distinct(), "text-links")
    placed = propagate(links, total, shards, rounds)
    joined = stored(rows.join(small_side(placed), "id", "left").join(small_side(shared), "group", "left"), "documents-placed")
    counts = {r["shard"]: r["count"] for r in joined.where("shard IS NOT NULL").groupBy("shard").count().collect()}
    free = [total / shards - counts.get(s, 0) for s in range(shards)]
    # Full shards come first in the line: they have no single documents that could make up for uneven draws.
    order = sorted(range(shards), key=free.__getitem__)
    turn = F.get(F.array(*[F.lit(order.index(s)) for s in range(shards)]), F.coalesce("shard", drawn_shard(share_of("id", "group"), free)))
    side = F.when(share_of(F.lit("side"), "group") < 0.5, -1.0).otherwise(1.0)
    start = joined.select(
        "id", "size", "text_crc32", "group", turn.alias("start"),
        (side / F.coalesce("members", F.lit(1))).alias("place"),
    )
    line = in_line(start, "start", "place", "group", "id")
    return line.select(
        "id", "size", "text_crc32", F.expr(f"cast(position * {shards} div {max(total, 1)} as int)").alias("shard"), "position"
    ).select(
        "id", "size", "text_crc32", "shard",
        F.expr(f"position - (cast(shard as long) * {total} + {shards - 1}) div {shards}").alias("slot"),
    )
