"""Documents as raw token ids in binary files, with keyed access.

A shard file holds the ids of its documents one after another, each document closed
by the end id, so the file can be mapped into memory as one array. A directory of
keys and lengths follows the ids. Shards are in ascending key order.

An index over all keys gives a document's place in constant time: a minimal perfect
hash function sends each key to a row of its own, and the row holds a fingerprint of
the key, the shard, and the start and length of its ids.

Files are written with Spark's text writer, which ends a row with a separator: here the
last byte of an id, which is zero. So any store that Spark writes to will do.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from intervalflow.llm.common import python_ready, stored

MAGIC = b"token-ids-1"
MARKS = ".,;:!?"
TEXT_AT_ONCE = 3 << 22
INDEX_KEYS = 200_000
PLACES = "shard int, start long, length long"


class WordEncoder:
    """Encodes texts by their distinct words.

    No token of the tokenizer spans white space, so a text's ids are those of its
    words in order. Each distinct word of a batch is encoded once. If the tokenizer
    proves to ignore case and to cut punctuation off words, both are evened out first, and
    words of plain letters go straight to its model.
    """

    def __init__(self, path: str, width: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.dtype = Tokenizer.from_file(path), np.dtype(f"<u{width}")
        self.special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        self.even = self.whole(upper + "".join(f" a{mark}" for mark in MARKS)) == self.whole(upper.lower() + "".join(f" a {mark}" for mark in MARKS))
        self.pieces = self.plain_letters()
        self.is_plain = re.compile("[{}]+".format("".join(map(chr, self.pieces)) or "^\\s\\S")).fullmatch

    def plain_letters(self) -> dict[int, str]:
        """Latin letters that the tokenizer keeps together in any order, as its model sees them."""
        before, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if not (before and cut):
            return {}
        latin = [chr(code) for code in range(ord("a"), 0x250) if chr(code).isalpha()]
        kept = {c: cut.pre_tokenize_str(c) for c in latin if before.normalize_str(c) == c}
        pieces = {ord(c): found[0][0] for c, found in kept.items() if len(found) == 1}
        joined = "".join(map(chr, pieces))
        together = [piece for piece, _ in cut.pre_tokenize_str(before.normalize_str(joined))] == ["".join(pieces.values())]
        return pieces if together else {}

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def evened(self, texts: pa.Array) -> pa.Array:
        """Lower-case texts with marks set apart; as they are if they might then hold a special token."""
        lower = pc.ascii_lower(texts)
        if not self.even or any(pc.any(pc.match_substring(lower, token)).as_py() for token in self.special):
            return texts
        return pc.replace_substring_regex(lower, rf"([a-z0-9])([{MARKS}]+)(\s|$)", r"\1 \2\3")

    def of_words(self, words: list[str]) -> list[bytes]:
        found: list[bytes | None] = [None] * len(words)
        tokenize, kind = self.tokenizer.model.tokenize, "H" if self.dtype.itemsize == 2 else "I"
        for i, word in enumerate(words):
            if self.is_plain(word):
                piece = word if word.isascii() else word.translate(self.pieces)
                found[i] = array(kind, [token.id for token in tokenize(piece)]).tobytes()
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, encoded in zip(rest, self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
            found[i] = np.array(encoded.ids, dtype=self.dtype).tobytes()
        return found

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        words = pc.ascii_split_whitespace(self.evened(texts))
        numbered = words.flatten().dictionary_encode()
        ids = pa.array(self.of_words(numbered.dictionary.to_pylist()), pa.binary()).take(numbered.indices)
        if not len(ids):
            yield from [b""] * len(texts)
            return
        ends = np.frombuffer(ids.buffers()[1], np.int32, len(ids) + 1, ids.offset * 4)[words.offsets.to_numpy() - words.offsets[0].as_py()]
        raw = ids.buffers()[2]
        for start, end in zip(ends, ends[1:]):
            yield raw[start:end].to_pybytes() if end > start else b""


def id_width(tokenizer_path: str, end_id: int) -> int:
    """Bytes per id: two if every id fits and the end id's last byte can be the row separator, else four."""
    from tokenizers import Tokenizer

    return 2 if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 1 << 16 and end_id < 1 << 15 else 4


def write_token_files(
    documents: DataFrame, folder: str, *, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every whole text and write the shards. Null texts are empty; rows without an id are left out.

    ``tokenizer_path`` is a file of the tokenizers library whose tokens never span white
    space, readable on every executor.
    """
    width = id_width(tokenizer_path, end_id)
    end = np.array([end_id], dtype=f"<u{width}").tobytes()[:-1]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_path, width)
        keys, lengths = [], []
        for batch in batches:
            rows = max(1, batch.num_rows * TEXT_AT_ONCE // max(1, batch.nbytes))
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                values = [ids + end for ids in encoder.encode(part.column(1))]
                keys.append(part.column(0).to_numpy())
                lengths.append(np.array([(len(v) + 1) // width for v in values], dtype="<i8"))
                yield pa.RecordBatch.from_arrays([pa.array(values, pa.binary())], names=["value"])
                del values, part
                pa.default_memory_pool().release_unused()  # the worker lives on and shares its executor's memory
        if keys:
            count = np.array([sum(map(len, keys))], dtype="<i8").tobytes()
            directory = np.concatenate(keys).astype("<i8").tobytes() + np.concatenate(lengths).tobytes() + count
            yield pa.RecordBatch.from_arrays([pa.array([directory + bytes([width]) + MAGIC], pa.binary())], names=["value"])

    python_ready(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    ordered = texts.where("id IS NOT NULL").repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(encode, "value binary").select(F.col("value").cast("string")).write.option("lineSep", "\0").text(f"{folder}/shards")


def documents_in(content: pa.Buffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids of a shard, and the keys and lengths of its documents."""
    tail = len(MAGIC) + 2
    end = content[len(content) - tail :].to_pybytes()
    if end[1:-1] != MAGIC:
        raise ValueError("not a token file")
    width, count = end[0], int(np.frombuffer(content, "<i8", 1, len(content) - tail - 8)[0])
    directory = len(content) - tail - 8 - 16 * count
    keys = np.frombuffer(content, "<i8", count, directory)
    lengths = np.frombuffer(content, "<i8", count, directory + 8 * count)
    return np.frombuffer(content, f"<u{width}", directory // width), keys, lengths


def shard_contents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard files as Spark reads them: ``shard`` number and ``content``."""
    files = spark.read.format("binaryFile").load(f"{folder}/shards/part-*")
    return files.select(F.regexp_extract("path", r"part-(\d+)", 1).cast("int").alias("shard"), "content")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, shard, start, length, ids_crc32)`` of every document, read from the shards.

    The checksum covers the ids as little-endian unsigned 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        for batch in batches:
            for row in range(batch.num_rows):
                ids, keys, lengths = documents_in(batch.column(1)[row].as_buffer())
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[e - n : e].astype("<u4")) for e, n in zip(ends, lengths)]
                columns = [keys, np.full(len(keys), batch.column(0)[row].as_py(), np.int32), ends - lengths, lengths, np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "shard", "start", "length", "ids_crc32"])

    python_ready(spark)
    return shard_contents(spark, folder).mapInArrow(read, f"id long, {PLACES}, ids_crc32 long")


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit mix of the keys that differs with the seed."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15) * np.uint64(seed + 1)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return x ^ (x >> np.uint64(31))


def perfect_hash(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Sizes of the levels and one flag per slot for distinct keys.

    On each level the keys that have a slot to themselves stay; the rest go on to the next.
    """
    sizes, flags = [], []
    while len(keys):
        size = 2 * len(keys)
        slots = mixed(keys, len(sizes)) % np.uint64(size)
        alone = np.bincount(slots.astype(np.int64), minlength=size) == 1
        keys = keys[~alone[slots]]
        sizes.append(size)
        flags.append(alone)
    return sizes, np.concatenate(flags) if flags else np.zeros(0, bool)


def hashed_rows(keys: np.ndarray, sizes: list[int], bits: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Row of each key: its first set slot's rank; -1 if no level has one.

    ``bits`` holds the flags in words of 64 and ``ranks`` the flags set before each word.
    """
    rows, left, base = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        slot = base + (mixed(keys[left], level) % np.uint64(size)).astype(np.int64)
        word, place = bits[slot // 64], (slot % 64).astype(np.uint64)
        hit = (word >> place & np.uint64(1)).astype(bool)
        below = np.bitwise_count(word & ((np.uint64(1) << place) - np.uint64(1)))
        rows[left[hit]] = (ranks[slot // 64] + below)[hit]
        left, base = left[~hit], base + size
    return rows


def write_index(spark: SparkSession, folder: str, places: DataFrame) -> None:
    """Index the documents in ``places``; of rows with one id, the first in the files is found."""
    first = places.groupBy("id").agg(F.min(F.struct("shard", "start", "length")).alias("place"))
    first = stored(first.select("id", "place.*"), "places")
    parts = max(1, -(-first.count() // INDEX_KEYS))

    def build(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        keys = table.column("id").to_numpy()
        sizes, flags = perfect_hash(keys)
        bits = np.packbits(np.pad(flags, (0, -len(flags) % 64)), bitorder="little").view("<u8")
        ranks = np.cumsum(np.r_[0, np.bitwise_count(bits)[:-1]]).astype("<i8")
        order = np.argsort(hashed_rows(keys, sizes, bits, ranks))
        columns = [(mixed(keys, 99) >> np.uint64(32)).astype("<u4")] + [table.column(c).to_numpy() for c in ("shard", "start", "length")]
        raw = [bits.tobytes(), ranks.tobytes(), *[c[order].tobytes() for c in columns]]
        return pa.table(
            [table.column("part")[:1], pa.array([sizes], pa.list_(pa.int64())), *[pa.array([r], pa.binary()) for r in raw]],
            names=["part", "sizes", "bits", "ranks", "fingerprints", "shards", "starts", "lengths"],
        )

    schema = "part int, sizes array<long>, bits binary, ranks binary, fingerprints binary, shards binary, starts binary, lengths binary"
    keyed = first.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    keyed.groupBy("part").applyInArrow(build, schema).withColumn("parts", F.lit(parts)).write.parquet(f"{folder}/index")


def find_documents(spark: SparkSession, folder: str, keys: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``(id, shard, start, length)`` of the distinct keys that the index knows.

    A stored fingerprint turns away foreign keys, but for one in four billion.
    """
    index = spark.read.parquet(f"{folder}/index")
    parts = (index.select("parts").first() or [1])[0]
    wanted = keys.select(F.col(id_column).cast("long").alias("id")).where("id IS NOT NULL").distinct()
    wanted = wanted.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))

    def find(keys: pa.Table, index: pa.Table) -> pa.Table:
        ids = keys.column("id").to_numpy()
        if not (len(ids) and index.num_rows):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int32(), pa.int64(), pa.int64())], names=["id", "shard", "start", "length"])
        row = index.to_pylist()[0]
        read = {c: np.frombuffer(row[c], t) for c, t in (
            ("bits", "<u8"), ("ranks", "<i8"), ("fingerprints", "<u4"), ("shards", "<i4"), ("starts", "<i8"), ("lengths", "<i8"))}
        rows = hashed_rows(ids, row["sizes"], read["bits"], read["ranks"])
        known = (rows >= 0) & (read["fingerprints"][rows] == (mixed(ids, 99) >> np.uint64(32)).astype("<u4"))
        rows = rows[known]
        return pa.table([ids[known], *[read[c][rows] for c in ("shards", "starts", "lengths")]], names=["id", "shard", "start", "length"])

    python_ready(spark)
    return wanted.groupBy("part").cogroup(index.groupBy("part")).applyInArrow(find, f"id long, {PLACES}")


def tokenized_documents(documents: DataFrame, folder: str, *, tokenizer_path: str, end_id: int, id_column: str = "doc_id") -> DataFrame:
    """Write documents and index to ``folder``, then look every document up and read it back.

    Returns ``id``, ``start`` (ids of all documents before it), ``n_tokens`` with the end id, and ``ids_crc32``.
    Documents that share an id lie side by side from the place that the index gives, and all come back.
    Rows without an id have no key and are left out.
    """
    spark = documents.sparkSession
    write_token_files(documents, folder, tokenizer_path=tokenizer_path, end_id=end_id, id_column=id_column)
    read = stored(stored_documents(spark, folder), "read-documents")
    write_index(spark, folder, read)
    before = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = read.groupBy("shard").agg(F.sum("length").alias("ids")).select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    found = find_documents(spark, folder, documents, id_column).select("id", "shard", F.col("start").alias("first"))
    return found.join(read, ["id", "shard"]).where("start >= first").join(F.broadcast(shards), "shard").select(
        "id", (F.col("before") + F.col("start")).alias("start"), F.col("length").alias("n_tokens"), "ids_crc32"
    )
