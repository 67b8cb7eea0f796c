"""Groups of documents whose sets of word shingles overlap by at least a given share.

Comparing all pairs is out of the question, so the join narrows down in exact steps, each
of which can only discard pairs that cannot reach the threshold:

1. Documents with equal sets are one member, named by their smallest id.
2. Two sets that overlap enough share a key among the first few shingles of each, in any
   order common to both ("prefix filter"). Shingles of very common passages come last in
   that order, so documents that merely share such a passage rarely meet. The list of
   common shingles decides only how many candidates arise, never which links are found.
3. Keys with the same members are looked at once. Each member is first compared with the
   smallest member of its keys; the links found give preliminary groups. A large family of
   near copies therefore costs one comparison for each member and key, not all pairs.
4. Members of a key that are still in different groups are compared in tiles: by band of
   set size (sets of too different sizes cannot link), and in blocks of bounded length when
   a key has many members.
5. A comparison starts with hashed bitmaps: bits set on one side only count elements that
   the other set lacks, which bounds the overlap from above. Only pairs that pass have
   their sorted shingle arrays intersected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revsift.llm.shingles import shingle_sets, slices
from revsift.llm.staging import Staging
from revsift.operators.groups import linked_groups
from revsift.operators.joins import small_side

WORDS = 5
PERCENT = 80
# Entries of the list of common shingles (8 bytes each), which every task receives.
COMMON_SHINGLES = 1 << 17
# Text whose shingles are held at once to find common ones.
COUNTED_BYTES = 1 << 24
# Members of a key that one tile compares at once.
TILE_ROWS = 1024

_PROFILE = "doc_id long, n_shingles long, digest binary, signature binary, keys array<long>"


def _digest(values: np.ndarray) -> bytes:
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest()


def _count_common(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size=COUNTED_BYTES):
        distinct = {_digest(s): s for s in shingle_sets(batch.column("text"), words) if len(s)}
        if not distinct:
            continue
        every = np.concatenate(list(distinct.values()))
        distinct.clear()
        every.sort()
        often = np.unique(every[3:][every[3:] == every[:-3]])
        seen = np.searchsorted(every, often, "right") - np.searchsorted(every, often)
        yield pa.record_batch([pa.array(often.view(np.int64)), pa.array(seen)], names=["shingle", "seen"])


def common_shingles(docs: DataFrame, words: int = WORDS, size: int = COMMON_SHINGLES) -> np.ndarray:
    """The ``size`` shingles that most documents share, sorted by value; only shingles that
    several documents within ``COUNTED_BYTES`` of text share are counted."""
    counted = (
        docs.select("text")
        .mapInArrow(lambda batches: _count_common(batches, words), "shingle long, seen long")
        .groupBy("shingle")
        .agg(F.sum("seen").alias("seen"))
        .where(F.col("seen") >= 32)
        .orderBy(F.desc("seen"), "shingle")
        .limit(size)
    )
    return np.sort(counted.toPandas()["shingle"].to_numpy(dtype=np.int64).view(np.uint64))


def signature(values: np.ndarray) -> bytes:
    """Bitmap of hashed elements: eight or more bits for each element of small sets, whose
    bitmaps cost little, and two or more for large ones."""
    least, most = 2 * len(values), 8 * len(values)
    width = 1 << max(6, (max(least, min(most, 2048)) - 1).bit_length())
    bits = np.zeros(width, dtype=np.uint8)
    bits[(values >> np.uint64(20)) & np.uint64(width - 1)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def overlap_bound(left: tuple[int, int, int], right: tuple[int, int, int]) -> int:
    """Largest overlap that two sets can have, each given as (size, bitmap width, bitmap)."""
    (n, width, bits), (m, other_width, other) = left, right
    while width > other_width:
        width //= 2
        bits = (bits >> width) | (bits & ((1 << width) - 1))
    while other_width > width:
        other_width //= 2
        other = (other >> other_width) | (other & ((1 << other_width) - 1))
    return min(n - (bits & ~other).bit_count(), m - (other & ~bits).bit_count())


def _bitmap(size: int, stored: bytes) -> tuple[int, int, int]:
    return size, 8 * len(stored), int.from_bytes(stored, "little")


def links(overlap: int, n: int, m: int, percent: int) -> bool:
    return 100 * overlap >= percent * (n + m - overlap)


def _profiles(
    batches: Iterator[pa.RecordBatch], common: Broadcast, words: int, percent: int
) -> Iterator[pa.RecordBatch]:
    last = common.value
    for batch in slices(batches):
        sizes, digests, signatures, keys = [], [], [], []
        for values in shingle_sets(batch.column("text"), words):
            n = len(values)
            sizes.append(n)
            digests.append(_digest(values))
            signatures.append(signature(values) if n else b"")
            if len(last) and n:
                at = np.minimum(np.searchsorted(last, values), len(last) - 1)
                often = last[at] == values
                values = np.concatenate([values[~often], values[often]])
            keys.append(values[: n - -(-percent * n // 100) + 1].view(np.int64))
        yield pa.record_batch(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(signatures, pa.binary()),
                pa.array(keys, pa.list_(pa.int64())),
            ],
            names=["doc_id", "n_shingles", "digest", "signature", "keys"],
        )


def _possible(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose bitmaps leave room for enough overlap."""
    for batch in batches:
        rows = batch.to_pydict()
        keep = [
            links(overlap_bound(_bitmap(n, a), _bitmap(m, b)), n, m, percent)
            for n, a, m, b in zip(rows["n_a"], rows["bits_a"], rows["n_b"], rows["bits_b"], strict=True)
        ]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = [s.tobytes() for s in shingle_sets(batch.column("text"), words)]
        yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.binary())], names=["doc_id", "shingles"])


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose sorted shingle arrays overlap enough."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
            left = np.frombuffer(a.as_buffer(), dtype=np.uint64)
            right = np.frombuffer(b.as_buffer(), dtype=np.uint64)
            overlap = len(np.intersect1d(left, right, assume_unique=True))
            keep.append(links(overlap, len(left), len(right), percent))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _both(pairs: DataFrame, side: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``pairs`` (a, b) with columns of ``side`` for either end."""
    for end in ("a", "b"):
        named = [F.col(c).alias(f"{short}_{end}") for c, short in columns.items()]
        pairs = pairs.join(side.select(F.col("doc_id").alias(end), *named), end)
    return pairs


def _compare_tile(rows: dict[str, list], low: int, high: int, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of one tile that may link and are not yet in one group."""
    group = np.array(rows["group"][low:high])
    size = np.array(rows["n_shingles"][low:high])
    band = np.array(rows["own_band"][low:high])
    block = np.array(rows["block"][low:high])
    own = group[:, None] != group[None, :]
    own &= 100 * size[:, None] >= percent * size[None, :]
    own &= (size[:, None] < size[None, :]) | (
        (size[:, None] == size[None, :]) & np.tri(high - low, k=-1, dtype=bool)
    )
    own &= np.maximum(band[:, None], band[None, :]) == rows["band"][low]
    if rows["left"][low] != rows["right"][low]:
        own &= block[:, None] != block[None, :]
    bitmaps: dict[int, tuple[int, int, int]] = {}
    for i, j in np.argwhere(own).tolist():
        for k in (i, j):
            if k not in bitmaps:
                bitmaps[k] = _bitmap(rows["n_shingles"][low + k], rows["signature"][low + k])
        if links(overlap_bound(bitmaps[i], bitmaps[j]), bitmaps[i][0], bitmaps[j][0], percent):
            a, b = rows["doc_id"][low + i], rows["doc_id"][low + j]
            yield min(a, b), max(a, b)


def _compare_tiles(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Work through tiles that arrive sorted; a tile may span batches."""
    tile = ["key", "band", "left", "right"]
    rest: pa.Table | None = None

    def compared(table: pa.Table, last: bool) -> tuple[pa.RecordBatch, pa.Table]:
        ids = np.stack([table.column(c).to_numpy() for c in tile])
        cuts = np.flatnonzero((ids[:, 1:] != ids[:, :-1]).any(axis=0)) + 1
        bounds = [0, *cuts.tolist(), *([table.num_rows] if last else [])]
        done = table.slice(0, bounds[-1]).to_pydict()
        pairs = {p for a, b in zip(bounds[:-1], bounds[1:], strict=True) for p in _compare_tile(done, a, b, percent)}
        a, b = zip(*pairs, strict=True) if pairs else ((), ())
        out = pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
        return out, table.slice(bounds[-1])

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        out, rest = compared(table, last=False)
        yield out
    if rest is not None and rest.num_rows:
        yield compared(rest, last=True)[0]


class _Join:
    """One run over one collection: its stored tables and parameters."""

    def __init__(self, spark: SparkSession, docs: DataFrame, words: int, percent: int):
        self.docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        self.words, self.percent = words, percent
        self.staging = Staging(spark, "similar-documents")
        common = spark.sparkContext.broadcast(common_shingles(self.docs, words))
        self.profiles = self.staging.keep(
            self.docs.mapInArrow(lambda batches: _profiles(batches, common, words, percent), _PROFILE), "profiles"
        )

    def exact_links(self, possible: DataFrame, name: str) -> DataFrame:
        """The pairs (a, b) whose sets overlap enough; their texts are read again, since the
        sets of all documents would take more room than the texts."""
        words, percent = self.words, self.percent
        possible = self.staging.keep(possible.distinct(), f"{name}-possible")
        needed = self.staging.keep(
            possible.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), f"{name}-needed"
        )
        texts = self.docs.join(small_side(needed, needed.count()), "doc_id", "left_semi")
        sets = self.staging.keep(
            texts.mapInArrow(lambda batches: _sets(batches, words), "doc_id long, shingles binary"), f"{name}-sets"
        )
        return self.staging.keep(
            _both(possible, sets, {"shingles": "set"}).mapInArrow(
                lambda batches: _linked(batches, percent), "a long, b long"
            ),
            f"{name}-links",
        )

    def shared_keys(self, members: DataFrame) -> DataFrame:
        """(key, doc_id, n_shingles, hub, members) for keys that several members share, with
        one key for each set of members; ``hub`` is the smallest member.

        Most keys have one member, so all entries are shuffled once and only shared keys kept.
        """
        own = Window.partitionBy("key")
        hashed = F.xxhash64("doc_id")
        shared = self.staging.keep(
            members.select(F.explode("keys").alias("key"), "doc_id", "n_shingles")
            .select(
                "*",
                F.count(F.lit(1)).over(own).alias("members"),
                F.min("doc_id").over(own).alias("hub"),
                F.bit_xor(hashed).over(own).alias("mixed"),
                F.sum(F.shiftrightunsigned(hashed, 30)).over(own).alias("summed"),
            )
            .where("members > 1"),
            "entries",
        )
        same = ["members", "hub", "mixed", "summed"]
        chosen = shared.select("key", *same).distinct().groupBy(*same).agg(F.min("key").alias("key")).select("key")
        return self.staging.keep(shared.drop("mixed", "summed").join(chosen, "key", "left_semi"), "shared-keys")

    def tiles(self, shared: DataFrame, groups: DataFrame) -> DataFrame:
        """Members of keys that still span several groups, dealt out to tiles.

        A key with up to ``TILE_ROWS`` members is one tile. The members of a larger one go to
        the tiles of their own band of sizes and of the next, and there to one tile for each
        pair of blocks, so that any two members of matching size meet in exactly one tile.
        """
        grouped = shared.join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
        open_keys = (
            grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
        )
        band = F.floor(F.log(F.col("n_shingles").cast("double")) / float(np.log(100 / self.percent) + 1e-9)).cast("int")
        blocks = F.ceil(F.col("members") / TILE_ROWS).cast("int")
        return (
            grouped.join(open_keys, "key", "left_semi")
            .join(self.profiles.select("doc_id", "signature"), "doc_id")
            .withColumn("own_band", F.when(F.col("members") > TILE_ROWS, band).otherwise(0))
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("band", F.explode(F.sequence("own_band", F.when(blocks > 1, F.col("own_band") + 1).otherwise(0))))
            .select(
                "key", "band", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
                "doc_id", "n_shingles", "own_band", "block", "group", "signature",
            )
        )


def _groups(pairs: DataFrame) -> DataFrame:
    """(doc_id, group) of every document in ``pairs``."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"), F.col("a").alias("key"))
    return linked_groups(ends, "doc_id", "key")


def similar_groups(
    spark: SparkSession, docs: DataFrame, words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``docs`` has ``doc_id`` (whole number) and ``text``; other columns are ignored. Rows
    that are repeated with their id are returned each; a row without an id can join a group
    of equal texts but has no other links. Two documents link when their sets of ``words``-word shingles overlap by at
    least ``percent`` of their union; ``component_id`` is the smallest id that links lead to.
    A null, empty or blank text has no shingles and links with nothing; a text shorter than
    ``words`` words has its whole word sequence as its one shingle. Repeated texts share a
    component. An empty table gives an empty result.
    """
    run = _Join(spark, docs, words, percent)
    sizes = run.profiles.select("doc_id", "n_shingles", "digest")
    copies = sizes.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("member"))
    member_of = run.staging.keep(sizes.join(copies, "digest", "left").drop("digest"), "members")
    repeats = member_of.where("doc_id != member").select("doc_id")
    members = run.profiles.join(small_side(repeats, repeats.count()), "doc_id", "left_anti")
    shared = run.shared_keys(members)

    bitmaps = run.profiles.select("doc_id", "n_shingles", "signature")
    stars = shared.where("hub < doc_id").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    possible = _both(stars, bitmaps, {"n_shingles": "n", "signature": "bits"}).mapInArrow(
        lambda batches: _possible(batches, percent), "a long, b long"
    )
    first = run.exact_links(possible, "hubs")

    tiles = run.tiles(shared, _groups(first))
    order = ["key", "band", "left", "right"]
    crossing = (
        tiles.repartition(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(lambda batches: _compare_tiles(batches, percent), "a long, b long")
    )
    second = run.exact_links(crossing, "tiles")

    groups = _groups(first.unionByName(second)).select(F.col("doc_id").alias("member"), "group")
    return member_of.join(groups, "member", "left").select(
        "doc_id", "n_shingles", F.coalesce("group", "member", "doc_id").alias("component_id")
    )
