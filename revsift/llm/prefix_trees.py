"""A tree of the openings that conversations share.

Conversations often start alike: the same system message, the same first question. Each
distinct sequence of first turns is a node, so the tree says how many conversations share an
opening, and how much text is saved by storing or computing it once.

1. Turns are dictionary-encoded: equal role and text get one number.
2. Conversations become sequences of these numbers. Equal sequences are merged, and all are
   dealt out in order, each range to one shard.
3. Every shard builds a ternary search tree, inserting the median of each range first, so
   that its search paths stay short. One pass from the newest node to the oldest then adds up
   members, leaves and savings.
4. Only nodes that lie on the border between shards are in more than one of them. There are
   at most as many as neighbouring shards share first turns; they are merged in order, and
   everything else is final when its shard is done.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revsift.llm.mixing import word_count
from revsift.llm.staging import Staging
from revsift.operators.joins import small_side
from revsift.workspace import ensure_checkpoint_dir

# Turns that one shard holds at most, roughly.
SHARD_TURNS = 1 << 18
# A turn that more conversations have than this is joined by broadcast.
HOT_TURN = 100_000

_NONE = (1 << 63) - 1
_NODES = (
    "conv_id long, depth long, start int, last int, parent_start int, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, words long, sequence string"
)
_MERGED = (
    "start int, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, sequence string"
)


class TernaryTree:
    """Sequences of numbers, sharing their beginnings. Node 0 is the empty sequence; every
    other node has the number it adds, links to lower and higher numbers at the same place,
    and one to the numbers that may follow."""

    def __init__(self) -> None:
        self.symbol, self.lower, self.higher, self.following = (array("q", [0]) for _ in range(4))
        self.parent, self.depth, self.words = array("q", [0]), array("q", [0]), array("q", [0])
        self.members, self.first, self.row = array("q", [0]), array("q", [_NONE]), array("q", [-1])

    def _next(self, node: int, symbol: int, words: int) -> int:
        """The node for ``symbol`` after ``node``, made where there is none."""
        links, at = self.following, node
        while links[at]:
            at = links[at]
            if symbol == self.symbol[at]:
                return at
            links = self.lower if symbol < self.symbol[at] else self.higher
        added = links[at] = len(self.symbol)
        for column, value in (
            (self.symbol, symbol), (self.lower, 0), (self.higher, 0), (self.following, 0), (self.parent, node),
            (self.depth, self.depth[node] + 1), (self.words, words), (self.members, 0), (self.first, _NONE), (self.row, -1),
        ):
            column.append(value)
        return added

    def walk(self, path: list[int], words: list[int]) -> list[int]:
        """The nodes of all beginnings of ``path`` but the empty one; missing ones are made."""
        nodes = [0]
        for symbol, size in zip(path, words, strict=True):
            nodes.append(self._next(nodes[-1], symbol, size))
        return nodes[1:]

    def insert_all(self, rows: dict[str, list]) -> None:
        """Insert sorted sequences (columns path, words, members, first), the middle one of
        every range before its halves."""
        ranges = [(0, len(rows["path"]))]
        while ranges:
            low, high = ranges.pop()
            if low < high:
                row = (low + high) // 2
                end = ([0] + self.walk(rows["path"][row], rows["words"][row]))[-1]
                self.members[end], self.first[end], self.row[end] = rows["members"][row], rows["first"][row], row
                ranges += [(low, row), (row + 1, high)]


def shared_turns(a: list[int], b: list[int]) -> int:
    """How many first turns two sequences have in common."""
    differing = (i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y)
    return next(differing, min(len(a), len(b)))


def _border_starts(tree: TernaryTree, rows: dict[str, list], shard: int, borders: list[tuple[int, int]]) -> dict[int, int]:
    """For the nodes that neighbouring shards have too, the first shard that has each. With its
    depth, this names a node: it lies on the way to the last sequence of that shard."""
    start = {0: 0}
    after = borders[shard + 1][0] if shard + 1 < len(borders) else 0
    start |= {node: shard for node in tree.walk(rows["path"][-1][:after], rows["words"][-1][:after])}
    before, at = borders[shard][0], shard
    for node in reversed(tree.walk(rows["path"][0][:before], rows["words"][0][:before])):
        while borders[at][0] >= tree.depth[node] and (at == shard or borders[at][1] >= tree.depth[node]):
            at -= 1
        start[node] = at
    return start


def _shard_nodes(rows: dict[str, list], shard: int, borders: list[tuple[int, int]]) -> Iterator[tuple]:
    """All nodes of one shard, whose sequences are sorted. ``borders`` has for every shard how
    many first turns its first sequence shares with the shard before, and with its own last
    one. What border nodes have below them stands with the highest node that is no other
    border node's."""
    tree = TernaryTree()
    tree.insert_all(rows)
    start = _border_starts(tree, rows, shard, borders)
    children, leaves, saved = (array("q", bytes(8 * len(tree.symbol))) for _ in range(3))
    # Nodes are newer than their parents.
    for node in range(len(tree.symbol) - 1, 0, -1):
        parent = tree.parent[node]
        tree.members[parent] += tree.members[node]
        tree.first[parent] = min(tree.first[parent], tree.first[node])
        if node not in start:
            leaves[node] += not children[node]
            saved[node] += (tree.members[node] - 1) * tree.words[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    for node, parent in enumerate(tree.parent):
        yield (
            tree.first[node], tree.depth[node], start.get(node), shard, start.get(parent),
            None if parent in start else tree.first[parent],
            tree.members[node], children[node], leaves[node], saved[node], tree.words[node],
            None if tree.row[node] < 0 else rows["sequence"][tree.row[node]],
        )


def _batches(rows: Iterator[tuple], schema: str, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])
    while chunk := list(islice(rows, size)):
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*chunk, strict=True), fields, strict=True)], schema=fields)


def _shard_trees(batches: Iterator[pa.RecordBatch], numbers: dict[int, int], borders: list[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """One partition is one shard."""
    table = [batch for batch in batches if batch.num_rows]
    if table:
        rows = pa.Table.from_batches(table).to_pydict()
        yield from _batches(_shard_nodes(rows, numbers[rows["shard"][0]], borders), _NODES)


def _merged_borders(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Finish the nodes that several shards have. They arrive in order, every node before those
    below it, so only the way down to the present node is held."""
    way: list[dict] = []

    def finished() -> tuple:
        node = way.pop()
        node["n_leaves"] += not node["n_children"]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        if way:
            way[-1]["n_children"] += 1
            way[-1]["n_leaves"] += node["n_leaves"]
            way[-1]["saved_tokens"] += node["saved_tokens"]
        node["parent_conv_id"] = way[-1]["conv_id"] if way else None
        return tuple(node[field.split()[0]] for field in _MERGED.split(", "))

    for batch in batches:
        for node in batch.to_pylist():
            while way and not (node["start"] == way[-1]["start"] or node["start"] < way[-1]["last"]):
                yield finished()
            way.append(node)
    while way:
        yield finished()


def _numbered_turns(conversations: DataFrame, staging: Staging) -> DataFrame:
    """(conv_id, turn, id, words) with one ``id`` for all turns of equal role and text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.sha2(F.concat_ws(":", F.length(role), F.concat(role, text)), 256))
    turns = staging.keep(
        conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
            content.alias("content"), word_count("text").alias("words"),
        ),
        "turns",
    )
    numbers = staging.keep(
        turns.groupBy("content").agg(F.count(F.lit(1)).alias("uses")).withColumn("id", F.monotonically_increasing_id()), "numbers"
    )
    often = numbers.where(F.col("uses") > HOT_TURN).select("content", "id")
    bound = turns.count() // HOT_TURN
    seldom = numbers.where(F.col("uses") <= HOT_TURN).select("content", "id")
    if not bound:
        return turns.join(seldom, "content")
    known = turns.join(small_side(often.withColumnRenamed("id", "often"), bound), "content", "left")
    return (
        known.where("often is not null").withColumnRenamed("often", "id")
        .unionByName(known.where("often is null").drop("often").join(seldom, "content"))
    )


def prefix_tree(
    spark: SparkSession, conversations: DataFrame, conv_ids: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """The tree of shared openings, and what leads to it: ``(nodes, members)``.

    ``conversations`` has ``conv_id`` (whole number), ``turn``, ``role`` and ``text``; other
    columns are ignored. Turns run by number, null first; turns that share one are in a fixed
    order of their content, and repeated rows are repeated turns. A null role or text is
    empty. Turns without a ``conv_id`` belong to no conversation and are left out.
    ``conv_ids`` may list conversations that have no turns as well; these end at the root.

    ``nodes`` has a row for each distinct sequence of first turns, the empty one included:
    ``conv_id`` (smallest member), ``depth`` (turns), ``parent_conv_id`` (that of the sequence
    without its last turn), ``n_convs`` (conversations that start so), ``n_children``,
    ``n_leaves`` (nodes in its subtree, itself included, that nothing follows),
    ``saved_tokens`` (words that need not be repeated when each node of the subtree is kept
    once) and ``sequence``, a name for the conversations that end there (null: none).
    ``members`` has ``conv_id``, ``depth`` and ``sequence`` of every conversation. Without
    conversations there are no nodes.
    """
    ensure_checkpoint_dir(spark)
    staging = Staging(spark, "prefix-trees")
    turn = F.struct("turn", F.xxhash64("content").alias("tie"), "id", "words")
    paths = _numbered_turns(conversations, staging).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    if conv_ids is not None:
        known = conv_ids.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        paths = known.join(paths, "conv_id", "full")
    nothing = F.array().cast("array<bigint>")
    path = F.coalesce(F.col("turns.id"), nothing)
    paths = staging.keep(
        paths.select(
            "conv_id", path.alias("path"), F.coalesce(F.col("turns.words"), nothing).alias("words"),
            F.sha2(F.array_join(path.cast("array<string>"), ","), 256).alias("sequence"),
        ),
        "paths",
    )
    sequences = paths.groupBy("sequence", "path", "words").agg(F.count(F.lit(1)).alias("members"), F.min("conv_id").alias("first"))
    n_turns = paths.agg(F.sum(F.size("path"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), n_turns // SHARD_TURNS)
    dealt = (
        sequences.repartitionByRange(shards, "path").sortWithinPartitions("path")
        .withColumn("shard", F.spark_partition_id()).checkpoint(eager=True)
    )
    numbers, borders = _shard_borders(dealt)
    nodes = staging.keep(dealt.mapInArrow(lambda batches: _shard_trees(batches, numbers, borders), _NODES), "nodes")
    on_border = (
        nodes.where("start is not null").groupBy("start", "depth")
        .agg(
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
            *[F.max(c).alias(c) for c in ("last", "words", "sequence")], F.min("conv_id").alias("conv_id"),
        )
        .repartition(1).sortWithinPartitions("start", "depth")
    )
    merged = staging.keep(on_border.mapInArrow(lambda rows: _batches(_merged_borders(rows), _MERGED), _MERGED), "border-nodes")
    above = merged.select(F.col("start").alias("parent_start"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "sequence"]
    inner = (
        nodes.where("start is null").join(small_side(above, merged.count()), ["parent_start", "depth"], "left")
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    )
    members = paths.select("conv_id", F.size("path").cast("long").alias("depth"), "sequence")
    return inner.select(*columns).unionByName(merged.select(*columns)), members


def _shard_borders(dealt: DataFrame) -> tuple[dict[int, int], list[tuple[int, int]]]:
    """Consecutive numbers for the shards that have rows, and for each how many first turns its
    first sequence shares with the last one of the shard before, and with its own last one."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            columns = zip(rows["shard"], rows["low"], rows["high"], rows["before"], strict=True)
            found = [(shard, shared_turns(low, before or []), shared_turns(low, high)) for shard, low, high, before in columns]
            yield from _batches(iter(found), "shard int, before int, own int")

    ends = dealt.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    ends = ends.withColumn("before", F.lag("high").over(Window.orderBy("shard")))
    rows = sorted(tuple(row) for row in ends.mapInArrow(compared, "shard int, before int, own int").collect())
    return {shard: number for number, (shard, _, _) in enumerate(rows)}, [(before, own) for _, before, own in rows]
