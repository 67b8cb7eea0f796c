"""Groups of documents linked by shared keys (connected components).

Documents and keys form a bipartite graph: a document is linked to each of its keys (a
shop review id, a digest of its token sequence). Every document starts in a group named
by its own id. A round has three steps:

1. every key takes the smallest group among its documents, and every document the smallest
   group among its keys;
2. every group moves as a whole to the smallest group that any of its documents saw;
3. where that group moves as well, it is followed one step further.

Groups merge with their neighbours in every round and the third step halves chains of
moves, so the number of rounds grows with the logarithm of the longest chain of linked
documents, not with its length.

The steps are hash aggregates with map-side partial minima, so a key shared by a third
of all documents costs one row per partition in the shuffle. Handing each link the group
of its key is a join on the key, where such a hot key would be one huge partition: keys
with more than ``hot_links`` links are therefore found once, up front (there are at most
links / ``hot_links`` of them, a bound checked before broadcasting), and their groups
are broadcast to the links, while all other keys join by shuffle. The links and each
round's groups are checkpointed to the shared folder, so a lost executor recomputes at
most one round and the plan does not grow with the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsift.operators.joins import small_side
from revsift.workspace import ensure_checkpoint_dir

# Links above which a key counts as hot and its group is broadcast.
HOT_KEY_LINKS = 1_000_000


def linked_groups(
    links: DataFrame, node: str = "_id", key: str = "key", hot_links: int = HOT_KEY_LINKS
) -> DataFrame:
    """``node`` and ``group``: the smallest node of the connected set each node belongs to.

    ``links`` has one row per node and key; two nodes are connected when they share a key,
    directly or through other nodes. A node whose keys are all null is its own group.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(node, key).distinct().checkpoint(eager=True)
    edges = links.where(F.col(key).isNotNull())
    groups = links.select(node).distinct().select(node, F.col(node).alias("group"))
    max_hot = edges.count() // (hot_links + 1)
    hot_keys = None
    if max_hot:
        hot_keys = small_side(
            edges.groupBy(key)
            .agg(F.count(F.lit(1)).alias("_links"))
            .where(F.col("_links") > hot_links)
            .select(key)
            .checkpoint(eager=True),
            max_hot,
        )
    while True:
        key_groups = edges.join(groups, node).groupBy(key).agg(F.min("group").alias("_key_group"))
        if hot_keys is None:
            linked = edges.join(key_groups, key)
        else:
            hot_groups = small_side(key_groups.join(hot_keys, key, "left_semi"), max_hot)
            cold_edges = edges.join(hot_keys, key, "left_anti")
            linked = edges.join(hot_groups, key).unionByName(cold_edges.join(key_groups, key))
        via_keys = linked.groupBy(node).agg(F.min("_key_group").alias("_via"))
        seen = groups.join(via_keys, node, "left")
        moves = (
            seen.groupBy("group")
            .agg(F.min(F.least("group", F.coalesce("_via", "group"))).alias("_to"))
            .checkpoint(eager=True)
        )
        if moves.where("_to < group").isEmpty():
            return groups
        onward = moves.select(F.col("group").alias("_to"), F.col("_to").alias("_further"))
        targets = moves.join(onward, "_to", "left").select("group", F.coalesce("_further", "_to").alias("_target"))
        groups = (
            groups.join(targets, "group").select(node, F.col("_target").alias("group")).checkpoint(eager=True)
        )
