"""Trees of shared openings against one built in plain Python, and digests of lists of ids."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from revsift.llm import id_lists, prefix_trees
from tests.llm.rows import words

COLUMNS = "conv_id long, turn int, role string, text string, depth string, id string, words string, sequence string"


def _conversations(spark, turns):
    """Columns that the operator uses itself are there as well."""
    return spark.createDataFrame([(*turn, "d", "i", "w", "s") for turn in turns], COLUMNS)


def _expected(turns, conv_ids=()):
    paths = defaultdict(list, {c: [] for c in conv_ids})
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            paths[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    paths = {c: [t[1:] for t in sorted(path)] for c, path in paths.items()}
    members = defaultdict(list)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv_id)
    children, leaves, saved = Counter(node[:-1] for node in members if node), Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].split()) if node else 0
    return {
        (min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node],
         frozenset(c for c in own if len(paths[c]) == len(node)))
        for node, own in members.items()
    }


def _found(spark, turns, conv_ids=None):
    ids = None if conv_ids is None else spark.createDataFrame([(c, "x") for c in conv_ids], "conv_id long, path string")
    nodes, members = prefix_trees.prefix_tree(spark, _conversations(spark, turns), ids)
    ends = defaultdict(set)
    for row in members.collect():
        ends[row["sequence"], row["depth"]].add(row["conv_id"])
    rows = nodes.collect()
    found = {(*tuple(row)[:7], frozenset(ends.get((row["sequence"], row["depth"]), ()))) for row in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("hot_turn", [prefix_trees.HOT_TURN, 5])
def test_matches_a_tree_in_memory(spark, monkeypatch, hot_turn):
    monkeypatch.setattr(prefix_trees, "HOT_TURN", hot_turn)
    # Invented chat turns.
    rng = random.Random(21)
    turns = []
    for conv_id in range(-20, 150):
        for turn in range(rng.choice([1, 2, 3, 3, 9])):
            role = rng.choice(["user", "user", None])
            turns.append((conv_id, turn, role, rng.choice(["same question", "same question", "other", " ".join(words(rng, 2))])))
    # One conversation many times over, a long one, and odd turns.
    turns += [(1000 + i, turn, "user", f"step {turn}") for i in range(40) for turn in range(5)]
    turns += [(2000, turn, "user", f"step {turn}") for turn in range(300)]
    turns += [(2001, None, None, None), (2001, 1, "", ""), (None, 0, "user", "nobody's"), (3, 0, "user", "other"), (3, 0, "user", "other")]
    in_order = [(c, 3 * i, r, x) for i, (c, _, r, x) in enumerate(turns) if c not in (2001,)] + turns[-5:-3]
    ids = [5000, 5001, None, 3]
    assert _found(spark, in_order, ids) == _expected(in_order, [5000, 5001, 3])


def test_conversations_without_turns_and_none_at_all(spark):
    assert _found(spark, [], [4, 2]) == {(2, 0, None, 2, 0, 1, 0, frozenset({2, 4}))}
    assert _found(spark, []) == set()


def test_median_insertion_keeps_search_paths_short():
    tree = prefix_trees.TernaryTree()
    count = 1023
    paths = [[i] for i in range(count)]
    tree.insert_all({"path": paths, "words": [[1]] * count, "members": [1] * count, "first": list(range(count))})
    deepest, level = 0, [tree.following[0]]
    while level:
        deepest += 1
        level = [link for node in level for link in (tree.lower[node], tree.higher[node]) if link]
    assert deepest == 10


def test_digests_of_long_and_short_lists(spark, monkeypatch):
    monkeypatch.setattr(id_lists, "IDS_PER_ROW", 7)
    lists = {"long": list(range(5000, -200, -1)), "one": [3], "": [9, 10, 10, -1]}
    rows = spark.createDataFrame([(g, i, "x") for g, ids in lists.items() for i in ids], "group string, id long, ids string")
    found = {r["group"]: r["ids_sha256"] for r in id_lists.id_list_digests(rows.repartition(5)).collect()}
    assert found == {g: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest() for g, ids in lists.items()}
    assert id_lists.id_list_digests(rows.limit(0)).collect() == []
