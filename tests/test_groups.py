"""Linked groups against a brute-force union-find, and the group-aware split's laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from revsift.functions.text import tokens
from revsift.jobs import sampling as J
from revsift.operators.documents import labelled_documents
from revsift.operators.groups import linked_groups
from revsift.operators.sampling import group_aware_split, sharing_keys
from revsift.sources.collections import read_named

# (_id, comment_id, tokens): a chain d1 -text- d2 -review- d3 -text- d4, a copy pair
# across review ids, documents without text or review id, and a lone document.
DOCS = [
    ("d1", 10, ["good", "phone"]),
    ("d2", 11, ["good", "phone"]),
    ("d3", 11, ["fast", "delivery"]),
    ("d4", 12, ["fast", "delivery"]),
    ("d5", 20, ["ok"]),
    ("d6", 21, ["ok"]),
    ("d7", None, []),
    ("d8", None, ["ok"]),
    ("d9", 30, []),
    ("e1", 30, ["slow"]),
    ("e2", None, ["unique", "text"]),
    ("a0", 12, []),
]


def brute_force_groups(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for i, a in enumerate(rows):
        for b in rows[i + 1 :]:
            same_review = a[1] is not None and a[1] == b[1]
            same_text = len(a[2]) > 0 and a[2] == b[2]
            if same_review or same_text:
                union(a[0], b[0])
    members = {}
    for r in rows:
        members.setdefault(find(r[0]), []).append(r[0])
    return {doc: min(group) for group in members.values() for doc in group}


def test_linked_groups_match_union_find(spark):
    df = spark.createDataFrame(DOCS, "_id string, comment_id long, tokens array<string>")
    got = {r["_id"]: r["group"] for r in linked_groups(sharing_keys(df)).collect()}
    assert got == brute_force_groups(DOCS)
    assert got["d4"] == "a0" and got["d1"] == "a0"


def test_group_members_share_a_side(spark):
    df = spark.createDataFrame(DOCS, "_id string, comment_id long, tokens array<string>")
    rows = group_aware_split(df).collect()
    sides = {}
    for r in rows:
        sides.setdefault(r["group"], set()).add(r["side"])
    assert all(len(s) == 1 for s in sides.values())
    assert len(rows) == len(DOCS)


def test_no_text_or_review_on_both_sides(spark, tables):
    folder, _ = tables
    split = J.group_aware_split(spark, folder)
    docs = labelled_documents(read_named(spark, folder, "polar_reviews"), "comment_id", "words")
    joined = docs.select("_id", "comment_id", tokens("words").alias("tokens")).join(split, "_id")
    for key, present in (("comment_id", F.col("comment_id").isNotNull()), ("tokens", F.size("tokens") > 0)):
        both = joined.where(present).groupBy(key).agg(F.countDistinct("side").alias("n")).where("n > 1")
        assert both.count() == 0
    assert split.count() == docs.count() == split.select("_id").distinct().count()


def test_group_split_report_matches_its_splits(spark, sf_mid):
    from revsift.jobs import training

    report = {r["split"]: r for r in training.group_split_naive_bayes(spark, sf_mid).collect()}
    by_id = training.train_naive_bayes(spark, sf_mid).where("side = 'test'")
    n_id = by_id.count()
    correct = by_id.where("label = prediction").count()
    assert report["id"]["n_test"] == n_id
    assert abs(report["id"]["accuracy"] - correct / n_id) < 1e-12
    grouped_test = J.group_aware_split(spark, sf_mid).where("side = 'test'").count()
    assert report["group"]["n_test"] == grouped_test
    assert 0.0 <= report["group"]["accuracy"] <= 1.0 and 0.0 <= report["group"]["auc"] <= 1.0


def test_hot_keys_take_the_broadcast_path(spark):
    df = spark.createDataFrame(DOCS, "_id string, comment_id long, tokens array<string>")
    # With a threshold of one link, every shared key is hot; the groups must not change.
    got = {r["_id"]: r["group"] for r in linked_groups(sharing_keys(df), hot_links=1).collect()}
    assert got == brute_force_groups(DOCS)


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    """A chain of 1,000 documents in shuffled order, each linked to the next by a shared key."""
    import random

    from revsift.operators.groups import linked_groups

    names = [f"{i:04d}" for i in range(1000)]
    random.Random(1).shuffle(names)
    links = [(name, key) for i, name in enumerate(names) for key in (i, i + 1)]
    rounds = []
    kind = type(spark.range(1))
    original = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda self, *a, **k: rounds.append(1) or original(self, *a, **k))
    got = linked_groups(spark.createDataFrame(links, "_id string, key long")).collect()
    assert {r["group"] for r in got} == {"0000"} and len(got) == 1000
    assert len(rounds) < 2 * 25
