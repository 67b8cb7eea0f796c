"""Splits, class filters and exact or approximate undersampling.

All choices are made by hash keys of the document id (``revsift.functions.keys``), so
results never depend on partitioning or row order. Exact undersampling keeps the n rows
with the smallest key: rows are counted per key prefix (a table of at most a few million
rows, usually far fewer), whole prefixes below the cut are kept by a filter, and only the
one prefix that straddles the cut is ordered, so no class is ever collected into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revsift.functions.keys import hash_unit, sequence_digest, side_of, sort_key
from revsift.operators.groups import linked_groups

CAP_SEED = "cap"
SAMPLE_SEED = "sample"


def train_test_split(
    df: DataFrame, train_share: float = 0.7, seed: int = 42, id_col: str = "_id"
) -> DataFrame:
    """Adds ``side`` ('train' or 'test'); a document's side depends on its id and the seed."""
    return df.withColumn("side", side_of(id_col, train_share, seed))


def filter_by_label(df: DataFrame, positive: float = 5.0) -> DataFrame:
    """Adds ``five_star``: true exactly for rows whose label equals ``positive``."""
    return df.withColumn("five_star", F.col("label") == F.lit(float(positive)))


def class_counts(df: DataFrame) -> DataFrame:
    """Documents per label (null labels are not counted)."""
    return df.where(F.col("label").isNotNull()).groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def union_classes(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def _prefix_digits(total: int, target_rows: int = 50_000) -> int:
    """Hex digits of key prefix so that one prefix holds about ``target_rows`` rows."""
    if total <= target_rows:
        return 1
    return max(1, min(5, math.ceil(math.log(total / target_rows, 16))))


def flag_smallest_by_key(
    df: DataFrame,
    n: int,
    seed: str = CAP_SEED,
    flag: str = "kept",
    id_col: str = "_id",
    total: int | None = None,
) -> DataFrame:
    """Adds boolean ``flag``: true for exactly ``min(n, rows)`` rows of ``df`` (distinct
    ids), those with the smallest seeded hash key, ties broken by id."""
    keyed = df.withColumn("_key", sort_key(id_col, seed))
    if total is None:
        total = df.count()
    if n <= 0 or n >= total:
        return df.withColumn(flag, F.lit(n > 0))
    digits = _prefix_digits(total)
    keyed = keyed.withColumn("_prefix", F.substring("_key", 1, digits))
    hist = keyed.groupBy("_prefix").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.orderBy("_prefix").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    boundary = (
        hist.withColumn("_cum", F.sum("_n").over(upto))
        .where(F.col("_cum") >= n)
        .orderBy("_prefix")
        .select("_prefix", (F.lit(n) - (F.col("_cum") - F.col("_n"))).alias("_need"))
        .first()
    )
    cut, need = boundary["_prefix"], int(boundary["_need"])
    elsewhere = keyed.where(F.col("_prefix") != cut).withColumn(flag, F.col("_prefix") < cut)
    at_cut = keyed.where(F.col("_prefix") == cut).withColumn(
        flag,
        F.row_number().over(Window.partitionBy("_prefix").orderBy("_key", id_col)) <= need,
    )
    return elsewhere.unionByName(at_cut).drop("_key", "_prefix")


def smallest_by_key(
    df: DataFrame, n: int, seed: str = CAP_SEED, id_col: str = "_id", total: int | None = None
) -> DataFrame:
    """Exactly ``min(n, rows)`` rows: those with the smallest seeded hash key."""
    marked = flag_smallest_by_key(df, n, seed, "_kept", id_col, total)
    return marked.where(F.col("_kept")).drop("_kept")


def cap_class(df: DataFrame, label: float, n: int, seed: str = CAP_SEED) -> DataFrame:
    """Keeps ``min(n, size)`` documents of class ``label``, chosen by hash key."""
    members = df.where(F.col("label") == F.lit(float(label)))
    return smallest_by_key(members, n, seed)


def _class_sizes(labelled: DataFrame, positive: float) -> tuple[int, int]:
    is_pos = F.col("label") == F.lit(float(positive))
    row = labelled.agg(
        F.sum(F.when(is_pos, 1).otherwise(0)).alias("p"),
        F.sum(F.when(is_pos, 0).otherwise(1)).alias("q"),
    ).first()
    return int(row["p"] or 0), int(row["q"] or 0)


def flag_balanced(
    df: DataFrame, positive: float = 5.0, seed: str = CAP_SEED, flag: str = "kept"
) -> DataFrame:
    """Adds ``flag``: true for every labelled document whose label is not ``positive`` and
    for ``min(p, q)`` positive ones (``p`` positives, ``q`` others)."""
    labelled = df.where(F.col("label").isNotNull())
    is_pos = F.col("label") == F.lit(float(positive))
    p, q = _class_sizes(labelled, positive)
    positives = flag_smallest_by_key(labelled.where(is_pos), min(p, q), seed, flag, total=p)
    return labelled.where(~is_pos).withColumn(flag, F.lit(True)).unionByName(positives)


def balance_classes(df: DataFrame, positive: float = 5.0, seed: str = CAP_SEED) -> DataFrame:
    """Every labelled document whose label is not ``positive`` plus ``min(p, q)`` positive
    ones, where ``p`` counts positives and ``q`` the rest."""
    return flag_balanced(df, positive, seed, "_kept").where(F.col("_kept")).drop("_kept")


def sample_balance_classes(
    df: DataFrame, positive: float = 5.0, seed: str = SAMPLE_SEED
) -> DataFrame:
    """Keeps every non-positive document and each positive one with probability
    ``min(1, q / p)``, decided by its hashed id, so reruns agree. No ordering is needed."""
    labelled = df.where(F.col("label").isNotNull())
    is_pos = F.col("label") == F.lit(float(positive))
    p, q = _class_sizes(labelled, positive)
    rate = 1.0 if p <= q else q / p
    keep = hash_unit("_id", seed) < F.lit(int(rate * 2**32))
    return labelled.where(~is_pos | keep)


def split_leakage(docs: DataFrame) -> DataFrame:
    """Per label of the test side: documents, and those whose exact non-empty token
    sequence also occurs on the training side (``docs`` has ``tokens``, ``label``, ``side``).

    Three aggregations with map-side partial counts: per (sequence, label), per sequence
    (at most one entry per label is carried), and per label. A sequence shared by a third
    of all documents therefore never gathers its rows in one task.
    """
    texts = docs.select(sequence_digest("tokens").alias("digest"), "label", "side")
    per_label = texts.groupBy("digest", "label").agg(
        F.sum((F.col("side") == "test").cast("long")).alias("n_test"),
        F.sum((F.col("side") == "train").cast("long")).alias("n_train"),
    )
    per_seq = per_label.groupBy("digest").agg(
        (F.sum("n_train") > 0).alias("in_train"),
        F.collect_list(F.struct("label", "n_test")).alias("tests"),
    )
    leaked = (F.col("in_train") & F.col("digest").isNotNull()).cast("long")
    return (
        per_seq.select(leaked.alias("leaked"), F.explode("tests").alias("t"))
        .where(F.col("t.n_test") > 0)
        .groupBy(F.col("t.label").alias("label"))
        .agg(
            F.sum("t.n_test").cast("long").alias("n_test"),
            F.sum(F.col("t.n_test") * F.col("leaked")).cast("long").alias("n_leaked"),
        )
        .withColumn("leaked_share", F.col("n_leaked") / F.col("n_test"))
    )


def sharing_keys(docs: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """``_id`` and ``key``: two rows per document, for the keys it shares with its copies.
    A review's shop id (``comment_id``) links its re-crawls; a digest of its non-empty
    token sequence links every document with the same text. An absent key is null."""
    review = F.when(F.col("comment_id").isNotNull(), F.concat(F.lit("c:"), F.col("comment_id").cast("string")))
    text = F.concat(F.lit("t:"), sequence_digest(tokens_col))
    return docs.select("_id", F.explode(F.array(review, text)).alias("key"))


def group_aware_split(
    docs: DataFrame, train_share: float = 0.7, seed: int = 42, tokens_col: str = "tokens"
) -> DataFrame:
    """Adds ``group`` and ``side``: documents that share a shop review id or a token
    sequence, directly or through other documents, form one group, named by its smallest
    ``_id``, and the whole group takes the side that the hash split gives that id. No
    text or review then occurs on both sides, so test documents never repeat training
    ones; the side shares hold over groups, not documents.

    ``docs`` has one row per ``_id`` with ``comment_id`` and ``tokens_col``.
    """
    groups = linked_groups(sharing_keys(docs, tokens_col))
    return docs.join(groups, "_id").withColumn("side", side_of("group", train_share, seed))
