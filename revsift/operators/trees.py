"""Finding the slots a decision tree splits on, and explaining a fitted tree as tables.

A saved tree model stores one row per node (pre-order ids, children, split, prediction,
impurity, training rows). Reading that table back gives the node report; leaves are
numbered left to right, which is the order Spark uses for the leaf column of predictions.
The tree has at most 2^(depth+1) nodes, so the path of each leaf is built with one small
join per level.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from revsift.operators.features import vector_entries
from revsift.operators.joins import small_side


def cut_points(values: list[float], counts: list[int], bins: int) -> list[float]:
    """Thresholds that part ascending ``values``, found ``counts`` times, into at most ``bins``
    bins: midway between all neighbours if they are few enough, else where the bins hold about
    equally many rows. The tree estimator places its thresholds by the same rule."""
    middles = [(low + high) / 2.0 for low, high in zip(values, values[1:])]
    if len(values) <= bins:
        return middles
    stride = sum(counts) / bins
    seen, target, cuts = 0, stride, []
    for middle, count, following in zip(middles, counts, counts[1:]):
        seen += count
        if abs(seen - target) < abs(seen + following - target):
            cuts.append(middle)
            target += stride
    return cuts


def gini(counts: list[Column], total: Column) -> Column:
    impurity = F.lit(1.0)
    for count in counts:
        impurity = impurity - (count / total) * (count / total)
    return impurity


def splitting_slots(
    rows: DataFrame,
    label: str,
    n_labels: int,
    width: int,
    *,
    vector: str = "features",
    max_bins: int = 2,
    max_depth: int = 5,
    categories: bool = False,
) -> dict[int, Row]:
    """The slots of ``vector`` that a Gini tree over ``rows`` splits on, each with ``n_values``, its
    number of distinct values, and ``cuts``, the thresholds between its bins. ``label`` holds class indices below ``n_labels``; no value is negative.

    The tree estimator visits every slot of every row at each level, however few are filled.
    Here each level counts only the filled ones, by node, slot, value and class; the other rows
    of a node have value 0. Splits are chosen as the estimator chooses them (largest gain, then
    first slot, then lowest threshold), so that it fits the same tree to these slots alone as to
    all of them. With ``categories``, slots of two values are taken for categories, either of
    which may be the left side. Only the chosen splits, one for each node, reach the driver.
    """
    spark = rows.sparkSession
    per_class = [F.count_if(F.col(label) == k).alias(f"n{k}") for k in range(n_labels)]
    totals = {1: list(rows.agg(*per_class).first())}
    n_rows = sum(totals[1])
    found, splits = {}, {}

    def node_of(values: Column, node: int = 1) -> Column:
        if node not in splits:
            return F.lit(node)
        slot, cut = splits[node]
        right = values[list(found).index(slot)] > cut
        return F.when(right, node_of(values, 2 * node + 1)).otherwise(node_of(values, 2 * node))

    def counted(nodes: list[int]) -> DataFrame:
        placed = rows.withColumn("node", F.lit(1))
        if found:
            chosen = VectorSlicer(inputCol=vector, outputCol="_chosen", indices=list(found)).transform(rows)
            chosen = chosen.withColumn("_chosen", vector_to_array("_chosen"))
            placed = chosen.withColumn("node", node_of(F.col("_chosen"))).where(F.col("node").isin(nodes))
        entries = placed.select("node", label, F.inline(vector_entries(vector, "slot", "value"))).where("value > 0")
        return entries.groupBy("node", "slot", "value").agg(*per_class)

    counts = first = counted([1]).persist()
    n = F.struct("value", reduce(add, [F.col(f"n{k}") for k in range(n_labels)]).alias("n"))
    by_slot = first.groupBy("slot").agg(F.array_sort(F.collect_list(n)).alias("seen"))
    zeros = F.lit(n_rows) - F.aggregate("seen", F.lit(0).cast("long"), lambda total, e: total + e["n"])
    zero = F.when(zeros > 0, F.array(F.struct(F.lit(0.0).alias("value"), zeros.alias("n"))))
    by_slot = by_slot.withColumn("seen", F.concat(F.coalesce(zero, F.slice("seen", 1, 0)), "seen"))
    cuts = F.udf(lambda values, n, bins: cut_points(values, n, bins), "array<double>")(F.col("seen")["value"], F.col("seen")["n"], F.lit(min(max_bins, n_rows)))
    by_slot = by_slot.select("slot", F.size("seen").alias("n_values"), cuts.alias("cuts")).persist()
    try:
        for depth in range(max_depth):
            nodes = [node for node, t in totals.items() if node >= 2**depth and sum(v > 0 for v in t) > 1]
            if not nodes:
                break
            if depth:
                counts = counted(nodes)
            schema = ", ".join(["node int"] + [f"t{k} long" for k in range(n_labels)])
            sizes = spark.createDataFrame([(node, *totals[node]) for node in nodes], schema)
            for node, best in best_splits(counts, small_side(by_slot, width), sizes, n_labels, categories).collect():
                if best["gain"] > 0:
                    splits[node] = best["slot"], best["cut"]
                    found[best["slot"]] = best
                    right = [best[f"r{k}"] for k in range(n_labels)]
                    totals[2 * node + 1] = right
                    totals[2 * node] = [t - r for t, r in zip(totals[node], right)]
    finally:
        by_slot.unpersist()
        first.unpersist()
    return dict(sorted(found.items()))


def best_splits(counts: DataFrame, slots: DataFrame, sizes: DataFrame, n_labels: int, categories: bool) -> DataFrame:
    """The best split of each node: ``node`` and ``best`` (``slot``, ``cut``, ``gain``, and the
    rows of each class above the cut). ``counts`` has the rows of each class (``n0``...) by node,
    slot and value above 0, ``sizes`` those of the whole node (``t0``...)."""
    downwards = Window.partitionBy("node", "slot").orderBy(F.desc("value"))
    so_far = downwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bins = counts.join(slots, "slot").withColumn("bin", F.size(F.filter("cuts", lambda cut: cut < F.col("value"))))
    above = bins.select(
        "*", F.lead("bin", 1, 0).over(downwards).alias("below"),
        *[F.sum(f"n{k}").over(so_far).alias(f"r{k}") for k in range(n_labels)],
    ).where("below < bin").join(F.broadcast(sizes), "node")
    whole = [F.col(f"t{k}") for k in range(n_labels)]
    right = [F.col(f"r{k}") for k in range(n_labels)]
    left = [t - r for t, r in zip(whole, right)]
    n, n_right, n_left = reduce(add, whole), reduce(add, right), reduce(add, left)
    impurity, of_right, of_left = gini(whole, n), n_right / n * gini(right, n_right), n_left / n * gini(left, n_left)
    gain = impurity - of_left - of_right
    if categories:
        # The same rows, but rounding can make one order the larger.
        gain = F.when(F.col("n_values") <= 2, F.greatest(gain, impurity - of_right - of_left)).otherwise(gain)
    splits = above.where(n_left > 0).withColumn("gain", gain).withColumn("cut", F.col("cuts")[F.col("below")])
    best = F.struct("slot", "cut", "gain", "n_values", "cuts", *[f"r{k}" for k in range(n_labels)])
    return splits.groupBy("node").agg(F.max_by(best, F.struct("gain", -F.col("slot"), -F.col("below"))).alias("best"))


def tree_nodes(
    spark: SparkSession, tree: DecisionTreeClassificationModel, folder: str, labels: list[float], slots: list[int]
) -> DataFrame:
    """One row per node: ``node_id``, ``is_leaf``, ``bucket`` and ``threshold`` of its split
    (rows with value <= threshold go left), children, ``prediction`` (original label),
    ``impurity``, ``gain`` and ``n_rows`` (training rows reaching it). ``slots`` are the buckets that
    the tree was fitted on."""
    tree.write().overwrite().save(folder)
    data = spark.read.parquet(f"{folder}/data")
    label_of = F.element_at(F.array(*[F.lit(float(v)) for v in labels]), F.col("prediction").cast("int") + 1)
    leaf = F.col("leftChild") < 0
    bucket = F.get(F.array(*[F.lit(slot) for slot in slots]), F.col("split.featureIndex"))
    return data.select(
        F.col("id").cast("int").alias("node_id"),
        leaf.alias("is_leaf"),
        F.when(~leaf, bucket).cast("int").alias("bucket"),
        F.when(~leaf & (F.col("split.numCategories") < 0), F.col("split.leftCategoriesOrThreshold")[0]).alias("threshold"),
        F.when(~leaf & (F.col("split.numCategories") >= 0), F.col("split.leftCategoriesOrThreshold")).alias("left_categories"),
        F.when(~leaf, F.col("leftChild")).cast("int").alias("left_child"),
        F.when(~leaf, F.col("rightChild")).cast("int").alias("right_child"),
        label_of.alias("prediction"),
        F.col("impurity").cast("double"),
        F.when(~leaf, F.col("gain")).cast("double").alias("gain"),
        F.col("rawCount").cast("long").alias("n_rows"),
    )


def leaf_paths(nodes: DataFrame, max_depth: int) -> DataFrame:
    """``node_id``, ``depth`` and ``path`` (conditions from the root) of every node."""
    edges = nodes.where(~F.col("is_leaf")).select(
        F.explode(
            F.array(
                F.struct(
                    F.col("left_child").alias("child"),
                    F.col("node_id").alias("parent"),
                    F.concat(F.lit("f"), F.col("bucket").cast("string"), F.lit(" <= "), F.col("threshold").cast("string")).alias("cond"),
                ),
                F.struct(
                    F.col("right_child").alias("child"),
                    F.col("node_id").alias("parent"),
                    F.concat(F.lit("f"), F.col("bucket").cast("string"), F.lit(" > "), F.col("threshold").cast("string")).alias("cond"),
                ),
            )
        ).alias("e")
    ).select("e.*")
    edges = small_side(edges, 2 ** (max_depth + 1))
    known = nodes.where(F.col("node_id") == 0).select(
        "node_id", F.lit(0).alias("depth"), F.array().cast("array<string>").alias("path")
    )
    frontier = known
    for _ in range(max_depth):
        step = frontier.join(edges, frontier.node_id == edges.parent).select(
            F.col("child").alias("node_id"),
            (F.col("depth") + 1).alias("depth"),
            F.concat(F.col("path"), F.array(F.col("cond"))).alias("path"),
        )
        known = known.unionByName(step)
        frontier = step
    return known


def leaf_report(nodes: DataFrame, scored: DataFrame, max_depth: int) -> DataFrame:
    """Per leaf: ``leaf`` (left-to-right number), ``node_id``, ``depth``, ``path``,
    ``prediction``, ``n_train`` (training rows that reached it), and on ``scored`` rows
    (with ``leaf``, ``label``, ``prediction``): ``n_rows``, ``correct`` and ``accuracy``."""
    leaves = nodes.where(F.col("is_leaf")).withColumn(
        "leaf", (F.row_number().over(Window.orderBy("node_id")) - 1).cast("int")
    )
    paths = leaf_paths(nodes, max_depth)
    per_leaf = scored.groupBy(F.col("leaf").cast("int").alias("leaf")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((F.col("label") == F.col("prediction")).cast("long")).alias("correct"),
    )
    out = leaves.select("leaf", "node_id", "prediction", F.col("n_rows").alias("n_train")).join(paths, "node_id").join(
        per_leaf, "leaf", "left"
    )
    n = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    return out.select(
        "leaf",
        "node_id",
        "depth",
        F.array_join("path", " and ").alias("path"),
        "prediction",
        "n_train",
        n.alias("n_rows"),
        F.coalesce(F.col("correct"), F.lit(0)).cast("long").alias("correct"),
        F.when(n > 0, F.col("correct") / n).alias("accuracy"),
    )
