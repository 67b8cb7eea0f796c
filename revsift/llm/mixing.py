"""Mix sources in given proportions by choosing how often each document is taken.

Entropy balancing finds the mix that changes the collection least: among all document rates
between 0 and a cap whose tokens add up to each source's target, it takes those closest to
taking every document once. They have the form ``cap * logistic(start + tilt * length)``
with one tilt for each source, the solution of a convex dual problem. Newton steps find all
tilts at once; each step is one distributed sum over counts of documents by source and size.

Rates then become whole copies. Going from the longest documents to the shortest, each size
class gets the number of copies that brings its source's running total nearest to what the
rates ask for, so rounding errors do not add up.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revsift.llm.staging import Staging
from revsift.operators.joins import small_side
from revsift.operators.ranking import global_rank

WEIGHTS = (3, 1, 2)
SHARE = 1.5
CAP = 2
# Size classes are cut into this many parts, so that none gathers in one task.
PARTS = 16
TOLERANCE = 1e-6


def word_count(text: str = "text") -> F.Column:
    """Number of runs of characters other than ASCII white space (null: 0)."""
    plain = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return F.size(F.regexp_extract_all(plain, F.lit(r"[^\x20\x09-\x0D]++"), F.lit(0))).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """Adds ``target`` to rows of (slot, source_size), slots counting from 1.

    Slots weigh ``weights`` in turn and divide ``share`` of all tokens. A target stops at
    ``cap`` times its source's size; the excess goes to the others by weight, until none is
    above. Each pass over the sources settles all that are above the current level.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("slot") - 1) % len(weights) + 1)
    rows = sources.withColumn("weight", weight).withColumn("most", cap * F.col("source_size").cast("double"))
    total = rows.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        full = F.col("weight") * level >= F.col("most")
        settled, open_weight = rows.agg(
            F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not open_weight:
            break
        raised = (share * total - (settled or 0.0)) / open_weight
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return rows.withColumn("target", F.least("most", F.col("weight") * level)).drop("weight", "most")


def _rate(tilt: F.Column, length: F.Column, cap: float) -> F.Column:
    start = -math.log(cap - 1)
    return cap / (1 + F.exp(-(start + tilt * length)))


def balanced_tilts(classes: DataFrame, sources: DataFrame, cap: float, staging: Staging) -> DataFrame:
    """(slot, tilt, mean) that bring every source to its target.

    ``classes`` has (slot, size, documents). Lengths are measured in mean lengths of the
    source. A Newton step that would leave the interval known to hold the solution is
    replaced by halving that interval. Sources that are to be taken in full up to the cap,
    or not at all, have no finite solution; they end at the edge of the interval.
    """
    count = sources.count()
    edge = 2.0**20
    state = sources.select(
        "slot", "target", "mean", F.lit(0.0).alias("tilt"), F.lit(-edge).alias("low"), F.lit(edge).alias("high")
    )
    for step in range(80):
        length = F.col("size") / F.col("mean")
        rate = _rate(F.col("tilt"), length, cap)
        sums = classes.join(small_side(state, count), "slot").groupBy("slot").agg(
            F.sum(F.col("documents") * F.col("size") * rate).alias("taken"),
            F.sum(F.col("documents") * F.col("size") * length * rate * (1 - rate / cap)).alias("slope"),
        )
        over = F.col("taken") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - (F.col("taken") - F.col("target")) / F.col("slope")
        inside = (F.col("slope") > 0) & (newton > low) & (newton < high)
        off = F.abs(F.col("taken") - F.col("target")) > TOLERANCE * F.greatest("target", F.lit(1.0))
        wide = F.col("high") - F.col("low") > 1e-9
        moved = state.join(small_side(sums, count), "slot").select(
            "slot", "target", "mean",
            F.when(~off, F.col("tilt")).when(inside, newton).otherwise((low + high) / 2).alias("tilt"),
            low.alias("low"), high.alias("high"), (off & wide).alias("open"),
        )
        moved = staging.keep(moved, f"tilts-{step}")
        state = moved.drop("open")
        if moved.where("open").isEmpty():
            break
    return state.select("slot", "tilt", "mean")


def _copies(rows: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for the size classes of one source, longest documents first."""
    rows = rows.sort_values(["size", "part"], ascending=[False, True], ignore_index=True)
    copies, owed = np.zeros(len(rows), dtype=np.int64), 0.0
    for i, (size, documents, rate, most) in enumerate(
        zip(rows["size"], rows["documents"], rows["rate"], rows["most"], strict=True)
    ):
        owed += size * documents * rate
        copies[i] = min(max(round(owed / size), 0), most) if size else documents
        owed -= size * copies[i]
    return rows.assign(copies=copies)[["slot", "size", "part", "documents", "copies"]]


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    cap: int = CAP,
) -> DataFrame:
    """How often to take each document: ``doc_id``, ``size`` in words, ``source_size``,
    ``target`` of its source, ``copies`` and ``taken`` words (copies times size).

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored; rows that
    repeat an id or have none are documents of their own. Sources in order of their code points, null last, weigh ``weights`` in turn and
    divide ``share`` of all words; no document is taken more than ``cap`` times. Documents
    without words (null, empty or blank texts) are taken once. Which documents of equal size
    get an extra copy depends on a hash of their ids, so reruns agree.
    """
    staging = Staging(spark, "source-mix")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")
    sizes = staging.keep(docs.select("doc_id", "source", word_count().alias("size"), part.alias("part")), "sizes")
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_documents"))
    ranked = global_rank(by_source, [F.col("source").asc_nulls_last()], "slot")
    mean = F.greatest(F.col("source_size") / F.col("source_documents"), F.lit(1e-9)).alias("mean")
    sources = staging.keep(
        source_targets(ranked, weights, share, cap).select("source", "slot", "source_size", "target", mean), "sources"
    )
    count = sources.count()
    named = sources.withColumnRenamed("source", "known")
    placed = sizes.join(small_side(named, count), F.col("source").eqNullSafe(F.col("known"))).drop("source", "known")
    classes = staging.keep(placed.groupBy("slot", "size", "part").agg(F.count(F.lit(1)).alias("documents")), "classes")

    by_size = staging.keep(classes.groupBy("slot", "size").agg(F.sum("documents").alias("documents")), "by-size")
    tilts = balanced_tilts(by_size, sources, cap, staging)
    length = F.col("size") / F.col("mean")
    copies = (
        classes.join(small_side(tilts, count), "slot")
        .select("slot", "size", "part", "documents", _rate(F.col("tilt"), length, cap).alias("rate"), (F.col("documents") * cap).alias("most"))
        .groupBy("slot")
        .applyInPandas(_copies, "slot int, size long, part int, documents long, copies long")
    )
    order = Window.partitionBy("slot", "size", "part").orderBy(F.xxhash64("doc_id", F.lit("extra")), "doc_id")
    whole = F.floor(F.col("copies") / F.col("documents"))
    extra = F.row_number().over(order) <= F.col("copies") % F.col("documents")
    return (
        placed.join(copies, ["slot", "size", "part"])
        .withColumn("copies", (whole + extra.cast("long")).cast("int"))
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )
