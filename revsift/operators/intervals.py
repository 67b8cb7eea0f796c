"""How far chance may have moved classification metrics.

Resampling documents with replacement gives each a count that is nearly Poisson-distributed
with mean 1. Here a count follows from a hash of the document's id and the number of the
resample, so one pass yields all resamples, and reruns agree whatever the partitioning.

The area under the ROC curve needs documents in order of their scores. They are dealt out by
range of score; each range adds up its own pairs, and pairs across ranges follow from the
sums of the ranges below.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RESAMPLES = 2000
_CHUNK = 512
# Chance of a count of at most 0, 1, 2, ... when the mean is 1.
_POISSON = np.cumsum([exp(-1) / factorial(k) for k in range(13)])
_CELLS = ["bad_bad", "bad_good", "good_bad", "good_good"]
_SUMS = "resample int, start double, " + ", ".join(f"{cell} long" for cell in _CELLS) + ", beaten double"


def poisson_counts(keys: np.ndarray, resamples: int) -> np.ndarray:
    """How often each document is in each resample, given 64-bit hashes of their ids."""
    mixed = keys.view(np.uint64)[:, None] + np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(_POISSON, (mixed ^ (mixed >> np.uint64(31))) / 2.0**64, "right").astype(np.int64)


def _range_sums(batches: Iterator[pa.RecordBatch], resamples: int) -> Iterator[pa.RecordBatch]:
    """One row for each resample: counts by label and prediction, and how many pairs of a good
    and a bad document of this range are in order (ties count half). Scores arrive ascending."""
    cells = np.zeros((4, resamples), dtype=np.int64)
    beaten, below, tied, start, last = np.zeros(resamples), np.zeros(resamples), np.zeros((2, resamples)), None, None
    for batch in batches:
        columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "score", "label", "prediction")]
        for at in range(0, batch.num_rows, _CHUNK):
            key, score, label, prediction = (c[at : at + _CHUNK] for c in columns)
            counts, good = poisson_counts(key, resamples), label == 1
            start = score[0] if start is None else start
            for cell in range(4):
                cells[cell] += counts[(2 * good + (prediction == 1)) == cell].sum(axis=0)
            edges = np.flatnonzero(np.diff(score, prepend=np.nan) != 0)
            sides = np.stack([np.add.reduceat(np.where((good == side)[:, None], counts, 0), edges) for side in (0, 1)], axis=1)
            for value, group in zip(score[edges], sides, strict=True):
                if value != last:
                    beaten += tied[1] * (below + tied[0] / 2)
                    below, tied, last = below + tied[0], np.zeros((2, resamples)), value
                tied = tied + group
    if start is not None:
        beaten += tied[1] * (below + tied[0] / 2)
        kinds = [pa.int32(), pa.float64(), *[pa.int64()] * 4, pa.float64()]
        columns = [np.arange(resamples), np.full(resamples, start), *cells, beaten]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[f.split()[0] for f in _SUMS.split(", ")])


def metric_intervals(pred: DataFrame, resamples: int = RESAMPLES, share: float = 0.95) -> DataFrame:
    """``metric`` (accuracy, weighted_precision, auc) with ``lower`` and ``upper``, between which it
    lies in ``share`` of all resamples. ``pred`` has ``_id``, ``label`` and ``prediction`` (0 or 1) and
    ``score``. Resamples that leave a metric undefined do not count for it."""
    rows = pred.where(F.col("label").isin(0.0, 1.0)).select(F.xxhash64("_id").alias("key"), "score", "label", "prediction")
    sums = (
        rows.repartitionByRange("score").sortWithinPartitions("score", "key")
        .mapInArrow(lambda batches: _range_sums(batches, resamples), _SUMS)
    )
    before = Window.partitionBy("resample").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    bad, good = F.col("bad_bad") + F.col("bad_good"), F.col("good_bad") + F.col("good_good")
    across = good * F.coalesce(F.sum(bad).over(before), F.lit(0))
    totals = sums.withColumn("beaten", F.col("beaten") + across).groupBy("resample").agg(*[F.sum(c).alias(c) for c in [*_CELLS, "beaten"]])
    precise = lambda size, right, wrong: F.when(F.col(right) > 0, size * F.col(right) / (F.col(right) + F.col(wrong))).otherwise(0.0)
    n = F.nullif(bad + good, F.lit(0))
    metrics = {
        "accuracy": (F.col("bad_bad") + F.col("good_good")) / n,
        "weighted_precision": (precise(bad, "bad_bad", "good_bad") + precise(good, "good_good", "bad_good")) / n,
        "auc": F.col("beaten") / F.nullif(bad * good, F.lit(0)),
    }
    each = totals.select(F.inline(F.array(*[F.struct(F.lit(name).alias("metric"), value.alias("value")) for name, value in metrics.items()])))
    edge = (1 - share) / 2
    return each.groupBy("metric").agg(F.percentile("value", F.lit(edge)).alias("lower"), F.percentile("value", F.lit(1 - edge)).alias("upper"))
