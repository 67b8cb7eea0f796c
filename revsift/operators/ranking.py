"""Global ranks, running totals and top-k, without funnelling rows through one task.

A window without ``partitionBy`` sends every row to a single task. Here the rows are first
range-partitioned on the sort key (Spark samples the key to pick balanced boundaries) and
checkpointed, which fixes each row's range once for both uses below and cuts the lineage;
each range computes its own running values, and a table with one row per range supplies
the offsets. Only that small table is ever ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsift.operators.joins import small_side
from revsift.workspace import ensure_checkpoint_dir

_PART = "_range"


def _num_ranges(df: DataFrame, num_ranges: int | None) -> int:
    if num_ranges:
        return num_ranges
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_totals(
    df: DataFrame,
    order: list[Column],
    values: dict[str, Column],
    num_ranges: int | None = None,
) -> DataFrame:
    """Adds, for each name in ``values``, the total of that value over all rows up to and
    including this one in the global ``order`` (which should be a total order)."""
    ensure_checkpoint_dir(df.sparkSession)
    n_ranges = _num_ranges(df, num_ranges)
    ranged = (
        df.repartitionByRange(n_ranges, *order)
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    inside = Window.partitionBy(_PART).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.select(
        "*", *[F.sum(v).over(inside).alias(f"_local_{k}") for k, v in values.items()]
    )
    per_range = ranged.groupBy(_PART).agg(
        *[F.sum(v).alias(f"_range_{k}") for k, v in values.items()]
    )
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        _PART,
        *[
            F.coalesce(F.sum(f"_range_{k}").over(before), F.lit(0)).alias(f"_offset_{k}")
            for k in values
        ],
    )
    joined = local.join(small_side(offsets, n_ranges), _PART)
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_offset_{k}") + F.col(f"_local_{k}")).alias(k) for k in values],
    )
    return out


def global_rank(
    df: DataFrame, order: list[Column], name: str = "rank", num_ranges: int | None = None
) -> DataFrame:
    """1-based consecutive position of each row in ``order`` (ties broken by ``order``)."""
    ranked = running_totals(df, order, {name: F.lit(1)}, num_ranges)
    return ranked.withColumn(name, F.col(name).cast("int"))


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    Spark plans ``row_number() <= k`` as a partial group limit before the shuffle and a
    final one after it, so even a group holding a third of all rows ships at most ``k`` rows
    per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (
        df.withColumn(name, F.row_number().over(w))
        .where(F.col(name) <= k)
        .withColumn(name, F.col(name).cast("int"))
    )
