"""Products whose reviews get worse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revsift.functions.dates import utc_month
from revsift.operators.chance import chance_of_at_least


def rising_complaints(reviews: DataFrame) -> DataFrame:
    """Per product and month whether bad reviews are more frequent than before: ``sku_id``,
    ``month``, ``n_docs``, ``n_bad``, ``earlier_docs``, ``earlier_bad`` and ``p_value``.

    ``reviews`` has ``sku_id``, ``created_at`` and ``prediction`` (0 is bad); those without a date are
    left out. ``p_value`` is the chance of so many bad reviews in the month if they were spread
    at random over all the product's reviews so far (Fisher's exact test, one-sided). A
    product's first month has nothing to compare with and no row.
    """
    dated = reviews.where(F.col("created_at").isNotNull())
    months = dated.groupBy("sku_id", utc_month("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum((F.col("prediction") == 0).cast("long")).alias("n_bad")
    )
    # A window holds the months of one product, not its reviews.
    before = Window.partitionBy("sku_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    rows = months.select(
        "*", F.sum("n_docs").over(before).alias("earlier_docs"), F.sum("n_bad").over(before).alias("earlier_bad")
    ).where("earlier_docs is not null")
    p_value = chance_of_at_least(
        "n_bad", "n_docs", F.col("n_bad") + F.col("earlier_bad"), F.col("n_docs") + F.col("earlier_docs")
    )
    return rows.withColumn("p_value", p_value)
