"""Intermediate tables of multi-step operators.

A step whose result is read more than once is written as Parquet below the cluster's
checkpoint folder. That cuts the plan, keeps later reads to the columns they need, and
survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revsift.workspace import run_dir


class Staging:
    """A fresh folder for the intermediate tables of one run of an operator."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_dir(spark, job)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return the stored table."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
