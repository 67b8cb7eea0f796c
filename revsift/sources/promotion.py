"""One place where scorers find the model in use.

Every promoted model is saved whole in a folder of its own. Only then is its number recorded,
which is one small file; whoever loads the promoted model gets the latest recorded one and
never half of the next. A promotion that stops midway changes nothing.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from revsift.sources.tables import committed_versions, load_model, save_model


class PromotedModel:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _latest(self) -> int:
        log = committed_versions(self.spark, f"{self.path}/_log")
        return 0 if log is None else log.agg({"version": "max"}).first()[0] or 0

    def promote(self, model: PipelineModel) -> int:
        """Put ``model`` in the place of the one in use; returns its number."""
        version = self._latest() + 1
        save_model(model, f"{self.path}/model={version}")
        row = self.spark.createDataFrame([(version,)], "version long")
        row.coalesce(1).write.mode("append").json(f"{self.path}/_log")
        return version

    def load(self) -> PipelineModel:
        version = self._latest()
        if not version:
            raise LookupError(f"no model was promoted at {self.path}")
        return load_model(f"{self.path}/model={version}")
