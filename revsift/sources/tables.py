"""Result tables and saved models.

Tables are folders of Parquet files. Models are whole fitted ``PipelineModel`` folders,
so tokenizing, feature width, idf and classifier always travel together.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table, replacing the previous contents of ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def save_model(model: PipelineModel, path: str, overwrite: bool = True) -> str:
    """Persist a fitted pipeline, replacing any model already saved at ``path``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Restore a pipeline saved by :func:`save_model`; it needs no code of this package."""
    return PipelineModel.load(path)


def committed_versions(spark: SparkSession, log: str, schema: str = "version long") -> DataFrame | None:
    """The rows recorded in a commit log; None when nothing was ever committed.

    Only a missing path means an empty table. Any other failure to read is raised, since a
    table taken for empty would be written over.
    """
    try:
        return spark.read.schema(schema).json(log)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class VersionedTable:
    """A table kept as numbered snapshots ``<path>/v=<n>`` plus a commit log.

    A snapshot is written in full (overwriting a half-written attempt of the same number)
    before its number is appended to ``<path>/_log``, so readers only ever see committed
    snapshots, and re-running a step with the same number rewrites the same snapshot. This
    gives idempotent merges on plain Parquet; a table format with ``MERGE`` would rewrite
    only the touched files instead of a whole snapshot.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def snapshot_path(self, version: int) -> str:
        return f"{self.path}/v={version:012d}"

    def latest(self, below: int | None = None) -> int | None:
        log = committed_versions(self.spark, f"{self.path}/_log")
        if log is None:
            return None
        if below is not None:
            log = log.where(log.version < below)
        row = log.agg({"version": "max"}).first()
        return None if row is None or row[0] is None else int(row[0])

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self.snapshot_path(version))

    def commit(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.snapshot_path(version))
        self.spark.createDataFrame([(version,)], "version long").coalesce(1).write.mode("append").json(
            f"{self.path}/_log"
        )

    def upsert(self, updates: DataFrame, keys: list[str], version: int) -> None:
        """Commit ``version``: the snapshot before it with ``updates`` replacing the rows of
        the same ``keys`` (whole rows replaced, so repeating a step changes nothing)."""
        base = self.latest(below=version)
        if base is None:
            merged = updates
        else:
            merged = self.read(base).join(updates.select(*keys), keys, "left_anti").unionByName(updates)
        self.commit(merged, version)


class AppendLog:
    """Rows added in numbered steps and read back as one table (merge on read).

    Step ``n`` writes its rows to ``<path>/steps/v=<n>`` (overwriting a half-written
    attempt of the same number) and then appends ``n`` to ``<path>/_log``; readers see
    committed steps only, and repeating a step replaces its rows. Writing a step costs the
    step's rows, not the table's. Once ``compact_after`` steps have accumulated since the
    last base, the committed rows are rewritten, with ``compacted`` applied, as a base
    ``<path>/base/v=<n>``, so a read lists one base and the few steps after it however long
    the log grows; that rewrite is the only work proportional to the table, once per
    ``compact_after`` steps.
    """

    def __init__(
        self, spark: SparkSession, path: str, compacted: Callable[[DataFrame], DataFrame], compact_after: int = 64
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.compacted = compacted
        self.compact_after = compact_after

    def _committed(self, log: str) -> list[int]:
        versions = committed_versions(self.spark, f"{self.path}/{log}")
        return [] if versions is None else sorted(int(r[0]) for r in versions.distinct().collect())

    def _record(self, log: str, version: int) -> None:
        self.spark.createDataFrame([(version,)], "version long").coalesce(1).write.mode("append").json(
            f"{self.path}/{log}"
        )

    def _layout(self) -> tuple[int | None, list[int]]:
        bases = self._committed("_base_log")
        base = bases[-1] if bases else None
        steps = [v for v in self._committed("_log") if base is None or v > base]
        return base, steps

    def latest(self) -> int | None:
        base, steps = self._layout()
        return steps[-1] if steps else base

    def read(self) -> DataFrame | None:
        base, steps = self._layout()
        paths = [f"{self.path}/base/v={base:012d}"] if base is not None else []
        paths += [f"{self.path}/steps/v={v:012d}" for v in steps]
        return self.spark.read.parquet(*paths) if paths else None

    def append(self, rows: DataFrame, version: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/steps/v={version:012d}")
        self._record("_log", version)
        base, steps = self._layout()
        if len(steps) >= self.compact_after:
            self.compact(steps[-1])

    def compact(self, version: int) -> None:
        """Rewrite the committed rows up to ``version`` as one base."""
        rows = self.read()
        if rows is None:
            return
        self.compacted(rows).write.mode("overwrite").parquet(f"{self.path}/base/v={version:012d}")
        self._record("_base_log", version)


class BucketedTable:
    """A table in hash buckets, of which an update rewrites only those that it changes.

    Every update writes its buckets to a folder of its own and then records them in
    ``<path>/_log``, in one small file. Readers take the latest recorded folder of each bucket, so
    they see all of an update or nothing, and an update that stops midway changes nothing. The
    number of buckets is chosen when a table is first written and recorded with it; a few
    hundred MB for each is a good size.

    Folders that were replaced are kept, since someone may still be reading them;
    :meth:`replaced` lists them for whoever cleans up.
    """

    _LOG = "version long, bucket int, buckets int, folder string"

    def __init__(self, spark: SparkSession, path: str, buckets: int = 32):
        self.spark, self.path = spark, path.rstrip("/")
        recorded = self._recorded()
        stored = None if recorded is None else recorded.agg(F.max("buckets")).first()[0]
        self.buckets = stored or buckets

    def _recorded(self) -> DataFrame | None:
        return committed_versions(self.spark, f"{self.path}/_log", self._LOG)

    def bucket_of(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def read(self, buckets: list[int] | None = None) -> DataFrame | None:
        """The rows of ``buckets`` (default: all); None where nothing was written yet."""
        recorded = self._recorded()
        if recorded is None:
            return None
        if buckets is not None:
            recorded = recorded.where(F.col("bucket").isin(buckets))
        # One row for each bucket.
        latest = recorded.groupBy("bucket").agg(F.max_by("folder", "version").alias("folder")).collect()
        paths = [f"{self.path}/{row['folder']}/bucket={row['bucket']}" for row in latest]
        return self.spark.read.parquet(*paths) if paths else None

    def replace(self, rows: DataFrame, buckets: list[int]) -> None:
        """Put ``rows``, which have a column ``bucket``, in the place of all rows of ``buckets``.
        Each of these must have a row."""
        recorded = self._recorded()
        version = 1 if recorded is None else recorded.agg(F.max("version")).first()[0] + 1
        folder = f"update-{version}-{uuid.uuid4().hex[:12]}"
        # Small buckets share a task and large ones are split.
        rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{self.path}/{folder}")
        entries = [(version, bucket, self.buckets, folder) for bucket in buckets]
        self.spark.createDataFrame(entries, self._LOG).coalesce(1).write.mode("append").json(f"{self.path}/_log")

    def replaced(self) -> DataFrame | None:
        """``path`` of every bucket folder that a later update has replaced."""
        recorded = self._recorded()
        if recorded is None:
            return None
        latest = recorded.groupBy("bucket").agg(F.max("version").alias("version"))
        path = F.concat(F.lit(f"{self.path}/"), "folder", F.lit("/bucket="), F.col("bucket").cast("string"))
        return recorded.join(latest, ["bucket", "version"], "left_anti").select(path.alias("path"))
