"""From raw documents to training tokens.

Each stage takes the documents that the one before it kept, and its result is stored before
the next one reads it. Every row is a document of its own, also when it has no ``doc_id`` or
shares one with others: it is judged by its text alone.

1. language: documents in no known language go
2. exact copies: one of each group of equal texts stays
3. near copies: one document of each group that shares most of its shingles stays
4. mix: documents are repeated or left out until sources have their target weights
5. tokens: texts become token ids
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.llm.byte_pairs import encode_documents
from revsift.llm.copies import exact_copies
from revsift.llm.language import UNKNOWN, has_letter, held_out, predict_language, train_network
from revsift.llm.mixing import mix_sources
from revsift.llm.queries import vocabulary_path
from revsift.llm.similar import similar_groups
from revsift.llm.staging import Staging
from revsift.operators.joins import small_side


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one where ``docs`` has such a column already."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{name}`") for name in docs.columns]


def _with_row(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for every row, in order of ``doc_id``, nulls last, and
    the name of that column.

    Ids that are unique whole numbers serve as they are. Otherwise the rows are stored with
    new numbers, so that every later read sees the same ones.
    """
    row, number = _unused(docs, "row_number"), F.col("doc_id").cast("long")
    repeats = docs.groupBy(number.alias("number")).agg(F.count(F.lit(1)).alias("rows"))
    if repeats.where("number is null or rows > 1").isEmpty():
        return docs.withColumn(row, number), row
    ordered = docs.withColumn(row, F.monotonically_increasing_id()).orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), row)
    return Staging(docs.sparkSession, "numbered-rows").keep(ordered.withColumn(row, F.monotonically_increasing_id()), "rows"), row


def _by_row(docs: DataFrame, row: str) -> DataFrame:
    """``docs`` as operators take them, with the row's number for an id."""
    return docs.withColumn("doc_id", F.col(row)).drop(row)


def _without(docs: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose numbers are in ``dropped``. Stages drop far fewer
    documents than they keep, so these numbers are the side to move, and texts stay put."""
    dropped = Staging(docs.sparkSession, "dropped-documents").keep(dropped.select(F.col("doc_id").alias(row)), "rows")
    return docs.join(small_side(dropped, dropped.count()), row, "left_anti").drop(row)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled documents are in; when there are
    none to learn from, all documents with a letter."""
    numbered, row = _with_row(docs)
    rows = _by_row(numbered, row)
    network = train_network(rows.where(~held_out()))
    if network is None:
        return docs.where(has_letter(F.col("text")))
    predicted = predict_language(rows, network)
    return _without(numbered, row, predicted.where(F.col("lang_pred") == UNKNOWN))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts: the longest as written."""
    docs, row = _with_row(docs)
    return _without(docs, row, exact_copies(spark, _by_row(docs, row)).where("not kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id."""
    docs, row = _with_row(docs)
    return _without(docs, row, similar_groups(spark, _by_row(docs, row)).where("doc_id != component_id"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; repeats are rows of their own."""
    columns, (docs, row) = _columns(docs), _with_row(docs)
    times = _unused(docs, "times_taken")
    mix = mix_sources(spark, _by_row(docs, row)).where("copies != 1").select(F.col("doc_id").alias(row), F.col("copies").alias(times))
    mix = Staging(spark, "copies-taken").keep(mix, "copies")
    taken = docs.join(small_side(mix, mix.count()), row, "left")
    repeats = F.array_repeat(F.lit(1), F.coalesce(times, F.lit(1)))
    return taken.withColumn(times, F.explode(repeats)).select(*columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row."""
    return encode_documents(spark, docs, vocabulary_path())


STAGES = [
    ("known language", known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    staging = Staging(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = staging.keep(stage(spark, docs, sf_dir), f"{number}-{name.replace(' ', '-')}")
    return docs
