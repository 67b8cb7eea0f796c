"""Documents: one row per distinct ``_id``.

Overlapping exports store some documents more than once, always as identical rows. Every
job therefore works on distinct documents. Deduplication keeps only the columns a job
needs (so the shuffle carries nothing else) and uses a hash aggregate over those columns,
which also drops repeats inside each partition before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsift.functions.labels import parse_label


def distinct_documents(df: DataFrame, *columns: str) -> DataFrame:
    """``_id`` plus ``columns``, one row per stored document id."""
    wanted = ["_id"] + [c for c in columns if c != "_id"]
    return df.select(*wanted).distinct()


def labelled_documents(df: DataFrame, *columns: str, keep_unlabelled: bool = False) -> DataFrame:
    """Distinct documents with ``label`` parsed from the stored ``classify``.

    Documents whose label is unusable are left out unless ``keep_unlabelled`` is set.
    """
    docs = distinct_documents(df, "classify", *columns).withColumn("label", parse_label("classify"))
    if not keep_unlabelled:
        docs = docs.where(F.col("label").isNotNull())
    return docs


def extract_words(df: DataFrame) -> DataFrame:
    """The stored token list of each document and its length (null elements count)."""
    docs = distinct_documents(df, "words")
    n_words = F.coalesce(F.size("words"), F.lit(0))
    return docs.select("_id", "words", F.when(n_words < 0, 0).otherwise(n_words).cast("int").alias("n_words"))


def explode_words(df: DataFrame) -> DataFrame:
    """One row per non-null stored word: ``_id``, its 0-based position ``pos`` and ``word``."""
    docs = distinct_documents(df, "words")
    return (
        docs.select("_id", F.posexplode("words").alias("pos", "word"))
        .where(F.col("word").isNotNull())
        .select("_id", F.col("pos").cast("int").alias("pos"), "word")
    )


def preview(df: DataFrame, n: int = 20, order: str = "_id") -> DataFrame:
    """The first ``n`` rows in ``order`` (a distributed top-n, not a sort of everything)."""
    return df.orderBy(order).limit(n)


def select_predictions(df: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Each scored document's id, stored words and predicted class."""
    return df.select("_id", "words", F.col(prediction).alias("prediction"))
