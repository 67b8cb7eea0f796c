"""Terms that set some documents of a group apart from its others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsift.operators.ranking import top_k_per_group


def contrasting_terms(docs: DataFrame, group: str, bad: str, k: int = 10, terms: str = "tokens") -> DataFrame:
    """Per ``group`` the ``k`` terms whose share among its documents with ``bad`` true most exceeds
    that among the others: ``rank``, ``token``, ``n_bad``, ``n_good``, ``bad_docs``, ``good_docs`` and
    ``excess``.

    A term counts once for each document. Within a group all shares have the same denominators,
    so terms are ordered by whole numbers, without rounding; equal ones by the bytes of the
    term. Without good documents their share is 0.
    """
    of = lambda is_bad: F.sum((F.col(bad) == is_bad).cast("long"))
    sizes = docs.groupBy(group).agg(of(True).alias("n_bad"), of(False).alias("n_good")).where("n_bad > 0")
    found = docs.select(group, bad, F.explode(F.array_distinct(terms)).alias("token"))
    counts = found.groupBy(group, "token").agg(of(True).alias("bad_docs"), of(False).alias("good_docs")).where("bad_docs > 0")
    good = F.greatest("n_good", F.lit(1))
    lead = F.col("bad_docs") * good - F.col("good_docs") * F.col("n_bad")
    rows = counts.join(sizes, group).withColumn("_lead", lead).where("_lead > 0")
    best = top_k_per_group(rows, [group], [F.desc("_lead"), F.asc("token")], k)
    excess = F.col("bad_docs") / F.col("n_bad") - F.col("good_docs") / good
    return best.select(group, "rank", "token", "n_bad", "n_good", "bad_docs", "good_docs", excess.alias("excess"))
