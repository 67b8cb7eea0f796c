"""Exact copies of documents, found by comparing lists of chunk identifiers.

Two texts are copies when they are equal after removing ASCII white space. Each text is
cut where its own content says so (after certain letter pairs), so equal texts have equal
chunks. A document is then described by its recipe: the ordered identifiers of its chunks.
Only recipes are shuffled, about one hundredth of the text, and long documents never move.

An identifier is a 64-bit hash. Whether two different chunks share one is checked over the
whole collection with SHA-256 digests; such chunks get their place among the digests added
to their identifier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.llm.staging import Staging

# White space that does not count: space, tab, line feed, vertical tab, form feed, return.
IGNORED = (" ", "\t", "\n", "\x0b", "\x0c", "\r")
# A chunk ends after the first of these letter pairs past 512 characters, at 4096 at most.
CHUNK = r"(?s).{512,4095}?(?<=[aeiou][nrst])|.{1,4096}"


def without_space(text: Column) -> Column:
    for character in IGNORED:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def recipes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_chars`` of the text as it is, ``text_sha256`` of the text without
    white space, and ``chunks``: hash and digest of every chunk in order."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    plain = docs.select("doc_id", F.length(text).cast("long").alias("n_chars"), without_space(text).alias("plain"))
    chunks = F.transform(
        F.regexp_extract_all("plain", F.lit(CHUNK), F.lit(0)),
        lambda chunk: F.struct(F.xxhash64(chunk).alias("hash"), F.sha2(chunk, 256).alias("digest")),
    )
    return plain.select("doc_id", "n_chars", F.sha2("plain", 256).alias("text_sha256"), chunks.alias("chunks"))


def exact_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """For every document the copy that stays: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` of the text without white space.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Of equal texts, the one
    with most characters (white space included) stays, then the one with the smallest id; a
    row without an id comes after all others. Rows that are repeated with their id are
    returned each. Null, empty and blank texts are all equal to each other. An empty
    table gives an empty result.
    """
    staging = Staging(spark, "exact-copies")
    described = staging.keep(recipes(docs), "recipes")
    clashing = (
        described.select(F.explode("chunks").alias("chunk"))
        .select("chunk.*")
        .distinct()
        .groupBy("hash")
        .agg(F.sort_array(F.collect_list("digest")).alias("digests"))
        .where(F.size("digests") > 1)
    )
    clashing = staging.keep(clashing, "clashing")
    recipe = F.transform("chunks", lambda chunk: chunk["hash"])
    named = described.select("doc_id", "n_chars", "text_sha256", recipe.alias("recipe"))
    if not clashing.isEmpty():
        named = named.join(_told_apart(described, clashing), "doc_id", "left")
    else:
        named = named.withColumn("places", F.lit(None).cast("array<int>"))
    named = named.withColumn("places", F.coalesce("places", F.array().cast("array<int>")))
    best = F.max(F.struct(F.col("n_chars"), (-F.col("doc_id")).alias("id")))
    groups = named.groupBy("recipe", "places").agg(
        F.count(F.lit(1)).alias("group_size"), (-best["id"]).alias("keep_id")
    )
    return named.join(groups, ["recipe", "places"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def _told_apart(described: DataFrame, clashing: DataFrame) -> DataFrame:
    """For documents with a chunk whose hash other content shares: the place of each such
    chunk's digest among those with its hash, in order of the chunks."""
    return (
        described.select("doc_id", F.posexplode("chunks").alias("at", "chunk"))
        .select("doc_id", "at", "chunk.*")
        .join(clashing, "hash")
        .select("doc_id", F.struct("at", F.array_position("digests", F.col("digest")).cast("int").alias("place")).alias("x"))
        .groupBy("doc_id")
        .agg(F.transform(F.sort_array(F.collect_list("x")), lambda x: x["place"]).alias("places"))
    )
