"""Hashed term frequencies and TF-IDF weights, as vectors and in long form.

Buckets come from Spark ML's ``HashingTF`` (MurmurHash3 x86_32, seed 42, of the UTF-8 bytes,
non-negative remainder by the width), never from ``F.hash``, whose string hashing differs.
The long form has one row per document and non-zero bucket; it is read straight out of the
sparse vectors (``unwrap_udt``), so no dense 10,000-wide array is ever built.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsift.functions.text import tokens
from revsift.operators.joins import small_side

NUM_FEATURES = 10_000


def with_tokens(df: DataFrame, words: str = "words", out: str = "tokens") -> DataFrame:
    return df.withColumn(out, tokens(words))


def hashed(df: DataFrame, num_features: int = NUM_FEATURES, tokens_col: str = "tokens", out: str = "tf") -> DataFrame:
    """Adds the sparse term-frequency vector of ``tokens_col``."""
    return HashingTF(inputCol=tokens_col, outputCol=out, numFeatures=num_features).transform(df)


def vector_entries(vector: str, index: str = "bucket", value: str = "value") -> Column:
    """Array of ``(index, value)`` structs for the stored entries of a vector column.

    Sparse vectors give their stored entries; dense ones give every position.
    """
    raw = F.unwrap_udt(F.col(vector))
    dense_idx = F.sequence(F.lit(0), F.size(raw["values"]) - 1)
    idx = F.coalesce(raw["indices"], F.when(F.size(raw["values"]) > 0, dense_idx).otherwise(F.array().cast("array<int>")))
    return F.zip_with(idx, raw["values"], lambda i, v: F.struct(i.alias(index), v.alias(value)))


def vector_indices(vector: str) -> Column:
    return F.unwrap_udt(F.col(vector))["indices"]


def vector_values(vector: str) -> Column:
    return F.unwrap_udt(F.col(vector))["values"]


def term_frequencies(
    docs: DataFrame, keep: list[str], num_features: int = NUM_FEATURES, words: str = "words"
) -> DataFrame:
    """Long form: ``keep`` columns, ``bucket`` int and ``tf`` double, one row per document
    and bucket with a non-zero count. Documents without tokens have no rows."""
    vec = hashed(with_tokens(docs, words), num_features)
    return vec.select(*keep, F.inline(vector_entries("tf", "bucket", "tf"))).select(
        *keep, F.col("bucket").cast("int").alias("bucket"), F.col("tf").cast("double").alias("tf")
    )


def class_means(df: DataFrame, label: str, vector: str, width: int, weight: str = "weight") -> DataFrame:
    """One row per class: ``label``, ``vector`` = the mean of the class's vectors (dense,
    ``width`` slots) and ``weight`` = its row count, so weight * mean is the class sum.

    One pass over ``df`` emits each row's stored entries plus a marker entry in slot -1
    worth 1 (so the marker's sum is the class's row count), and sums them grouped by
    (class, slot) with map-side partial sums: the shuffle is spread over every slot of
    every class instead of one task per class merging one dense partial sum from each
    input partition. Only then is each class gathered into one row, a map of at most
    ``width + 1`` slot sums, which is merged with a map of zeros for every slot and read
    out in slot order.
    """
    marker = F.array(F.struct(F.lit(-1).alias("_slot"), F.lit(1.0).alias("_value")))
    entries = df.select(label, F.inline(F.concat(marker, vector_entries(vector, "_slot", "_value"))))
    sums = entries.groupBy(label, "_slot").agg(F.sum("_value").alias("_sum"))
    per_class = sums.groupBy(label).agg(F.map_from_entries(F.collect_list(F.struct("_slot", "_sum"))).alias("_sums"))
    all_slots = F.sequence(F.lit(0), F.lit(width - 1))
    zeros = F.map_from_arrays(all_slots, F.array_repeat(F.lit(0.0), F.lit(width)))
    filled = F.map_zip_with(zeros, "_sums", lambda _, z, v: F.coalesce(v, z))
    in_order = F.array_sort(F.filter(F.map_entries(filled), lambda e: e["key"] >= 0))
    n = F.try_element_at(F.col("_sums"), F.lit(-1))
    return per_class.select(
        label,
        array_to_vector(F.transform(in_order, lambda e: e["value"] / n)).alias(vector),
        n.alias(weight),
    )


def token_buckets(df: DataFrame, token: str = "token", num_features: int = NUM_FEATURES) -> DataFrame:
    """Adds the bucket each single token hashes to."""
    one = df.withColumn("_one", F.array(F.col(token)))
    vec = HashingTF(inputCol="_one", outputCol="_v", numFeatures=num_features).transform(one)
    return vec.withColumn("bucket", vector_indices("_v")[0].cast("int")).drop("_one", "_v")


def idf_weight(doc_freq: Column, num_docs: Column) -> Column:
    """ln((m + 1) / (df + 1)); an unseen bucket (df = 0) weighs ln(m + 1)."""
    return F.log((num_docs + 1) / (doc_freq + 1))


def fit_idf(tf_long: DataFrame, num_docs: int) -> DataFrame:
    """Document frequency and idf per bucket seen in ``tf_long`` (one row per document and
    bucket), for a collection of ``num_docs`` documents."""
    m = F.lit(num_docs).cast("long")
    return (
        tf_long.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("doc_freq"))
        .select(
            "bucket",
            "doc_freq",
            m.alias("num_docs"),
            idf_weight(F.col("doc_freq"), m).alias("idf"),
        )
    )


def apply_idf(tf_long: DataFrame, idf: DataFrame, num_docs: int, num_features: int = NUM_FEATURES) -> DataFrame:
    """Adds ``weight = tf * idf``; a bucket the idf never saw weighs ``tf * ln(m + 1)``.

    The idf table has at most one row per bucket, so the feature width bounds it and it
    is broadcast when that bound is small.
    """
    unseen = math.log(num_docs + 1)
    joined = tf_long.join(small_side(idf.select("bucket", "idf"), num_features), "bucket", "left")
    return joined.withColumn("weight", F.col("tf") * F.coalesce(F.col("idf"), F.lit(unseen))).drop("idf")


def feature_slot_values(weights_long: DataFrame, num_docs: int, num_features: int = NUM_FEATURES) -> DataFrame:
    """For every bucket 0..width-1: the number of distinct values the slot takes over the
    documents, where a document lacking the bucket contributes 0."""
    spark = weights_long.sparkSession
    per_bucket = weights_long.groupBy("bucket").agg(
        F.countDistinct("weight").alias("_nz_values"),
        F.count(F.lit(1)).alias("_present"),
        F.max(F.when(F.col("weight") == 0, 1).otherwise(0)).alias("_has_zero"),
    )
    slots = spark.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    joined = slots.join(small_side(per_bucket, num_features), "bucket", "left")
    lacking = F.coalesce(F.col("_present"), F.lit(0)) < F.lit(num_docs)
    extra_zero = F.when(lacking & (F.coalesce(F.col("_has_zero"), F.lit(0)) == 0), 1).otherwise(0)
    n_values = (F.coalesce(F.col("_nz_values"), F.lit(0)) + extra_zero).cast("long")
    return joined.select("bucket", n_values.alias("n_values"))


def chi_square_scores(features: DataFrame, label: str = "label", vector: str = "features") -> DataFrame:
    """Pearson chi-square independence test of every vector slot against the label, each
    distinct slot value a category: ``bucket``, ``statistic``, ``dof``, ``p_value``."""
    res = ChiSquareTest.test(features, vector, label, flatten=True)
    return res.select(
        F.col("featureIndex").cast("int").alias("bucket"),
        F.col("statistic").cast("double").alias("statistic"),
        F.col("degreesOfFreedom").cast("int").alias("dof"),
        F.col("pValue").cast("double").alias("p_value"),
    )


def mark_best(scores: DataFrame, k: int, by: list[Column], flag: str = "selected") -> DataFrame:
    """Flags the ``k`` rows first in ``by`` order (a top-k, not a full sort)."""
    best = scores.orderBy(*by).limit(k).select("bucket", F.lit(True).alias(flag))
    return scores.join(small_side(best, k), "bucket", "left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )


def label_indices(counts: DataFrame) -> DataFrame:
    """``label_index`` 0 for the most frequent label, then by descending ``n``, equal counts
    by ascending label. One row per class, so the window is as small as the label set."""
    w = Window.orderBy(F.col("n").desc(), F.col("label").asc())
    return counts.withColumn("label_index", (F.row_number().over(w) - 1).cast("int"))


def bucket_sql(tokens_relation: str, num_features: int = NUM_FEATURES) -> str:
    """Reference SQL (DuckDB dialect) mapping each ``token`` of ``tokens_relation`` to its
    ``HashingTF`` bucket: MurmurHash3 x86_32 with seed 42 over the UTF-8 bytes, read as a
    signed integer, non-negative remainder by the width. Gives ``(token, bucket)``."""
    m32 = "4294967296"

    def rotl(x: str, r: int) -> str:
        return f"((({x}) << {r}) | (({x}) >> {32 - r})) % {m32}"

    def mix_k(k: str) -> str:
        k1 = f"(({k}) * 3432918353) % {m32}"
        return f"(({rotl(k1, 15)}) * 461845907) % {m32}"

    def byte(h: str, i: str) -> str:
        return f"substr({h}, 2 * ({i}) + 1, 2)"

    block = "lambda i: ('0x' || {b3} || {b2} || {b1} || {b0})::UBIGINT".format(
        b3=byte("h", "4*i+3"), b2=byte("h", "4*i+2"), b1=byte("h", "4*i+1"), b0=byte("h", "4*i")
    )
    fold = f"lambda acc, k: (({rotl('xor(acc, k)', 13)}) * 5 + 3864292196) % {m32}"
    tail = (
        "CASE len % 4 WHEN 0 THEN 0::UBIGINT "
        f"WHEN 1 THEN ('0x' || {byte('h', 'len - 1')})::UBIGINT "
        f"WHEN 2 THEN ('0x' || {byte('h', 'len - 1')} || {byte('h', 'len - 2')})::UBIGINT "
        f"ELSE ('0x' || {byte('h', 'len - 1')} || {byte('h', 'len - 2')} || {byte('h', 'len - 3')})::UBIGINT END"
    )
    p = tokens_relation
    return f"""
    {p}_hx AS (SELECT token, hex(encode(token)) AS h, octet_length(encode(token)) AS len FROM {p}),
    {p}_blocks AS (SELECT token, len, h, list_transform(list_transform(range(len // 4), {block}), lambda k: {mix_k('k')}) AS ks FROM {p}_hx),
    {p}_body AS (SELECT token, len, xor(list_reduce(ks, {fold}, 42::UBIGINT), {mix_k(f'({tail})')}) AS h1 FROM {p}_blocks),
    {p}_f1 AS (SELECT token, xor(h1, len::UBIGINT) AS h FROM {p}_body),
    {p}_f2 AS (SELECT token, ((xor(h, h >> 16)) * 2246822507) % {m32} AS h FROM {p}_f1),
    {p}_f3 AS (SELECT token, ((xor(h, h >> 13)) * 3266489909) % {m32} AS h FROM {p}_f2),
    {p}_f4 AS (SELECT token, xor(h, h >> 16) AS h FROM {p}_f3),
    {p}_signed AS (SELECT token, CASE WHEN h >= 2147483648 THEN h::BIGINT - 4294967296 ELSE h::BIGINT END AS s FROM {p}_f4),
    {p}_bucket AS (SELECT token, (((s % {num_features}) + {num_features}) % {num_features})::INTEGER AS bucket FROM {p}_signed)"""


def labeled_examples(df: DataFrame, vector: str = "features") -> DataFrame:
    """``_id``, ``label`` and the sparse vector as ``indices`` (ascending) and ``values``."""
    return df.select("_id", "label", vector_indices(vector).alias("indices"), vector_values(vector).alias("values"))
