"""Hashed term frequencies, idf, TF-IDF features, label indexing and slot statistics."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.operators import features as X
from revsift.operators.documents import distinct_documents, labelled_documents
from revsift.operators.joins import small_side
from revsift.operators.sampling import class_counts
from revsift.plans.models import text_stages
from revsift.functions.labels import label_sql
from revsift.functions.text import tokens_duckdb_sql
from revsift.sources.collections import read_named


def term_counts_sql(docs: str) -> str:
    """CTE text: long-form term counts ``{docs}_tf(_id, bucket, tf)`` of relation ``docs``."""
    return f"""
{docs}_tok AS (SELECT _id, unnest({tokens_duckdb_sql()}) AS token FROM {docs}),
{docs}_vocab AS (SELECT DISTINCT token FROM {docs}_tok),
{X.bucket_sql(f"{docs}_vocab")},
{docs}_tf AS (SELECT _id, bucket, count(*)::DOUBLE AS tf FROM {docs}_tok JOIN {docs}_vocab_bucket USING (token) GROUP BY _id, bucket)"""


def idf_sql(docs: str) -> str:
    """CTE text: ``{docs}_idf(bucket, doc_freq, num_docs, idf)`` over relation ``docs``."""
    return f"""
{docs}_m AS (SELECT count(*) AS m FROM {docs}),
{docs}_idf AS (SELECT bucket, count(*) AS doc_freq, (SELECT m FROM {docs}_m) AS num_docs,
  ln(((SELECT m FROM {docs}_m) + 1.0) / (count(*) + 1.0)) AS idf FROM {docs}_tf GROUP BY bucket)"""


# Reference SQL (DuckDB dialect) for the reports below, over views named after the collections.
POLAR_LABELLED_CTE = f"pl AS (SELECT * FROM (SELECT DISTINCT _id, words, {label_sql()} AS label FROM polar_reviews) WHERE label IS NOT NULL)"

BUCKET_COUNTS_SQL = f"WITH rd AS (SELECT DISTINCT _id, words FROM rated_reviews), {term_counts_sql('rd')} SELECT _id, bucket, tf FROM rd_tf"

DOCUMENT_FREQUENCY_SQL = (
    f"WITH pd AS (SELECT DISTINCT _id, words FROM polar_reviews), {term_counts_sql('pd')}, {idf_sql('pd')} "
    "SELECT bucket, doc_freq, num_docs, idf FROM pd_idf"
)

HOLDOUT_WEIGHTS_SQL = (
    f"WITH pd AS (SELECT DISTINCT _id, words FROM polar_reviews), hd AS (SELECT DISTINCT _id, words FROM holdout_reviews), "
    f"{term_counts_sql('pd')}, {idf_sql('pd')}, {term_counts_sql('hd')} "
    "SELECT _id, bucket, tf, tf * coalesce(idf, ln((SELECT m FROM pd_m) + 1.0)) AS weight "
    "FROM hd_tf LEFT JOIN pd_idf USING (bucket)"
)

LABELLED_WEIGHTS_CTE = f"""{POLAR_LABELLED_CTE}, {term_counts_sql('pl')}, {idf_sql('pl')},
weights AS (SELECT _id, label, bucket, tf, tf * idf AS weight FROM pl_tf JOIN pl_idf USING (bucket) JOIN pl USING (_id))"""

LABELLED_WEIGHTS_SQL = f"WITH {LABELLED_WEIGHTS_CTE} SELECT _id, label, bucket, tf, weight FROM weights"

SPARSE_EXAMPLES_SQL = f"""WITH {LABELLED_WEIGHTS_CTE}
SELECT pl._id, pl.label, coalesce(list(bucket ORDER BY bucket) FILTER (WHERE bucket IS NOT NULL), []) AS indices,
       coalesce(list(weight ORDER BY bucket) FILTER (WHERE bucket IS NOT NULL), []) AS "values"
FROM pl LEFT JOIN weights USING (_id) GROUP BY pl._id, pl.label"""

SLOT_VALUES_SQL = f"""WITH {LABELLED_WEIGHTS_CTE},
per AS (SELECT bucket, count(DISTINCT weight) AS nz, count(*) AS present, max(CASE WHEN weight = 0 THEN 1 ELSE 0 END) AS has_zero FROM weights GROUP BY bucket)
SELECT b.bucket::INTEGER AS bucket,
  (coalesce(nz, 0) + CASE WHEN coalesce(present, 0) < (SELECT m FROM pl_m) AND coalesce(has_zero, 0) = 0 THEN 1 ELSE 0 END)::BIGINT AS n_values,
  (coalesce(nz, 0) + CASE WHEN coalesce(present, 0) < (SELECT m FROM pl_m) AND coalesce(has_zero, 0) = 0 THEN 1 ELSE 0 END) <= 2 AS categorical
FROM range(10000) b(bucket) LEFT JOIN per ON per.bucket = b.bucket"""

RATED_LABELLED_CTE = f"rl AS (SELECT * FROM (SELECT DISTINCT _id, {label_sql()} AS label FROM rated_reviews) WHERE label IS NOT NULL)"

LABEL_INDEX_SQL = f"""WITH {RATED_LABELLED_CTE}
SELECT label, n, (row_number() OVER (ORDER BY n DESC, label) - 1)::INTEGER AS label_index
FROM (SELECT label, count(*) AS n FROM rl GROUP BY label)"""

DECODED_LABELS_SQL = f"""WITH {RATED_LABELLED_CTE},
ix AS ({LABEL_INDEX_SQL.replace("WITH " + RATED_LABELLED_CTE, "")})
SELECT _id, rl.label, label_index, ix.label AS decoded FROM rl JOIN ix USING (label)"""


def _docs(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return distinct_documents(read_named(spark, data_dir, name), "words")


def _labelled(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return labelled_documents(read_named(spark, data_dir, name), "words").select("_id", "words", "label")


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per bucket of each rated document (long form)."""
    return X.term_frequencies(_docs(spark, data_dir, "rated_reviews"), ["_id"])


def _idf_of(spark: SparkSession, data_dir: str, name: str) -> tuple[DataFrame, int]:
    """Idf over the documents of a collection, and their number (counted without the words)."""
    tf = X.term_frequencies(_docs(spark, data_dir, name), ["_id"])
    m = distinct_documents(read_named(spark, data_dir, name)).count()
    return X.fit_idf(tf, m), m


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and idf per bucket over all good/bad documents."""
    idf, _ = _idf_of(spark, data_dir, "polar_reviews")
    return idf


def apply_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout counts weighted by the idf of all good/bad documents."""
    idf, m = _idf_of(spark, data_dir, "polar_reviews")
    holdout = X.term_frequencies(_docs(spark, data_dir, "holdout_reviews"), ["_id"])
    return X.apply_idf(holdout, idf, m).select("_id", "bucket", "tf", "weight")


def featurized(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Long-form TF-IDF rows of the labelled good/bad documents, and their number."""
    docs = _labelled(spark, data_dir, "polar_reviews")
    tf = X.term_frequencies(docs, ["_id", "label"])
    m = labelled_documents(read_named(spark, data_dir, "polar_reviews")).count()
    idf = X.fit_idf(tf, m)
    return X.apply_idf(tf, idf, m).select("_id", "label", "bucket", "tf", "weight"), m


def featurize(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF feature rows of the labelled good/bad documents in long form (one row per
    document and non-zero bucket), the input every classifier uses."""
    return featurized(spark, data_dir)[0]


def feature_vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[int]]:
    """Labelled good/bad documents with their sparse TF-IDF vector ``features``, and the
    buckets that occur in them."""
    docs = _labelled(spark, data_dir, "polar_reviews")
    text = PipelineModel(text_stages())
    tf = text.transform(docs)
    idf = IDF(inputCol="tf", outputCol="features").fit(tf)
    return idf.transform(tf), [bucket for bucket, n in enumerate(idf.docFreq) if n]


def labeled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and sparse feature vector (indices ascending, weights) of each document."""
    return X.labeled_examples(feature_vectors(spark, data_dir)[0])


def index_features(spark: SparkSession, data_dir: str, max_categories: int = 2) -> DataFrame:
    """Which of the 10,000 slots take at most ``max_categories`` distinct values."""
    weights, m = featurized(spark, data_dir)
    slots = X.feature_slot_values(weights, m)
    return slots.withColumn("categorical", F.col("n_values") <= max_categories)


def chi_square_select(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Chi-square score of every used slot against the label; the k best are selected."""
    vec, used = feature_vectors(spark, data_dir)
    present = spark.createDataFrame([(bucket,) for bucket in used], "bucket int")
    scores = X.chi_square_scores(vec).join(small_side(present, X.NUM_FEATURES), "bucket")
    best = [F.col("p_value").asc(), F.col("statistic").desc(), F.col("bucket").asc()]
    return X.mark_best(scores, k, best).select("bucket", "statistic", "dof", "p_value", "selected")


def _rated_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_documents(read_named(spark, data_dir, "rated_reviews")).select("_id", "label")


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star ratings mapped to indices, most frequent first."""
    return X.label_indices(class_counts(_rated_labels(spark, data_dir))).select("label", "n", "label_index")


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rated document's label index and the label decoded from it (the identity).

    The index table has one row per class; like a label indexer, it is brought to the
    driver and applied as literal maps, so documents are neither joined nor shuffled.
    """
    docs = _rated_labels(spark, data_dir)
    table = X.label_indices(class_counts(docs)).collect()
    encode = F.create_map(*[x for r in table for x in (F.lit(r["label"]), F.lit(r["label_index"]))])
    decode = F.create_map(*[x for r in table for x in (F.lit(r["label_index"]), F.lit(r["label"]))])
    encoded = docs.withColumn("label_index", encode[F.col("label")])
    return encoded.select("_id", "label", "label_index", decode[F.col("label_index")].alias("decoded"))
