"""Each operator applied to its whole table, for a folder of tables in Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from revsift.llm import (
    byte_pairs,
    copies,
    credentials,
    language,
    mixing,
    neighbours,
    personal_data,
    phrases,
    prefix_hashes,
    similar,
    web_archives,
)
from revsift.workspace import run_dir

VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path() -> str:
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email addresses, IP addresses, card and phone numbers and more in every document."""
    return personal_data.personal_data_report(_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language.language_report(_documents(spark, data_dir))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document among those that share four fifths of their shingles."""
    return similar.similar_groups(spark, _documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is taken for a mix of sources in given proportions."""
    return mixing.mix_sources(spark, _documents(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives of all pages say once written and read back."""
    path = f"{run_dir(spark, 'web-archives')}/archives"
    web_archives.write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return web_archives.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "complete"
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays."""
    return copies.exact_copies(spark, _documents(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and an edited version, and how alike they are."""
    return prefix_hashes.fingerprint_report(_documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaked secrets in every document, and parts of credentials that belong together."""
    return credentials.secrets_report(spark, _documents(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return byte_pairs.round_trip_report(spark, _documents(spark, data_dir), vocabulary_path())


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return phrases.collocations(spark, _documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighbours of every hundredth embedding among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.nearest_neighbours(spark, vectors, vectors.where("vec_id % 100 = 0"))
