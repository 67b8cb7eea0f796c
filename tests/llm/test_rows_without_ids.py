"""Rows without an id and rows that repeat one, in every operator on documents."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from revsift.llm import byte_pairs, copies, credentials, language, mixing, personal_data, prefix_hashes, similar
from tests.llm.rows import documents, odd_texts, words


@pytest.fixture(scope="module")
def repeated(spark):
    """Each text under its own id, twice; then under an id that others have; then under none."""
    rng = random.Random(12)
    texts = odd_texts() + [" ".join(words(rng, n)) for n in (5, 40, 400)]
    docs = documents(spark, texts)
    shared = docs.withColumn("doc_id", F.lit(7).cast("long"))
    return docs.union(docs).union(shared).union(docs.withColumn("doc_id", F.lit(None).cast("long"))).cache()


OPERATORS = {
    "personal data": lambda spark, docs: personal_data.personal_data_report(docs),
    "language": lambda spark, docs: language.language_report(docs),
    "near copies": lambda spark, docs: similar.similar_groups(spark, docs),
    "source mix": lambda spark, docs: mixing.mix_sources(spark, docs),
    "exact copies": lambda spark, docs: copies.exact_copies(spark, docs),
    "fingerprints": lambda spark, docs: prefix_hashes.fingerprint_report(docs),
    "secrets": lambda spark, docs: credentials.secrets_report(spark, docs),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_is_returned(spark, repeated, name):
    ids = lambda df: sorted((r[0] is None, r[0] or 0) for r in df.select("doc_id").collect())
    assert ids(OPERATORS[name](spark, repeated)) == ids(repeated)
    nameless = repeated.where("doc_id is null")
    assert ids(OPERATORS[name](spark, nameless)) == ids(nameless)


def test_pipeline_stages(spark):
    """Copies go, the odd rows pass, and the columns stay."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    import corpus_pipeline

    rng = random.Random(13)
    plain = [" ".join(words(rng, 60)) for _ in range(12)]
    near = plain[0] + " one more"
    docs = documents(spark, [*plain, plain[1] + "  ", near, None, "123"]).withColumn("lang", F.lit("en"))
    nameless = documents(spark, [plain[2], " ".join(words(rng, 60))]).withColumn("lang", F.lit("en"))
    docs = docs.union(nameless.withColumn("doc_id", F.lit(None).cast("long")))
    folder = spark.conf.get("spark.checkpoint.dir")
    for (_, stage), rows in zip(corpus_pipeline.STAGES, [16, 14, 13], strict=False):
        docs = stage(spark, docs, folder).cache()
        assert docs.count() == rows
    mixed = corpus_pipeline.mixed_sources(spark, docs, folder)
    assert mixed.columns == docs.columns and mixed.where("doc_id is null").count() == 1
    tokens = corpus_pipeline.token_ids(spark, mixed, folder)
    assert tokens.count() == mixed.count() and tokens.where("size(token_ids) = 0").isEmpty()


def test_pipeline_judges_every_row_by_its_text(spark):
    """Rows stored twice, clean texts that share an id with dropped ones, and rows without an id."""
    import corpus_pipeline

    rng = random.Random(14)
    plain = [" ".join(words(rng, 60)) for _ in range(6)]
    near = plain[0] + " one more"
    docs = documents(spark, [*plain, near, "123"]).withColumn("lang", F.lit("en"))
    shared = docs.withColumn("doc_id", F.lit(7).cast("long"))
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    folder = spark.conf.get("spark.checkpoint.dir")
    rows = docs.union(docs).union(shared).union(nameless)
    for _, stage in corpus_pipeline.STAGES[:3]:
        rows = stage(spark, rows, folder).cache()
    texts = [r["text"] for r in rows.collect()]
    assert len(texts) == 6 and set(plain[1:]) < set(texts) and {plain[0], near} & set(texts)
    assert rows.columns == docs.columns


def test_pipeline_keeps_texts_when_no_language_is_known(spark):
    import corpus_pipeline

    docs = documents(spark, ["one two", "été", None, "123", ""])
    kept = corpus_pipeline.known_language(spark, docs, spark.conf.get("spark.checkpoint.dir"))
    assert sorted(r["text"] for r in kept.collect()) == ["one two", "été"]


def test_pipeline_stages_keep_all_columns(spark):
    """Also those with names that the stages might use themselves."""
    import corpus_pipeline

    rng = random.Random(15)
    docs = documents(spark, [" ".join(words(rng, n)) for n in (5, 60, 60, 200)], ["a", "a", "b", "b"]).withColumn("lang", F.lit("en"))
    names = ["copy", "times", "_row", "row_number", "times_taken", "rows", "number", "group", "a.b"]
    for name in names:
        docs = docs.withColumn(name, F.concat(F.lit(f"{name} of "), "doc_id"))
    folder = spark.conf.get("spark.checkpoint.dir")
    for rows in (docs, docs.union(docs), docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:4]:
            found = stage(spark, rows, folder)
            assert found.columns == docs.columns
            assert all(r[name] == f"{name} of {r['doc_id']}" for r in found.collect() for name in names)
            assert found.isEmpty() == rows.isEmpty()
    if "TOKENIZER_DIR" in os.environ:
        assert corpus_pipeline.token_ids(spark, docs.limit(0), folder).collect() == []
