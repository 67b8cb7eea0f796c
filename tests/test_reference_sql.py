"""Each report against its reference SQL, on the mid-size test tables."""

from __future__ import annotations

import pytest

from revsift.jobs import collections as C
from revsift.jobs import features as F
from revsift.jobs import sampling as S
from revsift.jobs import vocabulary as V
from tests.compare import assert_same_rows

CASES = [
    (C.read_reviews, C.STORED_ROWS_SQL),
    (C.extract_words, C.WORD_LISTS_SQL),
    (C.parse_labels, C.PARSED_LABELS_SQL),
    (C.joined_comments, C.JOINED_COMMENTS_SQL),
    (C.tokenized, C.TOKENS_SQL),
    (C.exploded_words, C.WORD_POSITIONS_SQL),
    (C.label_parse_report, C.LABEL_OUTCOMES_SQL),
    (C.union_polar_holdout, C.STACKED_LABELS_SQL),
    (C.load_labelled_polar, C.CLEAN_POLAR_SQL),
    (C.upsert_crawls, C.LATEST_COPIES_SQL),
    (V.word_counts, V.WORD_COUNTS_SQL),
    (V.sorted_word_counts, V.RANKED_WORD_COUNTS_SQL),
    (V.top_words, V.TOP_WORDS_SQL),
    (V.top_words_by_class, V.TOP_TOKENS_BY_RATING_SQL),
    (V.top_words_by_sku, V.TOP_TOKENS_BY_PRODUCT_SQL),
    (V.bucket_collisions, V.SHARED_BUCKETS_SQL),
    (V.repeated_texts, V.REPEATED_SEQUENCES_SQL),
    (F.hashing_tf, F.BUCKET_COUNTS_SQL),
    (F.fit_idf, F.DOCUMENT_FREQUENCY_SQL),
    (F.apply_idf, F.HOLDOUT_WEIGHTS_SQL),
    (F.featurize, F.LABELLED_WEIGHTS_SQL),
    (F.labeled_examples, F.SPARSE_EXAMPLES_SQL),
    (F.index_features, F.SLOT_VALUES_SQL),
    (F.index_labels, F.LABEL_INDEX_SQL),
    (F.decode_labels, F.DECODED_LABELS_SQL),
    (S.train_test_split, S.SIDES_SQL),
    (S.split_class_counts, S.SIDE_CLASS_COUNTS_SQL),
    (S.split_leakage, S.LEAKAGE_SQL),
    (S.filter_by_label, S.FIVE_STAR_SQL),
    (S.class_counts, S.RATING_COUNTS_SQL),
    (S.cap_class, S.CAPPED_FIVES_SQL),
    (S.balance_classes, S.BALANCED_RATINGS_SQL),
    (S.sample_balance_classes, S.SAMPLED_RATINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    folder, duck = tables
    assert_same_rows(job(spark, folder), duck.sql(sql).fetchall())
