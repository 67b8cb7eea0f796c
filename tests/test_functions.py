"""Label parsing, tokenizing, hashing and split keys on small rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from revsift.functions.keys import hash_unit, side_of
from revsift.functions.labels import label_outcome, parse_label
from revsift.functions.text import join_words, tokens
from revsift.operators.features import token_buckets

LABELS = [
    ("5", 5.0, "plain"),
    (" 5 ", 5.0, "plain"),
    ("5.0", 5.0, "plain"),
    ("\t1\n", 1.0, "plain"),
    ('{"$numberInt": "5"}', 5.0, "wrapped"),
    ('{ "$numberLong" : "4" }', 4.0, "wrapped"),
    ('{"$numberDouble": "5.0"}', 5.0, "wrapped"),
    ('{"$numberDecimal": "2"}', 2.0, "wrapped"),
    ('{"$numberDouble": "NaN"}', None, "not_finite"),
    ("NaN", None, "not_finite"),
    ("-Infinity", None, "not_finite"),
    ('{"$numberint": "5"}', None, "junk"),
    ('{"$numberInt": 5}', None, "junk"),
    ('{"$numberInt": "5", "x": "1"}', None, "junk"),
    ("", None, "empty"),
    ("   ", None, "empty"),
    (None, None, "null"),
    ("N/A", None, "junk"),
    ("{}", None, "junk"),
    ("good", None, "junk"),
    ("五星", None, "junk"),
    ("null", None, "junk"),
    ("5d", None, "junk"),
    ("0x10", None, "junk"),
]


def test_parse_label_and_outcome(spark):
    df = spark.createDataFrame([(raw,) for raw, _, _ in LABELS], "classify string")
    got = df.select("classify", parse_label("classify").alias("label"), label_outcome("classify").alias("o")).collect()
    by_raw = {r["classify"]: (r["label"], r["o"]) for r in got}
    for raw, label, outcome in LABELS:
        assert by_raw[raw] == (label, outcome), raw


def test_usable_labels_are_exactly_plain_and_wrapped(spark):
    df = spark.createDataFrame([(raw,) for raw, _, _ in LABELS], "classify string")
    rows = df.select(parse_label("classify").alias("l"), label_outcome("classify").alias("o")).collect()
    for r in rows:
        assert (r["l"] is not None) == (r["o"] in ("plain", "wrapped"))


def test_tokens_of_odd_word_lists(spark):
    cases = [
        ([""], []),
        ([" a"], ["a"]),
        (["A  b"], ["a", "b"]),
        (["a\tb\nc"], ["a", "b", "c"]),
        (["a\u000bb\u000cc\rd"], ["a", "b", "c", "d"]),
        (["Good,", "phone"], ["good,", "phone"]),
        (["好　评"], ["好　评"]),
        (["ＯＫ", "IPHONE"], ["ｏｋ", "iphone"]),
        (["a", None, "B"], ["a", "b"]),
        ([], []),
        (None, []),
    ]
    df = spark.createDataFrame([(i, w) for i, (w, _) in enumerate(cases)], "i int, words array<string>")
    got = {r["i"]: r["t"] for r in df.select("i", tokens("words").alias("t")).collect()}
    for i, (_, want) in enumerate(cases):
        assert got[i] == want, cases[i]


def test_tokenizing_is_idempotent_and_case_blind(spark):
    df = spark.createDataFrame([(["Hello  World\tÉTÉ", "x y"],)], "words array<string>")
    once = df.select(tokens("words").alias("words"))
    twice = once.select(tokens("words").alias("t")).first()["t"]
    upper = df.select(F.transform("words", F.upper).alias("words")).select(tokens("words").alias("t")).first()["t"]
    assert twice == once.first()["words"] == upper


def test_join_words(spark):
    df = spark.createDataFrame(
        [(1, ["a", "", "b"]), (2, ["a", None, "b"]), (3, None), (4, []), (5, [None])], "i int, words array<string>"
    )
    got = {r["i"]: r["c"] for r in df.select("i", join_words("words").alias("c")).collect()}
    assert got == {1: "a  b", 2: "a b", 3: "", 4: "", 5: ""}


def test_buckets_match_hashing_tf_values(spark):
    want = {"a": 6467, "é": 7903, "好": 2260, "good": 6168, "质量": 6722, "phone": 1626}
    df = spark.createDataFrame([(t,) for t in want], "token string")
    got = {r["token"]: r["bucket"] for r in token_buckets(df).collect()}
    assert got == want


def test_split_side_depends_only_on_id_and_seed(spark):
    df = spark.createDataFrame([(str(i),) for i in range(1, 11)], "_id string")
    units = df.select("_id", (hash_unit("_id", 42) % 10000).alias("u"), side_of("_id").alias("s"))
    got = {r["_id"]: (r["u"], r["s"]) for r in units.collect()}
    assert [got[str(i)][0] for i in range(1, 11)] == [7868, 4695, 3326, 6447, 8948, 8433, 5407, 9948, 5191, 5667]
    assert sorted(int(k) for k, v in got.items() if v[1] == "test") == [1, 5, 6, 8]
    again = df.repartition(7).select("_id", side_of("_id").alias("s")).collect()
    assert {r["_id"]: r["s"] for r in again} == {k: v[1] for k, v in got.items()}
