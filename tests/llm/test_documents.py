"""Exact copies, fingerprints, tokens, languages and source mixes of small tables."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from revsift.llm import byte_pairs, copies, language, mixing
from revsift.llm import prefix_hashes as P
from tests.llm.rows import documents, odd_texts, words


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _expected_copies(texts):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", "", text or ""), []).append((-len(text or ""), 7 * i))
    return {(i, min(g)[1], len(g), min(g)[1] == i, _sha(plain)) for plain, g in groups.items() for _, i in g}


@pytest.mark.parametrize("clash", [False, True])
def test_exact_copies(spark, monkeypatch, clash):
    """Also when every chunk gets the same hash, so that digests alone tell them apart."""
    if clash:
        monkeypatch.setattr(copies.F, "xxhash64", lambda *_: F.lit(1).cast("long"))
    rng = random.Random(1)
    long = " ".join(words(rng, 4000))
    texts = odd_texts() + [long, long.replace(" ", "\n\n"), long + "x", "x" + long, long[:9000] + "#" + long[9001:]]
    got = {tuple(r) for r in copies.exact_copies(spark, documents(spark, texts)).collect()}
    assert got == _expected_copies(texts)
    assert copies.exact_copies(spark, documents(spark, [])).collect() == []


def test_span_equality_and_common_extensions():
    rng = random.Random(2)
    for _ in range(50):
        a = "".join(rng.choices("ab\U0001f600", k=rng.randint(0, 3000)))
        cut = rng.randint(0, len(a))
        b = a[cut:] + "xyz"
        left, right = P.PrefixHashes(a), P.PrefixHashes(b)
        assert P.common_extension(left, cut, right, 0) == len(a) - cut
        assert P.spans_equal(left, cut, right, 0, len(a) - cut)
        assert P.edited_fingerprint(left, cut, right, 2) == P.fingerprint(P.PrefixHashes(a[:cut] + b[:2]))


def test_likeness_of_shifted_texts():
    rng = random.Random(5)
    near = lambda a, b: P.likeness(P.fingerprint(P.PrefixHashes(a)), P.fingerprint(P.PrefixHashes(b)))
    for count in (100, 400, 5000):
        for _ in range(10):
            text, other = (" ".join(words(rng, count)) for _ in range(2))
            assert near(text, text) == 1 and near(text, other) < 0.2
            assert near(text, "new " + text) > 0.7 and near(text, text[7:]) > 0.7
            assert near(text, text + other) > 0.3


def test_fingerprints_of_edited_texts(spark):
    texts = odd_texts() + [" ".join(words(random.Random(4), n)) for n in (30, 3000, 3000, 7)]
    got = P.fingerprint_report(documents(spark, texts)).orderBy("doc_id").collect()
    assert len(got) == len(texts)
    for i, row in enumerate(got):
        own, following = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        edited = own[: len(own) - len(own) // 4] + following[: len(own) // 4]
        assert (row["n_chars"], row["edited_sha256"]) == (len(own), _sha(edited))
        assert row["fingerprint"] == str(P.fingerprint(P.PrefixHashes(own)))
        assert row["edited_fingerprint"] == str(P.fingerprint(P.PrefixHashes(edited)))
        assert 0 <= row["near_next"] <= 1 and (len(own) < 100 or row["near_edited"] >= 0.69)
    assert got[3]["near_next"] == 1 and got[3]["fingerprint"] == got[4]["fingerprint"]
    assert len(P.fingerprint_report(documents(spark, ["alone"])).collect()) == 1
    assert P.fingerprint_report(documents(spark, [])).collect() == []


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_match_the_tokenizers_library(spark, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    rng = random.Random(6)
    texts = odd_texts() + ["it's  <|endoftext|>\n\n we'll ", "a b  c\x85d \x1c", "世界 123² ́"]
    texts += ["".join(chr(rng.randrange(1, 0x24F)) for _ in range(300)) for _ in range(20)]
    docs = documents(spark, texts)
    tokens = byte_pairs.encode_documents(spark, docs, vocabulary)
    decoded = {r["doc_id"]: r["text"] for r in byte_pairs.decode_documents(spark, tokens, vocabulary).collect()}
    report = {r["doc_id"]: r for r in byte_pairs.round_trip_report(spark, docs, vocabulary).collect()}
    for row in tokens.collect():
        text = texts[row["doc_id"] // 7] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert row["token_ids"] == ids and decoded[row["doc_id"]] == text
        digests = (len(ids), _sha(",".join(map(str, ids))), _sha(library.decode(ids, skip_special_tokens=False)))
        assert tuple(report[row["doc_id"]])[1:] == digests
    assert byte_pairs.encode_documents(spark, documents(spark, []), vocabulary).collect() == []


def test_language_of_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    found = language.language_report(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in found) >= 0.97 * len(found)


def test_language_of_odd_texts(spark):
    docs = documents(spark, odd_texts())
    assert {r["lang_pred"] for r in language.language_report(docs).collect()} == {"und"}
    named = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en").otherwise("fr"))
    rows = language.predict_language(named, language.train_network(named)).orderBy("doc_id").collect()
    assert [r["lang_pred"] == "und" for r in rows] == [True] * 3 + [False] * 7
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_source_mix_meets_its_targets(spark):
    rng = random.Random(8)
    sources = rng.choices(["a", "b", "é", None], weights=[60, 5, 20, 15], k=600)
    texts = [" ".join(words(rng, min(400, int(rng.paretovariate(1) * 5)))) for _ in sources]
    texts[:3], sources[:3] = [None, "", " \n"], ["empty", "empty", "a"]
    rows = {r["doc_id"]: r for r in mixing.mix_sources(spark, documents(spark, texts, sources)).collect()}
    assert len(rows) == len(texts)
    order = ["a", "b", "empty", "é", None]
    size = {s: sum(len((t or "").split()) for t, x in zip(texts, sources, strict=True) if x == s) for s in order}
    weight, target, budget = dict(zip(order, [3, 1, 2, 3, 1], strict=True)), {}, 1.5 * sum(size.values())
    open_ones = list(order)
    while open_ones:
        share = {s: (budget - sum(target.values())) * weight[s] / sum(weight[x] for x in open_ones) for s in open_ones}
        full = [s for s in open_ones if share[s] >= 2 * size[s]]
        target |= {s: 2 * size[s] for s in full} if full else share
        open_ones = [s for s in open_ones if s not in full] if full else []
    for source in order:
        own = [rows[7 * i] for i, s in enumerate(sources) if s == source]
        assert all(r["source_size"] == size[source] and r["target"] == pytest.approx(target[source]) for r in own)
        assert all(0 <= r["taken"] <= 2 * r["size"] for r in own)
        assert sum(r["taken"] for r in own) == pytest.approx(target[source], rel=0.02, abs=5)
    again = {r["doc_id"]: r for r in mixing.mix_sources(spark, documents(spark, texts, sources)).collect()}
    assert again == rows
    assert mixing.mix_sources(spark, documents(spark, [])).collect() == []
