"""Phrases against counts of all word sequences in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from revsift.llm import phrases
from tests.llm.rows import COLUMNS, odd_texts, words


def _pieces(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower)]


def _expected(rows, longest, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in _pieces(text):
            total[lang or "und"] += len(piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(piece[i : i + size]) for i in range(len(piece) - size + 1))
    found = set()
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for phrase, a in candidates.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    longer[phrase[i : i + size]] = max(longer[phrase[i : i + size]], a)
        ranked = []
        for phrase, a in candidates.items():
            if 100 * longer[phrase] < 50 * a:
                score, k = min((10**6 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return found


def _rows(rng):
    """Few words, so that phrases recur; one of them and one pair are in most places."""
    vocabulary = ["the", "The", "the", "of the", "é", "\U0001f600", "x" * 300] + words(rng, 12)
    ends = ["", "", "", ".", ",", "\n", "\t", "; ", "\x0b"]
    made = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(ends) for _ in range(n))
    return [(rng.choice(["en", "en", "de", None]), made(rng.randint(0, 60))) for _ in range(150)]


@pytest.mark.parametrize("longest,budget,top", [(3, phrases.BUDGET, 2000), (3, 40, 25), (2, 40, 2000), (5, 100, 2000)])
def test_matches_all_sequences(spark, longest, budget, top):
    rows = _rows(random.Random(31)) + [("en", text) for text in odd_texts()]
    docs = spark.createDataFrame([(i, text, lang, "s", 1, "k", 2, "x") for i, (lang, text) in enumerate(rows)], COLUMNS)
    got = [tuple(r) for r in phrases.collocations(spark, docs, longest, least=10, top=top, budget=budget).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(rows, longest, 10, top)


def test_tables_without_phrases(spark):
    single = [(i, text, "en", "s", 1, "k", 2, "x") for i, text in enumerate(["one", None, "a. b", ""])]
    for rows in ([], single):
        assert phrases.collocations(spark, spark.createDataFrame(rows, COLUMNS)).collect() == []


def test_long_texts_are_worked_through_in_blocks(monkeypatch):
    """Suffixes reach over the border between blocks, also where one word fills several."""
    rng = random.Random(32)
    texts = [" ".join(words(rng, 400)), None, "", "a" * 700 + " b c", "one. two three", "last"]
    batch = pa.record_batch([pa.array([None, "en", "en", "de", "en", "en"]), pa.array(texts)], names=["lang", "text"])
    whole = np.concatenate(list(phrases._suffixes(iter([batch]), 5, 3)), axis=1)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 50)
    parts = list(phrases._suffixes(iter([batch]), 5, 3))
    assert len(parts) > 20 and np.array_equal(np.concatenate(parts, axis=1), whole)
    assert whole.shape[1] == sum(max(0, len(piece) - 1) for text in texts for piece in _pieces(text))
