"""Near-copy groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from revsift.llm import similar
from tests.llm.rows import documents, odd_texts, words


def _sets(texts):
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        yield {tuple(found[i : i + 5]) for i in range(len(found) - 4)} if len(found) >= 5 else set(filter(None, [tuple(found)]))


def _expected(ids, texts):
    sets = list(_sets(texts))
    group = dict(zip(ids, ids, strict=True))
    for (i, a), (j, b) in combinations(zip(ids, sets, strict=True), 2):
        if a and b and 100 * len(a & b) >= 80 * len(a | b):
            low, high = sorted((group[i], group[j]))
            group = {k: low if g == high else g for k, g in group.items()}
    return {(i, len(s), group[i]) for i, s in zip(ids, sets, strict=True)}


def _family(rng):
    """Chains of edits of the same text, copies in other letters, and a passage they share."""
    base, shared = words(rng, 80), words(rng, 30)
    texts = []
    for _ in range(12):
        base = list(base)
        base[rng.randrange(80)] = "edited"
        texts += [" ".join(base), " ".join(base).upper().replace("É", "é")]
    return texts + [" ".join(words(rng, rng.randint(3, 40)) + shared) for _ in range(20)]


@pytest.mark.parametrize("tile_rows", [similar.TILE_ROWS, 4])
def test_matches_all_pairs(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(similar, "TILE_ROWS", tile_rows)
    texts = odd_texts() + _family(random.Random(3))
    docs = documents(spark, texts)
    got = {tuple(r) for r in similar.similar_groups(spark, docs).collect()}
    assert got == _expected([7 * i for i in range(len(texts))], texts)


def test_empty_table(spark):
    assert similar.similar_groups(spark, documents(spark, [])).collect() == []


def test_bitmaps_bound_the_overlap():
    import numpy as np

    rng = np.random.default_rng(5)
    for n, m in [(5, 5), (100, 120), (3000, 2500)]:
        pool = rng.integers(0, 2**63, n + m, dtype=np.uint64)
        a, b = np.unique(pool[:n]), np.unique(pool[n // 4 : n // 4 + m])
        bound = similar.overlap_bound(similar._bitmap(len(a), similar.signature(a)), similar._bitmap(len(b), similar.signature(b)))
        assert len(np.intersect1d(a, b)) <= bound <= min(len(a), len(b))
