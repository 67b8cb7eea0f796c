"""Phrases whose words stand together more often than they would by chance.

Counts come from suffix trees that never exist as a whole. Every word starts a suffix, cut off
after as many words as a phrase may have:

1. Words are counted by language. Each gets a 64-bit symbol; should two words share one, all
   get new symbols.
2. First words are dealt to groups that fit a memory budget. A first word with more suffixes
   than the budget is extended by the words that follow it, and so on, so that no group
   depends on a single frequent word.
3. Every task turns its texts into sorted, counted suffixes by group. One task for each group
   merges them into the subtree below its first words. The total of the leaves below a node is
   how often the phrase on the way to it occurs.
4. A phrase is scored by its weakest cut: how much more often it occurs than its two parts
   would let expect. Phrases that mostly occur within a longer one go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revsift.llm.shingles import mix, slices, text_bytes
from revsift.llm.staging import Staging
from revsift.operators.joins import small_side
from revsift.operators.ranking import top_k_per_group

LONGEST = 3
LEAST = 10
TOP = 2000
COVERED_PERCENT = 50
NO_LANGUAGE = "und"
# Suffixes that one group of first words holds, roughly.
BUDGET = 1 << 20
BLOCK_BYTES = 1 << 22

_BETWEEN_WORDS = b" \t"
_BETWEEN_PIECES = b".,;:!?\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def _marked(characters: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(characters)] = True
    return out


_ENDS_PIECE = _marked(_BETWEEN_PIECES)
_ENDS_WORD = _ENDS_PIECE | _marked(_BETWEEN_WORDS)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


class Words(NamedTuple):
    """Consecutive words: their symbols, the piece of text each is in, and their bytes."""

    symbols: np.ndarray
    pieces: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray


def _blocks(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``BLOCK_BYTES`` that end where a word ends."""
    low = 0
    while low < len(data):
        high = min(low + BLOCK_BYTES, len(data))
        while high < len(data):
            ends = np.flatnonzero(_ENDS_WORD[data[high : high + BLOCK_BYTES]])
            high += int(ends[0]) + 1 if len(ends) else BLOCK_BYTES
            if len(ends):
                break
        yield low, min(high, len(data))
        low = high


def _symbols(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A hash of every word: byte codes times powers of a base, summed and shifted to zero."""
    up, down = np.full(len(data) + 1, _BASE, np.uint64), np.full(len(data) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * np.multiply.accumulate(up)[:-1], out=sums[1:])
    return (sums[ends] - sums[starts]) * np.multiply.accumulate(down)[starts]


def words_of(batch: pa.RecordBatch, seed: int) -> Iterator[Words]:
    """All words of a batch (``lang``, ``text``) in blocks. Words of different languages have
    different symbols."""
    closed = pc.binary_join_element_wise(pc.fill_null(batch.column("text"), ""), "\n", "")
    data, offsets = text_bytes(closed)
    codes = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64)
    salts = [int.from_bytes(hashlib.blake2b(f"{seed}:{lang}".encode(), digest_size=8).digest()) for lang in batch.column("lang").to_pylist()]
    salts = np.array(salts, dtype=np.uint64)
    done = 0
    for low, high in _blocks(data):
        part = _LOWER[data[low:high]]
        edges = np.diff(np.concatenate([[True], _ENDS_WORD[part], [True]]).astype(np.int8))
        starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
        pieces = np.cumsum(_ENDS_PIECE[part], dtype=np.int64) + done
        done = int(pieces[-1])
        texts = np.searchsorted(offsets, starts + low, "right") - 1
        yield Words(mix(_symbols(part, starts, ends, codes) + salts[texts]), pieces[starts], part, starts, ends, texts)


def _spelled(words: Words, chosen: np.ndarray) -> pa.Array:
    """The bytes of some words as strings."""
    starts, sizes = words.starts[chosen], (words.ends - words.starts)[chosen]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.LargeStringArray.from_buffers(len(chosen), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[at])).cast(pa.string())


def _counted(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        for words in words_of(batch, seed):
            symbols, first, n = np.unique(words.symbols, return_index=True, return_counts=True)
            yield pa.record_batch(
                [pa.array(symbols.view(np.int64)), batch.column("lang").take(pa.array(words.texts[first])), _spelled(words, first), pa.array(n)],
                names=["symbol", "lang", "word", "n"],
            )


def vocabulary(texts: DataFrame, staging: Staging) -> tuple[DataFrame, int]:
    """(symbol, lang, word, n) of all words, and the seed that gives each its own symbol."""
    for seed in count():
        found = texts.mapInArrow(lambda batches: _counted(batches, seed), "symbol long, lang string, word string, n long")
        words = staging.keep(found.groupBy("symbol", "lang", "word").agg(F.sum("n").alias("n")), f"vocabulary-{seed}")
        shared = words.groupBy("symbol").agg(F.count(F.lit(1)).alias("words")).where("words > 1 or symbol = 0")
        if shared.isEmpty():
            return words, seed


def _suffixes(batches: Iterator[pa.RecordBatch], seed: int, longest: int) -> Iterator[np.ndarray]:
    """The next ``longest`` symbols from every word on, one row each; 0 stands after the end
    of a piece. Suffixes of one word are left out."""
    for batch in slices(batches):
        symbols, pieces = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        blocks = words_of(batch, seed)
        block = next(blocks, None)
        while block is not None:
            symbols, pieces = np.concatenate([symbols, block.symbols]), np.concatenate([pieces, block.pieces])
            block = next(blocks, None)
            # The last words of a block may go on in the next one.
            whole = len(symbols) if block is None else max(0, len(symbols) - longest + 1)
            rows = np.zeros((longest, whole), dtype=np.uint64)
            for k in range(longest):
                size = max(0, min(whole, len(symbols) - k))
                rows[k, :size] = np.where(pieces[k : k + size] == pieces[:size], symbols[k : k + size], 0)
            yield rows[:, rows[1] != 0]
            symbols, pieces = symbols[whole:], pieces[whole:]


def _extended(keys: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return mix(keys * _MULTIPLIER + symbols)


def _among(keys: np.ndarray, hot: np.ndarray) -> np.ndarray:
    if not len(hot):
        return np.zeros(len(keys), dtype=bool)
    return hot[np.minimum(np.searchsorted(hot, keys), len(hot) - 1)] == keys


def _prefix_keys(rows: np.ndarray, hot: np.ndarray) -> np.ndarray:
    """What a suffix is dealt out by: its first word, and the next ones while these are hot."""
    keys, open_ones = rows[0].copy(), np.ones(rows.shape[1], dtype=bool)
    for symbols in rows[1:]:
        open_ones &= _among(keys, hot)
        keys[open_ones] = _extended(keys[open_ones], symbols[open_ones])
    return keys


def _extensions(batches: Iterator[pa.RecordBatch], seed: int, length: int, hot: Broadcast) -> Iterator[pa.RecordBatch]:
    """How often hot prefixes are followed by each word, for prefixes of ``length`` words."""
    for rows in _suffixes(batches, seed, length + 1):
        keys = rows[0]
        for k in range(1, length + 1):
            inside = _among(keys, hot.value) & (rows[k] != 0)
            rows = rows[:, inside]
            keys = _extended(keys[inside], rows[k])
        keys, n = np.unique(keys, return_counts=True)
        yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])


def hot_prefixes(texts: DataFrame, words: DataFrame, seed: int, longest: int, budget: int) -> np.ndarray:
    """Keys of the prefixes, shorter than a phrase, that start more than ``budget`` suffixes.
    There are at most as many of each length as the number of words divided by the budget."""
    keys = lambda rows: np.sort(np.array([r[0] for r in rows.collect()], dtype=np.int64).view(np.uint64))
    found = hot = keys(words.where(F.col("n") > budget).select("symbol"))
    for length in range(1, longest - 1):
        if not len(found):
            break
        known = texts.sparkSession.sparkContext.broadcast(hot)
        counts = texts.mapInArrow(lambda batches, n=length, k=known: _extensions(batches, seed, n, k), "key long, n long")
        found = keys(counts.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") > budget).select("key"))
        hot = np.sort(np.concatenate([hot, found]))
    return hot


def _merged(rows: np.ndarray, n: np.ndarray, first: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct columns of ``rows`` with their summed counts; ``first`` sorts before all."""
    order = np.lexsort([*rows[::-1], *([first] if first is not None else [])])
    rows, n = rows[:, order], n[order]
    new = np.ones(len(n), dtype=bool)
    new[1:] = (rows[:, 1:] != rows[:, :-1]).any(axis=0)
    at = np.flatnonzero(new)
    return rows[:, at], np.add.reduceat(n, at) if len(at) else n, order[at]


def _dealt(batches: Iterator[pa.RecordBatch], seed: int, longest: int, hot: Broadcast, groups: int) -> Iterator[pa.RecordBatch]:
    """One row for each block of text and group: its sorted suffixes and their counts."""
    for rows in _suffixes(batches, seed, longest):
        if not rows.shape[1]:
            continue
        group = (_prefix_keys(rows, hot.value) % np.uint64(groups)).astype(np.int32)
        rows, n, order = _merged(rows, np.ones(rows.shape[1], dtype=np.int64), group)
        group = group[order]
        cuts = np.flatnonzero(np.diff(group, prepend=-1))
        ends = [*cuts[1:], len(group)]
        yield pa.record_batch(
            [
                pa.array(group[cuts], pa.int32()),
                pa.array([rows[:, a:b].tobytes() for a, b in zip(cuts, ends, strict=True)], pa.binary()),
                pa.array([n[a:b].astype(np.uint32).tobytes() for a, b in zip(cuts, ends, strict=True)], pa.binary()),
            ],
            names=["group", "suffixes", "counts"],
        )


def _subtree(table: pa.Table, longest: int, least: int, hot: Broadcast) -> pa.Table:
    """Phrases below the first words of one group, counted by the leaves of its subtree. What
    follows a hot prefix is in several groups; its own count is returned in parts."""
    parts = [np.frombuffer(s.as_buffer(), np.uint64).reshape(longest, -1) for s in table.column("suffixes")]
    counts = [np.frombuffer(c.as_buffer(), np.uint32) for c in table.column("counts")]
    rows, n, _ = _merged(np.concatenate(parts, axis=1), np.concatenate(counts).astype(np.int64))
    found = []
    keys = rows[0]
    for length in range(2, longest + 1):
        keys = _extended(keys, rows[length - 1])
        new = np.ones(len(n), dtype=bool)
        new[1:] = (rows[:length, 1:] != rows[:length, :-1]).any(axis=0)
        at = np.flatnonzero(new)
        total = np.add.reduceat(n, at)
        kept = (rows[length - 1, at] != 0) & ((total >= least) | _among(keys[at], hot.value))
        phrases = rows[:length, at[kept]].T.copy().view(np.int64)
        offsets = np.arange(0, phrases.size + 1, length, dtype=np.int32)
        found.append(pa.table({"phrase": pa.ListArray.from_arrays(offsets, phrases.reshape(-1)), "a": total[kept]}))
    return pa.concat_tables(found)


def phrase_counts(texts: DataFrame, words: DataFrame, seed: int, longest: int, least: int, budget: int) -> DataFrame:
    """(phrase, a): all sequences of 2 to ``longest`` symbols within a piece of text that occur at
    least ``least`` times, and how often."""
    context = texts.sparkSession.sparkContext
    hot = context.broadcast(hot_prefixes(texts, words, seed, longest, budget))
    total = words.agg(F.sum("n")).first()[0] or 0
    groups = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), 2 * total // budget)
    dealt = texts.mapInArrow(
        lambda batches: _dealt(batches, seed, longest, hot, groups), "group int, suffixes binary, counts binary"
    )
    found = dealt.groupBy("group").applyInArrow(lambda table: _subtree(table, longest, least, hot), "phrase array<bigint>, a long")
    return found.groupBy("phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def _scored(phrases: DataFrame, words: DataFrame, longest: int) -> DataFrame:
    """Adds ``lang`` and the lowest-scoring cut: counts ``l`` and ``r`` of its parts, ``score``."""
    single = words.select(F.array("symbol").alias("part"), F.col("n").alias("times"), "lang")
    parts = single.unionByName(phrases.select(F.col("phrase").alias("part"), F.col("a").alias("times")), allowMissingColumns=True)
    cuts = phrases.select("phrase", "a", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k")).select(
        "*", F.slice("phrase", F.lit(1), F.col("k")).alias("left"), F.slice("phrase", F.col("k") + 1, F.lit(longest)).alias("right")
    )
    left = parts.select(F.col("part").alias("left"), F.col("times").alias("l"), "lang")
    right = parts.select(F.col("part").alias("right"), F.col("times").alias("r"))
    exact = lambda column: F.col(column).cast("decimal(19,0)")
    times = F.lit(1_000_000).cast("decimal(7,0)") * exact("a") * exact("a")
    rows = cuts.join(left, "left").join(right, "right").withColumn("above", times).withColumn("below", exact("l") * exact("r"))
    cut = F.struct(F.expr("above div below").alias("score"), "k", "l", "r")
    return rows.groupBy("phrase", "a").agg(F.max("lang").alias("lang"), F.min(cut).alias("cut")).select("lang", "phrase", "a", "cut.*").drop("k")


def collocations(
    spark: SparkSession,
    docs: DataFrame,
    longest: int = LONGEST,
    least: int = LEAST,
    top: int = TOP,
    covered_percent: int = COVERED_PERCENT,
    budget: int = BUDGET,
) -> DataFrame:
    """The ``top`` phrases of every language: ``lang``, ``rank``, ``phrase``, ``a`` (how often it
    occurs), ``l`` and ``r`` (how often the parts of its weakest cut do), ``n`` (all words of
    the language) and ``score`` (millionths of a * a / (l * r), rounded down).

    ``docs`` has ``lang`` and ``text``; other columns are ignored. A-Z count as lower case.
    Spaces and tabs separate words, line breaks and ``.,;:!?`` separate pieces of text, and
    phrases of 2 to ``longest`` words lie within one piece. Phrases that occur fewer than
    ``least`` times are left out, and so are those of which at least ``covered_percent`` lie
    within one longer phrase. Equal scores are in order of ``a``, then of the phrase. One task
    holds some ``budget`` suffixes. A null
    language is ``und``, a null text is empty, and repeated rows count each. An empty table has
    no phrases.
    """
    staging = Staging(spark, "phrases")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE))
    texts = docs.select(lang.alias("lang"), F.col("text").cast("string").alias("text"))
    words, seed = vocabulary(texts, staging)
    phrases = staging.keep(phrase_counts(texts, words, seed, longest, least, budget), "phrases")
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.size("phrase") - 1),
            lambda size: F.transform(F.sequence(F.lit(1), F.size("phrase") - size + 1), lambda at: F.slice("phrase", at, size)),
        )
    )
    within = phrases.where(F.size("phrase") > 2).select(F.explode(inner).alias("phrase"), "a")
    within = within.groupBy("phrase").agg(F.max("a").alias("longer"))
    alone = F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))
    scored = _scored(phrases, words.where(F.col("n") >= least), longest).join(within, "phrase", "left").where(alone)
    place = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))
    best = staging.keep(scored.drop("longer").withColumn("place", place).where(F.col("place") <= top).drop("place"), "best")
    spelled = (
        best.select("phrase", F.posexplode("phrase").alias("at", "symbol")).join(words.select("symbol", "word"), "symbol")
        .groupBy("phrase").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
        .select("phrase", F.array_join("words.word", " ").alias("text"))
    )
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    named = best.join(spelled, "phrase").drop("phrase").withColumnRenamed("text", "phrase")
    ranked = top_k_per_group(named, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return ranked.join(small_side(totals, totals.count()), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
