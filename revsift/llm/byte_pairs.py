"""Byte-pair encoding of texts into token ids, and back.

A vocabulary file of the ``tokenizers`` library (byte-level BPE) supplies tokens and merges.
Each word's symbols form a doubly linked list; a priority queue yields the pair with the
lowest merge rank, leftmost first. A merge unlinks one symbol and queues the new neighbour
pairs; entries that no longer match the list are skipped.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.llm.shingles import slices

# How byte-level tokenizers cut texts into words. Words of letters, the most frequent, are
# tried first; no other alternative starts like them.
WORDS = (
    r" ?\p{L}++| ?\p{N}++|'(?:[stmd]|re|ve|ll)| ?[^\p{White_Space}\p{L}\p{N}]++"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Encoded words that a Python worker remembers before it starts afresh.
REMEMBERED = 1 << 17


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: printable bytes for
    themselves, the others for the characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    shifted = iter(range(256, 512))
    return [chr(b if b in printable else next(shifted)) for b in range(256)]


class _EncodedWords(dict):
    """Token ids by word; a missing word is encoded and remembered."""

    def __init__(self, encode: Callable[[str], tuple[int, ...]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self[word] = self.encode(word)
        return ids


class BytePairs:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, definition: str):
        stored = json.loads(definition)
        vocabulary = stored["model"]["vocab"]
        letters = byte_letters()
        byte_of = {letter: b for b, letter in enumerate(letters)}
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.pieces = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, i in vocabulary.items():
            self.pieces[i] = bytes(byte_of[c] for c in token) if token not in self.special else token.encode()
        for token, i in self.special.items():
            self.pieces[i] = token.encode()
        self.first = [vocabulary[letter] for letter in letters]
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, merge in enumerate(stored["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.ranks.setdefault(vocabulary[left] << 32 | vocabulary[right], rank)
            self.merged.append(vocabulary[left + right])
        self.names = [str(i) for i in range(len(self.pieces))]
        self._prepare()

    def _prepare(self) -> None:
        self.words = regex.compile(WORDS)
        longest_first = sorted(self.special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None
        self.known = _EncodedWords(self.encode_word)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("words", "cut", "known")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def encode_word(self, word: str) -> tuple[int, ...]:
        first, rank_of, merged = self.first, self.ranks.get, self.merged
        ids = [first[b] for b in word.encode()]
        n = len(ids)
        queue = [
            rank << 40 | i
            for i, (a, b) in enumerate(pairwise(ids))
            if (rank := rank_of(a << 32 | b)) is not None
        ]
        heapq.heapify(queue)
        # Symbol n is a sentinel; a symbol that was merged into its left neighbour is -1.
        ids.append(-1)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        while queue:
            entry = heapq.heappop(queue)
            i, rank = entry & 0xFFFFFFFFFF, entry >> 40
            j = after[i]
            if ids[i] < 0 or ids[j] < 0 or rank_of(ids[i] << 32 | ids[j]) != rank:
                continue
            ids[i], ids[j] = merged[rank], -1
            k = after[i] = after[j]
            before[k] = i
            if k < n and (rank := rank_of(ids[i] << 32 | ids[k])) is not None:
                heapq.heappush(queue, rank << 40 | i)
            k = before[i]
            if k >= 0 and (rank := rank_of(ids[k] << 32 | ids[i])) is not None:
                heapq.heappush(queue, rank << 40 | k)
        return tuple([i for i in ids if i >= 0])

    def _encode_plain(self, text: str) -> list[int]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        return list(chain.from_iterable(map(self.known.__getitem__, self.words.findall(text))))

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; special tokens written out in it become their own ids."""
        if self.cut is None or not self.cut.search(text):
            return self._encode_plain(text)
        ids: list[int] = []
        for part in self.cut.split(text):
            ids.extend([self.special[part]] if part in self.special else self._encode_plain(part))
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


def _shared(spark: SparkSession, vocabulary: str):
    """The tokenizer as a broadcast: its size is that of the vocabulary file, and a Python
    worker keeps it, with the words it has encoded, from task to task."""
    with open(vocabulary, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(BytePairs(file.read()))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def encode_documents(spark: SparkSession, docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row of ``docs``.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file that the driver can open. Only
    ``doc_id`` and ``text`` are read; null and empty texts have no tokens; repeated rows are
    encoded each.
    """
    tokenizer = _shared(spark, vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = pa.array((tokenizer.value.encode(t.as_py()) for t in batch.column("text")), pa.list_(pa.int32()))
            yield pa.record_batch([batch.column("doc_id"), ids], names=["doc_id", "token_ids"])

    return _texts(docs).mapInArrow(encoded, f"doc_id {dict(docs.dtypes)['doc_id']}, token_ids array<int>")


def decode_documents(spark: SparkSession, tokens: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``text`` for rows of ``doc_id`` and ``token_ids`` (null: empty)."""
    tokenizer = _shared(spark, vocabulary)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((tokenizer.value.decode(ids.as_py() or []) for ids in batch.column("token_ids")), pa.string())
            yield pa.record_batch([batch.column("doc_id"), texts], names=["doc_id", "text"])

    return tokens.select("doc_id", "token_ids").mapInArrow(
        decoded, f"doc_id {dict(tokens.dtypes)['doc_id']}, text string"
    )


def round_trip_report(spark: SparkSession, docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every text: ``doc_id``, ``n_tokens``, and SHA-256 digests of the
    ids (decimal, joined by commas) and of the decoded text."""
    tokenizer = _shared(spark, vocabulary)

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = tokenizer.value
        for batch in slices(batches):
            counts, ids_digests, text_digests = [], [], []
            for text in batch.column("text"):
                ids = pairs.encode(text.as_py())
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(",".join(map(pairs.names.__getitem__, ids)).encode()).hexdigest())
                text_digests.append(hashlib.sha256(pairs.decode(ids).encode()).hexdigest())
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return _texts(docs).mapInArrow(
        reported,
        f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
