"""Predict the language of documents with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of UTF-8 bytes; the strongest
response of each filter in a window feeds a softmax over the languages. The network is
trained in numpy on a bounded sample of labelled windows and applied to every window of
every text; a document gets the average over its windows, weighted by their length.

A filter's response is a sum of one learned number for each byte and offset. For scoring,
the numbers of two neighbouring offsets are added up beforehand into one table by byte
pair, so a filter of width four takes two table look-ups at each position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsift.llm.shingles import slices, text_bytes
from revsift.operators.joins import small_side
from revsift.operators.ranking import top_k_per_group

WINDOW = 256
WIDTHS = (2, 4, 6)
FILTERS = 16
# Labelled documents for each language that the training sample holds at most; one window
# of each is used.
SAMPLE = 2000
UNKNOWN = "und"
_BLOCK_WINDOWS = 256
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class ByteNetwork:
    """Filters by width, offset and byte; then one weight for each filter and language."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, dtype=np.float32)
        self.weights = rng.normal(0, 0.1, (len(self.bias), len(languages))).astype(np.float32)
        self.offsets = np.zeros(len(languages), dtype=np.float32)
        self.pairs: list[np.ndarray] | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"pairs": None}

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled + self.bias, 0) @ self.weights + self.offsets
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Probability of every language for rows of ``WINDOW`` bytes."""
        if self.pairs is None:
            self.pairs = [
                (table[k][:, None] + table[k + 1][None, :]).reshape(65536, FILTERS)
                for table in self.filters
                for k in range(0, len(table), 2)
            ]
        pairs = (windows[:, :-1].astype(np.intp) << 8) | windows[:, 1:]
        pooled, tables = [], iter(self.pairs)
        for width in WIDTHS:
            places = WINDOW - width + 1
            total = next(tables).take(pairs[:, :places], axis=0)
            for k in range(2, width, 2):
                total += next(tables).take(pairs[:, k : k + places], axis=0)
            pooled.append(total.max(axis=1))
        return self._softmax(np.concatenate(pooled, axis=1))

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 12, seed: int = 11) -> None:
        """Adam on the cross-entropy; half of the windows are cut short at random each time,
        so that short texts are learned as well."""
        rng = np.random.default_rng(seed)
        values = [*self.filters, self.bias, self.weights, self.offsets]
        first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        step = 0
        for epoch in range(epochs):
            rate = 0.01 * (1 - epoch / epochs)
            order = rng.permutation(len(windows))
            for at in range(0, len(order), 64):
                chosen = order[at : at + 64]
                ends = np.where(rng.random(len(chosen)) < 0.5, rng.integers(6, WINDOW, len(chosen)), WINDOW)
                batch = np.where(np.arange(WINDOW) < ends[:, None], windows[chosen], 0)
                step += 1
                for k, slope in enumerate(self._slopes(batch, labels[chosen])):
                    first[k] += 0.1 * (slope - first[k])
                    second[k] += 0.001 * (slope * slope - second[k])
                    scale = np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8
                    values[k] -= rate * first[k] / (1 - 0.9**step) / scale
        self.pairs = None

    def _slopes(self, batch: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        pooled, places = [], []
        for table in self.filters:
            count = WINDOW - len(table) + 1
            total = sum(table[k].take(batch[:, k : k + count], axis=0) for k in range(len(table)))
            places.append(total.argmax(axis=1))
            pooled.append(np.take_along_axis(total, places[-1][:, None], axis=1)[:, 0])
        joined = np.concatenate(pooled, axis=1)
        active = np.maximum(joined + self.bias, 0)
        error = self._softmax(joined)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.weights.T) * (active > 0)
        slopes = []
        for i, table in enumerate(self.filters):
            slope = np.zeros_like(table)
            own = back[:, i * FILTERS : (i + 1) * FILTERS]
            rows, filters = np.arange(len(labels))[:, None], np.arange(FILTERS)[None, :]
            for k in range(len(table)):
                np.add.at(slope[k], (batch[rows, places[i] + k], filters), own)
            slopes.append(slope)
        return [*slopes, back.sum(axis=0), active.T @ error, error.sum(axis=0)]


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For texts laid end to end: the document, start and length in bytes of each window."""
    counts = -(-np.diff(offsets) // WINDOW)
    document = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[:-1][document] + number * WINDOW
    return document, starts, np.minimum(offsets[1:][document] - starts, WINDOW)


def window_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Windows as rows, in lower case and filled up with zeros."""
    places = np.arange(WINDOW)
    rows = data[np.minimum(starts[:, None] + places, len(data) - 1)]
    return np.where(places < lengths[:, None], _LOWER[rows], 0)


def has_letter(text: Column) -> Column:
    return F.rlike(text, F.lit(r"\p{L}"))


def train_network(labelled: DataFrame, sample: int = SAMPLE) -> ByteNetwork | None:
    """Train on rows of (doc_id, text, lang), or return None when there are none.

    From each language, at most ``sample`` documents chosen by a hash of their ids give one
    window each, from a place in the text that the hash decides as well.
    """
    text = F.col("text").cast("string")
    spread = F.xxhash64("doc_id")
    place = F.pmod(spread, F.greatest(F.length(text) - WINDOW // 2, F.lit(1))).cast("int") + 1
    rows = labelled.where(F.col("lang").isNotNull() & has_letter(text))
    rows = rows.select(F.col("lang").cast("string").alias("lang"), spread.alias("spread"), F.substring(text, place, F.lit(WINDOW)).alias("text"))
    # Of a language with many documents, only those with low hashes are worth shuffling.
    counts = labelled.groupBy(F.col("lang").cast("string").alias("lang")).agg(F.count(F.lit(1)).alias("documents"))
    low = F.pmod(F.col("spread"), F.lit(1 << 30)) * F.col("documents") < 4 * sample * (1 << 30)
    order = F.pmod(F.col("spread"), F.lit(1 << 30))
    rows = rows.join(small_side(counts, counts.count()), "lang").where(low)
    chosen = top_k_per_group(rows, ["lang"], [order, F.col("spread"), F.col("text")], sample).orderBy("lang", "rank").toPandas()
    if chosen.empty:
        return None
    languages = sorted(chosen["lang"].unique())
    data, offsets = text_bytes(pa.array(chosen["text"], pa.string()))
    windows = window_bytes(data, offsets[:-1], np.minimum(np.diff(offsets), WINDOW))
    network = ByteNetwork(languages)
    network.train(windows, np.searchsorted(languages, chosen["lang"].to_numpy(dtype=str)))
    return network


def predict_language(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row of ``docs``.

    Only ``doc_id`` and ``text`` are read. A null text and a text without a letter are
    ``und`` with score 0, as is everything when there was nothing to learn from.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), has_letter(text).alias("letters"))
    if network is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            document, starts, lengths = cut_windows(data, offsets)
            totals = np.zeros((batch.num_rows, len(shared.value.languages)))
            for at in range(0, len(starts), _BLOCK_WINDOWS):
                part = slice(at, at + _BLOCK_WINDOWS)
                shares = shared.value.predict(window_bytes(data, starts[part], lengths[part]))
                np.add.at(totals, document[part], shares * lengths[part, None])
            totals /= np.maximum(np.diff(offsets), 1)[:, None]
            known = batch.column("letters").to_numpy(zero_copy_only=False)
            names = np.array(shared.value.languages, dtype=object)[totals.argmax(axis=1)]
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array(np.where(known, names, UNKNOWN), pa.string()),
                    pa.array(np.where(known, np.minimum(totals.max(axis=1), 1.0), 0.0)),
                ],
                names=["doc_id", "lang_pred", "score"],
            )

    return rows.mapInArrow(predicted, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by a checksum of their ids, is never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def language_report(docs: DataFrame) -> DataFrame:
    """Train on the documents that are not held out and predict all: ``doc_id``,
    ``held_out``, ``lang_pred`` and ``score``."""
    network = train_network(docs.where(~held_out()))
    return predict_language(docs, network).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
