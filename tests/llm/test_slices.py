"""Arrow batches cut into slices of bounded text."""

import pyarrow as pa

from revsift.llm.shingles import SLICE_BYTES, slices


def _batch(texts):
    return pa.record_batch([pa.array(range(len(texts))), pa.array(texts, pa.string())], names=["doc_id", "text"])


def test_slices_keep_every_row_once_and_in_order():
    half = "x" * (SLICE_BYTES // 2)
    texts = ["", None, half, half, "a", half * 5, None, "b"]
    cut = list(slices(iter([_batch(texts), _batch([]), _batch([None])])))
    assert [t for batch in cut for t in batch.column("text").to_pylist()] == [*texts, None]
    assert [batch.num_rows for batch in cut] == [4, 1, 1, 2, 1]
