"""The search for nearest articles reads vectors in place, a bounded number at a time."""

import numpy as np
import pyarrow as pa

from inkstream.plans import text


def test_a_large_batch_is_compared_in_parts(monkeypatch):
    monkeypatch.setattr(text, "VECTORS_AT_ONCE", 4)
    vectors = np.arange(30, dtype=float).reshape(10, 3)
    batch = pa.RecordBatch.from_pydict({"partition": pa.array([2] * 10, pa.int32()), "offset": range(10), "v": pa.array(list(vectors))})
    parts = list(text._vector_slices(iter([batch, batch.slice(0, 0)])))
    assert [len(x) for x, _, _ in parts] == [4, 4, 2]
    assert np.array_equal(np.concatenate([x for x, _, _ in parts]), vectors)
    assert np.concatenate([offsets for _, _, offsets in parts]).tolist() == list(range(10))
