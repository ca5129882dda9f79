"""Moving many small numbers between tasks as packed arrays.

Rows of plain numbers cost a shuffle far more than the numbers themselves.  A
task therefore sorts its numbers by target bucket and sends one row per bucket
that holds them as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PACKED = "bucket long, n long, data binary"


def deal(bucket: np.ndarray, arrays: list[np.ndarray]) -> pa.RecordBatch:
    """One row per bucket with its share of all arrays, which have equal lengths."""
    order = np.argsort(bucket, kind="stable")
    bucket, arrays = bucket[order], [a[order] for a in arrays]
    begins = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(bucket) else np.zeros(0, np.int64)
    ends = np.append(begins[1:], len(bucket))
    data = [b"".join(x[a:b].tobytes() for x in arrays) for a, b in zip(begins, ends, strict=False)]
    return pa.RecordBatch.from_arrays([
        pa.array(bucket[begins].astype(np.int64)), pa.array((ends[:len(begins)] - begins).astype(np.int64)), pa.array(data, pa.binary()),
    ], names=["bucket", "n", "data"])


def dealt(rows: pa.Table, types: list[str]) -> list[np.ndarray]:
    """The arrays that `deal` packed, put together over all rows."""
    parts: list[list[np.ndarray]] = [[np.zeros(0, t)] for t in types]
    for n, data in zip(rows.column("n").to_pylist(), rows.column("data").to_pylist(), strict=True):
        at = 0
        for part, t in zip(parts, types, strict=True):
            part.append(np.frombuffer(data, t, n, at))
            at += n * np.dtype(t).itemsize
    return [np.concatenate(p) for p in parts]


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Begin and end of each run of equal neighbours."""
    edges = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]])) if len(values) else []
    return zip(edges[:-1], edges[1:], strict=True)


def packed(values: np.ndarray, begins: np.ndarray) -> pa.LargeBinaryArray:
    """One binary value for each run of numbers that begins at one of `begins`."""
    ends = np.append(begins, len(values)) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def runs_of(*keys: np.ndarray) -> np.ndarray:
    """Where rows differ from the row before in any key."""
    if not len(keys[0]):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], np.logical_or.reduce([k[1:] != k[:-1] for k in keys])]))
