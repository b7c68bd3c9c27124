"""Counts over a whole corpus in a table of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BUCKETS = 1 << 18
SLICES = 16


def bucket_counts(rows: DataFrame, buckets_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """How often each of ``BUCKETS`` numbers occurs in what ``buckets_of`` finds in all rows.

    Each task counts on its own; slices of the tasks' tables are then added up
    in parallel, so the driver receives one table however many rows there are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets in buckets_of(batch):
                np.add.at(seen, buckets, 1)
        if seen.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()),
                                              pa.array([s.tobytes() for s in np.split(seen, SLICES)], pa.binary())], ["slice", "seen"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for name, seen in zip(batch.column("slice").to_pylist(), batch.column("seen")):
                totals[name] = totals.get(name, 0) + np.frombuffer(seen.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()),
                                          pa.array([s.tobytes() for s in totals.values()], pa.binary())], ["slice", "seen"])

    out = np.zeros((SLICES, BUCKETS // SLICES), np.int64)
    for row in (rows.mapInArrow(count, "slice int, seen binary").repartition(SLICES, "slice")
                .mapInArrow(add, "slice int, seen binary").collect()):
        out[row["slice"]] += np.frombuffer(row["seen"], np.int64)
    return out.ravel()
