"""Helpers for processing Arrow batches within a task using bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


def text_sizes(batch: pa.RecordBatch) -> pa.Array:
    """Return the size in bytes of each ``text`` value in a batch."""
    return pc.binary_length(batch["text"])


def split_batches(
    batches: Iterable[pa.RecordBatch],
    budget: int,
    size_fn: Callable[[pa.RecordBatch], pa.Array] = text_sizes,
    max_rows: int = 4096,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of up to about ``max_rows`` rows, each exceeding ``budget`` by at most one row's size.

    Python workers are reused, so unused Arrow memory is released at the end rather than held indefinitely.
    """
    for batch in batches:
        sizes = np.maximum(size_fn(batch).fill_null(0).to_numpy(), budget // max_rows)
        slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // budget
        for start, end in iter_run_bounds(np.diff(slice_ids, prepend=-1) > 0):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def iter_run_bounds(is_run_start: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, end)`` indices of each run, given a boolean mask of run starts."""
    return pairwise([*np.flatnonzero(is_run_start).tolist(), len(is_run_start)])


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their ``n + 1`` boundary offsets. Null is treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the concatenated elements of all lists and their ``n + 1`` boundary offsets."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten(), np.concatenate([[0], np.cumsum(sizes)])


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for use in tasks that calls ``factory()`` once per Python worker rather than once per task.

    ``factory`` is broadcast, so it may capture a model or a vocabulary but nothing that grows with the data.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"build": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = cloudpickle.loads(state["build"])()
        return state["built"]

    return get_or_create
