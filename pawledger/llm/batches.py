"""Helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def utf8_values(column: pa.Array) -> Iterator[bytes]:
    """The strings of an Arrow column as UTF-8 bytes, NULL as empty, without building Python strings."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


# Bytes of text that ``small_parts`` hands out at a time.
PART_BYTES = 2_000_000


def small_parts(batches: Iterable[pa.RecordBatch], part_bytes: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that a part begins about every ``part_bytes`` of the ``text`` column.

    What a worker derives from the texts then takes memory for one part, not for
    a whole batch. Arrow's free memory goes back to the system after each batch,
    as the worker process stays alive between tasks.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        cuts = [*np.flatnonzero(np.diff(ends // part_bytes, prepend=-1)), batch.num_rows]
        for start, end in pairwise(cuts):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``keys`` so that no group is cut by a batch border.

    Only the last, possibly unfinished group of a batch is held back, so memory
    stays at one batch plus one group.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        starts = group_starts(batch, keys)
        if held and same_key(held[-1], held[-1].num_rows - 1, batch, 0, keys):
            first_end = starts[1] if len(starts) > 1 else batch.num_rows
            held.append(batch.slice(0, first_end))
            batch, starts = batch.slice(first_end), starts[1:] - first_end
            if batch.num_rows == 0:
                continue
        if held:
            yield joined(held)
        if starts[-1] > 0:
            yield batch.slice(0, starts[-1])
        held = [batch.slice(starts[-1])]
    if held:
        yield joined(held)


def joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def same_key(a: pa.RecordBatch, i: int, b: pa.RecordBatch, j: int, keys: list[str]) -> bool:
    return all(a.column(k)[i].as_py() == b.column(k)[j].as_py() for k in keys)


def group_starts(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Row numbers at which a new key begins in a batch sorted by integer ``keys`` (NULL is a key of its own)."""
    new = np.zeros(batch.num_rows, dtype=bool)
    new[:1] = True
    for key in keys:
        column = batch.column(key)
        values = column.fill_null(0).to_numpy(zero_copy_only=False)
        missing = column.is_null().to_numpy(zero_copy_only=False)
        new[1:] |= (values[1:] != values[:-1]) | (missing[1:] != missing[:-1])
    return np.flatnonzero(new)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> list[tuple[str, int]]:
    """(text, label) of at most ``per_class`` labelled documents of each class, chosen by a hash of their ids.

    The sample is drawn from the labels, so only its own ids, a bounded number,
    are broadcast to the documents and no text is shuffled.
    """
    classes = sorted(r[0] for r in labels.select(label).filter(F.col(label).isNotNull()).distinct().collect())
    sample = None
    for value in classes:
        ids = (labels.filter(F.col(label) == value).select("doc_id", F.lit(value).alias("label")).distinct()
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))
        sample = ids if sample is None else sample.unionByName(ids)
    if sample is None:
        return []
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")
    return sorted((tuple(r) for r in found.select("text", "label").collect()), key=lambda r: (r[1], r[0]))
