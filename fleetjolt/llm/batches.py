"""Apply Python functions to Arrow batches with bounded memory usage."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fleetjolt.llm.corpus import text_bytes

BLOCK_BYTES = 6 * 2**20
"""Bytes of text that a task processes at a time, roughly one million words."""


def values(column: pa.Array) -> Iterator:
    """Lazily convert an Arrow column's values to Python objects."""
    return (value.as_py() for value in column)


def split_batch(
    batch: pa.RecordBatch, row_sizes: pa.Array, max_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into consecutive slices, each no larger than ``max_size`` plus the size of its last row."""
    sizes = row_sizes.to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // max_size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
    ):
        yield batch.slice(start, end - start)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with roughly ``target_bytes`` of data in the ``text`` column."""
    for batch in batches:
        yield from split_batch(batch, pc.binary_length(batch["text"]), target_bytes)


def map_texts(
    text: Column | str, func: Callable[[pa.Array], Iterable], result_type: str
) -> Column:
    """Apply ``func`` to batches of UTF-8 texts as an Arrow UDF. It must yield one result per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.array(func(texts), arrow_type)

    return process_texts(text_bytes(text))


def flat_map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df`` and return the rows it yields as a DataFrame."""
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_struct_array(pa.array(func(batch), row_type))

    return df.mapInArrow(process_batches, schema)
