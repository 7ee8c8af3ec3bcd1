"""Utilities for applying vectorized functions to size-bounded slices of Arrow text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from meterbook.llm.frames import unique_column_name

# Intermediate arrays are tens of times larger than the input text, so this bounds task memory.
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words from a batch of texts, in their original order.

    Attributes:
        distinct: The unique words.
        index: For each word, its index in ``distinct``.
        row: For each word, the row index of its source text.
    """

    distinct: pa.Array
    index: np.ndarray
    row: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        non_empty = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(non_empty).dictionary_encode()
        row_indices = pc.list_parent_indices(token_lists).filter(non_empty)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), row_indices.to_numpy()
        )


def slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``max_bytes`` without splitting any text or list."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    bounds = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1).tolist(),
        len(values),
    ]
    for start, end in zip(bounds, bounds[1:]):
        if end > start:
            yield slice(start, end)
    # Arrow's allocator would otherwise retain intermediate buffers for the worker's lifetime.
    pa.default_memory_pool().release_unused()


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Sequence],
    output_ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns declared in ``output_ddl`` using an Arrow UDF.

    ``compute`` takes one Arrow array per input and returns one array or list per output. Only the
    input columns are sent to Python, where they are processed in slices containing about
    ``max_bytes`` of the first input.
    """
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices(batch.field(0), max_bytes):
                results = compute(*batch[row_slice].flatten())
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark as nondeterministic, or a filter on an output makes the optimizer run the UDF twice.
    udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    result_col = unique_column_name(df, "computed")
    return (
        df.withColumn(result_col, udf(input_struct))
        .withColumns({name: F.col(result_col)[name] for name in schema.names})
        .drop(result_col)
    )


def to_utf8_list(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and each text's start offset, plus the final end offset."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Invert :func:`to_byte_buffer` for a string or binary type with 32-bit offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at zero and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def union_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return the resulting starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]
