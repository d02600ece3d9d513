"""Helpers for running NumPy code over Arrow batches of text in size-bounded slices."""

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.llm.columns import text_or_empty
from tillworks.llm.shipping import ship_package

SLICE_SIZE = 1 << 20
SPACE = ord(" ")


def sanitize_utf8(col_name: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so that Python can decode the column."""
    return make_valid_utf8(text_or_empty(col_name))


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or list array, each of about ``size`` bytes or elements.

    Individual values are never split, even if they are longer than ``size``.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = np.cumsum(length_fn(values).fill_null(0).to_numpy()) // size
    for start, stop in pairwise(
        [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(values)]
    ):
        if stop > start:
            yield values[start:stop]


def compute_batched_columns(
    spark: SparkSession,
    input_col: Column,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    size: int = SLICE_SIZE,
) -> dict[str, Column]:
    """Apply ``func`` to each slice of ``input_col`` in an Arrow UDF and return the output columns by name.

    ``func`` must return one array per field of ``schema``, in schema order.
    """
    ship_package(spark)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    @arrow_udf(return_type)
    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in iter_slices(batch, size):
                columns = [
                    pa.array(column, field.type)
                    for column, field in zip(func(values), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    result_struct = process_slices(input_col)
    return {name: result_struct[name] for name in return_type.names}


def as_objects(values: pa.Array) -> np.ndarray:
    """Convert an Arrow string, binary or list array to a NumPy object array."""
    return values.to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def from_code_points(code_points: np.ndarray) -> str:
    """Convert Unicode code points to a string; the inverse of ``to_code_points``."""
    return (
        code_points.astype("<u4", copy=False)
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )


@cache
def folding_table(kept: str) -> np.ndarray:
    """Build a lookup table that lowercases code points in the regex class ``kept`` and maps all others to a space."""
    all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = from_code_points(all_code_points)
    table = np.full_like(all_code_points, SPACE)
    for match in regex.finditer(f"{kept}+", characters):
        table[match.start() : match.end()] = all_code_points[
            match.start() : match.end()
        ]
    for upper_char in regex.findall(
        r"[\p{Lu}\p{Lt}]", from_code_points(table[table != SPACE])
    ):
        table[ord(upper_char)] = ord(upper_char.lower()[0])
    table.flags.writeable = False
    return table
