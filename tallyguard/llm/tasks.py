"""Run row-wise Python functions on executors over Arrow batches with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyguard.llm.columns import with_struct_fields

# Maximum number of rows converted to Python objects at a time.
ROWS_PER_SLICE = 256


def with_computed_columns(
    df: DataFrame,
    row_fn_factory: Callable[[], Callable[..., tuple]],
    input_cols: Sequence[Column | str],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` to ``df`` using an Arrow UDF, replacing any with the same name.

    Each task calls ``row_fn_factory`` once, then applies the returned function to the ``input_cols``
    of each row. Other columns never leave the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    @F.arrow_udf(output_schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_fn = row_fn_factory()
        for batch in batches:
            for rows in _iter_row_slices(batch.flatten()):
                yield pa.array([row_fn(*row) for row in rows], arrow_type)

    input_exprs = [F.col(col) if isinstance(col, str) else col for col in input_cols]
    input_struct = F.struct(
        *[col.alias(f"input_{i}") for i, col in enumerate(input_exprs)]
    )
    return with_struct_fields(df, compute(input_struct), output_schema.names)


def map_rows(
    df: DataFrame,
    partition_fn: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition as tuples through ``partition_fn``, which yields rows matching ``schema``."""
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for rows in _iter_row_slices(batch.columns)
            for row in rows
        )
        for _, chunk in groupby(
            enumerate(partition_fn(input_rows)), lambda item: item[0] // ROWS_PER_SLICE
        ):
            yield pa.RecordBatch.from_struct_array(
                pa.array([row for _, row in chunk], arrow_type)
            )

    return df.mapInArrow(map_batches, schema)


def _iter_row_slices(columns: Sequence[pa.Array]) -> Iterator[Iterator[tuple]]:
    for start in range(0, len(columns[0]), ROWS_PER_SLICE):
        yield zip(
            *[column.slice(start, ROWS_PER_SLICE).to_pylist() for column in columns]
        )
