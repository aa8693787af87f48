"""Helpers for running Python functions inside Spark tasks in bounded-size batches."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 18
_BYTES_PER_ROW = 32
_ROWS_PER_BATCH = 1024


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("binary"), lit(b"")
    )


def slice_batch(texts: pa.Array) -> list[slice]:
    """Split a batch at row boundaries into slices of roughly equal byte size."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1
    return [
        slice(start, stop)
        for start, stop in itertools.pairwise([0, *split_points.tolist(), len(texts)])
    ]


def map_texts(
    func: Callable[..., Iterable],
    result_type: str,
    text: Column | str,
    *extra_cols: Column,
) -> Column:
    """Apply ``func(texts, *extra_cols)`` as an Arrow UDF.

    ``func`` receives a list per column and must return one value per row. Texts are encoded with :func:`utf8`.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk].to_pylist() for column in columns))
            for chunk in slice_batch(columns[0])
        )
        return pa.concat_arrays(
            [pa.array(list(values), arrow_type) for values in results]
        )

    # The UDF is deterministic. The flag only stops the optimizer from duplicating the call during filter pushdown.
    return arrow_udf(process_batch, spark_type).asNondeterministic()(
        utf8(text), *extra_cols
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group's rows and flatten the results. The caller must ensure group sizes are bounded.

    Unlike ``applyInPandas``, many groups share one Arrow batch, which reduces overhead when most have only two rows.
    """
    row_type = to_arrow_type(DataType.fromDDL(schema))
    get_key = itemgetter(*(df.columns.index(key) for key in keys))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = itertools.groupby(_iter_rows(batches), get_key)
        results = itertools.chain.from_iterable(
            func(list(group)) for _, group in groups
        )
        while chunk := list(itertools.islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROWS_PER_BATCH).columns
                )
            )
