"""Apply Python functions to the rows of each partition in bounded batches."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

Item = TypeVar("Item")

# With long texts, Spark's default batch size uses hundreds of MB of off-heap memory per task, in the JVM and in Python.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20

INPUT_ROWS = 1024
OUTPUT_ELEMENTS = 1 << 18

# Pickle this package's functions by value, so executors need its dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each partition, passed as an iterator of tuples, to produce rows matching `schema`.

    Rows are transferred as Arrow batches. If the session has no batch byte limit configured, a small one is set and
    stays in effect for the rest of the session.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    var_length_indices = [
        i
        for i, field in enumerate(spark_schema)
        if isinstance(field.dataType, (ArrayType, BinaryType, StringType))
    ]

    def count_elements(row: tuple) -> int:
        return len(row) + sum(
            [len(row[i]) for i in var_length_indices if row[i] is not None]
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_weight(
            func(_batches_to_tuples(batches)), count_elements, OUTPUT_ELEMENTS
        ):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*chunk), arrow_schema)
            ]
            yield pa.record_batch(columns, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.toDF(*(f"input_{i}" for i in range(len(df.columns)))).mapInArrow(
        process_partition, spark_schema
    )


def chunk_by_weight(
    items: Iterable[Item], weight_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Split items into consecutive chunks, ending each chunk as soon as its total weight reaches `limit`."""
    chunk, total = [], 0
    for item in items:
        chunk.append(item)
        total += weight_fn(item)
        if total >= limit:
            yield chunk
            chunk, total = [], 0
    if chunk:
        yield chunk


def _batches_to_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, INPUT_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, INPUT_ROWS).columns
                )
            )
