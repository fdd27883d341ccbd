"""Ordered processing of many short series, such as hourly data per city, in compressed columnar blocks.

Shuffling, sorting and windowing wide rows individually takes several times the bytes and the time. Spark still handles
partitioning and shuffling, but operates on *blocks*, each holding several complete series as an Arrow table.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 50_000, 400_000
# Maximum number of rows per batch returned to Spark.
BATCH_ROWS = 16_384


def serialise_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def deserialise_tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    return (
        pa.ipc.open_stream(payload.as_buffer()).read_all()
        for batch in batches
        for payload in batch["packed"]
    )


def partition_into_blocks(
    df: DataFrame, key: str, num_rows: int, transform: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Hash-partition rows into blocks by ``key`` and apply ``transform`` to each. ``num_rows`` may be an estimate.

    Each task builds one block, so all rows for a single key must fit in memory.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        1,
        min(parallelism, math.ceil(num_rows / MIN_BLOCK_ROWS)),
        math.ceil(num_rows / MAX_BLOCK_ROWS),
    )

    def serialise_by_block(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(buffer).combine_chunks().sort_by("block")
        block_ids, offsets, sizes = np.unique(
            table["block"].to_numpy(), return_index=True, return_counts=True
        )
        parts = [
            serialise_table(table.drop_columns("block").slice(*span))
            for span in zip(offsets, sizes, strict=True)
        ]
        return pa.record_batch({"block": block_ids, "packed": parts})

    def pack_for_shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= MAX_BLOCK_ROWS:
                yield serialise_by_block(buffer)
                buffer = []
        if buffer:
            yield serialise_by_block(buffer)

    def merge_block_parts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if parts := list(deserialise_tables(batches)):
            yield pa.record_batch(
                {
                    "packed": [
                        serialise_table(
                            transform(pa.concat_tables(parts).combine_chunks())
                        )
                    ]
                }
            )

    return (
        df.withColumn("block", pmod(F.hash(key), lit(num_blocks)))
        .mapInArrow(pack_for_shuffle, "block int, packed binary")
        .repartitionById(num_blocks, "block")
        .mapInArrow(merge_block_parts, "packed binary")
    )


def flat_map_blocks(
    blocks: DataFrame, transform: Callable[[pa.Table], Iterable[pa.Table]], schema: str
) -> DataFrame:
    """Apply ``transform`` to each block and flatten the resulting tables into rows with the columns of ``schema``."""
    column_names = StructType.fromDDL(schema).names

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in deserialise_tables(batches):
            for table in transform(block):
                yield from table.select(column_names).to_batches(BATCH_ROWS)

    return blocks.mapInArrow(transform_partition, schema)


def find_run_boundaries(
    table: pa.Table, column_names: Iterable[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks for the first and last rows of each run of equal values in the given columns."""
    is_boundary = np.zeros(len(table) + 1, bool)
    is_boundary[[0, -1]] = True
    for name in column_names:
        codes = (
            table[name]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        is_boundary[1:-1] |= codes[1:] != codes[:-1]
    return is_boundary[:-1], is_boundary[1:]


def forward_fill_indices(is_valid: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Return the index of the last valid row at or before each row in its series, or -1 if there is none."""
    latest = np.maximum.accumulate(
        np.where(is_valid | is_first, np.arange(len(is_valid)), 0)
    )
    return np.where(is_valid[latest], latest, -1)


def is_not_null(column: pa.ChunkedArray) -> np.ndarray:
    return column.is_valid().to_numpy()


def take_or_null(column: pa.ChunkedArray, indices: np.ndarray) -> pa.ChunkedArray:
    """Return the column's values at ``indices``, with null where the index is -1."""
    return column.take(pa.array(indices, mask=indices < 0))
