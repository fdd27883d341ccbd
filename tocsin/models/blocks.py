"""Compressed blocks of training rows, which keep the data cached between passes much smaller than raw doubles."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

BLOCK_ROWS = 32_768
# Maximum number of rows a task buffers while filling blocks.
MAX_BUFFERED_ROWS = 4 * BLOCK_ROWS

# A column's dtype (None if bit-packed), length and compressed bytes.
CompressedColumn = tuple[str | None, int, bytes]


def batch_by_training_set(
    batches: Iterable[pa.RecordBatch], block_rows: int = BLOCK_ROWS
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Regroup a task's rows into batches of a single ``training_set``, with about ``block_rows`` rows if available."""
    buffers, sizes = {}, {}
    for batch in batches:
        set_ids = batch["training_set"].to_numpy()
        for set_id in np.unique(set_ids).tolist():
            for chunk in np.array_split(
                indices := np.flatnonzero(set_ids == set_id),
                -(-len(indices) // block_rows),
            ):
                buffers.setdefault(set_id, []).append(batch.take(chunk))
                sizes[set_id] = sizes.get(set_id, 0) + len(chunk)
                while (
                    max(sizes.values(), default=0) >= block_rows
                    or sum(sizes.values()) > MAX_BUFFERED_ROWS
                ):
                    del sizes[largest_set := max(sizes, key=sizes.get)]
                    yield largest_set, pa.concat_batches(buffers.pop(largest_set))
    for set_id, parts in buffers.items():
        yield set_id, pa.concat_batches(parts)


def compress_column(values: np.ndarray) -> CompressedColumn:
    """Compress a column losslessly with bit-packing or LZ4; decoding is faster than transferring the raw data."""
    if values.dtype == np.uint8 and values.max(initial=0) <= 1:
        return None, len(values), np.packbits(values).tobytes()
    return (
        values.dtype.str,
        len(values),
        pa.compress(values.tobytes(), "lz4_raw", asbytes=True),
    )


def decompress_column(compressed: CompressedColumn) -> np.ndarray:
    dtype, count, data = compressed
    if dtype is None:
        return np.unpackbits(np.frombuffer(data, np.uint8), count=count)
    return np.frombuffer(
        pa.decompress(data, count * np.dtype(dtype).itemsize, "lz4_raw"), dtype
    )


def encode(values: np.ndarray) -> tuple[np.ndarray, CompressedColumn]:
    """Dictionary-encode a column, returning its distinct values and the compressed indices into them."""
    encoded = pa.array(values).dictionary_encode()
    indices = encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary) - 1)
    )
    return encoded.dictionary.to_numpy(), compress_column(indices)


def decode(dictionary: np.ndarray, indices: CompressedColumn) -> np.ndarray:
    return dictionary.take(decompress_column(indices))


class LazyColumns(dict):
    """Compressed columns keyed by position, each decompressed and cached on first access."""

    def __init__(self, compressed: Sequence[CompressedColumn]):
        self.squeezed = compressed
        self.shape = (len(compressed), compressed[0][1])

    def __missing__(self, position: int) -> np.ndarray:
        self[position] = decompress_column(self.squeezed[position])
        return self[position]
