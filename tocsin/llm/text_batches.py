"""Helpers for processing Arrow batches of full texts within a task."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES = 1 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Reduce the size of the Arrow batches the session sends to Python. Call this from jobs, never from operators.

    Text operators allocate arrays with one element per byte or word, so Spark's default of 64 MB costs about half a
    gigabyte of extra memory per executor.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return the 64-bit hashes of each text's words, in order. Null and blank texts give empty arrays.

    Words are split on ASCII whitespace, and only A-Z are lowercased.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = pd.util.hash_array(vocabulary, categorize=False)[
        encoded.indices.to_numpy()
    ]
    return np.split(
        hashes, np.cumsum(pc.list_value_length(words).fill_null(0).to_numpy())[:-1]
    )
