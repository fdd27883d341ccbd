"""Build and invert fill-in-the-middle (FIM) examples using in-place byte rotations.

The text is split at two offsets and sentinels are inserted, giving ``<P>prefix<M>middle<S>suffix``. A single rotation
then moves the suffix and its sentinel before the middle ('psm' format) or before the prefix ('spm' format). The
inverse rotation restores the original order.
"""

import hashlib
import struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, sha2
from pyspark.sql.pandas.types import from_arrow_schema

EXAMPLE_SCHEMA = pa.schema(
    {
        "n": pa.int64(),
        "form": pa.string(),
        "prefix_chars": pa.int64(),
        "middle_chars": pa.int64(),
        "output": pa.string(),
    }
)

DOCUMENT_INFILLING_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
           [('0x' || substr(sha256('7:' || doc_id), 8 * k + 1, 8))::BIGINT FOR k IN range(4)] AS h
    FROM (SELECT doc_id, text FROM documents)
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
           coalesce(array_to_string(lines[1:a], ''), '') AS prefix,
           coalesce(array_to_string(lines[a + 1:b], ''), '') AS middle,
           coalesce(array_to_string(lines[b + 1:n], ''), '') AS suffix,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""


class Infilling(NamedTuple):
    """Configuration for the FIM transformation.

    ``units`` is the split granularity, 'lines' or 'characters'. ``percent`` of the documents are transformed, and
    ``spm_percent`` of those use the suffix-first format. ``sentinels`` holds the prefix, middle and suffix markers.
    """

    units: str = "lines"
    percent: int = 100
    spm_percent: int = 50
    seed: int = 7
    sentinels: tuple[bytes, bytes, bytes] = (b"<P>", b"<M>", b"<S>")


LINE_INFILLING = Infilling()


def rotate(buffer: bytearray, start: int, pivot: int) -> None:
    """Swap ``buffer[start:pivot]`` and ``buffer[pivot:]`` in place using three reversals."""
    view = np.frombuffer(buffer, np.uint8)
    for block in (view[start:pivot], view[pivot:], view[start:]):
        block[:] = block[::-1]


def find_split_offsets(
    text: bytes, units: str, random_values: tuple[int, int]
) -> tuple[int, int, int]:
    """Return the unit count and the sorted byte offsets of the two unit boundaries selected by ``random_values``."""
    view = np.frombuffer(text, np.uint8)
    is_unit_start = (
        view[:-1] == ord("\n") if units == "lines" else view[1:] & 0xC0 != 0x80
    )
    boundaries = np.flatnonzero(
        np.concatenate([[True], is_unit_start, [len(text) > 0]])
    )
    return len(boundaries) - 1, *sorted(
        int(boundaries[value % len(boundaries)]) for value in random_values
    )


def build_infilling_example(text: bytes, key: str, settings: Infilling) -> tuple:
    """Build one example matching EXAMPLE_SCHEMA. All random choices are derived from the seed and the key."""
    *split_hashes, sample_hash, form_hash = struct.unpack_from(
        ">4I", hashlib.sha256(f"{settings.seed}:{key}".encode()).digest()
    )
    n_units, middle_start, suffix_start = find_split_offsets(
        text, settings.units, split_hashes
    )
    plain_example = n_units, "plain", None, None, text
    if (
        not text
        or sample_hash % 100 >= settings.percent
        or any(sentinel in text for sentinel in settings.sentinels)
    ):
        return plain_example

    buffer, (prefix_token, middle_token, suffix_token) = (
        bytearray(text),
        settings.sentinels,
    )
    buffer[suffix_start:suffix_start], buffer[middle_start:middle_start], buffer[:0] = (
        suffix_token,
        middle_token,
        prefix_token,
    )
    form = "spm" if form_hash % 100 < settings.spm_percent else "psm"
    rotate(
        buffer,
        0 if form == "spm" else len(prefix_token) + middle_start,
        len(prefix_token + middle_token) + suffix_start,
    )
    # A self-overlapping sentinel such as '##' can form a second match with adjacent text, making inversion ambiguous.
    if any(
        buffer.find(sentinel) != buffer.rfind(sentinel)
        for sentinel in settings.sentinels
    ):
        return plain_example
    return (
        n_units,
        form,
        len(text[:middle_start].decode()),
        len(text[middle_start:suffix_start].decode()),
        bytes(buffer),
    )


def invert_infilling(
    output: bytes, form: str, sentinels: tuple[bytes, bytes, bytes]
) -> bytes:
    """Reconstruct the original text from a FIM example."""
    if form == "plain":
        return output
    buffer, (prefix_start, middle_start, suffix_start) = bytearray(output), map(
        output.index, sentinels
    )
    suffix_block_size = (prefix_start if form == "spm" else middle_start) - suffix_start
    rotate(buffer, suffix_start, suffix_start + suffix_block_size)
    for offset, sentinel in zip(
        (len(buffer) - suffix_block_size, middle_start - suffix_block_size, 0),
        reversed(sentinels),
        strict=True,
    ):
        del buffer[offset : offset + len(sentinel)]
    return bytes(buffer)


def fill_in_middle(
    documents: DataFrame, settings: Infilling = LINE_INFILLING
) -> DataFrame:
    """Build one FIM example per input row.

    Returns ``doc_id``, ``n`` (the unit count), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    A text stays 'plain', with null lengths, if it is not sampled, is empty or null, or contains a sentinel. Null text
    becomes an empty string. Equal split offsets produce an empty middle. Texts are never truncated. For a given seed,
    random choices depend only on ``doc_id`` (null is treated as empty), so duplicate rows and task retries produce
    identical examples. Other columns are ignored, empty input returns no rows, and no shuffle is required.
    """
    if (
        settings.units not in ("lines", "characters")
        or len(set(settings.sentinels) - {b""}) != 3
    ):
        raise ValueError(
            "Infilling cuts between 'lines' or 'characters' and needs three different sentinels."
        )

    @arrow_udf(from_arrow_schema(EXAMPLE_SCHEMA))
    def build_examples(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.large_binary()), keys.to_pylist(), strict=True)
        examples = (
            build_infilling_example(text.as_py() or b"", key or "", settings)
            for text, key in rows
        )
        return pa.array(examples, pa.struct(EXAMPLE_SCHEMA))

    example = build_examples("text", col("doc_id").cast("string"))
    return documents.select("doc_id", example.alias("example")).select(
        "doc_id", "example.*"
    )


def restore_text(
    output: Column | str, form: Column | str, settings: Infilling = LINE_INFILLING
) -> Column:
    """Restore the exact original text from ``fill_in_middle`` output, or null if ``output`` or ``form`` is null."""

    @arrow_udf("string")
    def restore_batch(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        rows = zip(outputs.cast(pa.large_binary()), forms.to_pylist(), strict=True)
        restored = (
            (
                invert_infilling(value.as_py(), fmt, settings.sentinels)
                if fmt and value.is_valid
                else None
            )
            for value, fmt in rows
        )
        return pa.array(restored, pa.string())

    return restore_batch(output, form)


def document_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply line-level FIM to each document, returning metadata and digests of the example and the restored text."""
    examples = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"))
    digests = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(restore_text("output", "form"), 256),
    }
    return examples.withColumns(digests).drop("output")
