"""Tokenise documents and pack them into training sequences using Karmarkar-Karp multiway differencing.

A document is split only if it exceeds the sequence length. The pieces are hash-partitioned into shards of a few
thousand, regardless of their source, and each shard is packed into windows of nearly equal length.
"""

import heapq
import math
import os
import re
import struct
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    lit,
    pmod,
    rpad,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, pre_tokenizers
from tokenizers.models import Model

from tocsin.llm.text_batches import use_small_batches
from tocsin.sources import store

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "byte_bpe_50k.json"
SHARD_PIECES = 4096
WORD_CACHE_BYTES = 16 << 20

TOKEN_ID = np.dtype("<u4")
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
WORD_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.large_binary()})

# Lookup tables by byte value. Bytes C2 and E1 to E3 can start Unicode whitespace, and < can start a special token.
BYTES = np.arange(256)
IS_SPACE = np.isin(BYTES, list(b" \t\r\n"))
IS_VISIBLE = (BYTES > 0x20) & ~np.isin(BYTES, [0xC2, 0xE1, 0xE2, 0xE3, ord("<")])
IS_LETTER = ((BYTES | 0x20) >= ord("a")) & ((BYTES | 0x20) <= ord("z"))
IS_PUNCTUATION = np.isin(BYTES, list(b".,;:!?"))
# Byte-level BPE maps printable bytes to their Latin-1 characters, and non-printable bytes to U+0100 onwards.
BYTE_TO_UNICODE = dict(
    zip([*range(0x21), *range(0x7F, 0xA1), 0xAD], count(0x100), strict=False)
)
# Latin or Cyrillic letters with an optional leading space, which the byte-level pre-tokenizer never splits.
PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+")


def mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Mark bytes that always start a byte-level BPE token: the space before a word and punctuation after it."""
    starts = np.zeros(len(data) + 1, bool)
    starts[:-2] = IS_SPACE.take(data[:-1]) & IS_VISIBLE.take(data[1:])
    starts[1:-1] |= IS_LETTER.take(data[:-1]) & IS_PUNCTUATION.take(data[1:])
    return starts


def supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether splitting a text at the ``mark_word_starts`` boundaries leaves its token ids unchanged."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            re.fullmatch(r"<[\w|/]+>", token.content)
            and not (token.lstrip or token.rstrip)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def encode_word(word: bytes, tokenizer: Tokenizer, model: Model | None) -> bytes:
    """Return a word's packed token ids. As a fast path, plain words go directly to the BPE ``model``, if given."""
    text = word.decode(errors="replace")
    if model and PLAIN_WORD_PATTERN.fullmatch(text):
        ids = [
            token.id
            for token in model.tokenize(
                word.decode("latin-1").translate(BYTE_TO_UNICODE)
            )
        ]
    else:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids)


def encode_words(
    words: pa.Array,
    tokenizer: Tokenizer,
    model: Model | None,
    cache: list[pa.RecordBatch],
) -> pa.Array:
    """Return packed token ids for distinct words. ``cache`` uses Arrow, which needs a third of a dict's memory."""
    cached = pa.Table.from_batches(cache, WORD_SCHEMA)
    cached = cached.filter(pc.is_in(cached["word"], words))
    new_words = words.filter(pc.invert(pc.is_in(words, cached["word"])))
    new_ids = [
        encode_word(word, tokenizer, model)
        for word in new_words.to_numpy(zero_copy_only=False)
    ]
    new_entries = pa.record_batch([new_words, new_ids], schema=WORD_SCHEMA)
    if len(new_entries) and sum(batch.nbytes for batch in cache) < WORD_CACHE_BYTES:
        cache.append(new_entries)
    lookup = pa.concat_tables([cached, pa.table(new_entries)])
    return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))


def encode_texts(
    texts: pa.Array, tokenizer: Tokenizer, cache: list[pa.RecordBatch]
) -> list[bytes]:
    """Return each text's packed token ids. If the tokenizer allows it, each word is encoded once and cached."""
    text_bytes = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"".join(text_bytes), np.uint8)
    text_boundaries = np.cumsum([0, *map(len, text_bytes)])

    per_word = supports_per_word_encoding(tokenizer)
    starts = mark_word_starts(data) if per_word else np.zeros(len(data) + 1, bool)
    # A trailing space in one text must not start the first word of the next.
    starts[text_boundaries - 1] = False
    starts[text_boundaries] = True
    splits = np.flatnonzero(starts)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(splits) - 1,
        [None, pa.py_buffer(splits), pa.py_buffer(data)],
    )
    dict_encoded = words.dictionary_encode()
    word_ids = encode_words(
        dict_encoded.dictionary, tokenizer, tokenizer.model if per_word else None, cache
    )

    # Token ids are contiguous in one buffer, so each text is the slice from its first word to that of the next text.
    ids = word_ids.take(dict_encoded.indices)
    _, offsets, buffer = ids.buffers()
    text_offsets = np.frombuffer(offsets, np.int64)[
        np.searchsorted(splits, text_boundaries)
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(texts), [None, pa.py_buffer(text_offsets), buffer]
    ).to_pylist()


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eod_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenise each ``text``, append ``eod_id``, and split the result into pieces of at most ``capacity`` tokens.

    Each piece has its document's ``doc_id`` and ``doc_tokens``, its ``start`` and ``length`` within the document, and
    its ``ids`` as little-endian unsigned 32-bit integers. A null or empty text produces only ``eod_id``. Every row is
    tokenised, including those with null or duplicate ids, and other columns are ignored. The tokenizer is loaded on
    the driver and broadcast.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Workers reuse broadcast values across tasks, so the word cache persists along with the tokenizer.
    broadcast_state = documents.sparkSession.sparkContext.broadcast((tokenizer, []))
    eod_bytes = np.array([eod_id], TOKEN_ID).tobytes()
    id_size = TOKEN_ID.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = []
            for row, text_ids in enumerate(
                encode_texts(batch["text"], *broadcast_state.value)
            ):
                ids = text_ids + eod_bytes
                n_tokens = len(ids) // id_size
                for start in range(0, n_tokens, capacity):
                    piece = ids[start * id_size : (start + capacity) * id_size]
                    pieces.append((row, start, len(piece) // id_size, n_tokens, piece))
            rows, *columns = map(pa.array, zip(*pieces, strict=True))
            names = ["doc_id", "start", "length", "doc_tokens", "ids"]
            yield pa.record_batch([batch["doc_id"].take(rows), *columns], names=names)
            # Workers outlive the job, and their memory pools would otherwise retain their peak allocation.
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()

    return documents.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_batches, PIECE_SCHEMA
    )


def multiway_differencing(lengths: np.ndarray, n_windows: int) -> np.ndarray:
    """Partition ``lengths`` into windows with nearly equal sums and return the window index of each length.

    Each length starts as its own partial partition. The two most unbalanced partitions are repeatedly merged,
    pairing the fullest window of one with the emptiest of the other, until one remains. A partition stores only its
    non-empty windows, in ascending order of load, each identified by a root piece.
    """
    parents = np.arange(len(lengths))
    heap = [
        (-length, piece, np.array([length]), np.array([piece]))
        for piece, length in enumerate(lengths.tolist())
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie_break, loads, roots = heapq.heappop(heap)
        _, _, other_loads, other_roots = heapq.heappop(heap)
        n_pairs = max(len(loads) + len(other_loads) - n_windows, 0)
        parents[other_roots[:n_pairs][::-1]] = roots[:n_pairs]
        loads = np.concatenate(
            [
                loads[:n_pairs] + other_loads[:n_pairs][::-1],
                loads[n_pairs:],
                other_loads[n_pairs:],
            ]
        )
        order = loads.argsort(kind="stable")
        loads = loads[order]
        roots = np.concatenate([roots, other_roots[n_pairs:]])[order]
        imbalance = int(loads[-1] - (loads[0] if len(loads) == n_windows else 0))
        heapq.heappush(heap, (-imbalance, tie_break, loads, roots))

    while (parents != parents[parents]).any():
        parents = parents[parents]
    return np.unique(parents, return_inverse=True)[1]


def assign_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin-pack ``lengths`` into windows of size ``capacity`` and return the window index of each length.

    The first attempt uses the lower bound on the window count. Windows within capacity are final, and overfull ones
    are repartitioned into more windows. The growth rate doubles on each attempt, so lengths that are hard to pack
    need only a few attempts.
    """
    if lengths.max() > capacity:
        raise ValueError(
            f"A piece of {lengths.max()} tokens cannot fit into {capacity}."
        )
    is_full = lengths == capacity
    window_ids = np.cumsum(is_full) - 1
    n_allocated = is_full.sum()
    pending = np.flatnonzero(~is_full)
    n_overfull = 0
    growth_rate = 0.001
    while len(pending):
        n_windows = max(
            math.ceil(lengths[pending].sum() / capacity),
            math.floor(n_overfull * (1 + growth_rate)) + 1,
        )
        assignments = multiway_differencing(lengths[pending], n_windows)
        window_ids[pending] = n_allocated + assignments
        is_overfull = np.bincount(assignments, lengths[pending]) > capacity
        pending = pending[is_overfull[assignments]]
        n_overfull = is_overfull.sum()
        n_allocated = n_allocated + n_windows
        growth_rate = 2 * growth_rate
    return np.unique(window_ids, return_inverse=True)[1]


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, contiguous from 0.

    Existing columns with those names are replaced and other columns are preserved. Duplicate pieces are packed
    separately. Ties are broken by column values, so the result does not depend on input partitioning. Sequence ids
    are unique but not consecutive. Empty input produces empty output.
    """
    store.ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    piece_counts = (
        pieces.select(F.struct("*").alias("piece"))
        .groupBy("piece")
        .count()
        .checkpoint()
    )
    n_shards = max(
        1, math.ceil((piece_counts.agg(F.sum("count")).first()[0] or 0) / shard_pieces)
    )
    sharded = (
        piece_counts.select("piece", explode(sequence(lit(1), "count")).alias("copy"))
        .select(
            "piece",
            xxhash64("piece.doc_id", "piece.start", "piece.length", "copy").alias(
                "lot"
            ),
        )
        .withColumn("shard", pmod("lot", lit(n_shards)))
    )

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(shard["piece"])
        rows = rows.sort_by(
            [
                (field.name, "ascending")
                for field in rows.schema
                if not pa.types.is_nested(field.type)
            ]
        )
        lengths = rows["length"].to_numpy()
        window_ids = assign_windows(lengths, capacity)
        order = window_ids.argsort(kind="stable")
        window_ids = window_ids[order]
        shard_offsets = np.cumsum(lengths[order]) - lengths[order]
        return (
            rows.take(order)
            .append_column(
                "sequence_id", pa.array(window_ids * n_shards + key[0].as_py())
            )
            .append_column(
                "offset",
                pa.array(
                    shard_offsets
                    - shard_offsets[np.searchsorted(window_ids, window_ids)]
                ),
            )
        )

    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id bigint, offset bigint")]
    )
    n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        sharded.repartition(min(n_shards, n_partitions), "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    pad_id: int = 0,
) -> DataFrame:
    """Return the training sequences, each with its packed ``ids`` padded to ``capacity`` and its source ``pieces``.

    A sequence whose ``n_tokens`` is a power of two can be batched as is, so it is not padded.
    """
    packed_pieces = pack_pieces(
        tokenize_and_split(documents, tokenizer_path, capacity), capacity
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(
            collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
        ).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded = rpad(
        ids, capacity * TOKEN_ID.itemsize, lit(np.array([pad_id], TOKEN_ID).tobytes())
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def build_packing_plan(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Return the piece assignments of ``pack_sequences``, replacing token ids with a checksum to avoid shuffling them.

    The tokenizer defaults to TOKENIZER_FILE in the directory set by the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_and_split(documents, tokenizer_path, capacity)
    digests = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(digests, capacity)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return one row per piece."""
    use_small_batches(spark)
    return build_packing_plan(spark.read.parquet(f"{data_dir}/documents.parquet"))
