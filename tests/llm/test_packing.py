import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents, generate_text
from tests.support import assert_same_rows, to_pandas, to_records, sample_dir, to_tuples
from tocsin.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
ROWS = [
    (1, None),
    (2, ""),
    (3, generate_text(3, 20_000, "cc")),
    (4, "the same row"),
    (4, "the same row"),
    (None, "no id <|endoftext|> at all"),
    *[(10 + n, generate_text(n, 3 + n % 17)) for n in range(60)],
]


def reference_token_ids(texts, path=TOKENIZER):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, packing.END_OF_DOCUMENT] for encoding in encodings]


@pytest.mark.parametrize("file", [packing.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(file):
    fragments = [
        *" \t\r\n\n  .,!?'é1\xa0\x85\x1c\x00 　漢😀",
        "'s",
        "'ll",
        "the",
        "A",
        "...",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    tokenizer, cache = Tokenizer.from_file(path), []
    assert packing.supports_per_word_encoding(tokenizer) == (
        file == packing.TOKENIZER_FILE
    )
    for texts in (
        ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5000)],
        [None, ""],
        ["the the."],
    ):
        actual = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in packing.encode_texts(
                pa.array(texts, pa.string()), tokenizer, cache
            )
        ]
        assert actual == [ids[:-1] for ids in reference_token_ids(texts, path)]


def test_differencing_matches_textbook_partitions():
    lengths = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(packing.multiway_differencing(lengths, 2), lengths)) == [
        14,
        16,
    ]
    assert sorted(np.bincount(packing.multiway_differencing(lengths, 3), lengths)) == [
        8,
        11,
        11,
    ]


@pytest.mark.parametrize("windows", [1, 2, 3, 7, 20])
def test_differencing_matches_reference_on_random_lengths(windows):
    rng = random.Random(windows)
    for size in range(1, 80):
        lengths = rng.sample(range(1, 10**12), size)
        partitions = [[0] * (windows - 1) + [length] for length in lengths]
        while len(partitions) > 1:
            *partitions, left, right = sorted(
                partitions, key=lambda loads: loads[-1] - loads[0]
            )
            partitions.append(sorted(map(sum, zip(left, reversed(right), strict=True))))
        assignments = packing.multiway_differencing(np.array(lengths), windows)
        assert sorted(np.bincount(assignments, lengths, windows)) == partitions[0]


@pytest.mark.parametrize(
    ("length", "per_window"), [(100, 1), (51, 1), (50, 2), (34, 2), (1, 100)]
)
def test_window_count_increases_until_equal_length_pieces_fit(length, per_window):
    assert (
        np.bincount(packing.assign_windows(np.full(600, length), capacity=100)).max()
        == per_window
    )


def test_piece_exceeding_capacity_raises():
    with pytest.raises(ValueError, match="cannot fit"):
        packing.assign_windows(np.array([3, 101]), capacity=100)


def test_sequences_contain_every_token_exactly_once(spark):
    actual = []
    for sequence in to_records(
        packing.pack_sequences(
            make_documents(spark, ROWS), TOKENIZER, capacity=64, pad_id=7
        )
    ):
        ids, n_tokens = (
            np.frombuffer(sequence["ids"], "<u4").tolist(),
            sequence["n_tokens"],
        )
        assert (
            ids[n_tokens:]
            == ([] if n_tokens.bit_count() == 1 else [7] * (64 - n_tokens))
            and len(ids) <= 64
        )
        actual += [
            (p["doc_id"], p["start"], ids[p["offset"] : p["offset"] + p["length"]])
            for p in sequence["pieces"]
        ]
    rows = zip(ROWS, reference_token_ids([text for _, text in ROWS]), strict=True)
    assert_same_rows(
        actual,
        [
            (row[0], start, ids[start : start + 64])
            for row, ids in rows
            for start in range(0, len(ids), 64)
        ],
    )


def test_sequence_ids_are_unique_across_shards_and_independent_of_partitioning(spark):
    pieces_df = packing.tokenize_and_split(
        make_documents(spark, ROWS), TOKENIZER, capacity=64
    )
    packed_df = packing.pack_pieces(
        pieces_df.withColumn("offset", pieces_df.start), capacity=64, shard_pieces=100
    )
    assert to_pandas(packed_df).groupby("sequence_id")["length"].sum().max() == 64
    assert_same_rows(
        packed_df,
        packing.pack_pieces(pieces_df.repartition(5), capacity=64, shard_pieces=100),
    )


def test_empty_input_returns_no_pieces(spark):
    assert packing.build_packing_plan(make_documents(spark, [])).count() == 0


def test_document_packing_covers_all_tokens_with_little_padding(spark):
    data_dir = sample_dir("sf0.01")
    doc_ids, texts = zip(
        *to_tuples(
            spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
        ),
        strict=True,
    )
    ids_by_doc = dict(zip(doc_ids, reference_token_ids(texts), strict=True))
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    pieces = to_records(packing.document_packing(spark, data_dir))
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = ids_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            doc_offsets[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(token_ids[piece["start"] :][: piece["length"]], "<u4").tobytes()
        )
        doc_offsets[piece["doc_id"]] += piece["length"]
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.985 * 2048 * len(sequence_lengths)
