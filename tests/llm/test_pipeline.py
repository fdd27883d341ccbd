import os

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_documents,
    replace_words,
    generate_text,
)
from tests.support import assert_same_rows, to_records, table
from tocsin.llm import line_templates, near_duplicates

FOOTER = "bada lile gimi mabe dege"
ITEM = generate_text(700, 20)
ORIGINAL = generate_text(701, 120)
CLEAN_ROWS = [
    (100 + n, generate_text(n, 40, language), language)
    for n, language in enumerate(["aa", "bb"] * 10)
]
DIRTY_ROWS = [
    (1, None, "aa"),
    (2, "", None),
    (3, "1234 !?", "bb"),
    (4, f"{generate_text(1, 300)} {generate_text(1, 300, 'bb')}", None),
    *[(10 + n, f"{generate_text(710 + n, 30)}\n{FOOTER}", "aa") for n in range(3)],
    (13, FOOTER, "aa"),
    (20, ORIGINAL, "aa"),
    (21, ORIGINAL, "aa"),
    (22, replace_words(ORIGINAL, 60), None),
    (30, f"{generate_text(720, 50)} {ITEM} {generate_text(721, 50)}", "aa"),
    *[(40, generate_text(730, 30), "aa")] * 2,
    (40, generate_text(731, 10), "aa"),
    (None, generate_text(732, 30), "aa"),
    (50, generate_text(733, 60_000), None),
]


def run_pipeline(spark, data_dir, rows):
    make_documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/stages")
    corpus_pipeline.write_sequences(
        spark, f"{data_dir}/stages", f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    stage_names = [*dict(corpus_pipeline.STAGES), "sequences"]
    return {
        name: to_records(spark.read.parquet(f"{data_dir}/stages/{name}"))
        for name in stage_names
    }


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return each stage's output rows, with size-based broadcast hints disabled to simulate a large corpus."""
    with pytest.MonkeyPatch.context() as patch:
        for module in (corpus_pipeline, line_templates, near_duplicates):
            patch.setattr(module, "BROADCAST_ROWS", -1)
        return run_pipeline(
            spark, tmp_path_factory.mktemp("corpus"), CLEAN_ROWS + DIRTY_ROWS
        )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("language_id", [10, 11, 12, 13, 20, 21, 22, 30, 40, 40, 40, None, 50]),
        ("line_dedup", [10, 11, 12, 20, 21, 22, 30, 40, 40, 40, None, 50]),
        ("near_duplicates", [10, 11, 12, 20, 30, 40, 50]),
        ("decontamination", [10, 11, 12, 20, 40, 50]),
    ],
)
def test_each_stage_filters_expected_rows_and_preserves_columns(stages, stage, kept):
    assert_same_rows(
        [(row["doc_id"],) for row in stages[stage]],
        [(doc_id,) for doc_id in kept] + [row[:1] for row in CLEAN_ROWS],
    )
    for row in stages[stage]:
        assert list(row) == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            *CONFLICTING_COLUMN_NAMES,
        ]
        assert row["n_chars"] == len(row["text"]) and all(
            row[name] == f"own {name}" for name in CONFLICTING_COLUMN_NAMES
        )


def test_keeps_first_boilerplate_occurrence_and_longest_text_per_id(stages):
    texts = {row["doc_id"]: row["text"] for row in stages["decontamination"]}
    assert [doc_id for doc_id, text in texts.items() if FOOTER in text] == [10]
    assert texts[40] == generate_text(730, 30)


def test_all_remaining_documents_are_packed(stages):
    packed_doc_ids = [
        (piece["doc_id"],) for piece in stages["packing"] if piece["start"] == 0
    ]
    assert_same_rows(
        packed_doc_ids, [(row["doc_id"],) for row in stages["decontamination"]]
    )
    assert sum(row["n_tokens"] for row in stages["sequences"]) == sum(
        row["length"] for row in stages["packing"]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_keep_null_and_empty_texts(spark, sample, name, stage):
    assert_same_rows(
        stage(
            spark, make_documents(spark, [(1, None), (2, ""), (3, "")]), sample
        ).select("doc_id"),
        [(1,), (2,), (3,)],
    )


def test_empty_input_produces_empty_outputs(spark, tmp_path):
    assert not any(run_pipeline(spark, tmp_path, []).values())
