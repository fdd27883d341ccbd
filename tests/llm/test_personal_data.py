"""All addresses and numbers in these tests are synthetic."""

import hashlib
import random
import re
import time

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_documents
from tests.support import assert_same_rows, to_records
from tocsin.llm.personal_data import (
    PII_KINDS,
    document_personal_data,
    find_personal_data,
    redact_personal_data,
    find_spans,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
OBFUSCATION_CASES = [
    ("email", "jo.doe [at] example [dot] org", "jo.doe@example.org"),
    ("email", "jo dot doe AT mail dot example DOT org", "jo.doe@mail.example.org"),
    ("email", "jo(at)example{.}org", "jo@example.org"),
    ("email", "jo @ example.org", "jo@example.org"),
    ("email", "&#106;o&#x40;example&period;or&#103;", "jo@example.org"),
    ("email", "jo%40example.org", "jo@example.org"),
    ("email", "јо@ехample.org", "jo@example.org"),
    ("email", "ｊｏ＠𝐞𝐱𝐚𝐦𝐩𝐥𝐞。org", "jo@example.org"),
    ("email", "j\u200bo\u200b\u200b[аt]\u00adexample.org", "jo@example.org"),
    ("email", "j o @ e x a m p l e . o r g", "jo@example.org"),
    ("email", "j @ example.org", "j@example.org"),
    (
        "ip",
        "one hundred and ninety-two dot zero dot two dot two hundred",
        "192.0.2.200",
    ),
    ("ip", "l92.O.2.1O", "192.0.2.10"),
    ("card", "forty-one eleven 11l1 double eleven 1111", "4111 1111 1111 1111"),
    ("phone", "plus one two oh two five fifty five 01 nineteen", "+1202555 01 19"),
    ("phone", "+ 1 2 0 2 5 5 5 0 1 9 9", "+12025550199"),
    ("ip", "192[.]0[.]2[.]17", "192.0.2.17"),
    ("ip", "one nine two dot zero dot two dot Seven", "192.0.2.7"),
    ("card", "four triple one 1111 double one double one ١١١١", "4111 1111 1111 1111"),
    ("card", "4111–1111–1111\u00a0111①", "4111-1111-1111 1111"),
    ("phone", "plus one (202) five-five-five 01 nine nine", "+1 (202) 555 01 99"),
]


def reference_spans(text):
    """Find PII spans using naive regexes, without regard for performance."""
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(char) for char in reversed(match[0]) if char.isdigit()]
            luhn = sum(digits[::2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[1::2]
            )
            if {
                "email": True,
                "ip": kind == "ip" and max(map(int, match[0].split("."))) <= 255,
                "card": 12 <= len(digits) <= 19 and luhn % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }[kind]:
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def test_plain_spans_match_reference_regexes():
    rng, kinds = random.Random(4), set()
    fragments = [
        *"@@..+- (a%é😀0123",
        "0",
        "25",
        "256",
        "1.2",
        "0000",
        "4111",
        "x.y",
        " dot ",
        "\u200b",
        "one ",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 30)))
        assert [
            span[:3] for span in find_spans(text) if not span[3]
        ] == reference_spans(text)
        kinds.update(kind for kind, *_ in reference_spans(text))
    assert kinds == set(PII_KINDS)


def test_obfuscated_identifiers_map_to_original_offsets():
    text, expected = "", []
    for kind, obfuscated, normalised in OBFUSCATION_CASES * 2:
        text += "😀 two\u200b things &#38; so: \u200b"
        expected.append(
            (kind, len(text), len(text) + len(obfuscated), True, normalised)
        )
        text += obfuscated + "\u200b; "
    assert find_spans(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org at noon.",
        "One plus two is three.",
        "We met at home. Dot came too.",
        "Привет, мир. ①②",
        "Oh, nineteen eighty-four had three hundred and sixty-six days.",
        "Steps 1. 2. 3. 4. and parts I.II.III.I go with a b c and x + y.",
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert find_spans(text) == []


def test_reports_both_plain_span_and_overlapping_normalised_span():
    assert [span[1:] for span in find_spans("jo dot doe@example.org")] == [
        (0, 22, True, "jo.doe@example.org"),
        (7, 22, False, "doe@example.org"),
    ]


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "7",
        "1.",
        "a@",
        "@a.a",
        "+1 ",
        " ",
        " at a",
        "one ",
        "\u200ba",
        "[",
        "-",
        "l",
        "1O",
        "a ",
        "twenty-",
    ],
)
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    assert find_spans(unit * 200_000 + "\njo@example.org")[-1][4] == "jo@example.org"
    assert time.process_time() - start_time < 15


def test_detection_and_redaction_handle_duplicate_null_and_empty_rows(spark):
    text = "Write to jo [at] example.org or 192.0.2.1@example.org!"
    df = make_documents(
        spark, [(1, text), (1, text), (None, "+12025550199"), (2, None), (3, "")]
    )
    detected_df = find_personal_data(df).select("doc_id", "spans.kind")
    assert_same_rows(
        detected_df,
        [(1, ["email", "email", "ip"])] * 2 + [(None, ["phone"]), (2, []), (3, [])],
    )
    expected = [("Write to [EMAIL] or [EMAIL]!",)] * 2 + [("[PHONE]",), (None,), ("",)]
    assert_same_rows(df.select(redact_personal_data("text")), expected)
    assert find_personal_data(make_documents(spark, [])).isEmpty()


def test_summary_counts_and_lists_spans_per_document(spark, sample):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }
    rows = to_records(document_personal_data(spark, sample))
    assert len(rows) == len(texts) and any(row["spans"] for row in rows)
    for row in rows:
        spans = reference_spans(texts[row["doc_id"]])
        serialised = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (row["spans"], row["base_sha256"]) == (
            serialised,
            hashlib.sha256(serialised.encode()).hexdigest(),
        )
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            serialised.count(kind) for kind in PII_KINDS
        ]
