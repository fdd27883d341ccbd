"""Detect email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

Detection runs on the raw text, and again after a chain of transducers has reversed common obfuscations: escapes,
invisible characters, homoglyphs, spaced-out characters, spelled-out numbers, letters used as digits, and words used for
'@' and '.'. Each transducer records its edits, so a span in the normalised text maps back to its exact offsets in the
original.

All patterns run in linear time, even on long runs of letters or digits.
"""

import html
import re
import string
import unicodedata
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

PII_KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "is_disguised": pa.bool_(),
            "value": pa.string(),
        }
    )
)

EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters and CJK full stops, mapped to the ASCII characters they resemble.
HOMOGLYPHS = {
    "асеһіјорԛѕԝхуԁ": "acehijopqswxyd",
    "АВСЕНІЈКМОРЅТХУ": "ABCEHIJKMOPSTXY",
    "αικνορυχ": "aikvopux",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "。｡": "..",
}
DIGIT_WORDS = [
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
]
TEENS = [
    "ten",
    "eleven",
    "twelve",
    "thirteen",
    "fourteen",
    "fifteen",
    "sixteen",
    "seventeen",
    "eighteen",
    "nineteen",
]
TENS = ["twenty", "thirty", "forty", "fifty", "sixty", "seventy", "eighty", "ninety"]
WORD_VALUES = dict(
    zip(DIGIT_WORDS + TEENS + TENS, [*range(20), *range(20, 100, 10)], strict=True)
)
REPEAT_WORDS = {"": 1, "double ": 2, "triple ": 3}


# Detection


def is_card(found: str) -> bool:
    digits = found.replace(" ", "").replace("-", "")[::-1]
    if not 12 <= len(digits) <= 19:
        return False
    return (
        sum(map(int, digits[::2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_ip(found: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in found.split("."))


def is_phone(found: str) -> bool:
    return 9 <= sum(map(str.isdigit, found)) <= 15


def detect_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for each kind's leftmost non-overlapping matches that pass validation."""
    # Scan backwards from each '@' for the local part, no further than the previous address or the previous '@'.
    lower_bound = 0
    for domain in DOMAIN_PATTERN.finditer(text):
        start = lower_bound + len(
            text[lower_bound : domain.start()].rstrip(EMAIL_LOCAL_PART_CHARS)
        )
        lower_bound = domain.start()
        if start < lower_bound:
            lower_bound = domain.end()
            yield "email", start, lower_bound
    for kind, pattern, is_valid in (
        ("ip", IP_PATTERN, is_ip),
        ("card", CARD_PATTERN, is_card),
        ("phone", PHONE_PATTERN, is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


# Normalisation


def build_ascii_translation_table() -> dict[int, str]:
    """Map Unicode digits, dashes, styled letters and homoglyphs to their single-character ASCII equivalents."""
    table = {
        ord(glyph): ascii_char
        for pair in HOMOGLYPHS.items()
        for glyph, ascii_char in zip(*pair, strict=True)
    }
    for character in map(chr, range(0x80, 0x20000)):
        if character.isdecimal():
            table[ord(character)] = str(int(character))
        elif unicodedata.category(character) == "Pd":
            table[ord(character)] = "-"
        elif (
            len(normalised := unicodedata.normalize("NFKC", character)) == 1
            and normalised.isascii()
        ):
            table[ord(character)] = normalised
    return table


def spelled_number(match: re.Match) -> str:
    value = 0
    for word in match[2].lower().replace("-", " ").split():
        value = 100 * value if word == "hundred" else value + WORD_VALUES.get(word, 0)
    return str(value) * REPEAT_WORDS[match[1].lower()]


def word_alternation_pattern(words: Iterable[str]) -> str:
    return rf"(?:{'|'.join(words)})\b"


def bracketed_pattern(word: str) -> str:
    return rf" ?[\[({{<] ?(?:{word}) ?[\])}}>] ?"


ASCII_TRANSLATION_TABLE = build_ascii_translation_table()
UNUSUAL_CHAR_PATTERN = re.compile(r"[^\x00-\x7f\xc0-\xff]")
NONZERO_DIGIT_WORD_PATTERN = word_alternation_pattern(DIGIT_WORDS[1:])
BELOW_HUNDRED_PATTERN = rf"(?:{word_alternation_pattern(TENS)}(?:[ -]{NONZERO_DIGIT_WORD_PATTERN})?|{word_alternation_pattern(DIGIT_WORDS + TEENS)})"
SPELLED_NUMBER_PATTERN = rf"({'|'.join(REPEAT_WORDS)})({NONZERO_DIGIT_WORD_PATTERN} hundred\b(?: (?:and )?{BELOW_HUNDRED_PATTERN})?|{BELOW_HUNDRED_PATTERN})"
# Prefilter on the first three letters of a spelled-out number, which rejects most words quickly.
NUMBER_PREFIX_PATTERN = "".join(
    f"[{''.join(word[i : i + 1] for word in WORD_VALUES | REPEAT_WORDS)}]"
    for i in range(3)
)
# Match a space within a run of at least three space-separated single characters.
SINGLE_CHAR_PATTERN = r"[A-Za-z0-9@.+_-]"
CHAR_SPACING_PATTERN = rf" (?<=(?<!\S){SINGLE_CHAR_PATTERN} )(?={SINGLE_CHAR_PATTERN}(?!\w))(?:(?<=(?<!\S){SINGLE_CHAR_PATTERN} {SINGLE_CHAR_PATTERN} )|(?={SINGLE_CHAR_PATTERN} {SINGLE_CHAR_PATTERN}(?!\w)))"
# Match O, o, I and l used as digits, either within a numeric token or as a group between digit groups.
LOOKALIKE_NUMBER_PATTERN = r"\b(?=[0-9OoIl])(?:(?=[OoIl]*+[0-9])(?=[0-9]*+[OoIl])[0-9OoIl]++\b|(?<=[0-9][.-])[OoIl]++(?=[.-][0-9]))"
LETTER_TO_DIGIT = str.maketrans("OoIl", "0011")
OBFUSCATED_DOT_PATTERN = bracketed_pattern(r"dot|\.") + r"|(?<=\w) dot (?=\w)"

Transducer = tuple[re.Pattern, Callable[[re.Match], str]]
HIDDEN_CHAR_TRANSDUCERS: list[Transducer] = [
    (
        re.compile(r"&(?:#[0-9]{1,6}|#[xX][0-9A-Fa-f]{1,5}|commat|period|plus);"),
        lambda match: html.unescape(match[0]),
    ),
    (re.compile(r"%(40|2[BEbe])"), lambda match: chr(int(match[1], 16))),
    (re.compile(r"[\u00ad\u200b-\u200f\u2060\ufeff]+"), lambda match: ""),
]
SPELLED_CHAR_TRANSDUCERS: list[Transducer] = [
    (re.compile(CHAR_SPACING_PATTERN), lambda match: ""),
    (
        re.compile(
            rf"(?ai)\b(?={NUMBER_PREFIX_PATTERN}){SPELLED_NUMBER_PATTERN}(?:[ -](?={SPELLED_NUMBER_PATTERN}))?"
        ),
        spelled_number,
    ),
    (re.compile(r"[ -](?<=[0-9].)[Oo]h[ -](?=[0-9])"), lambda match: "0"),
    (
        re.compile(LOOKALIKE_NUMBER_PATTERN),
        lambda match: match[0].translate(LETTER_TO_DIGIT),
    ),
    (re.compile(r"(?ai)\bplus ?(?=[0-9])"), lambda match: "+"),
    # Treat a bare 'at' as an ordinary word unless the domain after it is also obfuscated.
    (
        re.compile(
            rf"(?ai){bracketed_pattern('at|@')}| @ | at (?=[\w.-]++(?:{OBFUSCATED_DOT_PATTERN}))"
        ),
        lambda match: "@",
    ),
    (re.compile(rf"(?ai){OBFUSCATED_DOT_PATTERN}"), lambda match: "."),
]


class Edits:
    """The output of one transducer, with the source and output offsets of every replacement."""

    def __init__(self, source: str, transducer: Transducer):
        pattern, replace = transducer
        segments = []
        self.before = array("q", [0])
        self.after = array("q", [0])
        for match in pattern.finditer(source):
            segments += source[self.before[-1] : match.start()], replace(match)
            start = self.after[-1] + len(segments[-2])
            self.before.extend(match.span())
            self.after.extend((start, start + len(segments[-1])))
        self.text = "".join([*segments, source[self.before[-1] :]])

    def origin(self, offset: int) -> tuple[int, int]:
        """Return the source span of the output character at ``offset``. Copied and replaced segments alternate."""
        segment_index = bisect_right(self.after, offset) - 1
        if segment_index % 2:
            return self.before[segment_index], self.before[segment_index + 1]
        start = self.before[segment_index] + offset - self.after[segment_index]
        return start, start + 1


def normalise(text: str) -> tuple[str, list[Edits]]:
    """Return the deobfuscated text and its edits. Homoglyph translation preserves offsets, so it is not recorded."""
    steps = []
    for transducer in HIDDEN_CHAR_TRANSDUCERS + SPELLED_CHAR_TRANSDUCERS:
        if (
            len(steps) == len(HIDDEN_CHAR_TRANSDUCERS)
            and not text.isascii()
            and UNUSUAL_CHAR_PATTERN.search(text)
        ):
            text = text.translate(ASCII_TRANSLATION_TABLE)
        steps.append(Edits(text, transducer))
        text = steps[-1].text
    return text, steps


def find_spans(text: str) -> list[tuple[str, int, int, bool, str]]:
    """Return the PII spans as tuples matching ``SPANS_TYPE``, sorted by start, ``PII_KINDS`` order and end."""
    spans = {
        span: (False, text[span[1] : span[2]]) for span in detect_identifiers(text)
    }
    normalised, steps = normalise(text)
    for kind, start, end in (
        detect_identifiers(normalised) if normalised != text else ()
    ):
        value = normalised[start:end]
        for step in reversed(steps):
            start = step.origin(start)[0]
            end = step.origin(end - 1)[1]
        spans.setdefault((kind, start, end), (True, value))
    return sorted(
        (span + details for span, details in spans.items()),
        key=lambda x: (x[1], PII_KINDS.index(x[0]), x[2]),
    )


def mask_text(text: str) -> str:
    segments, cursor = [], 0
    for kind, start, end, *_ in find_spans(text):
        if start >= cursor:
            segments += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])


# Operators


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``spans`` per row: ``kind``, ``start`` and exclusive ``end`` in code points, and ``value``.

    ``is_disguised`` marks spans found only in the normalised text; their value is the normalised one. Spans found in
    the raw text are always kept, so spans may overlap. Ties on start are sorted in ``PII_KINDS`` order, then shortest
    first. Texts are never truncated, and null or empty texts have no spans. Rows are processed independently, even with
    null or duplicate IDs. Other columns are ignored, empty input returns no rows, and no shuffle is needed.
    """

    @arrow_udf(from_arrow_type(SPANS_TYPE))
    def extract_spans(texts: pa.Array) -> pa.Array:
        return pa.array([find_spans(text.as_py() or "") for text in texts], SPANS_TYPE)

    return documents.select("doc_id", extract_spans("text").alias("spans"))


def redact_personal_data(text: Column | str) -> Column:
    """Replace each PII span with a placeholder such as '[EMAIL]'. Overlapping spans are merged; null stays null."""

    @arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array(
            [mask_text(value.as_py()) if value.is_valid else None for value in texts],
            pa.string(),
        )

    return mask(text)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII per document: counts and a digest of the plain spans, all spans, and the obfuscated span count."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_plain_spans(kind: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plain_spans = col("plain")
    return (
        find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
        .withColumn("plain", F.filter("spans", lambda span: ~span.is_disguised))
        .select(
            "doc_id",
            *map(count_plain_spans, PII_KINDS),
            sha2(format_spans(plain_spans), 256).alias("base_sha256"),
            format_spans(col("spans")).alias("spans"),
            (size("spans") - size(plain_spans)).cast("long").alias("n_disguised"),
        )
    )
