import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import make_documents, replace_words, generate_text
from tests.support import assert_same_rows, to_tuples
from tocsin.llm import line_templates

FOOTER = "Follow us for more stories like this"
PASSAGE = generate_text(900, 60)
LONG = generate_text(901, 200_000)
NAMES = ["alice", "bob", "carol"]
# Maps each case name to (input text, expected cleaned text) pairs.
CASES = {
    "an exact line, however it is spaced": [
        (f"{generate_text(1, 9)}\n{FOOTER}", generate_text(1, 9)),
        (
            f"  {FOOTER}\r\n{generate_text(2, 9)}\n\n{FOOTER}\n",
            f"{generate_text(2, 9)}\n\n",
        ),
        (FOOTER, ""),
    ],
    "fields with digits": [
        (f"{n}7 people have read this on 2025-01-0{n}\nown {name}", f"own {name}")
        for n, name in enumerate(NAMES)
    ],
    "a field that varies": [
        (f"Posted by {name} in the garden forum\n{name} wrote", f"{name} wrote")
        for name in NAMES
    ],
    "a long line with a field that varies": [
        (replace_words(PASSAGE, 30, word=name), "") for name in NAMES
    ],
    "a long line with scattered fields": [
        (replace_words(generate_text(902, 60), 5, 20, 35, 50, word=name), "")
        for name in NAMES
    ],
    "a long line that varies in one passage": [
        (replace_words(generate_text(903, 60), position), "")
        for position in (31, 32, 33)
    ],
    "long lines that are half alike": [
        (replace_words(generate_text(904, 60), *range(2, 60, 2), word=name),) * 2
        for name in NAMES
    ],
    "only two documents": [
        (f"Seen in just two texts\n{name}",) * 2 for name in NAMES[:2]
    ],
    "repeats within one document": [("again and again and again\n" * 5,) * 2],
    "copies of one text": [(generate_text(3, 12),) * 2] * 4,
    "the same beginning only": [
        (f"It was {generate_text(10 + n, 6)}",) * 2 for n in range(5)
    ],
    "rows of numbers": [(f"{n} {n + 1} {n + 2} {n + 3} total",) * 2 for n in range(5)],
    "no text": [(None, None), ("", ""), (" \n", " \n")] * 3,
    "a very long line": [(f"{LONG}\n{FOOTER}", LONG)],
}


def remove_recurring_lines(df, **options):
    return line_templates.drop_lines(
        df, line_templates.find_recurring_lines(df, **options)
    )


@pytest.fixture(scope="module")
def results(spark):
    texts = [text for case in CASES.values() for text, _ in case]
    df = make_documents(
        spark,
        [
            *enumerate(texts),
            (None, f"{FOOTER}\nno id"),
            *[(-1, f"twice\n{FOOTER}")] * 2,
            (-1, "a\nb"),
        ],
    )
    return to_tuples(
        remove_recurring_lines(df)
        .select("document.doc_id", "document.text", "document.n_dropped", "text")
        .toDF(*"abcd")
    )


@pytest.mark.parametrize("case", CASES)
def test_removes_only_recurring_templates(results, case):
    cleaned_by_text = {before: after for _, before, _, after in results}
    assert [cleaned_by_text[text] for text, _ in CASES[case]] == [
        expected for _, expected in CASES[case]
    ]


def test_null_and_duplicate_ids_are_cleaned_per_row_and_preserve_columns(results):
    actual = [
        (doc_id, extra, after)
        for doc_id, _, extra, after in results
        if doc_id in (None, -1)
    ]
    expected = [(None, "no id"), (-1, "twice"), (-1, "twice"), (-1, "a\nb")]
    assert_same_rows(
        actual, [(doc_id, "own n_dropped", text) for doc_id, text in expected]
    )


def test_removes_frequent_lines_with_higher_threshold_for_short_lines(
    spark, many_slices
):
    rows = [
        (n, f"{FOOTER}\n{generate_text(n, 8)}\n{'Yes.' if n < 4 else 'Home'}")
        for n in range(1000)
    ]
    expected = [
        (n, generate_text(n, 8) + "\nYes." * (n < 4), 1 + (n >= 4)) for n in range(1000)
    ]
    assert_same_rows(
        remove_recurring_lines(make_documents(spark, rows)).select(
            "document.doc_id", "text", "n_dropped"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "others",
    [
        [],
        [generate_text(n, 8) for n in range(100, 2100)],
        [generate_text(100, 8)] * 2000,
    ],
    ids=["none", "unrelated", "copies"],
)
def test_short_line_removal_is_independent_of_unrelated_documents(spark, others):
    bodies = [generate_text(n, 8) + "\nYes." * (n < 4) for n in range(5)]
    texts = [f"Read more\n{text}\nPage {n}" for n, text in enumerate(bodies)]
    df = make_documents(spark, list(enumerate(texts + others)))
    assert_same_rows(
        remove_recurring_lines(df).select("document.doc_id", "text"),
        list(enumerate(bodies + others)),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_recurring_lines(make_documents(spark, [])).count() == 0


def test_boilerplate_removal_drops_shared_lines_with_few_false_positives(spark, sample):
    before = dict(
        to_tuples(
            spark.read.parquet(f"{sample}/documents.parquet").select("doc_id", "text")
        )
    )
    after = dict(
        to_tuples(
            line_templates.boilerplate_removal(spark, sample).select("doc_id", "text")
        )
    )
    doc_frequency = Counter(
        line for text in set(before.values()) for line in set(text.split("\n"))
    )
    remaining = {line for text in after.values() for line in text.split("\n")}
    shared = {
        line
        for line, count in doc_frequency.items()
        if count >= 3 and len(line.split()) > 3
    }
    assert after.keys() == before.keys() and shared and not shared & remaining
    assert (
        sum(
            count == 1 and line not in remaining
            for line, count in doc_frequency.items()
        )
        <= len(doc_frequency) / 1000
    )


def reference_masked_tokens(line):
    tokens = line.split()
    masked = ["<*>" if re.search("[0-9@]", token) else token for token in tokens]
    return tuple(masked if 2 * masked.count("<*>") <= len(tokens) else tokens)


def reference_templates(tokens, distinct_lines):
    """Derive a line's templates by comparing it with every line that has the same token count and prefix."""
    leaf = [
        other
        for other in distinct_lines
        if len(other) == len(tokens) and other[:2] == tokens[:2]
    ]
    size, templates = len(tokens[2:]), []
    for n_fields in {size, min(size, 8)} - {0}:
        fields = [
            slice(2 + size * i // n_fields, 2 + size * (i + 1) // n_fields)
            for i in range(n_fields)
        ]
        support = [
            sum(other[field] == tokens[field] for other in leaf) for field in fields
        ]
        template_support = sorted(support, reverse=True)[math.ceil(n_fields * 0.6) - 1]
        template_fields = [
            tokens[field] if 2 * count > template_support else None
            for field, count in zip(fields, support, strict=True)
        ]
        if None in template_fields:
            templates.append((len(tokens), tokens[:2], *template_fields))
    return templates or [tokens]


def test_recurring_lines_match_brute_force_reference_on_random_input(spark):
    rng = random.Random(5)
    patterns = [generate_text(700 + n, 1 + n % 24).split() for n in range(70)]

    def mutate(pattern):
        mutation_rate = rng.choice([0, 0.1, 0.3, 0.7])
        replacements = [*NAMES, str(rng.randrange(99)), "a@b"]
        return " ".join(
            rng.choice(replacements) if rng.random() < mutation_rate else word
            for word in pattern
        )

    texts = ["\n".join(map(mutate, rng.choices(patterns, k=5))) for _ in range(100)]
    texts += texts[:10]
    lines = {
        (n, line_no): reference_masked_tokens(line)
        for n, text in enumerate(texts)
        for line_no, line in enumerate(text.split("\n"))
    }
    distinct_lines = set(lines.values())
    texts_by_template = defaultdict(set)
    templates = {
        tokens: reference_templates(tokens, distinct_lines) for tokens in distinct_lines
    }
    for (doc_id, _), tokens in lines.items():
        for template in templates[tokens]:
            texts_by_template[template].add(texts[doc_id])
    expected = [
        (*line_key, len(texts_by_template[template]))
        for line_key, tokens in lines.items()
        for template in templates[tokens]
        if len(texts_by_template[template]) >= (5 if len(tokens) <= 3 else 3)
    ]
    generalised = [
        row for row in expected if templates[lines[row[:2]]] != [lines[row[:2]]]
    ]
    assert 10 < len(generalised) < len(expected) < len(lines)
    recurring_df = line_templates.find_recurring_lines(
        make_documents(spark, list(enumerate(texts)))
    )
    assert_same_rows(recurring_df.select("doc_id", "line_no", "n_texts"), expected)
