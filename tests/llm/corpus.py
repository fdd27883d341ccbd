"""Synthetic texts and document DataFrames for the corpus tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Syllables used to generate words in each synthetic language.
SYLLABLES = {
    "aa": "ba be bi da de di ga ge gi la le li ma me mi".split(),
    "bb": "ko ku po pu to tu ro ru so su kr pr tr sk sp".split(),
    "cc": "zé zè vé vè jé jè ché chè fé fè né nè xé xè yé".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    document key count score lines dropped n_dropped n_rows salt words shingles content text_key component_id
    start length offset sequence_id ids nearest ambiguous lang_pred is_untouched preference payload digest license
    meta.url
""".split()


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, word: str = "edit") -> str:
    """Replace the words at the given positions with ``word``."""
    return " ".join(
        word if position in positions else original
        for position, original in enumerate(text.split(" "))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build documents from (doc_id, text) or (doc_id, text, lang) rows, adding columns with conflicting names."""
    full_rows = [
        (doc_id, text, *(lang or [None]), None, None if text is None else len(text))
        for doc_id, text, *lang in rows
    ]
    return with_conflicting_columns(table(spark, full_rows, DOCUMENT_SCHEMA))


def reference_connected_components(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_spelling_variants(counts: dict[str, int]) -> list[tuple]:
    """Return (word, preferred form, root, count, neighbour count, form count) by trying every single-character edit."""
    alphabet, neighbours = set("".join(counts)), {}
    for word in counts:
        splits = [
            (word[:i], word[i + width :])
            for i in range(len(word) + 1)
            for width in (0, 1)
        ]
        edits = {
            prefix + letter + suffix
            for prefix, suffix in splits
            for letter in ["", *alphabet]
        }
        neighbours[word] = sorted(
            (-counts[variant], variant)
            for variant in edits - {word}
            if variant in counts
        )
    forms = {
        word: ranked[0][1]
        for word, ranked in neighbours.items()
        if ranked and -ranked[0][0] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (
            word,
            forms.get(word),
            find_root(word),
            count,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, count in counts.items()
    ]
