"""Transformations on the ``words`` array column, shared by chat messages and reports."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    from_json,
    get,
    lit,
    pmod,
    posexplode,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
)

MAX_INLINE_RULES = 50_000
LEMMA_BUCKETS = 1024


def apply_lexicon(
    texts: DataFrame,
    key_cols: Sequence[str],
    lexicon: DataFrame,
    stop_kind: str,
    lemmatise: bool = False,
    max_inline: int = MAX_INLINE_RULES,
) -> DataFrame:
    """Remove the lexicon's stop words of kind ``stop_kind`` and optionally lemmatise the rest, preserving word order.

    Up to ``max_inline`` rules are inlined as literals, which avoids a shuffle. A larger lexicon is joined to the
    exploded words instead, which gives the same result but requires a shuffle. ``key_cols`` must identify a text.
    """
    is_stop = col("kind") == stop_kind
    is_lemma = lit(lemmatise) & (col("kind") == "lemma") & col("lemma").isNotNull()
    rules = lexicon.filter(is_stop | is_lemma).select(
        "word", "lemma", is_stop.alias("is_stop")
    )
    inline_rules = rules.withColumn(
        "bucket", pmod(F.hash("word"), lit(LEMMA_BUCKETS))
    ).take(max_inline + 1)

    if len(inline_rules) > max_inline:
        rule_per_word = rules.groupBy("word").agg(
            F.max("is_stop").alias("is_stop"), F.max("lemma").alias("lemma")
        )
        text_id = sha2(
            to_json(struct(*key_cols), {"timestampFormat": "yyyyMMddHHmmssSSSSSSXXX"}),
            256,
        )
        keyed_df = texts.withColumn("text_id", text_id)
        rewritten_df = (
            keyed_df.select("text_id", posexplode("words").alias("position", "word"))
            .join(rule_per_word, "word", "left")
            .filter(~col("is_stop").eqNullSafe(True))
            .withColumn("word", coalesce("lemma", "word"))
            .groupBy("text_id")
            .agg(
                sort_array(collect_list(struct("position", "word")))["word"].alias(
                    "words"
                )
            )
        )
        return (
            keyed_df.drop("words")
            .join(rewritten_df, "text_id", "left")
            .withColumn("words", coalesce("words", array()))
            .select(*texts.columns)
        )

    stop_words = [rule.word for rule in inline_rules if rule.is_stop]
    words = F.filter("words", lambda word: ~word.isin(stop_words))
    if lemmatise:
        # Spark map lookups are linear scans, so hash-bucket the lemmas into many small maps.
        buckets = [{} for _ in range(LEMMA_BUCKETS)]
        for rule in inline_rules:
            if not rule.is_stop:
                buckets[rule.bucket][rule.word] = rule.lemma
        lemmas = from_json(lit(json.dumps(buckets)), "array<map<string, string>>")
        words = transform(
            words,
            lambda word: coalesce(
                try_element_at(lemmas[pmod(F.hash(word), lit(LEMMA_BUCKETS))], word),
                word,
            ),
        )
    return texts.withColumn("words", words)


def explode_ngrams(texts: DataFrame, key: str, sizes: Sequence[int]) -> DataFrame:
    """Return one row of ``key`` and ``term`` for every word n-gram of the given sizes.

    N-grams are built after exploding so that Spark uses code generation rather than interpreted array functions.
    An n-gram that would extend past the end of its text evaluates to null and is dropped.
    """
    ngrams = []
    for size in sizes:
        parts = [col("word")]
        for offset in range(1, size):
            parts += [lit(" "), get("words", col("position") + offset)]
        ngrams.append(concat(*parts))
    return (
        texts.select(key, "words", posexplode("words").alias("position", "word"))
        .select(key, explode(array(*ngrams)).alias("term"))
        .filter(col("term").isNotNull())
    )
