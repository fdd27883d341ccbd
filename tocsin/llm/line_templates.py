"""Remove boilerplate lines whose template recurs across documents.

Templates are mined with a fixed-depth parse tree, as in the Drain log parser (He et al., 2017). Each line is routed
to a leaf by its token count and then its leading tokens. Its remaining fields are compared by position with those of
the other lines in the leaf, and fields that vary become wildcards::

    Posted by alice in the garden forum at 09:15
    Posted by bob in the garden forum at 17:40       ->    Posted by <*> in the garden forum at <*>

Lines in a leaf are compared using aggregate counts rather than sequentially, so the result is independent of row order
and no leaf has to fit in a single task. Until the final step, lines are represented only by their token hashes.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    floor,
    get,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tocsin.llm.groups import BROADCAST_ROWS, salted_join_totals
from tocsin.sources import store

WILDCARD = "<*>"
# Tokens containing a digit or @ (numbers, dates, versions, addresses) are masked as variables up front.
VARIABLE_CHAR_PATTERN = r"[\d@]"
VARIABLE_TOKEN_PATTERN = r"(?<!\S)[^\s\d@]*+[\d@]\S*+"

LEADING_TOKENS = 2
SPANS = 8
SHORT_LINE_TOKENS = 3


def parse_lines(
    documents: DataFrame, leading_tokens: int = LEADING_TOKENS
) -> DataFrame:
    """Return one row per non-blank line, with its parse tree ``leaf`` and hashed ``fields``.

    Each token after the leading tokens is one field. A line consisting mostly of variables is treated as data and is
    not masked.
    """
    lines = documents.select(
        "doc_id", xxhash64("text").alias("text_key"), "text"
    ).select(
        "doc_id", "text_key", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    line, token_pattern = col("line"), lit(r"\S+")
    should_mask = line.rlike(VARIABLE_CHAR_PATTERN) & (
        2 * regexp_count(line, lit(VARIABLE_TOKEN_PATTERN))
        <= regexp_count(line, token_pattern)
    )
    masked = when(
        should_mask, regexp_replace(line, VARIABLE_TOKEN_PATTERN, WILDCARD)
    ).otherwise(line)
    tokenized = lines.select(
        "doc_id",
        "text_key",
        "line_no",
        explode(array(regexp_extract_all(masked, token_pattern, 0))).alias("tokens"),
    )

    n_tokens = size("tokens")
    return tokenized.filter(n_tokens > 0).select(
        "doc_id",
        "text_key",
        "line_no",
        (n_tokens <= SHORT_LINE_TOKENS).alias("is_short"),
        xxhash64(n_tokens, F.slice("tokens", 1, leading_tokens)).alias("leaf"),
        transform(
            F.slice("tokens", leading_tokens + 1, n_tokens), lambda field: F.hash(field)
        ).alias("fields"),
    )


def infer_templates(lines: DataFrame, similarity: float) -> DataFrame:
    """Infer ``templates`` for each distinct line (keyed by ``wording``) that has a variable field.

    A field's support is the number of distinct lines in the leaf with the same value at the same position. The top
    ``similarity`` fraction of a line's fields, ranked by support, is treated as constant, and the lowest support among
    them is the baseline. Fields with at most half the baseline support are variable and become wildcards.

    Every line is compared token by token. Lines with more than SPANS fields are also compared as SPANS evenly sized
    spans, which groups lines that vary in the same region but at different token positions.
    """
    n_fields = size("fields")
    boundaries = [floor(n_fields / SPANS * k) for k in range(SPANS + 1)]
    spans = array(
        *(
            F.hash(F.slice("fields", start + 1, end - start))
            for start, end in pairwise(boundaries)
        )
    )
    representations = when(n_fields > SPANS, array("fields", spans)).otherwise(
        array("fields")
    )
    distinct_lines = (
        lines.select("wording", "leaf", "fields")
        .distinct()
        .withColumn("fields", explode(representations))
    )
    field_values = distinct_lines.select(
        "wording",
        "leaf",
        n_fields.alias("n_fields"),
        posexplode("fields").alias("place", "value"),
    ).select(
        "wording",
        "n_fields",
        xxhash64("leaf", "n_fields", "place", "value").alias("cell"),
    )
    support_counts = field_values.groupBy("cell").agg(count("*").alias("n_rows"))
    ranked_fields = (
        salted_join_totals(
            field_values,
            support_counts,
            ["cell"],
            by="wording",
            wanted=col("n_rows") > 1,
        )
        .groupBy(
            "wording",
            ceil(col("n_fields") * similarity).cast("int").alias("frame_fields"),
            "n_fields",
        )
        .agg(
            sort_array(collect_list(struct("n_rows", "cell")), asc=False).alias("cells")
        )
    )
    baseline_support = get("cells", col("frame_fields") - 1)["n_rows"]
    constant_fields = F.filter(
        "cells", lambda field: 2 * field["n_rows"] > baseline_support
    )["cell"]
    return (
        ranked_fields.filter(size(constant_fields).between(1, col("n_fields") - 1))
        .groupBy("wording")
        .agg(collect_list(xxhash64(sort_array(constant_fields))).alias("templates"))
    )


def find_recurring_lines(
    documents: DataFrame,
    min_documents: int = 3,
    min_short_documents: int = 5,
    similarity: float = 0.6,
    leading_tokens: int = LEADING_TOKENS,
) -> DataFrame:
    """Find lines whose ``template`` occurs in at least ``min_documents`` distinct texts, counted in ``n_texts``.

    Lines of up to three tokens can recur by chance, so they must also appear in ``min_short_documents`` texts. Neither
    threshold scales with corpus size. Exact duplicates of a text count once and are left to near-duplicate removal.
    ``first_doc_id`` is the smallest id with the template. A line with two recurring templates gets one row for each.
    """
    spark = documents.sparkSession
    scratch_dir = store.create_scratch_dir(spark)
    parsed = parse_lines(documents, leading_tokens)
    parsed.write.parquet(f"{scratch_dir}/lines")
    lines = spark.read.schema(parsed.schema).parquet(f"{scratch_dir}/lines")

    leaf_counts = lines.groupBy("leaf").agg(count("*").alias("n_rows"))
    candidates = (
        salted_join_totals(
            lines,
            leaf_counts,
            ["leaf"],
            by="doc_id",
            wanted=col("n_rows") >= min_documents,
        )
        .drop("n_rows")
        .withColumn("wording", xxhash64("leaf", "fields"))
        .checkpoint()
    )

    distinct_lines = candidates.groupBy("wording").agg(count("*").alias("n_rows"))
    distinct_lines = distinct_lines.join(
        infer_templates(candidates, similarity), "wording", "left"
    )
    template = explode(coalesce("templates", array("wording")))
    templated_lines = (
        salted_join_totals(
            candidates,
            distinct_lines,
            ["wording"],
            by="doc_id",
            wanted=col("templates").isNotNull(),
            how="left",
        )
        .select("doc_id", "text_key", "line_no", "is_short", template.alias("template"))
        .checkpoint()
    )

    short_line_threshold = max(min_documents, min_short_documents)
    template_stats = templated_lines.groupBy("template").agg(
        count_distinct("text_key").alias("n_texts"),
        when(bool_or("is_short"), short_line_threshold)
        .otherwise(min_documents)
        .alias("needed"),
        F.min("doc_id").alias("first_doc_id"),
        count("*").alias("n_rows"),
    )
    is_recurring = col("n_texts") >= col("needed")
    return salted_join_totals(
        templated_lines, template_stats, ["template"], by="doc_id", wanted=is_recurring
    ).select("doc_id", "text_key", "line_no", "template", "n_texts", "first_doc_id")


def drop_lines(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each row of ``documents`` as a ``document`` struct, plus its ``text`` with the given lines removed.

    ``lines`` holds rows from ``find_recurring_lines``; ``n_dropped`` counts the removed lines. All other lines,
    including blank ones, are preserved, so null or empty text is unchanged and boilerplate-only text becomes empty.
    The join key is the id and text hash, so rows with null ids, duplicate ids or duplicate content each have their own
    lines removed. Empty input returns no rows. Texts are never truncated, and other columns are preserved in
    ``document`` regardless of their names.
    """
    lines_to_drop = lines.groupBy(struct("doc_id", "text_key").alias("key")).agg(
        collect_set("line_no").alias("dropped")
    )
    lines_to_drop = lines_to_drop.checkpoint()
    if (lines_to_drop.agg(F.sum(size("dropped"))).first()[0] or 0) <= BROADCAST_ROWS:
        lines_to_drop = broadcast(lines_to_drop)

    join_key = struct("doc_id", xxhash64("text").alias("text_key"))
    has_dropped_lines = col("dropped").isNotNull()
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(retained_indices, lambda line_no: col("lines")[line_no]), "\n"
    )
    return (
        documents.select(join_key.alias("key"), struct("*").alias("document"))
        .join(lines_to_drop, "key", "left")
        .withColumn("lines", when(has_dropped_lines, split("document.text", "\n")))
        .select(
            "document",
            when(has_dropped_lines, cleaned_text)
            .otherwise(col("document.text"))
            .alias("text"),
            when(has_dropped_lines, size("dropped")).otherwise(0).alias("n_dropped"),
        )
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines whose template recurs across documents."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    return drop_lines(documents, find_recurring_lines(documents)).select(
        "document.doc_id", "text", "n_dropped"
    )
