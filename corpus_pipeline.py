"""Pipeline from raw documents to packed training sequences: ``python corpus_pipeline.py INPUT OUTPUT``.

Each stage reads the full output of the previous stage. All but the last preserve their input columns, including extra
columns of any name. Every stage processes texts of any length without truncation and supports empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    length,
    max_by,
    struct,
    when,
    xxhash64,
)

from tocsin.llm.classifiers import fit_language_model, identify_languages
from tocsin.llm.decontamination import find_leaks
from tocsin.llm.groups import BROADCAST_ROWS
from tocsin.llm.line_templates import drop_lines, find_recurring_lines
from tocsin.llm.near_duplicates import jaccard_components
from tocsin.llm.packing import pack_sequences, build_packing_plan
from tocsin.llm.text_batches import use_small_batches
from tocsin.sources import store


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or does not clearly match one of the languages in ``lang``.

    A null ``lang`` only excludes a document from model training. With fewer than two languages to distinguish,
    every text that contains a letter is kept. Duplicate rows are either all kept or all dropped.
    """
    use_small_batches(spark)
    predictions = identify_languages(docs, fit_language_model(docs))
    return predictions.filter(~col("ambiguous")).select("document.*")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents, drop documents left blank, and update ``n_chars``.

    Each template is kept in the document with the smallest id. Otherwise every copy of a text duplicated with small
    edits would be removed. Null and empty texts pass through unchanged, and duplicate rows are cleaned identically.
    """
    boilerplate_lines = find_recurring_lines(docs).filter(
        ~col("doc_id").eqNullSafe(col("first_doc_id"))
    )
    is_untouched = col("n_dropped") == 0
    n_chars = when(is_untouched, col("document.n_chars")).otherwise(length("text"))
    cleaned_doc = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return (
        drop_lines(docs, boilerplate_lines)
        .select(
            is_untouched.alias("is_untouched"),
            explode(array(cleaned_doc)).alias("document"),
        )
        .filter(col("is_untouched") | col("document.text").rlike(r"\S"))
        .select("document.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates.

    Near-duplicates have a Jaccard similarity of at least 80% on five-word shingles. Null and blank texts belong to no
    component and are kept. Rows with a null id are dropped. For duplicate ids, one row with the longest text is kept.
    """
    use_small_batches(spark)
    components = jaccard_components(docs, shingle_words=5, min_percent=80)
    near_duplicates = (
        components.filter(col("doc_id") != col("component_id"))
        .select("doc_id")
        .checkpoint()
    )
    duplicate_ids = (
        docs.select("doc_id")
        .groupBy("doc_id")
        .count()
        .filter(col("count") > 1)
        .drop("count")
        .checkpoint()
    )
    if near_duplicates.count() + duplicate_ids.count() <= BROADCAST_ROWS:
        near_duplicates = broadcast(near_duplicates)
        duplicate_ids = broadcast(duplicate_ids)

    filtered_docs = docs.filter(col("doc_id").isNotNull()).join(
        near_duplicates, "doc_id", "anti"
    )
    sort_key = struct(length("text"), "text", "lang", "source", "n_chars")
    deduped_docs = (
        filtered_docs.join(duplicate_ids, "doc_id", "semi")
        .select("doc_id", sort_key.alias("preference"), struct("*").alias("document"))
        .groupBy("doc_id")
        .agg(max_by("document", "preference").alias("document"))
        .select("document.*")
    )
    quoted_cols = ["`" + name.replace("`", "``") + "`" for name in docs.columns]
    return (
        filtered_docs.join(duplicate_ids, "doc_id", "anti")
        .select(quoted_cols)
        .union(deduped_docs.select(quoted_cols))
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Each row is checked on its own text, even if its id is null or duplicated. Null and empty texts are kept.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = (
        find_leaks(docs, benchmark)
        .select(struct("doc_id", "text_key").alias("key"))
        .distinct()
        .checkpoint()
    )
    if leaks.count() <= BROADCAST_ROWS:
        leaks = broadcast(leaks)
    join_key = struct("doc_id", xxhash64("text").alias("text_key"))
    keyed_docs = docs.select(join_key.alias("key"), struct("*").alias("document"))
    return keyed_docs.join(leaks, "key", "anti").select("document.*")


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Plan how to pack all rows into 2,048-token sequences, with one row per chunk. Null text is treated as empty."""
    use_small_batches(spark)
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_clear_languages),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the output of the last stage.

    Each stage writes a Parquet table named after it in ``output_dir``, which defaults to a scratch directory.
    """
    output_dir = output_dir or store.create_scratch_dir(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def write_sequences(spark: SparkSession, output_dir: str, tokenizer_path: str) -> None:
    """Write padded token id sequences for the documents retained by ``run``, whose last stage only builds a plan."""
    use_small_batches(spark)
    cleaned_docs = spark.read.parquet(f"{output_dir}/{STAGES[-2][0]}")
    pack_sequences(cleaned_docs, tokenizer_path).write.parquet(
        f"{output_dir}/sequences"
    )


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Clean, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    parser.add_argument(
        "--tokenizer",
        help="a tokenizer file; with it, the padded token ids go to OUTPUT/sequences",
    )
    arguments = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus-pipeline")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    run(session, arguments.input, arguments.output)
    if arguments.tokenizer:
        write_sequences(session, arguments.output, arguments.tokenizer)
