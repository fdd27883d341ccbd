"""Group words with their spelling variants, using an index keyed on pairs of trie nodes.

Every prefix of a word is a node in the trie of all words, and every suffix is a node in the trie of the reversed words.
Once the nodes have IDs, a position in a word is a (prefix ID, suffix ID) pair. Two words differ by one substitution if
they have the same pair around a letter, and by one insertion if the pair around a letter in one equals the pair around
a gap in the other. The IDs are not hashes and cannot collide, so this finds exactly the neighbours at edit distance 1.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain, count, islice, pairwise
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    reverse,
    spark_partition_id,
    split,
    struct,
    substring,
    translate,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tocsin.sources import store

LETTERS = r"A-Za-zÀ-ÿ"
# Size of the node ID range reserved for each range partition (slice) of the sorted words.
NODES_PER_SLICE = 1 << 40


def explode_document_words(
    documents: DataFrame, letters: str = LETTERS, min_length: int = 1
) -> DataFrame:
    """Return a ``doc_id`` and ``word`` for every run of at least ``min_length`` ``letters``, lowercasing only A-Z.

    Texts are never truncated; null or empty texts have no words. Other columns are ignored.
    """
    tokens = regexp_extract_all("text", lit(f"[{letters}]{{{min_length},}}"), 0)
    # translate() is slow, so skip it for words that are already lowercase, as most are.
    lowercased = translate("run", ascii_uppercase, ascii_lowercase)
    word = when(lower("run") == col("run"), col("run")).otherwise(lowercased)
    return documents.select("doc_id", explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def with_trie_paths(
    df: DataFrame, word_col: str, path_col: str, id_col: str
) -> DataFrame:
    """Add an ID that increases in code-point order (``id_col``) and a trie path (``path_col``) to distinct words.

    A path lists a word's node IDs from the root, covering at least every node shared with another word.
    In sorted order each word reuses a prefix of the previous path and appends new nodes, so partitions can assign IDs
    independently. Any node shared across partitions lies on the path of some partition's first word, and those few
    paths are assigned up front on the driver.
    """
    partitioned_df = (
        df.repartitionByRange(word_col)
        .sortWithinPartitions(word_col)
        .withColumns(
            {"slice_no": spark_partition_id(), id_col: monotonically_increasing_id()}
        )
        .checkpoint()
    )
    first_paths, previous, nodes, new_ids = {}, "", [0], count(1)
    for partition_id, first in sorted(
        partitioned_df.groupBy("slice_no").agg(F.min(word_col)).collect()
    ):
        prefix_len = len(commonprefix([previous, first]))
        first_paths[partition_id] = previous, nodes = first, [
            *nodes[: prefix_len + 1],
            *islice(new_ids, len(first) - prefix_len),
        ]
    boundaries = dict(
        zip(first_paths, pairwise([*first_paths.values(), ("", [0])]), strict=True)
    )
    boundaries = df.sparkSession.sparkContext.broadcast(boundaries)

    def assign_node_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        new_ids = None
        for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
            if new_ids is None:
                partition_id = batch["slice_no"][0].as_py()
                (_, nodes), (boundary_word, boundary_nodes) = boundaries.value[
                    partition_id
                ]
                new_ids = count((partition_id + 1) * NODES_PER_SLICE)
            paths = []
            lookahead_word = (
                boundary_word if next_batch is None else next_batch[word_col][0].as_py()
            )
            for word, next_word in pairwise(
                [*batch[word_col].to_pylist(), lookahead_word]
            ):
                nodes = (
                    nodes
                    + boundary_nodes[
                        len(nodes) : len(commonprefix([word, boundary_word])) + 1
                    ]
                )
                num_shared = len(commonprefix([word, next_word])) + 1
                paths.append(
                    [*nodes, *islice(new_ids, max(0, num_shared - len(nodes)))]
                )
                nodes = paths[-1][:num_shared]
            yield batch.append_column(path_col, pa.array(paths, pa.list_(pa.int64())))

    schema = StructType(
        [*partitioned_df.schema, StructField(path_col, ArrayType(LongType()))]
    )
    return partitioned_df.mapInArrow(assign_node_ids, schema).drop("slice_no")


def explode_node_pairs(words: DataFrame) -> DataFrame:
    """Return the ``prefix`` and ``suffix`` nodes around each letter and gap, given forward and backward trie paths.

    Deleting any letter from a run of identical letters gives the same word, so only the first (``starts_run``) may
    match a gap.
    """
    length = F.length("word")
    forward = col("forward")
    backward = col("backward")

    def build_node_pairs(width: int) -> Column:
        # Restrict to the positions where both the prefix and suffix nodes are on the paths.
        start = greatest(length - width - F.size(backward) + 1, lit(0))
        size = greatest(least(F.size(forward), length - width + 1) - start, lit(0))
        suffixes = reverse(
            F.slice(backward, greatest(length - width - start - size + 2, lit(1)), size)
        )
        letters, previous_letters = [
            split(substring(name, start + 1, size), "") for name in ("word", "shifted")
        ]
        return arrays_zip(
            F.slice(forward, start + 1, size).alias("prefix"),
            suffixes.alias("suffix"),
            F.slice(
                zip_with(letters, previous_letters, lambda x, y: x != y),
                1,
                size * width,
            ).alias("starts_run"),
        )

    sentinel_char = when(col("word").startswith("a"), "b").otherwise("a")
    return (
        words.withColumn("shifted", concat(sentinel_char, "word"))
        .select(
            "word_no", "n", inline(concat(build_node_pairs(1), build_node_pairs(0)))
        )
        .withColumn("is_gap", col("starts_run").isNull())
    )


def with_roots(words: DataFrame) -> DataFrame:
    """Add ``form`` and ``root`` by breadth-first traversal from the root words, whose ``form_no`` is null.

    Each iteration joins forms to their direct variants, so fan-out is small. Word counts fall geometrically with depth.
    """
    is_root = col("form_no").isNull()
    levels = [
        words.filter(is_root).withColumns(
            {"form": lit(None).cast("string"), "root": col("word")}
        )
    ]
    while not levels[-1].isEmpty():
        forms = levels[-1].select(
            col("word_no").alias("form_no"), col("word").alias("form"), "root"
        )
        levels.append(words.filter(~is_root).join(forms, "form_no").checkpoint())
    return reduce(DataFrame.unionByName, levels)


def group_variants(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and count ``n`` >= ``min_count``.

    ``n_near`` counts the other qualifying words at edit distance 1 (one code point inserted, deleted or substituted).
    The most frequent of these, with ties broken by code-point order, is the word's ``form`` if its count ``form_n`` is
    at least ``ratio`` times the word's; otherwise both are null. ``root`` is the last word in the chain of forms.

    Each input row is one occurrence, and words may be of any length. Null words and other columns are ignored, and
    empty input returns no rows. Each node pair is shared by at most (alphabet size + 1) words, and neighbours are
    counted without materialising word pairs.
    """
    if ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variants, or following forms would never end."
        )
    store.ensure_checkpoint_dir(occurrences.sparkSession)
    word_counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(col("n") >= min_count)
        .checkpoint()
    )
    words = with_trie_paths(word_counts, "word", "forward", "word_no").checkpoint()
    paths_df = with_trie_paths(
        words.withColumn("reversed", reverse("word")),
        "reversed",
        "backward",
        "reversed_no",
    )

    is_gap = col("is_gap")
    starts_run = col("starts_run")
    pair_window = Window.partitionBy("prefix", "suffix")
    num_gaps, num_letters, num_runs = [
        count_if(flag).over(pair_window) for flag in (is_gap, ~is_gap, starts_run)
    ]
    n_near = (
        when(is_gap, num_runs)
        .when(starts_run, num_letters - 1 + num_gaps)
        .otherwise(num_letters - 1)
    )
    # Words sharing a node pair are all neighbours. A word may rank first itself, but then no other can be its form.
    best_candidate = F.max(struct("n", (-col("word_no")).alias("earliness"))).over(
        pair_window
    )
    neighbours = (
        explode_node_pairs(paths_df)
        .select("word_no", n_near.alias("n_near"), best_candidate.alias("best"))
        .filter(col("n_near") > 0)
        .groupBy("word_no")
        .agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))
    )

    form = when(col("best.n") >= ratio * col("n"), col("best"))
    linked_df = words.join(neighbours, "word_no", "left").select(
        "word_no",
        "word",
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        (-form["earliness"]).alias("form_no"),
        form["n"].alias("form_n"),
    )
    return with_roots(linked_df.checkpoint()).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )
