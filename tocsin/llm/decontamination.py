"""Detect benchmark contamination in documents using SimHash and multi-index hashing (Norouzi et al., 2012).

1. Compute a 64-bit SimHash for sliding word windows over every text, with window sizes close to the item lengths.
2. Split each fingerprint into four blocks. Two fingerprints within Hamming distance ``radius`` differ by at most
   ``radius // 4`` bits in some block, so indexing the items' blocks with all such bit flips finds every such pair.
3. Around each matching window, compare every item-length span with the item by exact weighted shingle overlap.

The corpus is only scanned: just the candidate passages around matching windows are shuffled.
"""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    bit_count,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    get,
    greatest,
    inline,
    lag,
    least,
    length,
    lit,
    log1p,
    lower,
    map_from_entries,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tocsin.llm.groups import BROADCAST_ROWS, salted_join_totals
from tocsin.sources import store

SHINGLE_WORDS = 5
SIMILARITY_DIGITS = 9
SHORT_WORD_LETTERS = 3
BLOCKS, BLOCK_BITS = 4, 16
# Each item is indexed at nearly its full length, and at up to this fraction of it to catch truncated copies.
WINDOW_FRACTION = 0.8
# Both lengths are rounded down to one of these sizes. All are odd, so the per-bit majority vote cannot tie.
WINDOW_SIZES = (1, 3, 5, 7, 9, 11, 15, 19, 25, 31, 39, 49, 63)
# Thai and Lao, Myanmar, Khmer, kana and Han, which are written without spaces.
UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}"


def split_words(text_col: str) -> Column:
    """Tokenise text into lower-case alphanumeric words, so matching ignores case, punctuation and whitespace.

    In scripts written without spaces, each character is a word.
    """
    return regexp_extract_all(
        lower(text_col),
        lit(rf"[\p{{L}}\p{{N}}&&[^{UNSPACED_SCRIPT_RANGES}]]+|[\p{{L}}\p{{N}}]"),
        0,
    )


def explode_shingles(texts: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per SHINGLE_WORDS-word shingle, with its ``start`` and its hash ``shingle``.

    The shingle size is capped at the item's ``n_words``. A text shorter than that yields a single partial shingle.
    """
    size = least(col("n_words"), lit(SHINGLE_WORDS))
    start = col("start")
    last_start = greatest(F.size("words") - size, lit(0))
    shingle = xxhash64(
        *(when(size > k, get("words", start + k)) for k in range(SHINGLE_WORDS))
    )
    return texts.withColumn("start", explode(sequence(lit(0), last_start))).withColumn(
        "shingle", shingle
    )


def hash_words(words_col: str) -> Column:
    """Hash each word. Short words are so common they would make all windows similar, so they are hashed as bigrams."""

    def hash_word(word: Column, next_word: Column) -> Column:
        return when(
            length(word) <= SHORT_WORD_LETTERS, xxhash64(word, next_word)
        ).otherwise(xxhash64(word))

    return zip_with(words_col, F.slice(words_col, 2, F.size(words_col)), hash_word)


def explode_window_fingerprints(
    texts: DataFrame, sizes: list[int], stride: int
) -> DataFrame:
    """Explode ``hashes`` into one row per window, with ``start``, ``size_no`` (index in ``sizes``) and ``fingerprint``.

    A fingerprint bit is set if it is set in most of the window's word hashes. The 64 counters are bit-sliced: column
    ``count_k`` holds bit k of every counter, so a few bitwise operations add a word to all of them at once. Each
    window size extends the counts of the previous one. Windows that run past the end of the text are zero-padded.

    The counter inputs must be non-nullable. Null checks would make the generated method too large for the JVM to
    JIT-compile, and three times slower.
    """
    hashes, start = col("hashes"), col("start")
    padding = lit([0] * WINDOW_SIZES[-1])
    last_start = greatest(F.size(hashes) - WINDOW_SIZES[-1] - sizes[0], lit(0))
    windows = (
        texts.withColumn("hashes", coalesce(concat(hashes, padding), padding))
        .withColumn("start", explode(sequence(lit(0), last_start, lit(stride))))
        .withColumns({"count_0": hashes[start], "fingerprint_1": hashes[start]})
    )
    bit_slices = [col("count_0")]
    for size in range(3, sizes[-1] + 1, 2):
        first = hashes[start + (size - 2)]
        second = hashes[start + (size - 1)]
        parity = first.bitwiseXOR(second)
        sums, carry = [bit_slices[0].bitwiseXOR(parity)], first.bitwiseAND(
            second
        ).bitwiseOR(bit_slices[0].bitwiseAND(parity))
        for bit_slice in bit_slices[1:]:
            sums.append(bit_slice.bitwiseXOR(carry))
            carry = bit_slice.bitwiseAND(carry)
        counts = {
            f"count_{k}": bit_slice
            for k, bit_slice in enumerate([*sums, carry][: size.bit_length()])
        }
        windows = windows.withColumns(counts)
        bit_slices = [col(name) for name in counts]

        if size in sizes:
            # Compare the counters with the majority threshold, from least to most significant bit.
            majority = (size + 1) // 2
            has_majority = lit(-1).cast("bigint")
            for k, bit_slice in enumerate(bit_slices):
                has_majority = (
                    bit_slice.bitwiseAND(has_majority)
                    if majority >> k & 1
                    else bit_slice.bitwiseOR(has_majority)
                )
            windows = windows.withColumn(f"fingerprint_{size}", has_majority)

    fingerprints = array(*(f"fingerprint_{size}" for size in sizes))
    return windows.select(
        *texts.columns,
        "start",
        posexplode(fingerprints).alias("size_no", "fingerprint"),
    )


def explode_block_keys(fingerprints: DataFrame, max_bit_flips: int = 0) -> DataFrame:
    """Explode each fingerprint into one index ``key`` per block and per variant within ``max_bit_flips`` of it."""
    blocks = fingerprints.withColumn("block", explode(lit(list(range(BLOCKS)))))
    shifted = call_function("shiftright", col("fingerprint"), col("block") * BLOCK_BITS)
    key_prefix = shiftleft(col("size_no") * BLOCKS + col("block"), BLOCK_BITS)
    keys = blocks.withColumn(
        "key", shifted.bitwiseAND((1 << BLOCK_BITS) - 1).bitwiseOR(key_prefix)
    ).drop("block")
    if not max_bit_flips:
        return keys
    bit_masks = [1 << bit for bit in range(BLOCK_BITS)]
    flip_masks = [
        sum(masks)
        for n_flips in range(max_bit_flips + 1)
        for masks in combinations(bit_masks, n_flips)
    ]
    variants = keys.withColumn("flip", explode(lit(flip_masks)))
    return variants.withColumn("key", col("key").bitwiseXOR(col("flip"))).drop("flip")


def join_similar_windows(
    probes: DataFrame, windows: DataFrame, radius: int
) -> DataFrame:
    """Join probes to all ``windows`` with the same ``size_no`` and a ``fingerprint`` within the Hamming radius.

    A matching pair may appear more than once.
    """
    index = (
        explode_block_keys(windows, radius // BLOCKS)
        .withColumnRenamed("fingerprint", "indexed")
        .drop("size_no")
    )
    pairs = explode_block_keys(probes).join(broadcast(index), "key")
    return pairs.filter(
        bit_count(col("fingerprint").bitwiseXOR(col("indexed"))) <= radius
    )


def find_candidate_passages(
    documents: DataFrame, items: DataFrame, radius: int, rows_per_shard: int
) -> DataFrame:
    """Return the ``words`` and start ``offset`` of the passage around each document window that matches an item window.

    Item windows use stride 1 and document windows stride 2, so some align wherever a copy starts. An item's last word
    is excluded because its hash may depend on the next word. Items too short for this get separate scans with
    stride 1. The index is broadcast in shards of about ``rows_per_shard`` rows, with one corpus scan per shard.

    Each text is split into item-length chunks. A passage is the chunk in which a window starts plus both adjacent
    chunks, so it covers every item-length span that contains the window.
    """
    spark = documents.sparkSession
    start = col("start")
    n_words = col("n_words")
    texts = documents.filter(col("text").isNotNull()).select(
        "doc_id", xxhash64("text").alias("text_key"), split_words("text").alias("words")
    )
    item_window_sizes = transform(
        array(n_words - 2, n_words * WINDOW_FRACTION - 1),
        lambda limit: array_max(
            F.filter(
                lit(list(WINDOW_SIZES)), lambda size: (size <= limit) | (size == 1)
            )
        ),
    )
    items = items.withColumn("size", explode(array_distinct(item_window_sizes)))
    scans = [
        (n_words >= SHINGLE_WORDS, hash_words("words"), 2),
        (n_words.between(2, SHINGLE_WORDS - 1), hash_words("words"), 1),
        (n_words == 1, transform("words", lambda word: xxhash64(word)), 1),
    ]
    scan_sizes = items.agg(
        *[
            sort_array(collect_set(when(predicate, col("size"))))
            for predicate, *_ in scans
        ]
    ).first()

    scratch_dir = store.create_scratch_dir(spark)
    offset = greatest(start - start % n_words - n_words, lit(0))
    for scan_id, ((predicate, hashes, stride), sizes) in enumerate(
        zip(scans, scan_sizes, strict=True)
    ):
        if not sizes:
            continue
        should_index = (lit(sizes)[col("size_no")] == col("size")) & (
            (start + col("size") < n_words) | (start == 0)
        )
        windows = explode_window_fingerprints(
            items.filter(predicate).withColumn("hashes", hashes), sizes, stride=1
        )
        windows = (
            windows.filter(should_index)
            .select("item_key", "n_words", "size_no", "fingerprint")
            .checkpoint()
        )
        probes = explode_window_fingerprints(
            texts.withColumn("hashes", hashes), sizes, stride
        )

        n_shards = math.ceil(
            explode_block_keys(windows, radius // BLOCKS).count() / rows_per_shard
        )
        for shard in range(n_shards):
            passages = join_similar_windows(
                probes,
                windows.filter(pmod(F.hash("*"), lit(n_shards)) == shard),
                radius,
            ).select(
                "doc_id",
                "text_key",
                "item_key",
                "n_words",
                offset.alias("offset"),
                F.slice("words", offset + 1, 3 * n_words).alias("words"),
            )
            passages.distinct().write.parquet(f"{scratch_dir}/shard={scan_id}-{shard}")
    schema = f"{texts.schema.toDDL()}, item_key bigint, n_words int, offset int"
    return spark.read.schema(schema).parquet(scratch_dir).drop("shard")


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.8,
    radius: int = 7,
    index_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Return one row per matching (document, benchmark item), with the best match's ``similarity`` and ``first_word``.

    Similarity is the weighted fraction of the item's five-word shingles contained in an item-length span. Shingles
    are IDF-weighted across items, so a prompt shared by all items contributes little. An item under five words is a
    single shingle. Verbatim copies are always detected, and edited copies are detected if at least one window stays
    within Hamming distance ``radius``.

    Texts are not truncated. Null or empty texts and items without words never match. Items with identical words are
    deduplicated to the smallest ``item_id``. Documents are keyed by ``doc_id`` and ``text_key`` (the text hash), so ids
    may be null or duplicated; duplicate rows are reported once. Ties go to the earliest match. Extra columns are
    ignored, and the result is empty if either input is empty.
    """
    store.ensure_checkpoint_dir(documents.sparkSession)
    items = (
        benchmark.groupBy(split_words("text").alias("words"))
        .agg(F.min("item_id").alias("item_id"))
        .withColumns({"item_key": xxhash64("words"), "n_words": F.size("words")})
        .filter(col("n_words") > 0)
        .checkpoint()
    )

    item_shingles = (
        explode_shingles(items)
        .select("item_key", "item_id", "n_words", "shingle")
        .distinct()
    )
    shingle_counts = item_shingles.groupBy("shingle").agg(count("*").alias("n_rows"))
    weighted_items = (
        salted_join_totals(item_shingles, shingle_counts, ["shingle"], by="item_key")
        .withColumn("weight", log1p(items.count() / col("n_rows")))
        .groupBy("item_key", "item_id")
        .agg(
            map_from_entries(collect_list(struct("shingle", "weight"))).alias(
                "weights"
            ),
            F.sum("weight").alias("total"),
        )
    )

    passages = find_candidate_passages(documents, items, radius, index_rows)
    item_totals = (
        passages.groupBy("item_key")
        .agg(count("*").alias("n_rows"))
        .join(weighted_items, "item_key")
    )
    passage_keys = ["doc_id", "text_key", "item_key", "item_id", "offset"]
    start = col("start")
    normalised_weight = try_element_at("weights", "shingle") / col("total")
    matched_shingles = (
        explode_shingles(
            salted_join_totals(passages, item_totals, ["item_key"], by="doc_id")
        )
        .select(
            *passage_keys,
            "n_words",
            "start",
            "shingle",
            normalised_weight.alias("share"),
        )
        .filter(col("share").isNotNull())
    )

    # Sweep a span across each passage, adding a shingle's weight when it enters and subtracting it when it leaves.
    # To avoid double counting, a repeated shingle enters only after its previous occurrence has left.
    previous_start = lag("start", default=-1).over(
        Window.partitionBy(*passage_keys, "shingle").orderBy("start")
    )
    entry_position = greatest(
        least(start + SHINGLE_WORDS - col("n_words"), start), col("previous") + 1
    )
    sweep_events = array(
        struct(
            (col("offset") + entry_position).alias("first_word"),
            col("share").alias("change"),
        ),
        struct(
            (col("offset") + start + 1).alias("first_word"),
            (-col("share")).alias("change"),
        ),
    )
    similarity = F.sum("change").over(
        Window.partitionBy(*passage_keys).orderBy("first_word")
    )
    best_match = F.max(struct("similarity", (-col("first_word")).alias("earliness")))
    return (
        matched_shingles.withColumn("previous", previous_start)
        .select(*passage_keys, inline(sweep_events))
        .withColumn("similarity", F.round(similarity, SIMILARITY_DIGITS))
        .filter(col("similarity") >= min_similarity)
        .groupBy("doc_id", "text_key", "item_key", "item_id")
        .agg(
            best_match["similarity"].alias("similarity"),
            (-best_match["earliness"]).alias("first_word"),
        )
        .drop("item_key")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and highest similarity."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = (
        find_leaks(documents, benchmark)
        .groupBy(struct("doc_id", "text_key").alias("key"))
        .agg(count("*").alias("n_items"), F.max("similarity").alias("similarity"))
    )
    return (
        documents.select(
            "doc_id", struct("doc_id", xxhash64("text").alias("text_key")).alias("key")
        )
        .join(leaks, "key", "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            "n_items",
            "similarity",
        )
        .fillna(0, ["n_items", "similarity"])
    )
