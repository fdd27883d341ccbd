"""Near-duplicate clustering of texts by shingle Jaccard similarity and of embeddings by cosine similarity.

Both jobs collapse exact duplicates into one representative, search an index for edges between representatives, and
compute connected components. Tasks compare bounded blocks and return only spanning edges, so a large duplicate
cluster is never materialised as all of its pairs. Use ``jaccard_join`` to get every matching pair of distinct texts
from the same index.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    explode_outer,
    first,
    flatten,
    floor,
    forall,
    greatest,
    inline,
    least,
    lit,
    pandas_udf,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tocsin.llm.groups import BROADCAST_ROWS, connected_components, salted_join_totals
from tocsin.llm.text_batches import use_small_batches, hash_words
from tocsin.sources import store

SHINGLE_MULTIPLIER = 0x9E3779B97F4A7C15
SKETCH_SHINGLES = 9
GROUP_SHINGLES = 1 << 17
MAX_GROUP_DOCUMENTS = 512
SHINGLE_SALTS = 256
SET_KEY = ["n_shingles", "content"]

MAX_PIVOTS = 16_384
MAX_PIVOT_ELEMENTS = 1 << 24
BLOCK_VECTORS = 1024
CHUNK_ELEMENTS = 1 << 21
# Identifies one partition (part) of a pivot's inverted list, given the list's partition count (parts).
LIST_PARTITION_KEY = ["pivot", "parts", "part"]


def find_spanning_edges(
    adjacency: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray
) -> np.ndarray:
    """Return id pairs that preserve the connectivity of the boolean ``adjacency`` matrix, at most one pair per id."""
    labels, edges = column_ids.copy(), []
    for row in np.flatnonzero(adjacency.any(axis=1)):
        neighbour_labels = np.unique(labels[adjacency[row]])
        edges.extend(
            (row_ids[row], label) for label in neighbour_labels if label != row_ids[row]
        )
        if len(neighbour_labels) > 1:
            labels[np.isin(labels, neighbour_labels)] = neighbour_labels[0]
    return np.array(edges, np.int64).reshape(-1, 2)


# Texts: the token-group matrix of Li, Yu and Koudas (2021)


def build_shingle_sets(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return each text's ``shingles`` as sorted distinct 64-bit hashes, their count, and a ``content`` set hash."""
    powers = np.array(
        [pow(SHINGLE_MULTIPLIER, k, 1 << 64) for k in range(shingle_words)], np.uint64
    )

    def hash_shingles(word_hashes: np.ndarray) -> np.ndarray:
        if not len(word_hashes):
            return np.empty(0, np.int64)
        hashes = np.sort(
            np.convolve(word_hashes, powers[: len(word_hashes)], "valid").view(np.int64)
        )
        return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = [
                hash_shingles(word_hashes) for word_hashes in hash_words(batch["text"])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shingles": pa.array(shingle_sets, pa.list_(pa.int64())),
                }
            )

    sets = documents.select("doc_id", "text").mapInArrow(
        shingle_batches, "doc_id bigint, shingles array<bigint>"
    )
    return sets.withColumns(
        {"n_shingles": size("shingles").cast("bigint"), "content": xxhash64("shingles")}
    )


def count_exclusive_shingles(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return ``n_private`` for each ``content``: a lower bound on the number of its shingles found in no other set.

    Only shingles at the low end of the hash range are counted. The sampled fraction is twice the fraction needed to
    prune a set, which is enough for most unique texts. Undercounting never prunes a set that has a match.
    """
    max_hash = min(2 * (100 - min_percent) * 2**64 // 100, 2**64 - 1) - 2**63
    return (
        shingle_sets.select("content", explode_outer("shingles").alias("shingle"))
        .where(col("shingle") <= max_hash)
        .groupBy("shingle")
        .agg(F.min("content").alias("content"), F.max("content").alias("last_content"))
        .where(col("content") == col("last_content"))
        .groupBy("content")
        .agg(F.count("*").alias("n_private"))
    )


def group_similar_sets(shingle_sets: DataFrame, group_shingles: int) -> DataFrame:
    """Partition similar sets into bounded groups, returning each ``group``, its ``members`` and their ``union``.

    Near duplicates share most of their smallest shingle hashes. The most frequent of those may be boilerplate and
    the rarest an edit, so the one with the median frequency is the grouping key. The partitioning does not affect
    which matches are found, but a good one keeps the unions small.
    """
    weight = col("n_shingles") + group_shingles // MAX_GROUP_DOCUMENTS
    sketches = shingle_sets.select(
        "doc_id",
        weight.alias("load"),
        explode(F.slice("shingles", 1, SKETCH_SHINGLES)).alias("family"),
    )
    frequencies = sketches.groupBy("family").agg(F.count("*").alias("n_rows"))
    ranked = sort_array(collect_set(struct("n_rows", "family")))
    grouping_keys = (
        salted_join_totals(sketches, frequencies, ["family"], by="doc_id")
        .groupBy("doc_id", "load")
        .agg(ranked[floor(size(ranked) / 2)]["family"].alias("family"))
        .checkpoint()
    )
    key_sizes = grouping_keys.groupBy("family").agg(
        F.count("*").alias("n_rows"),
        ceil(F.sum("load") / group_shingles).alias("parts"),
    )
    assignments = salted_join_totals(
        grouping_keys, key_sizes, ["family"], by="doc_id"
    ).select("doc_id", "family", pmod(xxhash64("doc_id"), "parts").alias("part"))
    return (
        shingle_sets.join(assignments, "doc_id")
        .groupBy("family", "part")
        .agg(
            F.min("doc_id").alias("group"),
            collect_set(struct("doc_id", "shingles")).alias("members"),
        )
        .select(
            "group",
            "members",
            sort_array(array_distinct(flatten("members.shingles"))).alias("union"),
        )
    )


def select_prefix_shingles(groups: DataFrame, min_percent: int) -> DataFrame:
    """Return the token-group matrix rows that each document must probe, as (``doc_id``, ``group``, ``shingle``).

    This is prefix filtering, with shingles ordered by the number of groups that contain them. Two matching sets
    share at least ``min_percent`` of each set, so their rarest shared shingle is at least that far from the most
    frequent end of both. Shingles found in only one group are the rarest and cannot produce cross-group candidates,
    so a document whose duplicates are all in its own group has no rows.
    """
    matrix = groups.select("group", explode("union").alias("shingle"))
    group_counts = matrix.groupBy("shingle").agg(F.count("*").alias("n_rows"))
    shared_shingles = (
        salted_join_totals(
            matrix, group_counts, ["shingle"], by="group", wanted=col("n_rows") > 1
        )
        .groupBy("group")
        .agg(
            sort_array(collect_list(struct("n_rows", "shingle")), asc=False)[
                "shingle"
            ].alias("commonest_first")
        )
    )
    min_overlap = ceil(size("shingles").cast("bigint") * min_percent / 100)
    prefix = F.slice(
        array_intersect("commonest_first", "shingles"), min_overlap, size("shingles")
    )
    return (
        groups.join(shared_shingles, "group")
        .select("group", "commonest_first", inline("members"))
        .select("doc_id", "group", explode(prefix).alias("shingle"))
    )


def filter_candidate_groups(
    requests: DataFrame, groups: DataFrame, min_percent: int
) -> DataFrame:
    """For each ``group`` and ``target``, return the ``askers`` that may match as ``queries``, with the target's sets.

    A query's overlap with a group's union is an upper bound on its overlap with any member. The query is only
    verified against the group if that bound reaches ``min_percent`` of its size.
    """

    def is_candidate(query):
        overlap = size(array_intersect("union", query["shingles"])).cast("bigint")
        return 100 * overlap >= min_percent * size(query["shingles"]).cast("bigint")

    query_ids = array_distinct(flatten(collect_set("askers")))
    group_pairs = (
        requests.groupBy("group", "target").agg(query_ids.alias("askers")).checkpoint()
    )
    queries = group_pairs.join(groups, "group").select(
        "group",
        "target",
        F.filter("members", lambda m: array_contains("askers", m["doc_id"])).alias(
            "queries"
        ),
    )
    targets = group_pairs.groupBy("target").agg(F.count("*").alias("n_rows"))
    targets = targets.join(groups.withColumnRenamed("group", "target"), "target")
    return (
        salted_join_totals(queries, targets, ["target"], by="group")
        .select(
            explode(array(F.filter("queries", is_candidate))).alias("queries"),
            "members",
            "union",
        )
        .where(size("queries") > 0)
    )


def open_group(visit: pa.StructScalar) -> tuple[np.ndarray, ...]:
    """Return a candidate group's query ids, member ids, and exact query-by-member intersection and union sizes."""
    queries = visit["queries"].values
    members = visit["members"].values
    union = visit["union"].values.to_numpy()
    member_sizes = members.field("shingles").value_lengths().to_numpy().astype(np.int64)
    positions = np.searchsorted(union, members.field("shingles").flatten().to_numpy())
    incidence = np.zeros((len(union), len(members)), bool)
    incidence[positions, np.repeat(np.arange(len(members)), member_sizes)] = True

    overlaps = np.zeros((len(queries), len(members)), np.int64)
    for row, query in enumerate(queries.field("shingles")):
        shingles = query.values.to_numpy()
        positions = np.searchsorted(union, shingles) % len(union)
        overlaps[row] = incidence[positions[union[positions] == shingles]].sum(axis=0)
    union_sizes = (
        queries.field("shingles").value_lengths().to_numpy()[:, None]
        + member_sizes
        - overlaps
    )
    return (
        queries.field("doc_id").to_numpy(),
        members.field("doc_id").to_numpy(),
        overlaps,
        union_sizes,
    )


def verify_candidates(candidates: DataFrame, min_percent: int) -> DataFrame:
    """Check exact Jaccard similarity in each candidate group and return spanning edges for the matches."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                find_spanning_edges(
                    100 * overlaps >= min_percent * union_sizes, query_ids, member_ids
                )
                for query_ids, member_ids, overlaps, union_sizes in map(
                    open_group, batch.to_struct_array()
                )
            ]
            yield pa.record_batch(
                list(np.concatenate(edges).T), names=["node", "other"]
            )

    return candidates.mapInArrow(verify_batches, "node bigint, other bigint")


def route_probe_requests(query_probes: DataFrame, probes: DataFrame) -> DataFrame:
    """Route each group's query ids (``askers``) to every other ``target`` group that probes the same shingle."""
    queries = (
        query_probes.groupBy(
            "shingle", "group", pmod(F.hash("group"), lit(SHINGLE_SALTS)).alias("salt")
        )
        .agg(collect_list("doc_id").alias("askers"))
        .checkpoint()
    )
    targets = probes.select("shingle", col("group").alias("target")).distinct()
    salted_targets = (
        queries.select("shingle", "salt").distinct().join(targets, "shingle")
    )
    return queries.join(salted_targets, ["shingle", "salt"]).where(
        col("group") != col("target")
    )


def build_cross_component_requests(probes: DataFrame, links: DataFrame) -> DataFrame:
    """Build the probe requests still needed given ``links``, skipping documents in each shingle's largest cluster.

    A cluster (``party``) is the set of documents with the same smallest neighbour. They are already connected, so
    more edges between them would be redundant, and a large near-duplicate cluster need not be compared with itself.
    """
    symmetric_edges = links.unionByName(links.toDF("other", "node"))
    neighbours = symmetric_edges.groupBy(col("node").alias("doc_id")).agg(
        F.min("other").alias("neighbour")
    )
    labelled = probes.join(neighbours, "doc_id", "left").withColumn(
        "party", least("doc_id", "neighbour")
    )
    largest_clusters = (
        labelled.groupBy("shingle", "party")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(struct("count", "party"))["party"].alias("main_party"),
            F.sum("count").alias("n_rows"),
        )
    )
    labelled = salted_join_totals(labelled, largest_clusters, ["shingle"], by="doc_id")
    return route_probe_requests(
        labelled.where(col("party") != col("main_party")), probes
    )


class TextIndex(NamedTuple):
    """Token-group index for Jaccard similarity search.

    ``contents`` maps each document to its set key, and ``copies`` has one representative ``node`` per distinct set.
    The remaining fields hold the token-group matrix of the sets that may have a match.
    """

    contents: DataFrame
    copies: DataFrame
    own_groups: DataFrame
    overlapping: DataFrame
    probes: DataFrame


def index_texts(
    documents: DataFrame, shingle_words: int, min_percent: int, group_shingles: int
) -> TextIndex:
    """Deduplicate shingle sets, prune those that cannot have a match, and partition the rest into groups."""
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be between 1 and 100.")
    store.ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(col("doc_id").cast("bigint"), "text").where(
        col("doc_id").isNotNull()
    )
    all_sets = build_shingle_sets(texts, shingle_words)

    # Shingles are larger than the source text, so recompute them on demand instead of storing them for all documents.
    set_keys = (
        all_sets.groupBy("doc_id")
        .agg(F.max(struct(*SET_KEY)).alias("set"))
        .select("doc_id", "set.*")
    )
    set_keys = set_keys.checkpoint()
    distinct = (
        set_keys.where(col("n_shingles") > 0)
        .groupBy(*SET_KEY)
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("n_rows"))
    )

    # Apply the coarsest upper bound first: the overlap with the union of all other sets.
    max_overlap = col("n_shingles") - coalesce("n_private", lit(0))
    candidates = (
        distinct.join(
            count_exclusive_shingles(all_sets, min_percent), "content", "left"
        )
        .where(100 * max_overlap >= min_percent * col("n_shingles"))
        .select(col("node").alias("doc_id"), "content")
        .checkpoint()
    )
    if candidates.count() <= BROADCAST_ROWS:
        candidates = broadcast(candidates)
    candidate_sets = build_shingle_sets(
        texts.join(candidates, "doc_id", "semi"), shingle_words
    )
    candidate_sets = candidate_sets.join(
        candidates, ["doc_id", "content"], "semi"
    ).checkpoint()

    groups = group_similar_sets(candidate_sets, group_shingles).checkpoint()
    probes = select_prefix_shingles(groups, min_percent).checkpoint()
    overlapping = groups.join(
        probes.select("group").distinct(), "group", "semi"
    ).checkpoint()
    intra_group = groups.where(size("members") > 1).select(
        col("members").alias("queries"), "members", "union"
    )
    return TextIndex(set_keys, distinct, intra_group, overlapping, probes)


def jaccard_components(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    group_shingles: int = GROUP_SHINGLES,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its component.

    Two documents match when the intersection of their shingle sets is at least ``min_percent`` of the union. There
    are no false negatives. Words are split on ASCII whitespace and A to Z are lower-cased. A text with fewer than
    ``shingle_words`` words has one shingle. A null or blank text has none and matches nothing.

    Rows with a null id are dropped. Rows that share an id are deduplicated to the text with the most shingles.
    Texts are never truncated. Other columns are ignored, and empty input produces empty output.
    """
    set_keys, distinct, intra_group, overlapping, probes = index_texts(
        documents, shingle_words, min_percent, group_shingles
    )

    # First compare each document with its own group and one other, which connects most of a multi-group cluster.
    first_targets = probes.groupBy("shingle").agg(
        F.min("group").alias("target"), F.count("*").alias("n_rows")
    )
    requests = (
        salted_join_totals(probes, first_targets, ["shingle"], by="doc_id")
        .groupBy("doc_id", "group")
        .agg(F.min("target").alias("target"))
        .where(col("group") != col("target"))
        .withColumn("askers", array("doc_id"))
    )
    candidates = intra_group.unionByName(
        filter_candidate_groups(requests, overlapping, min_percent)
    )
    edges = verify_candidates(candidates, min_percent).checkpoint()

    remaining = filter_candidate_groups(
        build_cross_component_requests(probes, edges), overlapping, min_percent
    )
    components = connected_components(
        edges.unionByName(verify_candidates(remaining, min_percent))
    )

    labels = distinct.join(components, "node", "left").where(
        (col("n_rows") > 1) | col("component_id").isNotNull()
    )
    return salted_join_totals(
        set_keys, labels, SET_KEY, by="doc_id", how="left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "node", "doc_id").alias("component_id"),
    )


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    group_shingles: int = GROUP_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return the similarity graph behind ``jaccard_components`` as class memberships and edges between classes.

    Documents with identical shingle sets form one class. The first DataFrame maps each ``doc_id`` to ``n_shingles``
    and ``class_id``, the smallest id in the class. The second has one row per matching pair of classes: ``class_id``,
    a greater ``other_class_id``, the shared shingle count ``n_shared`` and the ``jaccard`` similarity.

    Nulls and duplicate ids are handled as in ``jaccard_components``; a text without words is a singleton class. The
    edge count is quadratic in the number of distinct texts in a cluster, so prefer the components for deduplication.
    """
    index = index_texts(documents, shingle_words, min_percent, group_shingles)
    classes = salted_join_totals(
        index.contents,
        index.copies,
        SET_KEY,
        by="doc_id",
        wanted=col("n_rows") > 1,
        how="left",
    )
    membership = classes.select(
        "doc_id", "n_shingles", coalesce("node", "doc_id").alias("class_id")
    )

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_ids, member_ids, overlaps, union_sizes in map(
                open_group, batch.to_struct_array()
            ):
                is_match = 100 * overlaps >= min_percent * union_sizes
                rows, columns = np.nonzero(
                    np.triu(is_match, 1)
                    if np.array_equal(query_ids, member_ids)
                    else is_match
                )
                yield pa.record_batch(
                    {
                        "class_id": np.minimum(query_ids[rows], member_ids[columns]),
                        "other_class_id": np.maximum(
                            query_ids[rows], member_ids[columns]
                        ),
                        "n_shared": overlaps[rows, columns],
                        "jaccard": overlaps[rows, columns] / union_sizes[rows, columns],
                    }
                )

    # Both documents in a match probe their rarest shared shingle, so one direction per group pair is enough.
    requests = route_probe_requests(index.probes, index.probes).where(
        col("group") > col("target")
    )
    candidates = index.own_groups.unionByName(
        filter_candidate_groups(requests, index.overlapping, min_percent)
    )
    edges = candidates.mapInArrow(
        emit_edges,
        "class_id bigint, other_class_id bigint, n_shared bigint, jaccard double",
    )
    return membership, edges


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all documents using a Jaccard similarity threshold of 85% on four-word shingles."""
    use_small_batches(spark)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return jaccard_components(documents, shingle_words=4, min_percent=85)


TEXT_NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, greatest(len(words) - 3, 1)), lambda i: array_to_string(words[i:i + 3], ' '))) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(DISTINCT shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT c.doc_id, c.other FROM common c JOIN sizes a ON a.doc_id = c.doc_id JOIN sizes b ON b.doc_id = c.other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""


# Embeddings: a pivot-permutation index with inverted lists (Tellez, Chavez and Navarro, 2013)


def normalise_vectors(vectors: pd.Series, dim: int) -> np.ndarray:
    """Return the vectors as L2-normalised float64 rows, zero-padded to ``dim`` dimensions."""
    matrix = np.zeros((len(vectors), dim))
    for row, vector in zip(matrix, vectors, strict=True):
        row[: len(vector)] = vector
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def choose_pivots(
    vectors: DataFrame,
    signature_pivots: int,
    min_cosine: float,
    max_pivots: int,
    max_pivot_elements: int,
) -> np.ndarray:
    """Sample pivots from the vectors by id hash, dropping any that are too similar to an earlier one.

    The sample size grows with the square root of the vector count, which balances the cost of finding the nearest
    pivots against searching their inverted lists. Similar pivots would be ranked by noise, giving near duplicates
    different signatures.
    """
    count, dim = vectors.agg(
        F.count("*"), coalesce(F.max(size("vector")), lit(1))
    ).first()
    sample_size = min(
        math.ceil(signature_pivots * math.sqrt(count)),
        max_pivots,
        max(1, max_pivot_elements // dim),
    )
    sample = (
        vectors.orderBy(xxhash64("vec_id"), "vec_id")
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    pivots = normalise_vectors(sample["vector"].to_pandas(), dim).astype(np.float32)
    is_dissimilar = [
        (pivots[:i] @ pivot < min_cosine**2).all() for i, pivot in enumerate(pivots)
    ]
    return pivots[np.array(is_dissimilar, bool)]


def with_pivot_signatures(
    vectors: DataFrame, pivots: np.ndarray, signature_pivots: int
) -> DataFrame:
    """Add a ``signature`` column with the indices of each vector's nearest pivots, nearest first."""
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)
    k = min(signature_pivots, len(pivots))
    chunk_rows = max(1, CHUNK_ELEMENTS // max(pivots.shape))

    @pandas_udf("array<int>")
    def find_nearest_pivots(batch: pd.Series) -> pd.Series:
        pivot_matrix = broadcast_pivots.value
        signatures = []
        for start in range(0, len(batch), chunk_rows):
            normalised = normalise_vectors(
                batch.iloc[start : start + chunk_rows], pivot_matrix.shape[1]
            )
            distances = -normalised.astype(np.float32) @ pivot_matrix.T
            nearest = distances.argpartition(k - 1, axis=1)[:, :k]
            order = np.take_along_axis(distances, nearest, axis=1).argsort(
                axis=1, kind="stable"
            )
            signatures.extend(
                np.take_along_axis(nearest, order, axis=1).astype(np.int32)
            )
        return pd.Series(signatures)

    return vectors.withColumn("signature", find_nearest_pivots("vector"))


def count_shared_pivots(
    left_signatures: np.ndarray,
    right_signatures: np.ndarray,
    pivot: int,
    n_parts: int,
    part: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each signature pair's shared pivot count, and whether the pair is assigned to this list partition.

    A pair is assigned to the inverted list of its lowest shared pivot, in the partition of its second lowest.
    """
    left_signatures = np.sort(left_signatures, axis=1)
    unique_pivots, codes = np.unique(
        np.concatenate([left_signatures, right_signatures]), return_inverse=True
    )
    left_codes, right_codes = np.split(codes, [len(left_signatures)])
    incidence = np.zeros((len(unique_pivots), len(right_signatures)), np.uint8)
    incidence[right_codes, np.arange(len(right_signatures))[:, None]] = 1

    n_shared = np.zeros((len(left_signatures), len(right_signatures)), np.uint8)
    is_assigned = np.zeros(n_shared.shape, bool)
    for left, code in zip(left_signatures.T, left_codes.T, strict=True):
        is_list_pivot = left == pivot
        in_other_part = (left > pivot) & (left % n_parts != part)
        hits = incidence[code]
        is_assigned[is_list_pivot] = n_shared[is_list_pivot] == 0
        is_assigned[in_other_part] &= (n_shared[in_other_part] != 1) | (
            hits[in_other_part] == 0
        )
        n_shared += hits
    return n_shared, is_assigned


def explode_list_tiles(
    indexed: DataFrame, min_shared: int, block_size: int
) -> DataFrame:
    """Replicate each vector to its tiles, the (``low``, ``high``) block pairs within a LIST_PARTITION_KEY partition.

    Splitting an inverted list into b blocks shuffles each vector b times, and b grows with the corpus. When
    candidates must share two pivots, the list can instead be partitioned by a second, higher pivot, which shuffles a
    vector at most once per pair of its pivots. Both strategies find the same candidates, so each list uses the one
    that shuffles fewer rows, counted from the signatures alone. A partition that is still too large, such as a
    near-duplicate cluster, is further split into blocks.
    """
    pivot = col("pivot")
    n_parts = col("parts")
    n_blocks = coalesce("blocks", lit(1))
    second_pivots = (
        F.filter("signature", lambda other: other > pivot)
        if min_shared > 1
        else array(pivot)
    )
    postings = indexed.withColumn("pivot", explode("signature")).withColumn(
        "seconds", second_pivots
    )

    def partition_lists(plans: DataFrame) -> DataFrame:
        part = explode(
            array_distinct(
                transform("seconds", lambda second_pivot: second_pivot % n_parts)
            )
        )
        # Safe to broadcast: there are only one or two rows per pivot.
        return (
            postings.join(broadcast(plans), "pivot")
            .withColumn("part", part)
            .drop("seconds")
        )

    n_half_blocks = ceil(2 * F.sum(size("seconds")) / block_size).cast("int")
    opts = array(
        lit(1), greatest(when(F.count("*") > block_size, n_half_blocks), lit(1))
    )
    plans = (
        postings.groupBy("pivot")
        .agg(array_distinct(opts).alias("parts"))
        .withColumn("parts", explode("parts"))
    )
    sizes = (
        partition_lists(plans)
        .groupBy(*LIST_PARTITION_KEY)
        .agg(F.count("*").alias("n_rows"))
    )
    sizes = sizes.withColumn("blocks", ceil(col("n_rows") / block_size)).checkpoint()
    best_plans = (
        sizes.groupBy("pivot", "parts")
        .agg(F.sum(col("n_rows") * n_blocks).alias("sent"))
        .groupBy("pivot")
        .agg(F.min(struct("sent", "parts"))["parts"].alias("parts"))
    )

    skewed = sizes.where(n_blocks > 1)
    if skewed.count() <= BROADCAST_ROWS:
        assigned = partition_lists(best_plans).join(
            broadcast(skewed), LIST_PARTITION_KEY, "left"
        )
    else:
        assigned = salted_join_totals(
            partition_lists(best_plans),
            skewed,
            LIST_PARTITION_KEY,
            by="vec_id",
            how="left",
        )
    return (
        assigned.withColumn("block", pmod(xxhash64("vec_id"), n_blocks))
        .withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("n_rows", "blocks", "partner")
    )


def search_pivot_lists(
    indexed: DataFrame, min_cosine: float, min_shared: int, block_size: int
) -> DataFrame:
    """Return spanning edges (``node``, ``other``), plus self-loops that carry each node's partial ``n_links`` counts.

    A pair of vectors may appear in many tiles from ``explode_list_tiles``, but is verified in exactly one.
    """
    tiles = explode_list_tiles(
        indexed.withColumnRenamed("n_rows", "copies"), min_shared, block_size
    )

    def search_tile(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        *partition_key, dim, low, high = key
        ids = tile["vec_id"].to_numpy()
        duplicate_counts = tile["copies"].to_numpy()
        signatures = np.stack(tile["signature"])
        vectors = normalise_vectors(tile["vector"], dim)
        left = np.flatnonzero(tile["block"] == low)
        right = np.flatnonzero(tile["block"] == high)

        n_shared, is_assigned = count_shared_pivots(
            signatures[left], signatures[right], *partition_key
        )
        is_match = is_assigned & (n_shared >= min_shared)
        if low == high:
            is_match &= ids[left, None] < ids[right]

        candidates = np.argwhere(is_match)
        for chunk in np.array_split(
            candidates, 1 + len(candidates) * int(dim) // CHUNK_ELEMENTS
        ):
            rows, columns = chunk.T
            is_match[rows, columns] = (
                np.einsum("ij,ij->i", vectors[left[rows]], vectors[right[columns]])
                >= min_cosine
            )

        rows, columns = np.nonzero(is_match)
        degrees = np.zeros(len(ids), np.int64)
        np.add.at(degrees, left[rows], duplicate_counts[right[columns]])
        np.add.at(degrees, right[columns], duplicate_counts[left[rows]])
        degree_rows = np.column_stack([ids, ids, degrees])[degrees > 0]
        edges = np.pad(
            find_spanning_edges(is_match, ids[left], ids[right]), [(0, 0), (0, 1)]
        )
        return pd.DataFrame(
            np.concatenate([degree_rows, edges]), columns=["node", "other", "n_links"]
        )

    return (
        tiles.withColumn("width", size("vector"))
        .groupBy(*LIST_PARTITION_KEY, "width", "low", "high")
        .applyInPandas(search_tile, "node bigint, other bigint, n_links bigint")
    )


def cosine_components(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    signature_pivots: int = 12,
    min_shared: int = 2,
    max_pivots: int = MAX_PIVOTS,
    block_size: int = BLOCK_VECTORS,
    max_pivot_elements: int = MAX_PIVOT_ELEMENTS,
) -> DataFrame:
    """Return one row per ``vec_id`` with ``n_links``, ``component_id`` and a ``kept`` flag for the representative.

    Each vector is indexed under its ``signature_pivots`` nearest pivots, from a sample of at most ``max_pivots``.
    Vectors that share ``min_shared`` pivots are compared in double precision and match if their cosine similarity is
    at least ``min_cosine``. There are no false positives; a few percent of matches at the threshold may be missed.

    The pivots are broadcast, so their total size is capped at ``max_pivot_elements`` and high-dimensional vectors get
    fewer pivots. Fewer pivots mean longer inverted lists and more comparisons. With ``max_pivots=1`` all vectors
    share one list, which is searched block by block, giving exact results at quadratic cost.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, match nothing. Vectors of
    different dimensions never match. Rows with a null id are dropped. Rows that share an id are deduplicated to the
    greatest valid vector. Other columns are ignored, and empty input produces empty output.
    """
    store.ensure_checkpoint_dir(embeddings.sparkSession)
    is_valid = forall("embedding", lambda x: F.abs(x) < math.inf) & exists(
        "embedding", lambda x: x != 0
    )
    vectors = (
        embeddings.where(col("vec_id").isNotNull())
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max(when(is_valid, col("embedding"))).alias("vector"))
        .withColumns({"content": xxhash64("vector"), "checksum": F.hash("vector")})
        .checkpoint()
    )
    dedup_key = ["content", "checksum"]
    distinct = (
        vectors.where(col("vector").isNotNull())
        .groupBy(*dedup_key)
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("n_rows"),
            first("vector").alias("vector"),
        )
        .checkpoint()
    )

    pivots = choose_pivots(
        distinct, signature_pivots, min_cosine, max_pivots, max_pivot_elements
    )
    indexed = with_pivot_signatures(
        distinct.drop(*dedup_key), pivots, signature_pivots
    ).checkpoint()
    min_shared = min(min_shared, signature_pivots, len(pivots))
    edges = search_pivot_lists(indexed, min_cosine, min_shared, block_size).checkpoint()

    labels = (
        distinct.select(*dedup_key, col("vec_id").alias("node"), "n_rows")
        .join(
            edges.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .join(connected_components(edges), "node", "left")
        .withColumn("n_links", coalesce("n_links", lit(0)) + col("n_rows") - 1)
        .where(col("n_links") > 0)
    )
    component_id = coalesce("component_id", "node", "vec_id")
    return salted_join_totals(
        vectors.drop("vector"), labels, dedup_key, by="vec_id", how="left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all embeddings using a cosine similarity threshold of 0.9."""
    return cosine_components(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
