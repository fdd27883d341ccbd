"""Salted joins and connected components for skewed data, where one key may cover a large fraction of the corpus."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from tocsin.sources import store

# Row count threshold for broadcasting narrow tables. Larger tables are shuffled.
BROADCAST_ROWS = 1_000_000

ROWS_PER_SALT = 256
MAX_SALTS = 8192
MAX_SALTED_KEYS = 20_000


def salted_join_totals(
    df: DataFrame,
    totals: DataFrame,
    join_keys: list[str],
    by: str,
    wanted: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join each row to its group's totals, salting hot keys so that a large group is spread across tasks.

    ``totals`` has one row per group, with the group size in ``n_rows``. The largest groups are salted by a hash of the
    ``by`` column, and their totals are replicated for each salt. Any other group holds less than 1 / MAX_SALTED_KEYS
    of the rows. Rows whose totals fail the ``wanted`` predicate are dropped, unless ``how`` is "left".
    """
    wanted = lit(True) if wanted is None else wanted
    totals = totals.filter(wanted | (col("n_rows") > ROWS_PER_SALT)).checkpoint()
    hot_keys = broadcast(
        totals.filter(col("n_rows") > ROWS_PER_SALT)
        .orderBy(desc("n_rows"), *join_keys)
        .limit(MAX_SALTED_KEYS)
        .select(
            *join_keys,
            least(ceil(col("n_rows") / ROWS_PER_SALT), lit(MAX_SALTS))
            .cast("int")
            .alias("salts"),
        )
    )
    n_salts = coalesce("salts", lit(1))
    salted_df = df.join(hot_keys, join_keys, "left").withColumn(
        "salt", pmod(F.hash(by), n_salts)
    )
    salt_values = explode(sequence(lit(0), n_salts - 1))
    replicated_totals = (
        totals.filter(wanted)
        .join(hot_keys, join_keys, "left")
        .withColumn("salt", salt_values)
    )
    return (
        salted_df.drop("salts")
        .join(replicated_totals.drop("salts"), [*join_keys, "salt"], how)
        .drop("salt")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in a (``node``, ``other``) edge list with ``component_id``, the minimum id in its component.

    The minimum node of each component is omitted from the result. Alternates the large-star and small-star steps of
    Kiveris et al. (2014), which never increase the edge count and converge in a few iterations even on long chains.
    Each iteration reads edges materialised to Parquet, so losing an executor recomputes only one iteration.
    """
    spark = edges.sparkSession
    scratch_dir = store.create_scratch_dir(spark)
    node = col("node")
    other = col("other")
    min_neighbour = col("smallest")

    oriented_edges = edges.filter(node != other).select(
        greatest(node, other).alias("node"), least(node, other).alias("other")
    )
    for iteration in count():
        oriented_edges.distinct().write.parquet(f"{scratch_dir}/{iteration}")
        oriented_edges = spark.read.schema(oriented_edges.schema).parquet(
            f"{scratch_dir}/{iteration}"
        )
        reversed_edges = oriented_edges.select(other.alias("node"), node.alias("other"))
        neighbour_stats = (
            oriented_edges.unionByName(reversed_edges)
            .groupBy(node)
            .agg(F.min(other).alias("smallest"), F.count("*").alias("n_rows"))
        )
        if not neighbour_stats.filter(
            (min_neighbour < node) & (col("n_rows") > 1)
        ).count():
            return oriented_edges.withColumnRenamed("other", "component_id")

        # Large-star: connect each node's larger neighbours to the minimum id among the node and its neighbours.
        large_star_edges = salted_join_totals(
            reversed_edges, neighbour_stats, ["node"], by="other"
        ).select(other.alias("node"), least(node, min_neighbour).alias("other"))
        # Small-star: connect each node and its smaller neighbours to the minimum id among them.
        large_star_stats = large_star_edges.groupBy(node).agg(
            F.min(other).alias("smallest"), F.count("*").alias("n_rows")
        )
        oriented_edges = salted_join_totals(
            large_star_edges, large_star_stats, ["node"], by="other"
        ).select(
            when(other == min_neighbour, node).otherwise(other).alias("node"),
            min_neighbour.alias("other"),
        )
