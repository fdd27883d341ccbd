"""Tests that article blocks for topic model projection are sized to fit in task memory."""

from pyspark.sql.functions import lit, sequence

from tocsin.plans import topics


def test_long_articles_are_projected_in_smaller_blocks(spark):
    def get_block_count(num_articles, num_terms):
        return topics.estimate_block_count(
            spark.range(num_articles).select(
                sequence(lit(1), lit(num_terms)).alias("indices")
            )
        )

    assert (
        get_block_count(0, 10),
        get_block_count(20_000, 10),
        get_block_count(20_001, 10),
    ) == (1, 1, 2)
    assert get_block_count(20_000, 3000) == 15
