"""Test splitting a DataFrame with a Bloom filter on the join keys."""

from plumeline.operators.sieve import split_by_bloom_filter
from tests.rows import values
from tests.test_plans import get_final_plan


def test_bloom_filter_split_has_no_false_negatives_and_does_not_shuffle_input(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(20_000), spark.range(0, 40_000, 10), ["id"]
    )
    assert (
        set(range(0, 20_000, 10)) <= set(values(candidates_df))
        and candidates_df.count() < 2_100
    )
    assert values(candidates_df.union(unmatched_df)) == list(range(20_000))
    assert (
        "Exchange" not in get_final_plan(unmatched_df).split("BroadcastQueryStage")[0]
    )
