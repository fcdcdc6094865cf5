from pyspark.sql import functions as F

from cohortline.operators.sieve import separate, apply_bloom_filter


def test_bloom_filter_has_no_false_negatives_and_low_false_positive_rate(spark):
    keys_df = spark.range(3_000_000).select(F.xxhash64("id"))
    filtered_df = apply_bloom_filter(
        spark.range(-100_000, 3_000_000), F.xxhash64("id"), keys_df
    )
    n_true_positives, n_false_positives = filtered_df.agg(
        F.count_if(F.col("id") >= 0), F.count_if(F.col("id") < 0)
    ).first()
    assert (
        filtered_df.columns == ["id"]
        and n_true_positives == 3_000_000
        and n_false_positives < 1500
    )


def test_empty_bloom_filter_keeps_only_null_digests(spark):
    df = spark.createDataFrame([(None,), (None,), (0,), (-1,)], "digest long")
    assert apply_bloom_filter(df, F.col("digest"), spark.range(0)).collect() == [
        (None,),
        (None,),
    ]


def test_separate_assigns_each_row_to_exactly_one_output(spark):
    digest = F.when(F.col("id") > 0, F.xxhash64("id"))
    output_dfs = separate(
        spark.range(1000), digest, spark.range(900, 500_000).select(digest)
    )
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in output_dfs
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(1000))
    assert {0, *range(900, 1000)} <= set(candidate_ids) and len(candidate_ids) < 110
