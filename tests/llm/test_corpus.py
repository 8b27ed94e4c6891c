from __future__ import annotations

from pyspark.sql.functions import col, least, lit

from daybeam.llm.corpus import join_aggregate, with_offsets
from tests.compare import as_pandas


def test_join_aggregate_splits_skewed_partition(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    skewed_df = spark.range(0, 20_000, numPartitions=8).withColumn(
        "key", least("id", lit(100))
    )
    joined_df = join_aggregate(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert {row["count"] for row in joined_df.collect()} == {1, 19_900}
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_offsets_are_contiguous_per_group_for_any_bucket_count(spark):
    df = spark.range(3000).selectExpr(
        "id AS doc_id", "sign(id % 9) AS part", "id % 7 + 1 AS n"
    )
    few_buckets, many_buckets = (
        as_pandas(
            with_offsets(df, "part", col("n"), count, seed=1).orderBy("part", "offset")
        )
        for count in (3000, 10**9)
    )
    assert few_buckets.equals(many_buckets) and len(few_buckets) == 3000
    assert (
        few_buckets.groupby("part")["n"].cumsum() - few_buckets["n"]
        == few_buckets["offset"]
    ).all()
