from pyspark.sql import functions as F

from demandloom.llm.skew import salted_join


def test_salted_join_spreads_hot_key_across_partitions_without_losing_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(40_000).withColumn(
        "key", F.greatest(F.col("id") - 35_999, F.lit(0))
    )
    result = salted_join(
        skewed_df, skewed_df.groupBy("key").count(), "key", salt=["id"]
    )
    partition_stats = (
        result.groupBy(F.spark_partition_id())
        .agg(F.count("id"), F.sum("count"))
        .collect()
    )

    _, n_rows, counts = zip(*partition_stats)
    assert sum(n_rows) == 40_000 and sum(counts) == 36_000**2 + 4_000
    assert max(n_rows) < 16_000
